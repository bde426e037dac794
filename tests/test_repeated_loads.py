"""Loads that are repeated, aborted or cut off, on landed files made up for the test."""

import datetime as dt
import os

import pytest
from stratus.plans import jobs
from stratus.streaming.jobs import ingest_landed_batch

SCHEMA = ("file_id long, load_date date, path string, file_name string, etag string, modified_at timestamp, "
          "size_bytes long, content string")
AT = dt.datetime(2026, 10, 9)


def landed(spark, *files):
    """Files given as (id, day of October, folder, name, content)."""
    return spark.createDataFrame(
        [(i, dt.date(2026, 10, day), f"{folder}/{name}", name, f"e{i}", AT, len(text), text) for i, day, folder, name, text in files], SCHEMA)


def name(day):
    return f"output_202610{day:02}_060000_000000.csv"


GOOD, BAD, LONG = "dt,city_id\n1,5\n2,5\n", "dt,city_id\n1,humid\n", "dt\n1,2\n"


def test_a_table_remembers_its_files(spark, scratch_dir):
    files = landed(spark, (1, 2, "b", name(1), GOOD), (2, 1, "a", name(1), "dt\n"), (3, 2, "c", name(1), "dt\n7\n"),
                   (4, 1, "a", name(3), LONG), (5, 3, "a", name(4), "dt\n9\n"), (6, 3, "a", "notes.csv", GOOD))
    files.write.parquet(f"{scratch_dir}/landed_files.parquet")
    table = jobs.append_table(spark, scratch_dir)
    assert sorted((r.dt, r.source_file_name, r.ingested_at.day) for r in table.collect()) == [
        (1, name(1), 2), (2, name(1), 2), (9, name(4), 3)]


def test_streamed_files_share_a_folder_and_count_once(spark, scratch_dir):
    write = ingest_landed_batch(scratch_dir)
    first = landed(spark, (1, 1, "a", name(1), GOOD), (2, 1, "a", name(2), GOOD), (3, 1, "a", name(3), BAD))
    write(first, 0)
    write(first.unionByName(landed(spark, (4, 2, "a", name(4), GOOD))), 1)  # three of its files were taken before
    write(first, 0)
    rows = spark.read.parquet(f"{scratch_dir}/raw")
    assert sorted(r.path for r in rows.collect()) == [f"a/{name(day)}" for day in (1, 1, 2, 2, 4, 4)]
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == 1
    assert sorted(f for f in os.listdir(f"{scratch_dir}/raw")) == ["batch=0", "batch=1"]
