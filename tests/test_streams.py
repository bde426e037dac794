"""Streams over many small batches equal the batch results, and a restart
on the same checkpoint adds nothing."""

import datetime as dt

from pyspark.sql import functions as F

from stratus.contract import DAILY_COLUMNS, FACT_COLUMNS
from stratus.operators.rollup import daily_rollup
from stratus.plans import models as m
from stratus.session import read_table
from stratus.streaming import jobs as streams
from tests.conftest import data_dir
from tests.oracle import canon


def split_copy(spark, src, folder, table, parts=6):
    """The table rewritten as several files in shuffled order, so a stream
    reading one file per batch sees revisions out of ingest order."""
    (read_table(spark, src, table).orderBy(F.xxhash64(*read_table(spark, src, table).columns[:3]))
     .repartition(parts).write.parquet(f"{folder}/{table}.parquet"))


def test_upsert_and_daily_over_many_batches(spark, scratch_dir):
    src = data_dir("sf0.01")
    split_copy(spark, src, scratch_dir, "forecast_raw")
    work = f"{scratch_dir}/work"
    out = streams.stream_upsert(spark, scratch_dir, work, files_per_batch=1)
    full = m.staged_forecast(read_table(spark, src, "forecast_raw"), keep_file=True)
    # A null-city slot gathers rows of several cities on one file and time,
    # so which of them wins is open: those rows are only counted.
    known = F.col("city_id").isNotNull()
    expected = canon(full.filter(known).select(*FACT_COLUMNS, "source_file_name").collect())
    assert canon(out.filter(known).collect()) == expected
    assert out.count() == full.count()
    again = streams.stream_upsert(spark, scratch_dir, work, files_per_batch=1)
    assert canon(again.filter(known).collect()) == expected and again.count() == full.count()

    work2 = f"{scratch_dir}/work2"
    daily = streams.stream_daily_rollup(spark, scratch_dir, work2)
    assert canon(daily.filter(known).collect()) == canon(
        daily_rollup(full).filter(known).select(*DAILY_COLUMNS).collect())


def test_ingest_restart_adds_nothing(spark, scratch_dir):
    src = data_dir("sf0.01")
    split_copy(spark, src, scratch_dir, "landed_files", parts=4)
    work = f"{scratch_dir}/work"
    first = streams.stream_ingest(spark, scratch_dir, work).count()
    assert first > 0
    assert streams.stream_ingest(spark, scratch_dir, work).count() == first
