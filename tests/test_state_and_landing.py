"""State, landing and version handling on small hand-written rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators.merge import among, merge_into_partitioned
from stratus.operators.history import snapshot
from stratus.operators.versions import expired_versions, published_versions, record_removals
from stratus.plans import jobs
from stratus.plans.models import city_dimension
from stratus.contract import CITY_DIMENSION_COLUMNS
from stratus.sources.flatfiles import fits
from tests.conftest import data_dir

DAY, NEXT = dt.date(2026, 10, 1), dt.date(2026, 10, 2)
RUN = dt.datetime(2026, 10, 1, 6, 0, 0, 123456)
DOCUMENTS = "payload_id long, load_date date, city_id long, run_ts timestamp_ntz, payload string"


def test_incremental_state_keeps_slots_without_a_time(spark):
    odd = data_dir("odd")
    expected = jobs.staged_forecast(spark, odd).count()
    for cutoff in (None, dt.datetime(2026, 10, 20)):
        assert jobs.stage_incremental(spark, odd, cutoff=cutoff, batches=2).count() == expected


def test_partitioned_merge_keeps_rows_of_a_null_partition(spark, scratch_dir):
    merge = lambda rows: merge_into_partitioned(spark.createDataFrame(rows, "k int, day string, v int"), f"{scratch_dir}/t", ["k"],
                                                "part", F.col("day"), f"{scratch_dir}/{len(rows)}{rows[0][2]}")
    merge([(1, None, 1), (2, "a", 1), (3, "b", 1)])
    merge([(4, None, 2), (2, "a", 2)])
    assert sorted((r.k, r.v) for r in spark.read.parquet(f"{scratch_dir}/t").collect()) == [(1, 1), (2, 2), (3, 1), (4, 2)]
    assert spark.range(3).where(among("id", [1])).count() == 1


def test_a_city_without_slot_times_keeps_its_attributes(spark):
    columns = [c for c in CITY_DIMENSION_COLUMNS if c != "city_id"]
    staged = spark.range(1).select(F.lit(7).alias("city_id"), F.lit(None).cast("timestamp_ntz").alias("dt_utc"), *[F.lit("x").alias(c) for c in columns])
    assert city_dimension(staged).first()[columns[0]] == "x"


def test_published_versions(spark):
    day = lambda n: dt.datetime(2026, 10, n)
    versions = spark.createDataFrame(
        [(1, "prod", "m", day(1), day(1), 5, None), (2, "prod", "m", day(2), day(2), 5, None), (3, "prod", "m", day(3), day(3), 5, day(9)),
         (4, "prod", "m", day(4), day(4), None, None), (5, "prod", "m", day(5), None, 5, None), (6, "Prod", "m", day(1), day(1), 5, None)],
        "version_id long, target string, model string, written_at timestamp_ntz, published_at timestamp_ntz, row_count long, removed_at timestamp_ntz")
    results = spark.createDataFrame(
        [(1, 1, "c", "a", "error", 3, day(1)), (2, 1, "c", "a", "error", 0, day(2)), (3, 1, "c", "b", "warn", 2, day(1)),
         (4, 2, "c", "a", "error", None, day(1)), (5, 4, "c", "a", "error", 2, day(1)), (6, 9, "c", "a", "error", 2, day(1))],
        "result_id long, version_id long, check string, columns string, severity string, failures long, checked_at timestamp_ntz")
    found = {r.version_id: (r.audit_status, r.error_failures, r.is_current, r.is_rollback) for r in published_versions(versions, results).collect()}
    assert found == {1: ("warn", 0, False, True), 2: ("error", 0, False, False), 3: ("none", 0, False, False),
                     4: ("error", 2, True, False), 6: ("none", 0, True, False)}


def test_long_values_must_fit_64_bits(spark):
    values = ["5", "10000.0", "-9223372036854775808", "9223372036854775807", "9223372036854775808", "99999999999999999999", "x"]
    t = spark.createDataFrame([(v,) for v in values], "v string")
    fit = lambda kind: [r[0] for r in t.select(fits(F.col("v"), F.lit(kind))).collect()]
    assert fit("bigint") == [True] * 4 + [False] * 3
    assert fit("double") == [True] * 6 + [False]


def test_a_failed_gate_stops_the_run(spark, monkeypatch):
    failed = spark.createDataFrame([("volume", 1, "fail")], "gate string, value bigint, status string")
    monkeypatch.setattr(jobs.pipe, "gates", lambda *_: failed)
    with pytest.raises(jobs.pipe.GateFailed, match="volume"):
        jobs.daily_run(spark, data_dir("sf0.001"))


def test_a_city_whose_versions_are_all_closed_is_opened_again(spark):
    history = spark.createDataFrame([(1, "Aa", 5, "v1", RUN - dt.timedelta(days=9), RUN - dt.timedelta(days=5)), (2, "Bb", 5, "v2", RUN - dt.timedelta(days=9), None)],
                                    "city_id long, city_name string, city_population long, scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    source = spark.createDataFrame([(1, "Aa", 5), (2, "Bb", 5)], "city_id long, city_name string, city_population long")
    after = snapshot(history, source, "city_id", ["city_name", "city_population"], RUN)
    assert sorted((r.city_id, r.valid_to is None) for r in after.collect()) == [(1, False), (1, True), (2, True)]


def test_only_versions_nobody_needs_expire(spark):
    day = lambda n: RUN + dt.timedelta(days=n)
    # Version 4 is current, 3 failed its checks, so 2 is the one to go back to; 5 was never published; 6 is recent.
    versions = spark.createDataFrame(
        [(1, day(0), day(0), None), (2, day(1), day(1), None), (3, day(2), day(2), None), (4, day(3), day(3), None),
         (5, day(0), None, None), (6, day(38), None, None), (7, day(0), None, day(5))],
        "version_id long, written_at timestamp_ntz, published_at timestamp_ntz, removed_at timestamp_ntz").selectExpr(
        "*", "'prod' AS target", "'daily_fact' AS model", "1L AS row_count", "1L AS size_bytes")
    results = spark.createDataFrame([(1, 3, "unique", "a", "error", 2, day(2))],
                                    "result_id long, version_id long, check string, columns string, severity string, failures long, checked_at timestamp_ntz")
    expired = expired_versions(versions, results, day(40), 14)
    assert sorted(r.version_id for r in expired.collect()) == [1, 3, 5]
    assert expired_versions(record_removals(versions, expired), results, day(40), 14).count() == 0
