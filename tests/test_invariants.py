"""Properties that must hold whatever the data: incremental equals full,
streaming equals batch, repeating a load or a snapshot changes nothing."""

import datetime as dt

from pyspark.sql import functions as F

from stratus.contract import FACT_COLUMNS, STAGED_COLUMNS
from stratus.operators import profile as prof
from stratus.plans import jobs
from stratus.plans import models as m
from stratus.session import read_table
from tests.conftest import data_dir
from tests.oracle import canon


def rows(df):
    return canon(df.collect())


def test_incremental_staging_equals_full(spark):
    d = data_dir("sf0.01")
    raw = read_table(spark, d, "forecast_raw")
    full = m.staged_forecast(raw, keep_file=True).select(*STAGED_COLUMNS, "source_file_name")
    expected = rows(full)
    for cutoff, batches in [(dt.datetime(2026, 11, 1), 1), (dt.datetime(2026, 10, 1), 3)]:
        got = jobs.stage_incremental(spark, d, cutoff=cutoff, batches=batches)
        assert rows(got) == expected


def test_stream_upsert_equals_full_refresh(spark):
    d = data_dir("sf0.01")
    streamed = jobs.stream_upsert(spark, d)
    full = m.staged_forecast(read_table(spark, d, "forecast_raw"), keep_file=True)
    assert rows(streamed) == rows(full.select(*FACT_COLUMNS, "source_file_name"))


def test_stream_run_volumes_equals_batch(spark):
    d = data_dir("sf0.01")
    batch = jobs.run_volumes(spark, d).filter(~F.col("is_current") | (F.col("rows") > 0)).drop("is_current")
    assert rows(jobs.stream_run_volumes(spark, d)) == rows(batch)


def test_snapshot_twice_changes_nothing(spark):
    d = data_dir("sf0.01")
    raw = read_table(spark, d, "forecast_raw")
    staged = m.staged_forecast(raw)
    history = read_table(spark, d, "city_history")
    at = dt.datetime(2026, 12, 2, 6)
    once = m.city_history_snapshot(history, staged, at).cache()
    twice = m.city_history_snapshot(once, staged, at + dt.timedelta(days=1))
    assert rows(once) == rows(twice)
    open_versions = once.filter(F.col("valid_to").isNull()).groupBy("city_id").count()
    assert open_versions.filter("count > 1").count() == 0


def test_sketch_profile_within_bound(spark):
    raw = read_table(spark, data_dir("sf0.1"), "forecast_raw")
    exact = prof.overlap_profile(raw).first()
    approx = prof.approx_overlap_profile(raw).first()
    assert approx["rows"] == exact["rows"]
    for c in ("files", "slots"):
        assert abs(approx[c] - exact[c]) <= 0.02 * exact[c]
    distinct_exact = exact["rows"] - exact["identical"]
    distinct_approx = approx["rows"] - approx["identical"]
    assert abs(distinct_approx - distinct_exact) <= 0.02 * distinct_exact


def test_partitioned_merge_equals_whole_merge(spark, scratch_dir):
    from stratus.operators.merge import merge_into_partitioned, merge_upsert
    d = data_dir("sf0.01")
    target = read_table(spark, d, "published_forecast")
    staged = m.staged_forecast(read_table(spark, d, "forecast_raw"))
    delta = m.fact_rows(staged).filter(F.col("ingested_at") >= F.lit("2026-10-20 06:14:58.426653").cast("timestamp_ntz"))
    day = F.to_date("local_dt")
    path = f"{scratch_dir}/fact"
    target.withColumn("forecast_date", day).write.partitionBy("forecast_date").parquet(path)
    touched = merge_into_partitioned(delta, path, ["city_id", "local_dt"], "forecast_date", day,
                                     f"{scratch_dir}/apply")
    assert touched
    got = spark.read.option("mergeSchema", "true").parquet(path).select(*merge_upsert(target, delta, ["city_id", "local_dt"]).columns)
    assert rows(got) == rows(merge_upsert(target, delta, ["city_id", "local_dt"]))
