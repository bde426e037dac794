"""The audited build: a failing layer and its dependants keep their previous
contents, and a clean input publishes."""

from pyspark.sql import functions as F

from stratus import store
from stratus.contract import WEATHER_MAIN_VALUES
from stratus.plans import jobs
from stratus.plans.build import warehouse_root
from stratus.session import read_table
from tests.conftest import data_dir


def statuses(df):
    return {r["model"]: r["status"] for r in df.collect()}


def test_dirty_staging_blocks_everything(spark):
    d = data_dir("sf0.01")
    got = statuses(jobs.gated_build(spark, d))
    assert got["staged_forecast"] == "failed"
    assert {s for m, s in got.items() if m != "staged_forecast"} == {"skipped"}
    root = f"{warehouse_root(spark, d)}/published"
    assert store.current_path(spark, root, "staged_forecast") is None


def clean_rows(raw):
    """Raw rows that no staging check objects to."""
    return raw.filter(
        F.col("city_id").isNotNull() & F.col("ingested_at").isNotNull() & F.col("main_temp").isNotNull()
        & F.col("main_humidity").between(0, 100) & F.col("clouds_all").between(0, 100)
        & F.col("pop").between(0, 1) & F.col("wind_deg").between(0, 360)
        & F.trim("sys_pod").isin("d", "n") & F.trim("weather_main").isin(WEATHER_MAIN_VALUES)
        & F.col("city_name").isNotNull() & F.col("city_country").isNotNull())


def test_clean_input_publishes_staging(spark, scratch_dir):
    src = data_dir("sf0.01")
    clean_rows(read_table(spark, src, "forecast_raw")).write.parquet(f"{scratch_dir}/forecast_raw.parquet")
    for t in ("published_forecast", "city_history"):
        read_table(spark, src, t).write.parquet(f"{scratch_dir}/{t}.parquet")
    got = statuses(jobs.gated_build(spark, scratch_dir))
    assert got["staged_forecast"] == "published"
    assert got["enriched_forecast"] == "published" and got["city_history_snapshot"] == "published"
    root = f"{warehouse_root(spark, scratch_dir)}/published"
    assert store.read_current(spark, root, "staged_forecast").count() > 0
    # The old published fact repeats rows and names cities the clean
    # dimension lacks, so the fact fails its audit and its dependant skips.
    assert got["forecast_fact_incremental"] == "failed" and got["daily_fact"] == "skipped"
    assert store.current_path(spark, root, "forecast_fact_incremental") is None


def test_builds_that_go_on_equal_one_build_of_everything(spark, scratch_dir):
    src = data_dir("sf0.001")
    raw = clean_rows(read_table(spark, src, "forecast_raw")).where("main_temp between main_temp_min and main_temp_max").persist()
    cut = raw.agg(F.percentile_approx(F.unix_micros(F.col("ingested_at").cast("timestamp")), 0.5)).first()[0]
    early = raw.where(F.unix_micros(F.col("ingested_at").cast("timestamp")) <= cut)
    for folder, rows in (("first", early), ("second", raw)):
        rows.write.parquet(f"{scratch_dir}/{folder}/forecast_raw.parquet")
        for table in ("published_forecast", "city_history"):  # nothing was built before
            read_table(spark, src, table).limit(0).write.parquet(f"{scratch_dir}/{folder}/{table}.parquet")

    def build(folder, root):
        got = statuses(jobs.gated_build(spark, f"{scratch_dir}/{folder}", f"{scratch_dir}/{root}"))
        assert got["forecast_fact_incremental"] == got["city_history_snapshot"] == "published"
        return [store.read_current(spark, f"{scratch_dir}/{root}", name)
                for name in ("forecast_fact_incremental", "city_history_snapshot")]

    _, old = build("first", "kept")
    fact, history = build("second", "kept")
    whole, _ = build("second", "fresh")
    assert 0 < early.count() < raw.count()
    assert fact.count() == whole.count() and fact.exceptAll(whole.select(fact.columns)).count() == 0
    # Versions that the first build opened are still there, open or closed since.
    assert old.count() > 0 and old.join(history, ["city_id", "scd_id", "valid_from"], "left_anti").count() == 0
