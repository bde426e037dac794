"""Physical-plan properties the design relies on at scale."""

from stratus.plans import jobs
from stratus.plans import models as m
from stratus.session import read_table
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_superseded_revisions_drop_before_the_shuffle(spark):
    raw = read_table(spark, data_dir("sf0.001"), "forecast_raw")
    text = plan_text(m.latest_revisions(raw))
    assert text.count("Exchange") == 1
    # In the printed tree the child comes after its parent: the partial group
    # limit runs map-side, below the one exchange.
    assert text.find("Partial") > text.find("Exchange") > -1


def test_scans_read_only_needed_columns(spark):
    df = jobs.city_dimension(spark, data_dir("sf0.001"))
    text = plan_text(df)
    read_schema = text[text.find("ReadSchema"):].split("\n")[0]
    for unused in ("main_temp", "wind_speed", "weather_description", "dag_run_id"):
        assert unused not in read_schema


def test_watermark_filter_reaches_the_scan(spark, scratch_dir):
    staged = m.staged_forecast(read_table(spark, data_dir("sf0.001"), "forecast_raw"))
    staged.write.parquet(f"{scratch_dir}/staged")
    stored = spark.read.parquet(f"{scratch_dir}/staged")
    target = read_table(spark, data_dir("sf0.001"), "published_forecast")
    merged = m.forecast_fact_incremental(target, stored)
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThanOrEqual(ingested_at" in plan_text(merged)
