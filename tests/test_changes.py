import datetime as dt

from pyspark.sql import functions as F

from stratus import store
from stratus.operators.changes import SLOT, VALUES, ChangeFeed
from stratus.plans import models as m
from stratus.session import read_table
from tests.conftest import data_dir
from tests.oracle import canon


def found(feed):
    return sorted((r.change_no, r.op, r.changed_at and r.changed_at.day, r.main_temp and float(r.main_temp)) for r in feed.read().collect())


def test_batches_and_a_crash_leave_the_feed_as_it_is(spark, scratch_dir, monkeypatch):
    raw = read_table(spark, data_dir("sf0.001"), "forecast_raw")
    at_once, stepwise = ChangeFeed(spark, f"{scratch_dir}/1"), ChangeFeed(spark, f"{scratch_dir}/2")
    at_once.apply(0, raw)
    since = [dt.datetime(2026, 10, 1), dt.datetime(2026, 11, 1)]
    late = [F.col("ingested_at") >= F.lit(day).cast("timestamp_ntz") for day in since]
    parts = [F.coalesce(~late[0], F.lit(True)), late[0] & ~late[1], late[1]]
    stepwise.apply(0, raw.where(parts[0]))
    before = stepwise.read().count()
    with monkeypatch.context() as patch:
        def stop(*_):
            raise KeyboardInterrupt
        patch.setattr(store, "publish", stop)
        try:
            stepwise.apply(1, raw.where(parts[1]))
        except KeyboardInterrupt:
            pass
    assert stepwise.read().count() == before
    for batch in (1, 1, 2):
        stepwise.apply(batch, raw.where(parts[batch]))
    assert canon(stepwise.read().collect()) == canon(at_once.read().collect())

    # Inserts less retracts are the fact.
    sign = F.when(F.col("op") == "insert", 1).otherwise(-1)
    held = stepwise.read().groupBy(*SLOT, *VALUES).agg(F.sum(sign).alias("n")).where("n <> 0")
    fact = m.staged_forecast(raw).where("city_id is not null").select(*SLOT, *VALUES, F.lit(1))
    assert canon(held.collect()) == canon(fact.collect())
