"""Whole-run jobs checked against the pieces they are made of."""

import os

from pyspark.sql import functions as F

from stratus.plans import jobs
from stratus.session import read_table
from tests.conftest import data_dir


def test_gates_agree_with_their_checks(spark):
    d = data_dir("sf0.01")
    gates = {r["gate"]: (r["value"], r["status"]) for r in jobs.run_gates(spark, d).collect()}
    loaded = sum(r["rows_loaded"] for r in jobs.load_partition(spark, d).collect() if r["status"] == "LOADED")
    vol = jobs.volume_anomaly(spark, d).first()
    fresh = jobs.source_freshness(spark, d).first()
    assert gates["rows_loaded"] == (loaded, "fail" if loaded == 0 else "pass")
    assert gates["volume"] == (vol["current_count"], "fail" if vol["anomalous"] else "pass")
    assert gates["freshness"][0] == fresh["age_seconds"]
    assert gates["freshness"][1] == {"error": "fail"}.get(fresh["status"], fresh["status"])


def test_fetch_answers_every_location_with_its_newest_document(spark):
    d = data_dir("sf0.01")
    newest = {}
    for r in sorted(jobs.land_raw_json(spark, d).collect(), key=lambda r: (r.run_ts, r.payload_id)):
        if r.city_id is not None:
            newest[r.city_id] = r.payload
    got = jobs.fetch_payloads(spark, d).collect()
    assert {r.city_id: r.payload for r in got} == newest and {r.status for r in got} == {"ok"} and len(got) == len(newest)


def test_daily_run_reports_every_step(spark):
    d = data_dir("sf0.01")
    steps = jobs.daily_run(spark, d).collect()
    kinds = [r["step"] for r in steps]
    assert kinds[:3] == ["fetch", "ingest", "load"] and kinds.count("gate") == 3
    assert "build" in kinds
    newest = {r.city_id: r.payload_id for r in sorted(jobs.land_raw_json(spark, d).collect(), key=lambda r: (r.run_ts, r.payload_id))
              if r.city_id is not None}
    fetch, ingest = steps[:2]
    assert fetch["value"] == len(newest)
    assert ingest["value"] == jobs.transform_payloads(spark, d).where(F.col("payload_id").isin(list(newest.values()))).count()


def test_daily_run_goes_on_when_all_landed_files_are_loaded(spark, scratch_dir):
    d = data_dir("sf0.01")
    for name in ("forecast_payloads", "landed_files", "forecast_raw", "published_forecast", "city_history"):
        os.symlink(f"{d}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    ledger = read_table(spark, d, "load_history")
    done = read_table(spark, d, "landed_files").select(
        "file_name", "etag", F.col("modified_at").alias("last_modified"), "load_date", F.lit("LOADED").alias("status"))
    ledger.unionByName(done, allowMissingColumns=True).write.parquet(f"{scratch_dir}/load_history.parquet")
    steps = {(r["step"], r["name"]): r for r in jobs.daily_run(spark, scratch_dir).collect()}
    ingested = steps["ingest", "rows"]["value"]
    assert ingested > 0 and steps["load", "rows"]["value"] == steps["gate", "rows_loaded"]["value"] == ingested
    assert steps["gate", "rows_loaded"]["status"] == "pass" and ("build", "staged_forecast") in steps
