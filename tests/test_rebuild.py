"""The documents of these tests are made up."""

import datetime as dt
import json

from stratus.contract import CONTRACT_COLUMNS, LINEAGE_COLUMNS
from stratus.plans.rebuild import TABLE, field_types, payload_type_drift, recover_missing_fetches, reprocess_documents
from stratus.store import read_current

SCHEMA = "payload_id long, source_file string, loaded_at timestamp_ntz, payload string"


def document(*slots, **city):
    return {"city": {"id": 1, **city}, "list": [{"dt_txt": "2026-09-01 03:00:00", **slot} for slot in slots]}


def table(spark, *documents):
    return spark.createDataFrame([(k, name, dt.datetime(2026, 9, day), json.dumps(body)) for k, (name, day, body) in enumerate(documents)], SCHEMA)


def test_rebuilt_history_has_the_added_field_and_each_run_time(spark, scratch_dir):
    old, new = document({"dt": 1}), document({"dt": 2, "uv": {"index": "3.5"}}, {"dt": 3, "uv": None})
    payloads = table(spark, ("a/1_20260901T060000.json", 1, old), ("a/1_20260901T060000.json", 2, new), ("a/1_20260901T060000.json", 3, {}),
                     ("a/2_20260231T060000.json", 1, old), ("a/latest.json", 1, old))
    rows = reprocess_documents(payloads, scratch_dir, f"{scratch_dir}/1")
    assert rows.columns == [*CONTRACT_COLUMNS, "uv_index", *LINEAGE_COLUMNS]
    at = dt.datetime(2026, 9, 1, 6)
    known = ("output_20260901_060000_000000.csv", at, at)
    assert sorted(map(str, rows.select("dt", "uv_index", *LINEAGE_COLUMNS[:3]).collect())) == sorted(str(row) for row in spark.createDataFrame(
        [(2, 3.5, *known), (3, None, *known), (1, None, None, None, None), (1, None, None, None, None)],
        "dt long, uv_index double, source_file_name string, source_file_ts timestamp_ntz, ingested_at timestamp_ntz").collect())
    assert [r.reason for r in spark.read.parquet(f"{scratch_dir}/1/rejected").collect()] == ["missing_list"]
    reprocess_documents(payloads.where("payload_id = 3"), scratch_dir, f"{scratch_dir}/2")
    assert read_current(spark, scratch_dir, TABLE).count() == 1 and rows.count() == 4


def test_fields_that_change_type(spark):
    assert field_types({"a": [{"b": 1}, {"b": "x"}, None], "c": {"d": True, "e": None}}) == {
        ("a", "array"), ("a[]", "object"), ("a[].b", "number"), ("a[].b", "string"), ("c", "object"), ("c.d", "boolean")}
    found = payload_type_drift(table(
        spark, ("a", 1, document({"pop": 1})), ("b", 1, document({"pop": "1"})), ("c", 2, document({"pop": 1.5, "uv": {}})),
        ("d", 2, [document({"pop": True}), document({"pop": 2}, {"pop": True})]), ("e", 3, document({"pop": "0"}, {"uv": 1})), ("f", 3, {"pop": "bad"})))
    assert sorted((r.load_date.day, r.field, r.old_type, r.new_type, r.documents) for r in found.collect()) == [
        (2, "list[].pop", "number", "boolean", 1), (3, "list[].pop", "number", "string", 1), (3, "list[].uv", "object", "number", 1)]
