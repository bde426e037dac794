"""Conforming frames, union by name, fetching and table appends on rows
built here."""

import io
import json

import pytest

from stratus import store
from stratus.contract import CONTRACT_COLUMNS
from stratus.operators.conform import conform_schema, schema_drift, union_by_name
from stratus.sources.fetch import FetchError, fetch_documents, http_transport


def test_conform(spark):
    df = spark.createDataFrame([("a", "10000.0", "01d", 1, "x")],
                               "city_name string, visibility string, weather_icon string, dt long, junk string")
    out = conform_schema(df)
    assert out.columns == CONTRACT_COLUMNS
    r = out.first()
    assert (r["visibility"], r["weather_icon"], r["dt"], r["city_name"]) == (10000, "01d", 1, "a")
    assert r["rain_3h"] is None
    unexpected, missing = schema_drift(df)
    assert unexpected == ["junk"] and "main_temp" in missing


def test_union_by_name(spark):
    a = spark.createDataFrame([(1, 0.5)], "city_id long, rain_3h double")
    b = spark.createDataFrame([(2, 0.7)], "city_id long, snow_3h double")
    rows = sorted(union_by_name([a, b]).collect())
    assert [tuple(r) for r in rows] == [(1, 0.5, None), (2, None, 0.7)]


def test_fetch(spark):
    # Documents made up for the test, served by a dictionary transport.
    docs = {1: json.dumps({"city": {"id": 1}, "list": [{}]}), 2: "", 3: "{broken"}
    req = spark.createDataFrame([(1,), (2,), (3,)], "city_id long")
    got = {r["city_id"]: r["status"] for r in
           fetch_documents(req, lambda request: docs[request.city_id], partitions=2, strict=False).collect()}
    assert got == {1: "ok", 2: "error", 3: "error"}
    with pytest.raises(Exception):
        fetch_documents(req, lambda request: docs[request.city_id]).collect()
    assert issubclass(FetchError, RuntimeError)


def test_http_requests_are_made_from_the_columns(spark):
    def answer(request, timeout):  # stands in for the network
        if "id=2" in request.full_url:
            raise TimeoutError(f"no answer in {timeout} s")
        return io.BytesIO(json.dumps([request.full_url, request.get_header("Key")]).encode())

    requests = spark.createDataFrame([(1, "Köln & Ulm"), (2, "x")], "city_id long, name string")
    transport = http_transport("https://weather.example/?id={city_id}&q={name}", timeout=5, headers={"Key": "made up"}, open_url=answer)
    assert {(r.city_id, r.status, r.payload) for r in fetch_documents(requests, transport, strict=False).collect()} == {
        (1, "ok", '["https://weather.example/?id=1&q=K%C3%B6ln%20%26%20Ulm", "made up"]'), (2, "error", "no answer in 5 s")}


def test_materialize_view_and_table(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "x long")
    store.materialize(df, "marts", "probe")
    assert spark.table("marts_probe").count() == 1
    back = store.materialize(df, "marts", "probe", kind="table", root=scratch_dir)
    assert back.count() == 1
    assert store.read_current(spark, f"{scratch_dir}/marts", "probe").count() == 1
