"""Landed-file readers against a plain-Python parse of the same files, and
round trips through the writers."""

import csv
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from stratus.contract import RAW_COLUMNS, RAW_TYPES
from stratus.plans import jobs
from stratus.session import read_table
from tests.conftest import data_dir
from tests.oracle import canon

NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
INTEGER = re.compile(r"^\s*[+-]?\d+\s*$")
TYPES = dict(RAW_TYPES)
NULLS = {"", "NA", "-999"}


def current(files):
    best = {}
    for f in files:
        k = f["path"]
        if k not in best or (f["modified_at"], f["file_id"]) > (best[k]["modified_at"], best[k]["file_id"]):
            best[k] = f
    return list(best.values())


def fits(v, t):
    if t in ("bigint", "double"):
        return bool(NUMBER.match(v))
    if t == "timestamp_ntz":
        return parse_ts(v) is not None
    return True


def parse_ts(v):
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(v.strip(), fmt)
        except ValueError:
            pass
    return None


def cast(v, t):
    if v is None:
        return None
    if t == "bigint":
        return int(v.strip()) if INTEGER.match(v) else int(round(float(v)))
    if t == "double":
        return float(v)
    if t == "timestamp_ntz":
        return parse_ts(v)
    return v


def brute(files, by_position):
    out, problems = [], []
    for f in current(files):
        lines = f["content"].replace("\r\n", "\n").split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        header = [h.strip().strip('"').strip() for h in next(csv.reader([lines[0]]))]
        names = [h.lower() for h in header]
        pos = ({c: i for i, c in enumerate(RAW_COLUMNS)} if by_position
               else {c: names.index(c) for c in RAW_COLUMNS if c in names})
        width = len(RAW_COLUMNS) if by_position else len(header)
        rows, bad = [], []
        for n, line in enumerate(lines[1:], start=2):
            fields = next(csv.reader(io.StringIO(line))) if line else [""]
            if len(fields) != width:
                bad.append((f["path"], n, None, None, "field_count"))
                continue
            rec = {}
            for c in RAW_COLUMNS:
                v = fields[pos[c]] if c in pos else None
                v = None if v is None or v in NULLS else v
                if v is not None and not fits(v, TYPES[c]):
                    bad.append((f["path"], n, c, v, "bad_type"))
                rec[c] = cast(v, TYPES[c]) if v is None or fits(v, TYPES[c]) else None
            rows.append(tuple(rec[c] for c in RAW_COLUMNS) + (f["path"],))
        problems += bad
        if not bad:
            out += rows
    return out, problems


@pytest.mark.parametrize("by_position", [False, True])
def test_readers_match_plain_parse(spark, by_position):
    d = data_dir("sf0.01")
    files = [r.asDict() for r in read_table(spark, d, "landed_files").collect()]
    expected, _ = brute(files, by_position)
    job = jobs.read_csv_positional if by_position else jobs.read_csv_by_name
    got = job(spark, d)
    assert got.columns == RAW_COLUMNS + ["path"]
    assert canon(got.collect()) == canon(expected)


def test_validation_matches_plain_parse(spark):
    d = data_dir("odd")
    landed = read_table(spark, d, "landed_files")
    files = [r.asDict() for r in landed.collect()]
    for day in sorted({f["load_date"] for f in files}):
        _, expected = brute([f for f in files if f["load_date"] == day], by_position=False)
        got = jobs.validate_files(spark, d, load_date=day.isoformat())
        assert canon(got.collect()) == canon(expected), day


def test_flat_csv_round_trip(spark):
    d = data_dir("sf0.01")
    raw = read_table(spark, d, "forecast_raw")
    run = jobs.newest_run_id(raw)
    text = jobs.write_flat_csv(spark, d, run_id=run)
    rows = raw.filter(F.col("dag_run_id") == run)
    assert text.count() == rows.count()
    # Text read back and cast to the raw types gives the rows again.
    typed = text.select(*[F.col(c).cast(t).alias(c) for c, t in RAW_TYPES])
    assert canon(typed.collect()) == canon(rows.select(*RAW_COLUMNS).collect())


def test_landing_round_trip(spark):
    d = data_dir("odd")
    landed = jobs.land_raw_json(spark, d)
    src = read_table(spark, d, "forecast_payloads")
    assert canon(landed.select("payload_id", "payload").collect()) == canon(src.select("payload_id", "payload").collect())
