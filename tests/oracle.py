"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["forecast_raw", "forecast_payloads", "landed_files", "load_history",
          "published_forecast", "city_history"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 5)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    return v


def same_row(g: tuple, w: tuple) -> bool:
    """Equal, with doubles equal to within a last-digit rounding."""
    if len(g) != len(w):
        return False
    for a, b in zip(g, w):
        if isinstance(a, float) and isinstance(b, float):
            if abs(a - b) > 2e-5 * max(1.0, abs(b)):
                return False
        elif a != b:
            return False
    return True


def canon(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(df, data_dir: str, sql: str, open_key: str | None = None) -> None:
    """Equal as multisets.  Rows whose ``open_key`` column is null are only
    counted: their values may legitimately differ between engines."""
    cols, expected = sql_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = df.collect()
    assert len(got) == len(expected), (len(got), len(expected))
    if open_key is not None:
        i = cols.index(open_key)
        got = [r for r in got if r[i] is not None]
        expected = [r for r in expected if r[i] is not None]
    got = canon(got)
    want = canon(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if not same_row(g, w)]
    assert not mismatches, mismatches[:3]
