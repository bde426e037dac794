"""Column functions on small rows built here, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.functions.bands import precip_type, temp_category, wind_category
from stratus.functions.numbers import pin_double, pin_long


def test_number_pinning(spark):
    rows = [("10000.0",), ("01d",), ("n/a",), ("2.5",), ("3.5",), (" 42 ",), ("1e3",), ("NaN",),
            ("",), (None,), ("-7",), ("12345678901234",)]
    df = spark.createDataFrame(rows, "s string")
    got = [tuple(r) for r in df.select(pin_long(F.col("s")), pin_double(F.col("s"))).collect()]
    assert got == [
        (10000, 10000.0), (None, None), (None, None), (2, 2.5), (4, 3.5), (42, 42.0),
        (1000, 1000.0), (None, None), (None, None), (None, None), (-7, -7.0),
        (12345678901234, 12345678901234.0),
    ]


def test_band_edges_and_nulls(spark):
    df = spark.createDataFrame(
        [(31.99, 4.99, None, None), (32.0, 5.0, 0.1, None), (54.99, -3.0, None, 0.2),
         (85.0, 40.0, 0.3, 0.4), (None, None, 0.0, 0.0)],
        "t double, w double, r double, s double")
    got = [tuple(r) for r in df.select(temp_category(F.col("t")), wind_category(F.col("w")),
                                       precip_type(F.col("r"), F.col("s"))).collect()]
    assert got == [("freezing", "calm", "none"), ("cold", "light", "rain"), ("cold", "calm", "snow"),
                   ("hot", "storm", "rain_and_snow"), ("hot", "storm", "none")]
