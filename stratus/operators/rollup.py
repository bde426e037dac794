"""Daily per-city rollup of forecast slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.contract import DAILY_COLUMNS
from stratus.functions.numbers import hundredths, rounded_mean_2dp

# (output column, input column) for the rounded averages.
AVERAGES = [
    ("temp_avg", "main_temp"),
    ("feels_like_avg", "main_feels_like"),
    ("humidity_avg", "main_humidity"),
    ("wind_speed_avg", "wind_speed"),
    ("clouds_avg", "clouds_all"),
]

GROUP = ["forecast_date", "city_id", "city_name", "city_country"]


def daily_partials(fact: DataFrame, sign: str | None = None) -> DataFrame:
    """Per-row contributions to the daily rollup, as sums that add up.

    Every average is carried as a hundredths sum plus a count of non-null
    values, so partial rollups combine exactly; ``sign`` (a column of +1/-1)
    lets a replaced revision be subtracted again.
    """
    s = F.col(sign) if sign else F.lit(1)
    cols = [F.to_date("local_dt").alias("forecast_date"), "city_id", "city_name", "city_country"]
    for out, src in AVERAGES:
        cols.append((hundredths(F.col(src)) * s).alias(f"{out}__s"))
        cols.append((F.col(src).isNotNull().cast("long") * s).alias(f"{out}__n"))
    cols += [
        (hundredths(F.coalesce("rain_3h", F.lit(0))) * s).alias("total_rain__s"),
        (hundredths(F.coalesce("snow_3h", F.lit(0))) * s).alias("total_snow__s"),
        s.cast("long").alias("forecast_periods"),
        "main_temp_min", "main_temp_max",
    ]
    return fact.select(*cols)


def daily_rollup(fact: DataFrame) -> DataFrame:
    """Per (forecast date, city id, name, country): extremes, exactly rounded
    averages, null-as-zero totals and the row count.  The date is the calendar
    date of ``local_dt`` with no zone applied; null values group together."""
    p = daily_partials(fact)
    aggs = [F.min("main_temp_min").alias("temp_min"), F.max("main_temp_max").alias("temp_max")]
    for out, _ in AVERAGES:
        aggs += [F.sum(f"{out}__s").alias(f"{out}__s"), F.sum(f"{out}__n").alias(f"{out}__n")]
    aggs += [
        F.sum("total_rain__s").alias("total_rain__s"),
        F.sum("total_snow__s").alias("total_snow__s"),
        F.count(F.lit(1)).alias("forecast_periods"),
    ]
    return finish_daily(p.groupBy(*GROUP).agg(*aggs))


def finish_daily(sums: DataFrame) -> DataFrame:
    """Turn summed partials into the daily fact's columns and types."""
    out = {
        "temp_min": F.col("temp_min").cast("decimal(18,2)"),
        "temp_max": F.col("temp_max").cast("decimal(18,2)"),
        "total_rain": (F.col("total_rain__s").cast("decimal(38,0)") / 100).cast("decimal(18,2)"),
        "total_snow": (F.col("total_snow__s").cast("decimal(38,0)") / 100).cast("decimal(18,2)"),
        "forecast_periods": F.col("forecast_periods").cast("long"),
    }
    for name, _ in AVERAGES:
        out[name] = rounded_mean_2dp(f"`{name}__s`", f"`{name}__n`")
    return sums.select(*GROUP, *[out[c].alias(c) for c in DAILY_COLUMNS if c not in GROUP])
