"""The forecast models, each a DataFrame function of its inputs.

raw -> staged -+-> enriched -> current conditions
               +-> city dimension
               +-> forecast fact -> daily fact
               +-> city history
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.contract import (
    CITY_DIMENSION_COLUMNS, COORD_COLUMNS, CURRENT_CONDITIONS_COLUMNS,
    ENRICHED_COLUMNS, FACT_COLUMNS, MEASURE_COLUMNS, STAGED_COLUMNS,
    TRIMMED_COLUMNS,
)
from stratus.functions.bands import precip_type, temp_category, wind_category
from stratus.functions.numbers import hundredths, rounded_mean_2dp
from stratus.operators import history as hist
from stratus.operators.dated import DatedTable
from stratus.operators.dedupe import greatest_first, latest_per_key, newest_first
from stratus.operators.merge import among, high_watermark, merge_upsert, since_watermark
from stratus.operators.nearest import attach_nearest
from stratus.operators.rollup import daily_rollup

SLOT_KEY = ["city_id", "dt"]
SLOT_FORMAT = "yyyy-MM-dd HH:mm:ss"
SLOT_LENGTH = dt.timedelta(hours=3)


def local_slot(dt_txt: Column) -> Column:
    """Slot text read as a naive time, without any zone."""
    return F.try_to_timestamp(dt_txt, F.lit(SLOT_FORMAT)).cast("timestamp_ntz")


def stage_columns(raw: DataFrame, keep_file: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Type and trim raw columns into the staged layout (no deduplication),
    followed by the columns named in ``keep``."""
    exprs: dict[str, Column] = {
        "dt_utc": F.timestamp_seconds("dt"),
        "local_dt": local_slot(F.col("dt_txt")),
        "city_sunrise": F.timestamp_seconds("city_sunrise"),
        "city_sunset": F.timestamp_seconds("city_sunset"),
    }
    for c in MEASURE_COLUMNS:
        exprs[c] = F.col(c).cast("decimal(18,2)")
    for c in COORD_COLUMNS:
        exprs[c] = F.col(c).cast("decimal(9,6)")
    for c in TRIMMED_COLUMNS:
        exprs[c] = F.trim(F.col(c))
    cols = [exprs.get(c, F.col(c)).alias(c) for c in STAGED_COLUMNS if c != "tie_count"]
    if "tie_count" in raw.columns:
        cols.append(F.col("tie_count"))
    if keep_file:
        cols.append(F.col("source_file_name"))
    return raw.select(*cols, *keep)


def latest_revisions(raw: DataFrame) -> DataFrame:
    """One raw row per slot (city_id, dt): newest ingested_at (null oldest),
    then greatest source_file_name, with the count of rows tied on the time."""
    return latest_per_key(
        raw, SLOT_KEY,
        order=[newest_first("ingested_at")],
        tie_breakers=[greatest_first("source_file_name")],
    )


def staged_forecast(raw: DataFrame, keep_file: bool = False) -> DataFrame:
    """Latest revision of every slot, typed and trimmed, with its tie count."""
    return stage_columns(latest_revisions(raw), keep_file=keep_file)


def enriched_forecast(staged: DataFrame) -> DataFrame:
    """Staged rows with temperature, wind and precipitation bands."""
    bands = _bands()
    return staged.select(*[c for c in ENRICHED_COLUMNS if c not in bands], *bands.values())


def _bands() -> dict[str, Column]:
    bands = {"temp_category": temp_category(F.col("main_temp")), "wind_category": wind_category(F.col("wind_speed")),
             "precip_type": precip_type(F.col("rain_3h"), F.col("snow_3h"))}
    return {name: band.alias(name) for name, band in bands.items()}


def city_dimension(staged: DataFrame) -> DataFrame:
    """Each city's attributes from its furthest slot (greatest dt_utc;
    a null one, inside its struct, comes before all others but still counts).

    An aggregate rather than a window: partial aggregation keeps one row per
    city per map task, so even a city holding a third of all rows costs one
    small shuffle."""
    attrs = [c for c in CITY_DIMENSION_COLUMNS if c != "city_id"]
    return (
        staged.groupBy("city_id")
        .agg(F.max_by(F.struct(*attrs), F.struct("dt_utc")).alias("a"))
        .select("city_id", *[F.col(f"a.{c}").alias(c) for c in attrs])
    )


def fact_rows(staged: DataFrame) -> DataFrame:
    """Staged rows projected to the forecast fact's columns."""
    return staged.select(*FACT_COLUMNS)


def forecast_fact_incremental(target: DataFrame | None, staged: DataFrame,
                              lookback: dt.timedelta | None = None) -> DataFrame:
    """Merge staged rows ingested at or after the target's high-water mark
    (moved back by ``lookback``) into the target on (city_id, local_dt).

    Fails on duplicate delta keys; model columns the target lacks are
    appended.  Without a target the fact is all staged rows."""
    mark = high_watermark(target, "ingested_at")
    delta = since_watermark(fact_rows(staged), "ingested_at", mark, lookback)
    if target is None:
        return delta
    return merge_upsert(target, delta, ["city_id", "local_dt"])


def merge_fact_by_date(fact: DatedTable, staged: DataFrame, lookback: dt.timedelta | None = None) -> DataFrame:
    """``forecast_fact_incremental`` into a stored fact: only forecast dates with new rows
    are written.  A slot keeps its date, as its time is part of the key."""
    delta = since_watermark(fact_rows(staged), "ingested_at", high_watermark(fact.rows(), "ingested_at"), lookback)
    dates = fact.dates_of(delta)
    fact.replace(merge_upsert(fact.rows(dates), delta, ["city_id", "local_dt"]), dates)
    return fact.rows()


def daily_fact(fact: DataFrame) -> DataFrame:
    return daily_rollup(fact)


def daily_outlook_archive(raw: DataFrame) -> DataFrame:
    """Each city's daily outlook as it stood at the end of every day it was forecast.

    A revision holds from its ingest date until a later date brings another one of its
    slot, so one window finds all that were ever the latest at the end of a day.  Each
    then counts on the city's issue dates in that span, up to the forecast date."""
    timed = (raw.where(F.col("city_id").isNotNull() & F.col("ingested_at").isNotNull())
             .withColumn("_from", F.to_date("ingested_at")))
    by_slot = Window.partitionBy("city_id", "dt").orderBy("ingested_at", "source_file_name")
    standing = (stage_columns(timed, keep=["dt", "source_file_name", "_from"])
                .select("city_id", F.to_date("local_dt").alias("forecast_date"), "main_temp", "main_temp_min",
                        "main_temp_max", "rain_3h", "snow_3h", "_from", F.lead("_from").over(by_slot).alias("_until"))
                .where(F.col("_until").isNull() | (F.col("_until") > F.col("_from"))))
    issued = timed.groupBy("city_id").agg(F.collect_set("_from").alias("_issued"))  # bounded by the calendar
    counts = lambda day: ((day >= F.col("_from")) & (day <= F.col("forecast_date"))
                          & F.coalesce(day < F.col("_until"), F.lit(True)))
    total = lambda c: (F.sum(hundredths(F.coalesce(c, F.lit(0)))).cast("decimal(38,0)") / 100).cast("decimal(18,2)")
    return (standing.join(issued, "city_id")
            .withColumn("issue_date", F.explode(F.filter("_issued", counts)))
            .groupBy("city_id", "issue_date", "forecast_date")
            .agg(F.min("main_temp_min").alias("temp_min"), F.max("main_temp_max").alias("temp_max"),
                 F.sum(hundredths(F.col("main_temp"))).alias("_sum"), F.count("main_temp").alias("_n"),
                 total("rain_3h").alias("total_rain"), total("snow_3h").alias("total_snow"),
                 F.count(F.lit(1)).alias("forecast_periods"))
            .select("city_id", "issue_date", "forecast_date",
                    F.date_diff("forecast_date", "issue_date").cast("long").alias("lead_days"), "temp_min", "temp_max",
                    rounded_mean_2dp("_sum", "_n").alias("temp_avg"), "total_rain", "total_snow", "forecast_periods"))


def slots_around(raw: DataFrame, as_of: dt.datetime, tolerance: dt.timedelta = dt.timedelta(hours=4)) -> DataFrame:
    """All revisions of the slots that any revision puts within ``tolerance`` of an instant.
    Their few slot times are looked up first and reach the scan as a filter."""
    near = local_slot(F.col("dt_txt")).between(*[F.lit(at).cast("timestamp_ntz") for at in (as_of - tolerance, as_of + tolerance)])
    return raw.where(among("dt", [slot for slot, in raw.where(near).select("dt").distinct().collect()]))


def current_conditions(enriched: DataFrame, as_of: dt.datetime,
                       tolerance: dt.timedelta = dt.timedelta(hours=4)) -> DataFrame:
    """Per city, the slot nearest to ``as_of`` within ``tolerance`` either
    side (ends included); on a tie the earlier slot wins."""
    at = F.lit(as_of).cast("timestamp_ntz")
    lo = F.lit(as_of - tolerance).cast("timestamp_ntz")
    hi = F.lit(as_of + tolerance).cast("timestamp_ntz")
    seconds = F.abs(F.unix_seconds(F.col("local_dt").cast("timestamp"))
                    - F.unix_seconds(at.cast("timestamp")))
    w = Window.partitionBy("city_id").orderBy(seconds, F.col("local_dt"))
    return (
        enriched.filter(F.col("local_dt").between(lo, hi))
        .withColumn("_pick", F.row_number().over(w))
        .filter("_pick = 1")
        .select(*CURRENT_CONDITIONS_COLUMNS)
    )


def forecast_at(events: DataFrame, staged: DataFrame, tolerance: dt.timedelta = dt.timedelta(hours=4)) -> DataFrame:
    """``events``, which have event_time and city_id, with the forecast nearest to their time
    in their city and its bands; nulls where there is none within ``tolerance``."""
    bands, taken = _bands(), ["local_dt", "main_temp", "weather_main"]
    slots = staged.select("city_id", "dt_utc", *taken, *bands.values())
    found = attach_nearest(events, "event_time", slots, "local_dt", "city_id", tolerance, ties=["dt_utc"])
    return found.select(*events.columns, *[f"nearest.{name}" for name in [*taken, *bands]])


def weather_spells(staged: DataFrame) -> DataFrame:
    """Each city's unbroken spells of one temperature, wind or precipitation band.

    A spell ends where the band changes or a slot is missing.  A city has one row for every slot time, so its window
    is bounded by the calendar, however often it was forecast; one sort serves all three bands."""
    in_time = Window.partitionBy("city_id").orderBy("dt_utc")
    bands = _bands()
    fallen = F.coalesce("rain_3h", F.lit(0)) + F.coalesce("snow_3h", F.lit(0))
    slots = (staged.where("city_id is not null and dt_utc is not null")
             .select("city_id", "dt_utc", "main_temp", "wind_speed", fallen.alias("fallen"), *bands.values()))
    joined = F.lag("dt_utc").over(in_time).eqNullSafe(F.col("dt_utc") - SLOT_LENGTH)
    begins = slots.select("*", *[(~(joined & F.lag(name).over(in_time).eqNullSafe(F.col(name)))).cast("long").alias(f"{name}_begins")
                                 for name in bands])
    spell = lambda name: F.struct(F.lit(name).alias("band"), F.col(name).alias("category"), F.sum(f"{name}_begins").over(in_time).alias("number"))
    return (begins.withColumn("spells", F.array(*map(spell, bands)))
            .select("city_id", "dt_utc", "main_temp", "wind_speed", "fallen", F.inline("spells"))
            .groupBy("city_id", "band", "category", "number")
            .agg(F.min("dt_utc").alias("starts_at"), (F.max("dt_utc") + SLOT_LENGTH).alias("ends_at"), F.count("*").alias("slots"),
                 F.min("main_temp").alias("min_temp"), F.max("wind_speed").alias("max_wind"),
                 F.sum("fallen").cast("decimal(18,2)").alias("precipitation"))
            .drop("number"))


def distinct_city_attributes(staged: DataFrame) -> DataFrame:
    return staged.select("city_id", "city_name", "city_population").distinct()


def snapshot_source(staged: DataFrame) -> DataFrame:
    """Per non-null city, name and population from its newest row (latest
    ingested_at, null oldest, then greatest slot)."""
    order = F.struct(F.col("ingested_at").isNotNull(), "ingested_at", "dt_utc")
    return (
        staged.filter(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(F.max_by(F.struct("city_name", "city_population"), order).alias("a"))
        .select("city_id", "a.city_name", "a.city_population")
    )


def city_history_snapshot(history: DataFrame, staged: DataFrame,
                          snapshot_at: dt.datetime) -> DataFrame:
    return hist.snapshot(history, snapshot_source(staged), "city_id",
                         ["city_name", "city_population"], snapshot_at)


def city_history_replay(raw: DataFrame) -> DataFrame:
    """The history that daily snapshots from an empty start would build.

    Snapshot day D sees raw rows ingested up to the day's last ingest, so a
    city's state at D is its newest row on the latest day up to D that has
    rows of it.  States are computed per (city, day) by aggregation and
    collapsed into versions by one window per city."""
    timed = raw.filter(F.col("ingested_at").isNotNull()).withColumn("_day", F.to_date("ingested_at"))
    days = timed.groupBy("_day").agg(F.max("ingested_at").alias("snapshot_at"))
    states = (
        timed.filter(F.col("city_id").isNotNull())
        .groupBy("city_id", "_day")
        .agg(F.max_by(F.struct(F.trim("city_name").alias("city_name"), "city_population"),
                      # Ties past (ingested_at, dt) are settled the same way
                      # every day, so they never open spurious versions.
                      F.struct("ingested_at", "dt", "source_file_name", F.trim("city_name"),
                               "city_population")).alias("a"))
        .join(days, "_day")
        .select("city_id", "a.city_name", "a.city_population", "snapshot_at")
    )
    return hist.replay(states, "city_id", ["city_name", "city_population"])
