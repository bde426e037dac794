"""Type 2 histories of the cities beyond the daily snapshot: stepwise, and true to late observations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus import store
from stratus.operators import history as hist
from stratus.plans.models import city_history_replay

KEY, ATTRIBUTES = "city_id", ["city_name", "city_population"]
VERSION = [KEY, *ATTRIBUTES, "valid_from", "valid_to"]
_HISTORY = "city_id bigint, city_name string, city_population bigint, scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz"


# ---- one snapshot a day ----------------------------------------------------------

def stepwise_histories(raw: DataFrame, root: str) -> DataFrame:
    """The history after each ingest day, as the daily snapshot builds it from an empty one.

    Every day's history is stored before the next day begins.  The newest row of each city and day
    is found once, so a day's snapshot reads a row a day, not the raw table.  Returns all
    histories with the ``snapshot_at`` they belong to."""
    spark = raw.sparkSession
    day = F.to_date("ingested_at")
    timed = raw.where("ingested_at is not null")
    newest = F.struct("ingested_at", "dt", "source_file_name", F.trim("city_name").alias("city_name"), "city_population")
    rows = store.write_parquet(timed.where("city_id is not null").groupBy(KEY, day.alias("day")).agg(F.max(newest).alias("newest")),
                               f"{root}/newest")
    times = sorted(at for _, at in timed.groupBy(day).agg(F.max("ingested_at")).collect())  # bounded by the calendar
    history, steps = spark.createDataFrame([], _HISTORY), []
    for number, at in enumerate(times):
        source = rows.where(F.col("day") <= F.lit(at.date())).groupBy(KEY).agg(F.max("newest").alias("newest"))
        history = store.write_parquet(hist.snapshot(history, source.select(KEY, "newest.city_name", "newest.city_population"), KEY, ATTRIBUTES, at),
                                      f"{root}/days/{number}")
        steps.append(history.withColumn("snapshot_at", F.lit(at).cast("timestamp_ntz")))
    return reduce(DataFrame.unionByName, steps, spark.createDataFrame([], f"{_HISTORY}, snapshot_at timestamp_ntz"))


def histories_as_of(history: DataFrame, days: DataFrame) -> DataFrame:
    """The versions of a history that each ``snapshot_at`` of ``days`` knew, a later end being open."""
    times = F.array(*[F.lit(at).cast("timestamp_ntz") for at, in days.select("snapshot_at").distinct().collect()])  # bounded by the calendar
    return (history.select(*VERSION, F.explode(times.cast("array<timestamp_ntz>")).alias("snapshot_at"))
            .where(F.col("valid_from") <= F.col("snapshot_at"))
            .withColumn("valid_to", F.when(F.col("valid_to") <= F.col("snapshot_at"), F.col("valid_to"))))


def compare_histories(stepwise: DataFrame, replayed: DataFrame) -> DataFrame:
    """Per ``snapshot_at``, what the stepwise history did and how many versions only one of both has.

    Versions are compared as a multiset over all their values, nulls being equal."""
    both = stepwise.select("snapshot_at", *VERSION, F.lit(1).alias("side")).unionByName(
        replayed.select("snapshot_at", *VERSION, F.lit(-1).alias("side")))
    counts = both.groupBy("snapshot_at", *VERSION).agg(F.sum("side").alias("more"), F.count_if(F.col("side") == 1).alias("n"))
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")
    return counts.groupBy("snapshot_at").agg(
        count(F.col("valid_from") == F.col("snapshot_at")).alias("opened"), count(F.col("valid_to") == F.col("snapshot_at")).alias("closed"),
        count(F.col("valid_to").isNull()).alias("open_versions"), F.sum(F.abs("more")).cast("long").alias("differences"))


def replay_equivalence(raw: DataFrame, root: str) -> DataFrame:
    """A row for each ingest day: both histories agree if ``differences`` is 0."""
    timed = raw.where("ingested_at is not null")
    days = store.write_parquet(timed.groupBy(F.to_date("ingested_at").alias("ingest_date")).agg(F.max("ingested_at").alias("snapshot_at")),
                               f"{root}/dates")
    replayed = store.write_parquet(city_history_replay(raw), f"{root}/replayed")
    found = compare_histories(stepwise_histories(raw, root), histories_as_of(replayed, days))
    none = {name: 0 for name in ("opened", "closed", "open_versions", "differences")}
    return days.join(found, "snapshot_at", "left").fillna(none).select("ingest_date", "snapshot_at", *none)


# ---- observations that arrive late -------------------------------------------------

def observations(raw: DataFrame) -> DataFrame:
    """What each forecast file said of a city: one row for each city and file time."""
    return (raw.where("city_id is not null and source_file_ts is not null").groupBy(KEY, "source_file_ts")
            .agg(F.max(F.struct("dt", F.trim("city_name").alias("city_name"), "city_population")).alias("newest")))


def apply_observations(new: DataFrame, root: str) -> DataFrame:
    """Add observations, late ones too, to those stored below ``root``; return the corrected history.

    A late one that differs cuts the version it falls into, up to the next observation, so these are
    kept, not only the versions.  Both are published as new versions of their tables.  Applying the
    same again, or in another order, gives the same history."""
    spark = new.sparkSession
    stored = store.read_current(spark, root, "observations")
    every = new if stored is None else stored.unionByName(new).groupBy(KEY, "source_file_ts").agg(F.max("newest").alias("newest"))
    path, every = store.stage_version(every, root, "observations")
    states = every.select(KEY, "newest.city_name", "newest.city_population", "source_file_ts")
    history_path, history = store.stage_version(hist.replay(states, KEY, ATTRIBUTES, at="source_file_ts"), root, "late_city_history")
    store.publish(spark, root, "observations", path)
    store.publish(spark, root, "late_city_history", history_path)
    return history
