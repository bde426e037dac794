"""A feed of the changes that revisions make to the latest value of every slot.

Downstream copies apply the feed instead of reading the fact again: all inserts less all retracts are
each slot's latest values.  The last known revision of every slot is kept by slot date, so
a batch reads and writes only the dates that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus import store
from stratus.contract import FACT_COLUMNS, RAW_TYPES
from stratus.operators.dated import DatedTable
from stratus.plans.models import stage_columns

SLOT = ["city_id", "dt_utc"]
REVISION = ["ingested_at", "source_file_name"]
VALUES = [c for c in FACT_COLUMNS if c not in ("city_id", "ingested_at")]


def revisions(raw: DataFrame) -> DataFrame:
    """Raw rows of known slots as revisions: slot, place in time and the typed fact values, ``now``."""
    known = raw.where("city_id is not null and dt is not null")
    return stage_columns(known, keep_file=True).select(*SLOT, *REVISION, F.struct(*VALUES).alias("now"))


def follow(new: DataFrame, last: DataFrame) -> DataFrame:
    """The revisions that change a slot, with the values ``before``, and each slot's newest one.

    ``last`` holds the newest revision of earlier batches with its slot's ``change_no``.  Revisions equal in time
    and file are one; those older than the last known one come too late to change anything."""
    by_slot = Window.partitionBy(*SLOT)
    # The values come last in the order, so a repeated run settles differing copies in the same way.
    in_time = by_slot.orderBy(*[F.col(c).asc_nulls_first() for c in REVISION], F.col("change_no").desc_nulls_last(), "now")
    revision = F.struct(*REVISION)
    return (
        new.withColumn("change_no", F.lit(None).cast("long")).unionByName(last)
        .select("*", F.max("change_no").over(by_slot).alias("_known"), F.max("change_no").over(in_time).alias("_reached"),
                F.lag(revision).over(in_time).eqNullSafe(revision).alias("_copy"))
        .where("(_known is null or _reached is not null) and not _copy")
        .withColumn("before", F.lag("now").over(in_time))
        .withColumn("changed", F.col("change_no").isNull() & ~F.col("before").eqNullSafe(F.col("now")))
        .withColumn("newest", F.lead(F.lit(True)).over(in_time).isNull())
        .withColumn("change_no", F.coalesce("_known", F.lit(0)) + F.sum(F.col("changed").cast("long")).over(in_time))
        .where("changed or newest").drop("_known", "_reached", "_copy")
    )


def as_feed(followed: DataFrame) -> DataFrame:
    """One row for each retracted and each inserted value."""
    entry = lambda op, values: F.struct(F.lit(op).alias("op"), F.col(values).alias("values"))
    entries = F.filter(F.array(entry("retract", "before"), entry("insert", "now")), lambda e: e["values"].isNotNull())
    return (followed.where("changed").select(*SLOT, "change_no", F.col("ingested_at").alias("changed_at"), F.explode(entries).alias("e"))
            .select(*SLOT, "change_no", "e.op", "changed_at", "e.values.*"))


class ChangeFeed:
    """The feed below ``path``, written by numbered batches that arrive in the order of ingest.

    A batch writes its part of the feed before the log counts it.  One that is repeated after a crash writes the same part
    again, or nothing if it was counted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        nothing = revisions(spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in RAW_TYPES)))
        self.empty = nothing.withColumn("change_no", F.lit(None).cast("long"))
        self.last = DatedTable(spark, f"{path}/last", F.to_date("dt_utc"), schema=self.empty.schema)

    def apply(self, batch: int, raw: DataFrame) -> None:
        """Add what a batch of raw rows changes, unless the feed has this batch."""
        done = self.last.log()["note"]
        if done is not None and batch <= done:
            return
        new = revisions(raw)
        dates = self.last.dates_of(new)
        followed = store.write_parquet(follow(new, self.last.rows(dates)), f"{self.path}/followed/{batch}")
        store.write_parquet(as_feed(followed), f"{self.path}/feed/batch={batch}")
        self.last.replace(followed.where("newest").select(*self.empty.columns), dates, batch)

    def read(self) -> DataFrame:
        """All changes of the batches that count."""
        done = self.last.log()["note"]
        schema = as_feed(follow(self.empty.drop("change_no"), self.empty)).schema
        if done is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema.add("batch", "long")).parquet(f"{self.path}/feed").where(F.col("batch") <= done).drop("batch")
