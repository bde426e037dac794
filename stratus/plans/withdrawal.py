"""Take back what was loaded during a faulty period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus import store
from stratus.operators.dated import DatedTable
from stratus.plans import models as m


def ingested_in(start: dt.datetime, end: dt.datetime) -> Column:
    """Whether a row was ingested from ``start`` until before ``end``; false without a time."""
    at = F.col("ingested_at")
    return F.coalesce((at >= F.lit(start).cast("timestamp_ntz")) & (at < F.lit(end).cast("timestamp_ntz")), F.lit(False))


def lost_revisions(raw: DataFrame, faulty: Column) -> DataFrame:
    """Slots whose latest revision is ``faulty``, with the latest of the others, ``rest``, if there is one.

    One aggregation over four columns finds both, so no revision is sorted or shuffled for it."""
    revision = F.struct("ingested_at", "source_file_name", faulty.alias("faulty"))
    return (raw.groupBy(*m.SLOT_KEY)
            .agg(F.max(revision).alias("was"), F.max(F.when(~faulty, revision)).alias("rest"), F.count_if(faulty).alias("withdrawn_rows"))
            .where("was.faulty"))


def withdraw_loads(raw: DatedTable, fact: DatedTable, start: dt.datetime, end: dt.datetime, work: str) -> DataFrame:
    """Remove the rows ingested in a period from ``raw`` (kept by ingest date) and mend ``fact`` (by slot date):
    each slot falls back to its latest remaining revision or goes.  Returns what became of every slot that lost its latest.

    Only dates that had such rows are written.  The fact is mended first and takes no row twice, so a run that was cut off
    can be repeated; after a whole one nothing is left to withdraw."""
    faulty = ingested_in(start, end)
    lost = store.write_parquet(lost_revisions(raw.rows(), faulty), f"{work}/lost")

    slots = lost.where("rest is not null").select(*[F.col(c).alias(f"_{c}") for c in m.SLOT_KEY])
    same = lambda left, right, columns: [F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in columns]
    left = raw.rows().where(~faulty).join(slots, same("", "_", m.SLOT_KEY), "left_semi")
    restored = store.write_parquet(m.fact_rows(m.staged_forecast(left)), f"{work}/restored")
    dates = sorted({*fact.dates_of(fact.rows().where(faulty)), *fact.dates_of(restored)})
    kept = fact.rows(dates).where(~faulty)
    fact.replace(kept.unionByName(restored.alias("r").join(
        kept.alias("k"), same("r.", "k.", ["city_id", "local_dt", "ingested_at"]), "left_anti"), allowMissingColumns=True), dates)

    dates = raw.dates_of(raw.rows().where(faulty))
    raw.replace(raw.rows(dates).where(~faulty), dates)
    return lost.select(
        "city_id", F.timestamp_seconds("dt").alias("dt_utc"), F.col("was.ingested_at").alias("withdrawn_at"),
        F.col("was.source_file_name").alias("withdrawn_file"), "withdrawn_rows",
        F.when(F.col("rest").isNull(), "removed").otherwise("restored").alias("outcome"),
        F.col("rest.ingested_at").alias("restored_at"), F.col("rest.source_file_name").alias("restored_file"))
