"""Profiles of how the raw table re-forecasts its slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.contract import CONTRACT_COLUMNS

# Relative standard deviation for sketches: two standard deviations stay
# within 2% of the exact count.
SKETCH_RSD = 0.008
# Sketches of sets keep 2 to the power of so many values.
SKETCH_BITS = 14


def overlap_profile(raw: DataFrame) -> DataFrame:
    """rows, files, slots (distinct city and slot, null city one value),
    reforecasts (rows - slots) and identical (rows - distinct contract rows)."""
    # Contract rows are deduplicated once; what is left is counted by slot.
    distinct = raw.groupBy(*CONTRACT_COLUMNS).agg(F.count("*").alias("n"))
    slots = distinct.groupBy("city_id", "dt").agg(F.sum("n").alias("rows"), F.count("*").alias("distinct"))
    files = raw.agg(F.count_distinct("source_file_name").alias("files"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    both = slots.select("rows", "distinct", F.lit(1).alias("slots")).unionByName(files, allowMissingColumns=True)
    agg = both.agg(total("rows").alias("rows"), total("files").alias("files"), total("slots").cast("long").alias("slots"), total("distinct").alias("_distinct"))
    return agg.select(
        "rows", "files", "slots",
        (F.col("rows") - F.col("slots")).alias("reforecasts"),
        (F.col("rows") - F.col("_distinct")).alias("identical"),
    )


def run_summaries(raw: DataFrame) -> DataFrame:
    """dag_run_id and a sketch of the slots of each run, some 100 KB at most."""
    part = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("null"))
    return (raw.where("dag_run_id is not null").groupBy("dag_run_id")
            .agg(F.theta_sketch_agg(F.concat(part("city_id"), F.lit(" "), part("dt")), SKETCH_BITS).alias("slots")))


def run_overlap(summaries: DataFrame) -> DataFrame:
    """How many slots each two runs have and share, from their summaries alone.

    Exact up to ``2 ** SKETCH_BITS`` slots; beyond, within 2.5 % of what both have together (three standard deviations).
    The result has a row for each pair, so the runs to compare are chosen by the caller."""
    one, other = (summaries.select(F.col("dag_run_id").alias(f"run_{side}"), F.col("slots").alias(f"_{side}")) for side in "ab")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return one.join(other, F.col("run_a") < F.col("run_b")).select(
        "run_a", "run_b", size("_a").alias("slots_a"), size("_b").alias("slots_b"), size(F.theta_intersection("_a", "_b")).alias("shared_slots"))


def approx_overlap_profile(raw: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """The overlap profile with HyperLogLog++ distinct counts: one pass, no
    shuffle of distinct values, so it suits tables too large to deduplicate."""
    row_hash = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in CONTRACT_COLUMNS],
                          *[F.col(c).isNull() for c in CONTRACT_COLUMNS])
    agg = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("source_file_name", rsd).alias("files"),
        F.approx_count_distinct(F.xxhash64(F.col("city_id"), F.col("city_id").isNull(), F.col("dt")), rsd)
        .alias("slots"),
        F.approx_count_distinct(row_hash, rsd).alias("_distinct"),
    )
    return agg.select(
        "rows", "files", "slots",
        F.greatest(F.col("rows") - F.col("slots"), F.lit(0)).alias("reforecasts"),
        F.greatest(F.col("rows") - F.col("_distinct"), F.lit(0)).alias("identical"),
    )


def revision_history(raw: DataFrame) -> DataFrame:
    """Every raw row of a non-null city numbered within its slot in ingest
    order (null ingest first, then file name), with the slot's row count."""
    slot = Window.partitionBy("city_id", "dt")
    order = slot.orderBy(F.col("ingested_at").asc_nulls_first(), F.col("source_file_name").asc_nulls_first())
    return (raw.filter(F.col("city_id").isNotNull())
            .select("city_id", F.timestamp_seconds("dt").alias("dt_utc"),
                    F.row_number().over(order).cast("long").alias("revision"),
                    F.count(F.lit(1)).over(slot).alias("revisions"),
                    "ingested_at", "source_file_name", "main_temp", "main_humidity",
                    F.trim("weather_main").alias("weather_main")))


def revision_spread(raw: DataFrame) -> DataFrame:
    """Per city and lead day, how far revisions lay from the slot's kept value.

    The kept value is found in the same window that ranks the slot's rows, so
    raw is shuffled once and never joined back to the staged table."""
    slot = Window.partitionBy("city_id", "dt")
    newest = slot.orderBy(F.col("ingested_at").desc_nulls_last(),
                          F.col("source_file_name").desc_nulls_last())
    final = F.first(F.col("main_temp").cast("decimal(18,2)")).over(newest).cast("double")
    lead = F.floor((F.col("dt") - F.unix_seconds(F.col("ingested_at").cast("timestamp"))) / 86400)
    rows = (raw.filter(F.col("city_id").isNotNull())
            .select("city_id", "dt", "ingested_at", "main_temp", "source_file_name",
                    final.alias("_final"))
            .filter(F.col("ingested_at").isNotNull() & F.col("main_temp").isNotNull()
                    & F.col("_final").isNotNull())
            .withColumn("lead_days", lead.cast("long"))
            .filter(F.col("lead_days") >= 0)
            .withColumn("_diff", F.abs(F.col("main_temp") - F.col("_final"))))
    return rows.groupBy("city_id", "lead_days").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.avg("_diff").cast("double").alias("mean_abs_diff"),
        F.max("_diff").cast("double").alias("max_abs_diff"))
