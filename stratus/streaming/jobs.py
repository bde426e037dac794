"""Structured Streaming forms of ingest, transform, upsert and the rollups.

Every stream reads its table as a file source, keeps its progress in a
checkpoint folder, and writes with ``foreachBatch`` in an idempotent way (the
batch id or the file identity names what a batch writes), so a replayed batch
after a restart changes nothing.  ``trigger(availableNow=True)`` processes all
available input and stops.  No watermark is used: a revision is never too
late to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import store
from stratus.contract import DAILY_COLUMNS, FACT_COLUMNS, RAW_COLUMNS, RAW_TYPES
from stratus.operators import incremental as inc
from stratus.operators.changes import ChangeFeed
from stratus.operators.merge import among
from stratus.operators.rollup import daily_rollup
from stratus.plans.models import local_slot
from stratus.sources import flatfiles as ff
from stratus.sources import payloads as pl


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table of the data folder read as a stream of its Parquet files."""
    folder = data_dir.rstrip("/")
    table = f"{folder}/{name}.parquet"
    schema = spark.read.parquet(table).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if store.is_dir(spark, table):
        return reader.parquet(table)
    # A table stored as one file: stream its folder, keeping only that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_until_done(stream: DataFrame, checkpoint: str, batch_fn) -> None:
    """Process everything available through ``batch_fn`` and stop."""
    q = (stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ---- ingest of landed files ------------------------------------------------------

def ingest_landed_batch(out: str):
    """Batch writer for landed-file versions (path, etag and time).  A batch writes the rows of accepted files,
    the rejected files with their first problem and the versions it took, each to a folder of its own number.
    Versions that earlier batches took are left out, so a replayed batch writes the same again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("file_key", F.sha1(F.concat_ws(
            "|", "path", "etag", F.col("modified_at").cast("string"))))
        once = keyed.groupBy("file_key").agg(F.min("file_id").alias("file_id"))
        if store.exists(batch.sparkSession, f"{out}/versions"):
            taken = batch.sparkSession.read.schema("file_key string, batch bigint").parquet(f"{out}/versions")
            once = once.join(taken.where(F.col("batch") < batch_id), "file_key", "left_anti")
        once = store.write_parquet(once, f"{out}/versions/batch={batch_id}")
        parsed = ff.parse_strict(batch.join(once.select("file_id"), "file_id", "left_semi"))
        store.write_parquet(ff.typed_rows(parsed), f"{out}/raw/batch={batch_id}")
        store.write_parquet(ff.rejected_files(parsed), f"{out}/quarantine/batch={batch_id}")
    return write


def stream_ingest(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    run_until_done(table_stream(spark, data_dir, "landed_files"), f"{work}/checkpoint",
                   ingest_landed_batch(work))
    schema = ", ".join(f"{c} {t}" for c, t in [*RAW_TYPES, ("path", "string")])
    if not store.exists(spark, f"{work}/raw"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{work}/raw").select(*RAW_COLUMNS, "path")


# ---- documents -------------------------------------------------------------------

def transform_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (pl.transform_payloads(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{out}/rows"))
        (pl.rejected_documents(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{out}/quarantine"))
    return write


def stream_transform_payloads(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    run_until_done(table_stream(spark, data_dir, "forecast_payloads"), f"{work}/checkpoint",
                   transform_batch(work))
    return spark.read.parquet(f"{work}/rows").drop("batch_id")


# ---- upsert and the daily rollup ------------------------------------------------------

def upsert_batch(state: str, daily: str | None = None):
    """Fold a batch of raw revisions into the stored winners (see ``incremental``); with ``daily``,
    recompute the daily rows of every forecast date that the touched winners had before or have now,
    so replaced revisions stop counting.  A replayed batch leaves the winners alone and writes
    the same daily rows again, in case they were not written the first time."""
    def write(batch: DataFrame, batch_id: int) -> None:
        latest = inc.LatestRevisions(batch.sparkSession, state)
        latest.apply(batch_id, batch)
        if not daily:
            return
        dates = [day for day, in latest.last_change().select(F.to_date(local_slot(F.col("dt_txt")))).distinct().collect()]
        if dates:
            winners = latest.staged().withColumn("_day", F.to_date("local_dt")).where(among("_day", dates)).drop("_day")
            # A row without values per date, so a date that lost all its slots is overwritten too.
            marks = batch.sparkSession.createDataFrame([(day,) for day in dates], "forecast_date date")
            (daily_rollup(winners).unionByName(marks, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("forecast_date").parquet(daily))
    return write


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """The daily rows that ``upsert_batch`` keeps, without its marks."""
    return spark.read.parquet(path).where("forecast_periods is not null").select(*DAILY_COLUMNS)


def stream_upsert(spark: SparkSession, data_dir: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    state = f"{work}/target"
    run_until_done(table_stream(spark, data_dir, "forecast_raw", files_per_batch), f"{work}/checkpoint",
                   upsert_batch(state))
    return inc.LatestRevisions(spark, state).staged().select(*FACT_COLUMNS, "source_file_name")


def stream_daily_rollup(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    state, daily = f"{work}/target", f"{work}/daily"
    run_until_done(table_stream(spark, data_dir, "forecast_raw"), f"{work}/checkpoint",
                   upsert_batch(state, daily))
    return read_daily(spark, daily)


def stream_fact_changes(spark: SparkSession, data_dir: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed of changes to the forecast fact.  Split into batches, the files must come in order of ingest."""
    feed = ChangeFeed(spark, f"{work}/changes")
    run_until_done(table_stream(spark, data_dir, "forecast_raw", files_per_batch), f"{work}/checkpoint",
                   lambda batch, batch_id: feed.apply(batch_id, batch))
    return feed.read()


# ---- run volumes -----------------------------------------------------------------

def stream_run_volumes(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Per-run counts as a stateful streaming aggregation; the state store in
    the checkpoint carries counts across restarts without double counting."""
    counts = (table_stream(spark, data_dir, "forecast_raw")
              .filter(F.col("dag_run_id").isNotNull())
              .groupBy("dag_run_id")
              .agg(F.count(F.lit(1)).alias("rows"), F.min("ingested_at").alias("first_ingested_at")))
    out = f"{work}/run_volumes"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (counts.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out)
