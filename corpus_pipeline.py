"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept.  Its result is written
to the shared folder and read back, so a lost executor never costs more than
the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import contamination, credentials, language, near_duplicates, packing
from stratus.session import new_work_dir, read_table
from stratus.store import write_parquet

#: The belief in another language from which a label counts as wrong.
CLEARLY = 0.99


def _keyed(docs: DataFrame, job: str) -> DataFrame:
    """Documents with a ``row`` of their own, as ids may be null or repeated.
    They are written, so a row keeps its number however often it is read."""
    return write_parquet(docs.withColumn("row", F.monotonically_increasing_id()), new_work_dir(docs.sparkSession, job))


def _by_row(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("row").alias("doc_id"), "text")


def _without(keyed: DataFrame, rows: DataFrame, job: str) -> DataFrame:
    """Documents whose row is not listed.  The list is written first, so Spark
    knows its size and can spare the documents a shuffle."""
    listed = write_parquet(rows.select("row").distinct(), new_work_dir(keyed.sparkSession, job))
    return keyed.join(listed, "row", "left_anti").drop("row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language, null or without a letter, and those whose text is
    clearly in another language than their label says: they would spoil every selection by
    language.  Unlabelled ones stay; without any label there is no language to tell."""
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict(F.col("text"), model, spark)
    mislabelled = (found["lang_pred"] != F.col("lang")) & (found["score"] >= CLEARLY)
    return docs.where((found["lang_pred"] != language.UNKNOWN) & ~F.coalesce(mislabelled, F.lit(False)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that of smallest id, and
    of several with that id the first.  One without an id is kept only if none has one."""
    keyed = _keyed(docs, "near_duplicates")
    groups = near_duplicates.near_duplicates(_by_row(keyed)).select(F.col("doc_id").alias("row"), "component_id")
    shared = write_parquet(groups.join(groups.groupBy("component_id").count().where("count > 1"), "component_id"),
                           new_work_dir(spark, "near_duplicates"))
    named = shared.join(keyed.select("row", "doc_id"), "row")
    kept = named.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))["row"].alias("row"))
    return _without(keyed, shared.join(kept, "row", "left_anti"), "near_duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    keyed = _keyed(docs, "leaks")
    leaks = contamination.find_contamination(_by_row(keyed), read_table(spark, sf_dir, "benchmark"))
    return _without(keyed, leaks.withColumnRenamed("doc_id", "row"), "leaks")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; no document is dropped."""
    return credentials.mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all that is left in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; return the last result."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
