"""Benchmark items inside documents, by size-partitioned MinHash containment.

An item is the set of its five-word shingles; one of fewer words is a single
shorter shingle, and is looked for among the runs of as many words.  Items are partitioned by the size
of that set, and each partition keeps as many smallest hashes of an item as
make sure that any document with the wanted share of its shingles has at least one
of them: so short items are found in texts of any length, none is missed by
chance.  Documents that meet an item's hashes are then compared with it exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.words import window_hashes
from stratus.session import new_work_dir
from stratus.store import write_parquet

SHINGLE_WORDS, CONTAINMENT = 5, 0.8


def _plain(text: Column) -> Column:
    """Lower-case letters and digits, one space between words and at both ends."""
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))


def _hashed(rows: DataFrame, *keep: str) -> DataFrame:
    """Rows that have a word, with hashes of their words."""
    return (rows.select(*keep, _plain(F.col("text")).alias("plain")).where(F.length("plain") > 2)
            .withColumn("hashes", F.transform(F.split(F.btrim("plain"), " "), lambda w: F.xxhash64(w))))


def _shingle_at(place: Column, words: int = SHINGLE_WORDS) -> Column:
    """Texts shorter than a shingle are one: missing words don't change a hash."""
    return F.xxhash64(*[F.get("hashes", place + k) for k in range(words)])


def _document_shingles(documents: DataFrame, items: DataFrame) -> DataFrame:
    """text_hash and hash of all shingles, and of all runs as long as one of the shorter items."""
    hashed = _hashed(documents.select("text", F.xxhash64("text").alias("text_hash")), "text_hash")
    found = hashed.select("text_hash", "hashes", _places().alias("at")).select("text_hash", _shingle_at(F.col("at")).alias("hash"))
    lengths = _hashed(items, "item_id").select(F.size("hashes").alias("words")).where(F.col("words") < SHINGLE_WORDS).distinct()
    for words, in lengths.collect():
        runs = hashed.where(F.size("hashes") >= words).select(
            "text_hash", "hashes", F.explode(F.sequence(F.lit(0), F.size("hashes") - words)).alias("at"))
        found = found.union(runs.select("text_hash", _shingle_at(F.col("at"), words)))
    return found


def _places() -> Column:
    return F.explode(F.sequence(F.lit(0), F.greatest(F.size("hashes") - SHINGLE_WORDS, F.lit(0))))


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """item_id and the smallest shingle hashes of each item.

    Items of 2**c to 2**(c+1) - 1 shingles form a partition.  A document with
    ``containment`` of n shingles lacks at most n minus that many, so one hash
    more than the largest n of the partition can lack is enough.
    """
    shingles = _hashed(items, "item_id").select("item_id", "hashes", _places().alias("at")).select(
        "item_id", _shingle_at(F.col("at")).alias("hash"))
    sets = shingles.groupBy("item_id").agg(F.sort_array(F.collect_set("hash")).alias("hashes"))
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("hashes"))) + 1) - 1
    lacking = largest - F.ceil(largest * F.lit(containment) - 1e-9)
    return sets.select("item_id", F.explode(F.slice("hashes", F.lit(1), (lacking + 1).cast("int"))).alias("hash"))


def find_contamination(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, item_id, shared and item_shingles of every document that holds
    ``containment`` or more of an item's distinct shingles.

    Case, punctuation and white space don't count.  Null or wordless texts match
    nothing.  Rows of one item_id must be copies; repeated rows change nothing.  Candidates are told
    apart by their text, so documents may share a doc_id or have none; of texts with one id, the
    one that shares most counts.
    The sketches and the candidate pairs are written to the shared folder, so
    Spark knows their size when it chooses how to join them.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "contamination")
    sketches = write_parquet(item_sketches(items, containment), f"{folder}/sketches")
    hits = _document_shingles(documents, items).join(sketches, "hash")
    pairs = write_parquet(hits.select("text_hash", "item_id").distinct(), f"{folder}/pairs")

    texts = items.select("item_id", _plain(F.col("text")).alias("plain")).dropDuplicates(["item_id"])
    item_words = F.split(F.btrim("plain"), " ")
    shingles = texts.select("item_id", item_words.alias("words")).select("item_id", F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1))),
        lambda at: F.concat(F.lit(" "), F.array_join(F.slice("words", at, SHINGLE_WORDS), " "), F.lit(" ")))).alias("shingles"))
    plain = (documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(pairs, "text_hash")
             .select("doc_id", "item_id", _plain(F.col("text")).alias("plain")))
    # The text is an argument of the filter, so it is made plain once, not for each shingle.
    shared = F.transform(F.array("plain"), lambda text: F.size(F.filter("shingles", lambda shingle: F.contains(text, shingle))))[0]
    return (plain.join(shingles, "item_id").groupBy("doc_id", "item_id")
            .agg(F.max(shared).cast("long").alias("shared"), F.max(F.size("shingles")).cast("long").alias("item_shingles"))
            .where(F.col("shared") >= F.lit(containment) * F.col("item_shingles") - 1e-9))
