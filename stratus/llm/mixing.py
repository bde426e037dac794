"""Mix sources to target weights, down to the word.

Every document gets a random key, drawn from a hash, so reruns agree.  Within its source,
documents are taken in the order of their keys until the source's budget is spent; the
document at the cut is taken in part.  A source whose budget exceeds its size starts anew.

The order is kept in ranges of keys: each range is summed up first, so a document's
place needs only its own range and the sum of those before.  A source of any size
is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.words import words
from stratus.session import new_work_dir
from stratus.store import write_parquet

MOST_EPOCHS, RANGE_ROWS = 3, 4096


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to one row for each source, with its source_size and weight.

    The sum of all sizes is shared by weight.  No target exceeds ``most_epochs`` times the
    size of its source; what is cut off is shared by weight among the others.  A null weight
    is 0, and such a source gets nothing.

    Sources are filled like vessels of one level per weight, the soonest full first.
    Before each one the level is what is left over the weight that is left; it rises
    as long as sources fill up, so its maximum is the final one.
    """
    most = F.col("source_size") * F.lit(most_epochs)
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    everywhere = Window.partitionBy(F.lit(0))
    before = everywhere.orderBy(F.when(weight > 0, most / weight).otherwise(F.lit(float("inf"))), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    left = lambda value: F.sum(value).over(everywhere) - F.coalesce(F.sum(value).over(before), F.lit(0))
    room = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(most).over(before), F.lit(0))
    level = F.when(weight > 0, F.greatest(room, F.lit(0)) / left(weight))
    return (sources.withColumn("_level", level)
            .withColumn("target", F.least(most.cast("double"), F.coalesce(F.max("_level").over(everywhere), F.lit(0.0)) * weight))
            .drop("_level"))


def mix_sources(documents: DataFrame, weights: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """doc_id, source, size, source_size, target and taken of every row.

    size and taken count words; taken includes repeats, and adds up to the rounded target of
    each source.  ``weights`` has one row for each source, with source and weight; a source it
    lacks gets nothing.  Null is a source like any other; null texts have no words.
    Repeated rows count each, and get the same key.
    """
    folder = new_work_dir(documents.sparkSession, "mixing")
    sized = write_parquet(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                           F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11).alias("key")), f"{folder}/sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    weighed = totals.join(weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source")), "left")
    sources = write_parquet(source_targets(weighed.drop("_source"), most_epochs), f"{folder}/sources")

    share = F.col("key") / F.lit(float(1 << 53))
    keyed = (sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("range", F.floor(share * F.ceil(F.col("rows") / RANGE_ROWS))).drop("_source", "weight", "rows"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = write_parquet(keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
                           .select(F.col("source").alias("_source"), F.col("range").alias("_range"),
                                   F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")), f"{folder}/ranges")
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (keyed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range"))))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - epochs * F.col("source_size") - F.col("offset") - F.col("inside")
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long").alias("taken"))


def mixed_texts(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """doc_id, epoch and text: a row each time that the mix takes a document.

    The text at a source's cut keeps its first words, joined by one space.  ``mix`` is what
    ``mix_sources`` returned; doc_id must be unique, and null ones are left out.
    """
    taken = mix.where("taken > 0").select("doc_id", "size", "taken")
    each = F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")))).alias("epoch")
    here = F.least("size", F.col("taken") - F.col("epoch") * F.col("size")).cast("int")
    return (documents.select("doc_id", "text").join(taken, "doc_id").select("doc_id", "text", "size", "taken", each)
            .select("doc_id", F.col("epoch").cast("long").alias("epoch"), F.when(here == F.col("size"), F.col("text")).otherwise(
                F.array_join(F.slice(words(F.col("text")), 1, here), " ")).alias("text")))
