"""Stable shards by jump consistent hashing.

A key's shard depends on the key and the number of shards alone.  When a shard
is appended, the keys that move all move into it; no table of the ring is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key`` from 0 to ``shards`` - 1; a null key has one too.

    A key visits ever higher shards, each drawn from a hash of the key and the
    shard before; the last one below ``shards`` is its own.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1
        after = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / draw))
        return F.when(state["next"] < shards,
                      F.struct(state["next"].alias("at"), after.alias("next"))).otherwise(state)

    def walk(state: Column, jumps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), state, jump)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    end = walk(start, min(shards, _JUMPS))
    if shards > _JUMPS:  # about ln(shards) jumps are needed; the rare longer walks go on
        end = F.aggregate(F.array(end), start, lambda _, s: F.when(s["next"] < shards, walk(s, shards)).otherwise(s))
    return end["at"].cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int, chunks: int = 256) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Every shard is numbered in ``chunks`` parts at once, each offset by the
    sizes of those before it, so no task holds a whole shard.  Rows of equal
    key follow each other in the order of their other columns' hash.
    """
    part = F.pmod(F.xxhash64(F.col(key)), F.lit(chunks)).cast("int")
    sizes = (rows.select(jump_shard(F.col(key), shards).alias("shard"), part.alias("_part"))
             .groupBy("shard", "_part").count())
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    order = Window.partitionBy("shard", "_part").orderBy(F.col(key), F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]))
    placed = (rows.withColumns({"shard": jump_shard(F.col(key), shards), "_part": part})
              .withColumn("_row", F.row_number().over(order) - 1))
    # At most shards * chunks rows, whatever the size of the data.
    small = F.broadcast(offsets) if shards * chunks <= 100_000 else offsets
    return (placed.join(small, ["shard", "_part"])
            .withColumn("slot", (F.col("_offset") + F.col("_row")).cast("long"))
            .drop("_part", "_offset", "_row"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows with a shard to one folder each, in as many files as they need."""
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Place documents by doc_id; only ids, sizes and checksums are shuffled."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
