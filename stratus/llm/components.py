"""Connected components of links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import new_work_dir
from stratus.store import write_parquet


def _with_least(links: DataFrame) -> DataFrame:
    """Add to each (a, b) the least of a and all b it is linked to."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the least node reachable from it.

    ``links`` has integer columns a and b, in either direction; rows with a
    null and links of a node to itself are ignored, and nodes without links
    don't appear.  Every round hangs each node's larger neighbours, then its
    smaller ones, below the least of them, until only stars are left.  The rounds
    grow with the logarithm of the longest path.  Each is written to the shared
    folder, so a lost executor costs one round at most.
    """
    folder = new_work_dir(links.sparkSession, "components")
    tree = write_parquet(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct(), f"{folder}/0")
    digest = lambda t: t.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    before, after, step = None, digest(tree), 0
    while after != before and after[0]:
        both_ways = tree.union(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both_ways).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _with_least(large)
        small = small.select(F.explode(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")).select("link.*")
        step += 1
        tree = write_parquet(small.where("a != b").distinct(), f"{folder}/{step}")
        before, after = after, digest(tree)
    roots = tree.select("b").distinct()
    return (tree.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select(F.col("b").alias("node"), F.col("b").alias("component"))))
