"""Keep the latest revision of every key, counting ties on the ranking time.

The ranking runs in two windows over the same partitioning.  The first keeps
only rows ranked first on the primary order; because that filter is on
``rank()`` alone, Spark inserts a partial group limit before the shuffle, so
superseded revisions are dropped map-side and never cross the network.  The
second window counts the tied rows and picks one of them by the tie-breakers.

That limit sorts whole rows within each part of the input, and a well-compressed part
takes up to thirty times its size in memory.  So the keys are dealt to a few slices
that are read and sorted one by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SLICES = 4


def _in_slices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same rows, with each part of ``df`` split by key into ``SLICES`` tasks without a shuffle."""
    number = F.pmod(F.xxhash64(*keys), F.lit(SLICES))
    return reduce(DataFrame.union, [df.where(number == i) for i in range(SLICES)])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    tie_breakers: Sequence[Column],
    tie_count: str | None = "tie_count",
    weight: str | None = None,
) -> DataFrame:
    """One row per ``keys`` group: first by ``order``, then by ``tie_breakers``.

    Null keys form their own group.  ``tie_count`` counts the group's rows equal
    to the winner on ``order`` (nulls equal); with ``weight`` it sums that
    column instead, so stored winners can carry the count of rows they stand
    for.  Rows equal on both orders are copies and any one of them wins.
    """
    by_key = Window.partitionBy(*keys)
    first = (
        _in_slices(df, keys).withColumn("_rank", F.rank().over(by_key.orderBy(*order)))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )
    if tie_count:
        counted = F.sum(weight) if weight else F.count(F.lit(1))
        first = first.withColumn(tie_count, counted.over(by_key).cast("long"))
    return (
        first.withColumn("_pick", F.row_number().over(by_key.orderBy(*tie_breakers)))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
    )


def newest_first(ts: str) -> Column:
    """Latest time first; a null time is the oldest."""
    return F.col(ts).desc_nulls_last()


def greatest_first(c: str) -> Column:
    """Greatest value first; null sorts last."""
    return F.col(c).desc_nulls_last()
