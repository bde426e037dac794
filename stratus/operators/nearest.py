"""Match each row to the one nearest in time within a tolerance.

Time is cut into spans as long as the tolerance, so whatever is near enough lies in the same span
or beside it.  The candidates are filed under all three and gathered by key and span; each row then
looks at one short list.  Work grows with the rows, and a key with most of them is
spread over its spans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _micros(time: str | Column) -> Column:
    return F.unix_micros((F.col(time) if isinstance(time, str) else time).cast("timestamp"))


def attach_nearest(rows: DataFrame, time: str, others: DataFrame, other_time: str, key: str, tolerance: dt.timedelta,
                   ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``nearest``, the other row of equal ``key`` whose time is closest, ends included.

    Of equally near ones the earlier wins, then the greatest values of ``ties``, nulls lowest.  Rows without a
    match, also for a null key or time, stay with a null; repeated rows stay."""
    span = tolerance // dt.timedelta(microseconds=1)
    found = F.struct(*[F.col(f"`{name}`") for name in others.columns if name != key])
    near = (others.where(F.col(key).isNotNull() & F.col(other_time).isNotNull())
            .select(F.col(key).alias("_key"), found.alias("_other"),
                    F.explode(F.array(*[F.floor(_micros(other_time) / span) + step for step in (-1, 0, 1)])).alias("_span"))
            .groupBy("_key", "_span").agg(F.collect_list("_other").alias("_others")))

    def better(best: Column, other: Column) -> Column:
        away = lambda one: F.abs(_micros(one[other_time]) - F.col("_at"))
        rank = lambda one: F.struct(-away(one), -_micros(one[other_time]), *[one[name] for name in ties])
        fits = away(other) <= span
        return F.when(fits & (best.isNull() | (rank(other) > rank(best))), other).otherwise(best)

    kind = others.select(found.alias("o")).schema["o"].dataType
    placed = rows.withColumn("_at", _micros(time)).withColumn("_place", F.floor(F.col("_at") / span))
    joined = placed.join(near, (F.col(key) == F.col("_key")) & (F.col("_place") == F.col("_span")), "left")
    return (joined.withColumn("nearest", F.aggregate(F.coalesce("_others", F.array().cast(f"array<{kind.simpleString()}>")), F.lit(None).cast(kind), better))
            .drop("_at", "_place", "_key", "_span", "_others"))
