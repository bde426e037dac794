"""Type 2 history: versions of a key's attributes with validity intervals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def version_id(key: str, valid_from: Column) -> Column:
    """A version's id: a hash of its key and start, unique per key and start."""
    return F.md5(F.concat_ws("|", F.col(key).cast("string"),
                             F.date_format(valid_from, "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def snapshot(history: DataFrame, source: DataFrame, key: str,
             check_cols: Sequence[str], at: dt.datetime) -> DataFrame:
    """Apply one snapshot of ``source`` (one row per key) to ``history``.

    A key whose open version differs from the source on ``check_cols``
    (null-safe, exact) is closed at ``at`` and reopened with the new values; a
    key without an open version, new or closed earlier, gets one from ``at``.
    Everything else is unchanged, so applying the same source twice changes nothing.
    """
    at_lit = F.lit(at).cast("timestamp_ntz")
    cols = [key, *check_cols]
    src = source.select(*cols).alias("s")
    open_ = history.filter(F.col("valid_to").isNull()).select(*cols).alias("o")
    changed = (src.join(open_, F.col(f"s.{key}") == F.col(f"o.{key}"), "inner")
               .filter(~_same(check_cols, "s", "o"))
               .select(*[F.col(f"s.{c}").alias(c) for c in cols]))
    without_open = src.join(open_.select(key), on=key, how="left_anti")
    opened = changed.unionByName(without_open)
    closing = changed.select(F.col(key).alias("_close_key"))
    closed = (
        history.join(closing, (F.col(key) == F.col("_close_key")) & F.col("valid_to").isNull(), "left")
        .withColumn("valid_to", F.when(F.col("_close_key").isNotNull(), at_lit)
                    .otherwise(F.col("valid_to")))
        .drop("_close_key")
    )
    fresh = opened.select(
        *cols,
        version_id(key, at_lit).alias("scd_id"),
        at_lit.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    return closed.unionByName(fresh, allowMissingColumns=True).select(*history.columns)


def replay(states: DataFrame, key: str, check_cols: Sequence[str],
           at: str = "snapshot_at") -> DataFrame:
    """Build a whole history from per-key states observed at successive times.

    ``states`` has one row per key and snapshot time that saw the key.  Runs of
    equal consecutive states (null-safe) collapse into one version, which is
    valid from the first snapshot of the run until the next version starts.
    Per key this is one ordered window, so no snapshot loop runs on the driver.
    """
    w = Window.partitionBy(key).orderBy(at)
    prev = [F.lag(c).over(w) for c in check_cols]
    same_as_prev = F.lit(True)
    for c, p in zip(check_cols, prev):
        same_as_prev = same_as_prev & F.col(c).eqNullSafe(p)
    first = F.row_number().over(w) == 1
    starts = (states.withColumn("_start", first | ~same_as_prev)
              .filter("_start").drop("_start"))
    return starts.select(
        key, *check_cols,
        F.col(at).alias("valid_from"),
        F.lead(at).over(Window.partitionBy(key).orderBy(at)).alias("valid_to"),
    )
