"""Incremental merge of a delta into a target on a business key.

Parquet has no MERGE, so an upsert is an anti-join plus a union: target rows
whose key the delta carries are replaced, new keys are inserted and nothing is
deleted.  Keys compare by equality, so a null key never matches.  The join
strategy is left to adaptive execution, which broadcasts the delta's keys only
when their measured size is below the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus import store


class DuplicateKeyError(ValueError):
    """The delta holds two rows for one key, so the merge is ambiguous."""


def high_watermark(target: DataFrame | None, ts: str) -> dt.datetime | None:
    """The target's greatest ``ts``: one scalar, the only value that reaches
    the driver.  None when there is no target or no value."""
    if target is None:
        return None
    return target.agg(F.max(ts)).first()[0]


def since_watermark(delta: DataFrame, ts: str, mark: dt.datetime | None,
                    lookback: dt.timedelta | None = None) -> DataFrame:
    """Rows at or after ``mark`` (moved back by ``lookback``).  Without a mark
    everything qualifies: the first build is unfiltered.  A null time never
    qualifies against a mark.  The literal bound pushes into the scan."""
    if mark is None:
        return delta
    if lookback:
        mark = mark - lookback
    return delta.filter(F.col(ts) >= F.lit(mark).cast("timestamp_ntz"))


def assert_unique_keys(delta: DataFrame, keys: Sequence[str]) -> None:
    """Fail when two delta rows share a non-null key."""
    dup = (
        delta.dropna(subset=list(keys))
        .groupBy(*keys).count().filter(F.col("count") > 1)
        .limit(1).collect()
    )
    if dup:
        row = dup[0].asDict()
        raise DuplicateKeyError(f"delta holds {row.pop('count')} rows for key {row}")


def evolved_columns(target_cols: Sequence[str], model_cols: Sequence[str]) -> list[str]:
    """Target order, then model columns the target lacks, appended."""
    return list(target_cols) + [c for c in model_cols if c not in target_cols]


def merge_upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str],
                 check_unique: bool = True) -> DataFrame:
    """Replace target rows whose key the delta carries and insert the rest.

    Columns keep the target's order; columns only the delta has are appended
    (null on kept target rows), columns only the target has stay (null on
    delta rows).  Target repeats are kept.
    """
    if check_unique:
        assert_unique_keys(delta, keys)
    cols = evolved_columns(target.columns, delta.columns)
    kept = target.join(delta.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(delta, allowMissingColumns=True).select(*cols)


def align_to_table(df: DataFrame, target_columns: Sequence[str] | None) -> tuple[DataFrame, list[str]]:
    """Keep only the columns the existing target has, in ``df``'s order.

    Returns the aligned frame and the dropped column names.  Without a target
    (``None``) the frame passes unchanged.  Names compare exactly.
    """
    if target_columns is None:
        return df, []
    keep = set(target_columns)
    dropped = [c for c in df.columns if c not in keep]
    return df.select(*[c for c in df.columns if c in keep]), dropped


def among(column: str | Column, values: Sequence) -> Column:
    """Whether a column has one of a few values; null counts as a value."""
    column = F.col(column) if isinstance(column, str) else column
    known = F.coalesce(column.isin([v for v in values if v is not None]), F.lit(False))
    return known | column.isNull() if None in values else known


def merge_into_partitioned(delta: DataFrame, target_path: str, keys: Sequence[str],
                           partition_col: str, partition_expr, scratch_path: str) -> list:
    """Upsert ``delta`` into a Parquet table partitioned by ``partition_col``,
    rewriting only the partitions the delta touches.

    Valid when the partition value is a function of the key (here the
    forecast date of ``local_dt``), so a key never spans partitions.  Touched
    partitions are read with partition pruning, merged, written apart and
    then swapped in with dynamic partition overwrite; untouched partitions
    are never read or rewritten.  New delta columns are appended to the
    schema; old partitions read them as null (``mergeSchema``).  Returns the
    touched partition values, a list bounded by the calendar."""
    spark = delta.sparkSession
    assert_unique_keys(delta, keys)
    delta = delta.withColumn(partition_col, partition_expr)
    touched = [r[0] for r in delta.select(partition_col).distinct().collect()]
    if not touched:
        return []
    if store.exists(spark, target_path):
        existing = spark.read.option("mergeSchema", "true").parquet(target_path).filter(among(partition_col, touched))
        merged = merge_upsert(existing, delta, [*keys, partition_col], check_unique=False)
    else:
        merged = delta
    merged.write.mode("overwrite").partitionBy(partition_col).parquet(scratch_path)
    (spark.read.parquet(scratch_path).hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(target_path))
    return touched
