"""Data checks: each returns the violating rows (or groups) as a DataFrame.

A check passes when its result is empty.  Row-level checks of one table fold
into one aggregation pass (``count_violations``) so a suite scans each model
once instead of once per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """(model, column, nulls) for every listed column, zeros included, from a
    single aggregation over ``df``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.select(
        F.lit(model).alias("model"),
        F.expr(f"stack({len(columns)}, {stack}) as (column, nulls)"),
    ).select("model", "column", F.col("nulls").cast("long"))


def repeated_keys(df: DataFrame, keys: Sequence[str], skip_null: bool = False) -> DataFrame:
    """Key values occurring more than once, with ``occurrences``.  Nulls group
    together unless ``skip_null`` (then a null is never a duplicate)."""
    src = df
    if skip_null:
        for k in keys:
            src = src.filter(F.col(k).isNotNull())
    return (src.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct non-null values outside ``accepted`` with their row counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def out_of_range(df: DataFrame, keys: Sequence[str],
                 ranges: Sequence[tuple[str, float, float]]) -> DataFrame:
    """One row per row and violated inclusive range: keys, column, value as
    double.  Nulls pass."""
    parts = []
    for c, lo, hi in ranges:
        v = F.col(c)
        parts.append(F.when(v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi))),
                            F.struct(F.lit(c).alias("column"), v.cast("double").alias("value"))))
    return (df.select(*keys, F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("_v"))
            .select(*keys, "_v.column", "_v.value"))


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null child keys with no equal parent key, with row counts.
    The child is pre-aggregated per key before the anti-join."""
    return (child.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"))
            .join(parent.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_anti"))


def violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is true; a null comparison does not flag."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def count_violations(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """(name, failures) for named row predicates, in one aggregation pass."""
    agg = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"c{i}")
                   for i, (_, p) in enumerate(checks)])
    stack = ", ".join(f"'{n}', c{i}" for i, (n, _) in enumerate(checks))
    return agg.select(F.expr(f"stack({len(checks)}, {stack}) as (name, failures)"))
