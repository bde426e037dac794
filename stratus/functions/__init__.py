"""Column expressions shared by the operators; all are Spark built-ins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` evaluated once per row.

    Projections are merged by the optimizer, which copies an expression into
    every consumer; for costly per-row work (parsing a document, splitting a
    file) that repeats the work per reference.  A one-element generator is a
    boundary the merge does not cross."""
    cols = [c for c in df.columns if c != name]
    return df.select(*cols, F.explode(F.array(expr)).alias(name))
