"""Words and shingles of whole texts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words between ASCII white space; none for a null or blank text."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \t-\r]+"))


def window_hashes(hashes: str, size: int) -> Column:
    """A hash for each run of ``size`` consecutive entries of an array column of
    word hashes; empty if there are fewer.  The array must be a stored column,
    not an expression, or it would be computed anew for every run."""
    run = lambda i: F.xxhash64(*[F.get(F.col(hashes), i + k) for k in range(size)])
    return F.when(F.size(hashes) >= size,
                  F.transform(F.sequence(F.lit(0), F.size(hashes) - size), run)).otherwise(
        F.array().cast("array<bigint>"))
