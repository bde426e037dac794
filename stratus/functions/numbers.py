"""Lenient number parsing, decimal staging and exact rounded averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed and with an exponent.  Casting
# without this guard would accept Java suffixes such as "01d" or "2f", and NaN.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def pin_double(text: Column) -> Column:
    """Numeric text as double; anything else is null."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def pin_long(text: Column) -> Column:
    """Numeric text as long, rounded half to even; anything else is null.

    Plain digit strings cast straight to long so large ids keep every digit;
    other numbers (``10000.0``, ``1e3``) round through double first.
    """
    return (
        F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("long"))
        .when(text.rlike(NUMBER_PATTERN),
              F.bround(F.trim(text).try_cast("double"), 0).try_cast("long"))
    )


def pin(text: Column, type_name: str) -> Column:
    """Pin text to a raw type: bigint and double are guarded, text passes."""
    if type_name == "bigint":
        return pin_long(text)
    if type_name == "double":
        return pin_double(text)
    return text


def strict_fits(text: Column, type_name: str) -> Column:
    """True when non-null text fits ``type_name`` exactly (strict loaders)."""
    if type_name == "bigint":
        return text.rlike(INTEGER_PATTERN) & F.trim(text).try_cast("long").isNotNull()
    if type_name == "double":
        return text.rlike(NUMBER_PATTERN)
    if type_name == "timestamp_ntz":
        return _ntz(text).isNotNull()
    return F.lit(True)


def strict_cast(text: Column, type_name: str) -> Column:
    """Cast text already known to fit ``type_name``; whole numbers written
    with a fraction (``10000.0``) round half to even."""
    if type_name == "bigint":
        return pin_long(text)
    if type_name == "double":
        return F.trim(text).try_cast("double")
    if type_name == "timestamp_ntz":
        return _ntz(text)
    return text


def _ntz(text: Column) -> Column:
    return F.coalesce(
        F.try_to_timestamp(F.trim(text), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")),
        F.try_to_timestamp(F.trim(text), F.lit("yyyy-MM-dd HH:mm:ss")),
    ).cast("timestamp_ntz")


def decimal2(c: Column) -> Column:
    """A double measure as decimal(18,2), rounded half away from zero."""
    return c.cast("decimal(18,2)")


def hundredths(c: Column) -> Column:
    """A decimal(18,2) or whole-number column as a long count of hundredths."""
    return (c.cast("decimal(20,2)") * 100).cast("long")


def rounded_mean_2dp(total_hundredths: str, n: str) -> Column:
    """Mean of values given as a hundredths sum and a count (both column names),
    exactly rounded to 2 places half away from zero, as decimal(18,2); null when
    the count is 0.  Integer division keeps it exact at any group size."""
    q = f"((abs({total_hundredths}) * 2 + {n}) div ({n} * 2))"
    return F.expr(
        f"case when {n} > 0 then cast(cast(sign({total_hundredths}) * {q} as decimal(38,0))"
        f" / 100 as decimal(18,2)) end"
    )
