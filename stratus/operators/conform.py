"""Conforming frames to the flat contract and reporting schema drift."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.contract import CONTRACT_TYPES
from stratus.functions.numbers import pin

log = logging.getLogger(__name__)


def schema_drift(df: DataFrame, contract: Sequence[tuple[str, str]] = CONTRACT_TYPES) -> tuple[list[str], list[str]]:
    """(unexpected, missing): columns the frame has beyond the contract, and
    contract columns it lacks.  Names compare exactly."""
    names = [c for c, _ in contract]
    unexpected = [c for c in df.columns if c not in names]
    missing = [c for c in names if c not in df.columns]
    return unexpected, missing


def conform_schema(df: DataFrame, contract: Sequence[tuple[str, str]] = CONTRACT_TYPES) -> DataFrame:
    """Exactly the contract's columns in order: missing ones null, unknown ones
    dropped (with a warning), numeric columns pinned leniently from text and
    text left untouched."""
    unexpected, missing = schema_drift(df, contract)
    if unexpected:
        log.warning("dropping columns outside the contract: %s", ", ".join(unexpected))
    if missing:
        log.info("filling missing contract columns with null: %s", ", ".join(missing))
    cols = []
    for c, t in contract:
        if c in missing:
            cols.append(F.lit(None).cast(t).alias(c))
        elif t in ("bigint", "double"):
            cols.append(pin(F.col(c).cast("string"), t).alias(c))
        else:
            cols.append(F.col(c).cast(t).alias(c))
    return df.select(*cols)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of frames whose columns differ; gaps become null."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
