"""The model chain over one folder of input tables, with shared staging."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stratus import store
from stratus.plans import models as m
from stratus.session import prepare, read_table, shared_root

# The instant the current-conditions report is read at, unless given.
CONDITIONS_AS_OF = dt.datetime(2026, 11, 20, 13, 30, 0)


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """Where the tables built from ``data_dir`` live in the shared folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/stratus/warehouse/{tag}"


class ForecastModels:
    """Builds every model from the raw table and the published fact.

    With ``materialize`` the staged forecast and the merged fact are written
    once to the warehouse and read back, so their several consumers scan
    Parquet instead of recomputing the deduplication window, and a lost
    executor never forces the whole lineage to rerun.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.datetime = CONDITIONS_AS_OF,
                 materialize: bool = False, lookback: dt.timedelta | None = None):
        self.spark = prepare(spark)
        self.data_dir = data_dir
        self.as_of = as_of
        self.materialize = materialize
        self.lookback = lookback
        self.root = warehouse_root(spark, data_dir) if materialize else None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if not self.materialize:
            return df
        _, back = store.stage_version(df, self.root, f"candidates/{name}")
        return back

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("forecast_raw")

    @cached_property
    def published(self) -> DataFrame:
        return self.table("published_forecast")

    @cached_property
    def staged(self) -> DataFrame:
        return self._keep(m.staged_forecast(self.raw), "staged_forecast")

    @cached_property
    def enriched(self) -> DataFrame:
        return m.enriched_forecast(self.staged)

    @cached_property
    def city_dimension(self) -> DataFrame:
        return m.city_dimension(self.staged)

    @cached_property
    def fact(self) -> DataFrame:
        merged = m.forecast_fact_incremental(self.published, self.staged, self.lookback)
        return self._keep(merged, "forecast_fact_incremental")

    @cached_property
    def daily(self) -> DataFrame:
        return m.daily_fact(self.fact)

    @cached_property
    def current(self) -> DataFrame:
        return m.current_conditions(self.enriched, self.as_of)

    def use_stored(self, name: str, stored: DataFrame) -> None:
        """Let models built from ``name`` read this stored version of it."""
        setattr(self, MODEL_ATTRIBUTES[name], stored)

    def by_name(self) -> "LazyModels":
        """The models by name, each built only when first asked for."""
        return LazyModels(self)


MODEL_ATTRIBUTES = {
    "staged_forecast": "staged",
    "enriched_forecast": "enriched",
    "city_dimension": "city_dimension",
    "forecast_fact_incremental": "fact",
    "daily_fact": "daily",
    "current_conditions": "current",
}


class LazyModels(Mapping):
    """A read-only mapping from model name to DataFrame that builds on access,
    so a check of one model never builds (or fails on) another."""

    def __init__(self, models: ForecastModels):
        self._models = models

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self._models, MODEL_ATTRIBUTES[name])

    def __iter__(self):
        return iter(MODEL_ATTRIBUTES)

    def __len__(self) -> int:
        return len(MODEL_ATTRIBUTES)
