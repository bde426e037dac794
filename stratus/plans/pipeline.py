"""The scheduled run: gates after the load, and the audited, layered build."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import store
from stratus.operators import monitor as mon
from stratus.plans import audit
from stratus.plans import models as m
from stratus.operators.merge import DuplicateKeyError
from stratus.plans.build import ForecastModels

log = logging.getLogger(__name__)

# Each model and the models it is built from.
LAYERS: list[tuple[str, list[str]]] = [
    ("staged_forecast", []),
    ("enriched_forecast", ["staged_forecast"]),
    ("city_dimension", ["staged_forecast"]),
    ("forecast_fact_incremental", ["staged_forecast"]),
    ("daily_fact", ["forecast_fact_incremental"]),
    ("current_conditions", ["enriched_forecast"]),
    ("city_history_snapshot", ["staged_forecast"]),
]


class GateFailed(RuntimeError):
    """A post-load gate failed; the run stops before building models."""


def gates(rows_loaded: int, volume: DataFrame, freshness: DataFrame) -> DataFrame:
    """Three rows (gate, value, status): rows loaded, volume and freshness.
    Every gate is evaluated even when an earlier one fails."""
    spark = volume.sparkSession
    loaded = spark.createDataFrame([("rows_loaded", rows_loaded, "fail" if rows_loaded == 0 else "pass")],
                                   "gate string, value bigint, status string")
    vol = volume.select(F.lit("volume").alias("gate"), F.col("current_count").alias("value"),
                        F.when(F.coalesce("anomalous", F.lit(False)), "fail").otherwise("pass").alias("status"))
    fresh = freshness.select(F.lit("freshness").alias("gate"), F.col("age_seconds").alias("value"),
                             F.when(F.col("status") == "error", "fail").otherwise(F.col("status")).alias("status"))
    return reduce(DataFrame.unionByName, [loaded, vol, fresh])


def gated_build(spark: SparkSession, models: ForecastModels, root: str, history: DataFrame,
                snapshot_at: dt.datetime) -> DataFrame:
    """Build the models layer by layer, each as a candidate apart from its
    published version, audit it with its error checks, and publish it only
    when its own and all upstream checks pass.  A model that cannot be built
    (a merge refusing duplicate keys) fails like one that fails its checks.
    Failed and skipped models keep their previous published contents;
    warnings never block.  Returns (model, status, error_failures)."""
    builders = models.by_name()
    candidates: dict[str, DataFrame] = {}
    status: dict[str, str] = {}
    rows = []
    for name, upstream in LAYERS:
        if any(status[u] != "published" for u in upstream):
            status[name] = "skipped"
            rows.append((name, "skipped", None))
            continue
        try:
            if name == "city_history_snapshot":
                df = m.city_history_snapshot(history, candidates["staged_forecast"], snapshot_at)
            else:
                df = builders[name]
            path, back = store.stage_version(df, root, name)
        except DuplicateKeyError as e:
            log.error("%s cannot be built: %s", name, e)
            status[name] = "failed"
            rows.append((name, "failed", 1))
            continue
        candidates[name] = back
        if name != "city_history_snapshot":  # nothing is built from the history
            models.use_stored(name, back)
        own = 0
        if name in audit.NOT_NULL:
            view = {**candidates}
            checks = audit.model_checks(name, view).filter(F.col("severity") == "error")
            own = int(checks.agg(F.coalesce(F.sum("failures"), F.lit(0))).first()[0])
        if own == 0:
            store.publish(spark, root, name, path)
            status[name] = "published"
        else:
            log.error("%s failed %d error checks; keeping its previous version", name, own)
            status[name] = "failed"
        rows.append((name, status[name], own))
    return spark.createDataFrame(rows, "model string, status string, error_failures bigint")


def last_published(spark: SparkSession, root: str, name: str, otherwise: DataFrame) -> DataFrame:
    """The current version of a model below ``root``; ``otherwise`` if none was published."""
    stored = store.read_current(spark, root, name)
    return otherwise if stored is None else stored


def volume_and_freshness(raw: DataFrame, current_run_id: str, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    return mon.volume_anomaly(raw, current_run_id), mon.source_freshness(raw, as_of)
