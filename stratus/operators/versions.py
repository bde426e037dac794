"""Published versions of stored models and their audit status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_status(results: DataFrame) -> DataFrame:
    """version_id, audit_status and error_failures from check results.

    If a check ran more than once on a version, its last result counts.  A check is
    violated by failures, or if it has no count because it broke."""
    last = (results.groupBy("version_id", "check", "columns")
            .agg(F.max_by(F.struct("severity", "failures"), F.struct("checked_at", "result_id")).alias("r"))
            .select("version_id", "r.*"))
    violated = F.coalesce(F.col("failures") > 0, F.lit(True))
    error, warn = F.col("severity") == "error", F.col("severity") == "warn"
    return last.groupBy("version_id").agg(
        F.when(F.bool_or(violated & error), "error").when(F.bool_or(violated & warn), "warn").otherwise("pass").alias("audit_status"),
        F.coalesce(F.sum(F.when(error, F.col("failures"))), F.lit(0)).alias("error_failures"))


def published_versions(versions: DataFrame, results: DataFrame) -> DataFrame:
    """Versions that went live, each with its audit status.

    Per target and model, the one published last is current.  The one to go back to is
    the latest before it whose files still exist and that passed its error checks."""
    live = (versions.where("published_at is not null").join(audit_status(results), "version_id", "left")
            .withColumns({"audit_status": F.coalesce("audit_status", F.lit("none")),
                          "error_failures": F.coalesce("error_failures", F.lit(0)).cast("long")}))
    order = F.struct("published_at", "version_id")
    current = live.groupBy("target", "model").agg(F.max(order).alias("current"))
    marked = live.join(current, ["target", "model"]).withColumn("is_current", order == F.col("current"))
    usable = ~F.col("is_current") & F.col("removed_at").isNull() & (F.col("audit_status") != "error")
    back = marked.where(usable).groupBy("target", "model").agg(F.max(order).alias("back"))
    return marked.join(back, ["target", "model"], "left").select(
        "version_id", "target", "model", "written_at", "published_at", "row_count", "audit_status", "error_failures",
        "is_current", F.coalesce(order == F.col("back"), F.lit(False)).alias("is_rollback"))


def expired_versions(versions: DataFrame, results: DataFrame, as_of: dt.datetime, keep_days: int) -> DataFrame:
    """Stored versions that nothing needs at ``as_of``, with their removal time.

    Needed are the current version of each target and model, the one to go back to, and
    all written or published in the last ``keep_days`` days."""
    since = F.lit(as_of - dt.timedelta(days=keep_days)).cast("timestamp_ntz")
    old = F.coalesce(F.greatest("written_at", "published_at") < since, F.lit(True))
    needed = published_versions(versions, results).where("is_current or is_rollback").select("version_id")
    return versions.where(F.col("removed_at").isNull() & old).join(needed, "version_id", "left_anti").select(
        "version_id", "target", "model", "written_at", "size_bytes",
        F.lit(as_of).cast("timestamp_ntz").alias("removed_at"))


def record_removals(versions: DataFrame, expired: DataFrame) -> DataFrame:
    """The version log with the removal time of expired versions filled in."""
    removed = expired.select("version_id", F.col("removed_at").alias("_removed"))
    return (versions.join(removed, "version_id", "left")
            .withColumn("removed_at", F.coalesce("removed_at", "_removed")).select(versions.columns))
