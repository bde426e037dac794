"""The declared data checks of the forecast models and the suite that runs them.

Each model's row-level checks (not null, ranges, non-negative, bounds) fold
into one aggregation over the model; grouping checks (unique, accepted values,
relationships) aggregate before any join, so every check shuffles at most one
row per distinct value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.contract import WEATHER_MAIN_VALUES
from stratus.functions.bands import PRECIP_TYPES, TEMP_LABELS, WIND_LABELS
from stratus.operators import checks as chk
from stratus.plans.models import stage_columns

# Required (not null) columns per model.
NOT_NULL = {
    "staged_forecast": ["dt_utc", "city_id", "local_dt", "city_name", "city_country",
                        "main_temp", "main_humidity", "weather_main", "ingested_at"],
    "enriched_forecast": ["city_id", "local_dt", "temp_category", "wind_category", "precip_type"],
    "city_dimension": ["city_id", "city_name", "city_country"],
    "daily_fact": ["forecast_date", "city_id", "city_name", "city_country"],
    "forecast_fact_incremental": ["local_dt", "city_id", "city_name", "city_country", "main_temp",
                                  "main_humidity", "wind_speed", "weather_main", "weather_id",
                                  "ingested_at"],
    "current_conditions": ["city_id", "city_name", "city_country", "local_dt", "main_temp"],
}

# Single-column keys that must be unique (nulls never duplicate).
UNIQUE = [("city_dimension", "city_id"), ("current_conditions", "city_id")]

# Key combinations that must be unique (nulls group together).
UNIQUE_COMBINATION = [
    ("staged_forecast", ["city_id", "dt_utc"]),
    ("forecast_fact_incremental", ["city_id", "local_dt"]),
    ("daily_fact", ["city_id", "forecast_date"]),
]

# Accepted value lists per (model, column).
ACCEPTED_VALUES = [
    ("staged_forecast", "sys_pod", ["d", "n"]),
    ("staged_forecast", "weather_main", WEATHER_MAIN_VALUES),
    ("enriched_forecast", "temp_category", TEMP_LABELS),
    ("enriched_forecast", "wind_category", WIND_LABELS),
    ("enriched_forecast", "precip_type", PRECIP_TYPES),
]

# Inclusive ranges on the staged forecast.
ACCEPTED_RANGE = [
    ("main_humidity", 0, 100),
    ("clouds_all", 0, 100),
    ("pop", 0, 1),
    ("wind_deg", 0, 360),
]

FACT = "forecast_fact_incremental"


def temp_outside_bounds() -> Column:
    t = F.col("main_temp")
    return (t < F.col("main_temp_min")) | (t > F.col("main_temp_max"))


def negative_wind() -> Column:
    return F.col("wind_speed") < 0


def not_null_report(models: dict[str, DataFrame]) -> DataFrame:
    parts = [chk.null_counts(models[m], m, cols) for m, cols in NOT_NULL.items()]
    return reduce(DataFrame.unionByName, parts)


def unique_report(models: dict[str, DataFrame]) -> DataFrame:
    parts = [chk.repeated_keys(models[m], [c], skip_null=True)
             .select(F.lit(m).alias("model"), F.col(c).alias("city_id"), "occurrences")
             for m, c in UNIQUE]
    return reduce(DataFrame.unionByName, parts)


def _iso(c: str) -> Column:
    """A key time or date as ISO text (times in UTC)."""
    fmt = "yyyy-MM-dd" if c == "forecast_date" else "yyyy-MM-dd HH:mm:ss"
    return F.date_format(F.col(c), fmt)


def unique_combination_report(models: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for m, keys in UNIQUE_COMBINATION:
        parts.append(chk.repeated_keys(models[m], keys).select(
            F.lit(m).alias("model"), F.col("city_id"),
            _iso(keys[1]).alias("at"), F.col("occurrences")))
    return reduce(DataFrame.unionByName, parts)


def accepted_values_report(models: dict[str, DataFrame]) -> DataFrame:
    parts = [chk.unaccepted_values(models[m], c, vals)
             .select(F.lit(m).alias("model"), F.lit(c).alias("column"), "value", "rows")
             for m, c, vals in ACCEPTED_VALUES]
    return reduce(DataFrame.unionByName, parts)


def accepted_range_report(staged: DataFrame) -> DataFrame:
    return chk.out_of_range(staged, ["city_id", "dt_utc"], ACCEPTED_RANGE)


def relationships_report(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    return chk.orphans(fact, dimension, "city_id")


def within_bounds_report(fact: DataFrame) -> DataFrame:
    return chk.violations(fact, temp_outside_bounds()).select(
        "city_id", "local_dt", "main_temp", "main_temp_min", "main_temp_max")


def wind_warning_rows(fact: DataFrame) -> DataFrame:
    return chk.violations(fact, negative_wind()).select(
        "city_id", "local_dt", "wind_speed", "ingested_at")


def staging_rules() -> list[tuple[str, str, Column]]:
    """(check, column, violation) of every check on single staged values."""
    model = "staged_forecast"
    return ([("not_null", c, F.col(c).isNull()) for c in NOT_NULL[model]]
            + [("accepted_values", c, ~F.col(c).isin(values)) for m, c, values in ACCEPTED_VALUES if m == model]
            + [("accepted_range", c, ~F.col(c).between(low, high)) for c, low, high in ACCEPTED_RANGE])


def trace_bad_values(raw: DataFrame) -> DataFrame:
    """Per slot and violated staging check: the run and file that first brought the bad
    value, and the file whose forecast replaced it, if one did.

    A row's violations travel as bits of one number, so all revisions of a slot meet in
    one shuffle of narrow rows."""
    rules = staging_rules()
    slot, order = ["city_id", "dt_utc"], ["ingested_at", "source_file_name"]
    broken = reduce(Column.bitwiseOR, [F.when(bad, F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, _, bad) in enumerate(rules)])
    revisions = (stage_columns(raw, keep=["source_file_name", "dag_run_id"])
                 .select(*slot, *order, "dag_run_id", broken.alias("broken")).repartition(*slot)
                 .groupBy(*slot, *order).agg(F.bit_or("broken").alias("broken"), F.min("dag_run_id").alias("run"))
                 .withColumn("next", F.lead(F.struct("source_file_name")).over(Window.partitionBy(*slot).orderBy(*order))))
    named = F.array(*[F.struct(F.lit(check).alias("check"), F.lit(c).alias("column"), F.lit(1 << i).alias("bit"))
                      for i, (check, c, _) in enumerate(rules)])
    bad = revisions.where("broken != 0").withColumn(
        "rule", F.explode(F.filter(named, lambda r: r["bit"].bitwiseAND(F.col("broken")) != 0)))
    when = F.struct(*order)
    return (bad.groupBy(*slot, "rule.check", "rule.column")
            .agg(F.count(F.lit(1)).alias("bad_revisions"), F.min_by(F.struct(*order, "run"), when).alias("first"),
                 F.max_by("next", when).alias("next"))
            .select(*slot, "check", "column", "bad_revisions", F.col("first.ingested_at").alias("first_ingested_at"),
                    F.col("first.source_file_name").alias("first_file"), F.col("first.run").alias("first_run"),
                    F.col("next").isNull().alias("live"), F.col("next.source_file_name").alias("fixed_by")))


def _row(model: str, check: str, columns: str, failures: Column, severity: str = "error") -> list[Column]:
    return [F.lit(model).alias("model"), F.lit(check).alias("check"),
            F.lit(columns).alias("columns"), failures.cast("long").alias("failures"),
            F.lit(severity).alias("severity")]


def model_checks(m: str, models) -> DataFrame:
    """The declared checks of model ``m`` as (model, check, columns,
    failures, severity) rows; row-level checks in one aggregation pass."""
    parts: list[DataFrame] = []
    named: list[tuple[str, str, str, Column]] = [
        ("not_null", c, "error", F.col(c).isNull()) for c in NOT_NULL.get(m, [])]
    if m == "staged_forecast":
        named += [("accepted_range", c, "error",
                   F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi)))
                  for c, lo, hi in ACCEPTED_RANGE]
    if m == FACT:
        named += [("non_negative", "wind_speed", "warn", negative_wind()),
                  ("within_bounds", "", "error", temp_outside_bounds())]
    if named:
        counts = chk.count_violations(models[m], [(f"{k}|{c}|{s}", p) for k, c, s, p in named])
        parts.append(counts.select(
            F.lit(m).alias("model"),
            F.split("name", r"\|").getItem(0).alias("check"),
            F.split("name", r"\|").getItem(1).alias("columns"),
            F.col("failures").cast("long").alias("failures"),
            F.split("name", r"\|").getItem(2).alias("severity")))
    for mm, c in UNIQUE:
        if mm == m:
            parts.append(chk.repeated_keys(models[m], [c], skip_null=True)
                         .agg(*_row(m, "unique", c, F.count(F.lit(1)))))
    for mm, keys in UNIQUE_COMBINATION:
        if mm == m:
            parts.append(chk.repeated_keys(models[m], keys)
                         .agg(*_row(m, "unique_combination", ",".join(keys), F.count(F.lit(1)))))
    for mm, c, vals in ACCEPTED_VALUES:
        if mm == m:
            parts.append(chk.unaccepted_values(models[m], c, vals)
                         .agg(*_row(m, "accepted_values", c, F.count(F.lit(1)))))
    if m == FACT:
        parts.append(relationships_report(models[FACT], models["city_dimension"])
                     .agg(*_row(FACT, "relationships", "city_id", F.count(F.lit(1)))))
    return reduce(DataFrame.unionByName, parts).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


def suite(models) -> DataFrame:
    """One row per declared check: model, check, columns, failures, severity
    and status (pass when no failures, else the severity)."""
    return reduce(DataFrame.unionByName, [model_checks(m, models) for m in NOT_NULL])
