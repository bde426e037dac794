"""Threshold banding of measures into named categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Temperature bands in °F: upper edges (exclusive) and labels, lowest first.
TEMP_EDGES = [32, 55, 70, 85]
TEMP_LABELS = ["freezing", "cold", "mild", "warm", "hot"]

# Wind bands in mph: upper edges (exclusive) and labels, lowest first.
WIND_EDGES = [5, 15, 25, 40]
WIND_LABELS = ["calm", "light", "moderate", "strong", "storm"]

PRECIP_TYPES = ["rain_and_snow", "rain", "snow", "none"]


def band(c: Column, edges: Sequence[float], labels: Sequence[str],
         null_label: str | None = None) -> Column:
    """Label ``c`` by the first edge it lies below; an edge belongs to the band
    above it.  Values at or above the last edge get the last label, and so
    does null unless ``null_label`` says otherwise."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    expr = F.when(c.isNull(), F.lit(null_label if null_label is not None else labels[-1]))
    for edge, label in zip(edges, labels):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def temp_category(main_temp: Column) -> Column:
    return band(main_temp, TEMP_EDGES, TEMP_LABELS)


def wind_category(wind_speed: Column) -> Column:
    return band(wind_speed, WIND_EDGES, WIND_LABELS)


def precip_type(rain: Column, snow: Column) -> Column:
    """Which precipitation falls: amounts above zero count, null counts as 0."""
    r = F.coalesce(rain, F.lit(0)) > 0
    s = F.coalesce(snow, F.lit(0)) > 0
    return (F.when(r & s, "rain_and_snow").when(r, "rain").when(s, "snow")
            .otherwise("none"))
