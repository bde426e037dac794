"""Rebuild the flat history from the landed documents, and watch their fields change type."""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus import store
from stratus.contract import RAW_COLUMNS
from stratus.functions import computed_once
from stratus.plans.ingest import RawStore
from stratus.session import new_work_dir
from stratus.sources import payloads as pl

log = logging.getLogger(__name__)

#: Fields that slots gained since the contract was fixed: column, path in the slot and type.
ADDED_FIELDS = (("uv_index", "$.uv.index", "double"),)
TABLE = "reprocessed_raw"


def run_time(source_file: Column) -> Column:
    """The naive time at the end of a document's name, _yyyyMMddTHHmmss.json; null without a real one."""
    text = F.regexp_extract(source_file, r"_([0-9]{8}T[0-9]{6})\.json\z", 1)
    return F.try_to_timestamp(F.when(text != "", text), F.lit("yyyyMMdd'T'HHmmss")).cast("timestamp_ntz")


def latest_uploads(reasoned: DataFrame, root: str) -> DataFrame:
    """Valid documents without those that a later upload of the same file replaces.
    The few replaced ones are listed first, so the documents need no shuffle."""
    valid = reasoned.where("reason is null")
    names = valid.select("payload_id", "source_file", F.struct("loaded_at", "payload_id").alias("upload"))
    latest = names.groupBy("source_file").agg(F.max("upload").alias("latest"), F.count("*").alias("n")).where("n > 1")
    old = store.write_parquet(names.join(latest, "source_file").where("upload < latest").select("payload_id"), f"{root}/replaced")
    return valid.join(old, "payload_id", "left_anti")


def reprocess_documents(payloads: DataFrame, root: str, work: str) -> DataFrame:
    """All slots of the documents with the added fields and each document's run time as lineage.

    The result is published below ``root`` as a new version of the raw table, in place of an earlier rebuild, whose
    readers keep theirs.  Rejected documents are written to ``work`` with their reason."""
    spark = payloads.sparkSession
    reasoned = pl.with_reason(payloads).persist()
    try:
        rejected = store.write_parquet(pl.rejected_documents(reasoned, reasoned=True), f"{work}/rejected")
        log.info("rejected documents: %s", dict(map(tuple, rejected.groupBy("reason").count().collect())))
        slots = pl.valid_slots(latest_uploads(reasoned, work), reasoned=True)
        rows = computed_once(pl.flatten(slots, keep=["source_file"], added=ADDED_FIELDS), "run_time", run_time(F.col("source_file")))
        name = F.concat(F.lit("output_"), F.date_format("run_time", "yyyyMMdd_HHmmss_SSSSSS"), F.lit(".csv"))
        lineage = [name.alias("source_file_name"), F.col("run_time").alias("source_file_ts"), F.col("run_time").alias("ingested_at"),
                   F.lit(None).cast("string").alias("dag_run_id")]
        path, table = store.stage_version(rows.select(*[c for c in rows.columns if c not in ("source_file", "run_time")], *lineage), root, TABLE)
    finally:
        reasoned.unpersist()
    store.publish(spark, root, TABLE, path)
    return table


def missing_fetches(rebuilt: DataFrame, raw: DataFrame) -> DataFrame:
    """Rebuilt rows of cities and days of which ``raw`` has no fetch at all.

    Known fetches are reduced to one row a city and day before they meet the rebuilt rows."""
    day = F.to_date("source_file_ts").alias("day")
    known = raw.select("city_id", day).distinct()
    return (rebuilt.where("city_id is not null and source_file_ts is not null").select(*RAW_COLUMNS, day)
            .join(known, ["city_id", "day"], "left_anti").select(*RAW_COLUMNS))


def recover_missing_fetches(rs: RawStore, rebuilt: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Append the rows of missing fetches to the raw table as one load and return them.
    The load counts once the ledger lists its files, so one that was cut off can be repeated."""
    load = f"recovered_{uuid.uuid4().hex}"
    rows = store.write_parquet(missing_fetches(rebuilt, rs.raw()), f"{rs.root}/{load}")
    files = rows.groupBy("source_file_name", "source_file_ts").agg(F.count("*").alias("rows_parsed")).select(
        F.col("source_file_name").alias("file_name"), F.lit(None).cast("string").alias("etag"),
        F.col("source_file_ts").cast("timestamp").alias("modified_at"), F.to_date("source_file_ts").alias("load_date"), "rows_parsed")
    rs.commit(load, rows, files, loaded_at)
    return rows


# ---- changed types -------------------------------------------------------------------

def field_types(value: object) -> set[tuple[str, str]]:
    """Every place of a parsed document that holds a value, with its JSON type."""
    found, open_ = set(), [("", value)]
    while open_:
        place, value = open_.pop()
        if value is None:
            continue
        if isinstance(value, dict):
            kind = "object"
            open_ += [(f"{place}.{key}" if place else key, one) for key, one in value.items()]
        elif isinstance(value, list):
            kind = "array"
            open_ += [(f"{place}[]", one) for one in value]
        else:
            kind = "boolean" if isinstance(value, bool) else "string" if isinstance(value, str) else "number"
        if place:
            found.add((place, kind))
    return found


def payload_type_drift(payloads: DataFrame) -> DataFrame:
    """load_date, field, old_type, new_type and documents: fields that come with another type than before.

    The old type is the one that most documents of all earlier dates had, of equals the alphabetically first."""
    @F.pandas_udf("array<struct<field:string,new_type:string>>")
    def types(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parsed = map(json.loads, texts)
            yield pd.Series([[{"field": field, "new_type": kind} for field, kind in set().union(*map(
                field_types, document if isinstance(document, list) else [document]))] for document in parsed])

    valid = pl.with_reason(payloads).where("reason is null")
    each = valid.select("payload_id", F.to_date("loaded_at").alias("load_date"), F.explode(types("payload")).alias("found"))
    counts = each.groupBy("load_date", "found.field", "found.new_type").agg(F.count_distinct("payload_id").alias("documents"))
    # A row for each date, field and type: bounded by the calendar and the provider's fields.
    counts = store.write_parquet(counts, f"{new_work_dir(payloads.sparkSession, 'type_drift')}/counts")
    dates = counts.select("load_date", "field").distinct()
    earlier = counts.select("field", F.col("load_date").alias("before"), F.col("new_type").alias("old_type"), F.col("documents").alias("n"))
    usual = (dates.join(earlier, "field").where("before < load_date").groupBy("load_date", "field", "old_type").agg(F.sum("n").alias("n"))
             .groupBy("load_date", "field").agg(F.min(F.struct(-F.col("n"), "old_type"))["old_type"].alias("old_type")))
    return (counts.join(usual, ["load_date", "field"]).where("new_type <> old_type")
            .select("load_date", "field", "old_type", "new_type", "documents"))
