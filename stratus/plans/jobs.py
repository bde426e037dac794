"""Model and audit jobs: each takes a session and a folder of input tables
and returns its result as a DataFrame.  Jobs that publish a table write it as
a new version in the warehouse and return what was written."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus import store
from stratus.contract import STAGED_COLUMNS
from stratus.operators import incremental as inc
from stratus.operators import monitor as mon
from stratus.operators import profile as prof
from stratus.operators.dated import DatedTable
from stratus.operators.merge import align_to_table as align_columns
from stratus.operators.versions import expired_versions, published_versions, record_removals
from stratus.plans import audit
from stratus.plans import ingest as ing
from stratus.plans import pipeline as pipe
from stratus.plans.scheduled import replay_runs
from stratus.functions import files as fn
from stratus.sources import flatfiles as ff
from stratus.sources import ledger as led
from stratus.sources import payloads as pl
from stratus.sources.fetch import Transport, fetch_documents
from stratus.streaming import jobs as streams
from stratus.plans import city_histories as histories
from stratus.plans import models as m
from stratus.plans import rebuild, withdrawal
from stratus.plans.build import CONDITIONS_AS_OF, ForecastModels, warehouse_root
from stratus.session import new_work_dir, prepare, read_table

log = logging.getLogger(__name__)

LOOKBACK_DAYS = 3


def _publish(spark: SparkSession, data_dir: str, table: str, df: DataFrame) -> DataFrame:
    root = warehouse_root(spark, data_dir)
    path, back = store.stage_version(df, root, table)
    store.publish(spark, root, table, path)
    return back


def staged_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest revision of every slot, typed and trimmed, with its tie count."""
    return ForecastModels(spark, data_dir).staged


def enriched_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged slots with temperature, wind and precipitation bands."""
    return ForecastModels(spark, data_dir).enriched


def city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current attributes of every city, from its furthest slot."""
    return ForecastModels(spark, data_dir).city_dimension


def distinct_city_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (city_id, city_name, city_population) over the staged slots."""
    return m.distinct_city_attributes(ForecastModels(spark, data_dir).staged)


def current_conditions(spark: SparkSession, data_dir: str,
                       as_of: dt.datetime = CONDITIONS_AS_OF) -> DataFrame:
    """Per city, the slot nearest to ``as_of`` within four hours."""
    models = ForecastModels(spark, data_dir, as_of=as_of)
    models.raw = m.slots_around(models.raw, as_of)
    return models.current


def fact_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast fact rebuilt from all staged slots, replacing the stored
    fact; recovers backfilled slots the high-water mark skipped."""
    staged = ForecastModels(spark, data_dir).staged
    return _publish(spark, data_dir, "forecast_fact", m.fact_rows(staged))


def forecast_fact_incremental(spark: SparkSession, data_dir: str,
                              lookback_days: int = 0) -> DataFrame:
    """Staged slots ingested since the published fact's high-water mark,
    merged into it on (city_id, local_dt) as a new version that writes only the dates they touch."""
    if lookback_days < 0:
        raise ValueError("lookback_days must be at least 0")
    models = ForecastModels(spark, data_dir, lookback=dt.timedelta(days=lookback_days), materialize=True)
    path = store.new_version(warehouse_root(spark, data_dir), "forecast_fact_by_date")
    return m.merge_fact_by_date(DatedTable(spark, path, F.to_date("local_dt"), models.published), models.staged, models.lookback)


def fact_lookback_refresh(spark: SparkSession, data_dir: str,
                          lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The incremental merge with its watermark moved back by a lookback, so
    files backfilled shortly before the last build are picked up."""
    return forecast_fact_incremental(spark, data_dir, lookback_days)


def daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-city summary of the merged fact, replacing the stored one."""
    return _publish(spark, data_dir, "daily_fact", ForecastModels(spark, data_dir, materialize=True).daily)


def daily_outlook_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's daily outlook as it stood on every day it was forecast."""
    return m.daily_outlook_archive(_raw(spark, data_dir))


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's unbroken spells of one temperature, wind or precipitation band."""
    return m.weather_spells(ForecastModels(spark, data_dir).staged)


FAULTY_FROM, FAULTY_TO = dt.datetime(2026, 10, 26), dt.datetime(2026, 11, 2)


def withdraw_loads(spark: SparkSession, data_dir: str, bad_from: dt.datetime = FAULTY_FROM, bad_to: dt.datetime = FAULTY_TO) -> DataFrame:
    """What became of the slots whose latest revision was loaded in a faulty period, after the raw table
    lost all its rows and the rebuilt fact fell back to earlier ones."""
    work = new_work_dir(spark, "withdraw_loads")
    raw = DatedTable(spark, f"{work}/raw", F.to_date("ingested_at"), _raw(spark, data_dir))
    fact = DatedTable(spark, f"{work}/fact", F.to_date("local_dt"), fact_full_refresh(spark, data_dir))
    return withdrawal.withdraw_loads(raw, fact, bad_from, bad_to, work)


def align_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilt fact rows restricted to the columns the published fact has; all
    columns if there is no published fact yet."""
    prepare(spark)
    rows = m.fact_rows(ForecastModels(spark, data_dir).staged)
    if not store.exists(spark, f"{data_dir.rstrip('/')}/published_forecast.parquet"):
        return rows
    target = read_table(spark, data_dir, "published_forecast")
    aligned, dropped = align_columns(rows, target.columns)
    if dropped:
        log.warning("dropping columns the target lacks: %s", ", ".join(dropped))
    return aligned


def tie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots whose winner was decided by the file-name tie-breaker.

    Rows ranked first on ingest time are kept by a window whose partial
    group limit runs before the shuffle; the per-slot aggregate that follows
    groups on the same keys, so it reuses that partitioning."""
    prepare(spark)
    raw = read_table(spark, data_dir, "forecast_raw")
    by_slot = Window.partitionBy("city_id", "dt")
    tied = (raw.select("city_id", "dt", "ingested_at", "source_file_name",
                       F.rank().over(by_slot.orderBy(F.col("ingested_at").desc_nulls_last())).alias("_rank"))
            .filter("_rank = 1"))
    return (tied.groupBy("city_id", "dt")
            .agg(F.first("ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("tie_count"),
                 F.count_distinct("source_file_name").alias("files"),
                 F.max("source_file_name").alias("winning_file"))
            .filter(F.col("tie_count") > 1)
            .select("city_id", F.timestamp_seconds("dt").alias("dt_utc"), "ingested_at", "tie_count",
                    "files", "winning_file"))


# ---- checks ---------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every required column of every model."""
    return audit.not_null_report(ForecastModels(spark, data_dir, materialize=True).by_name())


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated city ids in the city dimension and the current conditions."""
    return audit.unique_report(ForecastModels(spark, data_dir, materialize=True).by_name())


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated key combinations in the staged forecast, fact and daily fact."""
    return audit.unique_combination_report(
        ForecastModels(spark, data_dir, materialize=True).by_name())


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside their accepted lists in the staged and enriched models."""
    return audit.accepted_values_report(ForecastModels(spark, data_dir, materialize=True).by_name())


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows outside the humidity, cloud, rain-chance or wind-direction range."""
    return audit.accepted_range_report(ForecastModels(spark, data_dir).staged)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact city ids missing from the city dimension."""
    models = ForecastModels(spark, data_dir, materialize=True)
    return audit.relationships_report(models.fact, models.city_dimension)


def check_within_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose temperature lies outside their own minimum and maximum."""
    return audit.within_bounds_report(ForecastModels(spark, data_dir, materialize=True).fact)


def wind_speed_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative fact wind speeds: a warning that never blocks; the rows are
    stored in the audit table, replacing the previous run's failures."""
    rows = audit.wind_warning_rows(ForecastModels(spark, data_dir, materialize=True).fact)
    stored = _publish(spark, data_dir, "audit/non_negative_wind_speed", rows)
    n = stored.count()
    if n:
        log.warning("warn: %d fact rows have negative wind_speed", n)
    return stored


def trace_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that violates a staging check, with the run that brought it and
    the file that replaced it."""
    return audit.trace_bad_values(_raw(spark, data_dir))


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared check with its failure count, severity and status."""
    return audit.suite(ForecastModels(spark, data_dir, materialize=True).by_name())


# ---- runs, freshness and profiles -------------------------------------------

FRESHNESS_AS_OF = dt.datetime(2026, 12, 2, 6, 0, 0)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "forecast_raw")


def newest_run_id(raw: DataFrame) -> str:
    """The run with the latest first ingest time."""
    return mon.newest_run(raw) or ""


def _current_run(raw: DataFrame, current_run_id: str | None) -> str:
    if current_run_id is not None:
        return current_run_id
    return mon.newest_run(raw) or ""


def run_volumes(spark: SparkSession, data_dir: str, current_run_id: str | None = None) -> DataFrame:
    """Row count and first ingest time per load run, flagging the current run."""
    raw = _raw(spark, data_dir)
    return mon.run_volumes(raw, _current_run(raw, current_run_id))


def recent_runs(spark: SparkSession, data_dir: str, current_run_id: str | None = None) -> DataFrame:
    """The seven latest runs other than the current one."""
    raw = _raw(spark, data_dir)
    return mon.recent_runs(raw, _current_run(raw, current_run_id))


def volume_anomaly(spark: SparkSession, data_dir: str, current_run_id: str | None = None) -> DataFrame:
    """Whether the current run loaded anomalously few rows."""
    raw = _raw(spark, data_dir)
    return mon.volume_anomaly(raw, _current_run(raw, current_run_id))


def volume_anomaly_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run scored against the runs just before it."""
    return mon.volume_anomaly_all_runs(_raw(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str,
                     as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """Age of the newest raw row against the warn and error thresholds."""
    return mon.source_freshness(_raw(spark, data_dir), as_of)


def stale_data(spark: SparkSession, data_dir: str, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """The stale-data alert condition as one row."""
    return mon.stale_data(_raw(spark, data_dir), as_of)


def overlap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much raw re-forecasts: rows, files, slots, re-forecasts, identical."""
    return prof.overlap_profile(_raw(spark, data_dir))


def approx_overlap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overlap profile from distinct-count sketches."""
    return prof.approx_overlap_profile(_raw(spark, data_dir))


def run_overlap(spark: SparkSession, data_dir: str, runs: list[str] | None = None) -> DataFrame:
    """How many slots any two runs share, by default all scheduled daily ones."""
    raw = _raw(spark, data_dir)
    chosen = raw.where(F.col("dag_run_id").isin(runs) if runs is not None else F.startswith("dag_run_id", F.lit("scheduled__")))
    return prof.run_overlap(store.write_parquet(prof.run_summaries(chosen), new_work_dir(spark, "run_overlap")))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of every slot, numbered in ingest order."""
    return prof.revision_history(_raw(spark, data_dir))


def revision_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and lead day, the spread of revisions around the kept value."""
    return prof.revision_spread(_raw(spark, data_dir))


# ---- history -----------------------------------------------------------------

def default_snapshot_at(raw: DataFrame, history: DataFrame) -> dt.datetime:
    """The newest raw ingest time, or just after the newest version start if
    that is later, so the snapshot is later than every valid_from."""
    newest = raw.agg(F.max("ingested_at")).first()[0]
    last_start = history.agg(F.max("valid_from")).first()[0]
    candidates = [t for t in (newest, last_start and last_start + dt.timedelta(seconds=1)) if t]
    return max(candidates) if candidates else dt.datetime(1970, 1, 1)


def city_history_snapshot(spark: SparkSession, data_dir: str,
                          snapshot_at: dt.datetime | None = None) -> DataFrame:
    """Today's city attributes applied to the type 2 history, published as a
    new version of the history table."""
    models = ForecastModels(spark, data_dir)
    history = models.table("city_history")
    at = snapshot_at or default_snapshot_at(models.raw, history)
    result = m.city_history_snapshot(history, models.staged, at)
    return _publish(spark, data_dir, "city_history", result)


def city_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full history rebuilt by one snapshot per ingest day from empty."""
    return m.city_history_replay(_raw(spark, data_dir))


def city_history_snapshot_replay_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest day, whether daily snapshots and the replay give the same history."""
    return histories.replay_equivalence(_raw(spark, data_dir), new_work_dir(spark, "history_equivalence"))


def late_city_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The city history by the time of observation, backfilled forecasts included.
    Given the ``root`` of an earlier call, it corrects the history stored there."""
    return histories.apply_observations(histories.observations(_raw(spark, data_dir)), root or new_work_dir(spark, "late_city_history"))


# ---- incremental staging -----------------------------------------------------

def default_cutoff(raw: DataFrame) -> dt.datetime:
    """A week before the newest ingest: the last week arrives as new rows."""
    newest = raw.agg(F.max("ingested_at")).first()[0]
    return (newest or dt.datetime(1970, 1, 8)) - dt.timedelta(days=7)


def stage_incremental(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None,
                      batches: int = 1) -> DataFrame:
    """Staged winners kept incrementally: the state is built from raw rows up
    to ``cutoff`` and the newer rows are folded in ``batches`` applications,
    each reading only raw rows newer than what the state holds."""
    raw = _raw(spark, data_dir)
    cut = cutoff or default_cutoff(raw)
    cut_lit = F.lit(cut).cast("timestamp_ntz")
    path = f"{warehouse_root(spark, data_dir)}/staged_state/{store.new_version('', '').rsplit('/', 1)[-1]}"
    state = inc.LatestRevisions(spark, path)
    state.apply(0, raw.filter(F.col("ingested_at").isNull() | (F.col("ingested_at") <= cut_lit)))
    newer = raw.filter(F.col("ingested_at") > cut_lit)
    bucket = F.pmod(F.xxhash64("source_file_name", "ingested_at"), F.lit(batches))
    for b in range(batches):
        state.apply(b + 1, newer.filter(bucket == b) if batches > 1 else newer)
    return state.staged().select(*STAGED_COLUMNS, "source_file_name")


# ---- provider documents --------------------------------------------------------

def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "forecast_payloads")


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document valid, or the first reason it is rejected."""
    return pl.validate_payloads(_payloads(spark, data_dir))


def transform_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid documents flattened to the contract; rejects go to quarantine."""
    work = new_work_dir(spark, "transform_payloads")
    reasoned = pl.with_reason(_payloads(spark, data_dir)).persist()
    try:
        store.write_parquet(pl.rejected_documents(reasoned, reasoned=True), f"{work}/quarantine")
        return store.write_parquet(pl.transform_payloads(reasoned, reasoned=True), f"{work}/rows")
    finally:
        reasoned.unpersist()


def reprocess_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat history rebuilt from the landed documents, with the fields they gained."""
    return rebuild.reprocess_documents(_payloads(spark, data_dir), warehouse_root(spark, data_dir), new_work_dir(spark, "reprocess_documents"))


def payload_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the documents whose type changed, by load date."""
    return rebuild.payload_type_drift(_payloads(spark, data_dir))


def bad_timestamp_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots dropped per valid document for a missing or bad slot time."""
    return pl.bad_timestamp_rows(_payloads(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unexpected and missing flattened fields per load date."""
    return pl.schema_drift(_payloads(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected documents per load date and reason."""
    return pl.quarantine_report(_payloads(spark, data_dir))


def read_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per JSON object of the landed documents; rejected texts are
    counted per source file."""
    payloads = _payloads(spark, data_dir)
    path = f"{new_work_dir(spark, 'read_raw_json')}/rejected_per_file"
    counts = store.write_parquet(pl.rejected_texts_per_file(payloads), path)
    total = counts.agg(F.sum("rejected")).first()[0]
    if total:
        log.warning("%d texts hold no JSON object; counts per file in %s", total, path)
    return pl.read_raw_json(payloads)


def land_raw_json(spark: SparkSession, data_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """Documents stored unchanged under load-date partitions of the raw zone
    and read back; landing the same rows again replaces them."""
    payloads = _payloads(spark, data_dir)
    rows = pl.landing_rows(payloads, F.lit(load_date) if load_date else None)
    zone = f"{warehouse_root(spark, data_dir)}/landing/raw"
    ing.land_documents(rows, zone)
    return ing.read_landed(spark, zone).select("payload_id", "load_date", "city_id", "run_ts", "payload")


# ---- landed files and the ledger ---------------------------------------------

def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "landed_files")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "load_history")


def latest_load_date(landed: DataFrame) -> str:
    """The newest partition date of the landed files, as ISO text."""
    d = landed.agg(F.max("load_date")).first()[0]
    return d.isoformat() if d else "1970-01-01"


def parse_file_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time in every landed file name, or ok false when the name does not
    follow the output pattern."""
    ts = fn.file_timestamp(F.col("file_name"))
    return _landed(spark, data_dir).select("file_id", "file_name", ts.isNotNull().alias("ok"),
                                           ts.alias("file_ts"))


def partition_files(spark: SparkSession, data_dir: str, zone: str = "flat",
                    load_date: str | None = None) -> DataFrame:
    """Current files of one landing zone and date partition."""
    landed = _landed(spark, data_dir)
    prefix = fn.partition_prefix(zone, load_date or latest_load_date(landed))
    if zone == "flat":
        return (ff.current_files(landed).filter(F.startswith("path", F.lit(prefix)))
                .select("path", "file_name", "etag", "modified_at", "size_bytes"))
    docs = _payloads(spark, data_dir).filter(F.startswith("source_file", F.lit(prefix)))
    newest = (docs.groupBy("source_file").agg(F.max(F.struct("loaded_at", "payload_id")).alias("w"))
              .select(F.col("source_file").alias("path"), F.col("w.loaded_at").alias("loaded_at")))
    return newest.select("path", fn.base_name(F.col("path")).alias("file_name"),
                         F.lit(None).cast("string").alias("etag"),
                         F.col("loaded_at").cast("timestamp").alias("modified_at"),
                         F.lit(None).cast("long").alias("size_bytes"))


def unloaded_files(spark: SparkSession, data_dir: str, identity: str = "full") -> DataFrame:
    """Current files the ledger has not loaded, by name or by full identity."""
    current = ff.current_files(_landed(spark, data_dir))
    return led.unloaded(current, _ledger(spark, data_dir), identity).select(
        "path", "file_name", "load_date", "etag")


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, header columns the raw table lacks and the reverse."""
    return ff.header_drift(_landed(spark, data_dir))


def _report_rejected(rejected: DataFrame, path: str) -> None:
    """Store rejected files with their first error and log how many there
    were; the list itself stays out of the driver."""
    stored = store.write_parquet(rejected, path)
    n = stored.count()
    if n:
        log.warning("%d landed files rejected; first errors in %s", n, path)


def _read_landed(spark: SparkSession, data_dir: str, by_position: bool) -> DataFrame:
    """Parse current files once, report the rejected ones, and return the
    accepted rows as written to the shared folder."""
    parsed = ff.parse_strict(ff.current_files(_landed(spark, data_dir)), by_position=by_position).persist()
    work = new_work_dir(spark, "read_csv_positional" if by_position else "read_csv_by_name")
    try:
        _report_rejected(ff.rejected_files(parsed), f"{work}/rejected")
        return store.write_parquet(ff.typed_rows(parsed), f"{work}/rows")
    finally:
        parsed.unpersist()


def read_csv_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current landed files read into the raw schema by header name."""
    return _read_landed(spark, data_dir, by_position=False)


def read_csv_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current landed files read by position, rejecting wrong field counts."""
    return _read_landed(spark, data_dir, by_position=True)


def validate_files(spark: SparkSession, data_dir: str, load_date: str | None = None) -> DataFrame:
    """Dry run of a partition load: every value that would fail."""
    landed = _landed(spark, data_dir)
    day = fn.parse_iso_date(load_date or latest_load_date(landed))
    files = ff.current_files(landed).filter(F.col("load_date") == F.lit(day))
    return ff.validation_problems(ff.parse_strict(files))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger summarised per load date."""
    return led.load_summary(_ledger(spark, data_dir))


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files, ledger entries and raw rows reconciled per file name."""
    return led.reconcile(ff.current_files(_landed(spark, data_dir)), _ledger(spark, data_dir),
                         _raw(spark, data_dir))


# ---- loading -----------------------------------------------------------------

RUN_TS = dt.datetime(2026, 12, 2, 6, 0, 0)
RUN_ID = "scheduled__2026-12-02T06:00:00+00:00"


def _fresh_store(spark: SparkSession, data_dir: str, job: str, with_base: bool = True) -> ing.RawStore:
    """A raw table and ledger for one run, starting from the given tables."""
    base_raw = _raw(spark, data_dir) if with_base else None
    base_ledger = _ledger(spark, data_dir) if with_base else None
    return ing.RawStore(spark, new_work_dir(spark, job), base_raw, base_ledger)


def load_partition(spark: SparkSession, data_dir: str, load_date: str | None = None) -> DataFrame:
    """Append one date partition's unloaded files to raw, all or nothing."""
    landed = _landed(spark, data_dir)
    rs = _fresh_store(spark, data_dir, "load_partition")
    return ing.load_partition(rs, landed, load_date or latest_load_date(landed), RUN_TS)


def backfill_load(spark: SparkSession, data_dir: str, first_date: str | None = None,
                  last_date: str | None = None) -> DataFrame:
    """Load a range of date partitions in order, each all or nothing."""
    landed = _landed(spark, data_dir)
    span = landed.agg(F.min("load_date"), F.max("load_date")).first()
    first = first_date or (span[0].isoformat() if span[0] else "1970-01-01")
    last = last_date or (span[1].isoformat() if span[1] else first)
    return ing.backfill(_fresh_store(spark, data_dir, "backfill_load"), landed, first, last, RUN_TS)


def force_reload(spark: SparkSession, data_dir: str, load_dates: list[str] | None = None) -> DataFrame:
    """Reload every current file of the dates, ledger ignored."""
    landed = _landed(spark, data_dir)
    dates = load_dates or [latest_load_date(landed)]
    return ing.force_reload(_fresh_store(spark, data_dir, "force_reload"), landed, dates, RUN_TS)


def load_directory(spark: SparkSession, data_dir: str, load_ts: dt.datetime = RUN_TS,
                   dag_run_id: str | None = RUN_ID) -> DataFrame:
    """Leniently load every unloaded output file, restamping lineage."""
    rs = _fresh_store(spark, data_dir, "load_directory")
    return ing.load_directory(rs, _landed(spark, data_dir), load_ts, dag_run_id)


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed output files loaded into a catalog table, created on first use, which
    itself tells what it holds; each row has the landed date of the daily run that loaded it."""
    work = new_work_dir(spark, "append_table")
    table = f"stratus.flat_forecast_{work.rsplit('/', 1)[-1]}"
    landed = ff.current_files(_landed(spark, data_dir))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS stratus LOCATION '{work}/schema'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ing.RAW_SCHEMA}) USING parquet LOCATION '{work}/table'")
    days = [r[0] for r in landed.select("load_date").distinct().collect()]  # bounded by the calendar
    ing.append_new_files(spark, landed, table, days, f"{work}/report")
    return spark.table(table)


def write_flat_csv(spark: SparkSession, data_dir: str, run_id: str | None = None,
                   load_date: dt.date | None = None) -> DataFrame:
    """One run's raw rows written as a committed CSV and read back as text."""
    raw = _raw(spark, data_dir)
    run = _current_run(raw, run_id)
    rows = raw.filter(F.col("dag_run_id") == F.lit(run))
    day = load_date or (rows.agg(F.min("ingested_at")).first()[0] or RUN_TS).date()
    path = ing.write_flat_csv(rows, new_work_dir(spark, "write_flat_csv"), day)
    return ing.read_flat_csv_text(spark, path)


def ingest_payloads(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS,
                    dag_run_id: str | None = RUN_ID, load_date: dt.date | None = None) -> DataFrame:
    """One run's ingest of provider documents into the raw table."""
    rs = _fresh_store(spark, data_dir, "ingest_payloads", with_base=False)
    return ing.ingest_payloads(rs, _payloads(spark, data_dir), rs.root, run_ts, dag_run_id, load_date)


def recover_missing_fetches(spark: SparkSession, data_dir: str, loaded_at: dt.datetime = RUN_TS) -> DataFrame:
    """Rows of the landed documents appended to the raw table where it lacks a city's whole day."""
    rs = _fresh_store(spark, data_dir, "recover_missing_fetches")
    return rebuild.recover_missing_fetches(rs, reprocess_documents(spark, data_dir), loaded_at)


# ---- the scheduled run -------------------------------------------------------

def run_gates(spark: SparkSession, data_dir: str, current_run_id: str | None = None,
              load_date: str | None = None, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """Rows-loaded, volume and freshness gates after a run's load."""
    raw = _raw(spark, data_dir)
    landed = _landed(spark, data_dir)
    status = load_partition(spark, data_dir, load_date or latest_load_date(landed))
    loaded = status.filter(F.col("status") == "LOADED").agg(F.sum("rows_loaded")).first()[0] or 0
    volume, fresh = pipe.volume_and_freshness(raw, _current_run(raw, current_run_id), as_of)
    return pipe.gates(int(loaded), volume, fresh)


def _build_and_publish(spark: SparkSession, models: ForecastModels, root: str, go_on: bool,
                       snapshot_at: dt.datetime | None = None) -> DataFrame:
    """Build all models under audit.  To ``go_on`` is to start from the fact and the
    city history published last below ``root``, where there are any."""
    history = models.table("city_history")
    if go_on:
        models.published = pipe.last_published(spark, root, "forecast_fact_incremental", models.published)
        history = pipe.last_published(spark, root, "city_history_snapshot", history)
    return pipe.gated_build(spark, models, root, history, snapshot_at or default_snapshot_at(models.raw, history))


def gated_build(spark: SparkSession, data_dir: str, published_root: str | None = None) -> DataFrame:
    """Every model built, audited and published layer by layer.

    With ``published_root`` the build goes on from what earlier builds published there."""
    root = published_root or f"{warehouse_root(spark, data_dir)}/published"
    return _build_and_publish(spark, ForecastModels(spark, data_dir), root, published_root is not None)


def published_fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published model version with what its checks found, marking the
    current one and the one to go back to."""
    prepare(spark)
    return published_versions(read_table(spark, data_dir, "model_versions"), read_table(spark, data_dir, "check_results"))


def expire_model_versions(spark: SparkSession, data_dir: str, as_of: dt.datetime = FRESHNESS_AS_OF,
                          keep_days: int = 14) -> DataFrame:
    """Model versions that are no longer needed, marked as removed in a new version of
    the log.  Their files are left to the storage's own clean-up, which goes by the log."""
    prepare(spark)
    versions = read_table(spark, data_dir, "model_versions")
    expired = store.write_parquet(expired_versions(versions, read_table(spark, data_dir, "check_results"), as_of, keep_days),
                                  f"{new_work_dir(spark, 'expire_model_versions')}/expired")
    _publish(spark, data_dir, "model_versions", record_removals(versions, expired))
    return expired


def fetch_payloads(spark: SparkSession, data_dir: str, transport: Transport | None = None,
                   run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """One document per configured location, requested and landed for a run.

    The locations are the cities that the documents name.  Without a transport to a
    provider each request is answered with the newest stored document of its city.
    A request that fails is landed with its error and doesn't stop the others."""
    stored = pl.landing_rows(_payloads(spark, data_dir)).where("city_id is not null")
    requests = stored.groupBy("city_id").agg(F.max_by("payload", F.struct("run_ts", "payload_id")).alias("stored"))
    zone = f"{new_work_dir(spark, 'fetch_payloads')}/weather/raw"
    # Written at once, so nothing is ever requested again.
    (fetch_documents(requests, transport or (lambda request: request.stored), strict=False)
     .withColumn("run_ts", F.lit(run_ts).cast("timestamp_ntz")).withColumn("load_date", F.lit(run_ts.date()))
     .write.partitionBy("load_date").json(zone))
    return spark.read.schema("city_id bigint, status string, payload string, run_ts timestamp_ntz, load_date date").json(zone)


def daily_run(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS, dag_run_id: str = RUN_ID,
              published_root: str | None = None, transport: Transport | None = None) -> DataFrame:
    """The whole run: fetch a document for each city through ``transport`` (see ``fetch_payloads``), ingest them, load what else the newest partition has, gate, then
    build and publish every model under audit, going on from what earlier runs published
    below ``published_root`` if it is given.  Returns one row per step; a
    failing gate raises ``GateFailed`` once the steps are written."""
    prepare(spark)
    rs = _fresh_store(spark, data_dir, "daily_run")
    fetched = fetch_payloads(spark, data_dir, transport, run_ts)
    answers = dict(map(tuple, fetched.groupBy("status").count().collect()))
    name = F.format_string(f"weather/raw/dt={run_ts:%Y-%m-%d}/%d_{run_ts:%Y%m%dT%H%M%S}.json", "city_id")
    documents = fetched.where("status = 'ok'").select(
        F.col("city_id").alias("payload_id"), name.alias("source_file"), F.col("run_ts").alias("loaded_at"), "payload")
    ingested = ing.ingest_payloads(rs, documents, rs.root, run_ts, dag_run_id)
    n_ingested = ingested.count()
    landed = _landed(spark, data_dir)
    loaded = ing.load_partition(rs, landed, latest_load_date(landed), run_ts)
    aborted = loaded.filter(F.col("status") != led.LOADED).limit(1).collect()
    # The run's own file counts too, so a partition with nothing new doesn't stop it.
    n_loaded = 0 if aborted else rs.appended_ledger().agg(F.sum("rows_loaded")).first()[0] or 0
    raw = rs.raw()
    volume, fresh = pipe.volume_and_freshness(raw, dag_run_id, run_ts)
    gate_rows = pipe.gates(int(n_loaded), volume, fresh).collect()
    steps = [("fetch", "documents", answers.get("ok", 0), "warn" if answers.get("error") else "pass"),
             ("ingest", "rows", n_ingested, "pass" if n_ingested else "fail"),
             ("load", "rows", int(n_loaded), "pass" if n_loaded else "fail")]
    steps += [("gate", g["gate"], g["value"], g["status"]) for g in gate_rows]
    if all(g["status"] != "fail" for g in gate_rows):
        models = ForecastModels(spark, data_dir)
        models.raw = raw
        built = _build_and_publish(spark, models, published_root or f"{rs.root}/published", published_root is not None,
                                   run_ts).collect()
        steps += [("build", b["model"], b["error_failures"], b["status"]) for b in built]
    else:
        steps.append(("build", "all", None, "skipped"))
    report = spark.createDataFrame(steps, "step string, name string, value bigint, status string")
    store.write_parquet(report, f"{rs.root}/steps")
    failed = [g["gate"] for g in gate_rows if g["status"] == "fail"]
    if failed:
        raise pipe.GateFailed(f"run {dag_run_id} failed {', '.join(failed)}; its steps are in {rs.root}/steps")
    return report


def replay_scheduled_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every landed date as a scheduled run, from an empty raw table and fact.

    Given the ``root`` of an earlier replay, it goes on from the first date that didn't finish."""
    landed = _landed(spark, data_dir)
    return replay_runs(ing.RawStore(spark, root or new_work_dir(spark, "scheduled_runs")), landed)


# ---- streams -----------------------------------------------------------------

def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file version ingested once as it arrives."""
    return streams.stream_ingest(prepare(spark), data_dir, new_work_dir(spark, "stream_ingest"))


def stream_transform_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents validated and flattened continuously, rejects quarantined."""
    return streams.stream_transform_payloads(prepare(spark), data_dir,
                                             new_work_dir(spark, "stream_transform_payloads"))


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions applied to the fact as they arrive, newest ingest winning."""
    return streams.stream_upsert(prepare(spark), data_dir, new_work_dir(spark, "stream_upsert"))


def stream_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed of inserted and retracted fact values while revisions stream in."""
    return streams.stream_fact_changes(prepare(spark), data_dir, new_work_dir(spark, "stream_fact_changes"))


def stream_run_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run row counts and first ingest times kept current."""
    return streams.stream_run_volumes(prepare(spark), data_dir, new_work_dir(spark, "stream_run_volumes"))


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary kept current as revisions stream in."""
    return streams.stream_daily_rollup(prepare(spark), data_dir, new_work_dir(spark, "stream_daily_rollup"))
