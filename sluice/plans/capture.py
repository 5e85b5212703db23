"""Incremental change capture jobs: watermark, trigger audit table, write-ahead log.

Every run follows the same safe order: read the job's resume point, read
only the rows after it, check them, write the event batch whole (its batch
id comes from the stored state, so a retry overwrites its own earlier
output), and only then append the new resume point.  A crash between the
batch write and the state save therefore re-runs the same batch id and
never duplicates events.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.literals import rows_frame
from ..catalog import DIAGNOSES, ENCOUNTERS, JOBS, LABS, MORTALITY, VITALS
from ..functions.parse import parse_timestamp
from ..functions.render import struct_json_text
from ..operators.cdc import (cdc_events as wrap_events, change_images as images_of, error_labels,
                             incremental_filter as after_mark, latest_state, normalize_operation,
                             parsed_time,
                             with_image_errors)
from ..operators.clean import auto_coerce
from ..operators.envelope import pick_source_time, utc_literal
from ..operators.ordering import rank_rows
from ..operators.telemetry import RunMeasure, latency_metrics, telemetry_record
from ..operators.validate import ACCEPTED, ERRORS, QUARANTINED, STATUS, annotate
from ..session import prepare, run_folder
from ..sources.files import write_jsonl
from ..sources.sinks import BatchSink, append_quarantine
from ..sources.state import StateStore, instant
from ..sources.tables import path_exists, read_table
from ..specs import DELETE, INSERT, SCHEMA_VERSION, UPDATE, Contract

RUN_LOG_SCHEMA = StructType([StructField(n, t) for n, t in [
    ("strategy", StringType()), ("previous_offset", LongType()), ("new_offset", LongType()),
    ("rows_read", LongType()), ("inserts", LongType()), ("updates", LongType()),
    ("deletes", LongType()), ("emitted", LongType()), ("committed", LongType()),
    ("quarantined", LongType()), ("ingested", LongType())]])


@dataclass
class CaptureRun:
    """What one capture run did; ``log`` is its run-log row."""

    job_id: str
    batch_id: int
    events_path: str
    quarantine_path: str
    log: tuple
    schema: StructType


@dataclass
class CaptureWorkspace:
    """A state store and output folders for a series of capture runs."""

    spark: SparkSession
    folder: str
    store_type: type = StateStore
    round: int | None = None  # runs of a series share one telemetry store, parted by round

    @property
    def store(self) -> StateStore:
        return self.store_type(self.spark, f"{self.folder}/state")

    def events(self, job_id: str) -> BatchSink:
        return BatchSink(self.spark, f"{self.folder}/events/{job_id}")

    @property
    def run_log(self) -> str:
        return f"{self.folder}/run_log"

    @property
    def telemetry(self) -> str:
        return f"{self.folder}/telemetry" + (f"/round={self.round}" if self.round else "")

    def record(self, job_id: str, log: tuple, started: datetime, failed: int, latency: float = 0.0,
               lag: float = 0.0) -> None:
        """Append the run log and the telemetry record of a finished run.

        A run that read nothing only leaves a short summary.
        """
        if not log[RUN_LOG_SCHEMA.names.index("rows_read")]:
            idle = rows_frame(self.spark, [(job_id, started)], "job_id string, checked_at timestamp")
            write_jsonl(idle, f"{self.folder}/nothing_new", mode="append")
            return
        write_jsonl(rows_frame(self.spark, [log], RUN_LOG_SCHEMA), self.run_log, mode="append")
        if job_id in JOBS:
            measure = RunMeasure(log[-1], failed, latency, lag, started, _now())
            write_jsonl(telemetry_record(self.spark, JOBS[job_id], measure), self.telemetry, mode="append")

    def quarantine(self, job_id: str) -> str:
        return f"{self.folder}/quarantine/{job_id}"


def workspace(spark: SparkSession, data_dir: str, name: str, folder: str | None = None) -> CaptureWorkspace:
    """A workspace whose state starts from the stored resume points.

    With a lasting ``folder`` each call resumes where the last one ended;
    without, the workspace is a fresh one.
    """
    prepare(spark)
    ws = CaptureWorkspace(spark, folder or run_folder(spark, name))
    if not path_exists(spark, f"{ws.folder}/state"):
        ws.store.seed(read_table(spark, data_dir, "resume_state"))
    return ws


def _now() -> datetime:
    return datetime.now(timezone.utc)


# ---------------------------------------------------------------- watermark capture

def timestamp_capture(ws: CaptureWorkspace, raw: DataFrame, contract: Contract, job_id: str,
                      run_time: datetime | None = None) -> CaptureRun:
    """One watermark run: rows strictly after the stored watermark become UPDATE events.

    Read rows are cleaned and checked; accepted rows are numbered by
    (watermark column, key) and landed as one batch; the rest go to the
    quarantine, or are only counted where the contract rejects them.  The new watermark is the greatest accepted watermark value
    (unchanged when none), saved after the batch is committed.
    """
    started = _now()
    run_time = run_time or started
    point = ws.store.current(job_id)
    read = after_mark(raw, contract.watermark, point.watermark, include_unparsed_on_first_run=True)
    annotated = annotate(read, contract).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = annotated.where(F.col(STATUS) == ACCEPTED).drop(ERRORS, STATUS)
        key = contract.primary_key[0]
        stats = annotated.agg(
            F.count(F.lit(1)).alias("read"),
            F.count_if(F.col(STATUS) == ACCEPTED).alias("accepted"),
            F.count_if(F.col(STATUS) == QUARANTINED).alias("quarantined"),
            F.max(F.when(F.col(STATUS) == ACCEPTED, F.unix_micros(parsed_time(annotated, contract.watermark))))
            .alias("mark"),
            *latency_metrics(pick_source_time(annotated), F.col(STATUS) == ACCEPTED, utc_literal(run_time)),
        ).collect()[0]
        batch_id = (point.batch_id or 0) + 1
        events = wrap_events(accepted, UPDATE, source_id=contract.source_id,
                             dataset_id=contract.dataset_id,
                             order_by=[parsed_time(accepted, contract.watermark), key],
                             run_time=run_time, record_id=key).drop("before")
        committed = ws.events(job_id).write_batch(events, batch_id)
        append_quarantine(annotated.where(F.col(STATUS) == QUARANTINED).drop(ERRORS, STATUS),
                          ws.quarantine(job_id), str(batch_id))
        mark = stats["mark"] if stats["mark"] is not None else point.watermark_micros
        ws.store.save(job_id, point.last_offset, mark, point.last_txn_id, batch_id)
        log = ("timestamp", None, None, stats["read"], None, stats["accepted"], None,
               stats["accepted"], committed, stats["quarantined"], stats["accepted"])
        ws.record(job_id, log, started, stats["read"] - stats["accepted"],
                  float(stats["latency_mean"] or 0.0), float(stats["lag_seconds"] or 0.0))
        return CaptureRun(job_id, batch_id, ws.events(job_id).path, ws.quarantine(job_id), log, events.schema)
    finally:
        annotated.unpersist()


def read_events(ws: CaptureWorkspace, run: CaptureRun) -> DataFrame:
    """The events of one committed batch."""
    return ws.events(run.job_id).read(run.schema, [run.batch_id]).drop("batch_id")


def _timestamp_job(spark, data_dir, contract, table, job_id, as_json: bool, folder=None) -> DataFrame:
    ws = workspace(spark, data_dir, job_id, folder)
    run = timestamp_capture(ws, read_table(spark, data_dir, table), contract, job_id)
    events = read_events(ws, run)
    if as_json:
        events = events.withColumn("after", struct_json_text(F.col("after"), events.schema["after"].dataType))
    return events.select("offset", "record_id", "operation", "after", "source_id", "dataset_id",
                         "schema_version", "captured_at", "cdc_event_id")


def timestamp_cdc_vitals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Vitals rows after the stored source-time watermark, as UPDATE events."""
    return _timestamp_job(spark, data_dir, VITALS, "vitals_stream", "job_timestamp_cdc_vitals", True, folder)


def timestamp_cdc_encounters(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Encounter versions updated after the stored watermark, as UPDATE events."""
    return _timestamp_job(spark, data_dir, ENCOUNTERS, "encounter_master", "job_timestamp_cdc_encounter", True, folder)


def timestamp_cdc_diagnoses(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Diagnosis rows updated after the stored watermark, as UPDATE events (typed image)."""
    return _timestamp_job(spark, data_dir, DIAGNOSES, "diagnosis_events", "job_timestamp_cdc_diagnosis", False, folder)


def timestamp_cdc_labs(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Lab results updated after the stored watermark, as UPDATE events.

    Labs are checked without cleaning (their policy quarantines instead of
    coercing), so the after image is the raw row and the watermark is the
    parsed ``last_updated_at``; amended results arrive as new versions.
    """
    return _timestamp_job(spark, data_dir, LABS, "lab_results", "job_timestamp_cdc_labs", True, folder)


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw vitals rows a watermark run would read: strictly after the stored watermark."""
    prepare(spark)
    store_rows = read_table(spark, data_dir, "resume_state")
    point = (latest_state(store_rows).where(F.col("job_id") == "job_timestamp_cdc_vitals")
             .select(F.unix_micros("last_watermark").alias("wm")).first())
    return after_mark(read_table(spark, data_dir, "vitals_stream"), "source_timestamp",
                      instant(point["wm"] if point else None), include_unparsed_on_first_run=True)


def timestamp_cdc_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark capture run once per arrival day, each run resuming from the last.

    Computed in closed form rather than day by day: the watermark before
    day d's run is the stored one or the greatest accepted source time of
    any earlier day, whichever is later (a running maximum over a table of
    one row per day).  A row is emitted in its arrival day's run iff it is
    accepted and its source time is after that watermark.  The per-day
    resume points are saved as one append.  A last run, resumed from them,
    must find nothing new.
    """
    ws = workspace(spark, data_dir, "timestamp_cdc_increments")
    job_id = "job_timestamp_cdc_vitals"
    point = ws.store.current(job_id)
    raw = read_table(spark, data_dir, "vitals_stream")
    arrived = raw.withColumn("run_day", F.to_date(parse_timestamp(F.col("last_updated_at"))))
    # rows are cleaned and checked once; the marks, the events and the saves read what is kept of them
    checked = (annotate(arrived.where(F.col("run_day").isNotNull()), VITALS)
               .select(F.col("event_id").alias("record_id"), "run_day", "source_timestamp",
                       (F.col(STATUS) == ACCEPTED).alias("accepted")).persist(StorageLevel.MEMORY_AND_DISK))
    day_max = (checked.groupBy("run_day")
               .agg(F.max(F.when(F.col("accepted"), F.unix_micros("source_timestamp"))).alias("day_mark")))
    start = F.lit(point.watermark_micros).cast("bigint")
    before_w = Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, -1)
    upto_w = Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, 0)
    # one row per calendar day of arrival: a small, bounded table
    marks = day_max.select(
        "run_day", (F.lit(point.batch_id or 0) + F.row_number().over(Window.orderBy("run_day"))).cast("bigint").alias("batch"),
        F.greatest(start, F.max("day_mark").over(before_w)).alias("mark_before"),
        F.greatest(start, F.max("day_mark").over(upto_w)).alias("mark_after"))
    emitted = (checked.where("accepted").join(F.broadcast(marks), "run_day")
               .where(F.col("mark_before").isNull()
                      | (F.unix_micros("source_timestamp") > F.col("mark_before")))
               .select("record_id", "run_day", "source_timestamp", "batch"))
    # events land before their resume points are saved: a run that stops in between is repeated, not lost
    sink = BatchSink(spark, ws.events(job_id).path, schema=emitted.drop("batch").schema)
    try:
        checked.count()  # kept before marks and events ask for the rows at the same time
        sink.write_batches(emitted, "batch")
        saves = (marks.select(F.lit(job_id).alias("job_id"), F.lit(point.last_offset).cast("bigint").alias("last_offset"),
                              F.timestamp_micros("mark_after").alias("last_watermark"),
                              F.lit(ws.store.save_time(job_id)).cast("timestamp").alias("saved_at"),
                              F.lit(None).cast("string").alias("last_txn_id"),
                              F.col("batch").alias("batch_id")))
        ws.store.seed(saves)
    finally:
        checked.unpersist()
    # one more run from the last saved point finds nothing new
    last = timestamp_capture(ws, arrived.where(F.col("run_day").isNotNull()).drop("run_day"), VITALS, job_id)
    if last.log[RUN_LOG_SCHEMA.names.index("emitted")]:
        raise RuntimeError("the last capture run left rows behind")
    return sink.read().drop("batch_id")


# ---------------------------------------------------------------- feed capture

@dataclass(frozen=True)
class FeedLayout:
    """Column names of a change feed."""

    strategy: str
    job_id: str
    position: str
    time: str
    default_operation: str | None
    carry: tuple[str, ...]


TRIGGER_FEED = FeedLayout("trigger", "job_trigger_cdc", "trigger_offset", "trigger_timestamp", INSERT,
                          ("trigger_offset", "record_id", "operation", "trigger_timestamp", "before", "after"))
LOG_FEED = FeedLayout("log", "job_log_cdc", "log_position", "committed_at", None,
                      ("log_position", "txn_id", "table_name", "record_id", "operation", "committed_at",
                       "before", "after"))


def prepare_feed(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Normalise the operation label and attach the after-image violations."""
    staged = feed.withColumn("operation", normalize_operation("operation", layout.default_operation))
    return with_image_errors(staged, VITALS, "after", "operation")


def feed_events(checked: DataFrame, layout: FeedLayout, run_time: datetime) -> DataFrame:
    """Every entry as a change event (bad after images included), images unchanged."""
    return checked.select(
        *layout.carry,
        F.lit(VITALS.source_id).alias("source_id"), F.lit(VITALS.dataset_id).alias("dataset_id"),
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.lit(run_time).cast("timestamp").alias("captured_at"),
        F.expr("uuid()").alias("cdc_event_id"))


def feed_capture(ws: CaptureWorkspace, feed: DataFrame, layout: FeedLayout,
                 run_time: datetime | None = None, upper_bound: int | None = None,
                 drop_invalid: bool = False) -> CaptureRun:
    """One feed run: entries after the stored position become events.

    ``upper_bound`` limits the run to positions at most that value (a run
    that sees only part of the feed).  Entries whose after image fails the
    contract are quarantined; they are also emitted unless ``drop_invalid``.
    """
    started = _now()
    run_time = run_time or started
    point = ws.store.current(layout.job_id)
    pos = F.col(layout.position)
    read = feed.where(pos > F.lit(point.last_offset))
    if upper_bound is not None:
        read = read.where(pos <= F.lit(upper_bound))
    checked = prepare_feed(read, layout).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = F.size(F.coalesce(F.col("_image_errors"), F.array())) > 0
        op = F.col("operation")
        txn = (F.max_by("txn_id", layout.position) if "txn_id" in feed.columns
               else F.lit(None).cast("string"))
        s = checked.agg(
            F.count(F.lit(1)).alias("read"), F.max(layout.position).alias("pos"),
            F.max(F.unix_micros(layout.time)).alias("mark"), txn.alias("txn"),
            F.count_if(op == INSERT).alias("ins"), F.count_if(op == UPDATE).alias("upd"),
            F.count_if(op == DELETE).alias("dels"), F.count_if(bad).alias("bad")).collect()[0]
        batch_id = (point.batch_id or 0) + 1
        events = feed_events(checked.where(~bad) if drop_invalid else checked, layout, run_time)
        committed = ws.events(layout.job_id).write_batch(events, batch_id)
        append_quarantine(checked.where(bad).drop("_image_errors"), ws.quarantine(layout.job_id), str(batch_id))
        new_pos = s["pos"] if s["pos"] is not None else point.last_offset
        mark = s["mark"] if s["mark"] is not None else point.watermark_micros
        txn_id = s["txn"] if s["pos"] is not None else point.last_txn_id
        ws.store.save(layout.job_id, new_pos, mark, txn_id, batch_id)
        dropped = s["bad"] if drop_invalid else 0  # only inserts and updates are checked
        log = (layout.strategy, point.last_offset, new_pos, s["read"], s["ins"], s["upd"], s["dels"],
               s["read"] - dropped, committed, s["bad"], s["ins"] + s["upd"] - dropped)
        ws.record(layout.job_id, log, started, s["bad"])
        return CaptureRun(layout.job_id, batch_id, ws.events(layout.job_id).path,
                          ws.quarantine(layout.job_id), log, events.schema)
    finally:
        checked.unpersist()


def _feed_job(spark, data_dir, table, layout, folder=None) -> tuple[CaptureWorkspace, CaptureRun]:
    ws = workspace(spark, data_dir, layout.job_id, folder)
    run = feed_capture(ws, read_table(spark, data_dir, table), layout)
    return ws, run


def _images_as_json(events: DataFrame) -> DataFrame:
    for name in ("before", "after"):
        events = events.withColumn(name, struct_json_text(F.col(name), events.schema[name].dataType))
    return events


def trigger_cdc_vitals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every trigger audit entry after the stored offset, as a change event."""
    ws, run = _feed_job(spark, data_dir, "vitals_trigger_audit", TRIGGER_FEED, folder)
    return _images_as_json(read_events(ws, run)).select(
        *TRIGGER_FEED.carry, "source_id", "dataset_id", "schema_version", "captured_at", "cdc_event_id")


def log_cdc_vitals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every write-ahead log entry after the stored position, as a change event."""
    ws, run = _feed_job(spark, data_dir, "vitals_change_log", LOG_FEED, folder)
    return _images_as_json(read_events(ws, run)).select(
        *LOG_FEED.carry, "source_id", "dataset_id", "schema_version", "captured_at", "cdc_event_id")


def cdc_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log of one trigger capture run."""
    _, run = _feed_job(spark, data_dir, "vitals_trigger_audit", TRIGGER_FEED)
    return rows_frame(spark, [run.log], RUN_LOG_SCHEMA)


def run_all_strategies(spark: SparkSession, data_dir: str) -> tuple[CaptureWorkspace, list[CaptureRun]]:
    """One run of each capture strategy on the vitals source, sharing one state store."""
    ws = workspace(spark, data_dir, "cdc_all_strategies")
    runs = [
        timestamp_capture(ws, read_table(spark, data_dir, "vitals_stream"), VITALS, "job_timestamp_cdc_vitals"),
        feed_capture(ws, read_table(spark, data_dir, "vitals_trigger_audit"), TRIGGER_FEED),
        feed_capture(ws, read_table(spark, data_dir, "vitals_change_log"), LOG_FEED),
    ]
    return ws, runs


def cdc_strategy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run logs of the timestamp, trigger and log strategies in one table."""
    ws, runs = run_all_strategies(spark, data_dir)
    summary = rows_frame(spark, [r.log for r in runs], RUN_LOG_SCHEMA)
    summary.coalesce(1).write.mode("overwrite").json(f"{ws.folder}/summary")
    return spark.read.schema(RUN_LOG_SCHEMA).json(f"{ws.folder}/summary")


def advance_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next resume point of each capture job after one run of every strategy."""
    ws, runs = run_all_strategies(spark, data_dir)
    jobs = [r.job_id for r in runs]
    return (ws.store.latest().where(F.col("job_id").isin(jobs))
            .select("job_id", "last_offset", "last_watermark", "last_txn_id"))


def resume_point_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current resume point of every incremental job."""
    prepare(spark)
    return latest_state(read_table(spark, data_dir, "resume_state")).select(
        "job_id", "last_offset", "last_watermark", "saved_at", "last_txn_id")


def validate_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger audit entries whose cleaned after image breaks the vitals contract."""
    prepare(spark)
    checked = prepare_feed(read_table(spark, data_dir, "vitals_trigger_audit"), TRIGGER_FEED)
    return (checked.where(F.size(F.coalesce(F.col("_image_errors"), F.array())) > 0)
            .select("trigger_offset", "record_id", "operation",
                    error_labels(F.col("_image_errors")).alias("error_types")))


def change_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled vitals table as a change feed with before and after images."""
    prepare(spark)
    raw = read_table(spark, data_dir, "vitals_stream")
    return images_of(raw, ["event_id"], "operation_type", list(VITALS.columns), as_json=True)


def assign_offsets(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Gap-free sequence numbers for the write-ahead log, in log order."""
    prepare(spark)
    log = read_table(spark, data_dir, "vitals_change_log").select("log_position")
    return rank_rows(log, ["log_position"], start, "offset")


def cdc_events(spark: SparkSession, data_dir: str, operation: str = DELETE,
               run_time: datetime | None = None) -> DataFrame:
    """Every cleaned death record as a change event of one operation, in key order."""
    prepare(spark)
    cleaned = auto_coerce(read_table(spark, data_dir, "mortality_registry"), MORTALITY)
    return wrap_events(cleaned, operation, source_id=MORTALITY.source_id, dataset_id=MORTALITY.dataset_id,
                       order_by=["death_record_id"], run_time=run_time or _now())



# ---------------------------------------------------------------- result SQL
# DuckDB SQL over the raw tables stating what the jobs above return.

from .quality import LAB_ERROR_COUNTS_SQL as LAB_ERRORS_SQL
from .sqlparts import accepted_condition as _accepted, clean_expr as _clean, in_list as _in, to_ts as _ts, trim as _trim

LATEST_STATE_SQL = (
    "WITH m AS (SELECT job_id, max(saved_at) AS s FROM resume_state GROUP BY job_id), "
    "t AS (SELECT r.* FROM resume_state r JOIN m ON r.job_id = m.job_id AND r.saved_at = m.s) "
    "SELECT job_id, max(last_offset) AS last_offset, timezone('UTC', max(last_watermark)) AS last_watermark, "
    "timezone('UTC', max(saved_at)) AS saved_at, max(last_txn_id) AS last_txn_id FROM t GROUP BY job_id")
RESUME_POINT_PER_JOB_SQL = LATEST_STATE_SQL
ASSIGN_OFFSETS_SQL = ("SELECT log_position, row_number() OVER (ORDER BY log_position) - 1 AS \"offset\" "
                      "FROM vitals_change_log")
INCREMENTAL_FILTER_SQL = (
    f"WITH w AS (SELECT last_watermark AS wm FROM ({LATEST_STATE_SQL}) WHERE job_id = 'job_timestamp_cdc_vitals') "
    f"SELECT v.* FROM vitals_stream v WHERE (SELECT wm FROM w) IS NULL OR {_ts('v.source_timestamp')} > (SELECT wm FROM w)")

_OP = f"coalesce(upper({_trim('operation')}), 'INSERT')"
_IMAGE_LABELS = ("list_sort(list_distinct(list_filter(list_value("
                 + ", ".join([f"CASE WHEN ({_clean(VITALS, c, 'after.' + c)}) IS NULL THEN '{c}:null_required' END"
                              for c in VITALS.required]
                             + [f"CASE WHEN ({_clean(VITALS, c, 'after.' + c)}) IS NOT NULL AND "
                                f"({_clean(VITALS, c, 'after.' + c)}) NOT IN {_in(a)} THEN '{c}:invalid_enum' END"
                                for c, a in VITALS.enums.items()])
                 + "), lambda x: x IS NOT NULL)))")
_CHECKED_AUDIT = (f"SELECT trigger_offset, record_id, {_OP} AS operation, trigger_timestamp, "
                  f"CASE WHEN {_OP} IN ('INSERT', 'UPDATE') THEN {_IMAGE_LABELS} ELSE [] END AS error_types "
                  f"FROM vitals_trigger_audit")
VALIDATE_AFTER_IMAGES_SQL = (f"SELECT trigger_offset, record_id, operation, error_types FROM ({_CHECKED_AUDIT}) "
                             f"WHERE len(error_types) > 0")


def _feed_log_sql(strategy: str, table: str, position: str, op: str, job: str) -> str:
    checked = (_CHECKED_AUDIT if table == "vitals_trigger_audit" else
               _CHECKED_AUDIT.replace("trigger_offset", position).replace("trigger_timestamp", "committed_at")
               .replace(_OP, f"upper(operation)").replace("vitals_trigger_audit", table))
    r = f"(SELECT last_offset FROM ({LATEST_STATE_SQL}) WHERE job_id = '{job}')"
    return (f"SELECT '{strategy}' AS strategy, {r} AS previous_offset, coalesce(max({position}), {r}) AS new_offset, "
            f"count(*) AS rows_read, count_if(operation = 'INSERT') AS inserts, "
            f"count_if(operation = 'UPDATE') AS updates, count_if(operation = 'DELETE') AS deletes, "
            f"count(*) AS emitted, count(*) AS committed, count_if(len(error_types) > 0) AS quarantined, "
            f"count_if(operation IN ('INSERT', 'UPDATE')) AS ingested "
            f"FROM ({checked}) WHERE {position} > {r}")


CDC_RUN_LOG_SQL = _feed_log_sql("trigger", "vitals_trigger_audit", "trigger_offset", _OP, "job_trigger_cdc")
_LOG_RUN_SQL = _feed_log_sql("log", "vitals_change_log", "log_position", "upper(operation)", "job_log_cdc")
_VITALS_CLEAN = ", ".join(f'{_clean(VITALS, c)} AS "{c}"' for c in VITALS.columns)
_TS_READ = (f"SELECT {_VITALS_CLEAN} FROM vitals_stream v WHERE (SELECT wm FROM w) IS NULL "
            f"OR {_ts('v.source_timestamp')} > (SELECT wm FROM w)")
_TIMESTAMP_RUN_SQL = (
    f"WITH w AS (SELECT last_watermark AS wm FROM ({LATEST_STATE_SQL}) WHERE job_id = 'job_timestamp_cdc_vitals'), "
    f"r AS ({_TS_READ}) "
    f"SELECT 'timestamp' AS strategy, CAST(NULL AS BIGINT) AS previous_offset, CAST(NULL AS BIGINT) AS new_offset, "
    f"count(*) AS rows_read, CAST(NULL AS BIGINT) AS inserts, count_if({_accepted(VITALS)}) AS updates, "
    f"CAST(NULL AS BIGINT) AS deletes, count_if({_accepted(VITALS)}) AS emitted, "
    f"count_if({_accepted(VITALS)}) AS committed, count(*) - count_if({_accepted(VITALS)}) AS quarantined, "
    f"count_if({_accepted(VITALS)}) AS ingested FROM r")
CDC_STRATEGY_SUMMARY_SQL = " UNION ALL ".join([_TIMESTAMP_RUN_SQL, CDC_RUN_LOG_SQL, _LOG_RUN_SQL])
ADVANCE_HIGH_WATER_MARK_SQL = (
    f"WITH s AS ({LATEST_STATE_SQL}), w AS (SELECT last_watermark AS wm FROM s WHERE job_id = 'job_timestamp_cdc_vitals'), "
    f"r AS ({_TS_READ}) "
    f"SELECT 'job_timestamp_cdc_vitals' AS job_id, (SELECT last_offset FROM s WHERE job_id = 'job_timestamp_cdc_vitals') AS last_offset, "
    f"coalesce((SELECT max(source_timestamp) FROM r WHERE {_accepted(VITALS)}), (SELECT wm FROM w)) AS last_watermark, "
    f"(SELECT last_txn_id FROM s WHERE job_id = 'job_timestamp_cdc_vitals') AS last_txn_id "
    f"UNION ALL "
    f"SELECT 'job_trigger_cdc', coalesce(max(trigger_offset), (SELECT last_offset FROM s WHERE job_id = 'job_trigger_cdc')), "
    f"coalesce(timezone('UTC', max(trigger_timestamp)), (SELECT last_watermark FROM s WHERE job_id = 'job_trigger_cdc')), "
    f"(SELECT last_txn_id FROM s WHERE job_id = 'job_trigger_cdc') "
    f"FROM vitals_trigger_audit WHERE trigger_offset > (SELECT last_offset FROM s WHERE job_id = 'job_trigger_cdc') "
    f"UNION ALL "
    f"SELECT 'job_log_cdc', coalesce(max(log_position), (SELECT last_offset FROM s WHERE job_id = 'job_log_cdc')), "
    f"coalesce(timezone('UTC', max(committed_at)), (SELECT last_watermark FROM s WHERE job_id = 'job_log_cdc')), "
    f"coalesce(arg_max(txn_id, log_position), (SELECT last_txn_id FROM s WHERE job_id = 'job_log_cdc')) "
    f"FROM vitals_change_log WHERE log_position > (SELECT last_offset FROM s WHERE job_id = 'job_log_cdc')")

TIMESTAMP_CDC_LABS_IDS_SQL = (
    f"WITH w AS (SELECT last_watermark AS wm FROM ({LATEST_STATE_SQL}) WHERE job_id = 'job_timestamp_cdc_labs'), "
    f"e AS ({LAB_ERRORS_SQL}) "
    f"SELECT lab_result_id AS record_id FROM e WHERE error_count = 0 AND ((SELECT wm FROM w) IS NULL "
    f"OR {_ts('last_updated_at')} > (SELECT wm FROM w))")
