"""Snapshot-load jobs and the landing round trips they rely on."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ..catalog import CONTRACTS, LABS, SNAPSHOT_JOBS, SOURCE_TABLES
from ..operators.telemetry import TELEMETRY_SCHEMA
from ..operators.validate import QUARANTINED, STATUS, annotate
from ..session import prepare, run_folder
from ..sources.files import read_csv_written, read_jsonl, text_schema, write_csv, write_jsonl
from ..sources.sinks import export_report
from ..sources.tables import read_table
from .parallel import run_each
from .snapshot import (SUMMARY_SCHEMA, LoadResult, load_source, payload_struct_type, read_envelopes,
                       summary_frame)

SNAPSHOT_SOURCES = ("encounter_master", "diagnosis_events", "lab_results", "mortality_registry")


def run_snapshot(spark: SparkSession, data_dir: str, source_id: str,
                 run_time: datetime | None = None) -> LoadResult:
    """Snapshot-load one catalogued source from ``data_dir`` into a fresh run folder."""
    prepare(spark)
    raw = read_table(spark, data_dir, SOURCE_TABLES[source_id])
    return load_source(spark, raw, source_id, run_folder(spark, SNAPSHOT_JOBS[source_id]), run_time)


def _landed(spark: SparkSession, result: LoadResult, as_struct: bool) -> DataFrame:
    contract = CONTRACTS[result.job.source_id]
    cols = list(contract.columns)
    payload = payload_struct_type(contract, cols) if as_struct else StringType()
    return read_envelopes(spark, result.paths.accepted, payload)


def snapshot_load_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of the encounter extract; returns the landed envelopes."""
    return _landed(spark, run_snapshot(spark, data_dir, "encounter_master"), as_struct=False)


def snapshot_load_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of diagnosis events; returns the landed envelopes (typed payload)."""
    return _landed(spark, run_snapshot(spark, data_dir, "diagnosis_events"), as_struct=True)


def snapshot_load_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of lab results under QUARANTINE; returns the landed envelopes."""
    return _landed(spark, run_snapshot(spark, data_dir, "lab_results"), as_struct=False)


def snapshot_load_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of the mortality registry; returns the landed envelopes (typed payload)."""
    return _landed(spark, run_snapshot(spark, data_dir, "mortality_registry"), as_struct=True)


def run_all_snapshots(spark: SparkSession, data_dir: str,
                      run_time: datetime | None = None) -> list[LoadResult]:
    run_time = run_time or datetime.now(timezone.utc)
    prepare(spark)
    return run_each(lambda s: run_snapshot(spark, data_dir, s, run_time), SNAPSHOT_SOURCES)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, accepted, quarantined, rejected and failed per initial-load job.

    Runs the four snapshot loads; the counts are observed while each load
    writes, and the combined summary is written beside them.
    """
    results = run_all_snapshots(spark, data_dir)
    summary = summary_frame(spark, results)
    path = run_folder(spark, "ingest_summary")
    write_jsonl(summary, path)
    return spark.read.schema(SUMMARY_SCHEMA).json(path)


def job_telemetry(spark: SparkSession, data_dir: str, run_time: datetime | None = None) -> DataFrame:
    """The telemetry record of one snapshot load of lab results, as stored."""
    result = run_snapshot(spark, data_dir, "lab_results", run_time)
    return read_jsonl(spark, result.paths.telemetry, TELEMETRY_SCHEMA)


REPORT_SCHEMA = StructType(SUMMARY_SCHEMA.fields + [StructField("generated_at", TimestampType())])


def report_export(spark: SparkSession, data_dir: str, generated_at: datetime | None = None) -> DataFrame:
    """The ingest summary written as CSV and JSON, stamped with its generation time.

    Returns the JSON copy read back.
    """
    generated_at = generated_at or datetime.now(timezone.utc)
    results = run_all_snapshots(spark, data_dir)
    folder = run_folder(spark, "report_export")
    export_report(summary_frame(spark, results), f"{folder}/csv", f"{folder}/json", generated_at)
    return read_jsonl(spark, f"{folder}/json", REPORT_SCHEMA)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined raw lab rows written as header CSV and read back unchanged."""
    prepare(spark)
    raw = read_table(spark, data_dir, "lab_results")
    bad = annotate(raw, LABS).where(F.col(STATUS) == QUARANTINED).select(*raw.columns)
    path = f"{run_folder(spark, 'csv_sink')}/quarantine"
    write_csv(bad, path)
    return read_csv_written(spark, path, raw.columns)


def jsonl_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw death records written twice in overwrite mode; one copy reads back."""
    prepare(spark)
    raw = read_table(spark, data_dir, "mortality_registry")
    path = f"{run_folder(spark, 'jsonl_overwrite')}/records"
    write_jsonl(raw, path, mode="overwrite")
    write_jsonl(raw, path, mode="overwrite")
    return read_jsonl(spark, path, text_schema(raw.columns))


def jsonl_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw death records written, then appended again; each reads back twice."""
    prepare(spark)
    raw = read_table(spark, data_dir, "mortality_registry")
    path = f"{run_folder(spark, 'jsonl_append')}/records"
    write_jsonl(raw, path, mode="overwrite")
    write_jsonl(raw, path, mode="append")
    back = read_jsonl(spark, path, text_schema(raw.columns))
    return back.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


# ---------------------------------------------------------------- result SQL
# DuckDB SQL over the raw tables stating what the jobs above return.

from .quality import LAB_ERROR_COUNTS_SQL as _LAB_ERRORS
from .sqlparts import accepted_condition as _accepted, clean_select as _clean_select


def _summary_row(job_id: str, source_id: str) -> str:
    contract = CONTRACTS[source_id]
    table = SOURCE_TABLES[source_id]
    body = (f"SELECT {_clean_select(contract, contract.columns)} FROM {table}" if contract.coerces
            else f"SELECT * FROM {table}")
    ok = _accepted(contract)
    if contract.units:
        ok = ok + " AND " + " AND ".join(
            [f"NOT (unit IS NOT NULL AND test_name = '{t}' AND unit NOT IN ({', '.join(repr(u) for u in us)}))"
             for t, us in contract.units.items()]
            + ["regexp_matches(result_value, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')"])
    return (f"SELECT '{job_id}' AS job_id, '{source_id}' AS source_id, '{contract.dataset_id}' AS dataset_id, "
            f"'BATCH' AS execution_mode, count(*) AS input_rows, count_if({ok}) AS ingested, "
            f"count(*) - count_if({ok}) AS quarantined, CAST(0 AS BIGINT) AS rejected, "
            f"count(*) - count_if({ok}) AS failed FROM ({body})")


INGEST_SUMMARY_SQL = " UNION ALL ".join(_summary_row(SNAPSHOT_JOBS[s], s) for s in SNAPSHOT_SOURCES)
CSV_SINK_SQL = f"SELECT * EXCLUDE (error_count) FROM ({_LAB_ERRORS}) WHERE error_count > 0"
JSONL_OVERWRITE_SQL = "SELECT * FROM mortality_registry"
JSONL_APPEND_SQL = "SELECT *, 2 * count(*) AS copies FROM mortality_registry GROUP BY ALL"
