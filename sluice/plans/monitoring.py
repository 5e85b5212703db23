"""Telemetry jobs: data age, lag, throughput and the dashboard tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import VITALS
from ..operators.envelope import utc_literal
from ..operators.telemetry import (seconds_between, telemetry_by_job as by_job, telemetry_detail,
                                   telemetry_rollup as rollup, throughput as recompute_throughput,
                                   worst_jobs as worst)
from ..operators.validate import ACCEPTED, STATUS, annotate
from ..session import prepare, run_folder
from ..sources.files import read_jsonl, write_csv, write_jsonl
from ..sources.tables import read_table


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "run_telemetry")


def accepted_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned vitals rows that pass the vitals contract."""
    prepare(spark)
    df = annotate(read_table(spark, data_dir, "vitals_stream"), VITALS)
    return df.where(F.col(STATUS) == ACCEPTED).drop("_errors", STATUS)


def ingestion_latency(spark: SparkSession, data_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Mean data age at ingestion over the accepted vitals rows (0.0 when none)."""
    t = utc_literal(run_time or datetime.now(timezone.utc))
    df = accepted_vitals(spark, data_dir)
    return df.agg(F.count(F.lit(1)).alias("accepted_rows"),
                  F.coalesce(F.avg(seconds_between(t, F.col("source_timestamp"))), F.lit(0.0))
                  .alias("latency_seconds"))


def processing_lag(spark: SparkSession, data_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Ingestion time minus the newest accepted vitals source time."""
    t = utc_literal(run_time or datetime.now(timezone.utc))
    df = accepted_vitals(spark, data_dir)
    newest = F.max("source_timestamp")
    return df.agg(newest.alias("latest_source_timestamp"),
                  F.coalesce(seconds_between(t, newest), F.lit(0.0)).alias("lag_seconds"))


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recorded run's throughput recomputed from its counts and times."""
    return recompute_throughput(_runs(spark, data_dir))


def telemetry_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row over all recorded runs."""
    return rollup(_runs(spark, data_dir))


def worst_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run with the highest latency and the run with the most failures."""
    return worst(_runs(spark, data_dir))


def telemetry_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, totals and mean throughput per job id."""
    return by_job(_runs(spark, data_dir))


def telemetry_report(spark: SparkSession, data_dir: str, generated_at: datetime | None = None) -> DataFrame:
    """Publish the dashboard data: run detail (CSV and JSON), summary and per-job table.

    Returns the run detail table as published.
    """
    generated_at = generated_at or datetime.now(timezone.utc)
    runs = _runs(spark, data_dir)
    folder = run_folder(spark, "telemetry_report")
    detail = telemetry_detail(runs, generated_at)
    write_csv(detail, f"{folder}/detail_csv")
    write_jsonl(detail, f"{folder}/detail_json")
    stamp = F.lit(generated_at).cast("timestamp").alias("generated_at")
    write_jsonl(rollup(runs).select("*", stamp), f"{folder}/summary/rollup")
    write_jsonl(worst(runs).select("*", stamp), f"{folder}/summary/worst_jobs")
    write_jsonl(by_job(runs), f"{folder}/by_job")
    return read_jsonl(spark, f"{folder}/detail_json", detail.schema)


# ---------------------------------------------------------------- result SQL
# DuckDB SQL over the raw tables stating what the jobs above return.

_ELAPSED = "(epoch_us(ended_at) - epoch_us(started_at)) / 1e6"
THROUGHPUT_SQL = (f"SELECT run_file, {_ELAPSED} AS elapsed_seconds, "
                  f"CASE WHEN {_ELAPSED} > 0 THEN records_ingested / ({_ELAPSED}) ELSE 0.0 END AS throughput_rps "
                  f"FROM run_telemetry")


def _is_nan(col: str) -> str:
    # NaN read from Parquet is not always caught by isnan in DuckDB; its text form is
    return f"(CAST({col} AS VARCHAR) ILIKE '%nan%')"


def _mean0(col: str) -> str:
    return f"coalesce(avg(CASE WHEN {col} IS NULL OR {_is_nan(col)} THEN 0.0 ELSE {col} END), 0.0)"


TELEMETRY_ROLLUP_SQL = (
    "SELECT count(*) AS job_count, coalesce(sum(records_ingested), 0) AS total_ingested, "
    "coalesce(sum(records_failed), 0) AS total_failed, "
    f"{_mean0('ingestion_latency_seconds')} AS avg_latency_seconds, "
    f"{_mean0('processing_lag_seconds')} AS avg_processing_lag_seconds, "
    f"{_mean0('throughput_rps')} AS avg_throughput_rps FROM run_telemetry")
_LAT_NAN = _is_nan("ingestion_latency_seconds")
WORST_JOBS_SQL = (
    "SELECT 'highest_latency' AS metric, "
    "(SELECT job_id FROM run_telemetry WHERE NOT " + _LAT_NAN + " "
    " ORDER BY ingestion_latency_seconds DESC, run_file ASC LIMIT 1) AS job_id, "
    "(SELECT run_file FROM run_telemetry WHERE NOT " + _LAT_NAN + " "
    " ORDER BY ingestion_latency_seconds DESC, run_file ASC LIMIT 1) AS run_file, "
    "(SELECT max(ingestion_latency_seconds) FROM run_telemetry WHERE NOT " + _LAT_NAN + ") AS value "
    "UNION ALL SELECT 'most_failures', "
    "(SELECT job_id FROM run_telemetry WHERE records_failed IS NOT NULL ORDER BY records_failed DESC, run_file LIMIT 1), "
    "(SELECT run_file FROM run_telemetry WHERE records_failed IS NOT NULL ORDER BY records_failed DESC, run_file LIMIT 1), "
    "(SELECT CAST(max(records_failed) AS DOUBLE) FROM run_telemetry)")
TELEMETRY_BY_JOB_SQL = (
    "SELECT job_id, count(*) AS runs, sum(records_ingested) AS ingested, sum(records_failed) AS failed, "
    f"avg(CASE WHEN {_is_nan('throughput_rps')} THEN NULL ELSE throughput_rps END) AS mean_throughput_rps "
    "FROM run_telemetry GROUP BY job_id")
