"""All loads, streams and captures in one workspace, recorded in one telemetry store."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from ..catalog import CONTRACTS, DIAGNOSES, ENCOUNTERS, JOBS, LABS, MORTALITY, SNAPSHOT_JOBS, SOURCE_TABLES, VITALS
from ..operators.telemetry import TELEMETRY_SCHEMA, telemetry_rollup
from ..sources.files import read_jsonl, write_jsonl
from ..sources.tables import read_table
from ..streaming.ingest import run_vitals_stream
from .capture import LOG_FEED, TRIGGER_FEED, CaptureWorkspace, feed_capture, timestamp_capture, workspace
from .parallel import run_each
from .snapshot import LoadPaths, snapshot_load

TIMESTAMP_JOBS = {
    "job_timestamp_cdc_encounter": ENCOUNTERS, "job_timestamp_cdc_diagnosis": DIAGNOSES,
    "job_timestamp_cdc_labs": LABS, "job_timestamp_cdc_mortality": MORTALITY, "job_timestamp_cdc_vitals": VITALS,
}
FEEDS = {"vitals_trigger_audit": TRIGGER_FEED, "vitals_change_log": LOG_FEED}
ROUND = StructField("round", IntegerType())


def load_all(ws: CaptureWorkspace, data_dir: str) -> None:
    """The four snapshot loads and one drain of the monitor stream."""
    def load(source_id: str) -> None:
        paths = replace(LoadPaths.under(f"{ws.folder}/loads/{source_id}"), telemetry=ws.telemetry)
        snapshot_load(read_table(ws.spark, data_dir, SOURCE_TABLES[source_id]), CONTRACTS[source_id],
                      JOBS[SNAPSHOT_JOBS[source_id]], paths)

    run_each(load, SNAPSHOT_JOBS)
    job_id = "job_stream_vitals_burst"
    stream = run_vitals_stream(ws.spark, data_dir, f"{ws.folder}/streams/{job_id}", job_id, available_now=True)
    write_jsonl(read_jsonl(ws.spark, stream.telemetry, TELEMETRY_SCHEMA), ws.telemetry, mode="append")


def capture_all(ws: CaptureWorkspace, data_dir: str) -> None:
    """Every capture job once, each from its own resume point."""
    captures = [lambda job=job, contract=contract: timestamp_capture(
        ws, read_table(ws.spark, data_dir, SOURCE_TABLES[contract.source_id]), contract, job)
        for job, contract in TIMESTAMP_JOBS.items()]
    captures += [lambda table=table, feed=feed: feed_capture(ws, read_table(ws.spark, data_dir, table), feed)
                 for table, feed in FEEDS.items()]
    run_each(lambda capture: capture(), captures)


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run everything once, capture again from the saved points, and report every run.

    Returns the telemetry records of both rounds.  The second round finds no
    new events; it only reads again what is newer than the last accepted row.
    """
    first = replace(workspace(spark, data_dir, "run_all_jobs"), round=1)
    load_all(first, data_dir)
    capture_all(first, data_dir)
    capture_all(replace(first, round=2), data_dir)
    store = f"{first.folder}/telemetry"
    runs = read_jsonl(spark, store, StructType([*TELEMETRY_SCHEMA.fields, ROUND]))
    write_jsonl(telemetry_rollup(runs), f"{first.folder}/telemetry_rollup")
    return runs.select("round", "job_id", "source_id", "dataset_id", "execution_mode", "records_ingested", "records_failed")
