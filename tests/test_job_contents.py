"""What jobs with a run clock land: events, envelopes and measures, under a fixed clock where they take one."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from sluice.catalog import DIAGNOSES, ENCOUNTERS, LABS, MORTALITY, SOURCE_TABLES, VITALS
from sluice.plans import capture, loads, monitoring
from sluice.plans.quality import CLEAN_MORTALITY_SQL, LAB_ERROR_COUNTS_SQL
from sluice.plans.sqlparts import accepted_condition, accepted_inline, clean_select, iso_text, to_ts, trim
from sluice.sources.files import read_csv_written
from sluice.sources.sinks import export_report
from sluice.sources.tables import read_table

from .compare import diff, rows_of_duck, rows_of_spark
from .conftest import data_dir

NOW = datetime(2025, 2, 1, 12, 30, tzinfo=timezone.utc)
NOW_SQL = "TIMESTAMP '2025-02-01 12:30:00'"
FOLDERS = ("sf0.01", "odd")


def same(df, con, sql):
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    assert sum(want.values()) > 0
    assert got == want, diff(got, want)


def mark(job: str, column: str = "last_watermark") -> str:
    return f"(SELECT {column} FROM ({capture.LATEST_STATE_SQL}) WHERE job_id = '{job}')"


def accepted_rows(contract) -> str:
    """SQL for the raw rows of a source that its contract accepts."""
    if contract is LABS:
        return f"SELECT * FROM ({LAB_ERROR_COUNTS_SQL}) WHERE error_count = 0"
    return f"SELECT * FROM {SOURCE_TABLES[contract.source_id]} r WHERE {accepted_inline(contract, 'r.')}"


# ---------------------------------------------------------------- envelopes

ENVELOPES = {
    "diagnoses": (loads.snapshot_load_diagnoses, DIAGNOSES, "diagnosis_id", ["last_updated_at"], "SNAPSHOT"),
    "labs": (loads.snapshot_load_labs, LABS, "lab_result_id", ["last_updated_at", "result_timestamp"], "SNAPSHOT"),
    "mortality": (loads.snapshot_load_mortality, MORTALITY, "death_record_id", ["last_updated_at"], "SNAPSHOT"),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ENVELOPES))
def test_envelopes_of_accepted_rows(spark, ducks, folder, name):
    job, contract, key, times, operation = ENVELOPES[name]
    time = iso_text("coalesce(" + ", ".join(map(to_ts, times)) + ")") if len(times) > 1 else iso_text(to_ts(times[0]))
    sql = (f"SELECT id, t, sha256('{contract.source_id}|' || id || '|' || t), '{operation}', 'v1', '{contract.source_id}', "
           f"'{contract.dataset_id}' FROM (SELECT {key} AS id, {time} AS t FROM ({accepted_rows(contract)}))")
    envelopes = job(spark, data_dir(folder))
    same(envelopes.select("record_id", "source_timestamp", "trace_id", "operation_type", "schema_version", "source_id",
                          "dataset_id"), ducks(folder), sql)


# ---------------------------------------------------------------- capture

@pytest.mark.parametrize("folder", FOLDERS)
def test_delete_events_carry_the_cleaned_row_before(spark, ducks, folder):
    events = capture.cdc_events(spark, data_dir(folder), run_time=NOW)
    same(events.select("before.*"), ducks(folder), CLEAN_MORTALITY_SQL)
    rows = events.orderBy("offset").collect()
    assert [r["offset"] for r in rows] == list(range(len(rows)))
    ids = [r["before"]["death_record_id"] for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert {(r["operation"], r["after"], r["source_id"], r["schema_version"]) for r in rows} == \
        {("DELETE", None, "mortality_registry", "v1")}
    assert len({r["cdc_event_id"] for r in rows}) == len(rows)
    with pytest.raises(ValueError):
        capture.cdc_events(spark, data_dir(folder), operation="MERGE")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job, contract, job_id", [
    (capture.timestamp_cdc_encounters, ENCOUNTERS, "job_timestamp_cdc_encounter"),
    (capture.timestamp_cdc_diagnoses, DIAGNOSES, "job_timestamp_cdc_diagnosis"),
    (capture.timestamp_cdc_vitals, VITALS, "job_timestamp_cdc_vitals")])
def test_watermark_capture_emits_what_is_new(spark, ducks, folder, job, contract, job_id):
    key, watermark = contract.primary_key[0], contract.watermark
    wm = mark(job_id)
    sql = (f"SELECT {clean_select(contract, [key, watermark])} FROM ({accepted_rows(contract)}) "
           f"WHERE {wm} IS NULL OR {to_ts(watermark)} > {wm}")
    events = job(spark, data_dir(folder))
    time = (F.get_json_object("after", f"$.{watermark}").cast("timestamp")
            if dict(events.dtypes)["after"] == "string" else F.col(f"after.{watermark}"))
    events = events.withColumn("time", time).cache()
    same(events.select("record_id", "time"), ducks(folder), sql)
    rows = events.orderBy("offset").collect()
    assert [r["offset"] for r in rows] == list(range(len(rows)))
    order = [(r["time"] is not None, r["time"], r["record_id"]) for r in rows]
    assert order == sorted(order)
    assert {r["operation"] for r in rows} == {"UPDATE"}
    events.unpersist()


def images_of(rows):
    """Images as sorted JSON, whether they come as JSON text or as a mapping."""
    def text(image):
        image = json.loads(image) if isinstance(image, str) else image
        return None if image is None else json.dumps(image, sort_keys=True)
    return Counter((r[0], *[text(i) for i in r[1:]]) for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_log_capture_copies_every_entry(spark, ducks, folder):
    after = f"log_position > {mark('job_log_cdc', 'last_offset')}"
    events = capture.log_cdc_vitals(spark, data_dir(folder)).cache()
    same(events.select("log_position", "txn_id", "table_name", "record_id", "operation", "committed_at", "source_id",
                       "dataset_id", "schema_version"), ducks(folder),
         f"SELECT log_position, txn_id, table_name, record_id, upper({trim('operation')}), committed_at, "
         f"'{VITALS.source_id}', '{VITALS.dataset_id}', 'v1' FROM vitals_change_log WHERE {after}")
    want = ducks(folder).execute(f"SELECT log_position, before, after FROM vitals_change_log WHERE {after}").fetchall()
    assert images_of(events.select("log_position", "before", "after").collect()) == images_of(want)
    events.unpersist()


def test_feed_capture_can_drop_invalid_entries(spark, ducks):
    folder = data_dir("sf0.01")
    ws = capture.workspace(spark, folder, "drop_invalid")
    feed = read_table(spark, folder, "vitals_trigger_audit")
    run = capture.feed_capture(ws, feed, capture.TRIGGER_FEED, drop_invalid=True)
    after = f"trigger_offset > {mark('job_trigger_cdc', 'last_offset')}"
    same(capture.read_events(ws, run).select("trigger_offset"), ducks("sf0.01"),
         f"SELECT trigger_offset FROM vitals_trigger_audit WHERE {after} AND trigger_offset NOT IN "
         f"(SELECT trigger_offset FROM ({capture.VALIDATE_AFTER_IMAGES_SQL}))")
    log = dict(zip(capture.RUN_LOG_SCHEMA.names, run.log))
    assert log["quarantined"] > 0 and log["emitted"] == log["committed"] == log["rows_read"] - log["quarantined"]


# ---------------------------------------------------------------- measures and reports

ACCEPTED_VITALS = (f"SELECT source_timestamp FROM (SELECT {clean_select(VITALS, VITALS.columns)} FROM vitals_stream) "
                   f"WHERE {accepted_condition(VITALS)}")
AGE = "(epoch_us({now}) - epoch_us({time})) / 1e6"


@pytest.mark.parametrize("folder", FOLDERS)
def test_data_age_and_lag(spark, ducks, folder):
    age = AGE.format(now=NOW_SQL, time="source_timestamp")
    same(monitoring.ingestion_latency(spark, data_dir(folder), NOW), ducks(folder),
         f"SELECT count(*), avg({age}) FROM ({ACCEPTED_VITALS})")
    same(monitoring.processing_lag(spark, data_dir(folder), NOW), ducks(folder),
         f"SELECT max(source_timestamp), min({age}) FROM ({ACCEPTED_VITALS})")


@pytest.mark.parametrize("folder", FOLDERS)
def test_telemetry_of_a_load(spark, ducks, folder):
    age = AGE.format(now=NOW_SQL, time=f"coalesce({to_ts('last_updated_at')}, {to_ts('result_timestamp')})")
    record = loads.job_telemetry(spark, data_dir(folder), NOW).cache()
    same(record.select("job_id", "source_id", "dataset_id", "execution_mode", "records_ingested", "records_failed",
                       "ingestion_latency_seconds", "processing_lag_seconds"), ducks(folder),
         f"SELECT 'job_initial_load_labs', 'lab_results', 'lab_results_dataset', 'BATCH', count(*), "
         f"(SELECT count(*) FROM lab_results) - count(*), avg({age}), min({age}) FROM ({accepted_rows(LABS)})")
    run = record.first()
    seconds = (run["ended_at"] - run["started_at"]).total_seconds()
    assert run["throughput_rps"] == pytest.approx(run["records_ingested"] / seconds, rel=1e-3)
    record.unpersist()


def test_reports_carry_their_generation_time(spark, ducks):
    same(loads.report_export(spark, data_dir("sf0.01"), NOW), ducks("sf0.01"),
         f"SELECT *, {NOW_SQL} FROM ({loads.INGEST_SUMMARY_SQL})")
    same(monitoring.telemetry_report(spark, data_dir("sf0.01"), NOW), ducks("sf0.01"),
         f"SELECT run_file, job_id, source_id, dataset_id, execution_mode, records_ingested, records_failed, "
         f"ingestion_latency_seconds, processing_lag_seconds, throughput_rps, started_at, ended_at, {NOW_SQL} "
         f"FROM run_telemetry")


def test_both_copies_of_a_report_are_equal(spark, tmp_path):
    table = spark.createDataFrame([("a", 1), (" b ", None), (None, 3)], "name string, rows bigint")
    export_report(table, f"{tmp_path}/csv", f"{tmp_path}/json", NOW)
    as_csv = read_csv_written(spark, f"{tmp_path}/csv", ["name", "rows", "generated_at"])
    as_json = spark.read.schema("name string, rows string, generated_at string").json(f"{tmp_path}/json")
    assert rows_of_spark(as_csv) == rows_of_spark(as_json)
    assert as_csv.count() == 3
