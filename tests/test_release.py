"""Replaying a quarantine and running all jobs in one workspace."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter

import pytest

from sluice.catalog import LABS, SOURCE_TABLES, CONTRACTS
from sluice.operators.validate import ACCEPTED, STATUS, route_raw
from sluice.plans.capture import cdc_strategy_summary
from sluice.plans.loads import ingest_summary
from sluice.plans.release import RELAXED, Quarantine, quarantine_replay, replay
from sluice.plans.series import run_all_jobs
from sluice.sources.sinks import BatchSink
from sluice.sources.tables import read_table

from .conftest import data_dir

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _lab(number: int, unit: str | None) -> tuple:
    time = "2023-05-01T08:00:00"
    return (f"L{number}", "E1", "P1", time, "Hemoglobin", "13.5", unit, None, None, time)


def test_replay_releases_once_and_keeps_the_rest(spark):
    folder = tempfile.mkdtemp(prefix="sluice-quarantine-")
    columns = ", ".join(f"{c} string" for c in LABS.columns)
    quarantine = Quarantine(spark, f"{folder}/rows")
    quarantine.put(spark.createDataFrame([_lab(1, "g/L"), _lab(1, "g/L"), _lab(2, "stone"), _lab(3, None)], columns))
    accepted = BatchSink(spark, f"{folder}/accepted")
    released = replay(quarantine, RELAXED["lab_results"], accepted, NOW).collect()
    assert [r["record_id"] for r in released] == ["L1", "L1"]
    assert json.loads(released[0]["payload"]) == dict(zip(LABS.columns, _lab(1, "g/L")))
    assert sorted(r["lab_result_id"] for r in quarantine.rows().collect()) == ["L2", "L3"]
    assert replay(quarantine, RELAXED["lab_results"], accepted, NOW).count() == 0
    assert quarantine.rows().count() == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_released_rows_fail_the_old_contract_and_pass_the_new(spark, folder):
    want = Counter()
    for source, table in SOURCE_TABLES.items():
        key = CONTRACTS[source].primary_key[0]
        keys = []
        for contract in (CONTRACTS[source], RELAXED[source]):
            rows = route_raw(read_table(spark, data_dir(folder), table), contract).where(f"{STATUS} = '{ACCEPTED}'")
            keys.append(Counter((source, r[0]) for r in rows.select(key).collect()))
        want += keys[1] - keys[0]
    got = Counter((r["source_id"], r["record_id"]) for r in quarantine_replay(spark, data_dir(folder)).collect())
    assert got == want and len({s for s, _ in got}) > 1


def test_all_jobs_share_one_store_and_find_nothing_twice(spark):
    runs = {(r["round"], r["job_id"]): (r["records_ingested"], r["records_failed"])
            for r in run_all_jobs(spark, data_dir()).collect()}
    assert len([1 for number, _ in runs if number == 1]) == 12
    for load in ingest_summary(spark, data_dir()).collect():
        assert runs[1, load["job_id"]] == (load["ingested"], load["failed"])
    captures = {r["strategy"]: (r["ingested"], r["quarantined"]) for r in cdc_strategy_summary(spark, data_dir()).collect()}
    assert captures == {"timestamp": runs[1, "job_timestamp_cdc_vitals"], "trigger": runs[1, "job_trigger_cdc"],
                        "log": runs[1, "job_log_cdc"]}
    assert all(ingested == 0 for (number, _), (ingested, _) in runs.items() if number == 2)
    assert (2, "job_trigger_cdc") not in runs
