"""Change capture: images, resume points, increments, crash safety."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sluice.catalog import VITALS
from sluice.operators.cdc import change_images, incremental_filter, latest_state
from sluice.plans.capture import (TRIGGER_FEED, feed_capture, read_events,
                                  trigger_cdc_vitals)

from .conftest import data_dir

COLS = list(VITALS.columns)


def _vitals_row(i, ts, op="INSERT", hr="80"):
    return (f"EVT{i:09d}", "ENC0000001", ts, hr, "16", "98", "120", "80", "GOOD", "ACTIVE", ts, ts, op)


def _vitals(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLS + ["operation_type"]))


def test_change_images_by_operation(spark):
    rows = [_vitals_row(1, "2024-01-01T00:00:00+00:00", " insert"), _vitals_row(2, "2024-01-01T00:00:00+00:00", "UPDATE"),
            _vitals_row(3, "2024-01-01T00:00:00+00:00", "DELETE")]
    got = {r["event_id"]: r for r in change_images(_vitals(spark, rows), ["event_id"], "operation_type", COLS,
                                                   as_json=False).collect()}
    assert got["EVT000000001"]["before"] is None and got["EVT000000001"]["after"]["heart_rate"] == "80"
    assert got["EVT000000002"]["before"] == got["EVT000000002"]["after"]
    deleted = got["EVT000000003"]
    assert deleted["after"] is None and deleted["before"]["event_id"] == "EVT000000003"
    assert deleted["before"]["heart_rate"] is None


def test_updates_show_the_last_earlier_version(spark):
    rows = [("a", 1, 1, "INSERT", "v1"), ("a", 1, 3, "UPDATE", "v3"), ("a", 1, 2, "update ", "v2"), ("a", 2, 9, "UPDATE", "w"),
            ("a", 1, 4, "DELETE", "v3"), ("a", 1, 5, "UPDATE", "v5"), ("a", None, 1, "INSERT", "n1"), ("a", None, 2, "UPDATE", "n2")]
    df = spark.createDataFrame(rows, "site string, number int, at int, operation string, value string").repartition(3)
    got = {(r["site"], r["number"], r["after"]["at"]): r["before"] and r["before"]["value"]
           for r in change_images(df, ["site", "number"], "operation", as_json=False, version_order=["at"]).collect() if r["after"]}
    # nothing is known before ("a", 2), nor after the deletion
    assert got == {("a", 1, 1): None, ("a", 1, 2): "v1", ("a", 1, 3): "v2", ("a", 2, 9): "w", ("a", 1, 5): "v5",
                   ("a", None, 1): None, ("a", None, 2): "n1"}


def test_filter_on_text_times_reaches_the_scan(spark):
    mark = dt.datetime(2024, 3, 2, 0, 10, tzinfo=dt.timezone.utc)
    late = ["2024-03-02T00:10:00.000001Z", "2024-03-02 00:11:00", " \t2024-03-05T00:00:00Z", "\xa02024-03-05T00:00:00Z",
            "2024-03-01T19:30:00-05:00", "2024-03-01T06:10:01-18:00", "2031-01-01T00:00:00+00:00"]
    early = ["2024-03-02T00:10:00Z", "2024-03-02T05:00:00+05:00", "2023-12-31 23:59:59", " 2024-01-01T00:00:00Z", "2025/99/99 25:61:61", "", None]
    path = tempfile.mkdtemp(prefix="sluice-times-") + "/times"
    spark.createDataFrame([(t,) for t in late + early], "at string").write.parquet(path)
    found = incremental_filter(spark.read.parquet(path), "at", mark)
    assert sorted(r["at"] for r in found.collect()) == sorted(late)
    pushed = found._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ")[1]
    assert "GreaterThanOrEqual(at,2024-03-01)" in pushed


def test_unknown_operation_fails(spark):
    df = _vitals(spark, [_vitals_row(1, "2024-01-01T00:00:00+00:00", "MERGE")])
    with pytest.raises(Exception):
        change_images(df, ["event_id"], "operation_type", COLS).collect()


def test_latest_state_tie_rules(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("j", 5, t1, t1, None), ("j", 7, None, t2, None), ("j", 6, t2, t2, "x"), ("k", -1, None, t1, None)]
    df = spark.createDataFrame(rows, "job_id string, last_offset bigint, last_watermark timestamp, "
                                     "saved_at timestamp, last_txn_id string")
    got = {r["job_id"]: r for r in latest_state(df).collect()}
    assert got["j"]["last_offset"] == 7 and got["j"]["last_watermark"] == t2 and got["j"]["last_txn_id"] == "x"
    assert got["k"]["last_offset"] == -1 and got["k"]["last_watermark"] is None


class _Crash(RuntimeError):
    pass


def test_lab_capture_reads_after_the_watermark(spark, ducks):
    from sluice.plans.capture import TIMESTAMP_CDC_LABS_IDS_SQL, timestamp_cdc_labs

    from .conftest import data_dir
    for folder in ("sf0.01", "odd"):
        events = timestamp_cdc_labs(spark, data_dir(folder))
        got = sorted(r[0] for r in events.select("record_id").collect())
        want = sorted(r[0] for r in ducks(folder).execute(TIMESTAMP_CDC_LABS_IDS_SQL).fetchall())
        assert got == want
        offsets = sorted(r[0] for r in events.select("offset").collect())
        assert offsets == list(range(len(offsets)))


def test_daily_increments_match_a_day_by_day_replay(spark):
    from collections import Counter

    from sluice.functions.parse import parse_timestamp
    from sluice.operators.cdc import latest_state
    from sluice.operators.validate import STATUS, annotate
    from sluice.plans.capture import timestamp_cdc_increments

    from .conftest import data_dir
    d = data_dir("sf0.01")
    raw = spark.read.parquet(f"{d}/vitals_stream.parquet")
    rows = (annotate(raw.withColumn("_day", F.to_date(parse_timestamp("last_updated_at"))), VITALS)
            .where(F.col("_day").isNotNull())
            .select("event_id", "_day", "source_timestamp", STATUS).collect())
    state = latest_state(spark.read.parquet(f"{d}/resume_state.parquet")).where(
        F.col("job_id") == "job_timestamp_cdc_vitals").collect()
    mark = state[0]["last_watermark"] if state else None
    # replay one run per arrival day, each from the mark the previous run saved
    expected = Counter()
    arrived = []
    for day in sorted({r["_day"] for r in rows}):
        arrived += [r for r in rows if r["_day"] == day]
        fresh = [r for r in arrived if r[STATUS] == "accepted" and r["source_timestamp"] is not None
                 and (mark is None or r["source_timestamp"] > mark)]
        expected.update((r["event_id"], day) for r in fresh)
        if fresh:
            mark = max([r["source_timestamp"] for r in fresh] + ([mark] if mark else []))
    got = Counter((r["record_id"], r["run_day"]) for r in timestamp_cdc_increments(spark, d).collect())
    assert got == expected


def test_jobs_resume_in_a_lasting_workspace(spark):
    folder = tempfile.mkdtemp(prefix="sluice-lasting-")
    first = trigger_cdc_vitals(spark, data_dir("sf0.001"), f"{folder}/jobs")
    assert first.count() > 0
    assert trigger_cdc_vitals(spark, data_dir("sf0.001"), f"{folder}/jobs").count() == 0
