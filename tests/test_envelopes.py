"""Landed envelopes: ids, source times, trace ids and payloads of accepted rows."""

from __future__ import annotations

import json
from collections import Counter

from sluice.catalog import ENCOUNTERS
from sluice.plans import loads, quality
from sluice.plans.sqlparts import accepted_inline, iso_text, to_ts

from .conftest import data_dir

ENVELOPE_SQL = (
    "WITH a AS (SELECT encounter_id AS record_id, "
    f"{iso_text('coalesce(' + to_ts('last_updated_at') + ', ' + to_ts('admit_datetime') + ')')} AS st "
    f"FROM encounter_master e WHERE {accepted_inline(ENCOUNTERS, 'e.')}) "
    "SELECT record_id, st, sha256('encounter_master|' || record_id || '|' || st) FROM a")


def test_envelope_lineage_columns_match_sql(spark, ducks):
    env = loads.snapshot_load_encounters(spark, data_dir("sf0.01"))
    got = Counter(tuple(r) for r in env.select("record_id", "source_timestamp", "trace_id").collect())
    want = Counter(tuple(r) for r in ducks("sf0.01").execute(ENVELOPE_SQL).fetchall())
    assert got == want
    fixed = env.select("operation_type", "schema_version", "source_id", "dataset_id").distinct().collect()
    assert [tuple(r) for r in fixed] == [("SNAPSHOT", "v1", "encounter_master", "encounter_dataset")]
    assert env.select("event_id").distinct().count() == env.count()


def test_envelope_payload_is_the_cleaned_row(spark):
    env = loads.snapshot_load_encounters(spark, data_dir("sf0.01"))
    payloads = Counter(json.dumps(json.loads(r["payload"]), sort_keys=True) for r in env.collect())
    clean = quality.clean_encounters(spark, data_dir("sf0.01"))
    accepted = loads.run_snapshot(spark, data_dir("sf0.01"), "encounter_master").accepted
    assert sum(payloads.values()) == accepted
    keys = set(json.loads(next(iter(payloads)))) if payloads else set()
    assert keys == set(clean.columns)
