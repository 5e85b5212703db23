"""Contract validation and routing on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.catalog import ENCOUNTERS, LABS, VITALS
from sluice.operators.validate import ERRORS, STATUS, annotate, missing_column_errors, unit_errors, validate
from sluice.specs import REJECT, Contract

ENC_COLS = list(ENCOUNTERS.columns)


def _enc(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ENC_COLS))


def _row(**over):
    base = dict(encounter_id="ENC0000001", patient_id="PAT0000001", admit_datetime="2024-06-01T00:00:00+00:00",
                discharge_datetime=None, age="67.0", gender=" m ", admission_type="emergncy_bad",
                admission_service="icu", discharge_disposition=None, expired_flag=" TRUE", los_days="-3",
                location=" ward_a\t", last_updated_at="2024-06-02 00:00:00")
    base.update(over)
    return tuple(base[c] for c in ENC_COLS)


def test_cleaning_accepts_dirty_but_fixable_rows(spark):
    res = validate(_enc(spark, [_row()]), ENCOUNTERS)
    row = res.accepted.collect()[0]
    assert row["age"] == 67 and row["gender"] == "M" and row["admission_type"] is None
    assert row["location"] == "WARD_A" and row["expired_flag"] is True and row["los_days"] == -3.0


def test_junk_turns_into_null_required_and_enum_errors(spark):
    rows = [_row(), _row(encounter_id="ENC2", expired_flag="maybe", gender="X", admit_datetime="2025/99/99 25:61:61")]
    res = validate(_enc(spark, rows), ENCOUNTERS)
    errs = sorted((r["record_key"], r["column"], r["error_type"]) for r in res.errors().collect())
    assert errs == [("ENC2", "admit_datetime", "null_required"), ("ENC2", "expired_flag", "null_required"),
                    ("ENC2", "gender", "invalid_enum")]
    assert res.accepted.count() == 1 and res.quarantined.count() == 1 and res.rejected.count() == 0


def test_missing_required_columns_are_table_level(spark):
    df = _enc(spark, [_row()]).drop("patient_id", "admit_datetime", "last_updated_at")
    errs = missing_column_errors(spark, df, ENCOUNTERS).collect()
    assert sorted(e["column"] for e in errs) == ["admit_datetime", "last_updated_at", "patient_id"]
    assert all(e["record_key"] is None for e in errs)
    res = validate(df, ENCOUNTERS)
    assert res.quarantined.count() == 0
    with pytest.raises(ValueError):
        validate(df, ENCOUNTERS, strict=True)


def test_lab_checks_without_cleaning(spark):
    cols = list(LABS.columns)
    base = dict(lab_result_id="L1", encounter_id="E", patient_id="P", result_timestamp="junk time",
                test_name="Hemoglobin", result_value="45.5", unit="g/dL", normal_range=None,
                result_comment=None, last_updated_at="2024-01-01T00:00:00+00:00")
    variants = [dict(), dict(lab_result_id="L2", unit="g/L"), dict(lab_result_id="L3", result_value="pending"),
                dict(lab_result_id="L4", test_name="Hb", unit="g/L"), dict(lab_result_id="L5", unit=None),
                dict(lab_result_id="L6", test_name="hemoglobin", unit="x")]
    rows = [tuple({**base, **v}[c] for c in cols) for v in variants]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    annotated = annotate(df, LABS)
    got = {r["lab_result_id"]: sorted(e["error_type"] for e in r[ERRORS]) for r in annotated.collect()}
    assert got == {"L1": [], "L2": ["invalid_unit"], "L3": ["type_mismatch"], "L4": [],
                   "L5": ["null_required"], "L6": []}
    msg = [e["message"] for r in annotated.collect() for e in r[ERRORS] if e["error_type"] == "invalid_unit"]
    assert msg == ["test_name=Hemoglobin has invalid unit=g/L; allowed=['g/dL']"]


def test_reject_policy_routes_to_rejected(spark):
    strict = Contract(**{**LABS.__dict__, "policy": REJECT})
    cols = list(LABS.columns)
    row = tuple(None if c == "unit" else "x" for c in cols)
    df = spark.createDataFrame([row], ", ".join(f"{c} string" for c in cols))
    assert [r[STATUS] for r in annotate(df, strict).collect()] == ["rejected"]


def test_cleaning_twice_equals_once(spark):
    from sluice.operators.clean import auto_coerce
    once = auto_coerce(_enc(spark, [_row(), _row(age="abc")]), ENCOUNTERS)
    twice = auto_coerce(once, ENCOUNTERS)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_validation_plan_has_no_python_and_no_shuffle(spark):
    from sluice.sources.tables import read_table
    from .conftest import data_dir
    df = annotate(read_table(spark, data_dir("sf0.01"), "vitals_stream"), VITALS)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
    assert "*(" in plan


def test_units_by_a_large_table_of_rules(spark):
    rules = spark.range(100_000).selectExpr("concat('T', id) AS test", "array(concat('u', id % 7), 'any') AS allowed")
    rules = rules.union(spark.createDataFrame([("T1", ["more"]), ("T2", None), (None, ["u1"])], "test string, allowed array<string>"))
    rows = [(f"r{i}", "T1", "u1") for i in range(2000)] + [("a", "T1", "u2"), ("b", "T1", "more"), ("c", "T2", "any"), ("d", "T99999", "u1"),
                                                          ("d", "T99999", "u1"), ("e", "none", "u2"), ("f", None, "u2"), ("g", "T1", None)]
    df = spark.createDataFrame(rows, "id string, test_name string, unit string")
    found = sorted(tuple(r) for r in unit_errors(df, rules, "id").collect())
    message = "test_name={} has invalid unit={}; allowed=['{}']".format
    assert found == [("a", "unit", "invalid_unit", message("T1", "u2", "any', 'more', 'u1"))] + [
        ("d", "unit", "invalid_unit", message("T99999", "u1", "any', 'u" + str(99999 % 7)))] * 2
