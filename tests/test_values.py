"""Value rules on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from sluice.functions.parse import parse_bool, parse_double, parse_long, parse_timestamp
from sluice.functions.render import iso_utc_text
from sluice.functions.text import trim_ws
from sluice.operators.envelope import trace_id


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_trim_every_kind_of_white_space(spark):
    values = [" a ", "\ta b\n", " x　", " y ", "   ", None, "\x1cz\x1f", "in  side"]
    got = _one(spark, values, trim_ws)
    assert got == [v.strip() if v is not None else None for v in values]
    assert _one(spark, got, trim_ws) == got


def test_parse_long_whole_numbers_only(spark):
    values = ["67", "67.0", "6.7e1", " 250 ", "45.5", "abc", "", None, "-1", "+3", "1e30"]
    assert _one(spark, values, parse_long) == [67, 67, 67, 250, None, None, None, None, -1, 3, None]


def test_parse_double_rejects_nan_inf_and_units(spark):
    values = ["1.5", " 2 ", "--", "NaN", "inf", "Infinity", "5 mmol", "", None, ".5", "1e3", "1d"]
    assert _one(spark, values, parse_double) == [1.5, 2.0, None, None, None, None, None, None, None,
                                                 0.5, 1000.0, None]


def test_parse_bool_tokens(spark):
    values = ["True", " TRUE", "1", "y", "False", "0", "no", "maybe", "2", "", None]
    assert _one(spark, values, parse_bool) == [True, True, True, True, False, False, False, None, None,
                                               None, None]


def test_parse_timestamp_value_by_value(spark):
    values = ["2024-03-01T10:00:00+00:00", "2024-03-01 10:00:00", "2024-03-01T12:00:00+02:00",
              "2024-03-01T10:00:00.5Z", "2025/99/99 25:61:61", "12:30:00", "2024-02-30T00:00:00",
              "2024-03-01T10:00:00.1234567", None]
    got = _one(spark, values, parse_timestamp)
    ten = dt.datetime(2024, 3, 1, 10, 0)
    assert got == [ten, ten, ten, ten.replace(microsecond=500000), None, None, None, None, None]


def test_iso_text_fraction_only_when_non_zero(spark):
    df = spark.createDataFrame([(v,) for v in ["2024-03-01T10:00:00Z", "2024-03-01T10:00:00.000250Z"]], "v string")
    got = [r[0] for r in df.select(iso_utc_text(parse_timestamp("v"))).collect()]
    assert got == ["2024-03-01T10:00:00+00:00", "2024-03-01T10:00:00.000250+00:00"]


def test_trace_id_matches_hashlib(spark):
    rows = [("EVT1", "2024-03-01T10:00:00+00:00"), ("EVT2", "2024-03-01T10:00:00.123456+00:00")]
    df = spark.createDataFrame(rows, "rid string, ts string")
    got = [r[0] for r in df.select(trace_id("simulated_vitals_stream", F.col("rid"), F.col("ts"))).collect()]
    want = [hashlib.sha256(f"simulated_vitals_stream|{r}|{t}".encode()).hexdigest() for r, t in rows]
    assert got == want


def test_whole_numbers_are_judged_by_their_digits(spark):
    from sluice.functions.parse import parse_double, parse_long
    texts = ["45.0000000001", "1e-12", "67.0", "6.7e1", "6.70e1", "120e-1", "0e-5", "1.5", "7.", ".0", "-3.0e0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_long("t")).collect()]
    assert got == [None, None, 67, 67, 67, 12, 0, None, 7, 0, -3]
    line = spark.createDataFrame([("12.5\n",)], "t string")
    assert line.select(parse_double("t", trim=False)).first()[0] is None
