"""CSV and JSON round trips keep white space, line breaks, Unicode and nulls."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql.types import LongType, StringType, StructField, StructType

from sluice.sources.files import (read_csv_text, read_csv_written, read_jsonl, text_schema, write_csv,
                                  write_jsonl)
from sluice.sources.sinks import BatchSink, append_quarantine, read_quarantine

# made-up rows with awkward text for the round trips
ROWS = [("a", " padded\t", "line\nbreak", "Zoë — ü"), ("b", "", None, "comma, \"quoted\""),
        ("c", "NA", "null", " ")]


def _df(spark):
    return spark.createDataFrame(ROWS, "k string, x string, y string, z string")


def test_csv_sink_round_trip(spark):
    path = tempfile.mkdtemp(prefix="sluice-csv-") + "/out"
    write_csv(_df(spark), path)
    back = sorted(map(tuple, read_csv_written(spark, path, ["k", "x", "y", "z"]).collect()), key=repr)
    assert back == sorted(ROWS, key=repr)


def test_csv_scan_turns_null_tokens_into_null(spark):
    path = tempfile.mkdtemp(prefix="sluice-csv-") + "/out"
    write_csv(_df(spark), path)
    got = {r["k"]: r for r in read_csv_text(spark, path).collect()}
    assert got["c"]["x"] is None and got["c"]["y"] is None and got["c"]["z"] == " "
    assert got["b"]["x"] is None and got["a"]["y"] == "line\nbreak"


def test_jsonl_missing_path_and_blank_lines(spark):
    schema = StructType([StructField("k", StringType()), StructField("n", LongType())])
    missing = read_jsonl(spark, "/nonexistent/sluice/path", schema)
    assert missing.count() == 0 and missing.columns == ["k", "n"]
    folder = tempfile.mkdtemp(prefix="sluice-jsonl-")
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as fh:
        fh.write('{"k": "a", "n": 1}\n\n\n{"k": null, "n": 2}\n')
    got = sorted((tuple(r) for r in read_jsonl(spark, folder, schema).collect()), key=repr)
    assert got == sorted([("a", 1), (None, 2)], key=repr)


def test_jsonl_overwrite_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="sluice-jsonl-") + "/out"
    write_jsonl(_df(spark), path)
    write_jsonl(_df(spark), path)
    back = read_jsonl(spark, path, text_schema(["k", "x", "y", "z"])).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(ROWS, key=repr)


def test_batch_sink_retry_replaces_and_empty_batch_writes_nothing(spark):
    sink = BatchSink(spark, tempfile.mkdtemp(prefix="sluice-sink-") + "/events")
    df = _df(spark)
    assert sink.write_batch(df, 1) == 3
    assert sink.write_batch(df, 1) == 3
    assert sink.write_batch(df.limit(0), 2) == 0
    got = sink.read().groupBy("batch_id").count().collect()
    assert [(r["batch_id"], r["count"]) for r in got] == [(1, 3)]


def test_quarantine_aligns_columns_by_name(spark):
    path = tempfile.mkdtemp(prefix="sluice-q-") + "/q"
    append_quarantine(_df(spark).drop("z"), path, "r1")
    append_quarantine(_df(spark), path, "r2")
    back = read_quarantine(spark, path)
    assert back.count() == 6 and back.where("run_id = 'r1' and z is not null").count() == 0


def test_quarantined_runs_whose_types_differ(spark):
    path = tempfile.mkdtemp(prefix="sluice-quarantine-") + "/store"
    append_quarantine(spark.createDataFrame([("a", 67), ("b", None)], "id string, age int"), path, "r1")
    append_quarantine(spark.createDataFrame([("c", "67.0", "x")], "id string, age string, note string"), path, "r2")
    append_quarantine(spark.createDataFrame([("d", 5)], "id string, age int"), path, "r3")
    found = {r["id"]: (r["age"], r["note"], r["run_id"]) for r in read_quarantine(spark, path).collect()}
    assert found == {"a": ("67", None, "r1"), "b": (None, None, "r1"), "c": ("67.0", "x", "r2"), "d": ("5", None, "r3")}


def test_event_logs_are_compressed_and_read_back(spark):
    sink = BatchSink(spark, tempfile.mkdtemp(prefix="sluice-log-") + "/events", fmt="json")
    sink.write_batch(_df(spark), 1)
    files = sink.read(_df(spark).schema).inputFiles()
    assert files and all(f.endswith(".json.gz") for f in files)
    assert sorted(map(tuple, sink.read(_df(spark).schema).drop("batch_id").collect()), key=repr) == sorted(ROWS, key=repr)


def test_large_json_lines_are_compressed_and_read_back(spark):
    path = tempfile.mkdtemp(prefix="sluice-jsonl-") + "/out"
    write_jsonl(_df(spark), path, compressed=True)
    back = read_jsonl(spark, path, _df(spark).schema)
    assert all(f.endswith(".json.gz") for f in back.inputFiles())
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ROWS, key=repr)
