"""Synthesis: sizes, key formats, reproducibility, distribution bounds."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from sluice.operators.similarity import kl_divergence, tag
from sluice.operators.synth import synth_keys, synth_table


def _table(spark):
    rows = []
    for i in range(400):
        rows.append((f"REC{i:05d}", str(60 + (i * 37) % 50) if i % 10 else None,
                     ["A", "B", "B", "C"][i % 4] if i % 9 else None,
                     (dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)).isoformat() + "+00:00"))
    return spark.createDataFrame(rows, "rec_id string, score string, grade string, seen_at string")


def test_size_keys_and_reproducible(spark):
    df = _table(spark)
    a = synth_table(df, ["rec_id"], 2, seed=42)
    rows = a.collect()
    assert len(rows) == 800
    assert sorted(r["rec_id"] for r in rows)[:2] == ["REC00001", "REC00002"]
    b = synth_table(df, ["rec_id"], 2, seed=42).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, b))


def test_values_come_from_the_real_pool(spark):
    df = _table(spark)
    out = synth_table(df, ["rec_id"], 2, seed=1).collect()
    assert {r["grade"] for r in out} <= {"A", "B", "C"}
    assert all(r["grade"] is not None for r in out)
    real = [r["seen_at"] for r in df.select(F.col("seen_at").cast("timestamp")).collect()]
    lo, hi = min(real), max(real) + dt.timedelta(seconds=3599)
    assert all(lo <= r["seen_at"] <= hi for r in out)


def test_numeric_column_stays_close(spark):
    df = _table(spark)
    out = synth_table(df, ["rec_id"], 2, seed=3)
    samples = tag(df, "a", {"score": F.col("score").cast("double")}).unionByName(
        tag(out, "b", {"score": F.col("score")}))
    assert kl_divergence(samples).collect()[0]["kl"] < 0.05


def test_key_padding_grows_when_needed(spark):
    keys = [r["key"] for r in synth_keys(spark, 12, "K", 1).collect()]
    assert keys[:2] == ["K1", "K2"] and keys[-1] == "K12"


def test_similarity_report_scores_stay_small(spark):
    from sluice.plans.synthesis import similarity_report

    from .conftest import data_dir
    rows = similarity_report(spark, data_dir("sf0.01")).collect()
    assert {r["source_id"] for r in rows} <= {"encounter_master", "diagnosis_events", "lab_results",
                                              "mortality_registry", "simulated_vitals_stream"}
    big = [r for r in rows if r["real_rows"] >= 200]
    assert big and all(r["kl"] < 0.01 for r in big), [(r["source_id"], r["column_name"], r["kl"]) for r in big]
    assert all(r["synth_rows"] == 2 * r["real_rows"] for r in rows)


def test_synthetic_categories_keep_their_shares(spark):
    from sluice.plans.synthesis import synth_categorical
    from sluice.sources.tables import read_table

    from .conftest import data_dir
    real = read_table(spark, data_dir("sf0.01"), "vitals_stream").where("signal_quality is not null")
    n_real = real.count()
    real_share = {r[0]: r[1] / n_real for r in real.groupBy("signal_quality").count().collect()}
    out = synth_categorical(spark, data_dir("sf0.01"))
    n_out = out.count()
    out_share = {r[0]: r[1] / n_out for r in out.groupBy("signal_quality").count().collect()}
    assert set(out_share) <= set(real_share)
    assert all(abs(out_share.get(k, 0.0) - v) <= 0.01 for k, v in real_share.items())


def test_top_values_from_shared_counts_match(spark):
    from sluice.operators.profile import column_stats, profile_top_values, value_counts
    from sluice.sources.tables import read_table

    from .conftest import data_dir
    df = read_table(spark, data_dir("odd"), "vitals_stream")
    direct = sorted(map(tuple, profile_top_values(df).collect()))
    shared = sorted(map(tuple, profile_top_values(df, kinds=column_stats(df), counts=value_counts(df)).collect()))
    assert direct == shared


def test_approximate_distinct_counts_stay_close_to_exact(spark):
    from sluice.operators.profile import profile_columns, profile_columns_approx
    from sluice.sources.tables import read_table

    from .conftest import data_dir
    df = read_table(spark, data_dir("sf0.01"), "vitals_stream")
    exact = {r["column_name"]: r["distinct_count"] for r in profile_columns(df).collect()}
    approx = {r["column_name"]: r["approx_distinct"] for r in profile_columns_approx(df).collect()}
    assert set(exact) == set(approx)
    for name, n in exact.items():
        bound = 1 if n < 100 else 0.05 * n
        assert abs(approx[name] - n) <= bound, (name, n, approx[name])


def test_synthetic_rows_do_not_depend_on_partitions_and_columns_are_independent(spark):
    from sluice.operators.synth import synth_table
    rows = [(f"K{i:03d}", f"a{i}", f"b{i}", None) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, a string, b string, none string")
    one, two = (sorted(map(tuple, synth_table(df.repartition(n), ["k"]).collect())) for n in (2, 5))
    assert one == two and len(one) == 80
    shifts = {(int(r[1][1:]) - int(r[2][1:])) % 40 for r in one}
    assert len(shifts) > 10
    assert all(r[3] is None for r in one)


def test_categories_of_many_values_fill_every_row_without_a_join(spark):
    df = spark.range(300).select(F.format_string("G%03d", F.col("id") % 100).alias("grade"))
    synth = synth_table(df, (), 2, seed=42)
    # the values are few, but the cells made from them are as many as the rows: too many to send to every task
    assert "LeftOuter" not in synth._jdf.queryExecution().optimizedPlan().toString()
    assert Counter(r["grade"] for r in synth.collect()) == {f"G{i:03d}": 6 for i in range(100)}


def test_numbers_of_many_values_fill_every_row_without_a_join(spark):
    synth = synth_table(spark.range(300).select(F.col("id").cast("string").alias("score")), (), 2, seed=42)
    assert "LeftOuter" not in synth._jdf.queryExecution().optimizedPlan().toString()
    scores = [r["score"] for r in synth.collect()]
    assert len(scores) == 600 and None not in scores


def test_cells_of_a_single_column_are_the_rows(spark):
    df = spark.range(300).select(F.col("id").cast("string").alias("score"))
    plan = synth_table(df, (), 2, seed=42)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [_row" not in plan


def test_rows_of_cells_are_found_without_a_lambda_and_fill_every_place(spark):
    df = spark.range(300).select(F.col("id").cast("string").alias("a"), F.format_string("G%03d", "id").alias("b"))
    synth = synth_table(df, (), 2, seed=42)
    assert "lambda" not in synth._jdf.queryExecution().optimizedPlan().toString()
    rows = synth.collect()
    assert Counter(r["b"] for r in rows) == {f"G{i:03d}": 2 for i in range(300)}
    assert len({(round(r["a"] / 20), r["b"]) for r in rows}) > 500


def test_each_task_counts_the_values_of_one_column(spark, tmp_path):
    from sluice.operators.profile import long_form
    spark.range(100, numPartitions=1).select(F.col("id").alias("a"), (F.col("id") % 3).alias("b")).write.parquet(f"{tmp_path}/t")
    cells = long_form(spark.read.parquet(f"{tmp_path}/t")).withColumn("task", F.spark_partition_id())
    tasks = cells.groupBy("task").agg(F.count_distinct("column_name").alias("columns")).collect()
    assert [r["columns"] for r in tasks] == [1, 1]


def test_numbers_are_hashed_as_in_columns(spark):
    import numpy as np
    from sluice.functions.draws import hashed_numbers
    pairs = [(0, 5), (-1, 2 ** 62), (123456789, -7), (-2 ** 63, 2 ** 63 - 1)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint").select(F.xxhash64("a", "b").alias("h"))
    a, b = np.array(pairs, np.int64).T
    assert [r["h"] for r in df.collect()] == hashed_numbers(b, hashed_numbers(a)).tolist()


def test_columns_of_thousands_of_values_are_not_shuffled_as_cells(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("a"), F.format_string("G%04d", "id").alias("b"))
    synth = synth_table(df, (), 2, seed=42)
    plan = synth._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" not in plan and "Aggregate" not in plan
    assert Counter(r["b"] for r in synth.collect()) == {f"G{i:04d}": 2 for i in range(1000)}


def test_looked_up_and_expanded_values_fall_into_the_same_rows(spark, monkeypatch):
    from sluice.operators import synth
    df = spark.range(300).select(F.col("id").cast("string").alias("a"), F.format_string("G%03d", F.col("id") % 90).alias("b"),
                                 F.format_string("2024-01-01T00:%02d:00Z", F.col("id") % 60).alias("seen_at"))
    found = sorted(map(tuple, synth_table(df, (), 3).collect()))
    monkeypatch.setattr(synth, "LOOKED_UP", 70)  # a and b are expanded
    monkeypatch.setattr(synth, "ROWS", 256)
    assert sorted(map(tuple, synth_table(df, (), 3).collect())) == found
