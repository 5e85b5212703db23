"""Numbering rows in order: gap-free, brute-force equal, layout independent."""

from __future__ import annotations

from pyspark.sql import functions as F

import random

import pytest

from sluice.operators import ordering
from sluice.operators.ordering import Key, assign_batches, first_rows, rank_rows, resample_to_size, with_neighbours


def _frame(spark, n_parts):
    # a hot group of identical copies holding a third of the rows, plus distinct rows
    rows = [(1, "hot")] * 300 + [(i, f"k{i % 7}") for i in range(600)]
    return spark.createDataFrame(rows, "k int, tag string").repartition(n_parts)


def test_rank_rows_matches_brute_force_and_is_gap_free(spark):
    df = _frame(spark, 5)
    got = rank_rows(df, ["k", "tag"], start=10, name="offset").collect()
    offsets = sorted(r["offset"] for r in got)
    assert offsets == list(range(10, 10 + 900))
    expected = sorted((r["k"], r["tag"]) for r in df.collect())
    by_offset = [(r["k"], r["tag"]) for r in sorted(got, key=lambda r: r["offset"])]
    assert by_offset == expected


def test_rank_rows_independent_of_layout(spark):
    a = rank_rows(_frame(spark, 2), ["k", "tag"]).collect()
    b = rank_rows(_frame(spark, 7), ["k", "tag"], partitions=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_first_rows_and_batches(spark):
    df = spark.createDataFrame([(i, f"e{i:03d}") for i in range(95)], "t int, id string")
    top = first_rows(df, [Key("t", descending=True)], 10).orderBy("position").collect()
    assert [r["t"] for r in top] == list(range(94, 84, -1))
    b = assign_batches(df, ["t"], 10, 30).collect()
    assert len(b) == 95 and max(r["batch"] for r in b) == 9
    assert sum(1 for r in b if r["batch"] == 9) == 5


def test_resample_exact_size_and_reproducible(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "v int")
    one = resample_to_size(df, ["v"], 50, seed=42).collect()
    two = resample_to_size(df, ["v"], 50, seed=42).collect()
    assert len(one) == 50 and sorted(r["v"] for r in one) == sorted(r["v"] for r in two)
    assert set(r["v"] for r in one) <= set(range(7))
    assert len(resample_to_size(df, ["v"], 5).collect()) == 5


def test_burst_replay_draws_from_a_small_table(spark):
    from sluice.plans.replay import resample_to_size as burst

    from .conftest import data_dir
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/vitals_stream.parquet")
    assert raw.count() < 5000
    out = burst(spark, data_dir("sf0.001"))
    rows = out.collect()
    assert len(rows) == 5000
    # every drawn row is a copy of an input row
    assert out.select(*raw.columns).subtract(raw.select(*raw.columns)).count() == 0
    again = burst(spark, data_dir("sf0.001")).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))


@pytest.mark.parametrize("n, descending, nulls_last", [
    (1, False, True), (30, True, False), (400, False, False), (400, True, True), (2500, False, True), (9000, True, False)])
def test_first_rows_of_a_large_table(spark, monkeypatch, n, descending, nulls_last):
    monkeypatch.setattr(ordering, "SAMPLE", 200)
    draw = random.Random(n)
    # a third of the rows have one key, some have none
    rows = [(draw.choice([7, None, *[draw.randrange(1000)] * 4]) if i % 3 else 500, f"k{draw.randrange(50):02d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "t int, id string").withColumn("t", F.timestamp_seconds("t")).repartition(4)
    cut = ordering.cut_behind(df, [Key("t", descending, nulls_last), Key("id")], n)
    found = first_rows(df, [Key("t", descending, nulls_last), Key("id")], n).select(F.unix_seconds("t"), "id", "position").collect()
    place = lambda r: ((r[0] is None) == nulls_last, (-r[0] if descending else r[0]) if r[0] is not None else 0, r[1])
    assert [tuple(r)[:2] for r in sorted(found, key=lambda r: r[2])] == sorted(rows, key=place)[:n]
    assert [r[2] for r in sorted(found, key=lambda r: r[2])] == list(range(min(n, 5000)))
    # few rows are moved besides those wanted and those of the common key
    assert min(n, 5000) <= cut.count() <= max(2 * n, 200) + 1700


def test_neighbours_within_each_key(spark):
    rows = [("a", i, f"v{i}") for i in range(200)] + [("b", 5, "x"), (None, 1, "n1"), (None, 2, "n2")]
    df = spark.createDataFrame(rows, "key string, at int, value string").repartition(5)
    found = {(r["key"], r["at"]): (r["older"] and r["older"]["at"], r["newer"] and r["newer"]["value"])
             for r in with_neighbours(df, ["key"], ["at"], before="older", after="newer").collect()}
    assert found == {**{("a", i): (i - 1 if i else None, f"v{i + 1}" if i < 199 else None) for i in range(200)},
                     ("b", 5): (None, None), (None, 1): (None, "n2"), (None, 2): (1, None)}


def test_running_totals(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TOTAL_BLOCK", 40)
    rows = [(i * 7 % 300, i % 5) for i in range(300)]
    found = ordering.running_total(spark.createDataFrame(rows, "at int, n int").repartition(6), ["at"], "n", "before").collect()
    assert {r["at"]: r["before"] for r in found} == {at: sum(n for other, n in rows if other < at) for at, _ in rows}
