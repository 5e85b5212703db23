"""Operators on embeddings against brute force over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import hard_negatives, vector_copies

SCHEMA = "vec_id bigint, embedding array<float>, label int"
SIZE = 12


def vectors(n: int) -> list[tuple]:
    """Random vectors, chains of near copies, exact and scaled copies, and all kinds of odd rows."""
    draw = random.Random(n)
    rows = [(i, [float(np.float32(draw.gauss(0, 1))) for _ in range(SIZE)], i % 3) for i in range(n)]
    for i in range(n // 3):  # each near the one before
        before = rows[-1][1] if i % 12 else rows[i][1]
        rows.append((n + i, [float(np.float32(x + draw.gauss(0, 0.08))) for x in before], rows[-1][2] if i % 12 else rows[i][2]))
    far = 10 * n
    return rows + [(far, rows[4][1], rows[4][2]), (far + 1, [2 * x for x in rows[4][1]], rows[4][2]),
                   (far + 2, rows[4][1], (rows[4][2] + 1) % 3), (far + 3, rows[4][1], None), (far + 4, None, 1), (far + 5, [], 1),
                   (far + 6, [0.0] * SIZE, 1), (far + 7, [math.nan] + [1.0] * (SIZE - 1), 1),
                   (far + 8, [None] + [1.0] * (SIZE - 1), 1), (far + 9, [math.inf] * SIZE, 1), (far + 10, [1.0, 2.0], 1),
                   (far + 11, [1.0, 2.01], 1), (None, [1.0, 2.0], 1)]


def usable(row: tuple) -> bool:
    return None not in row and bool(row[1]) and all(x is not None and math.isfinite(x) for x in row[1])


def brute_links(rows: list[tuple], least: float) -> dict[int, tuple[int, int]]:
    """Links and smallest reachable id of each row with an id."""
    good = [r for r in rows if usable(r) and any(r[1])]
    near = {r[0]: {r[0]} for r in rows if r[0] is not None}
    for a in good:
        for b in good:
            if a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], float), np.array(b[1], float)
                if x @ y / math.sqrt((x @ x) * (y @ y)) >= least:
                    near[a[0]].add(b[0])
    root = {i: min(own) for i, own in near.items()}
    while any(root[i] > min(root[j] for j in own) for i, own in near.items()):
        root = {i: min(root[j] for j in own) for i, own in near.items()}
    return {i: (len(own) - 1, root[i]) for i, own in near.items()}


@pytest.mark.parametrize("least, blocks", [(0.98, None), (0.9, (16, 24))])
def test_near_vectors_are_those_of_all_pairs(spark, monkeypatch, least, blocks):
    if blocks:  # many cells, and cells of many blocks
        monkeypatch.setattr(vector_copies, "OWN_BLOCK", blocks[0])
        monkeypatch.setattr(vector_copies, "NEAR_BLOCK", blocks[1])
    rows = vectors(150)
    table = spark.createDataFrame(rows, SCHEMA).withColumn("doc", F.lit("other")).withColumn("cell", F.lit(1)).repartition(3)
    found = vector_copies.near_vectors(table, least=least).collect()
    want = brute_links(rows, least)
    assert len(found) == len(rows)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found if r["vec_id"] is not None} == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found if r["vec_id"] is not None)
    assert [tuple(r) for r in found if r["vec_id"] is None] == [(None, 0, None, None)]


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 1)] * 3 + [(2, [0.0, 1.0], 1)], SCHEMA)
    assert sorted(tuple(r) for r in vector_copies.near_vectors(table).collect()) == [(1, 2, 1, True)] * 3 + [(2, 0, 2, True)]
    none = spark.createDataFrame([], SCHEMA)
    assert vector_copies.near_vectors(none).count() == 0
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0


def brute_negatives(rows: list[tuple], anchors, positives=5, negatives=10) -> set[tuple]:
    good = {r[0]: (np.floor(256 * np.array(r[1], float)).astype(int), r[2]) for r in rows if usable(r)}
    found = set()
    for a in filter(anchors, good):
        own, label = good[a]
        score = {i: int(own @ x) for i, (x, _) in good.items() if i != a and len(x) == len(own)}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if good[i][1] == label][:positives]:
            hard = [i for i in best if good[i][1] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:negatives]
            found |= {(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(hard)}
    return found


@pytest.mark.parametrize("bucket", [8192, 20])
def test_hard_negatives_are_those_of_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(hard_negatives, "BUCKET", bucket)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    rows = vectors(150)
    rows += [(2000 + i, rows[i][1], (rows[i][2] + 1) % 3) for i in range(40)]  # ties
    table = spark.createDataFrame(rows + rows[:5], SCHEMA).withColumn("id", F.lit("other")).withColumn("bucket", F.lit(1))
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_negatives(rows, lambda i: i % 5 == 0)


def test_coordinate_ranges_keep_every_row_that_scores_enough():
    draw = np.random.default_rng(5)
    # few coordinates carry most of each vector, so ranges are narrow
    rows = np.floor(draw.normal(size=(400, 8)) * 100 * np.array([9, 5, 1, 1, 1, 1, 1, 1]))
    bucket = hard_negatives.LengthBucket(rows)
    pruned = 0
    for anchor in rows[:40]:
        for least in np.quantile(rows @ anchor, [0.5, 0.9, 0.99, 1]):
            found = bucket.candidates(anchor, least)
            if found is not None:
                assert set(np.flatnonzero(rows @ anchor >= least)) <= set(found)
                pruned += len(rows) - len(found)
    assert pruned > 1000
