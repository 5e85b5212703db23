"""Hard negatives for anchors: rows of another label that score nearly as high as a positive.

A score is the inner product of two vectors of whole numbers, so it is exact.
The greatest scores of each anchor are found by pruning on single
coordinates.  Rows are dealt into buckets by length, longest first.  Within
a bucket of vectors no longer than L, a row can only reach score s with an
anchor q when their cosine is at least s / (|q| L).  That bounds the angle
between them, and with it each of the row's coordinates.  The bucket keeps its
rows sorted by every coordinate; the feasible ranges of the anchor's largest
coordinates are cut out of these lists and intersected, and only rows in
all of them are scored.

Buckets are searched in rounds, each over several times as many as before.
The scores found so far tell which ones can still matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordering import rank_rows
from ..sources.tables import read_table
from .common import keep, quoted

#: Rows in a bucket, and anchors that meet them in one task.
BUCKET = 8192
ANCHORS = 1024

#: Buckets of a round for each one searched before.
GROWTH = 8

#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4

_LOWEST, _HIGHEST = -2 ** 62, 2 ** 62
_SLACK = 1e-9


def scorable(vectors: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """Rows that take part, as (id, label, vector of whole numbers, components, bucket)."""
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = (vectors.select(quoted(key).alias("id"), quoted(label).alias("label"), quoted(vector).alias("vector"))
            .where(usable).withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)))
            .distinct())
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    rows = rows.select("id", "label", "vector", F.size("vector").alias("components"), squares.alias("squares"))
    ranked = rank_rows(rows, [F.col("squares").desc(), F.col("id")], name="place")
    return keep(ranked.withColumn("bucket", F.floor(F.col("place") / BUCKET)).drop("place"), "vectors-by-length")


class LengthBucket:
    """Rows of similar length with a sorted list for each coordinate."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.sqrt((vectors * vectors).sum(1))
        self.longest = lengths.max()
        directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.lists = np.take_along_axis(directions, self.order, axis=0)
        self.directions = directions

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray | None:
        """Numbers of the rows that may score ``least`` or more; None for all."""
        length = np.sqrt(anchor @ anchor)
        if least <= 0 or length == 0:
            return None if least <= 0 else np.zeros(0, np.int64)
        cosine = least / (length * self.longest) if self.longest else 2.0
        if cosine > 1 + _SLACK:
            return np.zeros(0, np.int64)
        spread = np.arccos(min(cosine, 1.0)) + 1e-6
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        angles = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(angles + spread, np.pi)) - _SLACK, np.cos(np.maximum(angles - spread, 0)) + _SLACK
        starts = [np.searchsorted(self.lists[:, f], x) for f, x in zip(focus, low)]
        ends = [np.searchsorted(self.lists[:, f], x, side="right") for f, x in zip(focus, high)]
        first = int(np.argmin(np.subtract(ends, starts)))
        found = self.order[starts[first]:ends[first], focus[first]]
        for n, f in enumerate(focus):
            if n != first:
                own = self.directions[found, f]
                found = found[(own >= low[n]) & (own <= high[n])]
        return found


def greatest(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores, ties by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def search(rows: DataFrame, anchors: DataFrame, first: int, last: int, k: int, same: bool) -> DataFrame:
    """For each anchor and window the ``k`` best rows of each bucket from ``first`` to before ``last``.

    ``anchors`` have ``lows`` and ``highs``, the bounds of their windows.
    ``same`` tells whether rows must have the anchor's label or another one.
    """
    blocks = max(1, -(-anchors.count() // ANCHORS))
    left = (rows.where((F.col("bucket") >= first) & (F.col("bucket") < last)).drop("squares")
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    right = (anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .withColumn("bucket", F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(last - 1).cast("bigint")))))
    together = ["components", "bucket", "block"]

    def vectors_of(table):
        found = table.column("vector").combine_chunks().flatten().to_numpy()
        return found.astype(np.float64).reshape(table.num_rows, -1)

    def score(found, asking):
        out = [[], [], [], []]
        if found.num_rows and asking.num_rows:
            ids, labels = found.column("id").to_numpy(), found.column("label").to_numpy()
            bucket = LengthBucket(vectors_of(found))
            queries = vectors_of(asking)
            own_ids, own_labels = asking.column("id").to_numpy(), asking.column("label").to_numpy()
            lows, highs = asking.column("lows").to_pylist(), asking.column("highs").to_pylist()
            for n, anchor in enumerate(queries):
                at = bucket.candidates(anchor, min(lows[n]))
                # where little is pruned, scoring all rows in place is cheaper than copying most
                if at is None or len(at) > len(ids) // 2:
                    at = np.arange(len(ids))
                    scores = bucket.vectors @ anchor
                else:
                    scores = bucket.vectors[at] @ anchor
                fitting = (labels[at] == own_labels[n]) == same
                fitting &= (scores >= min(lows[n])) & (ids[at] != own_ids[n])
                at, scores = at[fitting], scores[fitting]
                for window, (low, high) in enumerate(zip(lows[n], highs[n])):
                    inside = np.flatnonzero((scores >= low) & (scores <= high))
                    best = inside[greatest(ids[at[inside]], scores[inside], k)]
                    for column, values in zip(out, ([own_ids[n]] * len(best), [window] * len(best), ids[at[best]], scores[best])):
                        column.extend(values)
        return pa.table({"anchor": pa.array(out[0], pa.int64()), "window": pa.array(out[1], pa.int32()),
                         "id": pa.array(out[2], pa.int64()), "score": pa.array(np.array(out[3], np.int64))})

    return (left.groupBy(*together).cogroup(right.groupBy(*together))
            .applyInArrow(score, "anchor bigint, window int, id bigint, score bigint"))


def best_rows(rows: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """The first ``k`` rows in each window of each anchor: anchor, window, id, score, rank (from 1)."""
    buckets = (rows.agg(F.max("bucket")).first()[0] or 0) + 1
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    found, first = None, 0
    while first < buckets:
        last = min(buckets, max(1, first * (GROWTH + 1)))
        bounded = anchors
        if found is not None:
            # a window that already has k rows only needs better ones
            full = (found.where(F.col("rank") == k).groupBy(F.col("anchor").alias("id"))
                    .agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("full")))
            raised = F.transform("lows", lambda low, n: F.greatest(low, F.try_element_at("full", n)))
            bounded = anchors.join(full, "id", "left").withColumn("lows", F.when(F.col("full").isNull(), F.col("lows"))
                                                                  .otherwise(raised)).drop("full")
        new = search(rows, bounded, first, last, k, same)
        if found is not None:
            new = new.union(found.drop("rank"))
        found = keep(new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best-scores")
        first = last
    return found


def hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   scale: int = 256) -> DataFrame:
    """For each anchor and positive the best-scoring rows of other labels, but not above the positive.

    ``anchors`` is a condition on the columns of ``vectors``.  Components
    are multiplied by ``scale`` and rounded down; the score of two rows is
    the inner product of the results, which must stay below 2^53.  Equal
    scores are taken by smaller id.  An anchor's positives are its first
    ``positives`` other rows of the same label.  A row of another label is a
    negative for a positive if its score is ``least`` to ``most`` percent of
    the positive's; the first ``negatives`` are returned, as anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.

    Rows without an id, a label or a vector, and those with an empty vector or
    a null or non-finite component take no part.  Repeated rows count once.
    Vectors are compared with those of equally many components.  Ids and
    labels are whole numbers.  Other columns are left out.
    """
    rows = scorable(vectors, key, vector, label, scale)
    chosen = vectors.where(anchors).select(quoted(key).alias("id")).distinct()
    asking = keep(rows.join(chosen, "id", "left_semi").select("id", "label", "vector", "components"), "anchors")
    near = best_rows(rows, asking.withColumn("lows", F.array(F.lit(_LOWEST))).withColumn("highs", F.array(F.lit(_HIGHEST))),
                     positives, same=True)
    # whole numbers s with least * p <= 100 * s <= most * p
    found = (near.groupBy(F.col("anchor").alias("id"))
             .agg(F.array_sort(F.collect_list(F.struct("rank", F.col("id").alias("positive"), "score"))).alias("near"))
             .withColumn("lows", F.expr(f"transform(near, p -> -floor(-p.score * {least} / 100BD))"))
             .withColumn("highs", F.expr(f"transform(near, p -> floor(p.score * {most} / 100BD))")))
    windows = keep(asking.join(found.select("id", *[F.col(c).cast("array<bigint>").alias(c) for c in ("lows", "highs")]), "id"),
                   "windows")
    hard = best_rows(rows, windows, negatives, same=False)
    pairs = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return hard.join(pairs, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
