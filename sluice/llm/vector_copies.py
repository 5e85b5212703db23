"""Near copies among embeddings: an exact range join in metric space.

Vectors of one label are linked when their cosine reaches a bound, that is,
when their directions are at most some distance apart.  Pivots cut the space
into cells, one for the vectors nearest to each.  If x lies in the cell of
pivot p and y in that of q, the way from x to y crosses the plane between p
and q, so by the triangle inequality y is no farther from x than from that
plane.  A vector is therefore also copied into each earlier cell whose plane
is within the distance of a link, and then every cell finds its own links.

Equal vectors are one vector here.  Large cells are compared in blocks, and
each block returns who belongs together and how many links there are, never
the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import keep, quoted
from .graph import components
from .near_copies import together

#: Vectors of a cell, and vectors near it, that meet in one task.
OWN_BLOCK = 1024
NEAR_BLOCK = 2048

#: Most pivots.  They go to every task; with more vectors, cells get more blocks.
PIVOTS = 512

_SLACK = 1e-9


def matrix(lists: pa.Array, components: int) -> np.ndarray:
    """Vectors of one length as rows, scaled to length 1."""
    found = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, components)
    found = found / np.abs(found).max(1, keepdims=True)  # squares of very large or small numbers would not fit
    return found / np.sqrt((found * found).sum(1, keepdims=True))


def distinct_vectors(vectors: DataFrame, key: str, vector: str, label: str) -> tuple[DataFrame, DataFrame]:
    """All rows as (doc, label, a, b), and one row for each distinct vector of a label.

    ``a`` and ``b`` are hashes of the vector, null where it can't be linked.
    """
    usable = (F.col("label").isNotNull() & F.col("doc").isNotNull() & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select(quoted(key).alias("doc"), quoted(label).alias("label"), quoted(vector).alias("vector"))
    rows = rows.select("doc", "label", "vector", F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = rows.select("doc", "label", "vector", F.when(F.col("usable"), F.xxhash64("vector")).alias("a"),
                       F.when(F.col("usable"), F.xxhash64(F.lit("b"), "vector")).alias("b"))
    one = (rows.where("a is not null").groupBy("label", "a", "b")
           .agg(F.min("doc").alias("doc"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))
    return rows.drop("vector"), one.withColumn("components", F.size("vector"))


def choose_pivots(one: DataFrame, number: int) -> dict[int, np.ndarray]:
    """Up to ``number`` vectors by the order of their hashes, as unit rows for each count of components."""
    total = one.count()
    # only about four times as many as are needed are put in order
    low = -2 ** 63 + min(2 ** 64 - 1, int(2 ** 64 * 4 * (number + 8) / max(total, 1)))
    drawn = one.where(F.col("a") <= low).orderBy("a", "b", "label").limit(number).select("components", "vector").collect()
    lengths = {r["components"] for r in drawn}
    return {n: matrix(pa.array([r["vector"] for r in drawn if r["components"] == n]), n) for n in lengths}


def in_cells(one: DataFrame, pivots: dict[int, np.ndarray], reach: float) -> DataFrame:
    """Each vector in the cell of its nearest pivot (``own``) and in all earlier cells within ``reach``."""
    apart = {n: np.sqrt(np.maximum(2 - 2 * p @ p.T, 0)) for n, p in pivots.items()}

    def place(batches):
        for batch in batches:
            sizes = batch.column("components").to_numpy()
            for n in np.unique(sizes):
                part = batch.filter(pa.array(sizes == n))
                if n not in pivots:
                    at, cells = np.arange(part.num_rows), np.zeros(part.num_rows, np.int64)
                    home = cells
                else:
                    near = matrix(part.column("vector"), int(n)) @ pivots[n].T
                    home = near.argmax(1)
                    # how far the vector lies from the plane between its pivot and each other one
                    lead = near[np.arange(len(home)), home][:, None] - near
                    inside = lead <= (reach + _SLACK) * apart[n][home]
                    inside &= np.arange(near.shape[1]) <= home[:, None]
                    at, cells = np.nonzero(inside)
                    home = home[at]
                columns = [c.take(pa.array(at)) for c in part.columns]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(cells, pa.int64()), pa.array(cells == home)],
                                                 names=batch.schema.names + ["cell", "own"])

    return one.mapInArrow(place, one.select("*", F.lit(0).cast("bigint").alias("cell"), F.lit(True).alias("own")).schema)


def links_in_cells(placed: DataFrame, least: float) -> DataFrame:
    """Per vector and block: one that it belongs with (``first``) and its number of ``links``, copies counted.

    A cell's own vectors and all vectors in it are dealt into blocks by hash,
    and each two blocks meet in one task.  Small cells share tasks.
    """
    cell = ["label", "components", "cell"]
    sizes = placed.groupBy(*cell).agg(F.ceil(F.count_if("own") / OWN_BLOCK).cast("int").alias("owns"),
                                      F.ceil(F.count(F.lit(1)) / NEAR_BLOCK).cast("int").alias("nears"))
    tasks = max(1, placed.count() // OWN_BLOCK)
    code = F.xxhash64(*cell)
    sized = (placed.join(sizes.where("owns > 0"), cell).withColumn("code", code)
             .withColumn("task", F.when((F.col("owns") > 1) | (F.col("nears") > 1), F.col("code"))
                         .otherwise(F.pmod("code", F.lit(tasks)))))
    part = lambda blocks: F.pmod(F.xxhash64("doc", F.lit(blocks)), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    carried = ["task", "code", "components", "doc", "copies", "vector", "own"]
    left = sized.where("own").select(*carried, F.lit(True).alias("asks"), part("owns").alias("x"), every("nears").alias("y"))
    right = sized.select(*carried, F.lit(False).alias("asks"), every("owns").alias("x"), part("nears").alias("y"))

    def compare(table):
        table = table.combine_chunks()
        asks = table.column("asks").to_numpy()
        own, near = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        (code, doc, copies), (codes, docs, times) = (
            [t.column(c).to_numpy() for c in ("code", "doc", "copies")] for t in (own, near))
        units = [matrix(t.column("vector").combine_chunks(), table.column("components")[0].as_py()) for t in (own, near)]
        linked = units[0] @ units[1].T >= least
        linked &= code[:, None] == codes[None, :]
        # two vectors of the same cell meet twice
        linked &= ~near.column("own").to_numpy()[None, :] | (doc[:, None] < docs[None, :])
        a, b = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        some = linked[np.ix_(a, b)]
        both = np.zeros((len(a) + len(b),) * 2, bool)
        both[:len(a), len(a):], both[len(a):, :len(a)] = some, some.T
        ids = np.concatenate([doc[a], docs[b]])
        return pa.table({"doc": ids, "first": ids[together(both)] if len(ids) else ids,
                         "links": np.concatenate([some @ times[b], copies[a] @ some]).astype(np.int64)})

    return (left.union(right).groupBy("task", "components", "x", "y")
            .applyInArrow(compare, "doc bigint, first bigint, links bigint"))


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least: float = 0.98) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same label and with equally many components are linked
    when their cosine, in double precision, is at least ``least`` (above 0).
    ``component_id`` is the smallest id reachable by links, the vector's own
    included; ``kept`` marks the rows that carry it.  Vectors that are null,
    empty or zero or that hold a null or non-finite component, and rows
    without a label, are linked with nothing.  Ids are whole numbers; a row
    without one keeps a null component.  Repeated rows count as copies of
    each other.  Other columns are left out.
    """
    rows, one = distinct_vectors(vectors, key, vector, label)
    one = keep(one, "distinct-vectors")
    largest = one.groupBy("label").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    pivots = choose_pivots(one, min(PIVOTS, -(-largest // OWN_BLOCK)))
    placed = keep(in_cells(one, pivots, math.sqrt(2 - 2 * least)), "vectors-in-cells")
    links = keep(links_in_cells(placed, least), "vector-links")
    number = links.groupBy("doc").agg(F.sum("links").alias("links"))
    found = (one.select("label", "a", "b", "doc", "copies")
             .join(components(links, "doc", "first").withColumnRenamed("node", "doc"), "doc", "left").join(number, "doc", "left")
             .select("label", "a", "b", F.coalesce("component", "doc").alias("component"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    # a vector may have any number of copies; Spark splits such a key, as each vector has one row on the other side
    component = F.coalesce("component", "doc")
    return rows.join(found, ["label", "a", "b"], "left").select(
        F.col("doc").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.cast("bigint").alias("component_id"), (F.col("doc") == component).alias("kept"))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more, directly or through others."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
