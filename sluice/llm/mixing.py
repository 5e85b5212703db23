"""Mix sources to target weights by capped water-filling.

Each source should get its weight's share of the mixture, but none is taken
more often than a given number of times.  What a capped source leaves goes
to the others in proportion to their weights, until no source is above its
cap.  Sources are then taken in whole repetitions, and for the rest by a
seeded draw of whole documents.  Everything is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import WORD, keep, quoted, without

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
SEED = 17

#: Documents drawn one by one at the end, each the largest that still fits.
LAST_FITS = 5


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(quoted(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add each source's ``target`` to a table of one row a source (``source``, ``source_size``).

    Weights repeat over the sources by code point, null last.  In the order
    of cap over weight, the sources that reach their cap come first; the
    level at the first one that does not is where the water stands.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    every = Window.partitionBy()
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(every) * share - capped) / left)
    level = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(every)
    target = F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))
    return rows.select("source", "source_size", target.alias("target"))


def plan(rows: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """One row a source: how often it is taken whole, and which draws are taken once more.

    ``rows`` has ``source``, ``size`` and ``draw``, a hash that orders the
    documents.  Sizes are summed by source and leading bits of the draw, so
    a source of any size is spread over many tasks; only the documents in
    the one range where the target is reached are put in order.
    """
    rows = rows.withColumn("range", F.shiftright("draw", 48))
    ranges = keep(rows.groupBy("source", "range").agg(F.sum("size").alias("size")), "mix-ranges")
    sources = targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = keep(sources.withColumn("whole", whole.cast("bigint")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix-sources")
    past = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    reached = (ranges.withColumn("upto", F.sum("size").over(past)).alias("r")
               .join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
               .where(F.col("upto") > F.col("rest")).groupBy("s.source")
               .agg(F.min_by(F.struct("range", (F.col("upto") - F.col("size")).alias("before"), "rest"), "range").alias("at"))
               .select("source", "at.*"))
    inside = (rows.alias("d").join(reached.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source"))
                                   & (F.col("d.range") == F.col("r.range")))
              .select("r.source", "draw", "size", "before", "rest"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    fits = inside.withColumn("upto", upto).where("upto <= rest").groupBy("source").agg(
        F.max("draw").alias("last"), F.max("upto").alias("upto"))
    first_of_range = F.shiftleft(F.col("range"), 48) - 1
    drawn = (reached.alias("r").join(fits.alias("f"), F.col("r.source").eqNullSafe(F.col("f.source")), "left")
             .select("r.source", F.coalesce("last", F.when(F.col("range") > -32768, first_of_range)).alias("last"),
                     (F.col("rest") - F.coalesce("upto", "before")).alias("gap")))
    found = keep(sources.alias("s").join(drawn.alias("d"), F.col("s.source").eqNullSafe(F.col("d.source")), "left")
                 .select("s.source", "source_size", "target", "whole", "last", F.coalesce("gap", F.lit(0.0)).alias("gap"),
                         F.array().cast("array<bigint>").alias("extra")), "mix-plan")
    for _ in range(LAST_FITS):
        best = (rows.alias("d").join(found.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
                .where((F.col("size") > 0) & (F.col("size") <= F.col("gap")) & ~_taken(F.col("draw")))
                .groupBy("p.source").agg(F.max(F.struct("size", "draw")).alias("best")))
        found = keep(found.alias("p").join(best.alias("b"), F.col("p.source").eqNullSafe(F.col("b.source")), "left")
                     .select("p.source", "source_size", "target", "whole", "last",
                             (F.col("gap") - F.coalesce("best.size", F.lit(0))).alias("gap"),
                             F.when(F.col("best").isNull(), F.col("extra"))
                             .otherwise(F.array_append("extra", F.col("best.draw"))).alias("extra")), "mix-plan")
    return found


def _taken(draw: Column) -> Column:
    """Whether a draw is taken once more than the whole source."""
    return F.coalesce(draw <= F.col("last"), F.lit(False)) | F.array_contains("extra", draw)


def mix(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id", seed: int = SEED,
        weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``times`` to each document.

    ``times`` is how often the mixture takes the document, 0 to ``most``.
    The same seed gives the same mixture.  A null source is a source of its
    own; documents of size 0 are taken like others and add nothing; rows
    with the same key and size are drawn alike.  Input columns named like
    outputs give way to them.
    """
    draw = F.xxhash64(quoted(key), size, F.lit(seed))
    narrow = keep(docs.select(quoted(source).cast("string").alias("source"), size.alias("size"), draw.alias("draw")), "mix")
    own = docs.select(*[quoted(c).alias(f"own_{i}") for i, c in enumerate(docs.columns)],
                      quoted(source).cast("string").alias("from"), size.alias("size"), draw.alias("draw"))
    # one row a source: Spark broadcasts the plan while it is small
    joined = own.join(plan(narrow, weights, share, most), F.col("from").eqNullSafe(F.col("source")))
    kept = {c.lower() for c in without(docs, "size", "source_size", "target", "times")}
    return joined.select(*[F.col(f"own_{i}").alias(c) for i, c in enumerate(docs.columns) if c.lower() in kept],
                         "size", "source_size", "target", F.least(F.col("whole") + _taken(F.col("draw")).cast("int"), F.lit(math.ceil(most)))
                         .alias("times"))


def mixed_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents of the mixture, each as often as it is taken, with the columns they came with."""
    mixed = mix(docs.select(F.struct(*[quoted(c) for c in docs.columns]).alias("document"),
                            quoted("doc_id").alias("doc_id"), quoted("source").alias("source"), quoted(text).alias("text")),
                word_count("text"))
    repeated = F.explode(F.array_repeat("document", F.col("times").cast("int")))
    return mixed.select(repeated.alias("document")).select("document.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mixture takes of every document, with the size and target of its source."""
    docs = read_table(spark, data_dir, "documents")
    sized = keep(docs.select("doc_id", "source", word_count("text").alias("words")), "document-sizes")
    return mix(sized, F.col("words")).select("doc_id", "size", "source_size", "target",
                                             (F.col("size") * F.col("times")).alias("taken"))
