"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import keep


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """For every linked ``node`` the smallest node it can reach, as ``component``.

    In each round every node moves to its smallest neighbour, and links
    between nodes that meet are dropped.  A chain of any length shrinks by
    half at least, so the rounds grow with the logarithm of the longest one.
    No node's links are ever gathered in one place: they are only compared.
    """
    left = keep(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")
    found = None
    while not left.isEmpty():
        either = left.union(left.select("b", "a"))
        step = keep(either.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
                    .select("node", F.least("node", "to").alias("to")), "component-steps")
        further = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
        step = keep(step.join(further, "to").select("node", F.col("next").alias("to")), "component-steps")
        if found is None:
            found = step.withColumnRenamed("to", "component")
        else:
            moved = step.select(F.col("node").alias("component"), F.col("to").alias("next"))
            found = found.join(moved, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
        found = keep(found, "components")
        ends = [step.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to")) for end in ("a", "b")]
        left = keep(left.join(ends[0], "a").join(ends[1], "b").where("a_to <> b_to")
                    .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "links")
    return found if found is not None else left.select(F.col("a").alias("node"), F.col("b").alias("component"))
