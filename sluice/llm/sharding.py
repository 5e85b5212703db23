"""Shards of near equal bytes by histogram sort.

Rows are ordered by a key; what has to be found are the keys at which one
shard ends and the next begins.  Exact bytes are counted between candidate
keys, and only the ranges that hold a boundary are looked at more closely,
until each boundary is as near to its place as asked.  The rows are then
exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import keep, quoted, without

SHARDS = 8

#: A range is not split further once it holds less than this share of a shard.
TOLERANCE = 0.001

#: Hexadecimal digits added to the candidate keys in each round, and those of a whole key.
DIGITS = 3
KEY_DIGITS = 32


def sort_key(group: Column, row: Column) -> Column:
    """A key that keeps rows of a group together and orders them by row within it."""
    digits = lambda c: F.lpad(F.hex(F.xxhash64(c)), 16, "0")
    return F.concat(digits(group), digits(row))


def splitters(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[str]:
    """The first key of each shard but the first, from columns ``key`` and ``size``.

    A round counts bytes by the next digits of the key within the open
    ranges, so at most 4096 numbers for each boundary reach the driver.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    goals = {j: total * j / shards for j in range(1, shards)}
    opened = {j: ("", 0) for j in goals}      # prefix of the range with the boundary, bytes below the range
    found: dict[int, str] = {}
    depth = 0
    while opened and total:
        prefixes = sorted({p for p, _ in opened.values()})
        inside = F.substring("key", 1, depth).isin(prefixes) if depth else F.lit(True)
        depth += DIGITS
        counted = (rows.where(inside).groupBy(F.substring("key", 1, depth).alias("range"))
                   .agg(F.sum("size").alias("size")).orderBy("range").collect())
        for j, (prefix, below) in list(opened.items()):
            for r in (r for r in counted if r["range"].startswith(prefix)):
                if below + r["size"] >= goals[j]:
                    break
                below += r["size"]
            if r["size"] > tolerance * total / shards and depth < KEY_DIGITS:
                opened[j] = (r["range"], below)
                continue
            after = below + r["size"] - goals[j] < goals[j] - below
            found[j] = r["range"] + "~" if after else r["range"]   # "~" sorts behind every digit
            del opened[j]
    return [found[j] for j in sorted(found)]


def shard(rows: DataFrame, group: str, row: str, size: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (its place there, from 0) to each row.

    Rows of one ``group`` stay in one shard unless the group is too large
    for that, in which case it is cut between rows.  A null group or row id
    counts as a value.  Equal rows get slots of their own.  Input columns
    named like outputs give way to them.
    """
    kept = without(rows, "shard", "slot")
    value = lambda c: F.coalesce(quoted(c).cast("string"), F.lit("\0null"))
    keyed = keep(rows.select(*[quoted(c).alias(f"own_{i}") for i, c in enumerate(kept)], quoted(size).alias("size"),
                             sort_key(value(group), value(row)).alias("key"), F.monotonically_increasing_id().alias("at")),
                 "shards")
    number = F.lit(0)
    for first in splitters(keyed, shards):
        number = number + (F.col("key") >= first).cast("int")
    # slots are counted in pieces dealt by the row's part of the key, which no group can fill
    placed = keyed.withColumn("shard", number).withColumn("piece", F.substring("key", 17, DIGITS))
    pieces = placed.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("key", "at")) - 1
    return (placed.withColumn("slot", within).join(starts, ["shard", "piece"])
            .select(*[F.col(f"own_{i}").alias(c) for i, c in enumerate(kept)], "shard",
                    (F.col("slot") + F.col("start")).alias("slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with equal texts together and bytes near equal."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("same_text"))
    return shard(docs, "same_text", "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
