"""Groups of near copies: an exact Jaccard join on word n-grams.

Two texts are linked when their sets of n-grams have a Jaccard similarity of
at least a given percentage.  Such texts share so many n-grams that, however
all n-grams of the corpus are ordered, they share some among the first ones
of each text (its prefix).  This holds for every order, so a document stays a
candidate only if it passes under several: by hash, by hash downwards, and
by frequency, rare ones first.  The last order also forms the groups in
which every pair is then verified.

Exact copies are one text here.  Large groups are verified in blocks, and
each block returns who belongs together, never all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import keep, map_texts, quoted
from .graph import components

#: Documents of a group that are verified with each other at a time.
BLOCK = 400
_COLUMNS = 8192

#: Bits for each id in the bitmaps that pick candidates, and bits in all (16 MB).
MARKS = 16
MOST_MARKS = 1 << 27

_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams; a shorter text is one n-gram.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.
    """
    from xxhash import xxh3_64_intdigest
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(n, len(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    grams = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        grams = (grams ^ hashes[i:i + len(grams)]) * np.uint64(_ODD[0])
        grams ^= grams >> np.uint64(31)
    return np.unique(grams * np.uint64(_ODD[1]))


def least_shared(n, percent: int):
    """N-grams that a set of ``n`` shares with any set it is linked with."""
    return -(-n * percent // 100)


def margin(n):
    """By how many n-grams prefixes are longer than need be, and how many they must then share, less one."""
    return n // 20


def ngram_sets(docs: DataFrame, key: str, text: str, n: int, percent: int, whole: bool) -> DataFrame:
    """Per document: ``n_shingles``, ``set_id`` (null for an empty set) and the set, or its prefix by hash."""
    def start():
        from xxhash import xxh3_128_hexdigest

        def work(texts):
            sets = [ngram_set(t, n) for t in texts]
            sizes = np.array([len(s) for s in sets], np.int64)
            ids = [xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets]
            ends = sizes if whole else np.minimum(sizes, sizes - least_shared(sizes, percent) + 1 + margin(sizes))
            kept = np.concatenate([s[:e] for s, e in zip(sets, ends)]).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum(ends)]).astype(np.int32)
            return {"n_shingles": sizes, "set_id": pa.array(ids, pa.string()),
                    "grams": pa.ListArray.from_arrays(pa.array(offsets), pa.array(kept))}, None
        return work

    return map_texts(docs.select(quoted(key).alias("doc"), quoted(text).alias("text")), "text", ["doc"],
                     "n_shingles bigint, set_id string, grams array<bigint>", start)


def one_of_each(sets: DataFrame) -> DataFrame:
    """One row for each distinct set, under the smallest document id."""
    return (sets.where("n_shingles > 0 and doc is not null").groupBy("set_id")
            .agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n_shingles"), F.first("grams").alias("grams")))


def among(df: DataFrame, key: str, some: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``some`` (as ``doc``), and a few others, without a shuffle of ``df``.

    Ids are marked in bitmaps of ``MARKS`` bits for each, which every task
    gets.  They never exceed ``MOST_MARKS`` bits; beyond, more others pass.
    """
    marks = min(MOST_MARKS, max(1 << 15, MARKS * some.count()))
    place = lambda column: F.pmod(F.xxhash64(column.cast("bigint")), F.lit(marks)) + 1  # bitmaps count from 1
    maps = (some.select(place(F.col("doc")).alias("place"))
            .groupBy(F.bitmap_bucket_number("place").alias("__bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("__bits")))
    bit = F.bitmap_bit_position(place(quoted(key)))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (df.join(F.broadcast(maps), F.bitmap_bucket_number(place(quoted(key))) == F.col("__bucket"))
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).drop("__bucket", "__bits"))


def with_texts(sets: DataFrame) -> DataFrame:
    """Each n-gram that several sets have, once for each of them, and their number as ``texts``.

    N-grams are shuffled once: they are counted where they meet.
    """
    return (sets.select("doc", "n_shingles", F.explode("grams").alias("gram"))
            .withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("gram"))).where("texts > 1"))


def passing(sets: DataFrame, percent: int) -> DataFrame:
    """The ``doc`` of those whose prefix, in ``grams``, shares enough with the prefixes of others."""
    # a linked text may be as small as this, and its prefix sets how many must be shared
    smallest = F.ceil(F.col("n_shingles") * percent / 100)
    return (with_texts(sets).groupBy("doc", "n_shingles").agg(F.count(F.lit(1)).alias("hits"))
            .where(F.col("hits") > F.floor(smallest / 20)).select("doc"))


def grouped(sets: DataFrame, percent: int) -> DataFrame:
    """Groups outside of which there is no link: ``doc`` and ``group``.

    N-grams are ordered by the number of texts that have them, so passages
    that many texts quote come last and do not tie these texts together.
    """
    prefix = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    own = (with_texts(sets).groupBy("doc", "n_shingles")
           .agg(F.array_sort(F.collect_list(F.struct("texts", "gram"))).alias("common"))
           # n-grams of this text alone come first and fill their part of the prefix
           .withColumn("places", (prefix - F.col("n_shingles") + F.size("common")).cast("int")).where("places > 0")
           .select("doc", F.explode(F.slice("common", 1, F.col("places"))).alias("common"))
           .select("doc", F.col("common.gram").alias("gram")))
    own = keep(own, "rare-grams")
    first = own.groupBy("gram").agg(F.min("doc").alias("first"))
    ties = own.join(first, "gram").where("doc <> first").select("doc", "first")
    return components(ties, "doc", "first").select(F.col("node").alias("doc"), F.col("component").alias("group"))


def overlaps(grams: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """How many n-grams each two of ``n`` sets share."""
    _, at, counts = np.unique(grams, return_inverse=True, return_counts=True)
    often = counts > 1
    columns = np.cumsum(often) - 1
    inside = often[at]
    rows, cols = owners[inside], columns[at[inside]]
    order = np.argsort(cols, kind="stable")
    rows, cols = rows[order], cols[order]
    shared = np.zeros((n, n), np.float32)
    for low in range(0, int(often.sum()), _COLUMNS):
        a, b = np.searchsorted(cols, [low, low + _COLUMNS])
        has = np.zeros((n, min(_COLUMNS, int(often.sum()) - low)), np.float32)
        has[rows[a:b], cols[a:b] - low] = 1
        shared += has @ has.T
    return shared.astype(np.int64)


def together(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it can reach."""
    label = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(reach, label[None, :], len(linked)).min(1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def verified(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links within groups: per document one that it belongs with (``first``) and its number of ``links``.

    Groups are dealt into blocks by hash.  Each two blocks of a group meet
    in one task; small groups share tasks.
    """
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    tasks = max(1, groups.count() // BLOCK)
    dealt = (sets.join(groups.join(sizes.select("group", blocks.alias("blocks")), "group"), "doc")
             .withColumn("block", F.pmod(F.xxhash64("doc", F.lit("block")), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("task", F.when(F.col("blocks") > 1, F.xxhash64("group")).otherwise(F.pmod(F.xxhash64("group"), F.lit(tasks))))
             .select("task", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "group", "block", "doc", "n_shingles", "grams"))

    def verify(table):
        table = table.sort_by([("group", "ascending"), ("doc", "ascending")]).combine_chunks()
        group, block, doc, size = (table.column(c).to_numpy() for c in ("group", "block", "doc", "n_shingles"))
        lists = table.column("grams").combine_chunks()
        grams, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(doc)), lists.value_lengths().to_numpy())
        begins = np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]])
        firsts, links = doc.copy(), np.zeros(len(doc), np.int64)
        for a, b in zip(begins, begins[1:]):
            low, high = np.searchsorted(owner, [a, b])
            shared = overlaps(grams[low:high], owner[low:high] - a, b - a)
            union = size[a:b, None] + size[None, a:b] - shared
            linked = 100 * shared >= percent * union
            np.fill_diagonal(linked, False)
            if table.column("low")[0] != table.column("high")[0]:  # each block meets itself elsewhere
                linked &= block[a:b, None] != block[None, a:b]
            firsts[a:b] = doc[a:b][together(linked)]
            links[a:b] = linked.sum(1)
        some = links > 0
        return pa.table({"doc": doc[some], "first": firsts[some], "links": links[some]})

    return dealt.groupBy("task", "low", "high").applyInArrow(verify, "doc bigint, first bigint, links bigint")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest id reachable by links, the document's
    own included.  ``n_links`` counts the other distinct texts it is linked
    with.  Null texts and texts without words have an empty set and no link.
    Ids are whole numbers; rows with the same id are one document.  A row
    without an id gets the component of its text, null if no other has it.
    """
    sets = keep(ngram_sets(docs, key, text, n, percent, whole=False), "ngram-prefixes")
    some = keep(passing(one_of_each(sets), percent), "candidates")
    whole = ngram_sets(among(docs, key, some), key, text, n, percent, whole=True)
    whole = keep(one_of_each(whole), "ngram-sets")
    length = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1 + F.floor(F.col("n_shingles") / 20)
    length = F.least(length, F.col("n_shingles")).cast("int")
    downwards = whole.withColumn("grams", F.slice("grams", F.size("grams") - length + 1, length))
    # the sets are written once; from here on only ids and groups are, and the sets are read as they stand
    left = keep(passing(downwards, percent), "candidates")
    groups = keep(grouped(among(whole, "doc", left), percent), "groups")
    links = keep(verified(whole, groups, percent), "links")
    found = components(links, "doc", "first")
    number = links.groupBy("doc").agg(F.sum("links").alias("n_links"))
    texts = (sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc").alias("doc"))
             .join(found.withColumnRenamed("node", "doc"), "doc", "left").join(number, "doc", "left")
             .select("set_id", F.coalesce("component", "doc").alias("component"), "n_links"))
    # a text may have any number of copies; Spark splits such a key, as each text has one row on the other side
    return (sets.select("doc", "n_shingles", "set_id").join(texts, "set_id", "left")
            .select(F.col("doc").alias(key), "n_shingles", F.coalesce("component", "doc").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    Documents without an id or without words are all kept.
    """
    copies = near_copies(docs, key, text).where(F.col("component_id") != quoted(key)).select(key)
    return docs.join(copies, key, "left_anti")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their distinct 4-word shingles, directly or through others."""
    return near_copies(read_table(spark, data_dir, "documents"), n=4, percent=85)
