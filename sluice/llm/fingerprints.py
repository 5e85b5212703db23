"""Fingerprints of texts from closed syncmers.

A run of ``K`` words is an anchor when the word with the least hash stands
at one of its ends.  Whether a run is chosen depends on nothing outside it,
so two texts that share a passage share its anchors, wherever the passage
stands.  A fingerprint keeps every anchor with its position, so it grows with
the text.  Two texts are alike as far as their shared anchors stand at
consistent offsets: moved passages do not count, small insertions do no harm.
Everything is a SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.literals import rows_frame
from ..sources.tables import read_table
from .common import quoted

K = 5

#: Low bits of an anchor that hold its position in words; those above hold the hash.
PLACE_BITS = 28

#: Offsets are consistent within this many words, or one word for so many anchors of both texts if that is more.
LEEWAY = 5
ANCHORS_A_WORD = 16

#: Characters after which a word without white space is cut, so that any script gives anchors.
LONGEST_WORD = 16

_WORD = rf"[^\x20\x09-\x0D]{{1,{LONGEST_WORD}}}"


def anchors(text: str) -> str:
    """SQL for the anchors of a text as (position, hash), by position in words.

    A text in which no run is chosen, as happens up to 7 words, has one anchor
    hashed from all its words; a text without words has none.
    """
    words = f"transform(regexp_extract_all({text}, r'{_WORD}', 0), w -> xxhash64(w))"
    chosen = (f"filter(sequence(0, size(h) - {K}), i -> least(h[i], h[i + {K - 1}]) "
              f"<= least({', '.join(f'h[i + {j}]' for j in range(1, K - 1))}))")
    run = f"xxhash64({', '.join(f'h[i + {j}]' for j in range(K))})"
    return (f"transform(array({words}), h -> case when size(h) = 0 then array() else "
            f"transform(array(if(size(h) < {K}, cast(array() as array<int>), {chosen})), c -> if(size(c) = 0, "
            f"array(struct(0 as position, xxhash64(h) as hash)), "
            f"transform(c, i -> struct(i as position, {run} as hash))))[0] end)[0]")


def sketch(text: str) -> Column:
    """The fingerprint of a text as a sorted array of anchors; null counts as empty.

    An anchor is one number: its hash and, in the low bits, its position.
    One that is repeated in the text is kept where it first stands.
    """
    packed = (f"sort_array(transform({anchors(f'coalesce({text}, {chr(39) * 2})')}, "
              f"a -> shiftleft(shiftright(a.hash, {PLACE_BITS}), {PLACE_BITS}) | a.position))")
    return F.expr(f"transform(array({packed}), s -> filter(s, (a, i) -> "
                  f"i = 0 or shiftright(a, {PLACE_BITS}) <> shiftright(s[i - 1], {PLACE_BITS})))[0]")


def written(hashes: str) -> Column:
    """A fingerprint as text; that of a text without words is empty."""
    return F.expr(f"array_join(transform({hashes}, h -> lpad(hex(h), 16, '0')), '')")


def likeness(a: str, b: str) -> Column:
    """Share of anchors that two texts have in common at consistent offsets, 0 to 1; 1 for two texts without words.

    Both fingerprints are merged by hash, which brings shared anchors side by
    side.  The offsets that count are the most that lie within the leeway of
    each other.
    """
    half = PLACE_BITS - 1    # the highest bit of a position tells the second text's anchors from the first's
    merged = f"sort_array(concat({a}, transform({b}, x -> x | {1 << half})))"
    offsets = (f"sort_array(array_compact(transform(m, (x, i) -> if(i + 1 < size(m) and shiftright(x, {PLACE_BITS}) "
               f"= shiftright(m[i + 1], {PLACE_BITS}), (m[i + 1] & {(1 << half) - 1}) - (x & {(1 << half) - 1}), null))))")
    leeway = f"greatest({LEEWAY}, int((size({a}) + size({b})) / {ANCHORS_A_WORD}))"
    # the window over the sorted offsets grows where it can and never shrinks
    most = (f"transform(array({merged}), m -> transform(array({offsets}), o -> if(size(o) = 0, 0, aggregate("
            f"sequence(0, size(o) - 1), 0, (n, i) -> if(o[i] - o[i - n] <= {leeway}, n + 1, n))))[0])[0]")
    return F.expr(f"if(size({a}) + size({b}) = 0, 1D, transform(array({most}), "
                  f"n -> n / (size({a}) + size({b}) - n))[0])")


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_`` columns from the next row by descending ``key``; after the last comes the first.

    Rows are dealt into ranges of the key.  The first row of each range is
    also sent to the range before it, as a guest, so each range can be
    worked on alone.  Null keys come last; equal keys are ordered by all
    ``columns``.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(quoted(key).cast("bigint"), F.lit(-(1 << 63)))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts = docs.agg(F.percentile_approx(place, shares, 20 * parts).alias("cuts")).first()["cuts"]
    cuts = sorted(set(cuts or []))
    # cuts are looked up in two steps: first among every ``step``-th, then among those in between
    step = max(1, int(len(cuts) ** 0.5))
    below = lambda bounds: F.size(F.filter(bounds, lambda b: b < F.col("place")))
    all_cuts = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    coarse = below(F.array(*[F.lit(c) for c in cuts[::step]]).cast("array<bigint>"))
    dealt = docs.withColumn("place", place).withColumn("coarse", F.greatest(coarse - 1, F.lit(0)) * step)
    dealt = dealt.withColumn("range", F.col("coarse") + below(F.slice(all_cuts, F.col("coarse") + 1, F.lit(step))))
    # one row a range
    firsts = {r["range"]: r["first"] for r in dealt.groupBy("range").agg(F.max("place").alias("first")).collect()}
    order = sorted(firsts)
    hosts = rows_frame(spark, [(firsts[r], order[(i + 1) % len(order)]) for i, r in enumerate(order)],
                         "place bigint, host int")
    sent = dealt.join(F.broadcast(hosts), "place", "left").select(*docs.columns, "place", F.explode(F.array_compact(F.array(
        F.struct(F.col("range").alias("to"), F.lit(False).alias("guest")),
        F.when(F.col("host").isNotNull(), F.struct(F.col("host").alias("to"), F.lit(True).alias("guest")))))).alias("sent"))
    window = Window.partitionBy("sent.to").orderBy("sent.guest", F.desc("place"), *columns)
    following = [F.lead(c).over(window).alias(f"next_{c}") for c in columns]
    return sent.select(*docs.columns, "sent", *following).where("not sent.guest").drop("sent")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how alike they are.

    The edited text ends in what the next document begins with: its last
    half is replaced by as many characters from there.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs.withColumn("own", sketch("text")), "doc_id", ["text", "own"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                      F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("n_chars", F.length("text").cast("bigint")).select(
        "doc_id", "n_chars", "own", "next_own", edited.alias("edited"))
    rows = rows.withColumn("edited_own", sketch("edited"))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       written("own").alias("fingerprint"), written("edited_own").alias("edited_fingerprint"),
                       likeness("own", "edited_own").alias("near_edited"), likeness("own", "next_own").alias("near_next"))
