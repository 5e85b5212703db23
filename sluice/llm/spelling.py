"""Spelling variants: which words of a corpus differ by one character, and which is the usual form.

Words within one edit are found by pivotal grams.  All pairs of adjacent
letters (grams) are ordered, rare ones first.  Each word has a prefix, its
rarest grams, and in it two pivots, the rarest two that do not overlap.  One
edit can only touch one of the pivots.  So of two near words, the one
whose prefix ends earlier in the order has a pivot that also stands in the
other's prefix, moved by one place at most.

One edit also leaves three quarters of a word as they are.  Index entries carry
these beside the gram, so that frequent letter pairs don't bring all their
words together.  What is found is then verified.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import keep, quoted, slices

#: Grams of a prefix: one edit changes two of them at most.
PREFIX = 3

#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000

#: Letters are a-z and U+00C0 to U+00FF; of the capitals only A-Z change.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """All runs of letters, in Latin-1, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, text: str = "text", shortest: int = 5, fewest: int = 3) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``fewest`` times or more, as (word, n)."""
    def count(batches):
        counts = Counter()

        def counted():
            long = {w.decode("latin-1"): n for w, n in counts.items() if len(w) >= shortest}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array(long.values(), pa.int64())], names=["word", "n"])

        for part in slices(batches, "text"):
            for one in part.column("text").to_pylist():
                if one:
                    counts.update(words_of(one))
            if len(counts) > HELD_WORDS:
                yield counted()
        yield counted()

    parts = docs.select(quoted(text).cast("string").alias("text")).mapInArrow(count, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def gram_order(words: DataFrame) -> dict[str, int]:
    """The place of each gram in the order of frequency.  There are no more than pairs of letters, some 8,000."""
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    counted = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["gram"]: place for place, r in enumerate(sorted(counted, key=lambda r: (r["n"], r["gram"])))}


def prefix_of(word: str, order: dict[str, int]) -> list[tuple[int, int]]:
    """The rarest grams as (position, place in the order), by position; equal ones come together."""
    grams = [(at, order[word[at:at + 2]]) for at in range(len(word) - 1)]
    last = sorted(place for _, place in grams)[PREFIX - 1]
    return [g for g in grams if g[1] <= last]


def pivots_of(prefix: list[tuple[int, int]]) -> tuple[tuple[int, int], tuple[int, int]]:
    """The two grams of a prefix that do not overlap and are rarest together.

    For each gram in turn, the best partner is the rarest one that ends
    before it; that is kept up to date as the grams go by.
    """
    best = partner = None
    waiting: list[tuple[int, int]] = []
    for gram in prefix:
        while waiting and waiting[0][0] <= gram[0] - 2:
            ended = waiting.pop(0)
            partner = ended if partner is None or ended[1] < partner[1] else partner
        if partner and (best is None or partner[1] + gram[1] < best[0][1] + best[1][1]):
            best = (partner, gram)
        waiting.append(gram)
    return best


def quarters(length: int) -> list[tuple[int, int]]:
    """The four parts of a word in which an edit may lie, as (start, end)."""
    cuts = [length * n // 4 for n in range(5)]
    return list(zip(cuts, cuts[1:]))


def prefix_entries(word: str, prefix: list[tuple[int, int]]) -> list[tuple[str, int]]:
    """Keys under which other words find this one, with the position of the gram."""
    return [(f"{len(word)} {a} {word[:a]} {word[b:]} {place}", at) for a, b in quarters(len(word)) for at, place in prefix]


def pivot_entries(word: str, pivots: tuple[tuple[int, int], tuple[int, int]]) -> list[tuple[str, int]]:
    """Keys of all words that could be one edit away and have a pivot of this one in their prefix."""
    found = []
    for length in range(len(word) - 1, len(word) + 2):
        for a, b in quarters(length):
            rest = len(word) - length + b  # where the part behind the edit begins in this word
            whole = [p for p in pivots if p[0] + 2 <= a or p[0] >= rest]
            found += [(f"{length} {a} {word[:a]} {word[rest:]} {place}", at) for at, place in whole[:1] or pivots]
    return found


def index(words: DataFrame, order: dict[str, int], asks: bool) -> DataFrame:
    """Keys of the pivots of all words (``asks``), or of the prefixes in which these are looked up."""
    def entries(batches):
        from xxhash import xxh3_64_intdigest
        for batch in batches:
            keys, places, lasts, rows = [], [], [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                prefix = prefix_of(word, order)
                own = pivot_entries(word, pivots_of(prefix)) if asks else prefix_entries(word, prefix)
                keys += [xxh3_64_intdigest(key) for key, _ in own]
                places += [at for _, at in own]
                lasts += [max(place for _, place in prefix)] * len(own)
                rows += [row] * len(own)
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(places, pa.int32()), pa.array(lasts, pa.int32()),
                 *taken.columns], names=["key", "at", "last", "word", "n"])

    return words.select("word", "n").mapInArrow(entries, "key bigint, at int, last int, word string, n bigint")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character, each pair once.

    ``words`` holds distinct ``word`` of four letters or more and ``n``.
    """
    order = gram_order(words)
    asking, asked = index(words, order, True).alias("p"), index(words, order, False).alias("q")
    # a word has a dozen entries, so a side that looks small enough to send to every task is not
    found = (asking.join(asked.hint("merge"), "key").where(
        "p.last <= q.last and abs(p.at - q.at) <= abs(length(p.word) - length(q.word)) "
        "and p.word <> q.word and levenshtein(p.word, q.word, 1) = 1"))
    one, other = F.struct("p.word", "p.n"), F.struct("q.word", "q.n")
    return found.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def last_forms(steps: DataFrame) -> DataFrame:
    """For each (word, form) the word at which following the forms ends, as (word, root).

    Every round doubles how far all words have gone.
    """
    at = steps.select("word", F.col("form").alias("root"))
    while True:
        further = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = keep(at.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                             F.col("next").isNotNull().alias("moved")), "last-forms")
        at = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return at


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 5, fewest: int = 3, times: int = 2) -> DataFrame:
    """One row per word of the corpus: word, form, root, n, n_near and form_n.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in
    lower case, of at least ``shortest`` (four or more) letters and ``fewest``
    occurrences (``n``).  ``n_near`` counts the words one edit away.  A word's
    ``form`` is the most frequent of these, the first in code-point order
    among equals, if it occurs ``times`` (two or more) times as often;
    otherwise it is null.  ``root`` is where the forms lead from the word,
    itself if nowhere.  Null and empty texts have no words; repeated rows
    count as often as they stand there; other columns are not looked at.
    """
    words = keep(count_words(docs, text, shortest, fewest), "words")
    pairs = keep(near_words(words), "near-words")
    either = pairs.union(pairs.select("b", "a"))
    near = either.groupBy("a.word").agg(F.count(F.lit(1)).alias("n_near"),
                                        F.min(F.struct((-F.col("b.n")).alias("n"), F.col("b.word"))).alias("best"))
    usual = F.when(-F.col("best.n") >= times * F.col("n"), F.col("best"))
    found = keep(words.join(near, "word", "left").withColumn("best", usual)
                 .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                         F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n")), "forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
