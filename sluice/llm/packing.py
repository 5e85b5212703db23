"""Pack token pieces into as few sequences of fixed length as possible.

How well pieces can be packed depends only on how many there are of each
length.  That histogram has at most as many entries as a sequence has
tokens, whatever the corpus, so the search runs on it: bin completion by
branch and bound.  Its result is a short list of patterns ("so many
sequences, each with these lengths").  Spark then numbers the pieces of each
length and reads off where each one goes.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .common import keep, map_texts, quoted, without
from .tokens import load_encoder

CAPACITY = 1024
END_ID = 2

#: Fillings that the search may try in all, and for one largest piece.
EFFORT = 4000
WIDTH = 12

#: Most counts (of one task and length) that go to every task; more are joined by a shuffle.
SENT_COUNTS = 1_000_000


def fillings(counts: np.ndarray, room: int, width: float = WIDTH) -> list[tuple[int, tuple[int, ...]]]:
    """Undominated ways to fill ``room`` from the lengths in stock, as (waste, lengths), least waste first.

    A filling is dominated when a piece in stock could take the place of one
    or two of its pieces and leave less waste: whatever can be packed after
    the filling could be packed after the better one too.  A single piece
    that fits exactly dominates all others.  The search looks at larger
    pieces first and ends after ``width`` fillings.
    """
    if counts[room]:
        return [(0, (room,) if room else ())]
    sizes = np.flatnonzero(counts[:room + 1]).tolist()
    stock = dict(zip(sizes, counts[sizes].tolist()))
    found: list[tuple[int, tuple[int, ...]]] = []
    steps = 0

    def next_size(above: int, most: int) -> bool:
        """Whether a length over ``above``, up to ``most``, is in stock."""
        at = bisect_right(sizes, most)
        while at and sizes[at - 1] > above:
            if stock[sizes[at - 1]]:
                return True
            at -= 1
        return False

    def dominated(chosen: tuple[int, ...], waste: int) -> bool:
        return waste > 0 and (any(next_size(s, s + waste) for s in chosen) or any(
            next_size(a + b - 1, a + b + waste) for i, a in enumerate(chosen) for b in chosen[:i]))

    def add(chosen: tuple[int, ...], left: int, most: int) -> None:
        nonlocal steps
        at, last = bisect_right(sizes, min(left, most)), True
        while at and len(found) < width and steps < 20 * width:
            at -= 1
            size = sizes[at]
            if stock[size]:
                last = False
                steps += 1
                stock[size] -= 1
                add((*chosen, size), left - size, size)
                stock[size] += 1
                if size == left:
                    return  # exactly filled: smaller pieces would only split this one
        if last and not next_size(0, left) and not dominated(chosen, left):
            found.append((left, chosen))

    add((), room, room)
    if not found:  # nothing undominated within the limit: the best fit, piece by piece
        chosen, left = [], room
        for size in reversed(sizes):
            while stock[size] and size <= left:
                stock[size] -= 1
                chosen.append(size)
                left -= size
        found.append((left, tuple(chosen)))
    return sorted(found, key=lambda f: (f[0], len(f[1])))


def plan(histogram: dict[int, int], capacity: int = CAPACITY, effort: float = EFFORT,
         width: float = WIDTH) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (times, lengths) that use up the histogram in few sequences.

    The largest piece left is completed first, as often as the stock allows.
    The first descent, which always takes the best fit, is the first
    incumbent.  A branch is cut once its waste shows that it cannot save a
    sequence over the incumbent.  The search ends at the lower bound (all
    tokens over the capacity, rounded up) or after ``effort`` fillings, of which
    each largest piece gets ``width`` at most.  With both infinite the search is
    complete for patterns used as often as the stock allows.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    total = int((counts * np.arange(capacity + 1)).sum())
    bound = -(-total // capacity)
    best: list[tuple[int, tuple[int, ...]]] | None = None
    fewest = 0

    def branch():
        """Ways on from the present stock: for each, the pattern and its waste."""
        top = int(np.flatnonzero(counts)[-1])
        counts[top] -= 1
        ways = fillings(counts, capacity - top, width)
        counts[top] += 1
        for left, rest in ways:
            lengths = (top, *rest)
            times = min(int(counts[x]) // lengths.count(x) for x in set(lengths))
            yield times, lengths, left * times

    path: list[tuple[int, tuple[int, ...], int]] = []
    stack = [branch()] if counts.any() else []
    waste = tried = 0
    while stack:
        step = next(stack[-1], None)
        if step is None or (best is not None and tried > effort):
            stack.pop()
            if path:
                times, lengths, lost = path.pop()
                waste -= lost
                for x in lengths:
                    counts[x] += times
            continue
        times, lengths, lost = step
        tried += 1
        # the last sequence may stay open, so its waste is free
        if best is not None and waste + lost > (fewest - 1) * capacity - total:
            continue
        path.append(step)
        waste += lost
        for x in lengths:
            counts[x] -= times
        if counts.any():
            stack.append(branch())
            continue
        used = sum(p[0] for p in path)
        if best is None or used < fewest:
            best, fewest = [p[:2] for p in path], used
        if fewest <= bound:
            break
        stack.append(iter(()))
    return best or []


def places(patterns: list[tuple[int, tuple[int, ...]]]) -> dict[int, np.ndarray]:
    """For each length: rows (first number, first sequence, pieces a sequence, offset) by rising number."""
    rows: dict[int, list] = {}
    given: dict[int, int] = {}
    sequence = 0
    for times, lengths in patterns:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            rows.setdefault(length, []).append((given.get(length, 0), sequence, each, offset))
            given[length] = given.get(length, 0) + times * each
            offset += each * length
        sequence += times
    return {length: np.array(own, np.int64) for length, own in rows.items()}


def numbered(pieces: DataFrame, length: str, capacity: int) -> DataFrame:
    """Add to each piece its task (``__block``), its ``__length``, and how many of that length the task had before (``__at``)."""
    plain = pieces.withColumn("__length", F.coalesce(quoted(length).cast("int"), F.lit(0)))

    def number(batches):
        from pyspark import TaskContext
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 2, np.int64)
        for batch in batches:
            lengths = np.clip(batch.column("__length").to_numpy(), 0, capacity + 1)
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            at = np.empty(len(lengths), np.int64)
            at[order] = seen[ordered] + np.arange(len(lengths)) - np.searchsorted(ordered, ordered)
            seen += np.bincount(lengths, minlength=capacity + 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), task, np.int32)), pa.array(at)],
                                             names=[*batch.schema.names, "__block", "__at"])

    return plain.mapInArrow(number, T.StructType([*plain.schema.fields, T.StructField("__block", T.IntegerType()),
                                                  T.StructField("__at", T.LongType())]))


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY, effort: float = EFFORT,
         width: float = WIDTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Places in a sequence follow each other without gaps.  Equal rows get
    places of their own.  A column of the input named like an output gives
    way to it.  An empty table stays empty.  ``effort`` and ``width`` limit the
    search, see :func:`plan`.

    The pieces are written once, numbered by length within each task; after
    that only the counts of each task and length are joined to them.
    """
    carried = without(pieces, "sequence_id", "offset")
    stored = keep(numbered(pieces.select(*[quoted(c) for c in carried]), length, capacity), "pieces")
    groups = keep(stored.groupBy("__block", "__length").agg(F.count(F.lit(1)).alias("__n")), "piece-counts")
    # one row for each length, at most ``capacity``
    histogram = {r["__length"]: r["__n"] for r in groups.groupBy("__length").agg(F.sum("__n").alias("__n")).collect()}
    if any(not 1 <= n <= capacity for n in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    table = places(plan(histogram, capacity, effort, width))
    before = Window.partitionBy("__length").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    bases = groups.select("__block", "__length", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__base"))
    if groups.count() <= SENT_COUNTS:
        bases = F.broadcast(bases)  # so the pieces stay where they are
    numbers = stored.join(bases, ["__block", "__length"]).select(
        *[quoted(c) for c in carried], "__length", (F.col("__base") + F.col("__at")).alias("__number"))
    schema = T.StructType([stored.schema[c] for c in carried]
                          + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches):
        for batch in batches:
            lengths = batch.column("__length").to_numpy()
            numbers = batch.column("__number").to_numpy()
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for one in np.unique(lengths):
                here = lengths == one
                own, number = table[int(one)], numbers[here]
                first, start, each, shift = own[np.searchsorted(own[:, 0], number, side="right") - 1].T
                sequence[here] = start + (number - first) // each
                offset[here] = shift + (number - first) % each * one
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(carried))]
                                             + [pa.array(sequence), pa.array(offset)], names=schema.names)

    return numbers.mapInArrow(place, schema)


def cut(docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = CAPACITY, end_id: int = END_ID,
        carried: list[str] | None = None) -> DataFrame:
    """Token pieces of whole documents: ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded and closed with ``end_id``; a null text counts
    as an empty one.  Only documents over ``capacity`` are cut, all pieces
    but the first being full.  ``ids`` holds little-endian unsigned 32-bit
    numbers.  ``carried`` columns (all but the text, unless named) come along.
    """
    encoder = load_encoder(docs.sparkSession, tokenizer)

    def start():
        encode = encoder()

        def work(texts):
            ids, begins = encode(texts, end_id)
            sizes = np.diff(begins)
            pieces = -(-sizes // capacity)
            rows = np.repeat(np.arange(len(texts)), pieces)
            number = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = (sizes - (pieces - 1) * capacity)[rows]
            starts = np.where(number == 0, 0, first + (number - 1) * capacity)
            lengths = np.where(number == 0, first, capacity)
            ends = (4 * np.concatenate([[0], np.cumsum(lengths)])).astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
            return {"piece": number.astype(np.int32), "start": starts.astype(np.int64),
                    "length": lengths.astype(np.int64), "ids": data}, rows
        return work

    return map_texts(docs, text, without(docs, text) if carried is None else carried,
                     "piece int, start bigint, length bigint, ids binary", start)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = cut(docs, tokenizer or default_tokenizer(), carried=["doc_id"])
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
