"""Quality rules for whole documents: compression bands and repetition.

Natural text compresses within a narrow band that depends on its length.
Text below the band repeats itself or is filled with boilerplate symbols;
text above it is random characters.  The document is compressed as a whole
and in fixed chunks, so that a bad passage inside a long document shows too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import map_texts, numbered_columns

#: Bytes up to which a band holds, and the least and greatest compressed share of the bytes.
BANDS = (
    (200, 0.00, 9.00),
    (400, 0.50, 1.00),
    (800, 0.515, 0.85),
    (1600, 0.470, 0.75),
    (3200, 0.450, 0.70),
    (6400, 0.420, 0.68),
    (12800, 0.405, 0.66),
    (25600, 0.393, 0.65),
    (float("inf"), 0.375, 0.65),
)

#: The same for each full chunk of ``CHUNK`` bytes; the last one ends with the text.
CHUNK = 4096
CHUNK_BAND = (0.428, 0.70)

LEVEL = 3
WINDOW = 5
_SYMBOLS = b"#*$%&|<>"
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)

_OUTPUTS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "ratio double, least_chunk double, greatest_chunk double, base_failed boolean, kept boolean")
_ARROW = {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of five found twice or more, its first place included."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - WINDOW + 1
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        part = hashes[i:i + n] * _MULTIPLIERS[i]
        windows += part ^ (part >> np.uint64(29))
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    found = np.zeros(n, bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    np.add.at(covered, np.flatnonzero(found), 1)
    np.add.at(covered, np.flatnonzero(found) + WINDOW, -1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def measure(text: str | None, compress) -> tuple:
    """The figures of one text, in the order of the output columns, without the verdict."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    in_words = b"".join(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    starts = list(range(0, len(raw) - CHUNK + 1, CHUNK))
    if starts and len(raw) % CHUNK:
        starts.append(len(raw) - CHUNK)
    shares = [len(compress(raw[at:at + CHUNK])) / CHUNK for at in starts]
    ratio = len(compress(raw)) / len(raw) if raw else 0.0
    return (len(words), len(in_words.decode("utf-8", "surrogatepass")),
            len(raw) - len(raw.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            ratio, min(shares, default=None), max(shares, default=None))


def within_bands(size: int, ratio: float, least: float | None, greatest: float | None) -> bool:
    """Whether a text of ``size`` bytes compresses like natural text, as a whole and in each chunk."""
    low, high = next((low, high) for most, low, high in BANDS if size <= most)
    return low <= ratio <= high and (least is None or (least >= CHUNK_BAND[0] and greatest <= CHUNK_BAND[1]))


def assess(docs: DataFrame, text: str = "text", carried: list[str] | None = None) -> DataFrame:
    """Each document with its figures, ``base_failed`` and the verdict ``kept``.

    ``base_failed``: under 10 words, or over a fifth of the words stand in
    repeated windows of five.  ``kept``: not so, and within the compression
    bands.  A null text counts as an empty one: it has no words and is not
    kept.  ``carried`` columns (all, unless named) come along; one that is
    named like an output column gives way to it.  Repeated rows are judged
    one by one, alike.
    """
    import zstandard

    def start():
        compress = zstandard.ZstdCompressor(level=LEVEL).compress

        def work(texts):
            rows = []
            for one in texts:
                figures = measure(one, compress)
                failed = figures[0] < 10 or 100 * figures[4] > 20 * figures[0]
                size = len(one.encode("utf-8", "surrogatepass")) if one else 0
                rows.append((*figures, failed, not failed and within_bands(size, *figures[5:])))
            fields = [field.split() for field in _OUTPUTS.split(", ")]
            return {name: pa.array(column, _ARROW[kind]) for (name, kind), column in zip(fields, zip(*rows))}, None
        return work

    return map_texts(docs, text, docs.columns if carried is None else carried, _OUTPUTS, start)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with the columns they came with, whatever their names."""
    own, back = numbered_columns(docs)
    return assess(own, own.columns[docs.columns.index(text)]).where(F.col("kept")).select(*back)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    judged = assess(read_table(spark, data_dir, "documents"), carried=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "ratio")
