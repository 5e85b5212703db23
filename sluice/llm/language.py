"""Language identification by nearest centroid.

A text is a vector of hashed character n-grams (one to three letters, with
word ends), weighted by TF-IDF and scaled to length one.  Each language has
several centroids, found by clustering, so that it may have several styles.
A text gets the language of the centroid with the greatest cosine.  A text
farther from it than nearly all of the texts it was made from is marked as
not ``accepted``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import map_texts, quoted, slices

UNKNOWN = "und"
DIMENSIONS = 4096
CENTROIDS = 4
ROUNDS = 12

#: Labelled texts of each language from which its centroids are made.
SAMPLE = 1500

#: Share of these texts that may lie beyond the distance of rejection.
OUTSIDE = 0.005

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    weights: np.ndarray      # inverse document frequency of each dimension
    centroids: np.ndarray    # one row each, of length one
    languages: list[str]     # of each centroid
    least: np.ndarray        # cosine below which a text is rejected


def letter_table() -> np.ndarray:
    """For each code point: whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-gram counts of each text, and its number of letters."""
    coded = [np.frombuffer(f"\0{t or ''}\0".lower().encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    points = np.concatenate(coded)
    owner = np.repeat(np.arange(len(texts)), [len(c) for c in coded])
    known = letters[points]
    points = np.where(known, points, 0).astype(np.uint32)
    out = np.zeros(len(texts) * DIMENSIONS, np.int64)
    hashed = np.zeros(len(points), np.uint32)
    for n in range(3):
        end = len(points) - n
        hashed = (hashed[:end] + points[n:]) * _FACTORS[n]
        hashed ^= hashed >> np.uint32(15)
        # no gram of white space alone, and none across a gap
        real = known[:end] if n == 0 else known[:end] | known[1:end + 1] if n == 1 else known[1:end + 1]
        out += np.bincount(owner[:end][real] * DIMENSIONS + (hashed[real] % DIMENSIONS), minlength=len(out))
    return out.reshape(len(texts), DIMENSIONS), np.bincount(owner[known], minlength=len(texts))


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    found = np.log1p(counts).astype(np.float32) * weights
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def cluster(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starts: centroids, and the least cosine accepted by each."""
    chosen = [int(np.argmax(points @ points.mean(0)))]
    near = points @ points[chosen[0]]
    while len(chosen) < min(k, len(points)):
        chosen.append(int(np.argmin(near)))
        near = np.maximum(near, points @ points[chosen[-1]])
    centroids = points[chosen]
    for _ in range(ROUNDS):
        own = np.argmax(points @ centroids.T, axis=1)
        sums = np.stack([points[own == i].sum(0) if (own == i).any() else centroids[i] for i in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosine = points @ centroids.T
    own, best = np.argmax(cosine, axis=1), cosine.max(axis=1)
    least = [np.quantile(best[own == i], OUTSIDE) if (own == i).any() else 1.0 for i in range(len(centroids))]
    return centroids, np.array(least)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from labelled texts; null labels and texts are left out.

    Document frequencies are counted over all of them.  Centroids are made
    from about ``sample`` texts of each language, chosen by hash, so that a
    task holds a bounded number of vectors.  Without any text there is no
    model.
    """
    rows = (labelled.select(quoted(text).cast("string").alias("text"), quoted(lang).cast("string").alias("lang"))
            .where("text is not null and lang is not null"))

    def frequencies(batches):
        letters, seen = letter_table(), np.zeros(DIMENSIONS + 1, np.int64)
        for part in slices(batches, "text"):
            counts, size = gram_counts(part.column("text").to_pylist(), letters)
            seen[:-1] += (counts > 0).sum(0)
            seen[-1] += len(size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], names=["at", "n"])

    # a row for each dimension and language: bounded by the model's own size
    found = rows.mapInArrow(frequencies, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).collect()
    seen = np.zeros(DIMENSIONS + 1)
    for r in found:
        seen[r["at"]] = r["n"]
    weights = (np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.1).astype(np.float32)
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sorted(sizes.items()) for x in (k, min(1.0, sample / n))])
    place = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    chosen = rows.where(place < share[F.col("lang")])

    def centroids(key, table):
        texts = table.column("text").to_pylist()
        letters = letter_table()
        points = np.concatenate([vectors(gram_counts(texts[i:i + 64], letters)[0], weights)
                                 for i in range(0, len(texts), 64)])
        points = points[np.lexsort(points.T[:8])]  # whatever order the rows came in
        means, least = cluster(points, CENTROIDS)
        return pa.table({"lang": [key[0].as_py()] * len(means), "mean": [m.astype("<f4").tobytes() for m in means],
                         "least": least.astype(float)})

    learned = (chosen.groupBy("lang").applyInArrow(centroids, "lang string, mean binary, least double")
               .orderBy("lang", "mean").collect())
    return LanguageModel(weights, np.stack([np.frombuffer(r["mean"], "<f4") for r in learned]),
                         [r["lang"] for r in learned], np.array([r["least"] for r in learned]))


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text",
             carried: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the cosine) and ``accepted`` to each document.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text without a model.  Ties go to the language that sorts first.
    ``carried`` columns (all, unless named) come along; one that is named
    like an output gives way to it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        letters, own = letter_table(), shared.value

        def work(texts):
            names, scores, accepted = [], [], []
            for at in range(0, len(texts), 256):
                counts, sizes = gram_counts(texts[at:at + 256], letters)
                if own is None:
                    sizes[:] = 0
                    cosine = np.zeros((len(sizes), 1))
                else:
                    cosine = vectors(counts, own.weights) @ own.centroids.T
                best = np.argmax(cosine, axis=1)
                top = np.clip(cosine[np.arange(len(best)), best], 0, 1)
                names += [own.languages[b] if n else UNKNOWN for b, n in zip(best, sizes)]
                scores.append(np.where(sizes > 0, top, 0.0))
                accepted.append((sizes > 0) & (top >= (own.least[best] if own else 2)))
            return {"lang_pred": pa.array(names, pa.string()), "score": np.concatenate(scores).astype(float),
                    "accepted": np.concatenate(accepted)}, None
        return work

    return map_texts(docs, text, docs.columns if carried is None else carried,
                     "lang_pred string, score double, accepted boolean", start)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out))
    found = identify(docs, model, carried=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
