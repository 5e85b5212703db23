"""Toxicity scores: boosted trees over a few dense features, calibrated.

The features count, for each word of a text: words of a lexicon, words that
begin like lexicon words, lexicon words near a second-person pronoun,
capitals, exclamation marks and disguised spellings.  The lexicon is learned
from labelled texts, the trees from others, and the isotonic calibration
from a third part, so that none of them sees what the next one is fitted on.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import read_table
from .common import keep, map_texts, quoted

#: Labelled texts from which the model is made, chosen by hash.
SAMPLE = 20_000

#: Terms in the lexicon at most, texts a term must occur in, and how much likelier it makes the label.
LEXICON = 2000
LEAST_TEXTS = 4
LEAST_ODDS = 8.0

STEM = 5
NEAR = 5
THRESHOLD = 0.3

#: Pronouns of the second person in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine euch ihr "
    "tú ti tus usted ustedes vosotros".split())

#: Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

_LETTERS = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][\d@$!*._-]+[^\W\d_]")
_STRETCHED = re.compile(r"(.)\1{2,}")

FEATURES = ("lexicon", "stems", "near_you", "capitals", "exclaims", "disguised", "hits", "stem_hits", "words")


def plain(token: str) -> tuple[str, bool]:
    """The letters of a token in lower case, and whether they were disguised."""
    low = token.lower()
    hidden = bool(_DISGUISED.search(low))
    if hidden:
        low = re.sub(r"[*._-]", "", low.rstrip(".,!?;:*$").translate(DISGUISE))
        low = _STRETCHED.sub(r"\1", low)
    found = _LETTERS.findall(low)
    return max(found, key=len, default=""), hidden


def terms_of(word: str) -> list[str]:
    """A word, and its stem (marked) where it is longer."""
    return [word, word[:STEM] + "-"] if len(word) > STEM else [word]


class TokenTable(dict):
    """For each distinct token: the number of its row in ``found``, worked out when first met."""

    def __init__(self, lexicon: frozenset[str]):
        super().__init__()
        self.lexicon, self.found = lexicon, np.zeros((1 << 12, 6))

    def __missing__(self, token: str) -> int:
        word, hidden = plain(token)
        listed = word in self.lexicon
        stem = listed or (len(word) > STEM and word[:STEM] + "-" in self.lexicon)
        at = len(self)
        if at == len(self.found):
            self.found = np.concatenate([self.found, np.zeros_like(self.found)])
        self.found[at] = (listed, stem, word in SECOND_PERSON, len(word) > 1 and token.isupper(),
                          token.count("!"), hidden)
        self[token] = at
        return at


def features(text: str | None, table: TokenTable) -> list[float]:
    """The features of one text, in the order of ``FEATURES``; zeros for a text without words."""
    tokens = (text or "").split()
    if not tokens:
        return [0.0] * len(FEATURES)
    at = np.fromiter(map(table.__getitem__, tokens), np.int64, len(tokens))
    found = table.found[at]
    sums = found.sum(0)
    near = 0
    if sums[1] and sums[2]:
        you = np.flatnonzero(found[:, 2])
        hits = np.flatnonzero(found[:, 1])
        after = np.searchsorted(you, hits)
        gap = np.minimum(np.abs(hits - you[np.minimum(after, len(you) - 1)]), np.abs(hits - you[np.maximum(after - 1, 0)]))
        near = int((gap <= NEAR).sum())
    n = len(tokens)
    return [sums[0] / n, sums[1] / n, near / n, sums[3] / n, sums[4] / n, sums[5] / n,
            math.log1p(sums[0]), math.log1p(sums[1]), math.log1p(n)]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float             # of labelled texts that are toxic: the score where there are no trees


def measure(docs: DataFrame, lexicon: frozenset[str], text: str, carried: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def start():
        table = TokenTable(shared.value)

        def work(texts):
            nonlocal table
            if len(table) > 1_000_000:
                table = TokenTable(shared.value)
            rows = [features(one, table) for one in texts]
            return {"features": pa.array(rows, pa.list_(pa.float64()))}, None
        return work

    return map_texts(docs, text, carried, "features array<double>", start)


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """Words and stems far more frequent in toxic texts, from columns ``text`` and ``label``."""
    def start():
        def work(texts):
            found = [sorted({t for w in {plain(x)[0] for x in (one or "").split()} for t in terms_of(w)} - {""})
                     for one in texts]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            return {"term": pa.array([t for own in found for t in own], pa.string())}, rows
        return work

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    odds = ((F.col("bad") + 0.5) / (bad + 1)) / ((F.col("good") + 0.5) / (good + 1))
    terms = (map_texts(labelled, "text", ["label"], "term string", start).groupBy("term")
             .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
             .where(F.col("bad") >= LEAST_TEXTS).withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS))
    return frozenset(r["term"] for r in terms.orderBy(F.desc("bad"), "term").limit(LEXICON).collect())


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          sample: int = SAMPLE) -> ToxicityModel:
    """Learn from documents with a label of 0 or 1; other labels are left out.

    At most ``sample`` labels are used, spread by hash.  Where one of the
    labels is missing there are no trees, and every score is the share of
    toxic texts (0 without any label).
    """
    checkpoint_root(docs.sparkSession)
    spread = F.xxhash64(quoted(key), F.lit("toxicity"))
    chosen = (labels.where(quoted(label).isin(0, 1) & quoted(key).isNotNull())
              .select(quoted(key).alias("key"), quoted(label).cast("int").alias("label"), spread.alias("place"))
              .orderBy("place", "label").limit(sample))
    # bounded by the sample
    known = docs.select(quoted(key).alias("key"), quoted(text).cast("string").alias("text")).join(
        F.broadcast(chosen), "key").withColumn("fold", F.pmod(F.shiftright("place", 20), F.lit(10)))
    known = keep(known.select("text", "label", "fold"), "toxicity-sample")
    lexicon = learn_lexicon(known.where("fold < 5"))
    rows = keep(measure(known.where("fold >= 5"), lexicon, "text", ["label", "fold"])
                .select(F.col("label").cast("double").alias("label"), "fold",
                        array_to_vector("features").alias("features")), "toxicity-features")
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    if len(rows.where("fold < 8").select("label").distinct().collect()) < 2:
        return ToxicityModel(lexicon, None, None, share)
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=7,
                          subsamplingRate=1.0).fit(rows.where("fold < 8"))
    held = trees.transform(rows.where("fold >= 8")).select(
        "label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held) if held.first() else None
    return ToxicityModel(lexicon, trees, calibration, share)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", carried: list[str] = ("doc_id",)) -> DataFrame:
    """The ``carried`` columns with ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on).

    Null and empty texts are scored like any text, by features of 0.
    Carried columns named like an output give way to it.
    """
    carried = [c for c in carried if c.lower() not in ("score", "predicted")]
    own = [f"own_column_{i}" for i in range(len(carried))]  # the trees add columns of their own
    plain = docs.select(*[quoted(c).alias(o) for c, o in zip(carried, own)], quoted(text).cast("string").alias("text"))
    rows = measure(plain, model.lexicon, "text", own)
    if model.trees is None:
        scored = rows.withColumn("score", F.lit(float(model.share)))
    else:
        scored = model.trees.transform(rows.withColumn("features", array_to_vector("features")))
        raw = vector_to_array("probability")[1]
        scored = scored.withColumn("raw", raw)
        if model.calibration is not None:
            # equal calibrated values keep the order of the trees
            scored = model.calibration.setPredictionCol("calibrated").transform(scored)
            scored = scored.withColumn("score", 0.999 * F.col("calibrated") + 0.001 * F.col("raw"))
        else:
            scored = scored.withColumn("score", F.col("raw"))
    return scored.select(*[F.col(o).alias(c) for c, o in zip(carried, own)], F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from training."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs, labels.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
