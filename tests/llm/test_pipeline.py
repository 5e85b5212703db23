"""The corpus pipeline: every stage on odd rows, clashing columns and empty tables, and all stages in a row."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sluice.llm import packing

from .conftest import SCHEMA

#: Extra columns named like those that the operators work with.
CLASHING = ("kept", "n_words", "ratio", "spans", "known", "size", "target", "times", "draw", "component_id",
            "n_shingles", "set_id", "document", "hex")
SYLLABLES = "ba den fo gri hal in ker lo mun ne or pel qua ri sto tur ul ven wi za".split()


def story(seed: int, n: int) -> str:
    """Invented words, as varied as those of natural text."""
    draw = random.Random(seed)
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(n)]
    return " ".join(words)


DECIDING = corpus_pipeline.STAGES[:-1]


@pytest.mark.parametrize("name, stage", DECIDING, ids=[name for name, _ in DECIDING])
def test_stage_leaves_columns_as_they_are(spark, docs, none, name, stage):
    extended = docs.select("*", *[F.concat(F.lit(f"{c} of "), F.col("doc_id")).alias(c) for c in CLASHING])
    got = stage(spark, extended, "")
    assert got.columns == extended.columns
    rows = got.collect()
    assert rows
    for r in rows:
        assert all(r[c] == (None if r["doc_id"] is None else f"{c} of {r['doc_id']}") for c in CLASHING)
    empty = stage(spark, none, "")
    assert empty.columns == none.columns and empty.count() == 0


def test_all_stages_in_a_row(spark, tmp_path):
    # a credential made up for the test
    secret = "password=Zq8Lw3Xn5Vb7Rt2Y"
    texts = {i: story(i, 150 + i) for i in range(40)}
    texts[3] += " " + secret
    near = texts[5].split()
    near[70] = "other"
    texts |= {50: texts[4], 51: " ".join(near), 52: "the same words again " * 40, 53: None, 54: ""}
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in got} <= set(range(40))
    taken = Counter(r["doc_id"] for r in got if r["piece"] == 0)
    assert taken and max(taken.values()) <= 2
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in sequences.values():
        ends = [0] + [a + n for a, n in sorted(own)]
        assert [a for a, _ in sorted(own)] == ends[:-1] and ends[-1] <= 1024
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"]
        if r["doc_id"] != 3:                # its text is masked
            whole = tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [packing.END_ID]
            assert ids.tolist() == whole[r["start"]:r["start"] + r["length"]]

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    good = corpus_pipeline.good_documents(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in good.collect()} == set(texts) - {52, 53, 54}
    distinct = corpus_pipeline.distinct_documents(spark, good, str(tmp_path))
    assert {r["doc_id"] for r in distinct.collect()} == set(range(40))
    clean = {r["doc_id"]: r for r in corpus_pipeline.masked_documents(spark, docs, str(tmp_path)).collect()}
    assert secret not in clean[3]["text"] and clean[3]["n_chars"] == len(clean[3]["text"])
    assert all(clean[i]["text"] == texts[i] for i in texts if i != 3)
