"""Operators on whole corpora: near copies, mixing, packing, sharding, fingerprints, token store."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from sluice.llm import fingerprints, mixing, near_copies, packing, sharding, token_store
from sluice.llm.tokens import TextEncoder

from .conftest import prose


def edited(text: str, every: int) -> str:
    words = text.split()
    return " ".join(w if i % every else w + "x" for i, w in enumerate(words))


def brute_components(texts: dict[int, str], n: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j:j + n]) for j in range(max(1, len(words) - n + 1))} if words else set()
    top = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
        if all(top[top[i]] == top[i] for i in top):
            break
    return top


def test_candidates_are_picked_without_moving_texts(spark, monkeypatch):
    df = spark.range(-500, 5000).select(F.col("id").alias("doc.id"), F.lit("a text").alias("text"))
    some = spark.range(-500, 5000, 7).select(F.col("id").alias("doc"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = near_copies.among(df, "doc.id", some)
        ids = {r[0] for r in got.collect()}
        assert got.columns == df.columns and ids >= set(range(-500, 5000, 7)) and len(ids) < 1500
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan
        sets = spark.createDataFrame([(1, 2, [5, 6]), (2, 2, [6, 7])], "doc bigint, n_shingles bigint, grams array<bigint>")
        shared = near_copies.with_texts(sets)
        assert sorted(map(tuple, shared.collect())) == [(1, 2, 6, 2), (2, 2, 6, 2)]
        assert shared._jdf.queryExecution().sparkPlan().toString().count("explode") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(near_copies, "MOST_MARKS", 1 << 10)
    assert {r[0] for r in near_copies.among(df, "doc.id", some).collect()} >= set(range(-500, 5000, 7))


def test_near_copies_match_brute_force(spark, none):
    texts = {i: prose(i, 60) for i in range(8)}
    chain = prose(50, 200)
    for i in range(10, 24):                # each a little further from the first
        texts[i] = chain
        chain = edited(chain, 97 - i) if i % 2 else chain.replace(chain.split()[i], "new" + str(i), 1)
    texts |= {30: None, 31: "", 32: "Only three words", 33: "only THREE words", 34: texts[3], 35: " "}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)
    got = near_copies.near_copies(df.withColumn("set_id", F.lit(1)), n=4, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute_components(texts, 4, 85)
    assert {r["doc_id"]: r["n_shingles"] for r in got}[30] == 0 and len(got) == len(texts)
    assert near_copies.without_near_copies(none).count() == 0


def test_large_groups_are_verified_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 5)
    base = prose(1, 150).split()
    texts = {i: " ".join(w if j != 7 * i % 150 else f"only{i}" for j, w in enumerate(base)) for i in range(23)}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = near_copies.near_copies(df, n=4, percent=85)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == brute_components(texts, 4, 85)


def filled(weights: dict, sizes: dict, total: float, most: float) -> dict:
    """Clamp and share out again, step by step."""
    target, open_ = {}, set(sizes)
    while open_:
        left = total - sum(target.values())
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] >= most * sizes[s]}
        if not over:
            return target | {s: level * weights[s] for s in open_}
        target |= {s: most * sizes[s] for s in over}
        open_ -= over
    return target


def test_mixture_reaches_its_targets(docs, none):
    got = mixing.mix(docs.withColumn("target", F.lit("own")), mixing.word_count("text")).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["times"]
        target[r["source"]] = r["target"]
        assert 0 <= r["times"] <= 2
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = filled({s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, sizes, 1.5 * sum(sizes.values()), 2)
    assert all(abs(target[s] - want[s]) < 1e-6 * (1 + want[s]) for s in sizes)
    assert all(abs(taken[s] - want[s]) <= 0.05 * want[s] for s in sizes)
    assert len(got) == docs.count() and mixing.mixed_documents(none).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """By trying every place for every piece."""
    best = len(lengths)

    def place(at: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for n, room in enumerate(rooms):
            if room >= lengths[at] and room not in rooms[:n]:
                place(at + 1, [*rooms[:n], room - lengths[at], *rooms[n + 1:]])
        place(at + 1, [*rooms, capacity - lengths[at]])

    place(0, [])
    return best


def test_an_unlimited_search_packs_best():
    draw = random.Random(1)
    for _ in range(150):
        lengths = [draw.randint(2, 20) for _ in range(draw.randint(1, 10))]
        patterns = packing.plan(Counter(lengths), 20, effort=math.inf, width=math.inf)
        assert sum(times for times, _ in patterns) == fewest_sequences(sorted(lengths, reverse=True), 20)


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), min_size=1, max_size=25))
def test_plans_use_every_piece_once(histogram):
    used = defaultdict(int)
    patterns = packing.plan(histogram, 64, effort=200)
    for times, lengths in patterns:
        assert times > 0 and sum(lengths) <= 64
        for x in lengths:
            used[x] += times
    assert used == histogram
    total = sum(a * b for a, b in histogram.items())
    assert sum(t for t, _ in patterns) <= max(2 * total // 64 + 1, 1)


def test_packed_pieces_give_the_texts_back(docs, none, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    got = packing.pack(packing.cut(docs, path, capacity=128, carried=["doc_id", "text"]), capacity=128).collect()
    with open(path, encoding="utf-8") as file:
        encode = TextEncoder(file.read())
    by_text, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_text[(r["doc_id"], r["text"])].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    for (_, text), pieces in by_text.items():
        ids, _ = encode([text], 2)
        found = {r["start"]: bytes(r["ids"]) for r in pieces}
        assert b"".join(found[s] for s in sorted(found)) == ids.tobytes()
    for own in by_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 128
    assert packing.pack(packing.cut(none, path)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*"aBé \n\t'1!,.\u2003字İ\u0301|s", "<|endoftext|>", "<|startoftext|>"]),
                         max_size=14).map("".join), max_size=6))
def test_encoder_matches_the_tokenizer(texts):
    from tokenizers import Tokenizer
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        if name not in _ENCODERS:
            with open(path, encoding="utf-8") as file:
                _ENCODERS[name] = TextEncoder(file.read()), Tokenizer.from_file(path)
        encode, plain = _ENCODERS[name]
        ids, begins = encode(texts, 2)
        want = [e.ids + [2] for e in plain.encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == want


_ENCODERS: dict = {}


def test_shards_are_even_and_keep_copies_together(spark, docs, none):
    rows = docs.select("doc_id", "text", (F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"), F.lit(1).alias("slot"))
    got = sharding.shard(rows.where("size < 3000"), "text", "doc_id", "size", shards=4).collect()
    shards = defaultdict(list)
    for r in got:
        shards[r["shard"]].append(r)
    total, largest = sum(r["size"] for r in got), max(r["size"] for r in got)
    for own in shards.values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 4) <= largest
    hot = spark.range(900).select("id", F.lit("same").alias("text"), F.lit(10).alias("size"))
    counts = sharding.shard(hot, "text", "id", "size", shards=4).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in counts) == [225] * 4     # one large group is cut evenly
    assert sharding.shard(none.withColumn("size", F.lit(1)), "text", "doc_id", "size").count() == 0


def test_fingerprints_estimate_what_is_shared(spark, docs):
    pairs = [(prose(i, 300), prose(i, 300) if i == 0 else edited(prose(i, 300), 10 * i)) for i in range(6)] + [("", None)]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fingerprints.sketch("a").alias("x"), fingerprints.sketch("b").alias("y"))
    got = [r[0] for r in df.select(fingerprints.likeness("x", "y")).collect()]
    assert got[0] == 1 and got[-1] == 1 and all(0 <= g <= 1 for g in got)
    five = lambda t: {tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)}
    true = [len(five(a) & five(b)) / len(five(a) | five(b)) for a, b in pairs[:-1]]
    assert all(abs(g - t) < 0.25 for g, t in zip(got, true))
    ids = docs.where("doc_id is not null").select("doc_id").distinct()
    order = sorted((r[0] for r in ids.collect()), reverse=True)
    following = {r["doc_id"]: r["next_doc_id"] for r in fingerprints.with_next(ids, "doc_id", ["doc_id"]).collect()}
    assert following == dict(zip(order, order[1:] + order[:1]))


def test_fingerprints_match_anchors_by_place(spark):
    words = [f"w{i}" for i in range(6000)]
    text = " ".join(words)
    others = {"edit": words[:3000] + ["new"] + words[3001:], "inserted": words[:2000] + ["new"] * 9 + words[2000:],
              "passage": [f"v{i}" for i in range(5900)] + words[1000:1100], "moved": words[3000:] + words[:3000]}
    df = spark.createDataFrame([(k, text, " ".join(v)) for k, v in others.items()], "name string, a string, b string")
    df = df.select("name", fingerprints.sketch("a").alias("x"), fingerprints.sketch("b").alias("y"))
    got = {r["name"]: r["near"] for r in df.select("name", fingerprints.likeness("x", "y").alias("near")).collect()}
    assert 0.99 < got["edit"] < 1 and 0.99 < got["inserted"] < 1
    assert 0.004 < got["passage"] < 0.02 and 0.25 < got["moved"] < 0.4


def test_short_texts_have_fingerprints_of_their_own(spark):
    texts = sorted({prose(100 * n + i, n) for n in range(1, 9) for i in range(40)})
    df = spark.createDataFrame([(t,) for t in texts], "text string").select(fingerprints.sketch("text").alias("own"))
    got = [tuple(r[0]) for r in df.collect()]
    assert all(got) and len(set(got)) == len(texts)


def test_token_store_gives_documents_back_in_order(spark, docs, none, tokenizers, tmp_path):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encode = TextEncoder(file.read())
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    token_store.write_store(rows, path, str(tmp_path / "store"))
    found = token_store.with_starts(token_store.read_store(spark, str(tmp_path / "store")), str(tmp_path / "store"))
    got = {r["doc_id"]: r for r in found.collect()}
    start = 0
    for doc, text in sorted((r["doc_id"], r["text"]) for r in rows.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()):
        ids, _ = encode([text], 2)
        assert (got[doc]["start"], got[doc]["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(bytes(got[doc]["ids"])) == zlib.crc32(ids.astype(np.uint32).tobytes())
        start += len(ids)
    few = token_store.read_store(spark, str(tmp_path / "store"), only=[7, 105]).collect()
    assert sorted(r["doc_id"] for r in few) == [7, 105]
    token_store.write_store(none, path, str(tmp_path / "none"))
    assert token_store.read_store(spark, str(tmp_path / "none")).count() == 0


def test_known_parts_stay_few(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as file:
        encode = TextEncoder(file.read())
    for batch in range(10):
        encode([" ".join(f"{batch}x{n}" for n in range(20_000))], 2)
    assert len(encode._known) <= 150_000


def test_frequent_words_stay_known(tokenizers):
    with open(os.path.join(tokenizers, "word_bpe_49k.json"), encoding="utf-8") as file:
        encode = TextEncoder(file.read())
    before = encode(["The river, the stone and the river again"], 2)[0].tolist()
    for batch in range(8):
        encode([" ".join(f"{batch}x{n}" for n in range(20_000)) + " river"], 2)
    encode(["short"], 2)
    assert "river" in encode._known and "7x100" not in encode._known
    assert encode(["The river, the stone and the river again"], 2)[0].tolist() == before
