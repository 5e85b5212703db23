"""Spelling variants against plain Python over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from sluice.llm import spelling

SCHEMA = "text string, word string"


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1:] or a[same + 1:] == b[same + 1:])


def brute(texts: list[str | None], shortest: int = 5, fewest: int = 3) -> set[tuple]:
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in found.items() if len(w) >= shortest and n >= fewest}
    near = {w: set() for w in words}
    for a, b in combinations(words, 2):
        if one_edit_apart(a, b):
            near[a].add(b)
            near[b].add(a)
    best = {w: min(own, key=lambda x: (-words[x], x)) for w, own in near.items() if own}
    form = {w: b for w, b in best.items() if words[b] >= 2 * words[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word
    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def misspelt_words(seed: int, n: int) -> list[str]:
    """Invented words over few letters, some changed by an edit or two, each several times."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdéÉ", k=draw.randint(4, 9))) for _ in range(n)]
    for word in words[:]:
        for _ in range(2):
            at, letter = draw.randrange(len(word) + 1), draw.choice("abcdé")
            word = draw.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])
            words.append(word)
    return [w for w in words for _ in range(draw.choice([1, 3, 4, 7, 15, 40]))]


def test_variants_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 50)
    words = misspelt_words(1, 250)
    random.Random(2).shuffle(words)
    texts = [" ".join(words[i:i + 40]).capitalize() for i in range(0, len(words), 40)]
    texts += [None, "", " \n", "字 Straße Straße-Straße, straßen × ÷÷÷÷÷ ÷÷÷÷÷ ÷÷÷÷÷ aaaaaa aaaaaa aaaaa aaaaaa aaaaa aaaaa", texts[0]]
    table = spark.createDataFrame([(t, "x") for t in texts], SCHEMA).repartition(3)
    found = [tuple(r) for r in spelling.spelling_variants(table).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute(texts)
    assert any(r[1] and r[2] != r[1] for r in found)


def test_no_words(spark):
    table = spark.createDataFrame([(None, "x"), ("one two", "x")], SCHEMA)
    assert spelling.spelling_variants(table).count() == 0
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_pivots_are_the_rarest_pair_that_does_not_overlap():
    draw = random.Random(3)
    for _ in range(500):
        prefix = sorted((at, draw.randrange(20)) for at in draw.sample(range(9), draw.randint(3, 6)))
        a, b = spelling.pivots_of(prefix)
        assert b[0] - a[0] >= 2
        assert a[1] + b[1] == min(x[1] + y[1] for x, y in combinations(prefix, 2) if y[0] - x[0] >= 2)


def test_index_entries_are_not_sent_to_every_task(spark):
    words = spark.createDataFrame([("river", 9), ("rivers", 3), ("rover", 4), ("winter", 5)], "word string, n bigint")
    found = spelling.near_words(words)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().sparkPlan().toString()
    assert {(r["a"]["word"], r["b"]["word"]) for r in found.collect()} == {("river", "rivers"), ("river", "rover")}
