"""Small invented documents with the odd rows that real tables have."""

from __future__ import annotations

import os
import random

import pytest

WORDS = {
    "en": "the of and that river stone house carries winter under garden letter".split(),
    "de": "der und nicht über Straße Häuser Winter größer Schlüssel unter Brücke".split(),
}


def prose(seed: int, n: int, lang: str = "en") -> str:
    draw = random.Random(f"{seed}{lang}")
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", "", "s", "er", "ing", ",", "."])
                    for _ in range(n))


def rows() -> list[tuple]:
    """Texts of many sizes, then nulls, empty and blank texts, copies, a repeated row and odd characters."""
    found = [(i, prose(i, 20 + 7 * i, "de" if i % 3 == 0 else "en"), "de" if i % 3 == 0 else "en", f"s{i % 4}", 0)
             for i in range(60)]
    long = prose(999, 6000)
    found += [(100, None, "en", "s0", 0), (101, "", None, None, 0), (102, " \n\t ", "en", None, 0),
              (103, found[5][1], "en", "s1", 0), (104, found[5][1], None, "s1", 0), (105, long, "en", "s2", 0),
              (106, "字字字 \u0001 é \u2003 \U0001F600", "de", "s3", 0), (None, "a row without an id", "en", "s0", 0),
              (107, "123 456", None, "s0", 0)]
    return found + [found[7]]


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
