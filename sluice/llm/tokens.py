"""Token ids of many texts, with each distinct word encoded only once.

Both kinds of tokenizer used here cut a text into pieces before they merge
bytes, and never join what stands on two sides of a single space or line
break.  So a text can be cut in front of each of these, the parts looked up
in a table of parts seen before, and only new parts given to the tokenizer.
The table keeps the parts that come often.
Texts with longer runs of white space, or with the name of an added token such
as ``<|endoftext|>``, are encoded as a whole.
"""

from __future__ import annotations

import os
import re
import string
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from itertools import compress, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: White space in which a cut could change the ids.
_LONG_GAP = re.compile(r"\s[ \n](?:\s|\Z)")

#: Ids that the table of known parts keeps, those of the parts met most often, and ids that may come on top before it
#: is cut back to these.  A small table is faster to look things up in than one that outgrows the processor's cache.
_TABLE_IDS = 500_000

#: Signs that are a piece of their own behind a word.  An apostrophe may belong to the letters after it.
_SIGNS = string.punctuation.replace("'", "")


#: Letters before this one have no composed forms and one lower case (but for dotted I).
_LATIN_END = "\u0250"
_PROBES = ("word", "Word", "été", "Über", "antidisestablishmentarianism")


def _byte_letters() -> dict[int, str]:
    """How byte-level models write bytes: printable ones as they are, the others from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(0x100 + n) for n, b in enumerate(hidden)}


_BYTES = _byte_letters()


def _written(word: str, lower: bool) -> str:
    """A word in the letters of the model."""
    if lower:
        word = word.lower()
    return word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES)


#: Ways in which tokenizers pass a word on to the model: what stands for a space before it, and whether in lower case.
_FORMS = (("\u0120", False), ("", True))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(int(ends[-1]) if len(ends) else 0)


class TextEncoder:
    """Encode lists of texts; ``definition`` is the content of a tokenizer file."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._names = [t.content for t in added]
        self._any_case = any(t.normalized for t in added)    # such names are looked for in the normalized text
        self._names += [n.lower() for n in self._names if self._any_case]
        self._break = self._encode(["\n"])[0]
        self._form = next((f for f in _FORMS if all(
            [self._merge(w, f), self._merge(w, ("", f[1])), self._break + self._merge(w, ("", f[1]))]
            == self._encode([" " + w, w, "\n" + w]) for w in _PROBES)), None)
        self._hold([], np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _hold(self, parts: Iterable[str], ids: np.ndarray, lengths: np.ndarray, uses: np.ndarray) -> None:
        """Let the table hold these parts.  It numbers others as they are first met."""
        self._known = defaultdict(count(len(lengths)).__next__, zip(parts, range(len(lengths))))
        self._ids, self._lengths, self._uses = ids, lengths, uses
        self._starts = np.cumsum(lengths) - lengths
        self._kept = len(ids)

    def _cut_back(self) -> None:
        """Keep the parts met most often, as many as the table may hold.  Parts met once seldom come again."""
        often = np.flatnonzero(self._uses > 1)
        often = often[np.argsort(-self._uses[often], kind="stable")]
        often = np.sort(often[np.cumsum(self._lengths[often]) <= _TABLE_IDS])
        kept = np.zeros(len(self._uses), bool)
        kept[often] = True
        lengths = self._lengths[often]
        self._hold(compress(self._known, kept.tolist()), self._ids[_ranges(self._starts[often], lengths)], lengths,
                   self._uses[often])

    def _named(self, text: str) -> bool:
        """Whether the text holds the name of an added token, which has an id of its own."""
        text = text.lower() if self._any_case else text
        return any(name in text for name in self._names)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge(self, word: str, form: tuple[str, bool]) -> list[int]:
        """Ids of a word of Latin letters, which is one piece and so goes straight to the model."""
        return [t.id for t in self._tokenizer.model.tokenize(form[0] + _written(word, form[1]))]

    def _learn(self) -> None:
        """Encode new parts.  Two line breaks mark the start of a text, one stands for itself.

        Most parts are plain words, at times with signs behind them or a line
        break in front.
        """
        new = len(self._known) - len(self._uses)
        keys = list(islice(reversed(self._known), new))[::-1]
        tokenize = self._tokenizer.model.tokenize
        space, lower = self._form or ("", False)
        ids: list[int] = []
        ends, signs, others = [], {}, []
        for n, key in enumerate(keys):
            word = key.rstrip(_SIGNS)
            end = len(word)
            breaks = 0 if word[:1] != "\n" else 1 if word[1:2] != "\n" else 2
            if breaks:
                word = word[breaks:]
            if self._form and word.isalpha() and (word.isascii() or max(word) < _LATIN_END and "\u0130" not in word):
                if breaks == 1:
                    ids += self._break
                letters = _written(word, lower)
                ids += [t.id for t in tokenize(letters if breaks else space + letters)]
                if end < len(key):
                    tail = key[end:]
                    if tail not in signs:
                        signs[tail] = self._encode([tail])[0]
                    ids += signs[tail]
            else:
                others.append(n)
            ends.append(len(ids))
        lengths = np.diff(np.array(ends, np.int64), prepend=0)
        starts = np.array(ends, np.int64) - lengths
        texts = [k[2:] if k[:2] == "\n\n" else k if k[:1] == "\n" else " " + k for k in (keys[n] for n in others)]
        for n, own in zip(others, self._encode(texts)):
            starts[n], lengths[n] = len(ids), len(own)
            ids += own
        self._starts = np.concatenate([self._starts, starts + len(self._ids)])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, np.array(ids, np.uint32)])
        self._uses = np.concatenate([self._uses, np.zeros(new, np.int64)])

    def __call__(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, ``end_id`` after each text, and where each text begins (and the last ends)."""
        if len(self._ids) - self._kept > _TABLE_IDS:
            self._cut_back()
        plain, whole = [], {}
        for n, text in enumerate(texts):
            if text and (_LONG_GAP.search(text) or self._named(text)):
                whole[n] = text
            plain.append("\n\n" + text.replace("\n", " \n") if text and n not in whole else None)
        parts = pc.split_pattern(pa.array(plain, pa.string()), " ")
        counts = pc.fill_null(pc.list_value_length(parts), 0).to_numpy()
        distinct = parts.flatten().dictionary_encode()
        names = distinct.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self._known.__getitem__, names), np.int64, len(names))
        if len(self._known) > len(self._uses):
            self._learn()
        at = distinct.indices.to_numpy()
        self._uses[numbers] += np.bincount(at, minlength=len(numbers))
        at = numbers[at]
        lengths = self._lengths[at]
        ids = self._ids[_ranges(self._starts[at], lengths)]
        cuts = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        encoded = dict(zip(whole, self._encode(list(whole.values())))) if whole else {}
        sizes = np.diff(cuts)
        for n, own in encoded.items():
            sizes[n] = len(own)
        begins = np.concatenate([[0], np.cumsum(sizes + 1)])
        out = np.full(int(begins[-1]), end_id, np.uint32)
        if not encoded:
            inside = np.ones(len(out), bool)
            inside[begins[1:] - 1] = False
            out[inside] = ids
        else:
            for n in range(len(texts)):
                out[begins[n]:begins[n + 1] - 1] = encoded[n] if n in encoded else ids[cuts[n]:cuts[n + 1]]
        return out, begins


@lru_cache(maxsize=2)
def _encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks that a Python process works on, so that known parts stay known."""
    return TextEncoder(definition)


def load_encoder(spark: SparkSession, path: str):
    """A function that gives each task its encoder, from the tokenizer file at ``path``.

    The driver reads the file; tasks get its content (a few megabytes,
    whatever the corpus).
    """
    with open(path, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())
    return lambda: _encoder(content.value)
