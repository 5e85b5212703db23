"""Find secrets in whole texts: known credential forms and strings of high entropy.

Known forms are matched by pattern.  Beyond these, long strings of one
character class are searched with a sliding window: the counts of the
characters in the window are kept up to date as one enters and one leaves,
which gives the Shannon entropy of every window.  Known forms and what an
allow-list names (placeholders, runs of the alphabet) are cut out of such a
string first, and the rest is still measured; identifiers made of words are
passed over.  Everything is a SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import numbered_columns, quoted, without

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

#: Kind, pattern, and what a match must fulfil besides.  Known forms come first, in the order of ties.
FORMS = (
    ("assign", ASSIGN, "length(regexp_extract(value, r'{pattern}', 2)) >= 12"),
    ("access", r"AKIA[A-Z0-9]{14,}", "true"),
    ("hex", r"[0-9a-f]{16,}", "true"),
)

WINDOW = 20

#: Words joined by signs, and words joined by their capitals, are no secrets.
#: Possessive repeats take strings of any length without recursion.
WORDS = r"^[-_/=]*+[A-Za-z]++(?:[-_/][A-Za-z]++)*+(?:[-_/][0-9]{1,8}+)*+[-_/=]*+$"
CAMEL = r"^[A-Z]?[a-z]{2,}+(?:[A-Z][a-z]{2,}+)++$"

#: Character classes: pattern of a candidate, what it must contain, and the least entropy of its densest window in bits.
#: What an earlier class has found is not looked at again.
CLASSES = (
    ("mixed", r"[A-Za-z0-9+/_=-]{20,}", "value rlike '[0-9]' and value rlike '[A-Z]' and value rlike '[a-z]' "
     f"and not value rlike r'{WORDS}'", 3.7),
    ("upper_hex", r"(?<![A-Za-z0-9])[0-9A-F]{20,}(?![A-Za-z0-9])", "value rlike '[A-F]' and value rlike '[0-9]'", 2.9),
    ("lower", r"(?<![A-Za-z0-9])[a-z0-9]{20,}(?![A-Za-z0-9])", "value rlike '[g-z]' and value rlike '[0-9]'", 3.3),
    ("upper", r"(?<![A-Za-z0-9])[A-Z0-9]{20,}(?![A-Za-z0-9])", "value rlike '[G-Z]' and value rlike '[0-9]'", 3.2),
    ("letters", r"(?<![A-Za-z0-9])[A-Za-z]{20,}(?![A-Za-z0-9])", "value rlike '[a-z][A-Z]'", 3.6),
    # long compound words are nearly as dense as random letters of one case
    ("one_case", r"(?<![A-Za-z0-9])(?:[A-Z]?[a-z]{20,}|[A-Z]{20,})(?![A-Za-z0-9])", "true", 3.8),
)

#: Strings that may hold a candidate.
RUN = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"

#: Placeholders and rows of keys, in any case, that are cut out of a string; longer ones first.
ALLOWED = ("abcdefghijklmnopqrstuvwxyz", "qwertyuiopasdfghjklzxcvbnm", "placeholder", "0123456789", "1234567890",
           "changeme", "example", "0123456", "1234567", "abcdefg", "sample", "qwerty", "dummy", "xxxx")

MARK = "\u0001"
MASK = "[secret]"

#: Items that are gathered before they join the others; growing one long array by single items copies it each time.
CHUNK = 256

#: Code points of a text that are cut out together.
BLOCK = 512



def _literal(text: str) -> str:
    return "r'" + text + "'" if "'" not in text else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def bound(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is mentioned."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, join) -> Column:
    """For each number what ``join`` (a sum or maximum) makes of all before it, from 0."""
    before = lambda own, start: F.aggregate(own, F.array(start), lambda a, x: F.array_append(a, join(F.element_at(a, -1), x)))

    def in_chunks(numbers: Column) -> Column:
        last = F.greatest(F.lit(0), F.floor((F.size(numbers) - 1) / CHUNK).cast("int"))
        return F.transform(F.sequence(F.lit(0), last), lambda n: F.slice(numbers, n * CHUNK + 1, CHUNK))

    def joined(chunks: Column) -> Column:
        whole = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), join))
        return bound(before(whole, F.lit(0)), lambda starts: F.flatten(F.transform(
            chunks, lambda c, n: F.slice(before(c, F.get(starts, n)), F.lit(1), F.size(c)))))

    return bound(bound(numbers, in_chunks), joined)


def matches(text: Column, pattern: str) -> Column:
    """All matches in ``text`` as (start, end, value), in code points, end exclusive.

    Each match is put between marks and the text split at them, so every
    second piece is a match and the lengths of the pieces give the places.
    """
    marked = F.split(F.regexp_replace(F.replace(text, F.lit(MARK), F.lit("\u0002")),
                                      F.lit(pattern), F.lit(f"{MARK}$0{MARK}")), MARK)

    def placed(pieces: Column) -> Column:
        starts = running(F.transform(pieces, F.length), lambda a, x: a + x)
        return bound(starts, lambda starts: F.filter(F.transform(pieces, lambda piece, n: F.struct(
            F.get(starts, n).alias("start"), (F.get(starts, n) + F.length(piece)).alias("end"), piece.alias("value"))),
            lambda piece, n: n % 2 == 1))

    return bound(marked, placed)


def replaced(text: Column, spans: Column, filling) -> Column:
    """The text with ``filling(start, end, new)`` in place of each span, given by start.

    Of spans that overlap, each later one only covers what is left of it, and
    ``new`` is false.
    """
    def fill(blocks: Column, ends: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            near = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), start - first * BLOCK + 1, F.greatest(end - start, F.lit(0)))

        def piece(span: Column, n: Column) -> Column:
            at = F.get(ends, n)
            start = F.greatest(at, span["start"])
            return F.concat(part(at, start), filling(start, F.greatest(at, span["end"]), span["start"] >= at))

        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(F.transform(spans, piece), ""), part(last, F.length(text)))

    # short blocks, because cutting a piece out of a long string reads all before it
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    ends = running(F.transform(spans, lambda s: s["end"]), lambda a, x: F.greatest(a, x))
    filled = bound(blocks, lambda blocks: bound(ends, lambda ends: fill(blocks, ends)))
    return F.when(F.size(spans) > 0, filled).otherwise(text)


def densest_window(value: str = "value", window: int = WINDOW) -> str:
    """SQL for the greatest Shannon entropy, in bits, of any ``window`` characters in a row.

    With counts c, a window has entropy log2(window) - sum(c log2 c) / window.
    Characters enter and leave the window in turn.  Each changes one count
    and the sum by that count's part.  The counts are kept as the characters of
    a string, one for each ASCII character from "+" to "z".
    """
    weight = lambda c: f"if({c} > 1, {c} * log2({c}), 0D)"
    # step 2i - 1 lets character i in; step 2i lets the one out that stands ``window`` before it
    at = f"codes[if(n % 2 = 1, n div 2, n div 2 - {window} - 1)]"
    count = f"(ascii(substring(w.counts, {at}, 1)) - 48)"
    changed = f"({count} + if(n % 2 = 1, 1, -1))"
    full = f"n % 2 = 0 and n >= {2 * window}"
    total = f"(w.sum + {weight(changed)} - {weight(count)})"
    moved = (f"named_struct('counts', overlay(w.counts placing char({changed} + 48) from {at}), 'sum', {total}, "
             f"'least', if({full}, least(w.least, {total}), w.least))")
    still = f"named_struct('counts', w.counts, 'sum', w.sum, 'least', if({full}, least(w.least, w.sum), w.least))"
    # the sum of a full window is least where the entropy is greatest
    return (f"transform(array(transform(regexp_extract_all({value}, '.', 0), c -> ascii(c) - 42)), codes -> "
            f"aggregate(sequence(1, 2 * size(codes)), named_struct('counts', repeat('0', 80), 'sum', 0D, 'least', 1e9D), "
            f"(w, n) -> if(n % 2 = 0 and n <= {2 * window}, {still}, {moved}), w -> log2({window}) - w.least / {window}))[0]")


def without_allowed(value: str) -> str:
    """SQL for a string with all allow-listed parts in it turned to spaces."""
    for word in ALLOWED:
        value = f"regexp_replace({value}, '(?i){word}', '{' ' * len(word)}')"
    return value


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: all secrets as (start, end, kind), by start and then kind.

    Places count code points; the end is exclusive.  Matches of one kind do
    not overlap, those of two kinds may.  A string of high entropy (kind
    ``entropy``) leaves out any known form in it.  A null or
    empty text has no spans.  An input column named ``spans`` gives way.
    """
    kept = without(docs, "spans")
    found = docs.select(*[quoted(c).alias(f"own_{i}") for i, c in enumerate(kept)],
                        F.coalesce(quoted(text).cast("string"), F.lit("")).alias("text"))
    for kind, pattern, _ in FORMS:
        found = found.withColumn(kind, matches(F.col("text"), pattern))
    known = []
    for rank, (kind, pattern, rule) in enumerate(FORMS):
        passing = f"filter({kind}, m -> {rule.replace('value', 'm.value').replace(chr(114) + chr(39) + '{pattern}' + chr(39), _literal(pattern))})"
        known.append(f"transform({passing}, m -> struct(m.start as start, {rank} as rank, m.end as end, '{kind}' as kind))")
    found = found.withColumn("known", F.expr(f"array_sort(concat({', '.join(known)}))"))
    found = found.withColumn("rest", replaced(F.col("text"), F.col("known"), lambda start, end, new: F.repeat(F.lit(" "), end - start)))
    found = found.withColumn("runs", matches(F.col("rest"), RUN))
    found = found.withColumn("runs", F.expr(f"transform(runs, r -> struct(r.start as start, {without_allowed('r.value')} as value))"))
    dense: list[str] = []
    for name, pattern, rule, least in CLASSES:
        # for each run its own matches, so that these are only compared with those of earlier classes in the same run
        found = found.withColumn(name, F.transform("runs", lambda r: matches(r["value"], pattern)))
        rule = rule.replace("value", "m.value")
        new = "".join(f" and not exists({d}[i], k -> k.start < m.end and m.start < k.end)" for d in dense)
        found = found.withColumn(name, F.expr(
            f"transform({name}, (own, i) -> filter(own, m -> {rule} and not m.value rlike {_literal(CAMEL)}{new} "
            f"and {densest_window('m.value')} >= {least}))"))
        dense.append(name)
    other = "concat(" + ", ".join(
        f"flatten(transform({d}, (own, i) -> transform(own, m -> struct(runs[i].start + m.start as start, {len(FORMS)} as rank, "
        f"runs[i].start + m.end as end, 'entropy' as kind))))" for d in dense) + ")"
    spans = F.expr(f"transform(array_sort(concat(known, {other})), s -> struct(s.start, s.end, s.kind))")
    return found.select(*[F.col(f"own_{i}").alias(c) for i, c in enumerate(kept)], spans.alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each secret replaced by ``MASK``; overlapping secrets get one."""
    return replaced(text, spans, lambda start, end, new: F.when(new, MASK).otherwise(""))


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with all secrets in their texts masked; other columns stay as they are."""
    own, back = numbered_columns(docs)
    at = docs.columns.index(text)
    back[at] = masked(F.col(own.columns[at]), F.col("spans")).alias(text)
    return find(own, own.columns[at]).select(*back)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, and all spans."""
    found = find(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = listed(F.filter("spans", lambda s: s["kind"] != "entropy"))
    return found.select("doc_id", *[number(kind).alias(f"n_{kind}") for kind, *_ in FORMS],
                        F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
