"""Look-alike table synthesis, column by column.

Each column of the output is drawn independently from the real column:

* key columns get fresh keys in the real format (prefix + zero-padded number);
* time columns (by type or name hint) resample real times plus 0-3599 s;
* numeric columns resample real values plus Gaussian noise of 5% of their
  population standard deviation (whole-number columns are rounded half-even);
* other columns resample real non-NULL values, so values keep their frequency.

Draws are balanced: the output rows are put in a seeded pseudo-random order, a
different one for each column, and the real values are laid over it evenly,
in order of value.  So each distinct value covers one range of places, found
from the value counts alone.  A column with few distinct values looks its
range up in each output row.  The ranges of other columns are expanded into
rows, wide ones in blocks.  No value pool is numbered cell by cell,
and the result does not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

import hashlib
import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.draws import hashed_numbers, normal, uniform
from ..functions.literals import rows_frame
from ..functions.parse import parse_double, parse_timestamp
from ..session import run_folder
from .ordering import running_total
from .profile import column_stats, is_time_column, value_counts

KEY_FALLBACK = ("ID", 7)
KEY_PATTERN = r"^([A-Za-z_]+)([0-9]+)$"
NOISE_SHARE = 0.05
JITTER_SECONDS = 3600


@dataclass(frozen=True)
class ColumnPlan:
    name: str
    rule: str            # key, time, numeric, categorical
    sigma: float = 0.0
    whole: bool = False


def plan_columns(df: DataFrame, primary_keys, stats: DataFrame | None = None) -> list[ColumnPlan]:
    """Pick each column's rule from one statistics pass: key, time, numeric, categorical."""
    stats = {r["column_name"]: r for r in (stats if stats is not None else column_stats(df)).collect()}
    plans = []
    for name in df.columns:
        s = stats[name]
        if name in primary_keys:
            plans.append(ColumnPlan(name, "key"))
        elif is_time_column(df, name):
            plans.append(ColumnPlan(name, "time"))
        elif s["kind"] == "numeric":
            plans.append(ColumnPlan(name, "numeric", float(s["stddev_pop"] or 0.0), s["fractional"] == 0))
        else:
            plans.append(ColumnPlan(name, "categorical"))
    return plans


def key_format(df: DataFrame, column: str, smallest: str | None = None) -> tuple[str, int]:
    """Prefix and width of a key column from its smallest non-empty value.

    ``smallest`` may pass in that value when it is already known.
    """
    if smallest is None:
        smallest = (df.where(F.col(column).isNotNull() & (F.length(F.col(column).cast("string")) > 0))
                    .agg(F.min(F.col(column).cast("string")).alias("v")).collect()[0]["v"])
    v = smallest
    if v is None:
        return KEY_FALLBACK
    m = re.match(KEY_PATTERN, v)
    if not m:
        return KEY_FALLBACK
    return m.group(1), len(m.group(2))


def synth_keys(spark: SparkSession, n: int, prefix: str, width: int) -> DataFrame:
    """Keys prefix + zero-padded 1..n (more digits when a number needs them)."""
    return spark.range(1, n + 1).select(
        F.format_string(f"{prefix.replace('%', '%%')}%0{width}d", F.col("id")).alias("key"))


#: Columns with up to so many distinct values, and characters in them, are looked up in every output row.
LOOKED_UP = 4096
LOOKED_UP_CHARACTERS = 1 << 20

#: Places of a wide range that are expanded together.
PLACES = 4096

#: Cells that one task expands, and those it holds at a time.
TASK_CELLS = 200_000
HELD_CELLS = 1 << 16

#: Output rows that are put together from their cells at a time.
ROWS = 1 << 15

_FIELD = {"numeric": "num", "time": "ts", "categorical": "text"}
_TYPES = {"num": T.DoubleType(), "ts": T.LongType(), "text": T.StringType()}
_ARROW = {"num": pa.float64(), "ts": pa.int64(), "text": pa.string()}


def _values(df: DataFrame, plans: list[ColumnPlan], counts: DataFrame) -> DataFrame:
    """Real non-NULL values of the drawn columns and how often each occurs: column_name, num, ts, text, n.

    They are parsed once and written to the shared folder, as several steps read them.
    """
    flags = F.col("column_name").isin([f.name for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)])
    value = F.col("value")
    parsed = {"numeric": F.when(flags, (value == "true").cast("double")).otherwise(parse_double(value)),
              "time": F.unix_micros(parse_timestamp(value)), "categorical": value}
    parts = [counts.where(F.col("column_name").isin([p.name for p in plans if p.rule == rule]))
             .select("column_name", *[(found if _FIELD[rule] == f else F.lit(None)).cast(kind).alias(f)
                                      for f, kind in _TYPES.items()], "n") for rule, found in parsed.items()]
    values = reduce(DataFrame.unionAll, parts)
    path = run_folder(df.sparkSession, "real-values")
    values.write.parquet(path)
    return (df.sparkSession.read.schema(values.schema).parquet(path)
            .where("num is not null or ts is not null or text is not null"))


def looked_up(rows: DataFrame, values: dict[str, list], fields: dict[str, tuple[str, str]], seed: int,
              n: int) -> DataFrame:
    """Add to ``rows`` the columns in ``values``, which are few with their counts: each row's is the one at its place."""
    tables, schema = [], T.StructType(list(rows.schema.fields))
    for name, own in values.items():
        alias, field = fields[name]
        ordered = sorted((r[field], r["n"]) for r in own)
        total, seen, ends = sum(c for _, c in ordered), 0, []
        for _, count in ordered:
            seen += count
            ends.append(-(-seen * n // total))
        tables.append((np.array(ends, np.int64), [v for v, _ in ordered], scatter_keys(seed, name, n)))
        schema = schema.add(alias, _TYPES[field])
    shared = rows.sparkSession.sparkContext.broadcast(tables)
    kinds = [_ARROW[fields[name][1]] for name in values]

    def fill(batches):
        known = [(ends, pa.array(own, kind), keys) for (ends, own, keys), kind in zip(shared.value, kinds)]
        for batch in batches:
            row = batch.column("_row").to_numpy()
            new = [own.take(pa.array(np.searchsorted(ends, scattered(row, keys, n), side="right")))
                   for ends, own, keys in known]
            yield pa.RecordBatch.from_arrays(batch.columns + new, names=schema.names)

    return rows.mapInArrow(fill, schema)


def expanded(values: DataFrame, totals: dict[str, int], seed: int, n: int) -> DataFrame:
    """Cells of the columns in ``totals`` (values a column): _row, _column (its place in ``totals``), num, ts, text."""
    firsts, before = {}, 0
    for name in sorted(totals, key=lambda c: c.encode()):
        firsts[name], before = before, before + totals[name]
    of = lambda numbers: F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])[F.col("column_name")]
    total = of(totals).cast("decimal(38,0)")
    placed = running_total(values, ["column_name", "num", "ts", "text"], "n", "_before").withColumn(
        "_before", F.col("_before") - of(firsts))
    reach = lambda seen: F.call_function("div", seen.cast("decimal(38,0)") * F.lit(n) + total - 1, total).cast("bigint")
    ranged = placed.withColumn("_from", reach(F.col("_before"))).withColumn("_to", reach(F.col("_before") + F.col("n")))
    blocks = (ranged.where("_from < _to")
              .withColumn("_from", F.explode(F.sequence("_from", F.col("_to") - 1, F.lit(PLACES).cast("bigint"))))
              .withColumn("_to", F.least("_to", F.col("_from") + PLACES)))
    # a frequent value may cover a large share of all places, so its blocks are spread; tasks are sized
    # by the cells that come out, not by the few values that go in
    spread = blocks.repartition(max(1, n * len(totals) // TASK_CELLS), "column_name", "_from")
    keys = np.array([scatter_keys(seed, c, n) for c in totals], np.int64)[:, ::-1].T  # backwards: from place to row

    def expand(batches):
        for batch in batches:
            ends = np.cumsum(batch.column("_to").to_numpy() - batch.column("_from").to_numpy())
            cuts = np.flatnonzero(np.diff((ends - 1) // HELD_CELLS)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(a, b - a)
                begin = part.column("_from").to_numpy()
                lengths = part.column("_to").to_numpy() - begin
                owner = np.repeat(np.arange(b - a), lengths)
                place = np.arange(len(owner)) + (begin - np.cumsum(lengths) + lengths)[owner]
                column = part.column("_column").to_numpy()[owner]
                row = scattered(place, (k[column] for k in keys), n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row), pa.array(column), *[part.column(f).take(pa.array(owner)) for f in _TYPES]],
                    names=["_row", "_column", *_TYPES])

    return (spread.select("_from", "_to", of({c: i for i, c in enumerate(totals)}).alias("_column"), *_TYPES)
            .mapInArrow(expand, "_row bigint, _column int, num double, ts bigint, text string"))


def put_together(cells: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One row for each ``_row`` of the cells, which has one in each column of ``fields``."""
    schema = T.StructType([T.StructField("_row", T.LongType())] + [T.StructField(c, _TYPES[f]) for c, f in fields.items()])

    def build(table):
        row, column = table.column("_row").to_numpy(), table.column("_column").to_numpy()
        order = np.lexsort((row, column)).reshape(len(fields), -1)
        return pa.Table.from_arrays([pa.array(row[order[0]])] + [
            table.column(f).take(pa.array(own)) for f, own in zip(fields.values(), order)], names=schema.names)

    return cells.groupBy(F.shiftright("_row", ROWS.bit_length() - 1).alias("_rows")).applyInArrow(build, schema)


SCATTER_ROUNDS = 16


def scatter_keys(seed: int, column: str, n: int) -> list[int]:
    """One number below ``n`` for each round of :func:`scattered`."""
    return [int(hashlib.md5(f"{seed}|{column}|{i}".encode()).hexdigest()[:15], 16) % max(n, 1)
            for i in range(SCATTER_ROUNDS)]


def scattered(rows: np.ndarray, keys, n: int) -> np.ndarray:
    """The places of ``rows`` in a seeded pseudo-random order of 0..n-1.

    Each round pairs row x with (key - x) mod n and swaps the two or not, as
    a hash of the pair says.  That is a permutation for every ``n``, and
    orders with different keys are independent even for small tables.  With
    the keys backwards, places give their rows.
    """
    for key in keys:
        other = key - rows
        other += n * (other < 0)
        stay = hashed_numbers(key, hashed_numbers(np.maximum(rows, other))) & 1
        rows = np.where(stay, rows, other)
    return rows


def synth_table(df: DataFrame, primary_keys=(), multiplier: int = 2, seed: int = 42,
                rows: int | None = None, stats: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """A synthetic table of ``max(rows * multiplier, rows)`` rows shaped like ``df``.

    ``stats`` and ``counts`` may pass in :func:`column_stats` and
    :func:`value_counts` of ``df`` already computed.
    """
    spark = df.sparkSession
    stats = stats if stats is not None else column_stats(df)
    stats = rows_frame(spark, stats.collect(), stats.schema)  # one row per column, read more than once
    plans = plan_columns(df, set(primary_keys), stats)
    seen = stats.select("column_name", "min_text", "row_count").collect()
    smallest = {r["column_name"]: r["min_text"] for r in seen}
    real_rows = rows if rows is not None else int(seen[0]["row_count"] or 0) if seen else 0
    n = max(real_rows * multiplier, real_rows)
    fields = {p.name: (f"_v{i}", _FIELD[p.rule]) for i, p in enumerate(plans) if p.rule != "key"}
    out = spark.range(n).withColumnRenamed("id", "_row")
    found: dict[str, Column] = {}
    if fields and n:
        names = list(fields)
        counts = counts.where(F.col("column_name").isin(names)) if counts is not None else value_counts(df, names)
        values = _values(df, plans, counts)
        # one row per drawn column
        sizes = {r["column_name"]: r for r in values.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("total"),
            F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("characters")).collect()}
        few = [c for c in names if c in sizes and sizes[c]["distinct"] <= LOOKED_UP
               and sizes[c]["characters"] <= LOOKED_UP_CHARACTERS]
        many = [c for c in names if c in sizes and c not in few]
        known = {c: [] for c in few}
        for r in values.where(F.col("column_name").isin(few)).collect():  # at most LOOKED_UP rows a column
            known[r["column_name"]].append(r)
        if many:
            cells = expanded(values.where(F.col("column_name").isin(many)), {c: sizes[c]["total"] for c in many}, seed, n)
            # each of these columns has a cell for every output row, so the rows come from the cells
            if len(many) == 1:  # its cells are the rows
                alias, field = fields[many[0]]
                out = cells.select("_row", F.col(field).alias(alias))
            else:
                out = put_together(cells, dict(fields[c] for c in many))
        if few:
            out = looked_up(out, known, fields, seed, n)
        found = {c: F.col(fields[c][0]) for c in few + many}
    return out.select(*[_drawn(df, p, found.get(p.name), seed, smallest).alias(p.name) for p in plans])


def _drawn(df: DataFrame, plan: ColumnPlan, value: Column | None, seed: int, smallest: dict[str, str | None]) -> Column:
    """The output column: a key by row number, or the drawn value with its noise (NULL where the column has no values)."""
    row, name = F.col("_row"), F.lit(plan.name)
    if plan.rule == "key":
        prefix, width = key_format(df, plan.name, smallest.get(plan.name))
        return F.format_string(f"{prefix.replace('%', '%%')}%0{width}d", row + 1)
    if value is None:
        return F.lit(None).cast({"numeric": "double", "time": "timestamp", "categorical": "string"}[plan.rule])
    if plan.rule == "numeric":
        number = value + normal(seed, name, row) * F.lit(plan.sigma) * F.lit(NOISE_SHARE)
        return F.bround(number, 0) if plan.whole else number
    if plan.rule == "time":
        jitter = F.floor(uniform(seed, name, row, "jitter") * JITTER_SECONDS)
        return F.timestamp_micros(value + jitter.cast("bigint") * 1_000_000)
    return value
