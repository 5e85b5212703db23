"""Row numbering in a given order, without a single-task window.

A global ``row_number()`` over ``Window.orderBy`` moves every row into one
task.  :func:`rank_rows` instead range-partitions the rows on the order
keys, sorts inside each partition and pins that layout with a reliable
checkpoint.  Each row's number is then its partition's starting offset (a
prefix sum over per-partition counts, a table of at most one row per
partition) plus its position inside the partition.  The order keys are
extended with a row hash and a per-row salt, so rows with equal keys, even
a huge group of identical copies, still spread over many partitions.

:func:`first_rows` finds a cut behind the wanted rows first, so that only
these are moved and put in order.  :func:`with_neighbours` gives each row the
row before or after it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ..session import checkpoint_root

_LOCAL_BITS = 33
_PART = "_rank_part"
_LOCAL = "_rank_local"
_SALT = "_rank_salt"
_HASH = "_rank_hash"

#: Keys that a search for a cut looks at in each pass.
SAMPLE = 10_000

#: Rows whose running total is taken in one task.
TOTAL_BLOCK = 1_000_000


@dataclass(frozen=True)
class Key:
    """One key of an order: a column, its direction, and whether nulls come last."""

    column: Column | str
    descending: bool = False
    nulls_last: bool = False

    @property
    def value(self) -> Column:
        return F.col(self.column) if isinstance(self.column, str) else self.column

    @property
    def sort(self) -> Column:
        if self.descending:
            return self.value.desc_nulls_last() if self.nulls_last else self.value.desc_nulls_first()
        return self.value.asc_nulls_last() if self.nulls_last else self.value.asc_nulls_first()

    def before(self, value) -> Column:
        """Whether a row's key comes before ``value``."""
        if value is None:
            return self.value.isNotNull() if self.nulls_last else F.lit(False)
        less = self.value > F.lit(value) if self.descending else self.value < F.lit(value)
        return F.coalesce(less, F.lit(not self.nulls_last))


def _cols(cols) -> list[Column]:
    return [c.sort if isinstance(c, Key) else F.col(c) if isinstance(c, str) else c for c in cols]


def rank_rows(df: DataFrame, order_by, start: int = 0, name: str = "offset",
              partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + 0-based rank of each row in ``order_by`` order.

    Ranks are gap-free and distinct.  Rows equal in every column may take
    their consecutive ranks in any order; otherwise the result does not
    depend on how the input is split or stored.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    data_cols = df.columns
    order = _cols(order_by)
    hashed = F.xxhash64(*[F.col(c) for c in data_cols])
    keyed = (df.select("*", hashed.alias(_HASH), F.monotonically_increasing_id().alias(_SALT))
             .persist(StorageLevel.MEMORY_AND_DISK))
    keys = order + [F.col(_HASH), F.col(_SALT)]
    try:
        # the range bounds are sampled from, and the shuffle reads, the same persisted rows
        # without a fixed count, adaptive execution sizes the ranges to the data
        ranged = (keyed.repartitionByRange(partitions, *keys) if partitions
                  else keyed.repartitionByRange(*keys))
        laid_out = ranged.sortWithinPartitions(*keys).drop(_HASH, _SALT).checkpoint(eager=True)
    finally:
        keyed.unpersist()
    mid = F.monotonically_increasing_id()
    located = laid_out.select("*", F.shiftright(mid, _LOCAL_BITS).cast("int").alias(_PART),
                              (mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias(_LOCAL))
    counts = located.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        _PART, (F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    # one row per partition: a proven small table
    joined = located.join(F.broadcast(starts), _PART)
    return joined.select(*data_cols, (F.lit(start) + F.coalesce(F.col("_start"), F.lit(0))
                                      + F.col(_LOCAL)).cast("bigint").alias(name))


def running_total(df: DataFrame, order_by, amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows before each row in ``order_by`` order.

    Rows are laid out as for :func:`rank_rows`; sums run within partitions and
    start from the total of the partitions before.
    """
    ranked = rank_rows(df, order_by, name="_rank_at")
    # blocks of numbers are small enough for one task and, being numbers, follow the order
    blocked = ranked.withColumn("_block", F.floor(F.col("_rank_at") / TOTAL_BLOCK))
    sums = blocked.groupBy("_block").agg(F.sum(amount).alias("_sum"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_block").orderBy("_rank_at").rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.withColumn(name, F.coalesce(F.sum(amount).over(within), F.lit(0))).join(starts, "_block")
            .withColumn(name, F.col(name) + F.col("_start")).select(*df.columns, name))


def up_to(keys: list[Key], values) -> Column:
    """Whether a row comes no later than a row with these key values."""
    found = F.lit(True)
    for key, value in reversed(list(zip(keys, values))):
        found = key.before(value) | (key.value.eqNullSafe(F.lit(value)) & found)
    return found


def cut_behind(df: DataFrame, keys: list[Key], n: int) -> DataFrame:
    """The rows of ``df`` up to some key, at least ``n`` (if there are) but few more.

    Each pass draws a sample of the keys, takes the one expected a little
    behind row ``n`` as the new cut, and counts the rows up to it.  The cut
    moves back until it leaves less than twice the wanted rows.  The sample
    only sets how many rows are left over, never which ones come first.
    """
    # times are compared as numbers, which do not depend on the time zone of this process
    typed = df.select(*[k.value.alias(f"k{i}") for i, k in enumerate(keys)]).schema
    keys = [Key(F.unix_micros(k.value), k.descending, k.nulls_last) if isinstance(f.dataType, TimestampType) else k
            for k, f in zip(keys, typed)]
    within, rows = df, df.count()
    spare = 4.0
    while rows > max(2 * n, SAMPLE):
        expected = n * SAMPLE / rows
        place = math.ceil(expected + spare * math.sqrt(expected) + 2 * spare)
        drawn = within.select(*[k.value.alias(f"k{i}") for i, k in enumerate(keys)]).sample(SAMPLE / rows, seed=rows % 1000)
        order = [Key(f"k{i}", k.descending, k.nulls_last).sort for i, k in enumerate(keys)]
        first = drawn.orderBy(*order).limit(place).collect()  # no more than the sample
        if len(first) < place:
            break
        nearer = within.where(up_to(keys, first[-1]))
        left = nearer.count()
        if left < n:
            spare *= 2
        elif left > 0.9 * rows:
            break  # many rows share the key at the cut
        else:
            within, rows = nearer, left
    return within


def first_rows(df: DataFrame, order_by, n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in order, numbered 0..n-1 in ``name``.

    ``order_by`` holds column names, columns (ascending, nulls first) or
    :class:`Key`.  Only the rows up to a cut are moved, and no task gets
    more than its share of them, whatever ``n`` is.
    """
    keys = [k if isinstance(k, Key) else Key(k) for k in order_by]
    return rank_rows(cut_behind(df, keys, n), keys, 0, name).where(F.col(name) < n)


def with_neighbours(df: DataFrame, keys, order_by, before: str | None = None, after: str | None = None) -> DataFrame:
    """Add the row before and the row after each row among those with equal ``keys``, as structs.

    The first has none before it and the last none after it (null).  All rows
    are numbered by keys and order, and each is joined with the numbers next
    to its own; so a key may have any share of the rows.
    """
    numbered = rank_rows(df, [*keys, *order_by], name="_rank_at")
    found = numbered
    for name, step in ((before, 1), (after, -1)):
        if name:
            next_to = numbered.select((F.col("_rank_at") + step).alias("_rank_at"), F.struct(*df.columns).alias(name))
            found = found.join(next_to, "_rank_at", "left")
            for key in keys:
                found = found.withColumn(name, F.when(F.col(key).eqNullSafe(F.col(name)[key]), F.col(name)))
    return found.drop("_rank_at")


def assign_batches(df: DataFrame, order_by, size: int, count: int) -> DataFrame:
    """Number the first ``size * count`` rows into batches of ``size``."""
    ranked = first_rows(df, order_by, size * count, "position")
    return ranked.withColumn("batch", F.floor(F.col("position") / size).cast("bigint"))


def resample_to_size(df: DataFrame, order_by, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows: the first ``n`` in order, or seeded draws with replacement.

    When the table holds fewer than ``n`` rows, output row ``i`` copies the
    input row whose rank is a hash-drawn index in [0, rows); the draw
    depends only on the seed and ``i``.
    """
    from ..functions.draws import index_below
    spark = df.sparkSession
    top = first_rows(df, order_by, n, "_position")
    have = top.count()
    if have >= n:
        return top.drop("_position")
    draws = spark.range(n).select(index_below(seed, F.lit(have), F.col("id")).alias("_position"))
    return draws.join(top, "_position").drop("_position")
