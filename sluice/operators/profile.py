"""Column profiles: counts, null shares, distinct counts, kinds, numeric summaries, top values.

Wide statistics (null counts, numeric summaries, kinds) come from one
aggregate pass whose partial aggregation leaves one row per task to
shuffle.  Exact distinct counts and top values use the long form
(column, value): a partial-aggregated ``groupBy`` per distinct pair, then a
per-column top-k that Spark limits on the map side before shuffling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, NumericType, StringType, TimestampNTZType,
                               TimestampType)

from ..functions.literals import rows_frame
from ..functions.parse import parse_double
from ..functions.text import trim_ws

NULL_LABEL = "<NULL>"
MIN_NUMERIC_VALUES = 5
NUMERIC_SHARE = 0.8


def long_form(df: DataFrame, columns=None, null_label: str | None = None) -> DataFrame:
    """One row per (column, value) cell, values as text.

    Each task reads one column, so counting holds the distinct values of a
    single column in memory, not those of all.
    """
    cols = list(columns) if columns is not None else df.columns
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(null_label)) if null_label else F.col(c).cast("string")
    return reduce(DataFrame.unionAll, [df.select(F.lit(c).alias("column_name"), text(c).alias("value")) for c in cols])


def _columns_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return rows_frame(spark, rows, "ordinal int, column_name string, data_type string")


def value_counts(df: DataFrame, columns=None) -> DataFrame:
    """How often each (column, value) occurs, NULL included; partially aggregated."""
    return long_form(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def profile_columns(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per column: type, row and column counts, null share and exact distinct count.

    ``counts`` may pass in :func:`value_counts` of ``df`` already computed.
    """
    spark = df.sparkSession
    n_cols = len(df.columns)
    pairs = counts if counts is not None else value_counts(df)
    per_col = pairs.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_count"))
    # one row per column of the input: a small table
    cols = _columns_table(spark, df)
    joined = cols.join(F.broadcast(per_col), "column_name", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "column_name", "data_type",
        F.max(rows).over(Window.partitionBy()).alias("row_count"),
        F.lit(n_cols).cast("bigint").alias("column_count"),
        F.when(rows > 0, F.coalesce(F.col("nulls"), F.lit(0)) / rows).otherwise(F.lit(0.0)).alias("null_fraction"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        "ordinal").orderBy("ordinal").drop("ordinal")


def _explode_stats(df: DataFrame, per_column: dict[str, list[Column]], names: list[str]) -> DataFrame:
    """Run one wide aggregate and return one row per column."""
    aggs = []
    for c, exprs in per_column.items():
        aggs.append(F.struct(F.lit(c).alias("column_name"),
                             *[e.alias(n) for e, n in zip(exprs, names)]))
    wide = df.agg(*[a.alias(f"_s{i}") for i, a in enumerate(aggs)])
    return wide.select(F.explode(F.array(*[F.col(f"_s{i}") for i in range(len(aggs))])).alias("s")).select("s.*")


def profile_columns_approx(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """As :func:`profile_columns` with HyperLogLog++ distinct estimates, in one pass."""
    n_cols = len(df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stats = _explode_stats(df, {c: [F.count(F.lit(1)), F.count_if(F.col(c).isNull()),
                                    F.approx_count_distinct(F.col(c), rsd)] for c in df.columns},
                           ["row_count", "nulls", "approx_distinct"])
    type_of = F.create_map(*[x for k, v in types.items() for x in (F.lit(k), F.lit(v))])
    return stats.select(
        "column_name", F.element_at(type_of, F.col("column_name")).alias("data_type"),
        F.col("row_count").cast("bigint"), F.lit(n_cols).cast("bigint").alias("column_count"),
        F.when(F.col("row_count") > 0, F.col("nulls") / F.col("row_count")).otherwise(F.lit(0.0))
        .alias("null_fraction"),
        F.col("approx_distinct").cast("bigint"))


def numeric_value(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    if isinstance(dt, BooleanType):
        return F.col(name).cast("double")
    if isinstance(dt, NumericType):
        return F.col(name).cast("double")
    if isinstance(dt, StringType):
        return parse_double(F.col(name))
    return F.lit(None).cast("double")


def _whole_literal(df: DataFrame, name: str) -> Column:
    """Whether a value is written as a whole number: integer types, or text of digits only."""
    dt = df.schema[name].dataType
    if isinstance(dt, StringType):
        return F.coalesce(trim_ws(F.col(name)).rlike(r"^[+-]?[0-9]+$"), F.lit(False))
    if isinstance(dt, NumericType) and dt.typeName() in ("byte", "short", "integer", "long"):
        return F.lit(True)
    return F.lit(False)


def kind_rule(non_null: Column, numeric_count: Column) -> Column:
    """'numeric' when at least max(5, floor(0.8 * max(non_null, 1))) values are numbers."""
    need = F.greatest(F.lit(MIN_NUMERIC_VALUES),
                      F.floor(F.lit(NUMERIC_SHARE) * F.greatest(non_null, F.lit(1))))
    return F.when(numeric_count >= need, F.lit("numeric")).otherwise(F.lit("categorical"))


def column_stats(df: DataFrame) -> DataFrame:
    """Per column non-null and numeric counts, kind, and numeric summary.

    Values are parsed once in a projection; the aggregate then reads plain
    columns.  Each column has an aggregate of its own: one over all columns
    is more code than the JVM compiles, and runs many times slower.
    """
    names = ["non_null", "numeric_count", "mean", "stddev_pop", "min", "max", "row_count", "fractional", "min_text"]

    def of(c: str) -> DataFrame:
        text, x = F.col(c).cast("string"), F.col("x")
        parsed = df.select(F.col(c).isNotNull().alias("known"), numeric_value(df, c).alias("x"),
                           _whole_literal(df, c).alias("whole"), F.when(F.length(text) > 0, text).alias("text"))
        return _explode_stats(parsed, {c: [
            F.count_if("known"), F.count(x), F.avg(x), F.stddev_pop(x), F.min(x), F.max(x), F.count(F.lit(1)),
            F.count_if(x.isNotNull() & ~F.col("whole")), F.min("text")]}, names)

    stats = reduce(DataFrame.unionAll, [of(c) for c in df.columns])
    return stats.withColumn("kind", kind_rule(F.col("non_null"), F.col("numeric_count")))


def infer_column_kind(df: DataFrame) -> DataFrame:
    """Per column: non-null values, how many are numbers, and the resulting kind."""
    return column_stats(df).select("column_name", F.col("non_null").cast("bigint"),
                                   F.col("numeric_count").cast("bigint"), "kind")


def profile_numeric(df: DataFrame) -> DataFrame:
    """Mean, population std, min and max of the parseable values of numeric columns."""
    return (column_stats(df).where(F.col("kind") == "numeric")
            .select("column_name", F.col("numeric_count").cast("bigint").alias("value_count"),
                    "mean", "stddev_pop", "min", "max"))


def profile_top_values(df: DataFrame, k: int = 50, kinds: DataFrame | None = None,
                       counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent raw values of each categorical column, as shares of all rows.

    NULL counts as the value '<NULL>'; ties are broken by value.  ``kinds``
    and ``counts`` may pass in :func:`column_stats` and :func:`value_counts`.
    """
    stats = (kinds if kinds is not None else column_stats(df)).select("column_name", "kind", "row_count").collect()
    categorical = [r["column_name"] for r in stats if r["kind"] == "categorical"]
    total = stats[0]["row_count"] if stats else 0
    if not categorical:
        return rows_frame(df.sparkSession, [], "column_name string, rank int, value string, count bigint, share double")
    if counts is None:
        counts = (long_form(df, categorical, NULL_LABEL).groupBy("column_name", "value")
                  .agg(F.count(F.lit(1)).alias("count")))
    else:
        counts = (counts.where(F.col("column_name").isin(categorical))
                  .groupBy("column_name", F.coalesce("value", F.lit(NULL_LABEL)).alias("value"))
                  .agg(F.sum("n").alias("count")))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", F.col("count").cast("bigint"),
                         (F.col("count") / F.lit(total)).alias("share"))


def is_time_column(df: DataFrame, name: str) -> bool:
    """Columns synthesized and compared as times: by type or by name hint."""
    dt = df.schema[name].dataType
    if isinstance(dt, (TimestampType, TimestampNTZType, DateType)):
        return True
    lowered = name.lower()
    return "time" in lowered or "date" in lowered or "_at" in lowered
