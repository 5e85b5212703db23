"""Distribution similarity: shared histograms and KL divergence, per column.

Samples arrive in long form (column_name, side, x).  Per-column ranges are
one small aggregate; each value's bin is found against explicit bin edges;
bin counts are a partial-aggregated ``groupBy``; empty bins are filled from
a generated (column, bin) grid.  Everything after the first aggregate works
on at most ``columns x bins`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.literals import rows_frame

EPSILON = 1e-9
MIN_VALUES = 10
REAL, OTHER = "a", "b"


def histograms(samples: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width density histograms of both sides over their combined range.

    A value's bin is the largest i with lo + i * ((hi - lo) / bins) <= x, so
    the maximum falls in the last bin.  Densities are count / (n * width);
    when lo = hi every value is in bin 0 and densities are NULL.

    Two passes: a per-column range aggregate (one row per column, collected)
    and the binned counts, partially aggregated before the shuffle.  Samples
    may have a column ``n``, the number of times each counts.
    """
    spark = samples.sparkSession
    times = F.col("n") if "n" in samples.columns else F.lit(1)
    on = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, times)), F.lit(0))
    ranges = samples.groupBy("column_name").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"),
        on(REAL).alias("n_a"), on(OTHER).alias("n_b")).collect()
    if not ranges:
        return rows_frame(spark, [], "column_name string, bin int, lower double, upper double, "
                                         "count_a bigint, count_b bigint, density_a double, density_b double, "
                                         "n_a bigint, n_b bigint, lo double, hi double")
    table = rows_frame(spark, [(r["column_name"], r["lo"], r["hi"], r["n_a"], r["n_b"]) for r in ranges],
                       "column_name string, lo double, hi double, n_a bigint, n_b bigint")
    # one row per column: a table bounded by the number of columns
    ranged = samples.join(F.broadcast(table.select("column_name", "lo", "hi")), "column_name")
    x, lo, hi = F.col("x"), F.col("lo"), F.col("hi")
    # estimate by division, then settle against the explicit lower edges
    # lo + i * width, so the largest i with edge <= x is chosen exactly;
    # each step is its own column so no expression is repeated
    staged = (ranged.withColumn("_w", (hi - lo) / F.lit(bins))
              .withColumn("_g", F.least(F.greatest(F.floor(F.try_divide(x - lo, F.col("_w"))), F.lit(0)),
                                        F.lit(bins - 1)).cast("int"))
              .withColumn("_u", F.when((F.col("_g") < bins - 1) & (lo + (F.col("_g") + 1) * F.col("_w") <= x),
                                       F.col("_g") + 1).otherwise(F.col("_g")))
              .withColumn("bin", F.when(hi == lo, F.lit(0))
                          .when((F.col("_u") > 0) & (lo + F.col("_u") * F.col("_w") > x), F.col("_u") - 1)
                          .otherwise(F.col("_u"))))
    counts = (staged.groupBy("column_name", "bin")
              .agg(on(REAL).alias("count_a"), on(OTHER).alias("count_b")))
    grid = table.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    # both sides hold at most columns x bins rows
    full = grid.join(F.broadcast(counts), ["column_name", "bin"], "left")
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    constant = F.col("hi") == F.col("lo")
    return full.select(
        "column_name", F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * w).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce("count_a", F.lit(0)).cast("bigint").alias("count_a"),
        F.coalesce("count_b", F.lit(0)).cast("bigint").alias("count_b"),
        F.when(~constant, F.try_divide(F.coalesce("count_a", F.lit(0)), F.col("n_a") * w)).alias("density_a"),
        F.when(~constant, F.try_divide(F.coalesce("count_b", F.lit(0)), F.col("n_b") * w)).alias("density_b"),
        "n_a", "n_b", "lo", "hi")


def kl_divergence(samples: DataFrame, bins: int = 20, columns=()) -> DataFrame:
    """KL(real || other) per column over shared histograms.

    1e-9 is added to every density before each side is normalised.  NULL
    when either side has fewer than 10 values; 0.0 when all values are equal.
    ``columns`` get a row even where neither side has a number.
    """
    h = histograms(samples, bins)
    pa = F.col("density_a") + F.lit(EPSILON)
    pb = F.col("density_b") + F.lit(EPSILON)
    per_col = h.groupBy("column_name").agg(
        F.first("n_a").alias("real_count"), F.first("n_b").alias("other_count"),
        F.first("lo").alias("lo"), F.first("hi").alias("hi"),
        F.collect_list(F.struct("bin", pa.alias("a"), pb.alias("b"))).alias("h"))
    sum_a = F.aggregate(F.col("h"), F.lit(0.0), lambda acc, e: acc + e["a"])
    sum_b = F.aggregate(F.col("h"), F.lit(0.0), lambda acc, e: acc + e["b"])
    staged = per_col.select("*", sum_a.alias("sa"), sum_b.alias("sb"))
    kl = F.aggregate(F.col("h"), F.lit(0.0), lambda acc, e: acc + (e["a"] / F.col("sa")) * F.log(
        (e["a"] / F.col("sa")) / (e["b"] / F.col("sb"))))
    value = (F.when((F.col("real_count") < MIN_VALUES) | (F.col("other_count") < MIN_VALUES), F.lit(None))
             .when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(kl))
    found = staged.select("column_name", F.col("real_count").cast("bigint"),
                          F.col("other_count").cast("bigint"), value.cast("double").alias("kl"))
    if not columns:
        return found
    named = rows_frame(samples.sparkSession, [(c,) for c in columns], "column_name string")
    return named.join(found, "column_name", "left").na.fill(0, ["real_count", "other_count"])


def tag(df: DataFrame, side: str, columns: dict[str, Column]) -> DataFrame:
    """Long-form numeric samples of one side: (column_name, side, x), NULLs dropped."""
    cells = [F.struct(F.lit(n).alias("column_name"), c.cast("double").alias("x")) for n, c in columns.items()]
    return (df.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")
            .where(F.col("x").isNotNull() & ~F.isnan("x"))
            .select("column_name", F.lit(side).alias("side"), "x"))
