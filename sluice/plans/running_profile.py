"""A running profile of the monitor stream, extended day by day.

Each arrival day's rows are profiled once: row and null counts, and a sketch
of the different values of every column.  Counts add up and sketches merge,
so the profile of everything so far comes from the stored days, and a new
day only costs its own rows.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import VITALS
from ..functions.parse import parse_timestamp
from ..operators.cdc import incremental_filter
from ..session import prepare, run_folder
from ..sources.tables import path_exists, read_table
from .sqlparts import q, to_ts

#: log2 of the registers of a sketch; 14 gives a standard error of 0.8%.
PRECISION = 14


def day_profiles(rows: DataFrame, day: str) -> DataFrame:
    """Per value of ``day`` and other column: day, column_name, rows, nulls and ``sketch``, the sketch of its values."""
    columns = [c for c in rows.columns if c != day]
    # sketches pass over empty texts, so every value gets a character in front
    measured = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("nulls"),
                         F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(PRECISION)).alias("sketch"))
                .alias(f"_c{i}") for i, c in enumerate(columns)]
    wide = rows.groupBy(day).agg(F.count(F.lit(1)).alias("rows"), *measured)
    return wide.select(F.col(day).alias("day"), "rows", F.inline(F.array(*[f"_c{i}" for i in range(len(columns))])))


def so_far(days: DataFrame) -> DataFrame:
    """Each day's profile beside that of all days up to it; a null day comes first."""
    upto = Window.partitionBy("column_name").orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    total, nulls = F.sum("rows").over(upto), F.sum("nulls").over(upto)
    return days.select(
        "day", "column_name", F.col("rows").alias("day_rows"), (F.col("nulls") / F.col("rows")).alias("day_null_fraction"),
        total.alias("total_rows"), (nulls / total).alias("null_fraction"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(upto)).alias("approx_distinct"))


def running_profile(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The profile of each arrival day of the monitor stream and of everything up to it.

    With a lasting ``folder`` only rows of days after the last stored one are
    read and profiled, so call it when a day is complete.  Rows whose arrival
    time does not parse have a null day, which the first call stores.
    """
    prepare(spark)
    store = f"{folder or run_folder(spark, 'running_profile')}/days"
    rows = read_table(spark, data_dir, "vitals_stream")
    if path_exists(spark, store):
        last = spark.read.parquet(store).agg(F.max("day")).first()[0]
        if last is not None:
            end = datetime.combine(last, time(), timezone.utc) + timedelta(days=1, microseconds=-1)
            rows = incremental_filter(rows, "last_updated_at", end)
    arrived = rows.withColumn("arrival_day", F.to_date(parse_timestamp(F.col("last_updated_at"))))
    day_profiles(arrived, "arrival_day").write.mode("append").parquet(store)
    return so_far(spark.read.parquet(store))


# ---------------------------------------------------------------- result SQL
# DuckDB SQL over the raw tables; its last column is the exact number that the job estimates.

def _running_profile_sql(columns) -> str:
    cells = " UNION ALL ".join(f'SELECT day, {q(c)} AS column_name, "{c}" AS value FROM arrived' for c in columns)
    return f"""
WITH arrived AS (SELECT *, coalesce(CAST({to_ts('last_updated_at')} AS DATE), DATE '0001-01-01') AS day FROM vitals_stream),
cells AS ({cells}),
days AS (SELECT day, column_name, count(*) AS n, count(*) - count(value) AS nulls FROM cells GROUP BY ALL),
firsts AS (SELECT column_name, value, min(day) AS day FROM cells WHERE value IS NOT NULL GROUP BY ALL),
new AS (SELECT column_name, day, count(*) AS found FROM firsts GROUP BY ALL)
SELECT nullif(day, DATE '0001-01-01') AS day, column_name, n AS day_rows, nulls / n AS day_null_fraction,
       CAST(sum(n) OVER w AS BIGINT) AS total_rows, sum(nulls) OVER w / sum(n) OVER w AS null_fraction,
       CAST(coalesce(sum(found) OVER w, 0) AS BIGINT) AS exact_distinct
FROM days LEFT JOIN new USING (column_name, day) WINDOW w AS (PARTITION BY column_name ORDER BY day)"""


RUNNING_PROFILE_SQL = _running_profile_sql([*VITALS.columns, "operation_type"])
