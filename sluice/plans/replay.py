"""Replay planning for the vitals stream: fixed-size batches and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import parse_timestamp
from ..operators.ordering import Key, assign_batches as number_batches, resample_to_size as resample
from ..session import prepare
from ..sources.tables import read_table


def arrival_order() -> list[Key]:
    """Arrival order: parsed ``last_updated_at`` (unparseable last), then ``event_id``."""
    return [Key(parse_timestamp(F.col("last_updated_at")), nulls_last=True), Key("event_id")]


def assign_batches(spark: SparkSession, data_dir: str, size: int = 10, count: int = 30) -> DataFrame:
    """The first ``size * count`` vitals rows in arrival order, numbered into batches."""
    prepare(spark)
    df = read_table(spark, data_dir, "vitals_stream")
    return number_batches(df, arrival_order(), size, count).select("event_id", "position", "batch")


def resample_to_size(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` vitals rows for a burst replay."""
    prepare(spark)
    df = read_table(spark, data_dir, "vitals_stream")
    return resample(df, arrival_order(), n, seed)


# ---------------------------------------------------------------- result SQL
# DuckDB SQL over the raw tables stating what the jobs above return.

from .sqlparts import to_ts as _ts

_ARRIVAL = f"{_ts('last_updated_at')} ASC NULLS LAST, event_id ASC"
ASSIGN_BATCHES_SQL = (f"SELECT event_id, position, position // 10 AS batch FROM (SELECT event_id, "
                      f"row_number() OVER (ORDER BY {_ARRIVAL}) - 1 AS position FROM vitals_stream) WHERE position < 300")
FIRST_5000_ARRIVALS_SQL = f"SELECT * FROM vitals_stream ORDER BY {_ARRIVAL} LIMIT 5000"
