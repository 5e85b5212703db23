"""Small driver-side tables as literal DataFrames.

Tables of a few rows (a run's telemetry record, per-column bin grids, job
summaries) are built from literals inside the JVM, so reading them starts
no Python worker and never goes through a Python RDD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


def rows_frame(spark: SparkSession, rows, schema) -> DataFrame:
    """A DataFrame of ``rows`` (tuples in schema order) with the given schema."""
    if isinstance(schema, str):
        schema = _parse_datatype_string(schema)
    assert isinstance(schema, StructType)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
