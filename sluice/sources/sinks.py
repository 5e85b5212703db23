"""Sinks with re-run safety: batch-idempotent event logs and quarantine stores."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.literals import rows_frame
from .files import COMPRESSED, TIMESTAMP_FORMAT, write_csv, write_jsonl
from .tables import path_exists

BATCH_COLUMN = "batch_id"


class BatchSink:
    """An event log landed in whole batches, one partition per batch id.

    Writing a batch overwrites only its own partition (dynamic partition
    overwrite), and the partition appears at job commit, so a retried batch
    replaces its earlier output instead of duplicating it and a failed write
    leaves nothing visible.  An empty batch writes nothing, so reading needs
    the events' ``schema`` where all batches may be empty.
    """

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self.schema = schema

    def write_batch(self, df: DataFrame, batch_id, observe_count: bool = True) -> int:
        obs = Observation(f"batch_{batch_id}")
        data = df.observe(obs, F.count(F.lit(1)).alias("rows")) if observe_count else df
        writer = (data.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN))
        if self.fmt == "json":
            writer.options(**COMPRESSED, ignoreNullFields=False, timestampFormat=TIMESTAMP_FORMAT).json(self.path)
        else:
            writer.parquet(self.path)
        return int(obs.get["rows"]) if observe_count else -1

    def write_batches(self, df: DataFrame, batch_column: str) -> None:
        """Land several batches in one job, one partition per value of ``batch_column``."""
        writer = (df.withColumnRenamed(batch_column, BATCH_COLUMN).write.mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN))
        if self.fmt == "json":
            writer.options(**COMPRESSED, ignoreNullFields=False, timestampFormat=TIMESTAMP_FORMAT).json(self.path)
        else:
            writer.parquet(self.path)

    def read(self, schema=None, batches=None) -> DataFrame:
        """The landed events; ``batches`` limits them to committed batch ids."""
        schema = schema or self.schema
        if schema is not None and BATCH_COLUMN not in schema.names:
            schema = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
        if not path_exists(self.spark, self.path):
            if schema is None:
                raise FileNotFoundError(self.path)
            return rows_frame(self.spark, [], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.json(self.path) if self.fmt == "json" else reader.parquet(self.path)
        if batches is not None:
            df = df.where(F.col(BATCH_COLUMN).isin(list(batches)))
        return df


def append_quarantine(df: DataFrame, path: str, run_id: str) -> None:
    """Add one run's quarantined rows to the store as their own partition.

    Runs may carry different columns; reading with :func:`read_quarantine`
    aligns them by name.  Re-running the same ``run_id`` replaces its rows.
    """
    (df.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Every stored quarantined row, columns aligned by name across runs.

    A column that some runs hold with another type, as after a change of
    policy, is read as text.
    """
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    # one folder a run; runs of the same schema are read together
    folder = F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1)
    runs: dict[str, list[str]] = {}
    for row in spark.read.schema("run_id string").parquet(path).select(folder.alias("folder")).distinct().collect():
        runs.setdefault(spark.read.parquet(row["folder"]).schema.json(), []).append(row["folder"])
    parts = [spark.read.option("basePath", path).parquet(*folders) for folders in runs.values()]
    types: dict[str, set[str]] = {}
    for part in parts:
        for name, kind in part.dtypes:
            types.setdefault(name, set()).add(kind)
    aligned = [p.select(*[F.col(c).cast("string").alias(c) if len(types[c]) > 1 else F.col(c) for c in p.columns]) for p in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)


def export_report(df: DataFrame, csv_path: str, json_path: str, generated_at: datetime) -> DataFrame:
    """Stamp a result table with its generation time and write CSV and JSON copies."""
    stamped = df.withColumn("generated_at", F.lit(generated_at).cast("timestamp"))
    write_csv(stamped, csv_path)
    write_jsonl(stamped, json_path)
    return stamped
