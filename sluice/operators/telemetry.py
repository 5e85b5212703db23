"""Run telemetry: per-run records and their roll-ups.

A run's counts, data latency and lag are measured while the run writes its
output (``DataFrame.observe``), so telemetry costs no extra pass over the
data.  Stored records roll up with ordinary aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ..functions.literals import rows_frame
from ..specs import Job

TELEMETRY_SCHEMA = StructType([
    StructField("job_id", StringType()),
    StructField("source_id", StringType()),
    StructField("dataset_id", StringType()),
    StructField("execution_mode", StringType()),
    StructField("records_ingested", LongType()),
    StructField("records_failed", LongType()),
    StructField("ingestion_latency_seconds", DoubleType()),
    StructField("processing_lag_seconds", DoubleType()),
    StructField("throughput_rps", DoubleType()),
    StructField("file_count_per_partition", LongType()),
    StructField("snapshot_count", LongType()),
    StructField("compaction_lag_seconds", DoubleType()),
    StructField("started_at", TimestampType()),
    StructField("ended_at", TimestampType()),
])


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def latency_metrics(source_time: Column, accepted: Column, ingestion_time: Column) -> list[Column]:
    """Aggregates for latency and lag over accepted rows with a source time.

    Subtracting before averaging keeps the sums small enough for any table.
    """
    age = F.when(accepted & source_time.isNotNull(), seconds_between(ingestion_time, source_time))
    newest = F.max(F.unix_micros(F.when(accepted, source_time)))
    lag = (F.unix_micros(ingestion_time) - newest) / F.lit(1e6)
    return [F.coalesce(F.avg(age), F.lit(0.0)).alias("latency_mean"),
            F.count(age).alias("latency_rows"),
            F.coalesce(lag, F.lit(0.0)).alias("lag_seconds")]


def compute_throughput(records: Column, elapsed_seconds: Column) -> Column:
    """Records per second; 0.0 when the elapsed time is not positive or unknown."""
    return F.when(elapsed_seconds > 0, records / elapsed_seconds).otherwise(F.lit(0.0))


@dataclass
class RunMeasure:
    """Counts and times of one run, as measured during its write."""

    ingested: int
    failed: int
    latency_seconds: float
    lag_seconds: float
    started_at: datetime
    ended_at: datetime

    @property
    def throughput(self) -> float:
        elapsed = (self.ended_at - self.started_at).total_seconds()
        return self.ingested / elapsed if elapsed > 0 else 0.0


def telemetry_record(spark: SparkSession, job: Job, m: RunMeasure) -> DataFrame:
    """The one-row telemetry record of a run; storage fields stay NULL."""
    row = (job.job_id, job.source_id, job.dataset_id, job.execution_mode,
           int(m.ingested), int(m.failed), float(m.latency_seconds), float(m.lag_seconds),
           float(m.throughput), None, None, None, m.started_at, m.ended_at)
    return rows_frame(spark, [row], TELEMETRY_SCHEMA)


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def throughput(runs: DataFrame) -> DataFrame:
    """Recompute each run's throughput from its ingested count and elapsed time."""
    elapsed = F.when(F.col("ended_at").isNotNull(),
                     seconds_between(F.col("ended_at"), F.col("started_at")))
    return runs.select("run_file", elapsed.alias("elapsed_seconds"),
                       compute_throughput(F.col("records_ingested"), elapsed).alias("throughput_rps"))


def telemetry_rollup(runs: DataFrame) -> DataFrame:
    """One summary row: run count, totals, unweighted means (NULL and NaN count as 0)."""
    def mean0(name):
        return F.coalesce(F.avg(F.coalesce(_nan_to_null(F.col(name)), F.lit(0.0))), F.lit(0.0))
    return runs.agg(
        F.count(F.lit(1)).alias("job_count"),
        F.coalesce(F.sum("records_ingested"), F.lit(0)).cast("bigint").alias("total_ingested"),
        F.coalesce(F.sum("records_failed"), F.lit(0)).cast("bigint").alias("total_failed"),
        mean0("ingestion_latency_seconds").alias("avg_latency_seconds"),
        mean0("processing_lag_seconds").alias("avg_processing_lag_seconds"),
        mean0("throughput_rps").alias("avg_throughput_rps"))


def worst_jobs(runs: DataFrame) -> DataFrame:
    """The run with the highest latency and the run with the most failures.

    Ties go to the smallest ``run_file``.  One aggregate pass computes both.
    """
    lat = _nan_to_null(F.col("ingestion_latency_seconds"))
    fail = F.col("records_failed").cast("double")

    def best(value: Column):
        # greatest value first, then the smallest run file
        pick = F.struct(F.col("job_id").alias("job_id"), F.col("run_file").alias("run_file"),
                        value.alias("value"))
        return F.min_by(F.when(value.isNotNull(), pick),
                        F.when(value.isNotNull(), F.struct((-value).alias("v"), F.col("run_file").alias("f"))))

    picked = runs.agg(best(lat).alias("highest_latency"), best(fail).alias("most_failures"))
    return picked.select(F.explode(F.array(
        F.struct(F.lit("highest_latency").alias("metric"), F.col("highest_latency").alias("r")),
        F.struct(F.lit("most_failures").alias("metric"), F.col("most_failures").alias("r")),
    )).alias("m")).select(F.col("m.metric").alias("metric"), F.col("m.r.job_id").alias("job_id"),
                          F.col("m.r.run_file").alias("run_file"),
                          F.col("m.r.value").cast("double").alias("value"))


def telemetry_by_job(runs: DataFrame) -> DataFrame:
    """Per job id: runs, ingested and failed totals, mean throughput (NaN left out)."""
    return runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("records_ingested").cast("bigint").alias("ingested"),
        F.sum("records_failed").cast("bigint").alias("failed"),
        F.avg(_nan_to_null(F.col("throughput_rps"))).alias("mean_throughput_rps"))


REPORT_COLUMNS = ("run_file", "job_id", "source_id", "dataset_id", "execution_mode",
                  "records_ingested", "records_failed", "ingestion_latency_seconds",
                  "processing_lag_seconds", "throughput_rps", "started_at", "ended_at")


def telemetry_detail(runs: DataFrame, generated_at: datetime) -> DataFrame:
    """The run detail table of the dashboard, stamped with its generation time."""
    present = [c for c in REPORT_COLUMNS if c in runs.columns]
    return runs.select(*present, F.lit(generated_at).cast("timestamp").alias("generated_at"))
