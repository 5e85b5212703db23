"""Hourly vital signs per encounter from the monitor stream.

The stream only cleans, checks and lands events; its checkpoint and the
sink's own log make sure that a restart lands none twice.  The summary is
taken over all landed events, so a late event counts in its own hour however
late it is, a redelivered one counts once, and no state grows in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import VITALS
from ..functions.literals import rows_frame
from ..operators.validate import ACCEPTED, STATUS, annotate
from ..sources.tables import path_exists

READINGS = ("event_id", "encounter_id", "event_timestamp", "heart_rate", "spo2", "sbp")


def land_readings(source: DataFrame, folder: str) -> DataFrame:
    """Land the accepted readings waiting in a streaming ``source``; returns all that ``folder`` holds.

    Called again with the same folder it goes on where it stopped.
    """
    readings = annotate(source, VITALS).where(F.col(STATUS) == ACCEPTED).select(*READINGS)
    query = (readings.writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start(f"{folder}/readings"))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    spark: SparkSession = source.sparkSession
    if not path_exists(spark, f"{folder}/readings"):
        return rows_frame(spark, [], readings.schema)
    return spark.read.schema(readings.schema).parquet(f"{folder}/readings")


def hourly_summary(readings: DataFrame) -> DataFrame:
    """One row per encounter and UTC hour of the event time; rows with one event id count once."""
    once = (readings.groupBy("event_id").agg(F.max(F.struct(*READINGS[1:])).alias("r")).select("r.*"))
    return (once.groupBy("encounter_id", F.date_trunc("hour", "event_timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("heart_rate").alias("avg_heart_rate"),
                 F.max("heart_rate").alias("max_heart_rate"), F.min("spo2").alias("min_spo2"),
                 F.min("sbp").alias("min_sbp")))
