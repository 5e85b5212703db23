"""Following the trigger audit table as a stream of change events.

Starting after the stored resume point, each micro-batch of audit entries
is normalised, its after images checked, every entry landed as an event
and the failing ones quarantined, all keyed by the micro-batch id so a
replayed batch replaces its own output.  Progress lives in the streaming
checkpoint, recorded after each committed batch.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.capture import TRIGGER_FEED, FeedLayout, feed_events, prepare_feed
from ..sources.sinks import BatchSink, append_quarantine
from ..sources.tables import stream_table


def follow_feed(spark: SparkSession, source: DataFrame, folder: str, layout: FeedLayout,
                resume_after: int, run_time: datetime, available_now: bool = True, drop_invalid: bool = False):
    """Start the query that turns feed entries after ``resume_after`` into events.

    Entries with a bad after image are quarantined, and emitted unless ``drop_invalid``.
    """
    schema = feed_events(prepare_feed(source, layout), layout, run_time).schema
    events = BatchSink(spark, f"{folder}/events", schema=schema)
    quarantine = f"{folder}/quarantine"

    def process(batch: DataFrame, batch_id: int) -> None:
        checked = prepare_feed(batch, layout).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad = F.size(F.coalesce(F.col("_image_errors"), F.array())) > 0
            emitted = checked.where(~bad) if drop_invalid else checked
            events.write_batch(feed_events(emitted, layout, run_time), batch_id, observe_count=False)
            append_quarantine(checked.where(bad).drop("_image_errors"), quarantine, str(batch_id))
        finally:
            checked.unpersist()

    stream = source.where(F.col(layout.position) > F.lit(resume_after))
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", f"{folder}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(), events


def run_trigger_stream(spark: SparkSession, data_dir: str, folder: str, resume_after: int,
                       run_time: datetime | None = None) -> BatchSink:
    """Follow the trigger audit table from ``resume_after`` until caught up, then stop."""
    run_time = run_time or datetime.now(timezone.utc)
    source = stream_table(spark, data_dir, "vitals_trigger_audit")
    query, events = follow_feed(spark, source, folder, TRIGGER_FEED, resume_after, run_time)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return events
