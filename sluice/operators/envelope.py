"""Lineage envelopes: wrap accepted rows with ids, times and a trace id.

An envelope carries ``record_id`` (the row's own id), a fresh ``event_id``,
``event_timestamp`` and ``ingestion_timestamp`` (both the ingestion time),
``source_timestamp`` (the row's own time as canonical UTC text),
``schema_version``, ``operation_type``, a ``trace_id`` hashed from source,
record id and source time, the source and dataset ids, and the row itself
as ``payload``.  One projection; batch and streaming alike.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from ..functions.parse import parse_timestamp
from ..functions.render import iso_utc_text, json_safe_struct, json_text
from ..specs import SCHEMA_VERSION

# Columns tried, in order, for a row's own time.
SOURCE_TIME_COLUMNS = ("source_timestamp", "event_timestamp", "last_updated_at",
                       "result_timestamp", "admit_datetime")
# Columns tried, in order, for a row's own id.
RECORD_ID_COLUMNS = ("event_id", "lab_result_id", "diagnosis_id", "death_record_id",
                     "encounter_id")

ENVELOPE_COLUMNS = ("record_id", "event_id", "event_timestamp", "source_timestamp",
                    "schema_version", "ingestion_timestamp", "operation_type", "trace_id",
                    "source_id", "dataset_id", "payload")


def pick_source_time(df: DataFrame, candidates=SOURCE_TIME_COLUMNS) -> Column:
    """The first parseable of the row's time columns, as a UTC instant."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name in candidates:
        if name not in fields:
            continue
        dt = fields[name]
        if isinstance(dt, (TimestampType, TimestampNTZType)):
            parts.append(F.col(name).cast("timestamp"))
        else:
            parts.append(parse_timestamp(F.col(name).cast("string")))
    if not parts:
        return F.lit(None).cast("timestamp")
    return F.coalesce(*parts)


def pick_source_timestamp(df: DataFrame, candidates=SOURCE_TIME_COLUMNS) -> Column:
    """The row's source time as canonical UTC text, NULL when none parses."""
    return iso_utc_text(pick_source_time(df, candidates))


def pick_record_id(df: DataFrame, candidates=RECORD_ID_COLUMNS) -> Column:
    """The first non-NULL id column as text, else a fresh UUID."""
    parts = [F.col(n).cast("string") for n in candidates if n in df.columns]
    return F.coalesce(*parts, F.expr("uuid()"))


def trace_id(source_id: str | Column, record_id: Column, ts_text: Column) -> Column:
    """Lower-case hex SHA-256 of 'source|record|time'."""
    src = F.lit(source_id) if isinstance(source_id, str) else source_id
    return F.sha2(F.concat(src, F.lit("|"), F.coalesce(record_id, F.lit("")), F.lit("|"),
                           F.coalesce(ts_text, F.lit(""))), 256)


def utc_literal(run_time: datetime) -> Column:
    return F.lit(run_time).cast("timestamp")


def build_envelopes(df: DataFrame, *, source_id: str, dataset_id: str, operation: str,
                    run_time: datetime, payload: str = "struct",
                    payload_columns=None, record_id: Column | None = None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Wrap every row of ``df`` in a lineage envelope.

    ``payload="struct"`` keeps the row as a typed struct; ``payload="json"``
    renders it as JSON object text with explicit nulls and ISO timestamps.
    ``keep`` names extra columns to carry along after the envelope fields.
    """
    cols = list(payload_columns) if payload_columns is not None else [
        c for c in df.columns if not c.startswith("_")]
    now = utc_literal(run_time)
    rid = record_id if record_id is not None else pick_record_id(df)
    body = (F.struct(*[F.col(c) for c in cols]) if payload == "struct"
            else json_text(json_safe_struct(df, cols)))
    # the source time is picked once and then rendered and hashed from that column
    timed = df.select(rid.alias("record_id"), pick_source_time(df).alias("_source_time"),
                      body.alias("payload"), *[F.col(k) for k in keep])
    staged = timed.select(
        "record_id",
        F.expr("uuid()").alias("event_id"),
        now.alias("event_timestamp"),
        iso_utc_text(F.col("_source_time")).alias("source_timestamp"),
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        now.alias("ingestion_timestamp"),
        F.lit(operation).alias("operation_type"),
        F.lit(source_id).alias("source_id"),
        F.lit(dataset_id).alias("dataset_id"),
        "payload", *keep)
    trace = trace_id(source_id, F.col("record_id"),
                     F.coalesce(F.col("source_timestamp"), iso_utc_text(now)))
    return staged.select(*ENVELOPE_COLUMNS[:7], trace.alias("trace_id"),
                         *ENVELOPE_COLUMNS[8:], *keep)

def render_payload_times(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose payload timestamps are rendered as canonical ISO text.

    Landed this way, a payload reads back either as JSON object text or as a
    typed struct (the ISO text parses back to the same instants).
    """
    fields = envelopes.schema["payload"].dataType.fields
    parts = []
    for f in fields:
        v = F.col("payload").getField(f.name)
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            v = iso_utc_text(v.cast("timestamp"))
        parts.append(v.alias(f.name))
    return envelopes.withColumn("payload", F.struct(*parts))
