"""Change data capture: change images, change events, resume points.

All three capture strategies (watermark, trigger audit table, write-ahead
log) reduce to the same steps: pick the rows after the stored resume point,
check the images that carry new values, number and wrap every change as an
event, land the batch, and save the next resume point.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.parse import as_timestamp
from ..functions.render import json_safe_struct, json_text, struct_json_text
from ..functions.text import trim_ws
from ..specs import DELETE, INSERT, OPERATIONS, SCHEMA_VERSION, UPDATE, Contract
from .clean import clean_columns
from .ordering import rank_rows, with_neighbours
from .validate import error_array

CHANGE_OPERATIONS = (INSERT, UPDATE, DELETE)


def normalize_operation(c: Column | str, default: str | None = INSERT) -> Column:
    """Trim and upper-case an operation label; NULL becomes ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    op = F.upper(trim_ws(col))
    return F.coalesce(op, F.lit(default)) if default else op


def require_operations(op: Column, allowed=CHANGE_OPERATIONS) -> Column:
    """Pass known operations through; any other value fails the job."""
    return F.when(op.isin(list(allowed)), op).otherwise(
        F.raise_error(F.concat(F.lit("unknown change operation: "), F.coalesce(op, F.lit("NULL")))))


def change_images(df: DataFrame, key_columns, operation_column: str, image_columns=None,
                  as_json: bool = True, version_order=None) -> DataFrame:
    """Turn a table with an operation label into a change feed.

    INSERT: after = the row.  UPDATE: after = the row, and before = the
    record's last earlier version, by ``version_order`` among the rows with
    equal keys.  Where none is known (no order given, no earlier row, or the
    record was deleted) before = the row.  DELETE: before holds only the key,
    after is NULL.  Any other label fails the job.  Images hold
    ``image_columns`` unchanged.
    """
    keys = list(key_columns)
    cols = list(image_columns) if image_columns is not None else [
        c for c in df.columns if c != operation_column]
    operation = require_operations(normalize_operation(operation_column, default=None))
    image = F.struct(*[F.col(c) for c in cols])
    key_only = F.struct(*[(F.col(c) if c in keys else F.lit(None).cast(df.schema[c].dataType)).alias(c)
                          for c in cols])
    older = image
    if version_order is not None:
        df = with_neighbours(df, keys, version_order, before="_older")
        known = normalize_operation(F.col("_older")[operation_column], default=None) != DELETE
        older = F.when(known, F.struct(*[F.col("_older")[c].alias(c) for c in cols])).otherwise(image)
    staged = df.select(*[F.col(k) for k in keys], operation.alias("operation"), image.alias("_image"),
                       older.alias("_older_image"), key_only.alias("_key_image"))
    before = (F.when(F.col("operation") == UPDATE, F.col("_older_image"))
              .when(F.col("operation") == DELETE, F.col("_key_image")))
    after = F.when(F.col("operation") != DELETE, F.col("_image"))
    out = staged.select(*keys, "operation", before.alias("before"), after.alias("after"))
    if as_json:
        image_type = df.select(*cols).schema
        out = out.select(*keys, "operation", struct_json_text(F.col("before"), image_type).alias("before"),
                         struct_json_text(F.col("after"), image_type).alias("after"))
    return out


def cdc_events(df: DataFrame, operation: str, *, source_id: str, dataset_id: str, order_by,
               run_time: datetime, start_offset: int = 0, as_json: bool = False,
               record_id: str | None = None) -> DataFrame:
    """Wrap every row as a change event with one operation, numbered in ``order_by`` order.

    DELETE puts the row in ``before``; every other operation in ``after``.
    An unknown operation raises before anything is computed.  With
    ``record_id`` the events also carry that column as ``record_id``.
    """
    if operation not in OPERATIONS:
        raise ValueError(f"unknown change operation {operation!r}")
    cols = df.columns
    ranked = rank_rows(df, order_by, start_offset, "offset")
    rid = [F.col(record_id).cast("string").alias("record_id")] if record_id else []
    row = json_text(json_safe_struct(ranked, cols)) if as_json else F.struct(*[F.col(c) for c in cols])
    null_row = F.lit(None).cast("string") if as_json else F.lit(None).cast(df.select(F.struct(*cols)).schema[0].dataType)
    before, after = (row, null_row) if operation == DELETE else (null_row, row)
    return ranked.select(
        "offset", *rid, F.lit(operation).alias("operation"), before.alias("before"), after.alias("after"),
        F.lit(source_id).alias("source_id"), F.lit(dataset_id).alias("dataset_id"),
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.lit(run_time).cast("timestamp").alias("captured_at"),
        F.expr("uuid()").alias("cdc_event_id"))


def parsed_time(df: DataFrame, column: str) -> Column:
    return as_timestamp(F.col(column), df.schema[column].dataType)


def maybe_after(text: Column, watermark: datetime) -> Column:
    """Whether time text can name an instant after ``watermark``, told from its first characters.

    ISO-8601 text begins with its own date, at most a day before the UTC
    date.  Text may be padded: ASCII white space sorts before "!", other
    white space after all digits.  As a plain comparison of the column this
    reaches the scan, where Parquet leaves out files and row groups whose
    texts are all too old.
    """
    day_before = (datetime.fromtimestamp(watermark.timestamp(), timezone.utc) - timedelta(days=1)).date().isoformat()
    return (text >= day_before) | (text < "!")


def incremental_filter(df: DataFrame, column: str, watermark: datetime | None,
                       include_unparsed_on_first_run: bool = False) -> DataFrame:
    """Rows whose parsed ``column`` is strictly after ``watermark``.

    With no watermark every row is read (rows whose time does not parse only
    when ``include_unparsed_on_first_run``).  A missing column raises.
    """
    if column not in df.columns:
        raise ValueError(f"watermark column {column!r} is missing")
    ts = parsed_time(df, column)
    if watermark is None:
        return df if include_unparsed_on_first_run else df.where(ts.isNotNull())
    late = df.where(maybe_after(F.col(column), watermark)) if isinstance(df.schema[column].dataType, StringType) else df
    return late.where(ts > F.lit(watermark).cast("timestamp"))


def latest_state(state: DataFrame) -> DataFrame:
    """The current resume point of every job from its save history.

    The latest ``saved_at`` wins; among saves tied on it, the greatest
    ``last_offset`` wins, and watermark and transaction id are the greatest
    non-NULL values among the tied saves.
    """
    txn = F.max("last_txn_id") if "last_txn_id" in state.columns else F.lit(None).cast("string")
    tied = state.where(F.col("saved_at").isNotNull()).groupBy("job_id", "saved_at").agg(
        F.max("last_offset").alias("last_offset"), F.max("last_watermark").alias("last_watermark"),
        txn.alias("last_txn_id"))
    point = F.struct("last_offset", "last_watermark", "saved_at", "last_txn_id")
    return tied.groupBy("job_id").agg(F.max_by(point, "saved_at").alias("point")).select("job_id", "point.*")


def with_image_errors(feed: DataFrame, contract: Contract, image: str = "after",
                      operation: str = "operation", name: str = "_image_errors") -> DataFrame:
    """Add ``name``: the violations of the cleaned after image (NULL for deletes)."""
    names = [f.name for f in feed.schema[image].dataType.fields]
    prefix = "_feed_"
    flat = feed.select(*[F.col(c).alias(prefix + c) for c in feed.columns],
                       *[F.col(image).getField(n).alias(n) for n in names])
    cleaned = flat.select(*[F.col(prefix + c) for c in feed.columns],
                          *clean_columns(flat, contract, only=set(names)))
    errors = error_array(cleaned.select(*names), contract)
    checked = F.col(prefix + operation).isin(INSERT, UPDATE)
    return cleaned.select(*[F.col(prefix + c).alias(c) for c in feed.columns],
                          F.when(checked, errors).alias(name))


def error_labels(errors: Column) -> Column:
    """Sorted distinct 'column:error_type' labels of a violation array."""
    return F.array_sort(F.array_distinct(F.transform(
        errors, lambda e: F.concat(e["column"], F.lit(":"), e["error_type"]))))
