"""Rendering typed values as text: ISO timestamps and JSON objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType, TimestampNTZType, StructType

_WHOLE_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'+00:00'"
_WITH_FRACTION = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def iso_utc_text(ts: Column) -> Column:
    """A UTC instant as 'YYYY-MM-DDTHH:MM:SS+00:00'.

    Six fraction digits are added only when the microseconds are non-zero,
    which is how Python's ``datetime.isoformat`` renders an instant; trace ids
    hash this text, so the two must agree.  Needs the session time zone UTC.
    """
    micros = F.unix_micros(ts)
    return F.when(ts.isNull(), F.lit(None).cast("string")) \
        .when(F.pmod(micros, F.lit(1_000_000)) == 0, F.date_format(ts, _WHOLE_SECONDS)) \
        .otherwise(F.date_format(ts, _WITH_FRACTION))


def json_safe_struct(df: DataFrame, columns=None) -> Column:
    """A struct of the given columns with every timestamp rendered as ISO text."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = list(columns) if columns is not None else list(fields)
    parts = []
    for name in cols:
        dt = fields[name]
        c = F.col(name)
        if isinstance(dt, (TimestampType, TimestampNTZType)):
            c = iso_utc_text(c.cast("timestamp"))
        parts.append(c.alias(name))
    return F.struct(*parts)


def json_text(struct_col: Column) -> Column:
    """JSON object text of a struct that keeps every key, nulls as null."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})


def struct_json_text(struct_col: Column, struct_type: StructType) -> Column:
    """JSON text of a nested struct column (NULL stays NULL), timestamps as ISO."""
    parts = []
    for f in struct_type.fields:
        c = struct_col.getField(f.name)
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = iso_utc_text(c.cast("timestamp"))
        parts.append(c.alias(f.name))
    return F.when(struct_col.isNotNull(), json_text(F.struct(*parts)))
