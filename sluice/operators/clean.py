"""Cleaning and coercion of raw text rows under a contract.

Order of work for each column: trim white space, parse to the declared
logical type, upper-case listed categorical columns, then turn known-bad
sentinel values into NULL.  The whole clean is one ``select``; cleaning an
already clean table changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType,
                               TimestampNTZType, TimestampType, DataType)

from ..functions.parse import as_timestamp, parse_bool, parse_double, parse_long
from ..functions.text import trim_ws, upper_trim
from ..specs import Contract


def coerce_value(c: Column, data_type: DataType, logical: str) -> Column:
    """Coerce one column to its logical type; typed columns pass through."""
    if logical == "int":
        if isinstance(data_type, LongType):
            return c
        return parse_long(c.cast("string"))
    if logical == "float":
        if isinstance(data_type, DoubleType):
            return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
        return parse_double(c.cast("string"))
    if logical == "bool":
        if isinstance(data_type, BooleanType):
            return c
        return parse_bool(c.cast("string"))
    if logical == "datetime":
        return as_timestamp(c, data_type)
    if isinstance(data_type, StringType):
        return trim_ws(c)
    return c.cast("string")


def auto_coerce(df: DataFrame, contract: Contract) -> DataFrame:
    """Clean every row of ``df`` by the contract's rules, keeping all rows.

    Every text column is trimmed, declared or not; declared columns are
    parsed to their logical type (junk becomes NULL); listed columns are
    upper-cased; sentinel values become NULL.  Absent columns are skipped.
    """
    return df.select(*clean_columns(df, contract))


def clean_columns(df: DataFrame, contract: Contract, only=None) -> list[Column]:
    """The cleaning expression of each column of ``df`` (or of ``only``), aliased."""
    out = []
    for f in df.schema.fields:
        if only is not None and f.name not in only:
            continue
        name = f.name
        c = F.col(name)
        logical = contract.types.get(name)
        if logical is not None:
            c = coerce_value(c, f.dataType, logical)
        elif isinstance(f.dataType, StringType):
            c = trim_ws(c)
        if name in contract.upper:
            c = F.upper(c)
        bad = contract.sentinels.get(name)
        if bad:
            c = F.when(~c.isin(list(bad)) | c.isNull(), c)
        out.append(c.alias(name))
    return out


def trim_strings(df: DataFrame, columns=None) -> DataFrame:
    """Strip leading and trailing white space from every (or the listed) text column."""
    wanted = set(columns) if columns is not None else None
    return df.select(*[
        (trim_ws(F.col(f.name)) if isinstance(f.dataType, StringType)
         and (wanted is None or f.name in wanted) else F.col(f.name)).alias(f.name)
        for f in df.schema.fields])


def normalize_case(df: DataFrame, columns) -> DataFrame:
    """Trim and upper-case the listed categorical columns; others untouched."""
    cols = set(columns)
    return df.select(*[(upper_trim(F.col(n)) if n in cols else F.col(n)).alias(n)
                       for n in df.columns])


def map_values(df: DataFrame, mapping: dict[str, dict[str, str | None]]) -> DataFrame:
    """Replace listed values per column (exact match); unlisted values pass."""
    out = []
    for n in df.columns:
        c = F.col(n)
        rules = mapping.get(n)
        if rules:
            expr = None
            for old, new in rules.items():
                expr = (F.when(c == old, F.lit(new)) if expr is None
                        else expr.when(c == old, F.lit(new)))
            c = expr.otherwise(c)
        out.append(c.alias(n))
    return df.select(*out)


def sentinel_mapping(contract: Contract) -> dict[str, dict[str, None]]:
    """The contract's sentinel values as a value-to-NULL mapping."""
    return {c: {v: None for v in vals} for c, vals in contract.sentinels.items()}
