"""Value-by-value parsers from raw text to typed values.

Each parser looks at one value alone, so its result never depends on the
format of other rows.  Junk gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, DataType, TimestampType, TimestampNTZType

from .text import trim_ws

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  NaN, infinity and units do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# ISO-8601 instants: date, 'T' or space, hh:mm:ss, an optional fraction of up
# to six digits and an optional 'Z' or +hh:mm / -hh:mm offset.
TIMESTAMP_PATTERN = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)"
                     r"(Z|[+-][0-9]{2}:[0-9]{2})?$")

# An explicit zone at the end of an ISO-8601 instant.
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

# Case-blind texts read as booleans.
TRUE_TOKENS = ("true", "t", "yes", "y", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "0")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c, trim: bool = True) -> Column:
    """Decimal-number text to double; anything else (and infinities) to NULL."""
    t = trim_ws(_col(c)) if trim else _col(c)
    d = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(d) != F.lit(float("inf")), d)


def parse_long(c, trim: bool = True) -> Column:
    """Whole-number text to bigint: '67', '67.0' and '6.7e1' give 67.

    Fractional values, junk and values outside the bigint range give NULL.
    """
    t = trim_ws(_col(c)) if trim else _col(c)
    part = lambda group: F.regexp_extract(t, r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z", group)
    digits = F.concat(part(1), part(2))
    significant = F.length(F.rtrim(digits, F.lit("0")))
    exponent = F.when(part(3) == "", F.lit(0)).otherwise(part(3).try_cast("int"))
    # the last digit other than 0 must not stand behind the decimal point
    whole = (significant == 0) | (significant <= F.length(part(1)) + exponent)
    exact = F.when(whole, t.try_cast("decimal(38,0)").try_cast("bigint"))
    return F.when(t.rlike(DECIMAL_PATTERN), F.coalesce(t.try_cast("bigint"), exact))


def parse_bool(c, trim: bool = True) -> Column:
    """Case-blind true/t/yes/y/1 and false/f/no/n/0; anything else NULL."""
    t = F.lower(trim_ws(_col(c)) if trim else _col(c))
    return (F.when(t.isin(list(TRUE_TOKENS)), F.lit(True))
            .when(t.isin(list(FALSE_TOKENS)), F.lit(False)))


def parse_timestamp(c, trim: bool = True) -> Column:
    """ISO-8601 text to a UTC instant; naive text is UTC, offsets are applied.

    The value is first checked against the accepted shape, then rebuilt with
    'T' and an explicit zone so the result does not depend on the session
    time zone.  Impossible dates and times give NULL.
    """
    t = trim_ws(_col(c)) if trim else _col(c)
    # the shape is fixed by the check: date in characters 1-10, clock from 12
    canonical = F.concat(F.substring(t, 1, 10), F.lit("T"), F.substring(t, 12, 64),
                         F.when(~t.rlike(ZONE_SUFFIX), F.lit("Z")).otherwise(F.lit("")))
    return F.when(t.rlike(TIMESTAMP_PATTERN), canonical.try_cast("timestamp"))


def as_timestamp(c, data_type: DataType) -> Column:
    """Parse text, or pass through values already typed as timestamps."""
    if isinstance(data_type, TimestampType):
        return _col(c)
    if isinstance(data_type, TimestampNTZType):
        # wall-clock values are UTC; the session time zone is UTC in sluice jobs
        return _col(c).cast("timestamp")
    if not isinstance(data_type, StringType):
        return parse_timestamp(_col(c).cast("string"))
    return parse_timestamp(c)
