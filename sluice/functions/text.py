"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of every kind: tab, line feed, vertical tab, form feed, carriage
# return, the information separators U+001C..U+001F, space, next line U+0085,
# no-break space U+00A0, ogham space U+1680, the spaces U+2000..U+200A, line
# and paragraph separators U+2028 and U+2029, narrow no-break space U+202F,
# medium mathematical space U+205F and ideographic space U+3000.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")

# Whole-field texts that a CSV extract uses for "no value".  These are the
# null markers of the pandas CSV reader, which produced the source extracts.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space of every kind; inner space stays.

    Null stays null and an all-blank value becomes the empty string.
    """
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE_CHARS))


def upper_trim(c: Column | str) -> Column:
    """Trim white space and upper-case with Unicode case rules."""
    return F.upper(trim_ws(c))


def null_tokens_to_null(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Turn whole-field null markers into SQL NULL, keep every other text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(list(tokens)), col)


def python_repr(c: Column) -> Column:
    """Quote a text value the way error messages print it: 'value'."""
    return F.concat(F.lit("'"), c, F.lit("'"))


def list_repr(values) -> str:
    """Render a list of allowed values the way error messages print it."""
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"
