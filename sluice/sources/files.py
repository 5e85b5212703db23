"""CSV and JSON files: raw extracts in, reports and event logs out.

Readers take every column as text so bad values survive long enough to be
reported; writers never trim white space and always write nulls explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.literals import rows_frame
from ..functions.text import NULL_TOKENS, null_tokens_to_null
from .tables import APPENDING, path_exists

# Timestamps in JSON and CSV outputs: ISO-8601 with microseconds and offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Accepted when reading JSON back: the fraction is optional.
TIMESTAMP_READ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def read_csv_text(spark: SparkSession, path: str, columns=None, multiline: bool = True,
                  null_tokens=NULL_TOKENS) -> DataFrame:
    """Read header CSV with every column as text; whole-field null tokens become NULL.

    ``multiline`` lets quoted fields span lines (it stops a file from being
    split between tasks, so turn it off for large single-line extracts).
    Padding, tabs and no-break spaces are kept exactly.
    """
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", multiline)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", None).option("emptyValue", ""))
    if columns is not None:
        reader = reader.schema(text_schema(columns)).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", False)
    df = reader.csv(path)
    return df.select(*[null_tokens_to_null(F.col(c), null_tokens).alias(c) for c in df.columns])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write header CSV keeping surrounding white space, line breaks and nulls.

    Nulls are written as empty fields and empty strings as a quoted "".
    """
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .option("quoteAll", False).option("emptyValue", '""')
     .csv(path))


def read_csv_written(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read back a CSV written by :func:`write_csv`, every column as text.

    An unquoted empty field is NULL and a quoted empty field the empty string.
    """
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _NO_TEXT).option("emptyValue", "")
            .schema(text_schema(columns)).csv(path))


# Marker for fields that hold no text at all; it cannot occur in written data
# because every text value is quoted or non-empty.
_NO_TEXT = "\u0000"


#: Writer options for JSON lines as large as the data.  A compressed file is read by
#: one task, so its rows are limited.
COMPRESSED = {"compression": "gzip", "maxRecordsPerFile": 250_000}


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite", compressed: bool = False) -> None:
    """Write JSON lines with explicit nulls; ``overwrite`` makes re-runs idempotent."""
    with APPENDING[path]:
        (df.write.mode(mode).option("ignoreNullFields", False).options(**COMPRESSED if compressed else {})
         .option("timestampFormat", TIMESTAMP_FORMAT).json(path))


def read_jsonl(spark: SparkSession, path: str, schema: StructType,
               fail_on_malformed: bool = True) -> DataFrame:
    """Read JSON lines with a declared schema.

    Blank lines give no rows; a malformed line fails the read; a path that
    does not exist gives an empty table with the declared columns.
    """
    if not path_exists(spark, path):
        return rows_frame(spark, [], schema)
    return (spark.read.schema(schema)
            .option("mode", "FAILFAST" if fail_on_malformed else "PERMISSIVE")
            .option("timestampFormat", TIMESTAMP_READ_FORMAT)
            .json(path))


def read_json_documents(spark: SparkSession, folder: str, schema: StructType,
                        suffix: str = ".json") -> DataFrame:
    """Read one (possibly pretty-printed) JSON document per file in ``folder``.

    Only files ending in ``suffix`` are read; each record is tagged with the
    base name of its file as ``file_name``.  NaN tokens read back as NaN.
    """
    df = (spark.read.schema(schema).option("multiLine", True)
          .option("allowNonNumericNumbers", True)
          .option("pathGlobFilter", f"*{suffix}")
          .option("timestampFormat", TIMESTAMP_READ_FORMAT)
          .option("mode", "FAILFAST")
          .json(folder))
    name = F.url_decode(F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1))
    return df.select(name.alias("file_name"), *schema.fieldNames())
