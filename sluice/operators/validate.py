"""Contract validation: checks, error reports and routing.

All row-level checks are evaluated in one projection that adds an
``_errors`` array column (column, error_type, message) to every row.  The
error report is that array exploded; routing is a status derived from its
size.  Nothing here shuffles, and it runs unchanged on streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, DoubleType

from ..functions.literals import rows_frame
from ..functions.parse import DECIMAL_PATTERN, FALSE_TOKENS, TRUE_TOKENS, parse_timestamp
from ..functions.text import list_repr, python_repr, trim_ws
from ..specs import AUTO_COERCE, REJECT, Contract
from .clean import auto_coerce, clean_columns

ERRORS = "_errors"
STATUS = "_status"
ACCEPTED, QUARANTINED, REJECTED = "accepted", "quarantined", "rejected"

ERROR_SCHEMA = StructType([
    StructField("record_key", StringType()),
    StructField("column", StringType()),
    StructField("error_type", StringType()),
    StructField("message", StringType()),
])


def _error(column: str, error_type: str, message: Column) -> Column:
    return F.struct(F.lit(column).alias("column"), F.lit(error_type).alias("error_type"),
                    message.alias("message"))


def missing_columns(df: DataFrame, contract: Contract) -> list[str]:
    """Required contract columns that the table does not carry."""
    present = set(df.columns)
    return [c for c in contract.required if c not in present]


def missing_column_errors(spark: SparkSession, df: DataFrame, contract: Contract) -> DataFrame:
    """One table-level ``missing_column`` error per absent required column.

    The record key is NULL: these errors belong to no row and send no row
    to quarantine.
    """
    rows = [(None, c, "missing_column", f"Required column '{c}' is missing.")
            for c in missing_columns(df, contract)]
    return rows_frame(spark, rows, ERROR_SCHEMA)


def required_checks(df: DataFrame, contract: Contract) -> list[Column]:
    """``null_required`` for each NULL in a present required column."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    checks = []
    for name in contract.required:
        if name not in fields:
            continue
        c = F.col(name)
        is_null = c.isNull()
        if isinstance(fields[name], DoubleType):
            is_null = is_null | F.isnan(c)
        checks.append(F.when(is_null, _error(name, "null_required",
                                             F.lit(f"Required field '{name}' is null."))))
    return checks


def type_checks(df: DataFrame, contract: Contract) -> list[Column]:
    """``type_mismatch`` for raw text values that do not fit their logical type.

    Only text columns are judged; a column already typed fits by definition.
    Numbers must be decimal text (an int column accepts any number);
    booleans must be a boolean token; datetimes never fail, unless the
    contract asks for strict times: then they must parse as ISO-8601.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    checks = []
    for name, logical in contract.types.items():
        if name not in fields or not isinstance(fields[name], StringType):
            continue
        c = F.col(name)
        if logical in ("int", "float"):
            bad = c.isNotNull() & ~c.rlike(DECIMAL_PATTERN)
        elif logical == "bool":
            t = F.lower(trim_ws(c))
            bad = c.isNotNull() & ~t.isin(list(TRUE_TOKENS + FALSE_TOKENS))
        elif logical == "datetime" and contract.strict_times:
            bad = c.isNotNull() & parse_timestamp(c).isNull()
        else:
            continue
        msg = F.concat(F.lit(f"Column '{name}' expected {logical}, got value="), python_repr(c))
        checks.append(F.when(bad, _error(name, "type_mismatch", msg)))
    return checks


def unit_checks(df: DataFrame, contract: Contract) -> list[Column]:
    """``invalid_unit`` when a listed test carries a unit outside its list."""
    test, unit = contract.unit_test_column, contract.unit_column
    if not contract.units or test not in df.columns or unit not in df.columns:
        return []
    rules = F.create_map(*[x for k, v in contract.units.items()
                           for x in (F.lit(k), F.array(*[F.lit(u) for u in v]))])
    shown = F.create_map(*[x for k, v in contract.units.items()
                           for x in (F.lit(k), F.lit(list_repr(v)))])
    allowed = F.try_element_at(rules, F.col(test))
    bad = F.col(unit).isNotNull() & allowed.isNotNull() & ~F.array_contains(allowed, F.col(unit))
    msg = F.concat(F.lit("test_name="), F.col(test), F.lit(" has invalid unit="), F.col(unit),
                   F.lit("; allowed="), F.try_element_at(shown, F.col(test)))
    return [F.when(bad, _error(unit, "invalid_unit", msg))]


def unit_errors(df: DataFrame, rules: DataFrame, key: str, test: str = "test_name", unit: str = "unit") -> DataFrame:
    """``invalid_unit`` errors by a table of rules (``test``, ``allowed``: an array of units), however many.

    Units of all rules for one test are allowed.  Each different pair of test
    and unit is judged once, and only the wrong pairs are looked up in the
    rows, so a test that most rows carry is no more work than others.
    """
    known = rules.where("allowed is not null").groupBy("test").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("allowed")))).alias("allowed"))
    pairs = df.select(F.col(test).alias("test"), F.col(unit).alias("unit")).where("test is not null and unit is not null").distinct()
    shown = F.concat(F.lit("['"), F.array_join("allowed", "', '"), F.lit("']"))
    message = F.concat(F.lit("test_name="), F.col("test"), F.lit(" has invalid unit="), F.col("unit"), F.lit("; allowed="), shown)
    wrong = pairs.join(known, "test").where(~F.array_contains("allowed", F.col("unit"))).select("test", "unit", message.alias("message"))
    rows = df.select(F.col(key).cast("string").alias("record_key"), F.col(test).alias("test"), F.col(unit).alias("unit"))
    return rows.join(wrong, ["test", "unit"]).select(
        "record_key", F.lit(unit).alias("column"), F.lit("invalid_unit").alias("error_type"), "message")


def enum_checks(df: DataFrame, contract: Contract) -> list[Column]:
    """``invalid_enum`` for each non-NULL value outside its allowed list."""
    checks = []
    for name, allowed in contract.enums.items():
        if name not in df.columns:
            continue
        c = F.col(name)
        bad = c.isNotNull() & ~c.isin(list(allowed))
        msg = F.concat(F.lit(f"Column '{name}' has invalid value="), python_repr(c.cast("string")),
                       F.lit(f"; allowed={list_repr(allowed)}"))
        checks.append(F.when(bad, _error(name, "invalid_enum", msg)))
    return checks


ERROR_ARRAY_TYPE = "array<struct<column:string,error_type:string,message:string>>"


def error_array(df: DataFrame, contract: Contract) -> Column:
    """All row-level violations of a row as an array (empty when clean).

    Built as a concatenation of zero-or-one-element arrays rather than with
    a lambda filter, so the whole check stays inside generated code.
    """
    checks = (required_checks(df, contract) + type_checks(df, contract)
              + unit_checks(df, contract) + enum_checks(df, contract))
    return collect_errors(checks)


def collect_errors(checks: list[Column]) -> Column:
    """Concatenate checks (each an error struct or NULL) into an array of errors."""
    empty = F.array().cast(ERROR_ARRAY_TYPE)
    if not checks:
        return empty
    parts = [F.when(c.isNotNull(), F.array(c)).otherwise(empty) for c in checks]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def status_of(errors: Column, policy: str) -> Column:
    """Routing status: accepted without errors, else rejected or quarantined."""
    bad = REJECTED if policy == REJECT else QUARANTINED
    return F.when(F.size(errors) == 0, F.lit(ACCEPTED)).otherwise(F.lit(bad))


def annotate(df: DataFrame, contract: Contract, clean: bool | None = None) -> DataFrame:
    """Clean (under ``AUTO_COERCE``) and add ``_errors`` and ``_status`` columns."""
    if clean is None:
        clean = contract.policy == AUTO_COERCE
    cleaned = auto_coerce(df, contract) if clean else df
    with_errors = cleaned.withColumn(ERRORS, error_array(cleaned, contract))
    return with_errors.withColumn(STATUS, status_of(F.col(ERRORS), contract.policy))


def route_raw(df: DataFrame, contract: Contract) -> DataFrame:
    """The raw rows with ``_errors`` and ``_status`` judged on their cleaned values.

    Useful where bad rows must be kept exactly as they arrived (for replay
    or correction) while the verdict follows the contract's cleaning rules.
    """
    clean = contract.policy == AUTO_COERCE
    prefix = "_raw_"
    raw_cols = df.columns
    staged = df.select(*[F.col(c).alias(prefix + c) for c in raw_cols], *_cleaned(df, contract, clean))
    errors = error_array(staged.select(*raw_cols), contract)
    return staged.select(*[F.col(prefix + c).alias(c) for c in raw_cols],
                         errors.alias(ERRORS)).withColumn(STATUS, status_of(F.col(ERRORS), contract.policy))


def _cleaned(df: DataFrame, contract: Contract, clean: bool) -> list[Column]:
    return clean_columns(df, contract) if clean else [F.col(c) for c in df.columns]


def error_rows(annotated: DataFrame, key: str | Column, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per violation: the record key, any extra columns, and the error."""
    key_col = F.col(key) if isinstance(key, str) else key
    extras = [c.alias(n) for n, c in (extra or {}).items()]
    # explode_outer keeps the optimizer from copying the whole check into a
    # pre-filter below any repartition; clean rows give one NULL, dropped after
    return (annotated.select(key_col.cast("string").alias("record_key"), *extras,
                             F.explode_outer(ERRORS).alias("_e"))
            .where(F.col("_e").isNotNull())
            .select("record_key", *(extra or {}).keys(), "_e.column", "_e.error_type", "_e.message"))


@dataclass
class ValidationResult:
    """Lazy views of one annotated table; all come from the same rows."""

    annotated: DataFrame
    contract: Contract
    missing: list[str]

    def _data(self, status: str) -> DataFrame:
        return self.annotated.where(F.col(STATUS) == status).drop(ERRORS, STATUS)

    @property
    def accepted(self) -> DataFrame:
        return self._data(ACCEPTED)

    @property
    def quarantined(self) -> DataFrame:
        return self._data(QUARANTINED)

    @property
    def rejected(self) -> DataFrame:
        return self._data(REJECTED)

    def errors(self, key: str | None = None) -> DataFrame:
        """The error report, table-level missing-column errors included."""
        key = key or self.contract.primary_key[0]
        rows = error_rows(self.annotated, key)
        if self.missing:
            spark = self.annotated.sparkSession
            rows = rows.unionByName(missing_column_errors(spark, self.annotated, self.contract))
        return rows


def validate(df: DataFrame, contract: Contract, strict: bool = False) -> ValidationResult:
    """Clean and check ``df`` against ``contract``.

    Missing required columns become table-level errors (or raise with
    ``strict=True``); they quarantine no row.
    """
    missing = missing_columns(df, contract)
    if missing and strict:
        raise ValueError(f"required columns missing: {missing}")
    return ValidationResult(annotate(df, contract), contract, missing)
