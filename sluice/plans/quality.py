"""Data-quality jobs over the raw hospital extracts.

Each function takes a session and the folder holding the raw tables and
returns a DataFrame.  Nearly all are single projections that never shuffle row
data; error counts add an aggregate, and unit rules a join with the wrong pairs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import DIAGNOSES, ENCOUNTERS, LABS, MORTALITY, SOURCE_TABLES, VITALS, CONTRACTS
from ..functions.literals import rows_frame
from ..functions.parse import parse_bool, parse_double, parse_long, parse_timestamp
from ..functions.render import iso_utc_text, json_safe_struct, json_text
from ..operators.clean import auto_coerce, map_values, normalize_case, sentinel_mapping, trim_strings
from ..operators.envelope import pick_source_timestamp as pick_ts, trace_id as trace_of, utc_literal
from ..operators.validate import (ERRORS, annotate, collect_errors, enum_checks, error_rows, required_checks,
                                  status_of, type_checks, unit_errors)
from ..session import prepare
from ..sources.tables import read_table

VITAL_MEASURES = ("heart_rate", "respiratory_rate", "spo2", "sbp", "dbp")


def _raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, table)


def trim_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text value of the encounter extract without surrounding white space."""
    return trim_strings(_raw(spark, data_dir, "encounter_master"))


def coerce_int_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter age text as a nullable whole number."""
    df = _raw(spark, data_dir, "encounter_master")
    return df.select("encounter_id", F.col("age").alias("age_raw"), parse_long(F.col("age")).alias("age"))


def coerce_float_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vitals measurement texts as nullable doubles."""
    df = _raw(spark, data_dir, "vitals_stream")
    return df.select("event_id", *[parse_double(F.col(c)).alias(c) for c in VITAL_MEASURES])


def coerce_bool_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter expired flag as a nullable boolean."""
    df = _raw(spark, data_dir, "encounter_master")
    return df.select("encounter_id", F.col("expired_flag").alias("expired_flag_raw"),
                     parse_bool(F.col("expired_flag")).alias("expired_flag"))


def coerce_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vitals device time text as a UTC instant, value by value."""
    df = _raw(spark, data_dir, "vitals_stream")
    return df.select("event_id", F.col("event_timestamp").alias("event_timestamp_raw"),
                     parse_timestamp(F.col("event_timestamp")).alias("event_timestamp"))


def normalize_case_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, upper-cased vitals categories."""
    df = _raw(spark, data_dir, "vitals_stream")
    return normalize_case(df, VITALS.upper).select("event_id", *VITALS.upper)


def map_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised vitals categories with known-bad sentinels turned to NULL."""
    df = _raw(spark, data_dir, "vitals_stream")
    normalized = normalize_case(df, VITALS.upper).select("event_id", *VITALS.upper)
    return map_values(normalized, sentinel_mapping(VITALS))


def _clean(spark, data_dir, contract) -> DataFrame:
    return auto_coerce(_raw(spark, data_dir, SOURCE_TABLES[contract.source_id]), contract)


def clean_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encounter extract cleaned by its contract's coercion rules."""
    return _clean(spark, data_dir, ENCOUNTERS)


def clean_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis events cleaned by their contract's coercion rules."""
    return _clean(spark, data_dir, DIAGNOSES)


def clean_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death records cleaned by the registry's coercion rules."""
    return _clean(spark, data_dir, MORTALITY)


def clean_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor events cleaned by the vitals contract's coercion rules."""
    return _clean(spark, data_dir, VITALS)


def payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned death record as JSON text with explicit nulls and ISO times."""
    df = clean_mortality(spark, data_dir)
    return df.select("death_record_id", json_text(json_safe_struct(df)).alias("payload"))


def pick_source_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vitals event's own time as canonical UTC text."""
    df = _raw(spark, data_dir, "vitals_stream")
    return df.select("event_id", pick_ts(df).alias("source_timestamp"))


def trace_id(spark: SparkSession, data_dir: str, run_time: datetime | None = None) -> DataFrame:
    """The lineage trace id of every vitals event."""
    run_time = run_time or datetime.now(timezone.utc)
    df = _raw(spark, data_dir, "vitals_stream")
    ts = F.coalesce(pick_ts(df), iso_utc_text(utc_literal(run_time)))
    return df.select("event_id", trace_of(VITALS.source_id, F.col("event_id"), ts).alias("trace_id"))


def _report(df: DataFrame, checks, key: str) -> DataFrame:
    return error_rows(df.withColumn(ERRORS, collect_errors(checks)), key)


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every NULL in a required column of the cleaned vitals rows."""
    df = clean_vitals(spark, data_dir)
    return _report(df, required_checks(df, VITALS), "event_id")


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lab values that do not fit their declared logical type."""
    df = _raw(spark, data_dir, "lab_results")
    return _report(df, type_checks(df, LABS), "lab_result_id")


def check_units(spark: SparkSession, data_dir: str, rules: DataFrame | None = None) -> DataFrame:
    """Lab results whose unit is not allowed for their test, by the contract's rules or a table of them."""
    df = _raw(spark, data_dir, "lab_results")
    if rules is None:
        rules = rows_frame(spark, [(t, list(u)) for t, u in LABS.units.items()], "test string, allowed array<string>")
    return unit_errors(df, rules, "lab_result_id")


def check_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw vitals categories outside their allowed lists, before any cleaning."""
    df = _raw(spark, data_dir, "vitals_stream")
    return _report(df, enum_checks(df, VITALS), "event_id")


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per violation of the lab contract, several per row possible."""
    df = annotate(_raw(spark, data_dir, "lab_results"), LABS)
    return error_rows(df, "lab_result_id", {"record_updated_at": F.col("last_updated_at")})


def route_by_policy(spark: SparkSession, data_dir: str, policy: str | None = None) -> DataFrame:
    """Routing status and violation count of every lab result row."""
    df = annotate(_raw(spark, data_dir, "lab_results"), LABS)
    status = status_of(F.col(ERRORS), policy or LABS.policy)
    return df.select("lab_result_id", "last_updated_at", status.alias("status"),
                     F.size(ERRORS).cast("bigint").alias("error_count"))


def error_counts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations by source, column and error type across all five sources.

    One pass per source: each row's violations are exploded and counted by
    rule with a partial aggregate, so only a handful of rows per source
    shuffle.  A rule fires at most once per row (one check per column and
    error type), so the rows affected equal the violations counted.
    """
    parts = []
    for source_id, contract in CONTRACTS.items():
        df = annotate(_raw(spark, data_dir, SOURCE_TABLES[source_id]), contract)
        parts.append(df.select(F.explode_outer(ERRORS).alias("e")).where(F.col("e").isNotNull())
                     .groupBy(F.col("e.column").alias("column"), F.col("e.error_type").alias("error_type"))
                     .agg(F.count(F.lit(1)).alias("error_count"))
                     .select(F.lit(source_id).alias("source_id"), "column", "error_type", "error_count",
                             F.col("error_count").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- result SQL
# DuckDB SQL over the raw tables stating what the jobs above return.

from .sqlparts import (clean_select, iso_text, to_bool, to_double, to_long, to_ts,
                       trim, violations_union, in_list, q)

TRIM_STRINGS_SQL = "SELECT " + ", ".join(f'{trim(chr(34) + c + chr(34))} AS "{c}"' for c in ENCOUNTERS.columns) \
    + " FROM encounter_master"
COERCE_INT_SQL = f"SELECT encounter_id, age AS age_raw, {to_long('age')} AS age FROM encounter_master"
COERCE_FLOAT_SQL = "SELECT event_id, " + ", ".join(f"{to_double(c)} AS {c}" for c in VITAL_MEASURES) \
    + " FROM vitals_stream"
COERCE_BOOL_SQL = (f"SELECT encounter_id, expired_flag AS expired_flag_raw, {to_bool('expired_flag')} AS expired_flag "
                   f"FROM encounter_master")
COERCE_TIMESTAMP_SQL = (f"SELECT event_id, event_timestamp AS event_timestamp_raw, {to_ts('event_timestamp')} "
                        f"AS event_timestamp FROM vitals_stream")
NORMALIZE_CASE_SQL = (f"SELECT event_id, upper({trim('signal_quality')}) AS signal_quality, "
                      f"upper({trim('device_status')}) AS device_status FROM vitals_stream")
MAP_VALUES_SQL = (f"SELECT event_id, NULLIF(upper({trim('signal_quality')}), 'EXCELLENT_BAD') AS signal_quality, "
                  f"NULLIF(upper({trim('device_status')}), 'UNKNOWN_DEVICE_BAD') AS device_status FROM vitals_stream")
CLEAN_ENCOUNTERS_SQL = f"SELECT {clean_select(ENCOUNTERS, ENCOUNTERS.columns)} FROM encounter_master"
CLEAN_DIAGNOSES_SQL = f"SELECT {clean_select(DIAGNOSES, DIAGNOSES.columns)} FROM diagnosis_events"
CLEAN_MORTALITY_SQL = f"SELECT {clean_select(MORTALITY, MORTALITY.columns)} FROM mortality_registry"
CLEAN_VITALS_SQL = (f"SELECT {clean_select(VITALS, VITALS.columns)}, {trim('operation_type')} AS operation_type "
                    f"FROM vitals_stream")
PICK_SOURCE_TIMESTAMP_SQL = (f"SELECT event_id, {iso_text('coalesce(' + to_ts('source_timestamp') + ', ' + to_ts('event_timestamp') + ', ' + to_ts('last_updated_at') + ')')} "
                             f"AS source_timestamp FROM vitals_stream")
CHECK_REQUIRED_SQL = ("SELECT record_key, \"column\", error_type, message FROM ("
                      + violations_union(VITALS, "vitals_stream", "event_id", cleaned=True)
                      + ") WHERE error_type = 'null_required'")
CHECK_TYPES_SQL = ("SELECT record_key, \"column\", error_type, message FROM ("
                   + violations_union(LABS, "lab_results", "lab_result_id", cleaned=False)
                   + ") WHERE error_type = 'type_mismatch'")
CHECK_UNITS_SQL = ("SELECT record_key, \"column\", error_type, message FROM ("
                   + violations_union(LABS, "lab_results", "lab_result_id", cleaned=False)
                   + ") WHERE error_type = 'invalid_unit'")
CHECK_ENUMS_SQL = ("SELECT record_key, \"column\", error_type, message FROM ("
                   + violations_union(VITALS, "vitals_stream", "event_id", cleaned=False)
                   + ") WHERE error_type = 'invalid_enum'")
ERROR_REPORT_SQL = ("SELECT record_key, record_updated_at, \"column\", error_type, message FROM ("
                    + violations_union(LABS, "lab_results", "lab_result_id", cleaned=False,
                                       extra="last_updated_at AS record_updated_at") + ")")
LAB_ERROR_COUNTS_SQL = (
    "SELECT *, "
    + " + ".join([f'(CASE WHEN "{c}" IS NULL THEN 1 ELSE 0 END)' for c in LABS.required]
                 + ["(CASE WHEN result_value IS NOT NULL AND NOT regexp_matches(result_value, "
                    "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 1 ELSE 0 END)",
                    "(CASE WHEN unit IS NOT NULL AND (" + " OR ".join(
                        f"(test_name = '{t}' AND unit NOT IN {in_list(u)})" for t, u in LABS.units.items())
                    + ") THEN 1 ELSE 0 END)"])
    + " AS error_count FROM lab_results")
ROUTE_BY_POLICY_SQL = (
    f"WITH r AS ({LAB_ERROR_COUNTS_SQL}) "
    "SELECT lab_result_id, last_updated_at, CASE WHEN error_count = 0 THEN 'accepted' ELSE 'quarantined' END AS status, "
    "CAST(error_count AS BIGINT) AS error_count FROM r")


def _error_counts_sql() -> str:
    parts = []
    for source_id, contract in CONTRACTS.items():
        table = SOURCE_TABLES[source_id]
        cleaned = contract.coerces
        rows = f"SELECT row_number() OVER () AS _row, * FROM {table}"
        v = violations_union(contract, f"({rows})", "_row", cleaned=cleaned)
        parts.append(f"SELECT {q(source_id)} AS source_id, \"column\", error_type, count(*) AS error_count, "
                     f"count(DISTINCT record_key) AS row_count FROM ({v}) GROUP BY 2, 3")
    return " UNION ALL ".join(parts)


ERROR_COUNTS_BY_RULE_SQL = _error_counts_sql()
