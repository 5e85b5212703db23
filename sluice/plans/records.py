"""Current records for downstream users, built from rows that pass their contracts.

Raw extracts repeat rows, amend earlier ones and refer to records that were
never accepted.  The jobs here publish what holds now: the current version
of each lab result, one record per hospital stay, the vitals table after its
change log, and the records whose stay is missing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import CONTRACTS, LABS, SOURCE_TABLES, VITALS
from ..functions.parse import parse_double, parse_timestamp
from ..functions.render import struct_json_text
from ..functions.text import trim_ws
from ..operators.cdc import normalize_operation, parsed_time, with_image_errors
from ..operators.clean import auto_coerce
from ..operators.ordering import with_neighbours
from ..operators.validate import ACCEPTED, ERRORS, STATUS, annotate, error_rows
from ..session import prepare, run_folder
from ..sources.files import write_csv
from ..sources.sinks import append_quarantine
from ..sources.tables import read_table
from ..specs import DELETE, INSERT, UPDATE
from .sqlparts import accepted_condition, accepted_inline, clean_expr, clean_select, is_decimal, to_ts

STRICT_LABS = replace(LABS, strict_times=True)

CHILD_SOURCES = ("diagnosis_events", "lab_results", "mortality_registry", "simulated_vitals_stream")


def accepted_rows(spark: SparkSession, data_dir: str, source_id: str) -> DataFrame:
    """The rows of a source that its load accepts, cleaned as the load cleans them."""
    rows = annotate(read_table(spark, data_dir, SOURCE_TABLES[source_id]), CONTRACTS[source_id])
    return rows.where(F.col(STATUS) == ACCEPTED).drop(ERRORS, STATUS)


def _published(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- lab results

def current_versions(labs: DataFrame) -> DataFrame:
    """The latest version of each lab result and how many versions there are.

    Versions are told apart by the instant of ``last_updated_at``; of two
    texts for one instant the greater counts as later.
    """
    updated = parse_timestamp(F.col("last_updated_at"))
    columns = [c for c in labs.columns if c not in ("lab_result_id", "last_updated_at")]
    version = F.struct(updated.alias("updated"), "last_updated_at", *columns)
    latest = labs.select("lab_result_id", version.alias("v")).groupBy("lab_result_id").agg(
        F.max("v").alias("v"), F.count_distinct("v.updated").alias("version_count"))
    return latest.select(
        "lab_result_id", "v.encounter_id", "v.patient_id", parse_timestamp(F.col("v.result_timestamp")).alias("result_timestamp"),
        "v.test_name", parse_double(F.col("v.result_value")).alias("result_value"), "v.unit", "v.result_comment",
        F.col("v.updated").alias("last_updated_at"), "version_count")


def current_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every lab result; amendments replace earlier reports.

    Times must parse.  Rows that fail are quarantined and reported, so an
    invalid amendment leaves the earlier report in place.
    """
    prepare(spark)
    folder = run_folder(spark, "current_lab_results")
    checked = annotate(read_table(spark, data_dir, "lab_results"), STRICT_LABS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_quarantine(checked.where(F.col(STATUS) != ACCEPTED).drop(ERRORS, STATUS), f"{folder}/quarantine", "1")
        write_csv(error_rows(checked, "lab_result_id"), f"{folder}/errors")
        return _published(current_versions(checked.where(F.col(STATUS) == ACCEPTED).drop(ERRORS, STATUS)),
                          f"{folder}/current")
    finally:
        checked.unpersist()


# ---------------------------------------------------------------- versions

def record_versions(spark: SparkSession, data_dir: str, source_id: str) -> DataFrame:
    """The accepted versions of a source's records: source_id, record_id, valid_from and the row as ``image``.

    Versions are told apart by the instant of ``last_updated_at``.  Of
    several rows for one version the one with the greatest text there, then
    the greatest raw key, counts.
    """
    contract = STRICT_LABS if source_id == "lab_results" else CONTRACTS[source_id]
    key = contract.primary_key[0]
    # in a struct the raw texts pass cleaning untouched
    raw = read_table(spark, data_dir, SOURCE_TABLES[source_id]).withColumn("raw_texts", F.struct("last_updated_at", key))
    rows = annotate(raw, contract).where(F.col(STATUS) == ACCEPTED)
    image = F.struct(*contract.columns)
    return (rows.groupBy(F.col(key).alias("record_id"), parsed_time(rows, "last_updated_at").alias("valid_from"))
            .agg(F.max(F.struct("raw_texts", image.alias("image")))["image"].alias("image"))
            .select(F.lit(source_id).alias("source_id"), "record_id", "valid_from", "image"))


def with_history(versions: DataFrame) -> DataFrame:
    """Versions with the time they were replaced, their operation, images as JSON and what changed."""
    linked = with_neighbours(versions, ["source_id", "record_id"], ["valid_from"], before="older", after="newer")
    image = versions.schema["image"].dataType
    old, new = F.col("older.image"), F.col("image")
    changed = [F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in image.names if c != "last_updated_at"]
    first = F.col("older").isNull()
    return linked.select(
        "source_id", "record_id", "valid_from", F.col("newer.valid_from").alias("valid_to"),
        F.when(first, INSERT).otherwise(UPDATE).alias("operation"),
        struct_json_text(old, image).alias("before"), struct_json_text(new, image).alias("after"),
        F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*changed))).alias("changed_columns"))


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted version of encounters and lab results: when it held and what it changed."""
    prepare(spark)
    encounters, labs = (with_history(record_versions(spark, data_dir, s)) for s in ("encounter_master", "lab_results"))
    return _published(encounters.unionByName(labs), f"{run_folder(spark, 'version_history')}/versions")


# ---------------------------------------------------------------- hospital stays

def encounter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per hospital stay: its latest version and what the other sources say of it.

    Every source is reduced to one row per encounter before the joins, so
    each joins on a key that it has only once.
    """
    prepare(spark)
    raw = read_table(spark, data_dir, "encounter_master")
    # in a struct the raw text passes cleaning untouched; it breaks ties between equal instants
    kept = annotate(raw.withColumn("updated_text", F.struct("last_updated_at")), CONTRACTS["encounter_master"])
    fields = ("patient_id", "admit_datetime", "discharge_datetime", "admission_service", "los_days", "expired_flag")
    stays = (kept.where(F.col(STATUS) == ACCEPTED).groupBy("encounter_id")
             .agg(F.max(F.struct("last_updated_at", "updated_text", *fields)).alias("v"))
             .select("encounter_id", *[f"v.{c}" for c in fields]))

    def source(name: str) -> DataFrame:
        return accepted_rows(spark, data_dir, name).withColumn("encounter_id", trim_ws("encounter_id"))

    first = F.when(F.col("diag_sequence") == 1, F.struct("coding_timestamp", "diagnosis_id", "diag_code"))
    diagnoses = source("diagnosis_events").groupBy("encounter_id").agg(
        F.count_distinct("diagnosis_id").alias("diagnosis_count"), F.min(first)["diag_code"].alias("primary_diag_code"))
    labs = source("lab_results").groupBy("encounter_id").agg(F.count_distinct("lab_result_id").alias("lab_count"))
    vitals = source("simulated_vitals_stream").groupBy("encounter_id").agg(
        F.count_distinct("event_id").alias("vitals_count"))
    deaths = source("mortality_registry").groupBy("encounter_id").agg(F.min("death_datetime").alias("death_datetime"))
    joined = stays
    for part in (diagnoses, labs, vitals, deaths):
        joined = joined.join(part, "encounter_id", "left")
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return joined.select("encounter_id", *fields, number("diagnosis_count"), "primary_diag_code",
                         number("lab_count"), number("vitals_count"), "death_datetime")


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records whose encounter was quarantined or never delivered, with their number of rows."""
    prepare(spark)
    encounters = annotate(read_table(spark, data_dir, "encounter_master"), CONTRACTS["encounter_master"])
    known = (encounters.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id")
             .agg(F.max(F.col(STATUS) == ACCEPTED).alias("accepted")))
    children = None
    for name in CHILD_SOURCES:
        rows = accepted_rows(spark, data_dir, name).select(
            F.lit(name).alias("source_id"), trim_ws(CONTRACTS[name].primary_key[0]).alias("record_id"),
            trim_ws("encounter_id").alias("encounter_id"))
        children = rows if children is None else children.unionByName(rows)
    counted = children.groupBy("source_id", "record_id", "encounter_id").agg(F.count(F.lit(1)).alias("row_count"))
    return (counted.join(known, "encounter_id", "left").where(~F.coalesce("accepted", F.lit(False)))
            .select("source_id", "record_id", "encounter_id",
                    F.when(F.col("accepted").isNull(), "missing").otherwise("quarantined").alias("reason"), "row_count"))


# ---------------------------------------------------------------- vitals after their change log

def apply_changes(records: DataFrame, changes: DataFrame, key: str, position: str) -> DataFrame:
    """Records after the changes: of each key, what its last change left.

    ``changes`` has ``key``, ``position``, ``deleted`` and the columns of
    ``records``.  A record without changes stays, with a null ``position``;
    of several rows for it one is kept.  Only the last change of a key
    counts, so no order has to be replayed, and applying the same changes
    again gives the same records.
    """
    fields = [c for c in records.columns if c != key]
    both = records.withColumn(position, F.lit(None).cast("bigint")).withColumn("deleted", F.lit(False)).unionByName(
        changes.select(*records.columns, position, "deleted"))
    # nulls come first in a struct, so any change is after the record itself
    last = both.groupBy(key).agg(F.max(F.struct(position, "deleted", *fields)).alias("v"))
    return last.where(~F.col("v.deleted")).select(key, *[f"v.{c}" for c in fields], f"v.{position}")


def apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vitals table after all valid entries of the write-ahead log.

    Inserts and updates whose after image fails the contract are quarantined
    and change nothing.
    """
    prepare(spark)
    folder = run_folder(spark, "apply_change_log")
    columns = list(VITALS.columns)
    start = accepted_rows(spark, data_dir, "simulated_vitals_stream").select(*columns)
    log = read_table(spark, data_dir, "vitals_change_log")
    log = log.withColumn("operation", normalize_operation("operation", None)).where(
        F.col("operation").isin(INSERT, UPDATE, DELETE))
    checked = with_image_errors(log, VITALS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = F.coalesce(F.size("_image_errors") > 0, F.lit(False)) & (F.col("operation") != DELETE)
        append_quarantine(checked.where(bad).drop("_image_errors"), f"{folder}/quarantine", "1")
        images = checked.where(~bad).select(
            F.col("record_id").alias("_id"), "log_position", (F.col("operation") == DELETE).alias("deleted"),
            *[F.col("after").getField(c).alias(c) for c in columns if c != "event_id"])
        changes = auto_coerce(images.withColumnRenamed("_id", "event_id"), VITALS)
        return _published(apply_changes(start, changes, "event_id", "log_position"), f"{folder}/vitals")
    finally:
        checked.unpersist()


# ---------------------------------------------------------------- result SQL
# DuckDB SQL over the raw tables stating what the jobs above return.

def _accepted_sql(source_id: str, extra: str = "") -> str:
    """Accepted rows of a source, cleaned as its load does."""
    contract, table = CONTRACTS[source_id], SOURCE_TABLES[source_id]
    if contract.coerces:
        return (f"(SELECT * FROM (SELECT {clean_select(contract, contract.columns)}{extra} FROM {table}) "
                f"WHERE {accepted_condition(contract)})")
    units = " AND ".join(f"NOT coalesce(test_name = '{t}' AND unit <> '{u[0]}', false)" for t, u in contract.units.items())
    return (f"(SELECT * FROM {table} WHERE {accepted_condition(contract)} AND {units} "
            f"AND {is_decimal('result_value')})")


CURRENT_LAB_RESULTS_SQL = f"""
WITH ok AS (
  SELECT *, {to_ts('last_updated_at')} AS updated, {to_ts('result_timestamp')} AS resulted
  FROM {_accepted_sql('lab_results')}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lab_result_id ORDER BY updated DESC, last_updated_at DESC) AS place,
         dense_rank() OVER (PARTITION BY lab_result_id ORDER BY updated) AS version
  FROM ok WHERE updated IS NOT NULL AND resulted IS NOT NULL
), versions AS (SELECT lab_result_id, max(version) AS version_count FROM ranked GROUP BY ALL)
SELECT lab_result_id, encounter_id, patient_id, resulted, test_name, CAST(result_value AS DOUBLE), unit,
       result_comment, updated, version_count
FROM ranked JOIN versions USING (lab_result_id) WHERE place = 1
"""

ENCOUNTER_SUMMARY_SQL = f"""
WITH stays AS (
  SELECT * FROM {_accepted_sql('encounter_master', ', last_updated_at AS updated_text')}
  QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY last_updated_at DESC, updated_text DESC) = 1
), diagnoses AS (SELECT * FROM {_accepted_sql('diagnosis_events')}
), first_codes AS (
  SELECT encounter_id, diag_code FROM diagnoses WHERE diag_sequence = 1
  QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY coding_timestamp, diagnosis_id) = 1
)
SELECT encounter_id, patient_id, admit_datetime, discharge_datetime, admission_service, los_days, expired_flag,
  (SELECT count(DISTINCT diagnosis_id) FROM diagnoses d WHERE d.encounter_id = s.encounter_id),
  (SELECT diag_code FROM first_codes c WHERE c.encounter_id = s.encounter_id),
  (SELECT count(DISTINCT lab_result_id) FROM {_accepted_sql('lab_results')} l WHERE l.encounter_id = s.encounter_id),
  (SELECT count(DISTINCT event_id) FROM {_accepted_sql('simulated_vitals_stream')} v WHERE v.encounter_id = s.encounter_id),
  (SELECT min(death_datetime) FROM {_accepted_sql('mortality_registry')} m WHERE m.encounter_id = s.encounter_id)
FROM stays s
"""

ORPHAN_RECORDS_SQL = "WITH children AS (" + " UNION ALL ".join(
    f"SELECT '{s}' AS source_id, {CONTRACTS[s].primary_key[0]} AS record_id, encounter_id FROM {_accepted_sql(s)}"
    for s in CHILD_SOURCES) + f"""), known AS (
  SELECT {clean_expr(CONTRACTS['encounter_master'], 'encounter_id')} AS encounter_id FROM encounter_master)
SELECT source_id, record_id, encounter_id,
       CASE WHEN encounter_id IN (SELECT encounter_id FROM known WHERE encounter_id IS NOT NULL)
            THEN 'quarantined' ELSE 'missing' END AS reason, count(*) AS row_count
FROM children WHERE encounter_id NOT IN (SELECT encounter_id FROM {_accepted_sql('encounter_master')})
GROUP BY ALL
"""

_OTHER_VITALS = [c for c in VITALS.columns if c != "event_id"]

APPLY_CHANGE_LOG_SQL = f"""
WITH effective AS (
  SELECT record_id, log_position, upper(trim(operation)) = 'DELETE' AS deleted, after
  FROM vitals_change_log
  WHERE upper(trim(operation)) = 'DELETE' OR ({accepted_inline(VITALS, 'after.')})
), last AS (
  SELECT * FROM effective QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY log_position DESC) = 1
), start AS (
  SELECT * FROM {_accepted_sql('simulated_vitals_stream')}
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
SELECT record_id AS event_id, {clean_select(VITALS, _OTHER_VITALS, 'after.')}, log_position FROM last WHERE NOT deleted
UNION ALL
SELECT {', '.join(VITALS.columns)}, NULL FROM start WHERE event_id NOT IN (SELECT record_id FROM last)
"""

_VERSION_SOURCES = {
    "encounter_master": _accepted_sql("encounter_master", ", last_updated_at AS text, encounter_id AS raw_key"),
    "lab_results": f"(SELECT *, last_updated_at AS text, lab_result_id AS raw_key FROM {_accepted_sql('lab_results')} "
                   f"WHERE {to_ts('result_timestamp')} IS NOT NULL)",
}


def _history_sql(source_id: str) -> str:
    contract = CONTRACTS[source_id]
    instant = "last_updated_at" if contract.coerces else to_ts("last_updated_at")
    changed = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END"
                        for c in contract.columns if c != "last_updated_at")
    return f"""
SELECT '{source_id}' AS source_id, {contract.primary_key[0]} AS record_id, valid_from, lead(valid_from) OVER w AS valid_to,
       CASE WHEN row_number() OVER w = 1 THEN 'INSERT' ELSE 'UPDATE' END AS operation,
       CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([{changed}], lambda c: c IS NOT NULL) END AS changed_columns
FROM (SELECT *, {instant} AS valid_from FROM {_VERSION_SOURCES[source_id]} WHERE {instant} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {contract.primary_key[0]}, valid_from ORDER BY text DESC, raw_key DESC) = 1)
WINDOW w AS (PARTITION BY {contract.primary_key[0]} ORDER BY valid_from)"""


#: All columns of the version history but the images.
VERSION_HISTORY_SQL = " UNION ALL ".join(f"SELECT * FROM ({_history_sql(s)})" for s in _VERSION_SOURCES)
