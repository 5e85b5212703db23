"""Profiling, synthesis and similarity jobs over the raw hospital extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from ..catalog import CONTRACTS, SOURCE_TABLES
from ..functions.literals import rows_frame
from ..functions.parse import as_timestamp, parse_double, parse_timestamp
from ..operators.profile import (column_stats, value_counts, infer_column_kind as kinds_of, is_time_column,
                                 profile_columns as exact_profile, profile_columns_approx as approx_profile,
                                 profile_numeric as numeric_profile, profile_top_values as top_values)
from ..operators.similarity import MIN_VALUES, OTHER, REAL, histograms, kl_divergence as kl_of, tag
from ..operators.synth import key_format, synth_keys as make_keys, synth_table as make_table
from ..session import prepare, run_folder
from ..sources.files import write_jsonl
from ..sources.tables import read_table
from .parallel import run_each

VITAL_MEASURES = ("heart_rate", "respiratory_rate", "spo2", "sbp", "dbp")
MULTIPLIER = 2
SEED = 42


def _raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, table)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact column profile of the raw lab results."""
    return exact_profile(_raw(spark, data_dir, "lab_results"))


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the raw vitals stream with approximate distinct counts."""
    return approx_profile(_raw(spark, data_dir, "vitals_stream"))


def infer_column_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric or categorical, per raw lab column."""
    return kinds_of(_raw(spark, data_dir, "lab_results"))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each numeric raw vitals column."""
    return numeric_profile(_raw(spark, data_dir, "vitals_stream"))


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 raw values of each categorical vitals column."""
    return top_values(_raw(spark, data_dir, "vitals_stream"))


def profile_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact column profile of every catalogued source in one long-form job.

    All sources are unpivoted into (source_id, column_name, value) and
    counted together, so a wide catalogue is profiled in one set of stages
    instead of one job per table.
    """
    parts = []
    for source_id in CONTRACTS:
        raw = _raw(spark, data_dir, SOURCE_TABLES[source_id])
        types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
        cells = [F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                          F.col(c).cast("string").alias("value")) for c in raw.columns]
        parts.append(raw.select(F.lit(source_id).alias("source_id"),
                                F.lit(len(raw.columns)).cast("bigint").alias("column_count"),
                                F.explode(F.array(*cells)).alias("_c"))
                     .select("source_id", "column_count", "_c.*"))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    pairs = (cells.groupBy("source_id", "column_name", "data_type", "column_count", "value")
             .agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("source_id", "column_name", "data_type", "column_count")
            .agg(F.sum("n").cast("bigint").alias("row_count"),
                 F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("_nulls"),
                 F.count("value").cast("bigint").alias("distinct_count"))
            .select("source_id", "column_name", "data_type", "row_count", "column_count",
                    F.when(F.col("row_count") > 0, F.col("_nulls") / F.col("row_count")).otherwise(F.lit(0.0))
                    .alias("null_fraction"), "distinct_count"))


def synth_keys(spark: SparkSession, data_dir: str, multiplier: int = MULTIPLIER) -> DataFrame:
    """Synthetic encounter keys, twice the real row count, in the real format."""
    df = _raw(spark, data_dir, "encounter_master")
    prefix, width = key_format(df, "encounter_id")
    return make_keys(spark, df.count() * multiplier, prefix, width).withColumnRenamed("key", "synth_key")


def _vitals_column(spark, data_dir, column) -> DataFrame:
    df = _raw(spark, data_dir, "vitals_stream").select(column)
    return make_table(df, (), MULTIPLIER, SEED)


def synth_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """A look-alike source_timestamp column for twice as many vitals rows."""
    return _vitals_column(spark, data_dir, "source_timestamp")


def synth_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """A look-alike heart_rate column for twice as many vitals rows."""
    return _vitals_column(spark, data_dir, "heart_rate")


def synth_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """A look-alike signal_quality column for twice as many vitals rows."""
    return _vitals_column(spark, data_dir, "signal_quality")


def synthesize_source(spark: SparkSession, data_dir: str, source_id: str, folder: str | None = None,
                      stats: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Synthesize a source twice its size; written to ``folder`` when given and read back."""
    contract = CONTRACTS[source_id]
    df = _raw(spark, data_dir, SOURCE_TABLES[source_id])
    synth = make_table(df, contract.primary_key, MULTIPLIER, SEED, stats=stats, counts=counts)
    if folder is None:
        return synth
    synth.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def synth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A look-alike lab results table twice the real size, written and read back."""
    return synthesize_source(spark, data_dir, "lab_results", f"{run_folder(spark, 'synth_table')}/lab_results")


def numeric_samples(df: DataFrame, side: str, columns=None) -> DataFrame:
    """Long-form numbers of a table: numbers parsed from text, times as epoch seconds."""
    exprs: dict[str, Column] = {}
    for f in df.schema.fields:
        if columns is not None and f.name not in columns:
            continue
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)) or (
                isinstance(f.dataType, StringType) and is_time_column(df, f.name)):
            ts = as_timestamp(F.col(f.name), f.dataType)
            exprs[f.name] = F.unix_micros(ts) / F.lit(1e6)
        elif isinstance(f.dataType, NumericType):
            exprs[f.name] = F.col(f.name).cast("double")
        elif isinstance(f.dataType, StringType):
            exprs[f.name] = parse_double(F.col(f.name))
    return tag(df, side, exprs)


def counted_samples(df: DataFrame, counts: DataFrame, side: str, columns) -> DataFrame:
    """As :func:`numeric_samples` of a text table, from its value counts: each distinct value once, with ``n``."""
    times = [c for c in columns if is_time_column(df, c)]
    numbers = [c for c in columns if c not in times]
    parsed = lambda names, x: (counts.where(F.col("column_name").isin(names))
                               .select("column_name", F.lit(side).alias("side"), x.alias("x"), "n"))
    return (parsed(times, F.unix_micros(parse_timestamp(F.col("value"))) / F.lit(1e6))
            .unionAll(parsed(numbers, parse_double(F.col("value")))).where("x is not null"))


def _feed_measures(spark, data_dir) -> DataFrame:
    audit = _raw(spark, data_dir, "vitals_trigger_audit")
    return audit.where(F.col("after").isNotNull()).select(
        *[F.col("after").getField(c).alias(c) for c in VITAL_MEASURES])


def shared_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-rate histograms of the stream and the trigger feed over their shared range."""
    real = numeric_samples(_raw(spark, data_dir, "vitals_stream").select("heart_rate"), REAL)
    other = numeric_samples(_feed_measures(spark, data_dir).select("heart_rate"), OTHER)
    return histograms(real.unionByName(other)).select(
        "bin", "lower", "upper", "count_a", "count_b", "density_a", "density_b")


def kl_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """KL divergence of each vitals measure: stream against the trigger feed's after images."""
    real = numeric_samples(_raw(spark, data_dir, "vitals_stream").select(*VITAL_MEASURES), REAL)
    other = numeric_samples(_feed_measures(spark, data_dir), OTHER)
    return kl_of(real.unionByName(other), columns=VITAL_MEASURES)


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, synthesize and score every source; per column KL of real against synthetic.

    Writes each source's profiles and synthetic table and the report (JSON).
    """
    prepare(spark)
    folder = run_folder(spark, "similarity_report")

    def score(source_id: str) -> DataFrame:
        raw = _raw(spark, data_dir, SOURCE_TABLES[source_id])
        base = f"{folder}/{source_id}"
        stats = column_stats(raw).cache()
        pairs = value_counts(raw).cache()
        write_jsonl(exact_profile(raw, pairs), f"{base}/profile/columns")
        write_jsonl(stats.where(F.col("kind") == "numeric").select(
            "column_name", F.col("numeric_count").alias("value_count"), "mean", "stddev_pop", "min", "max"),
            f"{base}/profile/numeric")
        write_jsonl(top_values(raw, kinds=stats, counts=pairs), f"{base}/profile/top_values")
        real_rows = int(stats.first()["row_count"]) if raw.columns else 0
        synth = synthesize_source(spark, data_dir, source_id, f"{base}/synthetic", stats=stats, counts=pairs)
        # only columns with numbers or times can be scored
        numbers = [r["column_name"] for r in stats.where(F.col("numeric_count") >= MIN_VALUES).select("column_name").collect()]
        shared = [c for c in raw.columns if c in numbers or is_time_column(raw, c)]
        samples = counted_samples(raw, pairs, REAL, shared).unionByName(
            numeric_samples(synth, OTHER, shared).withColumn("n", F.lit(1).cast("bigint")))
        scored = kl_of(samples).where((F.col("real_count") >= MIN_VALUES) & (F.col("other_count") >= MIN_VALUES))
        scored = rows_frame(spark, scored.collect(), scored.schema)  # one row per column
        pairs.unpersist()
        stats.unpersist()
        return scored.select(F.lit(source_id).alias("source_id"), "column_name",
                             F.lit(real_rows).cast("bigint").alias("real_rows"),
                             F.lit(real_rows * MULTIPLIER).cast("bigint").alias("synth_rows"), "kl")

    parts = run_each(score, list(CONTRACTS), max_workers=5)
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    write_jsonl(report, f"{folder}/report")
    return spark.read.schema(report.schema).json(f"{folder}/report")


# ---------------------------------------------------------------- result SQL
# DuckDB SQL over the raw tables stating what the jobs above return.

from ..catalog import LABS as _LABS, VITALS as _VITALS
from .sqlparts import q as _q, to_double as _dbl

_LAB_COLUMNS = list(_LABS.columns)
_VITAL_COLUMNS = list(_VITALS.columns) + ["operation_type"]


def _long(table: str, columns, null_label: str | None = None) -> str:
    value = (lambda c: f'coalesce("{c}", {_q(null_label)})') if null_label else (lambda c: f'"{c}"')
    return " UNION ALL ".join(f"SELECT {_q(c)} AS column_name, {value(c)} AS value FROM {table}" for c in columns)


PROFILE_COLUMNS_SQL = (
    f"WITH l AS ({_long('lab_results', _LAB_COLUMNS)}), n AS (SELECT count(*) AS rows FROM lab_results) "
    f"SELECT column_name, 'string' AS data_type, (SELECT rows FROM n) AS row_count, {len(_LAB_COLUMNS)} AS column_count, "
    f"CASE WHEN (SELECT rows FROM n) > 0 THEN count_if(value IS NULL) / (SELECT rows FROM n) ELSE 0.0 END AS null_fraction, "
    f"count(DISTINCT value) AS distinct_count FROM l GROUP BY column_name")


def _kinds(table: str, columns) -> str:
    parts = []
    for c in columns:
        parts.append(f"SELECT {_q(c)} AS column_name, count(\"{c}\") AS non_null, "
                     f"count({_dbl(chr(34) + c + chr(34))}) AS numeric_count FROM {table}")
    return (f"SELECT column_name, non_null, numeric_count, CASE WHEN numeric_count >= greatest(5, "
            f"floor(0.8 * greatest(non_null, 1))) THEN 'numeric' ELSE 'categorical' END AS kind "
            f"FROM ({' UNION ALL '.join(parts)})")


INFER_COLUMN_KIND_SQL = _kinds("lab_results", _LAB_COLUMNS)
_VITAL_KINDS = _kinds("vitals_stream", _VITAL_COLUMNS)
PROFILE_NUMERIC_SQL = (
    f"WITH k AS ({_VITAL_KINDS}), v AS ("
    + " UNION ALL ".join(f"SELECT {_q(c)} AS column_name, {_dbl(chr(34) + c + chr(34))} AS x FROM vitals_stream"
                         for c in _VITAL_COLUMNS)
    + ") SELECT v.column_name, count(x) AS value_count, avg(x) AS mean, stddev_pop(x) AS stddev_pop, "
      "min(x) AS min, max(x) AS max FROM v JOIN k USING (column_name) WHERE k.kind = 'numeric' GROUP BY v.column_name")
PROFILE_TOP_VALUES_SQL = (
    f"WITH k AS ({_VITAL_KINDS}), l AS ({_long('vitals_stream', _VITAL_COLUMNS, '<NULL>')}), "
    f"c AS (SELECT l.column_name, value, count(*) AS count FROM l JOIN k USING (column_name) "
    f"WHERE k.kind = 'categorical' GROUP BY 1, 2), "
    f"r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS rank FROM c) "
    f"SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count, count / (SELECT count(*) FROM vitals_stream) AS share "
    f"FROM r WHERE rank <= 50")
SYNTH_KEYS_SQL = ("SELECT 'ENC' || lpad(CAST(i AS VARCHAR), 7, '0') AS synth_key "
                  "FROM range(1, 2 * (SELECT count(*) FROM encounter_master) + 1) t(i)")


def _samples_sql(columns) -> str:
    real = " UNION ALL ".join(
        f"SELECT {_q(c)} AS column_name, 'a' AS side, {_dbl(chr(34) + c + chr(34))} AS x FROM vitals_stream"
        for c in columns)
    other = " UNION ALL ".join(
        f"SELECT {_q(c)}, 'b', {_dbl('after.' + c)} FROM vitals_trigger_audit WHERE after IS NOT NULL"
        for c in columns)
    return f"SELECT * FROM ({real} UNION ALL {other}) WHERE x IS NOT NULL"


def _hist_sql(columns, bins: int = 20) -> str:
    return (
        f"WITH s AS ({_samples_sql(columns)}), "
        f"g AS (SELECT column_name, min(x) AS lo, max(x) AS hi, count_if(side = 'a') AS n_a, "
        f"count_if(side = 'b') AS n_b FROM s GROUP BY 1), "
        f"b AS (SELECT s.column_name, side, CASE WHEN hi = lo THEN 0 ELSE "
        f"len(list_filter(range(0, {bins}), lambda i: lo + i * ((hi - lo) / {bins}) <= x)) - 1 END AS bin "
        f"FROM s JOIN g USING (column_name)), "
        f"c AS (SELECT column_name, bin, count_if(side = 'a') AS count_a, count_if(side = 'b') AS count_b "
        f"FROM b GROUP BY 1, 2), "
        f"grid AS (SELECT g.*, unnest(range(0, {bins})) AS bin FROM g) "
        f"SELECT grid.column_name, CAST(grid.bin AS INTEGER) AS bin, lo + grid.bin * ((hi - lo) / {bins}) AS lower, "
        f"CASE WHEN grid.bin = {bins - 1} THEN hi ELSE lo + (grid.bin + 1) * ((hi - lo) / {bins}) END AS upper, "
        f"coalesce(count_a, 0) AS count_a, coalesce(count_b, 0) AS count_b, "
        f"CASE WHEN hi <> lo THEN coalesce(count_a, 0) / (n_a * ((hi - lo) / {bins})) END AS density_a, "
        f"CASE WHEN hi <> lo THEN coalesce(count_b, 0) / (n_b * ((hi - lo) / {bins})) END AS density_b, "
        f"n_a, n_b, lo, hi FROM grid LEFT JOIN c ON grid.column_name = c.column_name AND grid.bin = c.bin")


SHARED_HISTOGRAM_SQL = (f"SELECT bin, lower, upper, count_a, count_b, density_a, density_b "
                        f"FROM ({_hist_sql(['heart_rate'])})")
KL_DIVERGENCE_SQL = (
    f"WITH h AS ({_hist_sql(list(VITAL_MEASURES))}), "
    f"n AS (SELECT column_name, density_a + 1e-9 AS a, density_b + 1e-9 AS b, n_a, n_b, lo, hi FROM h), "
    f"t AS (SELECT *, sum(a) OVER (PARTITION BY column_name) AS sa, sum(b) OVER (PARTITION BY column_name) AS sb FROM n) "
    f"SELECT column_name, any_value(n_a) AS real_count, any_value(n_b) AS other_count, "
    f"CASE WHEN any_value(n_a) < 10 OR any_value(n_b) < 10 THEN NULL WHEN any_value(hi) = any_value(lo) THEN 0.0 "
    f"ELSE sum((a / sa) * ln((a / sa) / (b / sb))) END AS kl FROM t GROUP BY column_name")


def _all_profiles_sql() -> str:
    parts = []
    for source_id in CONTRACTS:
        table = SOURCE_TABLES[source_id]
        cols = list(CONTRACTS[source_id].columns) + (["operation_type"] if table == "vitals_stream" else [])
        parts.append(
            f"SELECT {_q(source_id)} AS source_id, column_name, 'string' AS data_type, count(*) AS row_count, "
            f"{len(cols)} AS column_count, CASE WHEN count(*) > 0 THEN count_if(value IS NULL) / count(*) ELSE 0.0 END "
            f"AS null_fraction, count(DISTINCT value) AS distinct_count FROM ({_long(table, cols)}) GROUP BY column_name")
    return " UNION ALL ".join(parts)


PROFILE_ALL_SOURCES_SQL = _all_profiles_sql()
