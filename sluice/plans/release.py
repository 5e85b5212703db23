"""Release quarantined rows that pass after their contract has changed.

A quarantine keeps raw rows, exactly as they arrived, because a verdict
holds only for the contract of its day.  It is written in generations: a
replay lands the released rows in the accepted envelopes and then writes
what remains as the next generation.  A replay that stops in between is
repeated from the same generation and replaces its own output.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import CONTRACTS, DIAGNOSES, ENCOUNTERS, LABS, MORTALITY, SOURCE_TABLES, VITALS
from ..operators.envelope import build_envelopes
from ..operators.validate import ACCEPTED, ERRORS, QUARANTINED, STATUS, annotate, route_raw
from ..session import prepare, run_folder
from ..sources.sinks import BatchSink
from ..sources.tables import path_exists, read_table
from ..specs import SNAPSHOT, Contract
from .parallel import run_each


def optional(contract: Contract, *columns: str) -> Contract:
    """The contract with these required columns allowed to be null."""
    return replace(contract, required=tuple(c for c in contract.required if c not in columns),
                   nullable=contract.nullable + columns)


#: Further units that a laboratory may report, by test name; the micro sign is U+00B5.
MORE_UNITS = {"Hemoglobin": "g/L", "Creatinine": "µmol/L", "Potassium": "mEq/L", "WBC": "/µL", "Lactate": "mg/dL"}

#: The contracts as relaxed after the sources' owners confirmed these gaps and units.
RELAXED = {c.source_id: c for c in (
    optional(ENCOUNTERS, "expired_flag"), optional(DIAGNOSES, "diag_code"), optional(MORTALITY, "cause_of_death"),
    optional(VITALS, "dbp"), replace(LABS, units={t: (*u, MORE_UNITS[t]) for t, u in LABS.units.items()}))}


@dataclass
class Quarantine:
    """The raw quarantined rows of one source."""

    spark: SparkSession
    folder: str

    def generation(self) -> int:
        """The newest complete generation, 0 when nothing was stored yet."""
        number = 0
        while path_exists(self.spark, f"{self.folder}/{number + 1}/_SUCCESS"):
            number += 1
        return number

    def rows(self) -> DataFrame:
        """The rows in quarantine now."""
        return self.spark.read.parquet(f"{self.folder}/{self.generation()}")

    def put(self, rows: DataFrame) -> None:
        """Write ``rows`` as the next generation."""
        rows.write.mode("overwrite").parquet(f"{self.folder}/{self.generation() + 1}")


def replay(quarantine: Quarantine, contract: Contract, accepted: BatchSink, run_time: datetime,
           operation: str = SNAPSHOT) -> DataFrame:
    """Check all stored rows again and release those that pass; returns their envelopes.

    Released rows are appended to ``accepted`` and leave the quarantine; the
    rest stay as they are.  Repeated rows are released one by one.
    """
    stored, number = quarantine.rows(), quarantine.generation()
    passing = annotate(stored, contract).where(F.col(STATUS) == ACCEPTED).drop(ERRORS, STATUS)
    envelopes = build_envelopes(passing, source_id=contract.source_id, dataset_id=contract.dataset_id,
                                operation=operation, run_time=run_time, payload="json", payload_columns=stored.columns,
                                record_id=F.col(contract.primary_key[0]))
    accepted.write_batch(envelopes, number)
    quarantine.put(route_raw(stored, contract).where(F.col(STATUS) != ACCEPTED).drop(ERRORS, STATUS))
    return accepted.read(envelopes.schema, [number]).drop("batch_id")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bad rows of all five sources, relax the contracts, and release what now passes."""
    prepare(spark)
    folder, run_time = run_folder(spark, "quarantine_replay"), datetime.now(timezone.utc)

    def released(source_id: str) -> DataFrame:
        quarantine = Quarantine(spark, f"{folder}/quarantine/{source_id}")
        checked = route_raw(read_table(spark, data_dir, SOURCE_TABLES[source_id]), CONTRACTS[source_id])
        quarantine.put(checked.where(F.col(STATUS) == QUARANTINED).drop(ERRORS, STATUS))
        accepted = BatchSink(spark, f"{folder}/accepted/{source_id}")
        return replay(quarantine, RELAXED[source_id], accepted, run_time).select("source_id", "record_id", "payload")

    first, *others = run_each(released, list(RELAXED))
    for part in others:
        first = first.unionByName(part)
    return first
