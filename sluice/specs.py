"""Declarative specifications: data contracts, sources and jobs.

A :class:`Contract` says which columns a source must carry, their logical
types, allowed values and unit rules, how to clean raw text before checking,
and what to do with rows that break it.  Contracts are plain data; the
operators in :mod:`sluice.operators` turn them into column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Violation policies.
REJECT = "REJECT"
QUARANTINE = "QUARANTINE"
AUTO_COERCE = "AUTO_COERCE"
POLICIES = (REJECT, QUARANTINE, AUTO_COERCE)

# Change operations.
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
SNAPSHOT = "SNAPSHOT"
OPERATIONS = (INSERT, UPDATE, DELETE, SNAPSHOT)

# Execution modes.
BATCH = "BATCH"
MICRO_BATCH = "MICRO_BATCH"
STREAMING = "STREAMING"
CDC_CONTINUOUS = "CDC_CONTINUOUS"

# Logical types a contract can declare.
LOGICAL_TYPES = ("int", "float", "bool", "datetime", "str")

SCHEMA_VERSION = "v1"


@dataclass(frozen=True)
class Contract:
    """What a source's rows must look like, and how to treat those that don't."""

    contract_id: str
    source_id: str
    dataset_id: str
    primary_key: tuple[str, ...]
    watermark: str
    required: tuple[str, ...]
    types: dict[str, str]
    policy: str = QUARANTINE
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    units: dict[str, tuple[str, ...]] = field(default_factory=dict)
    unit_test_column: str = "test_name"
    unit_column: str = "unit"
    upper: tuple[str, ...] = ()
    sentinels: dict[str, tuple[str, ...]] = field(default_factory=dict)
    nullable: tuple[str, ...] = ()
    strict_times: bool = False

    def __post_init__(self):
        if self.policy not in POLICIES:
            raise ValueError(f"unknown violation policy {self.policy!r}")
        for col, t in self.types.items():
            if t not in LOGICAL_TYPES:
                raise ValueError(f"unknown logical type {t!r} for column {col!r}")

    @property
    def columns(self) -> tuple[str, ...]:
        """Declared columns in declaration order."""
        return tuple(self.types)

    @property
    def coerces(self) -> bool:
        return self.policy == AUTO_COERCE

    def spark_type(self, column: str) -> str:
        return {"int": "bigint", "float": "double", "bool": "boolean",
                "datetime": "timestamp", "str": "string"}[self.types.get(column, "str")]


@dataclass(frozen=True)
class Job:
    """A named job over one source; names telemetry and summaries."""

    job_id: str
    source_id: str
    dataset_id: str
    execution_mode: str
