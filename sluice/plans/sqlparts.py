"""Building blocks for the DuckDB SQL that states what several jobs return.

These render the library's value rules (white-space trimming, number,
boolean and timestamp parsing, contract checks) as DuckDB SQL text, so
test queries can be written declaratively and compared with the Spark
jobs on the same tables.
"""

from __future__ import annotations

from ..catalog import CONTRACTS
from ..functions.text import NULL_TOKENS
from ..specs import Contract

WS = r"[\s\x0B\p{Z}\x{85}\x{1C}-\x{1F}]"
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TS_RE = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)"
         r"(Z|[+-][0-9]{2}:[0-9]{2})?$")
BOOL_TRUE = ("true", "t", "yes", "y", "1")
BOOL_FALSE = ("false", "f", "no", "n", "0")


def q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def in_list(values) -> str:
    return "(" + ", ".join(q(v) for v in values) + ")"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def is_decimal(t: str) -> str:
    return f"regexp_matches({t}, '{DECIMAL_RE}')"


def to_double(x: str, do_trim: bool = True) -> str:
    t = trim(x) if do_trim else x
    d = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN {is_decimal(t)} AND NOT isinf({d}) THEN {d} END)"


def to_long(x: str) -> str:
    t = trim(x)
    d = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN {is_decimal(t)} AND {d} = floor({d}) AND abs({d}) < 9.2e18 THEN CAST({d} AS BIGINT) END)"


def to_bool(x: str) -> str:
    t = f"lower({trim(x)})"
    return f"(CASE WHEN {t} IN {in_list(BOOL_TRUE)} THEN TRUE WHEN {t} IN {in_list(BOOL_FALSE)} THEN FALSE END)"


def to_ts(x: str, do_trim: bool = True) -> str:
    t = trim(x) if do_trim else x
    zone = f"regexp_extract({t}, '{TS_RE}', 4)"
    text = (f"regexp_extract({t}, '{TS_RE}', 1) || 'T' || regexp_extract({t}, '{TS_RE}', 2) || "
            f"(CASE WHEN {zone} = '' THEN 'Z' ELSE {zone} END)")
    return f"(CASE WHEN regexp_matches({t}, '{TS_RE}') THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ)) END)"


def iso_text(ts: str) -> str:
    """Canonical UTC text of a naive UTC timestamp: fraction only when non-zero."""
    return (f"(CASE WHEN {ts} IS NULL THEN NULL WHEN microsecond({ts}) % 1000000 = 0 "
            f"THEN strftime({ts}, '%Y-%m-%dT%H:%M:%S+00:00') "
            f"ELSE strftime({ts}, '%Y-%m-%dT%H:%M:%S.%f+00:00') END)")


def clean_expr(contract: Contract, col: str, ref: str | None = None) -> str:
    """The cleaned value of one raw text column under the contract's rules."""
    ref = ref or f'"{col}"'
    logical = contract.types.get(col)
    if logical == "int":
        e = to_long(ref)
    elif logical == "float":
        e = to_double(ref)
    elif logical == "bool":
        e = to_bool(ref)
    elif logical == "datetime":
        e = to_ts(ref)
    else:
        e = trim(ref)
    if col in contract.upper:
        e = f"upper({e})"
    for bad in contract.sentinels.get(col, ()):
        e = f"NULLIF({e}, {q(bad)})"
    return e


def clean_select(contract: Contract, columns, ref_prefix: str = "") -> str:
    """SELECT list of cleaned columns."""
    return ", ".join(f'{clean_expr(contract, c, ref_prefix + chr(34) + c + chr(34))} AS "{c}"' for c in columns)


def accepted_condition(contract: Contract, alias: str = "") -> str:
    """Rows with no violation of the contract (on cleaned values)."""
    p = f"{alias}." if alias else ""
    parts = [f'{p}"{c}" IS NOT NULL' for c in contract.required]
    for c, allowed in contract.enums.items():
        parts.append(f'({p}"{c}" IS NULL OR {p}"{c}" IN {in_list(allowed)})')
    return " AND ".join(parts)


def accepted_inline(contract: Contract, prefix: str = "") -> str:
    """Acceptance of raw rows, judged on their cleaned values, as one condition."""
    def c(name):
        return f"({clean_expr(contract, name, prefix + chr(34) + name + chr(34))})"
    parts = [f"{c(n)} IS NOT NULL" for n in contract.required]
    parts += [f"({c(n)} IS NULL OR {c(n)} IN {in_list(a)})" for n, a in contract.enums.items()]
    return " AND ".join(parts)


def violations_union(contract: Contract, table: str, key: str, cleaned: bool,
                     extra: str = "") -> str:
    """One row per violation: record_key[, extra], column, error_type, message."""
    parts = []
    cols = list(contract.columns)
    base_sel = f'"{key}" AS _key' + (f", {extra}" if extra else "")
    if cleaned:
        inner = f"SELECT {base_sel}, {clean_select(contract, cols)} FROM {table}"
    else:
        inner = f"SELECT {base_sel}, " + ", ".join(f'"{c}"' for c in cols) + f" FROM {table}"
    extra_out = ", record_updated_at" if extra else ""
    for c in contract.required:
        parts.append(f"SELECT _key AS record_key{extra_out}, {q(c)} AS \"column\", 'null_required' AS error_type, "
                     f"{q(f'Required field {chr(39)}{c}{chr(39)} is null.')} AS message FROM r WHERE \"{c}\" IS NULL")
    if not cleaned:
        for c, logical in contract.types.items():
            if logical in ("int", "float"):
                parts.append(
                    f"SELECT _key{extra_out}, {q(c)}, 'type_mismatch', "
                    f"{q(f'Column {chr(39)}{c}{chr(39)} expected {logical}, got value=')} || '''' || \"{c}\" || '''' "
                    f"FROM r WHERE \"{c}\" IS NOT NULL AND NOT {is_decimal(chr(34) + c + chr(34))}")
    if contract.units:
        shown = " ".join(f"WHEN {q(t)} THEN {q('[' + ', '.join(repr(x) for x in u) + ']')}"
                         for t, u in contract.units.items())
        tc, uc = contract.unit_test_column, contract.unit_column
        conds = " OR ".join(f"(\"{tc}\" = {q(t)} AND \"{uc}\" NOT IN {in_list(u)})" for t, u in contract.units.items())
        parts.append(f"SELECT _key{extra_out}, {q(uc)}, 'invalid_unit', 'test_name=' || \"{tc}\" || "
                     f"' has invalid unit=' || \"{uc}\" || '; allowed=' || (CASE \"{tc}\" {shown} END) "
                     f"FROM r WHERE \"{uc}\" IS NOT NULL AND ({conds})")
    for c, allowed in contract.enums.items():
        shown = "[" + ", ".join(repr(x) for x in allowed) + "]"
        parts.append(f"SELECT _key{extra_out}, {q(c)}, 'invalid_enum', "
                     f"{q(f'Column {chr(39)}{c}{chr(39)} has invalid value=')} || '''' || \"{c}\" || '''' || "
                     f"{q('; allowed=' + shown)} FROM r WHERE \"{c}\" IS NOT NULL AND \"{c}\" NOT IN {in_list(allowed)}")
    return f"WITH r AS ({inner}) " + " UNION ALL ".join(parts)


def null_token_list() -> str:
    return in_list(NULL_TOKENS)


def contract_of(source_id: str) -> Contract:
    return CONTRACTS[source_id]
