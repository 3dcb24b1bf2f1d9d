"""The cell rules of :mod:`larder.functions.cells` as DuckDB SQL text.

These build DuckDB statements that the tests run against the same tables,
so the Spark expressions and an independent engine must agree.
"""

from __future__ import annotations

from larder.functions.cells import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_ISO = r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:(?: ([0-9]{1,2})|T([0-9]{2})):([0-9]{2})(?::([0-9]{2}))?)?"
_US = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?"


def missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def present(c: str) -> str:
    return f"(CASE WHEN {missing(c)} THEN NULL ELSE {c} END)"


def to_integer(c: str, type_name: str = "BIGINT") -> str:
    s = f"trim({present(c)})"
    whole = f"coalesce(nullif(ltrim(regexp_extract({s}, '^[+-]?([0-9]*)', 1), '0'), ''), '0')"
    up = f"(CASE WHEN regexp_extract({s}, '\\.([0-9])', 1) >= '5' THEN 1 ELSE 0 END)"
    sign = f"(CASE WHEN starts_with({s}, '-') THEN -1 ELSE 1 END)"
    value = f"({sign} * (TRY_CAST({whole} AS HUGEINT) + {up}))"
    return f"(CASE WHEN regexp_full_match({s}, '{_DECIMAL}') THEN TRY_CAST({value} AS {type_name}) END)"


def _stamp(y: str, mo: str, d: str, h: str, mi: str, sec: str) -> str:
    def n(x: str) -> str:
        return f"coalesce(TRY_CAST(nullif({x}, '') AS INTEGER), 0)"

    text = (
        f"printf('%04d-%02d-%02d %02d:%02d:%02d', CAST({y} AS INTEGER), CAST({mo} AS INTEGER), "
        f"CAST({d} AS INTEGER), {n(h)}, {n(mi)}, {n(sec)})"
    )
    ok = f"({n(h)} < 24 AND {n(mi)} < 60 AND {n(sec)} < 60)"
    return f"(CASE WHEN {ok} THEN TRY_CAST({text} AS TIMESTAMP) END)"


def to_timestamp(c: str) -> str:
    s = f"trim({present(c)})"

    def g(pattern: str, i: int) -> str:
        return f"regexp_extract({s}, '^{pattern}$', {i})"

    iso = _stamp(g(_ISO, 1), g(_ISO, 2), g(_ISO, 3), f"({g(_ISO, 4)} || {g(_ISO, 5)})", g(_ISO, 6), g(_ISO, 7))
    us = _stamp(g(_US, 3), g(_US, 1), g(_US, 2), g(_US, 4), g(_US, 5), g(_US, 6))
    return (
        f"(CASE WHEN regexp_full_match({s}, '{_ISO}') THEN {iso} "
        f"WHEN regexp_full_match({s}, '{_US}') THEN {us} END)"
    )


def to_date(c: str) -> str:
    return f"CAST({to_timestamp(c)} AS DATE)"


def convert(c: str, kind: str) -> str:
    if kind == "id":
        return to_integer(c, "BIGINT")
    if kind == "int":
        return to_integer(c, "INTEGER")
    if kind == "date":
        return to_date(c)
    if kind == "timestamp":
        return to_timestamp(c)
    return present(c)


def too_long(c: str, limit: int) -> str:
    return f"(NOT {missing(c)} AND length(rtrim({c})) > {limit})"
