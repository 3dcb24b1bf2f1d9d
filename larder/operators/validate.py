"""Violation finders: the table constraints, checked before anything is written.

Parquet tables accept any value, so the constraints a relational schema would
enforce are evaluated here as DataFrame jobs. Each finder returns one row per
violation. Row rules (type, length, required, quantity) are a projection and
an ``explode`` over the sheet, with no shuffle; key rules are one aggregation
or semi-join per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import cells_sql as q
from larder.functions.cells import is_missing, text_too_long, to_integer, too_long
from larder.operators.clean import POSITION, conform_columns, text_column, typed_cells
from larder.schema import SPECS, TABLE_ORDER, Tables, TableSpec
from larder.session import materialise

CELL_COLUMNS = ("table_name", "_file", "_row", "column")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _cell_rows(df: DataFrame, table: str, flags: list[Column]) -> DataFrame:
    """Explode per-row arrays of violated column names into one row each."""
    names = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
    return df.select(
        F.lit(table).alias("table_name"), *POSITION, F.explode(names).alias("column")
    )


def _present_sheets(sheets: dict[str, DataFrame]) -> list[str]:
    return [t for t in TABLE_ORDER if t in sheets]


def length_violations_of(df: DataFrame, spec: TableSpec) -> DataFrame:
    df = conform_columns(df, spec)
    flags = [F.when(too_long(c.name, c.limit), F.lit(c.name)) for c in spec.columns if c.limit]
    return _cell_rows(df, spec.name, flags)


def length_violations(sheets: dict[str, DataFrame]) -> DataFrame:
    """Present cells longer than their limit once trailing spaces are removed."""
    return _union([length_violations_of(sheets[t], SPECS[t]) for t in _present_sheets(sheets)])


def null_violations_of(df: DataFrame, spec: TableSpec) -> DataFrame:
    df = conform_columns(df, spec)
    flags = [F.when(is_missing(c.name), F.lit(c.name)) for c in spec.columns if c.required]
    return _cell_rows(df, spec.name, flags)


def null_violations(sheets: dict[str, DataFrame]) -> DataFrame:
    """Missing cells in required columns (every column but ``providers.address``)."""
    return _union([null_violations_of(sheets[t], SPECS[t]) for t in _present_sheets(sheets)])


def type_violations_of(df: DataFrame, spec: TableSpec) -> DataFrame:
    typed = typed_cells(df, spec)
    return typed.select(F.lit(spec.name).alias("table_name"), *POSITION, F.explode("failed").alias("column"))


def type_violations(sheets: dict[str, DataFrame]) -> DataFrame:
    """Present cells that do not convert to their column's type."""
    return _union([type_violations_of(sheets[t], SPECS[t]) for t in _present_sheets(sheets)])


def check_violations_of(df: DataFrame, spec: TableSpec) -> DataFrame:
    df = conform_columns(df, spec)
    quantity = to_integer("quantity", "int")
    bad = quantity < F.lit(spec.min_quantity)
    return df.where(bad).select(F.lit(spec.name).alias("table_name"), *POSITION, F.lit("quantity").alias("column"))


def check_violations(sheets: dict[str, DataFrame]) -> DataFrame:
    """Listing quantity below 0 and claim quantity below 1; unconvertible cells pass."""
    frames = [
        check_violations_of(sheets[t], SPECS[t])
        for t in _present_sheets(sheets)
        if SPECS[t].min_quantity is not None
    ]
    return _union(frames)


def keyed_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``_file, _row, _key``: each sheet row with its converted key."""
    df = conform_columns(df, spec)
    return df.select(*POSITION, to_integer(spec.key, "bigint").alias("_key"))


def repeated_keys(keyed: DataFrame) -> DataFrame:
    """Keys held by more than one row. Partial counts combine map-side.

    They are kept as a table of their own: Spark splits the rows of a very
    common key over several tasks only if it joins them to a plain table.
    """
    repeated = keyed.where(F.col("_key").isNotNull()).groupBy("_key").count().where(F.col("count") > 1).select("_key")
    return materialise(repeated)


def primary_key_violations_of(df: DataFrame, spec: TableSpec, stored: DataFrame) -> DataFrame:
    keyed = materialise(keyed_rows(df, spec))
    with_key = keyed.where(F.col("_key").isNotNull())
    label = F.lit(spec.name).alias("table_name")
    nulls = keyed.where(F.col("_key").isNull()).select(label, *POSITION, F.lit("null").alias("rule"))
    repeated = with_key.join(repeated_keys(keyed), "_key", "left_semi").select(
        label, *POSITION, F.lit("repeated").alias("rule")
    )
    stored_keys = stored.select(F.col(spec.key).alias("_key"))
    already = with_key.join(stored_keys, "_key", "left_semi").select(label, *POSITION, F.lit("stored").alias("rule"))
    return nulls.unionByName(repeated).unionByName(already)


def primary_key_violations(sheets: dict[str, DataFrame], stored: Tables) -> DataFrame:
    """Rows whose key is missing or unconvertible ('null'), shared ('repeated') or stored ('stored')."""
    return _union(
        [primary_key_violations_of(sheets[t], SPECS[t], stored[t]) for t in _present_sheets(sheets)]
    )


def foreign_key_violations_of(df: DataFrame, spec: TableSpec, parents: Tables) -> DataFrame:
    df = conform_columns(df, spec)
    frames = []
    for column, parent in spec.references.items():
        parent_key = SPECS[parent].key
        refs = df.select(*POSITION, to_integer(column, "bigint").alias("_ref")).where(F.col("_ref").isNotNull())
        keys = parents[parent].select(F.col(parent_key).alias("_ref"))
        frames.append(
            refs.join(keys, "_ref", "left_anti").select(
                F.lit(spec.name).alias("table_name"), *POSITION, F.lit(column).alias("column")
            )
        )
    return _union(frames)


def foreign_key_violations(sheets: dict[str, DataFrame], stored: Tables) -> DataFrame:
    """References that convert but name no stored parent row."""
    frames = [
        foreign_key_violations_of(sheets[t], SPECS[t], stored)
        for t in _present_sheets(sheets)
        if SPECS[t].references
    ]
    return _union(frames)


def _row_rule_violations(typed: DataFrame, spec: TableSpec) -> DataFrame:
    """Missing, type, length and check violations of one sheet in a single pass."""
    flags = []
    for c in spec.columns:
        text = F.col(text_column(c.name))
        if c.required:
            flags.append(F.when(text.isNull(), F.struct(F.lit(c.name).alias("column"), F.lit("missing").alias("rule"))))
        if c.kind != "text":
            flags.append(
                F.when(text.isNotNull() & F.col(c.name).isNull(), F.struct(F.lit(c.name).alias("column"), F.lit("type").alias("rule")))
            )
        if c.limit:
            flags.append(
                F.when(text_too_long(text, c.limit), F.struct(F.lit(c.name).alias("column"), F.lit("length").alias("rule")))
            )
    if spec.min_quantity is not None:
        flags.append(
            F.when(
                F.col("quantity") < F.lit(spec.min_quantity),
                F.struct(F.lit("quantity").alias("column"), F.lit("check").alias("rule")),
            )
        )
    exploded = typed.select(*POSITION, F.explode(F.array_compact(F.array(*flags))).alias("_v"))
    return exploded.select(F.lit(spec.name).alias("table_name"), *POSITION, "_v.column", "_v.rule")


def _key_violations(typed: DataFrame, spec: TableSpec, stored: Tables) -> DataFrame:
    """Repeated and stored keys, and references without a stored parent."""
    label = F.lit(spec.name).alias("table_name")
    keyed = typed.select(*POSITION, F.col(spec.key).alias("_key")).where(F.col("_key").isNotNull())
    parts = [
        keyed.join(repeated_keys(keyed), "_key", "left_semi").select(
            label, *POSITION, F.lit(spec.key).alias("column"), F.lit("key_repeated").alias("rule")
        ),
        keyed.join(stored[spec.name].select(F.col(spec.key).alias("_key")), "_key", "left_semi").select(
            label, *POSITION, F.lit(spec.key).alias("column"), F.lit("key_stored").alias("rule")
        ),
    ]
    for column, parent in spec.references.items():
        refs = typed.select(*POSITION, F.col(column).alias("_ref")).where(F.col("_ref").isNotNull())
        keys = stored[parent].select(F.col(SPECS[parent].key).alias("_ref"))
        parts.append(
            refs.join(keys, "_ref", "left_anti").select(
                label, *POSITION, F.lit(column).alias("column"), F.lit("foreign_key").alias("rule")
            )
        )
    return _union(parts)


def validate_batch(sheets: dict[str, DataFrame], stored: Tables) -> DataFrame:
    """Every violation of the sheets: ``table_name, _file, _row, column, rule``.

    Rules: 'missing', 'type', 'length', 'check', 'key_repeated', 'key_stored'
    and 'foreign_key', each as its own finder defines it. A key that is
    missing is reported as 'missing' and one that does not convert as 'type'.
    Each sheet is read and converted once, into a copy in the checkpoint
    folder that all rules read; the row rules come out of one projection and ``explode``, the key rules out of one aggregation and
    semi- or anti-join each.
    """
    parts = []
    for name in _present_sheets(sheets):
        spec = SPECS[name]
        typed = materialise(typed_cells(sheets[name], spec))
        parts.append(_row_rule_violations(typed, spec))
        parts.append(_key_violations(typed, spec, stored))
    return _union(parts)


def quarantine(sheet: DataFrame, violations: DataFrame, table: str) -> DataFrame:
    """The sheet rows of one table that have any violation, with their rules listed."""
    bad = (
        violations.where(F.col("table_name") == table)
        .groupBy(*POSITION)
        .agg(F.array_sort(F.collect_set(F.concat_ws(":", "rule", "column"))).alias("reasons"))
    )
    return sheet.join(bad, list(POSITION), "inner")


def write_validation(spark, database: str, sheets: dict[str, DataFrame], stored: Tables) -> DataFrame:
    """Write ``<database>.violations`` and one ``quarantine_<table>`` per sheet.

    The violations are written once and the quarantine tables are built from
    that written copy, so the sheets are checked a single time. Returns the
    violations table as read back.
    """
    violations_table = f"{database}.violations"
    validate_batch(sheets, stored).write.mode("overwrite").format("parquet").saveAsTable(violations_table)
    violations = spark.table(violations_table)
    for name in _present_sheets(sheets):
        rows = conform_columns(sheets[name], SPECS[name])
        quarantine(rows, violations, name).write.mode("overwrite").format("parquet").saveAsTable(
            f"{database}.quarantine_{name}"
        )
    return violations


# -------------------------------------------------------- DuckDB statements
# DuckDB statements stating what the finders above return, over the sheets
# and stored tables registered under their own names.

_RAW = {"providers": "raw_providers", "receivers": "raw_receivers", "food_listings": "raw_listings", "claims": "raw_claims"}


def _violation_sql(rule) -> str:
    parts = []
    for table in TABLE_ORDER:
        for c in SPECS[table].columns:
            cond = rule(c)
            if cond:
                parts.append(
                    f"SELECT '{table}' AS table_name, _file, _row, '{c.name}' AS column FROM {_RAW[table]} WHERE {cond}"
                )
    return " UNION ALL ".join(parts)


def _duckdb_statements() -> dict[str, str]:
    out = {
        "length": _violation_sql(lambda c: q.too_long(c.name, c.limit) if c.limit else None),
        "null": _violation_sql(lambda c: q.missing(c.name) if c.required else None),
        "check": " UNION ALL ".join(
            f"SELECT '{t}' AS table_name, _file, _row, 'quantity' AS column FROM {_RAW[t]} "
            f"WHERE {q.to_integer('quantity', 'INTEGER')} < {SPECS[t].min_quantity}"
            for t in ("food_listings", "claims")
        ),
    }
    keys = []
    for t in TABLE_ORDER:
        spec = SPECS[t]
        k = f"(SELECT _file, _row, {q.to_integer(spec.key)} AS k FROM {_RAW[t]})"
        keys.append(f"SELECT '{t}' AS table_name, _file, _row, 'null' AS rule FROM {k} WHERE k IS NULL")
        keys.append(
            f"SELECT '{t}', _file, _row, 'repeated' FROM {k} WHERE k IN "
            f"(SELECT k FROM {k} WHERE k IS NOT NULL GROUP BY k HAVING COUNT(*) > 1)"
        )
        keys.append(f"SELECT '{t}', _file, _row, 'stored' FROM {k} WHERE k IN (SELECT {spec.key} FROM {t})")
    out["keys"] = " UNION ALL ".join(keys)
    refs = []
    for t in TABLE_ORDER:
        for column, parent in SPECS[t].references.items():
            ref = q.to_integer(column)
            refs.append(
                f"SELECT '{t}' AS table_name, _file, _row, '{column}' AS column FROM {_RAW[t]} "
                f"WHERE {ref} IS NOT NULL AND {ref} NOT IN (SELECT {SPECS[parent].key} FROM {parent} "
                f"WHERE {SPECS[parent].key} IS NOT NULL)"
            )
    out["refs"] = " UNION ALL ".join(refs)
    return out


_SQL = _duckdb_statements()
LENGTH_VIOLATIONS_SQL = _SQL["length"]
NULL_VIOLATIONS_SQL = _SQL["null"]
CHECK_VIOLATIONS_SQL = _SQL["check"]
PRIMARY_KEY_VIOLATIONS_SQL = _SQL["keys"]
FOREIGN_KEY_VIOLATIONS_SQL = _SQL["refs"]
