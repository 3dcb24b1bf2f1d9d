"""Sheet jobs that judge each row on its own: load the valid ones, or correct stored rows.

The clean load refuses a whole table for one bad row. Here a bad row stands
aside with its reasons and every other row goes on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cells import text_too_long
from larder.operators.clean import POSITION, fit_limits, text_column, typed_cells
from larder.operators.insert import first_per_key
from larder.schema import SPECS, TABLE_ORDER, Tables, TableSpec
from larder.session import materialise
from larder.sources import store


def cell_faults(spec: TableSpec) -> Column:
    """Why a converted sheet row is refused whatever is stored: ``rule:column`` texts, none for a good row."""
    faults = []
    for c in spec.columns:
        text = F.col(text_column(c.name))
        faults.append(F.when(text.isNull(), F.lit(f"missing:{c.name}")))
        if c.kind != "text":
            faults.append(F.when(text.isNotNull() & F.col(c.name).isNull(), F.lit(f"type:{c.name}")))
        if c.limit:
            faults.append(F.when(text_too_long(text, c.limit), F.lit(f"length:{c.name}")))
    if spec.min_quantity is not None:
        faults.append(F.when(F.col("quantity") < F.lit(spec.min_quantity), F.lit("check:quantity")))
    return F.array_compact(F.array(*faults))


def judged_rows(sheet: DataFrame, spec: TableSpec, stored: Tables) -> DataFrame:
    """Converted sheet rows with ``_reasons`` (empty for a valid row) and a number of their own, ``_copy``.

    A row is valid if no expected cell is missing, all cells convert and keep
    their limits, the quantity is allowed, and each reference has a stored
    parent. The result is kept in the checkpoint folder.
    """
    rows = typed_cells(sheet, spec).withColumn("_reasons", cell_faults(spec)).withColumn("_copy", F.monotonically_increasing_id())
    rows = materialise(fit_limits(rows, spec))
    if not spec.references:
        return rows
    for column, parent in spec.references.items():
        keys = stored[parent].select(F.col(SPECS[parent].key).alias(column)).withColumn("_known", F.lit(True))
        orphan = F.when(F.col(column).isNotNull() & F.col("_known").isNull(), F.lit(f"foreign_key:{column}"))
        reasons = F.array_compact(F.concat("_reasons", F.array(orphan)))
        rows = rows.join(keys, column, "left").withColumn("_reasons", reasons).drop("_known")
    return materialise(rows)


def load_valid_rows(spark: SparkSession, database: str, sheets: dict[str, DataFrame]) -> DataFrame:
    """Insert every valid sheet row with a new key, parents first, and quarantine the invalid ones.

    Returns ``table_name, _file, _row, outcome`` for each sheet row: 'rejected'
    if it is invalid (see :func:`judged_rows`; parents inserted from earlier
    sheets count), 'skipped' if its key is stored or an earlier valid row
    brings it, else 'inserted'. Rejected rows go to
    ``<database>.quarantine_<table>``, which is replaced, with their cells as
    text (NULL where missing) and ``reasons``. A second run inserts nothing.
    """
    outcomes = []
    for name in [t for t in TABLE_ORDER if t in sheets]:
        spec = SPECS[name]
        stored = store.stored_tables(spark, database)
        rows = judged_rows(sheets[name], spec, stored)
        rejected = F.size("_reasons") > 0
        candidates = first_per_key(rows.where(~rejected), spec.key, [*spec.names, "_copy"])
        inserted = materialise(candidates.join(stored[name].select(spec.key), spec.key, "left_anti"))

        cells = [F.col(text_column(c)).alias(c) for c in spec.names]
        bad = rows.where(rejected).select(*POSITION, *cells, F.col("_reasons").alias("reasons"))
        bad.write.mode("overwrite").format("parquet").saveAsTable(f"{database}.quarantine_{name}")
        store.append_rows(inserted, database, name)

        new = inserted.select("_copy", F.lit(True).alias("_new"))
        outcome = F.when(rejected, "rejected").when(F.col("_new"), "inserted").otherwise("skipped")
        outcomes.append(rows.join(new, "_copy", "left").select(F.lit(name).alias("table_name"), *POSITION, outcome.alias("outcome")))
    return reduce(DataFrame.unionByName, outcomes)


def update_from_sheets(spark: SparkSession, database: str, sheets: dict[str, DataFrame]) -> DataFrame:
    """Replace stored rows by the last valid sheet row with their key; list every changed value.

    Valid is as for :func:`judged_rows`; last is by ``_file``, then ``_row``.
    Keys that are not stored are ignored, so no row is added or lost. Returns
    ``table_name, row_key, column, old_value, new_value`` with values as text.
    Only tables with changes are rewritten, each beside its old version, which
    stays until the new one is complete (see :func:`larder.sources.store.replace_rows`).
    A second run changes nothing.
    """
    changes = []
    for name in [t for t in TABLE_ORDER if t in sheets]:
        spec = SPECS[name]
        others = [c for c in spec.names if c != spec.key]
        stored = store.stored_tables(spark, database)
        valid = judged_rows(sheets[name], spec, stored).where(F.size("_reasons") == 0)
        last = materialise(valid.groupBy(spec.key).agg(F.max(F.struct(*POSITION, *others)).alias("_last")))

        def change(column: str) -> Column:
            old, new = F.col(column), F.col(f"_last.{column}")
            values = F.struct(F.lit(column).alias("column"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))
            return F.when(~old.eqNullSafe(new), values)

        differences = stored[name].join(last, spec.key).select(
            F.lit(name).alias("table_name"), F.col(spec.key).alias("row_key"), F.inline(F.array_compact(F.array(*map(change, others))))
        )
        differences = materialise(differences)
        changes.append(differences)
        if differences.isEmpty():
            continue
        values = [F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) for c in others]
        store.replace_rows(spark, database, name, stored[name].join(last, spec.key, "left").select(spec.key, *values))
    return reduce(DataFrame.unionByName, changes)
