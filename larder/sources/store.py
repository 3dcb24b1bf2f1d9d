"""Database and table lifecycle for the four stored tables.

Tables are parquet tables in a catalog database. Parquet cannot declare keys
or checks, so every write goes through the validation in
:mod:`larder.plans.load` first; these functions only create, drop, append and
count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schema import SPECS, TABLE_ORDER, Tables, TableSpec


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> str:
    """Create ``database`` if absent. Returns 'created' or 'exists'."""
    if spark.catalog.databaseExists(database):
        return "exists"
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    return "created"


def qualified(database: str, table: str) -> str:
    return f"{database}.{table}"


# Tables whose rows are co-located by a join key when the store is bucketed:
# claims and listings meet on listing_id in most reports.
BUCKET_KEYS = {"claims": "listing_id", "food_listings": "listing_id"}


def create_table(spark: SparkSession, database: str, spec: TableSpec, buckets: int | None = None) -> None:
    """Create one table if absent.

    With ``buckets``, claims and listings are stored bucketed by listing_id,
    so the per-listing aggregation of claims and the claims-listings join
    read co-located files and shuffle neither side.
    """
    clustered = ""
    if buckets and spec.name in BUCKET_KEYS:
        clustered = f" CLUSTERED BY ({BUCKET_KEYS[spec.name]}) INTO {int(buckets)} BUCKETS"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, spec.name)} ({spec.ddl}) USING parquet{clustered}")


def ensure_tables(spark: SparkSession, database: str, buckets: int | None = None) -> list[str]:
    """Create whichever of the four tables is missing; existing rows are kept.

    A table that only a stopped rewrite has put aside is brought back, not
    created. Returns the names of the tables created.
    """
    created = []
    for name in TABLE_ORDER:
        restore_table(spark, database, name)
        if not spark.catalog.tableExists(qualified(database, name)):
            create_table(spark, database, SPECS[name], buckets)
            created.append(name)
    return created


def reset_tables(spark: SparkSession, database: str, buckets: int | None = None) -> None:
    """Drop the four tables, children first, and recreate them empty; what stopped rewrites left goes too."""
    for name in reversed(TABLE_ORDER):
        for version in versions(database, name):
            spark.sql(f"DROP TABLE IF EXISTS {version}")
    for name in TABLE_ORDER:
        create_table(spark, database, SPECS[name], buckets)


def conform_to(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The table's columns, by name, in its order and with its types."""
    return df.select(*[F.col(c).cast(spec.struct[c].dataType).alias(c) for c in spec.names])


def bucket_count(spark: SparkSession, name: str) -> int:
    """Buckets of a stored table; 0 if it is not bucketed."""
    row = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Num Buckets'").first()
    return int(row["data_type"]) if row else 0


def append_rows(df: DataFrame, database: str, table: str, into: str | None = None) -> None:
    """Append rows to a stored table, matching columns by name.

    ``into`` names another table of the same columns to write to. Rows for a
    bucketed table are first brought together by bucket, one file for each.

    One write job: output files are committed together when the job
    succeeds, so a retried task never leaves half a batch behind.
    """
    target = qualified(database, into or table)
    rows = conform_to(df, SPECS[table])
    buckets = bucket_count(df.sparkSession, target) if table in BUCKET_KEYS else 0
    if buckets:
        rows = rows.repartition(buckets, BUCKET_KEYS[table])
    rows.write.insertInto(target)


def versions(database: str, table: str) -> tuple[str, str, str]:
    """Names of a table's live, new and old version during a rewrite."""
    return qualified(database, table), qualified(database, f"_{table}_new"), qualified(database, f"_{table}_old")


def restore_table(spark: SparkSession, database: str, table: str) -> None:
    """Bring back a table whose rewrite stopped between its renames; otherwise do nothing.

    Every job that opens the stored tables calls this first, so none finds a
    table missing or takes it for a new one.
    """
    live, _, old = versions(database, table)
    if not spark.catalog.tableExists(live) and spark.catalog.tableExists(old):
        spark.sql(f"ALTER TABLE {old} RENAME TO {live}")


def _clear_rewrite(spark: SparkSession, database: str, table: str) -> None:
    """Drop what a stopped rewrite left beside the whole table.

    The new version loses its name only when it becomes the table. So an old
    version without a new one is done with, while all three together mean that
    someone else created the table in between; nothing is dropped then.
    """
    restore_table(spark, database, table)
    live, fresh, old = versions(database, table)
    if spark.catalog.tableExists(old):
        if spark.catalog.tableExists(fresh):
            raise RuntimeError(f"{live} was created while its rows lay in {old}; put them together and drop {old} and {fresh}")
        spark.sql(f"DROP TABLE {old}")
    spark.sql(f"DROP TABLE IF EXISTS {fresh}")


def replace_rows(spark: SparkSession, database: str, table: str, rows: DataFrame) -> None:
    """Rewrite a stored table; ``rows`` may be computed from the table itself.

    The rows are written to a new table, the old table is renamed aside, the
    new one takes its name, and only then does the old one go. After a stop at
    any point every row is in a table of its own still, and the next job of any
    kind goes on with it. One rewrite of a table may run at a time.
    """
    _clear_rewrite(spark, database, table)
    live, fresh, old = versions(database, table)
    spark.sql(f"CREATE TABLE {fresh} LIKE {live}")
    append_rows(rows, database, table, into=fresh.removeprefix(f"{database}."))
    spark.sql(f"ALTER TABLE {live} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {live}")
    spark.sql(f"DROP TABLE {old}")


class CatalogStore:
    """The stored tables of a catalog database, as a load reads and extends them."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database
        for name in TABLE_ORDER:
            restore_table(spark, database, name)

    def keys(self, table: str) -> DataFrame:
        return self.spark.table(qualified(self.database, table)).select(SPECS[table].key)

    def append(self, table: str, rows: DataFrame) -> bool:
        """Append all rows; true once they are stored."""
        append_rows(rows, self.database, table)
        return True


def stored_tables(spark: SparkSession, database: str) -> Tables:
    """The four stored tables of a database, each whole even if a rewrite has stopped."""
    for name in TABLE_ORDER:
        restore_table(spark, database, name)
    return Tables.from_catalog(spark, database)


def table_counts(t: Tables) -> DataFrame:
    """``table_name, row_count`` for the four tables, every row counted.

    Each count scans no columns; the four single-row results are unioned.
    """
    parts = [
        t[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLE_ORDER
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


TABLE_COUNTS_SQL = """
SELECT 'providers' AS table_name, COUNT(*) AS row_count FROM providers
UNION ALL SELECT 'receivers', COUNT(*) FROM receivers
UNION ALL SELECT 'food_listings', COUNT(*) FROM food_listings
UNION ALL SELECT 'claims', COUNT(*) FROM claims
"""
