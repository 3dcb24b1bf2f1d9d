"""Every version of each listing, so that reports can be run as of an earlier workbook."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.clean import POSITION
from larder.plans import catalog
from larder.plans.row_loads import judged_rows
from larder.schema import SPECS, Tables

LISTINGS = SPECS["food_listings"]
VALUES = [c for c in LISTINGS.names if c != LISTINGS.key]
# Catalog reports that read listings and no claims.
LISTING_REPORTS = (
    "quantity_by_provider_type",
    "total_available",
    "top_listing_city",
    "listings_by_food_type",
    "donated_by_provider",
    "listings_by_provider_type",
    "total_quantity_available",
    "listings_by_location",
    "top_foods_by_quantity",
)


def listing_versions(t: Tables, sheet: DataFrame) -> DataFrame:
    """The versions that stored listings and then a sheet's valid rows give, in order of workbook and row.

    Valid is as for corrections from sheets (see :func:`larder.plans.row_loads.judged_rows`).
    A row that equals its listing's latest version gives no new one. Returns
    ``listing_id, version``, the listing's columns, ``from_file, from_row`` (NULL
    for stored rows) and ``until_file, until_row`` (NULL for the latest version).

    Only listings that the sheet names are sorted into versions; all others pass
    as their own first version.
    """
    stored = t.food_listings.select(LISTINGS.key, F.struct(*VALUES).alias("listing"), *[F.lit(None).cast(k).alias(c) for c, k in zip(POSITION, ("string", "long"))])
    rows = judged_rows(sheet, LISTINGS, t).where(F.size("_reasons") == 0).select(LISTINGS.key, F.struct(*VALUES).alias("listing"), *POSITION)
    named = rows.select(LISTINGS.key).distinct()
    order = Window.partitionBy(LISTINGS.key).orderBy(*[F.asc_nulls_first(c) for c in POSITION])
    events = stored.join(named, LISTINGS.key, "left_semi").unionAll(rows)
    first = F.row_number().over(order) == 1
    changes = events.withColumn("_new", first | ~F.col("listing").eqNullSafe(F.lag("listing").over(order))).where("_new")
    versions = changes.select(
        LISTINGS.key,
        F.row_number().over(order).alias("version"),
        "listing.*",
        *[F.col(c).alias(f"from{c}") for c in POSITION],
        *[F.lead(c).over(order).alias(f"until{c}") for c in POSITION],
    )
    unchanged = stored.join(named, LISTINGS.key, "left_anti").select(
        LISTINGS.key, F.lit(1).alias("version"), "listing.*", *POSITION, *POSITION
    )
    return versions.unionAll(unchanged)


def store_listing_history(t: Tables, sheet: DataFrame, table: str) -> DataFrame:
    """Write :func:`listing_versions` to ``table`` and return it as read back."""
    listing_versions(t, sheet).write.mode("overwrite").format("parquet").saveAsTable(table)
    return t.spark.table(table)


def listings_as_of(history: DataFrame, workbook: str | None) -> DataFrame:
    """The listings as they stood once ``workbook`` had been read; None means before the first one."""
    if workbook is None:
        return history.where(F.col("from_file").isNull()).select(*LISTINGS.names)
    begun = F.col("from_file").isNull() | (F.col("from_file") <= workbook)
    lasts = F.col("until_file").isNull() | (F.col("until_file") > workbook)
    return history.where(begun & lasts).select(*LISTINGS.names)


def listing_reports_as_of(spark: SparkSession, t: Tables, table: str, workbook: str | None) -> dict[str, DataFrame]:
    """The catalog's reports on listings, by name, over the listings as of a workbook."""
    state = replace(t, food_listings=listings_as_of(spark.table(table), workbook))
    return {name: catalog.run_report(state, name) for name in LISTING_REPORTS}
