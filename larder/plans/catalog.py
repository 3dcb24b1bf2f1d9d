"""Report catalog: run a report by name, refresh report tables, run SQL.

The catalog maps each report's name to its DataFrame function. Reports that
take a parameter (a city, a result size) run with their defaults unless the
caller passes keyword arguments.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.plans import reports
from larder.plans.claim_totals import claim_reports, claim_totals
from larder.schema import TABLE_ORDER, Tables
from larder.session import materialise

REPORTS: dict[str, Callable[..., DataFrame]] = {
    # first catalog
    "city_coverage": reports.city_coverage,
    "quantity_by_provider_type": reports.quantity_by_provider_type,
    "providers_in_city": reports.providers_in_city,
    "claimed_quantity_by_receiver": reports.claimed_quantity_by_receiver,
    "total_available": reports.total_available,
    "top_listing_city": reports.top_listing_city,
    "listings_by_food_type": reports.listings_by_food_type,
    "claims_by_food_type": reports.claims_by_food_type,
    "top_provider_by_claims": reports.top_provider_by_claims,
    "claims_by_status": reports.claims_by_status,
    "avg_claimed_by_receiver": reports.avg_claimed_by_receiver,
    "top_meal_type_by_quantity": reports.top_meal_type_by_quantity,
    "donated_by_provider": reports.donated_by_provider,
    "claims_by_provider": reports.claims_by_provider,
    "claimed_quantity_by_food_type": reports.claimed_quantity_by_food_type,
    # second catalog
    "city_coverage_sorted": reports.city_coverage_sorted,
    "listings_by_provider_type": reports.listings_by_provider_type,
    "provider_contacts": reports.provider_contacts,
    "claims_by_receiver": reports.claims_by_receiver,
    "total_quantity_available": reports.total_quantity_available,
    "listings_by_location": reports.listings_by_location,
    "claims_by_food_name": reports.claims_by_food_name,
    "completed_claims_by_provider": reports.completed_claims_by_provider,
    "claim_status_share": reports.claim_status_share,
    "avg_listing_quantity_by_receiver": reports.avg_listing_quantity_by_receiver,
    "claims_by_meal_type": reports.claims_by_meal_type,
    "receivers_by_city": reports.receivers_by_city,
    "top_foods_by_quantity": reports.top_foods_by_quantity,
}

# Further names under which the second catalog and the charts show a report.
ALIASES: dict[str, Callable[..., DataFrame]] = {
    "common_food_types": reports.common_food_types,
    "total_donated_per_provider": reports.total_donated_per_provider,
    "chart_city_listings": reports.chart_city_listings,
    "chart_food_types": reports.chart_food_types,
    "chart_claim_status": reports.chart_claim_status,
}


def run_report(t: Tables, name: str, **params) -> DataFrame:
    """The report called ``name`` from either catalog, with optional parameters."""
    fn = REPORTS.get(name) or ALIASES.get(name)
    if fn is None:
        raise KeyError(f"no report named {name!r}")
    return fn(t, **params)


REFRESH_SCHEMA = T.StructType(
    [T.StructField("report_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def report_table(database: str, name: str) -> str:
    return f"{database}.report_{name}"


def _all_reports(t: Tables, params: Mapping[str, dict]) -> dict[str, DataFrame]:
    """Every catalog report by name. Claims are read once, into totals from which all reports on claims follow."""
    on_claims = claim_reports(materialise(claim_totals(t.claims, t)))
    return {name: on_claims[name] if name in on_claims else fn(t, **params.get(name, {})) for name, fn in REPORTS.items()}


def refresh_report_tables(
    t: Tables, database: str, params: Mapping[str, dict] | None = None, parallel: int = 4
) -> DataFrame:
    """Write every catalog report as its own table, replacing earlier contents.

    Each report is one Spark job writing ``<database>.report_<name>``; up to
    ``parallel`` of them run at once from driver threads, so small reports
    fill the cluster while large ones run. The row count is read back from
    the written table, so it is what was stored. Returns ``report_name,
    row_count``, one row per report, in catalog order.
    """
    spark = t.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def refresh(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, report = item
        table = report_table(database, name)
        report.write.mode("overwrite").format("parquet").saveAsTable(table)
        return name, spark.table(table).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(refresh, _all_reports(t, params or {}).items()))
    return spark.createDataFrame(counts, REFRESH_SCHEMA)


def report_figures(t: Tables, params: Mapping[str, dict] | None = None) -> DataFrame:
    """The figures of every catalog report in one table: ``report_name, label, measure, value``.

    One row per report, result row and numeric column. ``label`` is the row's
    group value, NULL for the NULL group and for grand totals. A report without
    numbers gives one row per distinct name, with the number of its rows as
    measure 'rows'. Each table is read once, into a copy in the checkpoint
    folder, as a database would otherwise send it again for every report.
    """
    t = Tables(**{name: materialise(t[name]) for name in TABLE_ORDER})
    return figures_of(_all_reports(t, params or {}))


def figures_of(reports: Mapping[str, DataFrame]) -> DataFrame:
    """The figures of some reports in one table, as :func:`report_figures` lays them out."""
    parts = []
    for name, report in reports.items():
        numbers = [f.name for f in report.schema if isinstance(f.dataType, T.NumericType)]
        if not numbers:
            report = report.groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
            numbers = ["rows"]
        groups = [F.col(c) for c in report.columns if c not in numbers] or [F.lit(None).cast("string")]
        figures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
        parts.append(report.select(F.lit(name).alias("report_name"), groups[0].alias("label"), F.inline(figures)))
    return reduce(DataFrame.unionByName, parts)


def register_views(t: Tables) -> None:
    """Expose the four tables to SQL under their own names, for this session."""
    for name in TABLE_ORDER:
        t[name].createOrReplaceTempView(name)


def run_sql(t: Tables, sql: str, args: Mapping | list | None = None) -> DataFrame:
    """Run caller SQL over the four tables with bound parameters.

    Parameters bind by name (``:min_quantity``) for a mapping or by position
    (``?``) for a list, so values are never pasted into the text.
    """
    register_views(t)
    return t.spark.sql(sql, args=args)


# A parameterised report written in SQL: completed claims per receiver type
# at or above a minimum claim quantity.
COMPLETED_BY_RECEIVER_TYPE_SQL = """
SELECT r.type, COUNT(*) AS claims, SUM(c.quantity) AS quantity
FROM claims c JOIN receivers r ON c.receiver_id = r.receiver_id
WHERE c.status = :status AND c.quantity >= :min_quantity
GROUP BY r.type
"""
COMPLETED_BY_RECEIVER_TYPE_ARGS = {"status": "Completed", "min_quantity": 1}
