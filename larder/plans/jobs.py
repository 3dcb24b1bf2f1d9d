"""Runnable jobs: each reads the tables under a folder and returns a DataFrame.

Every function here takes ``(spark, path)``, where ``path`` holds one
``<table>.parquet`` per stored table and raw sheet, so a scheduler can run
any report or check by name. Jobs that write (validation tables, report
tables, the relational round trip) put their output in a new location under
the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.operators import clean, insert, validate
from larder.plans import catalog, food_use, insights, listing_history, lookups, receiver_trends, reports, scorecards, spellings
from larder.schema import SPECS, Tables, read_sheets, read_table
from larder.session import scratch_path
from larder.sources import jdbc, store


def over_tables(report: Callable[..., DataFrame], *args) -> Callable[[SparkSession, str], DataFrame]:
    """The job that applies a function of the stored tables to those under a folder."""

    def job(spark: SparkSession, path: str) -> DataFrame:
        return report(Tables.read(spark, path), *args)

    return job


# ------------------------------------------------------------- reports

city_coverage = over_tables(reports.city_coverage)
quantity_by_provider_type = over_tables(reports.quantity_by_provider_type)
providers_in_city = over_tables(reports.providers_in_city, "Chennai")
claimed_quantity_by_receiver = over_tables(reports.claimed_quantity_by_receiver)
total_available = over_tables(reports.total_available)
top_listing_city = over_tables(reports.top_listing_city)
listings_by_food_type = over_tables(reports.listings_by_food_type)
claims_by_food_type = over_tables(reports.claims_by_food_type)
top_provider_by_claims = over_tables(reports.top_provider_by_claims)
claims_by_status = over_tables(reports.claims_by_status)
avg_claimed_by_receiver = over_tables(reports.avg_claimed_by_receiver)
top_meal_type_by_quantity = over_tables(reports.top_meal_type_by_quantity)
donated_by_provider = over_tables(reports.donated_by_provider)
claims_by_provider = over_tables(reports.claims_by_provider)
claimed_quantity_by_food_type = over_tables(reports.claimed_quantity_by_food_type)
city_coverage_sorted = over_tables(reports.city_coverage_sorted)
listings_by_provider_type = over_tables(reports.listings_by_provider_type)
provider_contacts = over_tables(reports.provider_contacts, "Chennai")
claims_by_receiver = over_tables(reports.claims_by_receiver)
total_quantity_available = over_tables(reports.total_quantity_available)
listings_by_location = over_tables(reports.listings_by_location)
claims_by_food_name = over_tables(reports.claims_by_food_name)
completed_claims_by_provider = over_tables(reports.completed_claims_by_provider)
claim_status_share = over_tables(reports.claim_status_share)
avg_listing_quantity_by_receiver = over_tables(reports.avg_listing_quantity_by_receiver)
claims_by_meal_type = over_tables(reports.claims_by_meal_type)
receivers_by_city = over_tables(reports.receivers_by_city)
top_foods_by_quantity = over_tables(reports.top_foods_by_quantity, 5)
common_food_types = over_tables(reports.common_food_types)
total_donated_per_provider = over_tables(reports.total_donated_per_provider)
chart_city_listings = over_tables(reports.chart_city_listings)
chart_food_types = over_tables(reports.chart_food_types)
chart_claim_status = over_tables(reports.chart_claim_status)
provider_scorecard = over_tables(scorecards.provider_scorecard)
receiver_scorecard = over_tables(scorecards.receiver_scorecard)
city_coverage_approx = over_tables(scorecards.city_coverage_approx)
run_report = over_tables(catalog.run_report, "claims_by_meal_type")


def run_sql(spark, path):
    """A parameterised SQL report over the four tables, values bound not pasted."""
    return catalog.run_sql(
        Tables.read(spark, path), catalog.COMPLETED_BY_RECEIVER_TYPE_SQL, catalog.COMPLETED_BY_RECEIVER_TYPE_ARGS
    )


def refresh_report_tables(spark, path):
    """Write every catalog report to a new database; returns rows written per report."""
    database = _new_database(spark, "reports")
    return catalog.refresh_report_tables(Tables.read(spark, path), database)


table_counts = over_tables(store.table_counts)


# ------------------------------------------------------------- lookups

provider_cities = over_tables(lookups.provider_cities)
listing_locations = over_tables(lookups.listing_locations)
provider_names = over_tables(lookups.provider_names)
food_types = over_tables(lookups.food_types)
filter_donations = over_tables(lookups.filter_donations)
search_contacts = over_tables(lookups.search_contacts, "provider", "chennai")


# ------------------------------------------------------- sheet cleaning


def conform_columns(spark, path):
    return clean.conform_columns(read_table(spark, path, "raw_claims"), SPECS["claims"])


def missing_columns(spark, path):
    return clean.missing_columns(spark, read_sheets(spark, path))


def drop_incomplete(spark, path):
    return clean.drop_incomplete(read_table(spark, path, "raw_providers"), SPECS["providers"])


def drop_duplicate_rows(spark, path):
    return clean.drop_duplicate_rows(read_table(spark, path, "raw_claims"), SPECS["claims"])


def parse_expiry_date(spark, path):
    return clean.parse_expiry_date(read_table(spark, path, "raw_listings"))


def parse_claim_timestamp(spark, path):
    return clean.parse_claim_timestamp(read_table(spark, path, "raw_claims"))


def coerce_types(spark, path):
    return clean.coerce_types(read_table(spark, path, "raw_claims"), SPECS["claims"])


def insert_ignore(spark, path):
    return insert.insert_ignore(
        read_table(spark, path, "claims"), read_table(spark, path, "raw_claims"), SPECS["claims"]
    )


# ------------------------------------------------------------ validation


def length_violations(spark, path):
    return validate.length_violations(read_sheets(spark, path))


def null_violations(spark, path):
    return validate.null_violations(read_sheets(spark, path))


def check_violations(spark, path):
    return validate.check_violations(read_sheets(spark, path))


def primary_key_violations(spark, path):
    return validate.primary_key_violations(read_sheets(spark, path), Tables.read(spark, path))


def foreign_key_violations(spark, path):
    return validate.foreign_key_violations(read_sheets(spark, path), Tables.read(spark, path))


def validate_batch(spark, path):
    """Write the violations and quarantine tables to a new database; return the violations."""
    database = _new_database(spark, "validation")
    return validate.write_validation(spark, database, read_sheets(spark, path), Tables.read(spark, path))


# --------------------------------------------------------- relational I/O


def jdbc_round_trip(spark, path):
    """Append claims to an embedded in-memory database and read them back by key ranges."""
    url = jdbc.embedded_url(f"claims_{uuid.uuid4().hex[:12]}")
    return jdbc.round_trip(read_table(spark, path, "claims"), url, "claims", SPECS["claims"])


def _new_database(spark: SparkSession, name: str) -> str:
    location = scratch_path(spark, name)
    database = f"larder_{name}_{location.rsplit('-', 1)[-1]}"
    store.ensure_database(spark, database, location)
    return database


# ------------------------------------------------------------ insights

claim_fill_rate = over_tables(insights.claim_fill_rate)
monthly_claims_by_receiver_type = over_tables(insights.monthly_claims_by_receiver_type)
expiring_unclaimed = over_tables(insights.expiring_unclaimed)
city_flows = over_tables(insights.city_flows)


# ---------------------------------------------------------- food use

claim_allocation = over_tables(food_use.claim_allocation)
food_waste = over_tables(food_use.food_waste)
suggest_receivers = over_tables(food_use.suggest_receivers)
quantity_totals = over_tables(food_use.quantity_totals)
similar_parties = over_tables(spellings.similar_parties)
returning_receivers = over_tables(receiver_trends.returning_receivers)


def quantity_percentiles(spark, path):
    """Summarise the listings into a table of a new database, and take the percentiles from it."""
    table = store.qualified(_new_database(spark, "summaries"), "quantity_summaries")
    receiver_trends.store_quantity_summaries(Tables.read(spark, path), table)
    return receiver_trends.quantity_percentiles(spark, table)


def listing_versions(spark, path):
    """Write every version of each listing to a table of a new database; return the versions."""
    table = store.qualified(_new_database(spark, "history"), "listing_history")
    return listing_history.store_listing_history(Tables.read(spark, path), read_table(spark, path, "raw_listings"), table)
