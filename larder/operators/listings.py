"""Bulk listing maintenance: add requested listings, delete listings by key.

Both take a DataFrame of requests. Each request succeeds or fails on its own
and yields one outcome row. The pure functions return the outcomes and the
rows to write; :func:`apply_additions` and :func:`apply_deletions` perform
the writes against a catalog database.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.clean import fit_limits
from larder.session import materialise
from larder.sources import store
from larder.schema import SPECS, Tables

# The choices the listing entry form offers.
FOOD_TYPES = ("Vegetarian", "Non-Vegetarian", "Vegan")
MEAL_TYPES = ("Breakfast", "Lunch", "Dinner", "Snacks")


@dataclass
class Change:
    """Outcome rows of a bulk change, and the rows it writes."""

    outcomes: DataFrame
    rows: DataFrame


def add_listings(t: Tables, requests: DataFrame) -> Change:
    """Validate requested listings, look up provider types and assign new keys.

    A request is inserted when quantity >= 1, provider_id >= 1 names a stored
    provider with a type, food and meal types are among the form's choices,
    and food_name (at most 100 characters), expiry_date and location (at
    most 50) are given. Blanks at the end do not count; those beyond a limit are
    cut when stored. ``provider_type`` is copied from the provider.

    New keys lie above the stored maximum: ``max + (request_id - first
    request_id) + 1``. They are distinct, never collide with stored keys and
    need no global numbering step, so no task sees all requests; a rejected
    request leaves its key unused.

    Returns outcomes ``request_id, status, listing_id, provider_type`` and the
    new listing rows.
    """
    provider_types = (
        t.providers.where(F.col("type").isNotNull())
        .groupBy("provider_id")
        .agg(F.min("type").alias("_provider_type"))
    )
    joined = requests.join(provider_types, "provider_id", "left")
    valid = (
        (F.col("quantity") >= 1)
        & (F.col("provider_id") >= 1)
        & F.col("_provider_type").isNotNull()
        & F.col("food_type").isin(*FOOD_TYPES)
        & F.col("meal_type").isin(*MEAL_TYPES)
        & F.col("food_name").isNotNull()
        & (F.length(F.rtrim("food_name")) <= 100)
        & F.col("expiry_date").isNotNull()
        & F.col("location").isNotNull()
        & (F.length(F.rtrim("location")) <= 50)
    )
    max_key = t.food_listings.select(F.coalesce(F.max("listing_id"), F.lit(0))).scalar()
    first_request = requests.select(F.min("request_id")).scalar()
    ok = F.coalesce(valid, F.lit(False))
    decided = joined.select(
        "*",
        F.when(ok, max_key + (F.col("request_id") - first_request) + 1).alias("listing_id"),
        F.when(ok, F.lit("inserted")).otherwise(F.lit("rejected")).alias("status"),
    )
    outcomes = decided.select(
        "request_id",
        "status",
        "listing_id",
        F.when(ok, F.col("_provider_type")).alias("provider_type"),
    )
    rows = decided.where(F.col("status") == "inserted").select(
        "listing_id",
        "food_name",
        "quantity",
        "expiry_date",
        "provider_id",
        F.col("_provider_type").alias("provider_type"),
        "location",
        "food_type",
        "meal_type",
    )
    return Change(outcomes, fit_limits(rows, SPECS["food_listings"]))


def apply_additions(spark: SparkSession, database: str, requests: DataFrame) -> DataFrame:
    """Add requested listings to ``database.food_listings``; returns the outcomes.

    The decisions are materialised before the append, so the keys written
    and the keys reported are the same even if a task is retried.
    """
    t = store.stored_tables(spark, database)
    change = add_listings(t, requests)
    outcomes, rows = materialise(change.outcomes), materialise(change.rows)
    store.append_rows(rows, database, "food_listings")
    return outcomes


def delete_listings(t: Tables, removals: DataFrame) -> Change:
    """Outcomes per distinct requested key, and the listings that remain.

    'not_found' when no listing has the key, 'blocked' when any claim refers
    to it (deleting would orphan the claim), 'deleted' otherwise. Claims are
    first reduced to the requested keys they mention (a semi-join against the
    requests, then a map-side distinct), so a popular listing never fans out.
    """
    requested = removals.select("listing_id").distinct()
    found = t.food_listings.select("listing_id").join(requested, "listing_id", "left_semi").distinct()
    claimed = t.claims.select("listing_id").join(requested, "listing_id", "left_semi").distinct()
    outcomes = (
        requested.join(found.withColumn("_found", F.lit(True)), "listing_id", "left")
        .join(claimed.withColumn("_claimed", F.lit(True)), "listing_id", "left")
        .select(
            "listing_id",
            F.when(F.col("_found").isNull(), F.lit("not_found"))
            .when(F.col("_claimed"), F.lit("blocked"))
            .otherwise(F.lit("deleted"))
            .alias("outcome"),
        )
    )
    deleted = outcomes.where(F.col("outcome") == "deleted").select("listing_id")
    survivors = t.food_listings.join(deleted, "listing_id", "left_anti").select(*SPECS["food_listings"].names)
    return Change(outcomes, survivors)


def apply_deletions(spark: SparkSession, database: str, removals: DataFrame) -> DataFrame:
    """Delete listings from ``database.food_listings``; returns the outcomes.

    Parquet tables cannot delete rows in place, so the survivors are written to
    a new table that then takes the old one's name. Stopped at any point, the
    listings are still whole for the next job.
    """
    change = delete_listings(store.stored_tables(spark, database), removals)
    outcomes = materialise(change.outcomes)
    store.replace_rows(spark, database, "food_listings", change.rows)
    return outcomes
