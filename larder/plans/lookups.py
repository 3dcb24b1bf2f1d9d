"""Option lists, the donation filter and the contact search.

Values are never pasted into SQL text: filters are column expressions, so a
value with an apostrophe is ordinary text, and equality filters reach the
parquet scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.ordering import contains_pattern
from larder.schema import Tables


def provider_cities(t: Tables) -> DataFrame:
    """Distinct provider city values, the choices for the city report."""
    return t.providers.select("city").distinct()


def listing_locations(t: Tables) -> DataFrame:
    """Distinct listing locations, the choices for the donation filter."""
    return t.food_listings.select("location").distinct()


def provider_names(t: Tables) -> DataFrame:
    """Distinct provider names, including providers with no listing."""
    return t.providers.select("name").distinct()


def food_types(t: Tables) -> DataFrame:
    """Distinct food types among listings."""
    return t.food_listings.select("food_type").distinct()


def filter_donations(
    t: Tables,
    location: str | None = None,
    provider: str | None = None,
    food_type: str | None = None,
) -> DataFrame:
    """Listings with their provider's name under up to three exact filters.

    ``None`` means no filter on that column; given filters combine with AND.
    The location and food-type filters are applied to the listings scan and
    the provider filter to the providers scan, before the join.
    """
    listings = t.food_listings.select(
        "food_name", "quantity", "expiry_date", "location", "food_type", "provider_id"
    )
    if location is not None:
        listings = listings.where(F.col("location") == F.lit(location))
    if food_type is not None:
        listings = listings.where(F.col("food_type") == F.lit(food_type))
    providers = t.providers.select("provider_id", F.col("name").alias("provider"))
    if provider is not None:
        providers = providers.where(F.col("provider") == F.lit(provider))
    return listings.join(providers, "provider_id").select(
        "food_name", "quantity", "expiry_date", "location", "food_type", "provider"
    )


def search_contacts(t: Tables, role: str = "provider", text: str = "chennai") -> DataFrame:
    """Providers or receivers whose city contains ``text``, ignoring case.

    ``%`` and ``_`` in the text are wildcards. Empty text returns every row,
    NULL cities included; otherwise a NULL city never matches.
    """
    tables = {"provider": t.providers, "receiver": t.receivers}
    if role not in tables:
        raise ValueError(f"role must be 'provider' or 'receiver', not {role!r}")
    df = tables[role]
    if text:
        df = df.where(F.col("city").ilike(contains_pattern(text)))
    return df.select("name", "city", "contact")
