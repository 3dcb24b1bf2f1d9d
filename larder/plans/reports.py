"""The two report catalogs over providers, receivers, listings and claims.

Reports group by name or type, not by id, so providers or receivers that share
a name merge into one row, and inner joins leave out parties with no activity.
Sums skip NULL quantities and are NULL when nothing remains; ranked reports
sort the measure descending with NULL first and break ties by the group value.

Plan shape. Claims are by far the largest table and both listings and
receivers are skewed (chains list much more, one receiver network makes about
a tenth of all claims). So every report that joins claims first aggregates
them by the join key: the partial aggregate runs map-side, a hot key costs one
row per task, and the join that follows sees at most one row per listing or
receiver. The dimension is joined to that small result, then the final
aggregation by name runs over the joined partial results. No join is hinted:
adaptive execution broadcasts a side only once its measured size is below the
threshold and falls back to a sort-merge join, splitting skewed partitions,
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.ordering import top
from larder.schema import Tables


def _n():
    """COUNT(*)."""
    return F.count(F.lit(1))


def _sum_by(df: DataFrame, key: str, measure: str, alias: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum(measure).alias(alias))


def claims_per_listing(t: Tables, completed_only: bool = False) -> DataFrame:
    """``listing_id, n, q``: claim count and summed claim quantity per listing."""
    c = t.claims
    if completed_only:
        c = c.where(F.col("status") == "Completed")
    return c.groupBy("listing_id").agg(F.count("claim_id").alias("n"), F.sum("quantity").alias("q"))


def claims_per_provider(t: Tables, completed_only: bool = False) -> DataFrame:
    """``provider_id, n``: claims on each provider's listings, via per-listing partials."""
    per_listing = claims_per_listing(t, completed_only)
    joined = per_listing.join(t.food_listings.select("listing_id", "provider_id"), "listing_id")
    return _sum_by(joined, "provider_id", "n", "n")


def _by_provider_name(per_provider: DataFrame, t: Tables, measure: str, alias: str) -> DataFrame:
    joined = per_provider.join(t.providers.select("provider_id", "name"), "provider_id")
    return _sum_by(joined, "name", measure, alias)


def _by_listing_attr(t: Tables, attr: str, measure: str, alias: str) -> DataFrame:
    joined = claims_per_listing(t).join(t.food_listings.select("listing_id", attr), "listing_id")
    return _sum_by(joined, attr, measure, alias)


def _by_receiver_name(t: Tables, measure_exprs: dict) -> DataFrame:
    per_receiver = t.claims.groupBy("receiver_id").agg(*[e.alias(k) for k, e in measure_exprs.items()])
    return per_receiver.join(t.receivers.select("receiver_id", "name"), "receiver_id")


# ---------------------------------------------------------------- catalog A


def city_coverage(t: Tables) -> DataFrame:
    """Distinct providers and receivers per city value, 0 for an absent side.

    Written as a union of the two sides rather than a full outer join on
    city: the join would pair every provider with every receiver of a city
    and grow quadratically. Each side counts distinct ids per city (the
    distinct step shuffles on city and id, so a crowded city is spread out),
    then the two small per-city results merge. NULL cities form one group.
    """
    p = t.providers.groupBy("city").agg(
        F.count_distinct("provider_id").alias("total_providers"), F.lit(0).cast("bigint").alias("total_receivers")
    )
    r = t.receivers.groupBy("city").agg(
        F.lit(0).cast("bigint").alias("total_providers"), F.count_distinct("receiver_id").alias("total_receivers")
    )
    return (
        p.unionByName(r)
        .groupBy("city")
        .agg(F.sum("total_providers").alias("total_providers"), F.sum("total_receivers").alias("total_receivers"))
    )


def quantity_by_provider_type(t: Tables) -> DataFrame:
    """Listed quantity per provider type (the provider's own type), largest first."""
    per_provider = _sum_by(t.food_listings, "provider_id", "quantity", "q")
    joined = per_provider.join(t.providers.select("provider_id", F.col("type").alias("provider_type")), "provider_id")
    return _sum_by(joined, "provider_type", "q", "total_food_provided").orderBy(
        *top("total_food_provided", "provider_type")
    )


def providers_in_city(t: Tables, city: str = "Chennai") -> DataFrame:
    """Providers whose city equals ``city`` exactly; the filter reaches the scan."""
    return t.providers.where(F.col("city") == F.lit(city)).select("name", "type", "address", "contact")


def claimed_quantity_by_receiver(t: Tables) -> DataFrame:
    """Summed claim quantity per receiver name, largest first."""
    joined = _by_receiver_name(t, {"q": F.sum("quantity")})
    return _sum_by(joined, "name", "q", "total_claimed").orderBy(*top("total_claimed", "name"))


def total_available(t: Tables) -> DataFrame:
    """One row: the sum of listed quantity over every listing."""
    return t.food_listings.agg(F.sum("quantity").alias("total_available"))


def top_listing_city(t: Tables) -> DataFrame:
    """The one location with the most listings."""
    counts = t.food_listings.groupBy(F.col("location").alias("city")).agg(_n().alias("total_listings"))
    return counts.orderBy(*top("total_listings", "city")).limit(1)


def listings_by_food_type(t: Tables) -> DataFrame:
    """Listings per food type, most common first."""
    return t.food_listings.groupBy("food_type").agg(_n().alias("count")).orderBy(*top("count", "food_type"))


def claims_by_food_type(t: Tables) -> DataFrame:
    """Claims per food type of the claimed listing, unordered."""
    return _by_listing_attr(t, "food_type", "n", "total_claims")


def claims_by_provider(t: Tables) -> DataFrame:
    """Claims of any status on each provider name's listings, unordered."""
    return _by_provider_name(claims_per_provider(t), t, "n", "total_claims")


def top_provider_by_claims(t: Tables) -> DataFrame:
    """The one provider name whose listings drew the most claims, any status."""
    return claims_by_provider(t).orderBy(*top("total_claims", "name")).limit(1)


def claims_by_status(t: Tables) -> DataFrame:
    """Claims per exact status value, unordered; also the status chart data."""
    return t.claims.groupBy("status").agg(_n().alias("count"))


def avg_claimed_by_receiver(t: Tables) -> DataFrame:
    """Mean claim quantity per receiver name, unordered.

    Carried as an exact integer sum and a count per receiver, divided once
    per name, so merging receivers of one name loses no precision.
    """
    joined = _by_receiver_name(t, {"s": F.sum("quantity"), "k": F.count("quantity")})
    return joined.groupBy("name").agg(
        F.try_divide(F.sum("s").cast("double"), F.sum("k")).alias("avg_claimed")
    )


def top_meal_type_by_quantity(t: Tables) -> DataFrame:
    """The one meal type with the most claimed quantity; an all-NULL total ranks first."""
    totals = _by_listing_attr(t, "meal_type", "q", "total")
    return totals.orderBy(*top("total", "meal_type")).limit(1)


def donated_by_provider(t: Tables) -> DataFrame:
    """Listed quantity per provider name, largest first."""
    per_provider = _sum_by(t.food_listings, "provider_id", "quantity", "q")
    return _by_provider_name(per_provider, t, "q", "total_donated").orderBy(*top("total_donated", "name"))


def claimed_quantity_by_food_type(t: Tables) -> DataFrame:
    """Summed claim quantity per food type, largest first."""
    totals = _by_listing_attr(t, "food_type", "q", "total_claimed")
    return totals.orderBy(*top("total_claimed", "food_type"))


# ---------------------------------------------------------------- catalog B


def city_coverage_sorted(t: Tables) -> DataFrame:
    """:func:`city_coverage` ordered by city, NULL last."""
    return city_coverage(t).orderBy(F.asc_nulls_last("city"))


def listings_by_provider_type(t: Tables) -> DataFrame:
    """Number of listings per provider type, most first."""
    per_provider = t.food_listings.groupBy("provider_id").agg(_n().alias("n"))
    joined = per_provider.join(t.providers.select("provider_id", "type"), "provider_id")
    return _sum_by(joined, "type", "n", "food_count").orderBy(*top("food_count", "type"))


def provider_contacts(t: Tables, city: str = "Chennai") -> DataFrame:
    """Providers whose whole city value equals ``city`` ignoring letter case."""
    return t.providers.where(F.lower(F.col("city")) == F.lower(F.lit(city))).select("name", "contact", "city")


def claims_by_receiver(t: Tables) -> DataFrame:
    """Number of claims per receiver name, most first."""
    joined = _by_receiver_name(t, {"n": _n()})
    return _sum_by(joined, "name", "n", "claim_count").orderBy(*top("claim_count", "name"))


def total_quantity_available(t: Tables) -> DataFrame:
    """:func:`total_available` under the second catalog's column name."""
    return t.food_listings.agg(F.sum("quantity").alias("total_quantity_available"))


def listings_by_location(t: Tables) -> DataFrame:
    """Listings per location, every location, most first; also the city chart data."""
    return t.food_listings.groupBy("location").agg(_n().alias("listings")).orderBy(*top("listings", "location"))


def claims_by_food_name(t: Tables) -> DataFrame:
    """Claims per exact food name of the claimed listing, most first."""
    return _by_listing_attr(t, "food_name", "n", "claims").orderBy(*top("claims", "food_name"))


def completed_claims_by_provider(t: Tables) -> DataFrame:
    """Claims with status exactly 'Completed' per provider name, most first.

    The status filter reaches the claims scan as a pushed parquet predicate.
    """
    per_provider = claims_per_provider(t, completed_only=True)
    return _by_provider_name(per_provider, t, "n", "claim_count").orderBy(*top("claim_count", "name"))


def claim_status_share(t: Tables) -> DataFrame:
    """Each status as a percentage of all claims, unrounded.

    The total is a scalar subquery (a column-free count of claims) evaluated
    once and inlined, so no step gathers rows into one partition.
    """
    total = t.claims.select(_n()).scalar()
    counts = claims_by_status(t)
    return counts.select("status", (F.col("count").cast("double") * 100.0 / total.cast("double")).alias("percentage"))


def avg_listing_quantity_by_receiver(t: Tables) -> DataFrame:
    """Mean listed quantity of the listing behind each claim, per receiver name.

    A listing claimed twice counts twice. Claims meet listings in one join
    on listing_id (skewed listings are split by adaptive execution); the
    per-receiver partial sums then combine map-side before the receiver join.
    """
    joined = t.claims.select("listing_id", "receiver_id").join(
        t.food_listings.select("listing_id", "quantity"), "listing_id"
    )
    per_receiver = joined.groupBy("receiver_id").agg(F.sum("quantity").alias("s"), F.count("quantity").alias("k"))
    named = per_receiver.join(t.receivers.select("receiver_id", "name"), "receiver_id")
    return (
        named.groupBy("name")
        .agg(F.try_divide(F.sum("s").cast("double"), F.sum("k")).alias("avg_quantity"))
        .orderBy(*top("avg_quantity", "name"))
    )


def claims_by_meal_type(t: Tables) -> DataFrame:
    """Number of claims per meal type, most first."""
    return _by_listing_attr(t, "meal_type", "n", "claim_count").orderBy(*top("claim_count", "meal_type"))


def receivers_by_city(t: Tables) -> DataFrame:
    """Receivers per exact city value, most first."""
    return t.receivers.groupBy("city").agg(_n().alias("receiver_count")).orderBy(*top("receiver_count", "city"))


def top_foods_by_quantity(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` food names with the most listed quantity, in rank order.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged once
    (``TakeOrderedAndProject``), never a full sort.
    """
    totals = _sum_by(t.food_listings, "food_name", "quantity", "total_quantity")
    return totals.orderBy(*top("total_quantity", "food_name")).limit(k)


# ------------------------------------------------------ aliases and charts


def common_food_types(t: Tables) -> DataFrame:
    """Second catalog's name for :func:`listings_by_food_type`."""
    return listings_by_food_type(t)


def total_donated_per_provider(t: Tables) -> DataFrame:
    """Second catalog's name for :func:`donated_by_provider`."""
    return donated_by_provider(t)


def chart_city_listings(t: Tables) -> DataFrame:
    """Bar-chart data: listings per location (same rows as :func:`listings_by_location`)."""
    return listings_by_location(t)


def chart_food_types(t: Tables) -> DataFrame:
    """Donut-chart data: listings per food type, unsorted."""
    return t.food_listings.groupBy("food_type").agg(_n().alias("count"))


def chart_claim_status(t: Tables) -> DataFrame:
    """Status bar-chart data: claims per status (same rows as :func:`claims_by_status`)."""
    return claims_by_status(t)
