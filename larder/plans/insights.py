"""Further supply and demand reports over the four stored tables.

These answer questions the two catalogs leave open: which listings drew more
claimed food than they offered, how demand moves month by month per kind of
receiver, and how much unclaimed food is about to expire where.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.ordering import top
from larder.schema import Tables


def claim_fill_rate(t: Tables) -> DataFrame:
    """Per claimed listing: listed quantity against what completed claims took.

    One row per food_listings row with at least one claim (any status).
    ``claims`` counts them; ``completed_quantity`` sums the quantity of the
    claims whose status is exactly 'Completed' (0 when there are none);
    ``fill_rate`` is that sum over the listed quantity (NULL when the listed
    quantity is 0 or NULL); ``over_claimed`` is true when completed claims
    took more than was listed. Claims are reduced to one row per listing
    before the join, so a popular listing costs one row per task.
    """
    per_listing = t.claims.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum(F.when(F.col("status") == "Completed", F.col("quantity"))), F.lit(0)).alias(
            "completed_quantity"
        ),
    )
    listings = t.food_listings.select("listing_id", "food_name", "location", F.col("quantity").alias("listed"))
    joined = listings.join(per_listing, "listing_id")
    return joined.select(
        "listing_id",
        "food_name",
        "location",
        "listed",
        "claims",
        "completed_quantity",
        F.try_divide(F.col("completed_quantity").cast("double"), F.nullif(F.col("listed"), F.lit(0))).alias(
            "fill_rate"
        ),
        (F.col("completed_quantity") > F.col("listed")).alias("over_claimed"),
    )


CLAIM_FILL_RATE_SQL = """
WITH per_listing AS (
  SELECT listing_id, COUNT(*) AS claims,
         CAST(COALESCE(SUM(CASE WHEN status = 'Completed' THEN quantity END), 0) AS BIGINT) AS completed_quantity
  FROM claims GROUP BY listing_id)
SELECT f.listing_id, f.food_name, f.location, f.quantity AS listed, p.claims, p.completed_quantity,
       CAST(p.completed_quantity AS DOUBLE) / NULLIF(f.quantity, 0) AS fill_rate,
       p.completed_quantity > f.quantity AS over_claimed
FROM food_listings f JOIN per_listing p ON f.listing_id = p.listing_id
"""


def monthly_claims_by_receiver_type(t: Tables) -> DataFrame:
    """Claims and claimed quantity per receiver type and calendar month.

    ``month`` is the first day of the claim time's month (NULL for a claim
    without a time). Claims are joined to receivers on receiver_id; NULL
    types form one group. Claims are first reduced per (receiver, month)
    map-side, so the one receiver network holding a large share of claims is
    combined before the shuffle. Ordered by month, then type, NULL last.
    """
    month = F.trunc(F.col("timestamp").cast("date"), "month").alias("month")
    per_receiver = t.claims.groupBy("receiver_id", month).agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q")
    )
    joined = per_receiver.join(t.receivers.select("receiver_id", "type"), "receiver_id")
    return (
        joined.groupBy("type", "month")
        .agg(F.sum("n").alias("claims"), F.sum("q").alias("claimed_quantity"))
        .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("type"))
    )


MONTHLY_CLAIMS_BY_RECEIVER_TYPE_SQL = """
SELECT r.type, CAST(date_trunc('month', c.timestamp) AS DATE) AS month, COUNT(*) AS claims,
       CAST(SUM(c.quantity) AS BIGINT) AS claimed_quantity
FROM claims c JOIN receivers r ON c.receiver_id = r.receiver_id
GROUP BY r.type, CAST(date_trunc('month', c.timestamp) AS DATE)
ORDER BY month ASC NULLS LAST, r.type ASC NULLS LAST
"""


def city_flows(t: Tables) -> DataFrame:
    """How much claimed food moves from each provider city to each receiver city.

    Counts claims whose status is exactly 'Completed' and sums their quantity
    (NULL when none has one) per ``provider_city`` and ``receiver_city``; NULL is
    a city of its own. Claims without a stored listing, provider or receiver
    are left out. Claims are reduced to one row per provider and receiver
    before the cities are looked up.
    """
    claims = t.claims.where(F.col("status") == "Completed").select("listing_id", "receiver_id", "quantity")
    pairs = claims.join(t.food_listings.select("listing_id", "provider_id"), "listing_id").groupBy("provider_id", "receiver_id")
    moved = pairs.agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    cities = moved.join(t.providers.select("provider_id", F.col("city").alias("provider_city")), "provider_id").join(
        t.receivers.select("receiver_id", F.col("city").alias("receiver_city")), "receiver_id"
    )
    return cities.groupBy("provider_city", "receiver_city").agg(F.sum("n").alias("completed_claims"), F.sum("q").alias("total_claimed"))


CITY_FLOWS_SQL = """
SELECT p.city AS provider_city, r.city AS receiver_city, COUNT(*) AS completed_claims,
       CAST(SUM(c.quantity) AS BIGINT) AS total_claimed
FROM claims c JOIN food_listings f USING (listing_id) JOIN providers p USING (provider_id) JOIN receivers r USING (receiver_id)
WHERE c.status = 'Completed' GROUP BY ALL
"""


def expiring_unclaimed(t: Tables, as_of: dt.date = dt.date(2025, 6, 1), days: int = 30) -> DataFrame:
    """Unclaimed food expiring within ``days`` of ``as_of``, per location.

    A listing counts when no claim of any status names it and its expiry
    date lies from ``as_of`` to ``as_of + days``, both included. Returns
    ``location, listings, quantity`` (quantity sums skip NULL), most
    quantity first. The date filter reaches the listings scan, and claims are
    first reduced to the listings it leaves, so few of them are shuffled.
    """
    end = as_of + dt.timedelta(days=days)
    window = (F.col("expiry_date") >= F.lit(as_of)) & (F.col("expiry_date") <= F.lit(end))
    listings = t.food_listings.where(window).select("listing_id", "location", "quantity")
    claimed = t.claims.select("listing_id").join(listings.select("listing_id"), "listing_id", "left_semi").distinct()
    unclaimed = listings.join(claimed, "listing_id", "left_anti")
    return (
        unclaimed.groupBy("location")
        .agg(F.count(F.lit(1)).alias("listings"), F.sum("quantity").alias("quantity"))
        .orderBy(*top("quantity", "location"))
    )


EXPIRING_UNCLAIMED_SQL = """
SELECT location, COUNT(*) AS listings, CAST(SUM(quantity) AS BIGINT) AS quantity
FROM food_listings f
WHERE expiry_date BETWEEN DATE '2025-06-01' AND DATE '2025-07-01'
  AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.listing_id = f.listing_id)
GROUP BY location ORDER BY quantity DESC NULLS FIRST, location ASC NULLS LAST
"""
