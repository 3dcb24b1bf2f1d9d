"""What becomes of listed food: who gets it, what is left, and who could take it.

Claims are reduced to one row per listing (and day) before they meet the
listings, so a listing that draws a large share of all claims costs one row per
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.plans.reports import claims_per_listing
from larder.schema import Tables

# Where claims without a time stand in the queue.
LAST_DAY = dt.date(9999, 12, 31)


def _amount(column: str):
    """A quantity that can be handed out: NULL and negative ones are 0."""
    return F.greatest(F.coalesce(F.col(column).cast("long"), F.lit(0)), F.lit(0))


def claim_allocation(t: Tables) -> DataFrame:
    """Which claims each listing's quantity covers when they are served in order of time.

    Returns ``claim_id, listing_id, covered, left_over`` for every claim on a
    stored listing that is not cancelled. A claim gets its own quantity or what
    earlier ones left, whichever is less; equal times are served by claim_id,
    claims without a time last. NULL and negative quantities count as 0.

    The queue of a listing is cut into days. Sums per day tell what is left when
    a day begins, so each day is served on its own, and once nothing is left the
    order no longer matters: those claims are spread over all tasks.
    """
    cancelled = F.lower(F.btrim("status")) == "cancelled"
    claims = t.claims.where(~F.coalesce(cancelled, F.lit(False))).select(
        "claim_id",
        "listing_id",
        "timestamp",
        F.coalesce(F.col("timestamp").cast("date"), F.lit(LAST_DAY)).alias("day"),
        _amount("quantity").alias("wanted"),
    )
    earlier = Window.partitionBy("listing_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = claims.groupBy("listing_id", "day").agg(F.sum("wanted").alias("wanted"))
    days = days.select("listing_id", "day", F.coalesce(F.sum("wanted").over(earlier), F.lit(0)).alias("taken"))
    listed = t.food_listings.select("listing_id", _amount("quantity").alias("listed"))
    left = days.join(listed, "listing_id").select(
        "listing_id", "day", F.greatest(F.col("listed") - F.col("taken"), F.lit(0)).alias("left")
    )
    alone = F.when(F.col("left") == 0, F.col("claim_id"))
    queue = Window.partitionBy("listing_id", "day", alone).orderBy(F.asc_nulls_last("timestamp"), "claim_id")
    before = F.coalesce(F.sum("wanted").over(queue.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    served = claims.join(left, ["listing_id", "day"]).withColumn("left", F.greatest(F.col("left") - before, F.lit(0)))
    covered = F.least("wanted", "left")
    return served.select("claim_id", "listing_id", covered.alias("covered"), (F.col("left") - covered).alias("left_over"))


CLAIM_ALLOCATION_SQL = """
WITH queue AS (
  SELECT c.claim_id, c.listing_id, greatest(coalesce(c.quantity, 0), 0) AS wanted, greatest(coalesce(f.quantity, 0), 0) AS listed,
         sum(greatest(coalesce(c.quantity, 0), 0)) OVER (
           PARTITION BY c.listing_id ORDER BY c.timestamp ASC NULLS LAST, c.claim_id ROWS UNBOUNDED PRECEDING) AS total
  FROM claims c JOIN food_listings f USING (listing_id)
  WHERE coalesce(lower(trim(c.status)), '') <> 'cancelled')
SELECT claim_id, listing_id, CAST(least(wanted, greatest(listed - total + wanted, 0)) AS BIGINT) AS covered,
       CAST(greatest(listed - total, 0) AS BIGINT) AS left_over
FROM queue
"""


def food_waste(t: Tables) -> DataFrame:
    """How much listed food was collected in time and how much was wasted, per month of expiry and location.

    Collected food is what claims with the status 'Completed' took up to the end
    of the expiry day, at most the listing's quantity; the rest is waste. Claims
    without a time do not count, and NULL or negative quantities are 0. Returns
    ``month, location, listings, listed, collected, wasted, waste_share``, the
    share NULL where nothing was listed. Listings without an expiry date are left out.
    """
    taken = (
        t.claims.where((F.col("status") == "Completed") & F.col("timestamp").isNotNull())
        .groupBy("listing_id", F.col("timestamp").cast("date").alias("day"))
        .agg(F.sum(_amount("quantity")).alias("taken"))
    )
    listings = t.food_listings.where(F.col("expiry_date").isNotNull()).select(
        "listing_id", "expiry_date", "location", _amount("quantity").alias("listed")
    )
    in_time = (
        taken.join(listings.select("listing_id", "expiry_date"), "listing_id")
        .where(F.col("day") <= F.col("expiry_date"))
        .groupBy("listing_id")
        .agg(F.sum("taken").alias("taken"))
    )
    collected = F.least("listed", F.coalesce("taken", F.lit(0)))
    totals = (
        listings.join(in_time, "listing_id", "left")
        .groupBy(F.trunc("expiry_date", "month").alias("month"), "location")
        .agg(F.count(F.lit(1)).alias("listings"), F.sum("listed").alias("listed"), F.sum(collected).alias("collected"))
    )
    wasted = F.col("listed") - F.col("collected")
    return totals.select("*", wasted.alias("wasted"), F.try_divide(wasted.cast("double"), F.col("listed")).alias("waste_share"))


FOOD_WASTE_SQL = """
WITH taken AS (
  SELECT f.listing_id, sum(greatest(coalesce(c.quantity, 0), 0)) AS taken
  FROM claims c JOIN food_listings f USING (listing_id)
  WHERE c.status = 'Completed' AND CAST(c.timestamp AS DATE) <= f.expiry_date GROUP BY f.listing_id),
used AS (
  SELECT CAST(date_trunc('month', f.expiry_date) AS DATE) AS month, f.location, greatest(coalesce(f.quantity, 0), 0) AS listed,
         least(greatest(coalesce(f.quantity, 0), 0), coalesce(taken, 0)) AS collected
  FROM food_listings f LEFT JOIN taken USING (listing_id) WHERE f.expiry_date IS NOT NULL)
SELECT month, location, count(*) AS listings, CAST(sum(listed) AS BIGINT) AS listed, CAST(sum(collected) AS BIGINT) AS collected,
       CAST(sum(listed - collected) AS BIGINT) AS wasted, CAST(sum(listed - collected) AS DOUBLE) / nullif(sum(listed), 0) AS waste_share
FROM used GROUP BY month, location
"""


def suggest_receivers(t: Tables, as_of: dt.date = dt.date(2025, 6, 1), most: int = 3) -> DataFrame:
    """For food nobody has claimed and that lasts until ``as_of``, the receivers in town most likely to take it.

    Receivers of the listing's location are ranked by their past claims, of any
    status, on food of the same type; ties go to the smaller id. Returns
    ``listing_id, rank, receiver_id, name, contact, past_claims``, at most
    ``most`` rows per listing. A NULL location, city or food type matches nothing.

    The best receivers are found once per city and food type, not per listing.
    """
    listings = t.food_listings.select("listing_id", "food_type")
    per_type = (
        t.claims.where(F.col("receiver_id").isNotNull())
        .groupBy("listing_id", "receiver_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(listings, "listing_id")
        .where(F.col("food_type").isNotNull())
        .groupBy("receiver_id", "food_type")
        .agg(F.sum("n").alias("past_claims"))
    )
    people = t.receivers.where(F.col("city").isNotNull()).select("receiver_id", "name", "contact", F.col("city").alias("location"))
    order = Window.partitionBy("location", "food_type").orderBy(F.desc("past_claims"), "receiver_id")
    best = per_type.join(people, "receiver_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    open_listings = (
        t.food_listings.where(F.col("expiry_date") >= F.lit(as_of))
        .select("listing_id", "location", "food_type")
        .join(t.claims.select("listing_id"), "listing_id", "left_anti")
    )
    return open_listings.join(best, ["location", "food_type"]).select(
        "listing_id", "rank", "receiver_id", "name", "contact", "past_claims"
    )


SUGGEST_RECEIVERS_SQL = """
WITH past AS (
  SELECT c.receiver_id, f.food_type, count(*) AS past_claims
  FROM claims c JOIN food_listings f USING (listing_id) GROUP BY ALL)
SELECT f.listing_id, CAST(row_number() OVER best AS INTEGER) AS rank, r.receiver_id, r.name, r.contact, p.past_claims
FROM food_listings f JOIN receivers r ON r.city = f.location
JOIN past p ON p.receiver_id = r.receiver_id AND p.food_type = f.food_type
WHERE f.expiry_date >= DATE '2025-06-01' AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.listing_id = f.listing_id)
WINDOW best AS (PARTITION BY f.listing_id ORDER BY p.past_claims DESC, r.receiver_id)
QUALIFY rank <= 3
"""


def quantity_totals(t: Tables) -> DataFrame:
    """Listed and claimed quantity by food type, meal type and location, with subtotals at every level.

    ``level`` names the columns a row is grouped by, joined by commas, and is
    empty for the grand total; the other columns are NULL. Sums skip NULL and are
    NULL if nothing remains. Without listings only the grand total remains.

    Listings are summed once at the finest level; all other levels add up those sums.
    """
    keys = ["food_type", "meal_type", "location"]
    listings = t.food_listings.select("listing_id", "quantity", *keys).join(
        claims_per_listing(t).select("listing_id", "q"), "listing_id", "left"
    )
    finest = listings.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("listed"), F.sum("q").alias("claimed"))
    sums = [
        F.coalesce(F.sum("n"), F.lit(0)).alias("listings"),
        F.sum("listed").alias("total_quantity"),
        F.sum("claimed").alias("total_claimed"),
    ]
    level = F.concat_ws(",", *[F.when(F.grouping(key) == 0, key) for key in keys])
    # An empty table gives a total only if it is asked for without grouping.
    groups = finest.cube(*keys).agg(level.alias("level"), *sums).where(F.col("level") != "")
    names = ["level", *keys, "listings", "total_quantity", "total_claimed"]
    total = finest.agg(*sums).withColumns({"level": F.lit("")} | {key: F.lit(None).cast("string") for key in keys})
    return groups.select(*names).unionAll(total.select(*names))


QUANTITY_TOTALS_SQL = """
WITH claimed AS (SELECT listing_id, sum(quantity) AS q FROM claims GROUP BY listing_id)
SELECT concat_ws(',', CASE WHEN grouping(food_type) = 0 THEN 'food_type' END, CASE WHEN grouping(meal_type) = 0 THEN 'meal_type' END,
                 CASE WHEN grouping(location) = 0 THEN 'location' END) AS level,
       food_type, meal_type, location, count(*) AS listings, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(q) AS BIGINT) AS total_claimed
FROM food_listings LEFT JOIN claimed USING (listing_id) GROUP BY CUBE (food_type, meal_type, location)
"""
