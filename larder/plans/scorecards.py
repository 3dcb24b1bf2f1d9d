"""Combined per-party summaries and the approximate city coverage.

A scorecard puts several catalog measures side by side in one pass over
claims, instead of one report per measure. Its columns equal the matching
catalog reports, which the tests check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.schema import Tables


def _n():
    """COUNT(*)."""
    return F.count(F.lit(1))


def provider_scorecard(t: Tables) -> DataFrame:
    """Per provider name with a listing: listings, listed quantity, claims, completed claims.

    Claims are reduced to one row per listing first (map-side partial counts),
    attached to every listing with a left join so unclaimed listings count 0,
    reduced again per provider, and only then named.
    """
    per_listing = t.claims.groupBy("listing_id").agg(
        _n().alias("n"), F.count_if(F.col("status") == "Completed").alias("nc")
    )
    listings = t.food_listings.select("listing_id", "provider_id", "quantity")
    per_provider = (
        listings.join(per_listing, "listing_id", "left")
        .groupBy("provider_id")
        .agg(
            _n().alias("listings"),
            F.sum("quantity").alias("total_donated"),
            F.sum(F.coalesce("n", F.lit(0))).alias("total_claims"),
            F.sum(F.coalesce("nc", F.lit(0))).alias("completed_claims"),
        )
    )
    named = per_provider.join(t.providers.select("provider_id", "name"), "provider_id")
    return named.groupBy("name").agg(
        F.sum("listings").alias("listings"),
        F.sum("total_donated").alias("total_donated"),
        F.sum("total_claims").alias("total_claims"),
        F.sum("completed_claims").alias("completed_claims"),
    )


PROVIDER_SCORECARD_SQL = """
WITH per_listing AS (
  SELECT listing_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'Completed') AS nc
  FROM claims GROUP BY listing_id)
SELECT p.name, COUNT(*) AS listings, CAST(SUM(f.quantity) AS BIGINT) AS total_donated,
       CAST(COALESCE(SUM(pl.n), 0) AS BIGINT) AS total_claims,
       CAST(COALESCE(SUM(pl.nc), 0) AS BIGINT) AS completed_claims
FROM food_listings f JOIN providers p ON f.provider_id = p.provider_id
LEFT JOIN per_listing pl ON pl.listing_id = f.listing_id
GROUP BY p.name
"""


def receiver_scorecard(t: Tables) -> DataFrame:
    """Per receiver name with a claim: claims, claimed quantity, mean claim and listing quantity.

    Listings are first reduced to one row per listing_id (summed and counted
    quantity), so attaching them to claims never repeats a claim even if a
    listing key were stored twice; all measures are then partial sums per
    receiver, combined map-side, and divided once per name.
    """
    claims = t.claims.select("listing_id", "receiver_id", "quantity")
    per_listing = t.food_listings.groupBy("listing_id").agg(
        F.sum("quantity").alias("lq"), F.count("quantity").alias("lc")
    )
    per_receiver = (
        claims.join(per_listing, "listing_id", "left")
        .groupBy("receiver_id")
        .agg(
            _n().alias("n"),
            F.sum("quantity").alias("s"),
            F.count("quantity").alias("k"),
            F.sum("lq").alias("ls"),
            F.sum("lc").alias("lk"),
        )
    )
    named = per_receiver.join(t.receivers.select("receiver_id", "name"), "receiver_id")
    return named.groupBy("name").agg(
        F.sum("n").alias("claim_count"),
        F.sum("s").alias("total_claimed"),
        F.try_divide(F.sum("s").cast("double"), F.sum("k")).alias("avg_claimed"),
        F.try_divide(F.sum("ls").cast("double"), F.sum("lk")).alias("avg_listing_quantity"),
    )


RECEIVER_SCORECARD_SQL = """
WITH counts AS (
  SELECT r.name, COUNT(*) AS claim_count, CAST(SUM(c.quantity) AS BIGINT) AS total_claimed,
         AVG(c.quantity)::DOUBLE AS avg_claimed
  FROM claims c JOIN receivers r ON c.receiver_id = r.receiver_id GROUP BY r.name),
listed AS (
  SELECT r.name, AVG(f.quantity)::DOUBLE AS avg_listing_quantity
  FROM claims c JOIN food_listings f ON c.listing_id = f.listing_id
  JOIN receivers r ON c.receiver_id = r.receiver_id GROUP BY r.name)
SELECT counts.name, claim_count, total_claimed, avg_claimed, avg_listing_quantity
FROM counts LEFT JOIN listed ON counts.name IS NOT DISTINCT FROM listed.name
"""


def city_coverage_approx(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct providers and receivers per city, exact city set.

    Each side feeds a DataSketches HLL sketch per city; sketches merge
    map-side, so one shuffle of small sketches replaces the distinct step of
    the exact report. Small groups stay in the sketch's exact coupon mode, and
    at ``lg_config_k`` 14 (16384 buckets, about 0.8% standard error) large
    groups stay well within 5% of the exact count. An empty side is exactly 0.
    """
    p = t.providers.select("city", F.col("provider_id").alias("pid"), F.lit(None).cast("bigint").alias("rid"))
    r = t.receivers.select("city", F.lit(None).cast("bigint").alias("pid"), F.col("receiver_id").alias("rid"))

    def estimate(column: str):
        sketch = F.hll_sketch_agg(column, lg_config_k)
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")

    return (
        p.unionByName(r)
        .groupBy("city")
        .agg(estimate("pid").alias("total_providers"), estimate("rid").alias("total_receivers"))
    )
