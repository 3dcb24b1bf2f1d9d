"""How receivers come back, and how large listings are: figures over months that combine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schema import Tables

# Size of a quantile summary. Its ranks are off by about 0.1%, far below the 0.5% that the figures allow.
SUMMARY_SIZE = 4096
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def returning_receivers(t: Tables) -> DataFrame:
    """Share of each month's receivers who claim again in each later month, and in any later month.

    Returns ``month, later_month, receivers, returning, return_share`` for every
    pair of months with claims, and one row per month with ``later_month`` NULL for
    any later month. Claims without a receiver or a time are left out.

    Each receiver is reduced to the set of months with a claim, and receivers
    with equal sets to their number, before months are paired.
    """
    month = F.trunc(F.col("timestamp").cast("date"), "month")
    claims = t.claims.where(F.col("receiver_id").isNotNull() & F.col("timestamp").isNotNull())
    active = claims.select("receiver_id", month.alias("month")).distinct()
    sets = active.groupBy("receiver_id").agg(F.array_sort(F.collect_list("month")).alias("months"))
    sets = sets.groupBy("months").agg(F.count(F.lit(1)).alias("n"))

    def later(months):
        """The months after the row's own, and NULL for any of them."""
        return F.filter(months, lambda m: m > F.col("month"))

    single = sets.select("n", "months", F.explode("months").alias("month"))
    receivers = single.groupBy("month").agg(F.sum("n").alias("receivers"))
    again = F.when(F.size(later("months")) > 0, F.concat(later("months"), F.array(F.lit(None).cast("date"))))
    returning = single.select("n", "month", F.explode(again).alias("later_month")).groupBy("month", "later_month").agg(F.sum("n").alias("returning"))
    # One row holds all months, a few hundred at most.
    calendar = receivers.agg(F.collect_list("month").alias("months")).select("months", F.explode("months").alias("month"))
    pairs = calendar.select("month", F.explode(F.concat(later("months"), F.array(F.lit(None).cast("date")))).alias("later_month"))
    same = (pairs["month"] == returning["month"]) & pairs["later_month"].eqNullSafe(returning["later_month"])
    counted = pairs.join(returning, same, "left").select(pairs["month"], pairs["later_month"], F.coalesce("returning", F.lit(0)).alias("returning"))
    return counted.join(receivers, "month").select(
        "month", "later_month", "receivers", "returning", (F.col("returning") / F.col("receivers")).alias("return_share")
    )


RETURNING_RECEIVERS_SQL = """
WITH active AS (
  SELECT DISTINCT receiver_id, CAST(date_trunc('month', timestamp) AS DATE) AS month
  FROM claims WHERE receiver_id IS NOT NULL AND timestamp IS NOT NULL),
months AS (SELECT month, count(*) AS receivers FROM active GROUP BY month),
pairs AS (
  SELECT a.month, b.month AS later_month, a.receivers FROM months a JOIN months b ON b.month > a.month
  UNION ALL SELECT month, NULL, receivers FROM months)
SELECT p.month, p.later_month, p.receivers, count(DISTINCT b.receiver_id) AS returning,
       count(DISTINCT b.receiver_id) / p.receivers AS return_share
FROM pairs p JOIN active a ON a.month = p.month
LEFT JOIN active b ON b.receiver_id = a.receiver_id AND b.month > p.month AND (p.later_month IS NULL OR b.month = p.later_month)
GROUP BY p.month, p.later_month, p.receivers
"""


def store_quantity_summaries(t: Tables, table: str) -> None:
    """Write one summary of listed quantities per provider type and month of expiry to ``table``.

    Listings without a quantity or a stored provider are left out. The table
    holds ``provider_type, month, listings, summary``; further months can be appended.
    """
    listings = t.food_listings.where(F.col("quantity").isNotNull()).select(
        "provider_id", F.trunc("expiry_date", "month").alias("month"), "quantity"
    )
    joined = listings.join(t.providers.select("provider_id", F.col("type").alias("provider_type")), "provider_id")
    joined.groupBy("provider_type", "month").agg(
        F.count(F.lit(1)).alias("listings"),
        F.kll_sketch_agg_bigint(F.col("quantity").cast("long"), F.lit(SUMMARY_SIZE)).alias("summary"),
    ).write.mode("overwrite").format("parquet").saveAsTable(table)


def quantity_percentiles(spark: SparkSession, table: str) -> DataFrame:
    """Percentiles of listed quantities per provider type, by month and over all months.

    Reads the summaries that :func:`store_quantity_summaries` wrote, never the
    listings. Returns ``provider_type, month, all_months, listings, p50, p90,
    p99``; rows over all months combine the stored summaries.
    """
    stored = spark.table(table)
    monthly = stored.select("provider_type", "month", F.lit(False).alias("all_months"), "listings", "summary")
    overall = stored.groupBy("provider_type").agg(F.sum("listings").alias("listings"), F.kll_merge_agg_bigint("summary").alias("summary"))
    overall = overall.select("provider_type", F.lit(None).cast("date").alias("month"), F.lit(True).alias("all_months"), "listings", "summary")
    figures = [F.kll_sketch_get_quantile_bigint("summary", F.lit(share)).cast("int").alias(name) for name, share in SHARES.items()]
    return monthly.unionAll(overall).select("provider_type", "month", "all_months", "listings", *figures)
