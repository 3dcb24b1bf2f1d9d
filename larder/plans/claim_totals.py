"""Totals of claims that add up: all reports on claims follow from them.

One pass over the claims gives a small table of counts and sums per status,
receiver, provider, food type, meal type and food name. Totals of further claims
are added to it, so reports stay current without counting old claims again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.ordering import top
from larder.schema import Tables

# claims: all of them; completed: those with that status; matched: those on a stored listing;
# quantity, quantities: sum and number of claimed quantities; listed, listings: the same for the listings' quantities.
SUMS = ("claims", "completed", "matched", "quantity", "quantities", "listed", "listings")


def claim_totals(claims: DataFrame, t: Tables) -> DataFrame:
    """``dimension, label`` and the :data:`SUMS` of some claims, looked up in the other three tables.

    Providers and receivers are labelled by name; those that are not stored
    have no total, nor have the food and meals of a listing that is not stored.
    """
    listings = t.food_listings.select(
        "listing_id", "provider_id", "food_type", "meal_type", "food_name", F.col("quantity").alias("listed"), F.lit(True).alias("found")
    )
    rows = claims.select("listing_id", "receiver_id", "status", "quantity").join(listings, "listing_id", "left")

    def entry(dimension: str, party: Column | None = None, label: Column | None = None) -> Column:
        return F.struct(
            F.lit(dimension).alias("dimension"),
            (F.lit(None) if party is None else party).cast("long").alias("party"),
            (F.lit(None) if label is None else label).cast("string").alias("label"),
        )

    named = [entry("provider", F.col("provider_id")), *[entry(c, label=F.col(c)) for c in ("food_type", "meal_type", "food_name")]]
    always = [entry("status", label=F.col("status")), entry("receiver", F.col("receiver_id"))]
    entries = F.when(F.col("found"), F.array(*always, *named)).otherwise(F.array(*always))
    sums = (
        rows.select("*", F.explode(entries).alias("e"))
        .groupBy("e.dimension", "e.party", "e.label")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_if(F.col("status") == "Completed").alias("completed"),
            F.count("found").alias("matched"),
            F.sum("quantity").alias("quantity"),
            F.count("quantity").alias("quantities"),
            F.sum("listed").alias("listed"),
            F.count("listed").alias("listings"),
        )
    )
    providers = t.providers.select(F.lit("provider").alias("dimension"), F.col("provider_id").alias("party"), "name")
    receivers = t.receivers.select(F.lit("receiver").alias("dimension"), F.col("receiver_id").alias("party"), "name")
    parties = sums.where(F.col("dimension").isin("provider", "receiver")).drop("label").join(providers.unionAll(receivers), ["dimension", "party"])
    others = sums.where(~F.col("dimension").isin("provider", "receiver"))
    return add_totals(parties.select("dimension", F.col("name").alias("label"), *SUMS).unionAll(others.select("dimension", "label", *SUMS)))


def add_totals(totals: DataFrame) -> DataFrame:
    """Totals of several sets of claims as one."""
    return totals.groupBy("dimension", "label").agg(*[F.sum(c).alias(c) for c in SUMS])


@dataclass(frozen=True)
class Figure:
    """How a catalog report follows from the totals: its rows, its columns, and its order."""

    dimension: str
    label: str
    measure: str
    value: Column | str
    where: str = "claims > 0"
    ranked: bool = False
    first_only: bool = False


def _figures() -> dict[str, Figure]:
    share = F.col("claims").cast("double") * 100.0
    mean_claimed = F.try_divide(F.col("quantity").cast("double"), F.col("quantities"))
    mean_listed = F.try_divide(F.col("listed").cast("double"), F.col("listings"))
    return {
        "claimed_quantity_by_receiver": Figure("receiver", "name", "total_claimed", "quantity", ranked=True),
        "claims_by_food_type": Figure("food_type", "food_type", "total_claims", "claims"),
        "top_provider_by_claims": Figure("provider", "name", "total_claims", "claims", ranked=True, first_only=True),
        "claims_by_status": Figure("status", "status", "count", "claims"),
        "avg_claimed_by_receiver": Figure("receiver", "name", "avg_claimed", mean_claimed),
        "top_meal_type_by_quantity": Figure("meal_type", "meal_type", "total", "quantity", ranked=True, first_only=True),
        "claims_by_provider": Figure("provider", "name", "total_claims", "claims"),
        "claimed_quantity_by_food_type": Figure("food_type", "food_type", "total_claimed", "quantity", ranked=True),
        "claims_by_receiver": Figure("receiver", "name", "claim_count", "claims", ranked=True),
        "claims_by_food_name": Figure("food_name", "food_name", "claims", "claims", ranked=True),
        "completed_claims_by_provider": Figure("provider", "name", "claim_count", "completed", "completed > 0", ranked=True),
        "claim_status_share": Figure("status", "status", "percentage", share),
        "avg_listing_quantity_by_receiver": Figure("receiver", "name", "avg_quantity", mean_listed, "matched > 0", ranked=True),
        "claims_by_meal_type": Figure("meal_type", "meal_type", "claim_count", "claims", ranked=True),
    }


def claim_reports(totals: DataFrame) -> dict[str, DataFrame]:
    """Every catalog report that reads claims, by name, from stored totals instead."""
    reports = {}
    for name, f in _figures().items():
        value = F.col(f.value) if isinstance(f.value, str) else f.value
        if name == "claim_status_share":
            value = value / totals.where("dimension = 'status'").select(F.sum("claims")).scalar()
        report = totals.where((F.col("dimension") == f.dimension) & F.expr(f.where)).select(F.col("label").alias(f.label), value.alias(f.measure))
        if f.ranked:
            report = report.orderBy(*top(f.measure, f.label))
        reports[name] = report.limit(1) if f.first_only else report
    return reports
