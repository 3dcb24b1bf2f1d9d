"""Allocation, waste, suggestions, totals and trends against DuckDB, and their laws."""

import os

import pytest
from pyspark.sql import functions as F

from larder.plans import food_use, jobs, receiver_trends
from larder.schema import Tables
from tests.conftest import GOLDEN, duck, make_tables, rows, same

SQL = {
    "claim_allocation": food_use.CLAIM_ALLOCATION_SQL,
    "food_waste": food_use.FOOD_WASTE_SQL,
    "suggest_receivers": food_use.SUGGEST_RECEIVERS_SQL,
    "quantity_totals": food_use.QUANTITY_TOTALS_SQL,
    "returning_receivers": receiver_trends.RETURNING_RECEIVERS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_reports_match_duckdb(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables here")
    got = getattr(jobs, name)(spark, path)
    assert same(got.collect(), duck(path).sql(SQL[name]).fetchall())


def test_allocation_of_a_small_queue(spark):
    """Times decide, then ids; claims without a time come last; cancelled ones take nothing."""
    claims = [
        (1, 1, 1, "Completed", "2025-02-20 09:00:00", 4),
        (2, 1, 1, "Pending", "2025-02-19 09:00:00", 5),
        (3, 1, 1, " CANCELLED ", "2025-02-18 09:00:00", 9),
        (4, 1, 1, None, None, 2),
        (5, 1, 1, "Pending", "2025-02-20 09:00:00", 3),
        (6, 1, 1, "Pending", "2025-02-20 10:00:00", None),
        (7, 4, 1, "Pending", "2025-02-20 10:00:00", 1),
        (8, 99, 1, "Pending", "2025-02-20 10:00:00", 1),
    ]
    t = make_tables(spark, {**GOLDEN, "claims": claims})
    got = sorted(rows(food_use.claim_allocation(t)))
    assert got == [(1, 1, 4, 1), (2, 1, 5, 5), (4, 1, 0, 0), (5, 1, 1, 0), (6, 1, 0, 0), (7, 4, 0, 0)]


def test_allocation_hands_out_what_there_is(spark, sf01):
    t = Tables.read(spark, sf01)
    per_listing = food_use.claim_allocation(t).groupBy("listing_id").agg(F.sum("covered").alias("covered"), F.min("left_over").alias("rest"))
    listed = t.food_listings.select("listing_id", F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).alias("listed"))
    assert per_listing.join(listed, "listing_id").where("covered + rest <> listed").count() == 0


def test_totals_without_listings(spark):
    t = make_tables(spark, {**GOLDEN, "food_listings": []})
    assert rows(food_use.quantity_totals(t)) == [("", None, None, None, 0, None, None)]


def test_percentiles_keep_their_rank(spark, sf01):
    """At least the stated share of a group's quantities lies on either side of each percentile."""
    got = rows(jobs.quantity_percentiles(spark, sf01))
    con = duck(sf01)
    groups = {}
    for kind, month, quantity in con.sql(
        "SELECT p.type, CAST(date_trunc('month', f.expiry_date) AS DATE), f.quantity FROM food_listings f JOIN providers p USING (provider_id) WHERE f.quantity IS NOT NULL"
    ).fetchall():
        groups.setdefault((kind, month, False), []).append(quantity)
        groups.setdefault((kind, None, True), []).append(quantity)
    assert {r[:3] for r in got} == set(groups) and len(got) == len(groups)
    for *key, listings, p50, p90, p99 in got:
        values = groups[tuple(key)]
        assert listings == len(values) and p50 <= p90 <= p99
        for p, value in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert value in values
            assert sum(v <= value for v in values) >= (p - 0.005) * len(values)
            assert sum(v >= value for v in values) >= (0.995 - p) * len(values)
