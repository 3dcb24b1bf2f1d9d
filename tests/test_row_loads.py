"""Loads that judge single rows, corrections from sheets, and relational databases, on small made-up sheets."""

import os

from larder.plans import catalog, insights, row_loads
from larder.schema import TABLE_ORDER, Tables
from larder.sources import store
from tests.conftest import GOLDEN, duck, rows, same
from tests.test_load import database, good_sheets, sheet, status


def test_valid_rows_load_and_others_are_quarantined(spark):
    db = database(spark, GOLDEN)
    sheets = good_sheets(spark)
    got = {tuple(r)[:3]: r["outcome"] for r in row_loads.load_valid_rows(spark, db, sheets).collect()}
    assert got == {
        ("providers", "p.xlsx", 2): "inserted",
        ("providers", "p.xlsx", 3): "skipped",
        ("providers", "p.xlsx", 4): "skipped",
        ("providers", "p.xlsx", 5): "rejected",
        ("receivers", "r.xlsx", 2): "inserted",
        ("food_listings", "f.xlsx", 2): "inserted",
        ("food_listings", "f.xlsx", 3): "skipped",
        ("claims", "c.xlsx", 2): "inserted",
        ("claims", "c.xlsx", 3): "rejected",
    }
    assert spark.table(f"{db}.quarantine_providers").select("_row", "reasons").collect() == [(5, ["missing:address"])]
    assert spark.table(f"{db}.quarantine_claims").select("_row", "reasons").collect() == [(3, ["foreign_key:listing_id"])]
    counts = status(store.table_counts(store.stored_tables(spark, db)))
    assert counts == {"providers": (5,), "receivers": (5,), "food_listings": (5,), "claims": (6,)}
    again = row_loads.load_valid_rows(spark, db, sheets)
    assert "inserted" not in {r["outcome"] for r in again.collect()}


def test_rejected_row_does_not_block_its_key(spark):
    db = database(spark, GOLDEN)
    sheets = {"receivers": sheet(spark, "receivers", [
        ("r.xlsx", 2, "20", "x" * 101, "NGO", "Pune", "1"),
        ("r.xlsx", 3, "20", "Hall" + " " * 120, "NGO", "Pune", "1"),
        ("r.xlsx", 3, "20", "Hall" + " " * 120, "NGO", "Pune", "1"),
        ("r.xlsx", 4, None, "No key", "NGO", "Pune", "1"),
    ])}
    got = sorted((r["_row"], r["outcome"]) for r in row_loads.load_valid_rows(spark, db, sheets).collect())
    assert got == [(2, "rejected"), (3, "inserted"), (3, "skipped"), (4, "rejected")]
    assert rows(spark.table(f"{db}.receivers").where("receiver_id = 20").select("name")) == [("Hall" + " " * 96,)]


def test_corrections_replace_stored_values(spark):
    db = database(spark, GOLDEN)
    before = {t: rows(spark.table(f"{db}.{t}")) for t in TABLE_ORDER}
    sheets = good_sheets(spark) | {"claims": sheet(spark, "claims", [
        ("c.xlsx", 2, "1", "2", "1", "Cancelled", "2025-03-01 10:00", "9"),
        ("c.xlsx", 3, "1", "2", "1", "Completed", "2025-03-01 10:00", "4"),
        ("c.xlsx", 4, "1", "999", "1", "Completed", "2025-03-01 10:00", "5"),
        ("c.xlsx", 5, "77", "2", "1", "Completed", "2025-03-01 10:00", "5"),
    ])}
    got = sorted(rows(row_loads.update_from_sheets(spark, db, sheets)))
    assert got == [
        ("claims", 1, "listing_id", "1", "2"),
        ("claims", 1, "timestamp", "2025-02-20 09:00:00", "2025-03-01 10:00:00"),
        ("providers", 1, "address", "1 Main St", "1 St"),
        ("providers", 1, "city", "Chennai", "Pune"),
        ("providers", 1, "name", "Corner Deli", "Changed"),
    ]
    for table in TABLE_ORDER:
        after = rows(spark.table(f"{db}.{table}"))
        assert sorted(r[0] for r in after) == sorted(r[0] for r in before[table])
        assert {r for r in after if r[0] != 1} == {r for r in before[table] if r[0] != 1}
    assert rows(row_loads.update_from_sheets(spark, db, sheets)) == []


def test_city_flows(spark, golden, sf01):
    assert sorted(rows(insights.city_flows(golden))) == [("CHENNAI", "Chennai", 1, 9), ("Chennai", "Chennai", 1, 4), ("North Chennai", "Pune", 1, 3)]
    assert same(rows(insights.city_flows(Tables.read(spark, sf01))), duck(sf01).execute(insights.CITY_FLOWS_SQL).fetchall())
