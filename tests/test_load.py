"""Clean and strict loads, bootstrap, refresh and listing changes on small made-up sheets."""

import uuid

import pytest

from larder.operators import listings, validate
from larder.schema import SPECS, TABLE_ORDER, Tables
from larder.session import scratch_path
from larder.sources import store
from tests.conftest import GOLDEN, make_table, rows


def sheet(spark, table, data):
    return spark.createDataFrame(data, SPECS[table].raw_struct)


def database(spark, seed=None):
    name = f"t_{uuid.uuid4().hex[:10]}"
    store.ensure_database(spark, name, scratch_path(spark, name))
    store.ensure_tables(spark, name)
    if seed:
        for table in TABLE_ORDER:
            store.append_rows(make_table(spark, table, seed[table]), name, table)
    return name


def good_sheets(spark):
    return {
        "providers": sheet(spark, "providers", [
            ("p.xlsx", 2, "10", "New Deli", "Restaurant", "9 St", "Pune", "555-10"),
            ("p.xlsx", 3, "10", "New Deli", "Restaurant", "9 St", "Pune", "555-10"),
            ("p.xlsx", 4, "1", "Changed", "Restaurant", "1 St", "Pune", "555-01"),
            ("p.xlsx", 5, "11", "No Address", "Bakery", "NA", "Pune", "555-11"),
        ]),
        "receivers": sheet(spark, "receivers", [
            ("r.xlsx", 2, "20", "Hall", "NGO", "Pune", "556-20"),
        ]),
        "food_listings": sheet(spark, "food_listings", [
            ("f.xlsx", 2, "30", "Dal", "5", "2025-03-05 14:00:00", "10", "Restaurant", "Pune", "Vegan", "Lunch"),
            ("f.xlsx", 3, "30", "Dal", "6", "3/5/2025", "10", "Restaurant", "Pune", "Vegan", "Lunch"),
        ]),
        "claims": sheet(spark, "claims", [
            ("c.xlsx", 2, "40", "30", "20", "Completed", "2025-03-01 10:00", "2"),
            ("c.xlsx", 3, "1", "999", "20", "Completed", "2025-03-01 10:00", "2"),
        ]),
    }


def status(df):
    return {r["table_name"]: tuple(r)[1:] for r in df.collect()}


def test_add_listings(spark):
    db = database(spark, GOLDEN)
    requests = spark.createDataFrame(
        [
            (1, "Dal", 5, __import__("datetime").date(2025, 4, 1), 2, "Pune", "Vegan", "Lunch"),
            (2, "Dal", 5, __import__("datetime").date(2025, 4, 1), 99, "Pune", "Vegan", "Lunch"),
            (3, "Dal", 0, __import__("datetime").date(2025, 4, 1), 2, "Pune", "Vegan", "Lunch"),
            (4, "Dal", 5, __import__("datetime").date(2025, 4, 1), 2, "Pune", "Vegan", "Brunch"),
            (5, "Dal", 5, None, 2, "Pune", "Vegan", "Lunch"),
            (6, "Tea", 2, __import__("datetime").date(2025, 4, 1), 3, "Pune", "Vegetarian", "Snacks"),
        ],
        "request_id bigint, food_name string, quantity int, expiry_date date, provider_id bigint, location string, food_type string, meal_type string",
    )
    out = {r[0]: tuple(r)[1:] for r in listings.apply_additions(spark, db, requests).collect()}
    assert out[1] == ("inserted", 5, "Grocer")
    assert all(out[i][0] == "rejected" and out[i][1] is None for i in (2, 3, 4, 5))
    assert out[6][0] == "inserted" and out[6][2] == "Bakery"
    t = Tables.from_catalog(spark, db)
    assert t.food_listings.count() == 6
    keys = [r[0] for r in t.food_listings.select("listing_id").collect()]
    assert len(set(keys)) == 6


def test_delete_listings(spark):
    db = database(spark, GOLDEN)
    removals = spark.createDataFrame([(4,), (3,), (99,), (4,)], "listing_id bigint")
    out = dict(rows(listings.apply_deletions(spark, db, removals)))
    assert out == {4: "deleted", 3: "blocked", 99: "not_found"}
    t = Tables.from_catalog(spark, db)
    assert sorted(r[0] for r in t.food_listings.select("listing_id").collect()) == [1, 2, 3]
    assert t.claims.count() == 5
    orphans = t.claims.join(t.food_listings, "listing_id", "left_anti").count()
    assert orphans == 0


def test_add_then_delete_restores(spark):
    db = database(spark, GOLDEN)
    before = sorted(rows(Tables.from_catalog(spark, db).food_listings))
    requests = spark.createDataFrame(
        [(1, "Dal", 5, __import__("datetime").date(2025, 4, 1), 2, "Pune", "Vegan", "Lunch")],
        "request_id bigint, food_name string, quantity int, expiry_date date, provider_id bigint, location string, food_type string, meal_type string",
    )
    added = listings.apply_additions(spark, db, requests).collect()
    removals = spark.createDataFrame([(added[0]["listing_id"],)], "listing_id bigint")
    listings.apply_deletions(spark, db, removals).collect()
    assert sorted(rows(Tables.from_catalog(spark, db).food_listings)) == before


def test_stopped_listing_rewrites_lose_nothing(spark):
    """A rewrite that stops before, between or after the renames is put right by the next run."""
    for stop_at in ("RENAME TO {0}._food_listings_old", "RENAME TO {0}.food_listings", "DROP TABLE {0}._food_listings_old"):
        name = database(spark, GOLDEN)
        removals = spark.createDataFrame([(4,), (1,)], "listing_id long")

        class Stopping:
            """The session, failing at one statement."""

            def __getattr__(self, attribute):
                return getattr(spark, attribute)

            def sql(self, statement):
                if stop_at.format(name) in statement:
                    raise InterruptedError(statement)
                return spark.sql(statement)

        with pytest.raises(InterruptedError):
            listings.apply_deletions(Stopping(), name, removals)
        listings.apply_deletions(spark, name, removals)
        assert sorted(r[0] for r in spark.table(f"{name}.food_listings").select("listing_id").collect()) == [1, 2, 3]
        assert not spark.catalog.tableExists(f"{name}._food_listings_old")


class Stopping:
    """The session, failing before or after its nth statement that renames or drops a table."""

    def __init__(self, spark, stop_at, after):
        self.spark, self.left, self.after = spark, stop_at, after

    def __getattr__(self, attribute):
        return getattr(self.spark, attribute)

    def sql(self, statement):
        if not statement.startswith(("ALTER", "DROP")):
            return self.spark.sql(statement)
        self.left -= 1
        if self.left < 0 and not self.after:
            raise InterruptedError(statement)
        self.spark.sql(statement)
        if self.left < 0:
            raise InterruptedError(statement)


def test_nothing_is_dropped_beside_a_table_made_by_others(spark):
    db = database(spark, GOLDEN)
    removals = spark.createDataFrame([(4,)], "listing_id long")
    with pytest.raises(InterruptedError):
        listings.apply_deletions(Stopping(spark, 1, True), db, removals)
    spark.sql(f"CREATE TABLE {db}.food_listings ({SPECS['food_listings'].ddl}) USING parquet")
    with pytest.raises(RuntimeError):
        listings.apply_deletions(spark, db, removals)
    assert spark.table(f"{db}._food_listings_old").count() == 4


def test_bad_rows_are_quarantined(spark):
    db = database(spark, GOLDEN)
    sheets = {"receivers": sheet(spark, "receivers", [
        ("r.xlsx", 2, "1", "x" * 101, "NGO", "Pune", "556"),
        ("r.xlsx", 3, "22", "Hall", "NGO", "Pune", "557"),
        ("r.xlsx", 4, "23", "Hall", "NA", "Pune", "558"),
    ])}
    found = validate.write_validation(spark, db, sheets, Tables.from_catalog(spark, db))
    assert sorted(rows(found.select("_row", "column", "rule"))) == [(2, "name", "length"), (2, "receiver_id", "key_stored"), (4, "type", "missing")]
    kept = spark.table(f"{db}.quarantine_receivers").select("_row", "receiver_id", "reasons")
    assert sorted(rows(kept)) == [(2, "1", ["key_stored:receiver_id", "length:name"]), (4, "23", ["missing:type"])]
