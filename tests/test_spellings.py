"""Spellings, similar names, listing versions and bursts against DuckDB or plain statements of their rules."""

import os
import re
from itertools import combinations


from larder.plans import jobs, listing_history, row_loads, spellings
from larder.schema import SPECS, TABLE_ORDER, Tables, read_table
from larder.session import scratch_path
from larder.sources import store
from larder.streaming import claim_bursts
from tests.conftest import GOLDEN, duck, make_table, make_tables, rows, same
from tests.test_load import database, sheet


def odd_or_small(data_root):
    return [p for p in (os.path.join(data_root, name) for name in ("sf0.01", "odd")) if os.path.isdir(p)]


def test_respellings_match_duckdb(spark, data_root):
    for path in odd_or_small(data_root):
        got = spellings.respellings(Tables.read(spark, path)).drop("kind")
        assert same(got.collect(), duck(path).sql(spellings.UNIFY_SPELLINGS_SQL).fetchall())


def test_tables_take_the_chosen_spellings(spark):
    db = database(spark, GOLDEN)
    before = {t: rows(spark.table(f"{db}.{t}")) for t in TABLE_ORDER}
    changes = sorted(rows(spellings.unify_spellings(spark, db)))
    assert changes == [("providers", "city", "CHENNAI", "Chennai", 1)]
    for table in TABLE_ORDER:
        expected = [tuple("Chennai" if v == "CHENNAI" else v for v in row) for row in before[table]]
        assert same(rows(spark.table(f"{db}.{table}")), expected)
    assert rows(spellings.unify_spellings(spark, db)) == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_pairs(t):
    def form(text):
        return re.sub("[ \t\n\r ]+", " ", text.lower()).strip(" ")

    out = []
    for party, table in (("provider", t.providers), ("receiver", t.receivers)):
        cities = {}
        for name, city in table.select("name", "city").where("name IS NOT NULL AND city IS NOT NULL").collect():
            names = cities.setdefault(form(city), {})
            names[name] = names.get(name, 0) + 1
        for city, names in cities.items():
            for a, b in combinations(sorted(names, key=str.encode), 2):
                x, y = form(a), form(b)
                if abs(len(x) - len(y)) <= 2 and (n := edits(x, y)) <= 2:
                    out.append((party, city, a, b, n, names[a], names[b]))
    return out


def test_similar_names_of_made_up_parties(spark):
    names = ["Corner Deli", "corner  deli", "Corner Delhi", "Cornr Dell", "Korner Dely!", "Deli", "Dl", "D", "", " ", "ab", "ba", "x" * 100, "x" * 98, None, "Épicerie", "Epicerie"]
    providers = [(i, name, "Bakery", None, city, "5") for i, (name, city) in enumerate([(n, c) for n in names for c in ("Pune", "PUNE ", None)])]
    t = make_tables(spark, {**GOLDEN, "providers": providers})
    assert same(rows(spellings.similar_parties(t)), plain_pairs(t))


def test_similar_names_of_stored_parties(spark, sf01):
    assert same(rows(jobs.similar_parties(spark, sf01)), plain_pairs(Tables.read(spark, sf01)))


def listing_sheet(spark):
    return sheet(spark, "food_listings", [
        ("a.xlsx", 2, "1", "Rice", "12", "2025-03-01", "1", "Restaurant", "Chennai", "Vegetarian", "Lunch"),
        ("a.xlsx", 3, "1", "Rice", "12", "2025-03-01", "1", "Restaurant", "Chennai", "Vegetarian", "Lunch"),
        ("b.xlsx", 2, "1", "Rice", "10", "2025-03-01", "1", "Restaurant", "Chennai", "Vegetarian", "Lunch"),
        ("b.xlsx", 3, "1", "Rice", "-1", "2025-03-01", "1", "Restaurant", "Chennai", "Vegetarian", "Lunch"),
        ("b.xlsx", 4, "9", "Dal", "5", "2025-03-01", "2", "Grocer", "Pune", "Vegan", "Lunch"),
        ("b.xlsx", 5, "2", "Rice", "30", "2025-03-02", "2", "Canteen", "Chennai", "Vegan", "Dinner"),
    ])


def test_versions_of_listings(spark):
    db = database(spark, GOLDEN)
    t = Tables.from_catalog(spark, db)
    history = listing_history.store_listing_history(t, listing_sheet(spark), f"{db}.history")
    got = sorted(rows(history.select("listing_id", "version", "quantity", "from_file", "from_row", "until_file", "until_row")))
    assert got == [
        (1, 1, 10, None, None, "a.xlsx", 2),
        (1, 2, 12, "a.xlsx", 2, "b.xlsx", 2),
        (1, 3, 10, "b.xlsx", 2, None, None),
        (2, 1, 30, None, None, None, None),
        (3, 1, 5, None, None, None, None),
        (4, 1, 0, None, None, None, None),
        (9, 1, 5, "b.xlsx", 4, None, None),
    ]
    totals = {
        workbook: rows(listing_history.listing_reports_as_of(spark, t, f"{db}.history", workbook)["total_available"])[0][0]
        for workbook in (None, "a.xlsx", "b.xlsx")
    }
    assert totals == {None: 45, "a.xlsx": 47, "b.xlsx": 50}


def test_latest_versions_equal_corrected_listings(spark, sf01):
    db = database(spark)
    for name in TABLE_ORDER:
        store.append_rows(read_table(spark, sf01, name), db, name)
    history = jobs.listing_versions(spark, sf01)
    stored = read_table(spark, sf01, "food_listings").select("listing_id")
    latest = history.where("until_file IS NULL").select(*SPECS["food_listings"].names).join(stored, "listing_id", "left_semi")
    row_loads.update_from_sheets(spark, db, {"food_listings": read_table(spark, sf01, "raw_listings")})
    corrected = spark.table(f"{db}.food_listings")
    assert latest.count() == corrected.count() and latest.exceptAll(corrected).count() == 0


def test_bursts_match_duckdb(spark, sf01):
    got = claim_bursts.run_claim_bursts(spark, f"{sf01}/claims.parque[t]", scratch_path(spark, "bursts"))
    assert same(rows(got), duck(sf01).sql(claim_bursts.CLAIM_BURSTS_SQL).fetchall())


def test_late_claim_joins_two_bursts(spark):
    source, work = scratch_path(spark, "claims"), scratch_path(spark, "bursts")

    def arrive(*claims):
        make_table(spark, "claims", claims).coalesce(1).write.mode("append").parquet(source)
        return [(r["claims"], r["total_claimed"]) for r in claim_bursts.run_claim_bursts(spark, source, work).orderBy("started").collect()]

    assert arrive((1, 1, 1, "x", "2025-01-01 09:00:00", 2), (2, 1, 1, "x", "2025-01-01 10:00:00", None)) == [(1, 2), (1, None)]
    assert arrive((3, 1, 1, "x", "2025-01-01 09:30:00", 3), (4, 1, None, "x", "2025-01-01 09:30:00", 3)) == [(3, 5)]
    assert arrive((5, 1, 1, "x", "2025-01-01 10:30:01", 1)) == [(3, 5), (1, 1)]
