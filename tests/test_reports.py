"""Report catalogs: hand-worked golden results, DuckDB statements, edge cases."""

import os
from collections import Counter

import pytest

from larder.plans import catalog, lookups, reports, scorecards
from larder.schema import Tables
from tests.conftest import GOLDEN, duck, make_tables, rows, same

# name -> (ordered?, expected rows on the golden fixture)
EXPECTED = {
    "city_coverage": (False, [("CHENNAI", 1, 0), ("Chennai", 2, 2), ("North Chennai", 1, 0), ("Pune", 0, 2)]),
    "quantity_by_provider_type": (True, [("Grocer", 30), ("Restaurant", 10), ("Bakery", 5)]),
    "providers_in_city": (
        False,
        [("Corner Deli", "Restaurant", "1 Main St", "555-01"), ("Idle Kitchen", "Caterer", "4 Main St", "555-04")],
    ),
    "claimed_quantity_by_receiver": (True, [("Hope House", 15), ("Night Pantry", 4)]),
    "total_available": (False, [(45,)]),
    "top_listing_city": (True, [("Chennai", 2)]),
    "listings_by_food_type": (True, [("Vegetarian", 2), ("Non-Vegetarian", 1), ("Vegan", 1)]),
    "claims_by_food_type": (False, [("Vegetarian", 4), ("Vegan", 1)]),
    "top_provider_by_claims": (True, [("O'Neil Bakes", 3)]),
    "claims_by_status": (False, [("Completed", 3), ("Pending", 1), ("Cancelled", 1)]),
    "avg_claimed_by_receiver": (False, [("Hope House", 5.0), ("Night Pantry", 2.0)]),
    "top_meal_type_by_quantity": (True, [("Dinner", 9)]),
    "donated_by_provider": (True, [("Corner Deli", 40), ("O'Neil Bakes", 5)]),
    "claims_by_provider": (False, [("Corner Deli", 2), ("O'Neil Bakes", 3)]),
    "claimed_quantity_by_food_type": (True, [("Vegetarian", 10), ("Vegan", 9)]),
    "city_coverage_sorted": (True, [("CHENNAI", 1, 0), ("Chennai", 2, 2), ("North Chennai", 1, 0), ("Pune", 0, 2)]),
    "listings_by_provider_type": (True, [("Bakery", 2), ("Grocer", 1), ("Restaurant", 1)]),
    "provider_contacts": (
        False,
        [("Corner Deli", "555-01", "Chennai"), ("Corner Deli", "555-02", "CHENNAI"), ("Idle Kitchen", "555-04", "Chennai")],
    ),
    "claims_by_receiver": (True, [("Hope House", 3), ("Night Pantry", 2)]),
    "total_quantity_available": (False, [(45,)]),
    "listings_by_location": (True, [("Chennai", 2), ("Pune", 2)]),
    "claims_by_food_name": (True, [("Bread", 3), ("Rice", 2)]),
    "completed_claims_by_provider": (True, [("Corner Deli", 2), ("O'Neil Bakes", 1)]),
    "claim_status_share": (False, [("Completed", 60.0), ("Pending", 20.0), ("Cancelled", 20.0)]),
    "avg_listing_quantity_by_receiver": (True, [("Hope House", 15.0), ("Night Pantry", 5.0)]),
    "claims_by_meal_type": (True, [("Breakfast", 3), ("Dinner", 1), ("Lunch", 1)]),
    "receivers_by_city": (True, [("Chennai", 2), ("Pune", 2)]),
    "top_foods_by_quantity": (True, [("Rice", 40), ("Bread", 5), ("Soup", 0)]),
    "chart_food_types": (False, [("Vegetarian", 2), ("Non-Vegetarian", 1), ("Vegan", 1)]),
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_golden(golden, name):
    ordered, expected = EXPECTED[name]
    got = rows(catalog.run_report(golden, name))
    if ordered:
        assert got == expected
    else:
        assert same(got, expected)


def test_lookups_golden(golden):
    assert same(rows(lookups.provider_cities(golden)), [("Chennai",), ("CHENNAI",), ("North Chennai",)])
    assert same(rows(lookups.listing_locations(golden)), [("Chennai",), ("Pune",)])
    assert same(rows(lookups.provider_names(golden)), [("Corner Deli",), ("O'Neil Bakes",), ("Idle Kitchen",)])
    assert same(rows(lookups.food_types(golden)), [("Vegetarian",), ("Non-Vegetarian",), ("Vegan",)])
    assert len(rows(lookups.filter_donations(golden))) == 4
    assert same(
        rows(lookups.search_contacts(golden, "provider", "chennai")),
        [
            ("Corner Deli", "Chennai", "555-01"),
            ("Corner Deli", "CHENNAI", "555-02"),
            ("O'Neil Bakes", "North Chennai", "555-03"),
            ("Idle Kitchen", "Chennai", "555-04"),
        ],
    )


def test_filter_combinations(golden):
    by_provider = rows(lookups.filter_donations(golden, provider="O'Neil Bakes"))
    assert sorted(r[0] for r in by_provider) == ["Bread", "Soup"]
    both = rows(lookups.filter_donations(golden, location="Chennai", food_type="Vegan"))
    assert [(r[0], r[1]) for r in both] == [("Rice", 30)]
    assert rows(lookups.filter_donations(golden, location="Chennai", provider="O'Neil Bakes")) == []
    assert len(rows(lookups.filter_donations(golden, location="Pune", provider="O'Neil Bakes", food_type="Vegetarian"))) == 1


def test_search_wildcards_and_roles(golden):
    assert sorted(r[0] for r in rows(lookups.search_contacts(golden, "receiver", "p_ne"))) == ["Night Pantry", "Quiet Trust"]
    assert len(rows(lookups.search_contacts(golden, "receiver", ""))) == 4
    assert rows(lookups.search_contacts(golden, "provider", "o'neil")) == []
    assert len(rows(lookups.search_contacts(golden, "provider", "n\\orth"))) == 1
    with pytest.raises(ValueError):
        lookups.search_contacts(golden, "donor", "x")


def test_null_city_is_one_group(spark):
    data = {k: list(v) for k, v in GOLDEN.items()}
    data["providers"] = data["providers"] + [(9, "No City", "Bakery", "9 St", None, "555-09")]
    data["receivers"] = data["receivers"] + [(9, "Nowhere", "NGO", None, "556-09"), (10, "Nowhere 2", "NGO", None, "556-10")]
    t = make_tables(spark, data)
    got = dict((r[0], (r[1], r[2])) for r in rows(reports.city_coverage(t)))
    assert got[None] == (1, 2)
    assert rows(reports.city_coverage_sorted(t))[-1][0] is None


def test_all_null_quantities_win_top_meal(spark):
    data = {k: list(v) for k, v in GOLDEN.items()}
    data["food_listings"] = data["food_listings"] + [(5, "Tea", 1, "2025-01-01", 1, "Restaurant", "Pune", "Vegan", "Supper")]
    data["claims"] = data["claims"] + [(6, 5, 4, "Completed", "2025-02-24 10:00:00", None)]
    t = make_tables(spark, data)
    assert rows(reports.top_meal_type_by_quantity(t)) == [("Supper", None)]


def test_empty_tables(spark):
    t = make_tables(spark, {k: [] for k in GOLDEN})
    assert rows(reports.total_available(t)) == [(None,)]
    assert rows(reports.total_quantity_available(t)) == [(None,)]
    assert rows(reports.top_listing_city(t)) == []
    assert rows(reports.claims_by_status(t)) == []
    assert rows(reports.claim_status_share(t)) == []


def test_scorecards_match_reports(golden):
    card = {r[0]: r[1:] for r in rows(scorecards.provider_scorecard(golden))}
    assert card == {"Corner Deli": (2, 40, 2, 2), "O'Neil Bakes": (2, 5, 3, 1)}
    rcard = {r[0]: r[1:] for r in rows(scorecards.receiver_scorecard(golden))}
    assert rcard == {"Hope House": (3, 15, 5.0, 15.0), "Night Pantry": (2, 4, 2.0, 5.0)}


def test_approximate_coverage(sf01, spark):
    t = Tables.read(spark, sf01)
    exact = {r[0]: r[1:] for r in rows(reports.city_coverage(t))}
    approx = {r[0]: r[1:] for r in rows(scorecards.city_coverage_approx(t))}
    assert exact.keys() == approx.keys()
    for city, (p, r) in exact.items():
        ap, ar = approx[city]
        for e, a in ((p, ap), (r, ar)):
            assert (a == 0) if e == 0 else abs(a - e) <= 0.05 * e


def test_status_share_sums_to_100(sf01, spark):
    t = Tables.read(spark, sf01)
    assert abs(sum(r[1] for r in rows(reports.claim_status_share(t))) - 100.0) < 1e-9


def test_partitioning_does_not_change_results(sf01, spark):
    t = Tables.read(spark, sf01)
    shuffled = Tables(**{n: t[n].repartition(13) for n in ("providers", "receivers", "food_listings", "claims")})
    for name in ("claims_by_receiver", "donated_by_provider", "city_coverage", "top_foods_by_quantity"):
        assert rows(catalog.run_report(t, name)) == rows(catalog.run_report(shuffled, name)) or same(
            rows(catalog.run_report(t, name)), rows(catalog.run_report(shuffled, name))
        )


def _duckdb_cases():
    out = [
        ("provider_scorecard", scorecards.provider_scorecard, scorecards.PROVIDER_SCORECARD_SQL),
        ("receiver_scorecard", scorecards.receiver_scorecard, scorecards.RECEIVER_SCORECARD_SQL),
    ]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", _duckdb_cases(), ids=[c[0] for c in _duckdb_cases()])
def test_matches_duckdb(spark, data_root, folder, name, fn, sql):
    import os

    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = rows(fn(Tables.read(spark, path)))
    expected = duck(path).execute(sql).fetchall()
    if "ORDER BY" in sql and "LIMIT" not in sql:
        measure = [r[1] for r in got]
        assert measure == [r[1] for r in expected]
    assert same(got, expected)


def test_type_and_provider_totals_equal_total_available(golden):
    total = rows(reports.total_available(golden))[0][0]
    assert sum(r[1] for r in rows(reports.quantity_by_provider_type(golden))) == total
    assert sum(r[1] for r in rows(reports.donated_by_provider(golden))) == total


def test_refresh_report_tables(spark, golden):
    import uuid

    from larder.session import scratch_path
    from larder.sources import store

    name = f"reports_{uuid.uuid4().hex[:8]}"
    store.ensure_database(spark, name, scratch_path(spark, name))
    counts = dict(rows(catalog.refresh_report_tables(golden, name)))
    assert list(counts) == list(catalog.REPORTS)
    for report, expected in EXPECTED.items():
        if report in counts:
            assert counts[report] == len(expected[1])
            assert spark.table(f"{name}.report_{report}").count() == len(expected[1])
    again = dict(rows(catalog.refresh_report_tables(golden, name)))
    assert again == counts


def _tallies(t):
    """Report name to its expected rows, counted row by row in plain Python."""
    providers = {r["provider_id"]: r for r in t.providers.collect()}
    receivers = {r["receiver_id"]: r for r in t.receivers.collect()}
    listings = {r["listing_id"]: r for r in t.food_listings.collect()}
    out = {name: Counter() for name in (
        "claims_by_status", "listings_by_food_type", "listings_by_location", "claims_by_food_type", "claims_by_provider", "claims_by_receiver",
        "completed_claims_by_provider", "claims_by_food_name", "claims_by_meal_type", "receivers_by_city", "listings_by_provider_type",
    )}
    for listing in listings.values():
        out["listings_by_food_type"][listing["food_type"]] += 1
        out["listings_by_location"][listing["location"]] += 1
        if listing["provider_id"] in providers:
            out["listings_by_provider_type"][providers[listing["provider_id"]]["type"]] += 1
    for receiver in receivers.values():
        out["receivers_by_city"][receiver["city"]] += 1
    for claim in t.claims.collect():
        out["claims_by_status"][claim["status"]] += 1
        if claim["receiver_id"] in receivers:
            out["claims_by_receiver"][receivers[claim["receiver_id"]]["name"]] += 1
        if listing := listings.get(claim["listing_id"]):
            out["claims_by_food_type"][listing["food_type"]] += 1
            out["claims_by_food_name"][listing["food_name"]] += 1
            out["claims_by_meal_type"][listing["meal_type"]] += 1
            if provider := providers.get(listing["provider_id"]):
                out["claims_by_provider"][provider["name"]] += 1
                out["completed_claims_by_provider"][provider["name"]] += claim["status"] == "Completed"
    out["completed_claims_by_provider"] = +out["completed_claims_by_provider"]
    return out


def test_reports_equal_plain_counts(spark, data_root):
    t = Tables.read(spark, os.path.join(data_root, "sf0.001"))
    for name, counts in _tallies(t).items():
        assert same(rows(catalog.run_report(t, name)), counts.items()), name
