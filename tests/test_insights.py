"""Further reports: hand-worked fixture results and DuckDB statements."""

import datetime as dt
import os

import pytest

from larder.plans import insights
from larder.schema import Tables
from tests.conftest import GOLDEN, duck, make_tables, rows, same


def test_fill_rate_golden(golden):
    got = {r[0]: r[3:] for r in rows(insights.claim_fill_rate(golden))}
    # listing 3 (5 listed): claims 3, 4, 5 with one completed of quantity 3
    assert got == {1: (10, 1, 4, 0.4, False), 2: (30, 1, 9, 0.3, False), 3: (5, 3, 3, 0.6, False)}


def test_fill_rate_flags_over_claims_and_zero_listings(spark):
    data = {k: list(v) for k, v in GOLDEN.items()}
    data["claims"] = data["claims"] + [(6, 4, 4, "Completed", "2025-02-24 10:00:00", 2), (7, 1, 4, "Completed", "2025-02-24 10:00:00", 7)]
    got = {r[0]: r[3:] for r in rows(insights.claim_fill_rate(make_tables(spark, data)))}
    assert got[4] == (0, 1, 2, None, True)
    assert got[1] == (10, 2, 11, 1.1, True)


def test_monthly_golden(golden):
    got = rows(insights.monthly_claims_by_receiver_type(golden))
    feb = dt.date(2025, 2, 1)
    assert got == [("Charity", feb, 2, 4), ("NGO", feb, 1, 9), ("Shelter", feb, 2, 6)]


def test_expiring_golden(golden):
    got = rows(insights.expiring_unclaimed(golden, dt.date(2025, 3, 1), 5))
    assert got == [("Pune", 1, 0)]
    assert rows(insights.expiring_unclaimed(golden, dt.date(2026, 1, 1), 5)) == []


CASES = [
    ("claim_fill_rate", insights.claim_fill_rate, insights.CLAIM_FILL_RATE_SQL),
    ("monthly_claims_by_receiver_type", insights.monthly_claims_by_receiver_type, insights.MONTHLY_CLAIMS_BY_RECEIVER_TYPE_SQL),
    ("expiring_unclaimed", insights.expiring_unclaimed, insights.EXPIRING_UNCLAIMED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, folder, name, fn, sql):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = rows(fn(Tables.read(spark, path)))
    expected = duck(path).execute(sql).fetchall()
    if "ORDER BY" in sql:
        assert [r[:2] for r in got] == [tuple(r[:2]) for r in expected]
    assert same(got, expected)
