"""Reports on claims from stored totals: equal to the reports over the claims themselves, also after new workbooks."""

import os

import pytest

from larder.plans import catalog
from larder.plans.claim_totals import claim_reports, claim_totals
from larder.schema import TABLE_ORDER, Tables
from larder.session import materialise, scratch_path
from larder.sources import store
from larder.streaming import claim_reports as current
from tests.conftest import GOLDEN, rows, same
from tests.test_load import database
from tests.test_streams import raw


def figures(t):
    names = claim_reports(claim_totals(t.claims, t))
    return rows(catalog.figures_of({name: catalog.run_report(t, name) for name in names}))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_give_the_catalog_reports(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables here")
    t = Tables.read(spark, path)
    reports = claim_reports(materialise(claim_totals(t.claims, t)))
    assert len(reports) == 14
    assert all(report.dtypes == catalog.run_report(t, name).dtypes for name, report in reports.items())
    assert same(rows(catalog.figures_of(reports)), figures(t))


def arrive(spark, source, *claims):
    """A made-up workbook of claims reaches the folder."""
    raw(spark, [(*claim, None) for claim in claims]).coalesce(1).write.mode("append").parquet(source)


def test_workbooks_update_the_reports(spark):
    db, work, source = database(spark, GOLDEN), scratch_path(spark, "reports"), scratch_path(spark, "sheets")
    first = [
        ("d1.xlsx", 2, "10", "1", "1", "Completed", "2025-12-01 10:00", "2"),
        ("d1.xlsx", 3, "11", "4", "3", "Pending" + " " * 30, "2025-12-01 11:00", "3"),
        ("d1.xlsx", 4, "12", "999", "2", "Pending", "2025-12-01 11:00", "3"),
    ]
    second = [("d2.xlsx", 2, "10", "2", "2", "Pending", "2025-12-02 11:00", "9"), ("d2.xlsx", 3, "13", "3", "1", "Completed", "2025-12-02 11:00", "5")]
    for workbook, stored in ((first, 7), (second, 8), (first, 8)):
        arrive(spark, source, *workbook)
        got = rows(current.update_claim_reports(spark, db, source, work))
        t = store.stored_tables(spark, db)
        assert t.claims.count() == stored
        assert same(got, figures(t))


def test_stored_tables_and_sheets(spark, sf01):
    db = database(spark)
    for name in TABLE_ORDER:
        store.append_rows(Tables.read(spark, sf01)[name], db, name)
    got = current.update_claim_reports(spark, db, f"{sf01}/raw_claims.parque[t]", scratch_path(spark, "reports"))
    assert same(rows(got), figures(store.stored_tables(spark, db)))
