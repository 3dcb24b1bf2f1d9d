"""Sheet cleaning and violation finders: made-up sheets and DuckDB statements."""

import os

import pytest
from pyspark.sql import functions as F

from larder.operators import clean, validate
from larder.schema import SPECS, Tables, read_sheets
from tests.conftest import make_tables, rows, same

CLAIM_SHEET = "_file string, _row bigint, claim_id string, listing_id string, receiver_id string, status string, timestamp string, quantity string, note string"


def claim_sheet(spark, data):
    return spark.createDataFrame(data, CLAIM_SHEET)


def test_conform_matches_headers(spark):
    df = spark.createDataFrame(
        [("a.xlsx", 2, "1", "2", "3", "Completed", "2025-01-01", "4", "x")],
        "_file string, _row bigint, ` Claim_ID ` string, food_id string, RECEIVER_ID string, Status string, timestamp string, quantity string, note string",
    )
    out = clean.conform_columns(df, SPECS["claims"])
    assert out.columns == ["_file", "_row", *SPECS["claims"].names]
    assert rows(out) == [("a.xlsx", 2, "1", "2", "3", "Completed", "2025-01-01", "4")]
    assert rows(clean.missing_columns(spark, {"claims": df})) == []
    short = df.drop("quantity")
    assert rows(clean.missing_columns(spark, {"claims": short})) == [("claims", "quantity")]


def test_drop_incomplete_counts_address(spark):
    df = spark.createDataFrame(
        [
            ("p.xlsx", 2, "1", "A", "Bakery", "1 St", "Pune", "555"),
            ("p.xlsx", 3, "2", "B", "Bakery", "NA", "Pune", "555"),
            ("p.xlsx", 4, "3", "C", "Bakery", " ", "Pune", "555"),
            ("p.xlsx", 5, "4", "D", "Bakery", None, "Pune", "555"),
        ],
        "_file string, _row bigint, provider_id string, name string, type string, address string, city string, contact string",
    )
    assert [r[1] for r in rows(clean.drop_incomplete(df, SPECS["providers"]))] == [2, 4]


def test_duplicates_keep_first_position(spark):
    df = claim_sheet(
        spark,
        [
            ("b.xlsx", 2, "1", "2", "3", "Completed", "2025-01-01", "4", None),
            ("a.xlsx", 9, "1", "2", "3", "Completed", "2025-01-01", "4", "note"),
            ("a.xlsx", 3, "1", "2", "3", "Completed", "1/1/2025", "4", None),
            ("a.xlsx", 4, None, None, "3", "Completed", "1/1/2025", "4", None),
            ("a.xlsx", 5, None, None, "3", "Completed", "1/1/2025", "4", None),
        ],
    )
    got = sorted(rows(clean.drop_duplicate_rows(df, SPECS["claims"])), key=lambda r: (r[0], r[1]))
    assert [(r[0], r[1]) for r in got] == [("a.xlsx", 3), ("a.xlsx", 4), ("a.xlsx", 9)]


def test_coerce_flags_failures_only(spark):
    df = claim_sheet(
        spark,
        [
            ("a", 2, "1.0", "x", "NA", " Completed ", "13/5/2025", "2.5", None),
            ("a", 3, " 7 ", "8", "9", "NULL", "2025-05-13 10:00", "", None),
        ],
    )
    got = {r["_row"]: r for r in clean.coerce_types(df, SPECS["claims"]).collect()}
    assert got[2]["claim_id"] == 1 and got[2]["listing_id"] is None and got[2]["receiver_id"] is None
    assert got[2]["status"] == " Completed " and got[2]["quantity"] == 3
    assert got[2]["failed"] == ["listing_id", "timestamp"]
    assert got[3]["status"] is None and got[3]["quantity"] is None and got[3]["failed"] == []


def test_key_rules(spark):
    stored = make_tables(spark)
    df = claim_sheet(
        spark,
        [
            ("a", 2, "1", "1", "1", "Completed", "2025-01-01", "1", None),
            ("a", 3, "9", "1", "1", "Completed", "2025-01-01", "1", None),
            ("a", 4, "9.0", "77", "1", "Completed", "2025-01-01", "0", None),
            ("a", 5, "abc", "1", "88", "Completed", "2025-01-01", "1", None),
        ],
    )
    keys = rows(validate.primary_key_violations({"claims": df}, stored))
    assert same(keys, [("claims", "a", 2, "stored"), ("claims", "a", 3, "repeated"), ("claims", "a", 4, "repeated"), ("claims", "a", 5, "null")])
    refs = rows(validate.foreign_key_violations({"claims": df}, stored))
    assert same(refs, [("claims", "a", 4, "listing_id"), ("claims", "a", 5, "receiver_id")])
    checks = rows(validate.check_violations({"claims": df}))
    assert checks == [("claims", "a", 4, "quantity")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_batch_is_the_union_of_finders(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    stored = Tables.read(spark, path)
    sheets = read_sheets(spark, path)
    cols = ["table_name", "_file", "_row", "column"]
    keys = {t: SPECS[t].key for t in SPECS}
    expected = set()
    for df, rule in (
        (validate.null_violations(sheets), "missing"),
        (validate.type_violations(sheets), "type"),
        (validate.length_violations(sheets), "length"),
        (validate.check_violations(sheets), "check"),
        (validate.foreign_key_violations(sheets, stored), "foreign_key"),
    ):
        expected |= {(*r, rule) for r in rows(df.select(*cols))}
    for t, f, r, rule in rows(validate.primary_key_violations(sheets, stored)):
        if rule != "null":
            expected.add((t, f, r, keys[t], f"key_{rule}"))
    got = rows(validate.validate_batch(sheets, stored))
    assert len(got) == len(set(got))
    assert set(got) == expected
