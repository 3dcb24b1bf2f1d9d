"""Workbook and relational round trips with made-up odd text."""

import datetime as dt
import os
import zipfile

from pyspark.sql import functions as F

from larder.plans import catalog
from tests.conftest import rows

CLAIM_SHEET = "_file string, _row bigint, claim_id string, listing_id string, receiver_id string, status string, timestamp string, quantity string, note string"

# Made-up cells: Unicode, markup characters, escapes, padding and long text.
ODD = [
    ("b.xlsx", 2, "1", "2", "3", "Completed ", "2025-12-29 19:14:58", "2", None),
    ("b.xlsx", 3, "1.0", None, "", "  Pending", "29/12/2025 13:53", "-4", "café <b>&amp;</b> \"q\" 'a'"),
    ("b.xlsx", 5, "x", "y", "z", "Ünïcödé ✓ 中文", "not a date", "twelve", "_x0041_ literal"),
    ("a.xlsx", 2, "9", "9", "9", "tab\there", "NA", "nan", "x" * 5000),
    ("a.xlsx", 3, "8", "8", "8", "ctrl\x01char", "", "1", "line\nbreak"),
]


def test_sql_binds_values(golden):
    named = catalog.run_sql(golden, "SELECT provider_id FROM providers WHERE name = :name", {"name": "O'Neil Bakes"})
    assert rows(named) == [(3,)]
    placed = catalog.run_sql(golden, "SELECT COUNT(*) FROM claims WHERE quantity >= ? AND status = ?", [3, "Completed"])
    assert rows(placed) == [(3,)]
