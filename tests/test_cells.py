"""Cell conversion rules on made-up spreadsheet cells."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.functions.cells import is_missing, to_date, to_integer, to_timestamp_ntz, too_long
from larder.functions.ordering import contains_pattern


def convert(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(fn(F.col("c"))).collect()]


def test_missing_tokens(spark):
    values = [None, "", "NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "None", "<NA>", "#N/A", "#NA", " ", "na", " NA", "-"]
    assert convert(spark, values, is_missing) == [True] * 13 + [False] * 4


@pytest.mark.parametrize(
    "cell,expected",
    [
        ("123", 123), (" 123 ", 123), ("123.0", 123), ("12.5", 13), ("-12.5", -13), ("12.49", 12),
        ("-0.4", 0), ("+7", 7), (".5", 1), ("5.", 5), ("007", 7), ("twelve", None), ("1e3", None),
        ("1,000", None), ("", None), ("NA", None), ("-", None), ("9223372036854775807", 9223372036854775807),
        ("9223372036854775808", None), ("0.49999999999999999999999", 0), ("400000090009.0", 400000090009),
    ],
)
def test_integers(spark, cell, expected):
    assert convert(spark, [cell], lambda c: to_integer(c, "bigint")) == [expected]


def test_int_range(spark):
    assert convert(spark, ["2147483647", "2147483648", "-2147483648", "-2147483649"], lambda c: to_integer(c, "int")) == [
        2147483647, None, -2147483648, None,
    ]


@pytest.mark.parametrize(
    "cell,expected",
    [
        ("2025-03-05", dt.datetime(2025, 3, 5)),
        ("2025-03-05 14:00:00", dt.datetime(2025, 3, 5, 14)),
        ("2025-03-05 7:05", dt.datetime(2025, 3, 5, 7, 5)),
        ("2025-03-05T07:05:09", dt.datetime(2025, 3, 5, 7, 5, 9)),
        ("2025-03-05T07:05", dt.datetime(2025, 3, 5, 7, 5)),
        ("3/5/2025", dt.datetime(2025, 3, 5)),
        ("12/29/2025 7:13", dt.datetime(2025, 12, 29, 7, 13)),
        ("  2025-12-31 11:46:16   ", dt.datetime(2025, 12, 31, 11, 46, 16)),
        ("13/5/2025", None), ("29/12/2025 13:53", None), ("2025-02-30", None), ("2025-03-05 24:00", None),
        ("2025-03-05 10:60", None), ("2025-03-05 10:00:60", None), ("2025-03-05T7:05", None),
        ("not a date", None), ("yesterday", None), ("2025-3-5", None), ("3/5/25", None), ("nan", None),
    ],
)
def test_timestamps(spark, cell, expected):
    assert convert(spark, [cell], to_timestamp_ntz) == [expected]


def test_dates_drop_time(spark):
    assert convert(spark, ["2025-03-05 14:00:00", "3/5/2025"], to_date) == [dt.date(2025, 3, 5)] * 2


def test_length_ignores_trailing_spaces_only(spark):
    assert convert(spark, ["abcde", "abcde   ", " abcde", "abcdé", "NA", None], lambda c: too_long(c, 5)) == [
        False, False, True, False, False, False,
    ]


def test_contains_pattern():
    assert contains_pattern("chennai") == "%chennai%"
    assert contains_pattern("p_ne") == "%p_ne%"
    assert contains_pattern("a\\%b") == "%a\\%b%"
    assert contains_pattern("n\\orth") == "%north%"
