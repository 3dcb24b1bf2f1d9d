"""Column expressions that read spreadsheet cells.

A sheet reader hands every cell over as text. These expressions decide which
cells are missing and convert the rest to integers, dates and date-times. They
are plain Catalyst expressions (regular expressions, casts and
``try_make_timestamp_ntz``), so they run inside whole-stage code generation
and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts a spreadsheet reader treats as an empty value, compared exactly
# (case-sensitive, untrimmed).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "None", "<NA>", "#N/A", "#NA")

# A decimal number: optional sign, digits, optional fraction, at least one digit.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# yyyy-MM-dd, optionally followed by " H:mm[:ss]" or "THH:mm[:ss]".
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(( [0-9]{1,2}|T[0-9]{2}):[0-9]{2}(:[0-9]{2})?)?$"
# M/d/yyyy, optionally followed by " H:mm[:ss]".
_US = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the cell is NULL or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def present(c: Column | str) -> Column:
    """The cell text, or NULL when the cell is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def integer_from_text(t: Column | str, type_name: str = "bigint") -> Column:
    """Convert present cell text (NULL when missing) to an integer of ``type_name``.

    The trimmed text must be a decimal number. A fraction rounds half away
    from zero, which depends on its first fractional digit alone, so the
    number is cut after that digit and rounded exactly as a decimal. Other
    text and values outside the type's range give NULL.
    """
    s = F.trim(_col(t))
    head = F.regexp_extract(s, r"^[+-]?[0-9]*(\.[0-9])?", 0)
    value = F.round(head.try_cast("decimal(21,1)"), 0)
    return F.when(s.rlike(_DECIMAL), value.try_cast(type_name))


def to_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Convert a cell to an integer of ``type_name`` ('int' or 'bigint'); NULL when missing."""
    return integer_from_text(present(c), type_name)


def timestamp_from_text(t: Column | str) -> Column:
    """Convert present cell text (NULL when missing) to a local date-time, or NULL.

    Accepted after trimming: ``yyyy-MM-dd`` or ``M/d/yyyy``, either optionally
    followed by `` H:mm[:ss]``, and ``yyyy-MM-ddTHH:mm[:ss]``. Seconds default
    to 0 and a bare date means midnight. Day-first dates such as 13/5/2025 and
    impossible dates or times give NULL. No time-zone shift is applied.
    Once a pattern has matched, its separators become spaces and one split
    on a single character (no regular expression) yields the parts.
    """
    s = F.trim(_col(t))
    iso = s.rlike(_ISO)
    us = s.rlike(_US)
    parts = F.split(F.translate(s, "-/:T", "    "), " ")

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).try_cast("int")

    year = F.when(iso, part(1)).otherwise(part(3))
    month = F.when(iso, part(2)).otherwise(part(1))
    day = F.when(iso, part(3)).otherwise(part(2))
    hour = F.coalesce(part(4), F.lit(0))
    minute = F.coalesce(part(5), F.lit(0))
    second = F.coalesce(part(6), F.lit(0))
    clock_ok = (hour < 24) & (minute < 60) & (second < 60)
    return F.when(
        (iso | us) & clock_ok,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def to_timestamp_ntz(c: Column | str) -> Column:
    """Convert a cell to a local date-time; NULL when missing or not convertible."""
    return timestamp_from_text(present(c))


def to_date(c: Column | str) -> Column:
    """Convert a cell to a calendar date, discarding any time of day."""
    return to_timestamp_ntz(c).cast("date")


def to_text(c: Column | str) -> Column:
    """Keep a text cell unchanged, NULL when missing."""
    return present(c)


def convert_text(t: Column | str, kind: str) -> Column:
    """Convert present cell text (NULL when missing) to a column kind's stored type."""
    if kind == "id":
        return integer_from_text(t, "bigint")
    if kind == "int":
        return integer_from_text(t, "int")
    if kind == "date":
        return timestamp_from_text(t).cast("date")
    if kind == "timestamp":
        return timestamp_from_text(t)
    return _col(t)


def convert(c: Column | str, kind: str) -> Column:
    """Convert a cell to the stored type of a column kind from the schema."""
    return convert_text(present(c), kind)


def too_long(c: Column | str, limit: int) -> Column:
    """True when a present cell, trailing spaces removed, exceeds ``limit`` characters."""
    c = _col(c)
    return ~is_missing(c) & (F.length(F.rtrim(c)) > F.lit(limit))


def fit(c: Column | str, limit: int) -> Column:
    """Text as a column of ``limit`` characters stores it: blanks at the end beyond the limit are cut."""
    c = _col(c)
    return F.when((F.length(c) > F.lit(limit)) & (F.length(F.rtrim(c)) <= F.lit(limit)), F.substring(c, 1, limit)).otherwise(c)


def text_too_long(t: Column | str, limit: int) -> Column:
    """:func:`too_long` for present cell text (NULL when missing)."""
    t = _col(t)
    return F.coalesce(F.length(F.rtrim(t)) > F.lit(limit), F.lit(False))
