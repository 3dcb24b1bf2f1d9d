"""Sort orders and text patterns shared by the reports and searches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def top(measure: str, key: str) -> list[Column]:
    """Largest measure first with NULL ranking highest, ties by key ascending.

    Keys compare in binary order with NULL last, so every ranked report has a
    single well-defined order.
    """
    return [F.desc_nulls_first(measure), F.asc_nulls_last(key)]


def contains_pattern(text: str) -> str:
    """An ILIKE pattern matching any value that contains ``text``.

    ``%`` and ``_`` typed by the user stay wildcards and a backslash escapes
    the next ``%``, ``_`` or backslash. A backslash before any other character
    is dropped, since Spark rejects such an escape.
    """
    out: list[str] = []
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            nxt = text[i + 1] if i + 1 < len(text) else ""
            if nxt in ("%", "_", "\\"):
                out.append(ch + nxt)
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return f"%{''.join(out)}%"
