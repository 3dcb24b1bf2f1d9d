"""When two spellings of a name are the same but for case and spacing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank, tab, line breaks and the no-break space.
SPACE = "[ \t\n\r\u00a0]+"


def compared(text: str | Column) -> Column:
    """A text in lower case, without white space at its ends and with each inner run of it as one blank."""
    return F.btrim(F.regexp_replace(F.lower(text), SPACE, " "))


def compared_sql(column: str) -> str:
    """:func:`compared` in DuckDB SQL."""
    return f"trim(regexp_replace(lower({column}), '[ \\t\\n\\r\\x{{00A0}}]+', ' ', 'g'), ' ')"
