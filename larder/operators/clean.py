"""Sheet cleaning: expected columns, incomplete and duplicate rows, typing.

A sheet is a DataFrame of text cells plus ``_file`` (the workbook) and
``_row`` (the sheet row, header is row 1). The pair orders rows the way the
workbooks list them, which decides which copy of a row or key comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import cells_sql
from larder.functions.cells import convert, convert_text, fit, is_missing, present
from larder.schema import HEADER_ALIASES, RAW_NAMES, SPECS, TABLE_ORDER, TableSpec

POSITION = ("_file", "_row")


def normalize_header(name: str) -> str:
    """A sheet header as a stored column name: trimmed, lower-cased, aliased."""
    key = name.strip().lower()
    return HEADER_ALIASES.get(key, key)


def header_map(df: DataFrame) -> dict[str, str]:
    """Stored column name -> the sheet's own header, for content columns."""
    out: dict[str, str] = {}
    for name in df.columns:
        if name in POSITION:
            continue
        out.setdefault(normalize_header(name), name)
    return out


def extra_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """Sheet headers that name no column of the table."""
    expected = set(spec.names)
    return [n for n in df.columns if n not in POSITION and normalize_header(n) not in expected]


def conform_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep ``_file``, ``_row`` and the table's columns, in schema order.

    Headers match ignoring case and surrounding spaces, and ``food_id``
    stands for ``listing_id``. A column absent from the sheet comes out NULL;
    :func:`missing_columns` reports it. Other columns are dropped, so Catalyst
    prunes them from the scan.
    """
    headers = header_map(df)
    cols = [F.col(p) for p in POSITION]
    for c in spec.columns:
        src = headers.get(c.name)
        cols.append((F.col(f"`{src}`") if src is not None else F.lit(None).cast("string")).alias(c.name))
    return df.select(*cols)


MISSING_COLUMNS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("column", T.StringType())]
)


def missing_columns(spark: SparkSession, sheets: dict[str, DataFrame]) -> DataFrame:
    """Expected columns absent from each sheet's header: ``table_name, column``.

    A table with a row here is skipped by the clean load. Only the headers
    are inspected, so no data is read.
    """
    rows = []
    for name in TABLE_ORDER:
        if name not in sheets:
            continue
        present_names = set(header_map(sheets[name]))
        rows += [(name, c) for c in SPECS[name].names if c not in present_names]
    return spark.createDataFrame(rows, MISSING_COLUMNS_SCHEMA)


def drop_incomplete(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows none of whose expected cells is missing, nullable ones included."""
    df = conform_columns(df, spec)
    keep = F.lit(True)
    for name in spec.names:
        keep = keep & ~is_missing(F.col(name))
    return df.where(keep)


def drop_duplicate_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per group of rows equal in all expected columns, the first kept.

    Cells compare as raw text and NULL equals NULL. The kept row is the member
    with the smallest ``(_file, _row)``. The aggregation combines each group
    on the map side before the shuffle, so a heavily repeated row costs one
    partial row per task, not one row per copy.
    """
    df = conform_columns(df, spec)
    first = F.min(F.struct(*POSITION)).alias("_first")
    return (
        df.groupBy(*spec.names)
        .agg(first)
        .select(F.col("_first._file").alias("_file"), F.col("_first._row").alias("_row"), *spec.names)
    )


def parse_expiry_date(df: DataFrame) -> DataFrame:
    """``_file, _row, expiry_date``: each listing cell as a date, time of day dropped."""
    df = conform_columns(df, SPECS["food_listings"])
    return df.select(*POSITION, convert("expiry_date", "date").alias("expiry_date"))


def parse_claim_timestamp(df: DataFrame) -> DataFrame:
    """``_file, _row, timestamp``: each claim cell as a local date-time."""
    df = conform_columns(df, SPECS["claims"])
    return df.select(*POSITION, convert("timestamp", "timestamp").alias("timestamp"))


def text_column(name: str) -> str:
    """Name of the present-text copy of a column in :func:`typed_cells` output."""
    return f"_text_{name}"


def typed_cells(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Sheet rows with every cell converted, in three plain projections.

    Returns ``_file, _row``, the table's columns in their stored types,
    ``failed`` (columns whose present cell did not convert, in schema order)
    and ``_text_<column>``: each cell's text, NULL when missing. Each stage
    refers to the previous one by column, so every cell is tested for
    missing tokens once and converted once, and the generated code stays
    small enough for whole-stage code generation.
    """
    conformed = conform_columns(df, spec)
    texts = [text_column(c) for c in spec.names]
    text = conformed.select(*POSITION, *[present(c).alias(text_column(c)) for c in spec.names])
    typed = text.select(*POSITION, *texts, *[convert_text(text_column(c.name), c.kind).alias(c.name) for c in spec.columns])
    flags = [
        F.when(F.col(text_column(c.name)).isNotNull() & F.col(c.name).isNull(), F.lit(c.name))
        for c in spec.columns
        if c.kind != "text"
    ]
    failed = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
    return typed.select(*POSITION, *spec.names, failed.alias("failed"), *texts)


def fit_limits(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Texts as they are stored: blanks at the end that exceed a column's limit are cut."""
    return df.withColumns({c.name: fit(c.name, c.limit) for c in spec.columns if c.limit and c.name in df.columns})


def coerce_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cells converted to the stored types, plus ``failed``: columns that would not convert.

    Missing cells become NULL and are no failure; text stays as typed.
    """
    return typed_cells(df, spec).select(*POSITION, *spec.names, "failed")


# -------------------------------------------------------- DuckDB statements
# DuckDB statements stating what the claim, provider and listing sheet
# functions above return, over tables registered under their own names.


def _sql_columns(spec: TableSpec) -> str:
    return ", ".join(spec.names)


CONFORM_COLUMNS_SQL = f"SELECT _file, _row, {_sql_columns(SPECS['claims'])} FROM raw_claims"

def _missing_columns_sql() -> str:
    parts = []
    for name in TABLE_ORDER:
        raw = RAW_NAMES[name]
        expected = ", ".join(f"('{c}')" for c in SPECS[name].names)
        header = (
            "SELECT CASE WHEN lower(trim(column_name)) = 'food_id' THEN 'listing_id' "
            f"ELSE lower(trim(column_name)) END FROM information_schema.columns WHERE table_name = '{raw}'"
        )
        parts.append(
            f"SELECT '{name}' AS table_name, e.\"column\" FROM (VALUES {expected}) AS e(\"column\") "
            f"WHERE e.\"column\" NOT IN ({header})"
        )
    return " UNION ALL ".join(parts)


MISSING_COLUMNS_SQL = _missing_columns_sql()


def _drop_incomplete_sql() -> str:
    spec = SPECS["providers"]
    keep = " AND ".join(f"NOT {cells_sql.missing(c)}" for c in spec.names)
    return f"SELECT _file, _row, {_sql_columns(spec)} FROM raw_providers WHERE {keep}"


DROP_INCOMPLETE_SQL = _drop_incomplete_sql()

DROP_DUPLICATE_ROWS_SQL = (
    f"SELECT _file, _row, {_sql_columns(SPECS['claims'])} FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY {_sql_columns(SPECS['claims'])} ORDER BY _file, _row) AS rn "
    f"FROM raw_claims) WHERE rn = 1"
)


def _parse_sql() -> tuple[str, str]:
    expiry = f"SELECT _file, _row, {cells_sql.to_date('expiry_date')} AS expiry_date FROM raw_listings"
    stamp = f"SELECT _file, _row, {cells_sql.to_timestamp('timestamp')} AS timestamp FROM raw_claims"
    return expiry, stamp


PARSE_EXPIRY_DATE_SQL, PARSE_CLAIM_TIMESTAMP_SQL = _parse_sql()


def _coerce_sql() -> str:
    spec = SPECS["claims"]
    cols = ", ".join(f"{cells_sql.convert(c.name, c.kind)} AS {c.name}" for c in spec.columns)
    flags = ", ".join(
        f"CASE WHEN NOT {cells_sql.missing(c.name)} AND {cells_sql.convert(c.name, c.kind)} IS NULL "
        f"THEN '{c.name}' END"
        for c in spec.columns
        if c.kind != "text"
    )
    return f"SELECT _file, _row, {cols}, list_filter([{flags}], lambda x: x IS NOT NULL) AS failed FROM raw_claims"


COERCE_TYPES_SQL = _coerce_sql()
