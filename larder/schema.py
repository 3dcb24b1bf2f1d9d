"""Table specifications and the bundle of four stored tables.

The stored schema is fixed: ids are ``bigint``, quantities ``int``, the
expiry date a ``date`` and the claim time a ``timestamp_ntz``. Each text
column may carry a length limit, as a ``VARCHAR(n)`` would. Parquet tables
cannot enforce keys, ``NOT NULL`` or checks, so the specs below drive the
violation finders in :mod:`larder.operators.validate` instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ID = "id"
INT = "int"
DATE = "date"
TIMESTAMP = "timestamp"
TEXT = "text"

SPARK_TYPES = {
    ID: T.LongType(),
    INT: T.IntegerType(),
    DATE: T.DateType(),
    TIMESTAMP: T.TimestampNTZType(),
    TEXT: T.StringType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    kind: str
    limit: int | None = None
    required: bool = True


@dataclass(frozen=True)
class TableSpec:
    """One stored table: columns in order, key, references and value rule.

    ``min_quantity`` is the smallest quantity the table accepts (listings may
    hold 0, claims need at least 1). ``references`` maps a column to the
    parent table whose key it names.
    """

    name: str
    columns: tuple[Column, ...]
    key: str
    references: dict[str, str] = field(default_factory=dict)
    min_quantity: int | None = None

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, SPARK_TYPES[c.kind]) for c in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {SPARK_TYPES[c.kind].simpleString()}" for c in self.columns)

    @property
    def raw_struct(self) -> T.StructType:
        """Schema of a sheet of this table as a reader returns it: all text."""
        fields = [T.StructField("_file", T.StringType()), T.StructField("_row", T.LongType())]
        return T.StructType(fields + [T.StructField(c.name, T.StringType()) for c in self.columns])


PROVIDERS = TableSpec(
    "providers",
    (
        Column("provider_id", ID),
        Column("name", TEXT, 100),
        Column("type", TEXT, 50),
        Column("address", TEXT, None, required=False),
        Column("city", TEXT, 50),
        Column("contact", TEXT, 50),
    ),
    key="provider_id",
)

RECEIVERS = TableSpec(
    "receivers",
    (
        Column("receiver_id", ID),
        Column("name", TEXT, 100),
        Column("type", TEXT, 50),
        Column("city", TEXT, 50),
        Column("contact", TEXT, 50),
    ),
    key="receiver_id",
)

FOOD_LISTINGS = TableSpec(
    "food_listings",
    (
        Column("listing_id", ID),
        Column("food_name", TEXT, 100),
        Column("quantity", INT),
        Column("expiry_date", DATE),
        Column("provider_id", ID),
        Column("provider_type", TEXT, 50),
        Column("location", TEXT, 50),
        Column("food_type", TEXT, 50),
        Column("meal_type", TEXT, 50),
    ),
    key="listing_id",
    references={"provider_id": "providers"},
    min_quantity=0,
)

CLAIMS = TableSpec(
    "claims",
    (
        Column("claim_id", ID),
        Column("listing_id", ID),
        Column("receiver_id", ID),
        Column("status", TEXT, 20),
        Column("timestamp", TIMESTAMP),
        Column("quantity", INT),
    ),
    key="claim_id",
    references={"listing_id": "food_listings", "receiver_id": "receivers"},
    min_quantity=1,
)

# Parents before children: the order of loads, and the reverse of drops.
TABLE_ORDER = ("providers", "receivers", "food_listings", "claims")
SPECS: dict[str, TableSpec] = {s.name: s for s in (PROVIDERS, RECEIVERS, FOOD_LISTINGS, CLAIMS)}

# Sheet headers that name a stored column under another name.
HEADER_ALIASES = {"food_id": "listing_id"}

# Each stored table's sheet, as the raw tables are named.
RAW_NAMES = {
    "providers": "raw_providers",
    "receivers": "raw_receivers",
    "food_listings": "raw_listings",
    "claims": "raw_claims",
}


@dataclass
class Tables:
    """The four stored tables as DataFrames."""

    providers: DataFrame
    receivers: DataFrame
    food_listings: DataFrame
    claims: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @property
    def spark(self) -> SparkSession:
        return self.providers.sparkSession

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Tables:
        """Read ``<path>/<table>.parquet`` for each stored table, with its fixed schema.

        Declaring the schema spares the footer reads of schema inference.
        """
        return cls(**{name: read_table(spark, path, name, SPECS[name].struct) for name in TABLE_ORDER})

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Tables:
        return cls(**{name: spark.table(f"{database}.{name}") for name in TABLE_ORDER})


def read_table(spark: SparkSession, path: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table stored as ``<path>/<name>.parquet``, inferring its schema unless given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path.rstrip('/')}/{name}.parquet")


def read_sheets(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The four raw sheet tables under ``path``, keyed by stored table name."""
    return {name: read_table(spark, path, RAW_NAMES[name]) for name in TABLE_ORDER}
