import os

import duckdb
import pytest

from larder.schema import SPECS, Tables
from larder.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, app="larder-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def duck(path: str):
    """A DuckDB connection with every parquet table under ``path`` as a view."""
    con = duckdb.connect()
    for name in sorted(os.listdir(path)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}/{name}')")
    return con


# The golden fixture: seventeen hand-made stored rows with shared names, three
# spellings of a city, an apostrophe, an idle provider and receiver, a stale
# provider_type, an old expiry date and a tie for first place.
GOLDEN = {
    "providers": [
        (1, "Corner Deli", "Restaurant", "1 Main St", "Chennai", "555-01"),
        (2, "Corner Deli", "Grocer", "2 Main St", "CHENNAI", "555-02"),
        (3, "O'Neil Bakes", "Bakery", None, "North Chennai", "555-03"),
        (4, "Idle Kitchen", "Caterer", "4 Main St", "Chennai", "555-04"),
    ],
    "receivers": [
        (1, "Hope House", "Shelter", "Chennai", "556-01"),
        (2, "Hope House", "NGO", "Chennai", "556-02"),
        (3, "Night Pantry", "Charity", "Pune", "556-03"),
        (4, "Quiet Trust", "NGO", "Pune", "556-04"),
    ],
    "food_listings": [
        (1, "Rice", 10, "2025-03-01", 1, "Restaurant", "Chennai", "Vegetarian", "Lunch"),
        (2, "Rice", 30, "2025-03-02", 2, "Canteen", "Chennai", "Vegan", "Dinner"),
        (3, "Bread", 5, "2020-01-01", 3, "Bakery", "Pune", "Vegetarian", "Breakfast"),
        (4, "Soup", 0, "2025-03-04", 3, "Bakery", "Pune", "Non-Vegetarian", "Snacks"),
    ],
    "claims": [
        (1, 1, 1, "Completed", "2025-02-20 09:00:00", 4),
        (2, 2, 2, "Completed", "2025-02-20 10:00:00", 9),
        (3, 3, 1, "Pending", "2025-02-21 11:00:00", 2),
        (4, 3, 3, "Cancelled", "2025-02-22 12:00:00", 1),
        (5, 3, 3, "Completed", "2025-02-23 13:00:00", 3),
    ],
}


def make_table(spark, name, rows):
    """A stored table from tuples, dates and times given as ISO text."""
    import datetime as dt

    spec = SPECS[name]
    out = []
    for row in rows:
        values = []
        for col, v in zip(spec.columns, row):
            if v is not None and col.kind == "date" and isinstance(v, str):
                v = dt.date.fromisoformat(v)
            if v is not None and col.kind == "timestamp" and isinstance(v, str):
                v = dt.datetime.fromisoformat(v)
            values.append(v)
        out.append(tuple(values))
    return spark.createDataFrame(out, spec.struct)


def make_tables(spark, data=None) -> Tables:
    data = data or GOLDEN
    return Tables(**{name: make_table(spark, name, data[name]) for name in SPECS})


@pytest.fixture(scope="session")
def golden(spark):
    return make_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(a, b):
    def key(r):
        return repr(tuple(round(x, 6) if isinstance(x, float) else x for x in r))

    return sorted(map(tuple, a), key=key) == sorted(map(tuple, b), key=key)
