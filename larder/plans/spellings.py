"""One spelling for each city, food and status, and parties stored twice under similar names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.spelling import compared, compared_sql
from larder.schema import SPECS, TABLE_ORDER, Tables
from larder.session import materialise
from larder.sources import store

# The columns that hold each kind of value.
KINDS = {
    "city": [("providers", "city"), ("receivers", "city"), ("food_listings", "location")],
    "food": [("food_listings", "food_name")],
    "status": [("claims", "status")],
}


def respellings(t: Tables) -> DataFrame:
    """The values that another spelling replaces: ``kind, table_name, column, old_value, new_value, changed_rows``.

    Values of a kind that differ only in case or spacing take the spelling
    stored in most rows, over all columns of the kind; ties go to the first in
    binary order. Rows are counted per value first, so a city that fills a third
    of a table is one row per task.
    """
    counts = [
        t[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("old_value"))
        .agg(F.count(F.lit(1)).alias("changed_rows"))
        .select(F.lit(kind).alias("kind"), F.lit(table).alias("table_name"), F.lit(column).alias("column"), "old_value", "changed_rows")
        for kind, columns in KINDS.items()
        for table, column in columns
    ]
    found = materialise(reduce(DataFrame.unionAll, counts))
    spellings = found.groupBy("kind", "old_value").agg(F.sum("changed_rows").alias("n"))
    commonest = F.min(F.struct(-F.col("n"), "old_value"))["old_value"]
    chosen = spellings.groupBy("kind", compared("old_value").alias("form")).agg(commonest.alias("new_value"))
    return (
        found.withColumn("form", compared("old_value"))
        .join(chosen, ["kind", "form"])
        .where("old_value <> new_value")
        .select("kind", "table_name", "column", "old_value", "new_value", "changed_rows")
    )


UNIFY_SPELLINGS_SQL = f"""
WITH found AS (
  {" UNION ALL ".join(
      f"SELECT '{kind}' AS kind, '{table}' AS table_name, '{column}' AS col, {column} AS old_value, count(*) AS n "
      f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"
      for kind, columns in KINDS.items() for table, column in columns)}),
spellings AS (SELECT kind, old_value, {compared_sql("old_value")} AS form, sum(n) AS n FROM found GROUP BY ALL),
chosen AS (
  SELECT kind, form, old_value AS new_value FROM spellings
  QUALIFY row_number() OVER (PARTITION BY kind, form ORDER BY n DESC, encode(old_value)) = 1)
SELECT table_name, col AS "column", old_value, new_value, n AS changed_rows
FROM found JOIN chosen ON chosen.kind = found.kind AND chosen.form = {compared_sql("old_value")}
WHERE old_value <> new_value
"""


def unify_spellings(spark: SparkSession, database: str) -> DataFrame:
    """Rewrite the stored tables so that each city, food and status has one spelling.

    Returns ``table_name, column, old_value, new_value, changed_rows``. No row is
    added or lost and other columns stay as they are. Only tables with changes
    are rewritten, each beside its old version, which stays until the new one is
    complete. A second run changes nothing.
    """
    t = store.stored_tables(spark, database)
    changes = materialise(respellings(t).drop("kind"))
    changed = {(row["table_name"], row["column"]) for row in changes.select("table_name", "column").distinct().collect()}
    for table in TABLE_ORDER:
        rows = t[table]
        for name, column in changed:
            if name != table:
                continue
            new = changes.where((F.col("table_name") == name) & (F.col("column") == column)).select(F.col("old_value").alias(column), "new_value")
            rows = rows.join(new, column, "left").withColumn(column, F.coalesce("new_value", column)).drop("new_value")
        if rows is not t[table]:
            store.replace_rows(spark, database, table, rows.select(*SPECS[table].names))
    return changes


MOST_EDITS = 2


def shortened(text: Column) -> Column:
    """The text and all texts that removing one or two of its characters gives."""

    def without(value: Column, i: Column) -> Column:
        return F.concat(F.substr(value, F.lit(1), i - 1), F.substr(value, i + 1))

    def removals(value: Column, first: Column) -> Column:
        """What is left without each character from place ``first`` on, and that character's place."""
        places = F.when(F.length(value) >= first, F.sequence(first, F.length(value))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.struct(without(value, i).alias("rest"), i.alias("at")))

    once = removals(text, F.lit(1))
    twice = F.flatten(F.transform(once, lambda cut: removals(cut["rest"], cut["at"])))
    return F.array_distinct(F.concat(F.array(text), once["rest"], twice["rest"]))


def similar_parties(t: Tables) -> DataFrame:
    """Providers and receivers whose names in the same city are at most two edits apart.

    Names and cities are compared without regard to case and spacing. Returns
    ``party, city, name_a, name_b, edits, rows_a, rows_b`` for each pair of
    different stored names, name_a first in binary order; ``rows`` count the
    stored rows of that name and city. NULL matches nothing.

    Two names within two edits become equal once up to two characters are
    removed from each. So every name is shortened in all those ways, and only
    names that share a result are compared: a city's names are never all paired,
    however many there are or begin alike.
    """
    stored = [
        t[table].select(F.lit(party).alias("party"), compared("city").alias("city"), "name")
        for party, table in (("provider", "providers"), ("receiver", "receivers"))
    ]
    names = (
        reduce(DataFrame.unionAll, stored)
        .where(F.col("city").isNotNull() & F.col("name").isNotNull())
        .groupBy("party", "city", "name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    names = materialise(names.withColumn("form", compared("name")))
    place = ["party", "city"]
    forms = materialise(names.select(*place, "form").distinct().withColumn("id", F.monotonically_increasing_id()))
    # A few megabytes of names become hundreds of times as many keys, so all cores take part.
    spread = forms.repartition(t.spark.sparkContext.defaultParallelism)
    keys = materialise(spread.select("id", F.explode(shortened(F.col("form"))).alias("short"), *place).select("id", F.xxhash64(*place, "short").alias("key")))
    near = keys.toDF("a", "key").join(keys.toDF("b", "key"), "key").where("a < b").select("a", "b").distinct()
    left = forms.select(F.col("id").alias("a"), *place, F.col("form").alias("form_a"))
    right = forms.select(F.col("id").alias("b"), *[F.col(c).alias(f"{c}_b") for c in place], F.col("form").alias("form_b"))
    # Equal keys can also come from equal hashes in two cities.
    pairs = near.join(left, "a").join(right, "b").where("party = party_b AND city = city_b")
    pairs = pairs.select(*place, "form_a", "form_b", F.levenshtein("form_a", "form_b").alias("edits")).where(F.col("edits") <= MOST_EDITS)
    same = names.groupBy(*place, "form").count().where("count > 1").select(*place, F.col("form").alias("form_a"), F.col("form").alias("form_b"), F.lit(0).alias("edits"))

    first, second = (names.select(*place, F.col("form").alias(f"form_{s}"), F.struct("name", "rows").alias(s)) for s in "ab")
    found = pairs.unionAll(same).join(first, [*place, "form_a"]).join(second, [*place, "form_b"])
    found = found.where("form_a <> form_b OR a.name < b.name")
    low, high = F.least("a", "b"), F.greatest("a", "b")
    return found.select(
        *place, low["name"].alias("name_a"), high["name"].alias("name_b"), "edits", low["rows"].alias("rows_a"), high["rows"].alias("rows_b")
    )
