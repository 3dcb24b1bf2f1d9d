"""Connected components of a link table, and the tables that long jobs keep between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import hadoop_path, scratch_path


class Workspace:
    """Intermediate tables of one run, kept in the shared folder.

    Steps after ``store`` start from the written table: nothing is computed
    twice, and a lost executor costs only its own tasks. ``drop`` removes a
    table stored here once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: dict[int, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(self.spark, name)
        df.write.mode("overwrite").parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.made[id(table)] = (table, path)
        return table

    def drop(self, table: DataFrame) -> None:
        target, fs = hadoop_path(self.spark, self.made.pop(id(table))[1])
        fs.delete(target, True)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest reachable id for every id that has a link.

    Takes two integer columns, one link per row in either direction; repeated
    rows, self-links and NULL ends are ignored. Returns ``node`` and
    ``component``. Large-star and small-star steps alternate until the links
    stay as they are: each step moves links towards the smallest id in sight,
    so the number of steps grows with the logarithm of a chain's length, and
    every step is a minimum per id and a join. The links of one id are summed up
    before they are shuffled for the minimum, but meet it in one task.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    work = Workspace(spark)
    state = work.store(
        links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links"
    )
    mark = _mark(state)
    while mark[0]:
        both = state.unionAll(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(nearest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        )
        following = work.store(small.select("e.u", "e.v").where("u != v").distinct(), "links")
        reached = _mark(following)
        work.drop(state)
        state, unchanged = following, reached == mark
        if unchanged:
            break
        mark = reached
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)


def _mark(links: DataFrame) -> tuple[int, int]:
    """Number and order-free checksum of the links."""
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
    return row[0], row[1]
