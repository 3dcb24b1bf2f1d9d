"""The documents of a very common line are dealt over several tasks."""

import contextlib

from pyspark.sql import functions as F

from larder.llm import line_dedup

LOW_LIMITS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "100k",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@contextlib.contextmanager
def settings(spark, values):
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def final_plan(df) -> str:
    """The plan after adaptive execution."""
    execution = df._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    return execution.executedPlan().toString()


def test_documents_of_a_common_line_split(spark, tmp_path):
    text = F.concat(F.lit("All rights reserved\n"), F.col("id").cast("string"))
    spark.range(0, 60_000, 1, 16).select(F.col("id").alias("doc_id"), text.alias("text")).write.parquet(f"{tmp_path}/docs")
    with settings(spark, LOW_LIMITS):
        kept = line_dedup.drop_repeated_lines(spark.read.parquet(f"{tmp_path}/docs"))
        assert "skew=true" in final_plan(kept)
        assert kept.where("n_dropped = 1 AND text = CAST(doc_id AS string)").count() == 60_000
