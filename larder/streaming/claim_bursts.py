"""Bursts of claims per receiver over claims arriving as a stream.

Claims of one receiver belong to one burst as long as each follows the one
before within half an hour. Event-time session windows hold the bursts in the
query's state. There is no watermark, as a late claim must still count where its
time puts it, and may join two bursts into one. After a stop the query resumes
from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schema import SPECS

# A session ends before its gap is over; a claim exactly half an hour later still belongs to the burst.
PAUSE = "30 minutes 1 microsecond"

CLAIM_BURSTS_SQL = """
WITH marked AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY receiver_id ORDER BY timestamp) > INTERVAL 30 MINUTE, true) AS starts
  FROM claims WHERE receiver_id IS NOT NULL AND timestamp IS NOT NULL),
numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY receiver_id ORDER BY timestamp) AS burst FROM marked)
SELECT receiver_id, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS claims, CAST(sum(quantity) AS BIGINT) AS total_claimed
FROM numbered GROUP BY receiver_id, burst
"""


def burst_stream(claims: DataFrame) -> DataFrame:
    """``receiver_id, started, ended, claims, total_claimed``, one row per burst, over a stream or a table of claims.

    Claims without a receiver or a time are left out. The total skips NULL
    quantities and is NULL if none remains.
    """
    timed = claims.where(F.col("receiver_id").isNotNull() & F.col("timestamp").isNotNull())
    return (
        timed.groupBy("receiver_id", F.session_window("timestamp", PAUSE))
        .agg(
            F.min("timestamp").alias("started"),
            F.max("timestamp").alias("ended"),
            F.count(F.lit(1)).alias("claims"),
            F.sum("quantity").alias("total_claimed"),
        )
        .drop("session_window")
    )


def start_claim_bursts(
    spark: SparkSession, source: str, work: str, available_now: bool = True, files_per_batch: int | None = None
):
    """Start the stream over the claim files that ``source``, a folder or pattern, names.

    ``work`` holds the checkpoint and, under ``bursts``, all bursts as of the last
    batch. With ``available_now`` the query processes what is there and stops.
    """
    reader = spark.readStream.schema(SPECS["claims"].struct)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/bursts")

    writer = (
        burst_stream(reader.parquet(source))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_claim_bursts(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Read all claims available now and return their bursts."""
    start_claim_bursts(spark, source, work, files_per_batch=files_per_batch).awaitTermination()
    return spark.read.parquet(f"{work}/bursts")
