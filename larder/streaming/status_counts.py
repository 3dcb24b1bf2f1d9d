"""Running claim counts per status over claims arriving as a stream.

The stream aggregates by status with no window or watermark, so late claims
(old timestamps) are counted like any other. The running counts live in the
query's state store under its checkpoint; after a stop the query resumes
from the last committed batch, neither losing nor counting a row twice.
Each batch's complete result replaces the published counts, so the output
is always the whole, current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.schema import SPECS


def status_count_stream(stream: DataFrame) -> DataFrame:
    """``status, count`` over a stream of claims."""
    return stream.groupBy("status").count()


def _publish(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_status_counts(
    spark: SparkSession,
    source: str,
    work: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
):
    """Start the streaming count over the claim files that ``source`` names.

    ``source`` is a folder or a pattern such as ``/data/claims*``. ``work``
    holds the checkpoint and the published counts. With ``available_now`` the
    query processes what is there and stops; otherwise it keeps running. A
    batch takes all new files, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(SPECS["claims"].struct)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    writer = (
        status_count_stream(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(_publish(f"{work}/counts"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_status_counts(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Run the count to the end of the available claims and return the counts."""
    query = start_status_counts(spark, source, work)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/counts")
