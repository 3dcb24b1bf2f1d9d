"""Streaming intake of claim sheet rows into the stored claims table.

Sheet files arrive as a stream, in file-name order. Every raw row gets one
outcome:

- 'quarantined' if a cell is missing or does not convert, the status is over
  20 characters, the quantity is below 1, or the listing or receiver is not
  stored. The row is kept with its reasons.
- 'skipped' if its claim id is already stored, or was inserted from an
  earlier sheet row.
- 'inserted' otherwise: the first valid row of a new claim id, by
  ``(_file, _row)``, is appended to claims.

Each micro-batch is decided with batch operators (map-side partial
aggregation of the first row per key, joins against parents and known keys).
The decisions of batch N are written to ``<work>/batches/batch=N`` before any
of its claims are appended. Once that write has succeeded they are final: a
re-run of the batch reuses them, and its append skips keys already written. A
write that was interrupted is done again, as nothing was appended yet. Results
therefore do not depend on batch boundaries or restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cells import text_too_long, to_integer
from larder.operators.clean import POSITION, fit_limits, text_column, typed_cells
from larder.schema import SPECS
from larder.session import path_exists
from larder.sources import store

CLAIMS = SPECS["claims"]


def decide(batch: DataFrame, parents: dict[str, DataFrame], known_keys: DataFrame) -> DataFrame:
    """Outcome and reasons for every raw row of one batch.

    Returns ``_file, _row``, the claim columns converted, ``outcome`` and
    ``reasons`` (such as ``missing:status`` or ``foreign_key:listing_id``).
    """
    typed = typed_cells(batch, CLAIMS)
    reasons = [F.when(F.col(text_column(c)).isNull(), F.lit(f"missing:{c}")) for c in CLAIMS.names]
    reasons.append(F.when(F.size("failed") > 0, F.concat(F.lit("type:"), F.array_join("failed", ","))))
    reasons.append(F.when(text_too_long(text_column("status"), 20), F.lit("length:status")))
    reasons.append(F.when(F.col("quantity") < 1, F.lit("check:quantity")))
    checked = typed.select(*POSITION, *CLAIMS.names, F.array_compact(F.array(*reasons)).alias("_row_reasons"))
    listing_keys = parents["food_listings"].select("listing_id").withColumn("_has_listing", F.lit(True))
    receiver_keys = parents["receivers"].select("receiver_id").withColumn("_has_receiver", F.lit(True))
    checked = checked.join(listing_keys, "listing_id", "left").join(receiver_keys, "receiver_id", "left")
    fk_reasons = F.array_compact(
        F.array(
            F.when(F.col("listing_id").isNotNull() & F.col("_has_listing").isNull(), F.lit("foreign_key:listing_id")),
            F.when(F.col("receiver_id").isNotNull() & F.col("_has_receiver").isNull(), F.lit("foreign_key:receiver_id")),
        )
    )
    checked = checked.withColumn("reasons", F.concat("_row_reasons", fk_reasons))
    valid = checked.where(F.size("reasons") == 0)
    first = valid.groupBy("claim_id").agg(F.min(F.struct(*POSITION)).alias("_first"))
    winners = first.join(known_keys.select("claim_id"), "claim_id", "left_anti").select(
        F.col("_first._file").alias("_file"), F.col("_first._row").alias("_row"), F.lit(True).alias("_wins")
    )
    decided = checked.join(winners, list(POSITION), "left")
    outcome = (
        F.when(F.size("reasons") > 0, F.lit("quarantined"))
        .when(F.col("_wins"), F.lit("inserted"))
        .otherwise(F.lit("skipped"))
    )
    return decided.select(*POSITION, *CLAIMS.names, outcome.alias("outcome"), "reasons")


def _among(claims: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored claims in the range of some ids. Ids rise with time, so most of the table is never read."""
    low, high = ids.agg(F.min("claim_id"), F.max("claim_id")).first()
    return claims.where(F.col("claim_id").between(low, high))


def _process(database: str, work: str, on_inserted: Callable[[DataFrame, int], None] | None = None):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parents = {
            "food_listings": spark.table(store.qualified(database, "food_listings")),
            "receivers": spark.table(store.qualified(database, "receivers")),
        }
        target = f"{work}/batches/batch={batch_id}"
        claims = spark.table(store.qualified(database, "claims")).select("claim_id")
        if not path_exists(spark, f"{target}/_SUCCESS"):
            ids = batch.select(to_integer("claim_id", "bigint").alias("claim_id"))
            decide(batch, parents, _among(claims, ids)).write.mode("overwrite").parquet(target)
        decided = spark.read.parquet(target)
        decided.where(F.col("outcome") == "quarantined").write.mode("overwrite").parquet(
            f"{work}/quarantine/batch={batch_id}"
        )
        inserted = fit_limits(decided.where(F.col("outcome") == "inserted").select(*CLAIMS.names), CLAIMS)
        store.append_rows(inserted.join(_among(claims, inserted), "claim_id", "left_anti"), database, "claims")
        if on_inserted:
            on_inserted(inserted, batch_id)

    return run


def start_intake(
    spark: SparkSession,
    database: str,
    source: str,
    work: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    on_inserted: Callable[[DataFrame, int], None] | None = None,
):
    """Start the intake stream over sheet files under ``source``.

    ``work`` holds the stream checkpoint, every batch's decisions and the
    quarantine. Restarting with the same ``work``
    resumes after the last committed batch. ``files_per_batch`` caps how
    many new sheet files one micro-batch takes (all new files by default).
    """
    reader = spark.readStream.schema(CLAIMS.raw_struct.add("note", "string"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    writer = (
        stream.writeStream.option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(_process(database, work, on_inserted))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def intake_outcomes(spark: SparkSession, work: str) -> DataFrame:
    """``_file, _row, outcome`` for every row processed so far."""
    return spark.read.option("basePath", f"{work}/batches").parquet(f"{work}/batches").select(*POSITION, "outcome")


def run_intake(
    spark: SparkSession, database: str, source: str, work: str, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest all sheet files available now, then return the outcomes."""
    query = start_intake(spark, database, source, work, files_per_batch=files_per_batch)
    query.awaitTermination()
    # The batches appended through the stream's own session; drop this
    # session's cached file listing of the table so it sees the new rows.
    spark.catalog.refreshTable(store.qualified(database, "claims"))
    return intake_outcomes(spark, work)
