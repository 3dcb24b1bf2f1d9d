"""Claim reports that stay current as workbooks of new claims arrive.

The stream of :mod:`larder.streaming.claims_intake` decides which claims of a
workbook are new and stores them. Their totals are written beside the totals of
the claims stored before, under the number of the batch; the reports add them up.
A batch that runs again after a stop writes the same totals to the same place, and a
workbook that comes again brings no new claim, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans.catalog import figures_of
from larder.plans.claim_totals import add_totals, claim_reports, claim_totals
from larder.session import path_exists
from larder.sources import store
from larder.streaming import claims_intake


def start_claim_reports(
    spark: SparkSession, database: str, source: str, work: str, available_now: bool = True, files_per_batch: int | None = None
):
    """Start the intake of claim sheets under ``source`` and keep the totals of all claims under ``work``.

    The first start counts the claims that are stored already. Later ones go on
    after the last batch, and read new claims only.
    """
    before = f"{work}/totals/batch=-1"
    if not path_exists(spark, f"{before}/_SUCCESS"):
        t = store.stored_tables(spark, database)
        claim_totals(t.claims, t).write.mode("overwrite").parquet(before)

    def count(claims: DataFrame, batch_id: int) -> None:
        t = store.stored_tables(claims.sparkSession, database)
        claim_totals(claims, t).write.mode("overwrite").parquet(f"{work}/totals/batch={batch_id}")

    return claims_intake.start_intake(spark, database, source, work, available_now, files_per_batch, on_inserted=count)


def current_reports(spark: SparkSession, work: str) -> dict[str, DataFrame]:
    """The catalog's reports on claims, by name, as of the last workbook."""
    stored = spark.read.option("basePath", f"{work}/totals").parquet(f"{work}/totals")
    return claim_reports(add_totals(stored))


def update_claim_reports(spark: SparkSession, database: str, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in all workbooks available now and return the reports' figures.

    Returns ``report_name, label, measure, value``, one row per report, result row
    and number; every figure is what the report gives over all stored claims.
    """
    start_claim_reports(spark, database, source, work, files_per_batch=files_per_batch).awaitTermination()
    spark.catalog.refreshTable(store.qualified(database, "claims"))
    return figures_of(current_reports(spark, work))
