"""Each operator of this subpackage applied to whole tables.

Every job takes ``(spark, path)``, where ``path`` holds one
``<table>.parquet`` per table, and returns its full result. The tokenizer file
comes from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    bpe,
    decontaminate,
    exact_copies,
    html_text,
    language_id,
    licenses,
    line_dedup,
    quality,
    ranked_search,
    shingle_join,
    token_files,
    vector_dedup,
)
from larder.session import scratch_path


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenised_documents(spark: SparkSession, path: str) -> DataFrame:
    """Write all documents as token files, and read back positions, counts and checksums."""
    files = f"{scratch_path(spark, 'tokens')}/files"
    token_files.write_tokens(table(spark, path, "documents"), files, tokenizer_file(), end_id=2)
    return token_files.token_checksums(token_files.read_tokens(spark, files))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_pages(table(spark, path, "pages"))


def benchmark_copies(spark: SparkSession, path: str) -> DataFrame:
    """Documents that contain benchmark texts, with the passages found."""
    return decontaminate.benchmark_overlaps(table(spark, path, "documents"), table(spark, path, "benchmark"))


def repeated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines per document, those dropped as repeated, and a digest of the text that stays."""
    kept = line_dedup.drop_repeated_lines(table(spark, path, "documents"))
    return kept.selectExpr("doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256")


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.identify_languages(table(spark, path, "documents"))


def similar_document_groups(spark: SparkSession, path: str) -> DataFrame:
    """Documents grouped by links of at least 75% shared 5-word shingles."""
    return shingle_join.similar_groups(table(spark, path, "documents"))


def encoding_digests(spark: SparkSession, path: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.token_digests(table(spark, path, "documents"), tokenizer_file())


def similar_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Links and groups of near-equal embeddings with the same label."""
    return vector_dedup.near_vectors(table(spark, path, "embeddings"))


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Licences that documents name."""
    return licenses.license_notices(table(spark, path, "documents"))


def sampled_documents(spark: SparkSession, path: str) -> DataFrame:
    """Importance weight of every document, and whether it was drawn."""
    good = table(spark, path, "labels").where("quality = 1").select("doc_id")
    return quality.sample_documents(table(spark, path, "documents"), good)[0]


def equal_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents equal but for white space, with the one of each group that stays."""
    digest = F.sha2(exact_copies.normalised(F.col("text")), 256).alias("text_sha256")
    return exact_copies.exact_copies(table(spark, path, "documents"), carry=[digest])


def best_documents(spark: SparkSession, path: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    return ranked_search.ranked_search(table(spark, path, "documents"), table(spark, path, "benchmark"))
