"""The document pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, path)``, where ``path`` holds the labels and
benchmark tables, works on all documents the stage before it kept, and returns a
DataFrame. All but the last return the columns of documents, whatever further
columns there are. A NULL text counts as empty in every stage, and an empty table
stays empty. Rows that repeat an id are one document where documents are counted;
each stage says whether they can part.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe, decontaminate, line_dedup, quality, shingle_join
from larder.llm.graph import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents unlike those labelled good. Empty ones have no weight of their own and compete like average ones.

    Rows that repeat an id and a text stay or go together.
    """
    labels = spark.read.parquet(f"{path}/labels.parquet")
    return quality.keep_sampled(docs, labels.where("quality = 1").select("doc_id"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop lines that ten or more documents repeat; ``n_chars`` follows the remaining text.

    No row goes: a document may become empty, as one without a text does.
    """
    others = F.struct(F.lit(True), *[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    left = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", others))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def keep_one_per_group(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Of documents linked by shared shingles, keep the one with the smallest id.

    Documents without words are linked with none and stay, as do rows without an id
    and all rows that repeat an id that stays.
    """
    groups = shingle_join.similar_groups(docs)
    surplus = groups.where("doc_id != component_id").select(F.col("doc_id").alias("surplus")).distinct()
    return docs.join(surplus, docs["doc_id"] == surplus["surplus"], "left_anti")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that contain a benchmark text, and with them all rows of the same id."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{path}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Add each text's token ids as ``token_ids``, none for an empty text; every row stays."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", keep_one_per_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder before the next starts."""
    work = Workspace(spark)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, path), name.replace(" ", "-"))
    return docs
