"""Quality filter by importance resampling.

Two generative models count hashed byte n-grams, and how often a word repeats the
one before it: one model over texts labelled good (the target), one over all
texts (raw). A document's importance weight is the ratio of its probabilities
under the two, long documents counting as if they had LENGTH n-grams, so that
length alone decides nothing. Adding Gumbel noise to the weights'
logarithms and taking the k largest draws k documents without replacement, each
in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm import texthash
from larder.llm.graph import Workspace
from larder.session import ship_package

SLOTS = 1 << 16
SIZES = (1, 2, 3)
MOST_TARGETS = 20_000
BINS = 4096
LENGTH = 300
# Texts taken at once: n-gram arrays take some 100 times their size.
BLOCK_BYTES = 1 << 17


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots and rows of a block's n-grams; the last two slots count words that differ from and repeat the word before."""
    slots, rows = texthash.ngram_slots(data, offsets, SIZES, SLOTS)
    with np.errstate(over="ignore"):
        words, bounds = texthash.word_hashes(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    same = row[1:] == row[:-1]
    return np.r_[slots, SLOTS + (words[1:] == words[:-1])[same]], np.r_[rows, row[1:][same]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's n-gram counts per slot."""
    seen = np.zeros(SLOTS + 2, dtype=np.int64)
    for batch in batches:
        for _, data, offsets in texthash.text_blocks(batch.column(0), BLOCK_BYTES):
            seen += np.bincount(features(data, offsets)[0], minlength=SLOTS + 2)
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(seen[used])], names=["slot", "n"])


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """N-gram counts per slot over a table's single text column."""
    rows = texts.mapInArrow(_count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SLOTS + 2)
    counts[rows["slot"]] = rows["n"]
    return counts


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per slot, how much likelier the target model makes it, as a logarithm; every slot counts once more than seen."""
    ratio = np.zeros(len(target))
    for part in (slice(0, SLOTS), slice(SLOTS, None)):
        ratio[part] = np.log((target[part] + 1) / (target[part] + 1).sum()) - np.log((raw[part] + 1) / (raw[part] + 1).sum())
    return ratio


def gumbel(ids: np.ndarray, seed: int) -> np.ndarray:
    """Gumbel noise that depends on nothing but the id and the seed."""
    with np.errstate(over="ignore"):
        h = texthash.mix(texthash.mix(ids.astype(np.int64).view(np.uint64) + np.uint64(seed)))
    return -np.log(-np.log(((h >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53))


def _weights(texts: pa.Array, ratio: np.ndarray) -> np.ndarray:
    out = np.zeros(len(texts))
    for first, data, offsets in texthash.text_blocks(texts, BLOCK_BYTES):
        slots, rows = features(data, offsets)
        n = len(offsets) - 1
        out[first : first + n] = np.bincount(rows, ratio[slots], n) * LENGTH / np.maximum(np.bincount(rows, minlength=n), LENGTH)
    return out


@dataclass
class Sampler:
    """A fitted pair of models: per slot the log ratio, and the seed of the noise."""

    ratio: np.ndarray
    seed: int

    def scores(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Rows ``doc_id``, ``log_weight`` and ``draw`` (the weight's logarithm with noise)."""
        shared = docs.sparkSession.sparkContext.broadcast(self.ratio)
        seed = self.seed

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights = _weights(batch.column(1), shared.value)
                draws = weights + gumbel(batch.column(0).fill_null(-1).to_numpy(), seed)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights), pa.array(draws)], names=["doc_id", "log_weight", "draw"])

        rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        return rows.mapInArrow(run, "doc_id long, log_weight double, draw double")

    def keep(self, docs: DataFrame, least: float, id_col: str, text_col: str) -> DataFrame:
        """The rows whose draw is at least ``least``, with all their columns and without a shuffle."""
        shared = docs.sparkSession.sparkContext.broadcast(self.ratio)
        seed = self.seed

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                draws = _weights(batch.column(1), shared.value) + gumbel(batch.column(0).fill_null(-1).to_numpy(), seed)
                yield batch.select([2]).filter(pa.array(draws >= least))

        rows = docs.select(
            F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
        )
        kept = rows.mapInArrow(run, T.StructType([rows.schema["row"]]))
        return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def target_ids(good: DataFrame, most: int = MOST_TARGETS) -> DataFrame:
    """At most ``most`` ids of a table's single column, drawn by their hashes: few enough to be sent to all tasks."""
    name = good.columns[0]
    return good.where(F.col(name).isNotNull()).distinct().orderBy(F.xxhash64(name), name).limit(most).toDF("target_id")


def fit(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7) -> Sampler:
    """Fit both models: the target on the documents of ``target_ids``, raw on all. Without targets all weights are 1."""
    ship_package(docs.sparkSession)
    target = docs.join(F.broadcast(targets), docs[id_col] == F.col("target_id"), "left_semi").select(F.col(text_col).alias("text"))
    raw, wanted = ngram_counts(docs.select(F.col(text_col).alias("text"))), ngram_counts(target)
    return Sampler(log_ratio(wanted, raw) if wanted.sum() else np.zeros(SLOTS + 2), seed)


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest of a table's single column of finite numbers, by counting ever finer bins.

    No rows are gathered or sorted: each round returns one count per bin.
    """
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    above = 0
    while low < high:
        width = (high - low) / BINS
        place = F.least(F.floor((F.col(name) - low) / width), F.lit(BINS - 1)) if width > 0 else F.lit(0)
        inside = values.where(F.col(name).between(low, high)).groupBy(place.alias("bin"))
        bins = inside.agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).orderBy(F.desc("bin")).collect()
        for row in bins:
            if above + row["n"] >= k:
                break
            above += row["n"]
        if (row["low"], row["high"]) == (low, high):
            break
        low, high = row["low"], row["high"]
    return low


def sample_documents(
    docs: DataFrame, good: DataFrame, k: int | None = None, id_col: str = "doc_id", text_col: str = "text", most_targets: int = MOST_TARGETS, seed: int = 7
) -> tuple[DataFrame, Sampler, float]:
    """Score all documents and draw k of them.

    Returns rows ``doc_id``, ``log_weight``, ``draw`` and ``selected``, with the
    fitted sampler and the smallest draw selected. ``good`` has one column, the
    ids of documents labelled good; at most ``most_targets`` of them are used.
    Without ``k``, as many documents are drawn as the target model does not
    clearly reject: their log weight is at least -5, or no less than that of all
    but one in a thousand target documents. NULL and empty texts have log weight 0.
    Rows that repeat an id and a text share their draw and stay or go together,
    as do all rows tied with the k-th. Other columns are ignored; an empty
    table gives an empty result.
    """
    spark: SparkSession = docs.sparkSession
    targets = target_ids(good, most_targets)
    sampler = fit(docs, targets, id_col, text_col, seed)
    scores = Workspace(spark).store(sampler.scores(docs, id_col, text_col), "weights")
    if k is None:
        known = scores.join(F.broadcast(targets), scores["doc_id"] == F.col("target_id"), "left_semi")
        lowest = known.agg(F.percentile_approx("log_weight", 0.001, 10_000)).first()[0]
        k = scores.where(F.col("log_weight") >= min(-5.0, lowest if lowest is not None else 0.0)).count()
    k = min(k, scores.count())
    least = kth_largest(scores.select("draw"), k) if k else float("inf")
    return scores.withColumn("selected", F.col("draw") >= least), sampler, least


def keep_sampled(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The drawn documents with all their columns; options as for ``sample_documents``."""
    _, sampler, least = sample_documents(docs, good, id_col=id_col, text_col=text_col, **options)
    return sampler.keep(docs, least, id_col, text_col)
