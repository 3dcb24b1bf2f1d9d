"""Documents that contain benchmark texts, found by greedy string tiling.

Shared 5-word shingles are the seeds that bring a document and a benchmark item
together. For each such pair, the longest run of words that both have unmarked
is marked in both, again and again, until no run of five words is left. The
share of the item's words that get marked is its coverage, whatever order its
passages stand in. Running Karp-Rabin hashes find the longest run: a run of any
length is one subtraction of prefix sums.

Words are compared by 64-bit hashes, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import texthash
from larder.llm.bitmaps import bitmap, may_hold
from larder.llm.graph import Workspace
from larder.session import ship_package

SEED_WORDS = 5


def _runs(words: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` unmarked words, and where they begin."""
    up, down = texthash.powers(len(words))
    total = np.r_[np.uint64(0), np.cumsum(words * up[: len(words)], dtype=np.uint64)]
    marked = np.r_[0, np.cumsum(~free)]
    at = np.flatnonzero(marked[size:] == marked[:-size]) if len(words) >= size else np.zeros(0, np.int64)
    return (total[at + size] - total[at]) * down[at], at


def longest_run(item: np.ndarray, item_free: np.ndarray, doc: np.ndarray, doc_free: np.ndarray, least: int) -> tuple[int, int, int]:
    """(length, start in item, start in document) of the longest unmarked common run, the leftmost of equals.

    A common run of some length implies one of every shorter length, so the
    greatest length is found by halving. Length 0 means none of ``least`` words.
    """
    best, low, high = (0, 0, 0), least, len(item)
    while low <= high:
        size = low if not best[0] else (low + high) // 2
        ours, at_item = _runs(item, item_free, size)
        theirs, at_doc = _runs(doc, doc_free, size)
        shared = np.flatnonzero(np.isin(ours, theirs))
        if len(shared):
            best = (size, int(at_item[shared[0]]), int(at_doc[np.flatnonzero(theirs == ours[shared[0]])[0]]))
            low = size + 1
        elif not best[0]:
            break
        else:
            high = size - 1
    return best


def greedy_tiles(item: np.ndarray, doc: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs, longest first, as (length, start in item, start in document)."""
    item_free, doc_free, tiles = np.ones(len(item), bool), np.ones(len(doc), bool), []
    with np.errstate(over="ignore"):
        while True:
            size, a, b = longest_run(item, item_free, doc, doc_free, least)
            if not size:
                return tiles
            tiles.append((size, a, b))
            item_free[a : a + size] = False
            doc_free[b : b + size] = False


def _words(bits=None):
    """Task function: each row's packed word hashes; with a bitmap, only of ids that may be in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if bits is not None:
                batch = batch.filter(pa.array(may_hold(bits.value, batch.column(0).to_numpy())))
            with np.errstate(over="ignore"):
                for first, data, offsets in texthash.text_blocks(batch.column(1)):
                    words, bounds = texthash.word_hashes(data, offsets)
                    packed = [words[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(packed)), pa.array(packed, pa.binary())], names=["id", "words"])

    return run


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (seed, item, position) for the packed words of benchmark items."""
    with np.errstate(over="ignore"):
        for batch in batches:
            for item, packed in zip(batch.column(0), batch.column(1)):
                words = np.frombuffer(packed.as_buffer(), np.uint64)
                if len(words) >= SEED_WORDS:
                    seeds, _ = texthash.shingles(words, np.array([0, len(words)]), SEED_WORDS)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(seeds.view(np.int64)), pa.array([item.as_py()] * len(seeds), pa.int64()), pa.array(np.arange(len(seeds)))],
                        names=["seed", "item", "at"],
                    )


def _hits(bits):
    """Task function: rows (seed, id) for document shingles that may be benchmark seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with np.errstate(over="ignore"):
                for first, data, offsets in texthash.text_blocks(batch.column(1)):
                    seeds, begins = texthash.shingles(*texthash.word_hashes(data, offsets), SEED_WORDS)
                    at = np.flatnonzero(may_hold(bits.value, seeds.view(np.int64)))
                    rows = np.searchsorted(begins, at, side="right") - 1 + first
                    yield pa.RecordBatch.from_arrays([pa.array(seeds[at].view(np.int64)), batch.column(0).take(pa.array(rows))], names=["seed", "id"])

    return run


def _tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matched, spans = [], []
        for a, b in zip(batch.column(2), batch.column(3)):
            tiles = greedy_tiles(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64))
            matched.append(sum(size for size, _, _ in tiles) / (len(a.as_buffer()) // 8))
            spans.append([{"words": size, "item_word": at, "doc_word": to} for size, at, to in tiles])
        tile = pa.list_(pa.struct([("words", pa.int32()), ("item_word", pa.int32()), ("doc_word", pa.int32())]))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(matched, pa.float64()), pa.array(spans, tile)], names=["id", "item", "coverage", "tiles"])


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    least_coverage: float = 0.75,
) -> DataFrame:
    """Pairs of a document and a benchmark item it covers to at least ``least_coverage``.

    Returns the document's id, ``item_id``, ``coverage`` and ``tiles`` (length,
    first word in the item, first word in the document; longest first). NULL
    and empty texts match nothing, nor do items of fewer than five words. Rows
    without an id are left out. Of rows that repeat an id, each is compared and
    the best coverage counts. Other columns are ignored; empty tables give an
    empty result.

    Only shingles that may be seeds leave the scan of the documents, and only
    documents with enough seeds are tiled, so neither table's text is shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("item IS NOT NULL")
    items = work.store(items.mapInArrow(_words(), "id long, words binary").toDF("item", "item_words"), "items")
    seeds = work.store(items.mapInArrow(_seeds, "seed long, item long, at long"), "seeds")

    hits = texts.mapInArrow(_hits(spark.sparkContext.broadcast(bitmap(seeds.select("seed")))), "seed long, id long").distinct()
    # Marked runs have at least five words, so each fifth of the coverage needs a seed of its own.
    pairs = (
        hits.join(seeds, "seed")
        .groupBy("id", "item")
        .agg(F.count_distinct("at").alias("seeds"))
        .join(items.select("item", (F.length("item_words") / 8).alias("n")), "item")
        .where(F.col("seeds") * SEED_WORDS >= least_coverage * F.col("n"))
        .select("id", "item")
        .distinct()
    )
    pairs = work.store(pairs, "pairs")
    words = texts.mapInArrow(_words(spark.sparkContext.broadcast(bitmap(pairs.select("id")))), "id long, words binary")
    tiled = pairs.join(items, "item").join(words, "id").select("id", "item", "item_words", "words")
    tiled = tiled.mapInArrow(_tile, "id long, item long, coverage double, tiles array<struct<words:int,item_word:int,doc_word:int>>")
    best = tiled.where(F.col("coverage") >= least_coverage).groupBy("id", "item").agg(F.max(F.struct("coverage", "tiles")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias("item_id"), "best.coverage", "best.tiles")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that cover no benchmark item, with all their columns; options as for ``benchmark_overlaps``."""
    found = benchmark_overlaps(docs, benchmark, id_col, **options).select(F.col(id_col).alias("contaminated")).distinct()
    return docs.join(found, docs[id_col] == found["contaminated"], "left_anti")
