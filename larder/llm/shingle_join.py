"""Groups of documents whose word-shingle sets overlap strongly, found exactly.

Two documents link when their sets of distinct 5-word shingles have a Jaccard
similarity of at least a given percentage. The result is every document's set
size and component, so copies and chains of near copies need no list of pairs.

How links are found:

1. Shingles get one global order, rare ones first (by the document counts of a
   fixed number of hash slots). Two linked documents must then share a shingle
   within the first ``size - ceil(p * size) + 1`` of each (the prefix), and ``k``
   shingles if both prefixes are ``k - 1`` longer. Only prefixes enter the
   inverted lists, and documents that share fewer shingles there are not compared.
2. Each document is compared with the document it meets first in most lists.
   This links most copies at a cost that is linear in their number.
3. What may still link across the groups so far is settled by T-occurrence
   search: documents are indexed in shards, and a document queries each shard
   with which it shares a list. DivideSkip counts its shingles over the short
   inverted lists, and probes the long ones by binary search only for those
   documents that can still reach the required overlap.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import texthash
from larder.llm.bitmaps import bitmap, may_hold
from larder.llm.graph import Workspace, components
from larder.session import ship_package

ORDER_SLOTS = 1 << 18
SHARD_DOCS = 512
SHARD_QUERIES = 2048
SHINGLES_PER_SHARED = 32


def required_overlap(a, b, percent: int):
    """Smallest shared count at which sets of ``a`` and ``b`` shingles link."""
    return -((-percent * (a + b)) // (100 + percent))


def prefix_length(size, percent: int):
    """How many of a set's first shingles must hold ``1 + size // 32`` of those shared with a larger linked set."""
    return np.minimum(size, size - (percent * size + 99) // 100 + 1 + size // SHINGLES_PER_SHARED)


def document_class(hashes: np.ndarray) -> int:
    """A signed 64-bit digest of a sorted shingle set."""
    with np.errstate(over="ignore"):
        spread = texthash.mix(hashes * np.uint64(0xD6E8FEB86659FD93) + np.arange(len(hashes), dtype=np.uint64))
        return int(np.bitwise_xor.reduce(spread, initial=np.uint64(len(hashes))).astype(np.int64))


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its size and class; last, the task's shingle counts per slot."""
    seen = np.zeros(ORDER_SLOTS, dtype=np.int64)
    shift = np.uint64(64 - ORDER_SLOTS.bit_length() + 1)
    for batch in batches:
        for first, values, begins in texthash.text_shingle_sets(batch.column(1)):
            seen += np.bincount((values >> shift).astype(np.int64), minlength=ORDER_SLOTS)
            classes = [document_class(values[a:b]) for a, b in zip(begins[:-1], begins[1:])]
            n = len(begins) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), pa.array(np.diff(begins), pa.int64()), pa.array(classes, pa.int64()), pa.nulls(n, pa.int32())],
                names=["id", "n", "class", "slot"],
            )
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(len(used), pa.int64()), pa.array(seen[used]), pa.nulls(len(used), pa.int64()), pa.array(used.astype(np.int32))],
        names=["id", "n", "class", "slot"],
    )


def _prefixes(slot_counts, percent: int):
    """Task function: rows (shingle, id, n) for each document's prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = slot_counts.value
        shift = np.uint64(64 - ORDER_SLOTS.bit_length() + 1)
        for batch in batches:
            ids = batch.column(0)
            for first, values, begins in texthash.text_shingle_sets(batch.column(1)):
                rarity = counts[(values >> shift).astype(np.int64)]
                picks = []
                sizes = np.diff(begins)
                lengths = np.where(sizes > 0, prefix_length(sizes, percent), 0)
                for a, b, k in zip(begins[:-1], begins[1:], lengths):
                    if k:
                        picks.append(a + np.argsort(rarity[a:b], kind="stable")[:k])
                rows = np.repeat(np.arange(len(sizes)), lengths)
                at = np.concatenate(picks) if picks else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[at].view(np.int64)), ids.take(pa.array(rows + first)), pa.array(sizes[rows].astype(np.int32))],
                    names=["shingle", "id", "n"],
                )

    return run


def _sets(wanted):
    """Task function: the sorted shingle set, as packed 64-bit values, of documents that may be wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(bits, batch.column(0).to_numpy())))
            for first, values, begins in texthash.text_shingle_sets(batch.column(1)):
                packed = [values[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(packed)), pa.array(packed, pa.binary())], names=["id", "shingles"])

    return run


def shingle_sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Sets of the documents named in ``ids`` (one column, ``id``), one row per id.

    A bitmap of fixed size tells the scan which texts to leave out, so that
    only sets, never texts, are shuffled for the join that follows.
    """
    wanted = texts.sparkSession.sparkContext.broadcast(bitmap(ids))
    return texts.mapInArrow(_sets(wanted), "id long, shingles binary").join(ids.distinct(), "id", "left_semi").dropDuplicates(["id"])


def _linked(percent: int):
    """Task function over rows (a, b, set of a, set of b): the pairs that link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                keep.append(int((y[at] == x).sum()) >= required_overlap(len(x), len(y), percent))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


class InvertedLists:
    """Inverted lists of a shard's documents, searched with DivideSkip."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values, self.documents = values[order], owner[order]
        self.shingles, self.begins = np.unique(values, return_index=True)
        self.begins = np.r_[self.begins, len(values)]

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Positions of the documents that link with the query set."""
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        lists = at[self.shingles[at] == query]
        least = max(1, -((-percent * len(query)) // 100))
        if len(lists) < least:
            return np.zeros(0, np.int64)
        lengths = self.begins[lists + 1] - self.begins[lists]
        order = np.argsort(lengths)
        lists, lengths = lists[order], lengths[order]
        # The longest lists are skipped while merging; more of them as lists grow.
        skipped = min(least - 1, int(least / (0.01 * np.log2(lengths[-1] + 1) + 1)))
        short = len(lists) - skipped
        offsets = np.repeat(self.begins[lists[:short]] - np.r_[0, np.cumsum(lengths[:short])[:-1]], lengths[:short])
        merged = self.documents[np.arange(lengths[:short].sum()) + offsets]
        counts = np.bincount(merged, minlength=len(self.sizes))
        needed = required_overlap(len(query), self.sizes, percent)
        found = np.flatnonzero(counts >= np.maximum(needed - skipped, 1))
        total = counts[found]
        for i in range(short, len(lists)):
            members = self.documents[self.begins[lists[i]] : self.begins[lists[i] + 1]]
            spot = np.minimum(np.searchsorted(members, found), len(members) - 1)
            total = total + (members[spot] == found)
            alive = total >= needed[found] - (len(lists) - i - 1)
            found, total = found[alive], total[alive]
            if not len(found):
                break
        return found


def _search_shard(percent: int):
    """Group function: links between a shard's documents and the queries sent to it.

    A query gets one link per group it reaches, which is all that grouping needs.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        indexed, queries = rows[~rows["asks"]], rows[rows["asks"]]
        if indexed.empty or queries.empty:
            return pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64")})
        lists = InvertedLists([np.frombuffer(s, np.uint64) for s in indexed["shingles"]])
        ids, groups = indexed["id"].to_numpy(), indexed["grp"].to_numpy()
        a, b = [], []
        for own, group, packed in zip(queries["id"], queries["grp"], queries["shingles"]):
            found = lists.search(np.frombuffer(packed, np.uint64), percent)
            found = found[groups[found] != group]
            for i in np.unique(groups[found], return_index=True)[1]:
                a.append(own)
                b.append(ids[found[i]])
        return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})

    return run


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Per document: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included. Documents with fewer than five words have one shingle, their
    whole sequence. NULL, empty and blank texts have none and stay alone. Rows
    with a NULL id are left out, as no result could name them. Rows that repeat an
    id count as one document of that id for grouping and each get a result row.
    Other columns are ignored, whatever their names. An empty table gives an
    empty result.
    """
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")

    profile = work.store(texts.mapInArrow(_profile, "id long, n long, class long, slot int"), "profile")
    sizes = profile.where("slot IS NULL")
    slots = profile.where("slot IS NOT NULL").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(ORDER_SLOTS, dtype=np.int64)
    counts[slots["slot"]] = slots["n"]
    order = spark.sparkContext.broadcast(counts)

    # Exact copies form classes; only the smallest id of each goes on.
    classes = work.store(sizes.where("n > 0").groupBy("class", "n").agg(F.min("id").alias("rep")), "classes")
    copies = sizes.where("n > 0").join(classes, ["class", "n"]).where("id != rep").select("id", "rep")

    listed = texts.mapInArrow(_prefixes(order, percent), "shingle long, id long, n int")
    shared = listed.groupBy("shingle").agg(F.count("*").alias("k"), F.min("id").alias("leader")).where("k > 1")
    met = listed.join(shared.select("shingle", "leader"), "shingle").join(classes.select(F.col("rep").alias("id")), "id", "left_semi")
    met = work.store(met, "lists")

    # The document met first in most lists leads; most near copies link with it.
    votes = met.where("id != leader").groupBy("id", "n", "leader").agg(F.count("*").alias("k"))
    votes = votes.where(F.col("k") * 2 * SHINGLES_PER_SHARED >= F.col("n"))
    led = work.store(votes.groupBy("id").agg(F.max_by("leader", F.struct("k", -F.col("leader"))).alias("leader")), "leaders")
    sets = work.store(shingle_sets(texts, led.select("id").unionAll(led.select(F.col("leader").alias("id")))), "sets")
    pairs = (
        led.join(sets.withColumnRenamed("shingles", "x"), "id")
        .join(sets.select(F.col("id").alias("leader"), F.col("shingles").alias("y")), "leader")
        .select(F.col("id").alias("a"), F.col("leader").alias("b"), "x", "y")
    )
    links = work.store(pairs.mapInArrow(_linked(percent), "a long, b long"), "links")
    work.drop(sets)
    groups = components(spark, links)

    rest = _remaining_links(work, texts, met, led, groups, percent)
    joined = components(spark, copies.unionAll(links).unionAll(rest))
    return (
        sizes.join(joined, sizes["id"] == joined["node"], "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    )


def _remaining_links(work: Workspace, texts: DataFrame, met: DataFrame, led: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between different groups, by searching every shard that may hold one.

    Of two groups that share a list, the smaller one's documents ask and the
    larger one's are indexed. Documents with the same leader share shards, and
    large shards and long query lists are split, so that no task has them all.
    """
    labelled = met.select("id").distinct().join(led, "id", "left").withColumn("leader", F.coalesce("leader", "id"))
    labelled = labelled.join(groups.select(F.col("node").alias("id"), F.col("component").alias("grp")), "id", "left")
    labelled = labelled.withColumn("grp", F.coalesce("grp", "id"))
    weight = labelled.groupBy("grp").agg(F.count("*").alias("members"))
    crowd = labelled.groupBy("leader").agg(F.count("*").alias("followers"))
    placed = labelled.join(weight, "grp").join(crowd, "leader").select(
        "id",
        "grp",
        F.struct("members", "grp").alias("rank"),
        F.xxhash64("leader", F.pmod(F.xxhash64("id"), F.ceil(F.col("followers") / SHARD_DOCS))).alias("shard"),
    )
    placed = work.store(placed, "placed")
    lists = met.select("shingle", "id", "n").join(placed, "id")
    tops = lists.groupBy("shingle", "shard").agg(F.max("rank").alias("top"), F.min("n").alias("least"), F.max("n").alias("most"))
    asking = (
        lists.select("shingle", "id", "n", "rank", "grp")
        .join(tops, "shingle")
        .where(F.col("top") > F.col("rank"))
        .where((100 * F.col("most") >= percent * F.col("n")) & (percent * F.col("least") <= 100 * F.col("n")))
        .groupBy("id", "grp", "shard", "n")
        .agg(F.count("*").alias("k"))
        .where(F.col("k") > F.floor(percent * F.col("n") / (100 * SHINGLES_PER_SHARED)))
        .select("id", "grp", "shard")
    )
    asking = work.store(asking, "queries")
    load = asking.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_QUERIES).alias("parts"))
    indexed = placed.join(load, "shard").select("id", "grp", "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(False).alias("asks"))
    queries = asking.join(load, "shard").select("id", "grp", "shard", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"), F.lit(True).alias("asks"))
    rows = work.store(indexed.unionAll(queries), "searches")
    rows = rows.join(shingle_sets(texts, rows.select("id")), "id")
    return work.store(rows.groupBy("shard", "part").applyInPandas(_search_shard(percent), "a long, b long"), "more-links")
