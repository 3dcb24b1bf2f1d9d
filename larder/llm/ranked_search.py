"""Ranked search: the documents that match each query text best.

Documents are first reduced to the counts of the terms that queries use. These are
then grouped by their length normaliser: in a stratum of equal normalisers a
term's contribution depends on its count alone, so it is computed once for each
count. The largest contributions of a stratum bound the score of all its
documents; strata are visited from the highest bound down, until no bound
reaches the scores already found.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.graph import Workspace
from larder.session import ship_package

# Letters and digits of ASCII, and everything beyond ASCII, in UTF-8.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BREAK = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
TEXT_BLOCK = 1 << 20
# Distinct terms of the queries searched for at once; more queries take further passes over the documents.
BLOCK_TERMS = 200_000


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a text, A-Z lower-cased, in lists that each come from about a megabyte."""
    at = 0
    while at < len(text):
        gap = BREAK.search(text, at + TEXT_BLOCK)
        end = gap.start() if gap else len(text)
        yield TERM.findall(text[at:end].lower())
        at = end


def _query_blocks(queries: DataFrame, block_terms: int) -> Iterator[tuple[list, list[dict[int, int]], dict[bytes, int]]]:
    """Queries a block at a time: their ids, their terms' counts, and the numbers given to terms.

    The driver holds one block, which ends once its terms reach the limit.
    """
    ids, counts, numbers = [], [], {}
    for item, text in queries.toLocalIterator():
        found = Counter()
        for terms in terms_of((text or "").encode()):
            found.update(terms)
        ids.append(item)
        counts.append({numbers.setdefault(term, len(numbers)): count for term, count in found.items()})
        if len(numbers) >= block_terms:
            yield ids, counts, numbers
            ids, counts, numbers = [], [], {}
    if ids:
        yield ids, counts, numbers


def _count_terms(numbers):
    """Task function: each document's length in terms, and the counts of its terms that have a number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value.get
        for batch in batches:
            lengths, sizes, terms, counts = [], [0], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                found = Counter()
                for some in terms_of(text.as_py() or b""):
                    found.update(map(number, some))
                lengths.append(found.total())
                found.pop(None, None)
                terms.extend(found.keys())
                counts.extend(found.values())
                sizes.append(len(terms))
            offsets = pa.array(sizes, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())),
                ],
                names=["doc", "length", "terms", "counts"],
            )

    return run


class Strata:
    """An index over documents sorted by normaliser: their postings by term, stratum and count."""

    def __init__(self, normalisers: np.ndarray, bounds: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        values, stratum_of = np.unique(normalisers, return_inverse=True)
        self.size = len(values)
        docs = np.repeat(np.arange(len(normalisers)), np.diff(bounds))
        strata = stratum_of[docs]
        order = np.lexsort((-counts, strata, terms))
        self.docs, terms, strata, counts = docs[order], terms[order], strata[order], counts[order]
        first = np.r_[True, (terms[1:] != terms[:-1]) | (strata[1:] != strata[:-1]) | (counts[1:] != counts[:-1])]
        starts = np.flatnonzero(first)
        once = (1_000_000_000 * counts[starts]) // (1000 * counts[starts] + 8 * values[strata[starts]])
        self.impacts = np.repeat(once, np.diff(np.r_[starts, len(terms)]))
        # A list is one term's postings in one stratum; its first posting has the highest impact.
        first = np.r_[True, (terms[1:] != terms[:-1]) | (strata[1:] != strata[:-1])]
        self.starts = np.flatnonzero(first)
        self.ends = np.r_[self.starts[1:], len(terms)]
        self.stratum = strata[self.starts]
        self.lists_of = np.searchsorted(terms[self.starts], np.arange(n_terms + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, at_least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of all documents that can be among the ``k`` best and reach ``at_least``."""
        lists, owner = _ranges(self.lists_of[terms], self.lists_of[terms + 1])
        weights, strata = weights[owner], self.stratum[lists]
        # Rounded sums may lie a little below the exact bound.
        bounds = np.bincount(strata, weights * self.impacts[self.starts[lists]].astype(float), self.size) * (1 + 1e-9)
        order = np.argsort(-bounds, kind="stable")
        found_docs, found_scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        at, wave = 0, 1
        while at < self.size and bounds[order[at]] >= max(at_least, 1):
            visited = np.zeros(self.size, bool)
            visited[order[at : at + wave]] = True
            inside = visited[strata]
            postings, owner = _ranges(self.starts[lists[inside]], self.ends[lists[inside]])
            docs, slots = np.unique(self.docs[postings], return_inverse=True)
            scores = np.zeros(len(docs), np.int64)
            np.add.at(scores, slots, weights[inside][owner] * self.impacts[postings])
            good = scores >= max(at_least, 1)
            found_docs.append(docs[good])
            found_scores.append(scores[good])
            reached = np.concatenate(found_scores)
            if len(reached) >= k:
                at_least = max(at_least, int(np.partition(reached, -k)[-k]))
            at, wave = at + wave, wave * 2
        docs, scores = np.concatenate(found_docs), np.concatenate(found_scores)
        return docs[scores >= at_least], scores[scores >= at_least]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges in a row, and for each the range it comes from."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes), owner


def _search_strata(queries, k: int):
    """Task function: the best documents of the task for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, n_terms = queries.value
        best_docs = [np.zeros(0, object) for _ in searches]
        best_scores = [np.zeros(0, np.int64) for _ in searches]
        for batch in batches:
            ids = np.array(batch.column(0).to_pylist() + [None], object)[:-1]
            terms, counts = batch.column(2), batch.column(3)
            index = Strata(
                batch.column(1).to_numpy(), terms.offsets.to_numpy() - terms.offsets[0].as_py(),
                terms.flatten().to_numpy(), counts.flatten().to_numpy(), n_terms,
            )
            for q, (wanted, weights) in enumerate(searches):
                at_least = int(best_scores[q][-1]) if len(best_scores[q]) == k else 1
                docs, scores = index.search(wanted, weights, at_least, k)
                if len(docs):
                    docs, scores = np.concatenate([best_docs[q], ids[docs]]), np.concatenate([best_scores[q], scores])
                    top = sorted(range(len(docs)), key=lambda i: (-scores[i], docs[i] is None, docs[i]))[:k]
                    best_docs[q], best_scores[q] = docs[top], scores[top]
        for q, docs in enumerate(best_docs):
            if len(docs):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(docs), q, np.int32)), pa.array(docs.tolist(), pa.int64()), pa.array(best_scores[q])],
                    names=["query", "doc", "score"],
                )

    return run


def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", query_id: str = "item_id",
    text_col: str = "text", block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """The ``k`` documents with the highest scores for each query, out of all documents.

    A term is a run of ASCII letters, digits and any characters beyond ASCII,
    A-Z lower-cased. Rare terms weigh more, repeats count less each time, and
    long documents need more of them; all scores are whole numbers. Returns
    the query's id, ``rank`` from 1, the document's id and its ``score``. Equal
    scores rank by ascending id, rows without an id last. Documents that share no
    weighty term with a query have no score and are not listed. NULL and empty
    texts have no terms. Every row of ``queries`` is searched for on its own, and
    every row of ``docs`` counts as a document, also if it repeats an id.

    Ids of documents are integers. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark)
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc"), F.col(f"`{text_col}`").alias("text"))
    asked = queries.select(F.col(f"`{query_id}`").alias("item"), F.col(f"`{text_col}`").alias("text"))
    numbered = T.StructType([T.StructField("query", T.IntegerType()), asked.schema["item"]])
    results = []
    for ids, counts, numbers in _query_blocks(asked, block_terms):
        found = work.store(_search_block(texts, work, counts, numbers, k), "ranked")
        results.append(found.join(spark.createDataFrame(list(enumerate(ids)), numbered), "query"))
    if not results:
        return asked.where("false").selectExpr(f"item AS `{query_id}`", "0 AS rank", f"0L AS `{id_col}`", "0L AS score")
    found = reduce(DataFrame.unionAll, results)
    return found.select(F.col("item").alias(query_id), "rank", F.col("doc").alias(id_col), "score")


def _search_block(texts: DataFrame, work: Workspace, counts: list[dict[int, int]], numbers: dict[bytes, int], k: int) -> DataFrame:
    """The best documents for one block of queries, which are numbered from 0."""
    context = texts.sparkSession.sparkContext
    documents = work.store(
        texts.mapInArrow(_count_terms(context.broadcast(numbers)), "doc long, length long, terms array<int>, counts array<long>"),
        "term-counts",
    )
    n, total = documents.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    holders = dict(documents.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {term: math.floor(1000 * math.log((2 * n + 2) / (2 * held + 1))) for term, held in holders.items()}
    searches = []
    for query in counts:
        known = sorted(term for term in query if weight.get(term))
        searches.append((np.array(known, np.int64), np.array([weight[term] * query[term] for term in known], np.int64)))
    strata = (
        documents.where(F.size("terms") > 0)
        .select("doc", F.expr(f"25 + (75 * length * {n}L) div {total}L").alias("normaliser"), "terms", "counts")
        .repartitionByRange("normaliser", "doc")
        .sortWithinPartitions("normaliser")
    )
    found = strata.mapInArrow(_search_strata(context.broadcast((searches, len(numbers))), k), "query int, doc long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
