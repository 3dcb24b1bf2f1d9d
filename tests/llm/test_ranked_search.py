"""Ranked search against scores computed document by document."""

import math
import re
from collections import Counter

import numpy as np

from larder.llm import jobs
from larder.llm.ranked_search import ranked_search
from tests.llm.test_operators import odd_docs


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(docs, queries, k=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in queries:
        asked = Counter(terms(text))
        scored = []
        for doc_id, c in counts:
            m = 100 - 75 + (75 * c.total() * n) // total
            score = sum(
                repeats * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m))
                for t, repeats in asked.items()
                if t in c
            )
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_whole_tables(spark, sf01):
    got = jobs.best_documents(spark, sf01)
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    docs = rows(jobs.table(spark, sf01, "documents"), "doc_id", "text")
    queries = rows(jobs.table(spark, sf01, "benchmark"), "item_id", "text")
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, queries)


def made_up(seed, count, most):
    rng = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(60)] + ["Éa", "ß9", "日本"]
    return [" ".join(words[int(i)] for i in rng.zipf(1.3, rng.integers(0, most)) % len(words)) for _ in range(count)]


def test_ties_repeats_and_queries_in_blocks(spark):
    texts = [None, "", "--", "w1 w1-W1", "x" * 50_000] + made_up(1, 400, 40) * 3
    queries = [None, "", "absent", "w1 w1 w2", "w3"] + made_up(2, 20, 12)
    asked = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    expected = plain_ranking(enumerate(texts), enumerate(queries), 7)
    docs = odd_docs(spark, texts).repartition(5)
    for block_terms in (1, 20, 1000):
        assert sorted(map(tuple, ranked_search(docs, asked, 7, block_terms=block_terms).collect())) == expected


def test_small_index_batches(spark):
    """Thresholds carry over from one index of a task to the next."""
    texts, queries = made_up(3, 300, 60), made_up(4, 10, 8)
    asked = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "16")
    try:
        got = sorted(map(tuple, ranked_search(odd_docs(spark, texts), asked, 3).collect()))
    finally:
        spark.conf.set(key, before)
    assert got == plain_ranking(enumerate(texts), enumerate(queries), 3)


def test_empty_tables(spark):
    asked = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert ranked_search(odd_docs(spark, []), asked).count() == 0
    assert ranked_search(odd_docs(spark), asked.where("false")).count() == 0
