"""Sorted passes over vectors: labels that lean in one direction, repeated ids, and the choice of passes."""

import numpy as np
from pyspark.sql import functions as F

from larder.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_leaning_vectors_keep_their_links(spark):
    """Vectors with a mean cosine of 0.5 share many signs, yet passes find their links with less work than all pairs."""
    rng = np.random.default_rng(11)
    n, size = 20_000, 64
    vectors = rng.standard_normal((n, size)) + rng.choice([-1.0, 1.0], size)
    vectors[1::10] = vectors[::10] + 0.45 * rng.standard_normal((n // 10, size))
    vectors = vectors.astype("f4")
    unit = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1, keepdims=True)
    expected = np.concatenate([(unit[i : i + 1000] @ unit.T >= 0.93).sum(axis=1) - 1 for i in range(0, n, 1000)])
    assert expected.sum() > 1000

    rows = [(i, v, 0) for i, v in enumerate(vectors.tolist())]
    found = {r["vec_id"]: r["n_links"] for r in vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    counts = np.array([found[i] for i in range(n)])
    assert (counts <= expected).all() and counts.sum() >= 0.99 * expected.sum()

    angle = np.arccos(0.5) / np.pi
    plan = vector_dedup.cheapest_passes(F.lit(n), F.lit(1 - angle), 0.93, vector_dedup.WINDOW)
    signs, passes = spark.range(1).select(plan.alias("p")).select("p.signs", "p.passes").first()
    assert signs > 0 and passes * (n * (1 - angle) ** signs / 2 + vector_dedup.WINDOW) < 0.7 * n / 2


def test_rows_repeating_an_id_are_vectors_of_their_own(spark):
    rows = [(5, [1.0, 0.0], 0), (5, [0.0, 1.0], 0), (7, [1.0, 0.01], 0), (8, [0.0, 1.0], 0), (8, None, 0), (9, [-1.0, 0.0], 0), (None, [1.0, 0.0], 0)]
    got = sorted(map(tuple, vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == [(5, 1, 5, True), (5, 1, 5, True), (7, 1, 5, False), (8, 0, 8, True), (8, 1, 5, False), (9, 0, 9, True)]


def test_labels_of_all_sizes_share_blocks(spark):
    """Thousands of small labels, among them vectors of two lengths, link only within their own."""
    rng = np.random.default_rng(12)
    pair = rng.standard_normal((2, 4)).tolist()
    rows = [(3 * i + j, v, i) for i in range(1500) for j, v in enumerate([pair[0], [x * 1.01 for x in pair[0]], pair[1][:3]])]
    got = {r["vec_id"]: tuple(r)[1:3] for r in vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[3 * i] == got[3 * i + 1] == (1, 3 * i) and got[3 * i + 2] == (0, 3 * i + 2) for i in range(1500))
