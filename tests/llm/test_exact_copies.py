"""Groups of equal texts against DuckDB and a plain grouping."""

import os
import re

from pyspark.sql import functions as F

from larder.llm import jobs
from larder.llm.exact_copies import EXACT_COPIES_SQL, chunk_id, chunks, exact_copies
from tests.conftest import duck, same
from tests.llm.test_operators import ODD_SCHEMA, odd_docs

# Invented texts: copies that differ in white space, texts without any place to cut, and near copies.
PASSAGE = "old red and bad word after word by mild air " * 300
TEXTS = [PASSAGE, PASSAGE.replace(" ", "\t\n"), PASSAGE + "x", "y" * 9000, "y" * 9001, "y" * 9000, None, "", " ", "\n", "A", "a", "日本 語", "日本\r\n語"]


def plain(rows):
    """Per row position: smallest id of its group, and the group's size."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return sorted(
        (doc_id, min((i for i in group if i is not None), default=None), len(group)) for group in groups.values() for doc_id in group
    )


def test_whole_table_matches_duckdb(spark, sf01):
    got = jobs.equal_documents(spark, sf01)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert same(got.collect(), duck(sf01).sql(EXACT_COPIES_SQL).fetchall())


def test_chunks_join_to_the_text(spark):
    docs = odd_docs(spark, [t for t in TEXTS if t])
    assert docs.where(F.array_join(chunks(F.col("text")), "") != F.col("text")).count() == 0
    assert docs.where(F.size(F.filter(chunks(F.col("text")), lambda c: F.length(c) > 4000)) > 0).count() == 0


def test_groups_of_odd_texts(spark):
    docs = odd_docs(spark, TEXTS)
    got = [(r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_copies(docs).collect()]
    assert sorted(got) == plain(enumerate(TEXTS))


def test_one_row_stays_per_group_whatever_the_ids(spark):
    rows = [(5, "a b"), (5, "a b"), (3, "a  b"), (None, "a b"), (None, "c"), (None, "c"), (7, "d"), (None, "e")]
    docs = spark.createDataFrame([(i, t, None, None, "x", "y", 1) for i, t in rows], ODD_SCHEMA)
    kept = sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_copies(docs).where("kept").collect()), key=repr)
    assert kept == [(3, 3, 4), (7, 7, 1), (None, None, 1), (None, None, 2)]


def test_shared_identifiers_are_drawn_anew(spark):
    def careless(chunk, draw):
        return F.lit("same").cast("binary") if draw == 0 else chunk_id(chunk, draw)

    got = exact_copies(odd_docs(spark, TEXTS), identify=careless)
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in got.collect()) == plain(enumerate(TEXTS))


def test_empty_table(spark):
    assert exact_copies(odd_docs(spark, [])).count() == 0


def test_odd_rows_of_stored_tables(spark, data_root):
    path = os.path.join(data_root, "odd")
    if os.path.isdir(path):
        assert same(jobs.equal_documents(spark, path).collect(), duck(path).sql(EXACT_COPIES_SQL).fetchall())
