"""Removal of lines that many documents repeat, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.graph import Workspace

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_chars: int = 1
) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    Lines are split at ``\\n``; two lines are the same when their keys (see
    ``line_key``) are. Keys shorter than ``min_chars`` code points always stay.
    All input columns are kept, with the remaining lines joined by ``\\n`` in
    the text column; ``n_lines`` (before dropping) and ``n_dropped`` are added
    and replace input columns of those names. A NULL or empty text is one
    empty line, and its text becomes empty. Rows repeating an id count as one
    document, as do all rows without an id. An empty table stays empty.

    The text itself is shuffled once. Counting moves only 8-byte hashes of
    keys, once per document and key, summed before they are shuffled; a chance
    collision with a frequent line's hash is about as likely as one in 10**19
    for each pair of keys. Both tables of hashes are stored before they are joined,
    so that Spark can deal the documents of a very common line over several tasks.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    split = F.split(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), "\n", -1)
    hashed = F.transform(split, lambda line: _key_hash(line, min_chars))
    keys = docs.select(
        F.col(f"`{id_col}`").alias("doc"), F.explode(F.array_distinct(F.filter(hashed, lambda h: h.isNotNull()))).alias("key")
    ).distinct()
    work = Workspace(docs.sparkSession)
    keys = work.store(keys, "line-keys")
    frequent = keys.groupBy("key").agg(F.count("*").alias("docs")).where(F.col("docs") >= min_docs).select("key")
    frequent = work.store(frequent, "frequent-lines")
    marked = keys.join(frequent, "key").groupBy("doc").agg(F.collect_list("key").alias("repeated"))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    joined = rows.join(marked, rows["row"][id_col].eqNullSafe(marked["doc"]), "left")
    lines = F.split(F.coalesce(F.col("row")[text_col], F.lit("")), "\n", -1)
    stays = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("repeated", _key_hash(line, min_chars)), F.lit(False)))
    text = F.when(F.col("repeated").isNull(), lines).otherwise(stays)
    result = joined.select("row", F.size(lines).alias("before"), text.alias("left"))
    return result.select(
        *[(F.array_join("left", "\n") if c == text_col else F.col("row")[c]).alias(c) for c in kept],
        F.col("before").cast("long").alias("n_lines"),
        (F.col("before") - F.size("left")).cast("long").alias("n_dropped"),
    )


def _key_hash(line: Column, min_chars: int) -> Column:
    key = line_key(line)
    return F.when(F.length(key) >= min_chars, F.xxhash64(key))
