"""Groups of texts that are equal but for white space, with DataFrame functions only.

A text is cut into chunks at places that its own content defines, so texts that
share a passage share chunks. Each chunk gets an identifier, and a text becomes
a recipe: the ordered list of its chunks' identifiers. From then on only recipes
are compared and moved, a few bytes for every hundred of text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.graph import Workspace

BLANKS = r"[\x20\x09-\x0D]+"
# A chunk ends between a word ending in d, l, m or r and one beginning with a, b or d; without such a place, after 4000 characters.
CHUNK = r"(?s).{64,4000}?(?:[dlmr] (?=[abd])|\z)|.{1,4000}"

EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""


def normalised(text: Column) -> Column:
    """The text with each run of white space as one blank; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def chunks(text: Column) -> Column:
    """The text's chunks in order; joined, they give the text again."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column, draw: int) -> Column:
    """A 16-byte identifier of a chunk; every draw gives other ones."""
    return F.unhex(F.md5(F.concat(F.lit(f"{draw}:"), chunk)))


def _verified_draw(texts: Column, docs: DataFrame, identify: Callable[[Column, int], Column]) -> int:
    """The first draw in which no two different chunks share an identifier.

    Every distinct chunk's text is moved once, after each task has dropped its own repeats.
    """
    pieces = docs.select(F.explode(chunks(texts)).alias("chunk"))
    draw = 0
    while True:
        distinct = pieces.select(identify(F.col("chunk"), draw).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return draw
        draw += 1


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[Column] = (),
    identify: Callable[[Column, int], Column] = chunk_id,
) -> DataFrame:
    """Which texts are equal once white space is normalised, and which row of each group stays.

    Returns one row per input row: the id, ``keep_id`` (the smallest id of the
    group), ``group_size``, ``kept``, and the named columns of ``carry``, which are
    computed where the text is read. Exactly one row of a group is kept, also
    if rows repeat an id. Rows without an id are kept only if no row of their
    group has one. NULL counts as an empty text. An empty table gives no rows.

    Recipes and groups are written to the shared folder before they are joined,
    so that Spark can split a group that holds much of the table.
    """
    work = Workspace(docs.sparkSession)
    text = normalised(F.col(f"`{text_col}`"))
    draw = _verified_draw(text, docs, identify)
    recipes = work.store(
        docs.select(
            F.struct(F.col(f"`{id_col}`").alias(id_col), *carry).alias("out"),
            F.monotonically_increasing_id().alias("row"),
            F.transform(chunks(text), lambda chunk: identify(chunk, draw)).alias("recipe"),
        ),
        "recipes",
    )
    id_ = F.col("out")[id_col]
    groups = work.store(
        recipes.groupBy("recipe")
        .agg(F.count("*").alias("size"), F.min(id_).alias("first"), F.coalesce(F.min_by("row", id_), F.min("row")).alias("stays"))
        .where("size > 1"),
        "recipe-groups",
    )
    return recipes.join(groups, "recipe", "left").select(
        id_.alias(id_col),
        F.when(F.col("size").isNull(), id_).otherwise(F.col("first")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("stays"), F.lit(True)).alias("kept"),
        *[F.col("out")[name].alias(name) for name in recipes.schema["out"].dataType.names[1:]],
    )
