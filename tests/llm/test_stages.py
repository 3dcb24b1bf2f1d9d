"""The pipeline's stages on odd rows and columns."""

import pytest

from larder.llm import stages
from tests.llm.test_operators import ODD_TEXTS

COLUMNS = ["doc_id", "text", "n_lines", "n_dropped", "a b", "c.d", "row", "ids", "others", "n_chars"]


@pytest.mark.parametrize("name,stage", stages.STAGES)
def test_further_columns_pass_unchanged(spark, sf01, name, stage):
    texts = [*ODD_TEXTS, None, "one"]
    rows = [(i, t, i + 1, i + 2, f"b{i}", f"d{i}", "r", "x", "o", -1) for i, t in enumerate(texts)]
    schema = ", ".join(f"`{c}` {'string' if c in ('text', 'a b', 'c.d', 'row', 'ids', 'others') else 'long'}" for c in COLUMNS)
    docs = spark.createDataFrame([*rows, rows[3]], schema)
    out = stage(spark, docs, sf01)
    assert out.columns == [*COLUMNS, *(["token_ids"] if name == "BPE encoding" else [])]
    kept = out.collect()
    assert kept
    for row in kept:
        i = row["doc_id"]
        assert tuple(row)[2:9] == rows[i][2:9]
        assert name == "line dedup" or (row["text"], row["n_chars"]) == (texts[i], -1)
    assert stage(spark, docs.where("false"), sf01).count() == 0
