"""Bitmaps of fixed size that tell a scan which rows can be left out.

A bitmap answers "may be in the set" or "is not": a join after the scan settles
the rest. Its size does not depend on the data, so it can always be sent to all
tasks; with very large sets it only lets more rows through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 22
PART_BITS = 1 << 15


def bitmap(values: DataFrame) -> np.ndarray:
    """The bitmap of a table's single integer column."""
    slot = F.col(values.columns[0]).bitwiseAND(F.lit(BITS - 1))
    parts = values.groupBy(F.floor(slot / PART_BITS).alias("part")).agg(F.bitmap_construct_agg(slot % PART_BITS).alias("bits"))
    bits = np.zeros(BITS // 8, dtype=np.uint8)
    for row in parts.where("part IS NOT NULL").collect():
        bits[row["part"] * PART_BITS // 8 :][: PART_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the values may be among those of the bitmap."""
    slot = values.astype(np.int64, copy=False) & (BITS - 1)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
