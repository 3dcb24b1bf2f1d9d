"""Near-duplicate vectors by sorted passes over concatenated random hashes.

A hash is the sign of a vector's product with a random direction. Each pass
orders the vectors of a label by several hashes put together, so that near
vectors mostly come to lie near each other, and compares every vector with its
WINDOW neighbours on either side. A run of equal keys longer than that is
compared completely, block by block, so a large group of near-equal vectors loses
no links. Links found in any pass are united.

Every label gets the number of hashes, and of passes, that costs least for its
size and for how far its vectors lean in one direction. Passes are repeated until a
pair right at the threshold is found with 99.9% probability, whatever the
label's size or shape, and a nearer pair with more. For labels of up to some
thousand vectors the cheapest choice is one run with no hashes at all, which finds every pair.

A pair counts in the first pass that compares it. Tasks therefore return link
counts per vector and enough links to connect each group, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.graph import Workspace, components
from larder.session import ship_package

WINDOW = 128
BLOCK = 2048
MISSED = 0.001
MOST_SIGNS = 40
PROBES = 16
RUN = ["size", "pass", "label", "key"]


def passes_needed(signs: int, threshold: float, missed: float = MISSED) -> int:
    """Passes after which a pair at the threshold is missed with probability ``missed``.

    A pass finds the pair if all signs agree; each agrees with probability
    1 - angle / pi.
    """
    found = (1 - math.acos(threshold) / math.pi) ** signs
    return 1 if found >= 1 - missed else math.ceil(math.log(missed) / math.log(1 - found))


def cheapest_passes(rows: Column, agreement: Column, threshold: float, window: int) -> Column:
    """``signs`` and ``passes`` with the least work for a label of ``rows`` vectors.

    ``agreement`` is the share of its pairs with equal signs: a half if vectors
    are spread evenly, more if they lean in one direction. Per vector, a pass
    costs half a run and a window of comparisons, and a copy of the vector,
    which is put at another window.
    """
    choices = []
    for signs in range(MOST_SIGNS + 1):
        passes = passes_needed(signs, threshold)
        cost = passes * (rows * F.pow(agreement, F.lit(signs)) / 2 + 2 * window)
        choices.append(F.struct(cost.alias("cost"), F.lit(signs).alias("signs"), F.lit(passes).alias("passes")))
    return F.array_min(F.array(*choices))


def _packed(kind: str):
    """Task function: vectors as bytes; NULL unless labelled, finite and not all zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for label, vector in zip(batch.column(1), batch.column(2)):
                values = None
                if label.is_valid and vector.is_valid and vector.values.null_count == 0 and len(vector.values):
                    values = vector.values.to_numpy().astype(kind)
                packed.append(values.tobytes() if values is not None and np.isfinite(values).all() and values.any() else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())], names=["id", "label", "vector"])

    return run


def _keys(kind: str):
    """Task function: a key of ``signs`` signs for each of a vector's ``passes``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        directions: dict[tuple, np.ndarray] = {}
        for frame in frames:
            for plan, rows in frame.groupby(["size", "signs", "passes"]):
                vectors = unit(rows["vector"].tolist(), kind)
                if plan not in directions:
                    directions[plan] = np.random.default_rng(plan).standard_normal((vectors.shape[1], plan[1] * plan[2]))
                positive = (vectors @ directions[plan] > 0).reshape(len(rows), plan[2], plan[1])
                keys = positive @ (1 << np.arange(plan[1], dtype=np.int64))
                yield rows[["class", "size", "label"]].assign(keys=list(keys))

    return run


def unit(packed: list[bytes], kind: str = "<f8") -> np.ndarray:
    """Packed vectors of one size as rows of length one, in double precision."""
    rows = np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(threshold: float, window: int, kind: str):
    """Group function over one or two blocks of a pass's order.

    Returns per linked vector how many others it links with, copies included, and
    a vector that it is connected with. Pairs that an earlier pass compared are
    left out.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rank")
        ranks, keys = np.stack(rows["ranks"].tolist()), np.stack(rows["keys"].tolist())
        labels, copies, classes = (rows[c].to_numpy() for c in ("label", "copies", "class"))
        vectors, rank, key = unit(rows["vector"].tolist(), kind), ranks[:, -1], keys[:, -1]
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (labels[1:] != labels[:-1])])
        run_end = np.repeat(np.r_[starts[1:], len(rows)], np.diff(np.r_[starts, len(rows)]))
        single = rows["low"].iloc[0] == rows["high"].iloc[0]
        border = int((rows["block"] == rows["low"].iloc[0]).sum())
        others, group = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for first in range(0, border, 256):
            last = min(first + 256, border)
            start = first if single else border
            stop = max(run_end[last - 1], np.searchsorted(rank, rank[last - 1] + window, "right"))
            if stop <= start:
                continue
            linked = vectors[first:last] @ vectors[start:stop].T >= threshold
            if single:
                linked = np.triu(linked, 1)
            a, b = np.nonzero(linked)
            a, b = a + first, b + start
            for step in range(ranks.shape[1] - 1, -1, -1):
                met = (np.abs(ranks[a, step] - ranks[b, step]) <= window) | (keys[a, step] == keys[b, step])
                wanted = met & (labels[a] == labels[b]) if step == ranks.shape[1] - 1 else ~met
                a, b = a[wanted], b[wanted]
            np.add.at(others, a, copies[b])
            np.add.at(others, b, copies[a])
            bounds = np.flatnonzero(np.r_[True, a[1:] != a[:-1]]) if len(a) else []
            for i, near in zip(a[bounds], np.split(b, bounds[1:])) if len(a) else ():
                joined = np.unique(np.append(group[near], group[i]))
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
        found = others > 0
        return pd.DataFrame({"class": classes[found], "others": others[found], "near": classes[group[found]]})

    return run


def ranked(placed: DataFrame, work: Workspace) -> DataFrame:
    """``placed`` with each row's ``rank`` in the order of all runs, from 0."""
    order = [*RUN, "class"]
    rows = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    # The number holds the task in its upper bits and the row within the task in the lower 33.
    rows = work.store(rows.withColumn("number", F.monotonically_increasing_id()), "order")
    part = F.shiftright("number", 33)
    parts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    # As many rows as the order was written by tasks, 16 bytes each.
    numbered = rows.join(F.broadcast(offsets), part == F.col("part"))
    return numbered.select(*order, (F.col("offset") + F.col("number") - F.shiftleft("part", 33)).alias("rank"))


def near_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93, window: int = WINDOW
) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal labels link when their cosine, in double precision, is at
    least ``threshold``; no other pair does. Equal vectors are compared as one
    and counted in full. NULL labels and vectors that are NULL, empty, zero or hold
    a NULL or non-finite number link with nothing, nor do vectors of different
    lengths. Rows without an id are left out. Rows that repeat an id are vectors
    of their own, each with its own links and its row in the result. Other columns
    are ignored, and an empty table gives an empty result.
    """
    spark = table.sparkSession
    ship_package(spark)
    work = Workspace(spark)
    source = table.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"), F.col(f"`{vector_col}`").alias("vector"))
    kind = "<f4" if source.schema["vector"].dataType.elementType.typeName() == "float" else "<f8"
    rows = work.store(source.where("id IS NOT NULL").mapInArrow(_packed(kind), "id long, label long, vector binary"), "vectors")
    equal = rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    classes = work.store(equal.select("*", F.length("vector").alias("size"), F.monotonically_increasing_id().alias("class")), "classes")

    probes = classes.select("class", "size", "label", "vector", F.lit(PROBES).alias("signs"), F.lit(1).alias("passes"))
    schema = "class long, size int, label long, keys array<long>"
    shares = [F.avg(F.shiftright(F.col("keys")[0], i).bitwiseAND(1)) for i in range(PROBES)]
    agreement = sum((s * s + (1 - s) * (1 - s) for s in shares), F.lit(0.0)) / PROBES
    labels = probes.mapInPandas(_keys(kind), schema).groupBy("size", "label").agg(F.count("*").alias("rows"), agreement.alias("agreement"))
    plans = work.store(labels.select("size", "label", cheapest_passes(F.col("rows"), F.col("agreement"), threshold, window).alias("plan")), "plans")
    planned = classes.join(plans, ["size", "label"]).select("class", "size", "label", "vector", "plan.signs", "plan.passes")
    placed = ranked(planned.mapInPandas(_keys(kind), schema).select("class", "size", "label", F.posexplode("keys").alias("pass", "key")), work)

    # Only runs longer than a window reach further than it; they are few.
    ends = placed.groupBy(*RUN).agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where(F.col("last") - F.col("first") > window)
    reach = placed.join(work.store(ends, "runs"), RUN, "left").select(
        "class",
        "pass",
        "rank",
        "key",
        F.floor(F.greatest(F.lit(0), F.least("first", F.col("rank") - window)) / BLOCK).alias("from"),
        F.floor(F.greatest("last", F.col("rank") + window) / BLOCK).alias("to"),
    )
    places = reach.groupBy("class").agg(F.array_sort(F.collect_list(F.struct("pass", "rank", "key", "from", "to"))).alias("places"))
    dealt = classes.join(places, "class").select("*", F.posexplode("places").alias("pass", "place"))
    dealt = dealt.select("*", F.floor(F.col("place.rank") / BLOCK).alias("block"), F.explode(F.sequence("place.from", "place.to")).alias("other"))
    so_far = F.slice("places", 1, F.col("pass") + 1)
    pairs = dealt.select(
        "size",
        "pass",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "block",
        "place.rank",
        "class",
        "label",
        "copies",
        "vector",
        so_far["rank"].alias("ranks"),
        so_far["key"].alias("keys"),
    )
    compared = pairs.groupBy("size", "pass", "low", "high").applyInPandas(_compare(threshold, window, kind), "class long, others long, near long")
    compared = work.store(compared, "links")

    degrees = compared.groupBy("class").agg(F.sum("others").alias("others"))
    groups = components(spark, compared.select("class", "near")).withColumnRenamed("node", "class")
    members = work.store(groups.join(classes.select("class", "rep"), "class"), "members")
    smallest = work.store(members.groupBy("component").agg(F.min("rep").alias("smallest")), "smallest")
    known = classes.join(degrees, "class", "left").join(members.join(smallest, "component").select("class", "smallest"), "class", "left")
    links = (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links")
    known = work.store(known.select("label", "vector", links, F.coalesce("smallest", "rep").alias("component")), "groups")
    component = F.coalesce("component", "id")
    return rows.join(known, ["label", "vector"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )
