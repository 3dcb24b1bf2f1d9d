"""Repair of conversations whose turns are missing, empty, repeated, cut off or in the wrong order.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or nothing at all. The cheapest edits that make a
conversation sound are found by parsing it with a repair grammar in Chomsky
normal form. Its symbols are pairs of states, and the symbol (p, q) covers a
span of turns whose edited roles lead from p to q:

    (p, q) -> (p, r) (r, q)        two neighbouring spans
    (p, q) -> one turn and its edit, with turns inserted before or after it

Every span keeps the least (cost, edits) per symbol. Spans of doubled length are
combined from their halves until one is left. As the rules are associative, one
place to split a span gives the same result as all of them. Spans of a long
conversation are parsed in different tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.graph import Workspace
from larder.llm.line_dedup import BLANKS
from larder.session import ship_package

# States: nothing yet, after a system, a user and an assistant turn; for each role's initial, the states it leads between.
START, SYSTEM, USER, ASSISTANT = range(4)
MOVES = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
COMPLETE = (START, ASSISTANT)
SYMBOLS = [(p, q) for p in range(4) for q in range(4)]
NEIGHBOURS = ("su", "ua", "au")

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

Cell = dict[tuple[int, int], tuple[int, str]]

# Turns of one conversation that are parsed in one piece.
SPAN = 1024
ROWS_AT_ONCE = 256

SPAN_FIELDS = (
    "first string, last string, low long, high long, turns long, illegal long, blank long, duplicate long, truncated long, "
    "costs array<long>, edits array<string>"
)
SUMMARY_FIELDS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
PIECES = "array<struct<block: long, state: int, position: long, edits: string>>"


class Span(NamedTuple):
    """Neighbouring turns: roles' initials at both ends, turn numbers, counts of faults, and the parse."""

    first: str
    last: str
    low: int | None
    high: int | None
    turns: int
    illegal: int
    blank: int
    duplicate: int
    truncated: int
    cell: Cell


def combine(left: Cell, right: Cell) -> Cell:
    """The least cost and edits per symbol of two spans in a row."""
    out: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for q in range(4):
            if (r, q) in right:
                found = (cost + right[r, q][0], edits + right[r, q][1])
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


def _insertions() -> Cell:
    """The cheapest inserted turns, of users and assistants, that lead from one state to another."""
    none: Cell = {(p, p): (0, "") for p in range(4)}
    one: Cell = {(p, q): (COST[INSERT], INSERT) for role in "ua" for p, q in MOVES[role].items()}
    closed = none
    for _ in range(4):
        more = combine(closed, one)
        closed = {s: min(cell[s] for cell in (closed, more) if s in cell) for s in {**closed, **more}}
    return closed


INSERTIONS = _insertions()


@lru_cache(maxsize=4096)
def turn_cell(initial: str, fault: str) -> Cell:
    """The parse of a single turn: each symbol that one edit and insertions around it can give."""
    edits: dict[tuple[int, int], list[tuple[int, str]]] = {(p, p): [(COST[DELETE], DELETE)] for p in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for edit, roles in ((KEEP, initial), (REROLE, "ua")):
            for role in roles:
                for move in MOVES.get(role, {}).items():
                    edits.setdefault(move, []).append((COST[edit] + extra, edit))
    return combine(combine(INSERTIONS, {symbol: min(found) for symbol, found in edits.items()}), INSERTIONS)


def join_spans(a: Span, b: Span) -> Span:
    return Span(
        a.first,
        b.last,
        b.low if a.low is None else a.low,
        a.high if b.high is None else b.high,
        a.turns + b.turns - (a.high is not None and a.high == b.low),
        a.illegal + b.illegal + (a.last + b.first not in NEIGHBOURS),
        a.blank + b.blank,
        a.duplicate + b.duplicate,
        a.truncated + b.truncated,
        combine(a.cell, b.cell),
    )


def parse(spans: list[Span]) -> list[list[Span]]:
    """All spans by doubling length: the given ones, then pairs of them, up to the whole."""
    levels = [spans]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([join_spans(*below[i : i + 2]) if i + 1 < len(below) else below[i] for i in range(0, len(below), 2)])
    return levels


def chosen(levels: list[list[Span]], symbol: tuple[int, int]) -> list[tuple[int, str]]:
    """For each given span, the state it starts from and its edits in the whole's parse for ``symbol``."""
    symbols = [symbol]
    for below, above in zip(levels[-2::-1], levels[:0:-1]):
        parts = []
        for i, (p, q) in enumerate(symbols):
            if 2 * i + 1 == len(below):
                parts.append((p, q))
                continue
            left, right = below[2 * i].cell, below[2 * i + 1].cell
            whole = above[i].cell[p, q]
            r = next(
                r for r in range(4)
                if (p, r) in left and (r, q) in right and (left[p, r][0] + right[r, q][0], left[p, r][1] + right[r, q][1]) == whole
            )
            parts += [(p, r), (r, q)]
        symbols = parts
    return [(p, span.cell[p, q][1]) for (p, q), span in zip(symbols, levels[0])]


def edited(turns: Iterator[tuple[str, str]], edits: str, state: int) -> Iterator[tuple[str, str]]:
    """The roles and texts that edits make of turns, from a state on."""
    for edit in edits:
        if edit == DELETE:
            next(turns)
            continue
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit != KEEP:
            role = "assistant" if state == USER else "user"
        state = MOVES[role[0]][state]
        yield role, text


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _packed(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), schema)], schema=schema)


def _in_tasks(df: DataFrame, function, schema: str) -> DataFrame:
    """Apply a function from rows to rows to each partition, a bounded number of rows at a time."""
    arrow = df.sparkSession.createDataFrame([], schema).toArrow().schema
    return df.mapInArrow(lambda batches: _packed(function(_rows(batches)), arrow), schema)


def _parse_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (conversation, block), turns in groupby(rows, key=lambda row: row[:2]):
        spans = [
            Span(
                initial, initial, turn, turn, int(turn is not None), 0,
                int(fault == "blank"), int(fault == "duplicate"), int(fault == "truncated"), turn_cell(initial, fault),
            )
            for _, _, _, turn, initial, fault in turns
        ]
        span = parse(spans)[-1][0]
        cells = [span.cell.get(symbol, (None, None)) for symbol in SYMBOLS]
        yield conversation, block, *span[:-1], [cost for cost, _ in cells], [edits for _, edits in cells]


def _join_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, parts in groupby(rows, key=lambda row: row[0]):
        blocks, spans = [], []
        for _, block, *fields, costs, edits in parts:
            blocks.append(block)
            spans.append(Span(*fields, {s: (c, e) for s, c, e in zip(SYMBOLS, costs, edits) if c is not None}))
        levels = parse(spans)
        whole = levels[-1][0]
        (cost, audit), end = min((whole.cell[START, q], q) for q in COMPLETE if (START, q) in whole.cell)
        pieces, position = [], 0
        for block, (state, edits) in zip(blocks, chosen(levels, (START, end))):
            pieces.append({"block": block, "state": state, "position": position, "edits": edits})
            position += len(edits) - edits.count(DELETE)
        gaps = 0 if whole.low is None else whole.high - whole.low + 1 - whole.turns
        yield conversation, gaps, whole.blank, whole.duplicate, whole.truncated, whole.illegal, cost, audit, pieces


def _apply_edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (conversation, _), part in groupby(rows, key=lambda row: row[:2]):
        piece = next(part)[-1]
        position = piece["position"]
        turns = ((role, text) for *_, role, text, _ in part)
        for role, text in edited(turns, piece["edits"], piece["state"]):
            yield conversation, position, role, text
            position += 1


@dataclass
class Repairs:
    """``faults``: one row per conversation; ``turns``: the repaired conversations."""

    faults: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repairs:
    """Find the faults of conversations, and the cheapest edits that make them sound.

    Takes ``conv_id`` and ``turn`` (integers), ``role`` and ``text``; other columns are
    ignored. Turns lie in order of ``turn``, those without a number first; equal numbers
    by role, then by the text's beginning. A missing role or text counts as one blank, and
    rows without ``conv_id`` form one conversation. The first fault of a turn counts:
    'blank' (only white space), 'duplicate' (role and text occurred before in the
    conversation) or 'truncated' (the text does not end in ``.``, ``!`` or ``?``).

    A turn is kept (K, cost 0), given the role user or assistant (R, 2) or deleted (D, 3);
    turns without text may be inserted (I, 2). Blank and duplicate turns must go, and a
    truncated turn that stays costs 1 more. Roles are told apart by their initials s, u and a;
    a turn with any other role cannot be kept as it is.

    ``faults`` returns per conversation ``gaps`` (turn numbers missing between the lowest
    and the highest), the numbers of ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal``
    (neighbouring roles that may not follow each other), the ``cost`` and, as ``audit``, the
    letters of the cheapest edits, the first in ASCII order among equals. ``turns`` returns
    ``conv_id, position, role, text``; a conversation that loses all its turns has no rows there.
    An empty table gives two empty ones.
    """
    spark = turns.sparkSession
    ship_package(spark)
    work = Workspace(spark)
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    order = ["conv_id", "turn", "role", "beginning", "same"]
    ordered = work.store(
        turns.select(
            F.col("conv_id").cast("long"),
            F.col("turn").cast("long"),
            role.alias("role"),
            text.alias("text"),
            F.left(text, F.lit(40)).alias("beginning"),
            F.sha2(F.to_json(F.struct("conv_id", role.alias("role"), text.alias("text"))), 256).alias("same"),
            # Copies of one turn may fill many partitions.
            F.monotonically_increasing_id().alias("copy"),
        )
        .repartitionByRange(*order, "copy")
        .sortWithinPartitions(*order, "copy")
        .select("conv_id", "turn", "role", "text", "same", F.monotonically_increasing_id().alias("row"))
        .withColumn("block", F.expr(f"row div {SPAN}")),
        "turns",
    )
    repeated = ordered.groupBy("same").agg(F.min("row").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    ending = F.right(F.btrim("text", F.lit(BLANKS)), F.lit(1)).alias("ending")
    small = ordered.select("conv_id", "block", "row", "turn", F.left("role", F.lit(1)).alias("initial"), ending, "same")
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("row") > F.col("earliest"), "duplicate")
        .when(~F.col("ending").isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    flagged = small.join(work.store(repeated, "repeated-turns"), "same", "left").select(
        "conv_id", "block", "row", "turn", "initial", fault.alias("fault")
    )
    spans = _in_tasks(
        flagged.repartition("conv_id", "block").sortWithinPartitions("conv_id", "row"),
        _parse_spans,
        f"conv_id long, block long, {SPAN_FIELDS}",
    )
    parsed = work.store(
        _in_tasks(
            spans.repartition("conv_id").sortWithinPartitions("conv_id", "block"),
            _join_conversations,
            f"conv_id long, {SUMMARY_FIELDS}, pieces {PIECES}",
        ),
        "parsed",
    )
    # Each span's edits come first, then its turns.
    edits = parsed.select("conv_id", F.explode("pieces").alias("piece")).selectExpr(
        "conv_id", "piece.block", "-1L AS row", "'' AS role", "'' AS text", "piece"
    )
    texts = ordered.select("conv_id", "block", "row", "role", "text", F.lit(None).cast(edits.schema["piece"].dataType).alias("piece"))
    repaired = _in_tasks(
        edits.unionAll(texts).repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "row"),
        _apply_edits,
        "conv_id long, position long, role string, text string",
    )
    return Repairs(parsed.drop("pieces"), repaired)


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for _, position, role, text in turns:
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        yield conversation, digest.hexdigest()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as ``role:text``, joined by newlines.

    Takes the turns that :func:`repair_conversations` returns. Texts are read in
    order and never joined, so a conversation of any length fits.
    """
    ship_package(turns.sparkSession)
    ordered = turns.select("conv_id", "position", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return _in_tasks(ordered, _digests, "conv_id long, sha256 string")
