"""Repair of conversations against all edits tried in turn. All conversations here are made up for the tests."""

import hashlib
import re
from itertools import groupby

import numpy as np

from larder.llm import conversations
from larder.llm.conversations import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, row int, same string"


def tried(turns):
    """The cheapest edits of a few turns: every way to edit them, and up to four insertions."""
    best = []

    def go(i, inserted, cost, audit, roles):
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in roles)):
            best.append((cost, audit, roles))
        if inserted < 4:
            for role in ("user", "assistant"):
                go(i, inserted + 1, cost + 2, audit + "I", [*roles, (role, "")])
        if i < len(turns):
            role, text, fault = turns[i]
            go(i + 1, inserted, cost + 3, audit + "D", roles)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] in "sua":
                    go(i + 1, inserted, cost + extra, audit + "K", [*roles, (role, text)])
                for other in ("user", "assistant"):
                    go(i + 1, inserted, cost + 2 + extra, audit + "R", [*roles, (other, text)])

    go(0, 0, 0, "", [])
    return min(best)


def plain_repair(rows):
    """Per conversation: gaps, blank, duplicate, truncated, illegal, cost, audit, and the repaired turns."""
    out = {}
    rows = [(c, t, r or " ", " " if x is None else x) for c, t, r, x in rows]
    rows.sort(key=lambda row: (row[0], row[1] is not None, row[1] or 0, row[2], row[3]))
    for conversation, part in groupby(rows, key=lambda row: row[0]):
        part, seen, turns = list(part), set(), []
        for _, _, role, text in part:
            ending = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
            fault = "blank" if not ending else "duplicate" if (role, text) in seen else "" if ending in ".!?" else "truncated"
            seen.add((role, text))
            turns.append((role, text, fault))
        numbers = {t for _, t, _, _ in part if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = [fault for *_, fault in turns]
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, repaired = tried(turns)
        out[conversation] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), repaired
    return out


def got(spark, rows):
    repairs = repair_conversations(spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(3))
    faults = {r[0]: tuple(r[1:]) for r in repairs.faults.collect()}
    turns = {}
    for conversation, position, role, text in sorted(map(tuple, repairs.turns.collect())):
        turns.setdefault(conversation, []).append((role, text))
        assert position == len(turns[conversation]) - 1
    digests = dict(conversation_digests(repairs.turns).collect())
    assert digests == {c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in part).encode()).hexdigest() for c, part in turns.items()}
    return {c: (row, turns.get(c, [])) for c, row in faults.items()}


def made_up(seed, count, most=4):
    rng = np.random.default_rng(seed)
    roles, texts = ["user", "assistant", "system", "user", "assistant", None, "tool"], ["Hi.", "Well?", "So", " ", None, "A.\n", "B!"]
    rows = []
    for conversation in range(count):
        for _ in range(rng.integers(1, most + 1)):
            turn = None if rng.random() < 0.1 else int(rng.integers(0, 6))
            rows.append((conversation, turn, roles[rng.integers(len(roles))], texts[rng.integers(len(texts))]))
    return rows


def test_few_turns_against_all_edits(spark):
    rows = made_up(1, 150)
    assert got(spark, rows) == plain_repair(rows)


def test_spans_in_different_tasks(spark, monkeypatch):
    """With two turns to a span, conversations are put together from several."""
    monkeypatch.setattr(conversations, "SPAN", 2)
    rows = made_up(2, 60, most=5)
    assert got(spark, rows) == plain_repair(rows)


def test_long_conversation(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000) if i != 2500]
    faults, turns = got(spark, rows)[1]
    assert faults == (1, 0, 0, 0, 1, 2, "K" * 2500 + "I" + "K" * 2499)
    assert turns[2500:2502] == [("user", ""), ("assistant", "Turn 2501.")]


def test_nothing_left_and_rows_without_a_conversation(spark):
    result = got(spark, [(7, 0, "user", " "), (7, 0, "user", " "), (None, 3, "user", "Hi.")])
    assert result[7] == ((0, 2, 0, 0, 1, 6, "DD"), [])
    assert result[None] == ((0, 0, 0, 0, 0, 2, "KI"), [("user", "Hi."), ("assistant", "")])


def test_empty_table(spark):
    repairs = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repairs.faults.count() == repairs.turns.count() == conversation_digests(repairs.turns).count() == 0
