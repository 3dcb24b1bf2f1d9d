"""Hashes of the words, shingles and byte n-grams of many texts at once.

Texts come as Arrow string columns inside Spark tasks. Everything works on the
column's bytes with numpy, a few megabytes at a time, so memory stays bounded
whatever the batch holds and no Python code runs per word.

A word is a run of bytes other than ``[\\x20\\x09-\\x0D]``, A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_CODES = _BYTE_CODES[_LOWER]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0..n and their inverses modulo 2**64."""
    if not _powers or len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers.append(np.cumprod(table, dtype=np.uint64))
    return _powers[0], _powers[1]


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows as (first row, bytes, row offsets), each block about ``limit`` bytes.

    A NULL text counts as empty. A text longer than the limit is a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each row's words begin (rows + 1 positions)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | np.r_[True, ~solid[:-1]]))
    ends = np.flatnonzero(solid & (edge[1:] | np.r_[~solid[1:], True])) + 1
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER_CODES[data] * up[: len(data)], out=total[1:])
    words = mix((total[ends] - total[starts]) * down[starts])
    return words, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in a row, and where each row's begin.

    A row with fewer words has one shingle, its whole sequence; a row without
    words has none.
    """
    counts = np.diff(bounds)
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.r_[0, np.cumsum(per_row)]
    out = np.zeros(begins[-1], dtype=np.uint64)
    multiplier = np.uint64(_BASE)
    if len(words) >= size:
        runs = words[: len(words) - size + 1].copy()
        for k in range(1, size):
            runs = runs * multiplier + words[k : len(words) - size + 1 + k]
        whole = np.repeat(counts >= size, per_row)
        row_start = np.repeat(bounds[:-1] - begins[:-1], per_row)
        at = (np.arange(begins[-1]) + row_start)[whole]
        out[whole] = runs[at]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        h = np.uint64(counts[row])
        for word in words[bounds[row] : bounds[row + 1]]:
            h = np.multiply(h, multiplier) + word
        out[begins[row]] = h
    return mix(out), begins


def sorted_sets(values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values sorted and without repeats, and where each row's begin."""
    values = values.copy()
    for a, b in zip(begins[:-1], begins[1:]):
        values[a:b].sort()
    keep = np.r_[True, values[1:] != values[:-1]] if len(values) else np.zeros(0, bool)
    keep[begins[:-1][begins[:-1] < len(values)]] = True
    return values[keep], np.r_[0, np.cumsum(keep)][begins]


def text_shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of rows: first row, sorted distinct shingle hashes, and where each row's begin."""
    with np.errstate(over="ignore"):
        for first, data, offsets in text_blocks(texts):
            yield first, *sorted_sets(*shingles(*word_hashes(data, offsets), size))


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block's characters in lower case as numbers, and where each row's begin."""
    rows = [data[a:b].tobytes().decode("utf-8", "replace").lower() for a, b in zip(offsets[:-1], offsets[1:])]
    return np.frombuffer("".join(rows).encode("utf-32-le", "replace"), "<u4"), np.r_[0, np.cumsum([len(row) for row in rows], dtype=np.int64)]


def ngram_slots(data: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...], slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a block's bytes or characters: each n-gram's slot and its row, for every size in turn.

    N-grams never cross from one row to the next. ``slots`` is a power of two.
    """
    found, rows = [], []
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    shift = np.uint64(64 - int(slots).bit_length() + 1)
    with np.errstate(over="ignore"):
        for size in sizes:
            if len(data) < size:
                continue
            n = len(data) - size + 1
            h = np.full(n, size, dtype=np.uint64)
            for k in range(size):
                h = h * np.uint64(0x100000001B3) + data[k : n + k]
            inside = row[:n] == row[size - 1 :]
            found.append(((h * np.uint64(_BASE)) >> shift).astype(np.int64)[inside])
            rows.append(row[:n][inside])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    return np.concatenate(found), np.concatenate(rows)
