"""Byte-pair encoding by guess and check, and decoding.

For each new word, greedy longest matches propose tokens. The proposal is what
merging would give exactly if every two neighbours are compatible: no merge
across their border comes up before both have been built. All neighbours of a
batch are tested at once with numpy; only words with a failing pair go through
the merge rules one by one.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.pieces import PieceEncoder
from larder.session import ship_package

# The word pattern of this family of byte-level tokenizers.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = np.iinfo(np.int64).max
TEXTS_AT_ONCE = 256
SHORT_WORD = 24


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class GuessingEncoder(PieceEncoder):
    """Encodes with the vocabulary and merge rules of a byte-level tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        super().__init__(list(added))
        vocab = {token: i for token, i in spec["model"]["vocab"].items() if token not in added}
        size = max([*vocab.values(), *added.values()]) + 1
        self.size = size
        self.added = added
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.words = regex.compile(WORD)
        self.bytes = [b""] * size
        for token, i in vocab.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in added.items():
            self.bytes[i] = token.encode()
        # left, right and rank of the merge that builds each token; single bytes have rank -1
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.rank = np.full(size, -1, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            x, y, made = vocab[a], vocab[b], vocab[a + b]
            self.merges[x, y] = (rank, made)
            self.left[made], self.right[made], self.rank[made] = x, y, rank
        codes = np.array([x * size + y for x, y in self.merges])
        order = np.argsort(codes)
        self.pair_codes = codes[order]
        self.pair_ranks = np.array([rank for rank, _ in self.merges.values()])[order]
        self.made_by = np.array([made for _, made in self.merges.values()])
        self.single = {self.bytes[i]: i for i in vocab.values() if len(self.bytes[i]) == 1}
        built = np.flatnonzero(self.rank >= 0)
        sound = np.ones(size, bool)
        sound[built] = self.compatible(self.left[built], self.right[built], self.rank[built])
        for i in built[np.argsort(self.rank[built])]:
            sound[i] &= sound[self.left[i]] and sound[self.right[i]]
        # only tokens that their own bytes encode to can be part of a guess
        self.guesses = {self.bytes[i]: i for i in vocab.values() if sound[i]}
        self.longest = max(map(len, self.guesses))

    def merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the rule that merges tokens a and b; NEVER without one."""
        code = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_codes, code), len(self.pair_codes) - 1)
        return np.where(self.pair_codes[at] == code, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until=NEVER) -> np.ndarray:
        """Whether the border between tokens a and b outlasts all merges ranked below ``until``.

        Looks back in time: the token built last is taken apart, which leaves
        its part at the border, until single bytes remain. The border breaks if
        the two parts merge before either is used for something else; of equal
        merges the leftmost comes first.
        """
        a, b = a.copy(), b.copy()
        until_a = np.full(len(a), until) if np.isscalar(until) else until.copy()
        until_b = until_a.copy()
        good, rows = np.ones(len(a), bool), np.arange(len(a))
        while len(rows):
            merge = self.merge_rank(a, b)
            broken = (merge < until_a) & (merge <= until_b)
            good[rows[broken]] = False
            built_a, built_b = self.rank[a], self.rank[b]
            first = built_a > built_b
            until_a, until_b = np.where(first, built_a, until_a), np.where(first, until_b, built_b)
            go_on = ~broken & ((built_a >= 0) | (built_b >= 0))
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
            rows, a, b, until_a, until_b = rows[go_on], a[go_on], b[go_on], until_a[go_on], until_b[go_on]
        return good

    def guess(self, word: bytes) -> list[int]:
        """Greedy longest matches from the left."""
        get, longest, out, at, end = self.guesses.get, self.longest, [], 0, len(word)
        while at < end:
            stop = min(end, at + longest)
            while (token := get(word[at:stop])) is None:
                stop -= 1
            out.append(token)
            at = stop
        return out

    def merge_short(self, words: list[bytes]) -> list[list[int]]:
        """As ``merge``, for many words of at most SHORT_WORD bytes side by side."""
        lengths = np.array([len(word) for word in words])
        singles = np.array([self.single[bytes([b])] for b in range(256)])
        tokens = np.full((len(words), SHORT_WORD + 1), -1, dtype=np.int64)
        tokens[np.arange(SHORT_WORD + 1) < lengths[:, None]] = singles[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full((len(words), SHORT_WORD + 1), NEVER)
        ranks[:, :-1] = np.where(tokens[:, 1:] >= 0, self.merge_rank(tokens[:, :-1], tokens[:, 1:]), NEVER)
        slots, rows = np.arange(SHORT_WORD + 1), np.arange(len(words))
        while True:
            at = ranks[rows].argmin(1)
            busy = ranks[rows, at] < NEVER
            rows, at = rows[busy], at[busy]
            if not len(rows):
                return [line[line >= 0].tolist() for line in tokens]
            made = self.made_by[ranks[rows, at]]
            following = np.minimum(slots + (slots > at[:, None]), SHORT_WORD)
            tokens[rows] = np.take_along_axis(tokens[rows], following, 1)
            ranks[rows] = np.take_along_axis(ranks[rows], following, 1)
            tokens[rows, at] = made
            right = tokens[rows, at + 1]
            ranks[rows, at] = np.where(right >= 0, self.merge_rank(made, right), NEVER)
            inner = at > 0
            rows_in, left = rows[inner], at[inner] - 1
            ranks[rows_in, left] = self.merge_rank(tokens[rows_in, left], made[inner])

    def merge(self, word: bytes) -> list[int]:
        """The merge rules applied in order of rank, the leftmost first."""
        tokens = [self.single[word[i : i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        rules, heap = self.merges, []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(tokens) and (rule := rules.get((tokens[i], tokens[j]))):
                heapq.heappush(heap, (rule[0], i, tokens[i], tokens[j], rule[1]))

        for i in range(len(tokens) - 1):
            offer(i)
        while heap:
            _, i, x, y, made = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != x or j >= len(tokens) or tokens[j] != y:
                continue
            tokens[i], tokens[j], after[i] = made, -1, after[j]
            if after[j] < len(tokens):
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [token for token in tokens if token >= 0]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word."""
        guesses = [self.guess(word) for word in words]
        tokens = np.array([token for guess in guesses for token in guess], dtype=np.int64)
        word_of = np.repeat(np.arange(len(words)), [len(guess) for guess in guesses])
        inner = np.flatnonzero(word_of[1:] == word_of[:-1]) if len(tokens) else np.zeros(0, np.int64)
        pairs, back = np.unique(tokens[inner] * self.size + tokens[inner + 1], return_inverse=True)
        good = self.compatible(pairs // self.size, pairs % self.size)[back]
        wrong = np.unique(word_of[inner[~good]]).tolist()
        short = [i for i in wrong if len(words[i]) <= SHORT_WORD]
        for i, merged in zip(short, self.merge_short([words[i] for i in short]) if short else []):
            guesses[i] = merged
        for i in wrong:
            if len(words[i]) > SHORT_WORD:
                guesses[i] = self.merge(words[i])
        return guesses

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return self._pack([self.words.findall(piece if piece.startswith("\n") else " " + piece) for piece in pieces])

    def encode_whole(self, text: str) -> bytes:
        parts = self.splitter.split(text) if self.splitter else [text]
        packed = iter(self._pack([self.words.findall(part) for part in parts if part not in self.added]))
        return b"".join(np.uint32(self.added[part]).tobytes() if part in self.added else next(packed) for part in parts)

    def _pack(self, split: list[list[str]]) -> list[bytes]:
        distinct = list({word for words in split for word in words})
        known = dict(zip(distinct, self.encode_words([word.encode() for word in distinct])))
        return [np.array([i for word in words for i in known[word]], dtype="<u4").tobytes() for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


_encoders: dict[int, GuessingEncoder] = {}


def guessing_encoder(definition: str) -> GuessingEncoder:
    """One encoder per task process, so that its known pieces serve all tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = GuessingEncoder(definition)
    return _encoders[key]


def _encode(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = guessing_encoder(definition.value)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(i, TEXTS_AT_ONCE)
                packed = encoder.encode(rows.column(0).to_pylist())
                bounds = np.r_[0, np.cumsum([len(ids) // 4 for ids in packed])].astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays([ids, rows.column(1)], names=["ids", "row"])

    return run


def _digest(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = guessing_encoder(definition.value)
        decimal = [str(i) for i in range(encoder.size)]
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(i, TEXTS_AT_ONCE)
                counts, shown, decoded = [], [], []
                for packed in encoder.encode(rows.column(1).to_pylist()):
                    ids = np.frombuffer(packed, "<u4")
                    counts.append(len(ids))
                    shown.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                    decoded.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(counts, pa.int64()), pa.array(shown, pa.string()), pa.array(decoded, pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return run


def _definition(df: DataFrame, tokenizer_file: str):
    ship_package(df.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """All input columns and each text's token ids as an array in ``ids_col``.

    NULL and empty texts get an empty array. An input column named like
    ``ids_col`` is replaced. Nothing is shuffled.
    """
    definition = _definition(docs, tokenizer_file)
    kept = [c for c in docs.columns if c != ids_col]
    rows = docs.select(F.col(f"`{text_col}`").alias("text"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    schema = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), rows.schema["row"]])
    encoded = rows.mapInArrow(_encode(definition), schema)
    return encoded.select(*[F.col("row")[c].alias(c) for c in kept], F.col("ids").alias(ids_col))


def token_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: token count and SHA-256 digests of its ids and of the text decoded from them.

    The ids are hashed as decimals joined by commas. NULL counts as an empty
    text; rows are independent, so repeated ids are no matter. Other columns
    are ignored, and an empty table gives an empty result.
    """
    definition = _definition(docs, tokenizer_file)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_digest(definition), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
