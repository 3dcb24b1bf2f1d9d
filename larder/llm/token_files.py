"""Tokenised documents as Parquet files made for selective reads.

Documents lie in ascending id order. Token ids are a list column with
dictionary pages; ids, counts and offsets are delta-encoded. Row groups hold a
bounded number of bytes and pages a bounded number of rows, and page indexes are
written, so a reader can fetch counts without tokens, or the tokens of a few
documents without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.bpe import byte_letters
from larder.session import ship_package

FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
# Frequent words are looked up once per so many bytes of text.
BYTES_AT_ONCE = 4 << 20
# The library slows down on longer strings.
PIECES_AT_ONCE = 32
# White space other than single blanks and newlines between words; zero bytes mark pieces.
ODD_SPACE = (
    r"[\x00\t\v\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    r"|[ \n][ \n]|^[ \n]|[ \n]$"
)


class LibraryEncoder:
    """Encoding by the tokenizers library, once per distinct piece of text.

    A byte-level tokenizer splits text into words before it merges bytes: at
    single blanks and newlines, and wherever a run of letters ends. Arrow cuts
    texts there and numbers the pieces, so only distinct ones are looked up.
    A piece that begins with a newline includes it, one that begins with a zero
    byte follows the piece before it directly, and all others stand after a
    blank. Texts with other white space, or with special tokens, are encoded
    whole.

    Known pieces are kept in two generations, so that frequent ones stay when
    memory is full.
    """

    most_pieces = 450_000

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.divider = self.tokenizer.encode("\0", add_special_tokens=False).ids
        self.newline = self.encode_whole("\n")
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.packed = [np.uint32(i).tobytes() for i in range(self.tokenizer.get_vocab_size())]
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit values; NULL counts as empty."""
        if len(self.known) > self.most_pieces:
            self.earlier, self.known = self.known, {}
        rows = pa.array(texts, pa.string()).fill_null("")
        whole = pc.match_substring_regex(rows, ODD_SPACE)
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(rows, token))
        cut = self.cut(pc.if_else(whole, "", rows))
        words = cut.values.dictionary_encode()
        packed = self.encode_pieces(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        bounds = np.r_[0, np.cumsum(np.fromiter(map(len, packed), np.int64, len(packed)))] // 4
        table = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.frombuffer(b"".join(packed), "<u4")))
        ids = table.take(words.indices)
        ends = ids.offsets.to_numpy()[cut.offsets.to_numpy()].tolist()
        values = ids.values.to_numpy()
        # The newline put before the first piece is one token.
        out = [values[a + 1 : b].tobytes() for a, b in zip(ends, ends[1:])]
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
            out[i] = self.encode_whole(texts[i])
        return out

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """The pieces of each text, with a newline before the first."""
        marked = pc.replace_substring_regex(texts, r"(\pL)([^\pL\s])", "\\1 \0\\2")
        marked = pc.replace_substring(marked, "\n", " \n")
        return pc.split_pattern(pc.binary_join_element_wise("", marked, "\n"), " ")

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of distinct pieces, encoding those not met before."""
        known, earlier = self.known, self.earlier
        out = list(map(known.get, pieces))
        missing = [i for i, ids in enumerate(out) if ids is None]
        new = [pieces[i] for i in missing if pieces[i] not in earlier]
        found = self.encode_new(new)
        for i in missing:
            piece = pieces[i]
            out[i] = known[piece] = found[piece] if piece in found else earlier[piece]
        return out

    def spell(self, word: str) -> str:
        """A word of letters as the vocabulary writes its bytes."""
        return word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)

    def encode_new(self, pieces: list[str]) -> dict[str, bytes]:
        """Words of letters alone go straight to the merge rules; the library splits all other pieces first."""
        out, others = {}, []
        merge, spell, blank, packed = self.tokenizer.model.tokenize, self.spell, self.letters[ord(" ")], self.packed
        for piece in pieces:
            if piece.isalpha():
                out[piece] = b"".join([packed[token.id] for token in merge(blank + spell(piece))])
            elif piece[:1] == "\n" and piece[1:].isalpha():
                out[piece] = self.newline + b"".join([packed[token.id] for token in merge(spell(piece[1:]))])
            else:
                others.append(piece)
        out.update(zip(others, self.split_and_encode(others)))
        return out

    def split_and_encode(self, pieces: list[str]) -> list[bytes]:
        """Many pieces go through one call, divided by a zero byte, which no merge rule contains."""
        packed = []
        for i in range(0, len(pieces), PIECES_AT_ONCE):
            some = pieces[i : i + PIECES_AT_ONCE]
            joined = "\0".join(piece.replace("\0", "\n") if piece[:1] in ("\n", "\0") else " " + piece for piece in some)
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (np.flatnonzero(ids == self.divider[0]) * 4).tolist()
            if len(ends) != len(some) - 1:
                raise ValueError("this tokenizer merges zero bytes with their neighbours")
            data = ids.tobytes()
            found = [data[a:b] for a, b in zip([0, *(end + 4 for end in ends)], [*ends, len(data)])]
            # A piece that follows another directly was given a newline, which is one token, to stand after.
            packed += [ids[4:] if piece[:1] == "\0" else ids for piece, ids in zip(some, found)]
        return packed


_encoders: dict[int, LibraryEncoder] = {}


def library_encoder(definition: str) -> LibraryEncoder:
    """One encoder per task process, so that its known pieces serve all tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = LibraryEncoder(definition)
    return _encoders[key]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold at most BYTES_AT_ONCE, or of one row with a longer text."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first, before = 0, 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
        yield batch.slice(first, last - first)
        first, before = last, ends[last - 1]


def _tokenise(definition, end_id: int):
    """Task function: token ids per document, with the tokens of the task's earlier documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = library_encoder(definition.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for rows in _slices(batch):
                packed = [ids + end for ids in encoder.encode(rows.column(1).to_pylist())]
                counts = np.array([len(ids) // 4 for ids in packed], dtype=np.int64)
                bounds = np.r_[0, np.cumsum(counts)]
                ids = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(packed), part, np.int32)), pa.array(start + bounds[:-1]), pa.array(counts), ids],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                start += int(bounds[-1])

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write them to ``path`` in ascending id order.

    ``end_id`` is appended to each document. NULL and empty texts hold only
    that id. Rows without an id come first; rows that repeat one stay next to
    each other. Other columns are ignored. The tokenizer's definition, a few MB
    whatever the data, is read here and sent to the tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    (
        rows.mapInArrow(_tokenise(definition, end_id), FILE_SCHEMA)
        .write.mode("errorifexists")
        .option("compression", "zstd")
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", str(64 << 20))
        .option("parquet.page.size", str(1 << 20))
        .option("parquet.page.row.count.limit", "1000")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens of all documents before this one. Offsets
    between parts need one row per part; tokens are read only if selected.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    # As many rows as the files have parts, 16 bytes each.
    return files.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(3)
        values, bounds = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Per document of ``read_tokens``: position, count and CRC-32 of its ids as little-endian 32-bit values."""
    ship_package(tokens.sparkSession)
    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
