"""Language identification with a sparse multinomial logistic regression.

Features are hashed n-grams of one to three lower-case characters, weighted by
TF-IDF. The model learns with follow-the-regularised-leader updates under an
elastic-net penalty, which leaves most weights at zero. A temperature, fitted on
documents it did not learn from, makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import texthash
from larder.session import ship_package

SLOTS = 1 << 15
SIZES = (1, 2, 3)
DOCS_PER_LANGUAGE = 400


def term_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per row: its number, the slots of its n-grams and how often each occurs."""
    for first, data, offsets in texthash.text_blocks(texts, 1 << 19):
        slots, rows = texthash.ngram_slots(*texthash.code_points(data, offsets), SIZES, SLOTS)
        terms, counts = np.unique(rows.astype(np.int64) * SLOTS + slots, return_counts=True)
        bounds = np.searchsorted(terms, np.arange(len(offsets)) * SLOTS)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            yield first + i, terms[a:b] & (SLOTS - 1), counts[a:b]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the task's documents each slot occurs; slot -1 counts the documents."""
    seen, total = np.zeros(SLOTS, dtype=np.int64), 0
    for batch in batches:
        total += batch.num_rows
        for _, slots, _ in term_counts(batch.column(0)):
            seen[slots] += 1
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, used].astype(np.int32)), pa.array(np.r_[total, seen[used]])], names=["slot", "n"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, slots, counts in term_counts(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, 1), pa.array([slots.astype("<i2").tobytes()]), pa.array([np.minimum(counts, 65535).astype("<u2").tobytes()])],
                names=["lang", "slots", "counts"],
            )


def follow_the_leader(examples: list, classes: int, passes: int = 3, rate: float = 0.5, l1: float = 0.002, l2: float = 0.01) -> np.ndarray:
    """Weights (slot x class) after FTRL-proximal updates over (slots, values, class) examples."""
    z, n = np.zeros((SLOTS, classes)), np.zeros((SLOTS, classes))

    def weights(slots) -> np.ndarray:
        own = z[slots]
        return np.where(np.abs(own) <= l1, 0.0, -(own - np.sign(own) * l1) / ((1 + np.sqrt(n[slots])) / rate + l2))

    order = np.random.default_rng(11)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            slots, values, label = examples[i]
            w = weights(slots)
            error = probabilities(values @ w)
            error[label] -= 1
            gradient = np.outer(values, error)
            step = (np.sqrt(n[slots] + gradient**2) - np.sqrt(n[slots])) / rate
            z[slots] += gradient - step * w
            n[slots] += gradient**2
    return weights(slice(None))


def probabilities(margins: np.ndarray) -> np.ndarray:
    odds = np.exp(margins - margins.max())
    return odds / odds.sum()


@dataclass
class LanguageModel:
    """Learned languages, inverse document frequencies, weights and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def values(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        tf_idf = (1 + np.log(counts)) * self.idf[slots]
        return tf_idf / max(np.sqrt((tf_idf**2).sum()), 1e-12)

    def margins(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.values(slots, counts) @ self.weights[slots]

    def predict(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Per row: ``doc_id``, ``lang_pred`` and its probability ``score``; ``und`` and 0 without any letter."""
        ship_package(docs.sparkSession)
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = shared.value
            for batch in batches:
                texts = batch.column(1).to_pylist()
                names, scores = [], []
                for row, slots, counts in term_counts(batch.column(1)):
                    if model.languages and any(map(str.isalpha, texts[row] or "")):
                        chances = probabilities(model.margins(slots, counts) / model.temperature)
                        names.append(model.languages[int(chances.argmax())])
                        scores.append(float(chances.max()))
                    else:
                        names.append("und")
                        scores.append(0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

        rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def calibrate(margins: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back examples are likeliest."""
    if not len(labels):
        return 1.0

    def loss(temperature: float) -> float:
        scaled = margins / temperature
        scaled = scaled - scaled.max(1, keepdims=True)
        return float((np.log(np.exp(scaled).sum(1)) - scaled[np.arange(len(labels)), labels]).mean())

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from documents with a text and a language.

    Document frequencies cover all of them. Weights are learned from about
    ``docs_per_language`` whole texts of each language, drawn by hash of their
    ids, which bounds what reaches the driver. Every fifth of these is held
    back for the temperature. Without any, the model answers ``und``.
    """
    ship_package(docs.sparkSession)
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = known.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["n"] for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(SLOTS), np.zeros((SLOTS, 0)))
    table = known.select("text").mapInArrow(_document_counts, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas().set_index("slot")["n"]
    total, frequency = table.loc[-1], np.zeros(SLOTS)
    frequency[table.index[table.index >= 0]] = table[table.index >= 0]
    model = LanguageModel(languages, np.log((1 + total) / (1 + frequency)) + 1, np.zeros((SLOTS, len(languages))))

    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / sizes[lang]))])
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    rows = known.where(place < share[F.col("lang")]).select("lang", "text").mapInArrow(_examples, "lang string, slots binary, counts binary").collect()
    rows.sort(key=lambda row: (row["lang"], row["slots"], row["counts"]))
    terms = [(np.frombuffer(r["slots"], "<i2").astype(np.int64), np.frombuffer(r["counts"], "<u2").astype(float), languages.index(r["lang"])) for r in rows]
    taught = [(slots, model.values(slots, counts), label) for i, (slots, counts, label) in enumerate(terms) if i % 5 or len(terms) < 50]
    model.weights = follow_the_leader(taught, len(languages))
    held = [term for i, term in enumerate(terms) if i % 5 == 0 and len(terms) >= 50]
    model.temperature = calibrate(np.array([model.margins(s, c) for s, c, _ in held]), np.array([label for *_, label in held]))
    return model


def held_out(id_col: str = "doc_id") -> Column:
    """Whether an id belongs to the fifth of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Learn from four fifths of the documents and predict for all.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``. NULL, empty
    and letterless texts are ``und`` with score 0. Rows with a NULL id are not
    held out. Repeated rows get equal predictions. Other columns are ignored;
    an empty table gives an empty result.
    """
    model = learn(docs.where(~held_out(id_col)), id_col, text_col, lang_col)
    return model.predict(docs, id_col, text_col).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
