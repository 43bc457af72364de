"""Language identification with unigram piece models that sum over all segmentations of a text.

Each language has a probability for every piece of a fixed, public vocabulary. A word's probability in a language is the
sum, over every way to cut the word into pieces, of the product of the pieces' probabilities (the forward algorithm).
A text's score is the sum of its words' log-probabilities, and the languages' scores become shares that add up to 1.

Words are scored in blocks: all words of a batch with the same number of bytes go through the forward algorithm
together, as array operations, and each distinct word of a batch is scored once.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.llm.common import documents, hash_fraction, id_remainder, saved

UNKNOWN = "und"
# Labelled rows, per language, that a model is fitted on (about; picked by a hash of the text).
SAMPLE_PER_LANGUAGE = 1000
ROUNDS = 3
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Longer pieces are left out of the vocabulary, longer words are cut: a product of so many probabilities is still a
# normal floating-point number.
MAX_PIECE = 12
MAX_WORD = 32
_SMOOTHING = 0.01
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
_SLOT_BITS = 18
# Distinct words that go through the forward algorithm together in training.
_BLOCK = 50_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file (base64 text and rank per line), lower-cased, without long ones."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]).lower() for line in lines if line.strip()}
    return sorted({p for p in pieces if len(p) <= MAX_PIECE} | {bytes([b]) for b in range(256)})


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class PieceTable:
    """Looks up many byte strings at once: piece numbers by a 64-bit hash, -1 for strings that are no piece."""

    def __init__(self, pieces: list[bytes]):
        self.size = len(pieces)
        hashes = np.zeros(self.size, np.uint64)
        for length in {len(p) for p in pieces}:
            at = [i for i, p in enumerate(pieces) if len(p) == length]
            raw = np.frombuffer(b"".join(pieces[i] for i in at), np.uint8).reshape(-1, length)
            for column in raw.T:
                hashes[at] = self.add_byte(hashes[at], column)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        # A slot holds the first sorted hash with its leading bits; most slots are empty and end a search at once.
        slots = (self.hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        self.first = np.searchsorted(slots, np.arange((1 << _SLOT_BITS) + 1)).astype(np.int32)
        self.deepest = int(np.diff(self.first).max(initial=0))

    @staticmethod
    def add_byte(hashes: np.ndarray, byte: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (byte.astype(np.uint64) + np.uint64(1))) * _MULTIPLIER
        return mixed ^ (mixed >> np.uint64(29))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        at, end = self.first[slots], self.first[slots + 1]
        found = np.full(len(hashes), -1, np.int64)
        for step in range(self.deepest):
            rows = np.flatnonzero(at + step < end)
            hit = rows[self.hashes[at[rows] + step] == hashes[rows]]
            found[hit] = self.order[at[hit] + step]
        return found


def _by_length(words: list[bytes]):
    """(positions, bytes as a matrix) of the words of each length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer(b"".join(words[i] for i in at), np.uint8).reshape(-1, length)


def _edges(table: PieceTable, raw: np.ndarray):
    """(start, end, rows, pieces): the words of which [start, end) is a piece, by end."""
    n = raw.shape[1]
    hashes = [np.zeros(len(raw), np.uint64)] * n
    for end in range(1, n + 1):
        for start in range(max(0, end - MAX_PIECE), end):
            hashes[start] = table.add_byte(hashes[start], raw[:, end - 1])
            pieces = table.find(hashes[start])
            rows = np.flatnonzero(pieces >= 0)
            if len(rows):
                yield start, end, rows, pieces[rows]


@dataclass
class LanguageModel:
    """``probabilities``: a row for each piece, a column for each language."""
    languages: list[str]
    table: PieceTable
    probabilities: np.ndarray

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Per word and language, the logarithm of the sum over all segmentations."""
        scores = np.zeros((len(words), len(self.languages)))
        for at, raw in _by_length(words):
            forward = np.zeros((raw.shape[1] + 1, len(raw), len(self.languages)))
            forward[0] = 1
            for start, end, rows, pieces in _edges(self.table, raw):
                forward[end, rows] += forward[start, rows] * self.probabilities[pieces]
            scores[at] = np.log(forward[-1])
        return scores

    def piece_counts(self, words: list[bytes], language: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Expected uses of each piece by language (flattened), over all segmentations of words seen ``n`` times."""
        width = len(self.languages)
        counts = np.zeros(self.table.size * width)
        for at, raw in _by_length(words):
            own, length = language[at], raw.shape[1]
            edges = [(a, b, rows, pieces * width + own[rows]) for a, b, rows, pieces in _edges(self.table, raw)]
            p = self.probabilities.ravel()
            forward, backward = np.zeros((2, length + 1, len(raw)))
            forward[0] = backward[length] = 1
            for a, b, rows, cells in edges:
                forward[b, rows] += forward[a, rows] * p[cells]
            for a, b, rows, cells in sorted(edges, key=lambda e: -e[1]):
                backward[a, rows] += backward[b, rows] * p[cells]
            weight = n[at] / forward[length]
            for a, b, rows, cells in edges:
                used = weight[rows] * forward[a, rows] * backward[b, rows] * p[cells]
                np.add.at(counts, cells, used)
        return counts


def split_words(text: bytes) -> list[bytes]:
    """Words with a leading space, as vocabularies write them: runs of letters of lower-cased text."""
    words = [b" " + w for w in text.translate(_LETTERS).split()]
    if max(map(len, words), default=0) > MAX_WORD:
        words = [w[i:i + MAX_WORD] for w in words for i in range(0, len(w), MAX_WORD)]
    return words


def _word_counts(batches):
    """(language, word, n) of (language, text) rows, counted within each batch."""
    for batch in batches:
        counts: dict[tuple[int, bytes], int] = {}
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for word in split_words(text.lower().encode()):
                counts[language, word] = counts.get((language, word), 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.int32()),
                                          pa.array([k[1] for k in counts], pa.binary()),
                                          pa.array(counts.values(), pa.int64())], ["language", "word", "n"])


def _joined(batches, n_rows: int):
    """Small batches joined to ones of about ``n_rows`` rows, since every block of words has a fixed cost."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= n_rows:
            yield pa.concat_batches(waiting)
            waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def _expected_counts(model):
    def expected(batches):
        for batch in _joined(batches, _BLOCK):
            words, language = batch.column(1).to_pylist(), batch.column(0).to_numpy()
            counts = model.value.piece_counts(words, language, batch.column(2).to_numpy())
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    return expected


def fit(labelled: DataFrame, pieces: list[bytes], text: str = "text", lang: str = "lang",
        per_language: int = SAMPLE_PER_LANGUAGE, rounds: int = ROUNDS) -> LanguageModel:
    """Fit piece probabilities by expectation maximisation on about ``per_language`` rows of each language.

    Rows without a text or language are skipped. The table of distinct words is counted and scored in tasks; the driver
    receives one sum for each piece and language.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages, table = sorted(sizes), PieceTable(pieces)
    model = LanguageModel(languages, table, np.full((table.size, len(languages)), 1 / table.size))
    if not languages:
        return model
    known = labelled.sparkSession.createDataFrame(
        [(name, i, min(1.0, per_language / sizes[name])) for i, name in enumerate(languages)],
        "lang string, language int, share double")
    sample = rows.join(F.broadcast(known), "lang").where(hash_fraction(F.col("text"), F.col("share")))
    words = saved(sample.select("language", "text").mapInArrow(_word_counts, "language int, word binary, n long")
                  .groupBy("language", "word").agg(F.sum("n").alias("n")), "language-words")
    for _ in range(rounds):
        shared = labelled.sparkSession.sparkContext.broadcast(model)
        sums = (words.mapInArrow(_expected_counts(shared), "cell long, n double")
                .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
        counts = np.full(model.probabilities.size, _SMOOTHING)
        counts[sums["cell"].to_numpy()] += sums["n"].to_numpy()
        counts = counts.reshape(model.probabilities.shape)
        model = LanguageModel(languages, table, counts / counts.sum(axis=0))
    return model


def predict_column(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """``struct<lang, score>``: the likeliest language and its share. A text that is null or has no letter, or any text
    if no language was learned, gets the language ``und`` and the score 0. Of equal scores the first language wins."""
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        model, found = shared.value, []
        known: dict[bytes, int] = {}
        split = []
        for text in texts:
            text = text.as_py() or ""
            has_letter = any(map(str.isalpha, text)) and bool(model.languages)
            split.append([known.setdefault(w, len(known)) for w in split_words(text.lower().encode())]
                         if has_letter else [])
        scores = model.log_probabilities(list(known))
        for words in split:
            if not words:
                found.append((UNKNOWN, 0.0))
                continue
            total = scores[words].sum(axis=0)
            best = int(total.argmax())
            found.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()(F.col(text))


def _is_held_out() -> Column:
    return id_remainder("doc_id", 5) == 0


def predicted(docs: DataFrame, output: str = "predicted", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the predicted language and its score in a struct column, from a model fitted on the labelled rows of
    four fifths of the documents (by a checksum of ``doc_id``; the others measure accuracy)."""
    model = fit(docs.where(~_is_held_out()), read_pieces(vocabulary or vocabulary_path()))
    return docs.withColumn(output, predict_column(docs.sparkSession, model))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether it was held out of training, its predicted language and the prediction's score."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    return predicted(docs).select("doc_id", _is_held_out().alias("held_out"), F.col("predicted.lang").alias("lang_pred"),
                                  F.col("predicted.score").alias("score"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents in which a language was recognised, unchanged; texts without letters go."""
    return predicted(docs, "__predicted").where(F.col("__predicted.lang") != UNKNOWN).drop("__predicted")
