"""Score toxicity by the significant passages of a text.

Every token has a log-odds weight: how much more often toxic documents hold it than others, with an informative
Dirichlet prior that pulls rare tokens towards the odds of all documents. A linear scan finds every maximal scoring
segment, a stretch of words whose weights add up to more than those of any longer or shorter stretch around it. Long
texts have high-scoring segments by chance, so segment scores are set against the extreme-value distribution of the best
segment in clean documents; what a text's segments exceed it by adds up to the evidence, which a logistic curve turns
into a probability.

Tokens are words and word beginnings, which catch inflected forms. The second and third use of a token in a text are
tokens of their own, since a word that is harmless once can be telling when it comes back. Weights are learned on one
half of the labelled rows and calibrated on the other, so that they aren't judged by the texts they were made from.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.llm.common import ASCII_WORDS, documents, hash_fraction, id_remainder, saved

# Labelled rows that a model is fitted on (about; picked by a hash of the text).
SAMPLE = 20_000
# Weight of the prior, in documents: a part that follows how common a token is, and a part that is the same for all.
# Then the fewest toxic documents that make a token.
PRIOR = 10.0
FLAT = 1.0
MIN_DOCUMENTS = 3
# Standard errors by which a weight is pulled towards zero before it counts.
CAUTION = 3.5
# What each word without a weight takes off a segment's score.
DRIFT = 0.02
# Lengths, in bytes, of the word beginnings that are tokens, and the uses that are told apart.
STEMS = (4, 5, 6, 7, 8)
USES = 3
THRESHOLD = 0.7

# Distinct words whose tokens a task keeps at hand.
_KNOWN = 500_000


def split_words(text: str | None) -> list[bytes]:
    return text.lower().encode().translate(ASCII_WORDS).split() if text else []


def tokens_of(word: bytes) -> list[bytes]:
    """A word and its beginnings (marked by a hyphen)."""
    return [word] + [word[:n] + b"-" for n in STEMS if len(word) >= n]


def used_tokens(words: list[bytes]) -> list[tuple[bytes, int]]:
    """The tokens of a text, each with the uses (1 to ``USES``) that the text holds."""
    counts: Counter[bytes] = Counter()
    for word, n in Counter(words).items():
        for token in tokens_of(word):
            counts[token] += n
    return [(token, use) for token, n in counts.items() for use in range(1, min(n, USES) + 1)]


def token_weight(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """Log-odds of a token that ``toxic`` of ``n_toxic`` and ``clean`` of ``n_clean`` documents hold, less ``CAUTION``
    standard errors; 0 if nothing is left."""
    prior = FLAT + PRIOR * (toxic + clean) / (n_toxic + n_clean)
    a, b, both = toxic + prior, clean + prior, PRIOR + 2 * FLAT
    odds = math.log(a / (n_toxic + both - a)) - math.log(b / (n_clean + both - b))
    return max(0.0, odds - CAUTION * math.sqrt(1 / a + 1 / b))


def maximal_segments(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), ``end`` exclusive, of words at the given positions and weights
    (the algorithm of Ruzzo and Tompa). All other words take off ``DRIFT``, so no segment starts or ends with one."""
    # Start, end, running total before and after, and the last segment to the left with a smaller total before it: the
    # search to the left follows these links, which keeps it linear.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, 0
    for at, weight in hits:
        before = total - DRIFT * (at - last)
        total, last = before + weight, at + 1
        new = (at, at + 1, before, total)
        while True:
            left = len(found) - 1
            while left >= 0 and found[left][2] >= new[2]:
                left = found[left][4]
            if left < 0 or found[left][3] >= new[3]:
                found.append((*new, left))
                break
            new = (found[left][0], new[1], found[left][2], new[3])
            del found[left:]
    return [(start, end, after - before) for start, end, before, after, _ in found]


@dataclass
class ToxicityModel:
    """``weights`` by token, one for each use. A best segment of n words of clean text scores above s with a chance of
    about exp(``log_k`` + ln n - ``rate`` * s)."""
    weights: dict[bytes, list[float]]
    rate: float = 1.0
    log_k: float = 0.0
    slope: float = 1.0
    offset: float = 0.0
    known: dict[bytes, list[bytes]] = field(default_factory=dict, repr=False)

    def segments(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        if len(self.known) > _KNOWN:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = [t for t in tokens_of(word) if t in self.weights]
        uses: Counter[bytes] = Counter()
        hits = []
        for at, tokens in enumerate(map(self.known.__getitem__, words)):
            if tokens:
                uses.update(tokens)
                weight = max(self.weights[t][min(uses[t], USES) - 1] for t in tokens)
                if weight:
                    hits.append((at, weight))
        return maximal_segments(hits)

    def evidence(self, n_words: int, scores: list[float]) -> float:
        """By how much segments exceed what chance explains, summed up (on a logarithmic scale)."""
        chance = self.log_k + math.log(max(n_words, 1))
        return math.log1p(sum(max(0.0, self.rate * s - chance) for s in scores))

    def score(self, words: list[bytes]) -> float:
        evidence = self.evidence(len(words), [s[2] for s in self.segments(words)])
        return 1 / (1 + math.exp(-max(-700.0, self.slope * evidence + self.offset)))


def calibrate(weights: dict[bytes, list[float]], found: list[tuple[int, list[float], int]]) -> ToxicityModel:
    """Fit the extreme-value distribution to clean texts and the logistic curve to all; ``found`` holds each text's number
    of words, segment scores and label."""
    clean = [(max(scores, default=0.0), math.log(n)) for n, scores, label in found if not label and n]
    model = ToxicityModel(weights)
    if clean:
        best, length = np.array(clean).T
        # Mean and spread of a Gumbel distribution give its rate and location.
        model.rate = math.pi / math.sqrt(6) / max(float(best.std()), 0.1)
        model.log_k = float(model.rate * best.mean() - np.euler_gamma - length.mean())
    x = np.array([[model.evidence(n, scores), 1.0] for n, scores, _ in found]).reshape(-1, 2)
    y = np.array([label for *_, label in found], float)
    curve = np.zeros(2)
    for _ in range(50):  # Newton's method, with a little shrinkage so that separable data have a solution
        p = 1 / (1 + np.exp(-x @ curve))
        curve += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * curve)
    model.slope, model.offset = max(0.0, float(curve[0])), float(curve[1])
    return model


def _count_tokens(batches):
    """Documents by token, use and label, counted within each batch."""
    for batch in batches:
        counts = Counter((token, use, label) for text, label in zip(*(c.to_pylist() for c in batch.columns))
                         for token, use in used_tokens(split_words(text)))
        columns = zip(*((*key, n) for key, n in counts.items())) if counts else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
            map(list, columns), (pa.binary(), pa.int32(), pa.int32(), pa.int64()))], ["token", "use", "label", "n"])


def _segment_scores(weights):
    def scores(batches):
        model = ToxicityModel(weights.value)
        for batch in batches:
            texts, labels = (c.to_pylist() for c in batch.columns)
            words = list(map(split_words, texts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(map(len, words)), pa.int64()), pa.array([[s[2] for s in model.segments(w)] for w in words],
                                                                       pa.list_(pa.float64())),
                 pa.array(labels, pa.int32())], ["n_words", "scores", "label"])

    return scores


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model on about ``sample`` labelled rows. Rows without a label are skipped; null texts are empty. Without
    labelled rows every text scores 0.5."""
    rows = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), (F.col(label) > 0).cast("int").alias("label"))
    rows = rows.where("label IS NOT NULL")
    share = min(1.0, sample / max(1, rows.count()))
    rows = saved(rows.where(hash_fraction(F.col("text"), share)), "toxicity-sample")
    teaching = F.pmod(F.xxhash64("text", F.lit("half")), F.lit(2)) == 0
    n = {r.label: r["count"] for r in rows.where(teaching).groupBy("label").count().collect()}
    counts = (rows.where(teaching).mapInArrow(_count_tokens, "token binary, use int, label int, n long")
              .groupBy("token", "use").agg(F.sum(F.col("n") * F.col("label")).alias("toxic"), F.sum("n").alias("all"))
              .where(F.col("toxic") >= MIN_DOCUMENTS))
    weights: dict[bytes, list[float]] = {}
    for r in counts.toLocalIterator():
        if weight := token_weight(r.toxic, r.all - r.toxic, n.get(1, 0), n.get(0, 0)):
            weights.setdefault(bytes(r.token), [0.0] * USES)[r.use - 1] = weight
    shared = labelled.sparkSession.sparkContext.broadcast(weights)
    found = rows.where(~teaching).mapInArrow(_segment_scores(shared), "n_words long, scores array<double>, label int")
    return calibrate(weights, [(r.n_words, r.scores, r.label) for r in found.collect()])


def score_column(spark: SparkSession, model: ToxicityModel, text: str = "text") -> Column:
    """The chance, from 0 to 1, that a text is toxic. Null and empty texts get the chance of a text without evidence."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(split_words(t.as_py())) for t in texts], pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(F.col(text))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether it was held out of training (a third, by a checksum of its id), its score, and whether the
    score reaches the threshold."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = id_remainder("doc_id", 3) == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    model = fit(docs.join(labels, "doc_id"))
    scored = docs.withColumn("score", score_column(spark, model))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
