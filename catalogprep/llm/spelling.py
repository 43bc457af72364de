"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Letters are hashed to a few symbols, so that the many words of a corpus become fewer reduced words. Two words that differ by
one edit have reduced words that differ by one edit at most. All such neighbours of a reduced word are written out, joined
with the reduced words that exist, and the words behind them are compared letter by letter.

A rare word next to a much more frequent one is taken for a variant of it. Variants of variants lead to a common root.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogprep.llm.common import saved

WORD = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
# How many times more frequent a word must be than its variant.
RATIO = 2
SYMBOLS = "0123"
# Distinct words that a task holds before it passes their counts on.
_HELD = 200_000


class _Reduced(dict):
    """Maps code points to symbols, for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        self[code] = SYMBOLS[(code * 0x9E3779B1 >> 13) % len(SYMBOLS)]
        return self[code]


def _count_words(min_length: int):
    find = re.compile(WORD).findall

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).drop_null():
                counts.update(w for w in find(text.as_py().encode().lower().decode()) if len(w) >= min_length)
                if len(counts) > _HELD:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return count


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: words of ``min_length`` letters or more, A-Z in lower case, that occur ``min_count`` times or more.

    Null texts are skipped while counting: a filter would make a text that a Python function returns twice."""
    words = docs.select(text).mapInArrow(_count_words(min_length), "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def reduce_words(words: pa.Array) -> pa.Array:
    symbols = _Reduced()
    return pa.array([w.translate(symbols) for w in words.to_pylist()], pa.string())


def neighbours(reduced: str) -> set[str]:
    """The reduced word itself and all that one inserted, deleted or replaced symbol makes of it."""
    cuts = [(reduced[:i], reduced[i:]) for i in range(len(reduced) + 1)]
    return {a + b[1:] for a, b in cuts} | {a + s + rest for a, b in cuts for s in SYMBOLS for rest in (b, b[1:])}


def _neighbour_rows(batches):
    for batch in batches:
        own, near = [], []
        for reduced in batch.column(0).to_pylist():
            found = neighbours(reduced)
            own += [reduced] * len(found)
            near += found
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array(near, pa.string())], ["reduced", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near_word, near_n``: all pairs of distinct words that differ by one edit, in both directions."""
    vocabulary = saved(words.select("word", "n", F.arrow_udf(reduce_words, "string")("word").alias("reduced")), "vocabulary")
    reduced = vocabulary.select("reduced").distinct()
    links = reduced.mapInArrow(_neighbour_rows, "reduced string, near string").join(
        vocabulary.select(F.col("reduced").alias("near")).distinct(), "near", "left_semi")
    others = vocabulary.select(F.col("word").alias("near_word"), F.col("n").alias("near_n"), F.col("reduced").alias("near"))
    return (vocabulary.join(links, "reduced").join(others, "near")
            .where((F.col("word") != F.col("near_word")) & (F.levenshtein("word", "near_word", 1) == 1))
            .select("word", "n", "near_word", "near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms that starts at each word ends. A form is more frequent than its word, so
    chains end; every round doubles the steps they are followed."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(reached.join(onward, "root", "left"), "word-roots")
        reached = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next IS NOT NULL").isEmpty():
            return reached


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Per row of ``word, n`` (distinct words): ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent word that is one edit away (of equals the first in code-point order), if it is ``ratio``
    times as frequent or more; ``root`` the last of the chain of forms, or the word itself; ``n_near`` counts all words
    one edit away. An empty table gives no rows.
    """
    words = saved(words.select("word", "n"), "word-counts")
    near = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word"))).alias("best"))
    best = saved(near.select("word", "n_near", F.when(-F.col("best.n") >= ratio * F.col("n"), F.struct(
        F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))).alias("best")), "near-words")
    forms = best.where("best IS NOT NULL").select("word", "best.form")
    return (words.join(best, "word", "left").join(_roots(forms), "word", "left")
            .select("word", "best.form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "best.form_n"))


def document_spelling(docs: DataFrame, text: str = "text") -> DataFrame:
    """Spelling variants among the words of whole texts; null texts have none."""
    return spelling_variants(word_counts(docs, text))
