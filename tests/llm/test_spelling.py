"""Spelling variants against comparing all words. All words are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from catalogprep.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    return a != b and any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))


def brute_variants(counts: dict[str, int], ratio: int = 2):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows, key=repr)


def test_variants_equal_brute_force(spark):
    pick = random.Random(8)
    counts = {"".join(pick.choice("abcéß×") for _ in range(pick.randrange(1, 7))): 2 ** pick.randrange(12) for _ in range(400)}
    # Words that run together, equal counts, and a chain of variants.
    counts |= {"letter": 1000, "leter": 100, "leer": 20, "lee": 5, "ltter": 100, "𝒳y": 3, "y": 9, "a" * 300: 4, "a" * 301: 9}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("reduced", F.lit("x"))
    assert sorted(map(tuple, spelling.spelling_variants(words).collect()), key=repr) == brute_variants(counts)


def test_counts_cover_whole_texts(spark):
    rows = [("Grüße, GRÜßE grüße",), ("house " * 50_000 + "mouse",), (None,), ("",), ("Mouse-mouse 12house3",), ("tiny " * 9,)]
    docs = spark.createDataFrame(rows, "text string").withColumn("word", F.lit("x"))
    # Only A-Z is lower-cased: "GRÜßE" keeps its "Ü" and is a word of its own.
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == {"house": 50_001, "mouse": 3}
    assert {r.word: r.n for r in spelling.word_counts(docs, min_count=1).collect()} == {
        "house": 50_001, "mouse": 3, "grüße": 2, "grÜße": 1}


def test_texts_of_a_python_function_are_made_once(spark):
    docs = spark.createDataFrame([("House house house",), (None,)], "text string")
    counts = spelling.word_counts(docs.select(F.arrow_udf(lambda texts: texts, "string")("text").alias("text")))
    assert counts._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(r) for r in counts.collect()] == [("house", 3)]


def test_no_words_no_rows(spark):
    assert spelling.document_spelling(spark.createDataFrame([(None,)], "text string")).collect() == []


def test_neighbours_are_one_edit_away():
    found = spelling.neighbours("0120")
    assert all(x == "0120" or one_edit(x, "0120") for x in found) and len(found) == 1 + 4 * 3 + 4 + 5 * 3 + 1
