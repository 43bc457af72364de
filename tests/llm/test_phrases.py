"""Collocations against counting every phrase. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from catalogprep.llm import phrases
from catalogprep.session import local_path


def every_phrase(rows, max_words: int):
    """Counts of all phrases, and the number of words, by language."""
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, max_words + 1):
                found.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return {lang: (c, sum(n for p, n in c.items() if len(p) == 1)) for lang, c in counts.items()}


def brute_collocations(rows, min_count: int, max_words: int, top: int):
    result = []
    for lang, (counts, total) in every_phrase(rows, max_words).items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if a >= frequent[p[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * total // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i + 1, p.decode(), -a, left, right, total, -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    text = lambda n: "".join(pick.choice(["a", "B", "c", "été", "in", "spite", "of"]) + pick.choice([" ", " ", "  ", "\t", ", ", "\n", "."])
                             for _ in range(n))
    rows = [(text(pick.randrange(80)), pick.choice(["en", "fr", None, "und"])) for _ in range(120)]
    return rows + [("In spite of it", "en")] * 60 + [(None, "en"), ("", "fr"), (" ?! ", None), (text(20_000), "en"), ("x " * 500, "es")]


def test_collocations_equal_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3).withColumns(
        {c: F.lit("x") for c in ("words", "phrase", "n", "score", "rank", "hash")})
    for min_count, max_words, top in ((20, 5, 2000), (5, 3, 7)):
        found = phrases.collocations(docs, min_count=min_count, max_words=max_words, top=top)
        assert sorted(map(tuple, found.collect())) == brute_collocations(rows, min_count, max_words, top)


def test_small_shards_and_a_full_bitmap_change_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(2)
    want = sorted(map(tuple, phrases.collocations(docs, min_count=20).collect()))
    monkeypatch.setattr(phrases, "MAX_BITMAP_BITS", 10)
    assert sorted(map(tuple, phrases.collocations(docs.repartition(16), min_count=20).collect())) == want


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    n = 10**14 + 7
    index = spark.createDataFrame([("en", ["\n", "a", "b"], [0, n, 0], b"")], "lang string, words array<string>, counts array<long>, bwt binary")
    counts = spark.createDataFrame([("en", "a", 10**12 + 1), ("en", "b", 10**12 + 3), ("en", "a b", 10**11 + 9)],
                                   "lang string, phrase string, n long")
    monkeypatch.setattr(phrases, "index_texts", lambda *_: index)
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: counts)
    row, = phrases.collocations(index).collect()
    assert row.score == 1000 * (10**11 + 9) * n // ((10**12 + 1) * (10**12 + 3))


def test_no_rows_without_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_transform_sorts_by_eight_numbers():
    pick = np.random.default_rng(1)
    numbers = pick.integers(0, 3, 400).astype(np.int32)
    rotations = sorted((tuple(np.roll(numbers, -i)[:8]), i) for i in range(len(numbers)))
    found, at = phrases.transform(numbers), 0
    for start in sorted({r for r, _ in rotations}):
        before = [numbers[i - 1] for r, i in rotations if r == start]
        assert sorted(found[at:at + len(before)]) == sorted(before)
        at += len(before)


def test_words_end_at_white_space_and_pieces_at_punctuation():
    assert phrases.split_words(pa.array(["A-b  C.d", ""])).to_pylist() == ["a-b", "c", "\n", "d", "\n", "\n"]


def test_index_rows_are_read_one_at_a_time(spark):
    docs = spark.createDataFrame([("one two", "en"), ("uno dos", "es"), ("un deux", "fr")], "text string, lang string").coalesce(1)
    files = [pq.ParquetFile(local_path(f)).metadata for f in phrases.index_texts(docs).inputFiles()]
    groups = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert groups == [1, 1, 1]
