"""The text operators against brute force on small rows that the tests build. All texts, credentials and chat turns here are
made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catalogprep.llm import (chat_format, decontamination, language_id, mixing, passages, secrets,
                             toxicity, vector_search)
from catalogprep.llm.common import saved

DOCS = "doc_id long, text string, lang string, source string"


def words(n: int, seed: int, prefix: str = "w") -> list[str]:
    pick = random.Random(seed)
    return [f"{prefix}{pick.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty, letterless and very long texts, repeated rows and repeated ids, and columns named like
    the operators' own."""
    long = " ".join(words(30_000, 1))
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, "?! 12", "en", "a"), (4, "the cat sat", "en", None),
            (4, "the cat sat", "en", None), (5, long, "en", "b"), (5, "le chat est là", "fr", "b"), (None, "a b", None, "b"),
            (6, "the dog sat and the cat ran", "en", "a"), (7, "le chien et le chat", "fr", "a")]
    named = {name: F.lit("x") for name in ("size", "print", "row", "spans", "overlap", "score", "copies", "p", "blocks")}
    return spark.createDataFrame(rows, DOCS).withColumns(named)


# Benchmark overlaps

def brute_overlap(text: str, items: list[tuple[str, str]], window: int):
    split = decontamination.split_words
    doc, hit, names = split(text.encode()), set(), set()
    for name, item in items:
        item = split(item.encode())
        n = min(window, len(item))
        for part in {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else ():
            for i in range(len(doc) - n + 1):
                if tuple(doc[i:i + n]) == part:
                    hit.update(range(i, i + n))
                    names.add(name)
    return len(doc), len(hit), sorted(names)


def test_passage_automaton_equals_brute_force():
    pick = random.Random(5)
    for trial in range(60):
        text = lambda n: " ".join(pick.choice("abc") for _ in range(n))
        items = [(str(i), text(pick.randrange(0, 9))) for i in range(5)]
        automaton = decontamination.PassageAutomaton([(k, v.encode()) for k, v in items], window=4)
        for _ in range(5):
            doc = text(pick.randrange(0, 25))
            spans, names = automaton.match(decontamination.split_words(doc.encode()))
            assert (sum(b - a for a, b in spans), sorted(names)) == brute_overlap(doc, items, 4)[1:], (items, doc)


def test_overlaps_in_parts_equal_overlaps_at_once(spark):
    items = [(i, " ".join(words(20, i))) for i in range(12)] + [(None, "x"), (50, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(words(30, 99) + words(20, i)[i % 7:] + words(9, i + 1)))
                                  for i in range(12)] + [(77, None)], "doc_id long, text string")
    whole = decontamination.overlaps(docs, benchmark).orderBy("doc_id").select("doc_id", "overlap").collect()
    parts = decontamination.overlaps(docs, benchmark, part_bytes=400).orderBy("doc_id").select("doc_id", "overlap").collect()
    assert whole == parts
    assert sum(bool(r.overlap["items"]) for r in whole) == 12 and whole[-1].overlap["n_words"] == 0


def test_cutting_overlaps_leaves_the_rest(spark):
    item = " ".join(words(13, 3))
    docs = spark.createDataFrame([(1, f"Before, {item.upper()}; after."), (2, "nothing here"), (3, None)],
                                 "doc_id long, text string")
    found = decontamination.overlaps(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    texts = {r.doc_id: r.text for r in found.select("doc_id", decontamination.cut_overlaps().alias("text")).collect()}
    assert texts == {1: "Before, ; after.", 2: "nothing here", 3: None}


# SimHash

def brute_components(prints: list[int], distance: int) -> list[int]:
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and label[j] > label[i]:
                    label[j], changed = label[i], True
    return label


# Secrets

def test_secret_positions_and_ownership(spark):
    key, shared = "deadbeef" * 4, "0123abcd" * 4
    texts = [(1, f"é😀 Token = '{key}' and AKIA{'Q7' * 8}", "a"), (2, f"password:{shared}", "a"), (3, f"PASSWD={shared}", "b"),
             (4, "secret=token: abcdefgh secret=abc", "a"), (5, None, None), (6, "", "a")]
    texts += [(i, f"token={shared} {i}", f"s{i}") for i in range(10, 20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    found = {r.doc_id: r.spans for r in secrets.find_secrets(docs).collect()}
    listed = {i: [(secrets.KINDS[s.kind], text[s.start:s.end], s.copied) for s in found[i]] for i, text, _ in texts if text}
    assert listed[1] == [("assign", f"Token = '{key}", False), ("hex", key, False), ("access", f"AKIA{'Q7' * 8}", False)]
    assert [s[2] for s in listed[2] + listed[3]] == [True] * 4
    assert listed[4] == [] and found[5] == [] and found[6] == []
    clean = {r.doc_id: r.text for r in secrets.redact_live(docs).collect()}
    assert clean[1] == "é😀 Token = '[REDACTED]' and [REDACTED]"
    assert all(clean[i] == text for i, text, _ in texts[1:])


def test_copied_examples_have_many_repositories_and_owners(spark):
    few, whole, example, hot = (f"{k}0123abcdef" * 3 for k in "abcd")  # made-up credentials
    texts = [(i, f"token={few} {i}", f"s{i}") for i in range(2)]
    texts += [(i, f"token={whole}", f"s{i}") for i in range(100, 130)]
    texts += [(i, f"token={example} {i}", f"s{i % 7}") for i in range(200, 230)]
    texts += [(i, f"token={hot} {i}", "s0") for i in range(1000, 2200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    clean = {r.doc_id: r.text for r in secrets.redact_live(docs).collect()}
    assert all(("[REDACTED]" in clean[i]) == (i < 200) for i, *_ in texts)


# Chat formatting

def test_chat_round_trip_with_attachments(spark):
    nasty = r"<|end|> \<| \\ ### <|turn|>assistant<|content|>"
    part = lambda kind, text=None, **more: {"type": kind, "text": text, **more}
    turns = [(1, 1, "assistant", [part("text", nasty), part("image", ref="a.png", width=56, height=29), part("text", "ü")]),
             (1, 0, "user", [part("audio", ref="b.wav", seconds=1.5), part("document", ref="c.pdf", pages=2)]),
             (1, 2, None, None), (2, None, "assistant", [part("text")])]
    rows = spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    out = {r.conv_id: r for r in chat_format.format_conversations(rows).withColumns({
        "turns": chat_format.read_turns(F.col("formatted")),
        "loss": chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans"))}).collect()}
    assert [tuple(t) for t in out[1].turns] == [("user", "<|audio|><|document|>"), ("assistant", nasty + "<|image|>ü"), ("", "")]
    assert out[1].loss == nasty + "ü" and out[2].loss == ""
    assert [tuple(a) for a in out[1].attachments] == [("audio", "b.wav", 38), ("document", "c.pdf", 3000), ("image", "a.png", 4)]


# Mixing

def test_targets_share_out_the_excess(spark):
    sizes = {"a": 10, "b": 1000, "c": 3, "d": 0, None: 500}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    weights, free, want = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2])), set(sizes), {}
    while True:
        rest, total = sum(sizes.values()) - sum(want.values()), sum(weights[s] for s in free)
        above = [s for s in free if rest * weights[s] / total > 3 * sizes[s]]
        if not above:
            break
        want |= {s: 3 * sizes[s] for s in above}
        free -= set(above)
    want |= {s: rest * weights[s] / total for s in free}
    assert got == pytest.approx(want)


def test_mix_meets_targets_in_blocks(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 37 % 211)), None, "abc"[i % 3] if i % 7 else "a") for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    for block in (100, 5000):
        got = mixing.mix(docs, block=block).groupBy("source").agg(
            F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies"))
        for r in got.collect():
            assert abs(r.taken - r.target) < 0.01 * r.target and r["max(copies)"] <= 3


# Vector search

def test_top_k_is_exact(spark):
    start = np.random.default_rng(1)
    vectors = [(i, start.integers(-300, 300, 64).tolist()) for i in range(400)]
    vectors += [(i, vectors[0][1]) for i in range(400, 420)] + [(500, [1, 2]), (501, [3, 4])]  # ties, another length
    rows = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    got = vector_search.top_k(rows, rows.where("vec_id % 50 = 0"), query_block=3, candidate_block=20).collect()
    want = set()
    for i, q in vectors:
        if i % 50 == 0:
            near = sorted((-int(np.dot(q, v)), j) for j, v in vectors if j != i and len(v) == len(q))[:5]
            want |= {(i, rank, j, -score) for rank, (score, j) in enumerate(near, 1)}
    assert {tuple(r) for r in got} == want


# Language identification

def test_forward_algorithm_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba"]
    start = np.random.default_rng(2)
    model = language_id.LanguageModel(["x", "y"], language_id.PieceTable(pieces), start.random((5, 2)))

    def total(word: bytes, column: int) -> float:
        return 1.0 if not word else sum(model.probabilities[i, column] * total(word[len(p):], column)
                                        for i, p in enumerate(pieces) if word.startswith(p))

    tried = [b"a", b"abab", b"bbaba", b"abaabab"]
    assert np.exp(model.log_probabilities(tried)) == pytest.approx(np.array([[total(w, 0), total(w, 1)] for w in tried]))


def test_languages_of_held_out_documents(spark, sf_medium):
    rows = language_id.document_languages(spark, sf_medium).join(
        spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows if r.lang]) > 0.97


# Toxicity

def test_maximal_segments_equal_brute_force():
    pick = random.Random(4)
    for _ in range(200):
        weights = [pick.choice([0, 0, 0.01, 0.03, 0.5]) for _ in range(12)]
        scores = [w or -toxicity.DRIFT for w in weights]

        def split(a: int, b: int) -> list[tuple[int, int]]:
            """The best stretch, shortest first, then what lies on either side: the definition of maximal segments."""
            best = max(((round(sum(scores[i:j]), 9), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)),
                       default=(0, 0, 0, 0))
            return split(a, best[2]) + [best[2:]] + split(best[3], b) if best[0] > 0 else []

        got = toxicity.maximal_segments([(i, w) for i, w in enumerate(weights) if w])
        assert sum(s for *_, s in got) == pytest.approx(sum(sum(scores[a:b]) for a, b in split(0, 12)))


def test_toxic_documents_are_found(spark, sf_medium):
    sf_large = os.path.join(os.path.dirname(sf_medium), "sf0.1")
    rows = toxicity.document_toxicity(spark, sf_large).where("held_out").join(
        spark.read.parquet(f"{sf_large}/labels.parquet"), "doc_id").select("predicted", "toxic").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits > 0.9 * sum(r.predicted for r in rows) and hits > 0.7 * sum(r.toxic for r in rows)


def test_segment_search_is_linear():
    """Spaced hits that never join leave one segment each; the search must not walk over all of them for every new one."""
    class Counted(float):
        compared = 0

        def __ge__(self, other):
            Counted.compared += 1
            return float(self) >= float(other)

        def __add__(self, other):
            return Counted(float(self) + other)

        __radd__ = __add__

        def __sub__(self, other):
            return Counted(float(self) - other)

        def __rsub__(self, other):
            return Counted(other - float(self))

    n = 5000
    found = toxicity.maximal_segments([(at * 1000, Counted(1.0)) for at in range(n)])
    assert len(found) == n and Counted.compared < 5 * n


# Repeated passages

def test_repeated_passages_are_found_and_others_are_not(spark):
    shared, near = words(51, 7), words(120, 8)
    edited = [w if i % 40 else "changed" for i, w in enumerate(near)]
    texts = [words(100, 20 + i) + shared + words(60, 40 + i) for i in range(5)]
    texts += [near + words(50, 60), words(80, 61) + edited, words(200, 62), words(30, 63), words(90, 64) + shared[:30]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(90, None), (91, "")],
                                 "doc_id long, text string")
    rows = passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in rows} == set(range(7))
    for r in rows:
        assert {r.doc_id, r.linked_id} <= set(range(5)) or {r.doc_id, r.linked_id} == {5, 6}
        if r.start is not None and r.doc_id < 5:
            assert set(shared[5:-5]) <= set(texts[r.doc_id][r.start:r.end])


def test_compact_windows_cover_every_passage():
    """Each passage of at least 46 values lies in exactly one window around its minimum, also with repeated values."""
    for top in (1 << 63, 20):
        order = np.random.default_rng(3).integers(1, top, 200, np.uint64)
        windows = list(zip(*(x.tolist() for x in passages.compact_windows(order, 46))))
        for start in range(155):
            for end in range(start + 46, 201):
                inside = [c for a, c, b in windows if a <= start <= c < end <= b]
                assert inside == [start + int(order[start:end].argmin())]


def test_similar_passages_share_a_signature():
    start, missed = np.random.default_rng(8), 0
    for _ in range(2000):  # 41 of 46 shingles in common: a similarity of 0.8
        a = start.integers(0, 1 << 63, 46, np.uint64)
        b = np.concatenate((a[:41], start.integers(0, 1 << 63, 5, np.uint64)))
        missed += not np.isin(passages.signatures(a, 46)[0], passages.signatures(b, 46)[0]).any()
    assert missed < 10


def test_equal_texts_are_linked_to_the_smallest_id(spark):
    long, short = " ".join(words(50, 1)), " ".join(words(49, 2))
    docs = spark.createDataFrame([(5, long), (3, long), (9, long), (9, long), (1, short), (2, short)], "doc_id long, text string")
    found = {tuple(r) for r in passages.repeated_passages(docs).collect()}
    assert found == {(5, 3, 0, 50), (9, 3, 0, 50), (3, 5, None, None)}


def test_frequent_line_hides_no_passage(spark):
    line, texts = words(30, 1, "line"), []
    for i in range(60):
        shared = words(10, 100 + i) + line + words(10, 200 + i)
        texts += [words(80, 300 + 2 * i + k) + shared + words(80, 500 + 2 * i + k) for k in range(2)]
    texts += [words(10, 800 + i) + line + words(20, 900 + i) for i in range(100)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.linked_id) for r in passages.repeated_passages(docs).collect()}
    assert found == {(i, i ^ 1) for i in range(120)}


def test_passage_behind_several_frequent_lines_is_found(spark):
    lines, texts = [words(16, i, "xyz"[i]) for i in range(3)], []
    for i in range(100):
        shared = lines[0] + lines[1] + words(3, 100 + i) + lines[2]
        texts += [words(60, 300 + 2 * i + k) + shared + words(60, 600 + 2 * i + k) for k in range(2)]
    texts += [words(40, 900 + i) + lines[i % 3] + words(40, 1300 + i) for i in range(300)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    linked = {(r.doc_id, r.linked_id) for r in passages.repeated_passages(docs).collect()}
    assert linked == {(i, i ^ 1) for i in range(200)}


def test_text_linked_to_the_first_is_linked_to_others_too(spark):
    """The second of three texts shares one passage with the first and another, which overlaps it, with the third."""
    texts = []
    for i in range(0, 240, 4):
        a, b, c = words(17, i), words(36, i + 1), words(17, i + 2)
        texts += [words(60, 300 + i) + part + words(60, 600 + i) for i, part in enumerate((a + b, a + b + c, b + c), i)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    linked = {frozenset((r.doc_id, r.linked_id)) for r in passages.repeated_passages(docs).collect()}
    assert linked == {frozenset((i + k, i + k + 1)) for i in range(0, 180, 3) for k in range(2)}


def test_windows_of_many_texts_are_those_of_each():
    texts = [[w.encode() for w in words(n, n)] for n in (0, 3, 120, 4, 50, 49, 5, 0, 300, 0)]
    known = passages.WordHashes()
    together = sorted(zip(*(x.tolist() for x in passages.text_windows(texts, known, 46))))
    alone = [(v, i, a, b) for i, text in enumerate(texts)
             for v, _, a, b in zip(*(x.tolist() for x in passages.text_windows([text], known, 46)))]
    assert together == sorted(alone) and {i for _, i, _, _ in together} == {2, 4, 8}


def test_all_passages_of_a_pair_are_returned():
    a, b = np.random.default_rng(9).integers(0, 1 << 63, (2, 400), np.uint64)
    b[20:90], b[250:310] = a[100:170], a[10:70]
    found = passages.common_passages(a, b, 46, 0.8)
    assert len(found) == 2
    for (start, end), (first, last) in zip(found, [(20, 90), (250, 310)]):
        assert first - 10 < start <= first and last <= end < last + 10


def test_few_texts_are_python_values_at_a_time():
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array([b"x" * 10_000] * 2000)], ["row", "text"])
    tracemalloc.start()
    assert [row for row, _ in passages.python_rows(batch)] == list(range(2000))
    assert tracemalloc.get_traced_memory()[1] < 10_000_000
    tracemalloc.stop()


# Pseudo-likelihood


# Odd rows and empty tables
