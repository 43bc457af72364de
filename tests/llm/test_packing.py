"""Packed sequences against the tokenizer's own output. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalogprep.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))


def test_every_id_lies_in_one_piece(spark, tokenizer):
    pick = random.Random(2)
    text = lambda n: " ".join(pick.choice(["House", "été", "don't", "12.5", "́a", "x<|endoftext|>y", "\t", "\n\n", "ΑΣ.", "ß", "HOUSE?!", "Été,", "été.,x", "x<|ENDOFTEXT|>.", "it's.", "'s", "İI;"]) for _ in range(n))
    texts = {i: text(pick.randrange(60)) for i in range(90)} | {100: None, 101: "", 102: text(5000), 103: " \n "}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).withColumns(
        {c: F.lit("x") for c in ("length", "block", "rank", "offset", "ids", "n")})
    rows = packing.pack(packing.token_pieces(docs, size=64), size=64).collect()
    whole, filled = defaultdict(dict), defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        whole[r.doc_id][r.start] = ids
        filled[r.sequence_id][r.offset] = ids
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert sum((whole[doc_id][s] for s in sorted(whole[doc_id])), []) == ids
        assert {r.doc_tokens for r in rows if r.doc_id == doc_id} == {len(ids)}
    for parts in filled.values():
        lengths = [len(parts[o]) for o in sorted(parts)]
        assert sorted(parts) == [sum(lengths[:i]) for i in range(len(lengths))] and sum(lengths) <= 64
    packed = packing.sequences(packing.pack(packing.token_pieces(docs, size=64), size=64)).collect()
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in packed) == sorted(
        sum((parts[o] for o in sorted(parts)), []) for parts in filled.values())


def test_packs_hold_every_length_once_and_are_full():
    pick = random.Random(4)
    for size, spare in ((8, 0.1), (64, 0.03), (2048, 0.005)):
        histogram = {length: pick.randrange(1, 50) for length in range(1, size + 1) if pick.random() < 0.7}
        used = defaultdict(int)
        patterns = packing.pack_lengths(histogram, size)
        for lengths, n in patterns:
            assert sum(lengths) <= size and lengths == sorted(lengths, reverse=True)
            for length in lengths:
                used[length] += n
        assert dict(used) == histogram
        tokens, packs = sum(k * v for k, v in histogram.items()), sum(n for _, n in patterns)
        assert packs <= -(-tokens // size) * (1 + spare) + 1


def test_no_documents_no_sequences(spark, tokenizer):
    assert packing.pack(packing.token_pieces(spark.createDataFrame([], "doc_id long, text string"))).collect() == []


def test_texts_that_repeat_spread_over_ranks(spark, tokenizer):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    rows = packing.pack(packing.token_pieces(docs.repartition(5), size=16), size=16)
    assert rows.select("sequence_id", "offset").distinct().count() == 3000
    assert rows.select("sequence_id").distinct().count() == 750
