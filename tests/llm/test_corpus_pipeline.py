"""The corpus pipeline on documents that the test builds: every stage's decision takes effect and clean documents stay. All
texts and credentials are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from catalogprep.session import new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "extra"]
KEY = "deadbeef" * 4


def text(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randrange(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    out, item = new_run_dir(spark, "pipeline-test"), text(20, 999)
    rows = [(i, text(80, i), "en", "ab"[i % 2], i) for i in range(40)]
    rows += [(100, rows[0][1], "en", "a", None), (101, f"{item} {text(40, 50)}", "en", "a", None), (102, "12 34 ?!", "en", "b", 1),
             (103, None, None, None, None), (104, f"{text(80, 51)} token={KEY} end", None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, extra int").write.parquet(
        f"{out}/documents.parquet")
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_stages_drop_and_mend_what_they_should(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        assert docs.columns == COLUMNS
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    languages, copies, benchmark, secrets = kept.values()
    clean = set(range(40))
    assert set(languages) == clean | {100, 101, 104}
    assert set(copies) == clean | {101, 104}
    assert set(benchmark) == set(secrets) == clean | {104}
    assert "token=[REDACTED] end" in secrets[104]
    assert all(secrets[i] == languages[i] for i in clean)


def test_whole_pipeline_mixes_what_is_left(spark, folder):
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == COLUMNS + ["copies"]
    rows = mixed.collect()
    assert {r.doc_id for r in rows} <= {*range(40), 104} and all(1 <= r.copies <= 3 for r in rows)
