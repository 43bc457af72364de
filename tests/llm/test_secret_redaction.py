"""Ordinary text stays as it is. All links, paths and credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import string
import time

from catalogprep.llm import secrets


def test_links_paths_and_titles_stay_and_random_keys_go(spark):
    ordinary = ["https://site.test/Docs/2024/how-to-bake-bread-at-home-today", "src/Main/java7/org/example/very/long/package/Name",
                "The-10-Best-Ways-To-Sleep-Well-In-Summer-2024", "/Users/ann_lee/My_Projects/report_2023_final_version"]
    pick = random.Random(4)
    keys = ["".join(pick.choices(string.ascii_letters + string.digits, k=len(o))) for o in ordinary]
    rows = [(i, f"see {o} now", "a") for i, o in enumerate(ordinary)] + [(9 + i, f"key {k} end", "b") for i, k in enumerate(keys)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = {r.doc_id: r.text for r in secrets.redact_live(docs).collect()}
    assert all(clean[i] == f"see {o} now" for i, o in enumerate(ordinary))
    assert all(clean[9 + i] == "key [REDACTED] end" for i in range(len(keys)))


def test_long_lists_of_hashes_take_linear_time(spark):
    def seconds(n: int) -> float:
        hashes = [hashlib.md5(str(i).encode()).hexdigest() for i in range(n)]
        docs = spark.createDataFrame([(1, "\n".join(hashes), "a")], "doc_id long, text string, source string")
        start = time.perf_counter()
        spans = secrets.find_secrets(docs).first().spans
        taken = time.perf_counter() - start
        found = [(s.start, s.end) for s in spans if secrets.KINDS[s.kind] == "hex"]
        assert found == [(33 * i, 33 * i + 32) for i in range(n)]
        return taken

    seconds(10)
    assert seconds(40_000) < 15  # an array copied for each match takes minutes
