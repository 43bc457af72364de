"""Column functions on hand-picked values, including odd ones."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from catalogprep import functions as fn


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("url,level0,level1", [
    ("https://example.com/a.jpg", True, True),
    ("ftp://example.com/a", True, True),
    ("http://localhost:8080/a", True, True),
    ("HTTPS://Example.COM/x?y=1#z", True, True),
    ("http://user:secret@example.com/a", True, True),   # made-up credentials for the test
    ("http://192.0.2.7/img.png", True, True),
    ("https://bücher-möbel.test/bild.jpg", True, True),
    ("example.com/a", True, False),
    ("http://nodot/a", True, False),
    ("http://a b.com/", True, False),
    ("gopher://example.com", True, False),
    (" http://example.com/a", True, False),
    ("http://example.com/a\n", True, False),
    ("http://999.1.1.1/", True, False),
    ("", True, False),
    (None, False, False),
])
def test_url_levels(spark, url, level0, level1):
    assert _one(spark, lambda c: fn.is_url(c, 0), url) is level0
    assert _one(spark, lambda c: fn.is_url(c, 1), url) is level1


def test_names_and_stems(spark):
    assert _one(spark, fn.raw_name, "http://h/a/b.png?x=1") == "b.png?x=1"
    assert _one(spark, fn.raw_name, "noslash") == "noslash"
    assert _one(spark, fn.file_stem, "a.b.jpg") == "a"
    assert _one(spark, fn.file_stem, ".hidden.jpg") == ""
    assert _one(spark, fn.file_stem, "plain") == "plain"
    assert _one(spark, fn.file_extension, "a.b.JPG") == "JPG"
    assert _one(spark, fn.file_extension, "plain") is None
    assert _one(spark, fn.url_hash, "abc") == "900150983cd24fb0d6963f7d28e17f72"
    assert _one(spark, fn.hashed_name, "abc") == "900150983cd24fb0d6963f7d28e17f72.jpg"


def test_target_name_precedence(spark):
    df = spark.createDataFrame([("http://h/a.png", "given.jpg"), ("http://h/b.png", None)],
                               "u string, n string")
    names = [r.t for r in df.select(fn.target_name("u", F.col("n")).alias("t")).collect()]
    assert names == ["given.jpg", hashlib.md5(b"http://h/b.png").hexdigest() + ".jpg"]
    raw = [r.t for r in df.select(fn.target_name("u", F.col("n"), keep_raw_name=True).alias("t")).collect()]
    assert raw == ["a.png", "b.png"]


@pytest.mark.parametrize("name,unsafe", [("a.jpg", False), ("", True), ("a/b.jpg", True), ("a\\b.jpg", True),
                                         (".hidden.jpg", True), ("_tmp.jpg", True), (None, True)])
def test_unsafe_names(spark, name, unsafe):
    assert _one(spark, fn.unsafe_file_name, name) is unsafe


@pytest.mark.parametrize("value,rounded", [(2.5, 2), (3.5, 4), (-0.5, 0), (-1.5, -2), (0.49, 0), (10.6, 11),
                                           (None, None), (float("nan"), None)])
def test_round_half_even(spark, value, rounded):
    assert _one(spark, fn.round_half_even, value, "v double") == rounded


@pytest.mark.parametrize("path,pos,token", [(",root,home,seat,", -2, "seat"), (",root,home,seat,", 3, "seat"),
                                            ("single", -2, None), (",root,", 3, None), (None, -2, None),
                                            (",,", -2, "")])
def test_path_tokens(spark, path, pos, token):
    assert _one(spark, lambda c: fn.path_token(c, pos), path) == token


def test_thumbnail_height_order_of_operations(spark):
    df = spark.createDataFrame([(300, 200), (333, 100), (7, 3)], "w int, h int")
    got = [r.t for r in df.select(fn.thumbnail_height("w", "h").alias("t")).collect()]
    assert got == [int(200 * (100.0 / 300)), int(100 * (100.0 / 333)), int(3 * (100.0 / 7))]


def test_json_failure_reasons(spark):
    rows = [("[]",), ('[{"uri": "a"}]',), ('{"uri": "a"}',), ('[{"uri"',), (None,), ("[1, 2]",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r.r for r in df.select(fn.json_failure("v").alias("r")).collect()]
    assert got == [None, None, "not_a_list", "bad_json", "null_images", None]


def test_unsettled_components_raise(spark):
    from catalogprep.operators.graph import connected_components
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)], "u long, v long")
    nodes = spark.range(61).withColumnRenamed("id", "node")
    with pytest.raises(RuntimeError):
        connected_components(nodes, edges, max_rounds=1)
    assert connected_components(nodes, edges).select("component_id").distinct().count() == 1


def test_component_rounds_have_small_plans(spark, monkeypatch):
    from catalogprep.operators import graph
    plans, small_star = [], graph._small_star

    def seen(edges):
        plans.append(edges._jdf.queryExecution().optimizedPlan().toString())
        return small_star(edges)

    monkeypatch.setattr(graph, "_small_star", seen)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (7, 6), (6, None)], "u long, v long")
    nodes = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 7)], "node long")
    got = {tuple(r) for r in graph.connected_components(nodes, edges).collect()}
    assert got == {(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (5, 5, 1), (6, 6, 2), (7, 6, 2)}
    assert plans and not any("Join" in plan for plan in plans)


def test_cut_response_is_no_answer(monkeypatch):
    import http.client
    from catalogprep.operators import fetch

    def cut(*args, **kwargs):
        raise http.client.IncompleteRead(b"")

    monkeypatch.setattr(fetch.urllib.request, "urlopen", cut)
    assert fetch.http_get("http://example.test/a.png") == (None, None)


def test_row_digest_tells_microseconds_apart(spark):
    from catalogprep.streaming.jobs import row_digest
    rows = spark.sql("SELECT timestamp_micros(id) AS at FROM range(2)")
    assert rows.select(row_digest(["at"])).distinct().count() == 2


def test_only_whole_json_lists_are_parsed(spark):
    from catalogprep.functions.boxes import json_failure, parse_images
    # Deliberately damaged cells, made up for the test, with the images that each should give.
    cells = {'\n\t[{"uri": "a"}]': ["a"], '[{"uri": "a"}] junk': None, '[{"uri": "a"}]]': None, '[1],[2]': None,
             '[1, {"uri": "b"}]': [None, "b"], "[]": [], "3": None, "": None, "null": None, '{"uri": "a"}': None}
    rows = spark.createDataFrame([(c,) for c in cells], "cell string")
    got = rows.select("cell", parse_images("cell")["uri"].alias("uris"), json_failure("cell").alias("reason")).collect()
    assert {r.cell: r.uris for r in got} == cells
    assert all((r.uris is None) == (r.reason is not None) for r in got)


def test_letters_beyond_ascii_are_requested_encoded(monkeypatch):
    from catalogprep.operators import fetch
    asked = []
    monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda url, timeout: asked.append(url) or (_ for _ in ()).throw(OSError))
    fetch.http_get("http://example.test/caf\u00e9%20a.png?x=1&y=2")
    assert asked == ["http://example.test/caf%C3%A9%20a.png?x=1&y=2"]
