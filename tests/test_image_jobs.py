"""The crawl job, the image repair and the image sets on small folders whose answers were worked out by hand. All
products, links and responses are made up."""

from __future__ import annotations

import json
from hashlib import md5

import pytest

from catalogprep.plans import detection_images, image_repair, keyed_images, labelled_images
from catalogprep.session import new_run_dir

from imagegen import HTML_PAGE, png

STORED = "folder string, file_name string, n_bytes long, modified_at timestamp, content binary"
GOOD, SMALL, PAGE, GONE, KEPT, ODD = (f"http://img.test/{n}" for n in ("good", "small", "page", "gone", "kept", "odd one"))


def name(url: str) -> str:
    return md5(url.encode()).hexdigest() + ".jpg"


def stored(spark, files: dict[str, bytes], folder: str = "fashion"):
    return spark.createDataFrame([(folder, n, len(c), None, c) for n, c in files.items()], STORED)


@pytest.fixture(scope="module")
def crawl(spark):
    def product(url: str, *images: str):
        boxes = [{"category": "bag", "bounding_box": {"x": 1.5, "y": 2, "width": 30, "height": 40}}]
        return url, "bag", json.dumps([{"uri": u, "detections": boxes} for u in images]), None

    rows = [product("p1", GOOD, KEPT), product("p2", SMALL, GONE, ODD), product("p3", PAGE, KEPT), product("p4", "http://img.test/one")]
    return spark.createDataFrame(rows, "url string, category string, images string, crawled_at timestamp")


@pytest.fixture(scope="module")
def responses(spark):
    rows = [(GOOD, 200, png(120, 130)), (SMALL, 200, png(20, 200)), (PAGE, 200, HTML_PAGE), (GONE, 404, b""),
            (ODD, 200, png(100, 100)), ("http://img.test/one", 200, png(200, 200))]
    return spark.createDataFrame(rows, "url string, status int, body binary")


def test_repair_replaces_only_what_comes_back_fit(spark, crawl, responses):
    before = {name(GOOD): b"", name(SMALL): png(50, 50), name(GONE): HTML_PAGE, name(KEPT): png(100, 100), "x.jpg": b""}
    work = new_run_dir(spark, "repair-test")
    paths = image_repair.repair_store(crawl, stored(spark, before), f"{work}/store", work, responses)
    got = {r.image_url: (r.old_verdict, r.outcome, r.n_bytes) for r in spark.read.parquet(paths["repairs"]).collect()}
    assert got == {GOOD: ("empty", "replaced", len(png(120, 130))), SMALL: ("bad_shape", "bad_shape", len(png(50, 50))),
                   GONE: ("unreadable", "http_404", len(HTML_PAGE))}
    assert {r.file_name for r in spark.read.parquet(paths["removal_plan"]).collect()} == {name(SMALL), name(GONE)}
    new = spark.read.format("binaryFile").load(f"{work}/store").collect()
    assert [(r.path.rsplit("/", 1)[1], bytes(r.content)) for r in new] == [(name(GOOD), png(120, 130))]
    left = image_repair.unfit_images(crawl, stored(spark, before | {name(GOOD): png(120, 130)}))
    assert {r.image_url for r in left.collect()} == {SMALL, GONE}


def test_image_set_sets_other_rows_aside(spark):
    train = spark.createDataFrame([(i, "p", h, "Beds") for i, h in enumerate(["a", "b", "c", "d", "e", None])],
                                  "row_id long, product_hash string, image_hash string, category string")
    files = stored(spark, {"a.jpg": png(100, 150), "b.jpg": png(99, 150), "c.jpg": HTML_PAGE, "d.jpg": b"",
                           "e.JPG": png(100, 100)}, "furniture")
    for shape_check, b in ((True, "bad_shape"), (False, "ok")):
        paths = labelled_images.build_image_set(train, files, new_run_dir(spark, "image-set-test"), shape_check=shape_check)
        got = [r.verdict for r in spark.read.parquet(paths["judged"]).orderBy("row_id").collect()]
        assert got == ["ok", b, "unreadable", "missing", "missing", "missing"]
        kept = spark.read.option("header", True).csv(paths["image_set_csv"]).collect()
        assert ("0", "p", "a", "Beds", "a.jpg", "100", "150") in map(tuple, kept) and len(kept) == got.count("ok")


def test_detection_images_set_boxes_aside_by_reason(spark):
    pictures = {"fit": png(200, 100), "small": png(99, 200), "page": HTML_PAGE, "empty": b"", "upper": png(200, 100)}
    files = stored(spark, {name(u).replace(".jpg", ".JPG" if u == "upper" else ".jpg"): c for u, c in pictures.items()})

    def box(x, y, width, height, category="bag"):
        return {"category": category, "bounding_box": {"x": x, "y": y, "width": width, "height": height}}

    def product(url: str, category: str | None, *images):
        return url, category, json.dumps([{"uri": u, "detections": boxes} for u, boxes in images]), None

    rows = [
        # Half of the second box lies left of the picture; the third only touches its edge.
        product("p1", "bag", ("fit", [box(10.5, 0, 20, 30), box(-10, 0, 20, 30), box(200, 0, 5, 5), box(0, 0, 0, 9)])),
        product("p2", "bag", ("fit", [box(0, 0, 400, 400), box(None, 0, 1, 1), box(0, 0, 5, 5, "Bag"), box(0, 0, 5, 5, None)])),
        product("p3", "bag", *((u, [box(0, 0, 5, 5), box(1, 1, 5, 5)]) for u in ("small", "page", "empty", "upper", None))),
        product("p4", None, ("fit", [box(0, 0, 5, 5, None), box(1e300, 0, 1, 1)])),
    ]
    crawl = spark.createDataFrame(rows + rows[:1], "url string, category string, images string, crawled_at timestamp")
    paths = detection_images.build_image_set(crawl, files, new_run_dir(spark, "detection-images-test"))
    final = spark.read.parquet(paths["final"])
    kept = sorted((r.x, r.y, r.w, r.h, r.image_width, r.image_height, r.visible, r.product_idx)
                  for r in final.where("reason IS NULL").collect())
    assert kept == [(-10, 0, 20, 30, 200, 100, 0.5, 0)] * 2 + [(10, 0, 20, 30, 200, 100, 1.0, 0)] * 2
    assert {r.reason: r.n_boxes for r in spark.read.parquet(paths["counts"]).collect()} == {
        "ok": 4, "outside": 4, "single": 1, "no_box": 1, "disagrees": 4, "bad_shape": 2, "unreadable": 2, "missing": 6}
    assert {r.file_name for r in spark.read.parquet(paths["removal_plan"]).collect()} == {name("small"), name("page")}
    empty = detection_images.build_image_set(crawl.limit(0), files, new_run_dir(spark, "detection-images-test"))
    assert spark.read.parquet(empty["final"]).isEmpty()


def test_keyed_file_fetches_each_listed_image_once(spark, responses):
    def entry(key: str, images) -> str:
        return json.dumps({key: {"name": key, "info": {"price": 1.5, "images": images}}})[1:-1] + ","

    text = ["{", entry("a", [GOOD, SMALL, GOOD, None]), entry("b", [GONE, PAGE, "http://img.test/silent"]), entry("c", [ODD]),
            entry("c", [GOOD]), '"d": {"name"', entry("e", None), "}"]
    lines = spark.createDataFrame(list(enumerate(text)), "line_no long, line string")
    for shape_check, small in ((True, []), (False, [("a", 1, SMALL, 20, 200)])):
        work = new_run_dir(spark, "keyed-images-test")
        paths = keyed_images.build_image_set(lines, f"{work}/store", f"{work}/first", responses, shape_check=shape_check)
        wanted = sorted([("a", 0, GOOD, 120, 130), ("a", 2, GOOD, 120, 130), ("c", 0, GOOD, 120, 130), *small])

        def rows(path: str):
            return sorted((r.product_hash, r.position, r.image_url, r.width, r.height) for r in spark.read.parquet(path).collect())

        assert rows(paths["image_set"]) == wanted
        assert tuple(spark.read.parquet(paths["image_counts"]).first()) == (5, 0, 1 + len(small), 3 - len(small), 1)
        assert [r.line_no for r in spark.read.parquet(paths["quarantine"]).collect()] == [5]
        again = keyed_images.build_image_set(lines, f"{work}/store", f"{work}/again", responses, shape_check=shape_check)
        assert rows(again["image_set"]) == wanted
        asked = {r.image_url for r in spark.read.parquet(again["fetch_report"]).collect()}
        assert GOOD not in asked and (SMALL in asked) == shape_check
