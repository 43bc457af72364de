"""Image decoding, audits, acceptance and the image sync, on files built by the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from catalogprep.functions.images import decode_image_bytes
from catalogprep.operators import fetch as fx
from catalogprep.operators import images as im
from catalogprep.plans import image_sync as sy
from catalogprep.session import local_path, new_run_dir
from catalogprep.sources import store as store_io

from imagegen import HTML_PAGE, WEBP_STUB, png, truncated


@pytest.mark.parametrize("data,expected", [
    (png(100, 120, "rgb"), (True, 100, 120, 3)),
    (png(100, 100, "gray"), (True, 100, 100, 1)),
    (png(130, 100, "rgba"), (True, 130, 100, 4)),
    (png(99, 100), (True, 99, 100, 3)),
    (truncated(png(120, 120)), (False, None, None, None)),
    (HTML_PAGE, (False, None, None, None)),
    (WEBP_STUB, (False, None, None, None)),
    (b"", (False, None, None, None)),
    (None, (False, None, None, None)),
])
def test_decode_image_bytes(data, expected):
    assert decode_image_bytes(data) == expected


def test_one_row_group_is_decoded_by_all_tasks(spark, tmp_path):
    path, row = str(tmp_path / "files"), "repeat(md5(cast(id as string)), 40) AS content"
    spark.range(4000).selectExpr("id", row).coalesce(1).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        stored = spark.read.parquet(path)
        assert stored.rdd.getNumPartitions() >= 8
        rows = im.spread(stored).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) >= 4 and max(r["count"] for r in rows) < 1000


def _files(spark, rows):
    stamp = dt.datetime(2026, 7, 1)
    return spark.createDataFrame(
        [(folder, name, len(content), stamp, content) for folder, name, content in rows],
        "folder string, file_name string, n_bytes bigint, modified_at timestamp, content binary")


def test_audit_verdicts(spark):
    stored = _files(spark, [
        ("s", "ok1.jpg", png(100, 100, "rgb")),
        ("s", "gray.jpg", png(120, 100, "gray")),
        ("s", "alpha.jpg", png(100, 140, "rgba")),
        ("s", "thin.jpg", png(99, 100)),
        ("s", "short.jpg", png(100, 99)),
        ("s", "html.jpg", HTML_PAGE),
        ("s", "cut.jpg", truncated(png(150, 150))),
        ("s", "empty.jpg", b""),
        ("s", "other.png", png(100, 100)),       # id 'other' has no other.jpg, so it is missing
        ("t", "ok1.jpg", png(10, 10)),           # same id in another folder is audited separately
    ])
    got = {(r.folder, r.image_hash): r.verdict for r in im.audit_images(stored).collect()}
    assert got == {
        ("s", "ok1"): "ok", ("s", "gray"): "ok", ("s", "alpha"): "ok",
        ("s", "thin"): "bad_shape", ("s", "short"): "bad_shape",
        ("s", "html"): "unreadable", ("s", "cut"): "unreadable",
        ("s", "empty"): "missing", ("s", "other"): "missing",
        ("t", "ok1"): "bad_shape",
    }


def test_accept_images_shape_check(spark):
    stored = _files(spark, [("s", "a.jpg", png(100, 100)), ("s", "b.jpg", png(99, 100)),
                            ("s", "c.jpg", HTML_PAGE)])
    shapes = im.image_shapes(stored)
    assert sorted(r.file_name for r in im.accept_images(shapes).collect()) == ["a.jpg"]
    assert sorted(r.file_name for r in im.accept_images(shapes, shape_check=False).collect()) == ["a.jpg", "b.jpg"]


def test_image_formats_flags_mislabelled_names(spark):
    stored = _files(spark, [("s", "a.jpg", png(1, 1)), ("s", "b.png", png(1, 1)), ("s", "c.JPEG", b"\xff\xd8\xff\xe0"),
                            ("s", "d.jpg", WEBP_STUB), ("s", "e.jpg", b"")])
    got = {r.file_name: (r.format, r.mislabelled) for r in im.image_formats(stored).collect()}
    assert got == {"a.jpg": ("png", True), "b.png": ("png", False), "c.JPEG": ("jpeg", False),
                   "d.jpg": ("webp", True), "e.jpg": (None, True)}


def test_fetch_with_injected_transport(spark):
    # Made-up responses for the test; no network is used.
    answers = {"http://img.test/a.jpg": (200, png(100, 100)), "http://img.test/b.jpg": (404, b"missing")}
    requests = spark.createDataFrame(
        [("http://img.test/a.jpg", "a.jpg"), ("http://img.test/b.jpg", "b.jpg"),
         ("http://img.test/c.jpg", "c.jpg"), ("ftp://img.test/d.jpg", "d.jpg")], "image_url string, file_name string")
    report = fx.fetch_with(requests, lambda url: answers.get(url, (None, None)), in_flight=2, tasks=2)
    got = {r.image_url: (r.http_status, r.error, r.n_bytes is not None) for r in report.collect()}
    assert got == {"http://img.test/a.jpg": (200, None, True), "http://img.test/b.jpg": (404, "http_404", True),
                   "http://img.test/c.jpg": (None, "no_response", False),
                   "ftp://img.test/d.jpg": (None, "unsupported_scheme", False)}


def _final_state(spark, paths, store_dir):
    outcomes = sorted(tuple(r) for r in spark.read.parquet(paths["outcomes"]).collect())
    names = sorted(os.listdir(local_path(store_dir))) if os.path.isdir(local_path(store_dir)) else []
    return outcomes, [n for n in names if not n.startswith(("_", "."))]


def test_resumed_sync_equals_one_run(spark, sf_small):
    links, stored, responses = sy.load(spark, sf_small)
    one = new_run_dir(spark, "sync-once")
    paths = sy.sync_image_store(links, stored, f"{one}/store", one, responses)
    expected = _final_state(spark, paths, f"{one}/store")

    again = new_run_dir(spark, "sync-resumed")
    for stop in ("plan", "report", "files", None):
        paths = sy.sync_image_store(links, stored, f"{again}/store", again, responses, stop_after=stop)
    assert _final_state(spark, paths, f"{again}/store") == expected
    outcomes = {o for o, in spark.read.parquet(paths["outcomes"]).select("outcome").distinct().collect()}
    assert "fetched" in outcomes

    written = store_io.list_store(spark, f"{again}/store", "fashion")
    fetched = spark.read.parquet(paths["outcomes"]).where(F.col("outcome") == "fetched")
    assert written.count() == fetched.select("file_name").distinct().count()


def test_sync_reuses_saved_report(spark, sf_small):
    links, stored, responses = sy.load(spark, sf_small)
    work = new_run_dir(spark, "sync-report-once")
    sy.sync_image_store(links, stored, f"{work}/store", work, responses, stop_after="report")
    first = spark.read.parquet(f"{work}/fetch_report").count()
    # A transport that fails the test if anything is fetched again.
    paths = sy.sync_image_store(links, stored, f"{work}/store", work, None,
                                transport=lambda url: pytest.fail(f"fetched again: {url}"))
    assert spark.read.parquet(paths["fetch_report"]).count() == first


def test_area_resize_averages_blocks():
    import numpy as np
    from catalogprep.functions.images import resize_area
    pixels = np.zeros((4, 4, 1), dtype=np.uint8)
    pixels[:2, :2] = 200
    pixels[2:, 2:] = 100
    small = resize_area(pixels, 2, 2)
    assert small[:, :, 0].tolist() == [[200, 0], [0, 100]]
    wide = resize_area(np.arange(6, dtype=np.uint8).reshape(1, 6, 1), 3, 1)
    assert wide[0, :, 0].tolist() == [0, 2, 4]  # rint of 0.5, 2.5, 4.5 rounds half to even


def test_thumbnails_of_stored_files(spark):
    from imagegen import bmp
    folder = new_run_dir(spark, "thumbnails")
    stored = _files(spark, [("s", "a.jpg", png(200, 150, "rgb")), ("s", "b.jpg", png(100, 300, "gray")),
                            ("s", "c.jpg", HTML_PAGE), ("s", "cut.jpg", truncated(png(120, 120))), ("s", "d.jpg", bmp(300, 2)),
                            ("s", "e.jpg", png(100, 9, "rgba"))])
    store_io.write_files(stored, folder)
    thumbs = im.thumbnails(store_io.read_pixels(spark, folder)).collect()
    assert {r.file_name: (r.thumb_width, r.thumb_height) for r in thumbs} == {
        "a.jpg": (100, 75), "b.jpg": (100, 300), "d.jpg": (100, 1), "e.jpg": (100, 9)}
    assert {r.file_name: decode_image_bytes(r.thumbnail) for r in thumbs}["a.jpg"] == (True, 100, 75, 3)


def test_thumbnails_of_the_same_width_keep_every_pixel(spark):
    first, again = new_run_dir(spark, "thumbnails-once"), new_run_dir(spark, "thumbnails-twice")
    store_io.write_files(_files(spark, [("s", f"{k}.png", png(100, 30, k)) for k in ("rgb", "gray", "rgba")]), first)
    pixels = store_io.read_pixels(spark, first)
    store_io.write_files(im.thumbnails(pixels).select("file_name", F.col("thumbnail").alias("content")), again)
    assert {tuple(r) for r in store_io.read_pixels(spark, again).collect()} == {tuple(r) for r in pixels.collect()}


@pytest.mark.parametrize("width,height", [(4, 3), (9, 7), (12, 10), (2, 5)])
def test_area_average_equals_overlap_weighted_mean(width, height):
    import numpy as np
    from catalogprep.functions.images import _area_average
    img = np.random.default_rng(5).random((7, 9, 2)) * 255

    def brute(cells_w, cells_h):
        rows, cols, _ = img.shape
        out = np.zeros((cells_h, cells_w, img.shape[2]))
        for i in range(cells_h):
            for j in range(cells_w):
                y0, y1 = i * rows / cells_h, (i + 1) * rows / cells_h
                x0, x1 = j * cols / cells_w, (j + 1) * cols / cells_w
                weights = np.array([[max(0, min(y1, y + 1) - max(y0, y)) * max(0, min(x1, x + 1) - max(x0, x))
                                     for x in range(cols)] for y in range(rows)])
                out[i, j] = (weights[:, :, None] * img).sum(axis=(0, 1)) / weights.sum()
        return out

    got = _area_average(_area_average(img, height, 0), width, 1)
    assert np.allclose(got, brute(width, height))


def test_sync_new_images_are_fetched_stems_not_stored_before(spark, sf_small):
    from catalogprep.functions.paths import file_stem
    new = {r.image_hash for r in sy.sync_new_images(spark, sf_small).collect()}
    outcomes = sy.sync_outcomes(spark, sf_small)
    fetched = {r.s for r in outcomes.where("outcome = 'fetched'").select(file_stem("file_name").alias("s")).collect()}
    _, stored, _ = sy.load(spark, sf_small)
    before = {r.s for r in stored.where("folder = 'fashion'").select(file_stem("file_name").alias("s")).collect()}
    assert new == fetched - before


def test_other_containers():
    from imagegen import bmp, gif, jpeg, tiff
    assert decode_image_bytes(gif(120, 110)) == (True, 120, 110, 3)
    assert decode_image_bytes(bmp(101, 102)) == (True, 101, 102, 3)
    assert decode_image_bytes(bmp(100, 100, 32)) == (True, 100, 100, 4)
    assert decode_image_bytes(tiff(130, 140)) == (True, 130, 140, 1)
    assert decode_image_bytes(jpeg(150, 160)) == (True, 150, 160, 3)
    assert decode_image_bytes(jpeg(150, 160, 1)) == (True, 150, 160, 1)
    for damaged in (gif(120, 110)[:-1], bmp(101, 102)[:-50], tiff(130, 140)[:-100], jpeg(150, 160)[:-2]):
        assert decode_image_bytes(damaged)[0] is False


def test_images_without_data_or_end_are_unreadable():
    from imagegen import gif, jpeg
    assert decode_image_bytes(png(10, 10)[:-12])[0] is False
    whole = jpeg(150, 160)
    assert decode_image_bytes(whole + b"made-up trailer") == (True, 150, 160, 3)
    assert decode_image_bytes(whole[:-4] + whole[-2:])[0] is False
    assert decode_image_bytes(gif(10, 10)[:13] + b";")[0] is False


def test_stopped_fetch_keeps_finished_slices(spark, tmp_path):
    # A made-up transport that notes every request in a file and, while the marker exists, fails on one URL.
    urls = [f"http://img.test/{i}.jpg" for i in range(40)]
    accepted = spark.createDataFrame([(u, u[-6:].strip("/")) for u in urls], "image_url string, file_name string")
    notes, marker = str(tmp_path), str(tmp_path / "stop")
    open(marker, "w").close()
    last = accepted.select("image_url", F.pmod(F.xxhash64("image_url"), F.lit(4)).alias("i")).where("i = 3").first()[0]

    def get(url):
        if url == last and os.path.exists(marker):
            raise RuntimeError("stopped")
        with open(os.path.join(notes, url.rsplit("/", 1)[1]), "a") as handle:
            handle.write("x")
        return 200, b"made up"

    report = new_run_dir(spark, "sliced-report")
    with pytest.raises(Exception, match="stopped"):
        sy.fetch_once(spark, accepted, None, report, get, slice_requests=10)
    done = {n: os.path.getsize(tmp_path / n) for n in os.listdir(notes) if n != "stop"}
    assert len(done) >= 20
    os.remove(marker)
    rows = sy.fetch_once(spark, accepted, None, report, get, slice_requests=10)
    assert sorted(r.image_url for r in rows.select("image_url").collect()) == sorted(urls)
    part = {r.image_url.rsplit("/", 1)[1] for r in accepted.where(F.pmod(F.xxhash64("image_url"), F.lit(4)) < 3).collect()}
    assert all(os.path.getsize(tmp_path / n) == 1 for n in part)
