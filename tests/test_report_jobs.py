"""Report jobs on a small data folder whose answers were worked out by hand. All names, links and responses are made up."""

from __future__ import annotations

import pytest

from catalogprep.plans import image_sync
from catalogprep.session import new_run_dir

from imagegen import HTML_PAGE, png
from test_hand_cases import NODES, PATHS, ROWS

STORED = [("fashion", "old.jpg", png(100, 100)), ("furniture", "b.jpg", png(200, 150)), ("furniture", "e.jpg", HTML_PAGE),
          ("furniture", "f.jpg", png(50, 300)), ("furniture", "a.jpg", png(100, 100)), ("furniture", "g.jpg", b"")]
LINKS = ["http://img.test/good", "http://img.test/small", "http://img.test/page", "http://img.test/gone",
         "http://img.test/silent", "not a link", None]
RESPONSES = [(LINKS[0], 200, png(120, 120)), (LINKS[1], 200, png(20, 20)), (LINKS[2], 200, HTML_PAGE), (LINKS[3], 404, b"")]


@pytest.fixture(scope="module")
def folder(spark):
    out = new_run_dir(spark, "hand-worked")
    links = [(i, url, f"{i}.jpg") for i, url in enumerate(LINKS)] + [(7, "http://img.test/stored", "old.jpg")]
    tables = {
        "stored_files": ([(f, n, len(c), None, c) for f, n, c in STORED],
                         "folder string, file_name string, n_bytes long, modified_at timestamp, content binary"),
        "image_links": (links, "link_id long, image_url string, save_name string"),
        "remote_images": (RESPONSES, "url string, status int, body binary"),
        "taxonomy_nodes": (NODES, "node_id string, name string, path string"),
        "catalog_images": ([(r, p, i, PATHS[n], "made up", None) for r, p, i, n in ROWS],
                           "row_id long, product_hash string, image_hash string, path string, title string, "
                           "crawled_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    return out


def test_retry_queue(spark, folder):
    got = {r.image_url: r.last_error for r in image_sync.fetch_retry_queue(spark, folder).collect()}
    assert got == {LINKS[1]: "bad_shape", LINKS[2]: "unreadable", LINKS[3]: "http_404", LINKS[4]: "no_response"}


def test_run_counts(spark, folder):
    got = image_sync.sync_run_counts(spark, folder).first().asDict()
    assert got == {"n_links": 8, "n_valid": 6, "n_invalid": 2, "n_requests": 6, "n_pending": 5, "n_fetched": 1,
                   "n_rejected": 2, "n_failed": 2, "n_new": 1}
