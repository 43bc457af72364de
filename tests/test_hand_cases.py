"""Small hand-worked inputs whose answers were derived by hand, including odd rows.

The taxonomy, catalog and crawl below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from catalogprep.operators import conflicts as cf
from catalogprep.operators import detections as det
from catalogprep.operators import duplicates, taxonomy as tx
from catalogprep.operators import store as st
from catalogprep.functions.urls import url_hash

NODES = [("root", "All", ",root,"), ("home", "Home", ",root,home,"), ("seat", "Seating", ",root,home,seat,"),
         ("sofa", "Sofas", ",root,home,seat,sofa,"), ("stool", "Stools", ",root,home,seat,stool,"),
         ("table", "Tables", ",root,home,table,"), ("desk", "Desks", ",root,home,table,desk,"),
         ("bed", "Beds", ",root,home,bed,")]
PATHS = {n: p for n, _, p in NODES}
ROWS = [(1, "p1", "a", "sofa"), (2, "p1", "b", "sofa"), (3, "p2", "b", "desk"), (4, "p3", "c", "stool"),
        (5, "p1", "c", "sofa"), (6, "p2", "d", "desk"), (7, "p2", "d", "desk"), (8, "p4", "a", "seat"),
        (9, "p5", "e", "bed"), (10, "p1", "e", "sofa"), (11, "p2", "e", "desk"), (12, "p2", "f", "desk"),
        (13, "p3", "f", "stool"), (14, "p5", "g", "bed")]


def _inputs(spark, extra_nodes=()):
    taxonomy = spark.createDataFrame(NODES + list(extra_nodes), "node_id string, name string, path string")
    catalog = spark.createDataFrame([(r, p, i, PATHS[n]) for r, p, i, n in ROWS],
                                    "row_id long, product_hash string, image_hash string, path string")
    return taxonomy, catalog


def test_labelling_split(spark):
    taxonomy, catalog = _inputs(spark)
    labelled = tx.label_rows(catalog, taxonomy)
    split = {r.row_id: (r.side, r.category) for r in duplicates.split_by_repetition(labelled).collect()}
    assert {r for r, (side, _) in split.items() if side == "train"} == {1, 14}
    assert set(split) == set(range(1, 15)) - {8}
    assert split[1][1] == "Seating" and split[3][1] == "Tables" and split[9][1] == "Beds"


def test_conflicts_and_matrix(spark):
    taxonomy, catalog = _inputs(spark)
    labelled = tx.label_rows(catalog, taxonomy)
    by_category = {r.image_hash for r in cf.repeated_key_conflicts(labelled).where("is_diff").collect()}
    by_product = {r.image_hash for r in cf.repeated_key_conflicts(labelled, label="product_hash")
                  .where("is_diff").collect()}
    assert by_category == {"b", "e", "f"}
    assert by_product == {"b", "c", "e", "f"}
    labels = cf.conflict_labels(labelled)
    vocabulary = {r.label: r.axis_position for r in cf.label_vocabulary(labels).collect()}
    assert vocabulary == {"Seating": 0, "Tables": 1, "Beds": 2}
    matrix = {(r.first_label, r.second_label): r.n for r in
              cf.confusion_matrix(cf.conflict_pairs(labels), cf.label_vocabulary(labels)).collect()}
    assert len(matrix) == 9
    assert {k: v for k, v in matrix.items() if v} == {("Seating", "Tables"): 1, ("Tables", "Seating"): 1}
    dropped = {(r.first_label, r.second_label): r.n for r in
               cf.confusion_matrix(cf.conflict_pairs(labels, drop_last=True), cf.label_vocabulary(labels)).collect()}
    assert {k: v for k, v in dropped.items() if v} == {("Seating", "Tables"): 1}


def test_substring_rule_differs_from_token_rule(spark):
    taxonomy, _ = _inputs(spark, [("so", "So", ",root,home,so,")])
    token = {r.node_id: r.is_leaf for r in tx.leaf_flags(taxonomy).collect()}
    substring = {r.node_id: r.is_leaf for r in tx.flag_leaves_substring(taxonomy).collect()}
    assert token["so"] is True and substring["so"] is False
    assert {k: v for k, v in token.items() if k != "so"} == {k: v for k, v in substring.items() if k != "so"}


def test_odd_paths_are_quarantined_with_reasons(spark):
    taxonomy, _ = _inputs(spark, [("orphan", "Orphan", ",root,"), ("short", "Short", ",short,")])
    catalog = spark.createDataFrame(
        [(1, "p", "x", None), (2, "p", "x", "nocomma"), (3, "p", "x", ",root,ghost,"), (4, "p", "x", ",root,home,"),
         (5, "p", "x", ",short,"), (6, "p", "x", ",root,home,seat,sofa,")],
        "row_id long, product_hash string, image_hash string, path string")
    got = {r.row_id: (r.node_id, r.reason) for r in tx.catalog_quarantine(catalog, taxonomy).collect()}
    assert got == {1: (None, "null_path"), 2: (None, "short_path"), 3: ("ghost", "unknown_node"),
                   4: ("home", "not_leaf"), 5: ("short", "no_category")}


def _crawl(spark):
    def image(uri, detections=None, key=True):
        body = {"uri": uri}
        if key:
            body["detections"] = [{"category": c, "bounding_box": dict(zip(("x", "y", "width", "height"), b))}
                                  for c, b in (detections or [])]
        return body
    rows = [
        ("q1", "dress", [image("u1", [("dress", (0.5, 1.5, 2.5, 3.5)), ("shoe", (1, 1, 1, 1))]),
                         image("u2", [("dress", (10.4, 10.6, 100, 200))]), image("u3", key=False), image("u4")]),
        ("q2", "shoe", [image("u5", [("shoe", (1, 2, 3, 4)), ("shoe", (5, 6, 7, 8))])]),
        ("q3", "bag", [image("u6", [("bag", (1, 1, 1, 1))]), image("u7", [("bag", (2, 2, 2, 2))])]),
        ("q4", "hat", []),
    ]
    return spark.createDataFrame([(u, c, json.dumps(i), None) for u, c, i in rows],
                                 "url string, category string, images string, crawled_at timestamp")


def test_detection_set_hand_case(spark):
    crawl = _crawl(spark)
    boxes = det.explode_detections(crawl)
    assert boxes.count() == 7
    stored = [f"{h}.jpg" for h in ("u1", "u2", "u5", "u6")] + ["old.jpg"]
    files = spark.createDataFrame([("fashion", n) for n in stored], "folder string, file_name string") \
        .withColumn("file_name", F.when(F.col("file_name") == "old.jpg", "old.jpg")
                    .otherwise(F.concat(url_hash(F.substring_index("file_name", ".", 1)), F.lit(".jpg"))))
    dataset = det.detection_set(boxes, st.folder_stems(files, "fashion"))
    rows = sorted((r.product_hash == _md5("q1"), r.x, r.y, r.w, r.h) for r in dataset.collect())
    assert rows == sorted([(True, 0, 2, 2, 4), (True, 10, 11, 100, 200), (False, 1, 2, 3, 4), (False, 5, 6, 7, 8)])
    assert sorted({r.product_idx for r in dataset.collect()}) == [0, 1]
    orphans = {r.image_hash for r in st.orphan_stems(files, "fashion", dataset).collect()}
    assert orphans == {_md5("u6"), "old"}


def _md5(text):
    import hashlib
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def test_wide_matrix_follows_axis_order(spark):
    taxonomy, catalog = _inputs(spark)
    labels = cf.conflict_labels(tx.label_rows(catalog, taxonomy))
    vocabulary = cf.label_vocabulary(labels)
    wide = cf.matrix_wide(cf.confusion_matrix(cf.conflict_pairs(labels), vocabulary), vocabulary)
    assert wide.columns == ["first_label", "Seating", "Tables", "Beds"]
    rows = {r.first_label: (r.Seating, r.Tables, r.Beds) for r in wide.collect()}
    assert rows == {"Seating": (0, 1, 0), "Tables": (1, 0, 0), "Beds": (0, 0, 0)}


def test_union_keys_removes_repeats(spark):
    from catalogprep.operators.profile import union_keys
    a = spark.createDataFrame([("p1",), ("p2",)], "product_hash string")
    b = spark.createDataFrame([("p2",), ("p3",), (None,)], "product_hash string")
    assert sorted(r.product_hash or "" for r in union_keys(a, b).collect()) == ["", "p1", "p2", "p3"]


def test_latest_products_merge_in_any_order(spark, odd_dir):
    from catalogprep.sources.tables import CRAWL, read_table
    from conftest import spark_rows
    crawl = read_table(spark, odd_dir, CRAWL)
    parts = crawl.randomSplit([1.0, 1.0, 1.0], seed=7)
    whole = spark_rows(det.latest_products(crawl))
    forward = det.merge_latest(det.merge_latest(det.merge_latest(None, parts[0]), parts[1]), parts[2])
    backward = det.merge_latest(det.merge_latest(det.merge_latest(None, parts[2]), parts[1]), parts[0])
    assert spark_rows(forward) == whole
    assert spark_rows(backward) == whole


def test_wider_box_schema_keeps_extra_numbers(spark):
    crawl = spark.createDataFrame(
        [("q", "dress", '[{"uri": "u", "detections": [{"category": "dress", '
                        '"bounding_box": {"x": 1, "y": 2, "width": 3, "height": 4, "score": 0.9}}]}]', None)],
        "url string, category string, images string, crawled_at timestamp")
    default = det.explode_detections(crawl)
    wider = det.explode_detections(crawl, box_fields=("x", "y", "width", "height", "score"))
    assert "score" not in default.columns
    assert wider.first().score == 0.9


def test_strict_labelling_fails_on_dropped_rows(spark):
    import pytest
    from catalogprep.plans.labelling import build_training_set
    from catalogprep.session import new_run_dir
    taxonomy, catalog = _inputs(spark)
    catalog = catalog.withColumn("title", F.lit("t")).withColumn("crawled_at", F.lit(None).cast("timestamp"))
    with pytest.raises(ValueError, match="not_leaf"):
        build_training_set(taxonomy, catalog, new_run_dir(spark, "strict"), strict=True)
    kept = catalog.where("row_id != 8")
    paths = build_training_set(taxonomy, kept, new_run_dir(spark, "strict-ok"), strict=True)
    assert spark.read.parquet(paths["train"]).count() == 2


@pytest.mark.parametrize("spread", [1, 1_000_003])
def test_late_conflicts_are_ranked_from_near_their_rank(spark, spread):
    # Half of the rows lie close together, the rest far apart.
    firsts = sorted({i if i < 1500 else i * spread for i in range(3000)})
    conflicts = spark.createDataFrame([(i,) for i in firsts], "first_row long").repartition(4)
    for offset in (0, 1, 99, 1499, 2998, 2999, 3000, 9999):
        got = cf.ranked_conflicts(conflicts, 2, offset, max_rows=7).orderBy("rank").collect()
        assert [(r.rank, r.first_row) for r in got] == list(enumerate(firsts))[offset:offset + 2]
