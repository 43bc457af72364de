"""Properties and plan shapes: hot keys stay out of single tasks, ids are a bijection under any partitioning,
splits partition their input, and jobs without bytes to decode run no Python."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as stx
from pyspark.sql import functions as F

from catalogprep.operators import detections as det
from catalogprep.operators import duplicates
from catalogprep.operators.joins import HOT_KEYS
from catalogprep.plans import conflict_report as cr
from catalogprep.plans import detection_set as ds
from catalogprep.plans import image_sync as sy
from catalogprep.plans import labelling as lb


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_goes_through_the_broadcast_side(spark):
    # A third of all rows share one key, as a placeholder image would; nulls form their own group.
    rows = [(i, "hot" if i % 3 == 0 else (None if i % 101 == 0 else f"k{i // 2}")) for i in range(3000)]
    df = spark.createDataFrame(rows, "row_id long, image_hash string")
    got = {r.row_id: r.n_rows for r in duplicates.duplicate_rows(df).collect()}
    counts = {}
    for _, k in rows:
        counts[k] = counts.get(k, 0) + 1
    assert got == {i: counts[k] for i, k in rows if counts[k] >= 2}
    plan = _plan(duplicates.duplicate_rows(df))
    assert f"TakeOrderedAndProject(limit={HOT_KEYS}" in plan and "BroadcastHashJoin" in plan


@settings(max_examples=8, deadline=None)
@given(keys=stx.sets(stx.text(alphabet="abcdef0123456789", min_size=1, max_size=6), min_size=1, max_size=60),
       partitions=stx.integers(min_value=1, max_value=7))
def test_shuffled_ids_are_a_bijection_whatever_the_partitioning(spark, keys, partitions):
    df = spark.createDataFrame([(k,) for k in sorted(keys)], "product_hash string").repartition(partitions)
    ids = {r.product_hash: r.product_idx for r in det.shuffled_ids(df, bucket_digits=1).collect()}
    assert sorted(ids.values()) == list(range(len(keys)))
    import hashlib
    order = sorted(keys, key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))
    assert [ids[k] for k in order] == list(range(len(keys)))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_splits_partition_their_input(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    boxes = ds.detection_boxes(spark, data_dir)
    agree, disagree = det.split_by_agreement(boxes)
    assert agree.count() + disagree.count() == boxes.count()
    links = sy.validate_image_urls(spark, data_dir)
    assert links.where(F.col("valid_level1").isNull() | F.col("valid_level0").isNull()).count() == 0
    assert links.where(F.col("valid_level1") & ~F.col("valid_level0")).count() == 0
    train = lb.training_rows(spark, data_dir)
    dups = lb.duplicate_image_rows(spark, data_dir)
    labelled = lb.labelled_catalog(spark, data_dir)
    assert train.count() + dups.count() == labelled.count()
    assert train.join(dups, train.image_hash.eqNullSafe(dups.image_hash), "left_semi").count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matrix_sums_to_two_label_conflicts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    total = cr.label_conflict_matrix(spark, data_dir).agg(F.sum("n")).first()[0] or 0
    assert total == cr.conflict_pairs(spark, data_dir).count()


@pytest.mark.parametrize("job", [lb.labelled_catalog, lb.duplicate_image_rows, cr.label_conflict_matrix,
                                 ds.detection_boxes, ds.multi_box_products, sy.distinct_requests])
def test_no_python_in_plans_without_bytes(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


@pytest.fixture
def skew_conf(spark):
    """Force sort-merge joins and make tiny partitions count as skewed, so adaptive execution's skew split can
    be observed on small inputs."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_on_semi_and_anti_joins_is_split(spark, skew_conf):
    from catalogprep.operators import fetch as fx
    from catalogprep.operators import store as st
    # A third of the boxes point at one placeholder image; a third of the requests want one file name.
    ids = spark.range(30000)
    boxes = ids.select(F.when(F.col("id") % 3 == 0, F.lit("hot"))
                       .otherwise(F.concat(F.lit("img"), (F.col("id") % 3000).cast("string"))).alias("image_hash"),
                       F.col("id").alias("row"))
    files = spark.range(3000).select(F.lit("fashion").alias("folder"),
                                     F.concat(F.lit("img"), F.col("id").cast("string"), F.lit(".jpg")).alias("file_name"))
    files = files.unionByName(spark.createDataFrame([("fashion", "hot.jpg")], "folder string, file_name string"))
    kept = boxes.join(st.stem_keys(files, "fashion"), "image_hash", "left_semi")
    assert "SortMergeJoin(skew=true)" in _final_plan(kept)
    requests = ids.select(F.concat(F.lit("http://h/"), F.col("id").cast("string")).alias("image_url"),
                          F.when(F.col("id") % 3 == 0, F.lit("same.jpg"))
                          .otherwise(F.concat(F.col("id").cast("string"), F.lit(".jpg"))).alias("file_name"))
    pending = fx.pending_requests(requests, st.name_keys(files, "fashion"))
    assert "SortMergeJoin(skew=true)" in _final_plan(pending)
    assert pending.count() == requests.count()


def test_name_only_scans_never_read_file_contents(spark, sf_small):
    import re
    from catalogprep.operators import store as st
    crawl, files = ds.load(spark, sf_small)
    plan = _plan(det.detection_set(det.explode_detections(crawl), st.stem_keys(files, "fashion")))
    stored_scans = [line for line in plan.split("\n") if "stored_files" in line and "FileScan" in line]
    assert stored_scans
    for line in stored_scans:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        assert "content" not in schema and "folder" in schema
        assert "EqualTo(folder,fashion)" in line


def test_fetch_bounds_requests_in_flight(spark):
    from catalogprep.operators import fetch as fx

    def slow_get(url):
        # A made-up transport for the test: each request waits briefly and answers with the number of requests
        # in flight in its worker when it started.
        import sys
        import threading
        import time
        import types
        fresh = types.ModuleType("fetch_probe_state")
        fresh.lock, fresh.now = threading.Lock(), 0
        state = sys.modules.setdefault("fetch_probe_state", fresh)
        with state.lock:
            state.now += 1
            seen = state.now
        time.sleep(0.02)
        with state.lock:
            state.now -= 1
        return 200, str(seen).encode()

    requests = spark.createDataFrame([(f"http://h.test/{i}.jpg", f"{i}.jpg") for i in range(40)],
                                     "image_url string, file_name string").coalesce(1)
    report = fx.fetch_with(requests, slow_get, in_flight=3).collect()
    assert len(report) == 40 and all(r.error is None for r in report)
    assert 2 <= max(int(bytes(r.body)) for r in report) <= 3
