"""Streaming jobs equal their batch counterparts; the incremental upsert equals a full rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catalogprep.plans import conflict_report as cr
from catalogprep.plans import detection_set as ds
from catalogprep.plans import image_sync as sy
from catalogprep.plans import labelling as lb
from catalogprep.plans import training_upsert as tu
from catalogprep.session import new_run_dir
from catalogprep.streaming import jobs

from conftest import assert_same, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stream_jobs_equal_batch_jobs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = [
        (jobs.stream_detection_boxes, ds.detection_boxes),
        (jobs.stream_labelled_catalog, lb.labelled_catalog),
        (jobs.stream_pending_downloads, sy.pending_downloads),
        (jobs.stream_conflict_counts, cr.label_conflict_matrix),
    ]
    for streamed, batch in pairs:
        got = streamed(spark, data_dir)
        want = batch(spark, data_dir)
        assert spark_rows(got.select(*want.columns)) == spark_rows(want), streamed.__name__


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stream_dedup_keeps_one_of_each_row(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = jobs.stream_crawl_dedup(spark, data_dir)
    con = duck(data_dir)
    assert_same(got.select("product_url", "category", "images", "crawled_at"), con,
                "SELECT DISTINCT url, category, images, crawled_at FROM crawl_products")


def test_restart_neither_loses_nor_repeats(spark, sf_small):
    out = new_run_dir(spark, "stream-restart")
    first = jobs.stream_detection_boxes(spark, sf_small, out)
    n = first.count()
    again = jobs.stream_detection_boxes(spark, sf_small, out)
    assert again.count() == n


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_upsert_equals_full_rebuild(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(tu.training_set_upsert(spark, data_dir), duck(data_dir), tu.TRAINING_SET_UPSERT_SQL)


def _scattered_copy(spark, data_dir, files=4):
    """Rewrite the tables as folders of several files, rows scattered across files out of their order, so a
    stream reads them in several batches with repeats and copies of one image arriving in different batches."""
    from pyspark.sql import functions as F
    from catalogprep.sources.tables import read_table, table_path
    out = new_run_dir(spark, "scattered")
    for name in ("taxonomy_nodes", "catalog_images", "crawl_products", "stored_files", "image_links"):
        df = read_table(spark, data_dir, name)
        slot = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(files))
        df.withColumn("__slot", slot).repartition(files, "__slot").drop("__slot") \
            .write.mode("overwrite").parquet(table_path(out, name))
    return out


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_streams_over_many_batches_equal_batch_jobs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scattered = _scattered_copy(spark, data_dir)
    pairs = [
        (jobs.stream_detection_boxes, ds.detection_boxes),
        (jobs.stream_labelled_catalog, lb.labelled_catalog),
        (jobs.stream_pending_downloads, sy.pending_downloads),
        (jobs.stream_conflict_counts, cr.label_conflict_matrix),
    ]
    for streamed, batch in pairs:
        want = batch(spark, data_dir)
        got = streamed(spark, scattered, max_files=1)
        assert spark_rows(got.select(*want.columns)) == spark_rows(want), streamed.__name__
    deduped = jobs.stream_crawl_dedup(spark, scattered, max_files=1)
    assert_same(deduped.select("product_url", "category", "images", "crawled_at"), duck(data_dir),
                "SELECT DISTINCT url, category, images, crawled_at FROM crawl_products")


def test_conflict_stream_compacts_its_log(spark, sf_small, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    scattered = _scattered_copy(spark, sf_small, files=5)
    out = new_run_dir(spark, "stream-compaction")
    got = jobs.stream_conflict_counts(spark, scattered, out, max_files=1)
    from catalogprep.sources.tables import child_names
    assert sorted(child_names(spark, f"{out}/compacted")) == ["upto=1", "upto=3"]
    want = cr.label_conflict_matrix(spark, sf_small)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_files_share_micro_batches(spark, sf_small):
    from catalogprep.sources.tables import child_names
    out = new_run_dir(spark, "stream-one-batch")
    jobs.stream_detection_boxes(spark, _scattered_copy(spark, sf_small, files=5), out)
    assert [n for n in child_names(spark, f"{out}/boxes") if n.startswith("batch=")] == ["batch=0"]


def test_rows_without_a_crawl_time_are_kept(spark, sf_small, tmp_path):
    """Every eighth crawl time is taken away; those rows belong to the second batch."""
    for name in ("taxonomy_nodes", "catalog_images", "crawl_products"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        if "crawled_at" in table.columns:
            missing = F.xxhash64(*table.columns) % 8 == 0
            table = table.withColumn("crawled_at", F.when(~missing, F.col("crawled_at")))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    labelled = lb.labelled_rows(spark, str(tmp_path))
    merged = tu.training_set_upsert(spark, str(tmp_path))
    assert merged.count() == labelled.count() > merged.join(labelled.where("crawled_at IS NOT NULL"), "row_id").count()
    crawl = spark.read.parquet(f"{tmp_path}/crawl_products.parquet")
    latest = ds.crawl_latest_products(spark, str(tmp_path))
    assert latest.count() == crawl.where("url IS NOT NULL").select("url").distinct().count()
