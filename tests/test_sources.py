"""File round trips: taxonomy documents, CSV exports with JSON cells and dotted headers, text manifests."""

from __future__ import annotations

from pyspark.sql import functions as F

from catalogprep.operators import detections as det
from catalogprep.operators import taxonomy as tx
from catalogprep.session import new_run_dir
from catalogprep.sources import documents, sinks
from catalogprep.sources.tables import CRAWL, TAXONOMY, read_table

from conftest import spark_rows


def test_taxonomy_document_round_trip(spark, sf_small):
    import json
    import os
    from catalogprep.session import local_path
    taxonomy = read_table(spark, sf_small, TAXONOMY)
    out = new_run_dir(spark, "taxonomy-doc")
    os.makedirs(local_path(out))
    document = {r.node_id: {"name": r.name, "path": r.path} for r in taxonomy.collect()}
    with open(os.path.join(local_path(out), "taxonomy.json"), "w", encoding="utf-8") as handle:
        json.dump(document, handle, indent=1)
    back = documents.read_taxonomy(spark, out, layout="document")
    assert spark_rows(back) == spark_rows(taxonomy.select("node_id", "name", "path"))


def test_taxonomy_lines_round_trip(spark, odd_dir):
    taxonomy = read_table(spark, odd_dir, TAXONOMY).select("node_id", "name", "path")
    out = new_run_dir(spark, "taxonomy-lines")
    taxonomy.write.json(out)
    back = documents.read_taxonomy(spark, out)
    assert spark_rows(tx.leaf_flags(back)) == spark_rows(tx.leaf_flags(taxonomy))


def test_crawl_csv_round_trip_keeps_json_cells(spark, odd_dir):
    crawl = read_table(spark, odd_dir, CRAWL)
    out = new_run_dir(spark, "crawl-csv")
    exported = crawl.select(F.col("url").alias("data.url"), "category", "images",
                            F.col("crawled_at").cast("string").alias("crawled_at"))
    sinks.write_csv(exported, out)
    back = documents.read_crawl_csv(spark, out).withColumn("crawled_at", F.col("crawled_at").cast("timestamp"))
    assert spark_rows(back.select("url", "category", "images")) == spark_rows(crawl.select("url", "category", "images"))
    assert spark_rows(det.explode_detections(back)) == spark_rows(det.explode_detections(crawl))


def test_manifest_lines_are_ordered(spark):
    df = spark.createDataFrame([(3, "c.jpg"), (1, "a.jpg"), (2, "b.jpg")], "first_row long, file_name string")
    out = new_run_dir(spark, "manifest")
    sinks.write_lines(df, "file_name", out, order_by=["first_row"])
    lines = [r.value for r in sinks.read_lines(spark, out).collect()]
    assert lines == ["a.jpg", "b.jpg", "c.jpg"]


def test_store_listing_and_image_source_on_a_folder(spark):
    import os
    from catalogprep.session import local_path
    from catalogprep.sources import store
    from imagegen import HTML_PAGE, png
    folder = new_run_dir(spark, "store-folder")
    os.makedirs(local_path(folder))
    files = {"a.jpg": png(120, 100), "b.jpg": png(100, 100, "gray"), "c.jpg": HTML_PAGE, "empty.jpg": b"",
             ".hidden.jpg": png(100, 100), "_tmp.jpg": png(100, 100)}
    for name, data in files.items():
        with open(os.path.join(local_path(folder), name), "wb") as handle:
            handle.write(data)
    listed = {r.file_name: r.n_bytes for r in store.list_store(spark, folder, "fashion").collect()}
    assert {"a.jpg", "b.jpg", "c.jpg"} <= set(listed) and not {".hidden.jpg", "_tmp.jpg"} & set(listed)
    decoded = {r.file_name: (r.readable, r.width, r.height) for r in store.read_store_images(spark, folder).collect()}
    assert decoded["a.jpg"] == (True, 120, 100) and decoded["b.jpg"] == (True, 100, 100)
    assert decoded["c.jpg"][0] is False
    assert store.list_store(spark, folder + "-missing", "fashion").count() == 0


def test_files_are_read_by_name_without_a_scan_of_the_folder(spark):
    import os
    from catalogprep.session import local_path
    from catalogprep.sources import store
    folder = new_run_dir(spark, "named-files")
    os.makedirs(local_path(folder))
    files = {"a.jpg": b"one", "b.jpg": b"", "c.jpg": b"x" * store.READ_BYTES, "d.jpg": b"four", "_tmp.jpg": b"five"}
    for name, data in files.items():
        with open(os.path.join(local_path(folder), name), "wb") as handle:
            handle.write(data)
    names = spark.createDataFrame([(n,) for n in ("a.jpg", "b.jpg", "c.jpg", "_tmp.jpg", "missing.jpg", None)], "file_name string")
    read = store.read_files(names, folder, "fashion")
    assert {r.file_name: (r.n_bytes, bytes(r.content)) for r in read.collect()} == {
        n: (len(files[n]), files[n]) for n in ("a.jpg", "b.jpg", "c.jpg")}
    assert "binaryFile" not in read._jdf.queryExecution().toString() and read.inputFiles() == []
    assert store.read_files(names, folder + "-missing", "fashion").count() == 0


def test_prune_removes_only_files_this_run_wrote(spark):
    import os
    from catalogprep.session import local_path
    from catalogprep.sources import store
    from imagegen import png
    folder = new_run_dir(spark, "prune")
    os.makedirs(local_path(folder))
    with open(os.path.join(local_path(folder), "old.jpg"), "wb") as handle:
        handle.write(png(1, 1))
    new = spark.createDataFrame([("a.jpg", png(2, 2)), ("b.jpg", png(3, 3))], "file_name string, content binary")
    written = store.write_files(new, folder)
    plan = spark.createDataFrame([("a.jpg",), ("old.jpg",)], "file_name string")
    store.prune_store(plan, written)
    assert sorted(os.listdir(local_path(folder))) == ["a.jpg", "b.jpg", "old.jpg"]
    returned = store.prune_store(plan, written, apply=True)
    assert sorted(os.listdir(local_path(folder))) == ["b.jpg", "old.jpg"]
    assert sorted(r.file_name for r in returned.collect()) == ["a.jpg", "old.jpg"]


def test_files_for_unreachable_storage_never_land_on_local_disk(spark, tmp_path, monkeypatch):
    import os
    import pytest
    from catalogprep.sources import store
    monkeypatch.chdir(tmp_path)
    files = spark.createDataFrame([("a.jpg", b"made up")], "file_name string, content binary")
    for folder in ("hdfs://unreachable.test/images", "unknown://images"):
        with pytest.raises((OSError, ValueError)):
            store.write_files(files, folder)
    assert os.listdir(tmp_path) == []


def test_bucket_of_a_hot_key_is_written_by_several_tasks(spark):
    from catalogprep.sources import bucketed
    from catalogprep.sources.tables import child_names
    # Made-up rows: one key holds a third of them.
    rows = spark.range(0, 120_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("key"),
        F.sha2(F.col("id").cast("string"), 256).alias("value"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before, out = spark.conf.get(size), new_run_dir(spark, "hot-bucket")
    try:
        spark.conf.set(size, "256k")
        bucketed.write_bucketed(rows, out, f"{out}-staging", "key", 2_000_000)
    finally:
        spark.conf.set(size, before)
    hot = spark.read.parquet(out).where("key = 'hot'").select(bucketed.BUCKET).first()[0]
    assert len([n for n in child_names(spark, f"{out}/bucket={hot}") if n.endswith(".parquet")]) > 1
    assert spark.read.parquet(out).count() == 120_000


def test_buckets_split_as_a_table_grows(spark):
    from catalogprep.sources import bucketed
    from catalogprep.sources.tables import folder_bytes

    def rows(first: int, last: int, version: int):
        return spark.range(first, last).select(F.col("id").alias("key"), F.lit(version).alias("version"),
                                               F.sha2(F.col("id").cast("string"), 256).alias("value"))

    def newest(old, new):
        return old.unionByName(new).groupBy("key").agg(F.max("version").alias("version"), F.first("value").alias("value"))

    def state():
        return {r.key: r.version for r in bucketed.read_bucketed(spark, out, "key").collect()}

    out, size = new_run_dir(spark, "growing"), 100_000
    bucketed.write_bucketed(rows(0, 0, 0), out, f"{out}-0", "key", size)
    assert state() == {} and bucketed.bucket_count(spark, out) == 1
    want = {}
    for i, (first, last) in enumerate([(0, 20_000), (10_000, 40_000), (39_990, 40_010), (5, 10)], 1):
        counted = bucketed.bucket_count(spark, out)
        read = bucketed.merge_into(rows(first, last, i), out, f"{out}-{i}", "key", newest, size)
        want |= dict.fromkeys(range(first, last), i)
        assert state() == want and bucketed.read_bucketed(spark, out, "key").count() == len(want)
        assert bucketed.bucket_count(spark, out) >= counted
    # The last batch has five keys; the table has long been split.
    assert len(read) <= 6 < bucketed.bucket_count(spark, out) <= 2 * folder_bytes(spark, out) / size

    # A merge that stops after the new buckets are written leaves every old row readable once.
    n = bucketed.bucket_count(spark, out)
    moved = bucketed.read_bucketed(spark, out, "key").withColumn(bucketed.BUCKET, bucketed.bucket_of("key", n + 3))
    moved.where(F.col(bucketed.BUCKET) >= n).write.mode("append").partitionBy(bucketed.BUCKET).parquet(out)
    assert spark.read.parquet(out).count() > len(want) and state() == want
    assert bucketed.read_bucketed(spark, out, "key").count() == len(want)
