"""The batch jobs as Structured Streaming queries over arriving table files.

Every query keeps its progress in a checkpoint folder, so a restart neither loses nor repeats output:

* stateless flattening and labelling write through the file sink (its commit log gives exactly-once output) or
  through ``foreachBatch`` into one folder per batch id, rewritten whole if that batch is replayed;
* de-duplication keeps a digest of every row seen in the state store, so a repeat is dropped however late;
* the conflict matrix keeps running per-(image, label) minima in streaming state, logs the changed minima of each
  batch, compacts the log every few batches, and derives the matrix from the merged minima.

``run_available`` processes everything available and stops (``trigger(availableNow=True)``); scheduled runs
keep the same checkpoint and pick up where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.operators import conflicts as cf
from catalogprep.operators import detections as det
from catalogprep.operators import fetch as fx
from catalogprep.operators import store as st
from catalogprep.operators import taxonomy as tx
from catalogprep.operators.joins import broadcast_if_small
from catalogprep.session import new_run_dir
from catalogprep.sources.tables import (CATALOG, CRAWL, FASHION, IMAGE_LINKS, STORED_FILES, TAXONOMY, child_names,
                                        is_directory, read_table, table_path)

# Files of one micro-batch unless the caller says otherwise.
MAX_FILES_PER_TRIGGER = 1000


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the files of a table: a folder of Parquet files, or one ``<name>.parquet`` file in ``data_dir``."""
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def run_available(query) -> None:
    """Wait for a stream started with an available-now trigger, and raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def to_files(stream: DataFrame, out_dir: str, checkpoint: str, mode: str = "append") -> None:
    """Write a stream through the Parquet file sink (exactly-once via its commit log) and wait for it."""
    run_available(stream.writeStream.format("parquet").outputMode(mode).option("path", out_dir)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def per_batch(stream: DataFrame, writer, checkpoint: str, mode: str = "append") -> None:
    """Run ``writer(batch_df, batch_id)`` for every micro-batch; writers overwrite a folder named by batch id,
    so a replayed batch replaces its own output."""
    run_available(stream.writeStream.foreachBatch(writer).outputMode(mode)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_detection_boxes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Boxes of every parseable crawl row as rows arrive; unparseable rows go to a quarantine side output."""
    out = out_dir or new_run_dir(spark, "stream-detection-boxes")
    crawl = read_stream(spark, data_dir, CRAWL, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        det.explode_detections(batch).write.mode("overwrite").parquet(f"{out}/boxes/batch={batch_id}")
        det.crawl_quarantine(batch).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")

    per_batch(crawl, write, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/boxes").drop("batch")


def stream_labelled_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Catalog rows labelled against the fixed taxonomy as they arrive (a stream-static broadcast join)."""
    out = out_dir or new_run_dir(spark, "stream-labelled-catalog")
    labelled = tx.label_rows(read_stream(spark, data_dir, CATALOG, max_files), read_table(spark, data_dir, TAXONOMY))
    to_files(labelled, f"{out}/rows", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rows")


def row_digest(columns: list[str]):
    """SHA-256 of a row's values; JSON keeps nulls and field boundaries unambiguous."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)


def stream_crawl_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Crawl rows with exact repeats dropped, however late they arrive. The state holds one digest per distinct
    row rather than the row itself."""
    out = out_dir or new_run_dir(spark, "stream-crawl-dedup")
    crawl = read_stream(spark, data_dir, CRAWL, max_files)
    columns = ["url", "category", "images", "crawled_at"]
    unique = (crawl.select(*columns).withColumn("__digest", row_digest(columns))
              .dropDuplicates(["__digest"]).drop("__digest"))
    to_files(unique.withColumnRenamed("url", "product_url"), f"{out}/rows", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rows")


def stream_pending_downloads(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A de-duplicated queue of fetch requests from arriving links, skipping files already in the folder."""
    out = out_dir or new_run_dir(spark, "stream-pending-downloads")
    links = read_stream(spark, data_dir, IMAGE_LINKS, max_files)
    names = st.name_keys(read_table(spark, data_dir, STORED_FILES), FASHION)
    queue = fx.pending_requests(fx.requests_for(links), names)
    to_files(queue, f"{out}/rows", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rows")


COMPACT_EVERY = 8


def current_minima(spark: SparkSession, out: str) -> DataFrame:
    """The merged first row per (image, label): the latest compacted version plus the batch logs after it.

    Every ``COMPACT_EVERY`` batches the merge is written as a compacted version, so a read never scans more than
    that many batch logs beyond it. A replayed batch rewrites its own log and compacted version.
    """
    versions = [int(n.split("=", 1)[1]) for n in child_names(spark, f"{out}/compacted") if n.startswith("upto=")]
    logs = spark.read.parquet(f"{out}/minima")
    if versions:
        upto = max(versions)
        logs = logs.where(F.col("batch") > upto).drop("batch").unionByName(
            spark.read.parquet(f"{out}/compacted/upto={upto}"))
    else:
        logs = logs.drop("batch")
    return logs.groupBy("image_hash", "category").agg(F.min("row_id").alias("row_id"))


def stream_conflict_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The label conflict matrix maintained as catalog rows arrive.

    Streaming state keeps, per (image, label), the first row carrying it; each micro-batch writes the changed
    minima, and the matrix is derived from the merged minima, so first-seen order follows ``row_id`` whatever
    the arrival order.
    """
    out = out_dir or new_run_dir(spark, "stream-conflict-counts")
    lookup = broadcast_if_small(tx.leaf_categories(read_table(spark, data_dir, TAXONOMY))
                                .where(F.col("category").isNotNull())
                                .select(F.col("node_id").alias("__node"), "category"))
    rows = tx.catalog_node(read_stream(spark, data_dir, CATALOG, max_files)).join(lookup, "__node").drop("__node")
    minima = (rows.where(F.col("image_hash").isNotNull())
              .groupBy("image_hash", "category").agg(F.min("row_id").alias("row_id")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/minima/batch={batch_id}")
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            current_minima(spark, out).write.mode("overwrite").parquet(f"{out}/compacted/upto={batch_id}")

    per_batch(minima, write, f"{out}/_checkpoint", mode="update")
    labels = cf.conflict_labels(current_minima(spark, out))
    pairs = cf.conflict_pairs(labels)
    return cf.confusion_matrix(pairs, cf.label_vocabulary(labels))
