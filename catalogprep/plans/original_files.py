"""The labelling and crawl jobs on their original files: a taxonomy document, catalog and crawl CSV files.

Files are lines in tables (``sources.csv_files``), whether they are read from a folder or from a table of file contents, so a
large file is read by many tasks. Malformed records are set aside in a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.operators import duplicates, taxonomy as tx
from catalogprep.operators.fetch import http_get
from catalogprep.plans.crawl_job import MAX_WORKERS, run_crawl_job
from catalogprep.plans.labelling import build_training_set, load
from catalogprep.session import new_run_dir
from catalogprep.sources import csv_files, sinks
from catalogprep.sources import store as store_io
from catalogprep.sources.documents import document_nodes, read_taxonomy
from catalogprep.sources.tables import FASHION, REMOTE_IMAGES, SOURCE_FILES, STORED_FILES, read_table

CATALOG_FIELDS = ["product_hash", "image_hash", "path", "title"]
CRAWL_FIELDS = ["url", "category", "images"]


def _with_columns(rows: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with a null column for every name that no file has."""
    return rows.withColumns({n: F.lit(None).cast("string") for n in names if n not in rows.columns})


def _set_aside(malformed: DataFrame, out_dir: str) -> dict:
    """Write malformed records with their file, and their number per file."""
    paths = {"malformed": f"{out_dir}/malformed", "malformed_counts": f"{out_dir}/malformed_counts"}
    sinks.write_table(malformed, paths["malformed"])
    counts = malformed.sparkSession.read.parquet(paths["malformed"]).groupBy("file").agg(F.count(F.lit(1)).alias("n_records"))
    sinks.write_table(counts, paths["malformed_counts"])
    return paths


def training_set_of_lines(taxonomy: DataFrame, lines: DataFrame, out_dir: str) -> dict:
    """Label the records of catalog CSV files and write the outputs of ``build_training_set`` under ``out_dir``, as well as
    ``train_csv`` and ``duplicates_csv`` with all columns of the files, and ``malformed`` records. Returns the paths."""
    rows, malformed = csv_files.read_records(lines, out_dir)
    rows = _with_columns(rows, CATALOG_FIELDS)
    fields = [c for c in rows.columns if c not in (*csv_files.POSITION, "category")]
    catalog = rows.select(F.struct(*csv_files.POSITION).alias("row_id"), *fields)
    paths = build_training_set(taxonomy, catalog, out_dir, columns=["row_id", *fields, "category"]) | _set_aside(malformed, out_dir)
    for side in ("train", "duplicates"):
        paths[f"{side}_csv"] = f"{out_dir}/{side}_csv"
        sinks.write_csv(taxonomy.sparkSession.read.parquet(paths[side]).select(*fields, "category"), paths[f"{side}_csv"])
    return paths


def detection_set_of_lines(lines: DataFrame, stored: DataFrame, store_dir: str, out_dir: str, **job) -> dict:
    """Run the crawl job on the records of crawl CSV files; ``job`` goes to ``run_crawl_job``. Malformed records are set aside."""
    rows, malformed = csv_files.read_records(lines, out_dir)
    crawl = _with_columns(rows.withColumnRenamed("data.url", "url"), CRAWL_FIELDS).select(
        *CRAWL_FIELDS, F.lit(None).cast("timestamp").alias("crawled_at"))
    return run_crawl_job(crawl, stored, store_dir, out_dir, **job) | _set_aside(malformed, out_dir)


def train_from_paths(spark: SparkSession, taxonomy_path: str, catalog_path: str, out_dir: str) -> dict:
    """The labelling job on a taxonomy document and the catalog CSV files at a path (wildcards allowed)."""
    taxonomy = read_taxonomy(spark, taxonomy_path, layout="document")
    return training_set_of_lines(taxonomy, csv_files.file_lines(spark, catalog_path), out_dir)


def detect_from_paths(spark: SparkSession, crawl_path: str, store_dir: str, out_dir: str, transport=http_get,
                      max_workers: int = MAX_WORKERS, shape_check: bool = True) -> dict:
    """The crawl job on the crawl CSV files at a path and a live image folder; missing images come from the web."""
    stored = store_io.list_store(spark, store_dir, FASHION)
    return detection_set_of_lines(csv_files.file_lines(spark, crawl_path), stored, store_dir, out_dir, transport=transport,
                                  max_workers=max_workers, shape_check=shape_check)


def release_impact(current: DataFrame, release: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog rows whose place in the training set differs between two taxonomies: ``row_id, change, old_category,
    new_category``, where ``change`` is 'removed', 'added' or 'relabelled'."""
    old, new = (duplicates.unique_rows(tx.label_rows(catalog, taxonomy)).select("row_id", F.col("category").alias(name))
                for taxonomy, name in ((current, "old_category"), (release, "new_category")))
    change = (F.when(F.col("new_category").isNull(), "removed").when(F.col("old_category").isNull(), "added")
              .otherwise("relabelled"))
    return (old.join(new, "row_id", "full").where(~F.col("old_category").eqNullSafe(F.col("new_category")))
            .select("row_id", change.alias("change"), "old_category", "new_category"))


# ---------------------------------------------------------------------------------------------------------------
# Entry points of (spark, data_dir).

def _files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, SOURCE_FILES).where(F.col("kind") == kind)


def _released_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_nodes(_files(spark, data_dir, "taxonomy").select(F.decode("content", "UTF-8").alias("value")))


def training_set_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the labelling job on a taxonomy document and catalog CSV files; return the training set it wrote."""
    lines = csv_files.content_lines(_files(spark, data_dir, "catalog"))
    paths = training_set_of_lines(_released_taxonomy(spark, data_dir), lines, new_run_dir(spark, "training-files"))
    return spark.read.parquet(paths["train"]).select(*CATALOG_FIELDS, "category")


def detection_set_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crawl job on crawl CSV files against the recorded responses; return the detection set it wrote."""
    stored, responses = (read_table(spark, data_dir, name) for name in (STORED_FILES, REMOTE_IMAGES))
    lines, work = csv_files.content_lines(_files(spark, data_dir, "crawl")), new_run_dir(spark, "crawl-files")
    paths = detection_set_of_lines(lines, stored, f"{work}/store", work, responses=responses)
    return spark.read.parquet(paths["detection_set"])


def taxonomy_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows that a new taxonomy release would add, remove or relabel; also writes their number per change and
    categories."""
    current, catalog = load(spark, data_dir)
    out = new_run_dir(spark, "taxonomy-release")
    sinks.write_table(release_impact(current, _released_taxonomy(spark, data_dir), catalog), f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    counts = changes.groupBy("change", "old_category", "new_category").agg(F.count(F.lit(1)).alias("n_rows"))
    sinks.write_table(counts, f"{out}/counts")
    return changes
