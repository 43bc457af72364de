"""Named Parquet tables of one data folder.

Each table is one ``<name>.parquet`` file or folder under the data folder. Reads stay lazy so Catalyst can push
filters and prune columns into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TAXONOMY = "taxonomy_nodes"
CATALOG = "catalog_images"
CRAWL = "crawl_products"
STORED_FILES = "stored_files"
REMOTE_IMAGES = "remote_images"
IMAGE_LINKS = "image_links"
PRODUCT_LINES = "product_lines"
SOURCE_FILES = "source_files"
KEYED_RESPONSES = "keyed_responses"

# Folder names of the two image stores.
FASHION = "fashion"
FURNITURE = "furniture"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_schema(spark: SparkSession, data_dir: str, name: str):
    return read_table(spark, data_dir, name).schema


def _hadoop_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    return _hadoop_status(spark, path) is not None


def is_directory(spark: SparkSession, path: str) -> bool:
    status = _hadoop_status(spark, path)
    return status is not None and status.isDirectory()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files below a folder (0 when it does not exist)."""
    if not path_exists(spark, path):
        return 0
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hpath).getLength()
