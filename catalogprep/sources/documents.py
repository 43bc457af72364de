"""Readers for JSON taxonomy files and CSV crawl exports.

A taxonomy arrives either as JSON Lines (one ``{"node_id", "name", "path"}`` object per line, read in parallel) or
as one JSON document keyed by node id. The document form is read whole by one task, which is only reasonable
because a taxonomy is a small, fixed lookup; large inputs should use JSON Lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogprep.sources.sinks import read_csv

NODE_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("path", T.StringType())])
CRAWL_COLUMNS = ["data.url", "category", "images"]


def read_taxonomy(spark: SparkSession, path: str, layout: str = "lines") -> DataFrame:
    """``node_id, name, path`` of every taxonomy node, from JSON Lines or a keyed JSON document."""
    if layout == "lines":
        schema = T.StructType([T.StructField("node_id", T.StringType()), *NODE_SCHEMA.fields])
        return spark.read.schema(schema).json(path).select("node_id", "name", "path")
    if layout != "document":
        raise ValueError(f"unknown taxonomy layout {layout!r}")
    return document_nodes(spark.read.text(path, wholetext=True))


def document_nodes(documents: DataFrame, text: str = "value") -> DataFrame:
    """``node_id, name, path`` from JSON documents keyed by node id; of a repeated id the last value counts."""
    entries = F.map_entries(F.from_json(text, T.MapType(T.StringType(), NODE_SCHEMA)))
    nodes = documents.select(F.posexplode(entries).alias("place", "entry"))
    last = nodes.groupBy(F.col("entry.key").alias("node_id")).agg(F.max_by("entry.value", "place").alias("v"))
    return last.select("node_id", "v.name", "v.path")


def read_crawl_csv(spark: SparkSession, path: str) -> DataFrame:
    """A crawl export (CSV with header, a JSON ``images`` cell and a dotted ``data.url`` column) in the shape of
    the crawl table: ``url, category, images`` plus any other columns as text."""
    df = read_csv(spark, path, required=CRAWL_COLUMNS)
    return df.withColumnRenamed("data.url", "url")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with ``line_no``, a struct ordered like the lines: file path, then split offset, then
    the line's place within its split. It is not a counter, only an order, which is all "the last entry of a key
    wins" needs; no global numbering pass is made.

    The place comes from ``monotonically_increasing_id``, which increases along the rows of each task.
    """
    return spark.read.text(path).select(
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("offset"),
                 F.monotonically_increasing_id().alias("place")).alias("line_no"),
        F.col("value").alias("line"))
