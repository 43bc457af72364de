"""CSV files whose quoted cells hold line breaks, read by many tasks per file.

A line alone does not tell whether it starts inside a quoted cell. But every line has a number of quotes, and inner quotes are
doubled, so a cell is open exactly where the number of lines with an odd number of quotes so far is odd. Each block of lines
counts its own, a running sum over the blocks gives each block its start, and all blocks are read in parallel. The same
count numbers the records that span several lines, whose lines are then put together again.

Lines come as ``file, block, place, line``, ordered by block and place within a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogprep.operators.joins import broadcast_if_small

BLOCK_LINES = 10_000
POSITION = ["file", "block", "place"]


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path``; the splits of a large file are its blocks."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))


def content_lines(files: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Lines of whole files held in a table with ``file_name`` and binary ``content`` (UTF-8)."""
    lines = F.posexplode(F.split(F.decode("content", "UTF-8"), "\n", -1)).alias("place", "line")
    return files.select(F.col("file_name").alias("file"), lines).select(
        "file", F.floor(F.col("place") / block_lines).alias("block"), F.col("place").cast("long").alias("place"), "line")


def records(lines: DataFrame) -> DataFrame:
    """``file, block, place, record``: the records of CSV files, without line ends, blank lines and byte order marks.

    ``block`` and ``place`` are those of a record's first line. A quote that is never closed takes the rest of its file
    into one record.
    """
    odd = (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2
    lines = lines.withColumn("odd", odd)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("n")).select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    above = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    counted = (lines.withColumn("above", F.coalesce(F.sum("odd").over(above), F.lit(0)))
               .join(broadcast_if_small(blocks), ["file", "block"]).withColumn("above", F.col("above") + F.col("before")))
    whole = (F.col("odd") == 0) & (F.col("above") % 2 == 0)
    single = counted.where(whole).select(*POSITION, F.col("line").alias("record"))
    parts = F.sort_array(F.collect_list(F.struct("block", "place", "line")))
    joined = (counted.where(~whole).groupBy("file", F.floor(F.col("above") / 2).alias("number")).agg(parts.alias("parts"))
              .select("file", F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["place"].alias("place"),
                      F.array_join("parts.line", "\n").alias("record")))
    text = F.regexp_replace("record", r"\A\x{FEFF}|\r\z", "")
    return single.unionByName(joined).withColumn("record", text).where(F.col("record") != "")


def n_cells(record: str = "record"):
    """Number of cells: commas outside quotes and one."""
    return F.size(F.split(F.regexp_replace(record, '"[^"]*"', ""), ",", -1))


def read_records(lines: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """The rows of CSV files with a header each, and the records set aside.

    Rows have ``file, block, place`` and a text column for every name in any header, whatever its position there; empty and
    missing cells are null. Set aside, as ``file, block, place, record``, are records with more cells than their header.
    The records are saved once below ``work_dir``.
    """
    path, spark = f"{work_dir}/records", lines.sparkSession
    records(lines).write.parquet(path)
    saved = spark.read.parquet(path)
    first = saved.groupBy("file").agg(F.min(F.struct("block", "place", "record")).alias("first"))
    width = first.select(F.max(n_cells("first.record"))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(width))
    options = {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"}
    cells = lambda record: F.array(*(F.from_csv(record, schema, options)[f"c{i}"] for i in range(width)))
    headers = first.select("file", F.col("first.block").alias("header_block"), F.col("first.place").alias("header_place"),
                           cells(F.col("first.record")).alias("names"), n_cells("first.record").alias("n_names"))
    names = sorted(r.name for r in headers.select(F.explode("names").alias("name")).distinct().collect() if r.name)
    rows = saved.join(broadcast_if_small(headers), "file").where(
        (F.col("block") != F.col("header_block")) | (F.col("place") != F.col("header_place")))
    fits = n_cells() <= F.col("n_names")
    parsed = rows.where(fits).withColumn("cells", cells(F.col("record")))
    found = [F.get("cells", (F.array_position("names", name) - 1).cast("int")).alias(name) for name in names]
    return parsed.select(*POSITION, *found), rows.where(~fits).select(*POSITION, "record")
