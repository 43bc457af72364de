"""Writers for job outputs: tables, CSV files with a header, and one-value-per-line text manifests.

All writes go through Spark's committers, so a task lost mid-write is retried without leaving partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write a Parquet table (optionally partitioned) and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a CSV table with a header; quotes inside values are doubled and white space is kept, so that cells survive a
    round trip."""
    (df.write.mode(mode).option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_csv(spark, path: str, required: list[str] | None = None) -> DataFrame:
    """Read a CSV table with a header, every column as text; optionally check that required columns exist."""
    df = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    missing = [c for c in (required or []) if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks required columns {missing}")
    return df


def write_lines(df: DataFrame, column: str, path: str, order_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write one value per line. With ``order_by`` the lines follow a distributed sort, part files in order."""
    out = df.orderBy(*order_by) if order_by else df
    out.select(F.col(column).cast("string")).write.mode(mode).text(path)
    return path


def read_lines(spark, path: str, column: str = "value") -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", column)
