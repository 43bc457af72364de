"""Tables partitioned by a hash bucket of a key, updated by rewriting only the buckets a batch touches.

All rows of a key live in one bucket, so any per-key merge can be recomputed bucket by bucket. Buckets keep their size: as a
table grows, single buckets are split in turn (linear hashing), so a batch rewrites the buckets of its keys and those that
are due to be split, a share of the table that shrinks as the table grows.

The number of buckets is not stored anywhere: it is the largest bucket that holds rows, plus one. New buckets are written
before the ones they were split from are replaced. Until then, or after a stop between the two, the old bucket still holds
rows that have moved (also if all of them have); ``read_bucketed`` leaves out every row that is not in the bucket of its key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.sources.tables import child_names, folder_bytes

BUCKET = "bucket"
# Size of a bucket at which it is split, about, in bytes of Parquet.
BUCKET_BYTES = 256 * 1024 * 1024


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a key in a table of ``buckets``: its hash modulo the next power of two, or half of that if there is no
    such bucket yet. One bucket more takes keys from one other bucket only."""
    size = 1 << (buckets - 1).bit_length()
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size))
    return F.when(slot < buckets, slot).otherwise(slot % max(1, size // 2)).cast("int")


def _source_of(bucket: int, buckets: int) -> int:
    """The bucket that holds the rows of ``bucket`` while a table has only ``buckets``."""
    while bucket >= buckets:
        bucket -= 1 << (bucket.bit_length() - 1)
    return bucket


def bucket_count(spark: SparkSession, path: str) -> int:
    """Buckets of the table at ``path``; at least 1."""
    prefix = BUCKET + "="
    numbers = [int(n[len(prefix):]) for n in child_names(spark, path) if n.startswith(prefix)]
    return max(numbers, default=0) + 1


def _buckets_for(n_bytes: int, bucket_bytes: int) -> int:
    return max(1, -(-n_bytes // bucket_bytes))


def _write_buckets(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows by bucket, replacing only the buckets that have rows. Adaptive execution deals a large bucket, such as that
    of a hot key, out to several tasks."""
    (df.hint("rebalance", BUCKET).write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET)
     .parquet(path))


def read_bucketed(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The rows of the table at ``path``, with their bucket."""
    return spark.read.parquet(path).where(F.col(BUCKET) == bucket_of(key, bucket_count(spark, path)))


def write_bucketed(df: DataFrame, path: str, staging: str, key: str, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``df`` as a new table with buckets of about ``bucket_bytes``. The rows are saved in ``staging`` first, which
    tells their size."""
    df.write.parquet(staging)
    buckets = _buckets_for(folder_bytes(df.sparkSession, staging), bucket_bytes)
    rows = df.sparkSession.read.schema(df.schema).parquet(staging)
    _write_buckets(rows.withColumn(BUCKET, bucket_of(key, buckets)), path)
    if not any(n.startswith(BUCKET) for n in child_names(df.sparkSession, path)):
        rows.write.parquet(f"{path}/{BUCKET}=0")  # no rows: one file that holds the schema


def merge_into(batch: DataFrame, path: str, staging: str, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame],
               bucket_bytes: int = BUCKET_BYTES) -> list[int]:
    """Merge ``batch`` into the bucketed table at ``path`` and split buckets if the table has outgrown them.

    ``merge(old_rows, batch_rows)`` gets the table's rows of the touched buckets and the batch, and returns the new rows of
    those buckets. They go to ``staging`` first, since a table cannot be overwritten while it is read. Other buckets are
    neither read nor written. Returns the buckets read.
    """
    spark = batch.sparkSession
    before = bucket_count(spark, path)
    after = max(before, _buckets_for(folder_bytes(spark, path), bucket_bytes))
    touched = {r[0] for r in batch.select(bucket_of(key, before)).distinct().collect()}
    if not touched:
        return []
    touched = sorted(touched | {_source_of(new, before) for new in range(before, after)})
    old = read_bucketed(spark, path, key).where(F.col(BUCKET).isin(touched)).drop(BUCKET)
    _write_buckets(merge(old, batch).withColumn(BUCKET, bucket_of(key, after)), staging)
    merged = spark.read.parquet(staging)
    if after > before:
        _write_buckets(merged.where(F.col(BUCKET) >= before), path)
    _write_buckets(merged.where(F.col(BUCKET) < before), path)
    return touched
