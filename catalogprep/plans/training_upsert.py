"""Incremental training set: merge a new batch of catalog rows into an existing train / duplicates split.

The split table is partitioned by a hash bucket of ``image_hash`` (``sources.bucketed``). Every copy of an image
lands in the same bucket, so whether an image is repeated can be decided bucket by bucket: a batch only rewrites
the buckets it touches instead of rebuilding the whole table. Rows of the base whose image gains a copy move from
'train' to 'duplicate' and are flagged ``moved``. Buckets are split as the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.operators import duplicates
from catalogprep.plans.labelling import LABELLED_COLUMNS, LABELLED_CTES_SQL, labelled_rows
from catalogprep.session import new_run_dir
from catalogprep.sources import bucketed

CUTOFF = "2026-05-01 00:00:00+00:00"
SPLIT_COLUMNS = LABELLED_COLUMNS + ["n_rows", "side", "moved"]


def write_split(labelled: DataFrame, table_dir: str, staging_dir: str, bucket_bytes: int = bucketed.BUCKET_BYTES) -> None:
    """Write the initial split of ``labelled`` rows, partitioned by image bucket."""
    split = duplicates.split_by_repetition(labelled.select(*LABELLED_COLUMNS))
    bucketed.write_bucketed(split.withColumn("moved", F.lit(False)).select(*SPLIT_COLUMNS), table_dir, staging_dir,
                            "image_hash", bucket_bytes)


def _recount(old: DataFrame, new: DataFrame) -> DataFrame:
    """New split rows of the touched buckets: old rows keep their previous side to detect moves."""
    before = old.select(*LABELLED_COLUMNS, F.col("side").alias("__old_side"), F.col("moved").alias("__moved"))
    added = new.select(*LABELLED_COLUMNS, F.lit(None).cast("string").alias("__old_side"), F.lit(False).alias("__moved"))
    recounted = duplicates.split_by_repetition(before.unionByName(added))
    moved = F.col("__moved") | F.coalesce(F.col("__old_side") != F.col("side"), F.lit(False))
    return recounted.withColumn("moved", moved).select(*SPLIT_COLUMNS)


def merge_batch(labelled_batch: DataFrame, table_dir: str, staging_dir: str,
                bucket_bytes: int = bucketed.BUCKET_BYTES) -> list[int]:
    """Merge a batch of labelled rows into the split at ``table_dir``; returns the buckets rewritten."""
    return bucketed.merge_into(labelled_batch.select(*LABELLED_COLUMNS), table_dir, staging_dir, "image_hash", _recount,
                               bucket_bytes)


def training_set_upsert(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Build the split from rows crawled before ``cutoff``, merge the rest as one batch, and return every
    labelled row with its final side and whether it moved."""
    labelled = labelled_rows(spark, data_dir)
    # Rows without a crawl time belong to the batch.
    before = F.coalesce(F.col("crawled_at") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    out = new_run_dir(spark, "training-upsert")
    write_split(labelled.where(before), f"{out}/split", f"{out}/base")
    merge_batch(labelled.where(~before), f"{out}/split", f"{out}/staging")
    return bucketed.read_bucketed(spark, f"{out}/split", "image_hash").select("row_id", "image_hash", "category", "side", "moved")


TRAINING_SET_UPSERT_SQL = LABELLED_CTES_SQL + """
, base_counts AS (
  SELECT image_hash, count(*) AS n FROM labelled WHERE crawled_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
  GROUP BY image_hash
)
SELECT s.row_id, s.image_hash, s.category,
       CASE WHEN s.n_rows = 1 THEN 'train' ELSE 'duplicate' END AS side,
       coalesce(s.crawled_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
                AND (CASE WHEN b.n = 1 THEN 'train' ELSE 'duplicate' END)
                    <> (CASE WHEN s.n_rows = 1 THEN 'train' ELSE 'duplicate' END), false) AS moved
FROM split s LEFT JOIN base_counts b ON s.image_hash IS NOT DISTINCT FROM b.image_hash
"""
