"""Conflict report: repeated images whose copies carry different labels, and how the labels collide.

Input is the labelled catalog of the labelling job. Every step is an aggregate (per image and label, then per
image, then per label), so the report never scans the catalog once per image and a placeholder image shared by
thousands of products costs one row per distinct label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.functions.paths import image_file_name
from catalogprep.operators import conflicts as cf
from catalogprep.plans.labelling import LABELLED_CTES_SQL, labelled_rows
from catalogprep.session import new_run_dir
from catalogprep.sources import sinks

FIRST_CONFLICTS = 100


def label_conflict_report(labelled: DataFrame, drop_last: bool = False) -> dict[str, DataFrame]:
    """Labels per conflict, two-label pairs, the matrix axes and the zero-filled directed matrix."""
    labels = cf.conflict_labels(labelled)
    pairs = cf.conflict_pairs(labels, drop_last=drop_last)
    vocabulary = cf.label_vocabulary(labels)
    return {"labels": labels, "pairs": pairs, "vocabulary": vocabulary,
            "matrix": cf.confusion_matrix(pairs, vocabulary)}


def category_conflict_images(labelled: DataFrame) -> DataFrame:
    """Repeated images with more than one category: ``image_hash, first_row, n_values``."""
    return cf.repeated_key_conflicts(labelled).where("is_diff").drop("is_diff")


def write_category_review_manifest(labelled: DataFrame, out_path: str) -> DataFrame:
    """Write ``<hash>.jpg`` of every category conflict, one per line in first-row order; return the manifest."""
    manifest = cf.review_manifest(category_conflict_images(labelled))
    sinks.write_lines(manifest, "file_name", out_path, order_by=["first_row"])
    return manifest


# ---------------------------------------------------------------------------------------------------------------
# Entry points of (spark, data_dir).

def label_conflict_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-filled directed matrix counting which label pairs collide on repeated images."""
    return label_conflict_report(labelled_rows(spark, data_dir))["matrix"]


def distinct_duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repeated image (null as one value) with its first row, row count and distinct products."""
    return cf.distinct_repeated_images(labelled_rows(spark, data_dir))


def category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repeated image with its number of distinct categories and whether they differ."""
    return cf.repeated_key_conflicts(labelled_rows(spark, data_dir), label="category")


def product_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repeated image with its number of distinct products: shared across products or repeated within one."""
    return cf.repeated_key_conflicts(labelled_rows(spark, data_dir), label="product_hash")


def conflict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct labels of each category conflict, in the order their first rows appear."""
    return cf.conflict_labels(labelled_rows(spark, data_dir))


def conflict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered label pair of every conflict with exactly two labels."""
    return cf.conflict_pairs(cf.conflict_labels(labelled_rows(spark, data_dir)))


def conflict_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels of all conflicts, numbered in the order the matrix axes use."""
    return cf.label_vocabulary(cf.conflict_labels(labelled_rows(spark, data_dir)))


def first_conflicts(spark: SparkSession, data_dir: str, n: int = FIRST_CONFLICTS) -> DataFrame:
    """The first hundred category conflicts by first row, ranked from zero, for manual review."""
    conflicts = category_conflict_images(labelled_rows(spark, data_dir))
    return cf.ranked_conflicts(conflicts, n).select("rank", "image_hash", "first_row", "n_values")


def conflict_at_index(spark: SparkSession, data_dir: str, i: int = 0) -> DataFrame:
    """The labels of the i-th category conflict (zero-based, in first-row order); empty when out of range."""
    labels = cf.conflict_labels(labelled_rows(spark, data_dir))
    conflicts = labels.select("image_hash", "first_row").distinct()
    chosen = cf.ranked_conflicts(conflicts, 1, offset=i).select("image_hash")
    return (labels.join(F.broadcast(chosen), "image_hash")
            .select("image_hash", image_file_name("image_hash").alias("file_name"), "position", "label"))


def category_review_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names of all conflicting images; also writes them one per line in first-row order."""
    out = new_run_dir(spark, "category-review-manifest")
    return write_category_review_manifest(labelled_rows(spark, data_dir), f"{out}/manifest")


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

CONFLICT_CTES_SQL = LABELLED_CTES_SQL + """
, dup AS (SELECT * FROM split WHERE n_rows >= 2)
, firsts AS (
  SELECT image_hash, category AS label, min(row_id) AS label_row FROM dup
  WHERE image_hash IS NOT NULL AND category IS NOT NULL GROUP BY image_hash, category
), conflicts AS (
  SELECT image_hash, min(label_row) AS first_row, count(*) AS n_values FROM firsts
  GROUP BY image_hash HAVING count(*) >= 2
), labels AS (
  SELECT f.image_hash, c.first_row,
         row_number() OVER (PARTITION BY f.image_hash ORDER BY f.label_row, f.label) - 1 AS position,
         f.label, f.label_row
  FROM firsts f JOIN conflicts c USING (image_hash)
), pairs AS (
  SELECT image_hash, first_row,
         max(label) FILTER (WHERE position = 0) AS first_label,
         max(label) FILTER (WHERE position = 1) AS second_label
  FROM labels GROUP BY image_hash, first_row HAVING count(*) = 2
), vocab AS (
  SELECT label, row_number() OVER (ORDER BY first_row, position) - 1 AS axis_position
  FROM (SELECT label, first_row, position,
               row_number() OVER (PARTITION BY label ORDER BY first_row, position) AS k FROM labels) q
  WHERE k = 1
)
"""

LABEL_CONFLICT_MATRIX_SQL = CONFLICT_CTES_SQL + """
SELECT a.label AS first_label, b.label AS second_label,
       CAST(CASE WHEN a.label = b.label THEN 0 ELSE coalesce(p.n, 0) END AS BIGINT) AS n
FROM vocab a CROSS JOIN vocab b
LEFT JOIN (SELECT first_label, second_label, count(*) AS n FROM pairs GROUP BY 1, 2) p
  ON p.first_label = a.label AND p.second_label = b.label
"""

DISTINCT_DUPLICATE_IMAGES_SQL = CONFLICT_CTES_SQL + """
SELECT image_hash, min(row_id) AS first_row, count(*) AS n_rows, count(DISTINCT product_hash) AS n_products
FROM dup GROUP BY image_hash
"""

CATEGORY_CONFLICTS_SQL = CONFLICT_CTES_SQL + """
SELECT image_hash, min(row_id) AS first_row, count(DISTINCT category) AS n_values,
       count(DISTINCT category) > 1 AS is_diff
FROM dup WHERE image_hash IS NOT NULL GROUP BY image_hash
"""

PRODUCT_CONFLICTS_SQL = CONFLICT_CTES_SQL + """
SELECT image_hash, min(row_id) AS first_row, count(DISTINCT product_hash) AS n_values,
       count(DISTINCT product_hash) > 1 AS is_diff
FROM dup WHERE image_hash IS NOT NULL GROUP BY image_hash
"""

CONFLICT_LABELS_SQL = CONFLICT_CTES_SQL + """
SELECT image_hash, first_row, position, label, label_row FROM labels
"""

CONFLICT_PAIRS_SQL = CONFLICT_CTES_SQL + """
SELECT image_hash, first_row, first_label, second_label FROM pairs
"""

CONFLICT_VOCABULARY_SQL = CONFLICT_CTES_SQL + """
SELECT label, axis_position FROM vocab
"""

FIRST_CONFLICTS_SQL = CONFLICT_CTES_SQL + """
SELECT row_number() OVER (ORDER BY first_row) - 1 AS rank, image_hash, first_row, n_values
FROM conflicts ORDER BY first_row LIMIT 100
"""

CONFLICT_AT_INDEX_SQL = CONFLICT_CTES_SQL + """
SELECT image_hash, image_hash || '.jpg' AS file_name, position, label FROM labels
WHERE image_hash = (SELECT image_hash FROM conflicts ORDER BY first_row LIMIT 1 OFFSET 0)
"""

CATEGORY_REVIEW_MANIFEST_SQL = CONFLICT_CTES_SQL + """
SELECT image_hash || '.jpg' AS file_name, first_row FROM conflicts
"""
