"""The finished detection image set: agreeing boxes that lie on stored, fit pictures.

The detection set (``plans.detection_set``) trusts the names in the image folder. This job opens the pictures: a box is kept
only if its picture decodes, is large enough and shares some area with the box. Every other box is set aside with the
reason, and pictures that no run can use are listed for removal.

Each picture is decoded once, however many boxes lie on it, and only its size is joined back to the boxes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.functions.paths import image_file_name
from catalogprep.operators import detections as det
from catalogprep.operators import images as im
from catalogprep.operators import store as st
from catalogprep.operators.joins import attach_key_stats
from catalogprep.plans.detection_set import BOXES_CTES_SQL, SEED, load
from catalogprep.session import new_run_dir
from catalogprep.sources import sinks
from catalogprep.sources.tables import FASHION

IMAGE_SET_COLUMNS = ["product_hash", "category", "file_name", "x", "y", "w", "h", "image_width", "image_height", "visible",
                     "product_idx"]
MIN_BOXES = 2


def visible_share(x: str = "x", y: str = "y", w: str = "w", h: str = "h", width: str = "image_width",
                  height: str = "image_height") -> Column:
    """The share of a box's area inside a picture that spans 0 to ``width`` and 0 to ``height``; 0 if they share none."""
    def inside(start: str, length: str, limit: str) -> Column:
        first = F.col(start).cast("double")
        seen = F.least(first + F.col(length), F.col(limit).cast("double")) - F.greatest(first, F.lit(0.0))
        return F.greatest(seen, F.lit(0.0))

    shared = inside(x, w, width) * inside(y, h, height)
    return F.when(shared > 0, F.least(shared / (F.col(w).cast("double") * F.col(h)), F.lit(1.0))).otherwise(F.lit(0.0))


def picture_verdicts(boxes: DataFrame, stored: DataFrame, folder: str = FASHION, min_side: int = im.MIN_SIDE) -> DataFrame:
    """One row per distinct ``file_name`` of the boxes, null included: how many boxes name it, its file's ``n_bytes``,
    ``image_width`` and ``image_height``, and the verdict ('missing', 'unreadable', 'bad_shape' or 'ok')."""
    names = boxes.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_boxes"))
    files = st.manifest_files(stored, folder, names.where("file_name IS NOT NULL")).where("n_bytes > 0")
    shapes = im.image_shapes(files).dropDuplicates(["file_name"]).select(
        "file_name", "n_bytes", "readable", F.col("width").alias("image_width"), F.col("height").alias("image_height"))
    verdict = im.verdict(F.col("readable").isNotNull(), F.col("readable"), F.col("image_width"), F.col("image_height"),
                         min_side)
    return names.join(shapes, "file_name", "left").withColumn("verdict", verdict).drop("readable")


def judged_boxes(boxes: DataFrame, pictures: DataFrame) -> DataFrame:
    """Boxes, rounded to whole pixels, with their picture's size, the ``visible`` share and the first ``reason`` to set one
    aside: 'no_box' (a coordinate is missing), the picture's verdict, 'disagrees' (with the product's category) or
    'outside' (of the picture). Boxes without one have a null reason."""
    complete = F.lit(True)
    for name in det.COORDINATES:
        complete = complete & F.col(name).isNotNull()
    placed = attach_key_stats(det.round_boxes(boxes.withColumn("__complete", complete)), pictures.drop("n_bytes"), "file_name",
                              "n_boxes").withColumn("visible", visible_share())
    reason = (F.when(~F.col("__complete"), "no_box").when(F.col("verdict") != "ok", F.col("verdict"))
              .when(~det.agrees(), "disagrees").when(F.col("visible") <= 0, "outside"))
    return placed.withColumn("reason", reason).drop("__complete", "verdict", "n_boxes")


def numbered_products(judged: DataFrame, seed: int = SEED, min_boxes: int = MIN_BOXES) -> DataFrame:
    """The boxes without a reason, with ``product_idx``; those of products with fewer than ``min_boxes`` get the reason
    'single' and no number."""
    left = judged.where("reason IS NULL")
    counts = left.groupBy("product_hash").agg(F.count(F.lit(1)).alias("n_boxes"))
    numbers = det.shuffled_ids(counts.where(F.col("n_boxes") >= min_boxes), "product_hash", seed)
    rows = attach_key_stats(left, counts.join(numbers, "product_hash", "left"), "product_hash", "n_boxes")
    return rows.withColumn("reason", F.when(F.col("product_idx").isNull(), "single")).drop("n_boxes")


def build_image_set(crawl: DataFrame, stored: DataFrame, out_dir: str, folder: str = FASHION, min_side: int = im.MIN_SIDE,
                    seed: int = SEED) -> dict:
    """Write the image set and the boxes set aside (each as a CSV file with a header too), counts per reason ('ok' for kept
    boxes), and the plan to remove unreadable and badly shaped pictures; returns the paths. Nothing is deleted, see
    ``sources.store.prune_store``."""
    spark = crawl.sparkSession
    paths = {n: f"{out_dir}/{n}" for n in ("boxes", "pictures", "judged", "final", "image_set_csv", "set_aside_csv", "counts",
                                           "removal_plan")}
    boxes = det.explode_detections(crawl).withColumn("file_name", image_file_name("image_hash"))
    sinks.write_table(boxes.drop("crawled_at"), paths["boxes"])
    boxes = spark.read.parquet(paths["boxes"])
    sinks.write_table(picture_verdicts(boxes, stored, folder, min_side), paths["pictures"])
    pictures = spark.read.parquet(paths["pictures"])
    sinks.write_table(judged_boxes(boxes, pictures), paths["judged"])
    judged = spark.read.parquet(paths["judged"])
    set_aside = judged.where("reason IS NOT NULL").withColumn("product_idx", F.lit(None).cast("long"))
    sinks.write_table(numbered_products(judged, seed).unionByName(set_aside), paths["final"])

    final = spark.read.parquet(paths["final"])
    sinks.write_csv(final.where("reason IS NULL").select(*IMAGE_SET_COLUMNS), paths["image_set_csv"])
    sinks.write_csv(final.where("reason IS NOT NULL").drop("product_idx"), paths["set_aside_csv"])
    sinks.write_table(final.groupBy(F.coalesce("reason", F.lit("ok")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n_boxes")).coalesce(1), paths["counts"])
    sinks.write_table(pictures.where("verdict IN ('unreadable', 'bad_shape')").select(
        F.lit(folder).alias("folder"), "file_name", "n_bytes"), paths["removal_plan"])
    return paths


def detection_image_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreeing boxes on stored, fit fashion pictures, with the picture's size and the share of the box inside it."""
    paths = build_image_set(*load(spark, data_dir), new_run_dir(spark, "detection-images"))
    return spark.read.parquet(paths["final"]).where("reason IS NULL").select(*IMAGE_SET_COLUMNS)


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB). Pictures come from ``image_shapes``, the result of ``plans.image_store.image_shapes``.

DETECTION_IMAGE_SET_SQL = BOXES_CTES_SQL + """
, pictures AS (
  SELECT DISTINCT file_name, width AS image_width, height AS image_height FROM image_shapes
  WHERE folder = 'fashion' AND readable AND width >= 100 AND height >= 100
), placed AS (
  SELECT product_hash, category, file_name, CAST(round_even(x, 0) AS BIGINT) AS x, CAST(round_even(y, 0) AS BIGINT) AS y,
         CAST(round_even(width, 0) AS BIGINT) AS w, CAST(round_even(height, 0) AS BIGINT) AS h, image_width, image_height
  FROM boxes JOIN pictures ON file_name = image_hash || '.jpg'
  WHERE category = product_category AND x IS NOT NULL AND y IS NOT NULL AND width IS NOT NULL AND height IS NOT NULL
), seen AS (
  SELECT *, greatest(least(x + w, image_width) - greatest(x, 0), 0)
            * greatest(least(y + h, image_height) - greatest(y, 0), 0) AS shared
  FROM placed
), numbered AS (
  SELECT product_hash, row_number() OVER (ORDER BY md5('42:' || product_hash), product_hash) - 1 AS product_idx
  FROM seen WHERE shared > 0 GROUP BY product_hash HAVING count(*) >= 2
)
SELECT s.product_hash, category, file_name, x, y, w, h, image_width, image_height, shared / (w * h) AS visible, product_idx
FROM seen s JOIN numbered n USING (product_hash) WHERE shared > 0
"""
