"""Detection dataset job: agreeing, rounded bounding boxes on stored images, with shuffled product ids.

Crawled fashion products carry JSON lists of images with object detections. The job flattens them into boxes,
keeps boxes whose image is stored in the fashion folder and whose detected category agrees with the product's,
keeps products with at least two such boxes, rounds the boxes half to even and numbers the products in a seeded
random order. Stored images the dataset does not use are listed, and a prune plan for them is saved.

Plan shape: the flatten is a generate inside the scan stage; the store is a semi join on the image id; the
per-product count and ids are one aggregate joined back with hot products split to a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.functions.urls import hashed_name
from catalogprep.operators import detections as det
from catalogprep.operators import store as st
from catalogprep.session import new_run_dir
from catalogprep.sources import bucketed, sinks
from catalogprep.sources.tables import CRAWL, FASHION, STORED_FILES, read_table

SEED = 42


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The crawl and stored-file tables of a data folder."""
    return read_table(spark, data_dir, CRAWL), read_table(spark, data_dir, STORED_FILES)


def saved_boxes(crawl: DataFrame, files: DataFrame, path: str, folder: str = FASHION) -> DataFrame:
    """The boxes the detection set draws on, written once to ``path``: the crawl is parsed once, however often they are
    counted, numbered and joined."""
    boxes = det.usable_boxes(det.explode_detections(crawl), st.stem_keys(files, folder))
    sinks.write_table(boxes.drop("crawled_at"), path)
    return crawl.sparkSession.read.parquet(path)


def wanted_images(crawl: DataFrame, path: str) -> DataFrame:
    """Distinct URLs of the images worth fetching: those of products the detection set could keep. Their boxes are written
    once to ``path``, so that the crawl is parsed once."""
    boxes = det.complete_boxes(det.explode_detections(crawl)).where(det.agrees())
    sinks.write_table(boxes.drop("crawled_at", "image_hash"), path)
    return det.fetch_candidates(crawl.sparkSession.read.parquet(path))


def build_detection_set(crawl: DataFrame, files: DataFrame, out_dir: str, seed: int = SEED,
                        folder: str = FASHION) -> dict:
    """Run the detection-set job and write its outputs under ``out_dir``.

    Writes ``quarantine`` (crawl rows that cannot be flattened) and ``quarantine_counts``, the ``detection_set``
    table and its CSV export ``detection_set_csv``, ``orphans`` (stored ids the set does not use) and
    ``prune_plan`` (their files). Nothing is deleted here; see ``sources.store.prune_store``.
    """
    paths = {n: f"{out_dir}/{n}" for n in ("quarantine", "quarantine_counts", "detection_set",
                                           "detection_set_csv", "orphans", "prune_plan")}
    sinks.write_table(det.crawl_quarantine(crawl), paths["quarantine"])
    quarantine = crawl.sparkSession.read.parquet(paths["quarantine"])
    sinks.write_table(quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")).coalesce(1),
                      paths["quarantine_counts"])

    kept = saved_boxes(crawl, files, f"{out_dir}/usable_boxes", folder)
    sinks.write_table(det.numbered_boxes(kept, seed), paths["detection_set"])
    written = crawl.sparkSession.read.parquet(paths["detection_set"])
    sinks.write_csv(written, paths["detection_set_csv"])

    orphans = st.orphan_stems(files, folder, written)
    sinks.write_table(orphans, paths["orphans"])
    sinks.write_table(st.prune_plan(files, folder, crawl.sparkSession.read.parquet(paths["orphans"])),
                      paths["prune_plan"])
    return paths


# ---------------------------------------------------------------------------------------------------------------
# Entry points of (spark, data_dir).

def detection_set_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job and return the detection set it wrote."""
    crawl, files = load(spark, data_dir)
    paths = build_detection_set(crawl, files, new_run_dir(spark, "detection-set"))
    return spark.read.parquet(paths["detection_set"])


def usable_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, agreeing boxes on stored images, saved to a fresh folder."""
    return saved_boxes(*load(spark, data_dir), new_run_dir(spark, "usable-boxes"))


def detection_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bounding box of every parseable crawl row, repeats kept."""
    return det.explode_detections(read_table(spark, data_dir, CRAWL))


def crawl_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl rows that cannot be flattened, with the first reason that applies."""
    return det.crawl_quarantine(read_table(spark, data_dir, CRAWL))


def crawl_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl rows that cannot be flattened, counted per reason: the summary the detection-set job writes."""
    return crawl_parse_quarantine(spark, data_dir).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def images_with_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled images that carry at least one detection, with their detection counts."""
    return det.images_with_detections(read_table(spark, data_dir, CRAWL))


def stored_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boxes whose image file is present in the fashion folder."""
    crawl, files = load(spark, data_dir)
    return (det.explode_detections(crawl).join(st.stem_keys(files, FASHION), "image_hash", "left_semi")
            .select(*det.BOX_COLUMNS))


def box_agreement_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every box flagged by whether its detected category equals the product's category."""
    return det.explode_detections(read_table(spark, data_dir, CRAWL)).select(
        "product_hash", "image_url", "product_category", "category", det.agrees().alias("agrees"))


def multi_box_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least two complete, agreeing boxes on stored images: the products the detection set keeps."""
    crawl, files = load(spark, data_dir)
    return det.product_box_counts(det.usable_boxes(det.explode_detections(crawl), st.stem_keys(files, FASHION)))


def rounded_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete boxes rounded to whole pixels, halves to the even neighbour, not clipped."""
    boxes = det.complete_boxes(det.explode_detections(read_table(spark, data_dir, CRAWL)))
    return det.round_boxes(boxes).select("product_hash", "image_url", "category", "x", "y", "w", "h")


def product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense product ids of the detection set in a seeded, repeatable random order."""
    return det.shuffled_ids(det.product_box_counts(usable_boxes(spark, data_dir)), "product_hash", SEED)


def detection_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of the detection set: products, boxes and images."""
    return det.multi_box_rows(usable_boxes(spark, data_dir)).agg(
        F.count_distinct("product_hash").alias("n_products"), F.count(F.lit(1)).alias("n_boxes"),
        F.count_distinct("image_hash").alias("n_images"))


def orphan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fashion image ids the detection set does not use, earlier runs' files included."""
    crawl, files = load(spark, data_dir)
    used = det.multi_box_rows(saved_boxes(crawl, files, new_run_dir(spark, "usable-boxes")))
    return st.orphan_stems(files, FASHION, used.select(F.col("image_hash").alias("orig_name")))


def prune_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The removal plan for unused stored fashion images, saved before anything could change the folder.
    Nothing is deleted; ``sources.store.prune_store`` applies a saved plan when asked."""
    crawl, files = load(spark, data_dir)
    out = new_run_dir(spark, "prune-plan")
    sinks.write_table(st.prune_plan(files, FASHION, orphan_images(spark, data_dir)), out)
    return spark.read.parquet(out)


def crawl_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl images worth fetching: those of products the detection set would keep, not stored yet."""
    crawl, files = load(spark, data_dir)
    wanted = wanted_images(crawl, new_run_dir(spark, "wanted-boxes"))
    return (wanted.withColumn("file_name", hashed_name("image_url"))
            .join(st.name_keys(files, FASHION), "file_name", "left_anti")
            .select("image_url", "file_name"))


def upsert_latest_products(batches: list[DataFrame], table_dir: str, bucket_bytes: int = bucketed.BUCKET_BYTES) -> str:
    """Merge crawl batches one after another into the product table at ``table_dir``, partitioned by product
    bucket: each batch rewrites only the buckets of the products it contains, newer crawl winning."""
    for i, batch in enumerate(batches):
        state, staging = det.merge_latest(None, batch), f"{table_dir}-staging-{i}"
        if i == 0:
            bucketed.write_bucketed(state, table_dir, staging, "product_hash", bucket_bytes)
        else:
            bucketed.merge_into(state, table_dir, staging, "product_hash", det.merge_states, bucket_bytes)
    return table_dir


def crawl_latest_products(spark: SparkSession, data_dir: str, cutoff: str = "2026-05-01 00:00:00") -> DataFrame:
    """The latest crawl of every product, built by merging the crawls before ``cutoff`` and then the rest."""
    crawl = read_table(spark, data_dir, CRAWL)
    early = F.coalesce(F.col("crawled_at") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    final = upsert_latest_products([crawl.where(early), crawl.where(~early)], new_run_dir(spark, "latest-products"))
    return bucketed.read_bucketed(spark, final, "product_hash").drop(bucketed.BUCKET)


def crawl_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: crawl count, distinct crawls, distinct categories and the days between first and last crawl."""
    return det.crawl_history(read_table(spark, data_dir, CRAWL))


def crawl_category_detection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category: boxes, exact agreements, case-only disagreements and the agreement rate."""
    return det.category_detection_stats(det.explode_detections(read_table(spark, data_dir, CRAWL)))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB). JSON numbers only: a quoted number in a box is null, like a missing one.

BOXES_CTES_SQL = """
WITH parsed AS (
  SELECT url, category, images, crawled_at FROM crawl_products
  WHERE url IS NOT NULL AND images IS NOT NULL AND json_valid(images) AND json_type(images) = 'ARRAY'
), imgs AS (
  SELECT p.*, unnest(json_extract(images, '$[*]')) AS img FROM parsed p
), dets AS (
  SELECT i.*, unnest(json_extract(img, '$.detections[*]')) AS det FROM imgs i
  WHERE json_type(img, '$.detections') = 'ARRAY'
), boxes AS (
  SELECT md5(url) AS product_hash, category AS product_category, img ->> '$.uri' AS image_url,
         md5(img ->> '$.uri') AS image_hash, det ->> '$.category' AS category,
         CASE WHEN json_type(det, '$.bounding_box.x') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(det ->> '$.bounding_box.x' AS DOUBLE) END AS x,
         CASE WHEN json_type(det, '$.bounding_box.y') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(det ->> '$.bounding_box.y' AS DOUBLE) END AS y,
         CASE WHEN json_type(det, '$.bounding_box.width') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(det ->> '$.bounding_box.width' AS DOUBLE) END AS width,
         CASE WHEN json_type(det, '$.bounding_box.height') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(det ->> '$.bounding_box.height' AS DOUBLE) END AS height,
         crawled_at
  FROM dets
), stems AS (
  SELECT DISTINCT split_part(file_name, '.', 1) AS image_hash FROM stored_files WHERE folder = 'fashion'
), kept AS (
  SELECT * FROM boxes
  WHERE image_hash IN (SELECT image_hash FROM stems)
    AND x IS NOT NULL AND y IS NOT NULL AND width IS NOT NULL AND height IS NOT NULL
    AND category = product_category
), products AS (
  SELECT product_hash, count(*) AS n_boxes, count(DISTINCT image_url) AS n_images FROM kept
  GROUP BY product_hash HAVING count(*) >= 2
), ids AS (
  SELECT product_hash, row_number() OVER (ORDER BY md5('42:' || product_hash), product_hash) - 1 AS product_idx
  FROM products
), dataset AS (
  SELECT k.product_hash, k.product_category, k.image_url, k.category,
         CAST(round_even(k.x, 0) AS BIGINT) AS x, CAST(round_even(k.y, 0) AS BIGINT) AS y,
         CAST(round_even(k.width, 0) AS BIGINT) AS w, CAST(round_even(k.height, 0) AS BIGINT) AS h,
         k.image_hash AS orig_name, '{}' AS attributes, 'vip' AS source, CAST(0 AS BIGINT) AS product0street1,
         i.product_idx
  FROM kept k JOIN ids i USING (product_hash)
), orphans AS (
  SELECT image_hash FROM stems EXCEPT SELECT orig_name FROM dataset
)
"""

DETECTION_BOXES_SQL = BOXES_CTES_SQL + """
SELECT product_hash, product_category, image_url, image_hash, category, x, y, width, height, crawled_at
FROM boxes
"""

BUILD_DETECTION_SET_SQL = BOXES_CTES_SQL + "SELECT * FROM dataset"

CRAWL_PARSE_QUARANTINE_SQL = """
SELECT product_url, crawled_at, reason FROM (
  SELECT url AS product_url, crawled_at,
         CASE WHEN url IS NULL THEN 'null_url' WHEN images IS NULL THEN 'null_images'
              WHEN NOT json_valid(images) THEN 'bad_json'
              WHEN json_type(images) <> 'ARRAY' THEN 'not_a_list' END AS reason
  FROM crawl_products) q
WHERE reason IS NOT NULL
"""

IMAGES_WITH_DETECTIONS_SQL = BOXES_CTES_SQL + """
SELECT md5(url) AS product_hash, img ->> '$.uri' AS image_url, md5(img ->> '$.uri') AS image_hash,
       CAST(json_array_length(img, '$.detections') AS BIGINT) AS n_detections
FROM imgs WHERE json_type(img, '$.detections') = 'ARRAY' AND json_array_length(img, '$.detections') > 0
"""

STORED_BOXES_SQL = BOXES_CTES_SQL + """
SELECT product_hash, product_category, image_url, image_hash, category, x, y, width, height FROM boxes
WHERE image_hash IN (SELECT image_hash FROM stems)
"""

BOX_AGREEMENT_SPLIT_SQL = BOXES_CTES_SQL + """
SELECT product_hash, image_url, product_category, category, coalesce(category = product_category, false) AS agrees
FROM boxes
"""

MULTI_BOX_PRODUCTS_SQL = BOXES_CTES_SQL + "SELECT product_hash, n_boxes, n_images FROM products"

ROUNDED_BOXES_SQL = BOXES_CTES_SQL + """
SELECT product_hash, image_url, category,
       CAST(round_even(x, 0) AS BIGINT) AS x, CAST(round_even(y, 0) AS BIGINT) AS y,
       CAST(round_even(width, 0) AS BIGINT) AS w, CAST(round_even(height, 0) AS BIGINT) AS h
FROM boxes WHERE x IS NOT NULL AND y IS NOT NULL AND width IS NOT NULL AND height IS NOT NULL
"""

PRODUCT_IDS_SQL = BOXES_CTES_SQL + "SELECT product_hash, product_idx FROM ids"

DETECTION_PRODUCT_COUNT_SQL = BOXES_CTES_SQL + """
SELECT count(DISTINCT product_hash) AS n_products, count(*) AS n_boxes, count(DISTINCT orig_name) AS n_images
FROM dataset
"""

ORPHAN_IMAGES_SQL = BOXES_CTES_SQL + "SELECT image_hash FROM orphans"

PRUNE_PLAN_SQL = BOXES_CTES_SQL + """
SELECT folder, file_name, n_bytes FROM stored_files
WHERE folder = 'fashion' AND split_part(file_name, '.', 1) IN (SELECT image_hash FROM orphans)
"""

CRAWL_FETCH_PLAN_SQL = BOXES_CTES_SQL + """
, agreeing AS (
  SELECT * FROM boxes WHERE x IS NOT NULL AND y IS NOT NULL AND width IS NOT NULL AND height IS NOT NULL
    AND category = product_category
), multi AS (
  SELECT product_hash FROM agreeing GROUP BY product_hash HAVING count(*) >= 2
)
SELECT DISTINCT image_url, md5(image_url) || '.jpg' AS file_name FROM agreeing
WHERE product_hash IN (SELECT product_hash FROM multi)
  AND md5(image_url) || '.jpg' NOT IN (SELECT file_name FROM stored_files WHERE folder = 'fashion')
"""

CRAWL_LATEST_PRODUCTS_SQL = """
SELECT product_hash, product_url, category, images, crawled_at, first_crawled_at, n_crawls FROM (
  SELECT md5(url) AS product_hash, url AS product_url, category, images, crawled_at,
         min(crawled_at) OVER (PARTITION BY md5(url)) AS first_crawled_at,
         count(*) OVER (PARTITION BY md5(url)) AS n_crawls,
         row_number() OVER (PARTITION BY md5(url)
                            ORDER BY crawled_at DESC, images DESC NULLS LAST, category DESC NULLS LAST) AS k
  FROM crawl_products WHERE url IS NOT NULL) q
WHERE k = 1
"""

CRAWL_HISTORY_SUMMARY_SQL = """
SELECT md5(url) AS product_hash, count(*) AS n_rows,
       count(DISTINCT (category, images, crawled_at)) AS n_distinct_rows,
       count(DISTINCT category) AS n_categories,
       CAST((epoch_us(max(crawled_at)) - epoch_us(min(crawled_at))) // 86400000000 AS BIGINT) AS span_days
FROM crawl_products WHERE url IS NOT NULL GROUP BY md5(url)
"""

CRAWL_CATEGORY_DETECTION_STATS_SQL = BOXES_CTES_SQL + """
SELECT product_category, count(DISTINCT product_hash) AS n_products, count(*) AS n_boxes,
       count(*) FILTER (WHERE category = product_category) AS n_agree,
       count(*) FILTER (WHERE category <> product_category AND lower(category) = lower(product_category))
         AS n_case_only,
       count(*) FILTER (WHERE category IS NULL) AS n_null_category,
       count(*) FILTER (WHERE category = product_category) / count(*) AS agree_rate
FROM boxes GROUP BY product_category
"""

CRAWL_QUARANTINE_COUNTS_SQL = ("SELECT reason, count(*) AS n_rows FROM (" + CRAWL_PARSE_QUARANTINE_SQL
                               + ") q GROUP BY reason")
