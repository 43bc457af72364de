"""Catalog review and profiling jobs: shared images, review samples and manifests, reuse profiles, product
clusters, and cheap approximate summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.functions.paths import image_file_name
from catalogprep.operators import conflicts as cf
from catalogprep.operators import detections as det
from catalogprep.operators import profile as pf
from catalogprep.operators import sketches as sk
from catalogprep.operators import store as st
from catalogprep.operators.joins import attach_key_stats
from catalogprep.plans.labelling import LABELLED_CTES_SQL, labelled_rows
from catalogprep.session import new_run_dir
from catalogprep.sources import sinks
from catalogprep.sources import store as store_io
from catalogprep.sources.tables import CATALOG, CRAWL, FURNITURE, STORED_FILES, read_table

FIRST_SHARED = 100
# Heavy hitters: report images whose estimated share of rows reaches this fraction (between the 0.4% that must
# be left out and the 0.5% that must be found).
HEAVY_SHARE = 0.0045


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog table of a data folder."""
    return read_table(spark, data_dir, CATALOG)


def first_shared_images(labelled: DataFrame, n: int = FIRST_SHARED) -> DataFrame:
    """The first ``n`` repeated images shared across products, in first-row order (a bounded top-n)."""
    shared = cf.repeated_key_conflicts(labelled, label="product_hash").where("is_diff")
    return shared.orderBy("first_row").limit(n).select("image_hash")


def products_of_shared(spark: SparkSession, data_dir: str, n: int = FIRST_SHARED) -> DataFrame:
    """Distinct products of the full catalog using any of the first ``n`` shared images, with how many."""
    chosen = F.broadcast(first_shared_images(labelled_rows(spark, data_dir), n))
    return (catalog(spark, data_dir).join(chosen, "image_hash")
            .groupBy("product_hash").agg(F.count_distinct("image_hash").alias("n_shared")))


def product_review_manifest(spark: SparkSession, data_dir: str, n: int = FIRST_SHARED) -> DataFrame:
    """Catalog image rows of every product using one of the first ``n`` images shared across products, as
    ``<hash>.jpg``, for visual review; also writes the manifest, one file name per line."""
    products = products_of_shared(spark, data_dir, n).select("product_hash")
    rows = (catalog(spark, data_dir).where(F.col("image_hash").isNotNull())
            .join(products, "product_hash", "left_semi")
            .select("row_id", "product_hash", image_file_name("image_hash").alias("file_name")))
    out = new_run_dir(spark, "product-review-manifest")
    sinks.write_table(rows, f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    sinks.write_lines(written, "file_name", f"{out}/manifest", order_by=["row_id"])
    return written


def reviewed_products(labelled: DataFrame, catalog: DataFrame, stored_names: DataFrame) -> DataFrame:
    """Products that show an image shared across products or one with conflicting categories: ``product_hash, n_shared,
    n_conflicting, n_images, n_stored``, all of them distinct images of the product."""
    pairs = pf.product_image_pairs(catalog).select("product_hash", "image_hash")
    kinds = [cf.repeated_key_conflicts(labelled, label=label).where("is_diff").select("image_hash", F.lit(name).alias("kind"))
             for label, name in (("product_hash", "shared"), ("category", "conflicting"))]
    stored = stored_names.where(F.col("file_name").endswith(".jpg")).select(
        F.expr("left(file_name, length(file_name) - 4)").alias("image_hash"), F.lit("stored").alias("kind"))
    uses = pairs.select("image_hash", F.lit("use").alias("kind"))
    # Everything known about an image in one row; the most used images are then joined map-side.
    facts = kinds[0].unionByName(kinds[1]).unionByName(stored).unionByName(uses).groupBy("image_hash").agg(
        F.count_if(F.col("kind") == "use").alias("uses"),
        *(F.max((F.col("kind") == name).cast("long")).alias(name) for name in ("shared", "conflicting", "stored"))).where("uses > 0")
    return (attach_key_stats(pairs, facts, "image_hash", "uses").groupBy("product_hash")
            .agg(F.sum("shared").alias("n_shared"), F.sum("conflicting").alias("n_conflicting"),
                 F.count(F.lit(1)).alias("n_images"), F.sum("stored").alias("n_stored"))
            .where("n_shared + n_conflicting > 0"))


def merged_review_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products of both reviews, shared images and conflicting categories, each once. Also writes the manifest of all
    their images, copies the stored ones into a review folder and lists names without a file."""
    rows, files = catalog(spark, data_dir), read_table(spark, data_dir, STORED_FILES)
    out = new_run_dir(spark, "merged-review")
    sinks.write_table(reviewed_products(labelled_rows(spark, data_dir), rows, st.name_keys(files, FURNITURE)), f"{out}/products")
    products = spark.read.parquet(f"{out}/products")
    names = (rows.where(F.col("image_hash").isNotNull()).join(products, "product_hash", "left_semi")
             .select(image_file_name("image_hash").alias("file_name")).distinct())
    sinks.write_lines(names, "file_name", f"{out}/manifest")
    manifest = sinks.read_lines(spark, f"{out}/manifest", "file_name")
    sinks.write_table(st.missing_from_store(files, FURNITURE, manifest), f"{out}/missing")
    store_io.write_files(st.manifest_files(files, FURNITURE, manifest), f"{out}/files")
    return products


def review_sample(spark: SparkSession, data_dir: str, k: int = pf.SAMPLE_K) -> DataFrame:
    """For every image shared across products: its first five rows and each such product's first five catalog
    images."""
    labelled = labelled_rows(spark, data_dir)
    shared = cf.repeated_key_conflicts(labelled, label="product_hash").where("is_diff").select("image_hash")
    return pf.review_sample(labelled, shared, catalog(spark, data_dir), k)


def top_shared_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty catalog images used by the most distinct products, placeholders included."""
    return pf.top_shared_images(catalog(spark, data_dir))


def product_image_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: rows, rows without an image, distinct images, images shared with other products and images
    repeated within it."""
    return pf.product_image_reuse(catalog(spark, data_dir))


def image_share_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products grouped into clusters linked by shared images, ignoring images used by more than 50 products."""
    return pf.share_components(catalog(spark, data_dir))


def approx_distinct_images_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """A HyperLogLog estimate of distinct images per training category, with exact row counts."""
    est = sk.approx_distinct(labelled_rows(spark, data_dir), "category", "image_hash")
    return est.select("category", "n_rows", F.col("est_distinct").alias("est_images"))


def approx_box_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of box width and height per product category."""
    boxes = det.explode_detections(read_table(spark, data_dir, CRAWL)).where(
        F.col("width").isNotNull() & F.col("height").isNotNull())
    q = sk.approx_quantiles(boxes, "product_category", ["width", "height"], [0.5, 0.9])
    return q.select("product_category", F.col("n_rows").alias("n_boxes"), "width_p50", "width_p90",
                    "height_p50", "height_p90")


def heavy_hitter_images(spark: SparkSession, data_dir: str, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Images filling a large share of catalog rows, from one pass of bounded per-task summaries."""
    out = new_run_dir(spark, "heavy-hitters")
    sinks.write_table(sk.heavy_hitter_summaries(catalog(spark, data_dir), "image_hash"), out)
    found = sk.heavy_hitters(spark.read.parquet(out), min_share)
    return found.select(F.col("item").alias("image_hash"), F.col("est_count").alias("est_rows"))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

SHARED_CTES_SQL = LABELLED_CTES_SQL + """
, dup AS (SELECT * FROM split WHERE n_rows >= 2)
, shared AS (
  SELECT image_hash, min(row_id) AS first_row FROM dup WHERE image_hash IS NOT NULL
  GROUP BY image_hash HAVING count(DISTINCT product_hash) > 1
), first_shared AS (SELECT image_hash FROM shared ORDER BY first_row LIMIT 100)
, products AS (
  SELECT product_hash, count(DISTINCT image_hash) AS n_shared FROM catalog_images
  WHERE image_hash IN (SELECT image_hash FROM first_shared) GROUP BY product_hash
)
"""

PRODUCTS_OF_CONFLICTS_SQL = SHARED_CTES_SQL + "SELECT product_hash, n_shared FROM products"

PRODUCT_REVIEW_MANIFEST_SQL = SHARED_CTES_SQL + """
SELECT row_id, product_hash, image_hash || '.jpg' AS file_name FROM catalog_images
WHERE image_hash IS NOT NULL AND product_hash IN (SELECT product_hash FROM products)
"""

REVIEW_SAMPLE_SQL = SHARED_CTES_SQL + """
, prod AS (
  SELECT image_hash AS shared_image, product_hash,
         row_number() OVER (PARTITION BY image_hash ORDER BY row_id) - 1 AS product_rank
  FROM dup WHERE image_hash IN (SELECT image_hash FROM shared)
), img AS (
  SELECT product_hash, row_id, image_hash,
         row_number() OVER (PARTITION BY product_hash ORDER BY row_id) - 1 AS image_rank
  FROM catalog_images
)
SELECT p.shared_image, p.product_rank, p.product_hash, i.image_rank, i.row_id, i.image_hash
FROM prod p JOIN img i ON i.product_hash = p.product_hash
WHERE p.product_rank < 5 AND i.image_rank < 5
"""

TOP_SHARED_IMAGES_SQL = """
SELECT row_number() OVER (ORDER BY n_products DESC, image_hash) AS rank, image_hash, n_products, n_rows FROM (
  SELECT image_hash, count(DISTINCT product_hash) AS n_products, count(*) AS n_rows FROM catalog_images
  WHERE image_hash IS NOT NULL GROUP BY image_hash) q
ORDER BY n_products DESC, image_hash LIMIT 20
"""

PRODUCT_IMAGE_REUSE_SQL = """
WITH pairs AS (
  SELECT product_hash, image_hash, count(*) AS n FROM catalog_images WHERE image_hash IS NOT NULL
  GROUP BY product_hash, image_hash
), usage AS (SELECT image_hash, count(*) AS n_products FROM pairs GROUP BY image_hash)
SELECT b.product_hash, b.n_rows, b.n_null_images,
       CAST(coalesce(s.n_distinct, 0) AS BIGINT) AS n_distinct, CAST(coalesce(s.n_shared, 0) AS BIGINT) AS n_shared,
       CAST(coalesce(s.n_repeated, 0) AS BIGINT) AS n_repeated
FROM (SELECT product_hash, count(*) AS n_rows, count(*) FILTER (WHERE image_hash IS NULL) AS n_null_images
      FROM catalog_images GROUP BY product_hash) b
LEFT JOIN (SELECT p.product_hash, count(*) AS n_distinct, count(*) FILTER (WHERE u.n_products >= 2) AS n_shared,
                  count(*) FILTER (WHERE p.n >= 2) AS n_repeated
           FROM pairs p JOIN usage u USING (image_hash) GROUP BY p.product_hash) s
  ON s.product_hash = b.product_hash
"""

MERGED_REVIEW_SET_SQL = LABELLED_CTES_SQL + """
, reviewed AS (
  SELECT image_hash, count(DISTINCT product_hash) > 1 AS shared, count(DISTINCT category) > 1 AS conflicting
  FROM split WHERE n_rows > 1 AND image_hash IS NOT NULL GROUP BY image_hash
)
SELECT c.product_hash, count(DISTINCT c.image_hash) FILTER (WHERE f.shared) AS n_shared,
       count(DISTINCT c.image_hash) FILTER (WHERE f.conflicting) AS n_conflicting,
       count(DISTINCT c.image_hash) AS n_images,
       count(DISTINCT c.image_hash) FILTER (WHERE c.image_hash || '.jpg' IN (
         SELECT file_name FROM stored_files WHERE folder = 'furniture')) AS n_stored
FROM catalog_images c LEFT JOIN reviewed f ON f.image_hash = c.image_hash
GROUP BY c.product_hash HAVING n_shared + n_conflicting > 0
"""
