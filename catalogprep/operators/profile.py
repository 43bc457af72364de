"""Catalog profiles: how images are shared across products, and review samples of shared images.

All per-image and per-product facts are partial aggregates; joins that bring an image's facts back to its
(product, image) pairs split the placeholder image off to a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogprep.operators.graph import connected_components
from catalogprep.operators.joins import attach_key_stats

MAX_SHARED_PRODUCTS = 50
TOP_SHARED = 20
SAMPLE_K = 5


def product_image_pairs(catalog: DataFrame) -> DataFrame:
    """Distinct (product_hash, image_hash) with the rows of each pair: ``n_pair_rows``."""
    return (catalog.where(F.col("image_hash").isNotNull())
            .groupBy("product_hash", "image_hash").agg(F.count(F.lit(1)).alias("n_pair_rows")))


def image_usage(catalog: DataFrame) -> DataFrame:
    """Per non-null image: distinct non-null products ``n_products`` and rows ``n_rows``."""
    return (catalog.where(F.col("image_hash").isNotNull()).groupBy("image_hash")
            .agg(F.count_distinct("product_hash").alias("n_products"), F.count(F.lit(1)).alias("n_rows")))


def top_shared_images(catalog: DataFrame, k: int = TOP_SHARED) -> DataFrame:
    """The ``k`` images with most distinct products (ties by image id); ``rank`` 1 is the largest."""
    top = image_usage(catalog).orderBy(F.col("n_products").desc(), "image_hash").limit(k)
    ranked = Window.orderBy(F.col("n_products").desc(), "image_hash")
    return top.select(F.row_number().over(ranked).cast("long").alias("rank"), "image_hash", "n_products", "n_rows")


def product_image_reuse(catalog: DataFrame) -> DataFrame:
    """Per product: rows, rows without an image, distinct images, those shared with another product and those
    repeated within the product."""
    base = catalog.groupBy("product_hash").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("image_hash").isNull()).alias("n_null_images"))
    pairs = product_image_pairs(catalog).where(F.col("product_hash").isNotNull())
    usage = pairs.groupBy("image_hash").agg(F.count(F.lit(1)).alias("__products"))
    per_product = (attach_key_stats(pairs, usage, "image_hash", "__products")
                   .groupBy("product_hash")
                   .agg(F.count(F.lit(1)).alias("n_distinct"),
                        F.count_if(F.col("__products") >= 2).alias("n_shared"),
                        F.count_if(F.col("n_pair_rows") >= 2).alias("n_repeated")))
    return (base.join(per_product, "product_hash", "left")
            .select("product_hash", "n_rows", "n_null_images",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_distinct", "n_shared", "n_repeated")]))


def union_keys(*frames: DataFrame, key: str = "product_hash") -> DataFrame:
    """Distinct values of ``key`` over several frames (UNION DISTINCT), for merging product lists."""
    keys = [f.select(key) for f in frames]
    merged = keys[0]
    for other in keys[1:]:
        merged = merged.unionByName(other)
    return merged.distinct()


def share_components(catalog: DataFrame, max_products: int = MAX_SHARED_PRODUCTS) -> DataFrame:
    """Products clustered by shared images: ``product_hash, component_id, component_size``.

    An image used by 2 to ``max_products`` products links each of them to its smallest product (a star, not all
    pairs); images used more widely, such as placeholders, are ignored.
    """
    pairs = product_image_pairs(catalog).where(F.col("product_hash").isNotNull()).select("product_hash", "image_hash")
    stars = pairs.groupBy("image_hash").agg(F.min("product_hash").alias("__hub"),
                                            F.count(F.lit(1)).alias("__products"))
    edges = (attach_key_stats(pairs, stars, "image_hash", "__products")
             .where((F.col("__products") >= 2) & (F.col("__products") <= max_products))
             .select(F.col("product_hash").alias("u"), F.col("__hub").alias("v")))
    nodes = catalog.where(F.col("product_hash").isNotNull()).select(F.col("product_hash").alias("node"))
    return connected_components(nodes, edges).select(F.col("node").alias("product_hash"), "component_id",
                                                     "component_size")


def first_rows_per_key(rows: DataFrame, key: str, k: int, rank_col: str, order_col: str = "row_id") -> DataFrame:
    """The first ``k`` rows of each key by ``order_col`` with a zero-based rank. The rank filter plans as a
    per-partition group limit before the shuffle, so a hot key ships at most ``k`` rows per partition."""
    w = Window.partitionBy(key).orderBy(order_col)
    return (rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k)
            .withColumn(rank_col, (F.col("__rn") - 1).cast("long")).drop("__rn"))


def review_sample(rows: DataFrame, shared: DataFrame, catalog: DataFrame, k: int = SAMPLE_K) -> DataFrame:
    """For each shared image (``shared``: one column ``image_hash``), its first ``k`` rows of ``rows``
    (``product_rank``), and for each such row's product its first ``k`` catalog rows (``image_rank``).

    Ranks are taken before the shared images are selected, so a placeholder image contributes at most ``k`` rows
    per partition to the shuffle instead of all of its rows.
    """
    products = (first_rows_per_key(rows.select("image_hash", "row_id", "product_hash"), "image_hash", k,
                                   "product_rank")
                .join(shared.select("image_hash"), "image_hash", "left_semi")
                .select(F.col("image_hash").alias("shared_image"), "product_rank", "product_hash"))
    images = first_rows_per_key(catalog.select("product_hash", "row_id", "image_hash"), "product_hash", k,
                                "image_rank")
    return products.join(images, "product_hash").select("shared_image", "product_rank", "product_hash",
                                                        "image_rank", "row_id", "image_hash")
