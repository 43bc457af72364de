"""Crawled products with nested object detections: flatten, filter and number bounding boxes.

A crawl row holds a JSON list of images, each with a list of detections, each with one box. Flattening is a
generate (two ``explode``s) inside one stage; nothing is shuffled until a step needs a per-product fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogprep.functions.boxes import BOX_FIELDS, images_schema, json_failure, parse_images, round_half_even
from catalogprep.functions.urls import url_hash
from catalogprep.operators.joins import attach_key_stats

BOX_COLUMNS = ["product_hash", "product_category", "image_url", "image_hash", "category",
               "x", "y", "width", "height"]
COORDINATES = ["x", "y", "width", "height"]
# Constant columns of the detection dataset: empty attribute document, source tag and domain flag.
DEFAULT_ATTRIBUTES = "{}"
DEFAULT_SOURCE = "vip"
DEFAULT_DOMAIN = 0
# Buckets used to number keys densely without a single-task global sort (16^3 = 4096, one per hash prefix).
ID_BUCKET_DIGITS = 3


def parsed_crawl(crawl: DataFrame, url_col: str = "url", box_fields=BOX_FIELDS) -> DataFrame:
    """Crawl rows with a URL and a parseable image list: adds ``product_hash`` and ``__images``."""
    return (crawl.where(F.col(url_col).isNotNull())
            .select("*", url_hash(url_col).alias("product_hash"),
                    parse_images("images", images_schema(box_fields)).alias("__images"))
            .where(F.col("__images").isNotNull()))


def crawl_images(crawl: DataFrame, url_col: str = "url", box_fields=BOX_FIELDS) -> DataFrame:
    """One row per image object of every parseable crawl row (repeats kept)."""
    return (parsed_crawl(crawl, url_col, box_fields)
            .select("product_hash", F.col("category").alias("product_category"), "crawled_at",
                    F.explode("__images").alias("__img"))
            .where(F.col("__img").isNotNull()))


def explode_detections(crawl: DataFrame, url_col: str = "url", box_fields=BOX_FIELDS) -> DataFrame:
    """One row per detection of every image of every parseable crawl row.

    Images whose ``detections`` is missing or empty give no rows. Box fields become columns (x, y, width and
    height by default; pass ``box_fields`` to keep more numeric keys, such as a score); a value that is not a
    JSON number, or a missing box, is null. Repeated crawl rows are not merged, so their boxes repeat.
    """
    images = crawl_images(crawl, url_col, box_fields)
    return (images
            .select("product_hash", "product_category", "crawled_at",
                    F.col("__img.uri").alias("image_url"), F.explode("__img.detections").alias("__det"))
            .select("product_hash", "product_category", "image_url", url_hash("image_url").alias("image_hash"),
                    F.col("__det.category").alias("category"),
                    *[F.col(f"__det.bounding_box.{c}").alias(c) for c in box_fields],
                    "crawled_at"))


def images_with_detections(crawl: DataFrame, url_col: str = "url") -> DataFrame:
    """Image objects with at least one detection: ``product_hash, image_url, image_hash, n_detections``."""
    n = F.size("__img.detections")
    return (crawl_images(crawl, url_col)
            .where(F.col("__img.detections").isNotNull() & (n > 0))
            .select("product_hash", F.col("__img.uri").alias("image_url"),
                    url_hash(F.col("__img.uri")).alias("image_hash"), n.cast("long").alias("n_detections")))


def crawl_quarantine(crawl: DataFrame, url_col: str = "url") -> DataFrame:
    """Crawl rows that cannot be flattened, repeats kept: ``product_url, crawled_at, reason``.

    Reasons, first that applies: null_url, null_images, bad_json, not_a_list.
    """
    reason = F.when(F.col(url_col).isNull(), F.lit("null_url")).otherwise(json_failure("images"))
    return (crawl.select(F.col(url_col).alias("product_url"), "crawled_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def agrees(category: str = "category", product_category: str = "product_category"):
    """True when the detected category equals the product's exactly; a null on either side disagrees."""
    return F.coalesce(F.col(category) == F.col(product_category), F.lit(False))


def split_by_agreement(boxes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(agreeing, disagreeing) boxes; every box lands on exactly one side and either may be empty."""
    flag = agrees()
    return boxes.where(flag), boxes.where(~flag)


def complete_boxes(boxes: DataFrame) -> DataFrame:
    """Boxes with all four coordinates present."""
    cond = F.lit(True)
    for c in COORDINATES:
        cond = cond & F.col(c).isNotNull()
    return boxes.where(cond)


def round_boxes(boxes: DataFrame) -> DataFrame:
    """Replace x, y, width, height with BIGINT x, y, w, h, rounded half to even and not clipped."""
    return (boxes.withColumn("x", round_half_even("x")).withColumn("y", round_half_even("y"))
            .withColumn("w", round_half_even("width")).withColumn("h", round_half_even("height"))
            .drop("width", "height"))


def add_provenance(df: DataFrame, source: str = DEFAULT_SOURCE, domain: int = DEFAULT_DOMAIN,
                   attributes: str = DEFAULT_ATTRIBUTES) -> DataFrame:
    return df.withColumns({"attributes": F.lit(attributes), "source": F.lit(source),
                           "product0street1": F.lit(domain).cast("long")})


def product_box_counts(boxes: DataFrame, min_boxes: int = 2) -> DataFrame:
    """Products with at least ``min_boxes`` boxes: ``product_hash, n_boxes, n_images`` (distinct image URLs)."""
    return (boxes.groupBy("product_hash")
            .agg(F.count(F.lit(1)).alias("n_boxes"), F.count_distinct("image_url").alias("n_images"))
            .where(F.col("n_boxes") >= min_boxes))


def shuffled_ids(keys: DataFrame, key: str = "product_hash", seed: int = 42, id_col: str = "product_idx",
                 bucket_digits: int = ID_BUCKET_DIGITS) -> DataFrame:
    """Map the distinct keys one-to-one onto 0..N-1 in the order of md5('<seed>:' + key), then key.

    The same on every run and any partitioning. A global ``row_number`` would sort every key in one task, so keys
    are bucketed by the first hex digits of their hash: ranks are taken within buckets (parallel), and each
    bucket's offset comes from a table of at most 16^digits bucket counts.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))
    hashed = (keys.select(key).distinct()
              .select(key, h.alias("__h"))
              .withColumn("__bucket", F.substring("__h", 1, bucket_digits)))
    ranked = hashed.withColumn(
        "__rank", F.row_number().over(Window.partitionBy("__bucket").orderBy("__h", key)) - 1)
    sizes = hashed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__bucket",
        (F.sum("__size").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    return (ranked.join(F.broadcast(offsets), "__bucket")
            .select(key, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__rank")).cast("long").alias(id_col)))


def usable_boxes(boxes: DataFrame, stored_stems: DataFrame) -> DataFrame:
    """Agreeing, complete boxes on stored images; ``stored_stems`` has one column ``image_hash``."""
    return complete_boxes(boxes.join(stored_stems, "image_hash", "left_semi")).where(agrees())


def multi_box_rows(kept: DataFrame, min_boxes: int = 2) -> DataFrame:
    """The boxes of products with at least ``min_boxes`` of them; hot products are split off to a broadcast."""
    return attach_key_stats(kept, product_box_counts(kept, min_boxes).select("product_hash", "n_boxes"), "product_hash",
                            "n_boxes")


def detection_set(boxes: DataFrame, stored_stems: DataFrame, seed: int = 42, min_boxes: int = 2) -> DataFrame:
    """Agreeing, complete, rounded boxes on stored images of products with at least ``min_boxes`` such boxes."""
    return numbered_boxes(usable_boxes(boxes, stored_stems), seed, min_boxes)


def numbered_boxes(kept: DataFrame, seed: int = 42, min_boxes: int = 2) -> DataFrame:
    """The detection set of ``usable_boxes``, which are read several times: save them first if they are costly.

    Product counts and shuffled ids are computed once per product and joined back with hot products split off to a
    broadcast.
    """
    products = product_box_counts(kept, min_boxes).select("product_hash", "n_boxes")
    stats = products.join(shuffled_ids(products, "product_hash", seed), "product_hash")
    rows = attach_key_stats(kept, stats, "product_hash", "n_boxes")
    return (add_provenance(round_boxes(rows).withColumnRenamed("image_hash", "orig_name"))
            .select("product_hash", "product_category", "image_url", "category", "x", "y", "w", "h",
                    "orig_name", "attributes", "source", "product0street1", "product_idx"))


def fetch_candidates(boxes: DataFrame, min_boxes: int = 2) -> DataFrame:
    """Distinct image URLs worth fetching: complete agreeing boxes of products with ``min_boxes`` such boxes."""
    return multi_box_rows(complete_boxes(boxes).where(agrees()), min_boxes).select("image_url").distinct()


def latest_products(crawl: DataFrame, url_col: str = "url") -> DataFrame:
    """One row per product (md5 of the URL) holding its latest crawl, with crawl count and first crawl time.

    Ties on the crawl time go to the largest ``images`` text, then the largest category (nulls lose). The result
    is an associative, commutative merge, so batches can be applied in any order (see ``merge_latest``).
    """
    return merge_latest(None, crawl, url_col)


def _latest_state(crawl: DataFrame, url_col: str) -> DataFrame:
    return crawl.where(F.col(url_col).isNotNull()).select(
        url_hash(url_col).alias("product_hash"),
        F.col(url_col).alias("product_url"), "category", "images", "crawled_at",
        F.col("crawled_at").alias("first_crawled_at"), F.lit(1).cast("long").alias("n_crawls"))


def merge_latest(table: DataFrame | None, batch: DataFrame, url_col: str = "url") -> DataFrame:
    """Merge a crawl batch into a product table of the ``latest_products`` shape; newer crawls win."""
    state = _latest_state(batch, url_col)
    if table is not None:
        state = table.select(*state.columns).unionByName(state)
    return merge_states(state)


def merge_states(*tables: DataFrame) -> DataFrame:
    """Combine product tables of the ``latest_products`` shape (or single-crawl states) into one: the latest
    crawl per product, the earliest first crawl and summed crawl counts. Associative and commutative."""
    state = tables[0]
    for other in tables[1:]:
        state = state.unionByName(other.select(*state.columns))
    order = F.struct("crawled_at", "images", "category")
    value = F.struct("product_url", "category", "images", "crawled_at")
    return (state.groupBy("product_hash")
            .agg(F.max_by(value, order).alias("__v"), F.min("first_crawled_at").alias("first_crawled_at"),
                 F.sum("n_crawls").alias("n_crawls"))
            .select("product_hash", "__v.product_url", "__v.category", "__v.images", "__v.crawled_at",
                    "first_crawled_at", "n_crawls"))


def crawl_history(crawl: DataFrame, url_col: str = "url") -> DataFrame:
    """Per product: rows, distinct (category, images, crawled_at) triples with null equal to null, distinct
    non-null categories, and whole days between the first and last crawl. Image lists are compared by digest, so that
    the texts are not shuffled."""
    micros = F.unix_micros("crawled_at")
    return (crawl.where(F.col(url_col).isNotNull())
            .groupBy(url_hash(url_col).alias("product_hash"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct("category", F.sha2("images", 256), "crawled_at")).alias("n_distinct_rows"),
                 F.count_distinct("category").alias("n_categories"),
                 F.floor((F.max(micros) - F.min(micros)) / F.lit(86_400_000_000)).cast("long").alias("span_days")))


def category_detection_stats(boxes: DataFrame) -> DataFrame:
    """Per product category (null as a group): products, boxes, exact agreements, case-only disagreements,
    boxes without a category, and the agreement rate."""
    case_only = (F.col("category") != F.col("product_category")) & \
        (F.lower("category") == F.lower("product_category"))
    return (boxes.groupBy("product_category")
            .agg(F.count_distinct("product_hash").alias("n_products"),
                 F.count(F.lit(1)).alias("n_boxes"),
                 F.count_if(agrees()).alias("n_agree"),
                 F.count_if(F.coalesce(case_only, F.lit(False))).alias("n_case_only"),
                 F.count_if(F.col("category").isNull()).alias("n_null_category"))
            .withColumn("agree_rate", F.col("n_agree") / F.col("n_boxes")))
