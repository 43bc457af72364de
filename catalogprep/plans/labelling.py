"""Labelling job: which catalog rows can safely be trained on, and with what label.

A catalog row is kept when its product is filed directly under a taxonomy leaf; its label is the name of the
leaf's ancestor at path position three. Rows whose image occurs more than once among labelled rows are set aside
as duplicates (every copy), because a repeated image may carry conflicting labels; the rest form the training set.

Plan shape: the taxonomy is a small, fixed lookup joined by broadcast (size checked), so the catalog is scanned
once and shuffled once, on ``image_hash``, for the repetition count. The placeholder image that fills a large
share of rows is joined map-side (see ``attach_key_stats``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.operators import duplicates, taxonomy as tx
from catalogprep.session import new_run_dir
from catalogprep.sources import sinks
from catalogprep.sources.tables import CATALOG, TAXONOMY, read_table

CATALOG_COLUMNS = ["row_id", "product_hash", "image_hash", "path", "title", "crawled_at"]
LABELLED_COLUMNS = CATALOG_COLUMNS + ["category"]


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The taxonomy and catalog tables of a data folder."""
    return read_table(spark, data_dir, TAXONOMY), read_table(spark, data_dir, CATALOG)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows filed under a taxonomy leaf, with the leaf's training category."""
    taxonomy, catalog = load(spark, data_dir)
    return tx.label_rows(catalog, taxonomy)


def spark_read(df: DataFrame, path: str) -> DataFrame:
    """Read a Parquet table with the session of ``df``."""
    return df.sparkSession.read.parquet(path)


def build_training_set(taxonomy: DataFrame, catalog: DataFrame, out_dir: str, strict: bool = False,
                       columns: list[str] = LABELLED_COLUMNS) -> dict:
    """Run the labelling job and write its outputs under ``out_dir``.

    Writes ``leaves`` (one leaf id per line), ``split`` (labelled rows partitioned by side: ``side=train`` and
    ``side=duplicate``, one pass for both), ``quarantine`` (dropped rows with their reason) and
    ``drop_counts``. Returns the output paths. With ``strict``, any dropped row fails the run after the
    quarantine is written, naming the reasons found. The split keeps the ``columns`` named.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("leaves", "split", "quarantine", "drop_counts")}
    # The taxonomy lookup is small and fixed, and every output below needs it: compute and cache it once.
    lookup = tx.node_lookup(taxonomy).cache()
    leaves = lookup.where("is_leaf").select(F.col("__node").alias("node_id"))
    sinks.write_lines(leaves, "node_id", paths["leaves"], order_by=["node_id"])

    labelled = tx.label_with(catalog, lookup)
    split = duplicates.split_by_repetition(labelled, "image_hash")
    sinks.write_table(split.select(*columns, "n_rows", "side"), paths["split"], partition_by=["side"])

    quarantine = tx.quarantine_with(catalog, lookup)
    sinks.write_table(quarantine, paths["quarantine"])
    counts = spark_read(catalog, paths["quarantine"]).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
    sinks.write_table(counts.coalesce(1), paths["drop_counts"])
    lookup.unpersist()
    if strict:
        found = {r.reason: r.n_rows for r in spark_read(catalog, paths["drop_counts"]).collect()}
        if found:
            raise ValueError(f"catalog rows could not be labelled: {found}; see {paths['quarantine']}")
    paths["train"] = f"{paths['split']}/side=train"
    paths["duplicates"] = f"{paths['split']}/side=duplicate"
    return paths


# ---------------------------------------------------------------------------------------------------------------
# Entry points of (spark, data_dir).

def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole labelling job and return the training rows it wrote."""
    taxonomy, catalog = load(spark, data_dir)
    paths = build_training_set(taxonomy, catalog, new_run_dir(spark, "training-set"))
    return spark.read.parquet(paths["train"]).select(*LABELLED_COLUMNS)


def taxonomy_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every taxonomy node with its leaf flag (whole-token rule) and path depth."""
    return tx.leaf_flags(read_table(spark, data_dir, TAXONOMY))


def taxonomy_leaves_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every taxonomy node with its leaf flag under the legacy substring rule."""
    return tx.flag_leaves_substring(read_table(spark, data_dir, TAXONOMY))


def leaf_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each taxonomy leaf with the id and name of its ancestor at path position three."""
    return tx.leaf_categories(read_table(spark, data_dir, TAXONOMY))


def leaf_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows filed directly under a taxonomy leaf, unchanged."""
    taxonomy, catalog = load(spark, data_dir)
    return tx.keep_leaf_rows(catalog, taxonomy).select(*CATALOG_COLUMNS)


def labelled_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf-filed catalog rows with a resolved training category."""
    return labelled_rows(spark, data_dir).select(*LABELLED_COLUMNS)


def duplicate_image_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled row, all copies, whose image occurs more than once, with that count."""
    return (duplicates.duplicate_rows(labelled_rows(spark, data_dir), "image_hash")
            .select("row_id", "product_hash", "image_hash", "path", "category", "n_rows"))


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows the labelling drops, with the first reason each fails."""
    taxonomy, catalog = load(spark, data_dir)
    return tx.catalog_quarantine(catalog, taxonomy)


def catalog_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows the labelling drops, counted per reason: the summary written beside the training set."""
    return catalog_quarantine(spark, data_dir).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def taxonomy_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxonomy nodes whose path or name is inconsistent with the node table, one row per problem."""
    return tx.validate_taxonomy(read_table(spark, data_dir, TAXONOMY))


def category_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training category: labelled, training and duplicate rows, and distinct products among training rows."""
    split = duplicates.split_by_repetition(labelled_rows(spark, data_dir), "image_hash")
    train = F.col("side") == "train"
    return split.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count_if(train).alias("n_train"),
        F.count_if(~train).alias("n_duplicate"),
        F.count_distinct(F.when(train, F.col("product_hash"))).alias("n_products"),
    )


def taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows, products and images at or below every taxonomy node: shows which level could supply the training
    categories."""
    taxonomy, catalog = load(spark, data_dir)
    return tx.roll_up(catalog, taxonomy)


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, used by the tests to check the jobs above.

LABELLED_CTES_SQL = """
WITH tok AS (
  SELECT node_id AS owner, unnest(string_split(path, ',')) AS token FROM taxonomy_nodes
), referenced AS (
  SELECT DISTINCT token FROM tok WHERE token <> owner
), flagged AS (
  SELECT t.node_id, t.name, t.path, r.token IS NULL AS is_leaf
  FROM taxonomy_nodes t LEFT JOIN referenced r ON r.token = t.node_id
), leaf_named AS (
  SELECT l.node_id, l.category_id, c.name AS category
  FROM (SELECT node_id, NULLIF(string_split(path, ',')[4], '') AS category_id FROM flagged WHERE is_leaf) l
  LEFT JOIN taxonomy_nodes c ON c.node_id = l.category_id
), labelled AS (
  SELECT c.row_id, c.product_hash, c.image_hash, c.path, c.title, c.crawled_at, l.category
  FROM catalog_images c JOIN leaf_named l ON l.node_id = string_split(c.path, ',')[-2]
  WHERE l.category IS NOT NULL
), counts AS (
  SELECT image_hash, count(*) AS n_rows FROM labelled GROUP BY image_hash
), split AS (
  SELECT l.*, k.n_rows FROM labelled l JOIN counts k ON l.image_hash IS NOT DISTINCT FROM k.image_hash
)
"""

TRAINING_ROWS_SQL = LABELLED_CTES_SQL + """
SELECT row_id, product_hash, image_hash, path, title, crawled_at, category FROM split WHERE n_rows = 1
"""

DUPLICATE_IMAGE_ROWS_SQL = LABELLED_CTES_SQL + """
SELECT row_id, product_hash, image_hash, path, category, n_rows FROM split WHERE n_rows >= 2
"""

LABELLED_CATALOG_SQL = LABELLED_CTES_SQL + """
SELECT row_id, product_hash, image_hash, path, title, crawled_at, category FROM labelled
"""

LEAF_CATALOG_ROWS_SQL = LABELLED_CTES_SQL + """
SELECT c.row_id, c.product_hash, c.image_hash, c.path, c.title, c.crawled_at FROM catalog_images c
WHERE string_split(c.path, ',')[-2] IN (SELECT node_id FROM flagged WHERE is_leaf)
"""

TAXONOMY_LEAVES_SQL = LABELLED_CTES_SQL + """
SELECT node_id, is_leaf, CAST(len(list_filter(string_split(path, ','), lambda x: x <> '')) AS BIGINT) AS depth
FROM flagged
"""

TAXONOMY_LEAVES_SUBSTRING_SQL = LABELLED_CTES_SQL + """
SELECT t.node_id,
       NOT EXISTS (SELECT 1 FROM tok WHERE tok.owner <> t.node_id AND tok.token <> ''
                   AND contains(tok.token, t.node_id)) AS is_leaf
FROM taxonomy_nodes t
"""

LEAF_CATEGORIES_SQL = LABELLED_CTES_SQL + """
SELECT node_id, category_id, category FROM leaf_named
"""

CATALOG_QUARANTINE_SQL = LABELLED_CTES_SQL + """
SELECT row_id, CASE WHEN reason IN ('null_path', 'short_path') THEN NULL ELSE node END AS node_id, reason
FROM (
  SELECT c.row_id, NULLIF(string_split(c.path, ',')[-2], '') AS node,
         CASE WHEN c.path IS NULL THEN 'null_path'
              WHEN NULLIF(string_split(c.path, ',')[-2], '') IS NULL THEN 'short_path'
              WHEN f.node_id IS NULL THEN 'unknown_node'
              WHEN NOT f.is_leaf THEN 'not_leaf'
              WHEN ln.category IS NULL THEN 'no_category' END AS reason
  FROM catalog_images c
  LEFT JOIN flagged f ON f.node_id = NULLIF(string_split(c.path, ',')[-2], '')
  LEFT JOIN leaf_named ln ON ln.node_id = f.node_id
) q WHERE reason IS NOT NULL
"""

TAXONOMY_VALIDATION_SQL = LABELLED_CTES_SQL + """
SELECT node_id, 'not_self_terminated' AS problem, CAST(NULL AS VARCHAR) AS ancestor_id FROM taxonomy_nodes
WHERE list_filter(string_split(path, ','), lambda x: x <> '')[-1] IS DISTINCT FROM node_id
UNION ALL
SELECT node_id, 'no_category_level', NULL FROM taxonomy_nodes WHERE coalesce(string_split(path, ',')[4], '') = ''
UNION ALL
SELECT node_id, 'blank_name', NULL FROM taxonomy_nodes WHERE regexp_matches(name, '^\\s*$')
UNION ALL
SELECT DISTINCT owner, 'unknown_ancestor', token FROM tok
WHERE token <> '' AND token NOT IN (SELECT node_id FROM taxonomy_nodes)
"""

CATEGORY_BALANCE_SQL = LABELLED_CTES_SQL + """
SELECT category, count(*) AS n_labelled,
       count(*) FILTER (WHERE n_rows = 1) AS n_train,
       count(*) FILTER (WHERE n_rows >= 2) AS n_duplicate,
       count(DISTINCT CASE WHEN n_rows = 1 THEN product_hash END) AS n_products
FROM split GROUP BY category
"""

CATALOG_DROP_COUNTS_SQL = "SELECT reason, count(*) AS n_rows FROM (" + CATALOG_QUARANTINE_SQL + ") q GROUP BY reason"

TAXONOMY_ROLLUP_SQL = """
WITH named AS (
  SELECT product_hash, image_hash, string_split(path, ',')[-2] AS filed,
         unnest(list_distinct(string_split(path, ','))) AS node_id
  FROM catalog_images
)
SELECT t.node_id, t.name, count(n.node_id) AS n_rows, count(*) FILTER (WHERE n.filed = t.node_id) AS n_filed,
       count(DISTINCT n.product_hash) AS n_products, count(DISTINCT n.image_hash) AS n_images
FROM taxonomy_nodes t LEFT JOIN named n ON n.node_id = t.node_id GROUP BY t.node_id, t.name
"""
