"""Category taxonomy: leaf flags, training categories, catalog labelling and tree checks.

A taxonomy node carries its whole ancestry as a comma-separated path (``,root,dept,category,...,node,``), so no
recursion is needed: every question about the tree is a join between nodes and the tokens of their paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogprep.functions.paths import CATEGORY_POSITION, NODE_POSITION, path_depth, path_token, path_tokens
from catalogprep.operators.joins import broadcast_if_small


def path_token_pairs(taxonomy: DataFrame) -> DataFrame:
    """(owner, token) for every token of every node's path, empty tokens included."""
    return taxonomy.select(F.col("node_id").alias("owner"), F.explode(path_tokens("path")).alias("token"))


def flag_leaves(taxonomy: DataFrame) -> DataFrame:
    """Add ``is_leaf``: true when the node's id equals no token of any other node's path.

    Matching is on whole tokens, exact and case-sensitive; a node's own path does not count against it.
    """
    referenced = (path_token_pairs(taxonomy).where(F.col("token") != F.col("owner"))
                  .select(F.col("token").alias("node_id")).distinct()
                  .withColumn("__referenced", F.lit(True)))
    return (taxonomy.join(referenced, "node_id", "left")
            .withColumn("is_leaf", F.col("__referenced").isNull())
            .drop("__referenced"))


def leaf_flags(taxonomy: DataFrame) -> DataFrame:
    """One row per node: ``node_id, is_leaf, depth`` (non-empty tokens of its own path)."""
    return flag_leaves(taxonomy).select("node_id", "is_leaf", path_depth("path").cast("long").alias("depth"))


def flag_leaves_substring(taxonomy: DataFrame) -> DataFrame:
    """Leaf flags under the legacy rule: a node is not a leaf when its id occurs inside any token of another
    node's path, not only as a whole token.

    Written as an equi-join rather than a theta join: every token is cut into its substrings of each id length
    present, and those are matched against the ids. Empty tokens contain nothing.
    """
    # The distinct id lengths (a handful of values) as a scalar subquery, exploded per token: no join needed.
    lengths = taxonomy.where(F.length("node_id") > 0).agg(F.collect_set(F.length("node_id"))).scalar()
    tokens = (path_token_pairs(taxonomy).where(F.col("token") != "").distinct()
              .withColumn("n", F.length("token")))
    pieces = (tokens.select("owner", "token", "n", F.explode(lengths).alias("k"))
              .where(F.col("k") <= F.col("n"))
              .select("owner", F.explode(F.sequence(F.lit(1), F.col("n") - F.col("k") + 1)).alias("start"),
                      "token", "k")
              .select("owner", F.substring(F.col("token"), F.col("start"), F.col("k")).alias("node_id")))
    hidden = pieces.where(F.col("node_id") != F.col("owner")).select("node_id").distinct() \
        .withColumn("__hidden", F.lit(True))
    return (taxonomy.join(hidden, "node_id", "left")
            .select("node_id", F.col("__hidden").isNull().alias("is_leaf")))


def leaf_categories(taxonomy: DataFrame, level_pos: int = CATEGORY_POSITION) -> DataFrame:
    """One row per leaf: ``node_id, category_id, category``.

    ``category_id`` is token ``level_pos`` of the leaf's own path (null when missing or empty); ``category`` is
    the name, exactly as stored, of the node with that id (null when no such node). Equal names merge.
    """
    flagged = flag_leaves(taxonomy)
    token = path_token("path", level_pos)
    leaves = flagged.where("is_leaf").select(
        "node_id", F.when(token != "", token).alias("category_id"))
    names = taxonomy.select(F.col("node_id").alias("category_id"), F.col("name").alias("category"))
    return leaves.join(names, "category_id", "left").select("node_id", "category_id", "category")


def catalog_node(catalog: DataFrame, node_pos: int = NODE_POSITION) -> DataFrame:
    """Add ``__node``: the taxonomy node a catalog row is filed under (null for short paths)."""
    return catalog.withColumn("__node", path_token("path", node_pos))


def keep_leaf_rows(catalog: DataFrame, taxonomy: DataFrame, node_pos: int = NODE_POSITION) -> DataFrame:
    """Catalog rows filed directly under a leaf, all columns unchanged; repeated rows stay repeated."""
    leaves = broadcast_if_small(flag_leaves(taxonomy).where("is_leaf").select(F.col("node_id").alias("__node")))
    return catalog_node(catalog, node_pos).join(leaves, "__node", "left_semi").drop("__node")


def node_lookup(taxonomy: DataFrame, level_pos: int = CATEGORY_POSITION) -> DataFrame:
    """One row per node: ``__node, is_leaf, category`` (category only for leaves, null when unresolved).

    Everything the labelling needs from the taxonomy, in one table the size of the taxonomy, so a job can
    compute, size-check and cache it once and join it by broadcast as often as it needs.
    """
    flags = flag_leaves(taxonomy).select(F.col("node_id").alias("__node"), "is_leaf")
    cats = leaf_categories(taxonomy, level_pos).select(F.col("node_id").alias("__node"), "category")
    return flags.join(cats, "__node", "left")


def label_with(catalog: DataFrame, lookup: DataFrame, node_pos: int = NODE_POSITION) -> DataFrame:
    """Label catalog rows from a ``node_lookup`` table (joined by broadcast after a size check)."""
    resolved = broadcast_if_small(lookup.where(F.col("is_leaf") & F.col("category").isNotNull())
                                  .select("__node", "category"))
    rows = catalog.drop("category") if "category" in catalog.columns else catalog
    return catalog_node(rows, node_pos).join(resolved, "__node", "inner").drop("__node")


def label_rows(catalog: DataFrame, taxonomy: DataFrame, node_pos: int = NODE_POSITION,
               level_pos: int = CATEGORY_POSITION) -> DataFrame:
    """Catalog rows under a leaf with a resolved training category: all catalog columns plus ``category``.

    The lookup is a broadcast hash join against a table the size of the taxonomy (checked before broadcasting),
    so the catalog is never shuffled here. A ``category`` column already on the catalog is replaced.
    """
    return label_with(catalog, node_lookup(taxonomy, level_pos), node_pos)


def quarantine_with(catalog: DataFrame, lookup: DataFrame, node_pos: int = NODE_POSITION) -> DataFrame:
    """Catalog rows the labelling drops, from a ``node_lookup`` table: ``row_id, node_id, reason``."""
    node = path_token("path", node_pos)
    rows = catalog.select("row_id", "path", F.when(node != "", node).alias("__node"))
    reason = (F.when(F.col("path").isNull(), "null_path")
              .when(F.col("__node").isNull(), "short_path")
              .when(F.col("is_leaf").isNull(), "unknown_node")
              .when(~F.col("is_leaf"), "not_leaf")
              .when(F.col("category").isNull(), "no_category"))
    return (rows.join(broadcast_if_small(lookup), "__node", "left")
            .select("row_id", F.col("__node").alias("node_id"), reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .withColumn("node_id", F.when(F.col("reason").isin("null_path", "short_path"), None)
                        .otherwise(F.col("node_id"))))


def catalog_quarantine(catalog: DataFrame, taxonomy: DataFrame, node_pos: int = NODE_POSITION,
                       level_pos: int = CATEGORY_POSITION) -> DataFrame:
    """Catalog rows the labelling drops: ``row_id, node_id, reason``, with the first reason that applies.

    Reasons, in order: null_path, short_path, unknown_node, not_leaf, no_category.
    """
    return quarantine_with(catalog, node_lookup(taxonomy, level_pos), node_pos)


def validate_taxonomy(taxonomy: DataFrame, level_pos: int = CATEGORY_POSITION) -> DataFrame:
    """Problems of the tree: ``node_id, problem, ancestor_id``; nodes without problems do not appear.

    not_self_terminated: the last non-empty path token is not the node's id. unknown_ancestor: once per
    non-empty token that is no node id. no_category_level: token ``level_pos`` missing or empty.
    blank_name: the name is empty after trimming.
    """
    tokens = path_tokens("path")
    non_empty = F.filter(tokens, lambda t: t != F.lit(""))
    last = F.try_element_at(non_empty, F.lit(-1))
    cat_token = path_token("path", level_pos)
    simple = taxonomy.select(
        "node_id",
        F.explode(F.array(
            F.when(last.isNull() | (last != F.col("node_id")), F.lit("not_self_terminated")),
            F.when(cat_token.isNull() | (cat_token == ""), F.lit("no_category_level")),
            F.when(F.col("name").rlike(r"^\s*$"), F.lit("blank_name")),
        )).alias("problem"),
    ).where(F.col("problem").isNotNull()).withColumn("ancestor_id", F.lit(None).cast("string"))
    known = taxonomy.select(F.col("node_id").alias("token"))
    unknown = (path_token_pairs(taxonomy).where(F.col("token") != "").distinct()
               .join(broadcast_if_small(known), "token", "left_anti")
               .select(F.col("owner").alias("node_id"), F.lit("unknown_ancestor").alias("problem"),
                       F.col("token").alias("ancestor_id")))
    return simple.unionByName(unknown)


def roll_up(catalog: DataFrame, taxonomy: DataFrame, node_pos: int = NODE_POSITION) -> DataFrame:
    """Per node, what the catalog files at or below it: ``node_id, name, n_rows, n_filed, n_products, n_images``.

    A row belongs to every known node that its path names, once each; ``n_filed`` counts rows filed directly on the node.
    Products and images are distinct, so one found under several children counts once in their parent.
    """
    nodes = broadcast_if_small(taxonomy.select("node_id"))
    rows = catalog.select("product_hash", "image_hash", path_token("path", node_pos).alias("filed"),
                          F.explode(F.array_distinct(path_tokens("path"))).alias("node_id")).join(nodes, "node_id")
    figures = {"n_rows": F.count(F.lit(1)), "n_filed": F.count_if(F.col("filed") == F.col("node_id")),
               "n_products": F.count_distinct("product_hash"), "n_images": F.count_distinct("image_hash")}
    counts = rows.groupBy("node_id").agg(*[figure.alias(name) for name, figure in figures.items()])
    return taxonomy.select("node_id", "name").join(counts, "node_id", "left").fillna(0, list(figures))
