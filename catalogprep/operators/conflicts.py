"""Label conflicts on repeated images: which labels collide, in what order, and how often.

Everything here is an aggregate over the labelled rows, never a per-image scan: an image is repeated when it has
two or more labelled rows, and a conflict when those rows carry two or more distinct labels. Per-image label
lists are bounded by the label vocabulary (the taxonomy's category names), not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogprep.functions.paths import image_file_name

# Most conflicts that one task skips to reach a wanted rank, and parts of a range that are counted at a time to get there.
RANKED_ROWS = 100_000
RANGES = 4096


def image_summary(rows: DataFrame, key: str = "image_hash", label: str = "category",
                  order_col: str = "row_id") -> DataFrame:
    """Per key (null as one key): ``first_row``, ``n_rows``, ``n_values`` (distinct non-null labels)."""
    return rows.groupBy(key).agg(
        F.min(order_col).alias("first_row"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(label).alias("n_values"),
    )


def repeated_key_conflicts(rows: DataFrame, key: str = "image_hash", label: str = "category",
                           order_col: str = "row_id") -> DataFrame:
    """Repeated non-null keys: ``image_hash, first_row, n_values, is_diff`` (more than one distinct label)."""
    return (image_summary(rows.where(F.col(key).isNotNull()), key, label, order_col)
            .where(F.col("n_rows") >= 2)
            .select(key, "first_row", "n_values", (F.col("n_values") > 1).alias("is_diff")))


def distinct_repeated_images(rows: DataFrame, key: str = "image_hash", order_col: str = "row_id",
                             product: str = "product_hash") -> DataFrame:
    """Distinct repeated keys, null included: ``first_row, n_rows, n_products`` (distinct non-null products)."""
    return (image_summary(rows, key, product, order_col).where(F.col("n_rows") >= 2)
            .select(key, "first_row", "n_rows", F.col("n_values").alias("n_products")))


def label_firsts(rows: DataFrame, key: str = "image_hash", label: str = "category",
                 order_col: str = "row_id") -> DataFrame:
    """(key, label, label_row): the first row carrying each non-null label of each non-null key."""
    return (rows.where(F.col(key).isNotNull() & F.col(label).isNotNull())
            .groupBy(key, label).agg(F.min(order_col).alias("label_row")))


def conflict_labels(rows: DataFrame, key: str = "image_hash", label: str = "category",
                    order_col: str = "row_id") -> DataFrame:
    """One row per conflict and label: ``image_hash, first_row, position, label, label_row``.

    ``position`` orders an image's distinct labels by the first row carrying each; the window runs per image over
    at most one row per label, so even a placeholder image shared by every category stays small.
    """
    firsts = label_firsts(rows, key, label, order_col)
    per_key = Window.partitionBy(key)
    ordered = Window.partitionBy(key).orderBy("label_row", label)
    return (firsts
            .withColumn("__n_labels", F.count(F.lit(1)).over(per_key))
            .where(F.col("__n_labels") >= 2)
            .select(key,
                    F.min("label_row").over(per_key).alias("first_row"),
                    (F.row_number().over(ordered) - 1).cast("long").alias("position"),
                    F.col(label).alias("label"),
                    "label_row"))


def conflict_pairs(labels: DataFrame, key: str = "image_hash", drop_last: bool = False) -> DataFrame:
    """One ordered pair per conflict with exactly two labels: ``image_hash, first_row, first_label,
    second_label``. Neither label is treated as correct. ``drop_last`` leaves out the conflict with the largest
    ``first_row``, for comparison with reports that skipped it."""
    pairs = (labels.groupBy(key, "first_row")
             .agg(F.count(F.lit(1)).alias("__n"),
                  F.min_by("label", "position").alias("first_label"),
                  F.max_by("label", "position").alias("second_label"))
             .where(F.col("__n") == 2).drop("__n"))
    if drop_last:
        pairs = pairs.where(F.col("first_row") < labels.agg(F.max("first_row")).scalar())
    return pairs


def label_vocabulary(labels: DataFrame) -> DataFrame:
    """Distinct labels of all conflicts with their axis position: the order of first occurrence when conflicts
    are walked by ``first_row`` and each conflict's labels by ``position``.

    The global ordering runs over one row per distinct label, a set bounded by the taxonomy, not the data.
    """
    firsts = labels.groupBy("label").agg(F.min(F.struct("first_row", "position")).alias("__at"))
    return firsts.select("label", (F.row_number().over(Window.orderBy("__at")) - 1).cast("long")
                         .alias("axis_position"))


def confusion_matrix(pairs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Directed pair counts over vocabulary x vocabulary, zero cells included: ``first_label, second_label, n``.

    The grid is generated from axis positions (each label explodes into one cell per position) and labelled with
    an equi-join against the vocabulary, so no cross join is planned; its size is bounded by the vocabulary.
    """
    vocab = vocabulary.withColumn("__v", F.max("axis_position").over(Window.partitionBy()) + 1)
    cells = vocab.select(F.col("label").alias("first_label"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("__v") - 1)).alias("__second_pos"))
    second = vocabulary.select(F.col("label").alias("second_label"), F.col("axis_position").alias("__second_pos"))
    counts = pairs.groupBy("first_label", "second_label").agg(F.count(F.lit(1)).alias("n"))
    return (cells.join(F.broadcast(second), "__second_pos")
            .join(counts, ["first_label", "second_label"], "left")
            .select("first_label", "second_label",
                    F.when(F.col("first_label") == F.col("second_label"), F.lit(0))
                    .otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("n")))


def matrix_wide(matrix: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The matrix as one row per ``first_label`` and one column per second label, in axis order.

    The pivot values are the vocabulary itself (bounded by the taxonomy), collected once so the pivot needs no
    extra pass to discover them.
    """
    labels = [r.label for r in vocabulary.orderBy("axis_position").select("label").collect()]
    return matrix.groupBy("first_label").pivot("second_label", labels).agg(F.sum("n"))


def _start_near(rows: DataFrame, column: str, rank: int, max_rows: int) -> tuple[int | None, int]:
    """A value of the whole-number ``column`` and how many rows lie below it, at most ``max_rows`` fewer than ``rank``.

    Each pass counts rows in ``RANGES`` parts of the range that is left and goes on in the part that holds the rank.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    below = 0
    while low is not None and low < high and rank - below > max_rows:
        width = -(-(high - low + 1) // RANGES)
        part = F.call_function("div", F.col(column) - F.lit(low), F.lit(width)).alias("part")
        counts = rows.where(F.col(column).between(low, high)).groupBy(part).agg(F.count(F.lit(1)).alias("n")).collect()
        for i, n in sorted(map(tuple, counts)):
            if below + n > rank:
                low, high = low + i * width, min(high, low + (i + 1) * width - 1)
                break
            below += n
        else:
            return high + 1, below  # there are not so many rows
    return low, below


def ranked_conflicts(conflicts: DataFrame, n: int, offset: int = 0, max_rows: int = RANKED_ROWS) -> DataFrame:
    """Conflicts ``offset .. offset+n-1`` in ``first_row`` order, with a zero-based ``rank``.

    ``first_row`` values are unique, so the order is total. The first ``max_rows`` conflicts are a distributed top-k. For
    later ones, counts over ranges of ``first_row`` show where to start, so that one task never ranks more than
    ``max_rows + n`` conflicts. The input is then read several times: save it first if it is costly.
    """
    below = 0
    if offset > max_rows:
        start, below = _start_near(conflicts, "first_row", offset, max_rows)
        conflicts = conflicts.where(F.col("first_row") >= start)
    top = conflicts.orderBy("first_row").limit(offset + n - below)
    ranked = top.withColumn("rank", (F.row_number().over(Window.orderBy("first_row")) - 1 + below).cast("long"))
    return ranked.where(F.col("rank") >= offset) if offset else ranked


def review_manifest(conflicts: DataFrame, key: str = "image_hash") -> DataFrame:
    """File names of conflicting images (``<hash>.jpg``), one per conflict, with ``first_row``."""
    return conflicts.select(image_file_name(key).alias("file_name"), "first_row")
