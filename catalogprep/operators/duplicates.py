"""Repeated keys: split rows into keys seen once and keys seen more than once.

Null keys form one group, as if null equalled null. Counts are computed with a partial (map-side) aggregate and
joined back with ``attach_key_stats``, so a placeholder key holding a large share of rows stays balanced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogprep.operators.joins import attach_key_stats

COUNT_COL = "n_rows"


def key_counts(df: DataFrame, key: str, count_col: str = COUNT_COL) -> DataFrame:
    """Rows per key, null as one key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def with_key_counts(df: DataFrame, key: str, count_col: str = COUNT_COL) -> DataFrame:
    """Every row with the number of rows sharing its key."""
    return attach_key_stats(df, key_counts(df, key, count_col), key, count_col)


def duplicate_rows(df: DataFrame, key: str = "image_hash", count_col: str = COUNT_COL) -> DataFrame:
    """All rows, every copy, of keys that occur two or more times, with the key's row count."""
    counts = key_counts(df, key, count_col).where(F.col(count_col) >= 2)
    return attach_key_stats(df, counts, key, count_col)


def unique_rows(df: DataFrame, key: str = "image_hash") -> DataFrame:
    """Rows of keys seen exactly once; no copy of a repeated key survives (unlike ``dropDuplicates``).

    Keys seen once have one row each, so this join is balanced whatever the skew of repeated keys.
    """
    singles = key_counts(df, key).where(F.col(COUNT_COL) == 1).select(key)
    return df.join(singles, df[key].eqNullSafe(singles[key]), "left_semi")


def split_by_repetition(df: DataFrame, key: str = "image_hash", count_col: str = COUNT_COL,
                        side_col: str = "side") -> DataFrame:
    """Every row with its key count and ``side``: 'train' for keys seen once, 'duplicate' otherwise."""
    return (with_key_counts(df, key, count_col)
            .withColumn(side_col, F.when(F.col(count_col) == 1, "train").otherwise("duplicate")))
