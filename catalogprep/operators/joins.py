"""Join helpers that keep broadcasts bounded and hot keys out of single tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join may broadcast after checking it. Lookup tables derived from the taxonomy
# stay far below it; anything larger is joined with a shuffle instead.
BROADCAST_MAX_ROWS = 200_000
# Number of heaviest keys joined map-side by ``attach_key_stats``. Every other key then holds at most
# 1 / HOT_KEYS of the rows, so the remaining shuffle join cannot be dominated by one key.
HOT_KEYS = 1024

# Bits per key of a key filter, about, and the most 64-bit cells that one may have (16 bytes each when broadcast).
FILTER_BITS = 32
FILTER_MAX_CELLS = 4_000_000

_KEY = "__join_key"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a bounded count proves it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when the side turns out to be large;
    a large side is returned unmarked and joined with a shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on one key where null equals null (null keys form one group)."""
    r = right.withColumnRenamed(key, _KEY)
    joined = left.join(r, left[key].eqNullSafe(r[_KEY]), how)
    return joined.drop(_KEY) if how not in ("left_semi", "left_anti", "semi", "anti") else joined


def attach_key_stats(rows: DataFrame, stats: DataFrame, key: str, weight: str,
                     hot_keys: int = HOT_KEYS) -> DataFrame:
    """Inner-join per-key statistics (one row per key) onto rows, null keys matching null.

    The ``hot_keys`` keys with the largest ``weight`` (their row count) are joined from a broadcast of at most
    ``hot_keys`` rows, so a placeholder key holding a third of all rows never lands in one task. Remaining keys
    each hold at most as many rows as the lightest hot key and go through an ordinary shuffle join.
    """
    hot = stats.orderBy(F.col(weight).desc(), F.col(key).asc_nulls_first()).limit(hot_keys)
    hot_rows = null_safe_join(rows, F.broadcast(hot), key, "inner")
    cold = null_safe_join(rows, F.broadcast(hot.select(key)), key, "left_anti")
    cold_rows = null_safe_join(cold, stats, key, "inner")
    return hot_rows.unionByName(cold_rows)


def _in_filter(rows: DataFrame, key: str, cells: DataFrame, slots: int) -> DataFrame:
    """Rows whose key hits a set bit; a broadcast join with the filter's cells, where the rows are."""
    slot = F.pmod(F.xxhash64(key), F.lit(slots))
    bit = F.call_function("shiftright", "__bits", (slot % 64).cast("int")).bitwiseAND(F.lit(1))
    return rows.join(F.broadcast(cells), (F.floor(slot / 64) == F.col("__cell")) & (bit == 1), "left_semi")


def keep_keys(rows: DataFrame, key: str, wanted: DataFrame, present: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``wanted``, for wide rows that should not be shuffled, such as file contents.

    ``present`` lists the keys of ``rows`` (one cheap column). Few wanted keys are broadcast. For more, rows are filtered
    where they are read by a bitmap of key hashes. Which other keys the bitmap lets through is found on keys alone, and
    these few are broadcast to be dropped, so the result is exact.
    """
    wanted = wanted.select(key).distinct()
    small = broadcast_if_small(wanted, max_rows)
    if small is not wanted:
        return rows.join(small, key, "left_semi")
    slots = 64 * -(-wanted.count() * FILTER_BITS // 64)
    if slots > 64 * FILTER_MAX_CELLS:
        return rows.join(wanted, key, "left_semi")
    slot = F.pmod(F.xxhash64(key), F.lit(slots))
    cells = wanted.groupBy(F.floor(slot / 64).alias("__cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))).alias("__bits"))
    others = _in_filter(present.select(key).join(wanted, key, "left_anti"), key, cells, slots).distinct()
    return _in_filter(rows, key, cells, slots).join(broadcast_if_small(others, max_rows), key, "left_anti")
