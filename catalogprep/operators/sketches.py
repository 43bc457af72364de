"""Approximate answers in one pass with bounded memory: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog sketches and quantiles its approximate percentile; both are mergeable
aggregates, so partial results combine map-side. Heavy hitters use mergeable Misra-Gries summaries (Agarwal et
al., "Mergeable Summaries", PODS 2012): each task keeps at most ``counters`` candidates and the summaries merge by
adding counts. A summary's count is at most the true count and at least the true count minus n / (counters + 1).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# HyperLogLog register count as a power of two: 2^16 registers give a relative standard error near 0.4%.
HLL_LG_K = 16
# Relative rank error of the approximate percentiles: 1 / accuracy.
PERCENTILE_ACCURACY = 10_000
# Candidates kept per task by the heavy-hitter summary: the count error is at most n / (counters + 1).
MG_COUNTERS = 4_000

SUMMARY_SCHEMA = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("is_total", T.BooleanType()),
])


def approx_distinct(df: DataFrame, group: str, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per group: exact ``n_rows`` and ``est_distinct`` (a HyperLogLog estimate of distinct non-null values)."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).cast("double").alias("est_distinct"))


def approx_quantiles(df: DataFrame, group: str, columns: list[str], quantiles: list[float],
                     accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per group: exact ``n_rows`` and, for each column and quantile q, ``<column>_p<100q>``: a value of the
    group whose rank is within n / accuracy of q * n."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        qs = F.percentile_approx(F.col(c), quantiles, accuracy)
        aggs += [qs.getItem(i).cast("double").alias(f"{c}_p{round(q * 100)}") for i, q in enumerate(quantiles)]
    return df.groupBy(group).agg(*aggs)


def _misra_gries(counters: int):
    def summarise(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            items = pdf["item"].dropna()
            total += len(items)
            summary = summary.add(items.value_counts(), fill_value=0)
            if len(summary) > counters:
                floor = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > floor] - floor
        out = pd.DataFrame({"item": summary.index.astype(str), "count": summary.astype("int64").values,
                            "is_total": False})
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [total], "is_total": [True]})])
    return summarise


def heavy_hitter_summaries(df: DataFrame, value: str, counters: int = MG_COUNTERS) -> DataFrame:
    """One pass over ``value``: each task emits at most ``counters`` (item, count) candidates plus one row
    holding its number of non-null values (``is_total``)."""
    return df.select(F.col(value).cast("string").alias("item")).mapInPandas(_misra_gries(counters), SUMMARY_SCHEMA)


def heavy_hitters(summaries: DataFrame, min_share: float, counters: int = MG_COUNTERS) -> DataFrame:
    """Items whose merged count reaches ``min_share`` of all values: ``item, est_count``.

    ``summaries`` are the rows of ``heavy_hitter_summaries`` (usually written once and read back). The merged
    count under-estimates by at most n / (counters + 1); half that bound is added back so the reported estimate
    is within n / (2 * (counters + 1)) of the truth.
    """
    n = summaries.where("is_total").agg(F.sum("count")).scalar()
    slack = n / F.lit(2.0 * (counters + 1))
    merged = summaries.where(~F.col("is_total")).groupBy("item").agg(F.sum("count").alias("__count"))
    return (merged.select("item", F.round(F.col("__count") + slack).cast("long").alias("est_count"))
            .where(F.col("est_count") >= F.lit(min_share) * n))
