"""Exact top-k search by inner product, with columnar branch and bound.

Candidates lie in blocks with one row per dimension. A query adds up its products a few dimensions at a time. After each
step, what the remaining dimensions can still add is at most the product of the remaining lengths of query and
candidate (Cauchy-Schwarz), so candidates that can no longer reach the k-th best lower bound are dropped and the columns
of the others are moved together. No candidate that belongs to the result is ever dropped.

Queries are dealt into blocks of bounded size too. Every block of queries meets every block of candidates. Meetings
are spread over tasks one by one, and each returns at most k candidates for each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogprep.llm.common import saved
from catalogprep.operators.joins import broadcast_if_small

K = 5
SCALE = 256
# Dimensions added up between two rounds of dropping candidates.
STEP = 16
# Vectors in a block of queries and in a block of candidates.
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
# Most tasks that meetings are spread over; with more meetings than that, a task has several, one after another.
MAX_TASKS = 20_000


def scaled(vector: str = "embedding", scale: int = SCALE) -> Column:
    """The vector's components times ``scale``, rounded down to whole numbers."""
    return F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("long"))


def is_finite(vector: str = "embedding") -> Column:
    """Whether a vector is there and none of its components is null, infinite or not a number."""
    return F.coalesce(F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))),
                      F.lit(False))


def top_candidates(query: np.ndarray, rows: np.ndarray, ids: np.ndarray, rest: np.ndarray, own: int, k: int,
                   step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the ``k`` best candidates for one query, ties to smaller ids, without the candidate ``own``.

    ``rows`` holds one row per dimension; ``rest[i]`` the candidates' lengths from dimension ``i * step`` on.
    """
    alive = np.flatnonzero(ids != own)
    scores = np.zeros(len(alive), np.int64)
    for i, start in enumerate(range(0, len(query), step)):
        scores += query[start:start + step] @ rows[start:start + step, alive]
        if len(alive) > k and start + step < len(query):
            # A little more than the exact bound, for rounding.
            reach = float(np.sqrt(np.square(query[start + step:], dtype=float).sum())) * rest[i + 1, alive] * 1.000001 + 1
            floor = np.partition(scores - reach, -k)[-k]
            near = scores + reach >= floor
            alive, scores = alive[near], scores[near]
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive[best]], scores[best]


def _blocks(rows: DataFrame, layout: DataFrame, count: str) -> DataFrame:
    """Rows dealt into as many blocks as column ``count`` of ``layout`` says for vectors of their length: the layout's
    columns and ``block, ids, vectors, prints``."""
    part = F.pmod(F.xxhash64("vec_id", "vector"), F.col(count)).cast("int")
    return (rows.join(layout, "width").withColumn("block", part).groupBy(*layout.columns, "block")
            .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
            .select(*layout.columns, "block", F.col("rows.vec_id").alias("ids"), F.flatten("rows.vector").alias("vectors"),
                    F.transform("rows.vector", lambda v: F.xxhash64(v)).alias("prints")))


def _search(k: int):
    def search(batches):
        for batch in batches:
            for query_ids, prints, queries, ids, vectors in zip(*batch.columns):
                query_ids, prints, ids = (x.values.to_numpy() for x in (query_ids, prints, ids))
                queries = queries.values.to_numpy().reshape(len(query_ids), -1)
                rows = np.ascontiguousarray(vectors.values.to_numpy().reshape(len(ids), -1).T)
                squares = np.square(rows, dtype=float)
                rest = np.sqrt(np.array([squares[i:].sum(axis=0) for i in range(0, len(rows), STEP)]))
                found = [top_candidates(q, rows, ids, rest, own, k) for q, own in zip(queries, query_ids)]
                asked = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                columns = query_ids[asked], prints[asked], *(np.concatenate([f[i] for f in found]) for i in (0, 1))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "print", "vec_id", "score"])

    return search


def top_k(candidates: DataFrame, queries: DataFrame, k: int = K, query_block: int = QUERY_BLOCK,
          candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best candidates by inner product, all if there are fewer.

    Both tables have columns ``vec_id`` and ``vector`` (whole numbers). A query is no candidate for itself; ties go to the
    smaller id. Vectors of different lengths are not compared. Rows with a null id take no part. Queries that share an id are
    ranked one by one, exact repeats once; candidates that share an id are candidates of their own.
    """
    columns = ["vec_id", "vector", F.size("vector").alias("width")]
    candidates, queries = (x.where("vec_id IS NOT NULL").select(*columns) for x in (candidates, queries))
    queries = queries.distinct()
    sizes = [rows.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))
             for rows, size, name in ((candidates, candidate_block, "blocks"), (queries, query_block, "parts"))]
    layout = broadcast_if_small(saved(sizes[0].join(sizes[1], "width"), "vector-blocks"))
    # A meeting is few bytes but much work, so its tasks are set here and not by the size of the data.
    n_meetings = layout.agg(F.sum(F.col("blocks").cast("long") * F.col("parts"))).first()[0] or 1
    keys = ["width", "block", "part"]
    targets = _blocks(candidates, layout, "blocks").select(
        "width", "block", "ids", "vectors", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    asked = _blocks(queries, layout, "parts").select(
        "width", F.col("block").alias("part"), F.col("ids").alias("query_ids"), "prints", F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    targets, asked = (side.repartition(min(n_meetings, MAX_TASKS), *keys) for side in (targets, asked))
    meetings = targets.join(asked, keys)
    found = meetings.select("query_ids", "prints", "queries", "ids", "vectors").mapInArrow(
        _search(k), "query_id long, print long, vec_id long, score long")
    order = Window.partitionBy("query_id", "print").orderBy(F.desc("score"), "vec_id")
    return (saved(found, "nearest-vectors").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The 5 nearest other vectors of each vector whose id is divisible by ``every``, among all vectors."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(is_finite())
    vectors = rows.select("vec_id", scaled().alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0))
