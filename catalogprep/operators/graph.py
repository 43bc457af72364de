"""Connected components of a large graph with DataFrame joins (alternating large-star / small-star rounds).

The method follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
grouped minimum plus a join back, and the number of rounds grows with the logarithm of the component size rather
than its diameter. The edges of each half of a round are written out before the next reads them: a lost executor
recomputes at most one half, and query plans, which the driver holds, stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogprep.operators.joins import attach_key_stats
from catalogprep.session import new_run_dir

MAX_ROUNDS = 64


def _neighbour_min(edges: DataFrame) -> DataFrame:
    """Per node ``u``: the smallest of ``u`` and its neighbours (over the directed edges ``u -> v``), and the
    neighbour count, used to split hub nodes off to a broadcast when joining back."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("deg"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = _neighbour_min(both)
    joined = attach_key_stats(both, mins, "u", "deg")
    return joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    mins = _neighbour_min(oriented)
    joined = attach_key_stats(oriented, mins, "u", "deg")
    spokes = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    hubs = mins.where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v"))
    return spokes.unionByName(hubs).distinct()


def _written(edges: DataFrame) -> DataFrame:
    spark, path = edges.sparkSession, new_run_dir(edges.sparkSession, "component-edges")
    edges.write.parquet(path)
    return spark.read.schema(edges.schema).parquet(path)


def _settled(edges: DataFrame) -> bool:
    """Whether the edges, each from a node to a smaller one, are stars: every node has one edge to the centre of its star,
    and centres have none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    counts = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return counts.where("out + into > 1 AND out > 0").isEmpty()


def component_ids(nodes: DataFrame, edges: DataFrame, node: str = "node", max_rounds: int = MAX_ROUNDS,
                  checkpoint: bool = True) -> DataFrame:
    """``node, component_id`` for every node, as ``connected_components`` gives them."""
    keep = _written if checkpoint else (lambda df: df)
    current = keep(edges.where(F.col("u") != F.col("v")).select("u", "v").distinct())
    for _ in range(max_rounds):
        current = keep(_small_star(keep(_large_star(current))))
        if _settled(current):
            break
    else:
        raise RuntimeError(f"components are not settled after {max_rounds} rounds; allow more")
    labels = current.select(F.col("u").alias(node), F.col("v").alias("component_id"))
    return (nodes.select(node).distinct().join(labels, node, "left")
            .withColumn("component_id", F.coalesce("component_id", node)))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", max_rounds: int = MAX_ROUNDS,
                         checkpoint: bool = True) -> DataFrame:
    """``node, component_id, component_size`` for every node; ``component_id`` is the smallest node id of its
    component. ``edges`` has columns ``u, v`` (undirected); nodes without edges form components of size one. Raises an
    error if ``max_rounds`` rounds do not settle all components."""
    labelled = component_ids(nodes, edges, node, max_rounds, checkpoint)
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return attach_key_stats(labelled, sizes, "component_id", "component_size")
