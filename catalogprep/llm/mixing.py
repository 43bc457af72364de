"""Mix sources to target weights by balanced sampling with the cube method.

Each source gets a share of all words by its weight, at most ``max_repeats`` times its own words. The whole part of
target / size is taken as full copies of every document, the rest as an inclusion probability. The cube method turns
these probabilities into zeros and ones so that the number of documents and of words taken stays what the probabilities
promise: it walks along directions that change neither sum until a document is settled, and goes on with the others.
In the end two documents per walk are left open.

Walks run in parallel over blocks of a source's documents. What a block leaves open, with its fraction, goes to the next
level, in blocks again, until a source's open documents fit into one block. The landing settles that last walk's open
documents, together with a few settled ones of all lengths, by the choice that comes nearest to the words wanted. Blocks
and order follow the size and a hash of the id, so reruns agree.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogprep.llm.common import documents, row_key, saved
from catalogprep.operators.joins import broadcast_if_small

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
# Documents in one walk.
BLOCK = 2_000
SEED = 7
# Settled documents that the landing may settle anew; it tries every choice of them.
LANDING = 12

_SETTLED = 1e-9


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\t-\r]+"), "")
    return F.size(words).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size`` plus ``target``: shares of the total size by weight, none above ``max_repeats`` times its
    source's size. Weights repeat over the sources in order of their names (code points, null last).

    Sources reach their limit in order of limit per weight. As long as the next one would, it gets its limit; the others
    share the rest by weight, which is what sharing out every excess anew comes to. The table has one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    at = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), at + 1).alias("weight"))
    rows = rows.withColumns({"limit": F.col("source_size") * float(max_repeats), "total": F.sum("source_size").over(
        Window.partitionBy(F.lit(0)))}).withColumn("fills", F.col("limit") / F.col("weight"))
    order = Window.orderBy("fills", F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rest = F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", rest / F.sum("weight").over(onward))
    # The first source, in order, that stays below its limit sets the level for all that do.
    first = F.when(F.col("level") < F.col("fills"), F.struct("fills", (-F.col("level")).alias("negative")))
    return (rows.withColumn("level", -F.min(first).over(Window.partitionBy(F.lit(0)))["negative"])
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def walk(p: list[float], size: list[float], choose: random.Random) -> list[int]:
    """Settle inclusion probabilities ``p`` in place, keeping their sum and the sum of p * size; returns the positions of
    the at most two left open."""
    still: list[int] = []
    for i in range(len(p)):
        if not _SETTLED < p[i] < 1 - _SETTLED:
            p[i] = float(p[i] >= 0.5)
            continue
        still.append(i)
        if len(still) < 3:
            continue
        a, b, c = still
        # The direction that leaves both sums alone; equal sizes leave any shift between the first two.
        u, v, w = size[b] - size[c], size[c] - size[a], size[a] - size[b]
        if u == v == w == 0:
            u, v = 1.0, -1.0
        up = min((1 - x) / d if d > 0 else -x / d for x, d in ((p[a], u), (p[b], v), (p[c], w)) if d)
        down = min(x / d if d > 0 else (x - 1) / d for x, d in ((p[a], u), (p[b], v), (p[c], w)) if d)
        step = up if choose.random() * (up + down) < down else -down
        still = []
        for k, d in ((a, u), (b, v), (c, w)):
            p[k] += step * d
            if _SETTLED < p[k] < 1 - _SETTLED:
                still.append(k)
            else:
                p[k] = float(p[k] >= 0.5)
    return still


def land(p: list[float], size: list[float], free: list[int], wanted: float) -> None:
    """Settle the documents ``free`` so that the words taken come nearest to ``wanted``."""
    taken = sum(p[i] * size[i] for i in set(range(len(p))).difference(free))
    choices = np.arange(1 << len(free))[:, None] >> np.arange(len(free)) & 1
    best = np.abs(taken + choices @ np.array([size[i] for i in free]) - wanted).argmin()
    for i, chosen in zip(free, choices[best].tolist()):
        p[i] = float(chosen)


def _walk_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "descending"), ("place", "ascending")])
    p, size = block["p"].to_pylist(), list(map(float, block["size"].to_pylist()))
    wanted, unsettled = sum(x * n for x, n in zip(p, size)), [i for i, x in enumerate(p) if _SETTLED < x < 1 - _SETTLED]
    still = walk(p, size, random.Random(SEED + len(p)))
    if block["blocks"][0].as_py() == 1 and still:
        land(p, size, sorted({*still, *unsettled[::-(-len(unsettled) // LANDING)]}), wanted)
    return block.set_column(block.schema.get_field_index("p"), "p", pa.array(p, pa.float64()))


def balanced_sample(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """``rows`` with every inclusion probability ``p`` settled to 0 or 1, the number of rows and the sum of ``size`` taken
    from each ``source`` kept. ``place`` is a number that orders rows of the same size."""
    settled, opened = None, rows
    while True:
        counts = opened.groupBy(F.col("source").alias("name")).agg(
            F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
        dealt = opened.join(broadcast_if_small(counts), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        part = F.pmod(F.xxhash64("place"), F.col("blocks")).alias("part")
        walked = saved(dealt.groupBy("source", part).applyInArrow(_walk_block, dealt.schema), "balanced-sample")
        is_open = (F.col("p") > _SETTLED) & (F.col("p") < 1 - _SETTLED)
        done, opened = walked.where(~is_open).drop("blocks"), walked.where(is_open).drop("blocks")
        settled = done if settled is None else settled.unionByName(done)
        if opened.isEmpty():
            return settled


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, block: int = BLOCK) -> DataFrame:
    """Per row of ``docs``: ``doc_id, size, source, source_size, target`` and ``copies``, how often the mix takes it.

    Null and empty texts have size 0. A null source is a source of its own. Rows that repeat an id are rows like any other.
    """
    rows = saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size")),
                 "document-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, weights, max_repeats), "source-targets").withColumnRenamed("source", "name")
    repeats = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    whole = F.floor(repeats + _SETTLED)
    rated = (rows.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumns({"whole": whole, "p": F.greatest(repeats - whole, F.lit(0.0)),
                           "place": F.xxhash64("doc_id", "size")}))
    return balanced_sample(rated, block).select("doc_id", "size", "source", "source_size", "target",
                                                (F.col("whole") + F.col("p").cast("long")).alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    return mix(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target",
                                                  (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with all their columns and ``copies``, how often each is to be used. Exact repeats
    of a document become one row."""
    keyed = docs.withColumn("__row", row_key())
    copies = mix(keyed, doc_id="__row").where("copies > 0").groupBy(F.col("doc_id").alias("__row")).agg(
        F.sum("copies").alias("copies"))
    return keyed.drop("copies").join(copies, "__row").dropDuplicates(["__row"]).drop("__row")
