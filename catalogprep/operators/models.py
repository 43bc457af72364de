"""Learned helpers: a title classifier for training categories and a box-shape anomaly score.

Both train with Spark's distributed aggregates (Spark ML's Naive Bayes is one pass of per-class feature sums;
the box model is per-category moments), so fitting scales with the data like any other aggregate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogprep.operators.joins import broadcast_if_small

# Hashed term space; the model holds classes x features doubles and is broadcast when scoring, so keep it modest.
TITLE_FEATURES = 1 << 16
TRAIN_PREFIXES = "0123456789abc"
TEST_PREFIXES = "def"


def split_by_product(rows: DataFrame, train_prefixes: str = TRAIN_PREFIXES,
                     test_prefixes: str = TEST_PREFIXES) -> tuple[DataFrame, DataFrame]:
    """(train, test) by the first character of ``product_hash``, so no product is on both sides."""
    first = F.substring("product_hash", 1, 1)
    return rows.where(first.isin(*train_prefixes)), rows.where(first.isin(*test_prefixes))


def title_features() -> Pipeline:
    """Lower-cased word unigrams and bigrams of ``title``, hashed and IDF-weighted into ``__features``."""
    tokens = RegexTokenizer(inputCol="title", outputCol="__words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="__words", outputCol="__bigrams")
    joined = SQLTransformer(statement="SELECT *, concat(__words, __bigrams) AS __terms FROM __THIS__")
    tf = HashingTF(inputCol="__terms", outputCol="__tf", numFeatures=TITLE_FEATURES)
    idf = IDF(inputCol="__tf", outputCol="__features")
    return Pipeline(stages=[tokens, bigrams, joined, tf, idf])


def fit_title_model(train: DataFrame, label: str = "category", output: str = "predicted",
                    smoothing: float = 0.1) -> PipelineModel:
    """Fit multinomial Naive Bayes on title features; the returned model maps ``title`` to ``output``, a label
    seen in training, and needs no label column to score new rows."""
    rows = train.where(F.col("title").isNotNull() & F.col(label).isNotNull())
    features = title_features().fit(rows)
    indexer = StringIndexer(inputCol=label, outputCol="__label").fit(rows)
    indexed = indexer.transform(features.transform(rows))
    nb = NaiveBayes(featuresCol="__features", labelCol="__label", predictionCol="__prediction",
                    smoothing=smoothing, modelType="multinomial").fit(indexed)
    to_label = IndexToString(inputCol="__prediction", outputCol=output, labels=indexer.labels)
    return PipelineModel(stages=[*features.stages, nb, to_label])


def predict_titles(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with a non-null title plus the model's prediction column."""
    scored = model.transform(rows.where(F.col("title").isNotNull()))
    return scored.drop(*[c for c in scored.columns if c.startswith("__")], "rawPrediction", "probability")


def box_shape_model(boxes: DataFrame, group: str = "category") -> DataFrame:
    """Per detection category: mean and standard deviation of log width, log height and log aspect ratio."""
    logs = _box_logs(boxes)
    aggs = []
    for c in ("__lw", "__lh", "__la"):
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    return logs.groupBy(group).agg(F.count("__lw").alias("n_boxes"), *aggs)


def _has_size() -> Column:
    return F.coalesce((F.col("width") > 0) & (F.col("height") > 0), F.lit(False))


def _box_logs(boxes: DataFrame) -> DataFrame:
    """Boxes with their logarithms, null for boxes without a size."""
    width, height = F.when(_has_size(), F.log("width")), F.when(_has_size(), F.log("height"))
    return boxes.withColumns({"__lw": width, "__lh": height, "__la": width - height})


def score_boxes(boxes: DataFrame, model: DataFrame, group: str = "category", threshold: float = 3.0) -> DataFrame:
    """Every box with ``score``: the largest absolute z-score of its log width, log height and log aspect within its
    category, and ``is_anomaly``. A box whose width or height is missing or not positive has no score and is an anomaly.
    The score is also null where the category is null or has fewer than two boxes with a size, and 0 where all have the
    same shape."""
    logs = _box_logs(boxes).join(broadcast_if_small(model.drop("n_boxes")), group, "left")
    z = []
    for c in ("__lw", "__lh", "__la"):
        off, spread = F.abs(F.col(c) - F.col(f"{c}_mean")), F.col(f"{c}_std")
        z.append(F.when(spread == 0, off * 0).otherwise(F.try_divide(off, spread)))
    scored = logs.withColumn("score", F.greatest(*z))
    return (scored.withColumn("is_anomaly", ~_has_size() | F.coalesce(F.col("score") > threshold, F.lit(False)))
            .drop(*[c for c in scored.columns if c.startswith("__")]))
