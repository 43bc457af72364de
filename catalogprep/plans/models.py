"""Model jobs: predict training categories from titles, and flag unusual bounding boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.operators import detections as det
from catalogprep.operators import models as md
from catalogprep.operators import taxonomy as tx
from catalogprep.plans.labelling import labelled_rows, load
from catalogprep.session import new_run_dir
from catalogprep.sources import sinks
from catalogprep.sources.tables import CRAWL, read_table


def title_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a title classifier on labelled rows of training products, save it, score held-out products and the
    catalog rows the taxonomy cannot label (filed under inner nodes); returns the held-out predictions."""
    out = new_run_dir(spark, "title-category-model")
    examples = labelled_rows(spark, data_dir).where(F.col("title").isNotNull())
    train, test = md.split_by_product(examples)
    model = md.fit_title_model(train)
    model.write().overwrite().save(f"{out}/model")

    taxonomy, catalog = load(spark, data_dir)
    inner = tx.catalog_quarantine(catalog, taxonomy).where(F.col("reason") == "not_leaf").select("row_id")
    unlabelled = catalog.join(inner, "row_id", "left_semi")
    sinks.write_table(md.predict_titles(model, unlabelled).select("row_id", "product_hash", "title", "predicted"),
                      f"{out}/inner_node_predictions")

    sinks.write_table(md.predict_titles(model, test).select("row_id", "category", "predicted"), f"{out}/test")
    return spark.read.parquet(f"{out}/test")


def box_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every box with its shape score within its detection category, and an anomaly flag; boxes without a size are flagged."""
    boxes = det.explode_detections(read_table(spark, data_dir, CRAWL))
    model = md.box_shape_model(boxes)
    return md.score_boxes(boxes, model).select("product_hash", "image_url", "image_hash", "category", "x", "y",
                                              "width", "height", "score", "is_anomaly")
