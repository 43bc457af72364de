"""Model jobs: held-out accuracy of the title classifier and behaviour of the box anomaly score."""

from __future__ import annotations

from pyspark.sql import functions as F

from catalogprep.operators import models as md
from catalogprep.plans import models as mp
from catalogprep.plans.labelling import labelled_rows


def test_title_model_beats_majority_on_held_out_products(spark, sf_medium):
    predictions = mp.title_category_model(spark, sf_medium)
    accuracy = predictions.agg(F.avg((F.col("predicted") == F.col("category")).cast("double"))).first()[0]
    train, _ = md.split_by_product(labelled_rows(spark, sf_medium).where(F.col("title").isNotNull()))
    majority = train.groupBy("category").count().orderBy(F.desc("count"), "category").first()["category"]
    baseline = predictions.agg(F.avg((F.col("category") == majority).cast("double"))).first()[0]
    assert accuracy >= 0.80
    assert accuracy >= baseline + 0.30
    seen = {r.category for r in train.select("category").distinct().collect()}
    assert {r.predicted for r in predictions.select("predicted").distinct().collect()} <= seen


def test_title_model_scores_rows_without_labels(spark):
    # Made-up titles and categories for the test.
    train = spark.createDataFrame(
        [("Oak Coffee Table", "Tables"), ("Glass Coffee Table", "Tables"), ("Velvet Sofa", "Seating"),
         ("Leather Sofa", "Seating"), ("Pine Dining Table", "Tables"), ("Corner Sofa", "Seating")],
        "title string, category string")
    model = md.fit_title_model(train)
    new = spark.createDataFrame([("Walnut Coffee Table",), ("Linen Sofa",), (None,)], "title string")
    got = {r.title: r.predicted for r in md.predict_titles(model, new).collect()}
    assert got == {"Walnut Coffee Table": "Tables", "Linen Sofa": "Seating"}


def test_box_score_flags_an_outlier(spark):
    # Made-up boxes: ten ordinary dresses and one absurdly wide one.
    rows = [("dress", 100.0 + i, 200.0 + i) for i in range(10)] + [("dress", 5000.0, 20.0), ("hat", 10.0, 10.0)]
    boxes = spark.createDataFrame(rows, "category string, width double, height double")
    scored = md.score_boxes(boxes, md.box_shape_model(boxes)).collect()
    flagged = [(r.width, r.height) for r in scored if r.is_anomaly]
    assert flagged == [(5000.0, 20.0)]
    assert all(r.score is None for r in scored if r.category == "hat")


def test_boxes_of_one_shape_and_without_size(spark):
    # Made-up boxes: two equal hats, and coats that lack a side.
    rows = [("hat", 10.0, 20.0), ("hat", 10.0, 20.0), ("coat", 0.0, 5.0), ("coat", None, 5.0), ("coat", 5.0, -1.0)]
    boxes = spark.createDataFrame(rows, "category string, width double, height double")
    scored = md.score_boxes(boxes, md.box_shape_model(boxes)).collect()
    assert sorted((r.category, r.score, r.is_anomaly) for r in scored if r.category == "hat") == [("hat", 0.0, False)] * 2
    assert [(r.score, r.is_anomaly) for r in scored if r.category == "coat"] == [(None, True)] * 3


def test_box_anomaly_job_keeps_every_box(spark, sf_small):
    from catalogprep.plans.detection_set import detection_boxes
    scored = mp.box_anomaly_scores(spark, sf_small)
    assert scored.count() == detection_boxes(spark, sf_small).count()
    assert scored.where(F.col("score").isNotNull()).count() > 0


def test_saved_title_model_predicts_the_same(spark):
    from pyspark.ml import PipelineModel
    from catalogprep.session import new_run_dir
    # Made-up titles and categories for the test.
    train = spark.createDataFrame([("Oak Coffee Table", "Tables"), ("Velvet Sofa", "Seating"),
                                   ("Pine Side Table", "Tables"), ("Corner Sofa", "Seating")],
                                  "title string, category string")
    model = md.fit_title_model(train)
    path = new_run_dir(spark, "title-model")
    model.write().overwrite().save(path)
    rows = spark.createDataFrame([("Walnut Table",), ("Linen Sofa",)], "title string")
    before = {r.title: r.predicted for r in md.predict_titles(model, rows).collect()}
    after = {r.title: r.predicted for r in md.predict_titles(PipelineModel.load(path), rows).collect()}
    assert before == after == {"Walnut Table": "Tables", "Linen Sofa": "Seating"}
