"""Repair an image folder: fetch the crawl's images again whose stored file is unfit, and replace what comes back fit.

The fetch report is saved before any file changes, and every file is replaced whole, so a stop leaves the old file or the
new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.functions.urls import hashed_name
from catalogprep.operators import detections as det
from catalogprep.operators import images as im
from catalogprep.operators import store as st
from catalogprep.plans.image_sync import fetch_once, outcomes
from catalogprep.session import new_run_dir
from catalogprep.sources import sinks
from catalogprep.sources import store as store_io
from catalogprep.sources.tables import CRAWL, FASHION, REMOTE_IMAGES, STORED_FILES, read_table


def unfit_images(crawl: DataFrame, stored: DataFrame, folder: str = FASHION, min_side: int = im.MIN_SIDE) -> DataFrame:
    """``image_url, file_name, old_verdict, old_bytes``: images with boxes in the crawl whose file is 'empty',
    'unreadable' or of 'bad_shape'. Images without a file, or with a fit one, are left out."""
    urls = det.explode_detections(crawl).where("image_url IS NOT NULL").select("image_url").distinct()
    names = urls.withColumn("file_name", hashed_name("image_url"))
    shapes = im.image_shapes(st.manifest_files(stored, folder, names)).dropDuplicates(["file_name"])
    verdict = F.when(F.col("n_bytes") == 0, "empty").otherwise(
        im.verdict(F.lit(True), F.col("readable"), F.col("width"), F.col("height"), min_side))
    unfit = shapes.select("file_name", verdict.alias("old_verdict"), F.col("n_bytes").alias("old_bytes")).where(
        "old_verdict != 'ok'")
    return names.join(unfit, "file_name").select("image_url", "file_name", "old_verdict", "old_bytes")


def repair_store(crawl: DataFrame, stored: DataFrame, store_dir: str, work_dir: str, responses: DataFrame | None = None,
                 transport=None, folder: str = FASHION, min_side: int = im.MIN_SIDE) -> dict:
    """Run one repair of ``folder`` and return the paths of what it wrote below ``work_dir``.

    ``repairs`` has a row for each unfit image: ``image_url, file_name, old_verdict, outcome, n_bytes``. ``outcome`` is
    'replaced', or why the old file stayed; ``n_bytes`` is the file's length after the run. ``counts`` tallies verdicts and
    outcomes, and ``removal_plan`` lists the files that are still unfit (see ``sources.store.prune_store``). Replacements
    are written into ``store_dir``.
    """
    spark = crawl.sparkSession
    paths = {n: f"{work_dir}/{n}" for n in ("unfit", "fetch_report", "repairs", "counts", "removal_plan")}
    sinks.write_table(unfit_images(crawl, stored, folder, min_side), paths["unfit"])
    unfit = spark.read.parquet(paths["unfit"])
    requests = unfit.select("image_url", "file_name")
    report = fetch_once(spark, requests, responses, paths["fetch_report"], transport)

    judged = outcomes(requests.withColumn("status", F.lit("ok")), report, min_side).drop("file_name").replace(
        "fetched", "replaced", ["outcome"])
    new_bytes = F.when(F.col("outcome") == "replaced", F.col("new_bytes")).otherwise(F.col("old_bytes"))
    repairs = (unfit.join(judged, "image_url")
               .join(report.select("image_url", F.col("n_bytes").alias("new_bytes")), "image_url")
               .select("image_url", "file_name", "old_verdict", "outcome", new_bytes.alias("n_bytes")))
    sinks.write_table(repairs, paths["repairs"])
    repairs = spark.read.parquet(paths["repairs"])
    fit = repairs.where("outcome = 'replaced'").select("file_name")
    store_io.write_files(report.select("file_name", F.col("body").alias("content")).join(fit, "file_name", "left_semi"),
                         store_dir)

    sinks.write_table(repairs.groupBy("old_verdict", "outcome").agg(F.count(F.lit(1)).alias("n_images")).coalesce(1),
                      paths["counts"])
    sinks.write_table(repairs.where("outcome != 'replaced'").select(F.lit(folder).alias("folder"), "file_name", "n_bytes"),
                      paths["removal_plan"])
    return paths


def repair_image_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the fashion folder against the recorded responses: one row for each unfit image and what became of it."""
    crawl, stored, responses = (read_table(spark, data_dir, name) for name in (CRAWL, STORED_FILES, REMOTE_IMAGES))
    work = new_run_dir(spark, "image-repair")
    return spark.read.parquet(repair_store(crawl, stored, f"{work}/store", work, responses)["repairs"])
