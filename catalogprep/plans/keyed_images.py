"""From a keyed product file to an image set: flatten its products, fetch every listed image, keep rows whose image is fit.

The fetch is a resumable image sync, so a picture is requested once however many products list it, and a second run over
the same folder requests only what the folder lacks. The rows are built from the folder as it is afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.functions.urls import hashed_name, url_hash
from catalogprep.operators import images as im
from catalogprep.operators import keyed
from catalogprep.operators import store as st
from catalogprep.operators.joins import attach_key_stats
from catalogprep.plans.image_sync import sync_image_store
from catalogprep.plans.keyed_products import lines
from catalogprep.session import new_run_dir
from catalogprep.sources import sinks
from catalogprep.sources import store as store_io
from catalogprep.sources.tables import KEYED_RESPONSES, read_table

FOLDER = "products"
IMAGE_SET_COLUMNS = [*keyed.PRODUCT_COLUMNS, "position", "image_url", "image_hash", "width", "height"]


def fetch_counts(done: DataFrame) -> DataFrame:
    """One row tallying the distinct images of a run: listed, stored before, fetched, rejected (answered, but not with a fit
    picture) and unanswered."""
    outcome = F.col("outcome")
    known = outcome.isin("stored_before", "fetched", "no_response", "unsupported_scheme")
    return done.agg(F.count(F.lit(1)).alias("n_listed"), F.count_if(outcome == "stored_before").alias("n_stored_before"),
                    F.count_if(outcome == "fetched").alias("n_fetched"), F.count_if(~known).alias("n_rejected"),
                    F.count_if(outcome.isin("no_response", "unsupported_scheme")).alias("n_unanswered"))


def build_image_set(product_lines: DataFrame, store_dir: str, out_dir: str, responses: DataFrame | None = None,
                    transport=None, shape_check: bool = True, max_workers: int | None = None) -> dict:
    """Fetch the images that a keyed file lists into ``store_dir`` and write the rows whose image is fit.

    Writes below ``out_dir``: ``quarantine`` (lines that are no entries), ``listed`` (one row per listed image), the fetch
    report and outcomes, ``fit_images`` (the sizes of fit pictures), ``image_set`` and its CSV export ``image_set_csv``, and
    ``image_counts``. Returns the paths. With ``shape_check``, an image under 100 pixels on a side is not fit.
    ``max_workers`` bounds the open requests of a live fetch.
    """
    spark, min_side = product_lines.sparkSession, im.MIN_SIDE if shape_check else 0
    outputs = ("quarantine", "listed", "fit_images", "image_set", "image_set_csv", "image_counts")
    paths = {n: f"{out_dir}/{n}" for n in outputs}
    sinks.write_table(keyed.keyed_quarantine(product_lines), paths["quarantine"])
    sinks.write_table(keyed.product_image_rows(keyed.keyed_products(product_lines)), paths["listed"])
    listed = spark.read.parquet(paths["listed"]).where("image_url IS NOT NULL")

    links = listed.select("image_url").distinct().withColumn("save_name", hashed_name("image_url"))
    before = store_io.list_store(spark, store_dir, FOLDER)
    synced = sync_image_store(links, before, store_dir, f"{out_dir}/fetch", responses, transport, FOLDER, level=0,
                              min_side=min_side, max_open=max_workers)
    sinks.write_table(fetch_counts(spark.read.parquet(synced["outcomes"])), paths["image_counts"])

    names = listed.groupBy("image_url").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("file_name", hashed_name("image_url"))
    files = st.manifest_files(store_io.read_files(im.spread(names), store_dir, FOLDER), FOLDER, names)
    # Written once: the join below reads its statistics several times, and would decode the images each time.
    fit = im.accept_images(im.image_shapes(files), min_side=min_side).select("file_name", "width", "height")
    sinks.write_table(fit, paths["fit_images"])
    fit = spark.read.parquet(paths["fit_images"])
    rows = attach_key_stats(listed, names.join(fit, "file_name").drop("file_name"), "image_url", "n_rows")
    sinks.write_table(rows.withColumn("image_hash", url_hash("image_url")).select(*IMAGE_SET_COLUMNS), paths["image_set"])
    sinks.write_csv(spark.read.parquet(paths["image_set"]), paths["image_set_csv"])
    return synced | paths


def keyed_file_to_image_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job against the recorded responses, starting from an empty folder: the listed images that are fit."""
    work = new_run_dir(spark, "keyed-images")
    paths = build_image_set(lines(spark, data_dir), f"{work}/store", work, read_table(spark, data_dir, KEYED_RESPONSES))
    return spark.read.parquet(paths["image_set"])
