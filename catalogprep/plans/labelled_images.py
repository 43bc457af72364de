"""The finished labelled image set: training rows whose image is stored and fit for training.

Every other training row is set aside with the reason, and files that no training run can use are listed for removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.functions.paths import image_file_name
from catalogprep.operators import images as im
from catalogprep.operators import store as st
from catalogprep.plans import labelling
from catalogprep.session import new_run_dir
from catalogprep.sources import sinks
from catalogprep.sources.tables import FURNITURE, STORED_FILES, read_table

IMAGE_SET_COLUMNS = ["row_id", "product_hash", "image_hash", "category", "file_name", "width", "height"]


def judged_rows(train: DataFrame, stored: DataFrame, folder: str = FURNITURE, shape_check: bool = True,
                min_side: int = im.MIN_SIDE) -> DataFrame:
    """Training rows with ``file_name, n_bytes, width, height`` of their image and a ``verdict``: 'missing' (no id, no file
    of exactly that name, or an empty one), 'unreadable', 'bad_shape' (only with ``shape_check``) or 'ok'."""
    named = train.withColumn("file_name", image_file_name("image_hash"))
    files = st.manifest_files(stored, folder, named.where("file_name IS NOT NULL")).where("n_bytes > 0")
    shapes = (im.image_shapes(files).select("file_name", "n_bytes", "readable", "width", "height")
              .dropDuplicates(["file_name"]))
    verdict = im.verdict(F.col("readable").isNotNull(), F.col("readable"), F.col("width"), F.col("height"),
                         min_side if shape_check else 0)
    return named.join(shapes, "file_name", "left").withColumn("verdict", verdict).drop("readable")


def build_image_set(train: DataFrame, stored: DataFrame, out_dir: str, folder: str = FURNITURE, shape_check: bool = True,
                    min_side: int = im.MIN_SIDE) -> dict:
    """Write the image set and the rows set aside (each as a CSV file with a header too), counts per verdict, and the plan
    to remove unreadable and badly shaped files; returns the paths. Nothing is deleted, see ``sources.store.prune_store``."""
    paths = {n: f"{out_dir}/{n}" for n in ("judged", "image_set_csv", "set_aside_csv", "counts", "removal_plan")}
    sinks.write_table(judged_rows(train, stored, folder, shape_check, min_side), paths["judged"])
    judged = train.sparkSession.read.parquet(paths["judged"])
    sinks.write_csv(judged.where("verdict = 'ok'").select(*IMAGE_SET_COLUMNS), paths["image_set_csv"])
    sinks.write_csv(judged.where("verdict != 'ok'").select(*train.columns, "verdict"), paths["set_aside_csv"])
    sinks.write_table(judged.groupBy("verdict").agg(F.count(F.lit(1)).alias("n_rows")).coalesce(1), paths["counts"])
    sinks.write_table(judged.where("verdict IN ('unreadable', 'bad_shape')").select(
        F.lit(folder).alias("folder"), "file_name", "n_bytes"), paths["removal_plan"])
    return paths


def labelled_image_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose furniture image is stored and fit, with the file's name and size."""
    train, stored = labelling.training_rows(spark, data_dir), read_table(spark, data_dir, STORED_FILES)
    paths = build_image_set(train, stored, new_run_dir(spark, "labelled-images"))
    return spark.read.parquet(paths["judged"]).where("verdict = 'ok'").select(*IMAGE_SET_COLUMNS)
