"""The whole crawl job on a live image folder: from crawled products to a detection set on images that are stored.

Only images that can matter are fetched: those of products whose complete, agreeing boxes could enter the set. The fetch
is a resumable image sync, so a stopped run goes on where it was. Afterwards the detection set is built from everything
that the folder then holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.functions.urls import hashed_name
from catalogprep.operators import images as im
from catalogprep.plans.detection_set import SEED, build_detection_set, wanted_images
from catalogprep.plans.image_sync import sync_image_store
from catalogprep.session import new_run_dir
from catalogprep.sources import store as store_io
from catalogprep.sources.tables import CRAWL, FASHION, REMOTE_IMAGES, STORED_FILES, read_table

MAX_WORKERS = 10


def run_crawl_job(crawl: DataFrame, stored: DataFrame, store_dir: str, work_dir: str, responses: DataFrame | None = None,
                  transport=None, folder: str = FASHION, shape_check: bool = True, max_workers: int = MAX_WORKERS,
                  seed: int = SEED) -> dict:
    """Fetch the images that the crawl's detection set still lacks, then build the set. Returns the output paths.

    ``stored`` lists the folder at the start; accepted images are written into ``store_dir``. ``work_dir`` keeps the fetch
    report, the images added and all outputs of ``build_detection_set``; running again with the same folder resumes the
    fetch. With ``shape_check``, images under 100 pixels on a side are not stored. The whole job has at most
    ``max_workers`` requests open.
    """
    wanted = wanted_images(crawl, f"{work_dir}/wanted_boxes").where("image_url IS NOT NULL")
    links = wanted.withColumn("save_name", hashed_name("image_url"))
    paths = sync_image_store(links, stored, store_dir, f"{work_dir}/fetch", responses, transport, folder, level=0,
                             min_side=im.MIN_SIDE if shape_check else 0, max_open=max_workers)
    listing = ["folder", "file_name", "n_bytes"]
    added = store_io.list_store(crawl.sparkSession, store_dir, folder).select(*listing)
    # A folder that already listed a file it was given again holds it once.
    now = stored.select(*listing).unionByName(added.join(
        stored.where(F.col("folder") == folder).select("file_name"), "file_name", "left_anti"))
    return paths | build_detection_set(crawl, now, f"{work_dir}/detection-set", seed, folder)


def crawl_to_detection_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole crawl job against the recorded responses and return the detection set it wrote."""
    crawl, stored, responses = (read_table(spark, data_dir, name) for name in (CRAWL, STORED_FILES, REMOTE_IMAGES))
    work = new_run_dir(spark, "crawl-job")
    paths = run_crawl_job(crawl, stored, f"{work}/store", work, responses)
    return spark.read.parquet(paths["detection_set"])
