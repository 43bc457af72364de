"""Image sync job: bring an image folder up to date with a table of scraped image links.

Steps, each a Spark stage:

1. validate links (URL syntax) and decide every link's target file name;
2. plan: drop requests whose file is already stored and settle name races, before anything is fetched;
3. fetch each accepted request once and write the fetch report in slices (finished ones are reused on restart);
4. decode the fetched bodies and keep readable images of at least 100 x 100 pixels;
5. write accepted bodies into the folder atomically, and record one outcome per request.

A restart resumes from the saved report and from the files earlier attempts wrote; its final outcomes and files
equal those of one uninterrupted run. The web is a transport: ``fetch_from_table`` replays recorded responses,
``fetch_with`` runs real (or injected) requests with bounded concurrency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.functions.paths import file_stem
from catalogprep.functions.urls import URL_PATTERN
from catalogprep.operators import fetch as fx
from catalogprep.operators import images as im
from catalogprep.operators import store as st
from catalogprep.session import new_run_dir
from catalogprep.sources import sinks
from catalogprep.sources import store as store_io
from catalogprep.sources.tables import (FASHION, IMAGE_LINKS, REMOTE_IMAGES, STORED_FILES, path_exists,
                                        read_table)

STAGES = ("plan", "report", "files")
RETRY_OUTCOMES = ("no_response", "unreadable", "bad_shape")
# Requests, about, whose answers a live fetch saves at a time: what a stop can lose.
SLICE_REQUESTS = 100_000


def load(spark: SparkSession, data_dir: str):
    """The link, stored-file and recorded-response tables of a data folder."""
    return (read_table(spark, data_dir, IMAGE_LINKS), read_table(spark, data_dir, STORED_FILES),
            read_table(spark, data_dir, REMOTE_IMAGES))


def plan_requests(links: DataFrame, stored: DataFrame, folder: str = FASHION, keep_raw_name: bool = False,
                  level: int = 1) -> DataFrame:
    """Every distinct request of the links valid at ``level`` with its planning status: 'stored_before' (file
    already in the folder), 'bad_name', 'lost_name' or 'ok' (to fetch)."""
    requests = fx.requests_for(links, keep_raw_name=keep_raw_name, level=level)
    names = st.name_keys(stored, folder)
    before = requests.join(names, "file_name", "left_semi").withColumn("status", F.lit("stored_before"))
    return before.unionByName(fx.settle_requests(fx.pending_requests(requests, names)))


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written completely (its commit marker exists)."""
    return path_exists(spark, path + "/_SUCCESS")


def fetch_once(spark: SparkSession, accepted: DataFrame, responses: DataFrame | None, report_path: str,
               transport=None, in_flight: int = fx.MAX_IN_FLIGHT, slice_requests: int = SLICE_REQUESTS,
               max_open: int | None = None) -> DataFrame:
    """The fetch report of ``accepted`` requests, written once to ``report_path`` and read back.

    A live fetch writes the report in slices of about ``slice_requests`` requests. Slices that an earlier attempt
    completed are not fetched again. Recorded responses are joined in one go.
    """
    plan_path = f"{report_path}_slices"
    if not _complete(spark, plan_path):
        n = 1 if transport is None else max(1, -(-accepted.count() // slice_requests))
        sinks.write_table(spark.range(n).coalesce(1), plan_path)
    slices = spark.read.parquet(plan_path).count()
    for i in range(slices):
        path = f"{report_path}/slice={i}"
        if not _complete(spark, path):
            part = accepted.where(F.pmod(F.xxhash64("image_url"), F.lit(slices)) == i)
            sinks.write_table(fx.fetch_from_table(part, responses) if transport is None
                              else fx.fetch_with(part, transport, in_flight, max_open=max_open), path)
    return read_report(spark, report_path)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """All slices of a complete fetch report."""
    return spark.read.parquet(report_path).drop("slice")


def outcomes(planned: DataFrame, report: DataFrame, min_side: int = im.MIN_SIDE) -> DataFrame:
    """One outcome per request: planning status, else fetch error, else decode verdict, else 'fetched'.

    Only bodies of successful fetches are decoded.
    """
    decoded = im.image_shapes(report.where(F.col("error").isNull()), content_col="body")
    verdicts = (report.where(F.col("error").isNotNull()).select("image_url", "file_name",
                                                              F.col("error").alias("outcome"))
              .unionByName(decoded.select(
                  "image_url", "file_name",
                  F.when(~F.col("readable"), "unreadable")
                  .when((F.col("width") < min_side) | (F.col("height") < min_side), "bad_shape")
                  .otherwise("fetched").alias("outcome"))))
    not_fetched = planned.where(F.col("status") != "ok").select("image_url", "file_name",
                                                                F.col("status").alias("outcome"))
    return not_fetched.unionByName(verdicts)


def sync_image_store(links: DataFrame, stored: DataFrame, store_dir: str, work_dir: str,
                     responses: DataFrame | None = None, transport=None, folder: str = FASHION,
                     stop_after: str | None = None, keep_raw_name: bool = False, min_side: int = im.MIN_SIDE,
                     in_flight: int = fx.MAX_IN_FLIGHT, slice_requests: int = SLICE_REQUESTS, level: int = 1,
                     max_open: int | None = None) -> dict:
    """Run (or resume) one sync of ``folder``; accepted files are written into ``store_dir``.

    ``stored`` is the folder listing at the start of the run; ``work_dir`` holds the plan, the fetch report and
    the outcomes, so running again with the same ``work_dir`` resumes. ``stop_after`` ends the attempt after
    'plan', 'report' or 'files', as an interrupted run would.

    ``keep_raw_name`` saves files under the last part of their URL, ``min_side`` is the shortest side that an image may
    have (0 keeps all readable ones), and ``in_flight`` bounds the requests each task has open, ``max_open`` those of the whole job. ``level`` is how strictly
    links are checked: 1 for URL syntax, 0 for any text.
    """
    spark = links.sparkSession
    paths = {n: f"{work_dir}/{n}" for n in ("plan", "fetch_report", "outcomes", "new_images", "counts")}
    if not _complete(spark, paths["plan"]):
        sinks.write_table(plan_requests(links, stored, folder, keep_raw_name, level), paths["plan"])
    planned = spark.read.parquet(paths["plan"])
    if stop_after == "plan":
        return paths

    report = fetch_once(spark, planned.where(F.col("status") == "ok").select("image_url", "file_name"),
                        responses, paths["fetch_report"], transport, in_flight, slice_requests, max_open)
    if stop_after == "report":
        return paths

    result = outcomes(planned, report, min_side)
    sinks.write_table(result, paths["outcomes"])
    done = spark.read.parquet(paths["outcomes"])
    already = store_io.list_store(spark, store_dir, folder).select("file_name")
    accepted = (report.join(done.where(F.col("outcome") == "fetched").select("image_url", "file_name"),
                            ["image_url", "file_name"], "left_semi")
                .join(already, "file_name", "left_anti")
                .select("file_name", F.col("body").alias("content")))
    store_io.write_files(accepted, store_dir)
    if stop_after == "files":
        return paths

    before = st.folder_stems(stored, folder)
    fetched_stems = done.where(F.col("outcome") == "fetched").select(file_stem("file_name").alias("image_hash"))
    sinks.write_table(fetched_stems.distinct().join(before, "image_hash", "left_anti"), paths["new_images"])
    sinks.write_table(done.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_requests")).coalesce(1),
                      paths["counts"])
    return paths


def run_counts(links: DataFrame, stored: DataFrame, done: DataFrame, folder: str = FASHION) -> DataFrame:
    """One row tallying a sync run: links, valid and invalid URLs, requests, pending, fetched, rejected,
    failed and new images."""
    valid = fx.validate_links(links).select("valid_level1")
    outcome = F.col("outcome")
    fresh = (done.where(outcome == "fetched").select(file_stem("file_name").alias("image_hash")).distinct()
             .join(st.folder_stems(stored, folder), "image_hash", "left_anti"))
    figures = {
        "n_links": valid.agg(F.count(F.lit(1))),
        "n_valid": valid.agg(F.count_if("valid_level1")),
        "n_invalid": valid.agg(F.count_if(~F.col("valid_level1"))),
        "n_requests": done.agg(F.count(F.lit(1))),
        "n_pending": done.agg(F.count_if(outcome != "stored_before")),
        "n_fetched": done.agg(F.count_if(outcome == "fetched")),
        "n_rejected": done.agg(F.count_if(outcome.isin("unreadable", "bad_shape"))),
        "n_failed": done.agg(F.count_if(~outcome.isin("stored_before", "fetched", "unreadable", "bad_shape"))),
        "n_new": fresh.agg(F.count(F.lit(1))),
    }
    one = links.sparkSession.range(1)
    return one.select(*[agg.scalar().cast("long").alias(name) for name, agg in figures.items()])


# ---------------------------------------------------------------------------------------------------------------
# Entry points of (spark, data_dir).

def validate_image_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link with both validity flags; writes valid and invalid rows (level 1) as CSV and their counts."""
    links = read_table(spark, data_dir, IMAGE_LINKS)
    out = new_run_dir(spark, "validate-image-urls")
    sinks.write_table(fx.validate_links(links), f"{out}/links")
    checked = spark.read.parquet(f"{out}/links")
    sinks.write_csv(checked.where("valid_level1").drop("valid_level0", "valid_level1"), f"{out}/valid_csv")
    sinks.write_csv(checked.where(~F.col("valid_level1")).drop("valid_level0", "valid_level1"), f"{out}/invalid_csv")
    sinks.write_table(checked.agg(F.count(F.lit(1)).alias("n_total"), F.count_if("valid_level1").alias("n_valid"),
                                  F.count_if(~F.col("valid_level1")).alias("n_invalid")), f"{out}/counts")
    return checked.select("link_id", "image_url", "valid_level0", "valid_level1")


def download_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file name each image link is saved under."""
    return fx.download_targets(read_table(spark, data_dir, IMAGE_LINKS)).select("link_id", "image_url", "raw_name",
                                                                               "file_name")


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch requests of valid links whose file is not already in the fashion folder."""
    links, stored, _ = load(spark, data_dir)
    return fx.pending_requests(fx.requests_for(links), st.name_keys(stored, FASHION))


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending requests with their status: unsafe name, lost a name race, or ok to fetch."""
    links, stored, _ = load(spark, data_dir)
    return fx.settle_requests(fx.pending_requests(fx.requests_for(links), st.name_keys(stored, FASHION)))


def fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What came back for each accepted request, fetched once; the report is written before it is returned."""
    links, stored, responses = load(spark, data_dir)
    work = new_run_dir(spark, "fetch-report")
    paths = sync_image_store(links, stored, f"{work}/store", work, responses, stop_after="report")
    return read_report(spark, paths["fetch_report"])


def sync_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a whole sync into a fresh folder and return one outcome per request."""
    links, stored, responses = load(spark, data_dir)
    work = new_run_dir(spark, "image-sync")
    paths = sync_image_store(links, stored, f"{work}/store", work, responses)
    return spark.read.parquet(paths["outcomes"])


def sync_new_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a whole sync into a fresh folder and return the image ids it added: stems of fetched files that were
    not already a stem in the folder."""
    links, stored, responses = load(spark, data_dir)
    work = new_run_dir(spark, "image-sync")
    paths = sync_image_store(links, stored, f"{work}/store", work, responses)
    return spark.read.parquet(paths["new_images"])


def resume_image_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sync stopped after each stage in turn and restarted until it finishes; returns the final outcomes."""
    links, stored, responses = load(spark, data_dir)
    work = new_run_dir(spark, "image-sync-resumed")
    for stop in (*STAGES, None):
        paths = sync_image_store(links, stored, f"{work}/store", work, responses, stop_after=stop)
    return spark.read.parquet(paths["outcomes"])


def fetch_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of a sync run that a later run would try again, with the last error."""
    done = sync_outcomes(spark, data_dir)
    retry = F.col("outcome").startswith("http_") | F.col("outcome").isin(*RETRY_OUTCOMES)
    return done.where(retry).select("image_url", "file_name", F.col("outcome").alias("last_error"))


def sync_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row tallying a sync run: links, validity, requests, pending, fetched, rejected, failed and new."""
    links, stored, _ = load(spark, data_dir)
    return run_counts(links, stored, sync_outcomes(spark, data_dir))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB). The URL pattern has no lookaround, so DuckDB's engine runs the same text.

URL_CTES_SQL = f"""
WITH checked AS (
  SELECT *, image_url IS NOT NULL AS valid_level0,
         coalesce(regexp_matches(image_url, '{URL_PATTERN.replace("'", "''")}'), false) AS valid_level1
  FROM image_links
), targets AS (
  SELECT link_id, image_url, string_split(image_url, '/')[-1] AS raw_name,
         coalesce(save_name, md5(image_url) || '.jpg') AS file_name, valid_level1
  FROM checked WHERE image_url IS NOT NULL
), pending AS (
  SELECT DISTINCT image_url, file_name FROM targets
  WHERE valid_level1 AND file_name NOT IN (SELECT file_name FROM stored_files WHERE folder = 'fashion')
), settled AS (
  SELECT image_url, file_name,
         CASE WHEN file_name = '' OR contains(file_name, '/') OR contains(file_name, '\\')
                   OR starts_with(file_name, '.') OR starts_with(file_name, '_') THEN 'bad_name'
              WHEN image_url > min(image_url) OVER (PARTITION BY file_name) THEN 'lost_name'
              ELSE 'ok' END AS status
  FROM pending
)
"""

VALIDATE_IMAGE_URLS_SQL = URL_CTES_SQL + "SELECT link_id, image_url, valid_level0, valid_level1 FROM checked"

DOWNLOAD_TARGETS_SQL = URL_CTES_SQL + "SELECT link_id, image_url, raw_name, file_name FROM targets"

PENDING_DOWNLOADS_SQL = URL_CTES_SQL + "SELECT image_url, file_name FROM pending"

DISTINCT_REQUESTS_SQL = URL_CTES_SQL + "SELECT image_url, file_name, status FROM settled"

FETCH_REPORT_SQL = URL_CTES_SQL + """
SELECT s.image_url, s.file_name,
       CASE WHEN regexp_matches(lower(s.image_url), '^https?://') THEN r.status END AS http_status,
       CASE WHEN regexp_matches(lower(s.image_url), '^https?://') THEN CAST(octet_length(r.body) AS BIGINT) END
         AS n_bytes,
       CASE WHEN regexp_matches(lower(s.image_url), '^https?://') THEN r.body END AS body,
       CASE WHEN NOT regexp_matches(lower(s.image_url), '^https?://') THEN 'unsupported_scheme'
            WHEN r.url IS NULL THEN 'no_response'
            WHEN r.status = 200 THEN NULL
            ELSE 'http_' || CAST(r.status AS VARCHAR) END AS error
FROM settled s LEFT JOIN remote_images r ON r.url = s.image_url
WHERE s.status = 'ok'
"""
