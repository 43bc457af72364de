"""Image links to fetch requests: validation, target names, pending work, name races and the fetch itself.

The fetch is the only step with outside effects. It is planned so Catalyst removes finished and repeated requests
*before* any request is made, bounded per task (requests in flight, body size, timeout), and its report is written
once so retries and later actions read the report instead of fetching again.
"""

from __future__ import annotations

import concurrent.futures
import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogprep.functions.urls import is_fetchable_scheme, is_url, raw_name, target_name, unsafe_file_name
from catalogprep.operators.joins import attach_key_stats, broadcast_if_small

# Transport limits: one attempt per request with this timeout (seconds), at most this many requests in flight
# per task, and bodies larger than the cap are cut off and reported as failed.
REQUEST_TIMEOUT = 3.0
MAX_IN_FLIGHT = 16
MAX_BODY_BYTES = 32 * 1024 * 1024

REPORT_SCHEMA = T.StructType([
    T.StructField("image_url", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def validate_links(links: DataFrame, url_col: str = "image_url") -> DataFrame:
    """Add ``valid_level0`` (not null) and ``valid_level1`` (also URL syntax); never null."""
    return links.withColumns({"valid_level0": is_url(url_col, 0), "valid_level1": is_url(url_col, 1)})


def download_targets(links: DataFrame, url_col: str = "image_url", name_col: str | None = "save_name",
                     keep_raw_name: bool = False) -> DataFrame:
    """Add ``raw_name`` and ``file_name`` (raw name if asked, else the given name, else ``<md5>.jpg``) to links
    with a URL."""
    name = F.col(name_col) if name_col else None
    return (links.where(F.col(url_col).isNotNull())
            .withColumn("raw_name", raw_name(url_col))
            .withColumn("file_name", target_name(url_col, name, keep_raw_name)))


def requests_for(links: DataFrame, url_col: str = "image_url", name_col: str | None = "save_name",
                 keep_raw_name: bool = False, level: int = 1) -> DataFrame:
    """Distinct ``(image_url, file_name)`` requests of the links valid at ``level``."""
    valid = links.where(is_url(url_col, level))
    return (download_targets(valid, url_col, name_col, keep_raw_name)
            .select(F.col(url_col).alias("image_url"), "file_name").distinct())


def pending_requests(requests: DataFrame, stored_names: DataFrame) -> DataFrame:
    """Requests whose file name is not already stored (exact, case-sensitive full-name match)."""
    return requests.join(stored_names.select("file_name"), "file_name", "left_anti").select("image_url", "file_name")


def settle_requests(requests: DataFrame) -> DataFrame:
    """Add ``status``: 'bad_name' for unsafe names, else 'lost_name' when another request wants the same name
    with a smaller URL, else 'ok'. Exactly one 'ok' row per safe name.

    The winner per name is a partial aggregate; it is joined back with popular names split off to a broadcast.
    """
    safe = requests.where(~unsafe_file_name("file_name"))
    winners = safe.groupBy("file_name").agg(F.min("image_url").alias("__winner"),
                                            F.count(F.lit(1)).alias("__n"))
    settled = (attach_key_stats(safe, winners, "file_name", "__n")
               .withColumn("status", F.when(F.col("image_url") == F.col("__winner"), "ok").otherwise("lost_name"))
               .drop("__winner", "__n"))
    bad = requests.where(unsafe_file_name("file_name")).withColumn("status", F.lit("bad_name"))
    return settled.unionByName(bad)


# ---------------------------------------------------------------------------------------------------------------
# Transports. A transport turns accepted requests into the report schema above.

def _error_for(status):
    return F.when(status.isNull(), F.lit("no_response")).when(status == 200, F.lit(None).cast("string")) \
        .otherwise(F.concat(F.lit("http_"), status.cast("string")))


def fetch_from_table(requests: DataFrame, responses: DataFrame, url_col: str = "url",
                     max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """Fetch by joining with recorded responses (``url, status, body``): a URL found there answers with its
    status and body, an absent URL never answers. Only http and https are requested; other schemes are
    reported as 'unsupported_scheme' without a lookup. Bodies over ``max_bytes`` are dropped and reported as
    'body_too_large', as the live transport does."""
    fetchable = is_fetchable_scheme("image_url")
    wanted = requests.where(fetchable)
    recorded = responses.select(F.col(url_col).alias("image_url"), F.col("status").alias("http_status"), "body")
    small = broadcast_if_small(wanted)
    if small is not wanted:
        # Few requests: filter the responses where they are read, so bodies of unrequested URLs never move;
        # requests without a recorded response are added back from the small side.
        hits = recorded.join(small, "image_url", "inner")
        misses = wanted.join(hits.select("image_url", "file_name"), ["image_url", "file_name"], "left_anti")
        answered = hits.unionByName(misses.select("image_url", "file_name",
                                                  F.lit(None).cast("int").alias("http_status"),
                                                  F.lit(None).cast("binary").alias("body")))
    else:
        answered = wanted.join(recorded, "image_url", "left")
    too_large = F.coalesce(F.length("body") > max_bytes, F.lit(False))
    fetched = answered.select("image_url", "file_name", F.col("http_status").cast("int").alias("http_status"),
                              F.when(~too_large, F.length("body")).cast("long").alias("n_bytes"),
                              F.when(~too_large, F.col("body")).alias("body"),
                              F.when(too_large, F.lit("body_too_large"))
                              .otherwise(_error_for(F.col("http_status"))).alias("error"))
    skipped = requests.where(~fetchable).select(
        "image_url", "file_name", F.lit(None).cast("int").alias("http_status"),
        F.lit(None).cast("long").alias("n_bytes"), F.lit(None).cast("binary").alias("body"),
        F.lit("unsupported_scheme").alias("error"))
    return fetched.unionByName(skipped)


def http_get(url: str, timeout: float = REQUEST_TIMEOUT, max_bytes: int = MAX_BODY_BYTES):
    """One GET with no retry: (status, body) or (None, None) when the server never answers. Characters that a request
    cannot hold, such as letters beyond ASCII, are percent-encoded."""
    try:
        with urllib.request.urlopen(urllib.parse.quote(url, safe="!#$%&'()*+,/:;=?@[]~"), timeout=timeout) as response:
            return response.status, response.read(max_bytes + 1)
    except urllib.error.HTTPError as err:
        return err.code, err.read(max_bytes + 1) if err.fp else b""
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError):
        return None, None


def fetch_with(requests: DataFrame, get: Callable[[str], tuple] = http_get, in_flight: int = MAX_IN_FLIGHT,
               max_bytes: int = MAX_BODY_BYTES, tasks: int | None = None, max_open: int | None = None) -> DataFrame:
    """Fetch through a Python transport ``get(url) -> (status, body)`` inside Arrow-batched tasks.

    Each task runs at most ``in_flight`` requests at once, so the load on servers is bounded by running tasks
    times ``in_flight``; ``tasks`` spreads the requests over that many partitions first. ``max_open`` bounds the whole job
    instead: its requests are dealt out to so few tasks that all of them together never have more open. Oversized bodies
    are reported as 'body_too_large' and dropped.
    """
    if max_open:
        tasks = min(max_open, requests.sparkSession.sparkContext.defaultParallelism)
        in_flight = max_open // tasks

    def run(batches):
        with concurrent.futures.ThreadPoolExecutor(max_workers=in_flight) as pool:
            for pdf in batches:
                urls = pdf["image_url"].tolist()
                fetchable = [u.lower().startswith(("http://", "https://")) for u in urls]
                answers = list(pool.map(lambda pair: get(pair[0]) if pair[1] else (None, None),
                                        zip(urls, fetchable)))
                status, body, n_bytes, error = [], [], [], []
                for ok, (code, content) in zip(fetchable, answers):
                    if content is not None and len(content) > max_bytes:
                        content, err = None, "body_too_large"
                    elif not ok:
                        err = "unsupported_scheme"
                    elif code is None:
                        err = "no_response"
                    else:
                        err = None if code == 200 else f"http_{code}"
                    status.append(code)
                    body.append(content)
                    n_bytes.append(None if content is None else len(content))
                    error.append(err)
                yield pd.DataFrame({"image_url": urls, "file_name": pdf["file_name"].tolist(),
                                    "http_status": pd.array(status, dtype="Int32"),
                                    "n_bytes": pd.array(n_bytes, dtype="Int64"), "body": body, "error": error})

    source = requests.repartition(tasks) if tasks else requests
    return source.select("image_url", "file_name").mapInPandas(run, REPORT_SCHEMA)
