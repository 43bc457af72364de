"""Image folders as tables: listings, stems, availability, new and unused files, and usage summaries.

A folder listing is a DataFrame of ``folder, file_name`` (optionally ``n_bytes``, ``modified_at``, ``content``);
it can come from a recorded listing table or from scanning a folder with ``sources.store.list_store``. Files are
identified by the stem of their name (text before the first dot), which is the image id for ``<id>.jpg`` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogprep.functions.paths import file_extension, file_stem, is_hidden_name
from catalogprep.functions.urls import url_hash
from catalogprep.operators.joins import keep_keys


def listing(files: DataFrame) -> DataFrame:
    """``folder, file_name, stem, extension, hidden, is_empty`` for every listed file."""
    return files.select("folder", "file_name", file_stem("file_name").alias("stem"),
                        file_extension("file_name").alias("extension"),
                        is_hidden_name("file_name").alias("hidden"),
                        (F.col("n_bytes") == 0).alias("is_empty"))


def folder_files(files: DataFrame, folder: str) -> DataFrame:
    return files.where(F.col("folder") == folder)


def folder_stems(files: DataFrame, folder: str, column: str = "image_hash") -> DataFrame:
    """Distinct stems of the files in one folder, as a one-column key set."""
    return folder_files(files, folder).select(file_stem("file_name").alias(column)).distinct()


def folder_names(files: DataFrame, folder: str) -> DataFrame:
    """Distinct full file names of one folder."""
    return folder_files(files, folder).select("file_name").distinct()


def stem_keys(files: DataFrame, folder: str, column: str = "image_hash") -> DataFrame:
    """Stems of one folder for semi and anti joins, not de-duplicated: repeats do not change those joins, and a
    plain shuffle under the join lets adaptive execution split a hot key on the other side."""
    return folder_files(files, folder).select(file_stem("file_name").alias(column))


def name_keys(files: DataFrame, folder: str) -> DataFrame:
    """Full file names of one folder for semi and anti joins (see ``stem_keys``)."""
    return folder_files(files, folder).select("file_name")


def mark_available(df: DataFrame, stems: DataFrame, key: str = "image_hash") -> DataFrame:
    """Every row with ``available``: whether its ``key`` is a stem in ``stems`` (null keys are unavailable).

    Written as a semi join and an anti join rather than a left join against distinct stems, so neither side is
    de-duplicated first and adaptive execution can split a hot key; every row lands on exactly one side.
    """
    keys = stems.select(F.col("image_hash").alias(key))
    return (df.join(keys, key, "left_semi").withColumn("available", F.lit(True))
            .unionByName(df.join(keys, key, "left_anti").withColumn("available", F.lit(False))))


def split_by_availability(df: DataFrame, url_col: str, stems: DataFrame) -> DataFrame:
    """Every row with ``image_hash`` (md5 of the URL text, null for a null URL) and ``available``: whether that
    hash is the stem of a stored file. Files are not decoded; every row lands on exactly one side."""
    return mark_available(df.withColumn("image_hash", url_hash(url_col)), stems)


def orphan_stems(files: DataFrame, folder: str, used: DataFrame, used_col: str = "orig_name") -> DataFrame:
    """Distinct stems of a folder that no row of ``used`` refers to (EXCEPT DISTINCT), earlier runs included."""
    stems = folder_stems(files, folder)
    refs = used.select(F.col(used_col).alias("image_hash")).where(F.col("image_hash").isNotNull()).distinct()
    return stems.join(refs, "image_hash", "left_anti")


def prune_plan(files: DataFrame, folder: str, doomed: DataFrame) -> DataFrame:
    """Files of ``folder`` whose stem is in ``doomed`` (column ``image_hash``): ``folder, file_name, n_bytes``."""
    return (folder_files(files, folder).withColumn("image_hash", file_stem("file_name"))
            .join(doomed.select("image_hash"), "image_hash", "left_semi")
            .select("folder", "file_name", "n_bytes"))


def new_stems(files: DataFrame, started_at) -> DataFrame:
    """Per folder, stems of the listing that no file modified before ``started_at`` has: ``folder,
    image_hash``. Stems are compared with stems, so an old file under another extension is not new."""
    stems = files.select("folder", file_stem("file_name").alias("image_hash"), "modified_at")
    before = stems.where(F.col("modified_at") < F.lit(started_at).cast("timestamp")).select("folder", "image_hash")
    return stems.select("folder", "image_hash").distinct().join(before, ["folder", "image_hash"], "left_anti")


def usage_summary(files: DataFrame, referenced: DataFrame) -> DataFrame:
    """Per folder: files, bytes, empty files, and files whose stem is a referenced id of that folder.

    ``referenced`` has ``folder, image_hash``; it is made distinct before the join so a popular id cannot
    multiply file rows.
    """
    refs = referenced.where(F.col("image_hash").isNotNull()).distinct().withColumn("__ref", F.lit(True))
    marked = (files.select("folder", "n_bytes", file_stem("file_name").alias("image_hash"))
              .join(refs, ["folder", "image_hash"], "left"))
    return marked.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_bytes").cast("long").alias("n_bytes"),
        F.count_if(F.col("n_bytes") == 0).alias("n_empty"),
        F.count_if(F.col("__ref").isNotNull()).alias("n_referenced"),
        F.count_if(F.col("__ref").isNull()).alias("n_unreferenced"),
    )


def manifest_files(files: DataFrame, folder: str, manifest: DataFrame, **limits) -> DataFrame:
    """Stored files of ``folder`` named exactly as a manifest entry (column ``file_name``), bytes unchanged.

    Names are matched first, so that file contents are filtered where they are read, never shuffled (see ``keep_keys``,
    which takes ``limits``).
    """
    stored = folder_files(files, folder).select("file_name", "n_bytes", "content")
    return keep_keys(stored, "file_name", manifest, folder_names(files, folder), **limits)


def missing_from_store(files: DataFrame, folder: str, manifest: DataFrame) -> DataFrame:
    """Manifest names with no stored file in ``folder``."""
    return manifest.select("file_name").distinct().join(folder_names(files, folder), "file_name", "left_anti")
