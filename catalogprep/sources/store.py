"""Image folders on shared storage: listing, decoding, atomic writes and guarded removal.

Listing and decoding use Spark's ``binaryFile`` and ``image`` sources, so a folder is read in parallel. Files whose names are
known are opened by name instead, which takes far less time a file. Writing files is a ``foreachPartition`` over rows of ``(file_name, content)``: each body is written
under a temporary name in the target folder and renamed into place, so a lost task or a stopped run never leaves a
partial file under a final name, and a retried task simply rewrites the same files. The folder may be on HDFS, S3 or
Google Cloud Storage, as far as Arrow's file systems can open it on the executors; a plain path must be mounted on all.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogprep.functions.urls import unsafe_file_name
from catalogprep.session import local_path
from catalogprep.sources.tables import path_exists

LISTING_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])
FILE_SCHEMA = T.StructType([*LISTING_SCHEMA, T.StructField("content", T.BinaryType())])
# Bytes of file contents that a task holds before it passes them on.
READ_BYTES = 16 << 20
STAGING_PREFIX = "_staging-"


def list_store(spark: SparkSession, folder_dir: str, folder: str) -> DataFrame:
    """``folder, file_name, n_bytes, modified_at`` of the files in a folder; a missing folder is empty.

    The file content column is pruned from the scan, so listing reads no file bodies. Like every Spark file
    source it skips names starting with '.' or '_' (temporary files).
    """
    if not path_exists(spark, folder_dir):
        return spark.createDataFrame([], LISTING_SCHEMA)
    scan = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder_dir)
    return scan.select(F.lit(folder).alias("folder"), F.substring_index("path", "/", -1).alias("file_name"),
                       F.col("length").alias("n_bytes"), F.col("modificationTime").alias("modified_at"))


def _read_named(folder_dir: str, folder: str):
    """Rows of ``FILE_SCHEMA`` for the names that exist, passed on whenever ``READ_BYTES`` of contents are held."""
    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*found), (pa.string(), pa.string(), pa.int64(), pa.timestamp("us", "UTC"), pa.binary()))], FILE_SCHEMA.names)

    def read(batches):
        store, target = open_folder(folder_dir)
        for batch in batches:
            found, held = [], 0
            for info in store.get_file_info([f"{target}/{name}" for name in batch.column(0).to_pylist()]):
                if info.type != fs.FileType.File:
                    continue
                with store.open_input_stream(info.path) as handle:
                    found.append((folder, info.base_name, info.size, info.mtime, handle.read()))
                held += info.size
                if held >= READ_BYTES:
                    yield rows(found)
                    found, held = [], 0
            if found:
                yield rows(found)

    return read


def read_files(names: DataFrame, folder_dir: str, folder: str) -> DataFrame:
    """``list_store`` with each file's ``content``, for the files of a folder that ``names`` (distinct ``file_name``) lists.

    The tasks that hold the names open the files. The folder is never listed, and a file costs no scan of its own, as it does
    in Spark's file sources. Names that ``write_files`` never writes are skipped; a missing folder is empty.
    """
    safe = names.where(~unsafe_file_name("file_name")).select("file_name")
    return safe.mapInArrow(_read_named(folder_dir, folder), FILE_SCHEMA)


def read_store_images(spark: SparkSession, folder_dir: str) -> DataFrame:
    """Decode every file of a folder with Spark's image source: ``file_name, readable, width, height,
    channels``; files that do not decode are kept as unreadable."""
    images = spark.read.format("image").option("dropInvalid", "false").load(folder_dir)
    ok = F.col("image.width") > 0
    return images.select(F.substring_index("image.origin", "/", -1).alias("file_name"), ok.alias("readable"),
                         F.when(ok, F.col("image.width")).alias("width"),
                         F.when(ok, F.col("image.height")).alias("height"),
                         F.when(ok, F.col("image.nChannels")).alias("channels"))


def read_pixels(spark: SparkSession, folder_dir: str) -> DataFrame:
    """``file_name, width, height, channels, data`` of the files of a folder that Spark's image source decodes; others
    are left out."""
    images = (spark.read.format("image").option("dropInvalid", "true").option("ignoreCorruptFiles", "true")
              .load(folder_dir))
    return images.select(F.substring_index("image.origin", "/", -1).alias("file_name"), "image.width", "image.height",
                         F.col("image.nChannels").alias("channels"), "image.data")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that a folder's path names, and the folder's path there. Storage that cannot be reached is an
    error, never a local folder."""
    path = local_path(uri)
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _write_partition(folder_dir: str, rows) -> None:
    store, target = open_folder(folder_dir)
    for row in rows:
        temp = f"{target}/{STAGING_PREFIX}{uuid.uuid4().hex}"
        try:
            with store.open_output_stream(temp) as handle:
                handle.write(bytes(row["content"]))
            store.move(temp, f"{target}/{row['file_name']}")
        except BaseException:
            if store.get_file_info(temp).type == fs.FileType.File:
                store.delete_file(temp)
            raise


class WrittenFiles:
    """The files one ``write_files`` call wrote: the folder and a table of their names. Only this record can
    authorise ``prune_store`` to remove anything."""

    def __init__(self, folder_dir: str, names: DataFrame):
        self.folder_dir = folder_dir
        self.names = names


def write_files(files: DataFrame, folder_dir: str) -> WrittenFiles:
    """Write each row's ``content`` to ``folder_dir/file_name`` atomically (temporary name, then rename).

    Unsafe names (empty, with a separator, or starting with '.' or '_') are never written. Returns the record
    of what was written.
    """
    store, target = open_folder(folder_dir)
    store.create_dir(target)
    safe = files.where(~unsafe_file_name("file_name")).select("file_name", "content")
    safe.foreachPartition(lambda rows: _write_partition(folder_dir, rows))
    return WrittenFiles(folder_dir, safe.select("file_name"))


def prune_store(plan: DataFrame, written: WrittenFiles | None = None, apply: bool = False) -> DataFrame:
    """Return the removal plan (rows with ``file_name``). With ``apply``, also remove the planned files that
    ``written`` (the record returned by ``write_files`` in this run) shows this run wrote, in that folder only.

    Files the run did not write stay in place and stay in the returned plan, for the store's owner to act on.
    """
    if apply and written is not None:
        folder_dir = written.folder_dir
        own = plan.join(written.names, "file_name", "left_semi").where(~unsafe_file_name("file_name"))

        def remove(rows):
            store, target = open_folder(folder_dir)
            for row in rows:
                path = f"{target}/{row['file_name']}"
                if store.get_file_info(path).type == fs.FileType.File:
                    store.delete_file(path)

        own.select("file_name").foreachPartition(remove)
    return plan
