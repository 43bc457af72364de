"""Stored image files: readability and shape, audits, acceptance and format checks.

Decoding runs once per file in Arrow batches (``functions.images.decode_image``); everything after it is a
built-in filter, join or aggregate. Only files that a step actually needs are decoded: the audit decodes just the
``<id>.jpg`` file of each id, not every name in the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogprep.functions.boxes import thumbnail_height
from catalogprep.functions.images import decode_image, image_format
from catalogprep.functions.paths import file_stem, image_file_name

MIN_SIDE = 100
THUMB_WIDTH = 100


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out evenly for Python work. A table may have many splits of which few hold rows: those in which one of its
    row groups starts. Without this, such a table would be decoded in as few tasks."""
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def image_shapes(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Every file with ``readable`` and, when readable, ``width, height, channels`` (null otherwise)."""
    return (spread(files).withColumn("__img", decode_image(F.col(content_col)))
            .select("*", F.coalesce(F.col("__img.readable"), F.lit(False)).alias("readable"),
                    F.col("__img.width").alias("width"), F.col("__img.height").alias("height"),
                    F.col("__img.channels").alias("channels"))
            .drop("__img"))


def accept_images(shapes: DataFrame, shape_check: bool = True, min_side: int = MIN_SIDE) -> DataFrame:
    """Readable images and, with ``shape_check``, both sides at least ``min_side``; channels do not matter."""
    cond = F.col("readable")
    if shape_check:
        cond = cond & (F.col("width") >= min_side) & (F.col("height") >= min_side)
    return shapes.where(cond)


def verdict(has_file, readable, width, height, min_side: int = MIN_SIDE):
    """First that applies: missing, unreadable, bad_shape, else ok."""
    return (F.when(~has_file, F.lit("missing"))
            .when(~readable, F.lit("unreadable"))
            .when((width < min_side) | (height < min_side), F.lit("bad_shape"))
            .otherwise(F.lit("ok")))


def audit_images(files: DataFrame, image_hashes: DataFrame | None = None, min_side: int = MIN_SIDE) -> DataFrame:
    """Per folder and id: ``folder, image_hash, verdict``.

    Ids default to the distinct stems of each folder's names. The file checked for id ``h`` is the one named
    exactly ``h.jpg``; a missing or zero-byte file is 'missing'. ``image_hashes`` (``folder, image_hash``)
    audits given ids instead.
    """
    non_empty = files.where(F.col("n_bytes") > 0)
    if image_hashes is None:
        image_hashes = files.select("folder", file_stem("file_name").alias("image_hash")).distinct()
        # The file of a folder's own stem h is the name equal to h.jpg: a row-wise test, no join of contents.
        candidates = non_empty.where(F.col("file_name") == image_file_name(file_stem("file_name")))
    else:
        wanted = image_hashes.select("folder", image_file_name("image_hash").alias("file_name"))
        candidates = non_empty.join(wanted.distinct(), ["folder", "file_name"], "left_semi")
    expected = image_hashes.select("folder", "image_hash", image_file_name("image_hash").alias("file_name"))
    # Rows sharing (folder, file_name) are copies of one file; keep one decoded row per name.
    decoded = (image_shapes(candidates).select("folder", "file_name", "readable", "width", "height")
               .dropDuplicates(["folder", "file_name"]))
    joined = expected.join(decoded, ["folder", "file_name"], "left")
    return joined.select("folder", "image_hash",
                         verdict(F.col("readable").isNotNull(), F.col("readable"), F.col("width"),
                                 F.col("height"), min_side).alias("verdict"))


def invalid_files(files: DataFrame, audit: DataFrame) -> DataFrame:
    """Files to remove after an audit: those of 'unreadable' and 'bad_shape' ids (``folder, file_name``)."""
    doomed = audit.where(F.col("verdict").isin("unreadable", "bad_shape"))
    return (doomed.select("folder", image_file_name("image_hash").alias("file_name"))
            .join(files.select("folder", "file_name", "n_bytes"), ["folder", "file_name"]))


def image_formats(files: DataFrame, content_col: str = "content") -> DataFrame:
    """``format`` from the leading bytes and ``mislabelled``: a .jpg/.jpeg name whose bytes are not JPEG."""
    fmt = image_format(content_col)
    jpeg_name = F.lower("file_name").rlike(r"\.jpe?g$")
    return files.select("folder", "file_name", fmt.alias("format"),
                        (jpeg_name & F.coalesce(fmt != "jpeg", F.lit(True))).alias("mislabelled"))


def thumbnail_sizes(shapes: DataFrame, thumb_width: int = THUMB_WIDTH) -> DataFrame:
    """Readable images with ``thumb_width`` and ``thumb_height`` = floor(height * (thumb_width / width))."""
    return (shapes.where("readable")
            .withColumn("thumb_width", F.lit(thumb_width))
            .withColumn("thumb_height", thumbnail_height("width", "height", thumb_width)))


THUMBNAIL_SCHEMA = "file_name string, width int, height int, thumb_width int, thumb_height int, thumbnail binary"


def thumbnails(pixels: DataFrame, thumb_width: int = THUMB_WIDTH) -> DataFrame:
    """Images resized to ``thumb_width`` wide by area averaging and encoded as PNG. The height is that of
    ``thumbnail_sizes``, but at least one pixel.

    ``pixels`` is what ``sources.store.read_pixels`` returns: Spark decodes the files, this step only shrinks them.
    """
    import numpy as np
    import pandas as pd

    from catalogprep.functions.images import encode_png, resize_area

    def make(batches):
        for pdf in batches:
            out = []
            for name, width, height, channels, data in pdf.itertuples(index=False):
                image = np.frombuffer(data, np.uint8).reshape(height, width, channels)
                # Spark stores colours as blue, green, red.
                image = image[:, :, [2, 1, 0, 3][:channels]] if channels > 1 else image
                thumb_height = max(1, int(height * (float(thumb_width) / width)))
                small = resize_area(image, thumb_width, thumb_height)
                out.append((name, width, height, thumb_width, thumb_height, encode_png(small)))
            yield pd.DataFrame(out, columns=["file_name", "width", "height", "thumb_width", "thumb_height",
                                             "thumbnail"])

    return pixels.select("file_name", "width", "height", "channels", "data").mapInPandas(make, THUMBNAIL_SCHEMA)
