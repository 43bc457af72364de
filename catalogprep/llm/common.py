"""Shared helpers of the text operators: saved intermediate tables, labelled splits, and word splitting on bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.session import new_run_dir

# UTF-8 text with A-Z lower-cased and every ASCII character that is not a letter or digit turned into a space, so
# that ``translate(ASCII_WORDS).split()`` gives the words; bytes from 0x80 up belong to words.
ASCII_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

# Pieces of a text that are located at a time: an array that grows by one element is copied each time.
PIECES = 64


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def saved(df: DataFrame, name: str, **options: int) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back: later steps neither recompute it nor depend on
    the executors that made it. ``options`` are those of Spark's Parquet writer."""
    path = new_run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a split that depends on nothing but the id. A null id
    counts as remainder 0 of the empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % divisor


def hash_fraction(column: Column, fraction: Column | float) -> Column:
    """Whether a row falls into a sample of about ``fraction`` of all rows, the same rows on every run."""
    return F.pmod(F.xxhash64(column), F.lit(1 << 30)) < fraction * F.lit(float(1 << 30))


def row_key() -> Column:
    """A number that tells documents apart even if ids are missing or repeat; exact repeats of a document share it."""
    return F.xxhash64("doc_id", "text")


def located(pieces: Column, add: Callable[[Column, Column], Column], spans: str) -> Column:
    """Spans of a text that is given as an array of pieces. ``add(done, piece)`` takes and returns a structure of ``end``, the
    length of all pieces so far, and ``spans``, an array of type ``spans``. Takes time in proportion to the pieces."""
    def block(done: Column, part: Column) -> Column:
        start = F.struct(F.element_at(done, -1)["end"].alias("end"), none.alias("spans"))
        return F.concat(done, F.array(F.aggregate(part, start, add)))

    none = F.array().cast(spans)
    parts = F.transform(F.array(pieces), lambda p: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(p), F.lit(1)), F.lit(PIECES)), lambda i: F.slice(p, i, PIECES)))[0]
    first = F.array(F.struct(F.lit(0).alias("end"), none.alias("spans")))
    return F.flatten(F.transform(F.aggregate(parts, first, block), lambda done: done["spans"]))
