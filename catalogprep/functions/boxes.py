"""Nested detection documents and bounding-box arithmetic, as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogprep.functions.jsontext import is_json

BOX_FIELDS = ("x", "y", "width", "height")


def images_schema(box_fields=BOX_FIELDS) -> T.ArrayType:
    """Schema of a crawl cell: a list of images, each with a list of detections, each with one box whose
    ``box_fields`` are numbers. Extra keys are ignored and a value of the wrong JSON type becomes null for that
    field only."""
    box = T.StructType([T.StructField(f, T.DoubleType()) for f in box_fields])
    detection = T.StructType([T.StructField("category", T.StringType()), T.StructField("bounding_box", box)])
    image = T.StructType([T.StructField("uri", T.StringType()), T.StructField("detections", T.ArrayType(detection))])
    return T.ArrayType(image)


IMAGES_SCHEMA = images_schema()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_images(text, schema: T.DataType = IMAGES_SCHEMA) -> Column:
    """Parse a crawl ``images`` cell; null exactly where ``json_failure`` gives a reason. List elements that are not
    objects become null."""
    t = _col(text)
    each = F.transform(F.from_json(t, T.ArrayType(T.StringType())), lambda e: F.from_json(e, schema.elementType))
    return F.when(json_failure(t).isNull(), F.coalesce(F.from_json(t, schema), each))


def json_failure(text) -> Column:
    """Why a crawl ``images`` cell cannot be flattened, or null when it is a JSON list."""
    t = _col(text)
    return (F.when(t.isNull(), F.lit("null_images"))
            .when(~is_json(t), F.lit("bad_json"))
            .when(F.json_array_length(t).isNull(), F.lit("not_a_list")))


def round_half_even(value) -> Column:
    """Round to the nearest whole number, halves to the even neighbour, as BIGINT; no clipping."""
    return F.bround(_col(value), 0).try_cast("long")


def thumbnail_height(width, height, thumb_width: int = 100) -> Column:
    """Height of a thumbnail ``thumb_width`` wide: floor(height * (thumb_width / width)) in double precision."""
    w = _col(width).cast("double")
    h = _col(height).cast("double")
    return F.floor(h * (F.lit(float(thumb_width)) / w)).cast("int")
