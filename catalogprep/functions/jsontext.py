"""JSON texts: exact validity, as a built-in Column expression, and the fields of entries whose fields are not known."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value, with nothing but white space around it; false for null.

    Spark's JSON functions stop reading where the value ends, so text behind it goes unnoticed. Inside a list that text
    breaks the list, or changes its length, unless it closes the list early; then one more element makes no difference.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))


_FIELDS = "array<struct<section: string, field: string, kind: string, text_value: string, number_value: double>>"
_ARROW_FIELDS = pa.list_(pa.struct([(name, pa.string()) for name in ("section", "field", "kind", "text_value")]
                                   + [("number_value", pa.float64())]))
_KINDS = {'"': "string", "[": "list", "{": "object", "t": "boolean", "f": "boolean", "n": "null"}
# A whole string, or white space outside strings.
_STRING_OR_SPACE = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*")|\s+')


def _members(text: str, at: int) -> dict[str, str]:
    """The members of the object that starts at ``at``, each with its value as written. ``text`` has no spare white space."""
    decode, found = json.JSONDecoder(strict=False).raw_decode, {}
    while text[at:at + 2] != "{}" and text[at] != "}":
        name, start = decode(text, at + 1)
        _, at = decode(text, start + 1)
        found[name] = text[start + 1:at]
    return found


def _field(section: str, name: str, value: str) -> dict:
    kind = _KINDS.get(value[0], "number")
    text = json.loads(value, strict=False) if kind == "string" else None if kind in ("number", "null") else value
    # Half of a surrogate pair is no character.
    name, text = (x and x.encode("utf-8", "replace").decode() for x in (name, text))
    return {"section": section, "field": name, "kind": kind, "text_value": text,
            "number_value": float(value) if kind == "number" else None}


def entry_fields(entry: str) -> Column:
    """Fields of a valid ``{"key": {...}}`` text. Members of an object named ``info`` form a section of their own, without
    ``images``. Spark's JSON functions rewrite nested values; this keeps them as written, so it runs in Arrow batches."""
    def fields(entries: pa.Array) -> pa.Array:
        rows = []
        for entry in entries:
            (value,) = _members(_STRING_OR_SPACE.sub(r"\1", entry.as_py()), 0).values()
            top, info = _members(value, 0), {}
            if top.get("info", "").startswith("{"):
                info = _members(top.pop("info"), 0)
                info.pop("images", None)
            rows.append([_field(s, *member) for s, part in (("top", top), ("info", info)) for member in part.items()])
        return pa.array(rows, _ARROW_FIELDS)

    return F.arrow_udf(fields, _FIELDS)(F.col(entry))
