"""Comma-separated taxonomy paths and file names, as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_SEPARATOR = ","
# Token positions read by the labelling job: a row's node is the second-to-last token of its path (paths end
# with a comma), and a leaf's training category is the node at zero-based token 3 of the leaf's path.
NODE_POSITION = -2
CATEGORY_POSITION = 3
IMAGE_EXTENSION = ".jpg"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_tokens(path) -> Column:
    """Split a path on commas, keeping empty tokens (a leading and trailing comma give empty ends)."""
    return F.split(_col(path), PATH_SEPARATOR, -1)


def path_token(path, pos: int) -> Column:
    """Token ``pos`` of a path: zero-based from the start, or counted from the end when negative.

    Out-of-range positions give null instead of failing, so short or malformed paths can be reported.
    """
    tokens = path_tokens(path)
    if pos >= 0:
        return F.get(tokens, F.lit(pos))
    return F.try_element_at(tokens, F.lit(pos))


def path_depth(path) -> Column:
    """Number of non-empty tokens in a path."""
    return F.size(F.filter(path_tokens(path), lambda t: t != F.lit("")))


def file_stem(name) -> Column:
    """Text before the first dot of a file name (empty for names starting with a dot, whole name without one)."""
    return F.substring_index(_col(name), ".", 1)


def file_extension(name) -> Column:
    """Text after the last dot of a file name, null when there is no dot."""
    n = _col(name)
    return F.when(F.instr(n, ".") > 0, F.substring_index(n, ".", -1))


def is_hidden_name(name) -> Column:
    """Names starting with '.' or '_', which folder scans skip."""
    n = _col(name)
    return n.startswith(".") | n.startswith("_")


def image_file_name(image_hash, extension: str = IMAGE_EXTENSION) -> Column:
    """``<hash>.jpg``: the name an image id is stored under, whatever its real format."""
    return F.concat(_col(image_hash), F.lit(extension))


def image_path(image_hash, folder: str | None = None, extension: str = IMAGE_EXTENSION) -> Column:
    name = image_file_name(image_hash, extension)
    return name if folder is None else F.concat(F.lit(folder.rstrip("/") + "/"), name)
