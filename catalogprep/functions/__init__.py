"""Column expressions used across the jobs; all but the image decode run as built-in JVM expressions."""

from catalogprep.functions.boxes import (IMAGES_SCHEMA, json_failure, parse_images, round_half_even,
                                         thumbnail_height)
from catalogprep.functions.images import decode_image, decode_image_bytes, image_format
from catalogprep.functions.paths import (file_extension, file_stem, image_file_name, image_path, is_hidden_name,
                                         path_depth, path_token, path_tokens)
from catalogprep.functions.urls import (URL_PATTERN, hashed_name, is_fetchable_scheme, is_url, raw_name,
                                        target_name, unsafe_file_name, url_hash)

__all__ = [
    "IMAGES_SCHEMA", "URL_PATTERN", "decode_image", "decode_image_bytes", "file_extension", "file_stem",
    "hashed_name", "image_file_name", "image_format", "image_path", "is_fetchable_scheme", "is_hidden_name",
    "is_url", "json_failure", "parse_images", "path_depth", "path_token", "path_tokens", "raw_name",
    "round_half_even", "target_name", "thumbnail_height", "unsafe_file_name", "url_hash",
]
