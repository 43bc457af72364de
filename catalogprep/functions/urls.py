"""URL identity, download names and URL syntax checks, as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogprep.functions.paths import IMAGE_EXTENSION

# Accepted URL syntax at validation level 1. Scheme http, https, ftp or ftps in any case; optional credentials;
# host `localhost`, a dotted IPv4 address, or dot-separated labels of letters (any script), digits and inner
# hyphens ending in a top-level label of two or more letters; optional port; then nothing, or '/', '?' or '#'
# followed by anything. No white space anywhere. Written without lookaround so RE2-style engines accept it too.
_WS = r"\s\p{Z}"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_LABEL = r"[\p{L}0-9]+(?:-+[\p{L}0-9]+)*"
URL_PATTERN = (
    r"^(?i:https?|ftps?)://"
    rf"(?:[^{_WS}:@/?#]+(?::[^{_WS}@/?#]*)?@)?"
    rf"(?:localhost|{_OCTET}(?:\.{_OCTET}){{3}}|(?:{_LABEL}\.)+\p{{L}}{{2,}})"
    r"(?::[0-9]+)?"
    rf"(?:[/?#][^{_WS}]*)?\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_hash(url) -> Column:
    """Lowercase hex MD5 of the UTF-8 URL text, unchanged: the identity of a product or image."""
    return F.md5(_col(url))


def raw_name(url) -> Column:
    """Text after the last '/', query string included; the whole text when there is no '/'."""
    return F.substring_index(_col(url), "/", -1)


def hashed_name(url, extension: str = IMAGE_EXTENSION) -> Column:
    return F.concat(url_hash(url), F.lit(extension))


def target_name(url, save_name=None, keep_raw_name: bool = False) -> Column:
    """File name a download is saved under: the raw name if asked, else the given name, else ``<md5>.jpg``."""
    if keep_raw_name:
        return raw_name(url)
    if save_name is None:
        return hashed_name(url)
    return F.coalesce(_col(save_name), hashed_name(url))


def is_url(url, level: int = 1) -> Column:
    """Level 0 accepts any non-null text; any other level also requires the syntax of ``URL_PATTERN``.

    Never null, so a validity split puts every row on exactly one side.
    """
    u = _col(url)
    if not level:
        return u.isNotNull()
    return F.coalesce(u.rlike(URL_PATTERN), F.lit(False))


def is_fetchable_scheme(url) -> Column:
    """Only http and https are fetched; other schemes are reported, never requested."""
    return F.coalesce(F.lower(_col(url)).rlike(r"^https?://"), F.lit(False))


def unsafe_file_name(name) -> Column:
    """Names a download may not use: empty, with a path separator, or starting with '.' or '_'."""
    n = _col(name)
    return (n.isNull() | (n == "") | n.contains("/") | n.contains("\\") | n.startswith(".") | n.startswith("_"))
