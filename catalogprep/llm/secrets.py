"""Find credentials in texts and tell live-looking ones from published examples by who else has them.

Three kinds of candidates are found by their form: values assigned to a secret-like name, cloud access keys, and long
hexadecimal strings. A fourth, any long mixed string of letters and digits, is too common to count by form alone; the
corpus decides. Every candidate's value is hashed and counted over all documents by distinct repositories and owners: a
value that many repositories of many owners hold is a copied example, and so is one that a single owner repeats in a great
many repositories. Any other looks like a live credential, also if a few others have copied it. Equal texts count once,
since a copy of a whole text says nothing about the values in it.

Everything runs as built-in column expressions. Positions come from splitting a text at the matches: the lengths of the
pieces and matches before a match add up to where it starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.llm.common import documents, located, saved
from catalogprep.operators.joins import attach_key_stats

# Patterns by kind, in the order in which spans with the same start are listed. A value is the pattern's first group.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
    "opaque": r"([A-Za-z0-9+/_-]{32,})",
}
KINDS = list(PATTERNS)
BASE = KINDS[:3]
# What a value must hold besides its form: six characters if assigned; if opaque, 16 characters in a row that mix digits and
# letters of both cases. Links, paths and titles have these in parts of their own, between slashes and hyphens.
VALUE = {"assign": "^.{6}",
         "opaque": "(?<![A-Za-z0-9+])(?=[A-Za-z+]*[0-9])(?=[A-Z0-9+]*[a-z])(?=[a-z0-9+]*[A-Z])[A-Za-z0-9+]{16}"}
# A copied example is held by at least so many repositories and owners, or by so many repositories of any owners.
MIN_REPOSITORIES, MIN_OWNERS = 10, 5
MANY_REPOSITORIES = 1000
REDACTED = "[REDACTED]"

_SPANS = "array<struct<start: int, kind: int, end: int, hash: string>>"


def _digest(match: Column, kind: str) -> Column:
    return F.sha2(F.regexp_extract(match, PATTERNS[kind], 1), 256)


def _is_value(match: Column, kind: str) -> Column:
    return F.regexp_extract(match, PATTERNS[kind], 1).rlike(VALUE.get(kind, ""))


def _pieces(text: Column, kind: str) -> Column:
    """The text as alternating ``gap`` and ``match``; the last match is null."""
    return F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"),
                        F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)).alias("match"))


def _spans(text: Column, kind: str) -> Column:
    """``start, kind, end, hash`` of a kind's candidates; positions are code points, ``end`` is exclusive."""
    def add(done: Column, x: Column) -> Column:
        start = done["end"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        _digest(x["match"], kind).alias("hash"))
        return F.struct(end.alias("end"), F.when(_is_value(x["match"], kind), F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(PATTERNS[kind]), located(_pieces(text, kind), add, _SPANS)).otherwise(F.array().cast(_SPANS))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "doc_id",
                 owner: str = "source", min_repositories: int = MIN_REPOSITORIES, min_owners: int = MIN_OWNERS,
                 many_repositories: int = MANY_REPOSITORIES) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``: its candidates by start and kind, each with ``copied``, whether at least
    ``min_repositories`` repositories and ``min_owners`` owners, or ``many_repositories`` repositories, hold its value in the
    corpus, and the numbers of owners and repositories that do.

    Null and empty texts have no candidates. Missing owners count as one owner, missing repositories as one repository. Of
    equal texts, only one owner and repository count.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = saved(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
        F.xxhash64(F.lit(0), repository).alias("repository"), F.xxhash64(F.lit(0), owner).alias("owner"),
        F.xxhash64(value).alias("content"),
        F.array_sort(F.concat(*[_spans(value, kind) for kind in KINDS])).alias("spans")), "secret-candidates")
    single = rows.select("row", "repository", "owner", "content", F.explode("spans").alias("span"))
    holders = saved(
        single.groupBy(F.col("span.hash").alias("hash"), "content")
        .agg(F.min(F.struct("owner", "repository")).alias("holder"), F.count("row").alias("n"))
        .groupBy("hash", "holder.owner", "holder.repository").agg(F.sum("n").alias("n"))
        .groupBy("hash", "owner").agg(F.count("repository").alias("repositories"), F.sum("n").alias("n"))
        .groupBy("hash").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"),
                             F.sum("n").alias("n")), "secret-holders")
    copied = ((F.col("repositories") >= min_repositories) & (F.col("owners") >= min_owners)
              | (F.col("repositories") >= many_repositories))
    # The spans of a popular value stay where they are.
    counted = attach_key_stats(single.select("row", "span", F.col("span.hash").alias("hash")), holders, "hash", "n")
    judged = (counted.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("span.*", copied.alias("copied"), "owners", "repositories"))).alias("judged")))
    none = F.array().cast(judged.schema["judged"].dataType)
    return rows.join(judged, "row", "left").select("doc_id", F.coalesce("judged", none).alias("spans"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: candidates of each kind found by form (counts, and a digest of their positions), all spans reported,
    and how many of them look live or are copied examples. Opaque strings are reported only if they look live. A document
    counts as a repository and its source as the owner."""
    found = find_secrets(documents(spark, data_dir))
    base = F.filter("spans", lambda s: s["kind"] < len(BASE))
    reported = F.filter("spans", lambda s: (s["kind"] < len(BASE)) | ~s["copied"])
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(BASE)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(reported).alias("spans"),
                        F.size(F.filter("spans", lambda s: ~s["copied"])).cast("long").alias("n_live"),
                        F.size(F.filter("spans", lambda s: s["copied"])).cast("long").alias("n_copied"))


def redact_live(docs: DataFrame) -> DataFrame:
    """Documents with live-looking credentials replaced by a mark; copied examples and all other text stay."""
    live = (find_secrets(docs).select("doc_id", F.explode("spans").alias("span")).where("NOT span.copied")
            .groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("span.hash").alias("__live")))
    text = F.col("text")
    for kind in KINDS:
        def hidden(match: Column, kind=kind) -> Column:
            kept = F.length(match) - F.length(F.regexp_extract(match, PATTERNS[kind], 1))
            return F.when(F.array_contains("__live", _digest(match, kind)),
                          F.concat(F.substring(match, F.lit(1), kept), F.lit(REDACTED))).otherwise(match)
        text = F.array_join(F.flatten(F.transform(_pieces(text, kind), lambda x: F.array(x["gap"], hidden(x["match"])))), "")
    joined = docs.join(live, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
    return joined.withColumn("text", F.when(F.col("__live").isNull(), F.col("text")).otherwise(text)).select(docs.columns)
