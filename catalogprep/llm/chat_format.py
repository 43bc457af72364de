"""Format conversations with typed content parts into training text, reversibly.

A turn's content is a list of parts: text, images, audio and documents. Text goes into the output as it is; every other
part leaves a placeholder, and in the same order a record of what it refers to and how many tokens the model will see in
its place. The template marks where turns, contents and placeholders begin and end with control strings; inside a text
every character that could begin one is escaped, so the output can always be read back. Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogprep.llm.common import located

# Every control string starts with "<", which escaped text never holds: no two parts together can form one either.
TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
ASSISTANT = "assistant"
KNOWN = ("image", "audio", "document")

PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
PARTS = f"array<{PART}>"

# Tokens that stand for an attachment: one for each image patch of this many pixels across, for each second, or page.
PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1500


def escape(text: Column) -> Column:
    """Text without ``<``; ``unescape`` restores it. Null becomes empty."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def text_parts(text: Column) -> Column:
    """Plain text as a content of one text part."""
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in
               (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"), *nothing))


def _visit(part: Column) -> tuple[Column, Column]:
    """What a part leaves in the output, and how many tokens stand for it (0 for text)."""
    patches = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    tokens = (F.when(part["type"] == "image", patches)
              .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
              .when(part["type"] == "document", part["pages"] * DOCUMENT_TOKENS_PER_PAGE))
    kind = F.coalesce(part["type"], F.lit("text"))
    # A type that is not known may be called like a control string.
    name = F.when(kind.isin(*KNOWN), kind).otherwise(F.concat(F.lit("other:"), escape(kind)))
    shown = F.when(kind == "text", escape(part["text"])).otherwise(F.concat(F.lit("<|"), name, F.lit("|>")))
    return shown, F.coalesce(tokens, F.lit(0)).cast("long")


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, attachments``.

    ``loss_spans`` are the [start, end) positions, in code points, of the text that a model learns to write: the text parts
    of assistant turns. ``attachments`` lists, in the order of their placeholders, each other part's type, reference and
    tokens. Turns follow their number, null first; turns that share a number follow their role and content. Null roles,
    texts and contents are empty. A part without a type is text; one of an unknown type gets a placeholder and no tokens.
    """
    def pieces(t: Column) -> Column:
        head = F.concat(F.lit(TURN), escape(t["role"]), F.lit(CONTENT))
        own = F.transform(t["parts"], lambda p: F.struct(_visit(p)[0].alias("text"), (
            (t["role"] == ASSISTANT) & (F.coalesce(p["type"], F.lit("text")) == "text")).alias("loss")))
        fixed = [F.array(F.struct(x.alias("text"), F.lit(False).alias("loss"))) for x in (head, F.lit(END))]
        return F.concat(fixed[0], own, fixed[1])

    def add_span(done: Column, piece: Column) -> Column:
        end = done["end"] + F.length(piece["text"])
        span = F.array(F.struct(done["end"].alias("start"), end.alias("end")))
        return F.struct(end.alias("end"), F.when(piece["loss"], F.concat(done["spans"], span)).otherwise(
            done["spans"]).alias("spans"))

    content = F.coalesce(F.col(parts), F.array().cast(PARTS)).alias("parts")
    grouped = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.array_sort(F.collect_list(F.struct(
        F.col(turn).isNotNull().alias("numbered"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), content))).alias("turns"))
    laid = grouped.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces"),
                          F.flatten(F.transform("turns", lambda t: t["parts"])).alias("parts"))
    others = F.filter("parts", lambda p: p["type"] != "text")
    return laid.select(
        "conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        located(F.col("pieces"), add_span, "array<struct<start: int, end: int>>").alias("loss_spans"),
        F.transform(others, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"),
                                               _visit(p)[1].alias("tokens"))).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, content``; placeholders stay in the content."""
    rows = F.transform(F.split(formatted, r"<\|turn\|>"), lambda t: F.split(t, r"<\|content\|>|<\|end\|>"))
    return F.transform(F.filter(rows, lambda t: F.size(t) == 3), lambda t: F.struct(
        unescape(t[0]).alias("role"), unescape(t[1]).alias("content")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations (``conv_id, turn, role, text``) and read them back from the output: turns, text
    under the loss mask, and digests of both that can be compared with the input's."""
    done = format_conversations(turns.withColumn("parts", text_parts(F.col("text"))))
    read = done.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["content"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
