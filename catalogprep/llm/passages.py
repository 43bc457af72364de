"""Find near-duplicate passages across documents with compact windows of min-hashes.

A passage is a run of at least ``min_words`` words, seen as the sequence of its five-word shingles. For one hash
function, a shingle is the minimum of all passages that hold it and lie within some stretch around it: its compact window,
which is its subtree in the Cartesian tree over the hashes. Two passages of similarity s have the same minimum with
probability s for each function. Minima that only one text has are dropped. For every other, each text is paired with the
first text that has it, and a pair's windows are joined over all functions where they overlap.

Only these stretches are compared, shingle by shingle. What two texts share, such as a frequent line, may hide a passage
shared with a third one: its minima lie in the line, and the first text with the line lacks the rest. So stretches are
grouped again, by the minima of what the comparison did not have in common, until no stretch has one that another text has
too. Equal texts take part once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.llm.common import ASCII_WORDS, documents, saved

SHINGLE = 5
MIN_WORDS = 50
SIMILARITY = 0.8
# Hash functions: passages at the similarity limit differ in all of them in one case of 600.
FUNCTIONS = 4
# Share of a passage that a comparison must have in common to hide another passage: less than this holds the minima of all
# functions in one case of 250.
HIDING = 0.25
# Words whose windows are computed at a time, about: many short texts together, in arrays that fit a processor's cache.
WORDS_AT_ONCE = 1 << 14
# Rows whose texts are Python values at a time. Batches may hold thousands, with two texts each.
ROWS_AT_ONCE = 256
# Values that most texts share, such as those of a very common line, are looked up where the texts are read.
HOT_VALUES = 1024
# What comparisons return.
OUTCOME = "row long, first long, start int, end int, linked boolean, chain long, words binary, left_out binary, hidden array<long>"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MOST = np.uint64((1 << 64) - 1)
_FACTORS = np.random.default_rng(5).integers(1 << 63, (1 << 64) - 1, FUNCTIONS, np.uint64) | np.uint64(1)


class WordHashes(dict):
    """A 64-bit hash for each word, computed when it is first asked for."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def python_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch as Python values, made a few at a time."""
    for start in range(0, len(batch), ROWS_AT_ONCE):
        yield from zip(*(column.to_pylist() for column in batch.slice(start, ROWS_AT_ONCE).columns))


def split_words(text: bytes | None) -> list[bytes]:
    return text.translate(ASCII_WORDS).split() if text else []


def shingle_hashes(words: list[bytes], known: WordHashes, shingle: int = SHINGLE) -> np.ndarray:
    """A 64-bit hash for each run of ``shingle`` words."""
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = len(words) - shingle + 1
    if n < 1:
        return hashes[:0]
    mixed = np.zeros(n, np.uint64)
    for i in range(shingle):
        mixed = (mixed ^ hashes[i:i + n]) * _BASE
        mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row, by doubling."""
    done, span = values, 1
    while span < width:
        step = min(span, width - span)
        done = np.minimum(done[:-step], done[step:])
        span += step
    return done


def compact_windows(order: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, centre, end`` of every compact window of at least ``width`` values: the centre is the (first) minimum of each
    stretch between start and end that holds it.

    Windows are the subtrees of the Cartesian tree. Only minima of some stretch of ``width`` values have one that large, and
    so do all their ancestors, so the tree is built over these alone.
    """
    low = sliding_minimum(order, width)
    edge = np.zeros(width - 1, np.uint64)
    centres = np.flatnonzero(~sliding_minimum(~np.concatenate((edge, low, edge)), width) == order)
    values, places = order[centres].tolist(), centres.tolist()
    starts, ends = [0] * len(places), [len(order)] * len(places)
    path: list[int] = []
    for i, value in enumerate(values):
        while path and values[path[-1]] > value:
            ends[path.pop()] = places[i]
        if path:
            starts[i] = places[path[-1]] + 1
        path.append(i)
    starts, ends = np.array(starts, np.int64), np.array(ends, np.int64)
    large = ends - starts >= width
    return starts[large], centres[large], ends[large]


def signatures(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``value, start, end`` of the compact windows of all functions; the stretch is what passages of ``width`` shingles with
    that minimum cover. A zero separates texts; the largest value stands for a shingle that is left out. Neither is a
    minimum."""
    found = []
    for k, factor in enumerate(_FACTORS):
        order = hashes * factor
        order ^= order >> np.uint64(32)
        order[hashes == _MOST] = _MOST
        start, centre, end = compact_windows(order, width)
        real = (order[centre] != 0) & (order[centre] != _MOST)
        start, centre, end = start[real], centre[real], end[real]
        value = (order[centre] ^ np.uint64(k)) * _BASE
        found.append((value, np.maximum(start, centre - width + 1), np.minimum(end, centre + width)))
    return tuple(np.concatenate(column) for column in zip(*found))


def passages_in(shared: np.ndarray, width: int, similarity: float) -> list[tuple[int, int]]:
    """The stretches of at least ``width`` shingles of which another text has enough for ``similarity``, as [start, end),
    longest first: all that no longer one contains, except those whose shared shingles are in the ones before. Of two
    stretches of n shingles with m in common, the similarity is m / (2n - m)."""
    share = 2 * similarity / (1 + similarity)
    balance = np.concatenate(([0.0], np.cumsum(shared - share)))
    if len(balance) <= width:
        return []
    # The farthest end for each start is where the best balance still to come stops being enough.
    ahead = np.maximum.accumulate(balance[::-1])[::-1]
    ends = len(ahead) - np.searchsorted(ahead[::-1], balance - 1e-9) - 1
    lengths = ends - np.arange(len(ends))
    farther = np.concatenate(([True], ends[1:] > np.maximum.accumulate(ends)[:-1]))
    starts = np.flatnonzero(farther & (lengths >= width))
    found, left = [], shared.copy()
    for start in starts[np.argsort(-lengths[starts], kind="stable")].tolist():
        new = left[start:ends[start]]
        if new.any():
            found.append((start, int(ends[start])))
            new[:] = False
    return found


def common_passages(a: np.ndarray, b: np.ndarray, width: int, similarity: float) -> list[tuple[int, int]]:
    """The passages of ``b`` that ``a`` holds."""
    return passages_in(np.isin(b, a), width, similarity)


def hidden_signatures(hashes: np.ndarray, shared: np.ndarray, left_out: np.ndarray, width: int) -> np.ndarray:
    """Minima, without the ``shared`` shingles and those ``left_out`` before, of those of a stretch's passages that may be
    hidden: enough of what was not left out is shared."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    new, rest = (np.concatenate(([0], np.cumsum(x))) for x in (shared & ~left_out, ~left_out))
    new, rest = new[width:] - new[:-width], rest[width:] - rest[:-width]
    hidden = np.concatenate(([0], np.cumsum((new > 0) & (new >= HIDING * rest) & (new < rest))))
    if not hidden[-1]:
        return np.zeros(0, np.uint64)
    value, start, end = signatures(np.where(shared | left_out, _MOST, hashes), width)
    return np.unique(value[hidden[end - width + 1] > hidden[start]])


def text_windows(texts: list[list[bytes]], known: WordHashes, width: int) -> tuple[np.ndarray, ...]:
    """``value, text, start, end`` of the windows of several texts, given as words; ``text`` is the place in the list."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths) - lengths
    hashes = np.append(shingle_hashes(list(itertools.chain.from_iterable(texts)), known), np.zeros(SHINGLE - 1, np.uint64))
    if len(hashes) < width:
        return tuple(np.zeros((4, 0), np.uint64))
    # Shingles that reach into the next text separate the two.
    for i in range(1, SHINGLE):
        hashes[(starts + lengths - i)[lengths >= i]] = 0
    value, start, end = signatures(hashes, width)
    text = np.searchsorted(starts, start, "right") - 1
    return value, text, start - starts[text], end - starts[text]


def _windows(width: int):
    """``value, row, start, end`` for the windows of each text; a task does equal texts once."""
    def found(rows, texts, known):
        value, text, start, end = text_windows(texts, known, width)
        return pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(np.array(rows, np.int64)[text.astype(int)]),
                                           pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                                          ["value", "row", "start", "end"])

    def windows(batches):
        done = set()
        for batch in batches:
            known, rows, texts, size = WordHashes(), [], [], 0
            for row, text in python_rows(batch):
                if row not in done:
                    done.add(row)
                    rows.append(row)
                    texts.append(split_words(text))
                    size += len(texts[-1])
                    if size >= WORDS_AT_ONCE:
                        yield found(rows, texts, known)
                        rows, texts, size = [], [], 0
            if rows:
                yield found(rows, texts, known)

    return windows


def joined_stretches(windows: list[dict], width: int) -> list[list[int]]:
    """Windows joined where they overlap. Each is first widened to twice the width, to hold all of a passage of which only a
    part has the window's minimum."""
    joined: list[list[int]] = []
    for start, end in sorted((max(0, min(w["start"], w["end"] - 2 * width)), max(w["end"], w["start"] + 2 * width))
                             for w in windows):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([start, end])
    return joined


def _cut(width: int):
    """``first, row, start, words`` for the joined stretches of each pair; ``words`` is the stretch's text."""
    def cut(batches):
        for batch in batches:
            out, last, words = [], None, []
            for row, text, first, windows in python_rows(batch):
                if row != last:
                    last, words = row, text.translate(ASCII_WORDS).split()
                out += [(first, row, start, b" ".join(words[start:end + SHINGLE - 1]))
                        for start, end in joined_stretches(windows, width)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["first", "row", "start", "words"])

    return cut


def _compared(width: int, similarity: float):
    """A row for each passage that a stretch shares with the first text, and one with the stretch itself, the shingles to
    leave out from now on, and its hidden signatures, if it has any."""
    def compared(batches):
        for batch in batches:
            known = WordHashes()
            out, last, held = [], None, np.zeros(0, np.uint64)
            for first, text, row, offset, words, before, chain in python_rows(batch):
                if first != last:
                    last, held = first, np.append(np.unique(shingle_hashes(split_words(text), known)), _MOST)
                hashes = shingle_hashes(split_words(words), known)
                shared = held[np.searchsorted(held, hashes)] == hashes
                found = passages_in(shared, width, similarity)
                out += [(row, first, offset + start, offset + end + SHINGLE - 1, *[None] * 5) for start, end in found]
                left_out = np.zeros(len(hashes), bool)
                if before is not None:
                    left_out = np.unpackbits(np.frombuffer(before, np.uint8), count=len(hashes)).astype(bool)
                hidden = hidden_signatures(hashes, shared, left_out, width)
                if len(hidden):
                    out.append((row, None, offset, None, bool(found), chain, words, np.packbits(left_out | shared).tobytes(),
                                hidden.view(np.int64)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.binary(),
                                    pa.binary(), pa.list_(pa.int64())))], ["row", "first", "start", "end", "linked", "chain", "words", "left_out", "hidden"])

    return compared


def _word_counts(batches):
    for batch in batches:
        counts = [len(split_words(text)) for text, in python_rows(batch.select(["text"]))]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(counts, pa.int32())],
                                         ["row", "doc_id", "end"])


def _with_first(windows: DataFrame, *part: str) -> DataFrame:
    """Rows whose ``value`` several texts have, with the ``first`` of these, except that one's own. If a text has several parts,
    ``first`` holds the ``row`` and the columns ``part``.

    Rows with one of the hottest values get it from a broadcast of bounded size, and are spread by their keys in the join that
    serves all others.
    """
    key = F.struct("row", *part) if part else F.col("row")
    groups = saved(windows.groupBy("value").agg(F.min(key).alias("first"), F.min("row").alias("least"), F.max("row").alias("last"),
                                                F.count("*").alias("n"))
                   .where("least < last").select("value", "first", "n"), "shared-values")
    hot = groups.orderBy(F.desc("n"), "value").limit(HOT_VALUES).select("value", F.col("first").alias("hot_first"))
    rest = groups.select(F.col("value").alias("other"), F.col("first").alias("other_first"))
    other = F.when(F.col("hot_first").isNull(), F.col("value")).otherwise(F.xxhash64(key, "value"))
    first = F.coalesce("hot_first", "other_first")
    return (windows.join(F.broadcast(hot), "value", "left").withColumn("other", other).drop("value")
            .join(rest, "other", "left").withColumn("first", first)
            .where(F.col("row") != F.col("first.row" if part else "first"))
            .drop("other", "hot_first", "other_first"))


def _compared_again(checked: DataFrame, compare) -> DataFrame:
    """Compare the stretches that ``checked`` left with the first ones that share a hidden signature.

    Two texts with a passage in common were compared with the same texts before, their ``chain``, so only stretches with the
    same chain meet. If both were linked to the last of these, that links them already."""
    left = checked.where("first IS NULL").withColumn("part", F.xxhash64("row", "start", "words", "left_out", "chain"))
    parts = left.groupBy("part").agg(*(F.first(c).alias(c) for c in ("row", "start", "words", "left_out", "chain")))
    others = parts.select(F.col("part").alias("first_part"), F.col("words").alias("first_text"))
    values = (left.select("row", "part", "linked", "chain", F.explode("hidden").alias("value"))
              .select("row", "part", "linked", F.xxhash64("value", "chain").alias("value")))
    pairs = saved(_with_first(values, "part", "linked").where("NOT (linked AND first.linked)")
                  .select("part", F.col("first.part").alias("first_part"), F.col("first.row").alias("first")).distinct(),
                  "passage-candidates")
    return saved(pairs.join(parts, "part").join(others, "first_part")
                 .select("first", "first_text", "row", "start", "words", "left_out", F.xxhash64("chain", "first").alias("chain"))
                 .mapInArrow(compare, OUTCOME),
                 "compared-passages")


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                      similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, linked_id, start, end``: a row for each passage that a document shares with a document it is linked to;
    ``start`` and ``end`` bound the passage in words of ``doc_id`` (``end`` exclusive).

    All documents of a group are linked to its first one, which is itself linked to one of them (without positions), so
    every document with a repeated passage has a row and no group is expanded into all pairs. Documents that share a passage
    which the first one lacks are linked to each other in the same way. Of equal texts, the one with
    the smallest id stands for all, and the others are linked to it. Null and short texts have none. Exact repeats of a row
    count as the same document.
    """
    width = min_words - SHINGLE + 1
    rows = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("row"), F.col(doc_id).alias("doc_id"),
                                                      F.col(text).alias("text"))
    binary = rows.select("row", F.col("text").cast("binary").alias("text"))
    texts = binary.groupBy("row").agg(F.first("text").alias("text"))
    first_texts = texts.select(F.col("row").alias("first"), F.col("text").alias("first_text"))
    compare = _compared(width, similarity)

    windows = binary.mapInArrow(_windows(width), "value long, row long, start int, end int")
    pairs = saved(_with_first(windows).groupBy("row", "first")
                  .agg(F.collect_set(F.struct("start", "end")).alias("windows")), "passage-candidates")
    stretches = (texts.join(pairs, "row").select("row", "text", "first", "windows")
                 .mapInArrow(_cut(width), "first long, row long, start int, words binary"))
    checked = saved(stretches.join(first_texts, "first")
                    .select("first", "first_text", "row", "start", "words", F.lit(None).cast("binary").alias("left_out"),
                            F.col("first").alias("chain"))
                    .mapInArrow(compare, OUTCOME), "compared-passages")

    # Each comparison leaves out more of a stretch, so this ends.
    found = checked.where("first IS NOT NULL")
    while not checked.where("first IS NULL").isEmpty():
        checked = _compared_again(checked, compare)
        found = found.unionByName(checked.where("first IS NOT NULL"))

    names = rows.groupBy("row").agg(F.min("doc_id").alias("name"))
    between = (found.select("row", "first", "start", "end").distinct()
               .join(names.withColumnRenamed("name", "doc_id"), "row")
               .join(names.select(F.col("row").alias("first"), F.col("name").alias("linked_id")), "first"))
    kind = docs.schema[doc_id].dataType.simpleString()
    copies = (rows.withColumn("text", F.col("text").cast("binary"))
              .mapInArrow(_word_counts, f"row long, doc_id {kind}, end int").where(F.col("end") >= min_words)
              .join(names, "row").where("doc_id != name")
              .select("doc_id", F.col("name").alias("linked_id"), F.lit(0).alias("start"), "end").distinct())
    links = saved(between.select("doc_id", "linked_id", "start", "end").unionByName(copies), "repeated-passages")
    back = links.groupBy(F.col("linked_id").alias("doc_id")).agg(F.min("doc_id").alias("linked_id"))
    return links.unionByName(back, allowMissingColumns=True)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share a passage of at least 50 words with others, each with a document that has it too."""
    return repeated_passages(documents(spark, data_dir))
