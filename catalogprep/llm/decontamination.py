"""Find and cut benchmark passages in training documents with a generalised suffix automaton over words.

The automaton accepts every run of words that occurs in some benchmark item. Streaming a document's words through it
tracks, at each word, the length of the longest item passage that ends there. A passage of ``window`` words (or a whole
item that is shorter) is an overlap; overlaps are cut, and a document whose overlaps cover at least ``max_coverage`` of
its words counts as contaminated.

Only stretches of words that all occur in the benchmark can hold an overlap, so other words never reach the automaton.
Benchmark items are fixed test sets. They are split into parts of a bounded number of bytes; the automaton of one part at
a time is broadcast, so memory stays bounded for a benchmark of any size.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogprep.llm.common import ASCII_WORDS, documents, saved

WINDOW = 13
MAX_COVERAGE = 0.05
# Benchmark text, in bytes, that one automaton may hold; about 50 times as much memory is needed for it.
PART_BYTES = 4_000_000

MATCH = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_MATCH = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of UTF-8 text: runs of ASCII letters, ASCII digits and all characters beyond ASCII."""
    return text.translate(ASCII_WORDS).split() if text else []


class PassageAutomaton:
    """Suffix automaton of several word sequences that knows which items each window of ``window`` words is from."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        named = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in split_words(text)])
                 for name, text in items]
        named = [(name, words) for name, words in named if words]
        self.shortest = min((min(len(words), window) for _, words in named), default=window)
        for _, words in named:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._name_windows(named)

    def _extend(self, last: int, word: int) -> int:
        """The state of the sequence so far plus ``word``, adding states where the automaton lacks them."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._add({}, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            known = self.next[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[new] = known if fits else self._split(last, word, known)
        return new

    def _add(self, transitions: dict[int, int], length: int) -> int:
        self.next.append(transitions)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter sequences of state ``known`` a state of their own."""
        copy = self._add(dict(self.next[known]), self.length[last] + 1)
        self.link[copy], self.link[known] = self.link[known], copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _name_windows(self, named: list[tuple[str, list[int]]]) -> None:
        """``window_state``: per state, the state of its last ``window`` words; ``sources``: the items that hold them.
        ``short``: per state, whole items shorter than a window, with their length; ``short_above``: the nearest state
        up the suffix links that has such items."""
        states = range(len(self.link))
        by_length = sorted(states, key=self.length.__getitem__)
        self.window_state, self.short_above = [-1] * len(states), [-1] * len(states)
        self.sources: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for s in by_length[1:]:
            up = self.link[s]
            if self.length[s] >= self.window:
                self.window_state[s] = s if self.length[up] < self.window else self.window_state[up]
        for name, words in named:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= self.window:
                    self.sources.setdefault(self.window_state[state], set()).add(name)
            if len(words) < self.window:
                self.short.setdefault(state, []).append((len(words), name))
        for s in by_length[1:]:
            up = self.link[s]
            self.short_above[s] = up if up in self.short else self.short_above[up]

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged [start, end) word ranges that item passages cover, and the names of those items."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False])).astype(np.int8)))
        spans: list[tuple[int, int]] = []
        names: set[str] = set()
        for start, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= self.shortest].tolist():
            self._match_stretch(ids[start:end].tolist(), start, spans, names)
        return spans, names

    def _match_stretch(self, ids: list[int], offset: int, spans: list, names: set[str]) -> None:
        state = length = 0
        for i, word in enumerate(ids, offset + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            widest = 0
            if length >= self.window:
                widest = self.window
                names |= self.sources[self.window_state[state]]
            at = state if state in self.short else self.short_above[state]
            while at > 0:
                for n, name in self.short[at]:
                    if n <= length:
                        widest = max(widest, n)
                        names.add(name)
                at = self.short_above[at]
            if widest:
                start = i - widest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i))


def _parts(benchmark: DataFrame, item_id: str, text: str, part_bytes: int):
    """The benchmark's items as lists of bounded size; rows without an id or a text hold no passage."""
    items = (benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).cast("binary").alias("text"))
             .where("item IS NOT NULL AND text IS NOT NULL"))
    n_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_parts = max(1, math.ceil(n_bytes / part_bytes))
    for part in range(n_parts):
        yield [(r.item, bytes(r.text)) for r in items.where(F.pmod(F.xxhash64("item"), F.lit(n_parts)) == part).collect()]


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _matcher(automaton):
    """The column function that looks texts up in one automaton and adds what it finds to earlier findings."""
    def match(texts: pa.Array, before: pa.Array) -> pa.Array:
        found = []
        for value, old in zip(texts, before):
            words = split_words(value.as_py())
            spans, names = automaton.value.match(words)
            if (old := old.as_py()) and old["spans"]:
                spans = _merge(spans + [(s["start"], s["end"]) for s in old["spans"]])
                names = names | set(old["items"])
            found.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans],
                          "items": sorted(names)})
        return pa.array(found, _MATCH)

    return match


def overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
             item_text: str = "text", window: int = WINDOW, output: str = "overlap",
             part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with a struct column ``output``: the number of words, the word ranges that benchmark passages cover
    (``start`` inclusive, ``end`` exclusive, in order, not touching) and the ids of the items they come from.

    Null and empty texts have no words. Benchmark rows with a null id or text are skipped; rows that share an id count
    as one item. An existing column named ``output`` is replaced.
    """
    for i, items in enumerate(_parts(benchmark, item_id, item_text, part_bytes)):
        automaton = docs.sparkSession.sparkContext.broadcast(PassageAutomaton(items, window))
        before = F.col(output) if i else F.lit(None).cast(MATCH)
        docs = (saved(docs, "benchmark-overlaps") if i else docs).withColumn(
            output, F.arrow_udf(_matcher(automaton), MATCH).asNondeterministic()(F.col(text).cast("binary"), before))
    return docs


def covered_words(overlap: str = "overlap"):
    return F.aggregate(F.col(overlap)["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(overlap: str = "overlap", max_coverage: float = MAX_COVERAGE):
    """Whether passages cover any word and at least ``max_coverage`` of all words."""
    per_word = round(1 / max_coverage)
    hit = covered_words(overlap)
    return (hit > 0) & (hit * per_word >= F.col(overlap)["n_words"])


def cut_overlaps(text: str = "text", overlap: str = "overlap"):
    """The text without the passages found, for callers that keep the rest of a document: everything from the first to
    the last word of each passage goes."""
    def cut(texts: pa.Array, overlaps: pa.Array) -> pa.Array:
        kept = []
        for value, found in zip(texts, overlaps):
            raw, spans = value.as_py(), (found.as_py() or {}).get("spans")
            if raw and spans:
                plain = np.frombuffer(raw.translate(ASCII_WORDS), np.uint8) != 0x20
                edges = np.flatnonzero(np.diff(np.concatenate(([False], plain, [False])).astype(np.int8)))
                bounds = [0] + [edges[k] for s in spans for k in (2 * s["start"], 2 * s["end"] - 1)] + [len(raw)]
                raw = b"".join(raw[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            kept.append(raw)
        return pa.array(kept, pa.binary())

    return F.arrow_udf(cut, "binary")(F.col(text).cast("binary"), F.col(overlap)).cast("string")


def benchmark_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items they come from (count and digest of their sorted
    ids), and whether the document is contaminated."""
    found = overlaps(documents(spark, data_dir).select("doc_id", "text"),
                     spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.col("overlap.n_words").alias("n_words"), covered_words().alias("n_hit"),
                        F.size("overlap.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("overlap.items"), ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that are not contaminated, unchanged and with their own columns."""
    return overlaps(docs, benchmark, output="__overlap").where(~is_contaminated("__overlap")).drop("__overlap")
