"""Pack tokenised documents into training sequences of equal length with little padding.

A document longer than a sequence is cut into full sequences and a rest. Only how many pieces there are of each length
decides how they are packed: going from the longest length to the shortest, pieces join the emptiest pack that still has room
for them, many equal packs at a time. What comes out are patterns (which lengths share a sequence, and how often). Every piece
has a rank among those of its length, and the rank names its place in the patterns.

The histogram and the patterns are bounded by the sequence length, whatever the size of the corpus.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogprep.llm.common import documents, saved

SEQUENCE_TOKENS = 2048
# Ends every document.
END_ID = 1
VOCABULARY_FILE = "word_bpe_49k.json"
# Distinct words whose ids a worker process keeps, and text bytes that it handles at once.
_HELD = 1_000_000
_SLICE_BYTES = 8 << 20
_WORD_AND_MARKS = r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}])([.,;:!?]+ )"


class WordEncoder:
    """Token ids of many texts at once. The tokenizer ignores upper case and joins neither what white space separates nor a
    word and the marks behind it, so every distinct word and every run of marks is encoded once and looked up from then on."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self):
        self.numbers: dict[str, int] = {}
        self.starts, self.lengths, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def _learn(self, words: list[str]) -> None:
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int32, len(found))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths, dtype=np.int32) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum())])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text starts and the last one ends."""
        if len(self.numbers) > _HELD:
            self._forget()
        spaced = pc.replace_substring(texts.cast(pa.large_string()), "\n", " ")
        words = pc.split_pattern(pc.replace_substring_regex(spaced, _WORD_AND_MARKS, r"\1 \2"), " ")
        encoded = pc.list_flatten(words).dictionary_encode()
        # The strings of special tokens hold a "<" and have to keep their case.
        plain = pc.invert(pc.match_substring(encoded.dictionary, "<"))
        lower = pc.if_else(plain, pc.ascii_lower(encoded.dictionary), encoded.dictionary).dictionary_encode()
        distinct = lower.dictionary.to_pylist()
        self._learn([w for w in distinct if w not in self.numbers])
        rows = np.fromiter(map(self.numbers.__getitem__, distinct), np.int32, len(distinct))
        rows = rows[lower.indices.to_numpy()][encoded.indices.to_numpy()]
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths, dtype=np.int64)
        ids = self.ids[np.repeat(self.starts[rows] - ends + lengths, lengths) + np.arange(lengths.sum(dtype=np.int64))]
        bounds = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy())))]
        return ids, bounds


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, which go on with the words that earlier ones have met."""
    return WordEncoder(path)


def _cut_documents(path: str, size: int):
    def cut(batches):
        encoder, block = _encoder(path), TaskContext.get().partitionId()
        ranks = np.zeros(size + 1, np.int64)
        for batch in batches:
            n = max(1, len(batch) * _SLICE_BYTES // max(batch.nbytes, 1))
            for part in (batch.slice(i, n) for i in range(0, len(batch), n)):
                ids, bounds = encoder.encode(part.column(1))
                rows = []
                for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    whole = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                    for start in range(0, len(whole), size):
                        piece = whole[start:start + size]
                        rows.append((row, start, len(piece), piece.tobytes(), len(whole), block, int(ranks[len(piece)])))
                        ranks[len(piece)] += 1
                row, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), *(pa.array(c, pa.binary() if i == 2 else pa.int64())
                                                           for i, c in enumerate(columns))],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "block", "rank"])

    return cut


def token_pieces(docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text",
                 size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as token ids, cut into pieces of at most ``size``: ``doc_id, start, length, ids, doc_tokens, block, rank``.

    ``ids`` holds 32-bit little-endian numbers. A null text is an empty one, which has the end mark alone. ``rank`` counts
    the pieces of the same length within a block.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return rows.mapInArrow(_cut_documents(path, size), f"doc_id {id_type}, start long, length long, ids binary, "
                                                       "doc_tokens long, block long, rank long")


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """(lengths that share a sequence, number of such sequences), by placing each length into the emptiest open packs."""
    # Patterns and their numbers by free room. A pattern is a pair of its last length and the pattern before that.
    packs: dict[int, list[tuple[tuple, int]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(packs, default=0)
            if room < length:
                pattern, n, used = (), 0, -(-left // (size // length))
                room = size
            else:
                pattern, n = packs[room].pop()
                used = min(n, left)
                if n > used:
                    packs[room].append((pattern, n - used))
                elif not packs[room]:
                    del packs[room]
            packs.setdefault(room - length, []).append(((length, pattern), used))
            left -= used
    found = []
    for pattern, n in (p for group in packs.values() for p in group):
        lengths = []
        while pattern:
            length, pattern = pattern
            lengths.append(length)
        found.append((lengths[::-1], n))
    return found


class Places:
    """Where pieces go, by length and rank: the places of equal patterns follow each other, sequence by sequence."""

    def __init__(self, patterns: list[tuple[list[int], int]]):
        taken: dict[int, int] = {}
        rows, sequence = [], 0
        for lengths, n in patterns:
            offset = 0
            for length in lengths:
                rows.append((length, taken.get(length, 0), sequence, offset))
                taken[length] = taken.get(length, 0) + n
                offset += length
            sequence += n
        rows.sort()
        self.length, self.rank, self.sequence, self.offset = np.array(rows, np.int64).reshape(-1, 4).T
        self.first = {length: i for i, length in reversed(list(enumerate(self.length.tolist())))}

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset in it, for each piece."""
        at = np.zeros(len(length), np.int64)
        for one in np.unique(length):
            rows, start = np.flatnonzero(length == one), self.first[int(one)]
            stop = np.searchsorted(self.length, one, "right")
            at[rows] = start + np.searchsorted(self.rank[start:stop], rank[rows], "right") - 1
        return self.sequence[at] + rank - self.rank[at], self.offset[at]


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in place of ``block`` and ``rank``.

    Needs ``length`` (1 to ``size``), ``block`` and ``rank``, as ``token_pieces`` gives them; other columns stay. Offsets leave
    no gaps, so padding comes last in a sequence. An empty table gives no rows.
    """
    pieces = saved(pieces, "token-pieces")
    blocks = saved(pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    histogram = {r.length: r.n for r in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(Places(pack_lengths(histogram, size)))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        sequence, offset = places.value.find(length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    found = F.arrow_udf(place, "sequence_id long, offset long")("length", F.col("rank") + F.col("__before"))
    return (pieces.join(starts, ["length", "block"]).withColumn("__place", found)
            .select(*(c for c in pieces.columns if c not in ("block", "rank")), "__place.sequence_id", "__place.offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, tokens, ids`` and ``starts``, where in ``ids`` each piece begins."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), parts.alias("parts")).select(
        "sequence_id", "tokens", F.unhex(F.array_join("parts.ids", "")).alias("ids"), F.col("parts.offset").alias("starts"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of the documents' token ids lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(documents(spark, data_dir))
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "block", "rank"))
