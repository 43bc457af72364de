"""Mine collocations: phrases of two to five words that occur more often than their parts would by chance.

Texts are indexed in shards, one FM-index for each shard and language: the Burrows-Wheeler transform of its word numbers, in
an order that holds for the first eight words. A phrase is an interval of that order. Intervals grow in both directions: to
the left through the transform, to the right by splitting, so a phrase is followed up only if its beginning and its end
are both frequent. Phrases are counted in every shard and summed across shards.

Single words are summed first, then phrases of two and of three words, as hashes. What may be frequent goes to the next
step as a bitmap of bounded size. A bitmap only spares work: phrases that it lets through by mistake are dropped by their exact counts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogprep.llm.common import documents, saved

UNKNOWN = "und"
MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2_000
# Phrases up to this length are first counted by hash. Few longer ones have only frequent beginnings and ends.
FILTERED_WORDS = 3
# Text bytes of one shard, about.
SHARD_BYTES = 8 << 20
# Bits of a bitmap: about 32 for each hash, up to 32 MB. With more hashes it lets more phrases through.
MAX_BITMAP_BITS = 28

# Ends a piece of text. A line feed stands for it among the words, which cannot hold one.
_BREAKS = r"[.,;:!?\x0A-\x0D]"
_END = "\n"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> pa.Array:
    """The words of all texts in one array, a line feed after each piece."""
    large = pa.large_string()
    ended = pc.binary_join_element_wise(pc.ascii_lower(texts.cast(large)), pa.scalar(_END, large), pa.scalar("", large))
    spaced = pc.replace_substring(pc.replace_substring_regex(ended, _BREAKS + "+", f" {_END} "), "\t", " ")
    words = pc.list_flatten(pc.split_pattern(spaced, " "))
    return words.filter(pc.not_equal(words, ""))


def transform(numbers: np.ndarray) -> np.ndarray:
    """Burrows-Wheeler transform of a circular sequence, its rotations sorted by their first eight numbers."""
    rank, order = numbers.astype(np.int64), None
    for width in (1, 2, 4):
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -width)
        order = np.argsort(key)
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
    return numbers[order - 1]


def _index(lang: str, texts: pa.Array) -> dict:
    encoded = split_words(texts).dictionary_encode()
    words, numbers = encoded.dictionary, encoded.indices.to_numpy()
    # The end of a piece becomes number 0, whichever number it had.
    end = words.index(_END).as_py()
    number = np.arange(len(words), dtype=np.int32)
    number[:end] += 1
    number[end] = 0
    numbers = number[numbers]
    words = pa.concat_arrays([words.slice(end, 1), words.slice(0, end), words.slice(end + 1)])
    return {"lang": lang, "words": words, "counts": np.bincount(numbers), "bwt": transform(numbers).tobytes()}


def _index_shards(batches):
    waiting, size = [], 0

    def shard():
        table = pa.Table.from_batches(waiting)
        for lang in table["lang"].unique().to_pylist():
            texts = table.filter(pc.equal(table["lang"], lang))["text"].cast(pa.large_string()).combine_chunks()
            index = _index(lang, texts)
            pa.default_memory_pool().release_unused()
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang], pa.string()), _one_list(index["words"].cast(pa.string())),
                 _one_list(pa.array(index["counts"], pa.int64())), pa.array([index["bwt"]], pa.binary())],
                ["lang", "words", "counts", "bwt"])

    for batch in batches:
        n = max(1, len(batch) * SHARD_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), n):
            waiting.append(batch.slice(start, n))
            size += waiting[-1].nbytes
            if size >= SHARD_BYTES:
                yield from shard()
                waiting, size = [], 0
    if size:
        yield from shard()


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def index_texts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """A row for each shard and language: its words, how often each occurs, and the transform of the texts. The first word
    stands for the ends of pieces. Null texts are empty; a null language is ``und``.

    Rows are large. Each is a row group of its own, since Spark writes and reads a row group at a time: a task holds one
    row of the index, however many its part of the table has."""
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"))
    return saved(rows.mapInArrow(_index_shards, "lang string, words array<string>, counts array<long>, bwt binary"),
                 "phrase-index", **{"parquet.block.row.count.limit": 1})


class Bitmap:
    """A set of 64-bit hashes by their leading bits: never misses a member, takes some others for members."""

    def __init__(self, hashes: DataFrame):
        hashes = saved(hashes, "frequent-hashes")
        bits = min(MAX_BITMAP_BITS, max(10, math.ceil(math.log2(32 * hashes.count() + 1))))
        self.shift = np.uint64(64 - bits)
        self.cells = np.zeros(1 << bits - 6, np.int64)
        slot = F.shiftrightunsigned("hash", 64 - bits)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
        rows = hashes.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.cells[rows["cell"].to_numpy()] = rows["bits"].to_numpy()

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slot = (hashes >> self.shift).astype(np.int64)
        return (self.cells[slot >> 6] >> (slot & 63) & 1).astype(bool)


class PhraseIndex:
    """Phrases of one shard and language. ``levels`` gives them by length, longer ones from those that were kept."""

    def __init__(self, words: pa.Array, lang: str, bwt: bytes):
        transformed = np.frombuffer(bwt, np.int32)
        # Row by row in the sorted order: the first word, and the row of the text that follows it.
        self.following = np.argsort(transformed, kind="stable").astype(np.int32)
        self.first = transformed[self.following]
        self.words = words
        seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.cast(pa.binary()).to_pylist()),
                                  np.uint64, len(words))
        # The number of the interval that a row lies in, or -1 where no phrase starts that is followed up.
        self.interval = np.full(len(self.first), -1, np.int32)
        self.rows = np.flatnonzero(self.first).astype(np.int32)
        self.starts = self._starts(self.first[self.rows])

    @staticmethod
    def _starts(*keys: np.ndarray) -> np.ndarray:
        changed = np.zeros(len(keys[0]), bool)
        changed[:1] = True
        for key in keys:
            changed[1:] |= key[1:] != key[:-1]
        return np.flatnonzero(changed)

    def counts(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.rows))

    def phrase_words(self, length: int) -> list[np.ndarray]:
        """Numbers of the first, second, ... word of each phrase."""
        at, found = self.rows[self.starts], []
        for _ in range(length):
            found.append(self.first[at])
            at = self.following[at]
        return found

    def phrase_hashes(self, length: int) -> np.ndarray:
        first, *others = (self.hashes[w] for w in self.phrase_words(length))
        for other in others:
            first = ((first ^ (first >> np.uint64(31))) * _MIX + other) * _MIX
        return first

    def extend(self, keep: np.ndarray) -> None:
        """Go from the phrases marked in ``keep`` to those one word longer whose beginning and end are both kept."""
        number = np.where(keep, np.arange(len(keep), dtype=np.int32), -1)
        self.interval[:] = -1
        self.interval[self.rows] = np.repeat(number, self.counts())
        left, right = self.interval[self.rows], self.interval[self.following[self.rows]]
        both = (left >= 0) & (right >= 0)
        self.rows = self.rows[both]
        self.starts = self._starts(left[both], right[both])


def _indexes(batches):
    for batch in batches:
        for i in range(len(batch)):
            yield PhraseIndex(batch["words"][i].values, batch["lang"][i].as_py(), batch["bwt"][i].as_buffer()), batch["lang"][i]


def _hash_counts(frequent: list):
    """Counts of the phrases one word longer than those that the bitmaps ``frequent`` know, by hash."""
    def count(batches):
        for index, _ in _indexes(batches):
            for length, known in enumerate(frequent, 1):
                index.extend(known.value.has(index.phrase_hashes(length)))
            hashes = index.phrase_hashes(len(frequent) + 1)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(index.counts())], ["hash", "n"])

    return count


def _phrase_counts(frequent: list, max_words: int):
    """Counts of the phrases of two words or more that may be frequent."""
    def count(batches):
        for index, lang in _indexes(batches):
            for length in range(1, max_words + 1):
                keep = np.ones(len(index.starts), bool)
                if length <= len(frequent):
                    keep = frequent[length - 1].value.has(index.phrase_hashes(length))
                if length == 1:
                    index.extend(keep)
                    continue
                parts = [index.words.take(pa.array(w[keep])) for w in index.phrase_words(length)]
                phrases = pc.binary_join_element_wise(*parts, " ")
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(phrases)), phrases, pa.array(index.counts()[keep], pa.int64())],
                    ["lang", "phrase", "n"])
                index.extend(keep)

    return count


def frequent_phrases(index: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """``lang, phrase, n`` of all phrases of up to ``max_words`` words (at most 8) that occur ``min_count`` times or more."""
    texts = index.select("lang", "words", "bwt")
    # The first word of each shard stands for the ends of pieces.
    words = saved(index.select("lang", F.explode(F.slice(F.arrays_zip("words", "counts"), 2, F.size("words"))).alias("w"))
                  .groupBy("lang", F.col("w.words").alias("phrase")).agg(F.sum("w.counts").alias("n"))
                  .where(F.col("n") >= min_count), "frequent-words")
    counts = words.select(F.xxhash64("lang", "phrase").alias("hash"), "n")
    frequent = []
    for _ in range(FILTERED_WORDS):
        hashes = counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("hash")
        frequent.append(index.sparkSession.sparkContext.broadcast(Bitmap(hashes)))
        counts = texts.mapInArrow(_hash_counts(list(frequent)), "hash long, n long")
    phrases = texts.mapInArrow(_phrase_counts(frequent, max_words), "lang string, phrase string, n long")
    phrases = phrases.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return saved(phrases.unionByName(words), "phrases")


def _join(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language. The score is
    1000 * a * n / (l * r), rounded down. A phrase that only ever occurs inside one longer phrase is left out.
    Null and empty texts have no words, null languages count as ``und``; a corpus without frequent phrases gives no rows.
    """
    index = index_texts(docs, text, lang)
    # The first count is that of the pieces' ends.
    total = index.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
                                            - F.element_at("counts", 1)).alias("words"))
    phrases = frequent_phrases(index, min_count, max_words)
    split = phrases.withColumn("parts", F.split("phrase", " ")).withColumn("length", F.size("parts")).where("length > 1")
    cuts = split.select("lang", "phrase", F.col("n").alias("a"), "parts", "length",
                        F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _join(F.col("parts"), 1, F.col("k")).alias("head"),
                       _join(F.col("parts"), F.col("k") + 1, F.col("length") - F.col("k")).alias("tail"))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    exact = "CAST({} AS DECIMAL(19, 0))".format
    score = F.expr(f"(CAST(1000 AS DECIMAL(4, 0)) * ({exact('a')} * {exact('words')})) div ({exact('l')} * {exact('r')})")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(F.broadcast(total), "lang")
              .groupBy("lang", "phrase", "a", F.col("words").alias("n"))
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    # A phrase within a longer one that is as frequent is also within one that is a single word longer.
    inside = F.explode(F.array(_join(F.col("parts"), 1, F.col("length") - 1), _join(F.col("parts"), 2, F.col("length") - 1)))
    longer = split.where("length > 2").select("lang", inside.alias("phrase"), "n").groupBy("lang", "phrase").agg(
        F.max("n").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase"))
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents table."""
    return collocations(documents(spark, data_dir))
