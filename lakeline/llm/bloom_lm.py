"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

The filter holds, for every n-gram, its count on a logarithmic scale: one entry for
each level up to the count's.  Asking for one level after the other until one is
missing gives the count back, never too low, and rarely too high, since each further
level needs another false positive.  The filter grows with the n-grams.  It goes to
the workers in slices of bounded size, one pass over the texts for each.

Probabilities mix a word pair's frequency after its first word with the word's own
frequency, so that unseen pairs and words keep a share.

Beside the model stands an exact base score with the words' true counts.  Counts of
the most frequent words are broadcast; all other words are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.tables import table_path

from .storage import stored
from .words import hashed_texts, mix

BLOCK_BITS = 1 << 20  # a power of two
HASHES = 6
BITS_PER_ENTRY = 9
SLICE_BLOCKS = 1024  # 128 MB
LEVEL_BASE = 1.5
PAIR_WEIGHT = 0.3
FREQUENT_WORDS = 1 << 18

END = np.uint64(0x1F83D9ABFB41BD6B)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
# Counted n-grams that a task gathers before it sends them on.
GATHERED = 4_000_000


def tokens(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text followed by an end token, and the new bounds."""
    n = len(bounds) - 1
    return np.insert(words, bounds[1:], END), bounds + np.arange(n + 1)


def pairs(own: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text starts after an end."""
    before = np.empty_like(own)
    before[1:] = own[:-1]
    before[bounds[:-1]] = END
    return mix(before * _PAIR ^ own)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sent(kind: int, parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        for first in range(0, len(keys), 500_000):
            own = keys[first:first + 500_000].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(own), kind, np.int8)), pa.array(own), pa.array(counts[first:first + 500_000])],
                ["words", "key", "n"])
    gathered: dict[int, list[np.ndarray]] = {1: [], 2: []}
    size = 0
    for batch in batches:
        for _, words, bounds in hashed_texts(batch.column(0)):
            own, bounds = tokens(words, bounds)
            gathered[1].append(own)
            gathered[2].append(pairs(own, bounds))
            size += len(own)
            if size >= GATHERED:
                for kind, parts in gathered.items():
                    yield from sent(kind, parts)
                    parts.clear()
                size = 0
    if size:
        for kind, parts in gathered.items():
            yield from sent(kind, parts)


class LogFrequencyFilter:
    """Counts of n-grams on a logarithmic scale: a slice of a Bloom filter's blocks,
    from block ``first`` on."""

    def __init__(self, blocks: int, first: int = 0, bits: np.ndarray | None = None):
        self.blocks, self.first, self.bits = blocks, first, bits

    @staticmethod
    def levels(counts: np.ndarray) -> np.ndarray:
        """Entries for each count."""
        return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)

    def block(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(32)) % np.uint64(self.blocks)

    @staticmethod
    def walk(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the bits of one level of each key begin, and the step between them."""
        own = mix(keys + np.uint64(level * int(_STEP) % 2**64))
        return own, own >> np.uint64(40) | np.uint64(1)

    def places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        """Bits of one level of each key, within the key's block."""
        own, step = self.walk(keys, level)
        for _ in range(HASHES):
            yield own & np.uint64(BLOCK_BITS - 1)
            own = own + step

    def found(self, keys: np.ndarray) -> np.ndarray:
        """Level of each n-gram's count, 0 if unseen or in another slice."""
        found = np.zeros(len(keys), np.uint8)
        start = (self.block(keys).astype(np.int64) - self.first) * BLOCK_BITS
        left = np.flatnonzero((start >= 0) & (start < 8 * len(self.bits)))
        keys, start = keys[left], start[left].astype(np.uint64)
        level = 0
        while len(left):
            level += 1
            own, step = self.walk(keys, level)
            for _ in range(HASHES):
                at = start + (own & np.uint64(BLOCK_BITS - 1))
                held = np.flatnonzero(self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)
                if len(held) < len(left):  # a missing bit settles a key
                    left, keys, start, own, step = (x[held] for x in (left, keys, start, own, step))
                own = own + step
            found[left] = level
        return found

    def found_once(self, keys: np.ndarray) -> np.ndarray:
        """``found`` for keys that often repeat: each is looked up once."""
        distinct, inverse = np.unique(keys, return_inverse=True)
        return self.found(distinct)[inverse]


def _filled(empty: LogFrequencyFilter):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            keys, counts = (batch.column(k).to_numpy() for k in range(2))
            keys = keys.view(np.uint64)
            levels = empty.levels(counts)
            own = empty.block(keys).astype(np.int64)
            for number in np.unique(own):
                bits = blocks.setdefault(int(number), np.zeros(BLOCK_BITS, bool))
                here, most = keys[own == number], levels[own == number]
                for level in range(1, int(most.max(initial=0)) + 1):
                    for place in empty.places(here[most >= level], level):
                        bits[place] = True
        for number, bits in blocks.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())],
                ["block", "bits"])
    return run


def filter_blocks(counts: DataFrame) -> int:
    """Blocks that a filter over (words, key, n) needs."""
    level = F.floor(F.log(F.col("n").cast("double")) / np.log(LEVEL_BASE) + 1e-9) + 1
    entries = counts.agg(F.coalesce(F.sum(level), F.lit(0))).first()[0]
    return max(1, -(-int(entries) * BITS_PER_ENTRY // BLOCK_BITS))


def filter_slice(counts: DataFrame, blocks: int, first: int) -> LogFrequencyFilter:
    """The slice from block ``first`` on of a filter over (words, key, n)."""
    size = min(SLICE_BLOCKS, blocks - first)
    number = F.pmod(F.shiftrightunsigned("key", 32), F.lit(blocks))
    rows = (counts.where(number.between(first, first + size - 1)).select("key", "n").repartition(number)
            .mapInArrow(_filled(LogFrequencyFilter(blocks)), "block long, bits binary").collect())
    bits = np.zeros(size * BLOCK_BITS // 8, np.uint8)
    for block, own in rows:
        bits[(block - first) * BLOCK_BITS // 8:(block - first + 1) * BLOCK_BITS // 8] = np.frombuffer(own, np.uint8)
    return LogFrequencyFilter(blocks, first, bits)


def _log_chances(single: np.ndarray, pair: np.ndarray, bounds: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """Log10 probability of each text from its tokens' levels, alone and in pairs."""
    single, pair = (np.where(x > 0, LEVEL_BASE ** (x - 0.5), 0.0) for x in (single, pair))
    before = np.empty_like(single)
    before[1:] = single[:-1]
    before[bounds[:-1]] = single[bounds[1:] - 1]  # a text starts after an end, its last token
    share = np.minimum(pair / np.maximum(before, 1), 1)
    chance = PAIR_WEIGHT * share + (1 - PAIR_WEIGHT) * (single + 1) / (total + vocabulary + 1)
    return np.add.reduceat(np.log10(chance), bounds[:-1])


def _levels(shared):
    """Levels of each text's tokens in one slice, two bytes a token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        for batch in batches:
            for first, words, bounds in hashed_texts(batch.column(1)):
                own, bounds = tokens(words, bounds)
                both = np.stack([held.found_once(own), held.found_once(pairs(own, bounds))], 1)
                offsets = pa.py_buffer((2 * bounds).astype(np.int32))
                levels = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(both.tobytes())])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(bounds) - 1), levels], ["row", "levels"])
    return run


def _joined_scores(total: int, vocabulary: int):
    """Scores from the levels that all slices gave."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for parts in batch.column(1):
                both = np.max([np.frombuffer(x.as_buffer(), np.uint8) for x in parts], axis=0).reshape(-1, 2)
                scores.append(_log_chances(both[:, 0], both[:, 1], np.array([0, len(both)]), total, vocabulary)[0])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["row", "score"])
    return run


def _scores(shared, total: int, vocabulary: int):
    schema = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("logs", pa.float64()), ("score", pa.float64()), ("others", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, frequent, true_counts = shared.value
        for batch in batches:
            for first, words, bounds in hashed_texts(batch.column(2)):
                own, bounds = tokens(words, bounds)
                n = len(bounds) - 1
                distinct, inverse = np.unique(own, return_inverse=True)
                at = np.minimum(np.searchsorted(frequent, distinct), max(len(frequent) - 1, 0))
                known = frequent[at] == distinct if len(frequent) else np.zeros(len(distinct), bool)
                logs = np.where(known, np.log10(true_counts[at] + 1.0), 0.0) if len(frequent) else np.zeros(len(distinct))
                scores = np.full(n, np.nan) if held is None else _log_chances(
                    held.found(distinct)[inverse], held.found_once(pairs(own, bounds)), bounds, total, vocabulary)
                of, here = bounds[:-1], known[inverse]
                rare = np.concatenate([[0], np.cumsum(~here)])[bounds]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), batch.column(1).slice(first, n), pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat(here.astype(np.int64), of)), pa.array(np.add.reduceat(logs[inverse], of)),
                    pa.array(scores),
                    pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(own[~here].view(np.int64)))],
                    schema=schema)
    return run


def log_probabilities(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, learnt from the rows that meet ``learn``.

    Returns (id, n_tokens, n_known, train_tokens, base_score, score): tokens are
    words, A-Z as a-z, and an end; known ones occur in the texts learnt from,
    which have train_tokens in all.  ``base_score`` sums log10 of (count + 1) /
    (train_tokens + vocabulary + 1) with exact counts, ``score`` is the model's.
    Null and empty texts are an end alone.  Repeated rows and rows without an id
    are scored like any other; other columns are not read.  With nothing to learn
    from, every token is unknown.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.col(text_col).cast("string").alias("text")
    counts = (docs.where(F.coalesce(learn, F.lit(False))).select(text).mapInArrow(_count, "words byte, key long, n long")
              .groupBy("words", "key").agg(F.sum("n").alias("n")))
    counts = stored(counts, "ngram_counts")
    single = counts.where("words = 1").select("key", "n")
    total, vocabulary = single.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = single.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toPandas()
    frequent = top["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), text)
    blocks, levels = filter_blocks(counts), []
    held = filter_slice(counts, blocks, 0) if blocks <= SLICE_BLOCKS else None
    if held is None:
        texts = stored(texts, "numbered_texts")  # every pass must see the same row numbers
        for first in range(0, blocks, SLICE_BLOCKS):
            part = spark.sparkContext.broadcast(filter_slice(counts, blocks, first))
            levels.append(stored(texts.select("row", "text").mapInArrow(_levels(part), "row long, levels binary"), "text_levels"))
            part.destroy()
    shared = spark.sparkContext.broadcast((held, frequent[order], top["n"].to_numpy(np.int64)[order]))

    scored = stored(texts.mapInArrow(
        _scores(shared, total, vocabulary), "row long, id long, n_tokens long, n_known long, logs double, score double, "
        "others array<long>"), "text_scores")
    if levels:
        joined = reduce(DataFrame.union, levels).groupBy("row").agg(F.collect_list("levels").alias("levels"))
        scored = scored.drop("score").join(joined.mapInArrow(_joined_scores(total, vocabulary), "row long, score double"), "row")
    others = (scored.select("row", F.explode("others").alias("key")).join(single, "key")
              .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    zero = F.lit(0)
    return scored.join(others, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("more", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", zero) - F.col("n_tokens") * float(np.log10(total + vocabulary + 1))).alias("base_score"),
        "score")


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them; the rest is
    marked ``held_out``."""
    def held_out(column: str) -> Column:
        return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = log_probabilities(spark.read.parquet(table_path(tables_dir, "documents")), ~held_out("doc_id"))
    return scores.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
