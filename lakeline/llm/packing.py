"""Packing tokenised documents into as few fixed-length sequences as possible.

Only whole numbers of tokens matter to a packing, so the plan is made from the
table of piece lengths (one count for each length up to the capacity) and its
size does not depend on the number of documents:

1. Linear grouping: the large lengths, in falling order, are cut into groups of
   equal cardinality, and each length is rounded up to its group's largest.
2. With so few sizes left, the best configurations (how many pieces of each group
   share a sequence) are found by a knapsack and used as often as pieces last.
3. The actual lengths take their groups' places, which leaves more room.
4. Small pieces go by best fit: longest first, each into the fullest sequence that
   still has room.

Sequences that are filled alike are kept as one range of numbers.  A plan row says
which ranks of which length go to which range of sequences at what offset; every
document then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.tables import table_path

from .storage import stored

CAPACITY = 2048
END_ID = 0
GROUPS = 256
# Pieces of at most this part of the capacity are small: they are placed last.
SMALL_PART = 8

# How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def _fast_encoder(folder: str):
    import tiktoken
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


@lru_cache(maxsize=1)
def _whole_encoder(folder: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> np.ndarray:
    """Ids of one text, without the end id.  Only a text that spells out the
    vocabulary's special token needs the slower encoder, which knows it."""
    if END_OF_TEXT in text:
        return np.array(_whole_encoder(folder).encode(text, add_special_tokens=False).ids, np.uint32)
    return _fast_encoder(folder).encode_to_numpy(text, disallowed_special=()).astype(np.uint32)


PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(folder: str, capacity: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 512):
                rows = []
                for key, text in zip(*(c.slice(first, 512).to_pylist() for c in batch.columns)):
                    ids = np.append(token_ids(text or "", folder), np.uint32(end_id)).astype("<u4")
                    # Full pieces last, so that only the first can be shorter.
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    rows += [(key, k, a, b - a, zlib.crc32(part := ids[a:b].tobytes()), part if with_ids else None)
                             for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][:6 if with_ids else 5]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names[:len(kinds)])
    return run


class _Plan:
    """Sequences as ranges: (first, count) of those with equal room left."""

    def __init__(self, capacity: int):
        self.capacity, self.used = capacity, 0
        self.rows: list[tuple[int, int, int, int, int, int]] = []
        self.room: dict[int, list[tuple[int, int]]] = {}

    def open(self, count: int) -> int:
        self.used += count
        return self.used - count

    def place(self, length: int, rank: int, count: int, first: int, each: int, offset: int) -> None:
        """Ranks from ``rank`` of a length: ``each`` to a sequence from ``first``."""
        self.rows.append((length, rank, count, first, each, offset))

    def leave(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.room.setdefault(room, []).append((first, count))


def _best_configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """Groups, largest first, that fill a sequence best together with the
    largest piece left.  A bounded knapsack: bit t of a state says that total t
    can be reached.  Of equal fills the one with larger pieces wins, since small
    pieces are easy to place later."""
    top = next(g for g, n in enumerate(left) if n)
    within = (1 << (capacity + 1)) - 1
    states = [1 << sizes[top]]
    for g in range(top, len(sizes)):
        state = states[-1]
        for _ in range(min(left[g] - (g == top), (capacity - sizes[top]) // sizes[g])):
            state |= (state << sizes[g]) & within
        states.append(state)
    total, chosen = states[-1].bit_length() - 1, []
    for g in range(len(sizes) - 1, top - 1, -1):
        while not states[g - top] >> total & 1:
            chosen.append(g)
            total -= sizes[g]
    return [top, *reversed(chosen)]


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[tuple], int]:
    """Places for ``counts`` pieces of each length: rows (length, rank, count,
    sequence, each, offset), and the number of sequences."""
    plan = _Plan(capacity)
    small = capacity // SMALL_PART
    large = [[n, counts[n], 0] for n in sorted(counts, reverse=True) if n > small]
    share = max(1, -(-sum(c for _, c, _ in large) // GROUPS))
    groups: list[list[list[int]]] = []
    room = 0
    for length, count, rank in large:
        while count:
            if not room:
                groups.append([])
                room = share
            now = min(count, room)
            groups[-1].append([length, now, rank])
            count, rank, room = count - now, rank + now, room - now
    sizes, left = [g[0][0] for g in groups], [sum(x[1] for x in g) for g in groups]

    while any(left):
        chosen = _best_configuration(sizes, left, capacity)
        need = {g: chosen.count(g) for g in chosen}
        times = min(left[g] // k for g, k in need.items())
        first = plan.open(times)
        # Actual pieces take the places; ranges split where a length runs out.
        spans = [(first, times, 0)]
        for g in chosen:
            left[g] -= times
            split = []
            for begin, count, filled in spans:
                while count:
                    own = groups[g][0]
                    now = min(count, own[1])
                    plan.place(own[0], own[2], now, begin, 1, filled)
                    split.append((begin, now, filled + own[0]))
                    own[1], own[2], begin, count = own[1] - now, own[2] + now, begin + now, count - now
                    if not own[1]:
                        groups[g].pop(0)
            spans = split
        for begin, count, filled in spans:
            plan.leave(capacity - filled, begin, count)

    for length in sorted((n for n in counts if n <= small), reverse=True):
        count, rank = counts[length], 0
        rooms = [r for r in plan.room if r >= length]
        heapq.heapify(rooms)
        while count:
            if not rooms:
                each = capacity // length
                fresh = max(1, count // each)
                plan.leave(capacity, plan.open(fresh), fresh)
                heapq.heappush(rooms, capacity)
            space = rooms[0]
            begin, free = plan.room[space].pop()
            if not plan.room[space]:
                del plan.room[space]
                heapq.heappop(rooms)
            each = min(space // length, count)
            full = min(free, count // each)
            plan.place(length, rank, full * each, begin, each, capacity - space)
            count, rank = count - full * each, rank + full * each
            for left_over, start, n in ((space - each * length, begin, full), (space, begin + full, free - full)):
                if left_over >= length and n and left_over not in plan.room:
                    heapq.heappush(rooms, left_over)
                plan.leave(left_over, start, n)
    return plan.rows, plan.used


def packed_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, end_id: int = END_ID,
                     with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place of every piece of every document in sequences of ``capacity`` tokens.

    A document is its text's ids and the end id; only one longer than a sequence
    is cut, its first piece being the shorter.  Returns (doc_id, piece, start,
    length, ids_crc32, sequence_id, offset), with the ids as little-endian
    unsigned 32-bit numbers in ``ids`` if ``with_ids``.  Null and empty texts are
    the end id alone.  Repeated rows and rows without an id are packed like any
    other; other columns are not read.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = PIECE_SCHEMA + (", ids binary" if with_ids else "")
    pieces = stored(texts.mapInArrow(_pieces(tokenizer_dir, capacity, end_id, with_ids), schema), "packing_pieces")

    # A piece's rank among those of its length: its rank in a bucket of them,
    # after the buckets before.  So a very common length has no task of its own.
    order = ["doc_id", "piece", "ids_crc32"]
    light = pieces.select("length", *order).groupBy("length", *order).agg(F.count("*").alias("copies"))
    bucket = F.pmod(F.xxhash64(*order), F.lit(BUCKETS)).cast("int")
    light = light.withColumn("bucket", bucket)
    sizes = stored(light.groupBy("length", "bucket").agg(F.sum("copies").alias("n")), "packing_sizes")
    before = sizes.select("length", "bucket", (F.sum("n").over(Window.partitionBy("length").orderBy("bucket"))
                                               - F.col("n")).alias("before"))
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("n")).collect()}
    rows, _ = plan_packing(counts, capacity)
    spark = docs.sparkSession
    plan = spark.createDataFrame(rows, "length long, rank_from long, n long, first long, each long, base long")

    within = Window.partitionBy("length", "bucket").orderBy(*order)
    ranked = (pieces.withColumn("bucket", bucket)
              .withColumn("rank", F.row_number().over(within) - 1)
              .join(F.broadcast(before), ["length", "bucket"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    at = F.col("rank") - F.col("rank_from")
    columns = [c for c in pieces.columns if c != "ids"]
    return (ranked.join(F.broadcast(plan), "length").where((at >= 0) & (at < F.col("n")))
            .select(*columns, *(["ids"] if with_ids else []),
                    (F.col("first") + F.floor(at / F.col("each"))).alias("sequence_id"),
                    (F.col("base") + F.pmod(at, F.col("each")) * F.col("length")).alias("offset")))


# Buckets in which pieces of one length are ranked.
BUCKETS = 64


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packing of all documents into sequences of 2048 tokens."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return packed_documents(docs, os.environ["TOKENIZER_DIR"])
