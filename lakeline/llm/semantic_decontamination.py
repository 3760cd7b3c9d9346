"""Benchmark items in documents, found by latent semantic retrieval.

Documents are cut into overlapping passages, seen as TF-IDF vectors over the
benchmark's words.  Every such word has a weight, however common it is: an item that
many documents hold makes its own words common.  A randomised decomposition of these
vectors and the benchmark's gives a latent space: Spark multiplies the passages with a
random matrix, and the driver finds the product's factors, for which its work depends
on the number of features alone.  Passages close to an item there are candidates; of a
long item, each part of about a passage's length is compared.  They are confirmed by
the longest common subsequence of words; where it leaves room for doubt, as in a
paraphrase, the item's answer must be there as well.

Benchmarks come in blocks of bounded size, each searched against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.tables import table_path

from .storage import stored
from .words import hashed_texts

# A passage is two steps long and starts at each of them.
STEP = 24
FEATURES = 4096
RANK = 256
# Longest part of an item that is compared with passages, and parts in a block.
PART_WORDS, BLOCK_PARTS = 64, 224
# So many of the most common features are multiplied as a dense matrix.
COMMON = 256
MIN_COSINE = 0.35
# Share of an item's words that a passage has in order: surely a copy, or perhaps.
SURE, PERHAPS = 0.7, 0.5
MIN_ANSWER = 0.6
# An item with fewer words may partly occur by chance: it counts only as a whole and
# with its answer.  One or two words alone are no item.
SHORT_WORDS, LEAST_WORDS = 8, 3
# Words from which on an item stands out in a passage as much as any.
CLEAR_WORDS = 15
CHUNK = 20_000
# Features whose sums travel in one row.
FEATURE_GROUP = 64


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by bits of one large number."""
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    row = full = (1 << len(a)) - 1
    for word in b:
        shared = row & places.get(word, 0)
        row = (row + shared | row - shared) & full
    return len(a) - row.bit_count()


def holds(text: list[int], places: np.ndarray, words: list[int]) -> bool:
    """Whether ``words`` stand side by side in a text of known words and their places."""
    size = len(words)
    return any(text[k:k + size] == words and places[k + size - 1] - places[k] == size - 1 for k in range(len(text) - size + 1))


def part_count(words: int) -> int:
    """Parts of equal length into which an item is cut."""
    return max(1, -(-words // PART_WORDS))


class Items:
    """A block of benchmark items as sequences of word numbers."""

    def __init__(self, ids: list, texts: list[str], answers: list[str]):
        self.ids = ids
        words, answered = self._hashed(texts), self._hashed(answers)
        self.vocabulary = np.unique(np.concatenate([*words, *answered, np.zeros(0, np.uint64)]))
        self.words = [np.searchsorted(self.vocabulary, w).tolist() for w in words]
        self.answers = [set(np.searchsorted(self.vocabulary, w).tolist()) for w in answered]
        # Item, start and end of each part.
        self.parts = [(k, len(w) * n // count, len(w) * (n + 1) // count)
                      for k, w in enumerate(self.words) for count in [part_count(len(w))] for n in range(count)]
        self.least_cosine = np.array([MIN_COSINE * min(1, (end - start) / CLEAR_WORDS) for _, start, end in self.parts])
        self.features = (self.vocabulary % np.uint64(FEATURES)).astype(np.int64)
        self.first_bits = np.zeros(1 << 16, bool)
        self.first_bits[self.vocabulary >> np.uint64(48)] = True

    @staticmethod
    def _hashed(texts: list[str]) -> list[np.ndarray]:
        out = []
        for _, words, bounds in hashed_texts(pa.array(texts, pa.string())):
            out += [words[a:b] for a, b in zip(bounds, bounds[1:])]
        return out

    def vectors(self, weights: np.ndarray) -> np.ndarray:
        """Unit TF-IDF vectors of the items' parts."""
        rows = np.zeros((len(self.parts), FEATURES), np.float32)
        for row, (item, start, end) in zip(rows, self.parts):
            features = self.features[self.words[item][start:end]]
            np.add.at(row, features, weights[features])
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _known_words(shared):
    """Places and numbers of the benchmark's words in each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            for first, words, bounds in hashed_texts(batch.column(1)):
                at = np.flatnonzero(items.first_bits[words >> np.uint64(48)])
                number = np.minimum(np.searchsorted(items.vocabulary, words[at]), len(items.vocabulary) - 1)
                same = items.vocabulary[number] == words[at]
                at, number = at[same], number[same].astype(np.int32)
                edges = np.searchsorted(at, bounds)
                place = (at - np.repeat(bounds[:-1], np.diff(edges))).astype(np.int32)
                offsets = pa.array(edges.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1), pa.ListArray.from_arrays(offsets, pa.array(place)),
                     pa.ListArray.from_arrays(offsets, pa.array(number))], ["id", "places", "words"])
    return run


def _steps(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all words in a batch: row, place, number, and a step number that
    leaves a gap between rows."""
    places, words = batch.column(1), batch.column(2)
    lengths = np.diff(places.offsets.to_numpy())
    row = np.repeat(np.arange(len(batch)), lengths)
    place, word = places.flatten().to_numpy(), words.flatten().to_numpy()
    ends = np.cumsum(lengths)
    last = np.where(lengths > 0, place[np.maximum(ends - 1, 0)] // STEP if len(place) else 0, 0)
    base = np.concatenate([[0], np.cumsum(last + 2)])
    return row, place, word, base[row] + place // STEP


def _step_counts(shared):
    """Occurrences of each feature; feature -1 counts the steps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, total = shared.value, np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            _, _, word, step = _steps(batch)
            if len(word):
                total[:-1] += np.bincount(items.features[word], minlength=FEATURES)
                total[-1] += 1 + np.count_nonzero(np.diff(step))
        yield pa.RecordBatch.from_arrays([pa.array([*range(FEATURES), -1], pa.int32()), pa.array(total)], ["feature", "n"])
    return run


def _sums(values: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of sorted ``groups`` and the sum of rows for each."""
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    return groups[starts], np.add.reduceat(values, starts, axis=0)


def _passages(found: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passages as sums of two steps in a row: their numbers and sums."""
    number = np.unique(np.concatenate([found, found - 1]))
    out = np.zeros((len(number), *sums.shape[1:]), sums.dtype)
    out[np.searchsorted(number, found)] += sums
    out[np.searchsorted(number, found - 1)] += sums
    return number, out


def _chunks(batch: pa.RecordBatch, items: Items) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows, places, features and steps of all words, in chunks that don't divide
    a row."""
    row, place, word, step = _steps(batch)
    feature = items.features[word]
    first = 0
    while first < len(row):
        last = len(row) if len(row) - first <= CHUNK else int(np.searchsorted(row, row[first + CHUNK], "left"))
        last = last if last > first else int(np.searchsorted(row, row[first], "right"))
        yield row[first:last], place[first:last], feature[first:last], step[first:last]
        first = last


class StepProducts:
    """Products of step vectors with matrices.  Most words are among a few common
    features, which go through one dense product; the others are added row by row."""

    def __init__(self, common: np.ndarray):
        self.common = common
        self.column = np.full(FEATURES, -1)
        self.column[common] = np.arange(len(common))

    def read(self, feature: np.ndarray, step: np.ndarray) -> np.ndarray:
        """Take in the words of a chunk; returns the numbers of its steps."""
        new = np.concatenate([[True], step[1:] != step[:-1]])
        at, column = np.cumsum(new) - 1, self.column[feature]
        often, n = column >= 0, int(at[-1]) + 1
        cells = np.bincount(at[often] * len(self.common) + column[often], minlength=n * len(self.common))
        self.counts = cells.reshape(n, len(self.common)).astype(np.float32)
        self.at, self.feature = at[~often], feature[~often]
        return step[new]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """For each step, the sum of its features' rows."""
        out = self.counts @ matrix[self.common]
        if len(self.at):
            found, sums = _sums(matrix[self.feature], self.at)
            out[found] += sums
        return out

    def add_back(self, total: np.ndarray, rows: np.ndarray) -> None:
        """Add each step's row to the sums of its features."""
        total[self.common] += self.counts.T @ rows
        if len(self.at):
            order = np.argsort(self.feature, kind="stable")
            found, sums = _sums(rows[self.at[order]], self.feature[order])
            total[found] += sums


def _products(shared):
    """The passages' part of A'(A R) for a random matrix R, by groups of features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, common, mixed = shared.value
        products, weighted = StepProducts(common), (mixed * weights[:, None]).astype(np.float32)
        total = np.zeros(mixed.shape)
        for batch in batches:
            for _, _, feature, step in _chunks(batch, items):
                found = products.read(feature, step)
                number, whole = _passages(found, products.times(weighted))
                products.add_back(total, whole[np.searchsorted(number, found)] + whole[np.searchsorted(number, found - 1)])
        total = (total * weights[:, None]).astype(np.float32)
        for first in range(0, FEATURES, FEATURE_GROUP):
            if (own := total[first:first + FEATURE_GROUP]).any():
                yield pa.RecordBatch.from_arrays([pa.array([first], pa.int32()), pa.array([own.tobytes()], pa.binary())], ["feature", "sums"])
    return run


def _added(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(np.frombuffer(v.as_buffer(), np.float32).astype(np.float64) for batch in rows for v in batch.column(1))
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                                     ["feature", "sums"])


def latent_space(words: DataFrame, items: Items, weights: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Orthonormal basis (features, rank) of the passages' and items' main
    directions, from one pass over the passages."""
    context = words.sparkSession.sparkContext
    # An item too long for a block has more parts than usual; each keeps its direction.
    rank = min(FEATURES, max(RANK, len(items.parts) + RANK - BLOCK_PARTS))
    mixed = np.random.default_rng(13).normal(size=(FEATURES, rank))
    rows = (words.mapInArrow(_products(context.broadcast((items, weights, common, mixed))), "feature int, sums binary")
            .groupBy("feature").applyInArrow(_added, "feature int, sums binary").collect())
    product = np.zeros((FEATURES, rank))
    for feature, sums in rows:
        product[feature:feature + FEATURE_GROUP] = np.frombuffer(sums, np.float64).reshape(-1, rank)
    # Items weigh as much as all passages, so that no item's direction is lost.
    own = items.vectors(weights).astype(np.float64)
    of_items = own.T @ (own @ mixed)
    product += of_items * max(1.0, np.linalg.norm(product) / max(np.linalg.norm(of_items), 1e-9))
    shift = 1e-6 * np.linalg.norm(product)
    product += shift * mixed
    core = mixed.T @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > 1e-10 * max(values.max(), 1e-30)
    basis, _, _ = np.linalg.svd(product @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return basis.astype(np.float32)


def _matches(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, common, basis = shared.value
        # Each feature's part in the product of a passage and an item in the latent space.
        closeness = (basis * weights[:, None]) @ (items.vectors(weights) @ basis).T
        products, squares = StepProducts(common), weights[:, None] ** 2
        for batch in batches:
            found: dict[tuple[int, int], tuple[float, float]] = {}
            places = batch.column(1).offsets.to_numpy()
            all_places, all_words = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy()
            for row, place, feature, step in _chunks(batch, items):
                steps = products.read(feature, step)
                near, sums = _passages(steps, np.hstack([products.times(closeness), products.times(squares)]))
                cosine = sums[:, :-1] / np.sqrt(sums[:, -1:])
                for k, part in zip(*np.nonzero(cosine >= items.least_cosine)):
                    item, start, end = items.parts[part]
                    at = np.searchsorted(step, near[k])
                    doc, begin = int(row[at]), (int(place[at]) // STEP - int(step[at] - near[k])) * STEP
                    words, size = items.words[item], len(items.words[item])
                    if size + len(items.answers[item] - set(words)) < LEAST_WORDS or found.get((doc, item), (0, 0))[1] >= SURE:
                        continue
                    low, high = np.searchsorted(all_places[places[doc] - places[0]:places[doc + 1] - places[0]],
                                                [begin - end, begin + 2 * STEP + max(size, SHORT_WORDS) - start]) + places[doc] - places[0]
                    text = all_words[low:high].tolist()
                    answer = items.answers[item]
                    if size < SHORT_WORDS:
                        overlap = float(holds(text, all_places[low:high], words) and answer <= set(text))
                    else:
                        overlap = common_subsequence(words, text) / size
                    if overlap >= SURE or overlap >= PERHAPS and len(answer & set(text)) >= MIN_ANSWER * len(answer):
                        before = found.get((doc, item), (0.0, 0.0))
                        found[doc, item] = max(before[0], float(cosine[k, part])), max(before[1], overlap)
            rows = [(batch.column(0)[doc].as_py(), items.ids[item], c, o) for (doc, item), (c, o) in found.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.string(), pa.float64(), pa.float64()))],
                ["id", "item_id", "cosine", "overlap"])
    return run


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items, read in blocks.  Without an answer column an item's
    last sentence counts as its answer."""
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows, size = [], 0
    for row in (benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"), answer.alias("answer"))
                .where("text is not null").toLocalIterator()):
        parts = part_count(len(row[1].split()))
        if rows and size + parts > BLOCK_PARTS:
            yield Items(*map(list, zip(*rows)))
            rows, size = [], 0
        rows.append((row[0], row[1], row[2] or row[1].rstrip(" .?!").rpartition(". ")[2]))
        size += parts
    if rows:
        yield Items(*map(list, zip(*rows)))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item or a paraphrase of it.

    ``benchmark`` has item_id, text and perhaps answer.  Returns (id, item_id,
    cosine, overlap), a row for each document and item; ``overlap`` is the share
    of the item's words that a passage has in order.  Items of fewer than eight words
    must be there as a whole, side by side, with their answer close by.  Null and empty
    texts, null items, and items of one or two words with no further answer match nothing.  Repeated documents
    match alike, and items with equal texts all match.  Other columns are not
    read.  An empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    result = spark.createDataFrame([], "id long, item_id string, cosine double, overlap double")
    for items in _blocks(benchmark):
        if not len(items.vocabulary):
            continue
        shared = spark.sparkContext.broadcast(items)
        words = stored(texts.mapInArrow(_known_words(shared), "id long, places array<int>, words array<int>"), "benchmark_words")
        counts = dict(words.mapInArrow(_step_counts(shared), "feature int, n long").groupBy("feature").agg(F.sum("n")).collect())
        steps = counts.get(-1, 0)
        seen = np.array([counts.get(k, 0) for k in range(FEATURES)], np.float64)
        weights = np.log1p((1 + steps) / (1 + seen)).astype(np.float32)
        common = np.argsort(-seen, kind="stable")[:COMMON]
        basis = latent_space(words, items, weights, common)
        found = words.mapInArrow(_matches(spark.sparkContext.broadcast((items, weights, common, basis))),
                                 "id long, item_id string, cosine double, overlap double")
        result = result.union(found)
    return result


def document_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    found = benchmark_matches(spark.read.parquet(table_path(tables_dir, "documents")),
                              spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.withColumnRenamed("id", "doc_id")
