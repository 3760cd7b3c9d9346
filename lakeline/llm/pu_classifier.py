"""Document quality from trusted positives and unlabelled text only.

The classifier minimises the non-negative unbiased risk of positive-unlabelled
learning.  With prior p, the loss of the negatives is what the unlabelled texts lose as
negatives, less p times what the positives lose as negatives; where a batch makes
that difference negative, the step goes the other way, so that the model cannot
drive it below zero by overfitting.

A text is described by shares of character kinds and by how its words repeat, so the
features of all texts are a small table: it is computed once, a bounded sample of it
trains the model on the driver, and all of it is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.tables import table_path

from .storage import stored
from .words import IS_SPACE, mix, slices, text_buffer, word_hashes

# Rows of each kind that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
EPOCHS = 60
BATCH_ROWS = 1024
HIDDEN = 16

# Kinds of bytes: small and capital letters, digits, line ends, other white space,
# sentence marks, quotes and brackets, other ASCII signs, bytes of other scripts.
_KIND = np.full(256, 7, np.int64)
_KIND[128:] = 8
_KIND[0:32] = 4
_KIND[IS_SPACE] = 4
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[10] = 0, 1, 2, 3
_KIND[list(b".,;:?!")] = 5
_KIND[list(b"\"'()-")] = 6
_KIND[33] = 7
KINDS = 9
FEATURES = KINDS + 6


def text_features(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of features for each text of a slice; zeros for one without words."""
    n = len(bounds) - 1
    of = np.repeat(np.arange(n), np.diff(bounds))
    kinds = np.bincount(of * KINDS + _KIND[raw], minlength=n * KINDS).reshape(n, KINDS)
    words, before = word_hashes(raw, bounds)
    out = np.zeros((n, FEATURES), np.float32)
    out[:, :KINDS] = np.sqrt(kinds / np.maximum(kinds.sum(1), 1)[:, None])
    for k in range(n):
        own = words[before[k]:before[k + 1]]
        if len(own):
            pairs = mix(own[:-1] * np.uint64(3) + own[1:])
            distinct, counts = np.unique(own, return_counts=True)
            out[k, KINDS:] = (
                (own[1:] == own[:-1]).mean() if len(own) > 1 else 0, len(distinct) / len(own),
                len(np.unique(pairs)) / max(1, len(pairs)), counts.max() / len(own),
                np.log1p(len(own)) / 10, np.log1p((bounds[k + 1] - bounds[k]) / len(own)) / 4)
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, bounds = text_buffer(batch.column(1))
        for first, last in slices(bounds):
            part = bounds[first:last + 1]
            rows = text_features(raw[part[0]:part[-1]], part - part[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.FixedSizeListArray.from_arrays(rows.ravel(), FEATURES)
                 .cast(pa.list_(pa.float32()))], ["id", "features"])


class QualityModel:
    """A network with one hidden layer over standardised features."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.weights = [rng.normal(0, len(mean) ** -0.5, (len(mean), HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(x @ self.weights[0] + self.weights[1])
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ self.weights[2] + self.weights[3], -30, 30)))

    def standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)

    def score(self, features: np.ndarray) -> np.ndarray:
        return self._forward(self.standard(features))[1]

    def gradient(self, x: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """Gradient of a loss whose derivative by each row's score is ``slope``."""
        hidden, score = self._forward(x)
        by_sum = slope * score * (1 - score)
        by_hidden = by_sum[:, None] * self.weights[2] * (1 - hidden ** 2)
        return [x.T @ by_hidden, by_hidden.sum(0), hidden.T @ by_sum, by_sum.sum(keepdims=True)]


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 5) -> QualityModel:
    """Minimise the non-negative risk with the sigmoid loss and Adam steps."""
    both = np.concatenate([positive, unlabelled])
    model = QualityModel(both.mean(0), both.std(0) + 1e-3, seed)
    positive, unlabelled = model.standard(positive), model.standard(unlabelled)
    rng = np.random.default_rng(seed)
    first = [np.zeros_like(w) for w in model.weights]
    second = [np.zeros_like(w) for w in model.weights]
    steps = max(20, -(-len(unlabelled) // BATCH_ROWS))
    for step in range(1, EPOCHS * steps + 1):
        p = positive[rng.integers(0, len(positive), min(BATCH_ROWS, len(positive)))]
        u = unlabelled[rng.integers(0, len(unlabelled), min(BATCH_ROWS, len(unlabelled)))]
        # Losses: 1 - score as a positive, score as a negative.
        negative_risk = model._forward(u)[1].mean() - prior * model._forward(p)[1].mean()
        grad_p = model.gradient(p, np.full(len(p), -prior / len(p)))
        grad_n = [a - b for a, b in zip(model.gradient(u, np.full(len(u), 1 / len(u))),
                                        model.gradient(p, np.full(len(p), prior / len(p))))]
        total = [-n for n in grad_n] if negative_risk < 0 else [a + n for a, n in zip(grad_p, grad_n)]
        for k, g in enumerate(total):
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            model.weights[k] -= 0.01 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, learn, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: (id, score from 0 to 1, predicted 0 or 1).

    ``labels`` has doc_id and quality (1: good).  ``learn`` is a condition on the
    column id; only labels and texts that meet it are learnt from.  The class
    prior is the share of good ones among those labels.  Null and empty texts
    score like a text without words.  Repeated rows score alike and rows without
    an id are scored too.  Without a trusted positive there is nothing to learn
    and every score is the prior, or a half where no label is known.  Other
    columns are not read.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    features = stored(texts.mapInArrow(_features, "id long, features array<float>"), "quality_features")
    known = labels.select(F.col("doc_id").cast("long").alias("id"), "quality").where(learn).where("quality in (0, 1)")
    prior = known.agg(F.avg("quality")).first()[0]
    mixed = F.xxhash64("id")
    good = known.where("quality = 1").select("id").distinct()

    def sample(rows: DataFrame) -> np.ndarray:
        found = rows.where("id is not null").orderBy(mixed).limit(SAMPLE_ROWS).select("features").toPandas()["features"]
        return np.stack(found).astype(np.float64) if len(found) else np.zeros((0, FEATURES))
    positive = sample(features.join(good, "id", "left_semi"))
    constant = 0.5 if prior is None else prior
    # A prior of 1 would leave no room for negatives.
    model = fit(positive, sample(features.where(learn)), min(max(constant, 0.05), 0.95)) if len(positive) else None

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, FEATURES)
            score = model.score(rows) if model else np.full(len(rows), constant)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score, pa.float64()), pa.array((score >= 0.5).astype(np.int32))],
                ["id", "score", "predicted"])
    return features.mapInArrow(scored, "id long, score double, predicted int")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learnt from two thirds of the labels; the rest
    is marked ``held_out``."""
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 3 == 1
    scores = quality_scores(spark.read.parquet(table_path(tables_dir, "documents")),
                            spark.read.parquet(table_path(tables_dir, "labels")), ~held_out)
    return scores.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", "predicted")
