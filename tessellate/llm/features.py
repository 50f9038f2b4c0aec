"""Hashed text features and the small linear models trained on them.

A channel is an array of hashed features of all texts of a block, in text order. A
text's feature value is the share of the channel's features that fall into a bucket, so
a linear score is the mean weight of the text's features and needs no matrix."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.functions.randomness import seeded_uniform
from tessellate.llm.text import SPACED, Texts, sums, text_blocks, words_of

BUCKET_BITS = 11
BUCKETS = 1 << BUCKET_BITS
SAMPLE_SEED = 17

Channel = tuple[np.ndarray, np.ndarray]


def char_ngrams(texts: Texts, length: int) -> Channel:
    """Bucket of every run of ``length`` (at most 4) bytes within a text."""
    data = texts.data.astype(np.uint32)
    n = max(0, len(data) - length + 1)
    code = np.zeros(n, np.uint32)
    for i in range(length):
        code = (code << np.uint32(8)) | data[i:i + n]
    bucket = np.full(len(data), BUCKETS, np.int32)  # the spare bucket has no weight
    bucket[:n] = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    for back in range(1, length):
        at = texts.bounds[1:] - back
        bucket[at[at >= texts.bounds[:-1]]] = BUCKETS
    return bucket, texts.bounds


def word_buckets(texts: Texts) -> Channel:
    words = words_of(texts, SPACED, lower=True)
    return (words.hash >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), words.bounds


def ngram_features(texts: Texts) -> list[Channel]:
    """Words and runs of three bytes."""
    return [word_buckets(texts), char_ngrams(texts, 3)]


def dense(channels: list[Channel]) -> np.ndarray:
    """One float row per text, for training on a sample."""
    out = []
    for bucket, bounds in channels:
        n = len(bounds) - 1
        row = np.repeat(np.arange(n), np.diff(bounds))
        table = np.bincount(row * (BUCKETS + 1) + bucket, minlength=n * (BUCKETS + 1)).reshape(n, -1)[:, :BUCKETS]
        out.append((table / np.maximum(1, np.diff(bounds))[:, None]).astype(np.float32))
    return np.hstack(out)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    featurize: Callable[[Texts], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and labels (as text) of about ``max_rows`` labelled documents at most,
    drawn by a hash of ``doc_id``. ``labels`` has ``doc_id`` and the column ``label``;
    rows with a null in either are left out. Features are computed where the texts are;
    the driver receives the bounded sample only."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("string").alias("y")).dropna()
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = known.where(seeded_uniform(SAMPLE_SEED, "train", "doc_id") < F.lit(share))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(drawn), "doc_id")

    def run(batches):
        for batch, texts in text_blocks(batches, limit=1 << 20):
            x = featurize(texts)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "y": batch.column("y"),
                                              "x": pa.array([r.tobytes() for r in x], pa.binary())})

    got = rows.mapInArrow(run, "doc_id long, y string, x binary").toArrow().sort_by([("doc_id", "ascending"), ("y", "ascending")])
    like = featurize(Texts(np.zeros(0, np.uint8), np.zeros(2, np.int64)))
    x = np.frombuffer(b"".join(got["x"].to_pylist()), like.dtype).reshape(-1, like.shape[1])
    return x, np.array(got["y"].to_pylist(), dtype=object)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def descend(x: np.ndarray, y: np.ndarray, slope: Callable, curvature: float, l2: float, steps: int = 200) -> np.ndarray:
    """Accelerated gradient descent on the mean loss whose derivative at scores ``z`` is
    ``slope(z, y)``; the last column of ``x`` is the intercept."""
    v = np.ones(x.shape[1], np.float32)
    for _ in range(12):  # the largest curvature sets the step
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v) + 1e-30
    rate = 1 / (curvature * float(np.linalg.norm(x @ v)) ** 2 / len(x) + l2)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for t in range(steps):
        grad = x.T @ slope(x @ ahead, y).astype(np.float32) / len(x) + np.float32(l2) * ahead
        new = ahead - np.float32(rate) * grad
        ahead = new + np.float32(t / (t + 3)) * (new - w)
        w = new
    return w


@dataclass
class Model:
    """A linear score per text and the line that turns it into log-odds."""

    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def margin(self, channels: list[Channel]) -> np.ndarray:
        z = np.full(len(channels[0][1]) - 1, self.bias)
        for part, (bucket, bounds) in zip(self.weights.reshape(len(channels), BUCKETS), channels, strict=True):
            z += sums(np.append(part, 0).astype(np.float64)[bucket], bounds) / np.maximum(1, np.diff(bounds))
        return z

    def score(self, channels: list[Channel]) -> np.ndarray:
        return sigmoid(self.scale * self.margin(channels) + self.shift)


def fit_linear(x: np.ndarray, y: np.ndarray, slope: Callable, curvature: float, l2: float = 1e-2) -> Model:
    """Fits on columns of unit spread, then folds centre and spread into the weights."""
    mean, spread = x.mean(0), x.std(0) + 1e-4
    full = np.hstack([(x - mean) / spread / np.float32(np.sqrt(x.shape[1])), np.ones((len(x), 1), np.float32)]).astype(np.float32)
    w = descend(full, y, slope, curvature, l2 / x.shape[1])
    weights = w[:-1] / spread / np.sqrt(x.shape[1])
    return Model(weights, float(w[-1] - mean @ weights))


def hinge_slope(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared hinge loss of a support vector machine, labels +1 and -1."""
    return -2 * y * np.maximum(0, 1 - y * z)


def log_slope(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic loss, labels 1 and 0."""
    return sigmoid(z) - y


def calibrate(z: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Scale and shift under which ``sigmoid(scale * z + shift)`` fits labels held back
    from training; targets are pulled in slightly so that separable scores stay finite."""
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    a = np.array([1.0, 0.0])
    x = np.column_stack([z, np.ones_like(z)])
    for _ in range(steps):
        p = sigmoid(x @ a)
        hess = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        a -= np.clip(np.linalg.solve(hess, x.T @ (p - target) + 1e-3 * (a - [1, 0])), -1, 1)
    return float(a[0]), float(a[1])


def train_logistic(x: np.ndarray, y: np.ndarray) -> Model:
    """Logistic regression on four fifths of the rows, calibrated on the rest. With fewer
    than 100 rows the model uses all of them, and each fifth is scored for the calibration
    by a model that has not seen it. With one kind of label only, the score is 1 (or 0)
    everywhere."""
    y = (y == "1").astype(np.float32)
    if not len(y) or y.min() == y.max():
        return Model(np.zeros(x.shape[1]), 40.0 if not len(y) or y[0] else -40.0)
    part, known = np.arange(len(y)) % 5, np.zeros(len(y), bool)
    small, margin = len(y) < 100, np.zeros(len(y))
    for fold in range(5) if small else (4,):
        back = part == fold
        if back.any() and y[~back].min() < y[~back].max():
            model = fit_linear(x[~back], y[~back], log_slope, 0.25)
            margin[back], known = x[back] @ model.weights + model.bias, known | back
    if small or not known.any():
        model = fit_linear(x, y, log_slope, 0.25)
    if known.any():
        model.scale, model.shift = calibrate(margin[known], y[known])
    return model
