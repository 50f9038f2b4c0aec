"""Toxicity scores from a factorization machine over hashed terms, which learns weights
for pairs of terms (an insult beside the mention of a group) next to those of terms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.llm.features import labelled_sample, sigmoid
from tessellate.llm.text import ALNUM, LOWER_BYTE_VALUE, Texts, prefix_hash, span_hash, sums, text_blocks, words_of

TERM_BITS = 16
STEM_BYTES = 5
#: Terms that the machine keeps: those whose presence differs most between the labels.
MAX_TERMS = 1024
FACTORS = 4


def terms_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed term, each pair once: lower-cased words, and the first five
    bytes of longer ones, which unite inflected forms."""
    words = words_of(texts, ALNUM, lower=True)
    long = words.end - words.start > STEM_BYTES
    stems = span_hash(prefix_hash(texts.data, LOWER_BYTE_VALUE), words.start[long], words.start[long] + STEM_BYTES)
    key = (np.concatenate([words.doc, words.doc[long]]).astype(np.int64) << TERM_BITS) | \
        (np.concatenate([words.hash, stems]) >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    key.sort()
    key = key[np.append(True, key[1:] != key[:-1])] if len(key) else key
    return key >> TERM_BITS, key & ((1 << TERM_BITS) - 1)


def _presence(texts: Texts) -> np.ndarray:
    """A bit per hashed term for each text."""
    doc, term = terms_of(texts)
    bits = np.zeros((len(texts), 1 << TERM_BITS), bool)
    bits[doc, term] = True
    return np.packbits(bits, axis=1)


@dataclass
class FactorizationMachine:
    """``slot`` gives each hashed term its row of weights, the last row being zero."""

    slot: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, texts: Texts) -> np.ndarray:
        doc, term = terms_of(texts)
        at = self.slot[term]
        known = at < len(self.linear)
        at, bounds = at[known], np.searchsorted(doc[known], np.arange(len(texts) + 1))
        z = self.bias + sums(self.linear[at], bounds)
        for v in self.factors.T:
            z += (sums(v[at], bounds) ** 2 - sums(v[at] ** 2, bounds)) / 2
        return sigmoid(z)


def fit_machine(x: np.ndarray, y: np.ndarray, steps: int = 250, rate: float = 0.03, l2: float = 3e-4) -> tuple:
    """Adam on the mean logistic loss; ``x`` holds 0 and 1. Returns bias, linear, factors."""
    rng = np.random.default_rng(5)
    n, d = x.shape
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    theta = np.concatenate([[np.log(share / (1 - share))], np.zeros(d), rng.normal(0, 0.02, d * FACTORS)]).astype(np.float32)
    m, s = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        w, v = theta[1:d + 1], theta[d + 1:].reshape(d, FACTORS)
        xv = x @ v
        z = theta[0] + x @ w + ((xv ** 2).sum(1) - x @ (v ** 2).sum(1)) / 2
        g = ((sigmoid(z) - y) / n).astype(np.float32)
        grad_v = x.T @ (g[:, None] * xv) - (x.T @ g)[:, None] * v
        grad = np.concatenate([[g.sum()], x.T @ g + l2 * w, (grad_v + l2 * v).ravel()])
        m, s = 0.9 * m + 0.1 * grad, 0.99 * s + 0.01 * grad ** 2
        theta = (theta - rate * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.99 ** t)) + 1e-8)).astype(np.float32)
    return float(theta[0]), theta[1:d + 1].astype(np.float64), theta[d + 1:].reshape(d, FACTORS).astype(np.float64)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> FactorizationMachine:
    """Learns from at most about ``max_rows`` labelled documents (``doc_id, text`` and
    ``doc_id, toxic``). Without labels of both kinds every text scores 0."""
    bits, y = labelled_sample(docs, labels, "toxic", max_rows, _presence)
    y = (y == "1").astype(np.float32)
    none = FactorizationMachine(np.zeros(1 << TERM_BITS, np.int32), -40.0, np.zeros(0), np.zeros((0, FACTORS)))
    if not len(y) or y.min() == y.max():
        return none
    seen = np.zeros((2, 1 << TERM_BITS))
    for at in range(0, len(y), 500):
        part = np.unpackbits(bits[at:at + 500], axis=1)
        for label in (0, 1):
            seen[label] += part[y[at:at + 500] == label].sum(0)
    size = np.array([[np.sum(y == 0)], [np.sum(y == 1)]])
    both = seen.sum(0) / len(y)
    contrast = np.abs(seen[1] / size[1] - seen[0] / size[0]) / np.sqrt(both * (1 - both) + 1e-3)
    chosen = np.sort(np.argsort(-contrast, kind="stable")[:MAX_TERMS])
    x = np.vstack([np.unpackbits(bits[at:at + 500], axis=1)[:, chosen].astype(np.float32) for at in range(0, len(y), 500)])
    slot = np.full(1 << TERM_BITS, len(chosen), np.int32)
    slot[chosen] = np.arange(len(chosen))
    return FactorizationMachine(slot, *fit_machine(x, y))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id, score`` for every document; a null text counts as empty."""
    def run(batches):
        for batch, texts in text_blocks(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": model.score(texts)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
