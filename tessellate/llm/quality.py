"""Quality rules: counts over whole texts, fixed limits on them, and a calibrated
logistic regression over hashed words and character n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessellate.llm.features import Model, dense, labelled_sample, ngram_features, train_logistic
from tessellate.llm.text import SPACED, Texts, Words, covered, sums, text_blocks, word_windows, words_of

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Smallest calibrated probability of good quality that keeps a document.
KEEP_FROM = 0.5
WINDOW = 8
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def text_counts(texts: Texts, words: Words | None = None) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbol characters, lines with a word that
    equal an earlier line, and words in 8-word windows that occur at least twice."""
    words = words or words_of(texts, SPACED)
    starts_char = (texts.data & 0xC0) != 0x80
    first, hashes = word_windows(words, WINDOW)
    # windows are compared within one text: its number is part of the key
    _, place, count = np.unique(hashes ^ (words.doc[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                return_inverse=True, return_counts=True)
    repeated = covered(len(words.hash), first[count[place] > 1], WINDOW)
    dup_lines = np.zeros(len(texts), np.int64)
    for i in range(len(texts)):
        lines = [line for line in texts.bytes_of(i).split(b"\n") if line.split()]
        dup_lines[i] = len(lines) - len(set(lines))
    return {
        "n_words": np.diff(words.bounds), "word_chars": sums(starts_char & SPACED[texts.data], texts.bounds),
        "n_symbols": sums(_SYMBOL[texts.data], texts.bounds), "n_dup_lines": dup_lines,
        "n_repeat_words": sums(repeated, words.bounds),
    }


def failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Texts that break a fixed limit: too few words, or too many in repeated windows."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> Model:
    """Fits the regression on at most about ``max_rows`` labelled documents (columns
    ``doc_id, text`` and ``doc_id, quality``). A fifth of them calibrates the
    probability. Without labels of both kinds the model keeps every text."""
    x, y = labelled_sample(docs, labels, "quality", max_rows, lambda texts: dense(ngram_features(texts)))
    return train_logistic(x, y) if len(set(y)) > 1 else Model(np.zeros(x.shape[1]), 40.0)


def quality_report(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document: the counts, ``base_failed``, the calibrated ``score`` and
    ``kept``. A null text counts as empty, and an empty text fails."""
    def run(batches):
        for batch, texts in text_blocks(batches):
            counts = text_counts(texts)
            score, bad = model.score(ngram_features(texts)), failed(counts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **counts, "base_failed": bad, "kept": ~bad & (score >= KEEP_FROM), "score": score})

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, kept boolean, score double")


def keep_good(docs: DataFrame, model: Model) -> DataFrame:
    """The documents that the rules and the model keep, with all their columns."""
    def run(batches):
        for batch, texts in text_blocks(batches):
            yield batch.filter(pa.array(~failed(text_counts(texts)) & (model.score(ngram_features(texts)) >= KEEP_FROM)))

    return docs.mapInArrow(run, docs.schema)
