"""Removing passages that a document before already has, in runs of words.

Windows are compared by anchors: shorter windows that start only where the word's
number, modulo a period, lies in a difference cover. Any two equal windows hold an anchor
at the same distance from their starts, so windows without a shared anchor are unique,
and only the others are compared whole."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.llm.shards import BLOCKS, BUCKET_KEYS, SHARD, first_documents, is_in, key_blocks, merge_keys, order_of, shard_documents, with_replies
from tessellate.llm.text import SPACED, Words, covered, distinct, sums, texts_of, word_windows, words_of

#: Every difference modulo 21 is one of two members.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
SHARD_BYTES = 4 << 20
#: Anchors only select; fewer bits of them travel.
ANCHOR_MASK = np.uint64(0xFFFFFFFFFFFF0000)


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of the anchors of windows of ``window`` words."""
    first, keys = word_windows(words, window - PERIOD + 1)
    chosen = np.isin((first - words.bounds[words.doc[first]]) % PERIOD, COVER)
    return first[chosen], keys[chosen] & ANCHOR_MASK


def repeated_words(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every document. A word is removed
    if it lies in ``window`` consecutive words that also start in a document of smaller
    ``doc_id``; windows are judged on the whole input. ``kept`` has the other words,
    joined by single spaces. Null and empty texts have no words; rows with equal ``doc_id``
    count as one document and keep a row each. Rows without an id come after all others
    and remove nothing from one another."""
    if window < 2 * PERIOD:
        raise ValueError(f"windows need at least {2 * PERIOD} words")
    sharded, shards = shard_documents(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), SHARD_BYTES)
    buckets = max(1, shards * SHARD_BYTES // 24 // BUCKET_KEYS)

    def send_anchors(table: pa.Table) -> pa.Table:
        words = words_of(texts_of(table["text"]), SPACED)
        first, keys = anchors(words, window)
        keys = distinct(keys)
        return key_blocks(table[SHARD][0].as_py(), 1, "shared", keys, np.zeros(len(keys), np.int64), buckets)

    def send_windows(table: pa.Table, told: dict) -> pa.Table:
        words = words_of(texts_of(table["text"]), SPACED)
        ids = order_of(table)
        at, keys = anchors(words, window)
        shared = at[is_in(keys, told.get(1))]
        first, keys = word_windows(words, window)
        reach = np.maximum(shared - PERIOD + 1, 0)
        near = covered(len(words.hash) + PERIOD, reach, shared + 1 - reach)[first]
        keys, least, _ = first_documents(keys[near], ids[words.doc[first[near]]])
        return key_blocks(table[SHARD][0].as_py(), 2, "before", keys, least, buckets)

    def remove(table: pa.Table, told: dict) -> pa.Table:
        texts, ids = texts_of(table["text"]), order_of(table)
        words = words_of(texts, SPACED)
        first, keys = word_windows(words, window)
        own = ids[words.doc[first]]
        _, least, place = first_documents(keys, own)
        gone = covered(len(words.hash), first[(least[place] < own) | is_in(keys, told.get(2))], window)
        kept = []
        for i in range(len(texts)):
            text, stay = texts.bytes_of(i).split(), ~gone[words.bounds[i]:words.bounds[i + 1]]
            kept.append(b" ".join(text if stay.all() else compress(text, stay.tolist())))
        return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(words.bounds), "n_removed": sums(gone, words.bounds),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    shared = merge_keys(sharded.groupBy(SHARD).applyInArrow(send_anchors, BLOCKS))
    before = merge_keys(with_replies(sharded, shared, send_windows, BLOCKS))
    return with_replies(sharded, before, remove, "doc_id long, n_words long, n_removed long, kept string")
