"""Removing byte strings that a document before already has.

A suffix array of each shard, with the common prefixes of neighbours, finds strings that
repeat within the shard. Between shards, sampled seeds tell which places can repeat at
all; there whole runs of windows are looked up first, and single windows where a run
as a whole is not found."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.llm.shards import BLOCKS, BUCKET_KEYS, SHARD, first_documents, is_in, key_blocks, merge_keys, order_of, shard_documents, with_replies
from tessellate.llm.text import BYTE_VALUE, CACHED, Texts, covered, distinct, mix, powers, prefix_hash, ranges, span_hash, sums, texts_of

#: Below 2^21 bytes a group, a rank and a place fit into one 64-bit number to sort.
SHARD_BYTES = 1_400_000
SEED_BYTES = 20
SEED_MASK = np.uint64(0xFFFFFFFFFFFF0000)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by Larsson and Sadakane's refinement: suffixes that the
    first ``depth`` bytes leave tied are sorted by the rank of what follows those bytes,
    which doubles the depth; suffixes that are alone in their group rest."""
    n = len(data)
    bits = np.uint64(max(1, (n + 1).bit_length()))
    places, low = np.arange(n, dtype=np.uint64), (np.uint64(1) << bits) - np.uint64(1)
    depth = int((64 - int(bits)) // np.log2(257))
    # 0 stands for the end, so that a suffix sorts before a longer one
    code, padded = np.zeros(n, np.uint64), np.append(data.astype(np.uint64) + np.uint64(1), np.zeros(depth, np.uint64))
    for k in range(depth):
        code = code * np.uint64(257) + padded[k:k + n]
    code = np.sort((code << bits) | places)
    order = (code & low).astype(np.int64)
    fresh = np.append(True, (code[1:] >> bits) != (code[:-1] >> bits))[:n]
    rank = np.zeros(n + 1, np.uint64)  # the end of the data ranks lowest
    slots = np.arange(n)
    while True:
        rank[order[slots]] = (slots[fresh] + 1)[np.cumsum(fresh) - 1]
        alone = fresh & np.append(fresh[1:], True)
        slots = slots[~alone]
        if not len(slots):
            return order
        at = order[slots]
        follow = rank[np.minimum(at + depth, n)]
        group = rank[at]
        if 3 * int(bits) <= 64:
            key = np.sort((((group << bits) | follow) << bits) | at.astype(np.uint64))
            at, pair = (key & low).astype(np.int64), key >> bits
        else:
            sort = np.lexsort((at, follow, group))
            at, pair = at[sort], (group[sort] << np.uint64(32)) | follow[sort]
        order[slots] = at
        fresh = np.append(True, pair[1:] != pair[:-1])
        depth *= 2


def shares_with_previous(data: np.ndarray, order: np.ndarray, prefix: np.ndarray, window: int) -> np.ndarray:
    """Which suffixes share ``window`` bytes or more with the one before them in ``order``.

    By Kasai's lemma a common prefix loses at most one byte from one place of the text to
    the next, and exactly one where the bytes before both suffixes agree. So lengths are
    measured only where these differ, by binary search over hashes, and carried on."""
    n = len(data)
    previous = np.full(n, -1)
    previous[order[1:]] = order[:-1]
    before = np.append(data[-1:], data[:-1])
    at = np.flatnonzero((previous >= 0) & ((previous <= 0) | (np.arange(n) == 0) | (before != before[previous])))
    at = at[np.maximum(at, previous[at]) + window <= n]
    other = previous[at]
    same = span_hash(prefix, at, at + window) == span_hash(prefix, other, other + window)
    at, other = at[same], other[same]
    low, high = np.full(len(at), window), n - np.maximum(at, other)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = span_hash(prefix, at, at + middle) == span_hash(prefix, other, other + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    reach = np.zeros(n, np.int64)
    reach[at] = at + low
    return np.maximum.accumulate(reach) - np.arange(n) >= window


@dataclass
class Runs:
    """Windows of a shard's texts in runs that share a seed: the window starts from
    ``first`` up to before ``end``, and the text each run lies in."""

    first: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    seed: np.ndarray

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all windows of the chosen runs, and their texts."""
        return ranges(self.first[chosen], self.end[chosen]), np.repeat(self.doc[chosen], (self.end - self.first)[chosen])


def seed_runs(texts: Texts, prefix: np.ndarray, window: int) -> Runs:
    """A window's seed is the smallest hash of its runs of ``SEED_BYTES`` bytes, which
    depends on nothing outside the window; so equal windows have equal seeds."""
    n, choices = len(texts.data) - window + 1, window - SEED_BYTES + 1
    down = powers(len(prefix))[1]
    cuts, seeds, last = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], None
    for a in range(0, n, CACHED):
        b = min(a + CACHED, n) + choices - 1
        least = (prefix[a + SEED_BYTES:b + SEED_BYTES] - prefix[a:b]) * down[a:b]
        width = 1
        while 2 * width <= choices:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < choices:
            least = np.minimum(least[:width - choices], least[choices - width:])
        change = np.flatnonzero(np.append(last is None or least[0] != last, least[1:] != least[:-1]))
        cuts.append(change + a)
        seeds.append(least[change])
        last = least[-1]
    cut, seed = np.concatenate(cuts), np.concatenate(seeds)
    # a run also ends where the windows of a text do
    first = distinct(np.concatenate([cut, texts.bounds[:-1][texts.bounds[:-1] < n]])) if len(cut) else cut
    doc = np.searchsorted(texts.bounds, first, "right") - 1
    end = np.minimum(np.append(first[1:], n)[:len(first)], texts.bounds[doc + 1] - window + 1)
    some = end > first
    return Runs(first[some], end[some], doc[some], mix(seed[np.searchsorted(cut, first[some], "right") - 1]) & SEED_MASK)


def repeated_inside(texts: Texts, ids: np.ndarray, runs: Runs, window: int) -> np.ndarray:
    """Starts of the windows that a text of smaller id in the same shard has too. Only
    stretches whose seeds occur in several of the texts are sorted."""
    _, place = np.unique(runs.seed, return_inverse=True)
    low, high = np.full(len(runs.seed), len(texts)), np.full(len(runs.seed), -1)
    np.minimum.at(low, place, runs.doc)
    np.maximum.at(high, place, runs.doc)
    chosen = np.flatnonzero(low[place] < high[place])
    if not len(chosen):
        return chosen
    first, end, doc = runs.first[chosen], runs.end[chosen], runs.doc[chosen]
    joined = np.append(False, (first[1:] == end[:-1]) & (doc[1:] == doc[:-1]))
    first, doc, end = first[~joined], doc[~joined], end[np.append(~joined[1:], True)]
    places = ranges(first, end + window - 1)
    starts = ranges(np.cumsum(end - first + window - 1) - (end - first + window - 1), np.cumsum(end - first + window - 1) - window + 1)
    own = np.full(len(places), np.iinfo(np.int64).max)
    own[starts] = np.repeat(ids[doc], end - first)
    data = texts.data[places]
    order = suffix_array(data)
    groups = np.flatnonzero(~shares_with_previous(data, order, prefix_hash(data, BYTE_VALUE), window)[order])
    own = own[order]
    least = np.repeat(np.minimum.reduceat(own, groups), np.diff(np.append(groups, len(data))))
    return places[order[(least < own) & (own < np.iinfo(np.int64).max)]]


def _clean(docs: DataFrame, window: int, finish: Callable[[pa.Table, Texts, np.ndarray], pa.Table], schema) -> DataFrame:
    """``finish`` on each shard, with a flag for every byte to remove."""
    if window < 2 * SEED_BYTES:
        raise ValueError(f"windows need at least {2 * SEED_BYTES} bytes")
    sharded, shards = shard_documents(docs, SHARD_BYTES)
    buckets = max(1, shards * SHARD_BYTES // 16 // BUCKET_KEYS)

    def opened(table: pa.Table):
        texts = texts_of(table["text"])
        prefix = prefix_hash(texts.data, BYTE_VALUE)
        return texts, order_of(table), prefix, seed_runs(texts, prefix, window)

    def run_keys(prefix, runs: Runs) -> np.ndarray:
        return span_hash(prefix, runs.first, runs.end - 1 + window)

    def open_windows(prefix, runs: Runs, whole: np.ndarray, told: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, texts and keys of windows that must be looked up one by one: those of
        runs that no earlier document has whole, if runs with that seed differ at all."""
        start, doc = runs.windows(np.flatnonzero(~whole & is_in(runs.seed, told.get(3))))
        return start, doc, span_hash(prefix, start, start + window)

    def send_seeds(table: pa.Table) -> pa.Table:
        keys = distinct(opened(table)[3].seed)
        return key_blocks(table[SHARD][0].as_py(), 1, "shared", keys, np.zeros(len(keys), np.int64), buckets)

    def send_runs(table: pa.Table, told: dict) -> pa.Table:
        _, ids, prefix, runs = opened(table)
        shared = np.flatnonzero(is_in(runs.seed, told.get(1)))
        keys = run_keys(prefix, runs)[shared]
        own, least, _ = first_documents(keys, ids[runs.doc[shared]])
        seeds, low, place = first_documents(runs.seed[shared], keys.view(np.int64))
        high = low.copy()
        np.maximum.at(high, place, keys.view(np.int64))
        shard, several = table[SHARD][0].as_py(), low < high
        return pa.concat_tables([key_blocks(shard, 2, "before", own, least, buckets), key_blocks(shard, 3, "varied", seeds, low, buckets),
                                 key_blocks(shard, 3, "varied", seeds[several], high[several], buckets)])

    def send_windows(table: pa.Table, told: dict) -> pa.Table:
        _, ids, prefix, runs = opened(table)
        _, doc, keys = open_windows(prefix, runs, is_in(run_keys(prefix, runs), told.get(2)), told)
        keys, least, _ = first_documents(keys, ids[doc])
        return key_blocks(table[SHARD][0].as_py(), 4, "before", keys, least, buckets)

    def remove(table: pa.Table, told: dict) -> pa.Table:
        texts, ids, prefix, runs = opened(table)
        whole = is_in(run_keys(prefix, runs), told.get(2))
        start, _, keys = open_windows(prefix, runs, whole, told)
        start = start[is_in(keys, told.get(4))]
        first = repeated_inside(texts, ids, runs, window)
        gone = covered(len(texts.data), np.concatenate([first, start, runs.windows(np.flatnonzero(whole))[0]]), window)
        return finish(table, texts, gone)

    seeds = merge_keys(sharded.groupBy(SHARD).applyInArrow(send_seeds, BLOCKS))
    whole = merge_keys(with_replies(sharded, seeds, send_runs, BLOCKS))
    single = merge_keys(with_replies(sharded, whole, send_windows, BLOCKS))
    return with_replies(sharded, whole.union(single), remove, schema)


def repeated_bytes(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document (``doc_id, text``).
    A byte of the UTF-8 text is removed if it lies in a string of ``window`` bytes that
    also starts in a document of smaller ``doc_id``; strings are judged on the whole
    input and never cross documents. ``kept`` holds the other bytes, which may be parts
    of characters. A null text counts as empty; rows with equal ``doc_id`` count as one
    document and keep a row each. Rows without an id come after all others and remove
    nothing from one another."""
    def finish(table: pa.Table, texts: Texts, gone: np.ndarray) -> pa.Table:
        starts = gone & ~np.append(False, gone[:-1])[:len(gone)]
        edges = texts.bounds[:-1][np.diff(texts.bounds) > 0]
        starts[edges] = gone[edges]
        removed = sums(gone, texts.bounds)
        data = texts.data[~gone].tobytes()
        ends = np.concatenate([[0], np.cumsum(np.diff(texts.bounds) - removed)])
        return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(texts.bounds), "n_removed": removed, "n_spans": sums(starts, texts.bounds),
                         "kept": pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary())})

    return _clean(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), window, finish,
                  "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` with all its columns, repeated strings cut out of ``text`` (a null stays
    one) together with what remains of characters that a cut splits."""
    def finish(table: pa.Table, texts: Texts, gone: np.ndarray) -> pa.Table:
        data, kept = texts.data, []
        for a, b, text in zip(texts.bounds, texts.bounds[1:], table["text"]):
            kept.append(data[a:b][~gone[a:b]].tobytes().decode("utf-8", "ignore") if text.is_valid else None)
        table = table.drop_columns([SHARD])
        return table.set_column(table.column_names.index("text"), "text", pa.array(kept, pa.string()))

    return _clean(docs, window, finish, docs.schema)
