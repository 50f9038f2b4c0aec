"""Finding text that repeats across documents without bringing the texts together.

Documents are dealt to shards of a few megabytes. Each shard sends sorted 64-bit keys of
pieces of its texts to a merge, which looks them up in each other by binary search and
answers each shard with those of its keys that also occur elsewhere. A key that every
document has costs one entry per shard."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.llm.text import distinct

SHARD = "__shard"
NO_ID = np.iinfo(np.int64).max - 1
#: Keys that one task of a merge holds, about.
BUCKET_KEYS = 1_000_000
#: What a merge answers a shard: its keys that other shards have too ("shared"), that
#: another shard has with a smaller value ("before"), or that come with several values
#: ("varied").
RULES = ("shared", "before", "varied")
BLOCKS = "round int, rule string, bucket int, shard long, keys binary, values binary"
REPLIES = f"{SHARD} long, round int, keys binary"


def shard_documents(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """``docs`` with the column ``__shard``, and the number of shards. The text takes part in
    the hash, so that rows without an id, or with one that many share, spread out."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-total // shard_bytes))
    return docs.withColumn(SHARD, F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards))), shards


def order_of(docs: pa.Table) -> np.ndarray:
    """The ids as integers; a missing one counts as later than any other."""
    return pc.fill_null(docs["doc_id"].cast(pa.int64()), NO_ID).to_numpy()


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: those of sorted or small numbers compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(data: bytes, dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(dtype).ravel()


def first_documents(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the smallest document of each, and where each key went."""
    distinct, place = np.unique(keys, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, place, docs)
    return distinct, least, place


def key_blocks(shard: int, round_: int, rule: str, keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
    """Sorted distinct keys, each with a number, cut by key into ``buckets`` blocks."""
    edges = np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(buckets)], np.uint64))
    cuts = [(b, lo, hi) for b, (lo, hi) in enumerate(zip(edges, [*edges[1:], len(keys)], strict=True)) if hi > lo]
    same = lambda value, kind: pa.array([value] * len(cuts), kind)
    return pa.table({
        "round": same(round_, pa.int32()), "rule": same(rule, pa.string()), "bucket": pa.array([b for b, _, _ in cuts], pa.int32()),
        "shard": same(shard, pa.int64()), "keys": pa.array([_planes(keys[lo:hi]) for _, lo, hi in cuts], pa.binary()),
        "values": pa.array([_planes(values[lo:hi]) for _, lo, hi in cuts], pa.binary())})


def merge_keys(blocks: DataFrame) -> DataFrame:
    """The answers to all blocks, by round."""
    def merge(table: pa.Table) -> pa.Table:
        round_, rule, shards = table["round"][0].as_py(), table["rule"][0].as_py(), table["shard"].to_pylist()
        keys = [_from_planes(k, np.uint64) for k in table["keys"].to_pylist()]
        values = [_from_planes(d, np.int64) for d in table["values"].to_pylist()]
        every = distinct(np.concatenate(keys))
        places = [np.searchsorted(every, k) for k in keys]
        count, least = np.zeros(len(every), np.int32), np.full(len(every), np.iinfo(np.int64).max)
        most = np.full(len(every), np.iinfo(np.int64).min)
        for at, v in zip(places, values, strict=True):  # the keys of a block are distinct
            count[at] += 1
            least[at], most[at] = np.minimum(least[at], v), np.maximum(most[at], v)
        told = []
        for shard, k, at, v in zip(shards, keys, places, values, strict=True):
            answer = k[count[at] > 1 if rule == "shared" else least[at] < v if rule == "before" else least[at] < most[at]]
            told += [(shard, _planes(answer))] * (len(answer) > 0)
        return pa.table({SHARD: pa.array([s for s, _ in told], pa.int64()), "round": pa.array([round_] * len(told), pa.int32()),
                         "keys": pa.array([a for _, a in told], pa.binary())})

    return blocks.groupBy("round", "rule", "bucket").applyInArrow(merge, REPLIES)


def with_replies(sharded: DataFrame, replies: DataFrame, work: Callable[[pa.Table, dict[int, np.ndarray]], pa.Table], schema) -> DataFrame:
    """``work`` on each shard's documents and the keys that each round answered it."""
    def run(table: pa.Table, told: pa.Table) -> pa.Table:
        rounds: dict[int, list] = {}
        for number, keys in zip(told["round"].to_pylist(), told["keys"].to_pylist(), strict=True):
            rounds.setdefault(number, []).append(_from_planes(keys, np.uint64))
        return work(table, {number: np.sort(np.concatenate(keys)) for number, keys in rounds.items()})

    return sharded.groupBy(SHARD).cogroup(replies.groupBy(SHARD)).applyInArrow(run, schema)


def is_in(keys: np.ndarray, told: np.ndarray | None) -> np.ndarray:
    """Which keys are among the sorted ``told``."""
    if told is None or not len(told):
        return np.zeros(len(keys), bool)
    return told[np.searchsorted(told, keys).clip(max=len(told) - 1)] == keys
