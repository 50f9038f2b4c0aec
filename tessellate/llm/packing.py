"""Packing tokenized documents into sequences of a fixed length. The plan works on the
number of pieces of each length, so it is as small for a large corpus as for a little
one; Spark then gives each piece its place in the plan."""

from __future__ import annotations

import json
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessellate.llm.components import stored
from tessellate.llm.text import text_blocks

#: Split pattern of byte-level pair encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No token spans a space that a visible character follows, so texts may be cut there.
CUT = re.compile(r" (?=\S)")
CACHED_CHUNKS = 800_000
ROWS_PER_RANKING = 200_000


def byte_ranks(tokenizer: str) -> dict[bytes, int]:
    """Tokens of a byte-level BPE tokenizer file as bytes, with their ids. The file writes
    printable bytes as themselves, the others as the characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in json.loads(tokenizer)["model"]["vocab"].items()}


def added_tokens(tokenizer: str) -> tuple[re.Pattern | None, dict[str, int]]:
    """Pattern and ids of the tokens that a tokenizer file adds to its vocabulary. They are
    found in the text before anything else, the longest first."""
    ids, patterns = {}, []
    for token in sorted(json.loads(tokenizer).get("added_tokens") or [], key=lambda t: -len(t["content"])):
        ids[token["content"]] = token["id"]
        word = r"(?<!\w){}(?!\w)" if token.get("single_word") else "{}"
        patterns.append(word.format(re.escape(token["content"])).join((r"\s*" * bool(token.get("lstrip")), r"\s*" * bool(token.get("rstrip")))))
    return (re.compile("|".join(patterns)) if patterns else None), ids


class Chunks(dict):
    """Token ids (little-endian unsigned 32-bit) of a space and the chunk after it,
    remembered because most words of a corpus repeat. The merges run in ``tiktoken``,
    which gives the ids of the ``tokenizers`` library several times faster."""

    def __init__(self, tokenizer: str):
        ranks = byte_ranks(tokenizer)
        self.encode = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.added, self.added_ids = added_tokens(tokenizer)

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.encode(" " + chunk)).tobytes()
        if len(chunk) < 40:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def ids(self, text: str) -> bytes:
        out, at = [], 0
        for found in self.added.finditer(text) if self.added else ():
            token = found[0] if found[0] in self.added_ids else found[0].strip()
            out += [self.plain_ids(text[at:found.start()]), array("I", [self.added_ids[token]]).tobytes()]
            at = found.end()
        return b"".join([*out, self.plain_ids(text[at:])])

    def plain_ids(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        first, *rest = CUT.split(text)
        return b"".join([array("I", self.encode(first)).tobytes(), *map(self.__getitem__, rest)])


_loaded: dict[int, Chunks] = {}


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's tokens with
    ``end_id`` after them, cut from the end into pieces of ``size`` so that only the
    first may be shorter. ``tokenizer`` is the text of a byte-level BPE tokenizer
    file of the ``tokenizers`` library. A null text counts as empty and gives one piece."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = array("I", [end_id]).tobytes()

    def run(batches):
        key = zlib.crc32(shared.value.encode())
        if key not in _loaded:
            _loaded[key] = Chunks(shared.value)
        chunks = _loaded[key]
        for batch, texts in text_blocks(batches):
            rows = []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                ids = chunks.ids(texts.bytes_of(i).decode("utf-8", "replace")) + end
                n = len(ids) // 4
                cuts = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


Plan = list[tuple[list[int], int]]


def _exact_fill(left: np.ndarray, gap: int, parts: int) -> list[int] | None:
    """``parts`` available lengths that sum to ``gap``, as even as possible: short pieces
    are worth more in the gaps that remain."""
    if parts == 1:
        return [gap] if gap > 0 and left[gap] > 0 else None
    if parts == 2:
        a = np.arange((gap + 1) // 2, gap)
        good = a[(left[a] > 0) & (left[gap - a] > (a == gap - a))]
        return [int(good[0]), gap - int(good[0])] if len(good) else None
    for a in range(-(-gap // 3), gap - 1):
        if left[a] > 0:
            left[a] -= 1
            rest = _exact_fill(left, gap - a, 2)
            left[a] += 1
            if rest:
                return [a, *rest]
    return None


def exact_fills(counts: np.ndarray, size: int) -> Plan:
    """Full sequences: from the longest piece on, its gap is filled by one available length,
    then gaps that remain by pairs of lengths, then by triples, as often as they last."""
    left, plan = counts.astype(np.int64).copy(), []
    if left[size]:
        plan.append(([size], int(left[size])))
    for parts in (1, 2, 3):
        for a in range(size - 1, size // (parts + 1) - 1, -1):
            while left[a] > 0:
                left[a] -= 1
                fill = _exact_fill(left, size - a, parts)
                left[a] += 1
                if fill is None:
                    break
                lengths = [a, *fill]
                times = min(int(left[x]) // lengths.count(x) for x in set(lengths))
                for x in lengths:
                    left[x] -= times
                plan.append((lengths, times))
    return plan


def best_fit(counts: np.ndarray, size: int) -> Plan:
    """From the longest on, each piece goes where it leaves the smallest gap."""
    gaps: dict[int, Plan] = {}
    for a in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[a])
        while n:
            gap = min((g for g, bins in gaps.items() if g >= a and bins), default=None)
            if gap is None:
                each = min(n, size // a)
                lengths, times = [a] * each, n // each
                n -= each * times
                gap = size
            else:
                lengths, have = gaps[gap].pop()
                times = min(n, have)
                if have > times:
                    gaps[gap].append((lengths, have - times))
                lengths, n, each = [*lengths, a], n - times, 1
            gaps.setdefault(gap - a * each, []).append((lengths, times))
    return [entry for bins in gaps.values() for entry in bins]


def plan_sequences(counts: np.ndarray, size: int, trials: int = 16) -> Plan:
    """Sequences as (lengths, how many such), using each length ``counts[length]`` times.

    Exact fills come first and best fit packs the rest. Pairs and triples use up short
    pieces that the rest may need, so they are taken in order, those without short pieces
    first, up to the share (in steps of 1/``trials``) that gives the fewest sequences; of
    equal shares the largest."""
    fills = exact_fills(counts, size)
    sure = [f for f in fills if len(f[0]) <= 2]
    more = sorted((f for f in fills if len(f[0]) > 2), key=lambda f: -min(f[0]))
    plans = []
    for trial in range(trials, -1, -1):
        taken, left = sure + more[:len(more) * trial // trials], counts.astype(np.int64).copy()
        for lengths, times in taken:
            for x in lengths:
                left[x] -= times
        plans.append(taken + best_fit(left, size))
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _ranked(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``, from 0 within each length. A length may hold most of the pieces, so
    they are numbered in salted parts, and each part starts where those before it end."""
    parts = max(1, -(-pieces.count() // ROWS_PER_RANKING)) * 4
    salted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = salted.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32"))
    return salted.withColumn("own", own).join(offsets, ["length", "part"]).withColumn(
        "rank", F.col("before") + F.col("own") - 1).drop("own", "part", "before")


def pack_documents(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Every piece of :func:`token_pieces` with its ``sequence_id`` and ``offset`` there.
    Sequences hold at most ``size`` tokens, without gaps; an empty table gives no rows.
    Repeated and null ids are documents of their own."""
    pieces = stored(token_pieces(docs, tokenizer, size, end_id), "pieces")
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    # each place in the plan serves a run of ranks of one length
    used, first_id, places = np.zeros(size + 1, np.int64), 0, []
    for lengths, times in plan_sequences(counts, size):
        offset = 0
        for x in lengths:
            places.append((x, int(used[x]), first_id, offset))
            used[x] += times
            offset += x
        first_id += times
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    def run(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(table[at, 2] + rank - table[at, 1]), pa.array(table[at, 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return _ranked(pieces).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
