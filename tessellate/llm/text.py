"""Whole texts as numpy arrays: the bytes of an Arrow column, its words and 64-bit
hashes of words and word sequences, computed for thousands of documents at once.

Hashes are polynomials modulo 2^64 over mixed byte values, so the hash of any run of
words or bytes is a difference of two prefix sums."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
LOWER_BYTE_VALUE = BYTE_VALUE[_LOWER]

#: Bytes of words between white space (space and 0x09 to 0x0D).
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of alphanumeric words: 0-9, A-Z, a-z and everything outside ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[0x30:0x3A] = ALNUM[0x41:0x5B] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_powers.get("up", ())) < max(1, n):
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            p = np.full(max(n, BLOCK_BYTES // 4), base, np.uint64)
            p[0] = 1
            _powers[name] = np.multiply.accumulate(p)
    return _powers["up"][:n], _powers["down"][:n]


#: Numbers worked on at once where arrays are passed over several times: they stay in
#: the processor's cache.
CACHED = 1 << 15


def prefix_hash(values: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` takes the hash of any span. With ``table``
    the values are looked up in it."""
    out, up = np.zeros(len(values) + 1, np.uint64), powers(len(values))[0]
    for a in range(0, len(values), CACHED):
        part = values[a:a + CACHED]
        part = (part if table is None else table[part]) * up[a:a + CACHED]
        part[:1] += out[a:a + 1]
        np.cumsum(part, out=out[a + 1:a + 1 + CACHED])
    return out


def distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]


def ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``first`` up to before ``end``, one after another."""
    size = end - first
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


@dataclass
class Texts:
    """UTF-8 bytes of several texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """Texts of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0]:bounds[-1]], bounds - bounds[0])


def text_blocks(batches, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cuts record batches into runs of rows whose texts take at most ``limit`` bytes,
    which bounds the memory of a task; a longer text comes alone, and whole."""
    for batch in batches:
        bounds = texts_of(batch.column(column)).bounds
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            part = batch.slice(at, to - at)
            yield part, texts_of(part.column(column))
            at = to


@dataclass
class Words:
    """Words of several texts in order: byte ``start`` and ``end``, ``hash``, and the
    text ``doc`` each belongs to; text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    bounds: np.ndarray


def words_of(texts: Texts, letters: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Maximal runs of the bytes that ``letters`` marks, never across two texts."""
    data, inner = texts.data, texts.bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    inside = letters[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[inner] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[inner - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = span_hash(prefix_hash(data, LOWER_BYTE_VALUE if lower else BYTE_VALUE), start, end)
    bounds = np.searchsorted(start, texts.bounds)
    return Words(start, end, hashes, np.repeat(np.arange(len(texts)), np.diff(bounds)), bounds)


def word_windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``length`` consecutive words of a text."""
    first = np.arange(len(words.hash) - length + 1) if len(words.hash) >= length else np.zeros(0, np.int64)
    first = first[words.doc[first] == words.doc[first + length - 1]]
    return first, span_hash(prefix_hash(words.hash), first, first + length)


def covered(n: int, starts: np.ndarray, length) -> np.ndarray:
    """Which of ``n`` places lie in ``[start, start + length)`` of any start."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + length, 1)
    return np.cumsum(change[:-1]) > 0


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each ``bounds[i]:bounds[i + 1]``, 0 where empty."""
    total = np.zeros(len(values) + 1, np.result_type(values.dtype, np.int64) if values.dtype.kind in "bui" else values.dtype)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
