"""Vectors of a table as integer matrices, their exact products, and compact bytes for
arrays that are stored or shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Larger components count as this number, so that no product of two vectors overflows.
LIMIT = 1 << 25


def finite_vector(column: str, width: int | None = None) -> Column:
    """True for an array without null, NaN or infinite numbers, of ``width`` if given."""
    broken = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    whole = F.col(column).isNotNull() & ~broken
    return F.coalesce(whole if width is None else whole & (F.size(column) == width), F.lit(False))


def integer_rows(column: pa.Array, width: int, scale: float = 256.0) -> np.ndarray:
    """``floor(scale * x)`` of finite vectors, one row each; missing places hold 0."""
    size = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(size), width), np.int64)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(np.arange(len(size)), size), place] = np.clip(np.floor(scale * flat), -LIMIT, LIMIT)
    return out


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integer matrices, without rounding."""
    if len(a) and len(b) and float(abs(a).max()) * float(abs(b).max()) * a.shape[1] < 2 ** 52:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, those of equal weight side by side."""
    x = np.ascontiguousarray(values, np.int64).ravel()
    small = ((x << 1) ^ (x >> 63)).view(np.uint8).reshape(-1, 8)
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(small.T).tobytes())


def unpack(data: bytes, columns: int | None = None) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    small = np.ascontiguousarray(planes.T).view(np.uint64).ravel()
    x = (small >> np.uint64(1)).view(np.int64) ^ -(small & np.uint64(1)).view(np.int64)
    return x if columns is None else x.reshape(-1, columns)


def chunks(batches, rows: int) -> Iterator[pa.RecordBatch]:
    """Record batches cut to at most ``rows`` rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
