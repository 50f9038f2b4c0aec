"""Repeatable randomness from hashes of (seed, purpose, key...). Draws depend only on
the row's key, never on partitioning or task order, so reruns and retries agree."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_63 = float(2 ** 63)


def seeded_uniform(seed: int, purpose: str, *keys) -> Column:
    """A uniform double in [0, 1) determined by the seed, a purpose label and the
    key columns."""
    cols = [F.lit(int(seed)), F.lit(purpose)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(*cols)
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))).cast("double") / F.lit(_TWO_63)


def seeded_bucket(seed: int, purpose: str, n: int, *keys) -> Column:
    """An integer in [0, n) determined by the seed, purpose and keys."""
    return F.least(F.floor(seeded_uniform(seed, purpose, *keys) * F.lit(n)).cast("int"), F.lit(n - 1))
