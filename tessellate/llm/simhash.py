"""Near-duplicate documents by SimHash fingerprints. Fingerprints within a bit distance
``2 h`` of each other share a variant that is within ``h`` of both; so each emits its
ball of variants of radius ``h``, and fingerprints that meet on a variant are linked."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessellate.llm.components import ROW_KEY, connected_components, stored, with_row_key
from tessellate.llm.text import text_blocks

BITS = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority of the bits of the XXH64 (seed 42) of all runs of ``shingle`` lower-cased
    words; a shorter text is one run, and a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    runs = [words] if len(words) <= shingle else zip(*(words[i:] for i in range(shingle)), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit integer); a null text counts as empty."""
    def run(batches):
        for batch, texts in text_blocks(batches):
            prints = np.array([fingerprint(texts.bytes_of(i), shingle) for i in range(len(texts))], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": prints.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between distinct values of the column ``fingerprint`` that connect
    all pairs within ``distance`` bits, an even number.

    On a variant meet at most as many fingerprints as the ball has points, all within
    ``distance`` of each other; linking each to the smallest keeps them connected."""
    if distance % 2 or distance < 0:
        raise ValueError("the bit distance must be even: the ball's radius is half of it")
    flips = [sum(1 << bit for bit in bits) for r in range(distance // 2 + 1) for bits in combinations(range(BITS), r)]
    masks = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in flips])
    variants = prints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.transform(masks, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("variant"))
    met = variants.withColumn("least", F.min("fingerprint").over(Window.partitionBy("variant")))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("least")))
    return met.where((F.col("fingerprint") != F.col("least")) & (apart <= distance)).select(
        F.col("least").alias("a"), F.col("fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document; the component is the
    smallest ``doc_id`` that links of at most ``distance`` differing bits reach.

    Documents with equal fingerprints are one node, so groups of copies of any size cost
    one row. Texts without words have fingerprint 0 and are linked like any other. Of
    rows with equal ``doc_id`` each keeps its own row."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    near = connected_components(near_fingerprints(prints, distance))
    groups = first.join(near, first["fingerprint"] == near["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """One row of each group of near duplicates: that of the smallest ``doc_id``, any one
    of its rows if it repeats. Rows without a ``doc_id`` come last."""
    keyed = with_row_key(docs)
    groups = near_duplicates(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"), shingle, distance).select(F.col("doc_id").alias(ROW_KEY), "component_id")
    first = keyed.select(ROW_KEY, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY).alias("rank")).join(groups, ROW_KEY).groupBy(
        "component_id").agg(F.min("rank")[ROW_KEY].alias(ROW_KEY))
    return keyed.join(first, ROW_KEY, "left_semi").select(docs.columns)
