"""k-means clusters with the columns of the vectors dealt to shards.

The vectors are stored as blocks of a few columns by a few thousand rows. In each round a
task that holds such a block adds up its part of the squared distance to the matching slice
of every centroid. The parts of the same rows are summed by key, which gives the nearest
centroid; the answers go back to the blocks, and each shard of columns averages its own
slice of the centroids. No task needs whole vectors or whole centroids. All arithmetic is
on integers, so the result does not depend on how the rows are dealt."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.llm.components import stored
from tessellate.llm.vectors import chunks, exact_product, finite_vector, integer_rows, pack, unpack

CHUNK_ROWS = 4096
BLOCK_COLUMNS = 32


def _column_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """``chunk, block, part``: the rows of a chunk in the columns of a block. The first
    block also carries the ids."""
    id_type = vectors.schema["id"].dataType.simpleString()

    def cut(batches):
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(chunks(batches, CHUNK_ROWS)):
            x = integer_rows(batch.column("v"), width)
            for block, at in enumerate(range(0, width, BLOCK_COLUMNS)):
                ids = batch.column("id") if block == 0 else batch.column("id").slice(0, 0)
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([task << 32 | number], pa.int64()), "block": pa.array([block], pa.int32()),
                    "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    "part": pa.array([pack(x[:, at:at + BLOCK_COLUMNS])], pa.binary())})

    return vectors.mapInArrow(cut, f"chunk long, block int, ids array<{id_type}>, part binary")


def _nearest(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``chunk, cluster, distance`` with the packed nearest centroid of each row and the
    squared distance to it; of equally near ones the first."""
    def partial(batches):
        for batch in batches:
            for chunk, block, part in zip(*(batch.column(c).to_pylist() for c in ("chunk", "block", "part")), strict=True):
                c = centroids[:, block * BLOCK_COLUMNS:(block + 1) * BLOCK_COLUMNS]
                x = unpack(part, c.shape[1])
                d = (x ** 2).sum(1)[:, None] - 2 * exact_product(x, c) + (c ** 2).sum(1)
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int64()), "d": pa.array([pack(d)], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(unpack(d, len(centroids)) for d in table["d"].to_pylist())
        cluster = total.argmin(1)
        return pa.table({"chunk": table["chunk"].slice(0, 1), "cluster": pa.array([pack(cluster)], pa.binary()),
                         "distance": pa.array([pack(total[np.arange(len(total)), cluster])], pa.binary())})

    return (blocks.select("chunk", "block", "part").mapInArrow(partial, "chunk long, d binary")
            .groupBy("chunk").applyInArrow(add, "chunk long, cluster binary, distance binary"))


def _means(blocks: DataFrame, nearest: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the floor of the mean of their vectors; those without any stay."""
    k, width = centroids.shape

    def add(batches):
        total, count = np.zeros((k, width), np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            for block, part, cluster in zip(*(batch.column(c).to_pylist() for c in ("block", "part", "cluster")), strict=True):
                at = slice(block * BLOCK_COLUMNS, min(width, (block + 1) * BLOCK_COLUMNS))
                member = (unpack(cluster) == np.arange(k)[:, None]).astype(np.int64)
                total[:, at] += exact_product(member, unpack(part, at.stop - at.start).T)
                count[:, at] += member.sum(1)[:, None]
        row, column = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({"cluster": row.astype(np.int32), "place": column.astype(np.int32),
                                          "total": total[row, column], "n": count[row, column]})

    sums = (blocks.select("chunk", "block", "part").join(nearest.select("chunk", "cluster"), "chunk")
            .mapInArrow(add, "cluster int, place int, total long, n long")
            .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    moved = centroids.copy()  # one number for each centroid and column comes back, whatever the table's size
    for row in sums.collect():
        moved[row["cluster"], row["place"]] = row["total"] // row["n"]
    return moved


def cluster_vectors(df: DataFrame, k: int, rounds: int, width: int, seed: str = "0", id_col: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """``id_col, cluster, distance, cluster_inertia, inertia, centroid``: the cluster of every
    vector after ``rounds`` rounds, its squared distance to the centroid, that distance summed
    over the cluster and over all, and the final centroid as integers.

    Components count as ``floor(256 * x)``, those beyond 2^25 as 2^25. The first centroids are the ``k`` vectors whose
    ``<seed>:<id>`` has the smallest SHA-256. Rows whose vector is null, has another width
    or holds a null or non-finite number are left out; a null id is kept and never a first centroid unless ids run
    out. Repeated ids are rows of their own. With fewer than ``k`` vectors there are as many
    clusters as vectors; an empty table gives an empty result."""
    vectors = df.select(F.col(id_col).alias("id"), F.col(vector).alias("v")).where(finite_vector("v", width))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(rank.asc_nulls_last(), "v").limit(k).select("v").toArrow()["v"].combine_chunks()
    blocks = stored(_column_blocks(vectors, width), "column-blocks")
    centroids = integer_rows(first, width)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _means(blocks, _nearest(blocks, centroids), centroids)

    id_type = vectors.schema["id"].dataType.simpleString()

    def rows(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_arrays([batch.column("ids").slice(i, 1).flatten(), unpack(batch.column("cluster")[i].as_py()).astype(np.int32),
                                                  unpack(batch.column("distance")[i].as_py())], names=["id", "cluster", "distance"])

    # without vectors there are no blocks either, and nothing is compared
    found = (blocks.where("block = 0").select("chunk", "ids").join(_nearest(blocks, centroids), "chunk")
             .mapInArrow(rows, f"id {id_type}, cluster int, distance long"))
    found = stored(found, "clusters")
    inertia = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = found.agg(F.try_sum("distance")).first()[0]
    final = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    return (found.join(F.broadcast(inertia.join(final, "cluster")), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid"))
