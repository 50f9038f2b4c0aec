"""Hard negatives: for an anchor and a row of its label, the rows of other labels that score
almost as high.

Every vector is stored with a few one-bit codes: the signs of its rotated components, then
the signs of what the first code leaves over, and so on, each with the vector's alignment
to the code. The anchors' rotated components are held as bit planes, so counting common
bits estimates a score. What codes and planes leave out can change the score by no more
than the product of its lengths (Cauchy-Schwarz), which gives an interval that surely holds
the score. Only pairs whose interval reaches the best rows found so far are scored exactly,
in integers, so the result is that of comparing all pairs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellate.llm.components import ROW_KEY, stored, with_row_key
from tessellate.llm.vectors import chunks, finite_vector, integer_rows, pack, unpack
from tessellate.session import output_path

CHUNK_ROWS = 2048
CODES = 4
PLANES = 6
#: Anchors compared in one pass over the table; they are sent to every task.
ANCHORS_PER_PASS = 4096
#: Anchors and rows whose intervals are worked out at once.
TILE = 256, 1024
ROTATION_SEED = 5
LOWEST = np.iinfo(np.int64).min


def rotation(width: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(ROTATION_SEED).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


def bits_of(signs: np.ndarray) -> np.ndarray:
    """Boolean rows, a multiple of 64 wide, as unsigned 64-bit words."""
    return np.packbits(signs, axis=-1, bitorder="little").view(np.uint64)


def encode(x: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows, ``CODES``, words), alignments (rows, ``CODES``), and the lengths of each
    vector's coded part and of the part left over."""
    whole = x @ turn
    left, codes, aligned = whole.copy(), [], []
    for _ in range(CODES):
        positive = left >= 0
        along = abs(left).mean(1)  # the inner product with the code, by its squared length
        left -= np.where(positive, along[:, None], -along[:, None])
        codes.append(bits_of(positive))
        aligned.append(along)
    return np.stack(codes, 1), np.stack(aligned, 1), np.column_stack([np.linalg.norm(whole - left, axis=1), np.linalg.norm(left, axis=1)])


@dataclass
class Anchors:
    """Anchors of one pass, with their rotated components as ``PLANES``-bit numbers."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray

    def prepare(self, turn: np.ndarray) -> None:
        v = self.x @ turn
        self.low = v.min(1)
        self.step = np.maximum((v.max(1) - self.low) / (2 ** PLANES - 1), 1e-300)
        number = np.rint((v - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = np.stack([bits_of(number >> p & 1 == 1) for p in range(PLANES)], 1)
        near = self.low[:, None] + number * self.step[:, None]
        self.total, self.length, self.missed = near.sum(1), np.linalg.norm(v, axis=1), np.linalg.norm(v - near, axis=1)

    def bounds(self, at: slice, codes: np.ndarray, aligned: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of the anchors ``at`` with each coded row."""
        estimate = np.zeros((len(self.low[at]), len(codes)))
        for j in range(codes.shape[1]):
            common = np.zeros(estimate.shape, np.int32)
            for p in range(PLANES):
                for w in range(codes.shape[2]):
                    common += np.bitwise_count(self.planes[at, p, w, None] & codes[None, :, j, w]).astype(np.int32) << p
            ones = np.bitwise_count(codes[:, j]).sum(1, dtype=np.int64)
            along = 2 * (self.low[at, None] * ones + self.step[at, None] * common) - self.total[at, None]
            estimate += along * aligned[:, j]
        slack = self.missed[at, None] * lengths[:, 0] + self.length[at, None] * lengths[:, 1]
        slack += 1 + 1e-9 * self.length[at, None] * lengths.sum(1)  # rounding of the steps above
        return estimate - slack, estimate + slack


class Best:
    """The ``size`` highest scores of each group, smaller ids first where they are equal."""

    def __init__(self, groups: int, size: int):
        self.size = size
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(groups, LOWEST)  # score that a new row must reach

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        group, score, ids = (np.append(a, b) for a, b in ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        keep = place < self.size
        self.group, self.score, self.id = group[keep], score[keep], ids[keep]
        last = place[keep] == self.size - 1
        self.least[self.group[last]] = self.score[last]


def _coded(rows: DataFrame, width: int) -> DataFrame:
    """The table in chunks: packed ids, labels and integer vectors with their codes."""
    turn = rotation(width)

    def run(batches):
        for batch in chunks(batches, CHUNK_ROWS):
            x = integer_rows(batch.column("v"), width)
            codes, aligned, lengths = encode(x, turn)
            yield pa.RecordBatch.from_pydict({name: pa.array([value], pa.binary()) for name, value in (
                ("ids", pack(batch.column("id").to_numpy())), ("labels", pack(batch.column("label").to_numpy())), ("x", pack(x)),
                ("codes", codes.tobytes()), ("aligned", aligned.tobytes()), ("lengths", lengths.tobytes()))})

    return rows.select("id", "label", "v").mapInArrow(run, "ids binary, labels binary, x binary, codes binary, aligned binary, lengths binary")


def _search(coded: DataFrame, anchors: Anchors, targets: np.ndarray, size: int, same_label: bool, lowest_share: float) -> DataFrame:
    """``pair, id, score``: for each anchor and target score the ``size`` best rows of the
    anchor's label (or of others) that score no more than the target and at least
    ``lowest_share`` percent of it. ``targets`` has a row for each anchor, filled up with
    ``LOWEST``; a pair is the number of its place in it. A search by label has no target
    and takes all scores. The anchor's own id never counts as another row of its label."""
    width, each = anchors.x.shape[1], targets.shape[1]

    def run(batches):
        anchors.prepare(rotation(width))
        real = targets > LOWEST
        floor, top = np.where(real, np.ceil(targets * (lowest_share / 100)), np.inf), targets.max(1)
        tiles = [slice(at, min(at + TILE[0], len(targets))) for at in range(0, len(targets), TILE[0])]
        best = [Best((at.stop - at.start) * each, size) for at in tiles]
        for batch in batches:
            for ids, labels, x, codes, aligned, lengths in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, labels, x = unpack(ids), unpack(labels), unpack(x, width)
                codes = np.frombuffer(codes, np.uint64).reshape(len(ids), CODES, -1)
                aligned, lengths = (np.frombuffer(a, np.float64).reshape(len(ids), -1) for a in (aligned, lengths))
                for at, top_rows in zip(tiles, best, strict=True):
                    for start in range(0, len(ids), TILE[1]):
                        to = slice(start, start + TILE[1])
                        low, high = anchors.bounds(at, codes[to], aligned[to], lengths[to])
                        least = top_rows.least.reshape(-1, each)
                        same = anchors.labels[at, None] == labels[to]
                        if same_label:
                            open_ = (high >= least) & same & (anchors.ids[at, None] != ids[to])
                        else:
                            open_ = (high >= np.maximum(floor[at], least).min(1)[:, None]) & (low <= top[at, None]) & ~same
                        a, r = np.nonzero(open_)
                        score = np.einsum("ij,ij->i", anchors.x[at][a], x[to][r])
                        fits = score[:, None] >= least[a]
                        if not same_label:
                            target = targets[at][a]
                            fits &= real[at][a] & (100 * score[:, None] >= lowest_share * np.where(real[at][a], target, 0)) & (score[:, None] <= target)
                        i, t = np.nonzero(fits)
                        if len(i):
                            top_rows.add(a[i] * each + t, score[i], ids[to][r[i]])
        for at, rows in zip(tiles, best, strict=True):
            yield pa.RecordBatch.from_pydict({"pair": rows.group + at.start * each, "id": rows.id, "score": rows.score})

    # every task sends a few rows for each pair, so their number follows the cluster, not the table
    tasks = 4 * coded.sparkSession.sparkContext.defaultParallelism
    found = coded.coalesce(tasks).mapInArrow(run, "pair long, id long, score long")
    order = Window.partitionBy("pair").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(df: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, lowest_share: int = 80, id_col: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. For each
    row where ``anchor`` holds, its positives are the ``positives`` highest scoring other rows
    of its label; for each of them come the ``negatives`` highest scoring rows of other labels whose score is at most the
    positive's and at least ``lowest_share`` percent of it. A score is the inner product of
    ``floor(256 * x)``; of equal scores the smaller id comes first. Where there are fewer
    rows, all are taken; a pair without negatives has no row.

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part. Components beyond 2^25 count as 2^25, and places that a shorter vector lacks as 0. Rows
    with an anchor's id are never its positives; otherwise repeated ids are rows of their own."""
    spark = df.sparkSession
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("v"),
                     F.coalesce(anchor, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite_vector("v"))
    widest = rows.agg(F.max(F.size("v"))).first()[0] or 1
    width = -(-widest // 64) * 64
    coded = stored(_coded(rows, width), "coded-vectors")
    chosen = with_row_key(rows.where("anchor"))
    passes = -(-chosen.count() // ANCHORS_PER_PASS)

    out, done = output_path(spark, "hard-negatives", fresh=True), []
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for number in range(passes):
        some = chosen.where(F.pmod(F.xxhash64(ROW_KEY), F.lit(passes)) == number).select("id", "label", "v").toArrow().combine_chunks()
        if not some.num_rows:
            continue
        anchors = Anchors(some["id"].to_numpy(), some["label"].to_numpy(), integer_rows(some["v"].combine_chunks(), width))
        none = np.full((some.num_rows, 1), LOWEST)
        near = _search(coded, anchors, none, positives, True, 0).toPandas()
        targets = np.full((some.num_rows, positives), LOWEST)
        targets[near["pair"], near["rank"] - 1] = near["score"]
        pairs = spark.createDataFrame([(int(p * positives + r - 1), int(anchors.ids[p]), int(i), int(s)) for p, r, i, s in
                                       near[["pair", "rank", "id", "score"]].itertuples(index=False)],
                                      "pair long, anchor_id long, positive_id long, positive_score long")
        found = _search(coded, anchors, targets, negatives, False, lowest_share).join(F.broadcast(pairs), "pair")
        done.append(f"{out}/pass={number}")
        found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                     F.col("score").alias("negative_score")).write.parquet(done[-1])
    return spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)
