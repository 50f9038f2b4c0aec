"""Finite-sum objectives over tables and sharded stochastic gradient trainers.

Objectives
  * ridge logistic (mean over rows): f(b) = mean ln(1 + e^(-y x.b)) + lam |b|^2 / 2
  * sum of quadratics: f(x) = sum x'A_i x + q_i.x + r_i
Values, gradients and Hessians are Spark aggregates: each task reduces its rows to a
few dozen partial sums (numpy over Arrow batches), which Spark then sums per entry.

Trainers follow one stochastic gradient path per run: x <- x - step_k grad f_i(x),
with rows visited in one of three schemes per epoch (independent draws with
replacement, a fresh permutation, or flip-flop: a permutation on odd epochs and the
previous epoch reversed on even ones). A path is sequential, so the table is split
into shards; each shard follows its paths over its rows in one
call, and the shard results are averaged by row count. There are ``SHARDS`` shards, and
more only where a shard would outgrow a task. With one shard the path is the plain recurrence.

The trainers know two objectives by name and take any other as an ``Objective``; a step
size is a number, 'decay' or a function of the epoch.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.functions import seeded_bucket
from tessellate.operators.relational import spread_groups, spread_rows

LAMBDA = 0.2
DECAY_RATE = 1e-3 / 3.0
DECAY_POWER = 0.75
SCHEMES = ("replacement", "reshuffle", "flipflop")
METHODS = SCHEMES + ("debiased",)
METHOD_CODES = {m: i + 1 for i, m in enumerate(METHODS)}
SHARDS = 8
ROWS_PER_SHARD = 1_000_000
#: What is left of a start's distance once a path counts as independent of it.
FADED_START = 1e-13
#: Parts of a visit order that are followed side by side.
STRETCHES = 64


def step_size(step, epoch: int) -> float:
    """'decay': (0.001/3) / k^0.75 in epoch k; a number: that constant; a function: its
    value for the epoch, counted from 1."""
    if callable(step):
        return float(step(epoch))
    if step == "decay":
        return DECAY_RATE / epoch ** DECAY_POWER
    return float(step)


# ---------------------------------------------------------------- partial sums

def _sum_partials(df: DataFrame, fn, n_values: int) -> np.ndarray:
    """Run ``fn(pdf) -> vector of n_values partial sums`` per Arrow batch and add the
    vectors up in Spark (one row per entry and batch, partially aggregated)."""
    def run(batches):
        for pdf in batches:
            if len(pdf):
                v = fn(pdf)
                yield pd.DataFrame({"k": np.arange(n_values, dtype=np.int32), "v": v})

    rows = (df.mapInPandas(run, "k int, v double").groupBy("k").agg(F.sum("v").alias("v")).collect())
    out = np.zeros(n_values)
    for r in rows:
        out[r["k"]] = r["v"]
    return out


def _xy(pdf: pd.DataFrame):
    x = np.stack([np.asarray(v, dtype=float) for v in pdf["x"]])
    return x, pdf["label"].to_numpy(float)


def logistic_sums(points: DataFrame, beta: np.ndarray, hessian: bool = False) -> tuple[int, float, np.ndarray, np.ndarray | None]:
    """Row count, summed log-loss, summed loss gradient and (optionally) summed
    loss Hessian at ``beta``; the ridge term is added by the caller."""
    d = len(beta)
    size = 2 + d + (d * d if hessian else 0)

    def fn(pdf):
        x, y = _xy(pdf)
        z = x @ beta
        m = -y * z
        loss = np.logaddexp(0.0, m).sum()
        s = 1.0 / (1.0 + np.exp(-m))
        grad = (-(y * s))[:, None] * x
        out = [np.array([len(y), loss]), grad.sum(0)]
        if hessian:
            w = s * (1.0 - s)
            out.append((x.T * w) @ x)
        return np.concatenate([o.ravel() for o in out])

    v = _sum_partials(points.select("x", "label"), fn, size)
    h = v[2 + d:].reshape(d, d) if hessian else None
    return int(round(v[0])), float(v[1]), v[2:2 + d], h


def logistic_objective(points: DataFrame, beta, lam: float = LAMBDA) -> tuple[float, np.ndarray, int]:
    beta = np.asarray(beta, dtype=float)
    n, loss, grad, _ = logistic_sums(points, beta)
    return loss / n + lam * beta @ beta / 2.0, grad / n + lam * beta, n


def logistic_values(points: DataFrame, betas: np.ndarray, lam: float = LAMBDA) -> np.ndarray:
    """Ridge logistic objective at each row of ``betas``, in one pass over the points."""
    def fn(pdf):
        x, y = _xy(pdf)
        loss = np.zeros(len(betas))
        for at in range(0, len(y), 512):
            loss += np.logaddexp(0.0, -(y[at:at + 512, None] * x[at:at + 512]) @ betas.T).sum(0)
        return np.append(loss, len(y))

    sums = _sum_partials(spread_rows(points.select("x", "label")), fn, len(betas) + 1)
    return sums[:-1] / sums[-1] + lam * (betas ** 2).sum(1) / 2


def ridge_logistic_optimum(points: DataFrame, lam: float = LAMBDA, d: int | None = None,
                           tol: float = 1e-12, max_iter: int = 50) -> tuple[np.ndarray, float, float]:
    """Newton's method with backtracking from 0. Each pass sums the loss, gradient
    and Hessian at a candidate; the loss doubles as the step's acceptance test, so
    an accepted full step costs one pass. Returns beta, objective and gradient norm."""
    if d is None:
        d = len(points.select("x").first()[0])
    beta = np.zeros(d)
    n, loss, g, h = logistic_sums(points, beta, hessian=True)
    for _ in range(max_iter):
        f0 = loss / n + lam * beta @ beta / 2.0
        grad = g / n + lam * beta
        if np.linalg.norm(grad) < tol:
            break
        step = np.linalg.solve(h / n + lam * np.eye(d), grad)
        t = 1.0
        while True:
            cand = beta - t * step
            n, loss_c, g_c, h_c = logistic_sums(points, cand, hessian=True)
            if loss_c / n + lam * cand @ cand / 2.0 <= f0 or t < 1e-6:
                break
            t /= 2.0
        beta, loss, g, h = cand, loss_c, g_c, h_c
    f = loss / n + lam * beta @ beta / 2.0
    return beta, f, float(np.linalg.norm(g / n + lam * beta))


def quadratic_sums(terms: DataFrame) -> tuple[int, np.ndarray, np.ndarray, float]:
    """Term count, sum of A (d x d), sum of q and sum of r."""
    first = terms.select("q").first()
    d = len(first[0])

    def fn(pdf):
        a = np.stack([np.asarray(v, dtype=float) for v in pdf["a"]]).sum(0)
        q = np.stack([np.asarray(v, dtype=float) for v in pdf["q"]]).sum(0)
        return np.concatenate([[len(pdf), pdf["r"].astype(float).sum()], q, a])

    v = _sum_partials(terms.select("a", "q", "r"), fn, 2 + d + d * d)
    return int(round(v[0])), v[2 + d:].reshape(d, d), v[2:2 + d], float(v[1])


def quadratic_value(a_sum, q_sum, r_sum, x) -> tuple[float, np.ndarray]:
    x = np.asarray(x, dtype=float)
    return float(x @ a_sum @ x + q_sum @ x + r_sum), 2.0 * a_sum @ x + q_sum


def quadratic_minimizer(a_sum, q_sum, r_sum) -> tuple[np.ndarray | None, float | None]:
    """x* solving 2 (sum A) x = -(sum q), and f(x*); None when singular."""
    m = 2.0 * a_sum
    if np.linalg.matrix_rank(m) < len(m):
        return None, None
    x = np.linalg.solve(m, -q_sum)
    return x, quadratic_value(a_sum, q_sum, r_sum, x)[0]


# ---------------------------------------------------------------- paths

@dataclass(frozen=True)
class Objective:
    """A finite sum for the trainers: the ``columns`` that a term is made of, and ``terms``,
    which turns a pandas frame of them into an object with the number of terms ``n``, the
    dimension ``d`` and ``grad(x, idx)``: the gradients (runs, d) of the terms ``idx``, one
    for each run, at the runs' points ``x``. The de-biased method also needs
    ``hess(x, idx)``. ``Logistic`` shows an optional faster way through an epoch.

    With ``arrays``, ``terms`` gets a dictionary of numpy arrays instead of the frame, with a
    matrix for a column of arrays. That takes a fraction of the frame's memory."""

    columns: tuple[str, ...]
    terms: Callable[[Any], Any]
    arrays: bool = False


class Logistic:
    def __init__(self, x, y, lam=LAMBDA):
        self._take(-y[:, None] * x, lam)

    def _take(self, away: np.ndarray, lam: float) -> None:
        self.away, self.lam = away, lam
        self.n, self.d = away.shape
        self.size = float(np.einsum("nd,nd->", away, away) / self.n) if self.n else 0.0

    @classmethod
    def of(cls, columns: dict[str, np.ndarray]) -> Logistic:
        """Takes over the matrix of ``columns``, so that a task holds its rows only once."""
        away, obj = columns["x"], cls.__new__(cls)
        away *= -columns["label"].astype(float)[:, None]
        obj._take(away, LAMBDA)
        return obj

    def block(self, alpha: float) -> int:
        """Visits that ``walk`` settles together."""
        return int(min(4096, max(32, 6 / max(alpha * self.size, 1e-9))))

    def walk(self, b: np.ndarray, order: np.ndarray, alpha: float, curve: bool) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
        """One run's point after visiting the rows of ``order``, and with ``curve`` the sums of
        H_i and H_i g_i / 2 over the visits.

        A visit changes the point by a multiple of its row, so all points of a block of visits
        follow from prefix sums once the multiples are known. These depend on the points before
        them, and are found by repetition: each pass settles more of them, and small steps settle
        all within a few passes. The result is that of the plain loop, without a loop over rows."""
        rho = 1 - alpha * self.lam
        block = self.block(alpha)
        hess, bias = (np.zeros((self.d, self.d)), np.zeros(self.d)) if curve else (None, None)
        for at in range(0, len(order), block):
            a = np.ascontiguousarray(self.away.take(order[at:at + block], 0).T)
            m = a.shape[1]
            if at == 0 or m < block:
                fade = rho ** np.arange(m + 1)
                moves, before = np.empty((self.d, m)), np.zeros((self.d, m + 1))
            start = fade[:-1] * (b @ a)
            z, change = start, 0.0
            for _ in range(m):
                slope = 1 / (1 + np.exp(-z))
                np.multiply(a, slope / fade[1:], out=moves)
                np.cumsum(moves, axis=1, out=before[:, 1:])
                new = start - alpha * fade[:-1] * np.einsum("dm,dm->m", a, before[:, :-1])
                last, change = change, abs(new - z).max()
                z = new
                # the next pass would change less again, by at least as large a factor
                if change * (min(1.0, change / last) if last else 1.0) <= 1e-12 * (1 + abs(new).max()):
                    break
            if curve:
                g = a * slope + self.lam * fade[:-1] * (b[:, None] - alpha * before[:, :-1])
                w = slope * (1 - slope)
                hess += (a * w) @ a.T + m * self.lam * np.eye(self.d)
                bias += (a @ (w * (a * g).sum(0)) + self.lam * g.sum(1)) / 2
            b = fade[-1] * (b - alpha * before[:, -1])
        return b, hess, bias

    def walk_together(self, b: np.ndarray, order: np.ndarray, alpha: np.ndarray) -> np.ndarray:
        """All runs' points after each visited the rows of its line of ``order``, one row at a
        time. Rows are fetched for many visits at once, and a point is a column, so that numpy
        works along the runs."""
        b, keep = b.T.copy(), 1 - alpha * self.lam
        visits = max(1, 8192 // len(alpha))
        for at in range(0, order.shape[1], visits):
            idx = order[:, at:at + visits].T
            rows = self.away.take(idx.ravel(), 0).reshape(*idx.shape, self.d)
            for a in np.ascontiguousarray(rows.transpose(0, 2, 1)):
                pull = alpha / (1 + np.exp(-np.einsum("dr,dr->r", a, b)))
                b *= keep
                a *= pull
                b -= a
        return b.T.copy()

    def grad(self, b, idx):
        away = self.away[idx]
        s = 1.0 / (1.0 + np.exp(-np.einsum("rd,rd->r", away, b)))
        return s[:, None] * away + self.lam * b

    def hess(self, b, idx):
        away = self.away[idx]
        z = np.einsum("rd,rd->r", away, b)
        w = 1.0 / (2.0 + np.exp(z) + np.exp(-z))
        return np.einsum("r,rd,re->rde", w, away, away) + self.lam * np.eye(self.d)[None]


class Quadratic:
    def __init__(self, a, q):
        self.a, self.q = a, q
        self.n, self.d = q.shape

    @classmethod
    def of(cls, columns: dict[str, np.ndarray]) -> Quadratic:
        q = columns["q"]
        return cls(columns["a"].reshape(len(q), q.shape[1], -1), q)

    def block(self, alpha: float) -> int:
        """60 times the number of runs from which it is quicker to visit term by term, all runs at once."""
        return 480

    def walk(self, x: np.ndarray, order: np.ndarray, alpha: float, curve: bool) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
        """One run's point after visiting the terms of ``order``, and with ``curve`` the sums of
        H_i and H_i g_i / 2 over the visits.

        A visit is an affine map of the point. The order is cut into stretches, whose visits are
        multiplied up side by side; the point then passes through one map for each stretch. The
        result is that of the plain loop, with a fraction of its steps."""
        d, n = self.d, min(STRETCHES, math.isqrt(len(order)))
        side = order[:len(order) // n * n].reshape(n, -1)
        maps = np.tile(np.eye(d, d + 1), (len(side), 1, 1))  # the last column is what is added
        for idx in side.T:
            maps -= 2 * alpha * (self.a[idx] @ maps)
            maps[:, :, d] -= alpha * self.q[idx]
        starts = []
        for one in maps:
            starts.append(x)
            x = one[:, :d] @ x + one[:, d]
        hess, bias = (np.zeros((d, d)), np.zeros(d)) if curve else (None, None)

        def visit(points: np.ndarray, idx: np.ndarray) -> np.ndarray:
            g = self.grad(points, idx)
            if curve:
                h = self.hess(points, idx)
                hess[:] += h.sum(0)
                bias[:] += (h @ g[:, :, None]).sum(0)[:, 0] / 2
            return points - alpha * g

        if curve:
            points = np.stack(starts)
            for idx in side.T:
                points = visit(points, idx)
        for i in order[side.size:]:
            x = visit(x[None], np.array([i]))[0]
        return x, hess, bias

    def grad(self, x, idx):
        return 2.0 * (self.a.take(idx, 0) @ x[:, :, None])[:, :, 0] + self.q.take(idx, 0)  # quicker than indexing

    def hess(self, x, idx):
        return 2.0 * self.a[idx]


OBJECTIVES = {"logistic": Objective(("x", "label"), Logistic.of, arrays=True),
              "quadratic": Objective(("a", "q"), Quadratic.of, arrays=True)}


def _in_order(table: pa.Table, columns: tuple[str, ...], order: np.ndarray) -> dict[str, np.ndarray]:
    """Columns as numpy arrays with the rows in ``order``; a column of arrays is a matrix."""
    out = {}
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    for name in columns:
        column = table[name]
        if pa.types.is_list(column.type):
            at = 0
            for chunk in column.chunks:  # one by one, for the whole column would take its memory again
                if len(chunk):
                    rows = chunk.flatten().to_numpy(zero_copy_only=False).reshape(len(chunk), -1)
                    if at == 0:
                        out[name] = np.empty((len(order), rows.shape[1]))
                    out[name][place[at:at + len(chunk)]] = rows
                    at += len(chunk)
        else:
            out[name] = column.to_numpy()[order]
    return out


class _Orders:
    """The order in which each run visits ``n`` terms, drawn run by run. Only flip-flop runs
    keep theirs, for the way back."""

    def __init__(self, seeds: list, scheme: str, n: int):
        self.seeds, self.rngs = seeds, [np.random.default_rng(s) for s in seeds]
        self.scheme, self.n = scheme, n
        self.kept: dict[int, np.ndarray] = {}

    def restart(self, epoch: int) -> None:
        """Makes the draws of ``epoch`` the same wherever a path began."""
        self.rngs = [np.random.default_rng([*s, epoch]) for s in self.seeds]

    def draw(self, run: int) -> np.ndarray:
        if self.scheme == "replacement":
            return self.rngs[run].integers(0, self.n, size=self.n)
        if run in self.kept:
            return self.kept.pop(run)[::-1]
        order = self.rngs[run].permutation(self.n)
        if self.scheme == "flipflop":
            self.kept[run] = order.astype(np.int32)
        return order


def follow_paths(obj, scheme: str, steps: np.ndarray, epochs: int, seeds: list, debias: bool = False,
                 start: np.ndarray | None = None, first: int = 1, restart: bool = False):
    """Run len(seeds) paths at once from ``start`` (default 0). Returns per epoch the iterates (R x d), their
    running averages, and with ``debias`` the corrected final average. Epochs begin at ``first``; with
    ``restart`` their visit orders don't depend on it.

    Plain schemes average end-of-epoch iterates. The de-biased scheme reshuffles,
    averages start-of-epoch iterates and step sizes, sums the Hessians H_i and
    H_i g_i / 2 over the last epoch and returns avg + mean_step * H^-1 v."""
    n_runs = len(seeds)
    orders = _Orders(seeds, "reshuffle" if debias else scheme, obj.n)
    x = np.zeros((n_runs, obj.d)) if start is None else np.tile(np.asarray(start, float), (n_runs, 1))
    total = np.zeros_like(x)
    out = []
    for k in range(first, epochs + 1):
        alpha = steps[:, k - 1]
        if restart:
            orders.restart(k)
        if debias:
            total += x
            h_sum = np.zeros((n_runs, obj.d, obj.d)) if k == epochs else None
            v_sum = np.zeros((n_runs, obj.d)) if k == epochs else None
        # short blocks and many runs are quicker row by row, all runs at once; the results agree
        alone = hasattr(obj, "walk") and 60 * n_runs < obj.block(alpha.max())
        walked = [obj.walk(x[r], orders.draw(r), alpha[r], debias and k == epochs) for r in range(n_runs)] if alone else []
        if walked:
            x = np.stack([w[0] for w in walked])
            if debias and k == epochs:
                h_sum, v_sum = (np.stack([w[i] for w in walked]) for i in (1, 2))
        else:
            order = np.stack([orders.draw(r).astype(np.int32) for r in range(n_runs)])
        together = not walked and hasattr(obj, "walk_together") and not (debias and k == epochs)
        if together:
            x = obj.walk_together(x, order, alpha)
        for t in range(0 if walked or together else obj.n):
            idx = order[:, t]
            g = obj.grad(x, idx)
            if debias and k == epochs:
                h = obj.hess(x, idx)
                h_sum += h
                v_sum += np.einsum("rij,rj->ri", h, g) / 2.0
            x = x - alpha[:, None] * g
        if not debias:
            total += x
        avg = total / k
        corrected = None
        if debias and k == epochs:
            mean_step = steps[:, :k].mean(axis=1)
            corrected = avg + mean_step[:, None] * np.stack(
                [np.linalg.solve(h_sum[r], v_sum[r]) for r in range(n_runs)])
        out.append((k, x.copy(), avg.copy(), corrected))
    return out


def epoch_parts(steps: np.ndarray, n: int, pull: float, most: int) -> list[tuple[int, int, int]]:
    """Cuts one path's epochs into at most ``most`` parts that can be followed at the same time:
    (epoch to begin at, first epoch, last epoch), epochs counted from 1.

    Where each visit brings any two points closer by 1 - step * ``pull``, two paths over the
    same visits end up as one. So a part may begin anywhere, early enough for its start to have
    faded to ``FADED_START``, and then follows the whole path's points. Short paths, and paths
    whose parts would repeat over a quarter of the epochs, stay whole."""
    epochs = len(steps)
    faded = np.concatenate([[0.0], np.cumsum(steps * n * pull)])

    def cut(length: int, count: int) -> list[tuple[int, int, int]] | None:
        parts, done = [], 0
        while done < epochs:
            begin = max(0, int(np.searchsorted(faded, faded[done] + np.log(FADED_START), side="right")) - 1)
            begin -= begin % 2  # flip-flop draws an order in every other epoch
            end = min(epochs, begin + length)
            if end <= done or len(parts) == count:
                return None
            parts.append((begin + 1, done + 1, end))
            done = end
        return parts

    for count in range(most, 1, -1):
        parts = next(p for p in (cut(length, count) for length in range(-(-epochs // count), epochs + 1)) if p)
        if sum(end - begin + 1 for begin, _, end in parts) <= 1.25 * epochs:
            return parts
    return [(1, 1, epochs)]


def logistic_parts(points: DataFrame, step, epochs: int, lam: float, most: int) -> list[tuple[int, int, int]]:
    """``epoch_parts`` of a path on the ridge logistic objective. A visit's curvature lies between
    ``lam`` and ``lam`` + |x|^2 / 4; steps too long for the largest one keep the path whole."""
    size = F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v)
    n, largest = points.agg(F.count(F.lit(1)), F.max(size)).first()
    steps = np.array([step_size(step, k) for k in range(1, epochs + 1)])
    if not n or steps.max() * (2 * lam + largest / 4) > 2:
        return [(1, 1, epochs)]
    return epoch_parts(steps, n, lam, most)


def join_parts(paths: DataFrame, start: np.ndarray | None = None) -> DataFrame:
    """Running averages over whole paths that were followed in parts."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("epoch", ignore_index=True)
        points, own = np.stack(pdf["params"]), pdf["avg_params"]
        if pdf["method"][0] == "debiased":  # averages the points that epochs start from
            points = np.vstack([np.zeros(points.shape[1]) if start is None else start, points[:-1]])
        means = list(np.cumsum(points, axis=0) / pdf["epoch"].to_numpy()[:, None])
        corrected = [None if c is None else c - o + m for c, o, m in zip(pdf["corrected"], own, means)]
        return pdf.assign(avg_params=means, corrected=corrected)

    return paths.groupBy("method", "run", "step").applyInPandas(fn, paths.schema)


def shard_of(seed: int, n_shards: int, id_col: str):
    return seeded_bucket(seed, "shard", n_shards, id_col)


RESULT_SCHEMA = ("method string, run int, step string, epoch int, shard int, n_rows bigint, "
                 "params array<double>, avg_params array<double>, corrected array<double>")
RESULT_TYPES = pa.schema([("method", pa.string()), ("run", pa.int32()), ("step", pa.string()), ("epoch", pa.int32()), ("shard", pa.int32()),
                          ("n_rows", pa.int64()), *[(name, pa.list_(pa.float64())) for name in ("params", "avg_params", "corrected")]])


def shards_for(rows: DataFrame, least: int = SHARDS, rows_per_shard: int = ROWS_PER_SHARD) -> int:
    """``least`` shards, or as many as keep a shard at ``rows_per_shard`` rows."""
    return max(least, math.ceil(rows.count() / rows_per_shard))


def train_paths(rows: DataFrame, objective: str | Objective, runs: pd.DataFrame, epochs: int, seed: int,
                n_shards: int = SHARDS, run_blocks: int = 1, id_col: str = "point_id", last_only: bool = False,
                start: np.ndarray | None = None, parts: list[tuple[int, int, int]] | None = None) -> DataFrame:
    """Train every run of ``runs`` (columns method, run, step) on ``rows``, from ``start``.

    ``objective`` is 'logistic' (columns x, label), 'quadratic' (columns a, q) or one of the
    caller's own. Rows are split into shards by a seeded hash of ``id_col``. Studies of single
    paths (one shard) have no rows to split, so they split their runs into ``run_blocks``
    blocks instead, each with its own copy of the rows. ``last_only`` leaves out all epochs
    but the last. ``parts`` of ``epoch_parts`` are followed at the same time, for single paths
    and all their epochs. Returns per (method, run, step, epoch) the row-count weighted average of
    the shard iterates and of their running averages (and the de-biased average on
    the last epoch)."""
    # contiguous slices of the runs ordered by method and step, so that a block
    # mostly follows a single method
    runs = runs.assign(step_name=[getattr(s, "__name__", str(s)) for s in runs["step"]])
    runs = runs.sort_values(["method", "step_name", "run"]).reset_index(drop=True)
    runs["block"] = np.arange(len(runs)) * max(1, run_blocks) // max(1, len(runs))
    spec = runs.to_dict("records")
    objective = OBJECTIVES[objective] if isinstance(objective, str) else objective
    cols = objective.columns
    parts = parts or [(1, 1, epochs)]
    blocks = max(1, run_blocks) * len(parts)
    staged = (rows.select(id_col, *cols, shard_of(seed, n_shards, id_col).alias("shard"))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    staged = spread_groups(staged, ["shard", "block"], n_shards * blocks)

    def fn(table: pa.Table) -> pa.Table:
        shard, block = table["shard"][0].as_py(), table["block"][0].as_py()
        order = np.argsort(table[id_col].to_numpy(), kind="stable")
        obj = objective.terms(_in_order(table, cols, order) if objective.arrays else table.take(order).to_pandas())
        del table
        mine = [r for r in spec if r["block"] == block // len(parts)]
        begin, first, last = parts[block % len(parts)]
        out = []
        for method in sorted({r["method"] for r in mine}):
            group = [r for r in mine if r["method"] == method]
            steps = np.array([[step_size(r["step"], k) for k in range(1, epochs + 1)] for r in group])
            seeds = [[seed, int(r["run"]), shard, METHOD_CODES[method]] for r in group]
            scheme = "reshuffle" if method == "debiased" else method
            paths = follow_paths(obj, scheme, steps[:, :last], last, seeds, method == "debiased", start, begin, len(parts) > 1)
            for k, x, avg, corrected in paths[-1:] if last_only else paths[first - begin:]:
                corrected = corrected if k == epochs else None
                for i, r in enumerate(group):
                    out.append((method, int(r["run"]), r["step_name"], k, shard, obj.n, x[i].tolist(),
                                avg[i].tolist(), None if corrected is None else corrected[i].tolist()))
        return pa.table(list(map(list, zip(*out))) or [[]] * len(RESULT_TYPES), schema=RESULT_TYPES)

    per_shard = staged.groupBy("shard", "block").applyInArrow(fn, RESULT_SCHEMA)
    if n_shards == 1:
        return per_shard.drop("shard") if len(parts) == 1 else join_parts(per_shard.drop("shard"), start)
    return average_shards(per_shard)


def average_shards(per_shard: DataFrame) -> DataFrame:
    """Row-count weighted average of shard arrays per (method, run, step, epoch), summed by
    position, so that shards are merged before the shuffle."""
    keys = ["method", "run", "step", "epoch"]
    arrays = ["params", "avg_params", "corrected"]
    by_position = per_shard.select(*keys, "n_rows", F.posexplode(F.arrays_zip(
        "params", "avg_params", F.coalesce("corrected", F.array().cast("array<double>")).alias("corrected"))))
    means = by_position.groupBy(*keys, "pos").agg(
        F.sum("n_rows").alias("n_rows"),
        *[(F.sum(F.col("col")[c] * F.col("n_rows")) / F.sum("n_rows")).alias(c) for c in arrays])
    entries = F.sort_array(F.collect_list(F.struct("pos", *arrays)))
    out = means.groupBy(*keys).agg(F.first("n_rows").alias("n_rows"), entries.alias("entries"))
    whole = F.col("entries")["corrected"]
    return out.select(*keys, "n_rows", F.col("entries")["params"].alias("params"),
                      F.col("entries")["avg_params"].alias("avg_params"),
                      F.when(whole[0].isNotNull(), whole).alias("corrected"))


def squared_distance_db(col: str, optimum) -> F.Column:
    """10 log10 |v - optimum|^2 for an array column."""
    opt = F.array(*[F.lit(float(v)) for v in optimum])
    sq = F.aggregate(F.zip_with(F.col(col), opt, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                     lambda acc, v: acc + v)
    return F.lit(10.0) * F.log10(sq)
