"""Finite-sum optimisation jobs over ``train_points`` (ridge logistic regression,
lambda 0.2, no intercept) and ``quadratic_terms`` (a sum of 20-dimensional
quadratics): objective values, exact optima, visit orders, sharded stochastic
gradient trainers and optimizer comparisons measured in decibels of squared
distance to the optimum.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.functions import seeded_uniform
from tessellate.operators import finite_sum as fs
from tessellate.operators import reports
from tessellate.operators.selection import with_position
from tessellate.session import output_path
from tessellate.sources import scan_table

LAMBDA = fs.LAMBDA
DIM_LOGISTIC = 10


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "train_points")


def _terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "quadratic_terms")


# ---------------------------------------------------------------- objectives and optima

def logistic_objective_value(spark: SparkSession, base_dir: str, beta=None, lam: float = LAMBDA) -> DataFrame:
    """Ridge logistic objective, its gradient and the row count at ``beta``."""
    beta = np.full(DIM_LOGISTIC, 0.1) if beta is None else np.asarray(beta, dtype=float)
    f, g, n = fs.logistic_objective(_points(spark, base_dir), beta, lam)
    return spark.createDataFrame([(float(f), g.tolist(), n)], "objective double, gradient array<double>, n_rows bigint")


def quadratic_objective_value(spark: SparkSession, base_dir: str, x=None) -> DataFrame:
    """Sum of quadratic terms and its gradient at ``x`` (default all ones)."""
    n, a, q, r = fs.quadratic_sums(_terms(spark, base_dir))
    x = np.ones(len(q)) if x is None else np.asarray(x, dtype=float)
    f, g = fs.quadratic_value(a, q, r, x)
    return spark.createDataFrame([(f, g.tolist(), n)], "objective double, gradient array<double>, n_terms bigint")


def logistic_optimum(spark: SparkSession, base_dir: str, lam: float = LAMBDA) -> tuple[np.ndarray, float]:
    beta, f, _ = fs.ridge_logistic_optimum(_points(spark, base_dir), lam, DIM_LOGISTIC)
    return beta, f


def ridge_logistic_optimum(spark: SparkSession, base_dir: str, lam: float = LAMBDA) -> DataFrame:
    """Exact minimiser by Newton's method: one row per coordinate with the objective."""
    beta, f = logistic_optimum(spark, base_dir, lam)
    return spark.createDataFrame([(i + 1, float(b), float(f)) for i, b in enumerate(beta)],
                                 "index int, coefficient double, objective double")


def quadratic_optimum(spark: SparkSession, base_dir: str):
    _, a, q, r = fs.quadratic_sums(_terms(spark, base_dir))
    return fs.quadratic_minimizer(a, q, r)


def quadratic_minimizer(spark: SparkSession, base_dir: str) -> DataFrame:
    """x* of 2 (sum A) x = -(sum q) and the minimum; NULLs when singular."""
    x, f = quadratic_optimum(spark, base_dir)
    return spark.createDataFrame([(None if x is None else x.tolist(), f)], "x_star array<double>, f_star double")


# ---------------------------------------------------------------- visit orders

def visit_order(rows: DataFrame, id_col: str, scheme: str, epochs: int, seed: int, step="decay") -> DataFrame:
    """(epoch, position, id, step_size) for ``epochs`` epochs of ``scheme``."""
    spark = rows.sparkSession
    ids = rows.select(id_col)
    n = ids.count()
    epochs_df = spark.range(1, epochs + 1).select(F.col("id").cast("int").alias("epoch"))
    if scheme == "replacement":
        indexed = with_position(ids, [id_col], "_idx")
        draws = (spark.range(1, n + 1).select(F.col("id").alias("position"))
                      .join(F.broadcast(epochs_df), how="inner")
                      .withColumn("_idx", F.floor(seeded_uniform(seed, "draw", "epoch", "position") * F.lit(n))
                                  .cast("bigint") + 1))
        out = draws.join(indexed, "_idx").drop("_idx")
    else:
        fresh = list(range(1, epochs + 1)) if scheme == "reshuffle" else list(range(1, epochs + 1, 2))
        keyed = (ids.withColumn("epoch", F.explode(F.array(*[F.lit(k) for k in fresh])))
                    .withColumn("_key", seeded_uniform(seed, "permute", "epoch", id_col)))
        ranked = with_position(keyed, ["epoch", "_key", id_col], "_g")
        out = ranked.withColumn("position", F.col("_g") - (F.col("epoch") - 1) * F.lit(n)
                                if scheme == "reshuffle" else F.col("_g")).drop("_key")
        if scheme == "flipflop":
            # fresh epochs 1, 3, 5... hold consecutive blocks of n global positions
            out = out.withColumn("position", F.col("_g") - ((F.col("epoch") - 1) / 2).cast("bigint") * F.lit(n))
            back = (out.where(F.col("epoch") + 1 <= F.lit(epochs))
                       .select((F.col("epoch") + 1).alias("epoch"), (F.lit(n + 1) - F.col("position")).alias("position"),
                               id_col))
            out = out.select("epoch", "position", id_col).unionByName(back)
        out = out.drop("_g")
    steps = spark.createDataFrame([(k, fs.step_size(step, k)) for k in range(1, epochs + 1)],
                                  "epoch int, step_size double")
    return out.join(F.broadcast(steps), "epoch").select(
        F.col("epoch").cast("int"), F.col("position").cast("bigint"), id_col, "step_size")


def epoch_visit_order(spark: SparkSession, base_dir: str, epochs: int = 2, seed: int = 1,
                      scheme: str = "reshuffle", step="decay") -> DataFrame:
    """Visit order of the rows of the logistic sample per epoch with step sizes."""
    return visit_order(_points(spark, base_dir), "point_id", scheme, epochs, seed, step)


# ---------------------------------------------------------------- trainers

def _trained(spark, base_dir, kind, methods, steps, replicates, epochs, seed, shards, run_blocks=1, last_only=False,
             start=None, parts=None):
    runs = pd.DataFrame([(m, r, s) for m in methods for s in steps for r in range(1, replicates + 1)],
                        columns=["method", "run", "step"])
    rows = _points(spark, base_dir) if kind == "logistic" else _terms(spark, base_dir)
    shards = shards or fs.shards_for(rows)
    id_col = "point_id" if kind == "logistic" else "term_id"
    return fs.train_paths(rows, kind, runs, epochs, seed, shards, run_blocks, id_col=id_col,
                          last_only=last_only, start=start, parts=parts)


def _logistic_trainer(spark, base_dir, method, epochs, step, seed, shards):
    out = _trained(spark, base_dir, "logistic", [method], [step], 1, epochs, seed, shards)
    beta, _ = logistic_optimum(spark, base_dir)
    return out.select("epoch", "n_rows", "params", "avg_params",
                      fs.squared_distance_db("params", beta).alias("params_db"),
                      fs.squared_distance_db("avg_params", beta).alias("avg_params_db"))


def sgd_with_replacement(spark: SparkSession, base_dir: str, epochs: int = 200, step="decay", seed: int = 1,
                         shards: int | None = None) -> DataFrame:
    """Rows drawn with replacement each epoch; per epoch the iterate, the running
    mean of end-of-epoch iterates and both distances to the optimum in dB."""
    return _logistic_trainer(spark, base_dir, "replacement", epochs, step, seed, shards)


def random_reshuffle_sgd(spark: SparkSession, base_dir: str, epochs: int = 200, step="decay", seed: int = 1,
                         shards: int | None = None) -> DataFrame:
    """Every row once per epoch in a fresh order; per-epoch iterates and averages."""
    return _logistic_trainer(spark, base_dir, "reshuffle", epochs, step, seed, shards)


def flipflop_sgd(spark: SparkSession, base_dir: str, epochs: int = 200, step="decay", seed: int = 1,
                 shards: int | None = None) -> DataFrame:
    """Odd epochs walk a fresh permutation, even epochs walk it backwards."""
    return _logistic_trainer(spark, base_dir, "flipflop", epochs, step, seed, shards)


def debiased_reshuffle_sgd(spark: SparkSession, base_dir: str, epochs: int = 200, step="decay", seed: int = 1,
                           shards: int | None = None) -> DataFrame:
    """Reshuffling with start-of-epoch averaging and the Hessian correction of the
    final average, on both objectives: sharded over the rows of the logistic sample, one
    path over the quadratic terms, which share no common minimiser. The last epoch carries ``corrected`` and
    its distance to the optimum in dB."""
    beta, _ = logistic_optimum(spark, base_dir)
    x_star, _ = quadratic_optimum(spark, base_dir)
    parts = []
    for kind, opt, n_shards in (("logistic", beta, shards), ("quadratic", x_star, 1)):
        out = _trained(spark, base_dir, kind, ["debiased"], [step], 1, epochs, seed, n_shards)
        parts.append(out.select(F.lit(kind).alias("objective"), "epoch", "params", "avg_params", "corrected",
                                fs.squared_distance_db("avg_params", opt).alias("avg_params_db"),
                                fs.squared_distance_db("corrected", opt).alias("corrected_db")))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- studies

LOGISTIC_STEPS = (2e-5, 4e-5, 6e-5, 8e-5, 1e-4, 2e-4, 4e-4, 6e-4, 8e-4, 1e-3)


def logistic_optimizer_study(spark: SparkSession, base_dir: str, steps=LOGISTIC_STEPS, replicates: int = 10,
                             epochs: int = 20, seed: int = 1, shards: int | None = None) -> DataFrame:
    """Four methods x step sizes x replicates on the logistic sample: per epoch the
    squared distance of the averaged iterate to the exact optimum, in dB (the
    de-biased method's last epoch uses its corrected average)."""
    out = _trained(spark, base_dir, "logistic", list(fs.METHODS), list(steps), replicates, epochs, seed, shards)
    beta, _ = logistic_optimum(spark, base_dir)
    best = F.coalesce(F.col("corrected"), F.col("avg_params"))
    return out.select("method", F.col("step").cast("double").alias("step_size"), F.col("run").alias("replicate"),
                      "epoch", fs.squared_distance_db("params", beta).alias("iterate_error_db"),
                      fs.squared_distance_db("avg_params", beta).alias("avg_error_db"),
                      best.alias("_best")).withColumn("error_db", fs.squared_distance_db("_best", beta)).drop("_best")


def blocks_of_runs(spark: SparkSession, n_methods: int) -> int:
    """Blocks that keep every core busy with runs of a single method."""
    return n_methods * -(-spark.sparkContext.defaultParallelism // n_methods)


def quadratic_optimizer_study(spark: SparkSession, base_dir: str, replicates: int = 500, epochs: int = 200,
                              step="decay", seed: int = 1, run_blocks: int | None = None) -> DataFrame:
    """Four visit schemes, ``replicates`` runs of ``epochs`` epochs on the sum of
    quadratics: per method and epoch the mean and spread over runs of the dB squared
    distance of the averaged iterate to the exact minimiser."""
    out = _trained(spark, base_dir, "quadratic", list(fs.METHODS), [step], replicates, epochs, seed, 1,
                   run_blocks=run_blocks or blocks_of_runs(spark, len(fs.METHODS)))
    x_star, _ = quadratic_optimum(spark, base_dir)
    best = F.coalesce(F.col("corrected"), F.col("avg_params"))
    scored = out.select("method", "epoch", best.alias("_best")).withColumn(
        "error_db", fs.squared_distance_db("_best", x_star))
    return scored.groupBy("method", "epoch").agg(F.avg("error_db").alias("mean_error_db"),
                                                 F.stddev("error_db").alias("sd_error_db"),
                                                 F.count(F.lit(1)).alias("n_runs"))


# The names that reports give to the methods.
METHOD_NAMES = {"replacement": "sgd", "reshuffle": "reshuffle", "flipflop": "flipflop", "debiased": "debiased"}


def _method_name() -> Column:
    return F.element_at(F.create_map(*[F.lit(v) for pair in METHOD_NAMES.items() for v in pair]), F.col("method"))


def _with_gaps(df: DataFrame, col: str, x_star: np.ndarray, a_sum: np.ndarray) -> DataFrame:
    """Adds ``deviation``, the squared distance of ``col`` to the minimiser, and ``excess``, the
    objective's excess over the minimum: (x - x*)' A (x - x*), free of the rounding that a
    difference of two large values has."""
    gap = F.zip_with(col, F.array(*[F.lit(float(v)) for v in x_star]), lambda a, b: a - b)
    rows = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in a_sum])

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda u, v: u * v), F.lit(0.0), lambda acc, v: acc + v)

    return df.withColumn("_gap", gap).withColumns({
        "deviation": dot(F.col("_gap"), F.col("_gap")),
        "excess": dot(F.col("_gap"), F.transform(rows, lambda row: dot(row, F.col("_gap"))))}).drop("_gap")


def _decibels(col: str) -> Column:
    """10 log10 of a positive value, else NULL."""
    return F.when(F.col(col) > 0, 10 * F.log10(col))


def _quadratic_paths(spark, base_dir, methods, replicates, epochs, seed, run_blocks, last_only=False) -> DataFrame:
    """Averaged iterates (the corrected one where there is one) of single paths over all terms,
    with their distance to the minimiser and to the minimum."""
    _, a_sum, q_sum, r_sum = fs.quadratic_sums(_terms(spark, base_dir))
    x_star, _ = fs.quadratic_minimizer(a_sum, q_sum, r_sum)
    out = _trained(spark, base_dir, "quadratic", methods, ["decay"], replicates, epochs, seed, 1, run_blocks, last_only)
    out = out.select(_method_name().alias("method"), "run", "epoch",
                     F.coalesce("corrected", "avg_params").alias("average_x"))
    return _with_gaps(out, "average_x", x_star, a_sum)


def quadratic_suboptimality_curves(spark: SparkSession, base_dir: str, epochs: int = 2000, seed: int = 1) -> DataFrame:
    """Long-run convergence of four methods on the sum of quadratics: per epoch the averaged
    iterate and its distance to the minimum and to the minimiser, in decibels."""
    methods = list(fs.METHODS)
    return _quadratic_paths(spark, base_dir, methods, 1, epochs, seed, len(methods)).select(
        "method", "epoch", "average_x", _decibels("excess").alias("suboptimality_db"),
        _decibels("deviation").alias("deviation_db"))


def optimizer_error_histogram(spark: SparkSession, base_dir: str, replicates: int = 500, epochs: int = 200,
                              bins: int = 10, seed: int = 1) -> DataFrame:
    """Distribution of the methods' final errors over many runs, on the distance to the
    minimiser and on the squared distance to the minimum."""
    blocks = blocks_of_runs(spark, len(fs.METHODS))
    final = _quadratic_paths(spark, base_dir, list(fs.METHODS), replicates, epochs, seed, blocks, last_only=True)
    errors = final.select("method", F.explode(F.create_map(
        F.lit("minimizer"), "deviation", F.lit("objective"), F.col("excess") * F.col("excess"))).alias("metric", "error"))
    stored = output_path(spark, "optimizer_errors", fresh=True)
    errors.write.parquet(stored)  # the runs are long; bins and counts read them again
    return reports.histogram(spark.read.parquet(stored), "method", "metric", "error", bins).select(
        "method", "metric", "bin", "lower", "upper", F.col("n").alias("n_runs"), F.col("mean").alias("mean_error"))


def logistic_suboptimality_curves(spark: SparkSession, base_dir: str, epochs: int = 2000, seed: int = 1) -> DataFrame:
    """Long-run convergence of four methods on the ridge logistic objective: per epoch the
    averaged coefficients and their distance to the minimum and to the minimiser, in decibels."""
    beta, best = logistic_optimum(spark, base_dir)
    methods = list(fs.METHODS)
    path = output_path(spark, "logistic_paths", fresh=True)
    cores = spark.sparkContext.defaultParallelism
    parts = fs.logistic_parts(_points(spark, base_dir), "decay", epochs, LAMBDA, cores // len(methods))
    _trained(spark, base_dir, "logistic", methods, ["decay"], 1, epochs, seed, 1, len(methods), parts=parts).select(
        _method_name().alias("method"), "epoch", F.coalesce("corrected", "avg_params").alias("average_beta")).write.parquet(path)
    curves = spark.read.parquet(path)
    betas = curves.toPandas()  # one row for each method and epoch, whatever the sample's size
    values = fs.logistic_values(_points(spark, base_dir), np.stack(betas["average_beta"]), LAMBDA)
    excess = spark.createDataFrame(betas[["method", "epoch"]].assign(excess=values - best), "method string, epoch int, excess double")
    return curves.join(F.broadcast(excess), ["method", "epoch"]).select(
        "method", "epoch", "average_beta", _decibels("excess").alias("suboptimality_db"),
        fs.squared_distance_db("average_beta", beta).alias("deviation_db"))


#: Visits after which a start has faded, in units of 1 / (step size * smallest curvature).
FADED = 10


def step_size_error_slope(spark: SparkSession, base_dir: str, steps=LOGISTIC_STEPS, replicates: int = 50, seed: int = 1,
                          run_blocks: int = 4) -> DataFrame:
    """Mean final error of reshuffled training for each constant step size, and the slope of
    the error on the five largest ones. Runs start at the optimum and last until a start
    elsewhere would have faded too, which takes more epochs for smaller steps."""
    points = _points(spark, base_dir)
    beta, _ = logistic_optimum(spark, base_dir)
    n, _, _, hessian = fs.logistic_sums(points, beta, hessian=True)
    curvature = float(np.linalg.eigvalsh(hessian / n)[0]) + LAMBDA
    runs = []
    for step in steps:
        epochs = max(10, int(np.ceil(FADED / (step * curvature * n))))
        runs.append(_trained(spark, base_dir, "logistic", ["reshuffle"], [step], replicates, epochs, seed, 1, run_blocks,
                             last_only=True, start=beta).select(F.col("step").cast("double").alias("step_size"), "avg_params"))
    path = output_path(spark, "step_size_errors", fresh=True)
    (functools.reduce(DataFrame.unionByName, runs).withColumn("db", fs.squared_distance_db("avg_params", beta))
        .groupBy("step_size").agg(F.avg("db").alias("mean_db")).write.parquet(path))
    means = spark.read.parquet(path)
    fit = F.col("step_size") >= sorted(steps)[-5]
    slope = reports.slope_through_origin(means.where(fit), "step_size", "mean_db").select("slope")
    return means.join(F.broadcast(slope)).select(
        "step_size", "mean_db", F.pow(F.lit(10.0), F.col("mean_db") / 10).alias("mean_error"), fit.alias("in_fit"), "slope")


def reshuffle_suffix_averages(spark: SparkSession, base_dir: str, shares=(1.0, 0.5, 0.25, 0.1), epochs: int = 200,
                              seed: int = 1) -> DataFrame:
    """De-biased reshuffling on the sum of quadratics, averaged over the last share of epochs
    only, before and after the correction."""
    x_star, _ = quadratic_optimum(spark, base_dir)
    stored = output_path(spark, "reshuffle_run", fresh=True)
    _trained(spark, base_dir, "quadratic", ["debiased"], ["decay"], 1, epochs, seed, 1).write.parquet(stored)
    run = spark.read.parquet(stored)
    steps = [fs.step_size("decay", k) for k in range(1, epochs + 1)]
    correction = run.where(F.col("corrected").isNotNull()).select("run", F.zip_with(
        "corrected", "avg_params", lambda c, a: (c - a) / F.lit(float(np.mean(steps)))).alias("_unit"))
    parts = []
    for share in shares:
        n = round(share * epochs)
        mean_step = F.lit(float(np.mean(steps[epochs - n:])))
        parts.append(reports.suffix_average(run, "run", "epoch", "avg_params", share).join(correction, "run").select(
            F.lit(float(share)).alias("share"), F.lit(n).alias("n_epochs"), mean_step.alias("mean_step"),
            F.col("suffix_avg").alias("average_x"),
            F.zip_with("suffix_avg", "_unit", lambda a, u: a + mean_step * u).alias("corrected_x")))
    return functools.reduce(DataFrame.unionByName, parts).withColumns({
        "average_db": fs.squared_distance_db("average_x", x_star),
        "corrected_db": fs.squared_distance_db("corrected_x", x_star)})


# ---------------------------------------------------------------- DuckDB statements

# Objective and gradient at beta = 0.1 in every coordinate: lam |beta|^2 / 2 = 0.01 and
# lam beta = 0.02 per coordinate.
LOGISTIC_OBJECTIVE_VALUE_SQL = """
WITH z AS (
  SELECT label, x, list_sum(list_transform(x, lambda v: v * 0.1)) AS z FROM train_points
), g AS (
  SELECT i, avg(-label * x[i] / (1 + exp(label * z))) + 0.02 AS gi FROM z, range(1, 11) AS r(i) GROUP BY i
)
SELECT (SELECT avg(ln(1 + exp(-label * z))) FROM z) + 0.01 AS objective,
       (SELECT list(gi ORDER BY i) FROM g) AS gradient,
       (SELECT count(*) FROM z) AS n_rows"""

# At x = 1 in every coordinate: x'Ax is the sum of A's entries, and row i of 2Ax + q
# is twice the sum of A's row i plus q_i.
QUADRATIC_OBJECTIVE_VALUE_SQL = """
WITH g AS (
  SELECT i, sum(2 * list_sum(a[(i - 1) * 20 + 1:i * 20]) + q[i]) AS gi
  FROM quadratic_terms, range(1, 21) AS r(i) GROUP BY i
)
SELECT (SELECT sum(list_sum(a) + list_sum(q) + r) FROM quadratic_terms) AS objective,
       (SELECT list(gi ORDER BY i) FROM g) AS gradient,
       (SELECT count(*) FROM quadratic_terms) AS n_terms"""
