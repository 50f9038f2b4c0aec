"""Ridge logistic regression for many groups at once.

All groups take their Newton steps together: a pass over the rows sums each group's loss,
gradient and Hessian, merged before the shuffle, so one group may hold any share of the rows.
Only these sums, a few numbers a group, reach the Python code that solves for the next step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.session import output_path

#: A Newton step this short is the last one: convergence is quadratic, so what remains is its square.
LAST_STEP = 1e-7


def _sums(rows: DataFrame, keys: list[str], features: list[str], label: str) -> DataFrame:
    """Per group, sums of loss, gradient and upper half of the Hessian at the group's ``trial`` weights."""
    score = sum((F.col(f) * F.col("trial")[i] for i, f in enumerate(features)), F.lit(0.0))
    rows = rows.withColumn("score", score).withColumn("p", 1 / (1 + F.exp(-F.col("score"))))
    loss = F.log1p(F.exp(-F.abs("score"))) + F.greatest("score", F.lit(0.0)) - F.col(label) * F.col("score")
    slope, bend = F.col("p") - F.col(label), F.col("p") * (1 - F.col("p"))
    halves = [(a, b) for i, a in enumerate(features) for b in features[i:]]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.array(
        F.sum(loss), *[F.sum(slope * F.col(f)) for f in features],
        *[F.sum(bend * F.col(a) * F.col(b)) for a, b in halves]).alias("sums"))


def _step(lam: float, d: int):
    """Function that accepts or halves each group's last step and finds the next one."""
    upper = np.triu_indices(d)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for state in batches:
            for at in np.flatnonzero(~state.settled.to_numpy(dtype=bool)):
                group = state.loc[at]
                w, trial = np.array(group.weights), np.array(group.trial)
                mean = np.array(group.sums) / group.n
                value = mean[0] + lam / 2 * trial @ trial
                if value > group.value + 1e-12 * (1 + abs(value)):
                    state.at[at, "trial"] = (w + trial) / 2
                    continue
                hessian = np.zeros((d, d))
                hessian[upper] = mean[1 + d:]
                hessian = np.triu(hessian) + np.triu(hessian, 1).T + lam * np.eye(d)
                following = trial - np.linalg.solve(hessian, mean[1:1 + d] + lam * trial)
                last = np.abs(following - trial).max() <= LAST_STEP * (1 + np.abs(trial).max())
                state.at[at, "weights"] = following if last else trial
                state.at[at, "trial"], state.at[at, "value"], state.at[at, "settled"] = following, value, last
            yield state.drop(columns=["n", "sums"])

    return run


def fit_grouped_logistic(rows: DataFrame, keys: Sequence[str], features: Sequence[str], label: str,
                         lam: float = 0.001, max_passes: int = 60) -> DataFrame:
    """``keys`` and ``weights`` (one per feature) that minimise, for each group, the mean logistic
    loss of the 0/1 ``label`` plus ``lam / 2`` times the squared length of the weights.

    Rows with a NULL key have no model; features and label must be filled. Rows and weights are
    stored between passes, so Spark knows their sizes when it chooses the join.
    """
    keys, features = list(keys), list(features)
    spark, run = rows.sparkSession, output_path(rows.sparkSession, "grouped_logistic", fresh=True)
    rows.dropna(subset=keys).select(*keys, *features, label).write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    zeros = F.array(*[F.lit(0.0)] * len(features))
    state = rows.select(*keys).distinct().withColumns(
        {"weights": zeros, "trial": zeros, "value": F.lit(float("inf")), "settled": F.lit(False)})
    schema = state.schema
    state.write.parquet(f"{run}/weights-0")
    for n in range(max_passes):
        state = spark.read.parquet(f"{run}/weights-{n}")
        still = state.where("NOT settled")
        if still.isEmpty():
            return state.select(*keys, "weights")
        sums = _sums(rows.join(still.select(*keys, "trial"), keys), keys, features, label)
        (state.join(sums, keys, "left").mapInPandas(_step(lam, len(features)), schema)
         .write.parquet(f"{run}/weights-{n + 1}"))
    raise RuntimeError(f"the weights of some groups did not settle in {max_passes} passes")
