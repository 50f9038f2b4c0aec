import duckdb
import numpy as np
import pytest

from tessellate.operators.grouped_logistic import fit_grouped_logistic
from tessellate.plans import pole
from tests.conftest import data_root


def gradient(x, y, w, lam=0.001):
    return x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y) + lam * w


def test_each_group_is_at_its_own_minimum(spark):
    rng = np.random.default_rng(4)
    rows, parts = [], {}
    # made-up groups: one large, one separable with long features, one single row, one of a single label
    for g, (n, scale) in enumerate([(3000, 1.0), (40, 50.0), (1, 1.0), (30, 1.0)]):
        x = np.column_stack([np.ones(n), scale * rng.normal(size=(n, 2))])
        y = {0: rng.random(n) < 0.3, 1: x[:, 1] > 0, 2: np.ones(n), 3: np.zeros(n)}[g].astype(int)
        parts[g] = x, y
        rows += [(g, *map(float, v), int(t)) for v, t in zip(x, y)]
    df = spark.createDataFrame(rows + [(None, 1.0, 1.0, 1.0, 1)], "g int, a double, b double, c double, y int")
    found = {r.g: np.array(r.weights) for r in fit_grouped_logistic(df, ["g"], ["a", "b", "c"], "y").collect()}
    assert found.keys() == parts.keys()
    for g, w in found.items():
        assert np.abs(gradient(*parts[g], w)).max() < 1e-10


def test_pole_weights_are_the_models_chances(spark):
    base = f"{data_root()}/sf0.1"
    got = pole.pole_importance_weights(spark, base).toPandas()
    steps = duckdb.connect().execute(f"""
        SELECT DISTINCT ON (episode_id, step) * FROM '{base}/pole_transitions.parquet'""").df()
    assert len(got) == (steps.phase == "train").sum() and not got.duplicated(["episode_id", "step"]).any()
    agent = steps[steps.phase == "eval"].agent_id.iloc[0]
    logit = {}
    for phase in ("train", "eval"):
        mine = steps[(steps.agent_id == agent) & (steps.phase == phase)]
        x, y, w = np.column_stack([np.ones(len(mine)), np.stack(mine.obs).astype(float)]), mine.action.to_numpy(), np.zeros(5)
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ w))
            w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + 0.001 * np.eye(5), gradient(x, y, w))
        logit[phase] = w
    mine = steps[(steps.agent_id == agent) & (steps.phase == "train")].merge(got, on=["episode_id", "step"])
    x, sign = np.column_stack([np.ones(len(mine)), np.stack(mine.obs).astype(float)]), 2 * mine.action_x - 1
    behaviour, target = (1 / (1 + np.exp(-sign * (x @ logit[p]))) for p in ("train", "eval"))
    assert mine.behaviour_probability.to_numpy() == pytest.approx(behaviour, abs=1e-8)
    assert mine.importance_weight.to_numpy() == pytest.approx(target / behaviour, rel=1e-7)
    without = got[~got.agent_id.isin(steps[steps.phase == "eval"].agent_id)]
    assert len(without) and without.importance_weight.isna().all()


def test_odd_steps_are_left_out(spark):
    rows = [(1, 0, 7, "train", [0.1, 0.2, 0.3, 0.4], 1), (1, 1, 7, "train", [0.1, None, 0.3, 0.4], 1), (1, 2, 7, "train", [0.1], 0),
            (1, 3, 7, "train", [float("nan"), 0.2, 0.3, 0.4], 0), (1, 4, 7, "train", None, 0), (1, 5, 7, "train", [0.0] * 4, 2),
            (1, 6, 7, None, [0.0] * 4, 1), (1, 7, None, "train", [0.0] * 4, 1)]
    df = spark.createDataFrame(rows, "episode_id long, step int, agent_id long, phase string, obs array<float>, action int")
    got = {r.step: r for r in pole.importance_weights(df).collect()}
    assert got.keys() == {0, 7}
    assert got[0].behaviour_probability > 0.5 and got[0].target_probability is None and got[7].behaviour_probability is None
    assert pole.importance_weights(df.where("false")).count() == 0
