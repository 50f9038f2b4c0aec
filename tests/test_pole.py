import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tessellate.operators import q_network as qn
from tessellate.plans import pole
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["pole_episode_returns", "pole_evaluation_curve"])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_pole_reports_match_sql(spark, name, which, request):
    base = request.getfixturevalue(which)
    assert_same(getattr(pole, name)(spark, base), base, getattr(pole, name.upper() + "_SQL"))


def test_replay_batches_draw_from_newest_memory(spark, sf01):
    got = pole.replay_batches(spark, sf01, n_batches=4).toPandas()
    con = duckdb.connect()
    mem = con.execute(f"""
        WITH s AS (SELECT DISTINCT ON (episode_id, step) * FROM '{sf01}/pole_transitions.parquet'
                   WHERE phase = 'train'),
        r AS (SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY logged_at DESC, episode_id DESC,
                                           step DESC) AS rk FROM s)
        SELECT agent_id, episode_id, step, count(*) OVER (PARTITION BY agent_id) AS n FROM r WHERE rk <= 20000
    """).df()
    eligible = set(mem.loc[mem.n > 200, "agent_id"])
    assert set(got.agent_id) == eligible
    sizes = got.groupby(["agent_id", "batch"]).size()
    assert (sizes == 32).all() and len(sizes) == 4 * len(eligible)
    assert not got.duplicated(["agent_id", "batch", "episode_id", "step"]).any()
    members = set(map(tuple, mem[["agent_id", "episode_id", "step"]].to_numpy().tolist()))
    assert all(tuple(x) in members for x in got[["agent_id", "episode_id", "step"]].to_numpy().tolist())


def test_memory_keeps_newest_rows_per_agent(spark):
    rows = [(1, 1, i, f"2021-03-01 00:00:{i:02d}") for i in range(10)] + [(2, 2, 0, "2021-03-01 00:00:00")]
    df = spark.createDataFrame(rows, "agent_id long, episode_id long, step int, ts string").withColumn(
        "logged_at", F.to_timestamp("ts"))
    got = qn.replay_memory(df, capacity=3).collect()
    assert sorted((r.agent_id, r.step) for r in got) == [(1, 7), (1, 8), (1, 9), (2, 0)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = qn.init_network(4, 2, rng)
    obs = rng.normal(size=(6, 4))
    action = rng.integers(0, 2, size=6)
    y = rng.normal(size=6)
    _, grads = qn.loss_and_grads(net, obs, action, y)
    for k in ("w1", "b2", "w3"):
        idx = (0,) * net[k].ndim
        bumped = {kk: v.copy() for kk, v in net.items()}
        bumped[k][idx] += 1e-6
        lp, _ = qn.loss_and_grads(bumped, obs, action, y)
        bumped[k][idx] -= 2e-6
        lm, _ = qn.loss_and_grads(bumped, obs, action, y)
        assert (lp - lm) / 2e-6 == pytest.approx(grads[k][idx], rel=1e-4, abs=1e-8)


def test_training_lowers_td_error(spark, sf01):
    report = pole.pole_dqn_training(spark, sf01, n_updates=300).collect()
    assert report and sum(r.loss_end < r.loss_start for r in report) > 0.9 * len(report)


@pytest.mark.parametrize("which", ["sf001", "sf01"])
def test_every_transition_is_scored(spark, which, request):
    base = request.getfixturevalue(which)
    n_rows = duckdb.connect().execute(
        f"SELECT count(*) FROM (SELECT DISTINCT episode_id, step FROM '{base}/pole_transitions.parquet')").fetchone()[0]
    assert pole.q_network_values(spark, base, n_updates=20).count() == n_rows
    td = pole.pole_td_targets(spark, base, n_updates=20)
    bad = td.where(F.abs(F.col("squared_error") - F.col("td_error") * F.col("td_error")) > 1e-9).count()
    assert td.count() == n_rows and bad == 0


def test_groups_do_not_change_values_and_strangers_get_the_shared_network(spark, sf01):
    nets = spark.read.parquet(pole.train_and_save(spark, sf01, n_updates=20))
    rows = spark.read.parquet(f"{sf01}/pole_transitions.parquet").dropDuplicates(["episode_id", "step"]) \
        .select("agent_id", "episode_id", "step", "obs")
    stranger = rows.limit(5).withColumn("agent_id", F.lit(987654321).cast("bigint"))
    rows = rows.unionByName(stranger)
    schema = "agent_id bigint, episode_id bigint, step int, q_values array<double>, greedy_action int"
    one = qn.apply_networks(rows, nets, qn.q_values_rows, schema).toPandas()
    split = qn.apply_networks(rows, nets, qn.q_values_rows, schema, group_rows=50).toPandas()
    both = one.merge(split, on=["agent_id", "episode_id", "step"])
    assert len(both) == len(one) == len(split) and (one.agent_id == 987654321).sum() == 5
    assert all(np.allclose(a, b, rtol=1e-12, atol=1e-12) for a, b in zip(both.q_values_x, both.q_values_y))


def test_memory_cut_spans_hours(spark):
    # made-up log: one agent, 50 rows over five hours, capacity 12
    rows = [(7, i // 10, i % 10, f"2021-03-01 {i // 10:02d}:{i % 10:02d}:00") for i in range(50)]
    df = spark.createDataFrame(rows, "agent_id long, episode_id long, step int, ts string").withColumn(
        "logged_at", F.to_timestamp("ts"))
    got = sorted((r.episode_id, r.step) for r in qn.replay_memory(df, capacity=12).collect())
    assert got == sorted((i // 10, i % 10) for i in range(38, 50))
