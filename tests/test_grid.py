import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tessellate.streaming import q_stream
from tests.oracle import assert_same


def _train_rows(base, cut=None):
    con = duckdb.connect()
    where = "" if cut is None else f" AND logged_at < TIMESTAMP '{cut}'"
    return con.execute(f"""
        WITH s AS (SELECT DISTINCT ON (episode_id, step) * FROM '{base}/grid_steps.parquet')
        SELECT s.agent_id, s.state, s.action, s.reward, s.next_state, s.done, n.action AS next_action
        FROM s LEFT JOIN s n ON n.episode_id = s.episode_id AND n.step = s.step + 1
        WHERE s.phase = 'train' {where}
        ORDER BY s.agent_id, s.logged_at, s.episode_id, s.step""").fetchall()


def _brute_force(rows, sarsa=False):
    """Row-by-row tabular updates, the textbook loop."""
    q = {}
    for agent, s, a, r, ns, done, na in rows:
        if done:
            target = r
        elif sarsa:
            if na is None:
                continue
            target = r + 0.9 * q.get((agent, ns, na), 0.0)
        else:
            target = r + 0.9 * max(q.get((agent, ns, k), 0.0) for k in range(4))
        q[(agent, s, a)] = q.get((agent, s, a), 0.0) + 0.1 * (target - q.get((agent, s, a), 0.0))
    return q


def _as_dict(df):
    return {(r.agent_id, r.state, r.action): r.q for r in df.collect()}


def _assert_tables(got, want):
    assert set(got) == set(want)
    bad = [k for k in want if abs(got[k] - want[k]) > 1e-9]
    assert not bad, bad[:5]


def test_chunked_replay_equals_single_pass(spark, odd):
    from tessellate.operators import tabular_rl as trl
    rows = trl.dedupe_steps(spark.read.parquet(f"{odd}/grid_steps.parquet")).where("phase = 'train'")
    out = trl.learn_in_chunks(rows, tempfile.mkdtemp(prefix="chunks-"), max_rows=500)
    _assert_tables(_as_dict(trl.q_values(out)), _brute_force(_train_rows(odd)))


def test_stream_in_slices_skips_late_rows_and_resumes(spark, odd):
    run = tempfile.mkdtemp(prefix="qstream-")
    steps = spark.read.parquet(f"{odd}/grid_steps.parquet")
    # land the log in four slices of file order
    ordered = steps.withColumn("_i", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_slice", F.ntile(4).over(Window.orderBy("_i")))
    for i in range(1, 5):
        ordered.where(F.col("_slice") == i).drop("_i", "_slice").coalesce(1).write.parquet(
            f"{run}/landing/slice={i}")
    state, ck = f"{run}/state", f"{run}/ck"
    q_stream.start_q_stream(q_stream.step_stream(spark, f"{run}/landing", 1), state, ck).awaitTermination()
    first = _as_dict(q_stream.latest_tables(spark, state).select("agent_id", "state", "action", "q"))
    # restart with nothing new: unchanged
    q_stream.start_q_stream(q_stream.step_stream(spark, f"{run}/landing", 1), state, ck).awaitTermination()
    again = _as_dict(q_stream.latest_tables(spark, state).select("agent_id", "state", "action", "q"))
    assert first == again
    # expected: per agent, rows applied in order within each slice, skipping rows at or
    # before the last applied position of earlier slices
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT agent_id, logged_at, episode_id, step, state, action, reward, next_state, done,
               CAST(regexp_extract(filename, 'slice=([0-9]+)', 1) AS INT) AS slice
        FROM read_parquet('{run}/landing/*/*.parquet', filename=true) WHERE phase = 'train'
        ORDER BY slice, agent_id, logged_at, episode_id, step""").fetchall()
    seen, pos, kept = set(), {}, []
    for agent, t, e, st, s, a, r, ns, d, sl in rows:
        if (e, st, sl) in seen:
            continue
        seen.add((e, st, sl))
        key = (t, e, st)
        if agent in pos and pos[agent][1] < sl and key <= pos[agent][0]:
            continue
        if agent in pos and pos[agent][1] == sl and key <= pos[agent][0]:
            continue
        pos[agent] = (key, sl)
        kept.append((agent, s, a, r, ns, d, None))
    _assert_tables(first, _brute_force(kept))


def _sweep_brute_force(rows, sweeps, sarsa=False):
    pairs = {}
    for agent, s, a, r, ns, done, na in rows:
        if sarsa and not done and na is None:
            continue
        pairs.setdefault((agent, s, a), []).append((r, ns, done, na))
    q = {}
    for _ in range(sweeps):
        new = dict(q)
        for (agent, s, a), lst in pairs.items():
            tot = 0.0
            for r, ns, done, na in lst:
                if done:
                    tot += r
                elif sarsa:
                    tot += r + 0.9 * q.get((agent, ns, na), 0.0)
                else:
                    tot += r + 0.9 * max(q.get((agent, ns, k), 0.0) for k in range(4))
            cur = q.get((agent, s, a), 0.0)
            new[(agent, s, a)] = cur + 0.1 * (tot / len(lst) - cur)
        q = new
    return q


def test_replay_applies_copies_of_a_row_once():
    from tessellate.operators import tabular_rl as trl
    row = {"agent_id": 1, "logged_at": pd.Timestamp("2021-03-03"), "episode_id": 5, "step": 0, "state": 3, "action": 2,
           "reward": 1.0, "next_state": 4, "done": True}
    table = trl.replay_agent(pd.DataFrame([row, row, row | {"step": 1}]), pd.DataFrame(), False, 0.1, 0.9, 4)
    assert table["q"].tolist() == pytest.approx([0.19]) and table["last_step"].tolist() == [1]


def test_tasks_of_a_long_log_take_a_bounded_share(spark, odd, monkeypatch):
    from tessellate.operators import tabular_rl as trl
    steps = spark.read.parquet(f"{odd}/grid_steps.parquet").where("phase = 'train'")
    n = steps.count()
    monkeypatch.setattr(trl, "ROWS_PER_TASK", n // 40)
    dealt = trl.dedupe_steps(steps)
    assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < n / 8
    out = trl.learn_in_chunks(dealt, tempfile.mkdtemp(prefix="chunks-"))
    _assert_tables(_as_dict(trl.q_values(out)), _brute_force(_train_rows(odd)))


def test_chunks_of_many_agents_stay_small(spark):
    from tessellate.operators import tabular_rl as trl
    rows = spark.range(6000).selectExpr("id % 500 AS agent_id", "timestamp_ntz'2021-03-01' + make_dt_interval(0, 0, int(id div 500)) AS logged_at")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # 12 minutes with one row of each agent; a chunk may take 200 rows a task
    assert len(trl.chunk_bounds(rows, 200)) == -(-12 // (200 * tasks // 500)) - 1 > 0


def test_a_long_log_is_replayed_batch_by_batch():
    from tessellate.operators import tabular_rl as trl
    rng = np.random.default_rng(5)
    log = pd.DataFrame({"agent_id": np.repeat([1, 2], 40), "logged_at": pd.Timestamp("2021-03-01") + pd.to_timedelta(np.tile(np.arange(40), 2), unit="s"),
                        "episode_id": 1, "step": np.tile(np.arange(40), 2), "state": rng.integers(0, 5, 80), "action": rng.integers(0, 4, 80),
                        "reward": -rng.random(80), "next_state": rng.integers(0, 5, 80), "done": rng.random(80) < 0.1, "next_action": None, "saved": False})
    # agent 1 resumes from one saved cell, whose position is that of its tenth step
    cell = log.iloc[[9]].assign(state=3, action=2, reward=-7.0, saved=True)
    rows, read = pd.concat([cell, log], ignore_index=True), []

    def batches():
        for at in range(0, len(rows), 7):
            read.append(at)
            yield rows.iloc[at:at + 7]

    tables = trl.replay_sorted(batches(), False, 0.1, 0.9, 4)
    first = next(tables)
    assert len(read) == 6  # the other agent's later rows are still to come
    saved = pd.DataFrame({"agent_id": [1], "state": [3], "action": [2], "q": [-7.0], "last_logged_at": cell["logged_at"].to_numpy(),
                          "last_episode_id": [1], "last_step": [9]})
    for got, agent, start in ((first, 1, saved), (next(tables), 2, pd.DataFrame())):
        pd.testing.assert_frame_equal(got, trl.replay_agent(log[log["agent_id"] == agent], start, False, 0.1, 0.9, 4), check_dtype=False)
    assert next(tables, None) is None


def test_a_stream_sorts_a_long_batch_in_parts():
    rng = np.random.default_rng(3)
    log = pd.DataFrame({"logged_at": pd.Timestamp("2021-03-01") + pd.to_timedelta(rng.integers(0, 200, 1000), unit="s"),
                        "episode_id": rng.integers(0, 50, 1000), "step": np.arange(1000)})
    parts = list(q_stream.in_logged_order((log.iloc[at:at + 30] for at in range(0, 1000, 30)), 100, 10))
    assert max(map(len, parts)) < 250
    for earlier, later in zip(parts, parts[1:]):
        assert earlier["logged_at"].max() < later["logged_at"].min()
    order = ["logged_at", "episode_id", "step"]
    pd.testing.assert_frame_equal(pd.concat(parts).sort_values(order, ignore_index=True), log.sort_values(order, ignore_index=True))
