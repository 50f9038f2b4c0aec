"""Offline tabular reinforcement learning over logged agent steps.

Step logs hold one row per (episode_id, step) up to exact copies. Learners replay an
agent's training rows in logged order (logged_at, episode_id, step):

* ``learn_tables`` applies one-row-at-a-time Q-learning or SARSA updates per agent.
  The order is inherently sequential within an agent, so each agent's rows pass through
  one task in sorted batches, after the agent's saved table (Q values plus the position of
  the last applied row). Rows at or before the saved position are
  skipped, which makes resumption and streaming replays exact. ``learn_in_chunks``
  splits a long log into time chunks so that no task sorts more than a bounded
  number of rows of one agent.
* ``sweep_tables`` runs synchronous batch sweeps. Spark first reduces the log to a
  model of counts per (state, action, next state), whose size is bounded by the
  state space, so the per-agent sweeps never see raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessellate.functions import seeded_bucket, seeded_uniform
from tessellate.operators.relational import spread_groups

ORDER = ["logged_at", "episode_id", "step"]
ALPHA = 0.1
GAMMA = 0.9
N_ACTIONS = 4

TABLE_SCHEMA = ("agent_id bigint, state int, action int, q double, "
                "last_logged_at timestamp_ntz, last_episode_id bigint, last_step int")


#: Rows of a log that one task takes when the whole log is shuffled.
ROWS_PER_TASK = 1_000_000


def log_parts(df: DataFrame) -> int:
    """Tasks for a shuffle of a whole log: the session's number, or more for a long log, so
    that a task's share does not grow with it."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_TASK))


def dedupe_steps(df: DataFrame) -> DataFrame:
    """One row per (episode_id, step); copies are merged by a hash aggregate. A long log is
    dealt by episode first, which later steps by episode make use of."""
    parts = log_parts(df)
    if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        df = df.repartition(parts, "episode_id")
    return df.dropDuplicates(["episode_id", "step"])


def with_next_action(steps: DataFrame) -> DataFrame:
    """Adds ``next_action``: the action of the same episode's step + 1, else NULL.
    The window is partitioned by episode, so its size is an episode's length."""
    w = Window.partitionBy("episode_id").orderBy("step")
    nxt_step, nxt_action = F.lead("step").over(w), F.lead("action").over(w)
    return steps.withColumn("next_action", F.when(nxt_step == F.col("step") + 1, nxt_action))


# ---------------------------------------------------------------- episodes

def episode_returns(steps: DataFrame, end_flag: str, end_alias: str) -> DataFrame:
    """Per episode: agent, phase, undiscounted return, length, whether any row ended
    it, and the earliest logged time."""
    return (steps.groupBy("episode_id")
            .agg(F.min("agent_id").alias("agent_id"), F.min("phase").alias("phase"),
                 F.sum(F.col("reward").cast("double")).alias("total_reward"),
                 F.count(F.lit(1)).alias("n_steps"), F.max(end_flag).alias(end_alias),
                 F.min("logged_at").alias("first_logged_at")))


def count_before(df: DataFrame, key: str, order: list[str], flag: str, bucket: str, alias: str) -> DataFrame:
    """Number of rows of the same ``key`` with ``flag`` true strictly before each row
    in ``order``, computed in two levels so no window spans a whole key: flagged
    counts per (key, bucket) with a prefix sum over buckets, plus a running count
    inside each (key, bucket). ``bucket`` must not decrease along ``order``."""
    flagged = F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0))
    per_bucket = df.groupBy(key, bucket).agg(F.sum(flagged).alias("_n"))
    wb = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.withColumn("_before_bucket", F.coalesce(F.sum("_n").over(wb), F.lit(0))).drop("_n")
    wi = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.withColumn("_inside", F.coalesce(F.sum(flagged).over(wi), F.lit(0)))
    return (inner.join(prefix, [key, bucket])
                 .withColumn(alias, F.col("_before_bucket") + F.col("_inside"))
                 .drop("_before_bucket", "_inside"))


def evaluation_curve(returns: DataFrame, every: int = 50) -> DataFrame:
    """Mean return of 'eval' episodes grouped by (training episodes before them)
    div ``every``, per agent; episodes ordered by earliest log time then id."""
    eps = returns.withColumns({"_is_train": F.col("phase") == F.lit("train"),
                               "_minute": F.date_trunc("minute", "first_logged_at")})
    counted = count_before(eps, "agent_id", ["first_logged_at", "episode_id"], "_is_train", "_minute",
                           "_train_before")
    evals = counted.where(F.col("phase") == F.lit("eval"))
    return (evals.groupBy("agent_id", F.floor(F.col("_train_before") / F.lit(every)).cast("bigint")
                          .alias("checkpoint"))
            .agg(F.count(F.lit(1)).alias("n_eval_episodes"), F.avg("total_reward").alias("mean_return")))


# ---------------------------------------------------------------- one-row replay

#: Rows turned into Python values at once; they take several times the memory of the columns.
SLICE_ROWS = 65_536


def _row_values(rows: pd.DataFrame, cols: list[str], order: np.ndarray):
    """The rows as tuples of Python values, in the given order, a slice at a time."""
    for at in range(0, len(order), SLICE_ROWS):
        part = order[at:at + SLICE_ROWS]
        yield from zip(*(rows[c].iloc[part].tolist() for c in cols))


def replay_agent(rows: pd.DataFrame, saved: pd.DataFrame, sarsa: bool, alpha: float, gamma: float,
                 n_actions: int) -> pd.DataFrame:
    """Apply one agent's rows, in logged order, to its saved table. Rows at or before
    the saved position are skipped, and so are copies of a row. Returns the table of every pair updated so far
    with the new position."""
    table: dict[int, list[float]] = {}
    touched: set[tuple[int, int]] = set()
    agent = None
    position = None
    if len(saved):
        agent = int(saved["agent_id"].iloc[0])
        first = saved.iloc[0]
        if pd.notna(first["last_logged_at"]):
            position = (pd.Timestamp(first["last_logged_at"]), int(first["last_episode_id"]),
                        int(first["last_step"]))
        for s, a, q in zip(saved["state"], saved["action"], saved["q"]):
            if pd.isna(s):
                continue
            table.setdefault(int(s), [0.0] * n_actions)[int(a)] = float(q)
            touched.add((int(s), int(a)))
    if len(rows):
        agent = int(rows["agent_id"].iloc[0])
        cols = [*ORDER, "state", "action", "reward", "next_state", "done"] + ["next_action"] * sarsa
        order = np.lexsort([rows[c].to_numpy() for c in reversed(ORDER)])
        applied = None
        for t, e, st, s, a, r, ns, d, *na in _row_values(rows, cols, order):
            if position is not None and (t, e, st) <= position:
                continue
            applied = position = (t, e, st)
            if d:
                target = r
            else:
                nrow = table.get(ns)
                if sarsa:
                    if na[0] is None or na[0] != na[0]:
                        continue
                    v = nrow[int(na[0])] if nrow else 0.0
                else:
                    v = max(nrow) if nrow else 0.0
                target = r + gamma * v
            qrow = table.get(s)
            if qrow is None:
                qrow = table[s] = [0.0] * n_actions
            qrow[a] += alpha * (target - qrow[a])
            touched.add((s, a))
        if applied is not None:
            position = (pd.Timestamp(applied[0]), int(applied[1]), int(applied[2]))
    if agent is None or not touched:
        return pd.DataFrame(columns=["agent_id", "state", "action", "q", "last_logged_at",
                                     "last_episode_id", "last_step"])
    pairs = sorted(touched)
    return pd.DataFrame({
        "agent_id": agent,
        "state": [s for s, _ in pairs], "action": [a for _, a in pairs],
        "q": [table[s][a] for s, a in pairs],
        "last_logged_at": position[0] if position else pd.NaT,
        "last_episode_id": position[1] if position else None,
        "last_step": position[2] if position else None,
    })


def empty_tables(spark) -> DataFrame:
    return spark.createDataFrame([], TABLE_SCHEMA)


def replay_sorted(batches: Iterator[pd.DataFrame], sarsa: bool, alpha: float, gamma: float, n_actions: int) -> Iterator[pd.DataFrame]:
    """Tables of the agents whose rows pass by in logged order, each agent's ``saved`` cells
    first. Only the current batch and the current agent's table are held."""
    agent, table = None, pd.DataFrame()
    for batch in batches:
        for key, part in batch.groupby("agent_id", sort=False):
            if key != agent:
                if len(table):
                    yield table
                agent, table = key, pd.DataFrame()
            cells = part[part["saved"]]
            if len(cells):
                cells = cells.rename(columns={"reward": "q", **{c: f"last_{c}" for c in ORDER}})
                table = pd.concat([table, cells[["agent_id", "state", "action", "q", *(f"last_{c}" for c in ORDER)]]])
            table = replay_agent(part[~part["saved"]], table, sarsa, alpha, gamma, n_actions)
    if len(table):
        yield table


def learn_tables(rows: DataFrame, saved: DataFrame | None = None, sarsa: bool = False,
                 alpha: float = ALPHA, gamma: float = GAMMA, n_actions: int = N_ACTIONS) -> DataFrame:
    """Per-agent tables after applying ``rows`` (deduplicated training rows, with
    ``next_action`` for SARSA) on top of ``saved`` tables. Agents without new rows
    keep their saved table. Spark sorts the rows, so that a long log passes by in batches."""
    saved = saved if saved is not None else empty_tables(rows.sparkSession)
    steps = rows.select("agent_id", F.col("logged_at").cast("timestamp_ntz").alias("logged_at"), "episode_id", "step", "state", "action",
                        F.col("reward").cast("double").alias("reward"), "next_state", "done",
                        (F.col("next_action") if sarsa else F.lit(None)).cast("int").alias("next_action"), F.lit(False).alias("saved"))
    cells = saved.select("agent_id", *[F.col(f"last_{c}").alias(c) for c in ORDER], "state", "action", F.col("q").alias("reward"),
                         F.lit(0).alias("next_state"), F.lit(False).alias("done"), F.lit(None).cast("int").alias("next_action"), F.lit(True).alias("saved"))

    def run(batches):
        return replay_sorted(batches, sarsa, alpha, gamma, n_actions)

    return (steps.unionByName(cells).repartition("agent_id").sortWithinPartitions("agent_id", F.desc("saved"), *ORDER)
            .mapInPandas(run, TABLE_SCHEMA))


def chunk_bounds(rows: DataFrame, max_rows: int, unit: str = "minute") -> list[dt.datetime]:
    """Cut times splitting the log into time chunks in which no agent has more than
    about ``max_rows`` rows, and the tasks of a shuffle by agent no more on average (a single
    ``unit`` above the limit stays one chunk). Only per-unit totals reach the driver: one row
    per minute of the log."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_unit = (rows.groupBy(F.date_trunc(unit, "logged_at").alias("_u"), "agent_id").count()
                    .groupBy("_u").agg(F.max("count").alias("_most"), F.sum("count").alias("_all")).orderBy("_u").collect())
    cuts, most, total = [], 0, 0
    for r in per_unit:
        if total and max(most + r["_most"], (total + r["_all"]) / tasks) > max_rows:
            cuts.append(r["_u"])
            most = total = 0
        most += r["_most"]
        total += r["_all"]
    return cuts


def learn_in_chunks(rows: DataFrame, work_dir: str, saved: DataFrame | None = None, sarsa: bool = False,
                    max_rows: int = ROWS_PER_TASK, alpha: float = ALPHA, gamma: float = GAMMA,
                    n_actions: int = N_ACTIONS) -> DataFrame:
    """``learn_tables`` over consecutive time chunks, each chunk starting from the
    tables written by the previous one, so lineage and task memory stay bounded. The rows
    are written once, in time order and by day, so that a chunk reads only its own days.
    Returns the final tables read back from ``work_dir``."""
    spark = rows.sparkSession
    cols = ["agent_id", *ORDER, "state", "action", "reward", "next_state", "done"] + ["next_action"] * sarsa
    steps = rows.select(*cols, F.to_date("logged_at").alias("day"))
    steps.repartitionByRange(log_parts(steps), "logged_at").write.partitionBy("day").parquet(f"{work_dir}/steps")
    rows = spark.read.schema(steps.schema).parquet(f"{work_dir}/steps")
    cuts = chunk_bounds(rows, max_rows)
    edges = [None] + cuts + [None]
    current = saved
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        part = rows
        if lo is not None:
            part = part.where((F.col("logged_at") >= F.lit(lo)) & (F.col("day") >= F.lit(lo.date())))
        if hi is not None:
            part = part.where((F.col("logged_at") < F.lit(hi)) & (F.col("day") <= F.lit(hi.date())))
        path = f"{work_dir}/chunk={i:05d}"
        learn_tables(part, current, sarsa, alpha, gamma, n_actions).write.mode("overwrite").parquet(path)
        current = spark.read.schema(TABLE_SCHEMA).parquet(path)
    return current


def q_values(tables: DataFrame) -> DataFrame:
    return tables.select("agent_id", "state", "action", "q")


# ---------------------------------------------------------------- batch sweeps

MODEL_SCHEMA = "agent_id bigint, state int, action int, n bigint, sum_reward double, next_state int, next_action int, w bigint"


def transition_model(rows: DataFrame, sarsa: bool = False) -> DataFrame:
    """Log reduced to counts: per (agent, state, action) the row count and reward
    sum, and per not-done next state (and next action for SARSA) the row count."""
    keys = ["agent_id", "state", "action"]
    per_pair = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(F.col("reward").cast("double")).alias("sum_reward"))
    nxt = ["next_state", "next_action"] if sarsa else ["next_state"]
    edges = rows.where(~F.col("done")).groupBy(*keys, *nxt).agg(F.count(F.lit(1)).alias("w"))
    if not sarsa:
        edges = edges.withColumn("next_action", F.lit(None).cast("int"))
    return (per_pair.join(edges, keys, "left")
                    .select("agent_id", "state", "action", "n", "sum_reward", "next_state", "next_action", "w"))


def sweep_agent(model: pd.DataFrame, sweeps: int, sarsa: bool, alpha: float, gamma: float,
                n_actions: int) -> pd.DataFrame:
    """Synchronous sweeps on one agent's count model."""
    pairs = model.drop_duplicates(["state", "action"])[["state", "action", "n", "sum_reward"]]
    states = pd.concat([model["state"], model["next_state"].dropna()]).astype(int)
    n_states = int(states.max()) + 1
    ps = pairs["state"].to_numpy(int)
    pa = pairs["action"].to_numpy(int)
    mean_r = pairs["sum_reward"].to_numpy(float) / pairs["n"].to_numpy(float)
    pair_index = {(s, a): i for i, (s, a) in enumerate(zip(ps, pa))}
    e = model.dropna(subset=["next_state"])
    ei = np.array([pair_index[(s, a)] for s, a in zip(e["state"].astype(int), e["action"].astype(int))], dtype=int)
    n_of_pair = pairs["n"].to_numpy(float)
    ew = e["w"].to_numpy(float) / n_of_pair[ei] if len(ei) else np.zeros(0)
    ens = e["next_state"].to_numpy(int) if len(ei) else np.zeros(0, int)
    ena = e["next_action"].to_numpy(int) if (sarsa and len(ei)) else None
    q = np.zeros((n_states, n_actions))
    for _ in range(sweeps):
        nxt = q[ens, ena] if sarsa else q[ens].max(axis=1)
        target = mean_r + gamma * np.bincount(ei, weights=ew * nxt, minlength=len(ps))
        q_pairs = q[ps, pa]
        q[ps, pa] = q_pairs + alpha * (target - q_pairs)
    return pd.DataFrame({"agent_id": model["agent_id"].iloc[0], "state": ps, "action": pa, "q": q[ps, pa]})


def sweep_tables(rows: DataFrame, sweeps: int = 50, sarsa: bool = False, alpha: float = ALPHA,
                 gamma: float = GAMMA, n_actions: int = N_ACTIONS) -> DataFrame:
    """Q after ``sweeps`` synchronous sweeps, per agent and pair with rows."""
    model = transition_model(rows, sarsa)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        return sweep_agent(pdf, sweeps, sarsa, alpha, gamma, n_actions)

    n_agents = model.select("agent_id").distinct().count()
    return (spread_groups(model, ["agent_id"], n_agents).groupBy("agent_id")
            .applyInPandas(fn, "agent_id bigint, state int, action int, q double"))


# ---------------------------------------------------------------- policies

def _action_values(q: DataFrame, n_actions: int) -> DataFrame:
    """One row per (agent, state) with an array of the action values, absent = 0."""
    vals = [F.coalesce(F.max(F.when(F.col("action") == F.lit(k), F.col("q"))), F.lit(0.0))
            for k in range(n_actions)]
    return q.groupBy("agent_id", "state").agg(F.array(*vals).alias("_q"))


def greedy_policy(q: DataFrame, agents: DataFrame, n_states: int, n_actions: int = N_ACTIONS,
                  seed: int = 7) -> DataFrame:
    """Per agent and state 0..n_states-1: the largest action value, how many actions
    reach it and one of them picked at random (seeded by agent and state)."""
    grid = agents.select("agent_id", F.explode(F.sequence(F.lit(0), F.lit(n_states - 1))).alias("state"))
    vals = grid.join(_action_values(q, n_actions), ["agent_id", "state"], "left")
    qarr = F.coalesce(F.col("_q"), F.array_repeat(F.lit(0.0), n_actions))
    vals = vals.withColumn("_q", qarr).withColumn("q_max", F.array_max("_q"))
    tied = F.filter(F.sequence(F.lit(0), F.lit(n_actions - 1)), lambda k: F.col("_q")[k] == F.col("q_max"))
    vals = vals.withColumn("_tied", tied).withColumn("n_tied", F.size("_tied"))
    pick = F.floor(seeded_uniform(seed, "greedy-tie", "agent_id", "state") * F.col("n_tied")).cast("int")
    return vals.select("agent_id", "state", F.element_at("_tied", pick + 1).alias("action"),
                       "q_max", "n_tied")


def epsilon_greedy(states: DataFrame, policy: DataFrame, epsilon: float, n_actions: int = N_ACTIONS,
                   seed: int = 11, decrement: float = 0.0, floor: float = 0.0) -> DataFrame:
    """Behaviour action per logged row: with probability epsilon a uniform random
    action, else the greedy action of the agent's policy for the row's state. Draws
    are seeded by (episode_id, step), so reruns agree.

    With ``decrement`` the rate falls after each of the agent's decisions, in logged
    order (logged_at, episode_id, step): epsilon_t = max(floor, epsilon - t x
    decrement) for the t-th decision from 0. The decision index is a two-level
    running count (per agent and minute), so no window spans a whole agent."""
    joined = states.join(policy.select("agent_id", "state", F.col("action").alias("greedy_action")),
                         ["agent_id", "state"], "left")
    if decrement:
        bucketed = joined.withColumns({"_one": F.lit(True), "_minute": F.date_trunc("minute", "logged_at")})
        indexed = count_before(bucketed, "agent_id", ORDER, "_one", "_minute", "decision").drop("_one", "_minute")
        rate = F.greatest(F.lit(float(floor)), F.lit(float(epsilon)) - F.col("decision") * F.lit(float(decrement)))
    else:
        indexed = joined.withColumn("decision", F.lit(None).cast("bigint"))
        rate = F.lit(float(epsilon))
    explore = seeded_uniform(seed, "explore", "episode_id", "step") < rate
    rand_action = seeded_bucket(seed, "random-action", n_actions, "episode_id", "step")
    greedy = F.coalesce(F.col("greedy_action"), F.lit(0))
    return indexed.withColumns({"epsilon": rate, "explored": explore,
                                "behaviour_action": F.when(explore, rand_action).otherwise(greedy)})


# ---------------------------------------------------------------- policy values

def outcome_model(outcomes: DataFrame, n_states: int, n_actions: int = N_ACTIONS):
    """Mean reward, chance of each next state (a finished episode has none) and whether it
    was logged, per (state, action), from outcome counts: one row per state, action, next
    state and end, so the state space bounds what is collected."""
    reward = np.zeros((n_states, n_actions))
    follow = np.zeros((n_states, n_actions, n_states))
    n = np.zeros((n_states, n_actions))
    for r in outcomes.collect():
        n[r.state, r.action] += r.n
        reward[r.state, r.action] += r.reward
        if not r.done:
            follow[r.state, r.action, r.next_state] += r.n
    seen = np.maximum(n, 1)
    return reward / seen, follow / seen[..., None], n > 0


def _policy_value(policy: np.ndarray, reward: np.ndarray, follow: np.ndarray, gamma: float) -> np.ndarray:
    """Value per state of a policy given as action chances per state."""
    chances = np.einsum("sa,sat->st", policy, follow)
    return np.linalg.solve(np.eye(len(policy)) - gamma * chances, (policy * reward).sum(axis=1))


def best_values(reward, follow, logged, gamma: float = GAMMA) -> np.ndarray:
    """Value per state of the best policy among logged pairs, by policy iteration; a state
    without any is worth 0."""
    policy = np.zeros(reward.shape)
    has_any = logged.any(axis=1)
    while True:
        value = _policy_value(policy, reward, follow, gamma)
        worth = np.where(logged, reward + gamma * follow @ value, -np.inf)
        current = np.where(policy.any(axis=1), np.where(policy > 0, worth, -np.inf).max(axis=1), -np.inf)
        better = has_any & (worth.max(axis=1) > current + 1e-10)
        if not better.any():
            return value
        policy[better] = np.eye(reward.shape[1])[worth.argmax(axis=1)[better]]


def policy_values(q: DataFrame, agents: DataFrame, reward, follow, logged, gamma: float = GAMMA,
                  tie: float = 1e-9) -> DataFrame:
    """Value of each agent's greedy policy in every state; actions within ``tie`` of the
    best are equally likely, and an agent without a table picks any. One small linear
    system per agent, solved where its table lies."""
    n_states, n_actions = reward.shape
    best = best_values(reward, follow, logged, gamma)
    cells = q.groupBy("agent_id").agg(F.collect_list(F.struct("state", "action", "q")).alias("cells"))

    def solve(batches):
        for pdf in batches:
            for agent, mine in zip(pdf["agent_id"], pdf["cells"]):
                table = np.zeros((n_states, n_actions))
                for cell in mine if mine is not None else ():
                    table[cell["state"], cell["action"]] = cell["q"]
                greedy = table >= table.max(axis=1, keepdims=True) - tie
                value = _policy_value(greedy / greedy.sum(axis=1, keepdims=True), reward, follow, gamma)
                yield pd.DataFrame({"agent_id": agent, "state": np.arange(n_states, dtype=np.int32),
                                    "value": value, "best_value": best})

    return agents.join(cells, "agent_id", "left").mapInPandas(
        solve, "agent_id bigint, state int, value double, best_value double")
