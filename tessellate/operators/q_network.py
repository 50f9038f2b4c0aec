"""Deep Q-networks over logged transitions: a small ReLU network in numpy, trained
per agent on the agent's replay memory and applied to logged observations.

Network: observation -> 128 -> 128 -> one value per action, ReLU between layers,
linear head. Training draws uniform batches without replacement from the memory,
minimises the mean squared temporal-difference error with Adam, and copies the
online weights to the target network every ``sync_every`` updates starting at
update 0. Targets do not pass gradients to the target network.

Spark does the selection of each agent's memory (a per-agent top-k that is reduced
before the shuffle), so a training group never exceeds the memory capacity.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessellate.functions import seeded_uniform
from tessellate.operators.relational import spread_groups

HIDDEN = (128, 128)
LAYERS = ("w1", "b1", "w2", "b2", "w3", "b3")
GAMMA = 0.99
LEARNING_RATE = 1e-3
SYNC_EVERY = 200
BATCH = 32
CAPACITY = 20000
WARMUP = 200
#: Stands for all agents together: its network serves agents that have no training rows.
EVERY_AGENT = -1

WEIGHT_SCHEMA = ", ".join(f"{k} array<double>" for k in LAYERS)
NETWORK_SCHEMA = ("agent_id bigint, n_inputs int, n_actions int, n_memory bigint, n_updates int, "
                  "loss_start double, loss_end double, "
                  + WEIGHT_SCHEMA + ", "
                  + ", ".join(f"target_{k} array<double>" for k in LAYERS))


# ---------------------------------------------------------------- replay memory

def replay_memory(transitions: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Each agent's newest ``capacity`` rows by (logged_at, episode_id, step).

    A rank window over a whole agent would put all of its rows in one sorted task,
    so the cut is found in two levels: rows are counted per (agent, minute), a
    running count from the newest minute gives each agent's oldest minute still
    needed, and only rows from that minute on are ranked. The ranked rows number at
    most the capacity plus one minute of the agent's log."""
    minute = F.date_trunc("minute", "logged_at")
    per_minute = transitions.groupBy("agent_id", minute.alias("_m")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("agent_id").orderBy(F.col("_m").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cuts = (per_minute.withColumn("_cum", F.sum("_n").over(running)).where(F.col("_cum") >= capacity)
                    .groupBy("agent_id").agg(F.max("_m").alias("_cut")))
    recent = (transitions.join(cuts, "agent_id", "left")
                         .where(F.col("_cut").isNull() | (minute >= F.col("_cut"))).drop("_cut"))
    w = Window.partitionBy("agent_id").orderBy(F.col("logged_at").desc(), F.col("episode_id").desc(),
                                               F.col("step").desc())
    return recent.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= capacity).drop("_rank")


def sample_batches(memory: DataFrame, n_batches: int, batch: int = BATCH, warmup: int = WARMUP,
                   seed: int = 3) -> DataFrame:
    """For batch 1..n_batches, ``batch`` distinct memory rows per agent drawn
    uniformly (the smallest seeded hash keys), for agents with more than ``warmup``
    rows in memory."""
    sizes = memory.groupBy("agent_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > warmup)
    eligible = memory.join(sizes.select("agent_id"), "agent_id", "left_semi")
    expanded = eligible.select("agent_id", "episode_id", "step",
                               F.explode(F.sequence(F.lit(1), F.lit(n_batches))).alias("batch"))
    key = seeded_uniform(seed, "replay", "agent_id", "batch", "episode_id", "step")
    w = Window.partitionBy("agent_id", "batch").orderBy(key, "episode_id", "step")
    return (expanded.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= batch)
                    .select("agent_id", "batch", "episode_id", "step"))


# ---------------------------------------------------------------- numpy network

def init_network(n_inputs: int, n_actions: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    sizes = (n_inputs,) + HIDDEN + (n_actions,)
    net = {}
    for i in range(3):
        fan_in, fan_out = sizes[i], sizes[i + 1]
        limit = np.sqrt(6.0 / (fan_in + fan_out))
        net[f"w{i + 1}"] = rng.uniform(-limit, limit, size=(fan_in, fan_out))
        net[f"b{i + 1}"] = np.zeros(fan_out)
    return net


def forward(net: dict[str, np.ndarray], x: np.ndarray):
    z1 = x @ net["w1"] + net["b1"]
    h1 = np.maximum(z1, 0.0)
    z2 = h1 @ net["w2"] + net["b2"]
    h2 = np.maximum(z2, 0.0)
    return h2 @ net["w3"] + net["b3"], (x, z1, h1, z2, h2)


def td_targets(target_net: dict[str, np.ndarray], reward: np.ndarray, next_obs: np.ndarray, done: np.ndarray,
               gamma: float) -> np.ndarray:
    """``r + (1 - done) * gamma * max_a Q_target(s', a)``."""
    q_next, _ = forward(target_net, next_obs)
    return reward + (1.0 - done) * gamma * q_next.max(axis=1)


def loss_and_grads(net, obs, action, y):
    q, (x, z1, h1, z2, h2) = forward(net, obs)
    n = len(y)
    idx = np.arange(n)
    err = q[idx, action] - y
    loss = float(np.mean(err ** 2))
    dq = np.zeros_like(q)
    dq[idx, action] = 2.0 * err / n
    grads = {"w3": h2.T @ dq, "b3": dq.sum(axis=0)}
    d2 = (dq @ net["w3"].T) * (z2 > 0)
    grads["w2"], grads["b2"] = h1.T @ d2, d2.sum(axis=0)
    d1 = (d2 @ net["w2"].T) * (z1 > 0)
    grads["w1"], grads["b1"] = x.T @ d1, d1.sum(axis=0)
    return loss, grads


class Adam:
    def __init__(self, net, lr=LEARNING_RATE, b1=0.9, b2=0.999, eps=1e-8):
        self.lr, self.b1, self.b2, self.eps, self.t = lr, b1, b2, eps, 0
        self.m = {k: np.zeros_like(v) for k, v in net.items()}
        self.v = {k: np.zeros_like(v) for k, v in net.items()}

    def step(self, net, grads):
        self.t += 1
        for k in net:
            self.m[k] = self.b1 * self.m[k] + (1 - self.b1) * grads[k]
            self.v[k] = self.b2 * self.v[k] + (1 - self.b2) * grads[k] ** 2
            mh = self.m[k] / (1 - self.b1 ** self.t)
            vh = self.v[k] / (1 - self.b2 ** self.t)
            net[k] = net[k] - self.lr * mh / (np.sqrt(vh) + self.eps)


def _stack(col: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=float) for v in col]) if len(col) else np.zeros((0, 0))


def train_agent(memory: pd.DataFrame, n_updates: int, n_actions: int, seed: int, gamma: float = GAMMA,
                lr: float = LEARNING_RATE, sync_every: int = SYNC_EVERY, batch: int = BATCH) -> pd.DataFrame:
    """Train one agent's network on its replay memory; one output row with the
    online and target weights and the mean squared TD error over the memory before
    and after training."""
    agent = int(memory["agent_id"].iloc[0])
    obs, nxt = _stack(memory["obs"]), _stack(memory["next_obs"])
    action = memory["action"].to_numpy(int)
    reward = memory["reward"].to_numpy(float)
    done = memory["done"].to_numpy(bool).astype(float)
    rng = np.random.default_rng([seed, agent % 2**64])
    net = init_network(obs.shape[1], n_actions, rng)
    target = {k: v.copy() for k, v in net.items()}

    def memory_loss():
        y = td_targets(target, reward, nxt, done, gamma)
        q, _ = forward(net, obs)
        return float(np.mean((q[np.arange(len(y)), action] - y) ** 2))

    loss_start = memory_loss()
    opt = Adam(net, lr)
    size = min(batch, len(memory))
    for u in range(n_updates):
        if u % sync_every == 0:
            target = {k: v.copy() for k, v in net.items()}
        pick = rng.choice(len(memory), size=size, replace=False)
        y = td_targets(target, reward[pick], nxt[pick], done[pick], gamma)
        _, grads = loss_and_grads(net, obs[pick], action[pick], y)
        opt.step(net, grads)
    row = {"agent_id": agent, "n_inputs": obs.shape[1], "n_actions": n_actions, "n_memory": len(memory),
           "n_updates": n_updates, "loss_start": loss_start, "loss_end": memory_loss()}
    for k in LAYERS:
        row[k] = [net[k].ravel().tolist()]
        row[f"target_{k}"] = [target[k].ravel().tolist()]
    return pd.DataFrame({k: (v if isinstance(v, list) else [v]) for k, v in row.items()})


def train_networks(memory: DataFrame, n_updates: int = 1000, n_actions: int = 2, seed: int = 5) -> DataFrame:
    """One trained network per agent that has memory rows; incomplete rows are left out."""
    rows = memory.select("agent_id", "obs", "action", "reward", "next_obs", "done").dropna()
    rows = spread_groups(rows, ["agent_id"], rows.select("agent_id").distinct().count())

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        return train_agent(pdf, n_updates, n_actions, seed)

    return rows.groupBy("agent_id").applyInPandas(fn, NETWORK_SCHEMA)


# ---------------------------------------------------------------- applying networks

def unpack(row: dict, prefix: str = "") -> dict[str, np.ndarray]:
    n_in, n_out = int(row["n_inputs"]), int(row["n_actions"])
    sizes = (n_in,) + HIDDEN + (n_out,)
    net = {}
    for i in range(3):
        net[f"w{i + 1}"] = np.asarray(row[f"{prefix}w{i + 1}"], dtype=float).reshape(sizes[i], sizes[i + 1])
        net[f"b{i + 1}"] = np.asarray(row[f"{prefix}b{i + 1}"], dtype=float)
    return net


def apply_networks(rows: DataFrame, networks: DataFrame, fn_rows, schema: str, group_rows: int = 20_000) -> DataFrame:
    """Run ``fn_rows(pdf, networks)`` over ``rows``, each agent's with its own network; an
    agent without one takes that of ``EVERY_AGENT``. An agent's rows are dealt into
    groups of about ``group_rows``, and each group meets one copy of the network."""
    own = networks.select(F.col("agent_id").alias("_net"))
    groups = F.ceil(F.count(F.lit(1)) / F.lit(group_rows)).cast("bigint").alias("_groups")
    sizes = (rows.groupBy("agent_id").agg(groups)
                 .join(own, F.col("agent_id").eqNullSafe(F.col("_net")), "left")
                 .select(F.col("agent_id").alias("_agent"), F.coalesce("_net", F.lit(EVERY_AGENT)).alias("_net"), "_groups"))
    dealt = (rows.join(sizes, F.col("agent_id").eqNullSafe(F.col("_agent")))
                 .withColumn("_group", F.pmod(F.xxhash64("episode_id", "step"), F.col("_groups"))).drop("_groups", "_net"))
    # new names, as both sides of the cogroup come from the sizes
    part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_groups") - 1)).alias("_part")
    weights = ["n_inputs", "n_actions", *LAYERS, *(f"target_{k}" for k in LAYERS)]
    copies = (sizes.join(networks.withColumnRenamed("agent_id", "_net"), "_net")
                   .select(F.col("_agent").alias("_owner"), part, *weights))

    def run(part: pd.DataFrame, network: pd.DataFrame) -> pd.DataFrame:
        if part.empty:
            return fn_rows(part, {})
        row = network.iloc[0].to_dict()
        return fn_rows(part, {"online": unpack(row), "target": unpack(row, "target_")})

    return dealt.groupBy("_agent", "_group").cogroup(copies.groupBy("_owner", "_part")).applyInPandas(run, schema)


def q_values_rows(part: pd.DataFrame, nets: dict) -> pd.DataFrame:
    """Q-values of every action for each row's ``obs`` under its agent's network."""
    out = part[["agent_id", "episode_id", "step"]]
    if part.empty:
        return out.assign(q_values=None, greedy_action=0)
    q, _ = forward(nets["online"], _stack(part["obs"]))
    return out.assign(q_values=list(q), greedy_action=q.argmax(axis=1).astype("int32"))


def td_rows(part: pd.DataFrame, nets: dict, gamma: float = GAMMA) -> pd.DataFrame:
    """TD target under the target network and squared error under the online one."""
    out = part[["agent_id", "episode_id", "step"]]
    if part.empty:
        return out.assign(q_taken=0.0, td_target=0.0, td_error=0.0, squared_error=0.0)
    done = part["done"].to_numpy(bool).astype(float)
    y = td_targets(nets["target"], part["reward"].to_numpy(float), _stack(part["next_obs"]), done, gamma)
    q, _ = forward(nets["online"], _stack(part["obs"]))
    taken = q[np.arange(len(y)), part["action"].to_numpy(int)]
    return out.assign(q_taken=taken, td_target=y, td_error=y - taken, squared_error=(y - taken) ** 2)
