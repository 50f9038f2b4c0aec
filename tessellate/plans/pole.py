"""Pole-balancing agent reports and deep Q-network jobs over ``pole_transitions``.

Transitions are deduplicated on (episode_id, step). Networks are trained per agent
on the agent's replay memory (its newest 20,000 training transitions) and saved in
the shared folder; scoring jobs apply them to every logged transition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.operators import q_network as qn
from tessellate.operators import tabular_rl as trl
from tessellate.operators.grouped_logistic import fit_grouped_logistic
from tessellate.session import output_path
from tessellate.sources import scan_table

EVAL_EVERY = 50
N_ACTIONS = 2


def _transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return trl.dedupe_steps(scan_table(spark, base_dir, "pole_transitions"))


def _train(spark: SparkSession, base_dir: str) -> DataFrame:
    return trl.dedupe_steps(scan_table(spark, base_dir, "pole_transitions").where("phase = 'train'"))


def pole_episode_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return, length and end flag of every logged episode."""
    return trl.episode_returns(_transitions(spark, base_dir), "done", "ended").select(
        "episode_id", "agent_id", "phase", "total_reward", "n_steps", "ended")


def pole_evaluation_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean evaluation return per agent and checkpoint of every 50 training episodes."""
    returns = trl.episode_returns(_transitions(spark, base_dir), "done", "ended")
    return trl.evaluation_curve(returns, EVAL_EVERY)


def replay_batches(spark: SparkSession, base_dir: str, n_batches: int = 10, seed: int = 3) -> DataFrame:
    """Uniform batches of 32 distinct rows from each agent's replay memory."""
    memory = qn.replay_memory(_train(spark, base_dir))
    return qn.sample_batches(memory, n_batches, seed=seed)


def train_and_save(spark: SparkSession, base_dir: str, n_updates: int = 1000, seed: int = 5,
                   out_dir: str | None = None) -> str:
    """Train one network per agent, and one on the newest rows of all agents for those
    without training rows, and store them; returns the folder."""
    out_dir = out_dir or output_path(spark, "pole_networks", fresh=True)
    train = _train(spark, base_dir)
    everyone = train.withColumn("agent_id", F.lit(qn.EVERY_AGENT).cast("bigint"))
    memory = qn.replay_memory(train).unionByName(qn.replay_memory(everyone))
    qn.train_networks(memory, n_updates, N_ACTIONS, seed).write.mode("overwrite").parquet(out_dir)
    return out_dir


def pole_dqn_training(spark: SparkSession, base_dir: str, n_updates: int = 1000, seed: int = 5) -> DataFrame:
    """Train per-agent networks and report, per agent: memory size, updates, mean
    squared TD error over the memory before and after training, and the mean return
    of the agent's logged evaluation episodes."""
    nets = spark.read.parquet(train_and_save(spark, base_dir, n_updates, seed)).where(F.col("agent_id") != qn.EVERY_AGENT)
    evals = (trl.episode_returns(_transitions(spark, base_dir), "done", "ended")
             .where(F.col("phase") == F.lit("eval"))
             .groupBy("agent_id").agg(F.avg("total_reward").alias("mean_eval_return"),
                                      F.count(F.lit(1)).alias("n_eval_episodes")))
    return (nets.select("agent_id", "n_memory", "n_updates", "loss_start", "loss_end")
                .join(evals, "agent_id", "left"))


def q_network_values(spark: SparkSession, base_dir: str, n_updates: int = 1000, seed: int = 5) -> DataFrame:
    """Q-values of both actions and the greedy action for every logged observation,
    under the agent's trained network."""
    nets = spark.read.parquet(train_and_save(spark, base_dir, n_updates, seed))
    rows = _transitions(spark, base_dir).select("agent_id", "episode_id", "step", "obs")
    schema = "agent_id bigint, episode_id bigint, step int, q_values array<double>, greedy_action int"
    return qn.apply_networks(rows, nets, qn.q_values_rows, schema)


def pole_td_targets(spark: SparkSession, base_dir: str, n_updates: int = 1000, seed: int = 5) -> DataFrame:
    """TD target under the target network, Q of the logged action under the online
    network, and the squared error, for every logged transition."""
    nets = spark.read.parquet(train_and_save(spark, base_dir, n_updates, seed))
    rows = _transitions(spark, base_dir).select("agent_id", "episode_id", "step", "obs", "action", "reward",
                                                "next_obs", "done")
    schema = ("agent_id bigint, episode_id bigint, step int, q_taken double, td_target double, "
              "td_error double, squared_error double")
    return qn.apply_networks(rows, nets, qn.td_rows, schema)


_TRANSITIONS_CTE = """WITH steps AS (SELECT DISTINCT ON (episode_id, step) * FROM pole_transitions)"""

POLE_EPISODE_RETURNS_SQL = _TRANSITIONS_CTE + """
SELECT episode_id, min(agent_id) AS agent_id, min(phase) AS phase, sum(CAST(reward AS DOUBLE)) AS total_reward,
       count(*) AS n_steps, bool_or(done) AS ended
FROM steps GROUP BY episode_id"""

POLE_EVALUATION_CURVE_SQL = _TRANSITIONS_CTE + """, episodes AS (
  SELECT episode_id, min(agent_id) AS agent_id, min(phase) AS phase,
         sum(CAST(reward AS DOUBLE)) AS total_reward, min(logged_at) AS first_logged_at
  FROM steps GROUP BY episode_id
), ordered AS (
  SELECT *, coalesce(sum(CASE WHEN phase = 'train' THEN 1 ELSE 0 END) OVER (
      PARTITION BY agent_id ORDER BY first_logged_at, episode_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS train_before
  FROM episodes
)
SELECT agent_id, CAST(floor(train_before / 50) AS BIGINT) AS checkpoint, count(*) AS n_eval_episodes,
       avg(total_reward) AS mean_return
FROM ordered WHERE phase = 'eval' GROUP BY 1, 2"""


OBS_SIZE = 4


def importance_weights(steps: DataFrame, lam: float = 0.001) -> DataFrame:
    """How likely each training step's action was under its agent's training and evaluation
    policies, and their ratio, which lets one policy be judged by the other's steps.

    The log holds no such chances, so each agent's policy of each phase is a ridge logistic model
    of its actions by what it observed. Steps whose ``obs`` is not four finite numbers, or whose
    action is not 0 or 1, are left out. Without evaluation steps the target chance is NULL.
    """
    finite = F.forall("obs", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    z = {"z0": F.lit(1.0), **{f"z{i + 1}": F.get("obs", F.lit(i)).cast("double") for i in range(OBS_SIZE)}}
    usable = (steps.where((F.size("obs") == OBS_SIZE) & finite & F.col("action").isin(0, 1) & F.col("phase").isin("train", "eval"))
              .select("episode_id", "step", "agent_id", "phase", "action", *[c.alias(n) for n, c in z.items()]))
    models = fit_grouped_logistic(usable, ["agent_id", "phase"], list(z), "action", lam)
    policies = models.groupBy("agent_id").agg(
        *[F.max(F.when(F.col("phase") == phase, F.col("weights"))).alias(phase) for phase in ("train", "eval")])

    def chance(phase: str) -> Column:
        score = sum((F.col(n) * F.col(phase)[i] for i, n in enumerate(z)), F.lit(0.0))
        return 1 / (1 + F.exp(F.when(F.col("action") == 1, -score).otherwise(score)))

    return (usable.where("phase = 'train'").drop("phase").join(policies, "agent_id", "left")
            .withColumns({"behaviour_probability": chance("train"), "target_probability": chance("eval")})
            .select("episode_id", "step", "agent_id", "action", "behaviour_probability", "target_probability",
                    (F.col("target_probability") / F.col("behaviour_probability")).alias("importance_weight")))


def pole_importance_weights(spark: SparkSession, base_dir: str, lam: float = 0.001) -> DataFrame:
    """Importance weights of every logged training step."""
    return importance_weights(_transitions(spark, base_dir), lam)
