"""Online Q-learning as step logs land.

Spark keeps each agent's table and the position of its last applied row in the keyed state
of the stream. A micro-batch applies an agent's new training rows in logged order; rows at
or before the position (copies, or rows that arrive after a newer one) are skipped. The
changed tables go to a file sink, so a restart from the checkpoint neither reapplies rows
nor repeats output.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessellate.operators import tabular_rl as trl
from tessellate.sources.tables import stream_table

STEP_SCHEMA = ("agent_id bigint, episode_id bigint, phase string, step int, state int, action int, "
               "reward double, next_state int, done boolean, epsilon double, logged_at timestamp_ntz")
#: An agent's table as parallel arrays, and its position (time in microseconds).
STATE_SCHEMA = ("states array<int>, actions array<int>, q array<double>, "
                "logged_us bigint, episode_id bigint, step int")

FILES_PER_TRIGGER = 256


def step_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Step logs landing as Parquet files under ``source``, in file order, at most
    ``max_files_per_trigger`` files per micro-batch, which bounds the rows that an agent's
    task holds."""
    return stream_table(spark, source, STEP_SCHEMA, max_files_per_trigger)


#: Rows sorted at once, and rows of a stored block.
RUN_ROWS, BLOCK_ROWS = 500_000, 10_000


def in_logged_order(batches: Iterator[pd.DataFrame], run_rows: int = RUN_ROWS, block_rows: int = BLOCK_ROWS) -> Iterator[pd.DataFrame]:
    """The rows in parts, each later in logged order than the one before; a part itself is not
    sorted. Up to ``run_rows`` rows are one part. More are sorted in runs, which wait in a
    temporary file of the task and are merged block by block."""
    held, runs, newest = [], [], {}
    with tempfile.TemporaryFile() as file:
        def store() -> None:
            rows, places = pd.concat(held, ignore_index=True).sort_values(trl.ORDER), []
            for at in range(0, len(rows), block_rows):
                places.append(file.tell())
                pickle.dump(rows.iloc[at:at + block_rows], file)
            runs.append(iter(places))
            held.clear()

        def read(run: int) -> list[pd.DataFrame]:
            place = next(runs[run], None)
            if place is None:
                del newest[run]
                return []
            file.seek(place)
            rows = pickle.load(file)
            newest[run] = rows["logged_at"].iloc[-1]
            return [rows]

        for batch in batches:
            if sum(map(len, held)) + len(batch) > run_rows and held:
                store()
            held.append(batch)
        if not runs:
            yield pd.concat(held, ignore_index=True)
            return
        store()
        waiting = pd.concat([rows for run in range(len(runs)) for rows in read(run)])
        while newest:
            run = min(newest, key=newest.get)  # its unread rows are the earliest that may still come
            ready = waiting["logged_at"] < newest[run]
            if ready.any():
                yield waiting[ready]
            waiting = pd.concat([waiting[~ready], *read(run)])
        yield waiting


def update_agent(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply one agent's new rows to the table in its state and return the new table."""
    table = pd.DataFrame()
    if state.exists:
        states, actions, q, logged_us, episode_id, step = state.get
        table = pd.DataFrame({"agent_id": key[0], "state": states, "action": actions, "q": q,
                              "last_logged_at": pd.Timestamp(logged_us, unit="us"), "last_episode_id": episode_id, "last_step": step})
    for rows in in_logged_order(batches):
        table = trl.replay_agent(rows, table, False, trl.ALPHA, trl.GAMMA, trl.N_ACTIONS)
    if len(table):
        at = table.iloc[0]
        state.update((table["state"].tolist(), table["action"].tolist(), table["q"].tolist(),
                      at["last_logged_at"].value // 1000, int(at["last_episode_id"]), int(at["last_step"])))
    yield table


def start_q_stream(steps: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Learn from ``steps`` and append every changed table to ``table_dir``."""
    trl.empty_tables(steps.sparkSession).write.mode("ignore").parquet(table_dir)  # readable before the first batch
    used = ["agent_id", *trl.ORDER, "state", "action", "reward", "next_state", "done"]
    tables = (steps.where(F.col("phase") == F.lit("train")).select(*used).groupBy("agent_id")
              .applyInPandasWithState(update_agent, trl.TABLE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))
    writer = (tables.writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_tables(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest value of every pair that an agent has updated. Each batch writes an
    agent's whole table with its position, which only moves forward."""
    position = F.struct("last_logged_at", "last_episode_id", "last_step")
    newest = F.max_by(F.struct("q", "last_logged_at", "last_episode_id", "last_step"), position).alias("newest")
    return (spark.read.schema(trl.TABLE_SCHEMA).parquet(table_dir)
            .groupBy("agent_id", "state", "action").agg(newest).select("agent_id", "state", "action", "newest.*"))
