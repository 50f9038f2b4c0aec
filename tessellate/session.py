"""Session helpers: building a session for command-line runs and locating the
shared folder where jobs write tables and stream checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "tessellate", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: UTC session
    time zone and adaptive execution with skew-join splitting."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder is created under the system
    temporary directory and registered as the checkpoint folder, which is what tests
    do. On a cluster the setting must exist: a machine-local folder would not survive
    the loss of an executor.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        try:
            found = spark.sparkContext.getCheckpointDir()
        except Exception:
            found = None
    if found:
        return found.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="tessellate-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_path(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """Folder for a job's named output table or stream checkpoint inside the shared
    folder. ``fresh`` gives a new unique sub-folder, for one-off runs."""
    base = f"{shared_dir(spark)}/tessellate"
    if fresh:
        return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    return f"{base}/{name}"


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder so later stages do not recompute
    it; reliable across executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


__all__ = ["build_session", "shared_dir", "output_path", "cut_lineage"]
