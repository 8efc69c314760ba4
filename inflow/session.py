"""Session settings and the shared work folder.

Every job pins the session time zone to UTC: the source column has no zone,
all stored instants are UTC, and the lake's partition date is the UTC date.

Jobs that write (staging tables, topics, lakes, checkpoints) write below the
folder that the cluster names in ``spark.checkpoint.dir``. That folder must
be shared storage on a cluster; only a local session without the setting
gets a private temporary folder, so tests need no configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Evaluate timestamps and dates in UTC for this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables, lakes and stream checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a fresh temporary folder, which is
    also installed as the checkpoint folder so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "jobs stage data and stream checkpoints below it"
        )
    root = tempfile.mkdtemp(prefix="inflow-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A folder unique to one run of one job, below the work root."""
    ensure_checkpoint_dir(spark)
    return f"{work_root(spark)}/inflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable ``checkpoint()`` has a folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input over the cluster's cores when its scan has fewer splits than that.

    Large inputs already arrive in many splits and are returned untouched,
    so this adds a shuffle only for small inputs (one file, one row group)
    whose single task would otherwise do all the per-row parsing.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
