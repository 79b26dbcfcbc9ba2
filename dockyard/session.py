"""Session helpers: a sensible default session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are designed around. Adaptive execution re-plans
# joins at run time (broadcasting a side only once its measured size is under
# the threshold, splitting skewed partitions otherwise).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "dockyard",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured as the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and job tables.

    This is the location named by ``spark.checkpoint.dir``, scheme included; on
    a cluster it must be storage that every executor reaches. Only a local-mode
    session without that setting gets a private temporary folder, created once
    per session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running dockyard jobs")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[app] = tempfile.mkdtemp(prefix="dockyard-")
    return _LOCAL_WORK_DIRS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the work folder."""
    folder = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    return folder


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set one session option for the duration of a block, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique location under the work folder for one run of a job.

    Only the name is made here; whoever writes to it creates the folder through
    Spark, so any storage that Spark reaches will do.
    """
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a Parquet table in the work folder: computed once, cut off from
    its lineage, and readable again after an executor is lost."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
