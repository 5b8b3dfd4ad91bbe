"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Times in the feed are UTC; AQE re-plans
# joins at run time and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Lists of event ids reach the files' statistics one by one, not as a range.
    "spark.sql.parquet.pushdown.inFilterThreshold": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "oddsbook",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Rows per task where a job sets the number of tasks by the size of its input.
TASK_ROWS = 200_000

_LOCAL_WORK_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and job outputs.

    Uses the cluster's ``spark.checkpoint.dir`` (or a checkpoint folder set
    on the context).  Only a local-mode session without either gets a fresh
    temporary folder of its own, because a machine-local folder is not
    visible to a cluster's executors.
    """
    app_id = spark.sparkContext.applicationId
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if app_id in _LOCAL_WORK_DIRS:
        return _LOCAL_WORK_DIRS[app_id]
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that write intermediate tables")
    folder = tempfile.mkdtemp(prefix="oddsbook-")
    spark.sparkContext.setCheckpointDir(folder)
    _LOCAL_WORK_DIRS[app_id] = folder
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work folder for one job run."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once under the work folder and read back.

    For results that several outputs read.  Unlike a cached table it is never
    taken for the result of a later run over the same folder, needs no
    executor memory, and survives the loss of executors.
    """
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def task_count(df: DataFrame) -> int:
    """Number of tasks over which to spread the rows of ``df``.

    It grows with the rows, so a task's share and its memory do not.  The rows
    are counted, which costs little where ``df`` reads a stored table.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // TASK_ROWS + 1)
