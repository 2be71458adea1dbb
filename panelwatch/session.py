"""Spark session and shared-folder helpers."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "panelwatch") -> SparkSession:
    """A local session configured like the cluster one (UTC, AQE, no UI)."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.sql.shuffle.partitions", str(cores))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.driver.memory", "16g")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local session has none (a laptop or a test) a private folder is
    created and registered.  On a cluster that would leave every executor with
    its own files, so there the setting is required.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None)
    if not d and sc.getCheckpointDir():
        d = os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not d and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not d:
        d = tempfile.mkdtemp(prefix="panelwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


#: Rows that one task of a large job sorts or groups.
ROWS_PER_TASK = 1 << 18


def tasks_for(rows: int) -> int:
    return math.ceil(rows / ROWS_PER_TASK)


def dealt_by_size(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of at most about ``rows`` rows, dealt by ``keys`` into tasks that hold
    ``ROWS_PER_TASK`` rows each, however large the table is.  With fewer such tasks than
    cores the dealing is left to Spark."""
    tasks = tasks_for(rows)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` once as a parquet table in the shared checkpoint folder and
    return a frame reading it, for inputs that several branches of one plan
    consume: the branches read the stored columns instead of each re-running
    the shuffles behind them, and a lost executor recomputes nothing before
    this point."""
    path = run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
