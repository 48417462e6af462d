"""Spark session construction and the shared working folder.

Jobs that write tables or cut lineage need a folder that every executor can reach.  On a cluster that folder
is ``spark.checkpoint.dir``; this module only invents one when the session runs in local mode and the setting
is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_RUN_ID = uuid.uuid4().hex[:12]


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quarry",
                  conf: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC time, AQE, no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Root folder for written tables and checkpoints.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``).  Only a local-mode session without one gets a
    fresh temporary folder; a cluster session without one is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if _is_generated(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="quarry-")
    sc.setCheckpointDir(folder)
    return folder


def _is_generated(path: str) -> bool:
    # setCheckpointDir appends a random UUID folder below the configured root.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    return len(tail) == 36 and tail.count("-") == 4


def output_path(spark: SparkSession, name: str) -> str:
    """A new folder for table ``name``, unique to this call: a result still being read is never overwritten,
    and appending jobs (merge tables, stream checkpoints) start empty."""
    root = shared_dir(spark)
    return f"{root.rstrip('/')}/quarry-{_RUN_ID}/{name}/{uuid.uuid4().hex[:12]}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """Alias of :func:`output_path` for folders that a job appends to."""
    return output_path(spark, name)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    shared_dir(spark)


ROWS_PER_TASK = 250_000  # rows that one task groups or sorts
MOST_TASKS = 5_000  # beyond that, managing tasks costs more than their size saves, and larger ones spill


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[int]:
    """Deal the shuffles of jobs run in this block over enough tasks for ``rows`` rows, and say how many those are.

    With a fixed number of tasks, the memory of each grows with the table.  Spark also merges partitions by their compressed size,
    which for short rows is a small part of what they take in memory, so that is off here.
    """
    tasks = max(min(-(-rows // ROWS_PER_TASK), MOST_TASKS), spark.sparkContext.defaultParallelism)
    wanted = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield tasks
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
