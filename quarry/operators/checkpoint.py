"""Lineage cutting for iterative jobs.

Loops (PageRank steps, breadth-first levels, tree levels) would otherwise grow one plan per step.  Each step's
result is checkpointed to the session's checkpoint folder (``spark.checkpoint.dir``), a reliable copy that a lost
executor does not take with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import ensure_checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the checkpoint folder and return a DataFrame that reads from it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
