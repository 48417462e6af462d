"""Whitespace-separated edge-list text files with comment lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_edge_list(spark: SparkSession, path, comment: str = "%") -> DataFrame:
    """``(src, dst)`` from the first two integers of every line that does not start with ``comment``.

    Fields are separated by any run of spaces or tabs; blank lines and lines with fewer than two integers
    are skipped.
    """
    lines = spark.read.text(path)
    data = lines.where(~F.col("value").startswith(comment))
    nums = data.select(F.regexp_extract_all(F.col("value"), F.lit(r"(-?\d+)"), 1).alias("n"))
    return nums.where(F.size("n") >= 2).select(F.col("n")[0].cast("long").alias("src"),
                                               F.col("n")[1].cast("long").alias("dst"))
