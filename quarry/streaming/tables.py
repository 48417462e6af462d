"""Keyed tables on plain Parquet: one stored row per key, replaced partition by partition.

A keyed table is a partitioned Parquet table whose keys are dealt to a fixed number of buckets by hash.  A merge
reads only the buckets that its change set touches, stages their new rows as a table of their own, and then lets Spark
overwrite just those partitions.  The staged rows stay until the next merge.  So if a job stops while partitions are
being replaced, the next use of the table replaces them again; if it stops earlier, the table is as it was.  One job
at a time may use a table that is being merged into.

Per key the row that is greatest under the ordering columns (a batch number, a fetch time) wins.  So merging a change
set twice, or out of order, changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.tables import write_table

PARTITIONS = ["_buckets", "_bucket"]  # how many there are, and the row's own


class KeyedTable:
    """One row per key; ``order`` picks the winner among rows of a key, then the other columns do.

    ``buckets`` counts when the table gets its first rows: more of them make a small change set rewrite less.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str], buckets: int = 16):
        self.spark = spark
        self.rows_path, self.staged_path, self.changes_path = (f"{path.rstrip('/')}/{x}" for x in ("rows", "staged", "changes"))
        self.keys = list(keys)
        self.order = list(order)
        self.buckets = buckets
        self._published = False

    def current(self) -> DataFrame | None:
        """The table as of now, or None before the first merge.  Read it before the next merge replaces its files."""
        stored = self._stored()
        return None if stored is None else stored.drop(*PARTITIONS)

    def merge(self, changes: DataFrame) -> None:
        """Merge rows that have the key and ordering columns; every merge must bring the same columns."""
        stored = self._stored()
        known = stored.select("_buckets").first() if stored is not None else None
        dealt = F.lit(known[0] if known else self.buckets)
        rows = changes.withColumns({"_buckets": dealt, "_bucket": F.pmod(F.xxhash64(*self.keys), dealt).cast("int")})
        if stored is not None and _types(stored.schema) != _types(rows.schema):
            raise ValueError(f"the table has {_types(stored.schema)}, the change set {_types(rows.schema)}")
        if known:
            rows = write_table(rows, self.changes_path)
            touched = [r[0] for r in rows.select("_bucket").distinct().collect()]  # at most as many as there are buckets
            rows = stored.where(F.col("_bucket").isin(touched)).unionByName(rows)
        write_table(self._winners(rows, changes.columns), self.staged_path)
        self._published = False
        self._publish()

    def _winners(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        others = [c for c in columns if c not in self.keys]
        rank = F.struct(*self.order, *[c for c in others if c not in self.order])
        best = rows.groupBy(*PARTITIONS, *self.keys).agg(F.max_by(F.struct(*others), rank).alias("_row"))
        return best.select(*self.keys, *[F.col("_row")[c].alias(c) for c in others], *PARTITIONS)

    def _publish(self) -> None:
        """Replace the partitions that the staged rows belong to."""
        # Spark evens out the files of a rebalanced write, so a large bucket isn't left to one task
        staged = self.spark.read.parquet(self.staged_path).hint("rebalance", "_bucket")
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(self.rows_path)
        self._published = True

    def _stored(self) -> DataFrame | None:
        if self._is_complete(self.staged_path):
            if not self._published:
                self._publish()
            # an empty table has no file that tells its columns, but its staged rows have
            return self.spark.read.schema(self.spark.read.parquet(self.staged_path).schema).parquet(self.rows_path)
        try:
            return self.spark.read.parquet(self.rows_path)
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _is_complete(self, path: str) -> bool:
        """Whether the write of a table came to its end, which Spark marks with a file."""
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        return mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(mark)


def _types(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema}
