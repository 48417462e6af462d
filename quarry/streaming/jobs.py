"""Restartable streaming jobs.

Each job reads landed parquet files as a stream, keeps its running aggregate in Spark's state store and
upserts every micro-batch's changed rows into a :class:`KeyedTable` through ``foreachBatch``.  Progress
(offsets and state) lives in the checkpoint folder, so a stopped job resumes where it left off; a batch that is
replayed after a failure merges the same rows under the same batch id, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.streaming.tables import KeyedTable

BATCH = "_batch"


def stream_source(path: str) -> str:
    """A file stream needs a folder or a glob; a path naming one file becomes a glob matching just it."""
    p = path.rstrip("/")
    tail = p.rsplit("/", 1)[-1]
    if "." in tail and not any(ch in tail for ch in "*?[{"):
        return f"{p[:-1]}[{p[-1]}]"
    return p


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source(path))


def upsert_sink(table: KeyedTable, per_batch: Callable[[DataFrame], DataFrame] | None = None
                ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function merging the batch's rows (after ``per_batch``) tagged with the batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = per_batch(batch) if per_batch is not None else batch
        table.merge(rows.withColumn(BATCH, F.lit(batch_id).cast("long")))
    return write


def run_available(updates: DataFrame, table: KeyedTable, checkpoint: str, output_mode: str = "update",
                  name: str | None = None, per_batch: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Process everything available now, then stop (the query can be started again later)."""
    writer = (updates.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_sink(table, per_batch)).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
