"""Parquet tables: reading the landed inputs, writing results, and naming them in the session catalogue."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table; column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` as parquet and return the written table, which also cuts the lineage."""
    writer = df.write.mode("overwrite")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def register_tables(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Create or replace a named view per frame and list each view's columns and types.

    Returns ``(table_name, column_name, data_type, position)`` rows from the session catalogue.
    """
    rows = []
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
        for pos, col in enumerate(spark.catalog.listColumns(name)):
            rows.append((name, col.name, col.dataType, pos))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, position int")


def drop_tables(spark: SparkSession, names: Iterable[str]) -> None:
    for name in names:
        spark.catalog.dropTempView(name)


def row_and_null_key_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, row_count, null_keys)``: all rows, and rows whose first column is NULL."""
    key = df.columns[0]
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    ).select(F.lit(table_name).alias("table_name"), "row_count", "null_keys")
