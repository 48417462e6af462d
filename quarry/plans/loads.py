"""Loaders for raw delimited files: the labelled-feature CSV, the review dump and hand-made report sheets.

They take the path of landed files; the cleaned outputs and their rejects are written as tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.split import FEATURES
from quarry.operators.reshape import filter_rows, stack_column_groups
from quarry.sources.delimited import scan_csv_inferred, scan_sheet, scan_tsv, REVIEW_SCHEMA
from quarry.sources.tables import write_table

FEATURE_COLUMNS = ("sample_id", *FEATURES, "y", "amount")


def load_feature_csv(spark: SparkSession, path, good_path: str, rejects_path: str,
                     features: Sequence[str] = FEATURES) -> DataFrame:
    """Header CSV with inferred numeric types; rows missing a feature go to the rejects table."""
    raw = scan_csv_inferred(spark, path)
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    typed = raw.select(F.col("sample_id").cast("bigint").alias("sample_id"),
                       *[F.col(f).cast("double").alias(f) for f in features],
                       F.col("y").cast("int").alias("y"), F.col("amount").cast("double").alias("amount"),
                       complete.alias("_complete"))
    write_table(typed.where(~F.col("_complete")).drop("_complete"), rejects_path)
    return write_table(typed.where(F.col("_complete")).drop("_complete"), good_path)


def load_review_dump(spark: SparkSession, path) -> DataFrame:
    """The tab-separated review files with their 15 declared columns (see :func:`scan_tsv`)."""
    return scan_tsv(spark, path, REVIEW_SCHEMA)


SHEET_FIELDS = {"year": "int", "state": "string", "day": "string", "events": "bigint"}


def load_report_sheet(spark: SparkSession, path) -> DataFrame:
    """Daily event counts ``(date, state, events)`` from a sheet without a header.

    Each line holds the fields year, state, day (like 'Jan 05') and events once for every state, side by side and in any
    order of states.  Footer lines, which have no year or day, and fields without a count give no rows.
    """
    sheet = scan_sheet(spark, path)
    width = len(SHEET_FIELDS)
    groups = [dict(zip(SHEET_FIELDS, sheet.columns[i:i + width])) for i in range(0, len(sheet.columns) - width + 1, width)]
    rows = stack_column_groups(sheet, groups, SHEET_FIELDS, "year")
    date = F.try_to_date(F.concat_ws(" ", "year", "day"), "yyyy MMM dd")
    return filter_rows(rows.select(date.alias("date"), "state", "events"), F.col("date").isNotNull(), F.col("events").isNotNull())
