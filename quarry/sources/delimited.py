"""Delimited text: typed CSV and TSV readers and ordered writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

REVIEW_SCHEMA = (
    "marketplace string, customer_id string, review_id string, product_id string, product_parent string, "
    "product_title string, product_category string, star_rating int, helpful_votes int, total_votes int, "
    "vine string, verified_purchase string, review_headline string, review_body string, review_date string"
)


def scan_csv(spark: SparkSession, path: str | Sequence[str], schema: str | StructType,
             null_value: str = "", header: bool = False) -> DataFrame:
    """Headerless (or header) CSV with a declared schema and a NULL token.

    Fields that do not parse as their declared type become NULL and the rest of the row is kept.
    """
    return (spark.read.schema(schema)
            .option("header", header).option("nullValue", null_value).option("mode", "PERMISSIVE")
            .csv(path))


def scan_csv_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Header CSV whose numeric column types are inferred from the data (one extra pass over the files)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def scan_sheet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """CSV as spreadsheets write it, without a header: every field as text, doubled quotes inside quoted fields."""
    return spark.read.option("escape", '"').csv(path)


def scan_tsv(spark: SparkSession, path: str | Sequence[str], schema: str | StructType) -> DataFrame:
    """Tab-separated files without quote handling; blank lines are skipped and bad integers become NULL.

    Quotes are literal text (``quote`` is disabled) and every line is data, so a header line becomes a row
    whose integer fields are NULL.
    """
    return (spark.read.schema(schema)
            .option("sep", "\t").option("quote", "").option("escape", "")
            .option("header", False).option("mode", "PERMISSIVE")
            .option("nullValue", "").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False,
                    single_file: bool = False) -> None:
    """Write rows as delimited text without quoting.

    Row order is kept when ``df`` is sorted: a sorted DataFrame is range partitioned, and part files are
    numbered in range order.  ``single_file`` is meant for small reports only.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("sep", sep).option("header", header)
     .option("quote", "").option("escape", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
