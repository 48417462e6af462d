"""Landed API pages with nested result arrays, flattened to one row per result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_results(pages: DataFrame, keys: Sequence[str], array: str = "results",
                    position: str = "line") -> DataFrame:
    """One row per element of ``array`` with the page ``keys`` and the element's 0-based ``position``.

    Pages with an empty or NULL array give no rows.
    """
    return pages.select(*keys, F.posexplode(array).alias(position, "_item")) \
        .withColumn(position, F.col(position).cast("int"))


def parse_json_pages(raw: DataFrame, text_col: str, schema: str) -> DataFrame:
    """Parse landed JSON response text with a declared schema (malformed text gives NULL fields)."""
    return raw.withColumn("page", F.from_json(F.col(text_col), schema, {"mode": "PERMISSIVE"}))
