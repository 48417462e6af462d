"""Colour expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_to_rgb(col: Column) -> tuple[Column, Column, Column]:
    """``RRGGBB`` (either case) to three integers 0-255; NULL for NULL."""
    return tuple(F.conv(F.substring(col, i, 2), 16, 10).cast("int") for i in (1, 3, 5))
