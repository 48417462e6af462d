"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_date_parts(seconds: Column) -> dict[str, Column]:
    """Epoch seconds to UTC timestamp, date, year and month (session time zone UTC)."""
    ts = F.timestamp_seconds(seconds)
    return {"ts": ts, "date": F.to_date(ts), "year": F.year(ts), "month": F.month(ts)}


def reformat_date(text: Column, parse: str = "yyyy-MM-dd", show: str = "MMM dd") -> Column:
    """Parse date text strictly (NULL when it does not parse) and label it, e.g. 'Jan 05'."""
    return F.date_format(F.try_to_date(text, parse), show)
