"""Bucketing and scaling expressions for chart data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_bucket(x: Column, base: int = 3) -> Column:
    """Largest integer ``k`` with ``base ** k <= x + 1``, using exact integer powers.

    A floating logarithm can land just below an exact power (``ln(243) / ln(3)``), so the estimate is corrected
    against the neighbouring powers.
    """
    v = (x + 1).cast("double")
    k = F.floor(F.log(float(base), v))
    k = F.when(F.pow(F.lit(float(base)), k + 1) <= v, k + 1).otherwise(k)
    k = F.when(F.pow(F.lit(float(base)), k) > v, k - 1).otherwise(k)
    return F.when(x.isNotNull() & (v >= 1), k.cast("int"))


def threshold_bucket(x: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label half-open ranges: ``labels[i]`` when ``x < bounds[i]`` (first match), else the last label."""
    assert len(labels) == len(bounds) + 1
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(x < bound, label) if expr is None else expr.when(x < bound, label)
    return expr.otherwise(labels[-1])


def min_max_scale(x: Column, lo: Column, hi: Column, low: float, high: float) -> Column:
    """Map ``[lo, hi]`` onto ``[low, high]``; NULL when the extent is empty (``hi == lo``)."""
    return F.when(hi != lo, F.lit(low) + F.lit(high - low) * (x - lo) / (hi - lo))


def linear_position(x: Column, m: Column) -> Column:
    return F.when(m != 0, x / m)


def sqrt_position(x: Column, m: Column) -> Column:
    return F.when(m != 0, F.sqrt(x / m))


def log_position(x: Column, m: Column) -> Column:
    """``ln(max(x, 1)) / ln(m)``: the log scale's domain starts at 1, and zeros sit at 1."""
    return F.when((m != 0) & (m != 1), F.ln(F.greatest(x.cast("double"), F.lit(1.0))) / F.ln(m))


def first_letter_upper(x: Column) -> Column:
    """Trim, then upper-case the first character only ('north' -> 'North')."""
    t = F.trim(x)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))
