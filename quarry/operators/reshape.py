"""Projection, filtering and reshaping: casts, conjunctive filters, pivots, unpivots and column-group stacking."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_cast(df: DataFrame, spec: Mapping[str, tuple[str, str | None]]) -> DataFrame:
    """Select, rename and cast in one projection: ``{new_name: (source_column, type or None)}``.

    Casts use ``try_cast``, so a value that does not convert becomes NULL instead of failing the job.
    """
    cols = []
    for name, (source, dtype) in spec.items():
        c = F.col(source)
        cols.append((c.try_cast(dtype) if dtype else c).alias(name))
    return df.select(*cols)


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows passing every predicate; a NULL test fails the row."""
    if not predicates:
        return df
    return df.where(functools.reduce(lambda a, b: a & b, [F.coalesce(p, F.lit(False)) for p in predicates]))


def unpivot_series(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "series",
                   value: str = "value") -> DataFrame:
    """Wide measure columns to ``(*ids, series, value)`` rows."""
    return df.unpivot(list(ids), list(columns), name, value)


def pivot_with_total(df: DataFrame, ids: Sequence[str], key: str, keys: Sequence, prefix: str = "",
                     total: str = "total") -> DataFrame:
    """Count rows per ``ids`` and listed ``key`` value as one column per value (0 when none), plus their sum.

    The key values are given, so the pivot is a single aggregate with one conditional count per value.
    """
    cols = [F.count_if(F.col(key) == k).alias(f"{prefix}{k}") for k in keys]
    wide = df.groupBy(*ids).agg(*cols)
    names = [f"{prefix}{k}" for k in keys]
    return wide.withColumn(total, functools.reduce(lambda a, b: a + b, [F.col(n) for n in names]))


def stack_column_groups(df: DataFrame, groups: Sequence[Mapping[str, str]], fields: Mapping[str, str],
                        key: str) -> DataFrame:
    """Repeated column groups to rows.

    ``groups`` lists, per group, the source column of each output field; ``fields`` gives each field's type
    (converted with ``try_cast``).  Rows whose ``key`` does not convert (footers, notes) are dropped.
    """
    structs = [F.struct(*[F.col(g[f]).try_cast(t).alias(f) for f, t in fields.items()]) for g in groups]
    return df.select(F.inline(F.array(*structs))).where(F.col(key).isNotNull())
