"""Relational building blocks: counts, top-k, running totals, per-group limits and latest-row selection.

All of them are declarative plans.  Aggregations run partial (map-side) before their shuffle, so a key that
holds a large share of the rows costs one partial row per task rather than one hot reducer input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, by: Sequence[str] = (), name: str = "count") -> DataFrame:
    """Global or grouped row count."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int | None = None) -> DataFrame:
    """Multi-key sort with an optional limit; Spark plans the pair as a per-task top-k (TakeOrderedAndProject)."""
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def ranked(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based rank.

    The limit runs first, so the numbering window only ever sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def running_total(counts: DataFrame, order: Sequence[str], value: str, name: str = "running_total") -> DataFrame:
    """Cumulative sum of ``value`` in ``order``.

    Expects already aggregated rows (one per period), so the single ordered window runs over a number of
    periods, never over raw rows.  Missing periods stay missing.
    """
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn(name, F.sum(value).over(w))


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The ``n`` first rows of each group under ``order``, with their rank.

    Filtering directly on ``row_number`` lets Spark insert a per-task group limit before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is greatest under ``order`` (then under the remaining columns).

    Runs as a partial aggregate with ``max_by``, so many copies of one key are reduced inside each task
    before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others if c not in order])
    best = F.max_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]) \
        .select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def semi_filter(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (``IN (subquery)``)."""
    return df.join(keys, on=on, how="left_semi")


def share_of_total(counts: DataFrame, count_col: str, min_pct: int) -> DataFrame:
    """Each group's count as a share of the sum over all groups, kept when ``100 * n >= min_pct * total``.

    Adds ``total`` and ``percentage`` (text with two decimals, rounded half up).  The total is a one-row
    aggregate, so the cross join that attaches it is a broadcast of one row.
    """
    total = counts.agg(F.sum(count_col).alias("total"))
    n = F.col(count_col)
    # hundredths of a percent in whole numbers, so nothing is rounded twice
    hundredths = F.expr(f"CAST((20000 * CAST(`{count_col}` AS DECIMAL(38,0)) + total) DIV (2 * total) AS BIGINT)")
    return (
        counts.crossJoin(F.broadcast(total))
        .where((F.col("total") > 0) & (n * 100 >= F.col("total") * min_pct))
        .withColumn("percentage", (hundredths.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(20,2)").cast("string"))
    )


def lookup_join(df: DataFrame, lookup: DataFrame, on: str, order: str, value: str) -> DataFrame:
    """Attach ``value`` from ``lookup`` by key, keeping rows without a match; the last duplicate key wins.

    "Last" is the greatest ``order`` (then the greatest value); the lookup is reduced to one row per key with a
    partial ``max_by`` before the left join.
    """
    one = lookup.where(F.col(value).isNotNull()).groupBy(on).agg(
        F.max_by(F.col(value), F.struct(F.col(order), F.col(value))).alias(value))
    return df.join(one, on, "left")


def column_extents(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(measure, min_value, max_value)`` per column as doubles, plus ``all`` with the extremes across them."""
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__min"), F.max(F.col(c).cast("double")).alias(f"{c}__max")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("measure"), F.col(f"{c}__min").alias("min_value"),
                     F.col(f"{c}__max").alias("max_value")) for c in columns]
    rows.append(F.struct(F.lit("all").alias("measure"),
                         F.least(*[F.col(f"{c}__min") for c in columns]).alias("min_value"),
                         F.greatest(*[F.col(f"{c}__max") for c in columns]).alias("max_value")))
    return one.select(F.inline(F.array(*rows)))


def conditional_share(df: DataFrame, by: Sequence[str], value: str, part: Column, whole: Column,
                      name: str = "share") -> DataFrame:
    """Per group, ``100 * sum(value where part) / sum(value where whole)``; NULL when the total is 0 or absent."""
    num = F.coalesce(F.sum(F.when(part, F.col(value))), F.lit(0))
    den = F.sum(F.when(whole, F.col(value)))
    return df.groupBy(*by).agg(F.when(den > 0, F.lit(100.0) * num / den).alias(name))
