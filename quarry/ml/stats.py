"""Label entropy, exact medians and information gain as grouped aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def long_features(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """``(*keys, fidx, feature, value)``: one row per row and feature (``fidx`` keeps the feature order)."""
    items = [F.struct(F.lit(i).alias("fidx"), F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
             for i, f in enumerate(features)]
    return df.select(*keys, F.inline(F.array(*items)))


def entropy_from_counts(counts: DataFrame, by: Sequence[str], n: str = "n") -> DataFrame:
    """``(*by, total, entropy)``: base-2 Shannon entropy of the class counts ``n`` in each group."""
    tot = counts.groupBy(*by).agg(F.sum(n).alias("total"))
    j = counts.join(tot, list(by)) if by else counts.crossJoin(tot)
    p = F.col(n) / F.col("total")
    return j.groupBy(*by).agg(F.first("total").alias("total"),
                              (-F.sum(F.when(p > 0, p * F.log2(p)).otherwise(0.0)) + F.lit(0.0)).alias("entropy"))


def label_entropy(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))
    return entropy_from_counts(counts, by)


def rounded(value: Column, bits: int = 12) -> Column:
    """A double rounded to its first ``bits`` binary digits, which keeps the order of values.

    Adding and taking away a large multiple of the value leaves just those digits; values too large for that stay.
    """
    large = value * F.lit(2.0 ** (53 - bits) + 1)
    return F.when(F.abs(value) < 2.0 ** 900, large - (large - value)).otherwise(value)


def exact_medians(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(*by, median)`` of values that occur ``n`` times: the middle value, or the mean of the two middle ones.

    ``counts`` has the columns ``by``, ``value`` and ``n``, and may repeat a value; NULL values don't count.  The
    values are first counted by their first 12 binary digits, and then exactly among those whose digits hold the middle
    ranks.  So a task sorts at most 2,048 rows for each doubling of a group's values, and then one such share of them.
    The digits of the middle, one or two rows a group, are sent to the values, which are not shuffled.
    """
    group = Window.partitionBy("group")
    values = counts.where("value IS NOT NULL AND n > 0").select(
        F.struct(*by).alias("group"), rounded(F.col("value")).alias("near"), "value", "n")

    def middle(sizes: DataFrame, order: str) -> DataFrame:
        upto = F.col("skipped") + F.sum("n").over(group.orderBy(order))
        return sizes.withColumn("upto", upto).where("upto > (total - 1) div 2 AND upto - n <= total div 2")

    near = values.groupBy("group", "near").agg(F.sum("n").alias("n")).select(
        "*", F.sum("n").over(group).alias("total"), F.lit(0).alias("skipped"))
    kept = middle(near, "near").select("group", "near", "total",
                                       F.min(F.col("upto") - F.col("n")).over(group).alias("skipped"))
    exact = values.join(F.broadcast(kept), ["group", "near"]).groupBy("group", "total", "skipped", "value").agg(F.sum("n").alias("n"))
    median = 0.5 * F.min("value") + 0.5 * F.max("value")
    return middle(exact, "value").groupBy("group").agg(median.alias("median")).select("group.*", "median")


def feature_medians(df: DataFrame, by: Sequence[str], features: Sequence[str]) -> DataFrame:
    """``(*by, feature, median)`` over non-NULL values."""
    counts = long_features(df, by, features).groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    return exact_medians(counts, [*by, "feature"])
