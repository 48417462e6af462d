"""Training rows, repeatable sides and folds, and bootstrap weights.

Sides and folds are pure functions of the row id and a seed, so reruns and repartitioning never move a row.
They use integer golden-ratio (Fibonacci) hashing, ``frac((id + seed) * 2^32 / phi)``: a low-discrepancy
sequence, so consecutive ids spread almost exactly evenly over [0, 1) and a 30 % side or a fifth of the rows
lands within a fraction of a percent of its target share even on a few hundred rows.  Bootstrap draws need
independence between trees instead, so they use a cryptographic hash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = tuple(f"f{i}" for i in range(1, 9))
LABEL = "y"
ID = "sample_id"
GOLDEN_MULTIPLIER = 2654435769  # round(2^32 / golden ratio)
TWO_32 = 4294967296


def training_rows(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with a value in every feature."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def golden_uniform(id_col: Column, seed: int) -> Column:
    """Low-discrepancy value in [0, 1) from an integer id (exact decimal arithmetic, no overflow)."""
    x = (id_col.cast("decimal(38,0)") + F.lit(seed)) * F.lit(GOLDEN_MULTIPLIER)
    return (F.pmod(x, F.lit(TWO_32).cast("decimal(38,0)")) / F.lit(TWO_32)).cast("double")


def hash_uniform(seed: int, *parts: Column) -> Column:
    """Pseudo-random value in [0, 1) from the first 8 hex digits of ``md5(seed:part:...)``."""
    key = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / TWO_32


def side(id_col: Column, seed: int = 100, test: float = 0.3) -> Column:
    return F.when(golden_uniform(id_col, seed) < test, "test").otherwise("train")


def fold(id_col: Column, folds: int, seed: int = 0) -> Column:
    """Fold number ``0 .. folds - 1`` spread evenly over consecutive ids (for folds over all rows)."""
    return F.least(F.floor(golden_uniform(id_col, seed) * folds), F.lit(folds - 1)).cast("int")


def stratified_folds(df: DataFrame, label: str, id_col: str, folds: int, seed: int, slices: int = 65536) -> DataFrame:
    """``df`` with ``fold``, 0 to ``folds - 1``, drawn at random but evenly from each class: sizes differ by one at most.

    Each class is ordered by a hash of the id and cut at equal ranks.  Ranks are counted in slices of the hash range, so no
    task orders a whole class.  The hash doesn't depend on the train and test sides.
    """
    value = hash_uniform(seed, F.col(id_col))
    rows = df.withColumn("_value", value).withColumn("_slice", F.floor(F.col("_value") * slices))
    counts = rows.groupBy(label, "_slice").agg(F.count("*").alias("_n"))
    ordered = Window.partitionBy(label)
    before = F.sum("_n").over(ordered.orderBy("_slice")) - F.col("_n")
    counts = counts.select(label, "_slice", before.alias("_before"), F.sum("_n").over(ordered).alias("_all"))
    rank = F.row_number().over(Window.partitionBy(label, "_slice").orderBy("_value", id_col)) - 1 + F.col("_before")
    fold_of = F.floor(rank * folds / F.col("_all")).cast("int")
    return rows.join(counts, [label, "_slice"]).withColumn("fold", fold_of).select(*df.columns, "fold")


def poisson_one(u: Column, max_k: int = 16) -> Column:
    """Inverse CDF of Poisson(1) at ``u``: the number of copies of a row in one bootstrap sample."""
    cdf, term = 0.0, math.exp(-1.0)
    expr = None
    for k in range(max_k):
        cdf += term
        term /= k + 1
        expr = F.when(u < cdf, k) if expr is None else expr.when(u < cdf, k)
    return expr.otherwise(max_k)


def bootstrap_weights(df: DataFrame, id_col: str, trees: int, seed: int) -> DataFrame:
    """One row per (tree, row) with its Poisson(1) bootstrap count ``w`` (0 means out of bag)."""
    t = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    return t.withColumn("w", poisson_one(hash_uniform(seed, F.col("tree"), F.col(id_col))))
