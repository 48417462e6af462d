"""Salting for joins on keys that may hold a large share of the rows.

A key is hot when it holds more than ``share`` of the big side's rows, so there are at most ``1 / share`` hot keys: a
proven bound that makes the hot-key table safe to broadcast.  A hot key's big-side rows are spread over salt buckets
of about that share by a hash of another column, and its small-side rows are repeated once per bucket; every other key
keeps salt 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SHARE = 0.001


def hot_keys(big: DataFrame, key: str, share: float = DEFAULT_SHARE) -> DataFrame:
    """``(key, salts)`` for keys holding more than ``share`` of the rows of ``big``."""
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    limit = F.col("_total") * share
    hot = counts.crossJoin(F.broadcast(total)).where(F.col("_n") > limit)
    return hot.select(key, F.ceil(F.col("_n") / limit).cast("int").alias("salts"))


def hot_keys_or_none(big: DataFrame, key: str, **kw) -> DataFrame | None:
    """The materialised hot-key table, or None when no key is hot (then joins need no salt at all)."""
    from quarry.operators.checkpoint import cut_lineage
    hot = cut_lineage(hot_keys(big, key, **kw))
    return None if hot.isEmpty() else hot


def salt_big(big: DataFrame, key: str, spread: str, hot: DataFrame | None) -> DataFrame:
    """Add ``salt``: a bucket from ``hash(spread)`` for hot keys, 0 otherwise."""
    if hot is None:
        return big.withColumn("salt", F.lit(0))
    j = big.join(F.broadcast(hot), key, "left")
    salt = F.when(F.col("salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(F.col(spread)), F.col("salts")))
    return j.withColumn("salt", salt.cast("int")).drop("salts")


def replicate_small(small: DataFrame, key: str, hot: DataFrame | None) -> DataFrame:
    """Repeat each row of a hot key once per salt bucket (``salt`` 0 .. salts - 1); others get salt 0."""
    if hot is None:
        return small.withColumn("salt", F.lit(0))
    j = small.join(F.broadcast(hot), key, "left")
    n = F.coalesce(F.col("salts"), F.lit(1))
    return j.withColumn("salt", F.explode(F.sequence(F.lit(0), n - 1))).drop("salts")
