"""Interleaving sources by target weights with Pfair scheduling.

A source's documents are dealt into blocks.  Its share of all weights gives block ``j`` (from 0) a release time
``floor(j / share)`` and a deadline ``ceil((j + 1) / share)``; each slot goes to the released block with the earliest
deadline.  After any number of slots every source is less than one block away from its share.

The schedule is worked out in stretches, side by side.  Which blocks are done at a slot only depends on the slots within
one block's time before it, so a stretch that starts that much earlier continues the one before it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

BLOCK_ROWS = 50
PERIOD = 500
BUCKET_ROWS = 5000  # documents of a source that are numbered in one go
BROADCAST_BLOCKS = 5_000_000  # most blocks whose slots are sent to every executor
NEAR = 1e-6  # of a slot, that rounding may move a time by


def release(block: Column, share: Column) -> Column:
    """First slot that a source's block may take."""
    return F.floor(block / share + NEAR)


def deadline(block: Column, share: Column) -> Column:
    """The slot that a source's block must come before."""
    return F.ceil((block + 1) / share - NEAR)


def schedule(shares: DataFrame, period: int) -> DataFrame:
    """``(key, block, slot)`` of sources with ``key``, ``share`` and their number of ``blocks``, for as long as two have any left.

    A stretch has ``period`` slots, or more if a source's blocks are further apart.
    """
    rows = shares.agg(F.array_sort(F.collect_list(F.struct("key", "share", "blocks"))).alias("sources")).where(F.size("sources") > 1)
    ends = F.array_sort(F.transform("sources", lambda x: deadline(x["blocks"] - 1, x["share"])))
    apart = F.ceil(1 / F.array_min(F.transform("sources", lambda x: x["share"]))) + 2
    rows = rows.select("sources", F.element_at(ends, -2).alias("end"), apart.alias("apart")).withColumn("length", F.greatest(F.lit(period), "apart"))
    rows = rows.withColumn("stretch", F.explode(F.sequence(F.lit(0), F.floor((F.col("end") - 1) / F.col("length")))))
    # a fixed number of partitions, which are not merged into one task for being small
    rows = rows.repartition(int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions")), "stretch")
    rows = rows.withColumn("first", F.col("stretch") * F.col("length")).withColumn("start", F.greatest(F.lit(0), F.col("first") - F.col("apart")))

    # at the start all blocks that are due are done, and of those released the ones due next
    rows = rows.withColumn("due", F.transform("sources", lambda x: F.floor((F.col("start") + NEAR) * x["share"])))
    begun = F.transform("sources", lambda x, i: F.when(release(F.col("due")[i], x["share"]) < F.col("start"),
                                                       F.struct(deadline(F.col("due")[i], x["share"]).alias("deadline"), i.alias("source"))))
    missing = (F.col("start") - F.aggregate("due", F.lit(0).cast("long"), lambda a, b: a + b)).cast("int")
    rows = rows.withColumn("ahead", F.transform(F.slice(F.array_sort(F.array_compact(begun)), F.lit(1), missing), lambda x: x["source"]))
    rows = rows.withColumn("done", F.transform("due", lambda n, i: n + F.array_contains("ahead", i).cast("long")))

    def earliest(done: Column, t: Column) -> Column:
        """Number of the released source whose next block has the earliest deadline."""
        due = lambda x, i: F.when(release(done[i], x["share"]) <= t, F.struct(deadline(done[i], x["share"]).alias("deadline"), i.alias("source")))
        return F.array_min(F.transform("sources", due))["source"]

    def take(now: Column, source: Column) -> Column:
        turn = F.struct(source.alias("source"), now["done"][source].alias("block"))
        return F.struct(F.transform(now["done"], lambda n, i: F.when(i == source, n + 1).otherwise(n)).alias("done"),
                        F.concat(now["turns"], F.array(turn)).alias("turns"))

    def run(now: Column, t: Column) -> Column:
        """The state after the next ``period`` slots from ``t``, whose turns are one more part."""
        begin = F.struct(now["done"].alias("done"), F.array().cast("array<struct<source:int,block:bigint>>").alias("turns"))
        slots = F.sequence(t, F.least(t + period, F.col("first") + F.col("length")) - 1)
        after = F.aggregate(slots, begin, lambda state, u: F.aggregate(F.array(earliest(state["done"], u)), state, take))
        return F.aggregate(F.array(after), now, lambda old, new: F.struct(new["done"].alias("done"), F.concat(old["parts"], F.array(new["turns"])).alias("parts")))

    begin = F.struct(F.col("done"), F.array().cast("array<array<struct<source:int,block:bigint>>>").alias("parts"))
    parts = F.aggregate(F.sequence("start", F.col("first") + F.col("length") - 1, F.lit(period).cast("long")), begin, run)["parts"]
    turns = rows.select("sources", "first", "start", F.posexplode(F.flatten(parts)).alias("nth", "turn")).withColumn("slot", F.col("start") + F.col("nth"))
    turns = turns.where("slot >= first").select(F.col("sources")[F.col("turn.source")].alias("s"), "turn.block", "slot")
    return turns.where("block < s.blocks").select("s.key", "block", "slot")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS, period: int = PERIOD,
                id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``docs`` in mixed order with ``mix_slot`` (the block's turn, from 0) and ``mix_row`` (the place in the block).

    ``weights`` maps sources to target weights above 0, 1 if missing; without it a source weighs the square root of
    its size.  Every document stays: once a source has run out its turns are left out and the others go on.  Order
    inside a source is a fixed shuffle by a hash of the id.  Documents without a source form one of their own.
    Columns with the names of the new ones are replaced; an empty table stays empty.
    """
    docs = docs.withColumn("mix_slot", F.lit(0).cast("long")).withColumn("mix_row", F.lit(0))
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    order = F.xxhash64(F.col(id_col))
    keyed = lambda *columns: docs.select(key.alias("key"), order.alias("spot"), *columns)
    n_docs = docs.count()
    buckets = max(1, n_docs // BUCKET_ROWS)
    bucket = F.pmod(F.col("spot"), F.lit(buckets)).cast("int")

    counts = keyed().groupBy("key", bucket.alias("bucket")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = counts.groupBy("key").agg(F.sum("n").alias("n"))
    if weights is None:
        weight = F.sqrt("n")
    else:
        given = F.create_map(*(F.lit(x) for k, w in weights.items() for x in ("=" + k, float(w)))) if weights else None
        weight = F.coalesce(given[F.col("key")], F.lit(1.0)) if weights else F.lit(1.0)
    weighed = sizes.withColumn("weight", weight.cast("double"))
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy())  # one row per source
    shares = weighed.select("key", share.alias("share"), F.ceil(F.col("n") / block_rows).alias("blocks"))
    turns = schedule(shares, period)

    rows = keyed(F.struct("*").alias("doc")).withColumn("bucket", bucket).join(counts.select("key", "bucket", before.alias("before")), ["key", "bucket"])
    place = F.row_number().over(Window.partitionBy("key", "bucket").orderBy("spot", F.col("doc")[id_col])) - 1 + F.col("before")
    blocks = rows.withColumn("place", place).withColumn("block", F.floor(F.col("place") / block_rows))
    blocks = blocks.join(F.broadcast(shares.select("key", "share")), "key")
    blocks = blocks.join(F.broadcast(turns) if n_docs <= BROADCAST_BLOCKS * block_rows else turns, ["key", "block"], "left")
    slot = F.coalesce("slot", deadline(F.col("block"), F.col("share")) - 1)  # the last source has no other to share with
    new = {"mix_slot": slot.cast("long"), "mix_row": (F.col("place") % block_rows).cast("int")}
    return blocks.select(*(new[c].alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns)).orderBy("mix_slot", "mix_row")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in the order of a mix that tempers the large sources."""
    return mix_sources(read_table(spark, data_dir, "documents"))
