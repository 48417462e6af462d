"""Documents drawn from a corpus so that their words are distributed like those of a target.

Features are the runs of words of a text, hashed into a fixed number of buckets.  A bucket gains what its share in the
target exceeds its share in the corpus by, on a log scale.  Adding Gumbel noise to the summed gains and taking the highest
scores draws documents without replacement in proportion to their importance.

Texts are scanned once: the buckets of their features are written as a table, from which both the counts and the scores
come.  Only the counts of the buckets, whose number is a parameter, go through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import output_path
from quarry.sources.tables import read_table, write_table

SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # everything in ASCII but digits and lower-case letters
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SCALE = 1000  # gains and scores are whole thousandths


def run_patterns(longest: int) -> list[regex.Pattern]:
    """One pattern for each number of words up to ``longest``; words stand between single spaces."""
    return [regex.compile(rb"(?<= )[^ ]+(?: [^ ]+){%d}(?= )" % more) for more in range(longest)]


def feature_hashes(text: str | None, patterns: list[regex.Pattern]) -> tuple[int, list[int]]:
    """Number of words of a text, and the checksum of each run of words."""
    spaced = b" %b " % SEPARATORS.sub(b" ", (text or "").encode("utf-8", "surrogatepass").translate(LOWER)).strip(b" ")
    runs = [[crc32(found[0]) for found in pattern.finditer(spaced, overlapped=True)] for pattern in patterns]
    return len(runs[0]), [x for run in runs for x in run]


def bucketed(texts: DataFrame, id_col: str, text_col: str, longest: int, buckets: int) -> DataFrame:
    """``(id, n_words, features)``: the bucket of every feature of a text, packed."""
    kind = np.min_scalar_type(buckets - 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = run_patterns(longest)
        for batch in batches:
            n_words, packed = [], []
            for text in batch["text"]:
                n, hashes = feature_hashes(text.as_py(), patterns)
                n_words.append(n)
                packed.append((np.array(hashes, np.int64) % buckets).astype(kind).tobytes())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n_words, pa.int64()), pa.array(packed, pa.binary())], names=["id", "n_words", "features"])

    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> list[int]:
    """How many features fall into each bucket, over all texts."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["features"]:
                total += np.bincount(np.frombuffer(packed.as_buffer(), kind), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = [0] * buckets
    for bucket, n in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Whole thousandths of the log ratio of each bucket's share in the target to that in the corpus, both plus one."""
    n, corpus_all, target_all = len(corpus), sum(corpus), sum(target)
    return np.array([floor(SCALE * log((t + 1) * (corpus_all + n) / ((s + 1) * (target_all + n)))) for s, t in zip(corpus, target)], np.int64)


def gumbel(id_col: str, seed: int) -> Column:
    """Noise in whole thousandths that depends on the seed and an id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-SCALE * F.log(-F.log(share)))


def in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their place in an order over all of them, from 1, as ``place``; no task sees more than its part."""
    spark = rows.sparkSession
    numbered = rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id())
    numbered = write_table(numbered, output_path(spark, "ordered")).withColumn("part", F.shiftright("place", 33))
    sizes = numbered.groupBy("part").agg(F.count("*").alias("n"))  # a row for each task that sorted
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.col("place").bitwiseAND(2**33 - 1) + F.col("before") + 1
    return numbered.join(F.broadcast(before), "part").withColumn("place", place).drop("part", "before")


def target_scores(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
                  least_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_features, weight, score, rank)`` for every row of ``docs``; drawn rows have a rank, from 1.

    Words are runs of digits, letters a-z (A-Z count as those) and characters beyond ASCII; features all runs of up to
    ``longest`` words.  ``percent`` of the rows with ``least_words`` words or more are drawn, the highest scores first, then
    the smaller ids, nulls last.  Null and empty texts have no features and weight 0.  Repeated rows are drawn each for
    itself.  An empty target weighs all features by their rarity in ``docs``.  Other columns are ignored.
    """
    path = output_path(docs.sparkSession, "features")
    features = write_table(bucketed(docs, id_col, text_col, longest, buckets), path)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(bucketed(target, text_col, text_col, longest, buckets), buckets))
    kind = np.min_scalar_type(buckets - 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(packed.as_buffer(), kind) for packed in batch["features"]]
            n, weight = [len(x) for x in found], [int(gains[x].sum()) for x in found]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_words"], pa.array(n, pa.int64()), pa.array(weight, pa.int64())],
                                             names=["id", "n_words", "n_features", "weight"])

    weighed = features.mapInArrow(weigh, f"id {features.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    weighed = weighed.withColumn("score", F.col("weight") + gumbel("id", seed)).withColumn("long_enough", F.col("n_words") >= least_words)
    drawn = features.where(F.col("n_words") >= least_words).count() * percent // 100
    placed = in_order(weighed, F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("id"))
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` that are drawn, with all their columns; settings and odd rows as in :func:`target_scores`.

    Rows that share an id come together, if one of them is drawn.
    """
    drawn = target_scores(docs, target, id_col=id_col, **settings).where("rank IS NOT NULL").select(F.col(id_col).alias("drawn_id"))
    return docs.join(drawn, docs[id_col].eqNullSafe(drawn["drawn_id"]), "left_semi")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn towards the words of the benchmark; scores of all."""
    return target_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
