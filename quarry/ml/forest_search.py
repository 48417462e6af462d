"""Forests of many sizes from one fit.

Trees grow from the root down and independently of each other.  So the first trees of a forest are a smaller forest, and
a tree cut off at some depth is the tree that a depth limit gives.  One fit of the largest setting on a fold's rows thus
holds every smaller one, and a single pass over the rows left out scores them all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Trees:
    """All nodes of a forest; a leaf has itself as both children."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    shares: np.ndarray  # of each class among a node's training rows

    def hits(self, rows: np.ndarray, labels: np.ndarray, depths: Sequence[int], counts: Sequence[int]) -> np.ndarray:
        """Rows predicted right by the first ``counts`` trees cut off at each of ``depths``."""
        at = np.repeat(self.roots[None, :], len(rows), axis=0)
        found = np.zeros((len(depths), len(counts)), np.int64)
        for depth in range(max(depths) + 1):
            if depth in depths:
                votes = self.shares[at]
                for k, count in enumerate(counts):
                    found[depths.index(depth), k] = np.count_nonzero(votes[:, :count].sum(axis=1).argmax(axis=1) == labels)
            value = np.take_along_axis(rows, self.feature[at], axis=1)
            at = np.where(value <= self.threshold[at], self.left[at], self.right[at])
        return found


def trees_of(spark: SparkSession, model: RandomForestClassificationModel, path: str) -> Trees:
    """The nodes of a fitted forest, which is saved to ``path`` for that; they are as large as the model itself."""
    model.write().save(path)
    node, split = F.col("nodeData"), F.col("nodeData.split")
    nodes = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), node["id"].alias("id"), node["leftChild"].alias("left"), node["rightChild"].alias("right"),
        split["featureIndex"].alias("feature"), F.get(split["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
        node["impurityStats"].alias("counts")).toPandas().sort_values(["tree", "id"])
    first = np.searchsorted(nodes.tree, np.arange(nodes.tree.max() + 1))  # ids count from 0 in every tree
    own, leaf = np.arange(len(nodes)), nodes.left.to_numpy() < 0
    child = lambda side: np.where(leaf, own, first[nodes.tree] + nodes[side])
    counts = np.stack(nodes.counts.to_list())
    return Trees(first, np.where(leaf, 0, nodes.feature), nodes.threshold.fillna(0.0).to_numpy(), child("left"), child("right"),
                 counts / counts.sum(axis=1, keepdims=True))


def setting_scores(held_out: DataFrame, trees: Trees, depths: Sequence[int], counts: Sequence[int], features: Sequence[str],
                   label: str) -> DataFrame:
    """``(max_depth, trees, rows, hits)`` for every setting over the rows left out."""
    schema = "max_depth int, trees int, rows long, hits long"
    shared = held_out.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((len(depths), len(counts)), np.int64), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                rows = np.stack([part[f].to_numpy(zero_copy_only=False).astype(float) for f in features], axis=1)
                total += shared.value.hits(rows, part[label].to_numpy(), depths, counts)
                n += len(rows)
        columns = [np.repeat(depths, len(counts)), np.tile(counts, len(depths)), np.full(total.size, n), total.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.int64()))],
                                         names=["max_depth", "trees", "rows", "hits"])

    scored = held_out.select(*features, label).mapInArrow(score, schema)
    return scored.groupBy("max_depth", "trees").agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits"))
