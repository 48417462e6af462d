"""Classification trees whose only candidate threshold per number is its median within the node.

Text features, named by ``texts``, have a candidate for each value in the node: rows of exactly that value go left.

Trees grow level by level over the whole data set at once: for every open node of every tree, one pass computes
the exact (weighted) median of each feature, the class counts on each side of it and the information gain, and
picks the best feature per node.  Rows then move to child ``2i`` (value ``<=`` threshold) or ``2i + 1``.  Bagged
trees grow together, grouped by ``(tree, node)``; a row's bootstrap count is its weight.

Rules: a node is a leaf when it is pure, at the depth limit, or when its chosen split leaves a side empty.  The
first feature wins ties on the gain rounded to 9 decimals, then the smaller text value, and a zero-gain split is
accepted.  A leaf predicts the majority label, ties to the smaller label.

The model is a table ``(tree, node, depth, fidx, feature, threshold, value, label, rows, start)`` with NULL label at
inner nodes and NULL feature at leaves; number splits have a threshold, text splits a value.  ``start`` is the node from
which one task grew the subtree that a node is in, NULL for nodes above.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quarry.ml.stats import exact_medians, long_features
from quarry.operators.checkpoint import cut_lineage

GAIN_DIGITS = 9


def _child(features: Sequence[str], texts: Sequence[str]) -> Column:
    """The child node that a row joined with its node's split goes to."""
    def chosen(kind: str, use: Sequence[str]) -> Column:
        return F.element_at(F.array(*[(F.col(f) if f in use else F.lit(None)).cast(kind) for f in features]), F.col("fidx") + 1)

    numbers = [f for f in features if f not in texts]
    right = chosen("double", numbers) > F.col("threshold")
    if texts:
        right = F.when(F.col("value").isNull(), right).otherwise(chosen("string", texts) != F.col("value"))
    return F.col("node") * 2 + F.when(right, 1).otherwise(0)


def _bits(n: Column) -> Column:
    """``n log2 n``, 0 for none."""
    return F.when(n > 0, n * F.log2(n)).otherwise(0.0)


def _scored(classes: DataFrame, split: Sequence[str]) -> DataFrame:
    """``(*split, n_left, n_right, gain)`` from the rows ``left``, ``all`` and ``total`` of each class, side and node.

    A class without rows on the left adds nothing to the gain and may be missing.
    """
    apart = _bits(F.col("left")) + _bits(F.col("all") - F.col("left")) - _bits(F.col("all"))
    found = classes.groupBy(*split).agg(F.sum("left").alias("n_left"), F.first("total").alias("total"), F.sum(apart).alias("apart"))
    n_right = F.col("total") - F.col("n_left")
    gain = (_bits(F.col("total")) - _bits(F.col("n_left")) - _bits(n_right) + F.col("apart")) / F.col("total")
    return found.select(*split, "n_left", n_right.alias("n_right"), (F.round(gain, GAIN_DIGITS) + 0.0).alias("gain"))


def class_totals(active: DataFrame, label: str) -> DataFrame:
    """``(tree, node, label, all, total)``: the rows of each class in a node, and of the node."""
    classes = active.groupBy("tree", "node", label).agg(F.sum("w").alias("all"))
    return classes.withColumn("total", F.sum("all").over(Window.partitionBy("tree", "node")))


def value_candidates(active: DataFrame, features: Sequence[str], label: str, texts: Sequence[str]) -> DataFrame:
    """As :func:`split_candidates`, with a ``value`` in place of the threshold, for every value of the text features."""
    items = [F.struct(F.lit(features.index(f)).alias("fidx"), F.lit(f).alias("feature"), F.col(f).alias("value")) for f in texts]
    split = ["tree", "node", "fidx", "feature", "value"]
    counts = active.select("tree", "node", "w", label, F.inline(F.array(*items))).groupBy(*split, label).agg(F.sum("w").alias("left"))
    found = _scored(counts.join(class_totals(active, label), ["tree", "node", label]), split)
    return found.withColumn("threshold", F.lit(None).cast("double"))


def split_candidates(active: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Per (tree, node, feature): median threshold, side sizes and information gain.

    ``active`` has ``tree, node, w, label`` and the feature columns.  Returns
    ``(tree, node, fidx, feature, threshold, n_left, n_right, gain)``.
    """
    long = long_features(active, ["tree", "node", label, "w"], features)
    group = ["tree", "node", "fidx", "feature"]
    med = exact_medians(long.withColumnRenamed("w", "n"), group).withColumnRenamed("median", "threshold")
    left = F.sum(F.when(F.col("value") <= F.col("threshold"), F.col("w")).otherwise(0))
    sides = long.join(F.broadcast(med), group).groupBy(*group, "threshold", label).agg(left.alias("left"), F.sum("w").alias("all"))
    total = F.sum("all").over(Window.partitionBy(*group, "threshold"))
    return _scored(sides.withColumn("total", total), [*group, "threshold"])


def best_splits(candidates: DataFrame) -> DataFrame:
    """The winning candidate per (tree, node): greatest rounded gain, ties to the earlier feature, then the smaller value."""
    order = [-F.col("gain"), F.col("fidx"), *[F.col(c) for c in ("value",) if c in candidates.columns]]
    best = F.min_by(F.struct(*[c for c in candidates.columns if c not in ("tree", "node")]), F.struct(*order))
    return candidates.groupBy("tree", "node").agg(best.alias("b")).select("tree", "node", "b.*")


MODEL_SCHEMA = ("tree int, node long, depth int, fidx int, feature string, threshold double, value string, label int, "
                "rows long, start long")
LOCAL_ROWS = 100_000  # most rows of a node whose subtree one task grows


def _gains(counts: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Information gain of sending ``left`` of the ``counts`` of each class to the left, one split per row."""
    bits = lambda n: n * np.log2(np.maximum(n, 1))
    total, n_left = counts.sum(axis=1), left.sum(axis=1)
    apart = (bits(left) + bits(counts - left) - bits(counts)).sum(axis=1)
    return np.round((bits(total) - bits(n_left) - bits(total - n_left) + apart) / total, GAIN_DIGITS)


def _medians(values: np.ndarray, weights: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Median of each node's values, which stand in order one node after the other; ``totals`` has the nodes' weights."""
    upto, before = np.cumsum(weights), np.cumsum(totals) - totals
    low, high = (values[np.searchsorted(upto, before + rank, side="right")] for rank in ((totals - 1) // 2, totals // 2))
    return 0.5 * low + 0.5 * high


def _best_values(codes: np.ndarray, node: np.ndarray, classes: np.ndarray, weights: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value that tells each node's classes best apart from all others, the smallest of equal ones, and its gain."""
    width = int(codes.max()) + 1
    pairs, place = np.unique(node * width + codes, return_inverse=True)
    left = np.bincount(place * counts.shape[1] + classes, weights, len(pairs) * counts.shape[1]).reshape(len(pairs), -1)
    owner, gains = pairs // width, _gains(counts[pairs // width], left)
    order = np.lexsort((pairs, -gains, owner))
    best = order[np.searchsorted(owner[order], np.arange(len(counts)))]
    return pairs[best] % width, gains[best]


def grow_subtree(rows: pd.DataFrame, features: Sequence[str], label: str, max_depth: int, texts: Sequence[str] = ()) -> pd.DataFrame:
    """Grow the subtree below one node from its rows, with the same rules as the distributed levels.

    ``rows`` holds one (tree, node) with columns ``tree, node, w``, the label and the features.  All nodes of a level
    split together; each feature's rows are sorted once and stay in order within their node.
    """
    names = {f: np.unique(rows[f].to_numpy(dtype=str)) for f in texts}  # in the order of code points
    x = [np.searchsorted(names[f], rows[f].to_numpy(dtype=str)) if f in names else rows[f].to_numpy(dtype=float) for f in features]
    labels, y = np.unique(rows[label].to_numpy(), return_inverse=True)
    w, node, width = rows["w"].to_numpy(dtype=np.int64), np.zeros(len(rows), np.int64), len(labels)
    orders = [np.argsort(v, kind="stable") for v in x]
    ids, depth, levels = np.array([rows["node"].iat[0]], np.int64), int(rows["node"].iat[0]).bit_length() - 1, []

    while len(ids):
        at = orders[0]
        counts = np.bincount(node[at] * width + y[at], w[at], len(ids) * width).reshape(-1, width).astype(np.int64)
        impure = (np.count_nonzero(counts, axis=1) > 1) & (depth < max_depth)
        chosen, gain, cut, n_left = np.full(len(ids), -1), np.full(len(ids), -np.inf), np.zeros(len(ids)), np.zeros(len(ids), np.int64)
        totals = counts.sum(axis=1)
        if impure.any():
            for f, name in enumerate(features):
                order = orders[f]
                own, v = node[order], x[f][order]
                if name in names:
                    found, gains = _best_values(v, own, y[order], w[order], counts)
                    left = v == found[own]
                else:
                    found = _medians(v, w[order], totals)
                    left = v <= found[own]
                sides = np.bincount((own * width + y[order])[left], w[order][left], counts.size).reshape(-1, width).astype(np.int64)
                if name not in names:
                    gains = _gains(counts, sides)
                better = impure & (gains > gain)
                chosen[better], gain[better], cut[better], n_left[better] = f, gains[better], found[better], sides.sum(axis=1)[better]
        split = (n_left > 0) & (n_left < totals)
        levels.append(pd.DataFrame({"node": ids, "depth": depth, "fidx": np.where(split, chosen, -1), "cut": cut,
                                    "label": labels[counts.argmax(axis=1)], "rows": totals}))
        inner = np.cumsum(split) - 1
        right = np.zeros(len(w), bool)
        for f, name in enumerate(features):
            own = at[(chosen == f)[node[at]]]
            right[own] = x[f][own] != cut[node[own]] if name in names else ~(x[f][own] <= cut[node[own]])
        orders = [order[split[node[order]]] for order in orders]
        node[orders[0]] = 2 * inner[node[orders[0]]] + right[orders[0]]
        orders = [order[np.argsort(node[order], kind="stable")] for order in orders]
        ids, depth = (2 * ids[split][:, None] + np.arange(2)).ravel(), depth + 1

    grown = pd.concat(levels, ignore_index=True)
    leaf, kind = grown["fidx"] < 0, np.array([*features, None], dtype=object)[grown["fidx"]]
    text = np.isin(grown["fidx"], [features.index(f) for f in texts])
    value = [names[f][int(c)] if t else None for f, c, t in zip(kind, grown["cut"], text)] if texts else None
    return pd.DataFrame({"tree": rows["tree"].iat[0], "node": grown["node"], "depth": grown["depth"],
                         "fidx": grown["fidx"].astype("Int32").mask(leaf), "feature": kind, "threshold": grown["cut"].mask(leaf | text),
                         "value": pd.Series(value, grown.index, dtype=object), "label": grown["label"].astype("Int32").mask(~leaf), "rows": grown["rows"], "start": rows["node"].iat[0]})


def large_nodes(active: DataFrame, label: str, more_than: int) -> DataFrame:
    """``(tree, node, rows, classes, majority)`` of the nodes with more than so many rows."""
    classes = active.groupBy("tree", "node", label).agg(F.sum("w").alias("n"), F.count("*").alias("records"))
    return classes.groupBy("tree", "node").agg(
        F.sum("n").alias("rows"), F.count("*").alias("classes"), F.sum("records").alias("records"),
        F.min_by(F.col(label), F.struct(-F.col("n"), F.col(label))).alias("majority")).where(F.col("records") > more_than)


def fit_trees(rows: DataFrame, features: Sequence[str], label: str, max_depth: int = 20,
              local_rows: int = LOCAL_ROWS, texts: Sequence[str] = ()) -> DataFrame:
    """Grow one median tree per ``tree`` value of ``rows`` (columns ``tree``, ``w``, label, features).

    ``texts`` names the features that are text; a row stands for ``w`` equal ones.

    Nodes holding more than ``local_rows`` rows split through distributed aggregations, one pass per level for all such
    nodes of all trees.  They are few, so their splits are collected and sent to the rows.  The other nodes wait until no
    larger one is left; then each grows its whole subtree inside one task.  Returns the model table, checkpointed.
    """
    feats = list(features)
    numbers = [f for f in feats if f not in texts]
    spark = rows.sparkSession
    active = cut_lineage(rows.where(F.col("w") > 0)
                         .select(F.col("tree").cast("int").alias("tree"), F.lit(1).cast("long").alias("node"),
                                 F.col("w").cast("long").alias("w"), label, *feats))
    decided = []

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        return grow_subtree(pdf, feats, label, max_depth, texts)

    def candidates(open_rows: DataFrame) -> DataFrame:
        found = split_candidates(open_rows, numbers, label).withColumn("value", F.lit(None).cast("string"))
        if not texts:
            return found
        place = F.element_at(F.array(*[F.lit(feats.index(f)) for f in numbers]), F.col("fidx") + 1)
        return found.withColumn("fidx", place).unionByName(value_candidates(open_rows, feats, label, texts))

    for depth in range(max_depth + 1):
        level = active.where(F.col("node") >= 2 ** depth)  # rows of smaller nodes stayed further up
        large = large_nodes(level, label, local_rows).collect()
        if not large:
            break
        splits = {}
        impure = [(r.tree, r.node) for r in large if r.classes > 1]
        if impure and depth < max_depth:
            wanted = F.broadcast(spark.createDataFrame(impure, "tree int, node long"))
            best = best_splits(candidates(level.join(wanted, ["tree", "node"])))
            splits = {(r.tree, r.node): r for r in best.where("n_left > 0 AND n_right > 0").collect()}
        new = []
        for r in large:
            s = splits.get((r.tree, r.node))
            new.append((r.tree, r.node, depth, *((s.fidx, s.feature, s.threshold, s.value, None) if s else (None, None, None, None, r.majority)), r.rows, None))
        decided += new
        found = F.broadcast(spark.createDataFrame(new, MODEL_SCHEMA).select("tree", "node", "fidx", "threshold", "value", F.lit(True).alias("large")))
        moved = active.join(found, ["tree", "node"], "left").where("large IS NULL OR fidx IS NOT NULL")
        node = F.when(F.col("large"), _child(feats, texts)).otherwise(F.col("node"))
        active = cut_lineage(moved.select("tree", node.alias("node"), "w", label, *feats))
    grown = active.groupBy("tree", "node").applyInPandas(grow, MODEL_SCHEMA)
    return cut_lineage(grown.unionByName(spark.createDataFrame(decided, MODEL_SCHEMA)))


def _leaf_labels(rows: pa.Table, nodes: pa.Table, features: Sequence[str], texts: Sequence[str]) -> np.ndarray:
    """The labels of the leaves that ``rows`` reach from the first of ``nodes``; a missing value goes left."""
    nodes = nodes.sort_by("node")
    ids, cuts = nodes["node"].to_numpy(), {kind: nodes[kind].to_numpy() for kind in ("threshold", "value")}
    fidx, label = (nodes[c].fill_null(-1).to_numpy() for c in ("fidx", "label"))
    values = [(rows[f].to_numpy(), rows[f].is_null().to_numpy()) for f in features]
    at, moving = np.zeros(len(rows), np.int64), np.arange(len(rows))
    while len(moving := moving[fidx[at[moving]] >= 0]):
        here, right = at[moving], np.zeros(len(moving), bool)
        for f, name in enumerate(features):
            own = fidx[here] == f
            v, missing = (part[moving[own]] for part in values[f])
            right[own] = (v != cuts["value"][here[own]] if name in texts else ~(v <= cuts["threshold"][here[own]])) & ~missing
        at[moving] = np.searchsorted(ids, 2 * ids[here] + right)
    return label[at]


def predict(rows: DataFrame, model: DataFrame, features: Sequence[str], key: Sequence[str], texts: Sequence[str] = ()) -> DataFrame:
    """Route rows ``(tree, *key, features)`` from node 1 to a leaf; returns ``(tree, *key, prediction)``.

    The few nodes that were too large for one task are sent to the rows, which walk down them.  Below, each subtree meets
    its rows in one task.
    """
    feats, at = list(features), ["tree", "node"]
    upper = model.where("start IS NULL").select(*at, "fidx", "threshold", "value", "label").collect()
    large = F.broadcast(rows.sparkSession.createDataFrame(upper, "tree int, node long, fidx int, threshold double, value string, label int"))
    rows = rows.select(F.col("tree").cast("int").alias("tree"), *key, *feats, F.lit(1).cast("long").alias("node"))
    for _ in range(max((r.node.bit_length() for r in upper if r.label is None), default=0)):
        node = F.when(F.col("fidx").isNotNull(), _child(feats, texts)).otherwise(F.col("node"))
        rows = rows.join(large, at, "left").select("tree", *key, *feats, node.alias("node"))
    schema = StructType([*rows.select("tree", *key).schema, StructField("prediction", IntegerType())])

    def route(own: pa.Table, nodes: pa.Table) -> pa.Table:
        labels = _leaf_labels(own, nodes, feats, texts) if len(own) else []
        return own.select(["tree", *key]).append_column("prediction", pa.array(labels, pa.int32()))

    below = model.where("start IS NOT NULL").select("tree", "start", "node", "fidx", "threshold", "value", "label")
    leaves = large.where("label IS NOT NULL").select(*at, F.col("label").alias("prediction"))
    ended = rows.join(leaves, at).select("tree", *key, "prediction")
    going = rows.join(leaves, at, "left_anti") if any(r.label is not None for r in upper) else rows
    found = going.groupBy(*at).cogroup(below.groupBy("tree", "start")).applyInArrow(route, schema)
    return found.unionByName(ended) if any(r.label is not None for r in upper) else found


def majority_vote(predictions: DataFrame, key: Sequence[str], prediction: str = "prediction") -> DataFrame:
    """Most frequent prediction per key, ties to the smaller label."""
    votes = predictions.groupBy(*key, prediction).agg(F.count(F.lit(1)).alias("n"))
    return votes.groupBy(*key).agg(
        F.min_by(F.col(prediction), F.struct(-F.col("n"), F.col(prediction))).alias(prediction))
