"""Trees over numbers and texts against a plain recursive version."""

import random
import statistics
from collections import Counter
from math import log2

import pytest

from quarry.ml.median_tree import fit_trees, predict
from quarry.plans import reviews
from tests.oracle import assert_rows_equal, duckdb_rows


def entropy(labels):
    return -sum(n / len(labels) * log2(n / len(labels)) for n in Counter(labels).values())


def plain_tree(rows, features, texts, max_depth, node=1, depth=0):
    """``(node, depth, feature, threshold, value, label, rows)`` for rows whose last field is the label."""
    labels = [r[-1] for r in rows]
    best = None
    if len(set(labels)) > 1 and depth < max_depth:
        for f, name in enumerate(features):
            values = [r[f] for r in rows]
            for at in sorted(set(values)) if name in texts else [statistics.median(values)]:
                left = [v == at if name in texts else v <= at for v in values]
                sides = [[y for y, x in zip(labels, left) if x == side] for side in (True, False)]
                gain = round(entropy(labels) - sum(len(s) * entropy(s) for s in sides if s) / len(rows), 9)
                if best is None or gain > best[0]:
                    best = gain, name, at, left
    if best is None or len(set(best[3])) == 1:
        return [(node, depth, None, None, None, min(set(labels), key=lambda y: (-labels.count(y), y)), len(rows))]
    _, name, at, left = best
    parts = [[r for r, x in zip(rows, left) if x == side] for side in (True, False)]
    own = (node, depth, name, None if name in texts else float(at), at if name in texts else None, None, len(rows))
    return [own, *(x for k, part in enumerate(parts) for x in plain_tree(part, features, texts, max_depth, 2 * node + k, depth + 1))]


@pytest.mark.parametrize("local_rows", [10_000, 40])
def test_mixed_features(spark, local_rows):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        x, kind, shade = rng.randrange(9), rng.choice("abcÄ"), rng.choice(["x", "y"])
        rows.append((kind, float(x), shade, int(rng.random() < (0.9 if kind == "b" and x > 3 else 0.2))))
    features, texts = ["kind", "x", "shade"], ["kind", "shade"]
    frame = spark.createDataFrame([(0, k, 1, *r) for k, r in enumerate(rows)], "tree int, id int, w int, kind string, x double, shade string, y int")
    model = fit_trees(frame, features, "y", 4, local_rows, texts)
    expected = plain_tree(rows, features, texts, 4)
    assert_rows_equal(model.select("node", "depth", "feature", "threshold", "value", "label", "rows").collect(), expected)
    assert sum(r.prediction == rows[r.id][-1] for r in predict(frame, model, features, ["id"], texts=texts).collect()) > 0.75 * len(rows)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_helpful_reviews(spark, data_root, table):
    d = f"{data_root}/{table}"
    rows = duckdb_rows(d, """SELECT star_rating, total_votes, product_category, verified_purchase, (2 * helpful_votes > total_votes)::INTEGER
                             FROM (SELECT DISTINCT * FROM product_reviews) WHERE total_votes >= 1 AND star_rating IS NOT NULL
                             AND product_category IS NOT NULL AND verified_purchase IS NOT NULL""")
    expected = plain_tree(rows, reviews.HELPFUL_FEATURES, reviews.HELPFUL_TEXTS, 20)
    assert_rows_equal(reviews.helpful_review_tree(spark, d).collect(), expected)
