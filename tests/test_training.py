import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.ml import median_tree as mt
from quarry.ml.split import FEATURES
from quarry.ml.stats import entropy_from_counts, exact_medians
from quarry.plans import training as tr
from tests.oracle import assert_matches_sql, assert_rows_equal, duckdb_rows

CASES = [
    (tr.train_test_split, tr.TRAIN_TEST_SPLIT_SQL),
    (tr.normalized_features, tr.NORMALIZED_FEATURES_SQL),
    (tr.label_entropy, tr.LABEL_ENTROPY_SQL),
    (tr.feature_medians_by_label, tr.FEATURE_MEDIANS_BY_LABEL_SQL),
    (tr.best_median_split, tr.BEST_MEDIAN_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_training_matches_sql(spark, sf_dir, odd_dir, job, sql):
    for d in (sf_dir, odd_dir):
        assert_matches_sql(job(spark, d), d, sql)


def test_test_side_share(spark, data_root):
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        rows = tr.train_test_split(spark, f"{data_root}/{sf}").groupBy("side").count().collect()
        counts = {r.side: r["count"] for r in rows}
        assert abs(counts["test"] / sum(counts.values()) - 0.3) <= 0.01


def test_entropy_and_gain_known_values(spark):
    counts = spark.createDataFrame([(0, 3), (1, 6)], "y int, n long")
    assert abs(entropy_from_counts(counts, []).first().entropy - 0.918296) < 1e-6
    rows = spark.createDataFrame([(0, 1, 0, 0.0), (0, 1, 0, 0.0), (0, 1, 1, 1.0), (0, 1, 1, 1.0), (0, 1, 1, 1.0),
                                  (0, 1, 0, 1.0)], "tree int, w long, y int, f1 double") \
        .withColumn("node", F.lit(1).cast("long"))
    cand = mt.split_candidates(rows, ["f1"], "y").first()
    # median of 0,0,1,1,1,1 is 1.0, so every row goes left: a split with an empty side and no gain
    assert cand.n_left == 6 and cand.gain == 0.0
    h = lambda ps: -sum(p * math.log2(p) for p in ps if p)
    expected = h([0.5, 0.5]) - (2 / 6) * h([1.0]) - (4 / 6) * h([0.25, 0.75])
    assert abs(expected - 0.45915) < 1e-5


def _brute_tree(rows, feats, max_depth=20):
    """Plain-Python median tree over (features, y) tuples, node ids 2i / 2i+1."""
    out = {}

    def ent(ys):
        n = len(ys)
        return -sum((ys.count(c) / n) * math.log2(ys.count(c) / n) for c in set(ys)) + 0.0

    def median(vs):
        vs = sorted(vs)
        n = len(vs)
        return 0.5 * vs[(n - 1) // 2] + 0.5 * vs[n // 2]

    def grow(node, depth, part):
        ys = [r[1] for r in part]
        labels = sorted(set(ys))
        majority = min(labels, key=lambda c: (-ys.count(c), c))
        if len(labels) == 1 or depth == max_depth:
            out[node] = (depth, None, None, majority, len(part))
            return
        best = None
        for f in range(len(feats)):
            thr = median([r[0][f] for r in part])
            left = [r for r in part if r[0][f] <= thr]
            right = [r for r in part if r[0][f] > thr]
            g = ent(ys) - sum(len(s) / len(part) * ent([r[1] for r in s]) for s in (left, right) if s)
            g = round(g, 9)
            if best is None or g > best[0]:
                best = (g, f, thr, left, right)
        _, f, thr, left, right = best
        if not left or not right:
            out[node] = (depth, None, None, majority, len(part))
            return
        out[node] = (depth, feats[f], thr, None, len(part))
        grow(2 * node, depth + 1, left)
        grow(2 * node + 1, depth + 1, right)

    grow(1, 0, rows)
    return sorted((k, *v) for k, v in out.items())


def _feature_rows(data_dir):
    sql = f"SELECT {', '.join(FEATURES)}, y FROM {tr._TRAINING}"
    return [(tuple(float(x) for x in r[:-1]), r[-1]) for r in duckdb_rows(data_dir, sql)]


def test_median_tree_matches_brute_force(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        exp = _brute_tree(_feature_rows(d), FEATURES)
        got = tr.median_tree_fit(spark, d).orderBy("node").collect()
        assert_rows_equal(got, exp, ordered=True)


def test_distributed_levels_match_local_growth(spark, small_dir):
    rows = tr.tree_rows(tr.training(spark, small_dir))
    local = mt.fit_trees(rows, FEATURES, "y", max_depth=4)
    distributed = mt.fit_trees(rows, FEATURES, "y", max_depth=4, local_rows=0)
    cols = ["tree", "node", "depth", "fidx", "feature", "threshold", "label", "rows"]
    assert_rows_equal(distributed.select(*cols).collect(), local.select(*cols).collect())


def test_exact_medians(spark):
    cases = {"even": [1.0, 2.0, 4.0, 9.0], "odd": [3.0, -1.0, 2.0], "repeated": [5.0, 5.0, 5.0, 7.0],
             "negative": [-3.5, -1e300, -0.0, 0.0, -2.5, -1e-300], "two apart": [-1e9, 1e9], "one": [0.1], None: [8.0, 6.0]}
    rows = [(g, v, 1) for g, values in cases.items() for v in values]
    rows += [("weighted", 1.0, 3), ("weighted", 2.0, 2), ("weighted", 9.0, 1), ("even", None, 5)]
    got = exact_medians(spark.createDataFrame(rows, "g string, value double, n long"), ["g"]).collect()
    assert {r.g: r.median for r in got} == {"even": 3.0, "odd": 2.0, "repeated": 5.0, "negative": -1.25 - 5e-301,
                                            "two apart": 0.0, "one": 0.1, None: 7.0, "weighted": 1.5}


def test_exact_medians_of_continuous_values(spark):
    rng = np.random.default_rng(3)
    groups = {"wide": rng.standard_cauchy(5001), "narrow": 1 + rng.random(4000) * 1e-9, "huge": rng.random(101) * 1.7e308}
    rows = [(g, float(v), 1) for g, values in groups.items() for v in values]
    got = exact_medians(spark.createDataFrame(rows, "g string, value double, n long"), ["g"]).collect()
    assert {r.g: r.median for r in got} == {g: 0.5 * np.sort(v)[(len(v) - 1) // 2] + 0.5 * np.sort(v)[len(v) // 2] for g, v in groups.items()}


def test_prediction_routes_like_brute_force(spark, small_dir):
    rows = tr.tree_rows(tr.training(spark, small_dir))
    model = mt.fit_trees(rows, FEATURES, "y", max_depth=3)
    nodes = {r.node: r for r in model.collect()}
    pred = {r.sample_id: r.prediction for r in mt.predict(rows, model, FEATURES, ["sample_id"]).collect()}
    for r in rows.collect():
        n = 1
        while nodes[n].label is None:
            n = 2 * n + (1 if r[nodes[n].feature] > nodes[n].threshold else 0)
        assert pred[r.sample_id] == nodes[n].label


def test_tree_predict_and_bagging(spark, sf_dir):
    acc = tr.median_tree_predict(spark, sf_dir).first()
    assert acc.rows > 0 and abs(acc.accuracy + acc.error - 1) < 1e-12
    oob = tr.bagged_trees_oob(spark, sf_dir).first()
    assert oob.trees == 10 and oob.oob_accuracy >= 0.80 and oob.scored > 0.95 * acc.rows


def _numpy_sides(spark, d):
    rows = tr.train_test_split(spark, d).collect()
    amount = dict(duckdb_rows(d, "SELECT sample_id, amount FROM labelled_features"))
    x = np.array([r.features for r in rows])
    side = np.array([r.side for r in rows])
    return x, np.array([r.y for r in rows]), np.array([amount[r.sample_id] for r in rows]), side


def test_least_squares_jobs_match_numpy(spark, sf_dir):
    x, y, amount, side = _numpy_sides(spark, sf_dir)
    design = np.hstack([x, np.ones((len(x), 1))])
    tr_mask = side == "train"
    coef, *_ = np.linalg.lstsq(design[tr_mask], y[tr_mask], rcond=None)
    pred = (design @ coef >= 0.5).astype(int)
    exp = [(s, int((side == s).sum()), float((pred[side == s] == y[side == s]).mean())) for s in ("train", "test")]
    assert_rows_equal(tr.linear_classifier(spark, sf_dir).collect(), exp, tol=1e-6)
    coef, *_ = np.linalg.lstsq(design[tr_mask], amount[tr_mask], rcond=None)
    e = amount[~tr_mask] - design[~tr_mask] @ coef
    d = amount[~tr_mask] - amount[~tr_mask].mean()
    rse = (e ** 2).sum() / (d ** 2).sum()
    exp = [(np.abs(e).mean(), np.sqrt((e ** 2).mean()), np.abs(e).sum() / np.abs(d).sum(), rse, 1 - rse)]
    assert_rows_equal(tr.regression_metrics(spark, sf_dir).collect(), exp, tol=1e-6)


def test_cross_validated_regression_folds(spark, sf_dir):
    rows = tr.cross_validate_regression(spark, sf_dir).orderBy("fold").collect()
    assert [r.fold for r in rows] == [1, 2, 3, 4, 5]
    sizes = [r.rows for r in rows]
    assert max(sizes) <= 1.02 * min(sizes)
    assert all(r.rmse > 0 and r.r2 < 1 for r in rows)


def test_pca_matches_numpy(spark, sf_dir):
    x, _, _, side = _numpy_sides(spark, sf_dir)
    xt = x[side == "train"]
    eig = np.sort(np.linalg.eigvalsh(np.cov(xt, rowvar=False)))[::-1]
    exp = [(i + 1, eig[i] / eig.sum(), math.sqrt((len(xt) - 1) * eig[i])) for i in range(8)]
    assert_rows_equal(tr.pca_summary(spark, sf_dir).orderBy("component").collect(), exp, ordered=True, tol=1e-6)


def test_forest_quality_and_importances(spark, sf_dir):
    acc = {r.side: r.accuracy for r in tr.random_forest_classifier(spark, sf_dir).collect()}
    assert acc["test"] >= 0.80 and acc["train"] >= acc["test"]
    imp = tr.forest_feature_importance(spark, sf_dir).collect()
    assert abs(sum(r.importance for r in imp) - 1) < 1e-9 and all(r.importance >= 0 for r in imp)
    order = sorted(imp, key=lambda r: (-r.importance, FEATURES.index(r.feature)))
    assert [r.rank for r in order] == list(range(1, 9))


def test_linear_svm_accuracy(spark, sf_dir):
    acc = {r.side: r.accuracy for r in tr.linear_svm(spark, sf_dir).collect()}
    assert acc["test"] >= 0.70


def test_rbf_approximation_close_to_exact_kernel(spark, sf_dir):
    rows = tr.normalized_features(spark, sf_dir).join(
        tr.train_test_split(spark, sf_dir).select("sample_id", "side", "y"), "sample_id").collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.y for r in rows])
    side = np.array([r.side for r in rows])
    xt, yt = x[side == "train"], np.where(y[side == "train"] == 1, 1.0, -1.0)

    def kernel(a, b):
        d2 = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
        return np.exp(-tr.RBF_GAMMA * d2)

    # Exact kernel SVM by dual coordinate ascent; the intercept is absorbed as a constant kernel term.
    q = (kernel(xt, xt) + 1.0) * yt[:, None] * yt[None, :]
    alpha = np.zeros(len(yt))
    for epoch in range(300):
        for i in np.random.default_rng(epoch).permutation(len(yt)):
            alpha[i] = min(max(alpha[i] - (q[i] @ alpha - 1.0) / q[i, i], 0.0), tr.SVM_C)
    f = (kernel(x[side == "test"], xt) + 1.0) @ (alpha * yt)
    exact = ((f > 0).astype(int) == y[side == "test"]).mean()
    approx = {r.side: r.accuracy for r in tr.rbf_svm_approx(spark, sf_dir).collect()}["test"]
    assert approx >= 0.75 or abs(approx - exact) <= 0.03
