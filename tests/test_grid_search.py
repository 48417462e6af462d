"""Folds, shared forest fits and the ranking of settings."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.ml.split import stratified_folds
from quarry.plans import training


@pytest.mark.parametrize("slices", [1, 7, 65536])
def test_folds_share_out_every_class(spark, slices):
    rng = random.Random(1)
    rows = [(k, rng.choices([0, 1, 2], [70, 29, 1])[0], "x") for k in range(3001)]
    found = stratified_folds(spark.createDataFrame(rows, "id long, y int, _other string"), "y", "id", 10, 3, slices).collect()
    assert sorted((r.id, r.y, r._other) for r in found) == rows
    sizes = Counter((r.y, r.fold) for r in found)
    for y in range(3):
        per_fold = [sizes[y, fold] for fold in range(10)]
        assert max(per_fold) - min(per_fold) <= 1
    assert {r.id: r.fold for r in found} == {r.id: r.fold for r in stratified_folds(spark.createDataFrame(rows[::-1], "id long, y int, _other string"), "y", "id", 10, 3).collect()}


def test_settings_are_ranked_by_their_mean(spark):
    scores = spark.createDataFrame([(17, 40, f, 0.5 + f / 10, 1.0) for f in range(3)] + [(18, 40, f, 0.7 - f / 10, 3.0) for f in range(3)] + [(17, 80, 0, 0.9, 2.0)],
                                   "max_depth int, trees int, fold int, accuracy double, fit_seconds double")
    found = training.ranked_settings(scores, "max_depth", "trees").orderBy("rank").collect()
    assert [(r.max_depth, r.trees, round(r.mean_accuracy, 9), r.fit_seconds) for r in found] == [(17, 80, 0.9, 2.0), (17, 40, 0.6, 1.0), (18, 40, 0.6, 3.0)]


def test_small_searches(spark, small_dir):
    train = training.search_rows(spark, small_dir)
    forests = training.forest_settings(spark, train, (2, 5), (3, 6)).collect()
    assert sorted((r.max_depth, r.trees) for r in forests) == [(2, 3), (2, 6), (5, 3), (5, 6)]
    assert sorted(r["rank"] for r in forests) == [1, 2, 3, 4] and min(r.mean_accuracy for r in forests) > 0.5
    machines = training.svm_settings(spark, train, (1.0,)).collect()
    assert {r.kernel for r in machines} == {"linear", "rbf"} and np.mean([r.mean_accuracy for r in machines]) > 0.5
