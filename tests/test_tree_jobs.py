"""Growing and using trees takes few Spark jobs, as each one costs the driver memory and time."""

import random

import pytest

from quarry.ml.median_tree import fit_trees, predict


def jobs_of(spark, name, action):
    """How many Spark jobs ``action`` starts, and its result."""
    spark.sparkContext.setJobGroup(name, name)
    found = action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)), found


@pytest.fixture(scope="module")
def samples(spark):
    rng = random.Random(3)
    rows = [(tree, k, rng.randrange(1, 3), rng.random(), rng.choice("abc"), int(rng.random() < 0.4)) for tree in range(3) for k in range(600)]
    return spark.createDataFrame(rows, "tree int, id int, w int, x double, kind string, y int").repartition(4).localCheckpoint()


def test_one_tree(spark, samples):
    grown, _ = jobs_of(spark, "one tree", lambda: fit_trees(samples.where("tree = 0"), ["x"], "y", 12, local_rows=100).count())
    assert grown <= 90


def test_trees_over_texts(spark, samples):
    grown, _ = jobs_of(spark, "texts", lambda: fit_trees(samples.where("tree = 0"), ["x", "kind"], "y", 12, local_rows=100, texts=["kind"]).count())
    assert grown <= 150


def test_many_trees(spark, samples):
    grown, _ = jobs_of(spark, "many trees", lambda: fit_trees(samples, ["x"], "y", 12, local_rows=100).count())
    assert grown <= 100


def test_deep_tree_is_walked_at_once(spark, samples):
    model = fit_trees(samples, ["x"], "y", 12)
    walked, found = jobs_of(spark, "walk", lambda: predict(samples, model, ["x"], ["id"]).collect())
    assert walked <= 12 and len(found) == samples.count()
