"""Model-training jobs over ``labelled_features(sample_id, f1..f8, y, amount)``.

Training rows are the rows with a value in all eight features.  The train/test side is a pure function of the
sample id and seed 100 (about 30 % test).  Median-tree jobs implement their own split rule as level-wise
Spark aggregations; the other models are MLlib estimators.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.ml import median_tree as mt
from quarry.ml.grown_forest import Forest, feature_gains, forest_hits, plant
from quarry.ml.models import (assemble, least_squares, random_fourier_features, ranked_importances,
                               regression_errors, run_parallel, side_accuracy, svm,
                               threshold_classifier, timed)
from quarry.ml.models import pca_summary as summary
from quarry.ml.split import FEATURES, ID, LABEL, bootstrap_weights, fold, side, stratified_folds, training_rows
from quarry.ml.stats import feature_medians, label_entropy as entropy_of
from quarry.ml.vector_machines import FeatureMap, fit_machines, fourier_map, machine_hits, stored_rows
from quarry.session import output_path
from quarry.sources.tables import read_table, write_table

SPLIT_SEED = 100
TEST_SHARE = 0.3
MAX_DEPTH = 20
BAGGED_TREES = 10
BOOTSTRAP_SEED = 7


def features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_features")


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(features_table(spark, data_dir))


def with_side(df: DataFrame) -> DataFrame:
    return df.withColumn("side", side(F.col(ID), SPLIT_SEED, TEST_SHARE))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row's side ('train' or 'test'), its feature array and label."""
    rows = with_side(training(spark, data_dir))
    return rows.select(ID, "side", F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features"), LABEL)


def normalize_rows(features: F.Column) -> F.Column:
    """Scale an array to unit Euclidean length; an all-zero array stays all zeros."""
    norm = F.sqrt(F.aggregate(features, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm > 0, F.transform(features, lambda x: x / norm)).otherwise(features)


def normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training(spark, data_dir)
    arr = F.array(*[F.col(f).cast("double") for f in FEATURES])
    return rows.select(ID, normalize_rows(arr).alias("features"))


def label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of training rows and the base-2 entropy of their labels."""
    e = entropy_of(training(spark, data_dir), LABEL)
    return e.select(F.col("total").cast("bigint").alias("rows"), F.col("entropy"))


def feature_medians_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of each feature per class, over non-NULL values of all rows."""
    return feature_medians(features_table(spark, data_dir), [LABEL], FEATURES)


def tree_rows(df: DataFrame) -> DataFrame:
    return df.select(F.lit(0).alias("tree"), ID, F.lit(1).cast("long").alias("w"), LABEL, *FEATURES)


def best_median_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain of splitting all training rows at each feature's median, and which feature is best."""
    rows = tree_rows(training(spark, data_dir)).withColumn("node", F.lit(1).cast("long"))
    cand = mt.split_candidates(rows, FEATURES, LABEL)
    best = mt.best_splits(cand).select("tree", "node", F.col("fidx").alias("best_fidx"))
    return cand.join(best, ["tree", "node"]).select(
        "feature", "threshold", F.col("n_left").cast("bigint").alias("n_left"), "gain",
        (F.col("fidx") == F.col("best_fidx")).alias("best"))


def fit_median_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.fit_trees(tree_rows(training(spark, data_dir)), FEATURES, LABEL, MAX_DEPTH)


def median_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the median tree on all training rows and write it as a model table."""
    model = write_table(fit_median_tree(spark, data_dir), output_path(spark, "median_tree"))
    return model.select("node", F.col("depth").cast("int").alias("depth"), "feature", "threshold",
                        F.col("label").cast("int").alias("label"), "rows")


def accuracy_of(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """``(rows, accuracy, error)`` over scored rows."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy")) \
        .withColumn("error", 1 - F.col("accuracy"))


def median_tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the median tree on the rows it was grown on."""
    rows = tree_rows(training(spark, data_dir))
    model = fit_median_tree(spark, data_dir)
    pred = mt.predict(rows, model, FEATURES, [ID])
    scored = pred.join(rows.select(ID, LABEL), ID)
    return accuracy_of(scored)


def bagged_trees_oob(spark: SparkSession, data_dir: str, trees: int = BAGGED_TREES) -> DataFrame:
    """Ten median trees on Poisson bootstrap samples, scored by out-of-bag majority vote."""
    base = training(spark, data_dir).select(ID, LABEL, *FEATURES)
    weighted = bootstrap_weights(base, ID, trees, BOOTSTRAP_SEED).select("tree", ID, "w", LABEL, *FEATURES)
    weighted = write_table(weighted, output_path(spark, "bootstrap_weights"))
    model = mt.fit_trees(weighted, FEATURES, LABEL, MAX_DEPTH)
    oob = weighted.where(F.col("w") == 0).select("tree", ID, *FEATURES)
    votes = mt.majority_vote(mt.predict(oob, model, FEATURES, [ID]), [ID])
    scored = votes.join(base.select(ID, LABEL), ID)
    acc = accuracy_of(scored)
    return acc.select(F.lit(trees).alias("trees"), F.col("rows").alias("scored"), F.col("accuracy")
                      .alias("oob_accuracy"))


# ------------------------------------------------------------------------------------------ MLlib models

FOREST_TREES = 10
FOREST_MAX_DEPTH = 30  # the deepest tree MLlib grows; stands in for "no depth limit"
FOREST_SEED = 42
GRID_DEPTHS = tuple(range(17, 26))
GRID_TREES = (40, 80, 120, 160)
GRID_FOLDS = 10
FOLD_SEED = 11
SVM_C = 1.0
SVM_GRID_C = (0.01, 0.1, 1.0, 10.0, 100.0)
RBF_GAMMA = 1.0 / 8
RBF_DIMS = 1024
RBF_SEED = 5
PCA_COMPONENTS = 8
REGRESSION_FOLDS = 5
TARGET = "amount"


def assembled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with side and feature vector, persisted for repeated fits."""
    return assemble(with_side(training(spark, data_dir)), FEATURES).select(ID, "side", LABEL, TARGET, "features").persist()


def normalized(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(normalize_rows(vector_to_array(F.col("features")))))


def kernel_map(kernel: str) -> FeatureMap | None:
    """Features that stand for a kernel; the linear one needs none."""
    return fourier_map(*random_fourier_features(RBF_GAMMA, RBF_DIMS, len(FEATURES), RBF_SEED)) if kernel == "rbf" else None


def machine_rows(df: DataFrame, part: F.Column) -> DataFrame:
    """Labels and normalised features for support vector machines, each of which learns from all parts but one."""
    features = normalize_rows(F.array(*[F.col(f).cast("double") for f in FEATURES]))
    return stored_rows(df.select(part.cast("int").alias("part"), F.col(LABEL).alias("label"), features.alias("features")))


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("side") == "train")


def linear_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on the train side, thresholded at 0.5: accuracy per side."""
    return side_accuracy(threshold_classifier(assembled(spark, data_dir), LABEL), LABEL)


def planted(df: DataFrame, trees: int = FOREST_TREES, depth: int = FOREST_MAX_DEPTH) -> Forest:
    """A forest over the train side of ``df`` that scores both sides, 0 standing for train and 1 for test."""
    fit = F.col("side") == "train"
    rows = df.select(ID, LABEL, *FEATURES, fit.alias("fit"), F.when(fit, 0).otherwise(1).alias("mark"))
    return plant(rows, FEATURES, LABEL, ID, trees, depth, FOREST_SEED)


def forest_sides(df: DataFrame, trees: int = FOREST_TREES, depth: int = FOREST_MAX_DEPTH) -> DataFrame:
    """``(side, rows, accuracy)`` of a forest fit on the train side."""
    hits = forest_hits(planted(df, trees, depth), (depth,), (trees,))
    return hits.select(F.when(F.col("mark") == 0, "train").otherwise("test").alias("side"), "rows", (F.col("hits") / F.col("rows")).alias("accuracy"))


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10-tree forest fit on the train side: accuracy on both sides."""
    return forest_sides(with_side(training(spark, data_dir)))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature adds to the forest, and its rank."""
    train = _train(with_side(training(spark, data_dir)))
    return ranked_importances(feature_gains(planted(train)), FEATURES, spark)


def search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train side as one written table with features, their vector and stratified folds, for all fits of a search."""
    train = _train(with_side(training(spark, data_dir)))
    rows = assemble(stratified_folds(train, LABEL, ID, GRID_FOLDS, FOLD_SEED), FEATURES)
    return write_table(rows.select(ID, "fold", LABEL, *FEATURES, "features"), output_path(spark, "search_rows"))


def ranked_settings(scores: DataFrame, *ties: F.Column | str) -> DataFrame:
    """Mean accuracy over the folds per setting, and its rank from 1; ``ties`` say which of two equal settings is first."""
    keys = [c for c in scores.columns if c not in ("fold", "accuracy", "fit_seconds")]
    # rounded, as the order in which the folds are added up must not decide between equal settings
    means = scores.groupBy(*keys).agg(F.round(F.avg("accuracy"), 12).alias("mean_accuracy"), F.avg("fit_seconds").alias("fit_seconds"))
    return means.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_accuracy"), *ties)))  # a row per setting


def forest_settings(spark: SparkSession, train: DataFrame, depths: tuple = GRID_DEPTHS, trees: tuple = GRID_TREES) -> DataFrame:
    """``(max_depth, trees, mean_accuracy, fit_seconds, rank)`` for every setting over all folds.

    Each fold grows the deepest and largest forest once, which holds the others; ``fit_seconds`` is the time of that.
    """
    def task(held: int):
        def run():
            out = F.col("fold") == held
            rows = train.select(ID, LABEL, *FEATURES, (~out).alias("fit"), F.when(out, 0).alias("mark"))
            scores, seconds = timed(lambda: forest_hits(plant(rows, FEATURES, LABEL, ID, max(trees), max(depths), FOREST_SEED + held), depths, trees).collect())
            return [(r.max_depth, r.trees, held, r.hits / r.rows, seconds) for r in scores]
        return run

    found = run_parallel([task(held) for held in range(GRID_FOLDS)], workers=3)
    scores = spark.createDataFrame(found, "max_depth int, trees int, fold int, accuracy double, fit_seconds double")
    return ranked_settings(scores, "max_depth", "trees")


def svm_settings(spark: SparkSession, train: DataFrame, penalties: tuple = SVM_GRID_C) -> DataFrame:
    """``(kernel, c, mean_accuracy, fit_seconds, rank)`` for every setting over all folds.

    All machines of a kernel learn in the same passes; ``fit_seconds`` is the time of those.
    """
    rows = machine_rows(train, F.col("fold"))
    machines = [(c, held) for c in penalties for held in range(GRID_FOLDS)]

    def task(kernel: str):
        def run():
            weights, seconds = timed(lambda: fit_machines(rows, machines, kernel_map(kernel)))
            hits = machine_hits(rows, weights, kernel_map(kernel)).collect()
            return [(kernel, *machines[r.machine], r.hits / r.rows, seconds) for r in hits if r.part == machines[r.machine][1]]
        return run

    found = run_parallel([task(kernel) for kernel in ("linear", "rbf")])
    scores = spark.createDataFrame(found, "kernel string, c double, fold int, accuracy double, fit_seconds double")
    return ranked_settings(scores, "c", F.desc("kernel"))


def refitted(sides: DataFrame, best: DataFrame) -> DataFrame:
    """The best setting with the accuracy of its refitted model on either side."""
    accuracy = [F.max(F.when(F.col("side") == x, F.col("accuracy"))).alias(f"{x}_accuracy") for x in ("train", "test")]
    return best.crossJoin(sides.agg(*accuracy))


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forests of depth 17 to 25 and 40 to 160 trees, ranked by their mean accuracy over ten folds."""
    return forest_settings(spark, search_rows(spark, data_dir)).select("max_depth", "trees", "mean_accuracy", "rank")


def forest_grid_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best forest of the search, fitted again on the whole train side, with its accuracy on both sides."""
    best = forest_settings(spark, search_rows(spark, data_dir)).where("rank = 1").select("max_depth", "trees", "mean_accuracy")
    best = write_table(best, output_path(spark, "best_forest"))
    depth, trees, _ = best.first()
    return refitted(forest_sides(with_side(training(spark, data_dir)), trees, depth), best)


def svm_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support vector classifiers by kernel and penalty, ranked by their mean accuracy over ten folds."""
    return svm_settings(spark, search_rows(spark, data_dir)).select("kernel", "c", "mean_accuracy", "rank")


def svm_grid_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best support vector classifier of the search, fitted again on the whole train side, with its accuracy on both."""
    best = svm_settings(spark, search_rows(spark, data_dir)).where("rank = 1").select("kernel", "c", "mean_accuracy")
    best = write_table(best, output_path(spark, "best_svm"))
    kernel, c, _ = best.first()
    return refitted(svm_sides(with_side(training(spark, data_dir)), kernel, c), best)


def svm_sides(df: DataFrame, kernel: str, c: float) -> DataFrame:
    """``(side, rows, accuracy)`` of a support vector machine fit on the train side."""
    rows = machine_rows(df, F.when(F.col("side") == "train", 0).otherwise(1))
    hits = machine_hits(rows, fit_machines(rows, [(c, 1)], kernel_map(kernel)), kernel_map(kernel))
    return hits.select(F.when(F.col("part") == 0, "train").otherwise("test").alias("side"), "rows", (F.col("hits") / F.col("rows")).alias("accuracy"))


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear hinge-loss classifier (C = 1) on row-normalised features: accuracy per side."""
    df = normalized(assembled(spark, data_dir))
    train = _train(df)
    return side_accuracy(svm(SVM_C, train.count(), LABEL).fit(train).transform(df), LABEL)


def rbf_svm_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """RBF-kernel classifier (gamma 1/8, C = 1) approximated by 1024 random Fourier features."""
    return svm_sides(with_side(training(spark, data_dir)), "rbf", SVM_C)


def pca_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of the unscaled train-side features."""
    pdf = summary(_train(assembled(spark, data_dir)), "features", PCA_COMPONENTS)
    return spark.createDataFrame(pdf, "component int, variance_ratio double, singular_value double")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of amount on the features (train side), scored on the test side."""
    df = assembled(spark, data_dir)
    model = least_squares(_train(df), TARGET).fit(_train(df))
    scored = model.transform(df.where(F.col("side") == "test"))
    return regression_errors(scored, TARGET).select("mae", "rmse", "rae", "rse", "r2")


def cross_validate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold held-out RMSE and R squared of the least-squares model of amount."""
    df = assembled(spark, data_dir).withColumn("rfold", fold(F.col(ID), REGRESSION_FOLDS, 0) + 1)

    def task(f: int):
        def run():
            model = least_squares(df, TARGET).fit(df.where(F.col("rfold") != f))
            return [model.transform(df.where(F.col("rfold") == f)).select("rfold", TARGET, "prediction")]
        return run
    parts = run_parallel([task(f) for f in range(1, REGRESSION_FOLDS + 1)], workers=REGRESSION_FOLDS)
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    out = regression_errors(scored, TARGET, by=["rfold"])
    return out.select(F.col("rfold").cast("int").alias("fold"), "rows", "rmse", "r2")


# DuckDB SQL stating what the training-data jobs return; the tests compare each job with it.
_TRAINING = ("(SELECT * FROM labelled_features WHERE f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL AND "
             "f4 IS NOT NULL AND f5 IS NOT NULL AND f6 IS NOT NULL AND f7 IS NOT NULL AND f8 IS NOT NULL)")
_SIDE = ("CASE WHEN CAST(((sample_id::HUGEINT + 100) * 2654435769) % 4294967296 AS DOUBLE) / 4294967296 < 0.3 "
         "THEN 'test' ELSE 'train' END")

TRAIN_TEST_SPLIT_SQL = f"""
SELECT sample_id, {_SIDE} AS side, [f1, f2, f3, f4, f5, f6, f7, f8]::DOUBLE[] AS features, y FROM {_TRAINING}
"""

NORMALIZED_FEATURES_SQL = f"""
SELECT sample_id, CASE WHEN n > 0 THEN [f1 / n, f2 / n, f3 / n, f4 / n, f5 / n, f6 / n, f7 / n, f8 / n]
                        ELSE [f1, f2, f3, f4, f5, f6, f7, f8] END::DOUBLE[] AS features
FROM (SELECT *, sqrt(f1*f1 + f2*f2 + f3*f3 + f4*f4 + f5*f5 + f6*f6 + f7*f7 + f8*f8) AS n FROM {_TRAINING})
"""

LABEL_ENTROPY_SQL = f"""
WITH c AS (SELECT y, COUNT(*) AS n FROM {_TRAINING} GROUP BY y), t AS (SELECT SUM(n) AS total FROM c)
SELECT total::BIGINT AS rows, COALESCE(-SUM((n / total) * log2(n / total)), 0) + 0.0 AS entropy FROM c, t GROUP BY total
"""

FEATURE_MEDIANS_BY_LABEL_SQL = """
SELECT y, feature, median(value) AS median FROM (
  UNPIVOT labelled_features ON f1, f2, f3, f4, f5, f6, f7, f8 INTO NAME feature VALUE value)
WHERE value IS NOT NULL GROUP BY y, feature
"""

BEST_MEDIAN_SPLIT_SQL = f"""
WITH t AS {_TRAINING},
l AS (SELECT y, feature, value::DOUBLE AS value FROM (UNPIVOT t ON f1, f2, f3, f4, f5, f6, f7, f8
      INTO NAME feature VALUE value)),
m AS (SELECT feature, median(value) AS threshold FROM l GROUP BY feature),
s AS (SELECT l.feature, m.threshold, l.value <= m.threshold AS left_side, y, COUNT(*) AS n
      FROM l JOIN m ON l.feature = m.feature GROUP BY ALL),
h AS (SELECT feature, threshold, left_side, SUM(n) AS total,
             -SUM((n / tot) * log2(n / tot)) AS e
      FROM (SELECT *, SUM(n) OVER (PARTITION BY feature, left_side) AS tot FROM s) GROUP BY ALL),
root AS (SELECT -SUM((n / total) * log2(n / total)) AS h, MAX(total) AS total
         FROM (SELECT y, COUNT(*) AS n, SUM(COUNT(*)) OVER () AS total FROM t GROUP BY y)),
g AS (SELECT feature, threshold, COALESCE(SUM(h.total) FILTER (WHERE left_side), 0)::BIGINT AS n_left,
             round(root.h - SUM(h.total * e) / root.total, 9) AS gain
      FROM h, root GROUP BY feature, threshold, root.h, root.total)
SELECT feature, threshold, n_left, gain,
       feature = (SELECT feature FROM g ORDER BY gain DESC, feature LIMIT 1) AS best
FROM g
"""
