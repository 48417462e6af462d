from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.scales import log_bucket
from quarry.ml.split import golden_uniform, side
from quarry.plans import catalogue, interactions, quakes, reviews, weighted_graph
from tests.oracle import assert_rows_equal, duckdb_rows


def test_degree_invariants(spark, sf_dir):
    diff = weighted_graph.degree_difference(spark, sf_dir)
    assert diff.agg(F.sum("diff")).first()[0] == 0
    hist = weighted_graph.degree_difference_histogram(spark, sf_dir)
    assert hist.agg(F.sum("nodes")).first()[0] == diff.count()


def test_last_running_total_is_the_count(spark, sf_dir):
    rows = catalogue.yearly_set_running_total(spark, sf_dir).collect()
    with_year = duckdb_rows(sf_dir, "SELECT COUNT(*) FROM toy_sets WHERE year IS NOT NULL")[0][0]
    assert rows[-1].running_total == with_year
    assert all(a.running_total < b.running_total for a, b in zip(rows, rows[1:]))


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    jobs = [catalogue.top_theme_shares, reviews.product_title_clusters, interactions.qa_top_activity,
            quakes.quake_state_log_buckets, weighted_graph.heaviest_out_edge]
    before = [j(spark, sf_dir).collect() for j in jobs]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = [j(spark, sf_dir).collect() for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for a, b in zip(before, after):
        assert_rows_equal(a, b)


def _python_log_bucket(x, base=3):
    k = 0
    while base ** (k + 1) <= x + 1:
        k += 1
    return k


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10 ** 12), min_size=1, max_size=30))
def test_log_bucket_property(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x long")
    got = [r.b for r in df.select(log_bucket(F.col("x"), 3).alias("b")).collect()]
    assert got == [_python_log_bucket(x) for x in xs]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2 ** 62), min_size=1, max_size=50, unique=True),
       st.integers(min_value=1, max_value=6))
def test_side_is_a_function_of_the_id(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    a = {r.id: (r.s, r.u) for r in df.select("id", side(F.col("id")).alias("s"),
                                             golden_uniform(F.col("id"), 100).alias("u")).collect()}
    b = {r.id: (r.s, r.u) for r in df.repartition(parts).select("id", side(F.col("id")).alias("s"),
                                                                golden_uniform(F.col("id"), 100).alias("u"))
         .collect()}
    assert a == b
    assert all(0.0 <= u < 1.0 for _, u in a.values())
