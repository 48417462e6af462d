import pytest
from pyspark.sql import Row

from quarry.plans import catalogue as cat
from quarry.operators.relational import share_of_total
from tests.oracle import assert_matches_sql

CASES = [
    (cat.catalogue_load, cat.CATALOGUE_COUNTS_SQL, False),
    (cat.top_level_themes, cat.ROOT_THEMES_SQL, False),
    (cat.top_themes_by_sets, cat.TOP_ROOT_THEMES_BY_SETS_SQL, True),
    (cat.top_theme_shares, cat.ROOT_THEME_SHARES_SQL, True),
    (cat.sub_theme_set_counts, cat.CHILD_THEME_SET_COUNTS_SQL, True),
    (cat.yearly_set_running_total, cat.YEARLY_SET_RUNNING_TOTAL_SQL, True),
    (cat.sets_unknown_theme, cat.UNKNOWN_THEME_SETS_SQL, False),
    (cat.large_set_selection, cat.LARGE_SETS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_catalogue_matches_sql(spark, sf_dir, odd_dir, job, sql, ordered):
    for d in (sf_dir, odd_dir):
        assert_matches_sql(job(spark, d), d, sql, ordered=ordered)


def test_catalogue_load_registers_views(spark, small_dir):
    cat.catalogue_load(spark, small_dir).collect()
    cols = [c.name for c in spark.catalog.listColumns("themes")]
    assert cols == ["id", "name", "parent_id"]
    cat.catalogue_load(spark, small_dir).collect()
    assert spark.table("toy_sets").count() > 0


def test_share_rounds_half_up(spark):
    counts = spark.createDataFrame([Row(k=1, n=1), Row(k=2, n=7)], "k long, n long")
    got = {r.k: r.percentage for r in share_of_total(counts, "n", 5).collect()}
    assert got == {1: "12.50", 2: "87.50"}


def test_unknown_theme_reasons(spark):
    sets = spark.createDataFrame([("a", 1), ("b", None), ("c", 9000)], "set_num string, theme_id long")
    themes = spark.createDataFrame([(1, "x", None)], "id long, name string, parent_id long")
    got = sorted(cat.unknown_theme_sets(sets, themes).collect())
    assert [tuple(r) for r in got] == [("b", None, "missing"), ("c", 9000, "unknown")]


def test_rollup_matches_sql(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_matches_sql(cat.theme_rollup_set_counts(spark, d), d, cat.THEME_ROLLUP_SET_COUNTS_SQL)


def test_rollup_on_a_small_hierarchy(spark):
    themes = spark.createDataFrame([(1, "root", None), (2, "child", 1), (3, "grandchild", 2), (4, "other", None)],
                                   "id long, name string, parent_id long")
    pairs = sorted(tuple(r) for r in cat.ancestor_pairs(themes).collect())
    assert pairs == [(1, 1, 0), (2, 1, 1), (2, 2, 0), (3, 1, 2), (3, 2, 1), (3, 3, 0), (4, 4, 0)]
