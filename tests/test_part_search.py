import pytest

from quarry.operators.search import build_postings, prefix_matches, proximity_matches
from quarry.plans import part_search as ps
from tests.oracle import assert_matches_sql

CASES = [
    (ps.part_postings, ps.PART_POSTINGS_SQL),
    (ps.part_prefix_count, ps.PART_PREFIX_COUNT_SQL),
    (ps.part_proximity_search, ps.PART_PROXIMITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_search_matches_sql(spark, sf_dir, odd_dir, job, sql):
    for d in (sf_dir, odd_dir):
        assert_matches_sql(job(spark, d), d, sql)


def test_tokens_fold_only_ascii_case(spark):
    df = spark.createDataFrame([(1, "Ÿes MINI-car ÉTÉ x2"), (2, None), (3, "")], "id int, t string")
    got = [(r.term, r.pos) for r in build_postings(df, "id", "t").orderBy("pos").collect()]
    assert got == [("Ÿes", 0), ("mini", 1), ("car", 2), ("ÉtÉ", 3), ("x2", 4)]


def test_prefix_anchored_and_not(spark):
    df = spark.createDataFrame([(1, "Mini car"), (2, "Red minibus"), (3, "Minecart")], "id int, t string")
    p = build_postings(df, "id", "t")
    assert sorted(r.id for r in prefix_matches(p, "id", "mini", True).collect()) == [1]
    assert sorted(r.id for r in prefix_matches(p, "id", "mini", False).collect()) == [1, 2]


def test_proximity_either_order(spark):
    df = spark.createDataFrame([(1, "a 1 2 3 4 5 b"), (2, "b a"), (3, "a 1 2 3 4 5 6 b"), (4, "a ab")],
                               "id int, t string")
    p = build_postings(df, "id", "t")
    assert sorted(r.id for r in proximity_matches(p, "id", "a", "b", 5).collect()) == [1, 2]
