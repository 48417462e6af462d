import datetime as dt

import pytest

from quarry.operators import graph as g
from quarry.plans import interactions as qa
from quarry.plans import weighted_graph as wg
from tests.oracle import assert_matches_sql, assert_rows_equal, duckdb_rows

CASES = [
    (qa.qa_answerer_retention, qa.QA_ANSWERER_RETENTION_SQL, False),
    (qa.qa_top_answerers, qa.QA_TOP_ANSWERERS_SQL, True),
    (qa.qa_top_askers, qa.QA_TOP_ASKERS_SQL, True),
    (qa.qa_top_pairs, qa.QA_TOP_PAIRS_SQL, True),
    (qa.qa_monthly_counts, qa.QA_MONTHLY_COUNTS_SQL, True),
    (qa.qa_top_activity, qa.QA_TOP_ACTIVITY_SQL, True),
    (qa.qa_users, qa.QA_USER_ROLES_SQL, False),
    (wg.heaviest_out_edge, wg.HEAVIEST_OUT_EDGE_SQL, False),
    (wg.degree_difference, wg.DEGREE_DIFFERENCE_SQL, False),
    (wg.degree_difference_histogram, wg.DEGREE_DIFFERENCE_HISTOGRAM_SQL, False),
    (wg.incident_degree, wg.INCIDENT_DEGREE_SQL, False),
    (wg.top_in_degree_nodes, wg.TOP_DEGREE_NODES_SQL, False),
    (wg.pagerank, wg.PAGERANK_TOP_SQL, False),
    (wg.personalized_pagerank, wg.PERSONALIZED_PAGERANK_TOP_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, ordered):
    for d in (sf_dir, odd_dir):
        assert_matches_sql(job(spark, d), d, sql, ordered=ordered)


def test_distinct_answerers_within_five_percent(spark, sf_dir):
    exact = dict(duckdb_rows(sf_dir, qa.QA_DISTINCT_ANSWERERS_SQL))
    got = {r.year: r.users for r in qa.qa_distinct_users_approx(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


X = [(1, 2, 5), (1, 3, 5), (1, 4, 2), (2, 3, 7), (3, 3, 1), (3, 1, 4), (5, 2, 0)]


@pytest.fixture()
def graph_x(spark):
    return spark.createDataFrame(X, "src long, dst long, weight int")


def test_small_graph_degrees(graph_x):
    assert {(r.src, r.dst, r.weight) for r in g.heaviest_edge(graph_x).collect()} == \
        {(1, 2, 5), (2, 3, 7), (3, 1, 4), (5, 2, 0)}
    assert dict(g.degree_difference(graph_x).collect()) == {1: 2, 2: -1, 3: -1, 4: -1, 5: 1}
    assert dict(g.degree_difference_histogram(graph_x).collect()) == {-1: 3, 1: 1, 2: 1}
    assert {r.id: r.degree for r in g.incident_degree(graph_x).collect()} == {1: 4, 2: 3, 3: 4, 4: 1, 5: 1}


def test_pagerank_one_step_loses_sink_mass(spark):
    e = spark.createDataFrame([(0, 1), (0, 3), (1, 3)], "src long, dst long")
    state = next(iter(g.pagerank_steps(e, 1)))
    got = dict(state.ranks.collect())
    # vertices are 0, 1, 3 (ids in edges); N = 3
    n = 3
    expect = {0: 0.15 / n, 1: 0.15 / n + 0.85 * (1 / n) / 2, 3: 0.15 / n + 0.85 * ((1 / n) / 2 + 1 / n)}
    assert got.keys() == expect.keys()
    assert all(abs(got[k] - expect[k]) < 1e-12 for k in got)
    assert sum(got.values()) < 1


def test_pagerank_mass_never_exceeds_one(spark, small_dir):
    rows = wg.pagerank_mass(spark, small_dir).collect()
    assert [r.step for r in rows] == list(range(1, 26))
    assert all(r.mass <= 1 + 1e-12 for r in rows)
    assert len({r.sinks for r in rows}) == 1


def test_load_interactions_from_a_raw_file(spark, scratch_dir):
    path = scratch_dir + "/interactions.csv"
    with open(path, "w") as f:
        f.write("7,8,1283299200\n7,7,1283299200\nnull,8,1\n7,null,1\n9,7,null\n7,8,1283299200\n")
    day = dt.datetime(2010, 9, 1)
    assert_rows_equal(qa.load_interactions(spark, path).collect(),
                      [(8, 7, day, day.date()), (8, 7, day, day.date()), (7, 9, None, None)])


def test_pagerank_with_vertices_without_edges(spark):
    edges = spark.createDataFrame([("a", "b")], "src string, dst string")
    start = spark.createDataFrame([(v, 0.25) for v in "abcd"], "id string, start double")
    step = next(iter(g.pagerank_steps(edges, 1, vertices=start)))
    assert_rows_equal(step.ranks.collect(), [("a", 0.0375), ("b", 0.0375 + 0.85 * 0.25), ("c", 0.0375), ("d", 0.0375)])
