"""Plan properties: native expressions only in the relational jobs, and pushed-down filters."""

import contextlib
import io
from collections import defaultdict, deque

import pytest

from quarry.plans import catalogue, interactions, quakes, reviews, weighted_graph
from tests.oracle import duckdb_rows

NATIVE_JOBS = [
    catalogue.top_themes_by_sets, catalogue.top_theme_shares, catalogue.yearly_set_running_total,
    reviews.review_keyword_flags, reviews.product_title_clusters, reviews.monthly_review_running_total,
    interactions.qa_top_pairs, interactions.qa_monthly_counts, interactions.qa_users,
    weighted_graph.degree_difference_histogram, weighted_graph.incident_degree,
    quakes.quake_state_year_pivot, quakes.quake_state_log_buckets, quakes.quake_series_scaled,
]


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_month_range_reaches_the_scan(spark, small_dir):
    plan = _plan(interactions.qa_monthly_counts(spark, small_dir))
    assert "GreaterThanOrEqual(timestamp," in plan and "LessThan(timestamp," in plan
    assert "ReadSchema: struct<answerer:bigint,questioner:bigint,timestamp:bigint>" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reviews.review_keyword_flags(spark, small_dir))
    assert "ReadSchema: struct<product_category:string,review_body:string>" in plan


def _exact_mean_path(rows):
    adj = defaultdict(set)
    for a, b in rows:
        adj[a].add(b)
        adj[b].add(a)
    total = count = 0
    for s in adj:
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        total += sum(dist.values())
        count += len(dist) - 1
    return total / count, len(adj)


def test_sampled_paths_close_to_exact(spark, small_dir):
    rows = duckdb_rows(small_dir, "SELECT DISTINCT questioner, answerer FROM qa_interactions WHERE answerer IS NOT "
                                  "NULL AND questioner IS NOT NULL AND answerer <> questioner")
    exact, n = _exact_mean_path(rows)
    got = interactions.qa_graph_paths_sampled(spark, small_dir).first()
    assert got.sources == min(64, n) and not got.exact
    assert abs(got.avg_path - exact) <= 0.10 * exact


def test_all_sources_is_exact(spark):
    e = spark.createDataFrame([(0, 1), (1, 2), (2, 3)], "src long, dst long")
    stats = interactions.sampled_path_statistics(e, 64, 1)
    assert stats == (4, 3, 5 / 3, True)
