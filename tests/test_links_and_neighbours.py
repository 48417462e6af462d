"""Clustering, common members and spells of links."""

import datetime as dt
import itertools
import random

import pytest

from quarry.operators.graph import common_members, triangle_counts, undirected_adjacency
from quarry.plans import interactions, reviews
from tests.oracle import assert_matches_sql, assert_rows_equal


@pytest.mark.parametrize("job, sql", [
    (interactions.qa_clustering, interactions.QA_CLUSTERING_SQL), (interactions.qa_link_spells, interactions.QA_LINK_SPELLS_SQL),
    (reviews.product_co_reviews, reviews.PRODUCT_CO_REVIEWS_SQL)])
@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, job, sql, table):
    assert_matches_sql(job(spark, f"{data_root}/{table}"), f"{data_root}/{table}", sql)


def test_triangles_around_a_hub(spark):
    rng = random.Random(2)
    edges = [(0, k) for k in range(1, 200)] + [(rng.randrange(200), rng.randrange(200)) for _ in range(400)]
    near = {k: {b for e in edges for a, b in (e, e[::-1]) if a == k != b} for k in range(200)}
    expected = []
    for k, contacts in near.items():
        triangles = sum(b in near[a] for a, b in itertools.combinations(contacts, 2))
        pairs = len(contacts) * (len(contacts) - 1) // 2
        expected.append((k, len(contacts), triangles, triangles / pairs if pairs else None))
    found = triangle_counts(spark.createDataFrame([*edges, (None, 1)], "src long, dst long"))
    assert_rows_equal(found.collect(), expected)


def test_couples_of_edges_hold_only_ids(spark):
    def joined(node):
        inputs = [node.children().apply(i) for i in range(node.children().size())]
        return [node.schema().simpleString()] * (node.nodeName() == "Join") + [x for child in inputs for x in joined(child)]

    found = triangle_counts(spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "src long, dst long"))
    kinds = joined(found._jdf.queryExecution().optimizedPlan())
    assert kinds and not any("struct" in kind.removeprefix("struct") for kind in kinds)


def test_contacts_are_collapsed_before_they_go_both_ways(spark):
    rows = [(1, 2), (2, 1), (1, 2), (3, 1), (4, 4), (None, 1), (5, None), (None, None)]
    found = undirected_adjacency(spark.createDataFrame(rows, "src long, dst long"))
    assert sorted(map(tuple, found.collect())) == [(1, 2), (1, 3), (2, 1), (3, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")


def test_common_members_of_an_active_one(spark):
    rng = random.Random(4)
    pairs = [("all", f"p{k}") for k in range(60)] + [(f"m{rng.randrange(40)}", f"p{rng.randrange(60)}") for _ in range(150)] + [(None, "p1"), ("m1", None)]
    items = {i: {m for m, j in pairs if i == j and m} for _, i in pairs if i}
    expected = [(a, b, len(items[a] & items[b])) for a in items for b in items if a != b and items[a] & items[b]]
    assert_rows_equal(common_members(spark.createDataFrame(pairs * 2, "member string, item string")).collect(), expected)


def test_spells_of_a_busy_link(spark):
    days = [dt.datetime(2011, 12, 30, tzinfo=dt.timezone.utc) + dt.timedelta(days=k) for k in range(400) if not 60 <= k < 130]
    rows = [(1, 2, int(day.timestamp()) + hour * 3600) for day in days for hour in range(5)] * 2
    rows += [(2, 1, 0), (2, 1, None), (3, 1, None), (None, 1, 0), (None, 1, 0)]
    found = interactions.link_spells(spark.createDataFrame(rows, "src long, dst long, timestamp long"))
    day = dt.date
    assert dict(found.dtypes)["spell"] == "int"
    assert_rows_equal(found.collect(), [
        (1, 2, 0, day(2011, 12, 1), day(2012, 2, 29), 600), (1, 2, 1, day(2012, 5, 1), day(2013, 2, 28), 2700),
        (2, 1, 0, day(1970, 1, 1), day(1970, 1, 31), 1), (None, 1, 0, day(1970, 1, 1), day(1970, 1, 31), 2)])


def test_links_are_dealt_out_before_they_are_grouped(spark):
    spells = interactions.link_spells(spark.createDataFrame([(1, 2, 0)], "src long, dst long, timestamp long"))
    for found in (spells, interactions.link_elements(spark.createDataFrame(spells.collect(), spells.schema))):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" in plan and "Aggregate" not in plan.rpartition("Exchange")[2]
