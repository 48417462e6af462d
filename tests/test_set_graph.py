from collections import defaultdict, deque

import pytest

from quarry.operators.graph import bfs_level_counts, path_statistics, undirected_adjacency
from quarry.plans import set_graph as sg
from quarry.sources.tables import read_table
from quarry.streaming.tables import KeyedTable
from tests.oracle import assert_matches_sql, assert_rows_equal, duckdb_rows

CASES = [
    (sg.inventory_flatten, sg.INVENTORY_FLATTEN_SQL),
    (sg.inventory_current, sg.INVENTORY_CURRENT_SQL),
    (sg.set_top_parts, sg.SET_TOP_PARTS_SQL),
    (sg.set_part_graph_edges, sg.SET_PART_GRAPH_EDGES_SQL),
    (sg.set_part_graph_vertices, sg.SET_PART_GRAPH_VERTICES_SQL),
    (sg.set_part_graph_summary, sg.SET_PART_GRAPH_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_set_graph_matches_sql(spark, sf_dir, odd_dir, job, sql):
    for d in (sf_dir, odd_dir):
        assert_matches_sql(job(spark, d), d, sql)


def _brute_paths(vertices, edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    lengths = []
    for s in vertices:
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        lengths += [d for v, d in dist.items() if v != s]
    if not lengths:
        return None, None, 0
    return max(lengths), sum(lengths) / len(lengths), len(lengths)


def test_paths_match_brute_force(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        v = [r[0] for r in duckdb_rows(d, sg.SET_PART_GRAPH_VERTICES_SQL)]
        e = [(r[1], r[2]) for r in duckdb_rows(d, sg.SET_PART_GRAPH_EDGES_SQL)]
        exp = _brute_paths(v, e)
        assert_rows_equal(sg.set_part_graph_paths(spark, d).collect(), [exp])


def test_bfs_on_path_and_components(spark):
    e = spark.createDataFrame([(0, 1), (1, 2), (2, 3), (5, 6), (6, 6), (1, 0)], "src long, dst long")
    v = spark.createDataFrame([(i,) for i in (0, 1, 2, 3, 5, 6, 9)], "id long")
    stats = path_statistics(bfs_level_counts(undirected_adjacency(e), v))
    assert stats == _brute_paths([0, 1, 2, 3, 5, 6, 9], [(0, 1), (1, 2), (2, 3), (5, 6)])
    assert stats[0] == 3


def test_inventory_merge_replay_is_harmless(spark, sf_dir, scratch_dir):
    pages = read_table(spark, sf_dir, "set_inventory")
    table = KeyedTable(spark, scratch_dir + "/inv", sg.PAGE_KEYS, ["fetched_at"])
    first = sg.merge_pages(table, pages.orderBy("fetched_at", ascending=False)).collect()
    again = sg.merge_pages(table, pages.sample(0.5, seed=3)).collect()
    assert_rows_equal(again, first)
    assert_matches_sql(sg.current_lines(table.current()), sf_dir, sg.INVENTORY_CURRENT_SQL)


def test_colour_usage_matches_sql(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_matches_sql(sg.part_colour_usage(spark, d), d, sg.PART_COLOUR_USAGE_SQL)


def test_inventory_history_matches_sql(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_matches_sql(sg.inventory_history(spark, d), d, sg.INVENTORY_HISTORY_SQL)


def test_reconciliation_matches_sql(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_matches_sql(sg.inventory_reconciliation(spark, d), d, sg.INVENTORY_RECONCILIATION_SQL)
