"""Statistics of many graphs at once against a plain search from every node."""

import random
from collections import defaultdict, deque

import pytest

from quarry.operators.graph import network_statistics
from tests.oracle import assert_rows_equal


def plain_statistics(nodes, edges):
    nodes = set(nodes)
    edges = [(a, b) for a, b in edges if a in nodes and b in nodes]
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    lengths, components = [], set()
    for start in nodes:
        seen, queue = {start: 0}, deque([start])
        while queue:
            a = queue.popleft()
            for b in near[a] - seen.keys():
                seen[b] = seen[a] + 1
                queue.append(b)
        components.add(frozenset(seen))
        lengths += [d for d in seen.values() if d]
    return (len(nodes), len(edges), 2 * len(edges) / len(nodes), len(components), max(map(len, components)),
            max(lengths, default=None), sum(lengths) / len(lengths) if lengths else None)


def test_many_graphs_against_plain_search(spark):
    rng = random.Random(12)
    nodes, edges = [], []
    for grp in range(25):
        ids = [str(k) for k in range(rng.choice([1, 2, 9, 40, 150]))]
        nodes += [(grp, i) for i in ids + rng.choices(ids, k=2)] + [(grp, None)]
        edges += [(grp, rng.choice(ids), rng.choice([*ids, "nobody"])) for _ in range(int(len(ids) * rng.choice([0, 0.7, 1.5])))]
    edges += [(99, "1", "2"), (3, None, "1")]
    found = network_statistics(spark.createDataFrame(nodes, "grp long, id string"), spark.createDataFrame(edges, "grp long, src string, dst string"))
    expected = [(grp, *plain_statistics({i for g, i in nodes if g == grp and i}, [e[1:] for e in edges if e[0] == grp])) for grp in range(25)]
    assert_rows_equal(found.collect(), expected)


@pytest.mark.parametrize("edges", [[], [(1, "a", "a")]])
def test_graphs_without_paths(spark, edges):
    nodes = spark.createDataFrame([(1, "a"), (1, "b")], "grp long, id string")
    found = network_statistics(nodes, spark.createDataFrame(edges, "grp long, src string, dst string")).collect()
    assert list(map(tuple, found)) == [(1, 2, len(edges), float(len(edges)), 2, 1, None, None)]
