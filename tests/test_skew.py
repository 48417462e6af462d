from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.operators.skew import hot_keys, replicate_small, salt_big


def test_salting_keeps_join_results(spark):
    # one key holds most rows of the big side
    big = spark.range(5000).select((F.when(F.col("id") < 4000, 7).otherwise(F.col("id") % 50)).alias("k"),
                                   F.col("id").alias("v"))
    small = spark.createDataFrame([(k, k * 10) for k in range(50)], "k long, w long")
    hot = hot_keys(big, "k", share=0.1)
    assert [(r.k, r.salts) for r in hot.collect()] == [(7, 9)]  # 4020 rows, limit 500
    salted = salt_big(big, "k", "v", hot).join(replicate_small(small, "k", hot), ["k", "salt"])
    plain = big.join(small, "k")
    assert sorted(salted.select("k", "v", "w").collect()) == sorted(plain.collect())
    assert salted.where(F.col("k") == 7).select("salt").distinct().count() == 9


def test_pagerank_and_bfs_with_a_hub(spark):
    # star around node 0 plus a chain, with the hub holding most edges
    edges = [(0, i) for i in range(1, 300)] + [(i, 0) for i in range(1, 300)] + [(300, 301), (301, 302)]
    e = spark.createDataFrame(edges, "src long, dst long")
    ranks = None
    for state in g.pagerank_steps(e, 3):
        ranks = dict(state.ranks.collect())
    n = 303
    r = {v: 1 / n for v in range(n)}
    out = {}
    for s_, d_ in edges:
        out[s_] = out.get(s_, 0) + 1
    for _ in range(3):
        nxt = {v: 0.15 / n for v in range(n)}
        for s_, d_ in edges:
            nxt[d_] += 0.85 * r[s_] / out[s_]
        r = nxt
    assert all(abs(ranks[v] - r[v]) < 1e-12 for v in r)
    assert hot_keys(e, "src").where("src = 0 AND salts > 100").count() == 1
    levels = g.bfs_level_counts(g.undirected_adjacency(e), spark.createDataFrame([(0,), (300,)], "id long"))
    assert levels == [(1, 299 + 1), (2, 1)]


def test_bfs_from_more_sources_than_a_block_holds(spark):
    # a hub with 100 arms of two vertices: 201 sources, paths of up to four edges
    arms = [(0, i) for i in range(1, 101)] + [(i, i + 100) for i in range(1, 101)]
    e = spark.createDataFrame(arms, "src long, dst long")
    levels = g.bfs_level_counts(g.undirected_adjacency(e), g.vertices_from_edges(e))
    assert levels == [(1, 400), (2, 200 + 100 * 99), (3, 2 * 100 * 99), (4, 100 * 99)]
