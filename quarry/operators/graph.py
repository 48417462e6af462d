"""Graph building blocks over edge tables ``(src, dst, ...)``.

Degrees and related counts are grouped aggregates with map-side partial counts, so a hub that receives a large
share of all edges costs one partial row per task.  Iterative algorithms (PageRank, breadth-first search) keep
the edge table cached and partitioned by the join key, and checkpoint the small per-vertex state each step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.checkpoint import cut_lineage
from quarry.operators.relational import ranked
from quarry.operators.skew import hot_keys_or_none, replicate_small, salt_big


def drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst"))


def in_degrees(edges: DataFrame, name: str = "in_degree") -> DataFrame:
    """``(id, in_degree)``: edge rows per target; repeats count each time."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias(name))


def out_degrees(edges: DataFrame, name: str = "out_degree") -> DataFrame:
    """``(id, out_degree)``: edge rows per source."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias(name))


def vertices_from_edges(edges: DataFrame) -> DataFrame:
    """Distinct ids that occur as a source or a target."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.distinct()


def degree_difference(edges: DataFrame) -> DataFrame:
    """``(id, diff)``: out-degree minus in-degree; a self-loop adds +1 and -1."""
    signed = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("d")),
        F.struct(F.col("dst").alias("id"), F.lit(-1).alias("d")))))
    return signed.groupBy("id").agg(F.sum("d").cast("bigint").alias("diff"))


def degree_difference_histogram(edges: DataFrame) -> DataFrame:
    """``(diff, nodes)``: how many ids have each degree difference."""
    return degree_difference(edges).groupBy("diff").agg(F.count(F.lit(1)).alias("nodes"))


def incident_degree(edges: DataFrame) -> DataFrame:
    """``(id, degree, size)``: edges touching each id, a self-loop counting once; size is ``2 * degree + 3``."""
    ends = edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id"))
    deg = ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    return deg.withColumn("size", F.col("degree") * 2 + 3)


def heaviest_edge(edges: DataFrame) -> DataFrame:
    """Per source, the edge of greatest weight, ties to the smaller target; NULL weights are ignored.

    ``max_by`` over a ``(weight, -dst)`` struct is a partial aggregate, the combiner of a map-reduce job.
    """
    e = edges.where(F.col("weight").isNotNull())
    best = F.max_by(F.struct("dst", "weight"), F.struct(F.col("weight"), -F.col("dst")))
    return e.groupBy("src").agg(best.alias("b")).select("src", F.col("b.dst").alias("dst"),
                                                        F.col("b.weight").alias("weight"))


def top_degrees(degrees: DataFrame, value: str, k: int) -> DataFrame:
    """The ``k`` highest ``value`` rows, ties to the smaller id, with a 1-based rank."""
    return ranked(degrees, [F.desc(value), F.asc("id")], k)


SOURCE_PARTITIONS = 64  # sources are numbered per partition, so fewer partitions leave fewer half-filled blocks


@dataclass
class PageRankStep:
    step: int
    ranks: DataFrame  # (id, score), checkpointed


def pagerank_steps(edges: DataFrame, iterations: int, damping: float = 0.85,
                   teleport: DataFrame | None = None, vertices: DataFrame | None = None) -> Iterator[PageRankStep]:
    """Power iteration ``r'(v) = (1 - d) * t(v) + d * sum(r(u) / outdeg(u))`` over edges ``u -> v``.

    Vertices are the ids in ``edges`` and those in ``vertices``, an optional table ``(id, start)`` that also gives start
    scores; other vertices start with an equal share.  Repeated edges count each time, and mass
    at vertices without out-edges is lost (nothing renormalises).  ``teleport`` is ``(id, t)`` with ``t``
    summing to 1; the default is uniform.

    Edges are collapsed to ``(src, dst, m)`` with their multiplicity, cached and partitioned by ``src``.  A vertex
    keeps its out-degree and sends ``score / outdeg``, so each step only moves per-vertex values and the partially
    summed contributions.
    """
    e = edges.select("src", "dst")
    pairs = e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    # A source with a huge out-degree is spread over salt buckets; its score is repeated per bucket.
    hot = hot_keys_or_none(pairs, "src")
    links = salt_big(pairs, "src", "dst", hot).repartition("src", "salt").persist(StorageLevel.MEMORY_AND_DISK)
    ends = F.inline(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("out")),
                            F.struct(F.col("dst").alias("id"), F.lit(0).alias("out"))))
    found = e.select(ends).withColumn("start", F.lit(None).cast("double"))
    if vertices is not None:
        found = found.unionByName(vertices.select("id", F.lit(0).alias("out"), "start"))
    vertices = cut_lineage(found.groupBy("id").agg(F.sum("out").alias("outdeg"), F.max("start").alias("start")))
    n = vertices.count()
    if teleport is None:
        base = vertices.withColumn("t", F.lit(1.0 / max(n, 1)))
    else:
        base = vertices.join(teleport, "id", "left").withColumn("t", F.coalesce("t", F.lit(0.0)))
    # The teleport term enters each step as one more contribution per vertex, so a step is one join of the
    # scores to the links and one grouped sum (map-side partial sums, then a single shuffle by vertex).
    base = cut_lineage(base.select("id", "outdeg", ((1 - damping) * F.col("t")).alias("c")))
    ranks = vertices.withColumn("score", F.coalesce("start", F.lit(1.0 / max(n, 1))))
    try:
        for step in range(1, iterations + 1):
            sent = ranks.where("outdeg > 0").select(F.col("id").alias("src"), (F.col("score") / F.col("outdeg")).alias("s"))
            flow = (links.join(replicate_small(sent, "src", hot), ["src", "salt"])
                    .select(F.col("dst").alias("id"), F.lit(0).cast("long").alias("outdeg"),
                            (damping * F.col("m") * F.col("s")).alias("c")))
            ranks = cut_lineage(base.unionByName(flow).groupBy("id").agg(F.max("outdeg").alias("outdeg"),
                                                                         F.sum("c").alias("score")))
            yield PageRankStep(step, ranks.select("id", "score"))
    finally:
        links.unpersist()


def weighted_teleport(edges: DataFrame) -> DataFrame:
    """``(id, t)`` with ``t(v) = s(v) / sum(s)`` and ``s(v) = 1 + sum of non-NULL out-edge weights``."""
    v = vertices_from_edges(edges)
    w = edges.groupBy(F.col("src").alias("id")).agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("w"))
    s = v.join(w, "id", "left").select("id", (F.lit(1) + F.coalesce("w", F.lit(0))).cast("double").alias("s"))
    total = s.agg(F.sum("s").alias("total"))
    return s.crossJoin(F.broadcast(total)).select("id", (F.col("s") / F.col("total")).alias("t"))


def undirected_adjacency(edges: DataFrame) -> DataFrame:
    """``(u, v)`` in both directions, repeats collapsed, self-loops dropped.

    Repeats are collapsed before an edge gets its second direction, so each pair of ends is shuffled once.
    """
    once = drop_self_loops(edges).select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()
    return once.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))


def number_sources(nodes: DataFrame) -> DataFrame:
    """``(node, block, bits)``: each row of ``nodes (node)`` as one bit of a block of 64."""
    numbered = nodes.withColumn("i", F.monotonically_increasing_id())
    return numbered.selectExpr("node", "i div 64 AS block", "shiftleft(1L, cast(i % 64 AS int)) AS bits")


def bfs_levels(adjacency: DataFrame, sources: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Breadth-first search from all ``sources (node, block, bits)`` at once over an undirected adjacency ``(u, v)``.

    Yields for each distance from 1 the number of (source, vertex) pairs at it, and the vertices with the sources that
    reach them there: a row is a vertex with the sources of one block of 64.  In an undirected graph the neighbours of
    level ``d - 1`` lie in levels ``d - 2``, ``d - 1`` or ``d``, so only the last two levels are kept, never the whole
    visited set.  Each level is checkpointed.
    """
    base = adjacency.select("u", "v")
    # A hub's adjacency list is spread over salt buckets; its frontier rows are repeated per bucket.
    hot = hot_keys_or_none(base, "u")
    adj = salt_big(base, "u", "v", hot).repartition("u", "salt").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cur = cut_lineage(sources)
        prev = cur.limit(0)
        while True:
            front = replicate_small(cur.withColumnRenamed("node", "u"), "u", hot)
            reached = front.join(adj, ["u", "salt"]).select(F.col("v").alias("node"), "block", "bits",
                                                            F.lit(0).cast("long").alias("seen"))
            known = cur.unionByName(prev).select("node", "block", F.lit(0).cast("long").alias("bits"),
                                                 F.col("bits").alias("seen"))
            merged = reached.unionByName(known).groupBy("node", "block").agg(
                F.bit_or("bits").bitwiseAND(F.bitwise_not(F.bit_or("seen"))).alias("bits"))
            nxt = cut_lineage(merged.where("bits != 0"))
            n = nxt.agg(F.sum(F.bit_count("bits"))).first()[0]
            if not n:
                return
            yield n, nxt
            prev, cur = cur, nxt
    finally:
        adj.unpersist()


def bfs_level_counts(adjacency: DataFrame, sources: DataFrame) -> list[tuple[int, int]]:
    """``[(distance, pairs), ...]``: how many (source, vertex) pairs lie at each shortest-path distance >= 1.

    ``sources`` has a column ``id``.  The list has one entry per level, which is all that reaches the driver.
    """
    nodes = sources.select(F.col("id").alias("node")).distinct().coalesce(SOURCE_PARTITIONS)
    return [(d, n) for d, (n, _) in enumerate(bfs_levels(adjacency, number_sources(nodes)), 1)]


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``(id, contacts, triangles, clustering)`` per vertex of the undirected graph of ``edges (src, dst)``.

    ``clustering`` is the share of pairs of contacts that are contacts of each other, NULL for a single contact.  Repeated
    edges count once, self-loops and null ends not at all.

    Every edge leads to its end of higher degree, so no vertex has more than sqrt(2 * edges) edges leading out, hubs
    included.  Two edges that lead out of one vertex make a triangle if an edge joins their ends.  There can be many more
    such couples than edges, so they hold nothing but the three ids.
    """
    pairs = cut_lineage(undirected_adjacency(edges.where("src IS NOT NULL AND dst IS NOT NULL")))
    degree = cut_lineage(pairs.groupBy("u").agg(F.count("*").alias("contacts")))
    sized = lambda end: degree.select(F.col("u").alias(end), F.col("contacts").alias(f"{end}_contacts"))
    upwards = F.col("u_contacts") <= F.col("v_contacts")  # of equal ends, the one with the smaller id is low
    out = pairs.where("u < v").join(sized("u"), "u").join(sized("v"), "v")
    out = cut_lineage(out.select(F.when(upwards, F.col("u")).otherwise(F.col("v")).alias("low"),
                                 F.when(upwards, F.col("v")).otherwise(F.col("u")).alias("high")))
    wedges = out.withColumnRenamed("high", "a").join(out.withColumnRenamed("high", "b"), "low").where("a < b")
    closed = wedges.join(out.select(F.least("low", "high").alias("a"), F.greatest("low", "high").alias("b")), ["a", "b"])
    found = closed.select(F.explode(F.array("low", "a", "b")).alias("u")).groupBy("u").agg(F.count("*").alias("triangles"))
    triangles = F.coalesce("triangles", F.lit(0))
    return degree.join(found, "u", "left").select(
        F.col("u").alias("id"), "contacts", triangles.alias("triangles"),
        F.try_divide(2.0 * triangles, F.col("contacts") * (F.col("contacts") - 1)).alias("clustering"))


def common_members(pairs: DataFrame) -> DataFrame:
    """``(item, other, shared)``: how many members two different items of ``pairs (member, item)`` have in common.

    Both ways round; repeated pairs count once, nulls not at all.  A very active member is in a large part of all pairs of
    items, so its items are dealt over several tasks.
    """
    pairs = cut_lineage(pairs.where("member IS NOT NULL AND item IS NOT NULL").distinct())
    hot = hot_keys_or_none(pairs, "member")
    others = replicate_small(pairs.withColumnRenamed("item", "other"), "member", hot)
    both = salt_big(pairs, "member", "item", hot).join(others, ["member", "salt"]).where("item < other")
    counts = both.groupBy("item", "other").agg(F.count("*").alias("shared"))
    ways = F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))
    return counts.select(F.explode(ways).alias("way"), "shared").select("way.item", "way.other", "shared")


def network_statistics(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Size, components and path lengths of many undirected graphs at once, one row per ``grp``.

    ``nodes (grp, id)`` and ``edges (grp, src, dst)`` give ``(grp, nodes, edges, avg_degree, components, largest, diameter,
    avg_path)``.  Edges count if both ends are nodes of their graph, repeats and self-loops included; repeated nodes count
    once and null ids not at all.  ``diameter`` and ``avg_path`` are over connected pairs, NULL without any.

    All graphs take each step of the path search together.  It also gives the components: a vertex that k others reach lies
    in one of k + 1.
    """
    vertex = lambda name: F.struct("grp", F.col(name).alias("id"))
    own = cut_lineage(nodes.where("id IS NOT NULL").select(vertex("id").alias("node")).distinct())
    inside = edges.select(vertex("src").alias("src"), vertex("dst").alias("dst"))
    for end in ("src", "dst"):
        inside = inside.join(own.withColumnRenamed("node", end), end, "left_semi")
    inside = cut_lineage(inside)
    adjacency = cut_lineage(undirected_adjacency(inside))
    # sorted, so that the sources of a block mostly belong to one graph
    levels = bfs_levels(adjacency, number_sources(adjacency.select(F.col("u").alias("node")).distinct().sort("node")))
    reached = own.select("node", F.lit(0).alias("distance"), F.lit(0).cast("long").alias("pairs"))
    for distance, (_, level) in enumerate(levels, 1):
        counts = level.groupBy("node").agg(F.sum(F.bit_count("bits")).alias("pairs"))
        reached = reached.unionByName(cut_lineage(counts.select("node", F.lit(distance).alias("distance"), "pairs")))

    of_vertex = reached.groupBy("node").agg((F.sum("pairs") + 1).alias("size"), F.max("distance").alias("far"), F.sum("pairs").alias("pairs"),
                                            F.sum(F.col("distance") * F.col("pairs")).alias("total"))
    of_size = of_vertex.groupBy("node.grp", "size").agg(F.count("*").alias("n"), F.max("far").alias("far"), F.sum("pairs").alias("pairs"), F.sum("total").alias("total"))
    counts = of_size.groupBy("grp").agg(
        F.sum("n").alias("nodes"), F.sum(F.expr("n div size")).alias("components"), F.max("size").alias("largest"),
        F.max(F.when(F.col("far") > 0, F.col("far"))).alias("diameter"), F.try_divide(F.sum("total"), F.sum("pairs")).alias("avg_path"))
    sizes = inside.groupBy("src.grp").agg(F.count("*").alias("edges"))
    found = counts.join(sizes, "grp", "left").withColumn("edges", F.coalesce("edges", F.lit(0)))
    return found.select("grp", "nodes", "edges", (2 * F.col("edges") / F.col("nodes")).alias("avg_degree"), "components", "largest", "diameter", "avg_path")


def path_statistics(levels: list[tuple[int, int]]) -> tuple[int | None, float | None, int]:
    """``(diameter, average path, pairs)`` from per-distance pair counts."""
    pairs = sum(n for _, n in levels)
    if pairs == 0:
        return None, None, 0
    return max(d for d, _ in levels), sum(d * n for d, n in levels) / pairs, pairs
