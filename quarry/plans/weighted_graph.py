"""Jobs over the weighted directed edge list ``graph_edges(src, dst, weight)``.

Every row is an edge; repeated pairs and self-loops count each time unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.session import output_path
from quarry.sources.delimited import write_delimited
from quarry.sources.tables import read_table, write_table

DAMPING = 0.85
STEP_COUNTS = (10, 25)
TOP = 10


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_edges")


def heaviest_out_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's heaviest out-edge, also written as ``src<TAB>dst,weight`` text lines."""
    best = write_table(g.heaviest_edge(graph_edges(spark, data_dir)), output_path(spark, "heaviest_out_edge"))
    lines = best.orderBy("src").select(
        F.col("src").cast("string").alias("src"),
        F.concat_ws(",", F.col("dst").cast("string"), F.col("weight").cast("string")).alias("best"))
    write_delimited(lines, output_path(spark, "heaviest_out_edge_tsv"), sep="\t")
    return best


def degree_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.degree_difference(graph_edges(spark, data_dir))


def degree_difference_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.degree_difference_histogram(graph_edges(spark, data_dir))


def incident_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.incident_degree(graph_edges(spark, data_dir))


def top_in_degree_nodes(spark: SparkSession, data_dir: str, k: int = TOP) -> DataFrame:
    """The ``k`` nodes with most incoming edges and the ``k`` with most outgoing edges, ranked."""
    e = graph_edges(spark, data_dir)
    ins = g.top_degrees(g.in_degrees(e, "degree"), "degree", k).withColumn("direction", F.lit("in"))
    outs = g.top_degrees(g.out_degrees(e, "degree"), "degree", k).withColumn("direction", F.lit("out"))
    cols = ["direction", F.col("rank").cast("int").alias("rank"), "id", "degree"]
    return ins.select(*cols).unionByName(outs.select(*cols))


def _top_scores(ranks: DataFrame, iterations: int, k: int = TOP) -> DataFrame:
    top = g.top_degrees(ranks, "score", k)
    return top.select(F.lit(iterations).alias("iterations"), F.col("rank").cast("int").alias("rank"),
                      "id", "score")


def ranked_pagerank(spark: SparkSession, edges: DataFrame, teleport: DataFrame | None,
                    table_name: str | None) -> DataFrame:
    """Top ``TOP`` scores after 10 and after 25 steps of one run; the last step is written to a table."""
    parts = []
    last = None
    for state in g.pagerank_steps(edges, max(STEP_COUNTS), DAMPING, teleport):
        if state.step in STEP_COUNTS:
            parts.append(_top_scores(state.ranks, state.step))
        last = state
    if table_name is not None and last is not None:
        write_table(last.ranks, output_path(spark, table_name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank with uniform teleport: the ten top nodes after 10 and 25 steps."""
    return ranked_pagerank(spark, graph_edges(spark, data_dir), None, "pagerank_scores")


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank whose teleport is proportional to one plus a node's outgoing weight."""
    e = graph_edges(spark, data_dir)
    return ranked_pagerank(spark, e, g.weighted_teleport(e), "personalized_pagerank_scores")


def pagerank_mass(spark: SparkSession, data_dir: str, steps: int = 25) -> DataFrame:
    """Total score after each step and the number of sink vertices (no out-edge)."""
    e = graph_edges(spark, data_dir)
    sinks = g.vertices_from_edges(e).join(e.select(F.col("src").alias("id")), "id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("sinks"))
    masses = None
    for state in g.pagerank_steps(e, steps, DAMPING):
        m = state.ranks.agg(F.sum("score").alias("mass")).select(F.lit(state.step).alias("step"), "mass")
        masses = m if masses is None else masses.unionByName(m)
    return masses.crossJoin(F.broadcast(sinks)).orderBy("step")


# DuckDB SQL stating what the edge-list jobs return; the tests compare each job with it.
HEAVIEST_OUT_EDGE_SQL = """
SELECT src, arg_max(dst, (weight, -dst)) AS dst, max(weight) AS weight
FROM graph_edges WHERE weight IS NOT NULL GROUP BY src
"""

DEGREE_DIFFERENCE_SQL = """
SELECT id, SUM(d)::BIGINT AS diff FROM (
  SELECT src AS id, 1 AS d FROM graph_edges UNION ALL SELECT dst, -1 FROM graph_edges) GROUP BY id
"""

DEGREE_DIFFERENCE_HISTOGRAM_SQL = f"""
SELECT diff, COUNT(*) AS nodes FROM ({DEGREE_DIFFERENCE_SQL}) GROUP BY diff
"""

INCIDENT_DEGREE_SQL = """
SELECT id, COUNT(*) AS degree, 2 * COUNT(*) + 3 AS size FROM (
  SELECT src AS id FROM graph_edges UNION ALL SELECT dst FROM graph_edges WHERE dst <> src) GROUP BY id
"""

TOP_DEGREE_NODES_SQL = """
(SELECT 'in' AS direction, CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, dst) AS INTEGER) AS rank,
        dst AS id, COUNT(*) AS degree
 FROM graph_edges GROUP BY dst ORDER BY degree DESC, id LIMIT 10)
UNION ALL
(SELECT 'out', CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, src) AS INTEGER), src, COUNT(*) AS degree
 FROM graph_edges GROUP BY src ORDER BY degree DESC, src LIMIT 10)
"""


def _unrolled_pagerank_sql(steps: tuple[int, ...], teleport_sql: str) -> str:
    """PageRank as one CTE per step: every step joins the previous scores to the edge shares."""
    last = max(steps)
    ctes = [
        "v AS (SELECT src AS id FROM graph_edges UNION SELECT dst FROM graph_edges)",
        "n AS (SELECT COUNT(*)::DOUBLE AS n FROM v)",
        "od AS (SELECT src, COUNT(*)::DOUBLE AS od FROM graph_edges GROUP BY src)",
        "l AS (SELECT e.src, e.dst, COUNT(*) / od.od AS share FROM graph_edges e JOIN od ON e.src = od.src "
        "GROUP BY e.src, e.dst, od.od)",
        f"t AS ({teleport_sql})",
        "r0 AS (SELECT id, 1.0 / n AS score FROM v, n)",
    ]
    for i in range(1, last + 1):
        ctes.append(
            f"r{i} AS (SELECT t.id, 0.15 * t.t + 0.85 * COALESCE(c.c, 0) AS score FROM t LEFT JOIN "
            f"(SELECT l.dst AS id, SUM(l.share * r.score) AS c FROM l JOIN r{i - 1} r ON l.src = r.id "
            f"GROUP BY l.dst) c ON t.id = c.id)")
    selects = [
        f"(SELECT {s} AS iterations, CAST(ROW_NUMBER() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank, "
        f"id, score FROM r{s} ORDER BY score DESC, id LIMIT 10)" for s in steps]
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


UNIFORM_TELEPORT_SQL = "SELECT id, 1.0 / n AS t FROM v, n"
WEIGHTED_TELEPORT_SQL = (
    "SELECT v.id, (1 + COALESCE(w.w, 0)) / SUM(1 + COALESCE(w.w, 0)) OVER () AS t FROM v LEFT JOIN "
    "(SELECT src AS id, SUM(weight)::DOUBLE AS w FROM graph_edges GROUP BY src) w ON v.id = w.id")

PAGERANK_TOP_SQL = _unrolled_pagerank_sql(STEP_COUNTS, UNIFORM_TELEPORT_SQL)
PERSONALIZED_PAGERANK_TOP_SQL = _unrolled_pagerank_sql(STEP_COUNTS, WEIGHTED_TELEPORT_SQL)
