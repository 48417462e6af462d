"""Set inventories and the bipartite set-part graph.

Landed pages of the set-contents service hold one ``results`` array per (set, page) fetch.  A set page can be
fetched again later with changed content; the latest fetch is current.  The graph links each selected large
set to the part-colour members among its 20 largest current lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.colors import hex_to_rgb
from quarry.operators.graph import bfs_level_counts, path_statistics, undirected_adjacency
from quarry.operators.relational import latest_by_key, top_n_per_group
from quarry.plans.catalogue import select_large_sets
from quarry.session import fresh_path, output_path
from quarry.sources.graph_xml import write_graph_xml
from quarry.sources.landed_json import flatten_results
from quarry.sources.tables import read_table, write_table
from quarry.streaming.tables import KeyedTable

PAGE_KEYS = ("set_num", "page")
TOP_LINES = 20


def line_columns(item: str = "_item") -> list[Column]:
    return [F.col(f"{item}.quantity").alias("quantity"),
            F.col(f"{item}.part.part_num").alias("part_num"),
            F.col(f"{item}.part.name").alias("part_name"),
            F.col(f"{item}.color.rgb").alias("rgb")]


def flatten_inventory(pages: DataFrame) -> DataFrame:
    """One row per inventory line of each distinct page fetch, values as stored."""
    distinct_pages = pages.dropDuplicates(["set_num", "page", "fetched_at"])
    flat = flatten_results(distinct_pages, ["set_num", "page", "fetched_at"])
    return flat.select("set_num", "page", "fetched_at", "line", *line_columns())


def current_lines(current_pages: DataFrame) -> DataFrame:
    """Lines of the current pages, colour upper-cased."""
    flat = flatten_results(current_pages, ["set_num", "page", "fetched_at"])
    cols = line_columns()
    cols[-1] = F.upper(F.col("_item.color.rgb")).alias("rgb")
    return flat.select("set_num", "page", "line", *cols, "fetched_at")


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per (set, page) the fetch with the greatest ``fetched_at``."""
    return latest_by_key(pages.select("set_num", "page", "fetched_at", "results"), PAGE_KEYS, ["fetched_at"])


def inventory_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_inventory(read_table(spark, data_dir, "set_inventory"))


def merge_pages(table: KeyedTable, pages: DataFrame) -> DataFrame:
    """Merge landed pages into the current-inventory table and return its current lines.

    A later fetch of a (set, page) replaces all of that page's lines; replaying pages already merged changes
    nothing.
    """
    table.merge(pages.select("set_num", "page", "fetched_at", "results"))
    return current_lines(table.current())


def inventory_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed pages into a fresh current-inventory table and return its lines."""
    table = KeyedTable(spark, fresh_path(spark, "inventory_current"), PAGE_KEYS, ["fetched_at"])
    return merge_pages(table, read_table(spark, data_dir, "set_inventory"))


def top_set_lines(sets: DataFrame, pages: DataFrame, n: int = TOP_LINES) -> DataFrame:
    """Per selected set, its ``n`` current lines of greatest quantity (ties by page, then line).

    ``sets`` is the bounded large-set selection (at most a few hundred rows), so it is broadcast into the
    semi-join that prunes the pages before anything is exploded.
    """
    chosen = pages.join(F.broadcast(sets.select("set_num")), "set_num", "left_semi")
    lines = current_lines(latest_pages(chosen)).where(F.col("rgb").isNotNull())
    top = top_n_per_group(lines, ["set_num"], [F.desc("quantity"), F.asc("page"), F.asc("line")], n)
    return top.select("set_num", F.col("rank").cast("int").alias("rank"), "part_num", "rgb", "part_name",
                      "quantity", F.concat_ws("|", "part_num", "rgb").alias("member_id"))


def colour_usage(lines: DataFrame) -> DataFrame:
    """Per colour: total quantity, inventory lines, distinct parts and distinct sets using it."""
    with_colour = lines.where(F.col("rgb").isNotNull())
    return with_colour.groupBy("rgb").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("part_num").alias("parts"),
        F.countDistinct("set_num").alias("sets"))


def part_colour_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each colour is used across the current inventory of every set (colours upper-cased)."""
    return colour_usage(current_lines(latest_pages(read_table(spark, data_dir, "set_inventory"))))


def fetch_history(pages: DataFrame) -> DataFrame:
    """Every distinct fetch of each set page against the fetch before it.

    Returns ``(set_num, page, fetch_no, fetched_at, lines, quantity, changed_parts, quantity_delta)``:
    ``changed_parts`` counts part-colour entries whose total quantity differs from the previous fetch (all
    entries for the first fetch), ``quantity_delta`` is the change of the page's total quantity.  Windows run
    per set page, whose refetches are few.
    """
    fetches = pages.dropDuplicates(["set_num", "page", "fetched_at"])
    order = Window.partitionBy("set_num", "page").orderBy("fetched_at")
    numbered = fetches.select("set_num", "page", "fetched_at", "results",
                              F.row_number().over(order).alias("fetch_no"),
                              F.lead("fetched_at").over(order).alias("next_at"))
    flat = flatten_results(numbered, ["set_num", "page", "fetched_at", "next_at"])
    items = flat.groupBy("set_num", "page", "fetched_at", "next_at",
                         F.col("_item.part.part_num").alias("part_num"),
                         F.upper(F.col("_item.color.rgb")).alias("rgb")).agg(
        F.coalesce(F.sum("_item.quantity"), F.lit(0)).alias("qty"))
    keys = ["set_num", "page", "fetched_at", "part_num", "rgb"]
    before = items.where(F.col("next_at").isNotNull()).select(
        "set_num", "page", F.col("next_at").alias("fetched_at"), "part_num", "rgb", (-F.col("qty")).alias("qty"))
    diff = items.select(*keys, "qty").unionByName(before).groupBy(*keys).agg(F.sum("qty").alias("change")).where("change <> 0")
    changed = diff.groupBy("set_num", "page", "fetched_at").agg(F.count(F.lit(1)).alias("changed_parts"))
    totals = flat.groupBy("set_num", "page", "fetched_at").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("_item.quantity"), F.lit(0)).alias("quantity"))
    out = numbered.select("set_num", "page", "fetched_at", "fetch_no") \
        .join(totals, ["set_num", "page", "fetched_at"], "left") \
        .join(changed, ["set_num", "page", "fetched_at"], "left")
    out = out.select("set_num", "page", "fetch_no", "fetched_at",
                     F.coalesce("lines", F.lit(0)).alias("lines"),
                     F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
                     F.coalesce("changed_parts", F.lit(0)).alias("changed_parts"))
    lag = F.lag("quantity", 1, 0).over(Window.partitionBy("set_num", "page").orderBy("fetch_no"))
    return out.withColumn("quantity_delta", F.col("quantity") - lag)


def inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each set page changed from one landed fetch to the next."""
    return fetch_history(read_table(spark, data_dir, "set_inventory"))


def reconcile_inventory(sets: DataFrame, pages: DataFrame, parts: DataFrame) -> DataFrame:
    """``(set_num, declared, reported_lines, lines, listed, unknown_parts)`` for every set of ``sets`` or ``pages``.

    ``declared`` parts come from the catalogue, ``reported_lines`` from the page service; ``lines`` and the ``listed``
    quantity are what its current pages hold.  ``unknown_parts`` counts their parts that ``parts`` lacks.
    """
    current = latest_by_key(pages.select("set_num", "page", "fetched_at", "result_count",
                                         F.col("results.quantity").alias("quantities"),
                                         F.col("results.part.part_num").alias("part_nums")), PAGE_KEYS, ["fetched_at"])
    quantity = F.aggregate("quantities", F.lit(0).cast("long"), lambda total, q: total + F.coalesce(q, F.lit(0)))
    landed = current.groupBy("set_num").agg(F.max("result_count").alias("reported_lines"),
                                            F.sum(F.size("quantities")).alias("lines"), F.sum(quantity).alias("listed"))
    used = current.select("set_num", F.explode("part_nums").alias("part_num")).where("part_num IS NOT NULL").distinct()
    unknown = used.join(parts.select("part_num"), "part_num", "left_anti").groupBy("set_num").agg(
        F.count(F.lit(1)).alias("unknown_parts"))
    known = F.when(F.col("lines").isNotNull(), F.coalesce("unknown_parts", F.lit(0)))
    return sets.select("set_num", F.col("num_parts").alias("declared")).join(landed, "set_num", "full") \
        .join(unknown, "set_num", "left").select("set_num", "declared", "reported_lines", "lines", "listed",
                                                 known.alias("unknown_parts"))


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the set catalogue, the page service and the part catalogue disagree about a set's contents."""
    return reconcile_inventory(*[read_table(spark, data_dir, t) for t in ("toy_sets", "set_inventory", "brick_parts")])


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    sets = select_large_sets(read_table(spark, data_dir, "toy_sets"))
    return sets, top_set_lines(sets, read_table(spark, data_dir, "set_inventory"))


def set_top_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir)[1]


def graph_edges_from_lines(top: DataFrame) -> DataFrame:
    """One edge per (set, member); the weight is the quantity of the member's last line in rank order."""
    e = top.groupBy(F.col("set_num").alias("src"), F.col("member_id").alias("dst")).agg(
        F.max_by("quantity", "rank").alias("weight"))
    return e.select(F.concat_ws("|", "src", "dst").alias("edge_id"), "src", "dst", "weight")


def graph_vertices(sets: DataFrame, top: DataFrame) -> DataFrame:
    """Set vertices (black) and member vertices coloured by their rgb; a set id wins over a member id."""
    set_v = sets.select(F.col("set_num").alias("id"), F.col("name").alias("label"), F.lit("set").alias("type"),
                        F.lit(0).alias("r"), F.lit(0).alias("g"), F.lit(0).alias("b"))
    ranked = top.join(sets.select("set_num", F.col("rank").alias("set_rank")), "set_num")
    first = ranked.groupBy(F.col("member_id").alias("id")).agg(
        F.min_by(F.struct("part_name", "rgb"), F.struct("set_rank", "rank")).alias("f"))
    r, g, b = hex_to_rgb(F.col("f.rgb"))
    members = first.select("id", F.col("f.part_name").alias("label"), F.lit("part").alias("type"),
                           r.alias("r"), g.alias("g"), b.alias("b"))
    members = members.join(set_v.select("id"), "id", "left_anti")
    return set_v.unionByName(members)


def set_part_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the set-part edge table."""
    return write_table(graph_edges_from_lines(_inputs(spark, data_dir)[1]), output_path(spark, "set_part_edges"))


def set_part_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the set-part vertex table."""
    sets, top = _inputs(spark, data_dir)
    return write_table(graph_vertices(sets, top), output_path(spark, "set_part_vertices"))


def set_part_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node count, edge count and average degree ``2E / V`` of the undirected graph."""
    sets, top = _inputs(spark, data_dir)
    v = graph_vertices(sets, top).agg(F.count(F.lit(1)).alias("nodes"))
    e = graph_edges_from_lines(top).agg(F.count(F.lit(1)).alias("edges"))
    return v.crossJoin(e).select("nodes", "edges", F.when(F.col("nodes") > 0, 2.0 * F.col("edges") / F.col("nodes"))
                                 .alias("avg_degree"))


def set_part_graph_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diameter, average shortest path and reachable ordered pairs, from every vertex as a source."""
    sets, top = _inputs(spark, data_dir)
    vertices = write_table(graph_vertices(sets, top), output_path(spark, "set_part_vertices_for_paths"))
    edges = graph_edges_from_lines(top)
    levels = bfs_level_counts(undirected_adjacency(edges), vertices.select("id"))
    diameter, avg, pairs = path_statistics(levels)
    return spark.createDataFrame([(diameter, avg, pairs)], "diameter int, avg_path double, pairs bigint")


def set_part_graph_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph as sharded graph-exchange XML and return the elements read back from it."""
    sets, top = _inputs(spark, data_dir)
    vertices = graph_vertices(sets, top)
    edges = graph_edges_from_lines(top)
    nodes = vertices.select("id", "label", F.struct(F.lit("type").alias("for"), F.col("type").alias("value"))
                            .alias("type_value"), "r", "g", "b")
    path = output_path(spark, "set_part_graph_xml")
    return write_graph_xml(spark, nodes.select("id", "label", "r", "g", "b",
                                               F.array(F.col("type_value")).alias("attvalues")),
                           edges.select(F.col("edge_id").alias("id"), F.col("src"), F.col("dst"),
                                        F.col("weight").cast("double").alias("weight")),
                           path, mode="static", edge_type="undirected",
                           node_attributes=[("type", "type", "string")])


# DuckDB SQL stating what the inventory and set-part graph jobs return; the tests compare each job with it.
INVENTORY_FLATTEN_SQL = """
WITH p AS (SELECT DISTINCT ON (set_num, page, fetched_at) * FROM set_inventory)
SELECT set_num, page, fetched_at, CAST(i - 1 AS INTEGER) AS line, results[i].quantity AS quantity,
       results[i].part.part_num AS part_num, results[i].part.name AS part_name, results[i].color.rgb AS rgb
FROM p, range(1, len(results) + 1) r(i)
"""

PART_COLOUR_USAGE_SQL_TAIL = """
SELECT rgb, COALESCE(SUM(quantity), 0)::BIGINT AS quantity, COUNT(*) AS lines, COUNT(DISTINCT part_num) AS parts,
       COUNT(DISTINCT set_num) AS sets
FROM l WHERE rgb IS NOT NULL GROUP BY rgb
"""

_CURRENT_PAGES = """
(SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY set_num, page ORDER BY fetched_at DESC) AS rn
               FROM set_inventory) WHERE rn = 1)
"""

INVENTORY_CURRENT_SQL = f"""
SELECT set_num, page, CAST(i - 1 AS INTEGER) AS line, results[i].quantity AS quantity,
       results[i].part.part_num AS part_num, results[i].part.name AS part_name,
       upper(results[i].color.rgb) AS rgb, fetched_at
FROM {_CURRENT_PAGES} p, range(1, len(results) + 1) r(i)
"""

_TOP_LINES = f"""
WITH s AS (SELECT set_num, name, num_parts FROM toy_sets WHERE num_parts >= 1125 ORDER BY num_parts, set_num LIMIT 300),
l AS ({INVENTORY_CURRENT_SQL}),
t AS (SELECT l.*, ROW_NUMBER() OVER (PARTITION BY l.set_num ORDER BY quantity DESC, page, line) AS rank
      FROM l JOIN s ON l.set_num = s.set_num WHERE rgb IS NOT NULL)
"""

SET_TOP_PARTS_SQL = _TOP_LINES + """
SELECT set_num, CAST(rank AS INTEGER) AS rank, part_num, rgb, part_name, quantity, part_num || '|' || rgb AS member_id
FROM t WHERE rank <= 20
"""

SET_PART_GRAPH_EDGES_SQL = _TOP_LINES + """
SELECT set_num || '|' || part_num || '|' || rgb AS edge_id, set_num AS src, part_num || '|' || rgb AS dst,
       arg_max(quantity, rank) AS weight
FROM t WHERE rank <= 20 GROUP BY set_num, part_num || '|' || rgb, part_num, rgb
"""

SET_PART_GRAPH_VERTICES_SQL = _TOP_LINES + """,
sr AS (SELECT set_num, ROW_NUMBER() OVER (ORDER BY num_parts DESC, set_num DESC) AS set_rank FROM s),
m AS (SELECT part_num || '|' || rgb AS id, arg_min(part_name, (sr.set_rank, t.rank)) AS label,
             arg_min(rgb, (sr.set_rank, t.rank)) AS rgb
      FROM t JOIN sr ON t.set_num = sr.set_num WHERE t.rank <= 20 GROUP BY 1)
SELECT set_num AS id, name AS label, 'set' AS type, 0 AS r, 0 AS g, 0 AS b FROM s
UNION ALL
SELECT id, label, 'part', CAST(('0x' || substr(rgb, 1, 2))::INTEGER AS INTEGER),
       CAST(('0x' || substr(rgb, 3, 2))::INTEGER AS INTEGER), CAST(('0x' || substr(rgb, 5, 2))::INTEGER AS INTEGER)
FROM m WHERE id NOT IN (SELECT set_num FROM s)
"""

SET_PART_GRAPH_SUMMARY_SQL = f"""
WITH v AS ({SET_PART_GRAPH_VERTICES_SQL}), e AS ({SET_PART_GRAPH_EDGES_SQL})
SELECT (SELECT COUNT(*) FROM v) AS nodes, (SELECT COUNT(*) FROM e) AS edges,
       CASE WHEN (SELECT COUNT(*) FROM v) > 0 THEN 2.0 * (SELECT COUNT(*) FROM e) / (SELECT COUNT(*) FROM v) END
         AS avg_degree
"""

PART_COLOUR_USAGE_SQL = f"WITH l AS ({INVENTORY_CURRENT_SQL})" + PART_COLOUR_USAGE_SQL_TAIL

INVENTORY_HISTORY_SQL = """
WITH f AS (SELECT DISTINCT ON (set_num, page, fetched_at) set_num, page, fetched_at, results FROM set_inventory),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY set_num, page ORDER BY fetched_at) AS fetch_no FROM f),
l AS (SELECT n.set_num, n.page, n.fetch_no, n.fetched_at, r.x.part.part_num AS part_num, upper(r.x.color.rgb) AS rgb,
             r.x.quantity AS quantity
      FROM n, (SELECT unnest(n.results) AS x) r),
i AS (SELECT set_num, page, fetch_no, part_num, rgb, COALESCE(SUM(quantity), 0) AS qty FROM l GROUP BY ALL),
d AS (SELECT COALESCE(a.set_num, b.set_num) AS set_num, COALESCE(a.page, b.page) AS page,
             COALESCE(a.fetch_no, b.fetch_no + 1) AS fetch_no
      FROM i a FULL JOIN (SELECT * FROM i) b
        ON a.set_num = b.set_num AND a.page = b.page AND a.fetch_no = b.fetch_no + 1
       AND a.part_num IS NOT DISTINCT FROM b.part_num AND a.rgb IS NOT DISTINCT FROM b.rgb
      WHERE COALESCE(a.qty, 0) <> COALESCE(b.qty, 0)),
dm AS (SELECT d.set_num, d.page, d.fetch_no, COUNT(*) AS changed FROM d
       JOIN n ON n.set_num = d.set_num AND n.page = d.page AND n.fetch_no = d.fetch_no GROUP BY ALL),
t AS (SELECT n.set_num, n.page, n.fetch_no, n.fetched_at, len(n.results) AS lines,
             COALESCE((SELECT SUM(x.quantity) FROM (SELECT unnest(n.results) AS x)), 0) AS quantity FROM n)
SELECT t.set_num, t.page, CAST(t.fetch_no AS INTEGER) AS fetch_no, t.fetched_at, t.lines::BIGINT AS lines,
       t.quantity::BIGINT AS quantity, COALESCE(dm.changed, 0)::BIGINT AS changed_parts,
       (t.quantity - COALESCE(LAG(t.quantity) OVER (PARTITION BY t.set_num, t.page ORDER BY t.fetch_no), 0))::BIGINT
         AS quantity_delta
FROM t LEFT JOIN dm ON dm.set_num = t.set_num AND dm.page = t.page AND dm.fetch_no = t.fetch_no
"""

INVENTORY_RECONCILIATION_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY set_num, page ORDER BY fetched_at DESC) AS n
                          FROM set_inventory) WHERE n = 1),
     l AS (SELECT set_num, unnest(results) AS x FROM p),
     c AS (SELECT set_num, COUNT(*) AS lines, COALESCE(SUM(x.quantity), 0)::BIGINT AS listed,
                  COUNT(DISTINCT x.part.part_num) FILTER (WHERE x.part.part_num NOT IN (SELECT part_num FROM brick_parts
                                                          WHERE part_num IS NOT NULL)) AS unknown_parts
           FROM l GROUP BY set_num),
     r AS (SELECT set_num, MAX(result_count) AS reported_lines FROM p GROUP BY set_num),
     k AS (SELECT r.*, COALESCE(lines, 0) AS lines, COALESCE(listed, 0) AS listed,
                  COALESCE(unknown_parts, 0) AS unknown_parts FROM r LEFT JOIN c USING (set_num))
SELECT set_num, num_parts AS declared, reported_lines, lines, listed, unknown_parts
FROM toy_sets FULL JOIN k USING (set_num)
"""
