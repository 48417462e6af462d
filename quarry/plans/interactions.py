"""Q&A interaction graph: loading, degree reports, monthly counts and user roles.

An interaction is a raw ``(answerer, questioner, timestamp)`` row with both ids present and different people;
every such row counts, repeats included.  As a graph the edge runs from the questioner (``src``) to the
answerer (``dst``), so in-degree counts answers given and out-degree counts questions asked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.graph import (bfs_level_counts, in_degrees, out_degrees, path_statistics,
                                    triangle_counts, undirected_adjacency, vertices_from_edges)
from quarry.operators.relational import count_rows, top_k
from quarry.session import output_path, shuffles_for
from quarry.sources import graph_xml as gx
from quarry.sources.delimited import scan_csv
from quarry.sources.tables import read_table, write_table

INTERACTION_SCHEMA = "answerer long, questioner long, timestamp long"


def read_interactions_csv(spark: SparkSession, path) -> DataFrame:
    """Headerless interaction CSV with its declared schema; the token ``null`` is NULL."""
    return scan_csv(spark, path, INTERACTION_SCHEMA, null_value="null", header=False)


def reject_reason(raw: DataFrame) -> Column:
    """``null_id`` for a missing id (checked first), ``self_loop`` for a self-answer, else NULL."""
    a, q = F.col("answerer"), F.col("questioner")
    return (F.when(a.isNull() | q.isNull(), "null_id")
            .when(a == q, "self_loop"))


def interaction_edges(raw: DataFrame) -> DataFrame:
    """Valid interactions as ``(src, dst, timestamp)`` edges from questioner to answerer."""
    a, q = F.col("answerer"), F.col("questioner")
    return raw.where(a.isNotNull() & q.isNotNull() & (a != q)).select(
        q.alias("src"), a.alias("dst"), F.col("timestamp"))


def with_time(edges: DataFrame) -> DataFrame:
    """Add the UTC timestamp and date of the epoch-second ``timestamp``."""
    ts = F.timestamp_seconds(F.col("timestamp"))
    return edges.select("src", "dst", ts.alias("ts"), F.to_date(ts).alias("date"))


def epoch_seconds(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return interaction_edges(read_table(spark, data_dir, "qa_interactions"))


def load_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Clean a raw interaction file: write the edge table and a rejects table with a reason per dropped row."""
    raw = read_interactions_csv(spark, path)
    write_table(raw.withColumn("reason", reject_reason(raw)).where(F.col("reason").isNotNull()),
                output_path(spark, "qa_rejects"))
    return write_table(with_time(interaction_edges(raw)), output_path(spark, "qa_edges"))


def qa_top_answerers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return top_k(in_degrees(edges(spark, data_dir)), [F.desc("in_degree"), F.asc("id")], k)


def qa_top_askers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return top_k(out_degrees(edges(spark, data_dir)), [F.desc("out_degree"), F.asc("id")], k)


def qa_top_pairs(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Most repeated ordered questioner -> answerer pairs; ties by smaller dst, then smaller src."""
    pairs = count_rows(edges(spark, data_dir), ["src", "dst"], "count")
    return top_k(pairs, [F.desc("count"), F.asc("dst"), F.asc("src")], k)


def monthly_counts(e: DataFrame, year: int, from_month: int, to_month: int = 12) -> DataFrame:
    """Interactions per month of ``year`` between two months; the range filter reaches the parquet scan."""
    start = epoch_seconds(dt.date(year, from_month, 1))
    end = epoch_seconds(dt.date(year + 1, 1, 1) if to_month == 12 else dt.date(year, to_month + 1, 1))
    t = F.col("timestamp")
    in_range = e.where((t >= start) & (t < end))
    return count_rows(in_range.select(F.month(F.timestamp_seconds(t)).alias("month")), ["month"], "count")


def qa_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions per month from September to December 2010."""
    return monthly_counts(edges(spark, data_dir), 2010, 9).orderBy("month")


def qa_top_activity(spark: SparkSession, data_dir: str, k: int = 3, how: str = "inner") -> DataFrame:
    """Users with the most questions asked plus answered; by default only users who did both."""
    e = edges(spark, data_dir)
    both = in_degrees(e).join(out_degrees(e), "id", how)
    activity = (F.coalesce("in_degree", F.lit(0)) + F.coalesce("out_degree", F.lit(0))).alias("activity")
    return top_k(both.select("id", activity), [F.desc("activity"), F.asc("id")], k)


def qa_distinct_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct answerers per UTC year (HyperLogLog++ sketches merged across tasks)."""
    e = edges(spark, data_dir).where(F.col("timestamp").isNotNull())
    year = F.year(F.timestamp_seconds("timestamp")).alias("year")
    return e.groupBy(year).agg(F.approx_count_distinct("dst", rsd).alias("users"))


def answerer_retention(e: DataFrame) -> DataFrame:
    """``(cohort, months_later, users, share)``: users by the month of their first answer who answer again later.

    A user's active months are few, so they are kept as one set per user, and no second pass over the rows is needed.
    """
    month = F.trunc(F.to_date(F.timestamp_seconds("timestamp")), "month")
    months = e.where("timestamp IS NOT NULL").groupBy("dst").agg(F.collect_set(month).alias("active"))
    seen = months.select(F.array_min("active").alias("cohort"), F.explode("active").alias("month"))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    users = seen.groupBy("cohort", later).agg(F.count(F.lit(1)).alias("users"))
    return users.withColumn("share", F.col("users") / F.max("users").over(Window.partitionBy("cohort")))


def qa_answerer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first month answer again in each later month."""
    return answerer_retention(edges(spark, data_dir))


def user_roles(e: DataFrame) -> DataFrame:
    """``(id, asks, answers)`` for every id that is a questioner or an answerer."""
    roles = e.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(True).alias("asks"), F.lit(False).alias("answers")),
        F.struct(F.col("dst").alias("id"), F.lit(False).alias("asks"), F.lit(True).alias("answers")))))
    return roles.groupBy("id").agg(F.bool_or("asks").alias("asks"), F.bool_or("answers").alias("answers"))


def qa_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_roles(edges(spark, data_dir))


def sample_vertices(vertices: DataFrame, k: int, seed: int) -> DataFrame:
    """``k`` vertices chosen uniformly at random: the ``k`` smallest seeded hashes of the id (a top-k, so
    nothing beyond ``k`` rows per task is kept)."""
    h = F.xxhash64(F.lit(seed), F.col("id"))
    return vertices.orderBy(h, F.col("id")).limit(k)


def sampled_path_statistics(edges: DataFrame, sources: int, seed: int) -> tuple[int, int | None, float | None, bool]:
    """``(sources, diameter lower bound, average path, exact)`` of the undirected graph from sampled sources."""
    adjacency = undirected_adjacency(edges)
    vertices = vertices_from_edges(edges).persist()
    n = vertices.count()
    chosen = sample_vertices(vertices, sources, seed)
    levels = bfs_level_counts(adjacency, chosen)
    diameter, avg, _ = path_statistics(levels)
    vertices.unpersist()
    return min(sources, n), diameter, avg, sources >= n


def qa_graph_paths_sampled(spark: SparkSession, data_dir: str, sources: int = 64, seed: int = 17) -> DataFrame:
    """Diameter lower bound and mean shortest path of the undirected answer graph, from 64 random sources."""
    stats = sampled_path_statistics(edges(spark, data_dir).select("src", "dst"), sources, seed)
    return spark.createDataFrame([stats], "sources bigint, diameter_lower int, avg_path double, exact boolean")


def qa_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each user's contacts know each other."""
    return triangle_counts(edges(spark, data_dir))


def link_spells(interactions: DataFrame) -> DataFrame:
    """``(src, dst, spell, start, end, answers)``: each link's longest runs of months with interactions.

    ``interactions (src, dst, timestamp)`` count each time; those without a timestamp are left out.  Months are in UTC.

    Most links have few interactions, so counting them before they are dealt out would hold almost every row of a file in one
    task.  A link with very many is dealt out by day, and only its days come together.
    """
    day = F.to_date(F.timestamp_seconds("timestamp")).alias("day")
    dated = interactions.where("timestamp IS NOT NULL").select("src", "dst", day)
    days = dated.repartition("src", "dst", "day").groupBy("src", "dst", "day").agg(F.count("*").alias("answers"))
    month = F.year("day") * 12 + F.month("day")
    in_time = Window.partitionBy("src", "dst").orderBy("day")
    begins = F.coalesce(month - F.lag(month).over(in_time) > 1, F.lit(True)).cast("int")
    spells = days.withColumn("begins", begins).withColumn("spell", (F.sum("begins").over(in_time) - 1).cast("int"))
    return spells.groupBy("src", "dst", "spell").agg(F.trunc(F.min("day"), "month").alias("start"), F.last_day(F.max("day")).alias("end"),
                                                     F.sum("answers").alias("answers"))


def link_elements(spells: DataFrame) -> DataFrame:
    """``(doc_id, id, src, dst, attvalues, spells)``: each link of ``link_spells`` as an edge with its spells in order.

    The spells of a link are few and come together before they are collected, so no task gathers more than its share.
    """
    together = spells.select("src", "dst", "start", "end", "answers").repartition("src", "dst")
    links = together.groupBy("src", "dst").agg(F.array_sort(F.collect_list(F.struct("start", "end", "answers"))).alias("found"))
    period = lambda x: [x[c].cast("string").alias(c) for c in ("start", "end")]
    counts = F.transform("found", lambda x: F.struct(F.lit("answers").alias("for"), x["answers"].cast("string").alias("value"), *period(x)))
    return links.select(F.lit(0).cast("long").alias("doc_id"), F.concat_ws("-", "src", "dst").alias("id"), "src", "dst",
                        counts.alias("attvalues"), F.transform("found", lambda x: F.struct(*period(x))).alias("spells"))


def write_link_network(spells: DataFrame, path: str, tasks: int | None = None) -> DataFrame:
    """Write links with their spells as a dynamic graph document; returns its pieces, see ``gx.read_written``.

    Every link is a directed edge with a spell element for each spell, and a value of the attribute ``answers`` for its time.
    """
    spark = spells.sparkSession
    declared = [("edge", "dynamic", "answers", "answers", "integer", None)]
    frame = spark.createDataFrame([(0, "dynamic", "directed", "date", declared)],
                                  "doc_id long, mode string, edge_type string, time_format string, declared array<struct<"
                                  "class: string, mode: string, id: string, title: string, type: string, default: string>>")
    user = F.col("id").cast("string")
    users = spells.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    nodes = users.select(F.lit(0).cast("long").alias("doc_id"), user.alias("id"), user.alias("label"))
    lines = gx.frame_lines(frame).unionByName(gx.node_lines(nodes)).unionByName(gx.edge_lines(link_elements(spells)))
    # putting lines in order reads them twice, so they are kept once they are made
    gx.write_documents(write_table(lines, output_path(spark, "link_lines")), path, tasks)
    return gx.read_written(spark, path)


def qa_link_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each asker was answered by whom, as a table and as a dynamic graph document."""
    found = edges(spark, data_dir)
    with shuffles_for(spark, found.count()):
        spells = write_table(link_spells(found), output_path(spark, "link_spells"))
    with shuffles_for(spark, 2 * spells.count()) as tasks:  # a link, and users at its ends
        write_link_network(spells, output_path(spark, "link_network"), tasks)
    return spells


# DuckDB SQL stating what the interaction jobs return; the tests compare each job with it.
_VALID = ("(SELECT questioner AS src, answerer AS dst, timestamp FROM qa_interactions "
          "WHERE answerer IS NOT NULL AND questioner IS NOT NULL AND answerer <> questioner)")

QA_CLEAN_EDGES_SQL = f"""
SELECT src, dst, to_timestamp(timestamp)::TIMESTAMP AS ts, CAST(to_timestamp(timestamp)::TIMESTAMP AS DATE) AS date
FROM {_VALID}
"""

QA_TOP_ANSWERERS_SQL = f"""
SELECT dst AS id, COUNT(*) AS in_degree FROM {_VALID} GROUP BY dst ORDER BY in_degree DESC, id LIMIT 3
"""

QA_TOP_ASKERS_SQL = f"""
SELECT src AS id, COUNT(*) AS out_degree FROM {_VALID} GROUP BY src ORDER BY out_degree DESC, id LIMIT 3
"""

QA_TOP_PAIRS_SQL = f"""
SELECT src, dst, COUNT(*) AS count FROM {_VALID} GROUP BY src, dst ORDER BY count DESC, dst, src LIMIT 5
"""

QA_MONTHLY_COUNTS_SQL = f"""
SELECT CAST(month(to_timestamp(timestamp)) AS INTEGER) AS month, COUNT(*) AS count
FROM {_VALID}
WHERE timestamp IS NOT NULL AND year(to_timestamp(timestamp)) = 2010 AND month(to_timestamp(timestamp)) >= 9
GROUP BY 1 ORDER BY 1
"""

QA_TOP_ACTIVITY_SQL = f"""
WITH i AS (SELECT dst AS id, COUNT(*) AS n FROM {_VALID} GROUP BY dst),
     o AS (SELECT src AS id, COUNT(*) AS n FROM {_VALID} GROUP BY src)
SELECT i.id, i.n + o.n AS activity FROM i JOIN o ON i.id = o.id ORDER BY activity DESC, id LIMIT 3
"""

QA_DISTINCT_ANSWERERS_SQL = f"""
SELECT CAST(year(to_timestamp(timestamp)) AS INTEGER) AS year, COUNT(DISTINCT dst) AS users
FROM {_VALID} WHERE timestamp IS NOT NULL GROUP BY 1
"""

QA_ANSWERER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT dst, date_trunc('month', to_timestamp(timestamp)::TIMESTAMP)::DATE AS month
           FROM {_VALID} WHERE timestamp IS NOT NULL),
     f AS (SELECT dst, MIN(month) AS cohort FROM a GROUP BY dst),
     s AS (SELECT cohort, COUNT(*) AS size FROM f GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, COUNT(*) AS users,
       COUNT(*) / ANY_VALUE(size) AS share
FROM a JOIN f USING (dst) JOIN s USING (cohort) GROUP BY ALL
"""

QA_USER_ROLES_SQL = f"""
SELECT id, bool_or(asks) AS asks, bool_or(answers) AS answers FROM (
  SELECT src AS id, true AS asks, false AS answers FROM {_VALID}
  UNION ALL SELECT dst, false, true FROM {_VALID}) GROUP BY id
"""

QA_CLUSTERING_SQL = f"""
WITH e AS (SELECT DISTINCT unnest([src, dst]) AS u, unnest([dst, src]) AS v FROM {_VALID}),
     d AS (SELECT u AS id, COUNT(*) AS contacts FROM e GROUP BY u),
     t AS (SELECT a.u AS id, COUNT(*) AS triangles
           FROM e a JOIN e b ON a.u = b.u AND a.v < b.v JOIN e c ON c.u = a.v AND c.v = b.v GROUP BY a.u)
SELECT id, contacts, COALESCE(triangles, 0) AS triangles,
       CASE WHEN contacts > 1 THEN COALESCE(triangles, 0) / (contacts * (contacts - 1) / 2) END AS clustering
FROM d LEFT JOIN t USING (id)
"""

QA_LINK_SPELLS_SQL = f"""
WITH m AS (SELECT src, dst, date_trunc('month', to_timestamp(timestamp)::TIMESTAMP)::DATE AS month, COUNT(*) AS answers
           FROM {_VALID} WHERE timestamp IS NOT NULL GROUP BY ALL),
     b AS (SELECT *, lag(month) OVER w IS DISTINCT FROM (month - INTERVAL 1 MONTH)::DATE AS begins
           FROM m WINDOW w AS (PARTITION BY src, dst ORDER BY month)),
     n AS (SELECT *, SUM(begins::INTEGER) OVER (PARTITION BY src, dst ORDER BY month) - 1 AS spell FROM b)
SELECT src, dst, spell::INTEGER AS spell, MIN(month) AS start, last_day(MAX(month)) AS end, SUM(answers)::BIGINT AS answers
FROM n GROUP BY src, dst, spell
"""
