"""Streaming and merge jobs: running counts per month, user degrees, daily quake counts per region, category
ratings, best edges per source, and the quake event catalogue.

Every job takes the landed input path, a table folder and a checkpoint folder, so it can be stopped and started
again; the ``(spark, data_dir)`` entry points run one job over a whole landed table into fresh folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scales import first_letter_upper
from quarry.operators import graph as g
from quarry.plans.interactions import interaction_edges
from quarry.plans.reviews import is_qualifying
from quarry.session import fresh_path
from quarry.sources.tables import read_table, table_path
from quarry.streaming.jobs import BATCH, read_stream, run_available
from quarry.streaming.tables import KeyedTable

QUAKE_LATENESS = "15 days"


def _schema(spark: SparkSession, path: str):
    return spark.read.parquet(path).schema


# --------------------------------------------------------------------------------------------- month counts

def monthly_interaction_counts(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                               max_files: int | None = None) -> DataFrame:
    """Running count of valid interactions per UTC (year, month); late rows count in their own month."""
    raw = read_stream(spark, source, _schema(spark, source), max_files)
    e = interaction_edges(raw).where(F.col("timestamp").isNotNull())
    ts = F.timestamp_seconds("timestamp")
    counts = e.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(F.count(F.lit(1)).alias("count"))
    table = KeyedTable(spark, table_dir, ["year", "month"], [BATCH])
    run_available(counts, table, checkpoint)
    return table.current().select("year", "month", "count")


def qa_monthly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_interaction_counts(spark, table_path(data_dir, "qa_interactions"),
                                      fresh_path(spark, "qa_monthly_stream"),
                                      fresh_path(spark, "qa_monthly_stream_checkpoint"))


# --------------------------------------------------------------------------------------------- user degrees

def running_degrees(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                    max_files: int | None = None) -> DataFrame:
    """Running in-degree (answers) and out-degree (questions) per user."""
    raw = read_stream(spark, source, _schema(spark, source), max_files)
    e = interaction_edges(raw)
    ends = e.select(F.inline(F.array(
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")))))
    deg = ends.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                 F.sum("o").cast("bigint").alias("out_degree"))
    table = KeyedTable(spark, table_dir, ["id"], [BATCH])
    run_available(deg, table, checkpoint)
    return table.current().select("id", "in_degree", "out_degree")


def qa_degree_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_degrees(spark, table_path(data_dir, "qa_interactions"), fresh_path(spark, "qa_degree_stream"),
                           fresh_path(spark, "qa_degree_stream_checkpoint"))


# --------------------------------------------------------------------------------------------- quake days

def daily_region_counts(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                        max_files: int | None = None, lateness: str = QUAKE_LATENESS) -> DataFrame:
    """Events per UTC day and region, each event id counted once across the whole stream.

    The watermark bounds the de-duplication state: an event id is remembered until the stream's event time
    has passed its ``ts`` by ``lateness`` (repeats are exact copies, so they share ``ts``).
    """
    raw = read_stream(spark, source, _schema(spark, source), max_files)
    ev = raw.withWatermark("ts", lateness).dropDuplicates(["event_id", "ts"])
    region = F.coalesce(first_letter_upper(F.col("region")), F.lit("Unknown"))
    counts = ev.groupBy(F.to_date("ts").alias("date"), region.alias("region")).agg(
        F.count(F.lit(1)).alias("events"))
    table = KeyedTable(spark, table_dir, ["date", "region"], [BATCH])
    run_available(counts, table, checkpoint)
    return table.current().select("date", "region", "events")


def quake_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_region_counts(spark, table_path(data_dir, "quake_events"), fresh_path(spark, "quake_daily"),
                               fresh_path(spark, "quake_daily_checkpoint"))


# --------------------------------------------------------------------------------------------- ratings

def category_ratings(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Running count and rating sum of qualifying reviews per category; the mean is read off the table."""
    raw = read_stream(spark, source, _schema(spark, source), max_files)
    q = raw.where(is_qualifying(F.col("total_votes"), F.col("verified_purchase"), F.col("review_body")))
    sums = q.groupBy("product_category").agg(F.count(F.lit(1)).alias("reviews"),
                                             F.coalesce(F.sum("star_rating"), F.lit(0)).cast("bigint")
                                             .alias("rating_sum"))
    table = KeyedTable(spark, table_dir, ["product_category"], [BATCH])
    run_available(sums, table, checkpoint)
    return table.current().select("product_category", "reviews", "rating_sum",
                                  (F.col("rating_sum") / F.col("reviews")).alias("avg_rating"))


def category_rating_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_ratings(spark, table_path(data_dir, "product_reviews"), fresh_path(spark, "category_ratings"),
                            fresh_path(spark, "category_ratings_checkpoint"))


# --------------------------------------------------------------------------------------------- best edges

def incremental_heaviest_edges(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                               max_files: int | None = None) -> DataFrame:
    """Each source's heaviest out-edge kept current as edge batches arrive.

    Every micro-batch reduces its own edges to one winner per source (no state store) and merges it; the
    table keeps, per source, the winner under (weight, then smaller dst), so a later batch only replaces a row
    it beats and replays change nothing.
    """
    raw = read_stream(spark, source, _schema(spark, source), max_files)
    table = KeyedTable(spark, table_dir, ["src"], ["weight", "neg_dst"])
    run_available(raw, table, checkpoint, output_mode="append",
                  per_batch=lambda batch: g.heaviest_edge(batch).withColumn("neg_dst", -F.col("dst")))
    return table.current().select("src", "dst", "weight")


def heaviest_edge_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_heaviest_edges(spark, table_path(data_dir, "graph_edges"),
                                      fresh_path(spark, "heaviest_edges"),
                                      fresh_path(spark, "heaviest_edges_checkpoint"))


# --------------------------------------------------------------------------------------------- catalogue merge

def merge_events(table: KeyedTable, arriving: DataFrame) -> DataFrame:
    """Merge arriving events by event id; repeated deliveries are identical and collapse into one row."""
    table.merge(arriving)
    return table.current()


def quake_event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed events into a fresh catalogue table and return it."""
    table = KeyedTable(spark, fresh_path(spark, "quake_catalogue"), ["event_id"], [])
    return merge_events(table, read_table(spark, data_dir, "quake_events"))


# DuckDB SQL for the final tables of the streaming jobs (they equal these batch results); used by the tests.
QUAKE_EVENT_CATALOGUE_SQL = "SELECT DISTINCT * FROM quake_events"

QA_MONTHLY_STREAM_SQL = """
SELECT CAST(year(to_timestamp(timestamp)) AS INTEGER) AS year, CAST(month(to_timestamp(timestamp)) AS INTEGER) AS month,
       COUNT(*) AS count
FROM qa_interactions
WHERE answerer IS NOT NULL AND questioner IS NOT NULL AND answerer <> questioner AND timestamp IS NOT NULL
GROUP BY 1, 2
"""

QA_DEGREE_STREAM_SQL = """
WITH e AS (SELECT questioner AS src, answerer AS dst FROM qa_interactions
           WHERE answerer IS NOT NULL AND questioner IS NOT NULL AND answerer <> questioner)
SELECT id, SUM(i)::BIGINT AS in_degree, SUM(o)::BIGINT AS out_degree
FROM (SELECT dst AS id, 1 AS i, 0 AS o FROM e UNION ALL SELECT src, 0, 1 FROM e) GROUP BY id
"""

QUAKE_DAILY_STREAM_SQL = """
SELECT CAST(ts AS DATE) AS date,
       COALESCE(upper(substr(trim(region), 1, 1)) || substr(trim(region), 2), 'Unknown') AS region,
       COUNT(*) AS events
FROM (SELECT DISTINCT * FROM quake_events) GROUP BY 1, 2
"""

CATEGORY_RATING_STREAM_SQL = """
SELECT product_category, COUNT(*) AS reviews, COALESCE(SUM(star_rating), 0)::BIGINT AS rating_sum,
       COALESCE(SUM(star_rating), 0) / COUNT(*) AS avg_rating
FROM product_reviews
WHERE total_votes >= 30 AND verified_purchase = 'Y' AND length(review_body) >= 100
GROUP BY product_category
"""
