"""Catalogue reports over the theme hierarchy, the set catalogue and the part catalogue.

The hierarchy is an adjacency list ``themes(id, name, parent_id)``; roots have a NULL parent.  Counts are of
sets attached directly to a theme: nothing rolls up to ancestors.  Names repeat across the hierarchy, so every
grouping is by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.checkpoint import cut_lineage
from quarry.operators.relational import count_rows, ranked, running_total, share_of_total, top_k
from quarry.session import output_path
from quarry.sources.tables import read_table, register_tables, row_and_null_key_counts, write_table

CATALOGUE_TABLES = ("themes", "toy_sets", "brick_parts")
LARGE_SET_MIN_PARTS = 1125
LARGE_SET_LIMIT = 300


def roots(themes: DataFrame) -> DataFrame:
    """Themes without a parent."""
    return themes.where(F.col("parent_id").isNull()).select("id", "name")


def sets_per_theme(sets: DataFrame) -> DataFrame:
    """``(theme_id, num_sets)`` for every theme id that has sets; partial counts run before the shuffle."""
    return count_rows(sets.where(F.col("theme_id").isNotNull()), ["theme_id"], "num_sets")


def root_set_counts(themes: DataFrame, sets: DataFrame) -> DataFrame:
    """``(theme_id, theme, num_sets)`` for roots with at least one directly attached set."""
    r = roots(themes).withColumnRenamed("id", "theme_id").withColumnRenamed("name", "theme")
    return sets_per_theme(sets).join(r, "theme_id").select("theme_id", "theme", "num_sets")


def catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three catalogues, register them as named views and report row and NULL-key counts."""
    frames = {name: read_table(spark, data_dir, name) for name in CATALOGUE_TABLES}
    write_table(register_tables(spark, frames), output_path(spark, "catalogue_columns"))
    counts = [row_and_null_key_counts(spark.table(name), name) for name in CATALOGUE_TABLES]
    out = counts[0]
    for extra in counts[1:]:
        out = out.unionByName(extra)
    return out


def top_level_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root themes (NULL parent), by id."""
    return roots(read_table(spark, data_dir, "themes"))


def top_themes_by_sets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` roots with the most directly attached sets, ties to the smaller id."""
    counts = root_set_counts(read_table(spark, data_dir, "themes"), read_table(spark, data_dir, "toy_sets"))
    return top_k(counts, [F.desc("num_sets"), F.asc("theme_id")], k)


def top_theme_shares(spark: SparkSession, data_dir: str, min_pct: int = 5, k: int = 10) -> DataFrame:
    """Roots holding at least ``min_pct`` percent of all root-attached sets, with the share as two-decimal text."""
    counts = root_set_counts(read_table(spark, data_dir, "themes"), read_table(spark, data_dir, "toy_sets"))
    shares = share_of_total(counts, "num_sets", min_pct)
    return top_k(shares, [F.desc("num_sets"), F.asc("theme_id")], k) \
        .select("theme_id", "theme", "num_sets", "percentage")


def sub_theme_set_counts(spark: SparkSession, data_dir: str, parent: int = 186) -> DataFrame:
    """Set counts of the direct children of ``parent`` that have sets, largest first."""
    themes = read_table(spark, data_dir, "themes")
    children = themes.where(F.col("parent_id") == parent) \
        .select(F.col("id").alias("theme_id"), F.col("name").alias("sub_theme"))
    counts = sets_per_theme(read_table(spark, data_dir, "toy_sets")).join(children, "theme_id")
    return top_k(counts.select("theme_id", "sub_theme", "num_sets"), [F.desc("num_sets"), F.asc("theme_id")])


def yearly_set_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets per release year and the cumulative count up to each year; years without sets are not filled."""
    sets = read_table(spark, data_dir, "toy_sets").where(F.col("year").isNotNull())
    per_year = count_rows(sets, ["year"], "sets_count")
    return running_total(per_year, ["year"], "sets_count").orderBy("year")


def unknown_theme_sets(sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Sets whose theme id is NULL (``missing``) or names no theme (``unknown``)."""
    known = themes.select(F.col("id").alias("theme_id"))
    bad = sets.join(known, "theme_id", "left_anti")
    reason = F.when(F.col("theme_id").isNull(), "missing").otherwise("unknown")
    return bad.select("set_num", "theme_id", reason.alias("reason"))


def sets_unknown_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine sets with a missing or dangling theme into their own table and return it."""
    bad = unknown_theme_sets(read_table(spark, data_dir, "toy_sets"), read_table(spark, data_dir, "themes"))
    return write_table(bad, output_path(spark, "quarantine_sets_unknown_theme"))


def select_large_sets(sets: DataFrame, min_parts: int = LARGE_SET_MIN_PARTS,
                      limit: int = LARGE_SET_LIMIT) -> DataFrame:
    """The ``limit`` smallest sets with at least ``min_parts`` parts, numbered from the largest of them."""
    smallest = sets.where(F.col("num_parts") >= min_parts) \
        .orderBy(F.asc("num_parts"), F.asc("set_num")).limit(limit)
    return ranked(smallest, [F.desc("num_parts"), F.desc("set_num")], limit) \
        .select("set_num", "name", "num_parts", "rank")


def large_set_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 300 smallest sets of at least 1125 parts, listed from largest to smallest."""
    return select_large_sets(read_table(spark, data_dir, "toy_sets")).orderBy("rank")


def ancestor_pairs(themes: DataFrame) -> DataFrame:
    """``(id, ancestor, depth)`` for every theme and each of its ancestors, itself included (distance 0).

    The closure grows one parent step per pass until no pair is new; each pass is checkpointed, and the number
    of passes is the height of the hierarchy.  A cycle in the parent links stops once its pairs repeat.
    """
    links = themes.where(F.col("parent_id").isNotNull()).select(F.col("id").alias("a"), F.col("parent_id").alias("p"))
    closure = cut_lineage(themes.select("id", F.col("id").alias("ancestor"), F.lit(0).alias("depth")))
    frontier = closure
    while True:
        step = frontier.join(links, frontier["ancestor"] == links["a"]) \
            .select("id", F.col("p").alias("ancestor"), (F.col("depth") + 1).alias("depth"))
        new = cut_lineage(step.join(closure, ["id", "ancestor"], "left_anti"))
        if new.isEmpty():
            return closure
        closure = cut_lineage(closure.unionByName(new))
        frontier = new


def theme_rollup_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per theme: sets attached directly and sets attached to it or any descendant, for themes with sets."""
    themes = read_table(spark, data_dir, "themes")
    direct = sets_per_theme(read_table(spark, data_dir, "toy_sets")).withColumnRenamed("theme_id", "id")
    up = ancestor_pairs(themes).join(direct, "id")
    total = up.groupBy(F.col("ancestor").alias("theme_id")).agg(F.sum("num_sets").alias("total_sets"))
    names = themes.select(F.col("id").alias("theme_id"), F.col("name").alias("theme"))
    own = direct.select(F.col("id").alias("theme_id"), F.col("num_sets").alias("direct_sets"))
    return total.join(names, "theme_id").join(own, "theme_id", "left").select(
        "theme_id", "theme", F.coalesce("direct_sets", F.lit(0)).alias("direct_sets"), "total_sets")


# DuckDB SQL (over views named after the tables) stating what the catalogue jobs return; the tests compare
# each job with it.
CATALOGUE_COUNTS_SQL = """
SELECT 'themes' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE id IS NULL) AS null_keys FROM themes
UNION ALL
SELECT 'toy_sets', COUNT(*), COUNT(*) FILTER (WHERE set_num IS NULL) FROM toy_sets
UNION ALL
SELECT 'brick_parts', COUNT(*), COUNT(*) FILTER (WHERE part_num IS NULL) FROM brick_parts
"""

ROOT_THEMES_SQL = "SELECT id, name FROM themes WHERE parent_id IS NULL"

TOP_ROOT_THEMES_BY_SETS_SQL = """
SELECT t.id AS theme_id, t.name AS theme, COUNT(*) AS num_sets
FROM toy_sets s JOIN themes t ON s.theme_id = t.id
WHERE t.parent_id IS NULL
GROUP BY t.id, t.name
ORDER BY num_sets DESC, theme_id
LIMIT 10
"""

ROOT_THEME_SHARES_SQL = """
WITH c AS (
  SELECT t.id AS theme_id, t.name AS theme, COUNT(*) AS num_sets
  FROM toy_sets s JOIN themes t ON s.theme_id = t.id
  WHERE t.parent_id IS NULL GROUP BY t.id, t.name),
tot AS (SELECT SUM(num_sets) AS total FROM c)
SELECT theme_id, theme, num_sets,
       (((20000 * num_sets + total) // (2 * total)) // 100)::BIGINT::VARCHAR || '.' ||
       lpad((((20000 * num_sets + total) // (2 * total)) % 100)::BIGINT::VARCHAR, 2, '0') AS percentage
FROM c, tot
WHERE total > 0 AND 100 * num_sets >= 5 * total
ORDER BY num_sets DESC, theme_id
LIMIT 10
"""

CHILD_THEME_SET_COUNTS_SQL = """
SELECT t.id AS theme_id, t.name AS sub_theme, COUNT(*) AS num_sets
FROM toy_sets s JOIN themes t ON s.theme_id = t.id
WHERE t.parent_id = 186
GROUP BY t.id, t.name
ORDER BY num_sets DESC, theme_id
"""

YEARLY_SET_RUNNING_TOTAL_SQL = """
SELECT year, COUNT(*) AS sets_count,
       SUM(COUNT(*)) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total
FROM toy_sets WHERE year IS NOT NULL GROUP BY year ORDER BY year
"""

UNKNOWN_THEME_SETS_SQL = """
SELECT set_num, theme_id, CASE WHEN theme_id IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM toy_sets s
WHERE theme_id IS NULL OR NOT EXISTS (SELECT 1 FROM themes t WHERE t.id = s.theme_id)
"""

THEME_ROLLUP_SET_COUNTS_SQL = """
WITH RECURSIVE up(id, ancestor) AS (
  SELECT id, id FROM themes
  UNION
  SELECT up.id, t.parent_id FROM up JOIN themes t ON up.ancestor = t.id WHERE t.parent_id IS NOT NULL),
direct AS (SELECT theme_id, COUNT(*) AS n FROM toy_sets WHERE theme_id IS NOT NULL GROUP BY theme_id)
SELECT up.ancestor AS theme_id, th.name AS theme, COALESCE(MAX(d2.n), 0) AS direct_sets, SUM(direct.n)::BIGINT AS total_sets
FROM up JOIN direct ON direct.theme_id = up.id
JOIN themes th ON th.id = up.ancestor
LEFT JOIN direct d2 ON d2.theme_id = up.ancestor
GROUP BY up.ancestor, th.name
"""

LARGE_SETS_SQL = """
WITH kept AS (
  SELECT set_num, name, num_parts FROM toy_sets WHERE num_parts >= 1125
  ORDER BY num_parts, set_num LIMIT 300)
SELECT set_num, name, num_parts,
       CAST(ROW_NUMBER() OVER (ORDER BY num_parts DESC, set_num DESC) AS INTEGER) AS rank
FROM kept ORDER BY rank
"""
