"""Search over part names: a positional term index, prefix counts and proximity search.

A token is a maximal run of ASCII letters, ASCII digits or code points from 128 up; only ASCII letters are
lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.search import build_postings, prefix_counts, proximity_matches
from quarry.session import output_path
from quarry.sources.tables import read_table, write_table

PREFIX = "mini"
ANCHOR_TERM = "minidoll"
OTHER_TERMS = ("boy", "girl")
GAP = 5


def part_name_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_postings(read_table(spark, data_dir, "brick_parts"), "part_num", "name")


def part_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term index over part names and store it, clustered by term for lookups."""
    postings = part_name_postings(spark, data_dir)
    stored = postings.repartitionByRange("term", "part_num", "pos").sortWithinPartitions("term", "part_num", "pos")
    return write_table(stored, output_path(spark, "part_postings"))


def part_prefix_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts whose first token (anchored) or any token (unanchored) starts with 'mini'."""
    return prefix_counts(part_name_postings(spark, data_dir), "part_num", PREFIX)


def part_proximity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts with 'minidoll' within five tokens of 'boy', and of 'girl'."""
    postings = part_name_postings(spark, data_dir) \
        .where(F.col("term").isin(ANCHOR_TERM, *OTHER_TERMS)).cache()
    parts = [proximity_matches(postings, "part_num", ANCHOR_TERM, other, GAP)
             .select(F.lit(other).alias("other_term"), "part_num") for other in OTHER_TERMS]
    return parts[0].unionByName(parts[1])


# DuckDB SQL stating what the search jobs return; the tests compare each job with it.
_POSTINGS = r"""
(SELECT part_num, t.term, CAST(t.pos - 1 AS INTEGER) AS pos FROM (
  SELECT part_num, regexp_extract_all(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[A-Za-z0-9\x{80}-\x{10FFFF}]+') AS ts
  FROM brick_parts WHERE name IS NOT NULL) p,
  LATERAL (SELECT unnest(p.ts) AS term, unnest(generate_series(1, len(p.ts))) AS pos) t)
"""

PART_POSTINGS_SQL = f"SELECT part_num, term, pos FROM {_POSTINGS}"

PART_PREFIX_COUNT_SQL = f"""
SELECT 'anchored' AS mode, COUNT(DISTINCT part_num) AS count FROM {_POSTINGS} WHERE pos = 0 AND starts_with(term, 'mini')
UNION ALL
SELECT 'unanchored', COUNT(DISTINCT part_num) FROM {_POSTINGS} WHERE starts_with(term, 'mini')
"""

PART_PROXIMITY_SQL = f"""
WITH p AS (SELECT * FROM {_POSTINGS} WHERE term IN ('minidoll', 'boy', 'girl'))
SELECT DISTINCT b.term AS other_term, a.part_num
FROM p a JOIN p b ON a.part_num = b.part_num
WHERE a.term = 'minidoll' AND b.term IN ('boy', 'girl') AND abs(a.pos - b.pos) BETWEEN 1 AND 6
"""
