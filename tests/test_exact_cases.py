"""Results worked out by hand for inputs where rounding, accents or missing colours are easy to get wrong."""

from pyspark.sql import functions as F

from quarry.functions.text import ngram_fingerprint
from quarry.operators.relational import share_of_total
from quarry.plans.set_graph import fetch_history


def test_share_is_rounded_once(spark):
    counts = spark.createDataFrame([(1, 15002), (2, 14999)], "theme_id long, num_sets long")
    found = {r.theme_id: r.percentage for r in share_of_total(counts, "num_sets", 5).collect()}
    assert found == {1: "50.00", 2: "50.00"}  # 50.00499...% and 49.99500...%


def test_accents_fold_in_either_form(spark):
    titles = spark.createDataFrame([("Café",), ("Café",), ("Cafe",), ("か",), ("が",)], "t string")
    keys = [r.k for r in titles.select(ngram_fingerprint(F.col("t")).alias("k")).collect()]
    assert len(set(keys[:3])) == 1 and keys[3] == keys[4]


def test_unchanged_line_without_colour_is_no_change(spark):
    line = "array(named_struct('quantity', {q}, 'part', named_struct('part_num', 'p', 'name', 'n'), 'color', CAST(NULL AS STRUCT<rgb: STRING>)))"
    fetch = lambda day, q: spark.sql(f"SELECT 's' AS set_num, 1 AS page, TIMESTAMP'2020-01-0{day}' AS fetched_at, 1 AS result_count, {line.format(q=q)} AS results")
    rows = fetch_history(fetch(1, 4).union(fetch(2, 4)).union(fetch(3, 5))).orderBy("fetch_no").collect()
    assert [(r.changed_parts, r.quantity_delta) for r in rows] == [(1, 4), (0, 0), (1, 1)]
