import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.dates import epoch_date_parts, reformat_date
from quarry.functions.scales import threshold_bucket, min_max_scale
from quarry.functions.text import composite_key, fill_missing, format_fixed, split_key
from quarry.operators.relational import column_extents, conditional_share, lookup_join, running_total, \
    top_n_per_group
from quarry.operators.reshape import filter_rows, pivot_with_total, project_cast, stack_column_groups, \
    unpivot_series
from quarry.sources.landed_json import flatten_results, parse_json_pages


def test_project_cast_and_filter(spark):
    df = spark.createDataFrame([("1", "x", 5), ("oops", "y", 7), (None, "z", 9)], "a string, b string, c int")
    out = project_cast(df, {"id": ("a", "int"), "name": ("b", None)})
    assert [tuple(r) for r in out.collect()] == [(1, "x"), (None, "y"), (None, "z")]
    kept = filter_rows(df, F.col("c") >= 5, F.col("a") == "1")
    assert [r.b for r in kept.collect()] == ["x"]


def test_pivot_unpivot_and_stack(spark):
    df = spark.createDataFrame([("a", 2010), ("a", 2010), ("a", 2012), ("b", 2011)], "s string, y int")
    wide = pivot_with_total(df, ["s"], "y", [2010, 2011, 2012], prefix="y")
    assert sorted(tuple(r) for r in wide.collect()) == [("a", 2, 0, 1, 3), ("b", 0, 1, 0, 1)]
    long = unpivot_series(wide.drop("total"), ["s"], ["y2010", "y2011", "y2012"])
    assert long.where("s = 'a'").agg(F.sum("value")).first()[0] == 3
    raw = spark.createDataFrame([("2010", "A", "0-4", "5", "2011", "A", "0-4", "7"),
                                 ("Total", "", "", "#VALUE!", None, None, None, None)],
                                "y1 string, c1 string, b1 string, v1 string, y2 string, c2 string, b2 string, "
                                "v2 string")
    groups = [{"year": f"y{i}", "category": f"c{i}", "band": f"b{i}", "value": f"v{i}"} for i in (1, 2)]
    rows = stack_column_groups(raw, groups, {"year": "int", "category": "string", "band": "string",
                                             "value": "bigint"}, key="year")
    assert sorted(tuple(r) for r in rows.collect()) == [(2010, "A", "0-4", 5), (2011, "A", "0-4", 7)]


def test_lookup_join_last_duplicate_wins(spark):
    facts = spark.createDataFrame([("CA",), ("NV",), ("XX",)], "state string")
    lookup = spark.createDataFrame([("CA", 1, "West"), ("CA", 2, "Pacific"), ("NV", 1, "West")],
                                   "state string, t int, region string")
    got = dict(lookup_join(facts, lookup, "state", "t", "region").collect())
    assert got == {"CA": "Pacific", "NV": "West", "XX": None}


def test_extents_share_and_scales(spark):
    df = spark.createDataFrame([(1, 2.0, None), (3, 8.0, 5)], "a int, b double, c int")
    ext = {r.measure: (r.min_value, r.max_value) for r in column_extents(df, ["a", "b", "c"]).collect()}
    assert ext == {"a": (1.0, 3.0), "b": (2.0, 8.0), "c": (5.0, 5.0), "all": (1.0, 8.0)}
    ev = spark.createDataFrame([(1, 7.5, 10), (1, 5.0, 30), (1, None, 100), (2, 5.0, 0)],
                               "y int, m double, d int")
    share = dict(conditional_share(ev, ["y"], "d", F.col("m") >= 7.0, F.col("m").isNotNull()).collect())
    assert share == {1: 25.0, 2: None}
    v = spark.createDataFrame([(0,), (10,), (100,), (500,)], "x int")
    labels = [r.l for r in v.select(threshold_bucket(F.col("x"), (10, 100, 500),
                                                     ("0-9", "10-99", "100-499", "500+")).alias("l")).collect()]
    assert labels == ["0-9", "10-99", "100-499", "500+"]
    one = spark.createDataFrame([(5, 5, 5)], "x int, lo int, hi int")
    assert one.select(min_max_scale(F.col("x"), F.col("lo"), F.col("hi"), 5.0, 20.0)).first()[0] is None


def test_text_and_date_functions(spark):
    df = spark.createDataFrame([("3001", "FF00aa", None, 0.125, 1262304000, "2010-01-05"),
                                ("3002", None, 4, 12.5, None, "2010/01/05")],
                               "p string, rgb string, n int, x double, t long, d string")
    r = df.select(composite_key([F.col("p"), F.col("rgb")]).alias("k"), fill_missing(F.col("n"), 0).alias("n"),
                  format_fixed(F.col("x")).alias("f"), reformat_date(F.col("d")).alias("label"),
                  epoch_date_parts(F.col("t"))["date"].alias("date")).collect()
    assert [x.k for x in r] == ["3001|FF00aa", "3002"]
    assert [x.n for x in r] == [0, 4] and [x.f for x in r] == ["0.13", "12.50"]
    assert [x.label for x in r] == ["Jan 05", None] and r[0].date == dt.date(2010, 1, 1)
    assert df.select(split_key(F.lit("a|b|c"))).first()[0] == ["a", "b", "c"]


def test_running_total_and_group_limits(spark):
    years = spark.createDataFrame([(2001, 2), (2002, 3), (2005, 1)], "year int, n long")
    assert [r.running_total for r in running_total(years, ["year"], "n").orderBy("year").collect()] == [2, 5, 6]
    rows = spark.createDataFrame([("a", 1, 0), ("a", 5, 1), ("a", 5, 2), ("b", 2, 0)], "g string, q int, pos int")
    top = top_n_per_group(rows, ["g"], [F.desc("q"), F.asc("pos")], 2)
    assert sorted((r.g, r.pos, r.rank) for r in top.collect()) == [("a", 1, 1), ("a", 2, 2), ("b", 0, 1)]


def test_json_pages_flatten(spark):
    raw = spark.createDataFrame([(1, '{"results": [{"quantity": 2, "part": {"part_num": "3001"}}, '
                                     '{"quantity": 1, "part": {"part_num": "3002"}}]}'), (2, '{"results": []}'),
                                 (3, "not json")], "page_id int, body string")
    pages = parse_json_pages(raw, "body", "results array<struct<quantity int, part struct<part_num string>>>")
    flat = flatten_results(pages.select("page_id", "page.results"), ["page_id"])
    assert sorted((r.page_id, r.line, r._item.part.part_num) for r in flat.collect()) == [(1, 0, "3001"),
                                                                                        (1, 1, "3002")]
