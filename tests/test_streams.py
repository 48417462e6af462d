import pytest
from pyspark.sql import functions as F

from quarry.plans import interactions as qa
from quarry.plans import quakes as qk
from quarry.plans import reviews as rv
from quarry.plans import streams as st
from quarry.plans import weighted_graph as wg
from quarry.sources.tables import read_table
from quarry.streaming.jobs import stream_source
from quarry.streaming.tables import KeyedTable
from tests.oracle import assert_matches_sql, assert_rows_equal


def _land_in_two_parts(spark, data_dir, name, scratch, files_per_part=3):
    """Land a table in file order as consecutive single-file chunks; the second half lands later."""
    ranked = read_table(spark, data_dir, name).withColumn("_i", F.monotonically_increasing_id()).cache()
    n = 2 * files_per_part
    cuts = ranked.approxQuantile("_i", [k / n for k in range(1, n)], 0.0)
    bounds = [None, *cuts, None]

    def land(chunks):
        for k in chunks:
            part = ranked
            if bounds[k] is not None:
                part = part.where(F.col("_i") > bounds[k])
            if bounds[k + 1] is not None:
                part = part.where(F.col("_i") <= bounds[k + 1])
            part.drop("_i").coalesce(1).write.parquet(f"{scratch}/landing/{k:02d}")

    land(range(files_per_part))
    return f"{scratch}/landing/*/*.parquet", lambda: land(range(files_per_part, n))


def _run_twice(spark, data_dir, name, job, scratch, **kw):
    source, land_rest = _land_in_two_parts(spark, data_dir, name, scratch)
    job(spark, source, f"{scratch}/table", f"{scratch}/ckpt", max_files=1, **kw)
    land_rest()
    return job(spark, source, f"{scratch}/table", f"{scratch}/ckpt", max_files=1, **kw)


def test_stream_source_globs_single_files():
    assert stream_source("/d/qa.parquet") == "/d/qa.parque[t]"
    assert stream_source("/d/landing") == "/d/landing"
    assert stream_source("/d/landing/*/*.parquet") == "/d/landing/*/*.parquet"


def test_monthly_stream_restart_equals_batch(spark, sf_dir, scratch_dir):
    got = _run_twice(spark, sf_dir, "qa_interactions", st.monthly_interaction_counts, scratch_dir)
    exp = qa.edges(spark, sf_dir).where(F.col("timestamp").isNotNull()).select(
        F.year(F.timestamp_seconds("timestamp")).alias("year"),
        F.month(F.timestamp_seconds("timestamp")).alias("month")).groupBy("year", "month").count()
    assert_rows_equal(got.collect(), exp.collect())


def test_degree_stream_restart_equals_batch(spark, sf_dir, scratch_dir):
    got = _run_twice(spark, sf_dir, "qa_interactions", st.running_degrees, scratch_dir)
    e = qa.edges(spark, sf_dir)
    exp = e.groupBy(F.col("dst").alias("id")).count().withColumnRenamed("count", "in_degree").join(
        e.groupBy(F.col("src").alias("id")).count().withColumnRenamed("count", "out_degree"), "id", "full") \
        .fillna(0)
    assert_rows_equal(got.collect(), exp.select("id", "in_degree", "out_degree").collect())


def test_daily_quake_stream_restart_equals_batch(spark, sf_dir, scratch_dir):
    got = _run_twice(spark, sf_dir, "quake_events", st.daily_region_counts, scratch_dir)
    ev = qk.events(spark, sf_dir)
    from quarry.functions.scales import first_letter_upper
    exp = ev.groupBy(F.to_date("ts").alias("date"),
                     F.coalesce(first_letter_upper(F.col("region")), F.lit("Unknown")).alias("region")).count()
    assert_rows_equal(got.collect(), exp.collect())


def test_rating_stream_equals_batch(spark, sf_dir, scratch_dir):
    got = _run_twice(spark, sf_dir, "product_reviews", st.category_ratings, scratch_dir)
    exp = rv.category_rating_sums(read_table(spark, sf_dir, "product_reviews")).select(
        "product_category", "reviews", "rating_sum", (F.col("rating_sum") / F.col("reviews")).alias("avg"))
    assert_rows_equal(got.collect(), exp.collect())


def test_incremental_heaviest_edge_equals_batch(spark, sf_dir, scratch_dir):
    got = _run_twice(spark, sf_dir, "graph_edges", st.incremental_heaviest_edges, scratch_dir)
    assert_matches_sql(got, sf_dir, wg.HEAVIEST_OUT_EDGE_SQL)


def test_registered_stream_jobs_run_on_whole_tables(spark, small_dir):
    for job in (st.qa_monthly_stream, st.qa_degree_stream, st.quake_daily_stream, st.category_rating_stream,
                st.heaviest_edge_incremental):
        assert job(spark, small_dir).count() > 0


def test_event_upsert_replay_is_harmless(spark, sf_dir, scratch_dir):
    events = read_table(spark, sf_dir, "quake_events")
    table = KeyedTable(spark, scratch_dir + "/cat", ["event_id"], [])
    first = st.merge_events(table, events).collect()
    again = st.merge_events(table, events.sample(0.3, seed=1)).collect()
    assert_rows_equal(again, first)
    assert len(first) == events.select("event_id").distinct().count()
    assert sorted(st.quake_event_upsert(spark, sf_dir).collect(), key=str) == sorted(events.distinct().collect(), key=str)


def test_keyed_table_keeps_one_row_per_key(spark, scratch_dir):
    columns = "k int, v int, note string"
    path = scratch_dir + "/kt"
    table = KeyedTable(spark, path, ["k"], ["v"], buckets=4)
    assert table.current() is None
    table.merge(spark.createDataFrame([(1, 5, "a"), (2, 1, "b"), (None, 1, "n")], columns))
    assert_rows_equal(table.current().collect(), [(None, 1, "n"), (1, 5, "a"), (2, 1, "b")])
    table.merge(spark.createDataFrame([(1, 3, "old"), (2, 4, "c"), (3, 0, "d"), (3, 0, "d")], columns))
    expected = [(None, 1, "n"), (1, 5, "a"), (2, 4, "c"), (3, 0, "d")]
    for _ in range(3):
        KeyedTable(spark, path, ["k"], ["v"]).merge(spark.createDataFrame([(2, 4, "c"), (3, -1, "e")], columns))
        assert_rows_equal(table.current().collect(), expected)
    table.merge(spark.createDataFrame([], columns))
    assert_rows_equal(table.current().collect(), expected)
    with pytest.raises(ValueError):
        table.merge(spark.createDataFrame([("1", 5, "a")], "k string, v int, note string"))


def test_keyed_table_ignores_a_merge_that_stopped_early(spark, scratch_dir, monkeypatch):
    table = KeyedTable(spark, scratch_dir + "/stopped", ["k"], ["v"])
    table.merge(spark.createDataFrame([(1, 1)], "k int, v int"))
    with monkeypatch.context() as m:
        m.setattr(table, "_winners", lambda rows, columns: rows.select(F.raise_error(F.lit("lost")).alias("k"), "_bucket"))
        with pytest.raises(Exception, match="lost"):
            table.merge(spark.createDataFrame([(1, 2)], "k int, v int"))
    assert_rows_equal(table.current().collect(), [(1, 1)])
    table.merge(spark.createDataFrame([(1, 3)], "k int, v int"))
    assert_rows_equal(table.current().collect(), [(1, 3)])


def test_keyed_table_finishes_a_merge_that_stopped_while_replacing_partitions(spark, scratch_dir, monkeypatch):
    columns, path = "k int, v int", scratch_dir + "/halfway"
    table = KeyedTable(spark, path, ["k"], ["v"], buckets=4)
    table.merge(spark.createDataFrame([(k, 1) for k in range(20)], columns))
    changes = spark.createDataFrame([(k, 2) for k in range(0, 20, 2)], columns)
    with monkeypatch.context() as m:
        m.setattr(KeyedTable, "_publish", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(changes)
    # a stop between the removal of an old partition and the arrival of the new one leaves a gap
    spark.createDataFrame([], "k int, v int").write.mode("overwrite").parquet(f"{path}/rows/_buckets=4/_bucket=1")
    expected = [(k, 2 - k % 2) for k in range(20)]
    assert_rows_equal(KeyedTable(spark, path, ["k"], ["v"]).current().collect(), expected)
    table.merge(changes)
    assert_rows_equal(table.current().collect(), expected)


def test_keyed_table_of_an_empty_change_set(spark, scratch_dir):
    table = KeyedTable(spark, scratch_dir + "/empty", ["k"], ["v"])
    table.merge(spark.createDataFrame([], "k int, v int"))
    assert table.current().collect() == [] and table.current().columns == ["k", "v"]
    table.merge(spark.createDataFrame([(1, 1)], "k int, v int"))
    assert_rows_equal(table.current().collect(), [(1, 1)])
