import os
from datetime import date
from pathlib import Path

from quarry.plans.loads import load_feature_csv, load_report_sheet, load_review_dump
from quarry.plans.interactions import read_interactions_csv, interaction_edges
from quarry.sources.edge_list import read_edge_list
from quarry.sources.delimited import write_delimited
from quarry.sources.tables import register_tables
from tests.oracle import assert_rows_equal


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_edge_list_skips_comments_and_blank_lines(spark, scratch_dir):
    _write(f"{scratch_dir}/e/part1.txt", "% header 1 2\n1 2 5\n\n3\t4\t\n%\n  5   6 7 8\n7 7\n")
    got = sorted(tuple(r) for r in read_edge_list(spark, f"{scratch_dir}/e").collect())
    assert got == [(1, 2), (3, 4), (5, 6), (7, 7)]


def test_tsv_without_quotes_and_bad_integers(spark, scratch_dir):
    header = "\t".join(["marketplace", "customer_id", "review_id", "product_id", "product_parent", "product_title",
                        "product_category", "star_rating", "helpful_votes", "total_votes", "vine",
                        "verified_purchase", "review_headline", "review_body", "review_date"])
    row = "\t".join(["US", "1", "R1", "P1", "9", '"Quoted title', "Toys", "5", "x", "40", "N", "Y", "h",
                     'body "with" quotes', "2010-01-02"])
    _write(f"{scratch_dir}/r/a.tsv", header + "\n" + row + "\n\n")
    rows = load_review_dump(spark, f"{scratch_dir}/r").collect()
    assert len(rows) == 2
    data = [r for r in rows if r.review_id == "R1"][0]
    assert data.product_title == '"Quoted title' and data.helpful_votes is None and data.total_votes == 40
    head = [r for r in rows if r.review_id == "review_id"][0]
    assert head.star_rating is None and head.total_votes is None


def test_feature_csv_rejects_incomplete_rows(spark, scratch_dir):
    cols = "sample_id,f1,f2,f3,f4,f5,f6,f7,f8,y,amount"
    _write(f"{scratch_dir}/f/a.csv", cols + "\n1,1.0,2,3,4,5,6,7,8,1,10.5\n2,1.0,2,3,,5,6,7,8,0,3.0\n")
    good = load_feature_csv(spark, f"{scratch_dir}/f", f"{scratch_dir}/good", f"{scratch_dir}/bad")
    assert [r.sample_id for r in good.collect()] == [1]
    assert dict(good.dtypes)["sample_id"] == "bigint" and dict(good.dtypes)["f2"] == "double"
    assert [r.sample_id for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == [2]


def test_interaction_csv_null_token(spark, scratch_dir):
    _write(f"{scratch_dir}/q/a.csv", "7,1,1262304000\nnull,2,5\n3,3,10\n4,5,null\n")
    raw = read_interactions_csv(spark, f"{scratch_dir}/q")
    assert raw.where("answerer IS NULL").count() == 1
    assert sorted(tuple(r) for r in interaction_edges(raw).collect()) == [(1, 7, 1262304000), (5, 4, None)]


def test_delimited_writer_keeps_order(spark, scratch_dir):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string").orderBy("k")
    write_delimited(df, f"{scratch_dir}/w", sep="\t", single_file=True)
    files = [f for f in os.listdir(f"{scratch_dir}/w") if f.startswith("part-")]
    with open(f"{scratch_dir}/w/{files[0]}", encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["1\ta", "2\tb", "3\tc"]


def test_register_tables_lists_columns(spark):
    listing = register_tables(spark, {"t_one": spark.createDataFrame([(1, "x")], "a long, b string")})
    assert [(r.column_name, r.data_type) for r in listing.collect()] == [("a", "bigint"), ("b", "string")]
    assert spark.table("t_one").count() == 1


def test_report_sheet_with_footers(spark, scratch_dir):
    lines = ['2012,"Bay, ""North""",Feb 29,3,2012, East ,Feb 29,', '2013,"Bay, ""North""",Feb 29,5,2013, East ,Jan 05,2',
             ',,,8,,,,2', '#VALUE!,,#VALUE!,80%,#VALUE!,#VALUE!,#VALUE!,20%', ',,,,,,,7']
    path = Path(scratch_dir, "sheet.csv")
    path.write_text("\n".join(lines))
    got = load_report_sheet(spark, str(path)).collect()
    assert_rows_equal(got, [(date(2012, 2, 29), 'Bay, "North"', 3), (date(2013, 1, 5), " East ", 2)])
