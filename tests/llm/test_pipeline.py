"""The stages of the corpus pipeline, each alone and one after the other, over rows made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "the quick brown fox jumps over the lazy dog near a river bank"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = {"en": ["the", "sun", "is", "warm", "and", "trees", "grow"], "de": ["die", "sonne", "scheint", "auf", "unsere", "wälder", "heute"]}
    text = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(60))
    found = [(k, text(lang), lang, "ab"[k % 3 == 0], 1) for k, lang in enumerate(["en", "de"] * 60)]
    found += [(200, found[4][1] + " grow", "en", "a", 1), (3, *found[3][1:]), (201, f"{text('en')} {ITEM} {text('en')}", "en", None, 1)]
    return found + [(202, text("en") + " secret=abcdef123", None, "b", None), (203, None, "en", "a", 0), (204, "", "en", "a", 0), (None, text("de"), "de", "b", 1), (205, "123 !?", "en", "a", 1)]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def found(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_language(spark, rows, tables):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.keep_one_language(spark, docs, tables)
    assert kept.columns == docs.columns and found(kept) == sorted(((r[0], r[1]) for r in rows if r[0] not in (203, 204, 205)), key=str)


@pytest.mark.parametrize("most", [2_000_000, 0])
def test_copies(spark, rows, tables, monkeypatch, most):
    monkeypatch.setattr(corpus_pipeline, "BROADCAST_ROWS", most)
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.keep_one_copy(spark, docs, tables)
    expected = [(r[0], r[1]) for k, r in enumerate(rows) if r[0] != 200 and not (r[0] == 3 and k > 100)]
    assert kept.columns == docs.columns and found(kept) == sorted(expected, key=str)


def test_benchmarks_and_secrets(spark, rows, tables):
    docs = spark.createDataFrame(rows, SCHEMA)
    for stage, doc_id, gone in ((corpus_pipeline.remove_benchmarks, 201, ITEM), (corpus_pipeline.hide_secrets, 202, "abcdef123")):
        kept = stage(spark, docs, tables).where(F.length("text") > 0)
        changed = set(found(kept)) ^ set(found(docs.where(F.length("text") > 0)))
        assert kept.columns == docs.columns and {i for i, _ in changed} == {doc_id}
        text = kept.where(F.col("doc_id") == doc_id).first()
        assert gone not in text.text and text.n_chars == len(text.text)


def test_whole_pipeline(spark, rows, tables, tmp_path):
    done = corpus_pipeline.run(spark, tables).collect()
    assert sorted((r.doc_id for r in done), key=str) == sorted({r[0] for r in rows} - {200, 203, 204, 205}, key=str)
    assert [(r.mix_slot, r.mix_row) for r in done] == sorted((r.mix_slot, r.mix_row) for r in done)
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
