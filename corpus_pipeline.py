"""A training corpus from raw documents, stage by stage.

Each stage reads what the one before kept as a Parquet table, and writes its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.decontamination import remove_items
from quarry.llm.jaccard_join import near_copies
from quarry.llm.language_id import UNKNOWN, fit_on, label_language
from quarry.llm.mixing import mix_sources
from quarry.llm.secrets import mask_secrets
from quarry.llm.tokens import numbered_columns
from quarry.session import output_path
from quarry.sources.tables import read_table, write_table

SURE = 0.5  # least share of a document in one language
BROADCAST_ROWS = 2_000_000  # copies to drop of which every executor may hold the ids, about 100 MB; more are joined by a shuffle
ITEM_WORDS = 5  # least length of a benchmark item that is cut from documents


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def keep_one_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in one known language for the most part."""
    numbered, text = numbered_columns(docs, "text")
    labelled = label_language(numbered, fit_on(docs), text)
    return labelled.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= SURE)).select(*numbered.columns).toDF(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, and one row of it if it is repeated.

    Rows without an id come last.
    """
    row = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.xxhash64("doc_id", "text").alias("content"))
    groups = near_copies(docs.select(row.alias("row"), "text"), id_col="row")
    marks = groups.groupBy("row").agg(F.bool_or(F.col("row") != F.col("component_id")).alias("copy"), F.count("*").alias("times"))
    marks = write_table(marks.where("copy OR times > 1").select("row", "copy"), output_path(spark, "corpus/copies"))
    marks = F.broadcast(marks) if marks.count() <= BROADCAST_ROWS else marks
    marked = docs.withColumn("row", row).join(marks, "row", "left")
    nth = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    repeated = marked.where("NOT copy").withColumn("nth", nth).where("nth = 1")
    return marked.where("copy IS NULL").select(*docs.columns).union(repeated.select(*docs.columns))


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark, and without those that are mostly such passages."""
    return _with_length(remove_items(docs, read_table(spark, data_dir, "benchmark"), least=ITEM_WORDS))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their credentials masked."""
    return _with_length(mask_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents left, in the order of the mix of their sources."""
    return mix_sources(docs)


STAGES = [
    ("language", keep_one_language),
    ("near copies", keep_one_copy),
    ("benchmark passages", remove_benchmarks),
    ("secrets", hide_secrets),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finished corpus of the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), output_path(spark, f"corpus/{name.replace(' ', '_')}"))
    return docs.orderBy("mix_slot", "mix_row")
