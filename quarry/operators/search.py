"""Positional term index and the searches that run on it.

``postings(id, term, pos)`` has one row per token occurrence.  Searches filter the index to the few terms they
need before any join, so a frequent term elsewhere in the corpus costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import tokens


def build_postings(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, term, pos)`` for every token of ``text_col``; NULL text gives no rows."""
    return df.select(F.col(id_col), F.posexplode(tokens(F.col(text_col))).alias("pos", "term")) \
        .select(id_col, "term", F.col("pos").cast("int").alias("pos"))


def prefix_matches(postings: DataFrame, id_col: str, prefix: str, anchored: bool) -> DataFrame:
    """Distinct ids having a token (or, when ``anchored``, a first token) that starts with ``prefix``."""
    hits = postings.where(F.col("term").startswith(prefix.lower()))
    if anchored:
        hits = hits.where(F.col("pos") == 0)
    return hits.select(id_col).distinct()


def prefix_counts(postings: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """``(mode, count)`` of distinct ids matching the prefix, anchored at the first token and anywhere."""
    hits = postings.where(F.col("term").startswith(prefix.lower()))
    per_id = hits.groupBy(id_col).agg(F.bool_or(F.col("pos") == 0).alias("first"))
    one = per_id.agg(F.count_if("first").alias("anchored"), F.count(F.lit(1)).alias("unanchored"))
    return one.select(F.inline(F.array(
        F.struct(F.lit("anchored").alias("mode"), F.col("anchored").alias("count")),
        F.struct(F.lit("unanchored").alias("mode"), F.col("unanchored").alias("count")))))


def proximity_matches(postings: DataFrame, id_col: str, a: str, b: str, gap: int = 5) -> DataFrame:
    """Distinct ids where some occurrence of ``a`` and of ``b`` have at most ``gap`` tokens between them."""
    pa = postings.where(F.col("term") == a.lower()).select(id_col, F.col("pos").alias("pa"))
    pb = postings.where(F.col("term") == b.lower()).select(id_col, F.col("pos").alias("pb"))
    near = pa.join(pb, id_col).where((F.abs(F.col("pa") - F.col("pb")) <= gap + 1)
                                     & (F.col("pa") != F.col("pb")))
    return near.select(id_col).distinct()
