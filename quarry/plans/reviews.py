"""Product-review jobs: loading the raw dump, rating reports, cleaning and title clustering.

A qualifying review for the rating reports has at least 30 total votes, a verified purchase flag of exactly
``'Y'`` and a body of at least 100 code points.  The mean rating divides the sum of the non-NULL ratings by the
number of qualifying rows, so a NULL rating lowers the mean instead of being skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import char_length, contains_any, ngram_fingerprint, threshold_flag, tokens
from quarry.ml.median_tree import fit_trees
from quarry.operators.graph import common_members
from quarry.operators.relational import count_rows, running_total, top_k, top_n_per_group
from quarry.session import output_path, shuffles_for
from quarry.sources.delimited import REVIEW_SCHEMA, scan_tsv, write_delimited
from quarry.sources.tables import read_table, write_table

MIN_VOTES = 30
MIN_BODY_LENGTH = 100
KEYWORDS = ("broken", "refund", "great")


def load_reviews(spark: SparkSession, paths) -> DataFrame:
    """The multi-file tab-separated review dump with its 15 declared columns."""
    return scan_tsv(spark, paths, REVIEW_SCHEMA)


def is_qualifying(total_votes: Column, verified: Column, body: Column) -> Column:
    return ((total_votes >= MIN_VOTES) & (verified == F.lit("Y"))
            & (F.coalesce(char_length(body), F.lit(0)) >= MIN_BODY_LENGTH))


def category_rating_sums(reviews: DataFrame) -> DataFrame:
    """``(product_category, reviews, rating_sum)`` over qualifying reviews."""
    q = reviews.where(is_qualifying(F.col("total_votes"), F.col("verified_purchase"), F.col("review_body")))
    return q.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.coalesce(F.sum("star_rating"), F.lit(0)).cast("bigint").alias("rating_sum"))


def top_rated_groups(reviews: DataFrame, k: int = 15) -> DataFrame:
    sums = category_rating_sums(reviews)
    avg = (F.col("rating_sum") / F.col("reviews")).alias("avg_rating")
    return top_k(sums.select("product_category", avg), [F.desc("avg_rating"), F.asc("product_category")], k)


def top_rated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 categories with the best mean rating over qualifying reviews, also stored as TSV in rank order."""
    result = top_rated_groups(read_table(spark, data_dir, "product_reviews")).persist()
    write_delimited(result.orderBy(F.desc("avg_rating"), F.asc("product_category")),
                    output_path(spark, "top_rated_categories_tsv"), sep="\t", single_file=True)
    return result


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id; re-delivered copies are identical, so any copy may stay."""
    return reviews.dropDuplicates(["review_id"])


def review_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews with one row per review id, and return that table."""
    return write_table(dedupe_reviews(read_table(spark, data_dir, "product_reviews")), output_path(spark, "reviews_deduped"))


def typical_words(reviews: DataFrame, k: int = 10) -> DataFrame:
    """``(product_category, rank, word, reviews, score)``: the words that set a category's reviews apart from all others.

    ``reviews`` counts those of the category that have the word.  Words that are more frequent in the category than
    elsewhere are ranked by their log-likelihood ratio, ties by the word.
    """
    one = dedupe_reviews(reviews.select("review_id", "product_category", "review_body"))
    words = F.array_distinct(tokens(F.replace("review_body", F.lit("<br />"), F.lit(" "))))
    with_word = count_rows(one.select("product_category", F.explode(words).alias("word")), ["product_category", "word"], "a")
    everywhere = with_word.groupBy("word").agg(F.sum("a").alias("everywhere"))
    sizes = count_rows(reviews.select("review_id", "product_category").distinct(), ["product_category"], "n")
    sizes = sizes.crossJoin(sizes.agg(F.sum("n").alias("total")))
    found = with_word.join(everywhere, "word").join(sizes, "product_category").select(
        "product_category", "word", "a", "n", (F.col("everywhere") - F.col("a")).alias("b"), (F.col("total") - F.col("n")).alias("m"))
    a, n, b, m = (F.col(c).cast("double") for c in "anbm")
    share = (a + b) / (n + m)
    score = 2 * (a * F.log(a / (n * share)) + F.when(b > 0, b * F.log(b / (m * share))).otherwise(0.0))
    exact = F.col("a").cast("decimal(19,0)") * F.col("m") > F.col("b").cast("decimal(19,0)") * F.col("n")
    scored = found.where(exact).select("product_category", "word", F.col("a").alias("reviews"), F.round(score, 6).alias("score"))
    return top_n_per_group(scored, ["product_category"], [F.desc("score"), F.asc("word")], k).select(
        "product_category", "rank", "word", "reviews", "score")


def category_typical_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most typical words of each product category."""
    return typical_words(read_table(spark, data_dir, "product_reviews"))


HELPFUL_FEATURES = ("star_rating", "total_votes", "product_category", "verified_purchase")
HELPFUL_TEXTS = ("product_category", "verified_purchase")


def helpful_votes_tree(reviews: DataFrame, max_depth: int = 20, **settings) -> DataFrame:
    """The tree that tells whether most voters found a review helpful, over reviews with votes and all features.

    Reviews with the same features and outcome grow it as one weighted row.
    """
    rated = dedupe_reviews(reviews).where(F.col("total_votes") >= 1).dropna(subset=list(HELPFUL_FEATURES))
    helpful = (2 * F.col("helpful_votes") > F.col("total_votes")).cast("int").alias("y")
    rows = rated.select(*HELPFUL_FEATURES, helpful).groupBy(*HELPFUL_FEATURES, "y").agg(F.count("*").alias("w"))
    return fit_trees(rows.withColumn("tree", F.lit(0)), HELPFUL_FEATURES, "y", max_depth, texts=HELPFUL_TEXTS, **settings)


def helpful_review_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """What makes most readers find a review helpful: one row per node of the tree."""
    tree = helpful_votes_tree(read_table(spark, data_dir, "product_reviews"))
    return tree.select("node", "depth", "feature", "threshold", "value", "label", "rows")


def product_co_reviews(spark: SparkSession, data_dir: str, most: int = 10) -> DataFrame:
    """For each product the ten others that most of its reviewers reviewed too."""
    pairs = read_table(spark, data_dir, "product_reviews").select(F.col("customer_id").alias("member"), F.col("product_id").alias("item"))
    with shuffles_for(spark, pairs.count()):
        items = F.count_distinct("item")
        meetings = pairs.where("member IS NOT NULL").groupBy("member").agg((items * items).alias("n")).agg(F.sum("n")).first()[0] or 0
    with shuffles_for(spark, meetings):
        found = top_n_per_group(common_members(pairs), ["item"], [F.desc("shared"), F.asc("other")], most)
        found = found.select(F.col("item").alias("product_id"), "rank", F.col("other").alias("related_id"), "shared")
        return write_table(found, output_path(spark, "co_reviews"))


def review_body_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-point length of every review body, repeats kept."""
    r = read_table(spark, data_dir, "product_reviews")
    return r.select("review_id", char_length(F.col("review_body")).cast("int").alias("body_size"))


def review_keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per category and how many mention 'broken', 'refund' or 'great' (case-sensitive substring)."""
    r = read_table(spark, data_dir, "product_reviews")
    flagged = r.select("product_category", contains_any(F.col("review_body"), KEYWORDS).alias("flag"))
    return flagged.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("flag").cast("bigint").alias("flagged"))


def category_votes_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of total votes per category (mergeable sketch per task)."""
    r = read_table(spark, data_dir, "product_reviews")
    q = F.percentile_approx("total_votes", [0.5, 0.9], accuracy)
    return r.groupBy("product_category").agg(q.alias("q")).select(
        "product_category", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def title_clusters(titles: DataFrame, title: str = "title", weight: str = "rows", n: int = 2) -> DataFrame:
    """Group spelling variants by ``n``-gram fingerprint.

    ``titles`` holds distinct values with a row count.  Returns ``(title, key, canonical)`` for titles whose key
    is shared by at least two distinct titles; the canonical spelling is the most frequent one, ties to the
    smallest.
    """
    keyed = titles.select(F.col(title).alias("title"), F.col(weight).alias("rows"),
                          ngram_fingerprint(F.col(title), n).alias("key"))
    clusters = keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("variants"),
        F.min_by("title", F.struct(-F.col("rows"), F.col("title"))).alias("canonical"),
    ).where(F.col("variants") >= 2)
    return keyed.join(clusters, "key").select("title", "key", "canonical")


def product_title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of product-title spellings that share a character 2-gram fingerprint."""
    r = read_table(spark, data_dir, "product_reviews").where(F.col("product_title").isNotNull())
    titles = count_rows(r, ["product_title"], "rows").withColumnRenamed("product_title", "title")
    return title_clusters(titles)


def rating_fill_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ratings filled with 0, and a flag for reviews with more than 100 votes."""
    r = read_table(spark, data_dir, "product_reviews")
    return r.select("review_id",
                    F.coalesce(F.col("star_rating"), F.lit(0)).alias("star_rating_filled"),
                    threshold_flag(F.col("total_votes"), 100).alias("many_votes"))


def parse_iso_date(col: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; any other shape gives NULL."""
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(col, "yyyy-MM-dd"))


def monthly_review_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per month present in the data and the cumulative total through each month."""
    r = read_table(spark, data_dir, "product_reviews")
    d = r.select(parse_iso_date(F.col("review_date")).alias("d")).where(F.col("d").isNotNull())
    per_month = count_rows(d.select(F.year("d").alias("year"), F.month("d").alias("month")),
                           ["year", "month"], "reviews")
    return running_total(per_month, ["year", "month"], "reviews").orderBy("year", "month")


# DuckDB SQL stating what the review jobs return; the tests compare each job with it.
TOP_RATED_CATEGORIES_SQL = """
SELECT product_category, COALESCE(SUM(star_rating), 0) / COUNT(*) AS avg_rating
FROM product_reviews
WHERE total_votes >= 30 AND verified_purchase = 'Y' AND length(review_body) >= 100
GROUP BY product_category
ORDER BY avg_rating DESC, product_category
LIMIT 15
"""

REVIEW_DEDUPE_SQL = """
SELECT DISTINCT * FROM product_reviews
"""

PRODUCT_CO_REVIEWS_SQL = """
WITH p AS (SELECT DISTINCT customer_id, product_id FROM product_reviews),
     s AS (SELECT a.product_id, b.product_id AS related_id, COUNT(*) AS shared
           FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, related_id) AS INTEGER) AS rank,
       related_id, shared
FROM s QUALIFY rank <= 10
"""

REVIEW_BODY_LENGTH_SQL = "SELECT review_id, CAST(length(review_body) AS INTEGER) AS body_size FROM product_reviews"

REVIEW_KEYWORD_FLAGS_SQL = """
SELECT product_category, COUNT(*) AS reviews,
       SUM(CASE WHEN contains(review_body, 'broken') OR contains(review_body, 'refund')
                  OR contains(review_body, 'great') THEN 1 ELSE 0 END)::BIGINT AS flagged
FROM product_reviews GROUP BY product_category
"""

RATING_FILL_AND_FLAG_SQL = """
SELECT review_id, COALESCE(star_rating, 0) AS star_rating_filled,
       CASE WHEN total_votes > 100 THEN 1 ELSE 0 END AS many_votes
FROM product_reviews
"""

MONTHLY_REVIEW_RUNNING_TOTAL_SQL = """
WITH d AS (
  SELECT TRY_STRPTIME(review_date, '%Y-%m-%d') AS t FROM product_reviews
  WHERE regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
m AS (SELECT year(t) AS year, month(t) AS month, COUNT(*) AS reviews FROM d WHERE t IS NOT NULL GROUP BY 1, 2)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, reviews,
       SUM(reviews) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS running_total
FROM m ORDER BY year, month
"""
