import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from quarry.functions.text import ASCII_LOWER, ASCII_UPPER
from quarry.plans import reviews as rv
from tests.oracle import assert_matches_sql, assert_rows_equal, duckdb_rows

CASES = [
    (rv.top_rated_categories, rv.TOP_RATED_CATEGORIES_SQL, True),
    (rv.review_dedupe, rv.REVIEW_DEDUPE_SQL, False),
    (rv.review_body_length, rv.REVIEW_BODY_LENGTH_SQL, False),
    (rv.review_keyword_flags, rv.REVIEW_KEYWORD_FLAGS_SQL, False),
    (rv.rating_fill_and_flag, rv.RATING_FILL_AND_FLAG_SQL, False),
    (rv.monthly_review_running_total, rv.MONTHLY_REVIEW_RUNNING_TOTAL_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_reviews_match_sql(spark, sf_dir, odd_dir, job, sql, ordered):
    for d in (sf_dir, odd_dir):
        assert_matches_sql(job(spark, d), d, sql, ordered=ordered)


def test_null_rating_stays_in_denominator(spark):
    body = "x" * 120
    rows = [("c", r, 40, "Y", body) for r in (5, 4, None)] + [("c", 1, 40, "y", body), ("c", 1, 29, "Y", body)]
    df = spark.createDataFrame(rows, "product_category string, star_rating int, total_votes int, "
                                     "verified_purchase string, review_body string")
    assert rv.top_rated_groups(df).collect()[0].avg_rating == 3.0


def test_quantiles_within_rank_error(spark, sf_dir):
    got = {r.product_category: (r.p50, r.p90) for r in rv.category_votes_quantiles_approx(spark, sf_dir).collect()}
    values = defaultdict(list)
    for cat, v in duckdb_rows(sf_dir, "SELECT product_category, total_votes FROM product_reviews"):
        values[cat].append(v)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, est in zip((0.5, 0.9), got[cat]):
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            lo = sum(1 for v in vs if v < est) + 1
            hi = sum(1 for v in vs if v <= est)
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1


def _fingerprint(s: str) -> str:
    s = "".join(c for c in unicodedata.normalize("NFKD", s.lower()) if not unicodedata.combining(c))
    s = "".join(c for c in s if not (unicodedata.category(c)[0] in "PZ" or c.isspace()
                                     or unicodedata.category(c) in ("Cc", "Cf")))
    if len(s) < 2:
        return s
    return "".join(sorted({s[i:i + 2] for i in range(len(s) - 1)}))


def test_title_clusters_match_brute_force(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        counts = Counter(t for (t,) in duckdb_rows(d, "SELECT product_title FROM product_reviews")
                         if t is not None)
        by_key = defaultdict(list)
        for t in counts:
            by_key[_fingerprint(t)].append(t)
        expected = set()
        for key, ts in by_key.items():
            if len(ts) >= 2:
                canon = min(ts, key=lambda t: (-counts[t], t))
                expected |= {(t, key, canon) for t in ts}
        got = {tuple(r) for r in rv.product_title_clusters(spark, d).collect()}
        assert got == expected


def test_spelling_variants_share_a_cluster(spark):
    titles = spark.createDataFrame([("Red Widget", 3), ("red-widget", 1), ("REDWIDGET", 1), ("Rëd widget", 1),
                                    ("Blue", 1)], "title string, rows long")
    got = {r.title: r.canonical for r in rv.title_clusters(titles).collect()}
    assert got == {t: "Red Widget" for t in ("Red Widget", "red-widget", "REDWIDGET", "Rëd widget")}


def test_typical_words_match_brute_force(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        sizes, counts = Counter(), defaultdict(Counter)
        for _, category, body in duckdb_rows(d, "SELECT DISTINCT review_id, product_category, review_body FROM product_reviews"):
            sizes[category] += 1
            text = (body or "").replace("<br />", " ")
            counts[category].update(set(re.findall("[A-Za-z0-9\x80-\U0010ffff]+", text.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER)))))
        expected, total = [], sum(sizes.values())
        for category, n in sizes.items():
            scored, m = [], total - n
            for word, a in counts[category].items():
                b = sum(c[word] for c in counts.values()) - a
                if a * m > b * n:
                    p = (a + b) / total
                    scored.append((-round(2 * (a * math.log(a / (n * p)) + (b * math.log(b / (m * p)) if b else 0)), 6), word, a))
            expected += [(category, i, word, a, -score) for i, (score, word, a) in enumerate(sorted(scored)[:10], 1)]
        assert_rows_equal(rv.category_typical_words(spark, d).collect(), expected, tol=2e-6)
