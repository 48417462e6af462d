import random

import pytest

from quarry.functions.scales import log_bucket
from quarry.operators.records import latest_at_least
from quarry.plans import quakes as qk
from tests.oracle import assert_matches_sql, assert_rows_equal

CASES = [
    (qk.quake_yearly_band_series, qk.QUAKE_YEARLY_BAND_SERIES_SQL, True),
    (qk.quake_series_long, qk.QUAKE_SERIES_LONG_SQL, False),
    (qk.quake_state_year_pivot, qk.QUAKE_STATE_YEAR_PIVOT_SQL, False),
    (qk.quake_heatmap_grid, qk.QUAKE_HEATMAP_GRID_SQL, False),
    (qk.quake_state_log_buckets, qk.QUAKE_STATE_LOG_BUCKETS_SQL, False),
    (qk.quake_state_bands, qk.QUAKE_STATE_BANDS_SQL, False),
    (qk.quake_deaths_scaled, qk.QUAKE_DEATHS_SCALED_SQL, False),
    (qk.quake_series_scaled, qk.QUAKE_SERIES_SCALED_SQL, False),
    (qk.quake_extents, qk.QUAKE_EXTENTS_SQL, False),
    (qk.quake_death_share, qk.QUAKE_DEATH_SHARE_SQL, False),
    (qk.quake_strongest_since, qk.QUAKE_STRONGEST_SINCE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_quakes_match_sql(spark, sf_dir, odd_dir, job, sql, ordered):
    for d in (sf_dir, odd_dir):
        assert_matches_sql(job(spark, d), d, sql, ordered=ordered)


def test_log_bucket_uses_exact_powers(spark):
    df = spark.createDataFrame([(x,) for x in (0, 1, 2, 8, 241, 242, 728)], "x long")
    got = [r.b for r in df.select(log_bucket(df.x, 3).alias("b")).collect()]
    assert got == [0, 0, 1, 2, 4, 5, 6]


def test_latest_at_least_across_ranges(spark):
    """One long group, a falling one and a rising one, cut into many ranges."""
    rng = random.Random(5)
    values = {"long": [rng.randrange(40) for _ in range(900)], "falling": list(range(60, 0, -1)), "rising": list(range(60)), "one": [1]}
    rows = [(g, i, float(v)) for g, vs in values.items() for i, v in enumerate(vs)]
    expected = []
    for g, vs in values.items():
        for i, v in enumerate(vs):
            expected.append((g, i, float(v), next((j for j in range(i - 1, -1, -1) if vs[j] >= v), None)))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, i long, v double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_rows_equal(latest_at_least(df, "g", ["i"], "v").collect(), expected)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert latest_at_least(df.limit(0), "g", ["i"], "v").collect() == []
