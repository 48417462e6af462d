"""Settings that follow the size of a job."""

import pytest
from pyspark.sql import functions as F

from quarry import session
from quarry.plans import interactions, reviews

NAMES = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")


def test_shuffles_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    before = [spark.conf.get(name) for name in NAMES]
    with pytest.raises(KeyError), session.shuffles_for(spark, 4_001) as tasks:
        assert tasks == 41
        assert spark.range(4_001).groupBy(F.col("id") % 7).agg(F.count("*")).rdd.getNumPartitions() == 41
        raise KeyError
    assert [spark.conf.get(name) for name in NAMES] == before


@pytest.mark.parametrize("plans, job, least", [(interactions, interactions.qa_link_spells, 3_000), (reviews, reviews.product_co_reviews, 100)])
def test_jobs_tell_how_many_rows_they_shuffle(spark, small_dir, monkeypatch, plans, job, least):
    told, given = [], session.shuffles_for
    monkeypatch.setattr(plans, "shuffles_for", lambda spark, rows: told.append(rows) or given(spark, rows))
    job(spark, small_dir)
    assert len(told) == 2 and min(told) >= least
