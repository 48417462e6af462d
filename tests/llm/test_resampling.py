"""Draws towards a target, against a plain version over small texts that are made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm.resampling import in_order, resample, target_scores


def runs(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest, buckets, percent", [(1, 10_000, 10), (3, 50, 35)])
def test_scores_against_plain_version(spark, longest, buckets, percent):
    rng = random.Random(7)
    text = lambda n: "".join(rng.choice(["One", "twö", "3", "四", "FIVE", "six", "seven"]) + rng.choice([" ", "-", " \n", "_", "... "]) for _ in range(n))
    rows = [(k, text(rng.choice([2, 19, 20, 40]))) for k in range(120)] + [(200, None), (201, ""), (202, " ?!"), (203, "long " * 50_000), (5, "one two " * 12)]
    items = [(1, text(30)), (2, None), (3, "seven seven seven")]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, id string, rank int").repartition(7)
    target = spark.createDataFrame(items, "item_id long, text string")

    bucket = lambda x: zlib.crc32(x.encode()) % buckets
    s, t = (Counter(bucket(x) for _, text in table for x in runs(text, longest)[1]) for table in (rows, items))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    expected = []
    for doc_id, text in rows:
        n_words, found = runs(text, longest)
        weight = sum(gain(bucket(x)) for x in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        expected.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    able = sorted((r for r in expected if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    key = lambda r: (r[0], r[1])
    found = target_scores(docs, target, percent, longest, buckets)
    assert sorted((list(r) for r in found.collect()), key=key) == sorted((r[:5] for r in expected), key=key)
    drawn = {r[0] for r in expected if r[4]}
    kept = resample(docs, target, percent=percent, longest=longest, buckets=buckets)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == drawn


def test_empty_tables(spark):
    docs = spark.createDataFrame([(k, "a b c " * 10) for k in range(30)] + [(None, "a " * 30)], "doc_id long, text string")
    assert target_scores(docs.limit(0), docs).count() == 0
    assert target_scores(docs, docs.limit(0)).where("rank IS NOT NULL").count() == 3


def test_places_over_many_tasks(spark):
    rows = spark.range(5000).select(F.xxhash64("id").alias("x"), "id").repartition(40)
    found = in_order(rows, F.asc("x")).collect()
    assert [r.id for r in sorted(found, key=lambda r: r.place)] == [r.id for r in sorted(found, key=lambda r: r.x)]
    assert sorted(r.place for r in found) == list(range(1, 5001))
