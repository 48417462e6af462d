"""Near copies through sorted signatures against all pairs of small texts, which are made up for these tests."""

import itertools
import random
import re

import numpy as np
import pytest

from quarry.llm.minhash_forest import LENGTH, group_copies, signatures


def expected(rows, size, percent=80):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if group[a] != group[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return [(i, len(s), least.get(g), i == least.get(g)) for (i, _), s, g in zip(rows, sets, group)]


def key(row):
    return tuple((x is None, x or 0) for x in row)


@pytest.mark.parametrize("size", [4, 2])
def test_groups_match_all_pairs(spark, size):
    rng = random.Random(9)
    word = lambda: rng.choice(["an", "Be", "cé", "do", "eat", "far", "go"]) + rng.choice("abcdefghij") + rng.choice(["", "ing", "é"])
    base = [[word() for _ in range(rng.choice([3, 12, 60, 120]))] for _ in range(40)]
    rows = [" ".join(w) for w in base]
    for words in base[:25]:
        for _ in range(8):
            edited = list(words)
            for _ in range(rng.choice([0, 1, 2, 4, 5])):
                edited[rng.randrange(len(edited))] = word()
            rows.append("\n ".join(edited))
    rows += [None, "", " \t\n", "one", "ONE", " ".join(base[30] * 400), "a b c d e", "A b C d e"]
    rows = [*enumerate(rows), (7, rows[7]), (None, rows[3]), (None, "nobody else says so")]
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], "doc_id long, text string, id string, signature string, component int")
    assert sorted(map(tuple, group_copies(docs, size=size).collect()), key=key) == sorted(expected(rows, size), key=key)
    assert group_copies(docs.limit(0)).count() == 0


def test_large_groups_stay_whole(spark):
    rng = random.Random(10)
    text = [f"w{rng.randrange(10**6)}" for _ in range(100)]
    rows = []
    for k in range(1500):
        words = list(text)
        for _ in range(2):
            words[rng.randrange(100)] = f"x{rng.randrange(10**6)}"
        rows.append((k, " ".join(words)))
    found = group_copies(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()
    assert [r.doc_id for r in found] == [0]


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(2)
    shares = []
    for _ in range(200):
        x = rng.integers(0, 2**64, 120, dtype=np.uint64)
        found = signatures(np.concatenate([x[:100], x[10:110]]), np.array([0, 100]))  # 90 of 110 in common
        shares.append((found[0] == found[1]).mean())
    assert np.mean(shares) == pytest.approx(90 / 110, abs=0.02) and np.std(shares) < 1.3 * np.sqrt(0.82 * 0.18 / LENGTH)
