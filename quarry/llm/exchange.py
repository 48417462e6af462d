"""Global sums and minima for the keys of document groups.

Documents are dealt into groups of about a thousand by a hash of their id.  A group sends each of its distinct
64-bit keys once, packed by key range; the ranges combine what all groups sent and answer in the order of the
question.  So a key that every document holds costs one entry per group, and no task ever holds a key's rows.
Groups and ranges both grow in number with the corpus and keep their size.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ROWS = 1000
ASK_SCHEMA = "part int, grp int, keys binary, amounts binary"
ANSWER_SCHEMA = "grp int, part int, amounts binary"


def grouped(docs: DataFrame, key: str, rows: int = GROUP_ROWS) -> tuple[DataFrame, int]:
    """``docs`` with the group of each row as ``grp``, and the number of key ranges to use."""
    groups = max(1, ceil(docs.count() / rows))
    return docs.withColumn("grp", F.pmod(F.xxhash64(key), F.lit(groups)).cast("int")), max(32, groups // 4)


def ask(group: int, keys: np.ndarray, amounts: np.ndarray, parts: int) -> pa.Table:
    """The question of one group: ``keys`` sorted and distinct, with an integer each."""
    edges = np.searchsorted(keys >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64) * np.uint64(2**32 // parts + 1))
    full = np.flatnonzero(np.diff(edges))
    pack = lambda x, kind: pa.array([x[edges[p]:edges[p + 1]].astype(kind).tobytes() for p in full], pa.binary())
    return pa.table({"part": pa.array(full, pa.int32()), "grp": pa.array(np.full(len(full), group), pa.int32()),
                     "keys": pack(keys, np.uint64), "amounts": pack(amounts, np.int64)})


def combine(asked: DataFrame, how: str) -> DataFrame:
    """Answers to all questions: for each key asked, the ``sum`` or ``min`` of what all groups sent with it."""

    def answer(table: pa.Table) -> pa.Table:
        parts = [[np.frombuffer(x, t) for x in table[c].to_pylist()] for c, t in (("keys", np.uint64), ("amounts", np.int64))]
        keys, place = np.unique(np.concatenate(parts[0]), return_inverse=True)
        total = np.zeros(len(keys), np.int64) if how == "sum" else np.full(len(keys), np.iinfo(np.int64).max)
        (np.add if how == "sum" else np.minimum).at(total, place, np.concatenate(parts[1]))
        found = np.split(total[place], np.cumsum([len(x) for x in parts[0]])[:-1])
        return pa.table({"grp": table["grp"], "part": table["part"], "amounts": pa.array([x.tobytes() for x in found], pa.binary())})

    return asked.groupBy("part").applyInArrow(answer, ANSWER_SCHEMA)


def answers(table: pa.Table) -> np.ndarray:
    """One group's answers in the order of its keys."""
    order = np.argsort(table["part"].to_numpy())
    found = table["amounts"].to_pylist()
    return np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(found[i], np.int64) for i in order)])
