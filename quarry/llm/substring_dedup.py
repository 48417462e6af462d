"""Removal of passages that an earlier document already has, by level-wise doubling.

Short windows are looked up first.  Only where a short window is repeated are windows of twice the length looked
up, and so on up to the wanted length; a window is never looked up if a part of it occurs once.  At the first
level one short window stands for several longer ones: the one with the smallest hash inside each, which equal
windows share.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exchange
from quarry.llm.tokens import Words, words_in_pieces
from quarry.sources.tables import read_table

SHORTEST = 7
NO_ID = np.iinfo(np.int64).max


def window_lengths(window: int, shortest: int = SHORTEST) -> list[int]:
    """Lengths looked up for ``window``, each at most twice the one before: 13 gives 7 and 13."""
    lengths = [window]
    while lengths[0] > shortest:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:]) if step < len(x) else x[:0]
        have += step
    return x


def level_windows(words: Words, lengths: list[int], level: int, alive: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """First words and keys of the windows to look up at ``level``; ``alive`` has the windows left by the last one."""
    if level == 0 and len(lengths) > 1:
        first, _ = words.windows(lengths[1])
        short = np.full(len(words.row), np.iinfo(np.uint64).max)
        at, keys = words.windows(lengths[0])
        short[at] = keys
        return first, sliding_min(short, lengths[1] - lengths[0] + 1)[first]
    first, keys = words.windows(lengths[level])
    if alive is not None:
        both = alive[first] & alive[first + lengths[level] - lengths[max(level - 1, 1)]]
        first, keys = first[both], keys[both]
    return first, keys


def look_up(pieces: list[tuple[int, Words]], ids: np.ndarray, lengths: list[int], answered: list[np.ndarray]):
    """Windows left after the levels ``answered``, with all distinct keys of the next one.

    Returns per piece ``(first words, keys)``, the sorted distinct keys, and an amount for each: the number of
    documents of this group with it, or at the last level the smallest id.
    """
    alive = [None] * len(pieces)
    for level in range(len(answered) + 1):
        found = [level_windows(words, lengths, level, alive[i]) for i, (_, words) in enumerate(pieces)]
        every = np.concatenate([np.zeros(0, np.uint64), *(keys for _, keys in found)])
        owner = np.concatenate([np.zeros(0, np.int64), *(row + words.row[first] for (row, words), (first, _) in zip(pieces, found))])
        keys, place = np.unique(every, return_inverse=True)
        if level == len(answered):
            break
        for i, ((_, words), (first, _)) in enumerate(zip(pieces, found)):
            here, place = place[:len(first)], place[len(first):]
            alive[i] = np.zeros(len(words.row) + 1, bool)
            alive[i][first[answered[level][here] > 1]] = True
    if level == len(lengths) - 1:
        amounts = np.full(len(keys), NO_ID)
        np.minimum.at(amounts, place, ids[owner])
    else:
        order = np.argsort(place, kind="stable")
        place, owner = place[order], owner[order]
        new = np.ones(len(place), bool)
        new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
        amounts = np.bincount(place[new], minlength=len(keys))
    return found, keys, amounts


def _ids(table: pa.Table, id_col: str) -> np.ndarray:
    return table[id_col].cast(pa.int64()).fill_null(NO_ID).combine_chunks().to_numpy(zero_copy_only=False)


def _answered(replies: pa.Table, levels: int) -> list[np.ndarray]:
    level = replies["level"].to_numpy()
    return [exchange.answers(replies.filter(pa.array(level == k))) for k in range(levels)]


def _ask(docs: pa.Table, replies: pa.Table | None, id_col: str, text_col: str, lengths: list[int], level: int, parts: int) -> pa.Table:
    if not docs.num_rows:
        return exchange.ask(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), parts)
    pieces = list(words_in_pieces(docs[text_col], lower=False))
    answered = _answered(replies, level) if level else []
    _, keys, amounts = look_up(pieces, _ids(docs, id_col), lengths, answered)
    return exchange.ask(docs["grp"][0].as_py(), keys, amounts, parts)


def _cut(docs: pa.Table, replies: pa.Table, id_col: str, text_col: str, lengths: list[int]) -> pa.Table:
    """The documents of one group without the words of windows that a smaller id has too."""
    ids, texts = _ids(docs, id_col), docs[text_col].fill_null("").to_pylist()
    pieces = list(words_in_pieces(docs[text_col], lower=False))
    answered = _answered(replies, len(lengths))
    found, keys, _ = look_up(pieces, ids, lengths, answered[:-1])
    n_words, n_removed, kept = [], [], []
    for (row, words), (first, key) in zip(pieces, found):
        earlier = first[answered[-1][np.searchsorted(keys, key)] < ids[row + words.row[first]]]
        change = np.zeros(len(words.row) + 1, np.int32)
        np.add.at(change, earlier, 1)
        np.add.at(change, earlier + lengths[-1], -1)
        keep = np.cumsum(change[:-1]) == 0
        start = words.row_start
        for i in range(words.n_rows):
            own = keep[start[i]:start[i + 1]]
            left = texts[row + i].encode().split()
            left = left if own.all() else list(compress(left, own))
            n_words.append(len(own))
            n_removed.append(len(own) - len(left))
            kept.append(b" ".join(left).decode())
    return pa.table({id_col: docs[id_col], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                     "kept": pa.array(kept, pa.string())})


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_removed, kept)`` per document: its text without passages that a smaller id has.

    A word goes if a window of ``window`` consecutive words covers it whose words also stand in a document with a
    smaller id.  Words are separated by ASCII white space and compared as they are; ``kept`` joins the rest by
    one space.  Null texts count as empty; texts shorter than the window keep everything; rows that repeat an id
    don't remove each other's words; a null id comes after all others; other columns are ignored.
    """
    lengths = window_lengths(window)
    texts, parts = exchange.grouped(docs.select(id_col, text_col), id_col)
    replies = None
    for level in range(len(lengths)):
        ask = partial(_ask, id_col=id_col, text_col=text_col, lengths=lengths, level=level, parts=parts)
        asked = _with_replies(texts, replies, ask, exchange.ASK_SCHEMA)
        answer = exchange.combine(asked, "min" if level == len(lengths) - 1 else "sum").withColumn("level", F.lit(level))
        replies = answer if replies is None else replies.union(answer)
    cut = partial(_cut, id_col=id_col, text_col=text_col, lengths=lengths)
    return _with_replies(texts, replies, cut, f"`{id_col}` {dict(docs.dtypes)[id_col]}, n_words long, n_removed long, kept string")


def _with_replies(texts: DataFrame, replies: DataFrame | None, work: Callable, schema: str) -> DataFrame:
    """``work(texts, replies)`` for each group of documents."""

    def alone(group: pa.Table) -> pa.Table:
        return work(group, None)

    def together(group: pa.Table, answered: pa.Table) -> pa.Table:
        return work(group, answered)

    if replies is None:
        return texts.groupBy("grp").applyInArrow(alone, schema)
    return texts.groupBy("grp").cogroup(replies.groupBy("grp")).applyInArrow(together, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, the words removed as repeated passages of 13 or more, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
