"""Benchmark passages in documents, found with a generalised suffix automaton of the benchmark items.

The automaton knows every run of words of every item.  A document's words move it along, and it always knows the
length of the longest run that ends at the current word.  Items are taken in blocks of bounded size; a block is one
more narrow step over the documents, so no part of the benchmark has to fit in memory as a whole and documents are
never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import NOT_ALPHANUMERIC, numbered_columns, with_texts, words_in_pieces, words_of
from quarry.sources.tables import read_table

WINDOW = 10
BLOCK_CHARS = 2_000_000
FOUND = "hits array<struct<first:int,last:int>>, items array<string>, n_words long"


class Automaton:
    """Every run of words of some sequences; states are numbered from the empty run, 0."""

    def __init__(self):
        self.after: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.after.append(after)
        return len(self.link) - 1

    def _own(self, state: int, word: int) -> int:
        """The state after ``word``, split off if longer runs share it."""
        there = self.after[state][word]
        if self.length[there] == self.length[state] + 1:
            return there
        split = self._state(self.length[state] + 1, self.link[there], dict(self.after[there]))
        self.link[there] = split
        while state >= 0 and self.after[state].get(word) == there:
            self.after[state][word] = split
            state = self.link[state]
        return split

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.after[last]:
                last = self._own(last, word)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.after[state]:
                self.after[state][word] = new
                state = self.link[state]
            self.link[new] = self._own(state, word) if state >= 0 else 0
            last = new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest known run that ends there."""
        after, link, length = self.after, self.link, self.length
        state = run = 0
        for word in words:
            while state and word not in after[state]:
                state = link[state]
                run = length[state]
            if word in after[state]:
                state = after[state][word]
                run += 1
            yield state, run

    def shorter(self, state: int, run: int) -> int:
        """The state of the last ``run`` words of ``state``'s runs."""
        while self.length[self.link[state]] >= run:
            state = self.link[state]
        return state


class Items:
    """A block of benchmark items, ready to be looked for."""

    def __init__(self, rows: list[tuple[str, str]], window: int):
        data = pa.array([text for _, text in rows], pa.string())
        found = [w for _, w in words_in_pieces(data, NOT_ALPHANUMERIC)]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w.hash for w in found)]))
        texts = [self.numbers(w.hash[w.row_start[i]:w.row_start[i + 1]]).tolist() for w in found for i in range(w.n_rows)]
        self.automaton, self.window = Automaton(), window
        for words in texts:
            self.automaton.add(words)
        #: item ids by the state that a whole window ends in, with the window's length
        self.ends: dict[int, tuple[int, set[str]]] = {}
        self.least = window
        for (name, _), words in zip(rows, texts):
            size = min(window, len(words))
            self.least = min(self.least, size or window)
            for state, run in self.automaton.matches(words) if size else ():
                if run >= size:
                    self.ends.setdefault(self.automaton.shorter(state, size), (size, set()))[1].add(name)
        self.shorter_ends = self._chains()

    def _chains(self) -> list[tuple[int, ...]]:
        """For each state, the states in ``ends`` among itself and its suffixes."""
        chains: list[tuple[int, ...]] = [()] * len(self.automaton.link)
        for state in sorted(range(1, len(chains)), key=self.automaton.length.__getitem__):
            chains[state] = ((state,) if state in self.ends else ()) + chains[self.automaton.link[state]]
        return chains

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary numbers of words, -1 for unknown ones."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def find(self, row: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """``(first word, last word, item ids)`` of every window found; no match crosses an unknown word or a row."""
        number = self.numbers(hashes)
        known = np.flatnonzero(number >= 0)
        breaks = np.flatnonzero((np.diff(known) > 1) | (np.diff(row[known]) > 0)) + 1
        edges = np.concatenate([[0], breaks, [len(known)]])
        for k in np.flatnonzero(np.diff(edges) >= self.least):
            first, last = known[edges[k]], known[edges[k + 1] - 1]
            for at, (state, run) in enumerate(self.automaton.matches(number[first:last + 1].tolist()), first):
                for end in self.shorter_ends[state]:
                    size, names = self.ends[end]
                    if size <= run:
                        yield at - size + 1, at, names


def _spans(first: list[int], last: list[int]) -> list[dict[str, int]]:
    """Sorted spans with overlapping and touching ones merged."""
    merged: list[dict[str, int]] = []
    for a, b in sorted(zip(first, last)):
        if merged and a <= merged[-1]["last"] + 1:
            merged[-1]["last"] = max(b, merged[-1]["last"])
        else:
            merged.append({"first": int(a), "last": int(b)})
    return merged


def _look(items: Items, text_col: str):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, names, n_words = batch["hits"].to_pylist(), batch["items"].to_pylist(), []
            for row, words in words_in_pieces(batch[text_col], NOT_ALPHANUMERIC):
                start = words.row_start
                n_words.append(np.diff(start))
                by_row: dict[int, tuple[list[int], list[int], set[str]]] = {}
                for first, last, found in items.find(words.row, words.hash):
                    i = int(words.row[first])
                    mine = by_row.setdefault(i, ([], [], set()))
                    mine[0].append(first - start[i])
                    mine[1].append(last - start[i])
                    mine[2].update(found)
                for i, (a, b, found) in by_row.items():
                    old = hits[row + i]
                    hits[row + i] = _spans([*(x["first"] for x in old), *a], [*(x["last"] for x in old), *b])
                    names[row + i] = sorted(found.union(names[row + i]))
            columns = {c: batch[c] for c in batch.schema.names} | {
                "hits": pa.array(hits, batch["hits"].type), "items": pa.array(names, batch["items"].type),
                "n_words": pa.array(np.concatenate([np.zeros(0, np.int64), *n_words]), pa.int64())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return look


UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
ITEM_WORD = rf"[{UNSPACED}]|[0-9A-Za-z\x{{80}}-\x{{10FFFF}}&&[^{UNSPACED}]]+"


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, the word spans ``hits`` and the ``items`` found there.

    Words are runs of digits, letters A-Z in lower case and characters beyond ASCII.  A window is ``window``
    consecutive words of an item, or a whole item that has fewer.  Hit are the words inside any occurrence of a
    window.  Null texts have no words; items without words or id are never found; columns of ``docs`` named as the
    new ones are replaced.
    """
    return _searched(docs, items, window, text_col, item_col, item_text_col)


def _searched(docs: DataFrame, items: DataFrame, window: int, text_col: str, item_col: str = "item_id", item_text_col: str = "text",
              finish: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None) -> DataFrame:
    """As :func:`find_items`, or with ``finish``, which gets those batches and returns some with the columns of ``docs``.

    It runs in the Python worker of the last block.  As a step of its own, it would take one more worker for every running
    task, and Spark keeps workers for later jobs.
    """
    items = items.select(F.col(item_col).cast("string").alias("name"), F.col(item_text_col).alias("text")).where("name IS NOT NULL AND text IS NOT NULL")
    blocks = max(1, ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    none = {"hits": F.array().cast("array<struct<first:int,last:int>>"), "items": F.array().cast("array<string>"), "n_words": F.lit(0).cast("long")}
    plain, docs = docs.schema, docs.withColumns(none)
    schema = docs.schema
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()
        look = _look(Items([(r.name, r.text) for r in rows], window), text_col)
        if finish and block == blocks - 1:
            return docs.mapInArrow(lambda batches: finish(look(batches)), plain)
        docs = docs.mapInArrow(look, schema)
    return docs


def n_hit() -> F.Column:
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)


def remove_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, most: float = 0.5, text_col: str = "text", least: int = 1,
                 **columns) -> DataFrame:
    """``docs`` without benchmark passages: hit spans are cut out of the text, and documents of which more than the
    share ``most`` is hit go as a whole.  Documents without a hit stay as they are, null and empty texts included.

    Items of fewer than ``least`` words are left in the texts, as a few common words are no sign of the benchmark.  For
    this, each character of a script without spaces between words counts as one.
    """
    items = items.where(F.regexp_count(columns.get("item_text_col", "text"), F.lit(ITEM_WORD)) >= least)
    numbered, body = numbered_columns(docs, text_col)
    names = numbered.columns

    def without(text: str, spans: list[dict[str, int]]) -> str:
        raw = text.encode()
        words = words_of(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), NOT_ALPHANUMERIC)
        for span in reversed(spans):
            raw = raw[:words.start[span["first"]]] + raw[words.end[span["last"]]:]
        return raw.decode()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch["hits"].to_pylist()
            keep = [sum(x["last"] - x["first"] + 1 for x in spans) <= n * most for spans, n in zip(hits, batch["n_words"].to_pylist())]
            texts = with_texts(batch[body], {i: without(batch[body][i].as_py(), spans) for i, spans in enumerate(hits) if spans and keep[i]})
            rest = pa.RecordBatch.from_arrays([texts if c == body else batch[c] for c in names], names=names)
            yield rest if all(keep) else rest.filter(pa.array(keep, pa.bool_()))

    return _searched(numbered, items, window, body, finish=cut, **columns).toDF(*docs.columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, those inside passages of ten or more words of benchmark items, and which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort("items"), ",")
    return found.select("doc_id", "n_words", n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
