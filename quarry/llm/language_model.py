"""Text scoring with a hidden Markov language model.

Hidden states write word classes: each frequent word is a class of its own, the others are grouped by their ending.
Inside a class, words are as likely as their counts say.  Baum-Welch fits the states: every task adds up expected
counts for its documents, and their sums over the whole training corpus give the next parameters.  A text's score is
its exact log-likelihood by the scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.chains import Steps, forward, posteriors, segments
from quarry.llm.language_id import HASHES, held_out
from quarry.llm.tokens import Words, words_in_pieces
from quarry.session import output_path
from quarry.sources.tables import read_table, write_table

STATES = 8
OWN_CLASS = 4000  # most frequent words, each a class of its own
ENDINGS = 512  # classes of the other words
KNOWN_WORDS = 1 << 17  # most frequent words, whose counts go to every task
SAMPLE_ROWS, SAMPLE_PASSES = 500, 12  # documents, about, and passes for the first guess of the parameters
PASSES = 2  # over the whole training corpus
SEQUENCE = 256  # words that are learned from together
PIECE = 2 << 20  # bytes of text that are worked on at a time
LANE = 1024  # words of a long text that are scored in one go

COUNTED = "word long, ending int, n long"
EXPECTED = "state int, item int, n double"
SCORED = "n_tokens long, n_known long, log_counts double, log_counts_rare double, log_model double, rare array<long>"


def endings(words: Words) -> np.ndarray:
    """Class of each word by its last three bytes."""
    tail = words.of_bytes(np.maximum(words.start, words.end - 3), words.end)
    return (tail % np.uint64(ENDINGS)).astype(np.int64)


@dataclass
class Vocabulary:
    """Counts of the frequent words and totals of the classes.  Classes are the ``own`` words in order of their hash,
    the endings, and last the end of a text."""

    words: np.ndarray  # hashes of the frequent words, sorted
    counts: np.ndarray
    own: np.ndarray  # class of each frequent word, -1 if it belongs to its ending
    class_size: np.ndarray  # per ending, tokens and distinct words, and one more
    texts: int

    @property
    def size(self) -> int:
        return int(self.own.max(initial=-1)) + 1 + ENDINGS + 1

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each word; the count is -1 for a word that is not among the frequent ones."""
        found = endings(words) + self.size - 1 - ENDINGS
        count = np.full(len(found), -1)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words.hash), len(self.words) - 1)
            known = self.words[at] == words.hash
            count[known] = self.counts[at[known]]
            mine = known & (self.own[at] >= 0)
            found[mine] = self.own[at[mine]]
        return found, count

    def sequences(self, words: Words, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes of all texts with their ends, and where each text begins."""
        start = words.row_start
        return np.insert(classes, start[1:], self.size - 1), start + np.arange(len(start))


@dataclass
class Chain:
    """State probabilities at a text's first word, moves between states, and each state's class probabilities."""

    begin: np.ndarray
    moves: np.ndarray
    writes: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Chain:
        """``counts`` has a row per state: begins, moves to each state, classes written."""
        k = len(counts)
        share = lambda x, add: (x + add) / (x + add).sum(axis=-1, keepdims=True)
        return cls(share(counts[:, 0], 0.1), share(counts[:, 1:k + 1], 0.1), share(counts[:, k + 1:], 0.02))

    def expected(self, classes: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Expected counts over some texts, laid out as for :meth:`from_counts`."""
        first, length, row = segments(start, SEQUENCE)
        opens = np.diff(row, prepend=-1) > 0
        usual = self.begin @ np.linalg.matrix_power(self.moves, 32)
        steps, k = Steps(first, length), len(self.moves)
        found, moved = posteriors(steps, np.where(opens[:, None], self.begin, usual), self.moves, self.writes.T[classes])
        written = np.stack([np.bincount(classes, found[:, i], self.writes.shape[1]) for i in range(k)])
        return np.hstack([found[first[opens]].sum(axis=0)[:, None], moved, written])

    def log_likelihood(self, classes: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Natural logarithm of each text's probability.  A later part of a long text is run from every state at
        once, and the parts are then put together, so the result is that of one run."""
        first, length, row = segments(start, LANE)
        opens, k = np.diff(row, prepend=-1) > 0, len(self.moves)
        lanes = np.repeat(np.arange(len(row)), np.where(opens, 1, k))
        begin = np.empty((len(lanes), k))
        begin[opens[lanes]] = self.begin
        begin[~opens[lanes]] = np.tile(self.moves, ((~opens).sum(), 1))
        emit = np.ascontiguousarray(self.writes.T)
        state, log_scale = forward(Steps(first[lanes], length[lanes]), begin, self.moves, lambda at: emit[classes[at]])
        result = np.zeros(len(start) - 1)
        result[row[opens]] = log_scale[opens[lanes]]
        lane = np.searchsorted(lanes, np.arange(len(row)))
        now = None
        for part in np.flatnonzero(~opens):
            now = state[lane[part] - 1] if opens[part - 1] else now
            block = slice(lane[part], lane[part] + k)
            most = log_scale[block].max()
            now = (now * np.exp(log_scale[block] - most)) @ state[block]
            result[row[part]] += most + np.log(now.sum())
            now = now / now.sum()
        return result


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, ending, n)`` for every distinct word of the column ``text``; each task sends a word once per piece."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in words_in_pieces(batch["text"], limit=PIECE):
                word, first, n = np.unique(words.hash, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(endings(words)[first].astype(np.int32)), pa.array(n)], names=["word", "ending", "n"])

    return texts.mapInArrow(count, COUNTED).groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Frequent words and class totals of a count table."""
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    word, n, ending = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy(), top["ending"].to_numpy()
    total = np.zeros((ENDINGS, 2))
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        total[r.ending] = r.n, r.words
    np.subtract.at(total[:, 0], ending[:OWN_CLASS], n[:OWN_CLASS])
    np.subtract.at(total[:, 1], ending[:OWN_CLASS], 1)
    order = np.argsort(word)
    own = np.where(order < OWN_CLASS, 0, -1)
    own[own == 0] = np.arange((own == 0).sum())
    return Vocabulary(word[order], n[order], own, total.sum(axis=1) + 1, texts)


def expected_counts(texts: DataFrame, words: Vocabulary, chain: Chain) -> np.ndarray:
    """Baum-Welch counts of all texts, added up per task and then over all tasks."""
    shared = texts.sparkSession.sparkContext.broadcast((vars(words), vars(chain)))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, now = Vocabulary(**shared.value[0]), Chain(**shared.value[1])
        total = np.zeros((len(now.moves), 1 + len(now.moves) + vocab.size))
        for batch in batches:
            for _, found in words_in_pieces(batch["text"], limit=PIECE):
                total += now.expected(*vocab.sequences(found, vocab.look_up(found)[0]))
        state, item = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(state.astype(np.int32)), pa.array(item.astype(np.int32)), pa.array(total[state, item])], names=["state", "item", "n"])

    found = texts.mapInArrow(expect, EXPECTED).groupBy("state", "item").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((len(chain.moves), 1 + len(chain.moves) + words.size))
    total[found["state"].to_numpy(), found["item"].to_numpy()] = found["n"].to_numpy()
    return total


def first_guess(sample: list[str | None], words: Vocabulary) -> Chain:
    """Parameters after some passes over a few texts."""
    chance = np.random.default_rng(11)
    counts = np.hstack([np.ones((STATES, 1)), np.ones((STATES, STATES)) + 20 * np.eye(STATES), chance.gamma(0.5, size=(STATES, words.size))])
    chain = Chain.from_counts(counts)
    pieces = [words.sequences(w, words.look_up(w)[0]) for _, w in words_in_pieces(pa.array(sample, pa.string()))]
    for _ in range(SAMPLE_PASSES if pieces else 0):
        chain = Chain.from_counts(sum(chain.expected(*p) for p in pieces))
    return chain


def score_parts(docs: DataFrame, words: Vocabulary, chain: Chain) -> DataFrame:
    """``docs`` with everything about its ``text`` that needs only the frequent words, and its other words as ``rare``."""
    docs = docs.select("*", *(F.lit(None).cast(t).alias(n) for n, t in (x.split(" ", 1) for x in SCORED.split(", "))))
    shared = docs.sparkSession.sparkContext.broadcast((vars(words), vars(chain)))
    kept = [c for c in docs.columns[:-6] if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, model = Vocabulary(**shared.value[0]), Chain(**shared.value[1])
        for batch in batches:
            parts = []
            for _, found in words_in_pieces(batch["text"], limit=PIECE):
                classes, count = vocab.look_up(found)
                add = lambda weights, found=found: np.bincount(found.row, weights, found.n_rows)
                known, by_ending = count >= 0, classes >= vocab.size - 1 - ENDINGS
                logs = np.log10(np.maximum(count, 0) + 1.0)
                within = np.where(by_ending, np.log10(vocab.class_size[np.maximum(classes - vocab.size + 1 + ENDINGS, 0)]), 0)
                likely = model.log_likelihood(*vocab.sequences(found, classes)) / np.log(10)
                rare = np.flatnonzero(~known)
                offsets = np.searchsorted(found.row[rare], np.arange(found.n_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, pa.array(found.hash[rare].view(np.int64)))
                parts.append([found.per_row + 1, add(known).astype(np.int64) + (vocab.texts > 0), add(logs * known) + np.log10(vocab.texts + 1.0),
                              add(logs * (known & by_ending)), likely - add(within), lists])
            columns = [pa.concat_arrays([pa.array(x) for x in c]) for c in zip(*parts)] if parts else [pa.array([], t) for t in (pa.int64(), pa.int64(), *[pa.float64()] * 3, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *columns], names=[*kept, *names])

    names = docs.columns[-6:]
    schema = docs.select(*kept, *names).schema
    return docs.select(*kept, "text").mapInArrow(score, schema)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` per document.

    The model learns from the documents where ``training`` holds.  Tokens are words in lower case (A-Z), split at
    ASCII white space, and one end per text; null texts have only the end.  ``base_score`` is the log10 probability
    by add-one smoothed counts, ``score`` the model's; ``n_known`` counts tokens that training texts have.  Rows
    that repeat an id are scored each on their own.
    """
    path = output_path(docs.sparkSession, "language_model")
    learned = docs.where(training).select(F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    counts = write_table(word_counts(learned.select("text")), f"{path}/counts")
    texts = learned.count()
    words = vocabulary(counts, texts)
    share = min(1.0, SAMPLE_ROWS / max(1, texts))
    sample = learned.where(F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(HASHES)) < int(HASHES * share)).select("text").collect()
    chain = first_guess(sorted(r.text or "" for r in sample), words)
    for _ in range(PASSES if texts else 0):
        chain = Chain.from_counts(expected_counts(learned.select("text"), words, chain))

    parts = score_parts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), words, chain)
    parts = write_table(parts.withColumn("row", F.monotonically_increasing_id()), f"{path}/parts")
    rare = parts.select("row", F.explode("rare").alias("word")).join(counts.select("word", F.col("n").alias("seen")), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("seen") + 1.0)).alias("rare_logs"))
    totals = counts.agg((F.coalesce(F.sum("n"), F.lit(0)) + texts).alias("train_tokens"), (F.count("*") + int(texts > 0)).alias("distinct_tokens"))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return parts.join(rare, "row", "left").crossJoin(F.broadcast(totals)).select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), "train_tokens",
        (F.col("log_counts") + logs - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("distinct_tokens") + 1.0)).alias("base_score"),
        (F.col("log_model") + F.col("log_counts_rare") + logs).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document by a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    out = held_out("doc_id", 7, 2)
    return score_texts(docs, ~out).select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
