"""Toxicity scores by weak supervision.

Many voters look at a text: terms (words and word beginnings) found to be typical of toxic documents, a short list
of insults, and patterns of how many terms a text has.  None of them is right alone.  A generative model estimates
how often each fires on toxic and on clean texts, discounting voters that fire together, and gives each training
document a probability of being toxic.  A linear classifier learns from these, and scores all documents.

The longer a text, the more voters fire on it by chance.  Long texts are therefore scored in passages, and a text's odds
are the mean of its passages' odds: chance votes don't add up, and a clearly toxic passage still counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language_id import HASHES, NOT_LETTER, held_out
from quarry.llm.tokens import Words, mix
from quarry.llm.tokens import words_in_pieces as pieces_of
from quarry.sources.tables import read_table

# Common English insults, each a voter from the start.
INSULTS = ("bastard", "clown", "crap", "disgusting", "dumb", "filth", "fool", "idiot", "imbecile", "jerk", "loser", "moron",
           "pathetic", "pig", "scum", "stupid", "trash", "ugly", "vermin", "worthless")

FIT_ROWS = 8000  # labelled documents that voters and classifier are fitted on, about
MOST_VOTERS = 200
LEAST_SHARE = 0.01  # of the toxic documents, that a term is found in
LEAST_LIFT = 6.0  # times as frequent in toxic documents as in clean ones
PREFIXES = (4, 5, 6, 7, 8)
COUNTS = (1, 2, 3, 5, 8)  # different voters that a text has, as patterns of their own
PASSAGE_WORDS = 500  # most words that are scored together


def letter_words(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """Words of letters in lower case, a piece of the column at a time."""
    return pieces_of(pc.utf8_lower(texts), NOT_LETTER, lower=False)


def terms(words: Words) -> np.ndarray:
    """Hashes of each word and its beginnings; a beginning as long as the word is 0."""
    found = [mix(words.hash)]
    for k in PREFIXES:
        cut = words.of_bytes(words.start, np.minimum(words.end, words.start + k))
        found.append(np.where(words.end - words.start > k, mix(cut + np.uint64(k)), np.uint64(0)))
    return np.stack(found, axis=1)


def _row_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, term)`` pairs."""
    found = terms(words)
    row = np.repeat(words.row, found.shape[1]).astype(np.uint64)
    flat = found.ravel()
    _, first = np.unique(mix(flat + row * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    first = first[flat[first] != 0]
    return row[first].astype(np.int64), flat[first]


def votes(words: Words, voters: np.ndarray) -> np.ndarray:
    """Which of the sorted ``voters`` fire on each row, and then which count patterns do."""
    fired = np.zeros((words.n_rows, len(voters) + len(COUNTS)), np.float32)
    if len(voters):
        found = terms(words)
        at = np.minimum(np.searchsorted(voters, found), len(voters) - 1)
        word, kind = np.nonzero(voters[at] == found)
        fired[words.row[word], at[word, kind]] = 1
    fired[:, len(voters):] = fired[:, :len(voters)].sum(axis=1)[:, None] >= COUNTS
    return fired


def passages(words: Words) -> tuple[Words, np.ndarray]:
    """The words with each long text cut into even passages as rows of their own, and the number of passages by text."""
    length = words.per_row
    count = np.maximum(1, -(-length // PASSAGE_WORDS))
    place = np.arange(len(words.row)) - words.row_start[words.row]
    row = (np.cumsum(count) - count)[words.row] + place * count[words.row] // length[words.row]
    return replace(words, row=row, n_rows=int(count.sum())), count


def find_voters(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Hashes of the terms that are typical of the toxic texts, with the insults."""
    counts = []
    for wanted in (1, 0):
        own = texts.filter(pa.array(toxic == wanted))
        found = [_row_terms(words)[1] for _, words in letter_words(own)]
        if wanted:
            known, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            often = n >= max(3, LEAST_SHARE * len(own))
            known, n = known[often], n[often]
            counts.append((n, len(own)))
        else:
            n = np.zeros(len(known), np.int64)
            for part in found if len(known) else ():
                at = np.minimum(np.searchsorted(known, part), len(known) - 1)
                n += np.bincount(at[known[at] == part], minlength=len(known))
            counts.append((n, len(own)))
    (n_toxic, all_toxic), (n_clean, all_clean) = counts
    lift = np.log((n_toxic + 0.5) / (all_toxic + 1)) - np.log((n_clean + 0.5) / (all_clean + 1))
    best = np.flatnonzero(lift >= np.log(LEAST_LIFT))
    best = best[np.argsort(-(n_toxic * lift)[best], kind="stable")[:MOST_VOTERS]]
    seeds = next(words for _, words in letter_words(pa.array([" ".join(INSULTS)])))
    return np.unique(np.concatenate([known[best], mix(seeds.hash)]))


def label_model(fired: np.ndarray, marked: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Probability of being toxic for each text, once the rates at which its voters fire are estimated.

    The annotators' mark is one more voter, which may be wrong as well.  Votes count less the more a voter is
    correlated with others among texts of the same class, so ten voters that always fire together weigh like one.
    """
    belief = 0.05 + 0.9 * marked
    mark = marked[:, None].astype(np.float32)
    for _ in range(rounds):
        rates, shared = [], np.zeros((fired.shape[1], fired.shape[1]))
        for part in (belief, 1 - belief):
            rate = (part @ fired + 0.05) / (part.sum() + 1)
            off = (fired - rate) * np.sqrt(part)[:, None]
            together = off.T @ off / (part.sum() + 1e-9)
            spread = np.sqrt(np.diag(together)) + 1e-3
            shared = np.maximum(shared, together / np.outer(spread, spread))
            rates.append(np.clip(np.append(rate, (part @ mark + 0.5) / (part.sum() + 1)), 1e-3, 1 - 1e-3))
        weight = np.append(1 / np.maximum(1, (np.clip(shared, 0, 1) ** 2).sum(axis=1)), 1)
        all_votes, (yes, no) = np.hstack([fired, mark]), rates
        log_odds = all_votes @ (weight * (np.log(yes) - np.log(no))) + (1 - all_votes) @ (weight * (np.log(1 - yes) - np.log(1 - no)))
        prior = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        belief = 1 / (1 + np.exp(-np.clip(log_odds + np.log(prior / (1 - prior)), -30, 30)))
    return belief


def fit_linear(fired: np.ndarray, belief: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the constant last, by Newton steps."""
    x = np.hstack([fired, np.ones((len(fired), 1))]).astype(np.float64)
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (guess - belief) + ridge * weights
        curve = (x * (guess * (1 - guess) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1, 4 / (np.abs(step).max() + 1e-9))
    return weights


@dataclass
class Scorer:
    voters: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        found = [np.zeros(0)]
        for _, words in letter_words(texts):
            parts, count = passages(words)
            odds = np.exp(np.clip(votes(parts, self.voters) @ self.weights[:-1] + self.weights[-1], -30, 30))
            found.append(np.add.reduceat(odds, np.cumsum(count) - count) / count)
        odds = np.concatenate(found)
        return odds / (1 + odds)


def fit(texts: list[str], toxic: list[int]) -> Scorer:
    """Find voters, estimate their rates and train the classifier; without texts every score is low."""
    column, label = pa.array(texts, pa.string()), np.array(toxic, np.int64)
    voters = find_voters(column, label)
    fired = np.concatenate([np.zeros((0, len(voters) + len(COUNTS)), np.float32), *(votes(w, voters) for _, w in letter_words(column))])
    if not len(fired):
        return Scorer(voters, np.append(np.full(fired.shape[1], 1.0), -3.0))
    return Scorer(voters, fit_linear(fired, label_model(fired, label)))


def fit_on(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "toxic", rows: int = FIT_ROWS) -> Scorer:
    """Fit on about ``rows`` of the documents with a label of 0 or 1, chosen by a hash of their id."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("toxic")).distinct()
    share = rows / max(rows, known.count())
    chosen = known.where(F.pmod(F.xxhash64(id_col, F.lit("fit")), F.lit(HASHES)) < int(share * HASHES))
    sample = docs.select(id_col, F.col(text_col).alias("text")).where("text IS NOT NULL").join(F.broadcast(chosen), id_col)
    found = sorted(tuple(r) for r in sample.select("text", "toxic").collect())
    return fit([t for t, _ in found], [y for _, y in found])


def score_toxicity(docs: DataFrame, scorer: Scorer, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic; null and empty texts get the one of a text without any
    vote.  A column of that name is replaced."""
    docs = docs.withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast((scorer.voters, scorer.weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Scorer(*shared.value)
        for batch in batches:
            columns = {c: batch[c] for c in batch.schema.names} | {"score": pa.array(own.scores(batch[text_col]), pa.float64())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(score, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model fitted on four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scorer = fit_on(docs, read_table(spark, data_dir, "labels").where(~held_out("doc_id", 5, 0)))
    scored = score_toxicity(docs.withColumn("held_out", held_out("doc_id", 5, 0)), scorer)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
