"""Language of documents by a linear-chain conditional random field over their words.

Each word scores the languages by its affixes, its inner letter groups and the word itself; learned transitions make
neighbours agree unless the words speak against it, so passages in another language keep their own label.  A
document gets the language that holds most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.chains import Steps, posteriors, segments
from quarry.llm.tokens import Words, mix, words_in_pieces
from quarry.sources.tables import read_table

UNKNOWN = "und"
FIT_ROWS = 2000  # labelled documents that the model is fitted on, about
LANGUAGE_ROWS = 200  # of each language at least, or all it has
HASHES = 10**15
TABLE = 1 << 17  # feature weights per language
SEQUENCE = 128  # words that are labelled together
SWITCHES = 0.004  # share of words assumed to change the language in labelled documents
ROUNDS, RATE, PENALTY = 4, 0.3, 1e-6

NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def features(words: Words) -> np.ndarray:
    """Rows of the weight table for each word: itself, prefixes and suffixes of 2 to 4 bytes, and middle groups."""
    start, end = words.start, words.end
    middle = (start + end) // 2
    ranges = [(start, end)]
    ranges += [(start, np.minimum(end, start + k)) for k in (2, 3, 4)] + [(np.maximum(start, end - k), end) for k in (2, 3, 4)]
    ranges += [(np.maximum(start, middle - 1), np.minimum(end, middle + 2)), (np.maximum(start, middle - 3), np.minimum(end, middle))]
    kinds = np.arange(1, len(ranges) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.stack([mix(words.of_bytes(a, b) + kind) % np.uint64(TABLE) for (a, b), kind in zip(ranges, kinds)], axis=1).astype(np.int32)


@dataclass
class Field:
    """Weights of a fitted model; ``languages`` may be empty."""

    languages: list[str]
    table: np.ndarray
    moves: np.ndarray

    def label(self, ids: np.ndarray, row_start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language probabilities of each word, expected moves, and the row of each word sequence."""
        scores = self.table[ids[:, 0]]
        for k in range(1, ids.shape[1]):
            scores = scores + self.table[ids[:, k]]
        weights = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64) + 1e-12
        first, length, row = segments(row_start, SEQUENCE)
        begin = np.full(len(self.languages), 1 / len(self.languages))
        return *posteriors(Steps(first, length), begin, np.exp(self.moves), weights), row


def fit(texts: list[str], languages: list[str], rounds: int = ROUNDS, rate: float = RATE) -> Field:
    """Fit weights and transitions to labelled texts by the likelihood of their labels, in small batches."""
    names = sorted(set(languages))
    size = len(names)
    model = Field(names, np.zeros((TABLE, size), np.float32), np.zeros((size, size)))
    if size < 2:
        return model
    target = np.array([names.index(x) for x in languages])
    seen, moved = np.full((TABLE, size), 1e-2, np.float32), np.full((size, size), 1e-2)
    order = np.random.default_rng(7).permutation(len(texts))
    for _ in range(rounds):
        for row, words in words_in_pieces(pa.array([texts[i] for i in order], pa.string()), NOT_LETTER, limit=1 << 18):
            if not len(words.row):
                continue
            ids, start = features(words), words.row_start
            found, expected, sequences = model.label(ids, start)
            own = target[order[row:row + words.n_rows]]
            error = -found
            error[np.arange(len(error)), own[words.row]] += 1
            flat = ids.ravel()
            used, place = np.unique(flat, return_inverse=True)
            gradient = np.stack([np.bincount(place, np.repeat(error[:, k], ids.shape[1]), len(used)) for k in range(size)], axis=1)
            gradient -= PENALTY * len(error) * model.table[used]
            seen[used] += gradient**2
            model.table[used] += (rate * gradient / np.sqrt(seen[used])).astype(np.float32)
            pairs = np.bincount(own[words.row], minlength=size) - np.bincount(own[sequences], minlength=size)
            observed = np.full((size, size), SWITCHES / (size - 1))
            np.fill_diagonal(observed, 1 - SWITCHES)
            step = observed * pairs[:, None] - expected
            moved += step**2
            model.moves += rate * step / np.sqrt(moved)
    return model


def predict(model: Field, texts: pa.Array) -> tuple[list[str], list[float]]:
    """Language and its share of the words' probability for each text."""
    names, scores = [], []
    for row, words in words_in_pieces(texts, NOT_LETTER):
        sums = np.zeros((words.n_rows, max(1, len(model.languages))))
        if len(model.languages) > 1 and len(words.row):
            found, _, _ = model.label(features(words), words.row_start)
            sums = np.stack([np.bincount(words.row, found[:, k], words.n_rows) for k in range(len(model.languages))], axis=1)
        elif model.languages:
            sums[:, 0] = words.per_row
        ascii_letters = np.bincount(words.row, words.data[words.start] < 0x80, words.n_rows) > 0 if len(words.row) else np.zeros(words.n_rows, bool)
        share = sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1e-12)
        for i, best in enumerate(sums.argmax(axis=1)):
            known = bool(model.languages) and (ascii_letters[i] or any(map(str.isalpha, texts[row + i].as_py() or "")))
            names.append(model.languages[best] if known else UNKNOWN)
            scores.append(float(min(1.0, share[i])) if known else 0.0)
    return names, scores


def fit_on(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", rows: int = FIT_ROWS) -> Field:
    """Fit on about ``rows`` of the labelled documents, chosen by a hash of their id, and more of languages that would
    have fewer than ``LANGUAGE_ROWS`` among them; null texts and labels don't count."""
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = dict(map(tuple, known.groupBy(lang_col).count().collect()))
    if not sizes:
        return fit([], [])
    even = rows / max(rows, sum(sizes.values()))
    most = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, int(min(1, max(even, LANGUAGE_ROWS / n)) * HASHES))))
    chosen = known.where(F.pmod(F.xxhash64(id_col, F.lit("fit")), F.lit(HASHES)) < most[F.col(lang_col)])
    sample = sorted(tuple(r) for r in chosen.select(text_col, lang_col).collect())
    return fit([t for t, _ in sample], [x for _, x in sample])


def label_language(docs: DataFrame, model: Field, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    Null texts and texts without a letter get ``und`` and 0, and so does every text if the model knows no language.
    Columns of those names are replaced.
    """
    docs = docs.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.table, model.moves))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Field(*shared.value)
        for batch in batches:
            names, scores = predict(own, batch[text_col])
            columns = {c: batch[c] for c in batch.schema.names} | {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(label, docs.schema)


def held_out(id_col: str, parts: int, part: int) -> F.Column:
    """Whether a document belongs to the part of ``parts`` that is kept from fitting; null ids do not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model fitted on four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on(docs.where(~held_out("doc_id", 5, 0)))
    return label_language(docs.select("doc_id", "text", held_out("doc_id", 5, 0).alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")
