"""Near copies of documents through a forest of sorted MinHash signatures.

A signature has a byte for each hash function: two sets agree in a byte about as often as their Jaccard similarity says.
Signatures are sorted in several orders, each beginning with other bytes.  Similar sets share a long prefix in some order
and so stand close together there; a set's candidates are its neighbours in every order.  How long the shared prefix has
to be follows from how crowded a region is: where few sets begin alike, three bytes make them neighbours, and where many
do, only those that share more stand near enough.

Candidates whose signatures agree too little are passed over, and the others are compared on their full sets.  Each set is
first compared with its best candidate and with one that all its neighbours choose; this joins a large group of copies at
the cost of two comparisons a copy.  Then what is still apart is compared pair by pair, but for pairs that differ in too many
parities: bits that are flipped by each shingle that falls on them, so that sets differ in at least as many shingles.

A pair of similarity 0.8 that stands alone is missed once in 100,000 times, more similar ones are missed more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.jaccard_join import linked, shingle_sets
from quarry.llm.tokens import RunHasher, words_in_pieces
from quarry.session import output_path
from quarry.sources.tables import read_table, write_table

LENGTH = 64  # bytes of a signature
STEP = 4  # an order begins so many bytes after the one before
PREFIX = 3  # bytes that neighbours share at least
REACH = 256  # places in an order within which sets are neighbours
PARITIES = 1024  # bits
SURE = 0.875  # share of equal bytes from which a neighbour may lead a group

_FACTORS = np.random.default_rng(64).integers(2**31, 2**32, LENGTH, dtype=np.uint32) | np.uint32(1)


def signatures(hashes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A row of ``LENGTH`` bytes for each set; ``start`` has where each begins, and none is empty."""
    found = np.empty((len(start), LENGTH), np.uint8)
    if len(start):
        half = (hashes >> np.uint64(32)).astype(np.uint32)
        for i, factor in enumerate(_FACTORS):
            found[:, i] = np.minimum.reduceat(half * factor, start) * np.uint32(0x9E3779B1) >> np.uint32(24)
    return found


def signed_documents(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, text_key, n_shingles, set_id, signature)``; the last two are null for texts without words."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in words_in_pieces(batch["text"]):
                hashes, start = shingle_sets(words, size)
                n = np.diff(start)
                full = np.flatnonzero(n)
                set_id, signature = np.full(len(n), None, object), np.full(len(n), None, object)
                set_id[full] = RunHasher(hashes)(start[full], start[full + 1]).view(np.int64)
                signature[full] = [x.tobytes() for x in signatures(hashes, start[full])]
                part = batch.slice(first, len(n))
                yield pa.RecordBatch.from_arrays([part["id"], part["text_key"], pa.array(n), pa.array(set_id, pa.int64()), pa.array(signature, pa.binary())],
                                                 names=["id", "text_key", "n_shingles", "set_id", "signature"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"id {kind}, text_key long, n_shingles long, set_id long, signature binary")


def in_orders(sets: DataFrame) -> DataFrame:
    """``sets (set_id, n, grp, parity, signature)`` once in each order, sorted and cut into ranges of about equal size."""
    turn = lambda k: F.concat(F.expr(f"substring(signature, {k + 1}, {LENGTH})"), F.expr(f"substring(signature, 1, {k})"))
    turned = F.array(*(turn(k) for k in range(0, LENGTH, STEP)))
    rows = sets.select("set_id", "n", "grp", "parity", F.posexplode(turned).alias("nth", "signature"))
    order = ("nth", "signature", "set_id")
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def neighbours(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(ids, one, other, agreement)`` for the candidates at each distance in a sorted range; the two are places in ``ids``.

    Candidates are of different groups, and neither their sizes nor their signatures nor their parities, if they have any,
    rule out the similarity.
    """
    share = percent / 100
    least = LENGTH * share - 4.5 * sqrt(LENGTH * share * (1 - share))
    kept = None
    for batch in filter(len, batches):
        now = [batch[c].to_numpy() for c in ("nth", "set_id", "n", "grp")]
        now += [np.frombuffer(b"".join(batch[c].to_pylist()), kind).reshape(batch.num_rows, -1) for c, kind in (("parity", np.uint64), ("signature", np.uint8))]
        old = len(kept[0]) if kept else 0
        nth, ids, n, grp, parity, signature = kept = [np.concatenate(x) for x in zip(kept, now)] if kept else now
        alike = (nth[1:] == nth[:-1]) & (signature[1:, :PREFIX] == signature[:-1, :PREFIX]).all(axis=1)
        ends = np.append(np.flatnonzero(~alike), len(ids) - 1)  # last place of each region
        end = ends[np.searchsorted(ends, np.arange(len(ids)))]
        one = np.arange(len(ids))
        for distance in range(1, REACH):
            one = one[one + distance <= end[one]]
            if not len(one):
                break
            a = one[one + distance >= old]  # pairs of earlier rows are known
            b = a + distance
            fits = (grp[a] != grp[b]) & (np.minimum(n[a], n[b]) * 100 >= np.maximum(n[a], n[b]) * percent)
            a, b = a[fits], b[fits]
            agreement = (signature[a] == signature[b]).sum(axis=1)
            differ = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1, dtype=np.int64)
            fits = (agreement >= least) & (differ * (100 + percent) <= (n[a] + n[b]) * (100 - percent))
            yield ids, a[fits], b[fits], agreement[fits]
        kept = [x[-REACH:] for x in kept]


def chosen_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: for every set with candidates the best one, and the first of the surely similar ones by id."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = None
        for now, a, b, agreement in neighbours(batches, percent):
            if now is not ids:
                if ids is not None:
                    yield told(ids, most, best, lead)
                ids, most, best, lead = now, np.zeros(len(now), np.int64), now.copy(), now.copy()
            for x, y in ((a, b), (b, a)):
                better = agreement > most[x]
                most[x[better]], best[x[better]] = agreement[better], ids[y[better]]
                sure = agreement >= SURE * LENGTH
                lead[x[sure]] = np.minimum(lead[x[sure]], ids[y[sure]])
        if ids is not None:
            yield told(ids, most, best, lead)

    def told(ids: np.ndarray, most: np.ndarray, best: np.ndarray, lead: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x[most > 0]) for x in (ids, most, best, lead)], names=["set_id", "most", "best", "lead"])

    found = in_orders(sets).mapInArrow(choose, "set_id long, most long, best long, lead long")
    found = found.groupBy("set_id").agg(F.max(F.struct("most", "best")).alias("top"), F.min("lead").alias("lead"))
    return _pairs(found.select(F.col("set_id").alias("a"), F.explode(F.array("top.best", "lead")).alias("b")))


def all_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: every pair of candidates."""

    def every(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, a, b, _ in neighbours(batches, percent):
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return _pairs(in_orders(sets).mapInArrow(every, "a long, b long"))


def _pairs(found: DataFrame) -> DataFrame:
    return found.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def full_sets(docs: DataFrame, signed: DataFrame, wanted: DataFrame, size: int, text_col: str) -> DataFrame:
    """``(set_id, shingles, parity)`` of the ``wanted (set_id)``, from one text of each."""
    keys = signed.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("text_key").alias("text_key"))
    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    texts = texts.join(keys, "text_key", "left_semi").dropDuplicates(["text_key"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in words_in_pieces(batch["text"]):
                hashes, start = shingle_sets(words, size)
                ids = RunHasher(hashes)(start[:-1], start[1:]).view(np.int64)
                found = [hashes[a:b] for a, b in zip(start[:-1], start[1:])]
                odd = [np.bincount((x % np.uint64(PARITIES)).astype(int), minlength=PARITIES) & 1 for x in found]
                packed = [pa.array([x.tobytes() for x in part], pa.binary()) for part in (found, [np.packbits(x.astype(np.uint8)) for x in odd])]
                yield pa.RecordBatch.from_arrays([pa.array(ids), *packed], names=["set_id", "shingles", "parity"])

    return texts.mapInArrow(collect, "set_id long, shingles binary, parity binary")


def group_copies(docs: DataFrame, percent: int = 80, size: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` per document; near copies share a ``component_id``, and one of them is kept.

    A document's set holds its distinct runs of ``size`` words (lower-case A-Z, split at ASCII white space), or all its
    words as one if it has fewer.  Two documents link when their sets' Jaccard similarity is ``percent`` or more.
    ``component_id`` is the smallest id that links lead to, the document's own included; the document of that id is kept.
    Null and blank texts have an empty set, no link, and are kept.  Rows that repeat an id are judged each by its own text;
    other columns are ignored.
    """
    path = output_path(docs.sparkSession, "copy_groups")
    signed = write_table(signed_documents(docs, size, id_col, text_col), f"{path}/signed")
    sets = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.first("n_shingles").alias("n"), F.first("signature").alias("signature"), F.min("id").alias("least_id"))
    sets = write_table(sets, f"{path}/distinct")

    pairs = write_table(chosen_candidates(sets.withColumns({"grp": F.col("set_id"), "parity": F.lit(b"")}), percent), f"{path}/chosen")
    wanted = write_table(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "set_id"), f"{path}/wanted")
    full = write_table(full_sets(docs, signed, wanted, size, text_col), f"{path}/full")
    shingles = full.select("set_id", "shingles")
    links = linked(pairs, shingles, percent, f"{path}/first")
    near = sets.join(full.select("set_id", "parity"), "set_id")
    for candidates, name in ((chosen_candidates, "second"), (all_candidates, "rest")):
        joined = near.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("grp", F.coalesce("component", "set_id"))
        links = links.union(linked(candidates(joined, percent), shingles, percent, f"{path}/{name}"))

    grouped = sets.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    grouped = grouped.join(least, "component").select("set_id", "component_id")
    component_id = F.coalesce("component_id", "id")
    return signed.join(grouped, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", component_id.alias("component_id"), F.col("id").eqNullSafe(component_id).alias("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents, and which document of each group stays."""
    return group_copies(read_table(spark, data_dir, "documents"))
