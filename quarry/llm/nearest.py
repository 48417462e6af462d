"""Nearest neighbours by inner product through multi-index hashing.

Learned rotations turn vectors into binary codes whose Hamming distance follows the angle.  Codes are split into
substrings, each with a bucket table.  If two codes differ in at most ``radius`` bits, some substring differs in at
most ``radius / substrings``, so probing the buckets that near finds every code within the radius.  These are ranked by
their exact inner products.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.language_id import HASHES
from quarry.sources.tables import read_table

FIT_ROWS = 5000  # vectors that rotations and radius are fitted on, about
BITS, SUBSTRING = 128, 16
WANTED = 0.97  # share of the sample's neighbours that the radius takes in
INDEX_ROWS, QUERY_ROWS = 8192, 4096  # rows of an index block and of a query block


def rotation(sample: np.ndarray, bits: int, seed: int, rounds: int = 30) -> np.ndarray:
    """Orthogonal directions that bring the sample close to the corners of a cube."""
    turned = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1], bits)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(sample.T @ np.sign(sample @ turned), full_matrices=False)
        turned = u @ v
    return turned


@dataclass
class Coder:
    directions: np.ndarray
    longest: float  # length of the longest vector
    radius: int = 0

    def codes(self, vectors: np.ndarray, is_query: bool = False) -> np.ndarray:
        """Codes in substrings.  Vectors get one more component that makes all equally long, queries a zero there, so
        a smaller angle means a larger inner product."""
        rest = np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1))) * (not is_query)
        bits = np.hstack([vectors, rest[:, None]]) @ self.directions > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def fit(sample: np.ndarray, longest: float, neighbours: int) -> Coder:
    """Learn rotations and the radius that takes in most of the sample's own nearest neighbours."""
    rest = np.sqrt(np.maximum(0, longest**2 - (sample**2).sum(axis=1)))
    full = np.hstack([sample, rest[:, None]])
    size = min(full.shape[1], 64)
    turned = np.hstack([rotation(full, size, seed) for seed in range(ceil(BITS / size))])[:, :BITS]
    coder = Coder(turned, longest)
    some = sample[:500]
    product = some @ sample.T
    product[np.arange(len(some)), np.arange(len(some))] = -np.inf
    k = min(neighbours, len(sample) - 1)
    if k < 1:
        return Coder(turned, longest, BITS)
    best = np.argpartition(-product, k - 1, axis=1)[:, :k]
    apart = np.bitwise_count(coder.codes(some, True)[:, None] ^ coder.codes(sample)[best]).sum(axis=2)
    return Coder(turned, longest, int(np.quantile(apart, WANTED)))


class Index:
    """Bucket tables of some codes, one per substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = [np.unique(column, return_inverse=True) for column in codes.T]

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``query`` in at most ``radius`` bits."""
        near = np.zeros(len(self.codes), bool)
        for part, (buckets, bucket_of) in zip(query, self.tables):
            near |= (np.bitwise_count(buckets ^ part) <= radius // len(query))[bucket_of]
        rows = np.flatnonzero(near)
        return rows[np.bitwise_count(self.codes[rows] ^ query).sum(axis=1) <= radius]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: for each query the ``neighbours`` vectors of largest inner product, but for rows
    with the query's own id; equal scores go by the smaller id.

    Rotations and radius are fitted on about 5,000 vectors; every vector is indexed.  A query with too few codes in
    the radius is compared with all.  Vectors that are null, zero, of another size than most, or hold null or
    non-finite components take no part, and neither do rows with a null id.
    """
    finite = lambda c: F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(c, lambda x: x != 0)
    usable = lambda df: df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(F.col("id").isNotNull() & finite("v"))
    rows = usable(vectors)
    facts = rows.agg(F.count("*").alias("n"), F.mode(F.size("v")).alias("size"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("square")).first()
    schema = f"query_id long, `{id_col}` long, score double"
    if not facts.n:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score double")
    rows, asked = rows.where(F.size("v") == facts["size"]), usable(queries).where(F.size("v") == facts["size"])
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(HASHES)) < int(HASHES * min(1, FIT_ROWS / facts.n)))
    sample = np.array([r.v for r in chosen.orderBy("id").collect()] or [[1.0] * facts["size"]])
    coder = fit(sample, facts.square**0.5, neighbours)
    index_blocks, query_blocks = ceil(facts.n / INDEX_ROWS), max(1, ceil(asked.count() / QUERY_ROWS))

    def search(own: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and wanted.num_rows:
            ids, base, queries_here = own["id"].to_numpy(), _matrix(own["v"]), _matrix(wanted["v"])
            index = Index(coder.codes(base))
            for query_id, query, code in zip(wanted["id"].to_pylist(), queries_here, coder.codes(queries_here, True)):
                for radius in (coder.radius, BITS):
                    near = index.within(code, radius)
                    near = near[ids[near] != query_id]
                    if len(near) >= neighbours:
                        break
                score = (base[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:neighbours]
                found.append((np.full(len(best), query_id), ids[near][best], score[best]))
        columns = [np.concatenate([np.zeros(0, kind), *part]) for kind, part in zip((np.int64, np.int64, np.float64), zip(*found) if found else ([], [], []))]
        return pa.table(dict(zip(("query_id", id_col, "score"), columns)))

    spread = lambda df, mine, mine_of, others, name: df.withColumn(mine, F.pmod(F.xxhash64("id"), F.lit(mine_of)).cast("int")).withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
    left = spread(rows, "block", index_blocks, query_blocks, "part")
    right = spread(asked, "part", query_blocks, index_blocks, "block")
    found = left.select("block", "part", "id", "v").groupBy("block", "part").cogroup(right.select("block", "part", "id", "v").groupBy("block", "part")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", id_col, "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
