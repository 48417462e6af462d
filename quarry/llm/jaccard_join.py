"""Documents linked by the Jaccard similarity of their word shingles, through a token-group matrix.

1. A link needs many shingles in common, so two linked documents also share several of their *posts*: the rarest
   of each document's smallest shingle hashes.  Documents whose shingles are mostly unique have no posts.
2. Similar documents form groups: each document is compared with the first one that shares most of its posts.
3. The matrix holds, for every post, the groups whose documents have it: each group's union of posts.  A document's
   overlap with a group's union bounds its overlap with every member, so only groups that reach the bound are opened.
4. Members of opened groups are compared exactly, but for pairs whose sets differ in too many bits of a short digest.

Every pair of linked documents ends up in one component, and a group of near copies costs one comparison per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from quarry.llm import exchange
from quarry.llm.components import components
from quarry.llm.tokens import RunHasher, Words, words_in_pieces
from quarry.session import output_path
from quarry.sources.tables import read_table, write_table

SAMPLED = 48  # shingles that two linked documents are sure to share among their smallest hashes, if they have as many
BOUND = 8  # posts that they are sure to share, if they have as many
CROWD = 8  # documents in a post's list from which all their shingles are counted


class Bounds:
    """What a link at ``percent`` Jaccard similarity asks of a document with ``n`` shingles."""

    def __init__(self, n, percent: int):
        least = lambda size: -(-size * percent // 100)  # shingles in common with any partner; also its least size
        sampled = lambda size: np.minimum(least(size), SAMPLED)
        self.prefix = n - least(n) + sampled(n)  # smallest hashes to look at
        self.shared = sampled(least(n))  # of them, those that a partner has as well
        self.bound = np.minimum(self.shared, BOUND)
        self.posts = self.prefix - self.shared + self.bound  # of the prefix, the rarest
        self.least_bound = np.minimum(sampled(least(least(n))), BOUND)  # as a partner of the least size has it


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, one row after the other, and where each row begins."""
    first, hashes = words.windows(size)
    rows, start = words.row[first], words.row_start
    short = np.flatnonzero((words.per_row > 0) & (words.per_row < size))
    hashes = np.concatenate([hashes, RunHasher(words.hash)(start[short], start[short + 1])])
    rows = np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    counts = np.bincount(rows[new], minlength=words.n_rows)
    return hashes[new], np.concatenate([[0], np.cumsum(counts)])


def _rank(start: np.ndarray) -> np.ndarray:
    """Position of each entry inside its row."""
    return np.arange(start[-1]) - np.repeat(start[:-1], np.diff(start))


def _sets(docs: pa.Table, text_col: str, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    return [shingle_sets(words, size) for _, words in words_in_pieces(docs[text_col])]


def _prefixes(sets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes among the prefixes of all documents, with the number of documents that have each."""
    chosen = [h[_rank(s) < np.repeat(Bounds(np.diff(s), percent).prefix, np.diff(s))] for h, s in sets]
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *chosen]), return_counts=True)


def _with_posts(docs: pa.Table, id_col: str, sets, keys: np.ndarray, spread: np.ndarray, percent: int) -> pa.Table:
    """Per document its set's size and digest, and if it may have a partner, its posts and its set."""
    n_all, digests, posts, packed = [], [], [], []
    for hashes, start in sets:
        n = np.diff(start)
        bounds = Bounds(n, percent)
        row = np.repeat(np.arange(len(n)), n)
        inside = _rank(start) < bounds.prefix[row]
        row, own = row[inside], hashes[inside]
        docs_with = spread[np.searchsorted(keys, own)]
        enough = np.bincount(row[docs_with > 1], minlength=len(n)) >= np.maximum(bounds.shared, 1)
        order = np.lexsort((own, docs_with, row))
        row, own, docs_with = row[order], own[order], docs_with[order]
        rank = _rank(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(n)))]))
        taken = (rank < bounds.posts[row]) & (docs_with > 1) & enough[row]
        at = np.searchsorted(row[taken], np.arange(len(n) + 1))
        own = own[taken].view(np.int64)
        n_all.append(n)
        digests.append(RunHasher(hashes)(start[:-1], start[1:]).view(np.int64))
        posts += [own[at[i]:at[i + 1]] if at[i + 1] > at[i] else None for i in range(len(n))]
        packed += [hashes[start[i]:start[i + 1]].tobytes() if at[i + 1] > at[i] else None for i in range(len(n))]
    join = lambda x: np.concatenate([np.zeros(0, np.int64), *x])
    return pa.table({id_col: docs[id_col], "n_shingles": pa.array(join(n_all)), "set_id": pa.array(join(digests)),
                     "posts": pa.array(posts, pa.list_(pa.int64())), "shingles": pa.array(packed, pa.binary())})


def posted_sets(docs: DataFrame, percent: int, size: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, n_shingles, set_id, posts, shingles)``; the last two are null where no partner is possible."""
    texts, parts = exchange.grouped(docs.select(id_col, text_col), id_col)

    def ask(group: pa.Table) -> pa.Table:
        keys, spread = _prefixes(_sets(group, text_col, size), percent)
        return exchange.ask(group["grp"][0].as_py() if group.num_rows else 0, keys, spread, parts)

    def choose(group: pa.Table, answered: pa.Table) -> pa.Table:
        sets = _sets(group, text_col, size)
        return _with_posts(group, id_col, sets, _prefixes(sets, percent)[0], exchange.answers(answered), percent)

    answered = exchange.combine(texts.groupBy("grp").applyInArrow(ask, exchange.ASK_SCHEMA), "sum")
    schema = StructType([docs.schema[id_col]]).add("n_shingles", "long").add("set_id", "long").add("posts", ArrayType(LongType())).add("shingles", "binary")
    return texts.groupBy("grp").cogroup(answered.groupBy("grp")).applyInArrow(choose, schema)


def linked(pairs: DataFrame, sets: DataFrame, percent: int, path: str) -> DataFrame:
    """The ``pairs (a, b)`` whose sets reach the similarity, compared exactly; written below ``path``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["left"], batch["right"]):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                a, b = (a, b) if len(a) <= len(b) else (b, a)
                both = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = write_table(pairs.select("a", "b"), f"{path}/pairs")
    needed = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "set_id")
    sets = write_table(sets.join(needed, "set_id", "left_semi").dropDuplicates(["set_id"]), f"{path}/sets")
    left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
    return write_table(pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a long, b long"), f"{path}/links")


def _bound(n: str, percent: int, field: str) -> F.Column:
    """A field of :class:`Bounds` as a column; from some size on it is ``BOUND``."""
    table = getattr(Bounds(np.arange(2 + round(BOUND * (100 / percent) ** 3)), percent), field).tolist()
    return F.get(F.array(*map(F.lit, table)), F.least(F.col(n), F.lit(len(table) - 1)).cast("int"))


def similar_size(a: str, b: str, percent: int) -> F.Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def size_limits(posts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``posts`` with ``fame``, the share of a set's shingles that others have, and ``most_n``, the largest partner.

    Versions of one text can fill long lists without being similar enough.  For documents in lists of more than
    ``CROWD``, all shingles are counted: what no other such document has cannot be in common with any, and the fewer
    shingles can be in common, the smaller a partner has to be.  Other lists set no limit.
    """
    listed = posts.join(posts.groupBy("post").agg((F.count("*") > CROWD).alias("crowded")), "post")
    crowd = sets.join(listed.where("crowded").select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # half of a hash is enough here: where two shingles meet, the count is only less strict
            found = [np.unique(np.frombuffer(x.as_buffer(), np.int32)[::2]) for x in batch["shingles"]]
            owner = np.repeat(batch["set_id"].to_numpy(), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(np.concatenate([np.zeros(0, np.int32), *found]))], names=["set_id", "shingle"])

    rows = crowd.mapInArrow(each, "set_id long, shingle int")
    several = rows.groupBy("shingle").count().where("count > 1").select("shingle")
    shared = rows.join(several, "shingle").groupBy("set_id").agg(F.count("*").alias("shared"))
    most = F.when(F.col("crowded"), F.col("shared") * (100 + percent) / percent - F.col("n") + 2).otherwise(F.col("n") * 2.0 * 100 / percent)
    return listed.join(shared, "set_id", "left").select(
        "set_id", "n", "post", F.coalesce(F.col("shared") / F.col("n"), F.lit(0.0)).alias("fame"), F.coalesce(most, F.lit(0.0)).alias("most_n"))


def similarity_links(posts: DataFrame, sets: DataFrame, percent: int, path: str) -> DataFrame:
    """Links ``(a, b)`` between sets that join all similar sets into the right components."""
    # documents that only share a passage can't have a partner as large as they need it, and would meet in every list
    able = F.col("most_n") * 100 >= F.col("n") * percent
    posts = write_table(size_limits(posts, sets, percent).where(able), f"{path}/limits")
    lists = posts.groupBy("post").agg(F.max(F.struct("fame", "set_id", "n")).alias("lead"), F.count("*").alias("docs")).where("docs > 1")
    led = posts.join(lists, "post").select("set_id", "n", F.col("lead.set_id").alias("lead"), F.col("lead.n").alias("lead_n"))
    led = led.where(F.col("set_id") != F.col("lead")).where(similar_size("n", "lead_n", percent))
    led = led.groupBy("set_id", "lead").count().groupBy("set_id").agg(F.max_by("lead", F.struct("count", "lead")).alias("b"))
    near = linked(led.withColumnRenamed("set_id", "a"), sets, percent, f"{path}/led")
    opened = open_groups(place(posts, near, f"{path}/placed"), percent)
    # one comparison for each group that may hold a partner joins most of those that belong together
    near = near.union(linked(opened.select(F.col("set_id").alias("a"), F.col("lead.set_id").alias("b")), sets, percent, f"{path}/leads"))

    placed = place(posts, near, f"{path}/placed_again")
    opened = write_table(open_groups(placed, percent).select("set_id", "other"), f"{path}/open")
    members = placed.select("set_id", "n", F.col("grp").alias("other")).distinct().join(opened.select("other").distinct(), "other", "left_semi")
    needed = members.select("set_id").union(opened.select("set_id")).distinct()
    parity = write_table(parities(sets.join(needed, "set_id", "left_semi").dropDuplicates(["set_id"])), f"{path}/parities")
    differ = F.aggregate(F.zip_with("parity", "b_parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    members = members.join(parity.select("set_id", "parity"), "set_id").select("other", *(F.col(c).alias(f"b_{c}") for c in ("set_id", "n", "parity")))
    pairs = opened.join(parity, "set_id").join(members, "other").where(similar_size("n", "b_n", percent))
    pairs = pairs.where(differ * (100 + percent) <= (F.col("n") + F.col("b_n")) * (100 - percent))
    return near.union(linked(pairs.select(F.col("set_id").alias("a"), F.col("b_set_id").alias("b")), sets, percent, f"{path}/opened"))


def place(posts: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """``posts`` with the group of each set, ``grp``, by the links so far."""
    placed = posts.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
    return write_table(placed.withColumn("grp", F.coalesce("component", "set_id")).drop("component"), path)


def open_groups(placed: DataFrame, percent: int) -> DataFrame:
    """``(set_id, n, other, shared, lead)``: the groups ``other`` in which a set may have a partner.

    ``lead`` is the best known member of the group that shares a post.  Of two groups only the later one asks.
    """
    matrix = placed.groupBy("post", "grp").agg(F.min("n").alias("from_n"), F.max("n").alias("to_n"), F.max("most_n").alias("limit"),
                                               F.max(F.struct("fame", "set_id")).alias("lead"))
    several = matrix.groupBy("post").agg(F.min("grp").alias("x"), F.max("grp").alias("y")).where("x < y").select("post")
    queries = placed.join(several, "post", "left_semi")
    reach = F.expr(f"other < grp AND from_n * {percent} <= n * 100 AND to_n * 100 >= n * {percent} AND from_n <= most_n AND n <= limit")
    opened = queries.join(matrix.withColumnRenamed("grp", "other"), "post").where(reach)
    opened = opened.groupBy("set_id", "n", "other").agg(F.count("*").alias("shared"), F.max("lead").alias("lead"))
    return opened.where(F.col("shared") >= _bound("n", percent, "least_bound"))


def parities(sets: DataFrame) -> DataFrame:
    """``(set_id, n, parity)``: 512 bits, each flipped by every shingle that falls on it.

    Two sets differ in at least as many shingles as their parities differ in bits, so many pairs need no comparison.
    """

    def flip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odd = [np.bincount((np.frombuffer(x.as_buffer(), np.uint64) & np.uint64(511)).astype(int), minlength=512) & 1 for x in batch["shingles"]]
            bits = [np.packbits(x.astype(np.uint8)).view(np.int64) for x in odd]
            n = pa.array([len(x.as_buffer()) // 8 for x in batch["shingles"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["set_id"], n, pa.array(bits, pa.list_(pa.int64()))], names=["set_id", "n", "parity"])

    return sets.mapInArrow(flip, "set_id long, n long, parity array<long>")


def near_copies(docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` per document; linked documents share a ``component_id``.

    A document's set holds its distinct runs of ``size`` words (lower-case A-Z, split at ASCII white space), or all
    its words as one if it has fewer.  Two documents link when their sets' Jaccard similarity is ``percent`` or more.
    ``component_id`` is the smallest id that links lead to, the document's own included.  Null and blank texts have
    an empty set and no link.  Rows that repeat an id keep their own sets; other columns are ignored.
    """
    path = output_path(docs.sparkSession, "near_copies")
    all_sets = write_table(posted_sets(docs, percent, size, id_col, text_col), f"{path}/sets")
    some = all_sets.where("posts IS NOT NULL")
    posts = some.select("set_id", F.col("n_shingles").alias("n"), F.explode("posts").alias("post")).distinct()
    links = similarity_links(write_table(posts, f"{path}/posts"), some.select("set_id", "shingles"), percent, path)
    joined = all_sets.select(id_col, "n_shingles", "set_id").join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
    joined = joined.withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")))
    first = joined.where("component IS NOT NULL").groupBy("component").agg(F.min(id_col).alias("component_id"))
    return joined.join(first, "component", "left").select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: shingle count and component of each."""
    return near_copies(read_table(spark, data_dir, "documents"))
