"""Repair of chat transcripts whose turns were lost, emptied, cut off, repeated or given to the wrong speaker.

A right conversation is empty, or has an optional system message and then pairs of a user's and an assistant's message.
The cheapest edits that lead there come from dynamic programming over the turns.  It keeps one list of edits for each
state that the repaired conversation can be in.  Lists share their beginnings as linked nodes; each node knows one
ancestor further up and a rolling hash of its list, so that two lists of equal cost are put in order by searching for
their longest common beginning in logarithmic time.

Conversations stream through sorted partitions.  Messages are written as soon as all lists agree on them, so a very long
conversation isn't held in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# what the repaired conversation holds so far: nothing, a system message only, a question to answer, whole pairs
NOTHING, SYSTEM, ASKED, PAIRED = range(4)
ROLES = {ASKED: "user", PAIRED: "assistant"}
BEFORE = {ASKED: (NOTHING, SYSTEM, PAIRED), PAIRED: (ASKED,)}  # states in which a message of that role may follow
LEGAL_PAIRS = {"su", "ua", "au"}

HASH_BASE, HASH_PRIME = 1_000_003, 2**61 - 1
SETTLE_EDITS = 4096  # edits after which what all lists agree on is written

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
AUDIT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                "repaired_sha256 string")


class Edits:
    """A list of edits: the last one, and the list before it."""

    __slots__ = ("before", "far", "length", "hash", "edit", "message")

    def __init__(self, before: Edits | None, edit: str = "", message: tuple[str, str] | None = None):
        self.before, self.edit, self.message = before or self, edit, message
        if before is None:
            self.far, self.length, self.hash = self, 0, 0
            return
        self.length = before.length + 1
        self.hash = (before.hash * HASH_BASE + ord(edit)) % HASH_PRIME
        far = before.far
        self.far = far.far if before.length - far.length == far.length - far.far.length else before

    def first(self, length: int) -> Edits:
        """The list of the first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.far if node.far.length >= length else node.before
        return node

    def since(self, start: Edits) -> list[Edits]:
        """The nodes after ``start``, in order."""
        nodes, node = [], self
        while node is not start:
            nodes.append(node)
            node = node.before
        return nodes[::-1]

    def letters(self) -> str:
        node, found = self, []
        while node.length:
            found.append(node.edit)
            node = node.before
        return "".join(reversed(found))


def same_letters(a: Edits, b: Edits) -> bool:
    """Whether two lists of one length are equal; lists that share nodes are compared only up to the shared part."""
    while a is not b and a.edit == b.edit:
        a, b = a.before, b.before
    return a is b


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether the letters of ``a`` sort before those of ``b``."""
    length = min(a.length, b.length)
    x, y = a.first(length), b.first(length)
    if x.hash == y.hash and same_letters(x, y):
        return a.length < b.length
    while x.before.hash != y.before.hash:
        x, y = (x.far, y.far) if x.far.hash != y.far.hash else (x.before, y.before)
    if x.edit == y.edit or not same_letters(x.before, y.before):  # two different lists with one hash
        return a.letters() < b.letters()
    return x.edit < y.edit


class Repair:
    """The cheapest repair of one conversation, fed turn by turn; ``write`` gets the repaired messages in order."""

    def __init__(self, write: Callable[[str, str], None]):
        self._write = write
        self._start = Edits(None)
        self._audit: list[str] = []
        self._settle_at = SETTLE_EDITS
        self._best = self._with_inserts({NOTHING: (0, self._start)})
        self._turns = [None, None, 0]  # first, last, distinct
        self._initial = None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)

    @staticmethod
    def _offer(best: dict, state: int, cost: int, before: Edits, edit: str, message: tuple[str, str] | None) -> None:
        known = best.get(state)
        if known is None or cost <= known[0]:
            node = Edits(before, edit, message)
            if known is None or cost < known[0] or comes_first(node, known[1]):
                best[state] = cost, node

    def _with_inserts(self, best: dict) -> dict:
        for to in (ASKED, PAIRED):
            for state in BEFORE[to]:
                if state in best:
                    cost, edits = best[state]
                    self._offer(best, to, cost + INSERT_COST, edits, INSERT, (ROLES[to], ""))
        # without a message so far, or with a system message only, nothing is possible that whole pairs don't allow,
        # but for keeping a system message, which can be deleted instead
        paired = best[PAIRED][0]
        for state, more in ((NOTHING, DELETE_COST), (SYSTEM, 0)):
            if state in best and best[state][0] > paired + more:
                del best[state]
        return best

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        """The next turn; ``repeated`` if an earlier one has the same role and text."""
        if turn is not None and turn != self._turns[1]:
            self._turns = [turn if self._turns[0] is None else self._turns[0], turn, self._turns[2] + 1]
        initial = role[:1]
        if self._initial is not None and self._initial + initial not in LEGAL_PAIRS:
            self.counts["illegal"] += 1
        self._initial = initial
        last = text.rstrip("\x20\x09\x0a\x0b\x0c\x0d")[-1:]
        fault = "blank" if not last else "duplicate" if repeated else "truncated" if last not in ".!?" else None
        if fault:
            self.counts[fault] += 1

        best: dict = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for state, (cost, edits) in self._best.items():
            self._offer(best, state, cost + DELETE_COST, edits, DELETE, None)
            if fault in ("blank", "duplicate"):
                continue
            if state == NOTHING and initial == "s":
                self._offer(best, SYSTEM, cost + extra, edits, KEEP, (role, text))
            to = PAIRED if state == ASKED else ASKED
            if initial == ROLES[to][0]:
                self._offer(best, to, cost + extra, edits, KEEP, (role, text))
            else:
                self._offer(best, to, cost + extra + REROLE_COST, edits, REROLE, (ROLES[to], text))
        self._best = self._with_inserts(best)
        if max(edits.length for _, edits in self._best.values()) >= self._settle_at:
            self._settle()

    def _take(self, nodes: list[Edits]) -> None:
        for node in nodes:
            self._audit.append(node.edit)
            if node.message:
                self._write(*node.message)

    def _settle(self) -> None:
        """Write what all lists begin with, and start them anew after it."""
        lists = {state: edits.since(self._start) for state, (_, edits) in self._best.items()}
        shared = 0
        for nodes in zip(*lists.values()):
            if any(node is not nodes[0] for node in nodes):
                break
            shared += 1
        self._take(next(iter(lists.values()))[:shared])
        self._start = Edits(None)
        anew: dict[int, Edits] = {}  # lists go on sharing the nodes that they shared
        for state, nodes in lists.items():
            edits = self._start
            for node in nodes[shared:]:
                if id(node) not in anew:
                    anew[id(node)] = Edits(edits, node.edit, node.message)
                edits = anew[id(node)]
            self._best[state] = self._best[state][0], edits
        self._settle_at = SETTLE_EDITS + 2 * max(len(nodes) - shared for nodes in lists.values())

    def finish(self) -> dict:
        """Write the rest, and report gaps between turn numbers, faults, the cost and the edits."""
        cost, edits = self._best[PAIRED]
        if NOTHING in self._best:
            other, none = self._best[NOTHING]
            if other < cost or other == cost and comes_first(none, edits):
                cost, edits = other, none
        self._take(edits.since(self._start))
        first, last, distinct = self._turns
        gaps = 0 if first is None else last - first + 1 - distinct
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": "".join(self._audit)}


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation one after the other, with those marked that repeat an earlier one."""
    told = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # the hash spreads a long conversation over tasks and spares comparing texts
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy(F.asc_nulls_first("turn"))
    told = told.withColumn("repeated", F.row_number().over(same) > 1)
    return told.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """``(first of a conversation, row)`` for all rows."""
    known = None
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "repeated"))):
            yield (row[0],) != known, row
            known = (row[0],)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns (conv_id, turn, role, text)`` and its cheapest repair.

    Turns are in the order of ``turn``, nulls first, then of role and text.  The first of these faults of a turn counts:
    ``blank`` (no visible character), ``duplicate`` (an earlier turn has its role and text), ``truncated`` (doesn't end in
    one of ``.!?``).  ``illegal`` counts neighbours whose roles can't follow each other, ``gaps`` the missing turn numbers.

    ``audit`` has a letter for each edit in order: K keeps a turn, R gives it to the user or the assistant, D deletes it
    (as blank and duplicate turns must be), I inserts an empty message.  Of equally cheap repairs it is the first in
    alphabetical order.  ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.

    Null roles and texts count as empty, null ids as one conversation; repeated rows are duplicates; other columns are
    ignored.  No turns give no rows.
    """

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        repair = digest = conversation = None

        def write(role: str, text: str) -> None:
            digest.update(f"{separator[0]}{role}:{text}".encode("utf-8", "surrogatepass"))
            separator[0] = "\n"

        def close() -> None:
            if repair:
                done.append({"conv_id": conversation, **repair.finish(), "repaired_sha256": digest.hexdigest()})

        for new, (conv_id, *row) in _conversations(batches):
            if new:
                close()
                if len(done) >= 1000:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done = []
                repair, digest, separator, conversation = Repair(write), hashlib.sha256(), [""], conv_id
            repair.add(*row)
        close()
        yield pa.RecordBatch.from_pylist(done, schema)

    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, AUDIT_SCHEMA.split(", "))])
    return _in_order(turns).mapInArrow(audit, AUDIT_SCHEMA)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired messages ``(conv_id, turn, role, text)`` of all conversations, turns counted from 0.

    Rules and odd rows as in :func:`audit_conversations`.  Conversations of which nothing is left have no rows.
    """

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        repair = None
        for new, (conv_id, *row) in _conversations(batches):
            if new:
                if repair:
                    repair.finish()
                place = iter(range(2**63 - 1))
                repair = Repair(lambda role, text, conv_id=conv_id, place=place: done.append((conv_id, next(place), role, text)))
            repair.add(*row)
            if len(done) >= 1000:
                yield _rows(done)
                done.clear()
        if repair:
            repair.finish()
        yield _rows(done)

    return _in_order(turns).mapInArrow(mend, "conv_id long, turn long, role string, text string")


def _rows(done: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*done)) or [[]] * 4
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", "turn", "role", "text"])
