"""Repair of transcripts against all possible edits; the turns are made up for these tests."""

import hashlib
import random
import re

import pytest

from quarry.llm import conversations
from quarry.llm.conversations import Edits, Repair, audit_conversations, comes_first, repair_conversations

SPEAKERS = {"s": "system", "u": "user", "a": "assistant"}


def every_repair(turns):
    """``(cost, letters, messages)`` of all edits that give a right conversation, with at most two inserts in a row."""
    faults = []
    for k, (role, text) in enumerate(turns):
        end = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not end else "duplicate" if (role, text) in turns[:k] else "truncated" if end[-1] not in ".!?" else "")

    def edits(k, inserted):
        if k == len(turns):
            yield 0, "", []
        else:
            (role, text), fault = turns[k], faults[k]
            for cost, letters, said in edits(k + 1, 0):
                yield cost + 3, "D" + letters, said
                if fault not in ("blank", "duplicate"):
                    more = fault == "truncated"
                    yield cost + more, "K" + letters, [(role, text), *said]
                    for other in ("user", "assistant"):
                        yield cost + more + 2, "R" + letters, [(other, text), *said]
        if inserted < 2:
            for cost, letters, said in edits(k, inserted + 1):
                for other in ("user", "assistant"):
                    yield cost + 2, "I" + letters, [(other, ""), *said]

    return faults, [x for x in edits(0, 0) if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in x[2]))]


def repaired(turns):
    said = []
    repair = Repair(lambda *message: said.append(message))
    for k, (role, text) in enumerate(turns):
        repair.add(k, role, text, (role, text) in turns[:k])
    return repair.finish(), said


@pytest.mark.parametrize("settle", [1, 4096])
def test_cheapest_edits_against_all(monkeypatch, settle):
    monkeypatch.setattr(conversations, "SETTLE_EDITS", settle)
    rng = random.Random(4)
    for _ in range(150):
        turns = [(rng.choice(["system", "user", "user", "assistant", "assistant", " ", "tool"]), rng.choice(["Yes.", "No!", "b?", "cut", " "])) for _ in range(rng.randrange(4))]
        faults, found = every_repair(turns)
        cost, letters, messages = min(found, key=lambda x: x[:2])
        report, said = repaired(turns)
        assert (report["cost"], report["audit"], said) == (cost, letters, messages), turns
        assert [report[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]


def test_long_conversations_agree_however_often_they_settle(monkeypatch):
    rng = random.Random(8)
    turns = [(rng.choice(["user", "assistant"]), f"{k}{rng.choice('.....x')}" if rng.random() > 0.1 else "") for k in range(3000)]
    whole = repaired(turns)
    monkeypatch.setattr(conversations, "SETTLE_EDITS", 50)
    assert repaired(turns) == whole
    assert re.fullmatch("(ua)+", "".join(role[0] for role, _ in whole[1]))


@pytest.mark.parametrize("prime", [conversations.HASH_PRIME, 3])
def test_lists_are_ordered_by_their_letters(monkeypatch, prime):
    monkeypatch.setattr(conversations, "HASH_PRIME", prime)  # with 3, nearly all hashes collide
    rng = random.Random(6)
    nodes = [Edits(None)]
    for _ in range(400):
        nodes.append(Edits(rng.choice(nodes[-6:]), rng.choice("DIK")))
    for _ in range(3000):
        a, b = rng.choice(nodes), rng.choice(nodes)
        if a.letters() != b.letters():
            assert comes_first(a, b) == (a.letters() < b.letters())


def test_conversations_as_tables(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 3, "assistant", "Hello."), (1, 4, "user", "More?"), (1, 5, "assistant", "Wel"),
            (2, None, None, None), (2, 7, "system", "Be nice."), (None, 0, "assistant", "Bye."), (3, 0, "user", "x" * 100_000 + ".")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, cost int")
    found = {r.conv_id: r for r in audit_conversations(turns).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert tuple(found[1])[1:] == (1, 0, 1, 1, 1, 4, "KKDKK", sha("user:Hi.\nassistant:Hello.\nuser:More?\nassistant:Wel"))
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 1, 6, "DD", sha(""))
    assert tuple(found[None])[1:7] == (0, 0, 0, 0, 0, 2) and found[3].audit == "KI" and len(found) == 4
    messages = sorted(repair_conversations(turns).where("conv_id = 1").collect())
    assert [(r.turn, r.role, r.text) for r in messages] == [(0, "user", "Hi."), (1, "assistant", "Hello."), (2, "user", "More?"), (3, "assistant", "Wel")]
    assert audit_conversations(turns.limit(0)).count() == repair_conversations(turns.limit(0)).count() == 0
