"""Conversation repair against a search through all edits.  All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from staylens.llm.conversations import audit_conversations, repair_conversations, repairing_edits

COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def all_edits(turns, inserts=3):
    """Every (cost, edits, repaired roles) of turns given as (role initial, fault)."""
    if inserts:
        for role in "ua":
            for cost, edits, roles in all_edits(turns, inserts - 1):
                yield cost + 5, "I" + edits, role + roles
    if not turns:
        yield 0, "", ""
        return
    (initial, fault), rest = turns[0], turns[1:]
    for cost, edits, roles in all_edits(rest, inserts):
        yield cost + 2, "D" + edits, roles
        if fault not in ("blank", "duplicate"):
            cost += 5 * (fault == "truncated")
            yield cost, "K" + edits, initial + roles
            yield from ((cost + 1, "R" + edits, role + roles) for role in "ua")


def test_edits_are_the_cheapest_and_first():
    draw = random.Random(4)
    for _ in range(250):
        turns = [(draw.choice("suuaa x"), draw.choice(["", "", "", "", "truncated", "blank", "duplicate"]))
                 for _ in range(draw.randrange(5))]
        best = min((cost, edits) for cost, edits, roles in all_edits(turns, 2)
                   if re.fullmatch("(s?(ua)+)?", roles))
        assert repairing_edits(turns) == best[1], turns


def test_long_conversations_stay_cheap():
    turns = [("ua"[i % 2], "truncated" if i % 50 == 7 else "") for i in range(20_000)]
    edits = repairing_edits(turns)
    assert len(edits.replace("I", "")) == len(turns)
    assert edits.count("D") % 2 == 0


def test_odd_turns(spark):
    rows = [(1, 0, "user", "Hello there."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 5, "user", None),
            (2, None, None, "No role."), (2, 3, "assistant", "Fine!"),
            (3, 0, "system", "Be brief."), (3, 1, "user", "Why?"), (3, 2, "assistant", "Because"),
            (None, 0, "user", "Who?"), (None, 1, "assistant", "Me.")]
    turns = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, edit int")
    ids = turns.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    got = {r["conv_id"]: tuple(r)[1:] for r in audit_conversations(turns, ids).collect()}

    def digest(text):
        return sha256(text.encode()).hexdigest()

    assert got == {
        1: (3, 1, 1, 0, 1, 4, "KKDD", digest("user:Hello there.\nassistant:Hello.")),
        2: (0, 0, 0, 0, 1, 1, "RK", digest("user:No role.\nassistant:Fine!")),
        3: (0, 0, 0, 1, 0, 4, "RRD", digest("user:Be brief.\nassistant:Why?")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?\nassistant:Me.")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    assert repair_conversations(turns).count() == len(rows)
    assert audit_conversations(turns.limit(0), ids.limit(0)).count() == 0


def test_against_a_plain_version(spark):
    draw = random.Random(8)
    rows = [(conv, turn, draw.choice(["user", "assistant", "system"]), draw.choice(["Yes.", "No", "", "Why?", "So!"]))
            for conv in range(60) for turn in range(conv % 5) if draw.random() > 0.1]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.range(60).withColumnRenamed("id", "conv_id")
    for r in audit_conversations(turns, ids).collect():
        mine, seen, marked = [x for x in rows if x[0] == r["conv_id"]], set(), []
        for _, _, role, text in mine:
            fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                     else "" if text[-1] in ".!?" else "truncated")
            seen.add((role, text))
            marked.append((role[0], fault))
        cost, edits = min((c, e) for c, e, roles in all_edits(marked, 2) if re.fullmatch("(s?(ua)+)?", roles))
        assert (r["cost"], r["audit"]) == (cost, edits)
        numbers = [x[1] for x in mine]
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r["illegal"] == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [
            sum(m[1] == f for m in marked) for f in ("blank", "duplicate", "truncated")]
