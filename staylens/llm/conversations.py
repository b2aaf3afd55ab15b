"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.lines import BLANKS

ENDS = ".!?"
ROLES = {"u": "user", "a": "assistant"}
# What edits cost: delete, insert, keep, give another role; and a cut-off turn that stays.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
CUT_OFF = 5
# Faults of a turn that must go.
LOST = ("blank", "duplicate")
# A turn's edit, with the insertions before it; those at the end go with the last turn.
TURN_EDITS = re.compile("I*[DKR](?:I+$)?")
REPAIRED = "conv_id long, turn long, role string, text string, fault string, edit string, repaired_role string"
AUDIT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "repaired_sha256 string")


def _least(cells: dict[int, int]) -> dict[int, int]:
    """The band of cells that may still be part of a cheapest alignment.

    What is left to decide depends only on whether the remaining length is even, odd or 0,
    so the cheapest cell of each kind is the incumbent and dearer ones are cut off.
    """
    best = [min((c for r, c in cells.items() if r and r % 2 == odd), default=0) for odd in (0, 1)]
    return {r: c for r, c in cells.items() if not r or c == best[r % 2]}


def alignment_tables(turns: list[tuple[str, str]]) -> list[dict[int, int]]:
    """Wagner-Fischer tables of ``turns``, given as (role initial, fault), against user-assistant exchanges.

    Cell r of table i is the least cost of turning the turns from i on into the last r
    letters of ``uaua...ua``.  One set of tables serves targets of every length, since
    shorter ones are endings of longer ones.
    """
    tables: list[dict[int, int]] = [{}] * (len(turns) + 1)
    cells = {0: 0}
    for i in range(len(turns), -1, -1):
        if i < len(turns):
            initial, fault = turns[i]
            after, cells = cells, {r: c + COSTS["D"] for r, c in cells.items()}
            if fault not in LOST:
                for r, cost in after.items():
                    cost += (COSTS["K"] if initial == "au"[r % 2] else COSTS["R"]) + CUT_OFF * (fault == "truncated")
                    cells[r + 1] = min(cost, cells.get(r + 1, cost))
        # Two insertions in a row only pay at the end, where they make the first exchange.
        for r in [*sorted(cells), 1]:
            cells[r + 1] = min(cells[r] + COSTS["I"], cells.get(r + 1, cells[r] + COSTS["I"]))
        tables[i] = cells = _least(cells)
    return tables


def _backtraced(turns: list[tuple[str, str]], tables: list[dict[int, int]], i: int, lengths: set[int]) -> str:
    """The first in ASCII order of the cheapest edit strings from turn ``i`` on, over all target ``lengths``."""
    edits = []
    while True:
        steps: dict[str, set[int]] = {}
        for r in lengths:
            cost = tables[i][r]
            if i == len(turns) and r == 0:
                return "".join(edits)
            if i < len(turns) and tables[i + 1].get(r) == cost - COSTS["D"]:
                steps.setdefault("D", set()).add(r)
            if r and tables[i].get(r - 1) == cost - COSTS["I"]:
                steps.setdefault("I", set()).add(r - 1)
            if i < len(turns) and r and turns[i][1] not in LOST:
                edit = "K" if turns[i][0] == "ua"[r % 2] else "R"
                if tables[i + 1].get(r - 1) == cost - COSTS[edit] - CUT_OFF * (turns[i][1] == "truncated"):
                    steps.setdefault(edit, set()).add(r - 1)
        edits.append(min(steps))
        lengths = steps[edits[-1]]
        i += edits[-1] != "I"


def repairing_edits(turns: list[tuple[str, str]]) -> str:
    """The cheapest edits that leave no turn, or exchanges of user and assistant after at most one system turn.

    ``turns`` are (role initial, fault); the result has a letter per turn, or inserted turn,
    in order: Delete, Insert, Keep, Rerole.  Of equally cheap edits it is the first in ASCII order.
    """
    tables = alignment_tables(turns)
    ends = {r: c for r, c in tables[0].items() if r % 2 == 0}
    cost = min(ends.values())
    found = []
    systems = {}
    for i, (initial, fault) in enumerate(turns):
        rest = [c for r, c in tables[i + 1].items() if r and r % 2 == 0]
        if initial == "s" and fault not in LOST and rest:
            systems[i] = COSTS["D"] * i + CUT_OFF * (fault == "truncated") + min(rest)
    if systems and min(systems.values()) <= cost:
        cost = min(systems.values())
        i = max(i for i, c in systems.items() if c == cost)  # more deletions first come first in ASCII order
        lengths = {r for r in tables[i + 1] if r and r % 2 == 0}
        found.append("D" * i + "K" + _backtraced(turns, tables, i + 1, lengths))
    lengths = {r for r, c in ends.items() if c == cost}
    return min([*found, *([_backtraced(turns, tables, 0, lengths)] if lengths else [])])


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns with their edits, from rows that bring each conversation's marks first and its texts after them."""
    turns, seen, edits = [], set(), None
    for batch in batches:
        out = []
        for conv, second, turn, role, text, mark, fault in batch.itertuples(index=False, name=None):
            if not second:
                if edits:
                    turns, seen, edits = [], set(), None
                turns.append((role[:1], "duplicate" if mark in seen and fault != "blank" else fault))
                seen.add(mark)
                continue
            if not edits:
                audit = repairing_edits(turns)
                edits, faults, left = TURN_EDITS.finditer(audit), iter(turns), len(audit) - audit.count("D")
            fault = next(faults)[1]
            for edit in next(edits)[0]:
                new = {"D": None, "K": role}.get(edit, ROLES["ua"[left % 2]])
                own = (None, None, "", None) if edit == "I" else (turn, role, text, fault)
                out.append((conv, *own, edit, new))
                left -= edit != "D"
        yield pd.DataFrame(out, columns=[c.split()[0] for c in REPAIRED.split(", ")]).astype({"turn": "Int64"})


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All turns with their ``fault``, the ``edit`` that repairs the conversation, and the ``repaired_role``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A turn's fault is ``blank``,
    ``duplicate`` (same role and text as an earlier one), ``truncated`` (no end of sentence) or
    empty.  ``repairing_edits`` says which edits are made: Keep, Rerole, Delete, Insert.
    Inserted turns have an empty text and no turn number.  Turns are ordered by number, null
    first, then by role and text; a null role or text counts as one blank.

    A conversation's turns lie together and in order.  A task holds the role, fault and digest
    of one conversation's turns at a time, never their texts: those pass by once the edits are known.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    inside = F.trim(text, F.lit(BLANKS))
    fault = F.when(inside == "", "blank").when(~F.right(inside, F.lit(1)).isin(*ENDS), "truncated").otherwise("")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
              .withColumn("place", F.row_number().over(order)))
    # The window has brought each conversation into one partition; it is only sorted again, marks before texts.
    twice = placed.withColumn("second", F.explode(F.array(F.lit(False), F.lit(True))))
    mark = F.md5(F.concat_ws(":", F.octet_length("role"), "role", "text"))
    return (twice.sortWithinPartitions("conv_id", "second", "place")
            .select("conv_id", "second", "turn", "role", F.when(F.col("second"), F.col("text")).alias("text"),
                    F.when(~F.col("second"), mark).alias("mark"), F.when(~F.col("second"), fault).alias("fault"))
            .mapInPandas(_repair, REPAIRED))


class _Audit:
    """Sums over the repaired turns of one conversation."""

    def __init__(self):
        self.count = dict.fromkeys([*LOST, "truncated", "", None], 0)
        self.turns, self.first, self.last, self.illegal, self.cost = 0, None, None, 0, 0
        self.before, self.edits, self.text = None, [], None

    def add(self, turn: int | None, role: str, text: str, fault: str, edit: str, new: str | None) -> None:
        self.edits.append(edit)
        self.cost += COSTS[edit] + CUT_OFF * (fault == "truncated" and edit != "D")
        if edit != "I":
            self.count[fault] += 1
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
        if new is not None:
            line = f"{new}:{text}".encode()
            if self.text is None:
                self.text = sha256(line)
            else:
                self.text.update(b"\n" + line)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *[self.count[f] for f in (*LOST, "truncated")], self.illegal, self.cost, "".join(self.edits),
                (self.text or sha256()).hexdigest())


def _audits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    now, audit = None, None
    names = [c.split()[0] for c in AUDIT.split(", ")]
    for batch in batches:
        done = []
        convs, numbers = (batch[c].astype("Int64").astype(object).where(batch[c].notna(), None) for c in ("conv_id", "turn"))
        rest = batch[["role", "text", "fault", "edit", "repaired_role"]].itertuples(index=False, name=None)
        for conv, turn, row in zip(convs, numbers, rest, strict=True):
            if audit is None or conv != now:
                done += [] if audit is None else [(now, *audit.row())]
                now, audit = conv, _Audit()
            audit.add(turn, *row)
        yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
    if audit is not None:
        yield pd.DataFrame([(now, *audit.row())], columns=names).astype({"conv_id": "Int64"})


def audit_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation in ``conversations`` its gaps, faults, and what repairs it.

    ``gaps`` counts missing turn numbers, ``illegal`` the neighbouring turns whose roles do not
    follow each other, ``cost`` and ``audit`` tell the edits, and ``repaired_sha256`` is the digest
    of the repaired turns as lines ``role:text``.  A conversation without turns has zeros and
    an empty audit.  See ``repair_conversations`` for ``turns`` and for odd rows.
    """
    audits = repair_conversations(turns).mapInPandas(_audits, AUDIT).withColumnRenamed("conv_id", "id")
    ids = conversations.select("conv_id").distinct()
    joined = ids.join(audits, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return joined.select("conv_id", *[F.coalesce(c, empty.get(c, F.lit(0).cast("long"))).alias(c)
                                      for c in audits.columns if c != "id"])
