"""Repair of damaged conversations: the cheapest edits that make roles alternate.

Turns are dealt out by conversation and sorted, and stream through a task. Row by
row, dynamic programming keeps the cheapest way to each state that a well-formed
conversation can be in: nothing yet, after the system turn, after a user turn,
after an assistant turn. This state is carried from batch to batch. One small
number per turn leads back along the cheapest way; for giant conversations these
numbers go to a file of the task. So memory doesn't grow with a conversation.
"""

from __future__ import annotations

import hashlib
import tempfile
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")
LEGAL = {"su", "ua", "au"}
# What a task holds of a conversation before it goes to a file.
HELD_STEPS = 1_000_000
HELD_DIGESTS = 500_000

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (EMPTY, ASSISTANT)
# Where a turn with this initial leads from each state.
AFTER = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "": {s: s for s in range(4)}}
ROLES = {"u": "user", "a": "assistant"}
DELETE, REROLE, INSERT, UNFINISHED = 3, 2, 2, 1

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@cache
def _inserts(state: int) -> tuple[tuple[int, str], ...]:
    """States that up to two inserted turns lead to, with these turns' initials; more go in a circle."""
    out = [(state, "")]
    while len(out[-1][1]) < 2:
        at, done = out[-1]
        initial = "a" if at == USER else "u"
        out.append((AFTER[initial][at], done + initial))
    return tuple(out)


class Steps:
    """All steps from one row to the next, each worked out once.

    A layer says for each state what the cheapest way to it costs above the
    cheapest of all, and where its edits come in alphabetical order among the
    states'. A way's edits end with one that isn't an insertion, so no way's
    edits begin another's, and the order of two ways never changes later.
    """

    START = ((0, 0), None, None, None)

    def __init__(self):
        self.known: dict = {}
        self.back: list[tuple] = []  # for each step, per state: the state before, edits, inserted initials, new role

    def step(self, layer: tuple, initial: str, gone: bool, unfinished: bool) -> tuple[tuple, int, int]:
        """The next layer, by how much its least cost is higher, and the number of the step."""
        key = (layer, initial, gone, unfinished)
        if key not in self.known:
            self.known[key] = self._next(*key)
        return self.known[key]

    def _next(self, layer: tuple, initial: str, gone: bool, unfinished: bool) -> tuple[tuple, int, int]:
        best: dict[int, tuple] = {}
        for before, way in enumerate(layer):
            for state, added in _inserts(before) if way else ():
                edits = [(state, "D", DELETE, None)]
                if not gone:
                    if state in AFTER.get(initial, {}):
                        edits.append((AFTER[initial][state], "K", UNFINISHED * unfinished, ""))
                    edits += [(AFTER[r][state], "R", REROLE + UNFINISHED * unfinished, r) for r in ROLES if state in AFTER[r]]
                for after, edit, cost, role in edits:
                    option = (way[0] + cost + INSERT * len(added), way[1], "I" * len(added) + edit, before, added, role)
                    if after not in best or option[:3] < best[after][:3]:
                        best[after] = option
        # After an assistant turn all can follow that can at the start, but for a system turn, which can be deleted.
        for state, more in ((EMPTY, DELETE), (SYSTEM, 0)):
            if state in best and ASSISTANT in best and best[state][0] > best[ASSISTANT][0] + more:
                del best[state]
        least = min(o[0] for o in best.values())
        order = sorted({o[1:3] for o in best.values()})
        self.back.append(tuple(best[s][3:4] + (best[s][2],) + best[s][4:] if s in best else None for s in range(4)))
        return tuple((best[s][0] - least, order.index(best[s][1:3])) if s in best else None for s in range(4)), least, len(self.back) - 1


class Seen:
    """Whether a digest came before. Many go to sorted files, where they are searched."""

    def __init__(self):
        self.recent: set[bytes] = set()
        self.files: list = []

    def add(self, digest: bytes) -> bool:
        if digest in self.recent:
            return True
        for stored in self.files:
            at = int(np.searchsorted(stored, np.bytes_(digest)))
            if at < len(stored) and stored[at] == np.bytes_(digest):
                return True
        self.recent.add(digest)
        if len(self.recent) >= HELD_DIGESTS:
            # Few files, so that a search stays short: as large as all before, they are joined.
            found = np.array(sorted(self.recent), dtype="S16")
            while self.files and len(self.files[-1]) <= len(found):
                found = np.sort(np.concatenate([self.files.pop(), found]))
            file = tempfile.TemporaryFile()
            found.tofile(file)
            file.flush()
            self.files.append(np.memmap(file, dtype="S16", mode="r"))
            self.recent = set()
        return False


class Conversation:
    """One conversation's counts and cheapest repair, turn by turn."""

    def __init__(self, steps: Steps):
        self.steps = steps
        self.layer, self.cost = Steps.START, 0
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.low = self.high = None
        self.turns = 0
        self.initial = None
        self.seen = Seen()
        self.trace, self.file = array("I"), None
        # The repaired text along the way to each state; None before its first turn.
        self.hashes: list = [None] * 4

    def fault(self, role: str, text: str) -> str | None:
        body = text.rstrip(SPACES)
        # The last byte is never zero, as numpy drops zeros at the end.
        repeated = self.seen.add(hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=15).digest() + b"\x01")
        return "blank" if not body else "duplicate" if repeated else None if body.endswith(ENDS) else "truncated"

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.high:
            self.low = turn if self.low is None else self.low
            self.high = turn
            self.turns += 1
        fault = self.fault(role, text)
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in LEGAL:
            self.counts["illegal"] += 1
        self.initial = initial
        self.layer, more, number = self.steps.step(self.layer, initial if initial in AFTER else "?", fault in ("blank", "duplicate"), fault == "truncated")
        self.cost += more
        self.trace.append(number)
        if len(self.trace) >= HELD_STEPS:
            self.file = self.file or tempfile.TemporaryFile()
            self.trace.tofile(self.file)
            self.trace = array("I")
        self.hashes = [w and self._written(self.hashes[w[0]], w[2], role if w[3] == "" else ROLES.get(w[3]), text) for w in self.steps.back[number]]

    @staticmethod
    def _written(before, inserted: str, role: str | None, text: str):
        """The hash of a way's text with inserted turns and a turn in this role, if any, behind it."""
        lines = [f"{ROLES[i]}:" for i in inserted] + ([] if role is None else [f"{role}:{text}"])
        if not lines:
            return before
        after = before.copy() if before else hashlib.sha256()
        after.update((("\n" if before else "") + "\n".join(lines)).encode())
        return after

    def _steps_back(self) -> Iterator[int]:
        yield from reversed(self.trace)
        if self.file:
            self.file.flush()
            stored = np.memmap(self.file, dtype=np.uint32, mode="r")
            for at in range(len(stored), 0, -HELD_STEPS):
                yield from reversed(stored[max(0, at - HELD_STEPS) : at].tolist())

    def report(self) -> tuple:
        """gaps, the counts, cost, audit and the hash of the repaired text."""
        ends = []
        for before, way in enumerate(self.layer):
            for state, added in _inserts(before) if way else ():
                if state in FINAL:
                    ends.append((way[0] + INSERT * len(added), way[1], "I" * len(added), before, added))
        cost, _, edits, state, added = min(ends)
        text = self._written(self.hashes[state], added, None, "")
        audit = [edits]
        for number in self._steps_back():
            state, edits = self.steps.back[number][state][:2]
            audit.append(edits[::-1])
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return gaps, *self.counts.values(), self.cost + cost, "".join(audit)[::-1], (text or hashlib.sha256()).hexdigest()


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and cheapest repair.

    Turns come by turn, nulls first, then by role and text. A null role or text
    counts as one space, and rows with a null conv_id are one conversation.
    gaps counts missing turn numbers. A turn's first fault counts: blank,
    duplicate (role and text came before), truncated (the end isn't a full stop,
    exclamation or question mark). illegal counts neighbours other than system
    and user, user and assistant, assistant and user.

    audit lists the cheapest edits in order: K keeps a turn, R gives it the role
    of user or assistant, D deletes it, I inserts an empty one. After them the
    conversation is empty, or has pairs of user and assistant turns, perhaps
    behind one of the system. Blank and repeated turns must go; truncated ones
    cost more to keep. Of equally cheap repairs, the first by alphabet is taken.
    repaired_sha256 is the hash of the repaired turns as ``role:text`` lines.
    """
    columns = {
        "known": F.col("conv_id").isNotNull(), "conv_id": F.coalesce(F.col("conv_id").cast("long"), F.lit(0)),
        "placed": F.col("turn").isNotNull(), "turn": F.coalesce(F.col("turn").cast("long"), F.lit(0)),
        "role": F.coalesce(F.col("role").cast("string"), F.lit(" ")), "text": F.coalesce(F.col("text").cast("string"), F.lit(" ")),
    }
    fields = list(columns)
    ordered = turns.select(*[c.alias(n) for n, c in columns.items()]).repartition("conv_id", "known").sortWithinPartitions(*fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, current, conversation, done = Steps(), None, None, []
        for batch in batches:
            for known, conv_id, placed, turn, role, text in zip(*[batch[c].tolist() for c in fields]):
                if (known, conv_id) != current:
                    if conversation:
                        done.append((current, conversation.report()))
                    current, conversation = (known, conv_id), Conversation(steps)
                conversation.add(turn if placed else None, role, text)
            yield listed(done)
            done = []
        if conversation:
            yield listed([(current, conversation.report())])

    names = [field.split()[0] for field in REPORT.split(", ")]

    def listed(done: list) -> pd.DataFrame:
        rows = [(c if known else None, *report) for (known, c), report in done]
        return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})

    return ordered.mapInPandas(run, REPORT)


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) of every repaired conversation, its turns numbered from 0.

    ``reports`` is what ``repair_reports`` returns for ``turns``.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
    audits = reports.select("conv_id", "audit")
    # The audit comes first, as a row without a place, so no copy of it travels with each turn.
    marked = rows.withColumns({"first": F.lit(1), "audit": F.lit(None).cast("string")}).unionByName(audits.withColumns({"first": F.lit(0)}), allowMissingColumns=True)
    keyed = marked.select(F.col("conv_id").isNotNull().alias("known"), F.coalesce("conv_id", F.lit(0)).alias("conv_id"), "first", F.col("turn").isNotNull().alias("placed"), F.coalesce("turn", F.lit(0)).alias("turn"), "role", "text", "audit")
    ordered = keyed.repartition("conv_id", "known").sortWithinPartitions("known", "conv_id", "first", "placed", "turn", "role", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, audit, at, written, last = None, "", 0, 0, ""
        for batch in batches:
            out = []

            def write(role: str | None, text: str) -> None:
                nonlocal written, last
                turn_role = role or ("assistant" if last == "u" else "user")
                out.append((current, written, turn_role, text))
                written, last = written + 1, turn_role[:1] or last

            for known, conv_id, first, role, text, edits in zip(*[batch[c].tolist() for c in ("known", "conv_id", "first", "role", "text", "audit")]):
                if first == 0:
                    current, audit, at, written, last = conv_id if known else None, edits, 0, 0, ""
                else:
                    edit = audit[at]
                    at += 1
                    if edit != "D":
                        write(role if edit == "K" else None, text)
                while at < len(audit) and audit[at] == "I":
                    write(None, "")
                    at += 1
            yield pd.DataFrame(out, columns=["conv_id", "turn", "role", "text"]).astype({"conv_id": "Int64"})

    return ordered.mapInPandas(run, "conv_id long, turn long, role string, text string")
