"""Repairing chat conversations, so that they train a model on whole, alternating turns.

A repaired conversation is an optional system turn, then pairs of a user's and an assistant's
turn.  Of all ways to get there, the cheapest is found by iterative-deepening A*: a
depth-first search tries the edits in the order of their letters, under a cost bound that
rises until a path is accepted.  States that failed are remembered with the budget they had.

Edits: D deletes a turn (4), I inserts an empty user or assistant turn (3), K keeps a turn (0)
and R gives it the role that is due, user or assistant (3).  Blank and repeated turns must be
deleted; a truncated turn that stays costs 3 more.

A user's turn and the assistant's answer, both without fault, are always kept: every other
way costs more or comes later in ASCII order.  So the search ends and starts anew behind each
such pair, and a conversation streams through its task in short stretches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Positions in a repaired conversation: its start, behind a system turn, behind a user's, behind an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_FAULTS = ("blank", "duplicate", "truncated")
_GONE = ("blank", "duplicate")
_COSTS = ("gaps", *_FAULTS, "illegal", "cost")


def _least_cost(initial: str, fault: str | None) -> int:
    """What a turn costs at least, wherever it stands."""
    if fault in _GONE:
        return 4
    return min(4, 3 * (fault == "truncated") + 3 * (initial not in _KEEPS))


def cheapest_edits(turns: list[tuple[str, str | None]], start: int = START, ends: tuple[int, ...] = (START, ASSISTANT)) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of ``turns`` (initial of the role, fault); of equal costs, the ASCII-least."""
    ahead = [*accumulate((_least_cost(*t) for t in reversed(turns)), initial=0)][::-1]
    failed: dict[tuple[int, int], int] = {}  # the largest budget with which a state failed

    def edits(at: int, position: int, left: int) -> Iterator[tuple[str, int, int, int]]:
        """Letter, next turn, next position and remaining budget."""
        initial, fault = turns[at] if at < len(turns) else ("", "blank")
        if at < len(turns):
            yield "D", at + 1, position, left - 4
        yield "I", at, _DUE[position], left - 3
        if fault not in _GONE:
            left -= 3 * (fault == "truncated")
            if position in _KEEPS.get(initial, ()):
                yield "K", at + 1, _KEEPS[initial][position], left
            yield "R", at + 1, _DUE[position], left - 3

    bound = ahead[0]
    while True:
        path, letters = [((0, start), bound, edits(0, start, bound))], []
        while path:
            (at, position), left, choices = path[-1]
            if at == len(turns) and position in ends:
                return bound, "".join(letters)
            for letter, *state, budget in choices:
                key = (state[0], state[1])
                if budget >= ahead[key[0]] and budget > failed.get(key, -1):
                    path.append((key, budget, edits(*key, budget)))
                    letters.append(letter)
                    break
            else:
                failed[at, position] = max(left, failed.get((at, position), -1))
                path.pop()
                if letters:
                    letters.pop()
        bound += 1


class _Conversation:
    """One conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.figures = dict.fromkeys(_COSTS, 0)
        self.position, self.audit, self.digest, self.written = START, [], hashlib.sha256(), False
        self.pending: list[tuple[str, str, str | None]] = []
        self.turn = self.initial = None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None:
            self.figures["gaps"] += 0 if self.turn is None else max(0, turn - self.turn - 1)
            self.turn = turn
        if fault:
            self.figures[fault] += 1
        self.figures["illegal"] += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        self.pending.append((role, text, fault))
        if [(r[:1], f) for r, _, f in self.pending[-2:]] == [("u", None), ("a", None)]:
            self._settle((ASSISTANT,))

    def _settle(self, ends: tuple[int, ...]) -> None:
        cost, letters = cheapest_edits([(r[:1], f) for r, _, f in self.pending], self.position, ends)
        self.figures["cost"] += cost
        self.audit.append(letters)
        turns = iter(self.pending)
        for letter in letters:
            role, text, _ = ("", "", None) if letter == "I" else next(turns)
            if letter == "D":
                continue
            self.position = _KEEPS[role[0]][self.position] if letter == "K" else _DUE[self.position]
            role = role if letter == "K" else _ROLES[self.position]
            self.digest.update(("\n" * self.written + f"{role}:{text}").encode("utf-8", "replace"))
            self.written = True
        self.pending = []

    def finish(self) -> dict:
        self._settle((START, ASSISTANT))
        return {**self.figures, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): its faults and its repair.

    ``gaps`` counts missing turn numbers.  Each turn counts for its first fault only: ``blank``
    (no text), ``duplicate`` (role and text came earlier), ``truncated`` (no . ! or ? at the
    end).  ``illegal`` counts neighbours whose roles don't follow each other.  ``cost`` and
    ``audit`` are those of the cheapest edits, ``repaired_sha256`` is the digest of the
    repaired turns, one ``role:text`` a line.  A role counts by its first letter; a null role is
    an unknown one, a null text a blank one.  Turns are taken by number, null ones first, equal
    numbers by role and text.
    """
    key_type = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, current, done, kind = None, None, [], None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or conv_id != last:
                    if current is not None:
                        done.append({"conv_id": last, **current.finish()})
                    last, current = conv_id, _Conversation()
                current.add(*turn)
            yield _table(done, kind)
            done = []
        if current is not None:
            yield _table([{"conv_id": last, **current.finish()}], kind)

    def _table(rows: list[dict], kind: pa.DataType) -> pa.RecordBatch:
        fields = [("conv_id", kind), *((c, pa.int64()) for c in _COSTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
        return pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    plain = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    end = r"[.!?][ \x09-\x0D]*\z"
    fault = F.when(F.col("text").rlike(r"\A[ \x09-\x0D]*\z"), "blank").when(seen, "duplicate").when(~F.col("text").rlike(end), "truncated")
    ordered = plain.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    figures = ", ".join(f"{c} long" for c in _COSTS)
    return ordered.mapInArrow(run, f"conv_id {key_type}, {figures}, audit string, repaired_sha256 string")
