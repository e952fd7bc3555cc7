"""Repair of conversations whose turns are broken, at the least cost.

A conversation should be an optional system message and then pairs of a user's
and an assistant's message. Rows are kept, given another role, deleted, or
inserted until that holds.

All rows of a conversation go to one task, sorted by turn, and are read as a
stream, so its length does not matter for memory. The first pass runs from the
last turn to the first. It carries the cost of the cheapest rest of the
conversation for each of four states, and leaves the best move from each state
as four letters on the row. Spark sorts the rows the other way round, on disk if
need be, and the second pass follows the moves from the first turn to the last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1
ROLES = {"u": "user", "a": "assistant"}
# What the conversation ends in so far: nothing, a system, a user's or an assistant's message.
STATES = " sua"
NEXT = {" ": "u", "s": "u", "u": "a", "a": "u"}
END = {" ": "", "s": "II", "u": "I", "a": ""}
MOVES = ("D", "K", "R", "IK", "IR", "IIK", "IIR")
LEGAL = ("su", "ua", "au")
REPAIRED = "place long, fault string, edit string, old_role string, role string, text string"
SUMMARY = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def after(state: str, move: str, letter: str) -> str | None:
    """The state after ``move`` on a row whose role begins with ``letter``; None if the move is not allowed."""
    if move == DELETE:
        return state
    for _ in move[:-1]:
        state = NEXT[state]
    if move[-1] == KEEP and letter != NEXT[state] and (state, letter) != (" ", "s"):
        return None
    return letter if move[-1] == KEEP else NEXT[state]


@cache
def step(rest: tuple[int, ...], letter: str, fault: str | None) -> tuple[tuple[int, ...], str]:
    """The cost of the rest from each state with one more row before it, and the best move from each state.

    Of equally cheap moves the first in ASCII order is taken; as no move begins with another one, this gives the
    first of all cheapest lists of edits. Costs are relative to the cheapest state, so few cases ever occur.
    """
    costs, moves = [], ""
    for state in STATES:
        best = min((COST[INSERT] * (len(m) - 1) + COST[m[-1]] + TRUNCATED * (fault == "truncated" and m != DELETE)
                    + rest[STATES.index(to)], m) for m in (MOVES[:1] if fault in ("blank", "duplicate") else MOVES)
                   if (to := after(state, m, letter)) is not None)
        costs.append(best[0])
        moves += str(MOVES.index(best[1]))
    return tuple(c - min(costs) for c in costs), moves


def with_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``moves`` to rows that come from the last turn of each conversation to the first."""
    end = tuple(COST[INSERT] * len(END[s]) for s in STATES)
    conv, rest = object(), end
    for batch in batches:
        moves = []
        for of, letter, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "letter", "fault"))):
            if of != conv:
                conv, rest = of, end
            rest, move = step(rest, letter, fault)
            moves.append(move)
        yield batch.append_column("moves", pa.array(moves, pa.string()))


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follows the moves of rows that come from the first turn of each conversation to the last."""
    conv, state, place = object(), " ", 0
    kinds = None
    for batch in batches:
        kinds = batch.schema
        rows, out = [], []  # a row of the batch, or None; conversation, place, edit and role

        def insert(n: int) -> None:
            nonlocal state, place
            for _ in range(n):
                state, place = NEXT[state], place + 1
                rows.append(None)
                out.append((conv, place, INSERT, ROLES[state]))

        for i, (of, letter, role, moves) in enumerate(zip(*(batch[c].to_pylist() for c in ("conv_id", "letter", "role", "moves")))):
            if of != conv:
                insert(len(END[state]))
                conv, state, place = of, " ", 0
            move = MOVES[int(moves[STATES.index(state)])]
            insert(len(move) - 1)
            state, place = after(state, move[-1], letter), place + 1
            rows.append(i)
            out.append((conv, place, move[-1], {KEEP: role, REROLE: ROLES.get(state), DELETE: None}[move[-1]]))
        yield edits(batch, rows, out)
    if kinds and END[state]:
        rows, out = [], []
        insert(len(END[state]))
        yield edits(batch, rows, out)


def edits(batch: pa.RecordBatch, rows: list, out: list) -> pa.RecordBatch:
    """The output rows of :func:`edited`; an inserted one has no turn and an empty text."""
    at = pa.array(rows, pa.int64())
    conv, place, edit, role = zip(*out) if out else ([],) * 4
    return pa.RecordBatch.from_arrays([
        pa.array(conv, batch["conv_id"].type), batch["turn"].take(at), pa.array(place, pa.int64()), batch["fault"].take(at),
        pa.array(edit, pa.string()), batch["role"].take(at), pa.array(role, pa.string()), batch["text"].take(at).fill_null("")],
        ["conv_id", "turn", "place", "fault", "edit", "old_role", "role", "text"])


def with_faults(rows: DataFrame) -> DataFrame:
    """Adds ``fault``: the first of blank, duplicate and truncated that is true of a row, or null; and ``copy``."""
    last = F.substring(F.rtrim(F.col("text"), F.lit(SPACES)), -1, 1)
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return rows.withColumn("copy", F.row_number().over(seen)).withColumn(
        "fault", F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated"))


def repair(conversations: DataFrame) -> DataFrame:
    """The rows of ``conversations (conv_id, turn, role, text)`` with the edits that repair each at the least cost.

    Returns ``conv_id, turn, place, fault, edit, old_role, role, text``, each conversation in one piece and in order.
    The repaired conversation is what is left without the rows whose ``edit`` is ``D``. A role is known by its first
    letter. Blank rows and rows with the role and text of an earlier one must go; keeping a row that does not end in
    ``.``, ``!`` or ``?`` costs 1. Of equally cheap repairs the first in the order of their edits' letters is taken.

    Null turns come first, and rows of one turn are ordered by role and text. Null roles and texts count as empty;
    rows without a conversation form one of their own. Other columns are dropped.
    """
    rows = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    faulty = with_faults(rows.repartition("conv_id")).withColumn("letter", F.substring("role", 1, 1))
    kinds = ", ".join(f"{c} {faulty.schema[c].dataType.simpleString()}" for c in faulty.columns)
    order = ("role", "text", "copy")
    back = faulty.sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), *[F.desc(c) for c in order])
    moved = back.mapInArrow(with_moves, f"{kinds}, moves string")
    forth = moved.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), *order)
    ids = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("conv_id", "turn"))
    return forth.mapInArrow(edited, f"{ids}, {REPAIRED}")


class Summary:
    """What :func:`summaries` knows of a conversation so far."""

    def __init__(self) -> None:
        self.first = self.last = None
        self.turns = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.before: str | None = None
        self.audit, self.text, self.kept = bytearray(), hashlib.sha256(), 0

    def add(self, turn: int | None, fault: str | None, edit: str, old_role: str | None, role: str | None, text: str) -> None:
        self.audit += edit.encode()
        self.cost += COST[edit] + TRUNCATED * (fault == "truncated" and edit != DELETE)
        if edit != INSERT:
            if self.before is not None:
                self.illegal += self.before + old_role[:1] not in LEGAL
            self.before = old_role[:1]
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
        if edit != DELETE:
            self.text.update(f"{chr(10) if self.kept else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.kept += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.text.hexdigest()


def summaries(repaired: DataFrame) -> DataFrame:
    """One row for each conversation, from the rows of :func:`repair` as they come.

    ``gaps`` counts the turns missing between the first and the last, ``illegal`` the neighbours whose roles do not
    follow one another; ``audit`` is the letters of all edits, and ``repaired_sha256`` the digest of the repaired
    conversation as lines ``role:text``.
    """
    fields = ("turn", "fault", "edit", "old_role", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, found, kind = None, None, None

        def rows(done: list) -> pa.RecordBatch:
            ids, values = [d[0] for d in done], list(zip(*[d[1] for d in done]))
            types = [pa.int64()] * 6 + [pa.string()] * 2
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), *[pa.array(v, t) for v, t in zip(values, types)]],
                                              ["conv_id", *[f.split()[0] for f in SUMMARY.split(", ")]])

        for batch in batches:
            kind, done = batch["conv_id"].type, []
            for of, *row in zip(batch["conv_id"].to_pylist(), *(batch[c].to_pylist() for c in fields)):
                if found is None or of != conv:
                    if found:
                        done.append((conv, found.row()))
                    conv, found = of, Summary()
                found.add(*row)
            if done:
                yield rows(done)
        if found:
            yield rows([(conv, found.row())])

    return repaired.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, {SUMMARY}")
