"""Conversations repaired to a legal order of speakers at the least cost.

A legal conversation is empty, or an optional system turn followed by pairs of user and
assistant turns. Turns may be kept (0), given the user's or assistant's role (1), deleted
(2) or inserted with empty text (5); a truncated turn that stays costs 5 more. Blank and
repeated turns must go.

The cheapest edits are found by divide and conquer. Four numbers, one for each speaker who
may have come last, hold the cost of everything before a turn; four others, taken from the
end backwards, that of everything after it. They meet mid-conversation, the cheapest
crossing is chosen, and both halves are solved alone, so that no table of all turns and
speakers is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.textscan import short_batches

WHITE_SPACE = " \t\n\v\f\r"
ENDS = ".!?"
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: Who spoke last. A conversation may end before it began, or after the assistant.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWS = {"su", "ua", "au"}
#: Speakers' initial and whether the turn is truncated, as one small number; 0 must go.
MUST_GO, OTHER, CUT = 0, 4, 8
NEVER = 1 << 30
REPAIRED_TYPE = "array<struct<role:string,text:string>>"


def code_of(role: str | None, text: str | None, seen: set) -> tuple[int, str | None]:
    """A turn's code and its first fault: blank, duplicate, truncated or none."""
    solid = (text or "").rstrip(WHITE_SPACE)
    if not solid:
        return MUST_GO, "blank"
    if (role, text) in seen:
        return MUST_GO, "duplicate"
    seen.add((role, text))
    code = INITIALS.get((role or "")[:1], OTHER)
    return (code, None) if solid[-1] in ENDS else (code + CUT, "truncated")


@lru_cache(maxsize=None)
def moves(code: int) -> tuple[tuple[tuple[int, str], ...], ...]:
    """Cheapest edits of one turn from each last speaker to each: (cost, edits).

    Turns may be inserted before it. Of equally cheap edits the first in ASCII order stand.
    """
    table = [[(NEVER, "")] * 4 for _ in STATES]
    for start in STATES:
        last = start
        for inserted in range(3):
            options = [(DELETE, "D", last)]
            if code != MUST_GO:
                extra, speaker = (TRUNCATED if code > CUT else 0), code % CUT
                options.append((RELABEL + extra, "R", NEXT[last]))
                if speaker == NEXT[last] or (speaker == SYSTEM and last == NOBODY):
                    options.append((extra, "K", speaker))
            for cost, edit, end in options:
                table[start][end] = min(table[start][end], (cost + INSERT * inserted, "I" * inserted + edit))
            last = NEXT[last]
    return tuple(map(tuple, table))


#: Cheapest edits after the last turn, by who spoke last.
CLOSING = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))
Vector = tuple[tuple[int, int], ...]  # (cost above the cheapest, place of the edits so far in ASCII order)


def _from_start(state: int) -> Vector:
    return tuple((0, 0) if s == state else (NEVER, 4) for s in STATES)


@lru_cache(maxsize=1 << 16)
def forward(vector: Vector, code: int) -> tuple[int, Vector]:
    """Costs after one more turn, as a common part and what each speaker has above it.

    Edits that lead to different speakers are never the start of one another, so their
    order is settled by the order of the edits before, then by the last ones.
    """
    step = moves(code)
    found = [min((vector[s][0] + step[s][t][0], vector[s][1], step[s][t][1]) for s in STATES) for t in STATES]
    least = min(found)[0]
    places = sorted({(place, edits) for cost, place, edits in found if cost < NEVER})
    return least, tuple((c - least, places.index((p, e))) if c < NEVER else (NEVER, 4) for c, p, e in found)


@lru_cache(maxsize=1 << 16)
def backward(costs: tuple[int, ...], code: int) -> tuple[int, ...]:
    """Costs to the end, one turn earlier, above the cheapest of them."""
    step = moves(code)
    found = [min(min(step[s][t][0] + costs[t], NEVER) for t in STATES) for s in STATES]
    least = min(found)
    return tuple(c - least if c < NEVER else NEVER for c in found)


def _between(codes: bytes, start: int, end: int) -> str:
    """The first in ASCII order of the cheapest edits that lead from one speaker to another."""
    done: list[str] = []
    open_parts = [(0, len(codes), start, end)]
    while open_parts:
        low, high, start, end = open_parts.pop()
        if high - low == 1:
            done.append(moves(codes[low])[start][end][1])
            continue
        middle = (low + high) // 2
        before = _from_start(start)
        for code in codes[low:middle]:
            before = forward(before, code)[1]
        after = tuple(0 if s == end else NEVER for s in STATES)
        for code in reversed(codes[middle:high]):
            after = backward(after, code)
        crossing = min(STATES, key=lambda s: (before[s][0] + after[s], before[s][1]))
        open_parts += [(middle, high, crossing, end), (low, middle, start, crossing)]
    return "".join(done)


@lru_cache(maxsize=1 << 14)
def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and edits (initials of Keep, Rerole, Delete, Insert) that make the turns legal."""
    if not codes:
        return 0, ""
    total, vector = 0, _from_start(NOBODY)
    for code in codes:
        least, vector = forward(vector, code)
        total += least
    end = min(STATES, key=lambda s: (vector[s][0] + CLOSING[s][0], vector[s][1]))
    return total + vector[end][0] + CLOSING[end][0], _between(codes, NOBODY, end) + CLOSING[end][1]


def repaired(turns: list[tuple[str | None, str | None]], edits: str) -> list[dict]:
    """The turns that the edits leave, as role and text."""
    out, last, rest = [], NOBODY, iter(turns)
    for edit in edits:
        role, text = next(rest) if edit != "I" else (None, "")
        if edit == "D":
            continue
        last = INITIALS[role[:1]] if edit == "K" else NEXT[last]
        out.append({"role": role if edit == "K" else ROLES[last], "text": text})
    return out


class Conversation:
    """Turns of one conversation as they come in order; texts that must go are not held."""

    def __init__(self, name):
        self.name, self.codes, self.turns, self.seen = name, bytearray(), [], set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.before = 0, None
        self.first = self.last = None
        self.different = 0

    def add(self, turn: int | None, role: str | None, text: str | None) -> int:
        code, fault = code_of(role, text, self.seen)
        if fault:
            self.faults[fault] += 1
        self.codes.append(code)
        self.turns.append((role, text) if code else (None, None))
        initial = (role or "")[:1]
        self.illegal += self.before is not None and self.before + initial not in FOLLOWS
        self.before = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.different = turn, self.different + 1
        return len(text or "") if code else 0

    def row(self) -> tuple:
        cost, edits = cheapest_edits(bytes(self.codes))
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.different
        return self.name, gaps, *self.faults.values(), self.illegal, cost, edits, repaired(self.turns, edits)


def repair_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    conversations: DataFrame | None = None,
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    Columns: ``id``; ``gaps`` in the turn numbers; turns whose first fault is to be
    ``blank``, ``duplicate`` (role and text stand earlier) or ``truncated`` (no sign of an
    ending); ``illegal`` neighbours; ``cost``, ``audit`` (one letter per edit) and
    ``repaired``, the role and text of each turn left. Of equally cheap edits the first in
    ASCII order are taken.

    Turns are taken by number, those without one first, equal ones by role and text. A null
    text is blank, a null role is no speaker's, and turns without an id form one
    conversation. ``conversations`` may name, in its column ``id_column``, conversations
    that have lost all their turns; they get zeros and no turns. Other columns are not read.

    A task reads one conversation after another in sorted order and holds the texts of one,
    without those that must go.
    """
    short_batches(turns.sparkSession)
    rows = turns.select(
        F.col(id_column).alias("id"),
        F.col(turn_column).cast("long").alias("turn"),
        F.col(role_column).cast("string").alias("role"),
        F.col(text_column).cast("string").alias("text"),
    )
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {counts}, audit string, repaired {REPAIRED_TYPE}"
    spoken = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Conversation | None = None
        done: list[tuple] = []
        size, id_type = 0, pa.int64()

        def batch() -> pa.RecordBatch:
            columns = list(zip(*done))
            types = [id_type, *[pa.int64()] * 6, pa.string(), spoken]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for piece in batches:
            id_type = piece.schema.field("id").type
            for name, *turn in zip(*(piece.column(c).to_pylist() for c in ("id", "turn", "role", "text"))):
                if held is None or name != held.name:
                    if held is not None:
                        done.append(held.row())
                    held = Conversation(name)
                size += held.add(*turn)
            if size > 1 << 22 and done:
                yield batch()
                done, size = [], 0
        if held is not None:
            done.append(held.row())
            yield batch()

    names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    found = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").mapInArrow(repair, schema)
    if conversations is None:
        return found
    every = conversations.select(F.col(id_column).alias("_id")).distinct()
    zeros = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in names[1:7]]
    return every.join(found, F.col("_id").eqNullSafe(F.col("id")), "left").select(
        F.col("_id").alias("id"), *zeros, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired", F.array().cast(REPAIRED_TYPE)).alias("repaired")
    )
