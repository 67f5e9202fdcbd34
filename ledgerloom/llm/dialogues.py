"""Repairing the structure of conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system message and then
pairs of a user's and an assistant's message.  Each message can be kept, given
another role or deleted, and empty messages can be inserted.  The states of an
edit in progress form a lattice: messages read so far, and what may come next.
A search from its start and one from its end (Dijkstra's, with a heap each)
meet in between.  They go on until no path of the least cost is left unseen;
of these, the one whose edits come first in the alphabet is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What may follow: the next state by the role's initial.  Nothing yet, after system, after user, after assistant.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
PRECEDES = [[(before, initial) for before, after in enumerate(FOLLOWS) for initial, to in after.items() if to == state]
            for state in range(len(FOLLOWS))]
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
# Costs of the edits; a message kept although its text is cut off costs more.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

WHITE_SPACE = " \t\n\v\f\r"


class Message(NamedTuple):
    """What the search needs to know of a message."""
    initial: str
    gone: bool  # must be deleted
    cut_off: bool


def edits_from(messages: list[Message], i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """(edit, cost, messages read, state) of every step from a place in the lattice."""
    for initial, after in FOLLOWS[state].items():
        if initial in ROLES:
            yield "I", INSERT, i, after
        if i < len(messages) and not messages[i].gone:
            extra = CUT_OFF * messages[i].cut_off
            if messages[i].initial == initial:
                yield "K", extra, i + 1, after
            elif initial in ROLES:
                yield "R", REROLE + extra, i + 1, after
    if i < len(messages):
        yield "D", DELETE, i + 1, state


def edits_to(messages: list[Message], i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """The same steps backwards: (edit, cost, messages read, state) before it."""
    for before, initial in PRECEDES[state]:
        if initial in ROLES:
            yield "I", INSERT, i, before
        if i and not messages[i - 1].gone:
            extra = CUT_OFF * messages[i - 1].cut_off
            if messages[i - 1].initial == initial:
                yield "K", extra, i - 1, before
            elif initial in ROLES:
                yield "R", REROLE + extra, i - 1, before
    if i:
        yield "D", DELETE, i - 1, state


def cheapest_edits(messages: list[Message], start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and edits of the best path from state ``start`` to one of ``ends``; None if there is none.

    Both searches settle places by cost, then by progress: free steps only lead
    onwards, so a settled place has its final, least string of edits.
    """
    n = len(messages)
    best = ({(0, start): (0, "")}, {(n, s): (0, "") for s in ends})
    heaps = ([(0, 0, start)], [(0, 0, s) for s in ends])
    settled: tuple[set, set] = (set(), set())
    found: tuple[int, str] | None = None
    while heaps[0] and heaps[1]:
        if found and heaps[0][0][0] + heaps[1][0][0] > found[0]:
            break
        side = 0 if heaps[0][0] <= heaps[1][0] else 1
        cost, progress, state = heappop(heaps[side])
        place = (progress if side == 0 else n - progress, state)
        if place in settled[side]:
            continue
        settled[side].add(place)
        edits = best[side][place][1]
        if place in settled[1 - side]:
            far, other = best[1 - side][place]
            whole = (cost + far, edits + other if side == 0 else other + edits)
            found = min(found or whole, whole)
        for edit, step, i, after in (edits_to if side else edits_from)(messages, *place):
            reached = (cost + step, edit + edits if side else edits + edit)
            if (i, after) in settled[1 - side]:
                far, other = best[1 - side][i, after]
                whole = (reached[0] + far, other + reached[1] if side else reached[1] + other)
                found = min(found or whole, whole)
            if (i, after) not in settled[side] and reached < best[side].get((i, after), (reached[0] + 1,)):
                best[side][i, after] = reached
                heappush(heaps[side], (reached[0], n - i if side else i, after))
    return found


class Repair:
    """The best repairs of a conversation read so far, one for each state it can be in.

    Texts are needed only for the digest of the result, so they are dropped
    after each stretch of messages; a digest in progress can be copied.
    """

    def __init__(self):
        self.open = {0: (0, "", None)}
        self.shared: list[str] = []  # edits that all of them begin with

    def read(self, rows: list[tuple[str, str]], messages: list[Message], last: bool) -> None:
        """Go on by a stretch of ``(role, text)`` rows; after the ``last`` one the conversation is complete."""
        reached = {}
        for start, (cost, edits, digest) in self.open.items():
            for ends in [COMPLETE] if last else [(s,) for s in range(len(FOLLOWS))]:
                found = cheapest_edits(messages, start, ends)
                if found:
                    whole = (cost + found[0], edits + found[1])
                    if ends not in reached or whole < reached[ends][0]:
                        reached[ends] = whole, start, found[1], digest
        self.open = {ends[0]: (*whole, self.digest(rows, start, new, digest))
                     for ends, (whole, start, new, digest) in reached.items()}
        self.shared.append(commonprefix([edits for _, edits, _ in self.open.values()]))
        self.open = {state: (cost, edits[len(self.shared[-1]):], digest)
                     for state, (cost, edits, digest) in self.open.items()}

    @staticmethod
    def digest(rows: list[tuple[str, str]], state: int, edits: str, digest):
        """The digest of the repaired messages, joined by line ends."""
        digest, left = digest and digest.copy(), iter(rows)
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(left)
            if edit == "D":
                continue
            initial = role[:1] if edit == "K" else next(r for r in FOLLOWS[state] if r in ROLES)
            state = FOLLOWS[state][initial]
            line = f"{role if edit == 'K' else ROLES[initial]}:{text}".encode("utf-8", "replace")
            if digest is None:
                digest = hashlib.sha256(line)
            else:
                digest.update(b"\n" + line)
        return digest


RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def repair_dialogues(rows: DataFrame, stretch: int = 500) -> DataFrame:
    """Faults and the cheapest repair of every conversation of ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Rows go by turn, nulls first; rows of one turn by role and text.  A null
    role or text counts as one space; an empty role can't be kept.  Columns: ``gaps`` (turn numbers missing),
    ``blank``, ``duplicate`` and ``truncated`` (each row's first fault),
    ``illegal`` (neighbours whose roles may not follow each other), ``cost``,
    ``audit`` (Keep, Rerole, Delete, Insert by their initials) and
    ``repaired_sha256`` of the repaired ``role:text`` lines.  An empty table
    gives no rows; other columns are ignored.

    A digest needs a conversation's texts in order, so one task streams them
    from a sort that can spill.  It holds ``stretch`` messages at a time.
    """
    space = F.lit(" ")
    said = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                       F.coalesce(F.col("role").cast("string"), space).alias("role"),
                       F.coalesce(F.col("text").cast("string"), space).alias("text"))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text"]
    # Equal texts side by side, then in order again; neither needs another exchange.
    repeats = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    sorted_rows = (said.repartition("conv_id").withColumn("again", F.row_number().over(repeats) > 1)
                   .sortWithinPartitions(*order, "again"))
    return sorted_rows.mapInArrow(lambda batches: repaired(batches, stretch), RESULT)


def repaired(batches: Iterator[pa.RecordBatch], stretch: int) -> Iterator[pa.RecordBatch]:
    types = {"audit": pa.string(), "repaired_sha256": pa.string()}
    names = [c.split(" ")[0] for c in RESULT.split(", ")]
    done, current = [], None

    def batch() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, types.get(n, pa.int64())) for c, n in zip(columns, names, strict=True)], names)

    for rows in batches:
        for conv_id, turn, role, text, again in zip(*(c.to_pylist() for c in rows.columns), strict=True):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.result())
                current = Dialogue(conv_id, stretch)
            current.add(turn, role, text, again)
        if len(done) >= 1000:
            yield batch()
            done = []
    if current:
        done.append(current.result())
        yield batch()


class Dialogue:
    """One conversation's counts and repair, message by message."""

    def __init__(self, conv_id: int | None, stretch: int):
        self.conv_id, self.stretch, self.repair = conv_id, stretch, Repair()
        self.rows: list[tuple[str, str]] = []
        self.messages: list[Message] = []
        self.first = self.turn = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before = None

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        if len(self.rows) == self.stretch:
            self.repair.read(self.rows, self.messages, last=False)
            self.rows, self.messages = [], []
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        visible = text.strip(WHITE_SPACE)
        blank = not visible
        gone = blank or again
        cut_off = not gone and visible[-1] not in ".!?"
        self.blank += blank
        self.duplicate += gone and not blank
        self.truncated += cut_off
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        self.rows.append((role, text))
        self.messages.append(Message(initial, gone, cut_off))

    def result(self) -> tuple:
        self.repair.read(self.rows, self.messages, last=True)
        (cost, _, digest), = self.repair.open.values()
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.turns
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost,
                "".join(self.repair.shared), (digest or hashlib.sha256()).hexdigest())
