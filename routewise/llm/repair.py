"""Conversations brought back into order: an optional system turn, then user and assistant in turn.

Rows can be kept, given another role or deleted, and empty turns inserted, each
at a cost. The cheapest edits are found by Hirschberg's method: costs of the
four states that a conversation can be in are carried forward from its start
and backward from its end to the middle row; the state in which they meet most
cheaply splits the work in two. So only two cost vectors are held, however long
a conversation is.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
#: States: nothing said yet, after the system's, the user's and the assistant's turn.
BEGUN, SYSTEM, USER, ASSISTANT = range(4)
ENTERS = {"s": {BEGUN: SYSTEM}, "u": dict.fromkeys((BEGUN, SYSTEM, ASSISTANT), USER), "a": {USER: ASSISTANT}}
FAULTS = (None, "blank", "duplicate", "truncated")
#: The class of a row is its role's initial and fault; this one stands for the end of the conversation.
FINISH = 16
OUTPUT = "conv_id bigint, turn bigint, edit string, fault string, role string, new_role string, text string"


def answer(state: int) -> int:
    """The state after the turn that is due in ``state``."""
    return ASSISTANT if state == USER else USER


def _moves(kind: int) -> list[list[tuple[int, str] | None]]:
    """The cheapest edits (cost, initials) that take a row of this class from each state to each other one."""
    table: list[list[tuple[int, str] | None]] = [[None] * 4 for _ in range(4)]
    initial, fault = "sua "[kind & 3], FAULTS[kind >> 2 & 3]
    for start in range(4):
        state = start
        for inserted in range(4):
            spent = inserted * INSERT
            if kind == FINISH:
                ways = [(spent, "", BEGUN)] if state in (BEGUN, ASSISTANT) else []
            else:
                ways = [(spent + DELETE, "D", state)]
                if fault not in ("blank", "duplicate"):
                    extra = spent + (CUT_SHORT if fault else 0)
                    ways.append((extra + RELABEL, "R", answer(state)))
                    if state in ENTERS.get(initial, {}):
                        ways.append((extra, "K", ENTERS[initial][state]))
            for cost, edit, after in ways:
                way = (cost, "I" * inserted + edit)
                if table[start][after] is None or way < table[start][after]:
                    table[start][after] = way
            state = answer(state)
    return table


MOVES = [_moves(kind) for kind in range(FINISH + 1)]


def _forward(rows: bytes, start: int) -> dict[int, tuple[int, int]]:
    """For each state after the rows: its least cost, and the rank of its least edits of that cost among the states'."""
    reached = {start: (0, 0)}
    for kind in rows:
        best: dict[int, tuple[int, int, str]] = {}
        for state, (cost, rank) in reached.items():
            for after, way in enumerate(MOVES[kind][state]):
                if way and (after not in best or (cost + way[0], rank, way[1]) < best[after]):
                    best[after] = (cost + way[0], rank, way[1])
        order = sorted(best, key=lambda s: best[s][1:])
        reached = {s: (best[s][0], order.index(s)) for s in best}
    return reached


def _backward(rows: bytes, end: int) -> dict[int, int]:
    """The least cost from each state before the rows to ``end`` after them."""
    costs = {end: 0}
    for kind in reversed(rows):
        costs = {
            s: min(way[0] + costs[after] for after, way in enumerate(ways) if way and after in costs)
            for s, ways in enumerate(MOVES[kind]) if any(way and after in costs for after, way in enumerate(ways))
        }
    return costs


def _edits(rows: bytes, start: int, end: int) -> list[str]:
    """The edits of each row, from state ``start`` to ``end``: the cheapest, and of those the first in ASCII order.

    Every part of the edits ends with that of its last row, so none is the
    beginning of another one, and ranks of first halves order the whole.
    """
    if len(rows) == 1:
        return [MOVES[rows[0]][start][end][1]]
    middle = len(rows) // 2
    ahead, behind = _forward(rows[:middle], start), _backward(rows[middle:], end)
    meet = min((s for s in ahead if s in behind), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    return _edits(rows[:middle], start, meet) + _edits(rows[middle:], meet, end)


def cheapest_edits(rows: bytes) -> list[str]:
    """Initials of the edits before and at each row (keep, relabel, delete, insert), and last those after all rows."""
    return _edits(rows + bytes([FINISH]), BEGUN, BEGUN)


_known_edits = functools.lru_cache(1 << 14)(cheapest_edits)


class _Turns:
    """Rows of the output, sent on when they hold enough text."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.held = 0

    def add(self, *row) -> None:
        self.rows.append(row)
        self.held += 64 + len(row[-1])

    def taken(self, least: int = 1 << 22) -> Iterator[pa.RecordBatch]:
        if self.rows and self.held >= least:
            names = [c.split()[0] for c in OUTPUT.split(", ")]
            kinds = [pa.int64()] * 2 + [pa.string()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*self.rows), kinds)], names)
            self.rows, self.held = [], 0


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads each conversation twice: first only the class and hash of its rows, then the rows themselves."""
    out = _Turns()
    conv = edits = None
    kinds, hashes, place, state = bytearray(), [], 0, BEGUN

    def insert(times: int) -> None:
        nonlocal state
        for _ in range(times):
            state = answer(state)
            out.add(conv, None, "I", None, None, "assistant" if state == ASSISTANT else "user", "")

    def finish() -> None:
        if edits:
            insert(len(edits[-1]))

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "whole", "turn", "role", "text", "kind", "hash")]
        for conv_id, whole, turn, role, text, kind, hashed in zip(*columns):
            if not whole:
                if edits is not None or conv != conv_id:
                    finish()
                    conv, edits, kinds, hashes, place, state = conv_id, None, bytearray(), [], 0, BEGUN
                kinds.append(kind)
                hashes.append(hashed)
                continue
            if edits is None:
                again = np.ones(len(hashes), dtype=bool)
                again[np.unique(np.array(hashes, dtype=np.int64), return_index=True)[1]] = False
                for i in np.flatnonzero(again):
                    if kinds[i] >> 2 != 1:
                        kinds[i] = kinds[i] & 3 | 2 << 2
                edits = (_known_edits if len(kinds) < 100 else cheapest_edits)(bytes(kinds))
                hashes = []
            *inserts, edit = edits[place]
            insert(len(inserts))
            if edit == "R":
                state = answer(state)
            elif edit == "K":
                state = ENTERS[role[0]][state]
            new_role = {"D": None, "K": role}.get(edit, "assistant" if state == ASSISTANT else "user")
            out.add(conv_id, turn, edit, FAULTS[kinds[place] >> 2], role, new_role, text)
            place += 1
            yield from out.taken()
    finish()
    yield from out.taken(0)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with the edit that it needs, so that roles read (system), user, assistant, user, assistant, ...

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    go by number, null first, and those with the same number by a hash. Returns
    the columns OUTPUT: ``edit`` is K (kept), R (new role), D (deleted) or I
    (inserted, with empty text), ``fault`` the first of

    * blank: nothing but white space; deleted,
    * duplicate: role and text occurred earlier in the conversation; deleted,
    * truncated: the last character is none of ``.!?``.

    ``role`` is the role that the row came with, ``new_role`` the one it leaves
    with. Roles are told by their first letter; only s, u and a can be kept.
    Null roles and texts count as empty. Rows of one conversation lie next to
    each other in one partition, in order. A conversation that keeps no row is
    one whose rows are all deleted; rows without a conv_id share one.
    """
    turns = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text").fillna("", ["role", "text"])
    seen = F.rtrim("text", F.lit(SPACE))
    initial = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.substring("role", 1, 1)) - 1, F.lit(-1)), F.lit(3))
    initial = F.when(F.col("role") == "", 3).otherwise(initial)
    fault = F.when(seen == "", 1).when(~F.substring(seen, -1, 1).isin(".", "!", "?"), 3).otherwise(0)
    whole = turns.withColumns({"hash": F.xxhash64("role", "text"), "whole": F.lit(True), "kind": (initial + 4 * fault).cast("int")})
    short = whole.withColumns({"whole": F.lit(False), "role": F.lit(""), "text": F.lit("")})
    rows = short.unionByName(whole).repartition("conv_id").sortWithinPartitions("conv_id", "whole", F.col("turn").asc_nulls_first(), "hash")
    return rows.mapInArrow(_repair, OUTPUT)
