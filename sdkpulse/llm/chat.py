"""Repair the roles of chat turns at the least cost, and render them for training.

A legal chat is an optional ``system`` turn, then ``user`` and ``assistant``
turns in alternation, with an answer at the end.  Where a conversation breaks
this, its turns are merged with the one before, relabelled, or preceded by
empty turns.  Dynamic programming over the role of the last turn finds the
cheapest repair of the whole conversation.

A conversation may be longer than a task should hold.  Turns are sorted and
cut into parts of similar size.  What a stretch of turns does to the costs is
a small (min, +) matrix, so parts pass on one matrix for the conversation that
crosses their edge, and each part then repairs its own turns.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sdkpulse.llm.tables import keep

ROLES = ("system", "user", "assistant")
START = 3
#: What may follow each role, and the start.
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, RELABEL, NAME, INSERT = 1.0, 2.0, 1.0, 3.0
OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"

SCHEMA = "conv_id long, place long, role string, action string, inserted int, text string"
INF = float("inf")


def _between(before: int, role: int) -> list[int] | None:
    """The fewest empty turns that make ``role`` legal after ``before``; None if nothing does."""
    paths = [[before]]
    for path in paths:
        for following in NEXT[path[-1]]:
            if following == role:
                return path[1:]
            if following not in path[1:]:
                paths.append([*path, following])
    return None


INSERTED = {(a, b): _between(a, b) for a in range(4) for b in range(3)}


def _relabel(role: str | None, to: int) -> float:
    """The cost of giving a turn a role; turns whose role is unknown only need a name."""
    return 0.0 if role == ROLES[to] else RELABEL if role in ROLES else NAME


def _step(role: str | None) -> np.ndarray:
    """The least cost of placing a turn, by the role before it and its own."""
    out = np.full((4, 4), INF)
    for a in range(4):
        for b in range(3):
            new = INF if INSERTED[a, b] is None else INSERT * len(INSERTED[a, b])
            out[a, b] = min(new, MERGE if a == b else INF) + _relabel(role, b)
    return out


STEPS = {role: _step(role) for role in (*ROLES, None)}
#: The cost of ending after each role: a last question gets an empty answer.
ENDING = np.array([0.0 if a == 2 else INSERT * (1 + len(INSERTED[a, 2] or ())) for a in range(4)])


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, :, None] + b[None, :, :]).min(axis=1)


def _known(role: str | None) -> str | None:
    return role if role in ROLES else None


def repair(roles: list[str | None], before: np.ndarray, after: np.ndarray) -> tuple[int, list[int]]:
    """The role before the first turn, and the new role of each turn.

    ``before`` has the cost of arriving at each role before these turns,
    ``after`` that of going on to the end from each role.
    """
    costs = [before]
    for role in roles:
        costs.append((costs[-1][:, None] + STEPS[_known(role)]).min(axis=0))
    path = [int(np.argmin(costs[-1] + after))]
    for role, cost in zip(reversed(roles), reversed(costs[:-1])):
        path.append(int(np.argmin(cost + STEPS[_known(role)][:, path[-1]])))
    path.reverse()
    return path[0], path[1:]


def _render(role: str | None, text: str | None, before: int, new: int, last: bool) -> tuple[str, str, int, str]:
    """A turn's role, what was done to it, the empty turns put in, and its part of the rendered chat."""
    between = INSERTED[before, new]
    merged = before == new and (between is None or MERGE < INSERT * len(between))
    action = "merge" if merged else "keep" if role == ROLES[new] else "relabel"
    inserted = [] if merged else between
    opening = "\n" if merged else ("" if before == START else CLOSE) + "".join(OPEN.format(ROLES[r]) + CLOSE for r in inserted) + OPEN.format(ROLES[new])
    answers = [] if not last or new == 2 else [*(INSERTED[new, 2] or []), 2]
    closing = CLOSE + "".join(OPEN.format(ROLES[r]) + CLOSE for r in answers) if last else ""
    return ROLES[new], action, len(inserted) + len(answers), opening + (text or "") + closing


def _stretches(table: pa.Table):
    """The conversations of a part in order, each with its rows."""
    rows = zip(*(table.column(c).to_pylist() for c in ("conv_id", "place", "role", "text")))
    return [(conv_id, list(turns)) for conv_id, turns in groupby(rows, key=lambda r: r[0])]


def _edges(key: tuple, table: pa.Table) -> pa.Table:
    """What the first and the last conversation of a part do to the costs."""
    found = _stretches(table.sort_by("place"))
    out = []
    for conv_id, turns in found[:1] + found[1:][-1:]:
        matrix = STEPS[_known(turns[0][2])]
        for turn in turns[1:]:
            matrix = _product(matrix, STEPS[_known(turn[2])])
        out.append({"part": key[0].as_py(), "conv_id": conv_id, "matrix": matrix.ravel().tolist()})
    return pa.Table.from_pylist(out, pa.schema([("part", pa.int32()), ("conv_id", pa.int64()), ("matrix", pa.list_(pa.float64()))]))


def _only(role: int) -> np.ndarray:
    """Costs that allow one role."""
    return np.where(np.arange(4) == role, 0.0, INF)


def _carried(edges: list) -> dict[tuple, tuple[np.ndarray, np.ndarray, bool]]:
    """For each part and conversation at its edge: the roles before and at its end, as costs, and whether the conversation ends there."""
    out = {}
    edges = sorted(edges, key=lambda e: e["part"])
    for conv_id, run in groupby(edges, key=lambda e: e["conv_id"]):
        run = [(e["part"], np.array(e["matrix"]).reshape(4, 4)) for e in run]
        costs = [_only(START)]
        for _, matrix in run:
            costs.append((costs[-1][:, None] + matrix).min(axis=0))
        role = int(np.argmin(costs[-1] + ENDING))
        for i in range(len(run) - 1, -1, -1):
            part, matrix = run[i]
            before = int(np.argmin(costs[i] + matrix[:, role]))
            out[part, conv_id] = _only(before), _only(role), i == len(run) - 1
            role = before
    return out


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row for each turn (``SCHEMA``): its repaired role and its piece of the rendered chat.

    The pieces of a conversation in the order of ``place`` make up its text.
    Turns go by ``turn``.  A turn that is stored twice, number included, counts
    once.  Turns that share a number go by role and text; those without one
    come first, in the order in which they are stored, and none is dropped.
    Roles are compared in lower case without blanks around them; null
    and unknown ones are named by their place.  Null texts are empty turns.
    """
    stored = F.when(F.col("turn").cast("long").isNull(), F.monotonically_increasing_id()).alias("stored")
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), stored, F.lower(F.trim("role")).alias("role"), F.col("text").cast("string")
    ).distinct()
    order = ["conv_id", "turn", "stored", "role", "text"]
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    turns = keep(turns.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}).drop("turn", "stored"), "sorted-turns")

    edges = turns.groupBy("part").applyInArrow(_edges, "part int, conv_id long, matrix array<double>")
    carried = _carried(edges.collect())  # two small matrices for each part

    def rendered(key: tuple, table: pa.Table) -> pa.Table:
        out = []
        for conv_id, turns in _stretches(table.sort_by("place")):
            before, after, ends = carried.get((key[0].as_py(), conv_id), (_only(START), ENDING, True))
            last, path = repair([t[2] for t in turns], before, after)
            for i, ((_, place, role, text), new) in enumerate(zip(turns, path)):
                out.append((conv_id, place, *_render(role, text, last, new, ends and i == len(turns) - 1)))
                last = new
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.string()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=[f.split()[0] for f in SCHEMA.split(", ")])

    return turns.groupBy("part").applyInArrow(rendered, SCHEMA)
