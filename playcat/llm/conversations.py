"""Repair of conversations with lost, repeated, cut-off or mislabelled turns, at the least cost.

A repaired conversation has an optional system turn first, then user and
assistant turns in pairs; or it is empty. The rows can be kept, given another
role or deleted, and empty turns can be inserted, each at a price. The cheapest
edits are found by a Viterbi search with one survivor for each state of that
pattern. Survivors form a tree of steps that point back. A step that no survivor
builds on any more is dropped, and as soon as all survivors share their first
undecided step, its edits are final and leave the search. So a task holds only
the rows whose edits are still open, not a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What edits cost: keep, change the role, delete, insert an empty turn. A cut-off row that stays costs more.
COST = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_OFF_COST = 5
#: At most this much more lets any survivor go on as any other does: delete a system turn, insert two turns.
CATCH_UP_COST = COST["D"] + 2 * COST["I"]

#: Role initials that may follow each state; a state is the last initial, or empty at the start.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_FINAL = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}
#: Rows that leave a task in one Arrow batch, and their text in characters.
_OUT_ROWS, _OUT_CHARS = 2000, 4_000_000

EDIT_COLUMNS = (
    "edit string, turn bigint, role string, text string, fault string, missing_turns bigint, out_of_order boolean, cost bigint"
)
REPORT_COLUMNS = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
)


class Row(NamedTuple):
    """One turn as it came."""

    turn: int | None
    role: str
    text: str
    fault: str | None
    missing_turns: int
    out_of_order: bool


class _Step:
    """What a survivor did at one row; ``later`` are the steps that build on it, which keep it alive."""

    __slots__ = ("before", "edits", "later", "order", "roles", "row")

    def __init__(self, before: _Step | None, edits: str, roles: str, row: Row | None, order: int) -> None:
        self.before, self.edits, self.roles, self.row, self.order = before, edits, roles, row, order
        self.later: list[_Step] = []
        if before:
            before.later.append(self)


def _in_sequence(rows: Iterable[tuple[int | None, str, str, str | None]]) -> Iterator[Row]:
    """Rows of one conversation with what each shows beside the one before it."""
    last_turn = last_role = None
    for turn, role, text, fault in rows:
        missing = 0 if last_turn is None else max(0, turn - last_turn - 1)
        yield Row(turn, role, text, fault, missing, last_role is not None and last_role[:1] + role[:1] not in ("su", "ua", "au"))
        last_turn, last_role = turn, role


def _inserts(state: str) -> Iterator[tuple[str, str]]:
    """Initials of turns to insert after ``state``, and the state they lead to; a third one never pays."""
    yield "", state
    first = "a" if state == "u" else "u"
    yield first, first
    if first == "u":
        yield "ua", "a"


def _moves(initial: str, fault: str | None) -> list[tuple[str, str, int, str, str]]:
    """The best way from each state to each other over one row: (from, to, cost, edits, initials of what they leave)."""
    best: dict[tuple[str, str], tuple[int, str, str]] = {}
    cut_off = CUT_OFF_COST if fault == "truncated" else 0
    for state in _NEXT:
        for inserted, at in _inserts(state):
            ways = [(at, COST["D"], "D", "")]
            if fault not in ("blank", "duplicate"):
                if initial and initial in _NEXT[at]:
                    ways.append((initial, COST["K"] + cut_off, "K", initial))
                other = "a" if at == "u" else "u"
                ways.append((other, COST["R"] + cut_off, "R", other))
            for to, cost, edit, left in ways:
                way = (cost + COST["I"] * len(inserted), "I" * len(inserted) + edit, inserted + left)
                best[state, to] = min(best.get((state, to), way), way)
    return [(state, to, *way) for (state, to), way in best.items()]


_MOVES = {(i, f): _moves(i, f) for i in ("s", "u", "a", "") for f in (None, "blank", "duplicate", "truncated")}


def _edits_of(step: _Step) -> Iterator[tuple]:
    """The edits of one step as values of EDIT_COLUMNS."""
    initials = iter(step.roles)
    for edit in step.edits:
        if edit == "I":
            yield "I", None, _ROLES[next(initials)], "", None, 0, False, COST["I"]
            continue
        row = step.row
        extra = CUT_OFF_COST if edit != "D" and row.fault == "truncated" else 0
        role = _ROLES[next(initials)] if edit == "R" else row.role
        if edit == "K":
            next(initials)
        yield edit, row.turn, role, row.text, row.fault, row.missing_turns, row.out_of_order, COST[edit] + extra


def cheapest_edits(rows: Iterable[Row]) -> Iterator[tuple]:
    """The cheapest edits of one conversation's rows, in order; of equally cheap ones, those that read least in ASCII.

    Of two ways into one state the cheaper survives, and of equally cheap ones the
    one whose whole undecided edits come first. Every survivor has an edit for each
    row, and only inserted turns lie between them, so two survivors' edits differ
    before either ends, and their order never changes as both go on. It is kept
    as a number with each survivor: no survivor is read back to compare it.
    """
    root = _Step(None, "", "", None, 0)
    survivors, costs = {"": root}, {"": 0}
    for row in rows:
        initial = row.role[:1]
        found: dict[str, tuple] = {}
        for state, to, cost, edits, roles in _MOVES[initial if initial in ("s", "u", "a") else "", row.fault]:
            before = survivors.get(state)
            if before is not None:
                way = (costs[state] + cost, before.order, edits, roles, state)
                if to not in found or way < found[to]:
                    found[to] = way
        least = min(way[0] for way in found.values())
        hopeful = ((to, way) for to, way in found.items() if way[0] <= least + CATCH_UP_COST)
        in_order = sorted(hopeful, key=lambda item: item[1][1:3])
        old, survivors, costs = survivors, {}, {}
        for order, (to, (cost, _, edits, roles, state)) in enumerate(in_order):
            survivors[to] = _Step(old[state], edits, roles, row, order)
            costs[to] = cost - least
        for step in old.values():
            while not step.later and step.before:
                step.before.later.remove(step)
                step = step.before
        while len(root.later) == 1:  # the next edits are the same whichever survivor wins
            root = root.later[0]
            root.before = None
            yield from _edits_of(root)
    endings = [
        (costs[state] + COST["I"] * len(inserted), step.order, inserted, state)
        for state, step in survivors.items()
        for inserted, to in _inserts(state)
        if to in _FINAL
    ]
    _, _, inserted, state = min(endings)
    undecided, step = [], survivors[state]
    while step is not root:
        undecided.append(step)
        step = step.before
    for step in reversed(undecided):
        yield from _edits_of(step)
    yield from _edits_of(_Step(None, "I" * len(inserted), inserted, None, 0))


def _by_conversation(
    work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``work`` to the rows of one conversation after another; the first column tells them apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        out: list[tuple] = []
        chars = 0

        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

        for conversation, own in groupby(rows, key=lambda row: row[0]):
            for values in work(row[1:] for row in own):
                out.append((conversation, *values))
                chars += sum(len(v) for v in values if isinstance(v, str))
                if len(out) >= _OUT_ROWS or chars > _OUT_CHARS:
                    yield batch()
                    out, chars = [], 0
        if out:
            yield batch()

    return run


def _map(rows: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = StructType([rows.schema[0], *StructType.fromDDL(columns)])
    return rows.mapInArrow(_by_conversation(work, to_arrow_schema(schema)), schema)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The edits that repair every conversation, one row each, with the turn that each leaves.

    ``turns`` has the id, ``turn`` (integer), ``role`` and ``text``. The result has
    the id; ``edit``: K keeps a row, R gives it the role user or assistant, D deletes
    it, I inserts an empty turn; ``turn``, ``role`` and ``text`` as the edit leaves
    them; the row's ``fault``: ``blank``, ``duplicate`` (role and text came earlier),
    ``truncated`` (does not end in ``.``, ``!`` or ``?``) or null; ``missing_turns``
    before it; ``out_of_order``: its role must not follow the one before; ``cost``.

    The edits of a conversation lie together and in order in one partition, so a
    narrow step such as ``conversation_reports`` can read them as a stream. Rows are
    taken by turn, nulls first, and equal turns by role and text. A null role or text
    is an empty one, and a row with an empty role cannot be kept as it is. Rows with a null id form one conversation. Other columns are
    left out. An empty table gives an empty one.

    A conversation is edited by one task as a stream that Spark sorts on disk.
    Where each role could still move by one place to the end, as with thousands of
    user turns in a row, its rows stay undecided and in memory until then.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select(F.col(id_col).alias("id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.repartition("id")
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    judged = rows.withColumn("fault", fault).sortWithinPartitions("id", "turn", "role", "text").withColumnRenamed("id", id_col)
    return _map(judged, lambda own: cheapest_edits(_in_sequence(own)), EDIT_COLUMNS)


def _report(edits: Iterator[tuple[Any, ...]]) -> Iterator[tuple]:
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    gaps = illegal = total = turns = 0
    audit: list[str] = []
    digest = hashlib.sha256()
    for edit, _, role, text, fault, missing, out_of_order, cost in edits:
        audit.append(edit)
        gaps, illegal, total = gaps + missing, illegal + out_of_order, total + cost
        if fault:
            counts[fault] += 1
        if edit != "D":
            digest.update(f"{chr(10) if turns else ''}{role}:{text}".encode())
            turns += 1
    yield gaps, *counts.values(), illegal, total, "".join(audit), digest.hexdigest()


def conversation_reports(edits: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair_conversations`` edited, read in its order without another shuffle.

    ``gaps`` counts the turns missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` the faults, ``illegal`` the rows out of order;
    ``cost`` and ``audit`` sum and join the edits; ``repaired_sha256`` is the digest
    of the repaired turns, written ``role:text`` and joined by line breaks.
    """
    return _map(edits, _report, REPORT_COLUMNS)
