"""Packing of token pieces into as few training sequences as possible.

The plan needs only how many pieces there are of each length, a table as long as
a sequence whatever the number of documents. Planning follows the linear
grouping scheme. Large pieces are put in groups of equal number by length and
rounded up to the longest of their group. With so few sizes, the best mix of
ways to fill a sequence is a small linear programme, solved by generating
columns. Real pieces then take the places of the rounded ones, and the small
pieces fill what is left by best fit, longest first. What counts as large is
tried at a few values, and the plan with the fewest sequences is taken.

Spark numbers the pieces of each length, and each finds its place in the plan by
length and number.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcat.operators.numbering import number_within

GROUPS = 24
#: Shares of a sequence above which a piece counts as large, in the order they are tried.
LARGE = (1 / 3, 1 / 2, 1 / 12)


def _fills(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Ways to fill a sequence with rounded sizes and how often to use each; whole numbers, rounded down."""
    ways = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        price = np.linalg.solve(ways.T, np.ones(len(sizes)))
        best = np.zeros(capacity + 1)  # worth of the best fill of each length
        took = np.full(capacity + 1, -1)
        for used in range(int(sizes.min()), capacity + 1):
            fits = np.flatnonzero(sizes <= used)
            worth = best[used - sizes[fits]] + price[fits]
            k = int(worth.argmax())
            if worth[k] > best[used - 1] + 1e-12:
                best[used], took[used] = worth[k], fits[k]
            else:
                best[used] = best[used - 1]
        if best[capacity] <= 1 + 1e-7:
            break
        way, used = np.zeros(len(sizes)), capacity
        while used > 0:
            if took[used] < 0:
                used -= 1
            else:
                way[took[used]] += 1
                used -= int(sizes[took[used]])
        share, amount = np.linalg.solve(ways, way), np.linalg.solve(ways, demand)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(share > 1e-9, np.maximum(amount, 0) / share, np.inf)
        ways[:, int(ratio.argmin())] = way
    times = np.floor(np.linalg.solve(ways, demand) + 1e-6).astype(int)
    return [(ways[:, i].astype(int), int(n)) for i, n in enumerate(times) if n > 0]


class _Plan:
    """Sequences in runs of equal fill, and which pieces of each length go where."""

    def __init__(self, capacity: int, counts: dict[int, int]) -> None:
        self.capacity, self.left = capacity, dict(counts)
        self.given = dict.fromkeys(counts, 0)
        self.sequences = 0
        self.places: list[tuple[int, int, int, int, int]] = []  # length, first number, sequence, offset, pieces in each
        self.open: list[tuple[int, int, int]] = []  # room, first sequence, sequences; sorted

    def put(self, length: int, sequence: int, offset: int, each: int, sequences: int) -> None:
        self.places.append((length, self.given[length], sequence, offset, each))
        self.given[length] += each * sequences
        self.left[length] -= each * sequences

    def fill(self, way: list[list[int]], times: int) -> None:
        """Fill ``times`` new sequences; each entry of ``way`` lists the lengths its place may take, longest first."""
        runs = [(self.sequences, times, 0)]
        self.sequences += times
        for lengths in way:
            after = []
            for first, n, used in runs:
                while n:
                    length = next((x for x in lengths if self.left[x]), None)
                    if length is None:
                        after.append((first, n, used))
                        break
                    some = min(n, self.left[length])
                    self.put(length, first, used, 1, some)
                    after.append((first, some, used + length))
                    first, n = first + some, n - some
            runs = after
        for first, n, used in runs:
            insort(self.open, (self.capacity - used, first, n))

    def best_fit(self, length: int) -> None:
        """Put all that is left of a length where it leaves the least room, then into new sequences."""
        while left := self.left[length]:
            at = bisect_left(self.open, (length, -1, 0))
            if at == len(self.open):
                each = self.capacity // length
                n = max(1, left // each)
                room, first = self.capacity, self.sequences
                self.sequences += n
            else:
                room, first, n = self.open.pop(at)
            each = min(room // length, left)
            some = min(n, left // each)
            self.put(length, first, self.capacity - room, each, some)
            if room > each * length:
                insort(self.open, (room - each * length, first, some))
            if n > some:
                insort(self.open, (room, first + some, n - some))


def plan_sequences(counts: dict[int, int], capacity: int) -> _Plan:
    """Where the pieces of every length go, from their counts by length; lengths are 1 to ``capacity``."""
    least = -(-sum(length * n for length, n in counts.items()) // capacity)
    best = None
    for share in LARGE:
        plan = _grouped_plan(counts, capacity, share)
        best = plan if best is None or plan.sequences < best.sequences else best
        if best.sequences == least:
            break
    return best


def _grouped_plan(counts: dict[int, int], capacity: int, share: float) -> _Plan:
    plan = _Plan(capacity, counts)
    large = sorted((x for x in counts if x > capacity * share), reverse=True)
    total = sum(counts[x] for x in large)
    groups: list[list[int]] = []
    seen, edge = 0, 0.0
    for length in large:
        if seen >= edge:
            groups.append([])
            edge += total / GROUPS
            edge = max(edge, seen + 1)
        groups[-1].append(length)
        seen += counts[length]
    if groups:
        sizes = np.array([g[0] for g in groups])
        demand = np.array([sum(counts[x] for x in g) for g in groups], dtype=float)
        for way, times in _fills(sizes, demand, capacity):
            plan.fill([groups[g] for g in range(len(groups)) for _ in range(way[g])], times)
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    return plan


def pack(pieces: DataFrame, order: list[str], capacity: int = 4096, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (long): a place for every piece, without gaps or overlaps in a sequence.

    ``length_col`` holds 1 to ``capacity``; a null, smaller or larger length is
    an error. ``order`` names columns that tell pieces of one length apart, so
    that a rerun gives the same places; pieces alike in all of them may swap.
    Columns of the new names are replaced. An empty table gives an empty one.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    counted = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}  # at most capacity rows, or it fails below
    if bad := [x for x in counted if x is None or not 1 <= x <= capacity]:
        raise ValueError(f"lengths outside 1 to {capacity}: {bad[:5]}")
    places = np.array(sorted(plan_sequences(counted, capacity).places), dtype=np.int64).reshape(-1, 5)
    key = places[:, 0] << np.int64(45) | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy() - 1
            _, first, sequence, offset, each = places[np.searchsorted(key, length << np.int64(45) | number, "right") - 1].T
            where = {"sequence_id": sequence + (number - first) // each, "offset": offset + (number - first) % each * length}
            yield pa.record_batch({"row": batch.column("row")} | where)

    rows = pieces.select(
        F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept))).alias("row"),
        F.col(length_col).cast("bigint").alias("length"),
        *(F.col(c).alias(f"o{i}") for i, c in enumerate(order)),
    )
    numbered = number_within(rows, "length", [f"o{i}" for i in range(len(order))], "number").select("row", "length", "number")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, sequence_id bigint, offset bigint"
    return numbered.mapInArrow(place, schema).select(
        *(F.col(f"row.c{i}").alias(c) for i, c in enumerate(kept)), "sequence_id", "offset"
    )
