"""Repaired conversations against a search through every way to edit them."""

from __future__ import annotations

import hashlib
import random
import re

from playcat.llm.conversations import COST, CUT_OFF_COST, Row, cheapest_edits, conversation_reports, repair_conversations

PATTERN = re.compile(r"(s?(ua)+)?\Z")
SPACE = " \t\n\v\f\r"


def _judge(rows):
    """Faults of rows of (turn, role, text), by the rules as they are stated."""
    seen, found = set(), []
    for _, role, text in rows:
        shown = text.strip(SPACE)
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def _every_way(rows):
    """Cheapest cost, edits and repaired turns, by extending every sequence of edits within a bounded cost."""
    faults = _judge(rows)
    ways = {("", ""): (0, ())}  # (edits, initials) -> cost, turns

    def with_inserts(ways):
        for _ in range(2):
            more = {
                (e + "I", i + r[0]): (c + COST["I"], turns + ((r, ""),))
                for (e, i), (c, turns) in ways.items()
                for r in ("user", "assistant")
            }
            ways = ways | more
        return ways

    for (_, role, text), fault in zip(rows, faults, strict=True):
        after = {}
        for (e, i), (c, turns) in with_inserts(ways).items():
            after[e + "D", i] = (c + COST["D"], turns)
            if fault in ("blank", "duplicate"):
                continue
            extra = CUT_OFF_COST if fault == "truncated" else 0
            if role:
                after[e + "K", i + role[0]] = (c + extra, turns + ((role, text),))
            for r in ("user", "assistant"):
                after[e + "R", i + r[0]] = (c + COST["R"] + extra, turns + ((r, text),))
        # Deleting every row is always possible, so a way may cost no more than that.
        ways = {k: v for k, v in after.items() if v[0] <= COST["D"] * len(rows) and re.match(r"s?(ua)*u?\Z", k[1])}
    cost, edits, turns = min((c, e, t) for (e, i), (c, t) in with_inserts(ways).items() if PATTERN.match(i))
    return cost, edits, turns


def _conversations():
    """Made-up turns, some damaged on purpose."""
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?  ", "cut off", "", " \n", "Well.", "Go on.", "and", "A.", "B.", "C."]
    for conv in range(150):
        rows = []
        turn = rng.choice([0, 1, 5])
        for _ in range(rng.randint(1, 6)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            rows.append((turn, role, rng.choice(texts)))
            turn += rng.choice([0, 1, 1, 1, 2, 4])
        yield conv, sorted(rows)


def test_every_report_equals_a_search_of_all_edits(spark):
    given = dict(_conversations())
    frame = spark.createDataFrame([(c, *r, "x") for c, rows in given.items() for r in rows], "conv_id long, turn long, role string, text string, edit string")
    got = {r.conv_id: r for r in conversation_reports(repair_conversations(frame.repartition(5))).collect()}
    assert got.keys() == given.keys()
    for conv, rows in given.items():
        cost, edits, turns = _every_way(rows)
        faults = _judge(rows)
        numbers = sorted({t for t, _, _ in rows})
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:], strict=False)]
        assert tuple(got[conv])[1:] == (
            numbers[-1] - numbers[0] + 1 - len(numbers),
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs),
            cost,
            edits,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest(),
        ), rows


def test_edits_leave_as_soon_as_they_are_certain():
    taken = 0

    def rows():
        nonlocal taken
        for i in range(1000):
            taken += 1
            yield Row(i, "assistant" if i % 2 else "user", f"{i}.", None, 0, False)

    lag = [taken - int(edit[1]) for edit in cheapest_edits(rows())]
    assert len(lag) == 1000
    assert max(lag) < 10


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, 3, "assistant", "Ho."), (None, 0, "user", "x" * 100_000 + "."), (2, 0, "system", "S.")]
    schema = "conv_id long, turn long, role string, text string"
    edits = repair_conversations(spark.createDataFrame(rows, schema))
    got = {r.conv_id: r for r in conversation_reports(edits).collect()}
    assert (got[1].audit, got[1].blank, got[1].gaps, got[1].cost) == ("DKK", 1, 0, 2)
    assert (got[None].audit, got[2].audit) == ("D", "D")
    assert conversation_reports(repair_conversations(spark.createDataFrame([], schema))).count() == 0
