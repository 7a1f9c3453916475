"""The final table's history and the health of the flow, against plain readers and hand-worked cases."""

from __future__ import annotations
from datetime import datetime, timedelta

import pytest

from playcat.plans import catalog, health, history
from playcat.session import utc_session

HEADER = "SOURCE,INDEX,ID,NAME,URL\n"


def _versions(snapshots):
    """Versions of [(folder, time, {key: value})], followed one snapshot after another."""
    current, found = {}, []
    for folder, time, rows in snapshots:
        for key in [k for k, v in current.items() if rows.get(k) != v[1]]:
            found.append((*current.pop(key)[0], time))
        for key, value in rows.items():
            if key not in current:
                current[key] = ((*key, folder, *value, time), value)
    return found + [(*first, None) for first, _ in current.values()]


def test_history_of_staged_files(spark, tmp_path):
    """Made-up snapshots: an entity leaves and returns, another is renamed and back; an empty snapshot ends all."""
    utc_session(spark)
    contents = [
        {"a": "x", "b": "one"}, {"b": "two"}, {"a": "x", "b": "one"}, {"a": "x", "b": "one"}, {}, {"a": "x"},
    ]
    start = datetime(2025, 7, 1)
    for hour, rows in enumerate(contents):
        micros = round((start + timedelta(hours=hour) - datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        run = tmp_path / f"at={micros}" / f"run={hour}"
        run.mkdir(parents=True)
        (run / "part-0.csv").write_text(HEADER + "".join(f'Song,1,{i},"{name}",\n' for i, name in rows.items()))
        (run / "_SUCCESS").touch()
    got = history.versions(history.read_stage_zone(spark, str(tmp_path))).collect()
    spans = sorted((r.ID, r.Name, r.snapshot, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in got)
    assert spans == [
        ("a", "x", "run=0", 0, 1), ("a", "x", "run=2", 2, 4), ("a", "x", "run=5", 5, None),
        ("b", "one", "run=0", 0, 1), ("b", "one", "run=2", 2, 4), ("b", "two", "run=1", 1, 2),
    ]


def test_an_entity_missing_at_each_place(spark):
    """Made-up songs: each is absent from one place."""
    def doc(*ids):
        return '{"items": [' + ", ".join(f'{{"track": {{"id": "{i}"}}}}' for i in ids) + "]}"

    documents = spark.createDataFrame([(1, "a.json", doc("no_topic ", "no_table", "no_topic"))], "doc_id long, file_path string, payload string")
    messages = spark.createDataFrame([(b'{"song_id": " no_table"}',), (b'{"song_id": "no_documents"}',), (b"junk",)], "value binary")
    final = spark.createDataFrame([("Song", "no_topic"), ("Song", "no_documents"), (None, "x"), ("Song", None)], "Source string, ID string")
    got = {r.ID: tuple(r)[2:] for r in health.presence(documents, messages, final).where("SOURCE = 'Song'").collect()}
    assert got == {"no_topic": (True, False, True), "no_table": (True, True, False), "no_documents": (False, True, True)}
