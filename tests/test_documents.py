"""Items, credits, link ids and repeated landings of the landed documents."""

from __future__ import annotations

import json

import pytest

from playcat.plans import documents as docs
from tests.conftest import assert_same_rows, duck

CASES = [
    (docs.playlist_items, docs.PLAYLIST_ITEMS_SQL, "playlist_docs"),
    (docs.artist_credits, docs.ARTIST_CREDITS_SQL, "playlist_docs"),
    (docs.playlist_link_ids, docs.PLAYLIST_LINK_IDS_SQL, "playlists"),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,table", CASES, ids=lambda x: getattr(x, "__name__", None) or "x")
def test_documents_match_sql(spark, data_root, sf, job, sql, table):
    got = job(spark, str(data_root / sf))
    con = duck(data_root / sf, [table])
    assert_same_rows(got, con.sql(sql))


def _canonical(text):
    try:
        return json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    except (ValueError, TypeError):
        return None


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_duplicate_documents_brute_force(spark, data_root, sf):
    rows = spark.read.parquet(str(data_root / sf / "playlist_docs.parquet")).collect()
    groups: dict[str, list] = {}
    for r in rows:
        if not r.file_path.rsplit("/", 1)[-1].endswith(".json"):
            continue
        key = _canonical(r.payload)
        if key is not None:
            groups.setdefault(key, []).append(r)
    expected = set()
    for members in groups.values():
        members.sort(key=lambda r: (r.landed_at, r.doc_id))
        for r in members[1:]:
            expected.add((r.doc_id, r.file_path, members[0].doc_id))
    got = {tuple(r) for r in docs.duplicate_documents(spark, str(data_root / sf)).collect()}
    assert got == expected


def test_duplicate_documents_ignore_key_order_and_spacing(spark):
    from datetime import datetime

    landed = [
        (1, "p/a.json", datetime(2025, 7, 1), 0, '{"a": 1, "b": [1, 2]}'),
        (2, "p/b.json", datetime(2025, 7, 2), 0, '{"b":[1,2],"a":1}'),
        (3, "p/c.json", datetime(2025, 6, 1), 0, '{"b":[2,1],"a":1}'),
        (4, "p/d.JSON", datetime(2025, 6, 1), 0, '{"a":1,"b":[1,2]}'),
        (5, "p/e.json", datetime(2025, 6, 3), 0, '{"a":1,"b":[1,2]'),
    ]
    frame = spark.createDataFrame(landed, "doc_id long, file_path string, landed_at timestamp, size_bytes long, payload string")
    got = [tuple(r) for r in docs.duplicate_documents_of(frame).collect()]
    assert got == [(2, "p/b.json", 1)]
