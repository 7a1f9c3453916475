"""Published entity messages against the normalized rows of the reference SQL."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from playcat.plans import normalize as norm
from playcat.plans import publish as pub
from tests.conftest import duck


def _expected(con):
    out = {}
    for doc_id, label, album_id, name, release, tracks, url in con.sql(
        f"SELECT doc_id, row_label, album_id, name, release_date, total_tracks, url FROM ({norm.NORMALIZED_ALBUMS_SQL})"
    ).fetchall():
        out[(doc_id, "album", label)] = {
            "album_id": album_id, "name": name, "url": url, "total_tracks": tracks,
            "release_date": release.isoformat() if release else None,
        }
    for doc_id, label, artist_id, artist_name, external_url in con.sql(
        f"SELECT doc_id, row_label, artist_id, artist_name, external_url FROM ({norm.NORMALIZED_ARTISTS_SQL})"
    ).fetchall():
        out[(doc_id, "artist", label)] = {"artist_id": artist_id, "artist_name": artist_name, "external_url": external_url}
    for doc_id, label, song_id, song_name, duration, url, popularity, added in con.sql(
        f"SELECT doc_id, row_label, song_id, song_name, duration_ms, url, popularity, song_added FROM ({norm.NORMALIZED_SONGS_SQL})"
    ).fetchall():
        out[(doc_id, "song", label)] = {
            "song_id": song_id, "song_name": song_name, "url": url, "popularity": popularity, "duration_ms": duration,
            "song_added": added.replace(tzinfo=None).strftime("%Y-%m-%dT%H:%M:%S.%fZ") if added else None,
        }
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_messages_match_normalized_rows(spark, data_root, sf):
    got = pub.publish_entity_messages(spark, str(data_root / sf)).collect()
    expected = _expected(duck(data_root / sf, ["playlist_docs"]))
    assert len(got) == len(expected)
    assert {(r.doc_id, r.entity, r.row_label): json.loads(r.value) for r in got} == expected


def test_stored_topic_offsets_continue(spark, data_root, tmp_path):
    docs = norm.read_landed(spark, str(data_root / "sf0.001" / "playlist_docs.parquet"))
    messages = pub.entity_messages(docs)
    path = str(tmp_path / "topic")
    pub.append_to_stored_topic(messages, path)
    pub.append_to_stored_topic(messages, path)
    stored = spark.read.parquet(path)
    n = messages.count()
    assert stored.count() == 2 * n
    per_part = stored.groupBy("partition").agg(
        F.count(F.lit(1)).alias("c"), F.min("offset").alias("lo"), F.max("offset").alias("hi"),
        F.countDistinct("offset").alias("d"),
    ).collect()
    for r in per_part:
        assert r.lo == 0 and r.hi == r.c - 1 and r.d == r.c
    keyed = stored.where(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("partition").alias("p"))
    assert keyed.where("p > 1").count() == 0
