"""The catalog job against its reference SQL, plus the numbering on its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playcat.operators.numbering import number_within, number_within_window
from playcat.plans import catalog as cat
from tests.conftest import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_build_catalog_matches_sql(spark, data_root, sf):
    got = cat.build_catalog(spark, str(data_root / sf))
    con = duck(data_root / sf, ["topic_messages"])
    assert_same_rows(got, con.sql(cat.EARLIEST_CATALOG_SQL))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_latest_wins_matches_sql(spark, data_root, sf):
    got = cat.catalog_latest_wins(spark, str(data_root / sf))
    con = duck(data_root / sf, ["topic_messages"])
    assert_same_rows(got, con.sql(cat.LATEST_CATALOG_SQL))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_conformed_messages_match_sql(spark, data_root, sf):
    got = cat.conformed_messages(spark, str(data_root / sf))
    con = duck(data_root / sf, ["topic_messages"])
    assert_same_rows(got, con.sql(cat.CONFORMED_MESSAGES_SQL))


def _messages(spark, values):
    rows = [(None, None if v is None else v.encode(), "t", 0, i, i, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, t bigint, timestampType int")
    return df.withColumn("timestamp", F.timestamp_seconds("t")).drop("t")


def test_parsing_edge_cases(spark):
    values = [
        '{"album_id": " a1 ", "name": "X", "url": "u1", "song_id": "s1", "song_name": "S"}',
        '{"album_id": "a1", "name": "later", "url": "u2"}',
        '{"artist_id": 42, "artist_name": true, "external_url": {"k": 1}}',
        '[{"song_id": "in-array"}]',
        '{"song_id": "trunc',
        "not json",
        None,
        '{"SONG_ID": "upper", "song_id": "\\t s2\\u00a0", "song_name": null}',
        '{"album_id": "   ", "name": " "}',
    ]
    got = {(r.SOURCE, r.ID): (r.NAME, r.URL) for r in cat.catalog_from_messages(_messages(spark, values)).collect()}
    assert got == {
        ("Album", "a1"): ("X", "u1"),
        ("Song", "s1"): ("S", "u1"),
        ("Artist", "42"): ("true", None),
        ("Song", "\t s2 "): (None, None),
        ("Album", ""): ("", None),
    }


def test_two_pass_numbering_equals_window(spark):
    names = [None, "", "10", "9", "B", "a", "É", "same", "same", "same"]
    data = [(k, names[i % len(names)], f"id{i:05d}") for k in ("x", "y") for i in range(3000)]
    df = spark.createDataFrame(data, "g string, NAME string, ID string")
    fast = number_within(df, "g", ["NAME", "ID"], partitions=7)
    plain = number_within_window(df, "g", ["NAME", "ID"])
    assert rows_of(fast.collect()) == rows_of(plain.select(*fast.columns).collect())
    maxes = {r.g: r.m for r in fast.groupBy("g").agg(F.max("INDEX").alias("m")).collect()}
    assert maxes == {"x": 3000, "y": 3000}
