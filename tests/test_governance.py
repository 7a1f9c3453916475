"""Message validation and structure discovery against reference SQL."""

from __future__ import annotations

import pyarrow as pa
import pytest

from playcat.functions import json as J
from playcat.plans import governance as gov
from tests.conftest import assert_same_rows, duck

CASES = [
    (gov.validate_messages, gov.VALIDATE_MESSAGES_SQL, ["topic_messages", "schema_fields"]),
    (gov.message_field_profile, gov.MESSAGE_FIELD_PROFILE_SQL, ["topic_messages", "schema_fields"]),
    (gov.infer_schema, gov.INFER_SCHEMA_SQL, ["playlist_docs"]),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=lambda x: getattr(x, "__name__", "arg"))
def test_governance_matches_sql(spark, data_root, sf, job, sql, tables):
    got = job(spark, str(data_root / sf))
    con = duck(data_root / sf, tables)
    assert_same_rows(got, con.sql(sql))


def test_validation_reasons_in_order(spark):
    registry = spark.createDataFrame(
        [("album", "album_id", "string", True), ("album", "total_tracks", "int", False),
         ("song", "song_id", "string", True), ("song", "song_added", "timestamp", False)],
        "entity_kind string, field_name string, field_type string, required boolean",
    )
    values = [
        None,
        b"\xff\xfe",
        b'{"album_id": "a"}}',
        b"[1, 2]",
        b'{"album_id": null, "name": "x"}',
        b'{"album_id": "a", "total_tracks": "12"}',
        b'{"song_id": "s", "song_added": "2025-02-30T10:00:00Z"}',
        b'{"song_id": "s", "song_added": "2025-02-03 10:00:00"}',
        b'{"song_id": "s", "song_added": "2025-02-03T10:00:00+02:00", "Song_Id": "t"}',
        b'{"album_id": 7}',
        b'{"album_id": "a", "total_tracks": 12, "song_added": null}',
    ]
    expected = [
        "null_value", "not_json", "not_json", "not_object", "no_kind", "bad_type",
        "bad_type", "bad_type", "unknown_field", "bad_type", None,
    ]
    messages = spark.createDataFrame(
        [("t", 0, i, v) for i, v in enumerate(values)], "topic string, partition int, offset bigint, value binary"
    )
    got = {r.offset: (r.valid, r.reason) for r in gov.validated(messages, registry).collect()}
    assert got == {i: (e is None, e) for i, e in enumerate(expected)}


def test_kinds_mask_round_trip(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(k,) for k in J.JSON_KINDS], "k string")
    mask = df.agg(F.bit_or(gov.kind_bit(F.col("k"))).alias("m"))
    assert mask.select(gov.kinds_of_mask(F.col("m"))).first()[0] == list(J.JSON_KINDS)


def test_document_paths_of_nested_arrays():
    found = gov.document_paths('{"a": [[1, 2.5], []], "b": {"c d": null}}')
    names = {p: [k for i, k in enumerate(J.JSON_KINDS) if m >> i & 1] for p, m in found.items()}
    assert names == {
        "$": ["object"],
        "$.a": ["array"],
        "$.a[]": ["array"],
        "$.a[][]": ["integer", "number"],
        "$.b": ["object"],
        "$.b.c d": ["null"],
    }
    assert gov.document_paths('{"a": 1} x') is None
    assert gov.document_paths("NaN") is None


def test_a_batch_of_payloads_gives_one_row_for_each_path():
    batch = pa.record_batch({"payload": ['{"a": 1}', '{"a": "x"}', None, "no json"]})
    (found,) = gov._paths_of_batches([batch])
    integer, string, obj = (1 << J.JSON_KINDS.index(k) for k in ("integer", "string", "object"))
    assert sorted(map(tuple, (r.values() for r in found.to_pylist()))) == [("$", obj, 2), ("$.a", integer | string, 2)]
