"""Numbers keep their digits, and repeated keys count alike whatever ran before."""

from __future__ import annotations

import pytest

from playcat.operators.conform import conform_messages
from playcat.plans import documents, governance
from playcat.session import utc_session

LONG = "12345678901234567890123456789012345678901234"


@pytest.mark.parametrize(
    "value,expected",
    [
        ('{"song_id": 1.50}', "1.50"),
        ('{"song_name": "a \\"song_id\\": 7, {", "song_id":1e3 , "url": null}', "1e3"),
        (f'{{"song_id": {LONG}}}', LONG),
        ('{"song_id": 1, "song_id":  -2.0}', "-2.0"),
        ('{"song_id": true}', "true"),
        ('{"song_id": " 1.50 "}', "1.50"),
        ('{"other": {"song_id": 3.10}, "song_id": 25}', "25"),
        ('{"song_id": [1.50]}', None),
    ],
)
def test_number_text_stays_as_written(spark, value, expected):
    utc_session(spark)
    rows = conform_messages(spark.createDataFrame([(value.encode(),)], "value binary"), keep=[]).collect()
    assert [r.ID for r in rows] == ([expected] if expected else [])


def test_repeated_keys_in_a_fresh_session(spark, tmp_path):
    """The setting that lets VARIANT take repeated keys is the job's own, not left over from another."""
    message = (b"k", b'{"song_id": "a", "song_id": "b"}', "t", 0, 0)
    spark.createDataFrame([message], "key binary, value binary, topic string, partition int, offset long").selectExpr(
        "*", "timestamp'2025-07-01' AS timestamp", "0 AS timestampType"
    ).write.parquet(str(tmp_path / "topic_messages.parquet"))
    fields = "entity_kind string, field_name string, field_type string, required boolean, since_version int"
    spark.createDataFrame([("song", "song_id", "string", True, 1)], fields).write.parquet(str(tmp_path / "schema_fields.parquet"))
    landed = [(i, f"{i}.json", '{"a": 1, "a": 2}') for i in (1, 2)]
    spark.createDataFrame(landed, "doc_id long, file_path string, payload string").selectExpr("*", "timestamp'2025-07-01' AS landed_at").write.parquet(
        str(tmp_path / "playlist_docs.parquet")
    )
    fresh = spark.newSession()
    assert [r.messages for r in governance.message_field_profile(fresh, str(tmp_path)).collect()] == [1]
    assert documents.duplicate_documents(spark.newSession(), str(tmp_path)).count() == 1
