"""Inputs that are rare in the tables; all values are made up for these tests."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from playcat.functions import json as J
from playcat.functions.datetime import parse_instant
from playcat.operators.conform import message_object
from playcat.plans.normalize import run_normalize
from playcat.session import utc_session

HEADER = "SOURCE,INDEX,ID,NAME,URL\n"


def test_json_kinds_repeated_keys_and_broken_text(spark):
    utc_session(spark)
    values = [b'{"a": 12}', b'{"a": 12.0}', b'{"a": 1, "a": 2}', b'{"a": "\xff"}', b'{"a": 123456789012345678901}']
    rows = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(values)], "i int, value binary")
    found = rows.select("i", J.kind(J.member(message_object(F.col("value")), "a")).alias("kind")).orderBy("i").collect()
    assert [r.kind for r in found] == ["integer", "number", "integer", None, "integer"]


def test_a_time_with_a_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2025-01-01T00:00:00Z",), ("2025-01-01T00:00:00Z\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_instant(F.col("t"))).collect()] == [False, True]


def test_no_documents_give_empty_tables(spark, tmp_path):
    schema = "doc_id bigint, file_path string, landed_at timestamp, size_bytes bigint, payload string"
    assert run_normalize(spark.createDataFrame([], schema), str(tmp_path), "none").count() == 0
    for name in ("albums", "artists", "songs"):
        table = spark.read.parquet(str(tmp_path / name))
        assert table.count() == 0
        assert len(table.columns) > 3
