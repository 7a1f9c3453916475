"""The single-file catalog export: file layout, order and an exact round trip."""

from __future__ import annotations

import os

import pytest

from playcat.plans import catalog as cat
from playcat.schemas import CATALOG_SCHEMA
from playcat.sources.csv import read_single_csv, write_single_csv
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_export_matches_sql(spark, data_root, sf):
    got = cat.export_catalog_csv(spark, str(data_root / sf))
    con = duck(data_root / sf, ["topic_messages"])
    assert_same_rows(got, con.sql(cat.EXPORT_CATALOG_SQL))


def test_export_is_one_file_with_one_header(spark, data_root, tmp_path):
    out = str(tmp_path / "export")
    first = cat.export_catalog(spark, str(data_root / "sf0.001" / "topic_messages.parquet"), out).count()
    again = cat.export_catalog(spark, str(data_root / "sf0.001" / "topic_messages.parquet"), out)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8", newline="") as f:
        text = f.read()
    assert text.startswith("SOURCE,INDEX,ID,NAME,URL\n")
    assert text.count("SOURCE,INDEX,ID,NAME,URL") == 1
    assert again.count() == first


def test_round_trip_keeps_nulls_spaces_and_breaks(spark, tmp_path):
    rows = [
        ("Album", 1, None, "", " padded "),
        ("Album", 2, 'say "hi"', "two\nlines", "tab\there, comma"),
        ("Artist", 1, "\r", "é 😀 ß", ""),
        ("Song", 1, "\r\n", " ", '"'),
        ("Song", 2, "\\N", "NULL", None),
    ]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    out = str(tmp_path / "trip")
    write_single_csv(df.repartition(3), out, ["SOURCE", "INDEX"])
    back = read_single_csv(spark, out, CATALOG_SCHEMA).collect()
    assert [tuple(r)[1:] for r in back] == rows
    assert [r.line_no for r in back] == [1, 2, 3, 4, 5]
