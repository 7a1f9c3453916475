"""The staged CSV load family against a plain character-by-character reader of the dialect."""

from __future__ import annotations

import pytest
from playcat.sources.tables import refresh_table
from tests.stage_parser import read_records


def _files(spark, folder):
    return spark.read.parquet(str(folder / "stage_files.parquet")).collect()


def _expected(files):
    good, bad, report = [], [], {}
    for f in files:
        recs = read_records(f.content or "")
        errors = [(no, reason) for no, (_, reason) in enumerate(recs, 1) if reason]
        for no, (values, reason) in enumerate(recs, 1):
            if reason:
                bad.append((f.file_path, no, reason))
            else:
                good.append(tuple(values))
        loaded = len(recs) - len(errors)
        status = "LOADED" if not errors else "LOAD_FAILED" if loaded == 0 else "PARTIALLY_LOADED"
        report[f.file_id] = (f.file_id, f.file_path, len(recs), loaded, len(errors), errors[0][1] if errors else None, status)
    return good, bad, report


def _snapshots(files):
    snaps: dict[str, list] = {}
    for f in files:
        snaps.setdefault(f.file_path.rsplit("/", 1)[0] if "/" in f.file_path else "", []).append(f)
    return sorted(snaps.items(), key=lambda kv: (max(f.written_at for f in kv[1]), kv[0]))


def _snapshot_rows(members):
    keyed = {}
    for f in sorted(members, key=lambda f: f.file_path):
        for no, (values, reason) in enumerate(read_records(f.content or ""), 1):
            if reason is None:
                keyed.setdefault((values[0], values[2]), (values[3], values[4]))
    return keyed


def test_failed_refresh_keeps_previous_rows(spark, tmp_path):
    schema = "Source string, Index_col string, ID string, Name string, URL string"
    first = spark.createDataFrame([("Album", "1", "a", "x", None)], schema)
    root = str(tmp_path / "final")
    refresh_table(first, "playcat", "keep_rows", root)
    # A snapshot whose write fails part-way: the cast raises inside the tasks.
    broken = spark.createDataFrame([("Album", "zz", "b", "y", None)], schema).selectExpr(
        "Source", "CAST(assert_true(Index_col = '1') AS STRING) AS Index_col", "ID", "Name", "URL"
    )
    with pytest.raises(Exception):
        refresh_table(broken, "playcat", "keep_rows", root)
    assert [tuple(r) for r in spark.table("playcat.keep_rows").collect()] == [("Album", "1", "a", "x", None)]
    refresh_table(first, "playcat", "keep_rows", root)
    assert spark.table("playcat.keep_rows").count() == 1
