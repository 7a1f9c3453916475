"""The whole hourly flow against reference SQL, and its rerun."""

from __future__ import annotations

import pytest

from playcat.operators import normalize
from playcat.operators.normalize import select_documents
from playcat.plans import refresh
from playcat.plans.normalize import read_landed
from tests.conftest import  rows_of


def test_rerun_gives_the_same_table(spark, data_root, tmp_path):
    docs = read_landed(spark, str(data_root / "sf0.001" / "playlist_docs.parquet"))
    root = str(tmp_path / "hourly")
    first = rows_of(refresh.run_hourly(docs, root, "r1", "final_rerun").collect())
    second = rows_of(refresh.run_hourly(docs, root, "r1", "final_rerun").collect())
    assert first == second


def test_documents_are_normalized_once(spark, data_root, tmp_path, monkeypatch):
    calls = []
    whole = normalize.document_entities
    monkeypatch.setattr(normalize, "document_entities", lambda documents: calls.append(1) or whole(documents))
    documents = read_landed(spark, f"{data_root}/sf0.001/playlist_docs.parquet")
    refresh.run_hourly(documents, str(tmp_path), "once", "normalized_once")
    assert len(calls) == 1
