from __future__ import annotations

import pytest

from playcat.llm.suffixes import remove_shared_strings


def expected(rows, length):
    """Every string in turn, documents by id."""
    seen: set[bytes] = set()
    out = {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone, own = [False] * len(data), set()
        for i in range(len(data) - length + 1):
            own.add(data[i : i + length])
            if data[i : i + length] in seen:
                gone[i : i + length] = [True] * length
        seen |= own
        spans = sum(g and not before for before, g in zip([False, *gone], gone, strict=False))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("length", [50, 20, 8])
def test_same_bytes_stay_as_in_a_scan_of_every_string(spark, invented_docs, length):
    rows = [*invented_docs, (900, "ab" * 200), (901, "x" + "ab" * 300), (902, "é" * 120), (903, "zé" + "é" * 90), (904, "ab" * 25)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    found = remove_shared_strings(docs, length=length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected(rows, length)


def test_null_and_repeated_ids_and_an_empty_table(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(None, text, 1), (2, text, 2), (2, text, 3), (3, text, 4)], "doc_id int, text string, id int")
    found = remove_shared_strings(docs).collect()
    assert sorted((r.doc_id or -1, r.n_removed) for r in found) == [(-1, 0), (2, 0), (2, 0), (3, len(text))]
    assert remove_shared_strings(docs.limit(0)).count() == 0
