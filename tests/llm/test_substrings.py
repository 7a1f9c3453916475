from __future__ import annotations

import re

import pytest

from playcat.llm.substrings import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    """Every window in turn, in order of document and place."""
    seen: set[tuple] = set()
    out = {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text or "")
        keep = [True] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                keep[i : i + window] = [False] * window
            seen.add(run)
        out[doc_id] = (len(words), keep.count(False), " ".join(w for w, k in zip(words, keep, strict=True) if k))
    return out


@pytest.mark.parametrize("window,first", [(20, 10), (20, 5), (7, 3), (3, 3)])
def test_same_words_stay_as_in_a_scan_of_every_window(spark, invented_docs, window, first):
    docs = spark.createDataFrame(invented_docs, "doc_id bigint, text string").repartition(5)
    found = remove_repeated_passages(docs, window=window, first_length=first).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected(invented_docs, window)


def test_odd_rows_and_clashing_columns(spark):
    long = " ".join(f"x{i}" for i in range(30))
    rows = [(None, long, 1, None), (3, long, 2, "a"), (3, long, None, "b"), (4, long, 4, "c"), (5, None, 5, "d")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, id int, hash string")
    found = remove_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "id", "hash", "n_words", "n_removed"]
    assert sorted((r.hash or "", r.id, r.n_words, r.n_removed) for r in found.collect() if r.id) == [
        ("", 1, 30, 0),
        ("a", 2, 30, 0),
        ("c", 4, 30, 30),
        ("d", 5, 0, 0),
    ]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_kept_white_space(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(1, f" first\t{passage}\n\n end  "), (2, f"  own\n {passage} \n more\tof it\n"), (3, f"x  y\n{passage}")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in remove_repeated_passages(docs, keep_space=True).collect()}
    assert found == {1: rows[0][1], 2: "  own\n more\tof it\n", 3: "x  y"}
