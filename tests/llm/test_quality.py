"""Measures against a plain count over each text, and thresholds that follow language and source."""

from __future__ import annotations

import random
import re
from collections import Counter

from playcat.llm import quality


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_plain_count(spark, invented_docs):
    more = ["a b c a b c a b", "x x x x", "one line\n \none line\r\none line\n", "é😀 ## | é😀 ## |", "a\x0bb\x0cc a b c", "é😀 q é😀 q é😀"]
    docs = invented_docs + [(1000 + i, t) for i, t in enumerate(more)]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, n_words int, other string")
    got = {r.doc_id: r for r in quality.measure_texts(frame).collect()}
    assert len(got) == len(docs)
    for i, text in docs:
        assert tuple(got[i][m] for m in quality.MEASURES) == _measures(text), text
    assert got[0].other == "x"


def test_thresholds_follow_language_and_source(spark):
    rng = random.Random(1)

    def text(length, symbols=0.0):
        return " ".join("".join(rng.choices("abcdefghij", k=max(1, round(rng.gauss(length, 1))))) + "#" * (rng.random() < symbols) for _ in range(200))

    # Long words and many symbols are usual in one source each, and stand out elsewhere.
    rows = [("en", "news", text(5)) for _ in range(300)] + [("de", "news", text(12)) for _ in range(300)]
    rows += [("en", "code", text(5, 0.6)) for _ in range(300)] + [(None, None, text(5)) for _ in range(10)]
    odd = [("en", "news", text(12)), ("de", "news", text(5)), ("en", "news", text(5, 0.6)), ("en", "few", text(12)), ("en", "news", None), ("en", "news", "a b c " * 50)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + odd)], "doc_id long, lang string, source string, text string")
    got = {r.doc_id: r for r in quality.judge_quality(frame).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].kept for i in range(len(rows)))
    last = [got[len(rows) + i] for i in range(len(odd))]
    assert [r.unusual for r in last] == ["word_length", "word_length", "symbols_per_word", "word_length", None, None]
    assert not any(r.kept for r in last)
    assert [r.base_failed for r in last] == [False] * 4 + [True] * 2


def test_no_texts(spark):
    assert quality.judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
