from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from playcat.llm.ngram_join import near_duplicates
from playcat.llm.substrings import remove_repeated_passages
from playcat.llm.words import words_of

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def test_different_words_have_different_hashes(confusable_words):
    texts = [*confusable_words, "a", "a\0", "a\0\0", "\0", "\0\0", "abcdefgh", "abcdefgh\0", "abcdefghi", "é", "", None, " x  a\ty"]
    hashes = {}
    for words in words_of(pa.array(texts * 2)):
        found = [words.data[a:b].tobytes() for a, b in zip(words.start, words.end, strict=True)]
        assert found == [w for t in texts * 2 for w in WORD.findall((t or "").encode())]
        for word, value in zip(found, words.hash.tolist(), strict=True):
            assert hashes.setdefault(word, value) == value
    assert len(set(hashes.values())) == len(hashes)
    assert sum(len(w.hash) for w in words_of(pa.array(["", None, " "]))) == 0
    assert np.array_equal(*(next(words_of(pa.array([t]), lower=True)).hash for t in ("ABCDEFGHIJ Z", "abcdefghij z")))


def test_confusable_words_are_no_copies(spark, confusable_words):
    docs = spark.createDataFrame([(i, f"{w} " * 30) for i, w in enumerate(confusable_words)], "doc_id int, text string")
    assert all(r.component_id == r.doc_id for r in near_duplicates(docs).collect())
    assert all(r.n_removed == 29 for r in remove_repeated_passages(docs, window=20).collect())
