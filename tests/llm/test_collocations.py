"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from playcat.llm import collocations
from playcat.llm.collocations import equal_parts, mine_collocations


def _plain(docs, least, top, inside=80):
    counts, total = Counter(), Counter()
    for lang, text in docs:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    candidates = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    found = {}
    for (lang, w), a in candidates.items():
        longer = [
            b for (other, v), b in candidates.items()
            if other == lang and len(v) > len(w) and any(v[i : i + len(w)] == w for i in range(len(v) - len(w) + 1))
        ]
        if not any(100 * b >= inside * a for b in longer):
            cuts = [(2000000 * a // (counts[lang, w[:k]] + counts[lang, w[k:]]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), counts[lang, w[:k]], counts[lang, w[k:]]))
    return {
        (lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
        for lang, rows in found.items()
        for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])
    }


def _texts():
    rng = random.Random(8)
    names = ["New York City", "new  york", "the", "the\tÉtat", "of the", "rock and roll hall", "a", "b\x00c", "ÉÉ", "en"]
    docs = [("en", None), (None, ""), ("en", " . ,"), ("de", "x " * 500)]
    for i in range(300):
        text = "".join(rng.choice(names) + rng.choice([" ", " ", " ", ", ", "\n", ". "]) for _ in range(rng.randint(1, 60)))
        docs.append((["en", "en", "en", "fr", None, "und"][i % 6], text))
    return docs + [("en", "one and the same line again and again")] * 100


@pytest.mark.parametrize("part_bytes", [16_000_000, 2_000])
def test_collocations_equal_a_plain_count(spark, monkeypatch, part_bytes):
    """With small parts, frequent leading words are split over tasks."""
    monkeypatch.setattr(collocations, "PART_BYTES", part_bytes)
    docs = _texts()
    frame = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int").repartition(4)
    got = mine_collocations(frame, least=10, top=15).collect()
    assert len(got) > 40
    assert {tuple(r) for r in got} == _plain(docs, 10, 15)
    assert len(got) == len({(r.lang, r.rank) for r in got})


def test_quicksort_counts_every_start():
    rng = np.random.default_rng(4)
    columns = rng.integers(1, 5, (4, 3000)).astype(np.int32)
    columns[3, ::3] = 0
    found = {(*columns[: depth + 1, at].tolist(),): n for at, depth, n in equal_parts(columns, np.zeros(3000, dtype=np.uint8), 12)}
    counts = Counter(tuple(c[:k]) for c in columns.T.tolist() for k in range(1, 5) if c[k - 1])
    assert found == {k: n for k, n in counts.items() if n >= 12}


def test_no_texts(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
