from __future__ import annotations

import random
import re

import numpy as np
import pytest

from playcat.llm import ngram_join
from playcat.llm.graph import connected_components
from playcat.llm.ngram_join import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, n, per_cent):
    """Every pair compared; components by repeated merging."""
    sets = {}
    for doc_id, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = WORD.findall(lower)
        runs = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
        sets[doc_id] = runs or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= per_cent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(words, share, rng):
    return [f"new{rng.random()}" if rng.random() < share else w for w in words]


@pytest.mark.parametrize("n,per_cent", [(4, 85), (5, 80), (1, 60)])
def test_groups_match_a_comparison_of_all_pairs(spark, invented_docs, n, per_cent):
    rng = random.Random(3)
    rows = list(invented_docs)
    for length in (3, 4, 8, 15, 30, 100, 400):
        words = [f"V{rng.randint(0, 999)}" for _ in range(length)]
        for _ in range(12):
            rows.append((len(rows), " ".join(edited(words, rng.choice([0, 0.01, 0.02, 0.04]), rng))))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    found = near_duplicates(docs, n=n, per_cent=per_cent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, n, per_cent)
    assert len(found) == len(rows)


def test_null_ids_repeated_ids_and_an_empty_table(spark):
    rows = [(None, "a b c d e f", 1), (2, "a b c d e f", 2), (2, "a b c d e f", None), (1, "A B c d e f", 4), (3, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, component int")
    found = near_duplicates(docs).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id) for r in found) == [
        (-1, 2, None),
        (1, 2, 1),
        (2, 2, 1),
        (2, 2, 1),
        (3, 0, 3),
    ]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_an_id_with_two_texts_stands_for_both(spark):
    rows = []
    for i in range(0, 40, 4):
        one, two = (" ".join(f"{name}{i}x{k}" for k in range(40)) for name in "ab")
        rows += [(i, one), (i, two), (i + 1, one + " more"), (i + 2, two + " more")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(i + k, i) for i in range(0, 40, 4) for k in (0, 0, 1, 2)]


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 260)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (300, 301), (301, 302), (302, 300)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 260)]} | {i: 300 for i in (300, 301, 302)}


def test_sketches_never_part_similar_sets():
    rng = np.random.default_rng(3)
    for size in (1, 5, 60, 900, 4000):
        first = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        for changed in (0, size // 12, size // 9, size // 2):
            second = np.append(first[changed:], rng.integers(0, 1 << 63, changed, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
            row = np.repeat([0, 1], size)
            bits = ngram_join.sketches(row, np.append(first, second), 3)
            sizes = np.array([size, size])
            both = size - changed
            found = ngram_join.may_link(bits[:2], sizes, np.array([1, 2]), 80).all().item()
            assert found or 100 * both < 80 * (2 * size - both)
            if size in (60, 900) and changed == size // 2:
                assert not found
            assert not ngram_join.may_link(bits[:2], sizes, np.array([1, 1]), 80).any()
