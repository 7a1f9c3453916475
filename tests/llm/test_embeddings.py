from __future__ import annotations

import math

import numpy as np

from playcat.llm import embeddings
from playcat.llm.embeddings import near_vectors


def expected(rows, threshold):
    good = {i: np.array(v, dtype=float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    links, group = dict.fromkeys((i for i, _ in rows), 0), {i: i for i, _ in rows}
    for a in good:
        for b in good:
            x, y = good[a], good[b]
            if a < b and len(x) == len(y) and x @ y / math.sqrt(x @ x) / math.sqrt(y @ y) >= threshold:
                links[a] += 1
                links[b] += 1
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (links[i], group[i], group[i] == i) for i in group}


def test_links_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 64)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 24))
    near = [(c + rng.normal(size=24) * rng.choice([0.1, 0.3, 0.5])).tolist() for c in np.repeat(centres, 12, axis=0)]
    odd = [None, [], [0.0] * 24, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0], [2.0, 4.0], [-1.0, -2.0]]
    values = [*near, *odd, *near[:5], near[0], near[0], (np.array(near[3]) * 7).tolist()]
    order = rng.permutation(len(values)).tolist()
    rows = [(i, values[k]) for i, k in enumerate(order)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(4)
    for threshold in (0.9, 0.7):
        found = near_vectors(vectors, threshold=threshold).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected(rows, threshold)
        assert len(found) == len(rows)


def test_null_ids_and_an_empty_table(spark):
    rows = [(None, [1.0, 0.0], 1), (3, [1.0, 0.0], 2), (3, [1.0, 0.1], 3)]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<float>, id int")
    found = near_vectors(vectors).collect()
    assert sorted((r.vec_id or -1, r.n_links, r.component_id) for r in found) == [(-1, 0, None), (3, 1, 3), (3, 1, 3)]
    assert near_vectors(vectors.limit(0)).count() == 0
