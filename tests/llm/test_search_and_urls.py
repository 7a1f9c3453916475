from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from playcat.llm import search as search_module
from playcat.llm.search import search
from playcat.llm.urls import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_best_documents_match_a_score_of_all(spark, invented_docs, monkeypatch):
    monkeypatch.setattr(search_module, "SHARD_DOCUMENTS", 20)
    monkeypatch.setattr(search_module, "BLOCK", 2)
    monkeypatch.setattr(search_module, "FIRST_BLOCKS", 1)
    monkeypatch.setattr(search_module, "STEP_BLOCKS", 1)
    docs = spark.createDataFrame([*invented_docs, (None, "w1 w2")], "doc_id bigint, text string").repartition(3)
    queries = docs.where("doc_id % 4 = 0")
    words = {i: Counter(WORD.findall((t or "").lower().replace("É", "É"))) for i, t in invented_docs}
    n, mean = len(words), sum(sum(c.values()) for c in words.values()) / len(words)
    df = Counter(w for c in words.values() for w in c)
    found = {}
    for r in search(docs, queries, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.doc_id, r.score))
    for q in (i for i in words if i % 4 == 0):
        scores = {}
        for d, c in words.items():
            norm = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            if common := [w for w in words[q] if w in c]:
                scores[d] = sum(math.log1p((n - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + norm) for w in common)
        best = sorted(scores.values(), reverse=True)[:5]
        assert [s for _, s in found.get(q, [])] == pytest.approx(best)
        assert all(scores[d] == pytest.approx(s) for d, s in found.get(q, []))
    assert search(docs.limit(0), queries).count() == search(docs, queries.limit(0)).count() == 0


def test_queries_meet_all_shards_without_copies(spark, invented_docs, monkeypatch):
    docs = spark.createDataFrame(invented_docs, "doc_id bigint, text string").repartition(3)
    expected = {(r.query_id, r.rank): r.score for r in search(docs, docs, k=5).collect()}
    monkeypatch.setattr(search_module, "SHARD_DOCUMENTS", 10)
    monkeypatch.setattr(search_module, "SHARD_GROUPS", 3)
    monkeypatch.setattr(search_module, "QUERY_TERMS", 200)
    found = search(docs, docs, k=5)
    # Only the best documents move; queries and indexes are read where they are stored.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {(r.query_id, r.rank): r.score for r in found.collect()} == pytest.approx(expected)


def test_rules_and_links(spark):
    rules = spark.createDataFrame(
        [("bad.org", "/", "block"), ("bad.org", "/ok/", "allow"), ("good.org", "/", "allow")], "host string, path string, verdict string"
    )
    link = '<a href="http://{}/x">'.format
    rows = [
        (1, "http://A.Bad.org/x?y#z", None),
        (2, "https://bad.org/ok/1", ""),
        (3, "http://notbad.org/ok/", link("BAD.org")),
        (4, "http://good.org/", link("friend.com")),
        (5, "http://friend.com", None),
        (6, None, None),
        (7, "no host", "<p>"),
        (None, "x://good.org/q\n", None),
        (8, "http://bad.org?a://b/", None),
    ]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {
        1: ("a.bad.org", "/x", "bad.org/", "block"),
        2: ("bad.org", "/ok/1", "bad.org/ok/", "allow"),
        3: ("notbad.org", "/ok/", None, "block"),
        4: ("good.org", "/", "good.org/", "allow"),
        5: ("friend.com", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        None: ("good.org", "/q\n", "good.org/", "allow"),
        8: ("bad.org", "", None, "block"),
    }
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_a_rule_for_one_path_says_nothing_of_other_paths(spark):
    rules = spark.createDataFrame(
        [("shop.com", "/de/", "block"), ("net", "/", "block"), ("fine.net", "/", "allow")], "host string, path string, verdict string"
    )
    urls = ["http://shop.com/de/1", "http://shop.com/en/1", "http://www.shop.com/fr/", "http://fine.net", "http://other.net"]
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id int, url string, html string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {0: ("shop.com/de/", "block"), 1: (None, "allow"), 2: (None, "allow"), 3: (None, "allow"), 4: (None, "block")}


def test_links_to_blocked_hosts_without_a_page_and_without_a_scheme(spark):
    rules = spark.createDataFrame([("bad.org", "/", "block")], "host string, path string, verdict string")
    rows = [
        (1, "http://one.com/", '<a href="http://www.bad.org/x">'),
        (2, "http://two.com/", "<img src=//BAD.org>"),
        (3, "http://three.com/", '<a href="/bad.org/x"><a href="x//bad.org">'),
    ]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()} == {1: "block", 2: "block", 3: "allow"}


def test_distrust_reaches_the_far_end_of_a_chain_and_settles_in_a_loop(spark):
    rules = spark.createDataFrame([("h0.org", "/", "block"), ("good.org", "/", "allow")], "host string, path string, verdict string")
    links = [(f"h{i + 1}.org", f"h{i}.org") for i in range(12)] + [("good.org", "a.com"), ("a.com", "b.com"), ("b.com", "a.com")]
    rows = [(source, f"http://{source}/", f'<a href="http://{target}/">') for source, target in links]
    pages = spark.createDataFrame(rows, "page_id string, url string, html string")
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert {i for i, r in found.items() if r.verdict == "block"} == {f"h{i + 1}.org" for i in range(12)}
    assert found["h12.org"].distrust == pytest.approx(0.15 * 0.85**12)
    assert found["a.com"].trust == pytest.approx(0.15 * 0.85 / (1 - 0.85**2), rel=1e-5)


def test_one_link_among_many_does_not_block(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("org", "/fr/", "allow")], "host string, path string, verdict string")
    many = "".join(f'<a href="http://site{i}.com/">' for i in range(500)) + '<a href="http://php.net/">'
    rows = [
        (1, "http://busy.com/", many),
        (2, "http://bad-friend.com/", '<a href="http://x.net/"><a href="http://y.net/"><a href="http://site1.com/">'),
        (3, "http://half.org/fr/", '<a href="http://liked.com/">'),
        (4, "http://half.org/de/", None),
        (5, "http://liked.com/", None),
    ]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string"), rules).collect()}
    assert [found[i].verdict for i in range(1, 6)] == ["allow", "block", "allow", "allow", "allow"]
    assert found[5].trust > 0


def test_scores_equal_the_solved_equations(spark):
    rng = np.random.default_rng(2)
    n = 30
    counts = rng.integers(0, 4, (n, n)) * (rng.random((n, n)) < 0.15)
    np.fill_diagonal(counts, 0)
    rows = [(i, f"http://h{i}.com/", "".join(f'<a href="//h{j}.com/">' * int(counts[i, j]) for j in range(n))) for i in range(n)]
    given = [("h0.com", "/", "allow"), ("h1.com", "/", "allow"), ("h2.com", "/", "block"), ("h3.com", "/", "block")]
    rules = spark.createDataFrame(given, "host string, path string, verdict string")
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string"), rules).collect()}
    walk = 0.85 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    start = np.eye(n) * 0.15
    trust = np.linalg.solve(np.eye(n) - walk.T, start[:2].mean(axis=0))
    distrust = np.linalg.solve(np.eye(n) - walk, start[2:4].sum(axis=0))
    assert [found[i].trust for i in range(n)] == pytest.approx(trust.tolist(), rel=1e-4)
    assert [found[i].distrust for i in range(n)] == pytest.approx(distrust.tolist(), rel=1e-4)
