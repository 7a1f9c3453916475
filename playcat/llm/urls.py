"""Url rules, and a judgement by links for urls that no rule covers.

Trust starts at hosts whose urls the rules allow and follows links, as a personalised
PageRank. Distrust starts at hosts whose urls they block and follows links backwards: a
host's distrust is how much of its own personalised PageRank ends on blocked hosts.
So one such link among hundreds weighs little, and a site that mostly links to
blocked hosts is blocked. All of it runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcat.session import checkpoint_dir

DAMPING = 0.85
#: Scores are passed on until a round adds no more than this share to any of them.
TOLERANCE = 1e-6
#: A host is blocked if more than this share of the walks from it end on blocked hosts, and its distrust exceeds its trust.
MOST_DISTRUST = 0.1

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: The host of a link, which may leave out the scheme.
_LINKS = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and ``n``, how many there are."""
    links = pages.select(
        host_of(F.col(url_col)).alias("source"), F.explode(F.regexp_extract_all(html_col, F.lit(_LINKS), 1)).alias("link")
    ).select("source", F.translate("link", _UPPER, _LOWER).alias("target"))
    return links.where("source <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("n"))


def _seeds(urls: DataFrame, fitting: DataFrame) -> DataFrame:
    """Hosts where trust or distrust (``kind``) starts, with how much ``weight``, and whether a rule covers all their paths.

    Where rules cover some paths only, the weight is the share of the host's known urls that they allow or block.
    """
    best = F.min_by("verdict", F.struct(-F.length("rule"), "rule", "verdict"))
    whole = fitting.where("start in ('', '/')").groupBy("host").agg(best.alias("kind"))
    known = urls.groupBy("host", F.col("best.verdict").alias("kind")).agg(F.count("*").alias("n"))
    total = known.groupBy("host").agg(F.sum("n").alias("total"))
    partly = known.where("kind is not null").join(total, "host").join(whole.select("host"), "host", "left_anti")
    partly = partly.select("kind", "host", (F.col("n") / F.col("total")).alias("weight"), F.lit(False).alias("whole"))
    return whole.select("kind", "host", F.lit(1.0).alias("weight"), F.lit(True).alias("whole")).union(partly)


def _propagated(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust (``kind``) of every host that any of it reaches, and the part that it ``started`` with.

    The end is judged by each host's own score, not by a sum, so hosts any number of links away are reached.
    """
    total = links.groupBy("source").agg(F.sum("n").alias("total"))
    shares = links.join(total, "source").withColumn("share", F.lit(DAMPING) * F.col("n") / F.col("total"))
    ways = shares.select(F.lit("allow").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "share").union(
        shares.select(F.lit("block"), "target", "source", "share")
    )
    ways = ways.checkpoint()
    # Trust is dealt out among its seeds; distrust is a share of each host's walks, so every seed has it in full.
    size = seeds.groupBy("kind").agg(F.when(F.col("kind") == "allow", F.sum("weight")).otherwise(1.0).alias("size"))
    start = (F.lit(1 - DAMPING) * F.col("weight") / F.col("size")).alias("score")
    started = seeds.join(size, "kind").select("kind", "host", start, "whole").checkpoint()
    scores = started.select("kind", "host", "score", F.col("score").alias("added"))
    while not scores.where(F.col("added") > TOLERANCE * F.col("score")).isEmpty():
        passed = scores.where("added > 0").join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("added") * F.col("share")).alias("score"))
        rows = scores.withColumn("added", F.lit(0.0)).union(passed.withColumn("added", F.col("score")))
        scores = rows.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("added").alias("added")).checkpoint()
    own = started.where("not whole").select("kind", "host", F.col("score").alias("started"))
    return scores.join(own, ["kind", "host"], "left").select("kind", "host", "score", F.coalesce("started", F.lit(0.0)).alias("started"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Verdict on every url: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block), then trust and distrust.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the url's path starts with the rule's; the longest one
    wins, and of equal ones the first in order of text. ``rule`` is its host and
    path, or null where none fits: then the host's links decide, see MOST_DISTRUST.
    What rules say of some of a host's paths counts for hosts linked with it, and not for
    its other paths. A null url, or one without ``://``, has an
    empty host and path. Repeated rows and null ids are kept.
    """
    checkpoint_dir(pages.sparkSession)
    urls = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    links = host_links(pages, url_col, html_col).checkpoint()
    # Hosts that are only linked to count too: most blocked ones have no page here.
    hosts = urls.where("host <> ''").select("host").union(links.select("target")).distinct()
    given = rules.select(F.col("host").alias("above"), F.col("path").alias("start"), "verdict").withColumn("rule", F.concat("above", "start"))
    fitting = hosts.select("host", F.explode(above).alias("above")).join(given, "above").checkpoint()
    longest = F.struct((-F.length("rule")).alias("size"), "rule", "start", "verdict")
    by_host = fitting.groupBy("host").agg(F.sort_array(F.collect_list(longest)).alias("rules"))
    best = F.get(F.filter("rules", lambda r: F.startswith("path", r["start"])), F.lit(0))
    ruled = urls.join(by_host, "host", "left").select("id", "host", "path", best.alias("best")).checkpoint()

    def of(kind: str, value: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(value))), F.lit(0.0))

    scores = _propagated(links, _seeds(ruled, fitting)).groupBy("host").agg(
        of("allow", "score").alias("trust"), of("block", "score").alias("distrust"), of("block", "started").alias("started")
    )
    judged = ruled.join(scores, "host", "left")
    trust, distrust, started = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust", "started"))
    suspect = (distrust - started > MOST_DISTRUST * (1 - DAMPING)) & (distrust - started > trust)
    return judged.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
