"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcat.session import checkpoint_dir


#: Rows of a table of keys that are sent to every executor instead of moving the texts they are joined with.
SMALL_ROWS = 1_000_000


def small_side(keys: DataFrame) -> DataFrame:
    """A checkpointed table of keys for a join with texts: broadcast if it has at most SMALL_ROWS rows, else shuffled."""
    return F.broadcast(keys) if keys.count() <= SMALL_ROWS else keys


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node with its component: (``node``, ``component``), the component's smallest node.

    Alternating star contraction: in turn, the larger neighbours and the smaller
    neighbours of every node are linked to the smallest node around it, until
    every component is a star. The steps grow with the logarithm of the input.
    A node with very many links costs no more than others: minima are combined
    before the shuffle, and the join that hands them out can be split.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        both = edges.select(F.inline(F.expr("array(struct(u, v), struct(v as u, u as v))")))
        around = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(around, "u").select(F.inline(F.expr("array(struct(greatest(u, v) as u, m as v), struct(u, m as v))")))
        large = large.where("u <> v").distinct()
        below = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(below, "u").select(F.inline(F.expr("array(struct(v as u, m as v), struct(u, m as v))")))
        edges = small.where("u <> v").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.inline(F.expr("array(struct(u as node, v as component), struct(v as node, v as component))"))).distinct()
