"""Keyed deduplication: one surviving row per entity, chosen by arrival order.

The survivor's payload columns are taken together as one struct by
``min_by`` / ``max_by``, so a name and a URL never come from different
messages. Both are declarative aggregates with a partial (map-side) phase,
so a hot key is collapsed inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_one(
    rows: DataFrame,
    keys: list[str],
    payload: list[str],
    order: list[str],
    latest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the ``payload`` of the earliest (or latest) row by ``order``."""
    pick = F.max_by if latest else F.min_by
    chosen = pick(F.struct(*payload), F.struct(*order)).alias("_pick")
    return rows.groupBy(*keys).agg(chosen).select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in payload])
