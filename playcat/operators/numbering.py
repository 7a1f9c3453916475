"""Gapless 1..n numbering within groups, in a total order, without a single-task window.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends every row
of a group to one task; with three entity kinds that is three tasks for the
whole catalog. Instead the rows are range-partitioned on ``(group, order)``
and sorted inside each partition, and that layout is cut from its lineage
with a reliable checkpoint so that both passes see the same boundaries.
Pass one counts rows per (partition, group), a table whose size is bounded
by partitions times groups, not by the data. Its running sums give each
partition's first number, which is broadcast back and added to each row's
position inside its partition. No row moves after the range shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcat.session import checkpoint_dir

def number_within(
    rows: DataFrame,
    group: str,
    order: list[str],
    index_col: str = "INDEX",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col`` = 1..n within each ``group`` value, by ``order`` ascending, nulls first.

    ``order`` must make rows unique within a group (the catalog ends it with
    the id) so that the numbering is deterministic.
    """
    checkpoint_dir(rows.sparkSession)
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    laid_out = rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)

    positioned = laid_out.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    counts = positioned.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        group,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    numbered = positioned.join(F.broadcast(offsets), ["_part", group])
    index = (F.col("_start") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return numbered.select(*rows.columns, index.alias(index_col))


def number_within_window(rows: DataFrame, group: str, order: list[str], index_col: str = "INDEX") -> DataFrame:
    """The same numbering as one window per group; fine for small inputs and used as a check."""
    w = Window.partitionBy(group).orderBy(*order)
    return rows.withColumn(index_col, F.row_number().over(w).cast("bigint"))
