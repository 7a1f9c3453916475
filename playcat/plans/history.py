"""The history of the final table, from the staged snapshots that were loaded into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playcat.plans.load import DATABASE, snapshot_entities, snapshot_order
from playcat.sources.files import read_files
from playcat.sources.tables import refresh_table


def read_stage_zone(spark: SparkSession, zone: str) -> DataFrame:
    """Staged CSV files of a zone, each as one row of ``file_path``, ``written_at`` and ``content``."""
    path = F.regexp_replace("file_path", r"(^|/)at=[0-9]+/", "$1")
    return read_files(spark, zone, "*.csv").select(path.alias("file_path"), F.col("at").alias("written_at"), "content")


def versions(stage_files: DataFrame) -> DataFrame:
    """Every name and URL that an entity had, and over which span of snapshots.

    A version is a run of snapshots, one after another, that all hold the entity with
    the same Name and URL; null equals null. It is valid from the time of its first
    snapshot to that of the first one without it, or null if it is still valid.
    An entity that comes back, or takes an earlier name again, starts a new version.
    """
    order = snapshot_order(stage_files).checkpoint()
    entities = snapshot_entities(stage_files, order)
    before = Window.partitionBy("Source", "ID").orderBy("seq")
    goes_on = (F.lag("seq").over(before) == F.col("seq") - 1) & F.lag("v").over(before).eqNullSafe(F.col("v"))
    started = entities.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    numbered = started.withColumn("version", F.sum("starts").over(before))
    runs = numbered.groupBy("Source", "ID", "version").agg(F.first("v").alias("v"), F.min("seq").alias("seq"), (F.max("seq") + 1).alias("end"))
    ends = order.select(F.col("seq").alias("end"), F.col("written_at").alias("valid_to"))
    dated = runs.join(order, "seq").join(ends, "end", "left")
    return dated.select("Source", "ID", "snapshot", "v.Name", "v.URL", F.col("written_at").alias("valid_from"), "valid_to")


def refresh_history(stage_files: DataFrame, table: str, root: str) -> DataFrame:
    """Replace the history table by the versions in these snapshots, and return it."""
    found = versions(stage_files)
    return refresh_table(found, DATABASE, table, root, found.schema)
