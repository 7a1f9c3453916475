"""The final table: created once, then switched atomically to each new snapshot.

A refresh never overwrites the table's current files. It writes the new
rows to a fresh folder and, only after that write has committed, repoints
the table's location there. A failed or interrupted write therefore leaves
the table serving its previous rows, and rerunning a refresh simply
writes another folder and repoints again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playcat.schemas import FINAL_TABLE_SCHEMA


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def new_snapshot(root: str) -> str:
    """A folder path for one snapshot of a table."""
    return f"{root.rstrip('/')}/snapshot-{uuid.uuid4().hex}"


def ensure_table(spark: SparkSession, database: str, table: str, root: str, schema: StructType = FINAL_TABLE_SCHEMA) -> str:
    """Create the namespace and an empty external Parquet table under ``root`` if missing."""
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if not spark.catalog.tableExists(f"{database}.{table}"):
        empty = new_snapshot(root)
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(empty)
        spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{empty}'")
    return name


def refresh_table(
    rows: DataFrame, database: str, table: str, root: str, schema: StructType = FINAL_TABLE_SCHEMA, snapshot: str | None = None
) -> DataFrame:
    """Replace the table's rows with ``rows``: write a new snapshot folder, then repoint the table.

    ``schema`` is the table's layout when the table does not exist yet. A caller
    that means to remove the snapshot later names it with ``new_snapshot``.
    """
    spark = rows.sparkSession
    name = ensure_table(spark, database, table, root, schema)
    target = spark.table(name).schema
    snapshot = snapshot or new_snapshot(root)
    rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in target.fields]).write.mode(
        "errorifexists"
    ).parquet(snapshot)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{snapshot}'")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def truncate_table(spark: SparkSession, database: str, table: str, root: str) -> None:
    """Empty the table if it exists, by pointing it at an empty snapshot; do nothing otherwise."""
    if spark.catalog.tableExists(f"{database}.{table}"):
        name = f"`{database}`.`{table}`"
        refresh_table(spark.createDataFrame([], spark.table(name).schema), database, table, root)
