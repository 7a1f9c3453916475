"""Shared fixtures: one local Spark session and the folder of input tables."""

from __future__ import annotations

import math
import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names no folder of input tables")
    return Path(root)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(ckpt))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables_dir: Path, names: list[str]):
    """DuckDB connection with each named table registered as a view, in UTC."""
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in names:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df_rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df_rows), key=repr)


def assert_same_rows(spark_df, duck_rel) -> None:
    """Spark and DuckDB results hold the same multiset of rows."""
    left = rows_of(spark_df.collect())
    right = rows_of(duck_rel.fetchall())
    assert len(left) == len(right), (len(left), len(right))
    assert left == right
