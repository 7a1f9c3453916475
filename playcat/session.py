"""Session-level helpers: the shared checkpoint folder and per-run scratch paths."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
INPUT_PARTITIONS_CONF = "playcat.input.partitions"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The folder comes from the SparkContext, or else from the
    ``spark.checkpoint.dir`` setting, which must name storage that every
    executor shares. Only a local-mode session without the setting gets a
    fresh folder of its own machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured and sc.master.startswith("local"):
        # A single-machine session: its one JVM is the only reader, so a local folder is shared.
        configured = tempfile.mkdtemp(prefix="playcat-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder all executors share"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder, unique to this call."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/playcat-{name}-{uuid.uuid4().hex[:12]}"


def free_shuffles(spark: SparkSession) -> None:
    """Let the shuffle files of each query go when it ends, so that disks hold those of one step, not of all.

    For jobs of many steps whose later steps read checkpoints of the earlier ones. A
    query run twice without one still works; it shuffles its data again.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def utc_session(spark: SparkSession) -> SparkSession:
    """Read and render timestamps in UTC, as the landed data is stamped; of repeated JSON keys the last one counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def spread_by(df: DataFrame, key: str) -> DataFrame:
    """Deal rows out by ``key`` to ``playcat.input.partitions`` partitions, or else to as many as a shuffle has.

    For tables whose rows cost far more to work on than to move: large documents pack so well
    that one file, which a single task scans, holds many thousands of them.
    """
    conf = df.sparkSession.conf
    return df.repartition(int(conf.get(INPUT_PARTITIONS_CONF, None) or conf.get("spark.sql.shuffle.partitions")), key)


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan's rows out to as many partitions as ``playcat.input.partitions`` says, if it is set.

    For tables of a few very large rows in one file, whose scan is one task.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df
