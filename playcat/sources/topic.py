"""The entity topic, read as a bounded batch or as a stream.

Every job takes a DataFrame with the Kafka source's columns (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``). In deployment that comes from the ``kafka`` format; a
stored dump of the topic in Parquet with the same columns is read the same
way, which is how the jobs are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcat.session import spread

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

#: For file streams, which otherwise pass over files a week older than the newest one.
ANY_AGE = "36500d"


def stored_topic(tables_dir: str) -> str:
    """Pattern for the topic dump of ``tables_dir``, be it one file or a folder of them; a file stream takes no single file."""
    return f"{tables_dir}/{{topic_messages.parquet}}"


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    *,
    fmt: str = "parquet",
    servers: str | None = None,
    topic: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Whole topic from the earliest offset to the latest, as a batch.

    ``fmt='kafka'`` subscribes to ``topic`` on ``servers``; any other format
    reads a stored dump at ``path``.
    """
    if fmt == "kafka":
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
        )
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*ENVELOPE_COLUMNS)
    return spread(spark.read.format(fmt).options(**(options or {})).load(path).select(*ENVELOPE_COLUMNS))


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    fmt: str = "parquet",
    servers: str | None = None,
    topic: str | None = None,
    schema=None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The topic as a stream from the earliest offset.

    ``fmt='kafka'`` reads the broker; otherwise files of a dump folder are
    picked up as they arrive, which needs the envelope ``schema``.
    """
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*ENVELOPE_COLUMNS)
    reader = spark.readStream.format(fmt).options(**({"maxFileAge": ANY_AGE} | (options or {})))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path).select(*ENVELOPE_COLUMNS)
