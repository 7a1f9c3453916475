"""Splitting the message stream into usable messages and a quarantine.

Each message is validated against the schema registry (as it stands when the
batch starts) with the same single-pass labelling as the batch job; no
state is kept. Every micro-batch writes its valid messages onward and its
invalid ones, with their reasons, to the quarantine, each into a folder
for that batch id that is replaced as a whole. A batch replayed after a
failure therefore overwrites its own output instead of adding rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playcat.plans.governance import VALIDATE_MESSAGES_SQL, read_registry, validated
from playcat.session import scratch_path, utc_session
from playcat.sources.topic import ENVELOPE_COLUMNS, read_topic_stream, stored_topic

QUARANTINE_SCHEMA = "topic string, partition int, `offset` bigint, valid boolean, reason string, batch_id bigint"


class QuarantineWriter:
    """Writes each labelled batch's valid envelopes and invalid labels under its batch id."""

    def __init__(self, registry: DataFrame, valid_path: str, quarantine_path: str):
        self.registry = registry
        self.valid_path = valid_path
        self.quarantine_path = quarantine_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        labelled = validated(batch, self.registry, keep=ENVELOPE_COLUMNS).persist()
        try:
            stamp = F.lit(batch_id).cast("bigint").alias("batch_id")
            self._replace(labelled.where("valid").select(*ENVELOPE_COLUMNS, stamp), self.valid_path)
            bad = labelled.where(~F.col("valid")).select("topic", "partition", "offset", "valid", "reason", stamp)
            self._replace(bad, self.quarantine_path)
        finally:
            labelled.unpersist()

    @staticmethod
    def _replace(rows: DataFrame, path: str) -> None:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )


def start_quarantine_stream(messages: DataFrame, writer: QuarantineWriter, checkpoint: str) -> StreamingQuery:
    """Start the stateless validation query; it stops once every arrived file is processed."""
    return (
        messages.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(writer)
        .trigger(availableNow=True)
        .start()
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine's rows in validation layout."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select("topic", "partition", "offset", "valid", "reason")


def run_quarantine(spark: SparkSession, topic_dir: str, registry: DataFrame, root: str, *,
                   glob: str | None = None, max_files: int | None = None) -> str:
    """Validate every arrived file of a stored topic folder; return the quarantine path under ``root``."""
    utc_session(spark)
    options = {}
    if glob:
        options["pathGlobFilter"] = glob
    if max_files:
        options["maxFilesPerTrigger"] = str(max_files)
    schema = spark.read.options(**options).parquet(topic_dir).schema
    stream = read_topic_stream(spark, topic_dir, schema=schema, options=options)
    root = root.rstrip("/")
    writer = QuarantineWriter(registry, f"{root}/valid", f"{root}/quarantine")
    start_quarantine_stream(stream, writer, f"{root}/checkpoint").awaitTermination()
    return writer.quarantine_path


def stream_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine after streaming the stored topic dump in ``tables_dir`` past its schema registry."""
    registry = read_registry(spark, f"{tables_dir}/schema_fields.parquet")
    root = scratch_path(spark, "stream-quarantine")
    path = run_quarantine(spark, stored_topic(tables_dir), registry, root)
    return read_quarantine(spark, path)


# Reference SQL (DuckDB dialect) over views ``topic_messages`` and ``schema_fields``:
# the quarantine once the whole topic has arrived. Used by the tests.
STREAM_QUARANTINE_SQL = f"SELECT * FROM ({VALIDATE_MESSAGES_SQL}) WHERE NOT valid"
