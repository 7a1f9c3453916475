"""The catalog kept current from the message stream.

One stateful aggregation keyed by ``(SOURCE, ID)`` holds, per entity, the
name and URL of its earliest message by arrival order and its number of
candidate rows; messages that carry no entity add to two marker keys.
Because the earliest message is a minimum, the state is the same whatever
the arrival order or batch split, a late message still replaces a later
one, and no watermark ever drops state. The state lives in the query's
checkpoint, which Spark commits with the source offsets, so a restart
resumes where it stopped and a replayed batch counts nothing twice.

After each micro-batch the complete state is published as full snapshots of
the tables asked for: the deduplicated entities, the numbered catalog, the run
metrics. Each publish writes a new folder and only then repoints its
table, so readers always see one whole snapshot, and a replayed batch
publishes the same snapshot again. The snapshot before stays for those still
reading it; older ones of the same run are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from playcat.operators.numbering import number_within
from playcat.plans.catalog import ARRIVAL_ORDER, EARLIEST_CATALOG_SQL
from playcat.plans.monitoring import RUN_METRICS_SQL, metric_rows, metrics_of_counts
from playcat.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA
from playcat.session import checkpoint_dir, scratch_path, utc_session
from playcat.sources.files import remove_folder
from playcat.sources.tables import new_snapshot, refresh_table
from playcat.sources.topic import read_topic_stream, stored_topic

DATABASE = "playcat_stream"
ENTITY_SCHEMA = StructType([StructField(c, StringType(), True) for c in ("SOURCE", "ID", "NAME", "URL")])
METRICS_SCHEMA = StructType(
    [StructField("SOURCE", StringType(), True)]
    + [StructField(c, LongType(), True) for c in ("read", "rejected", "candidates", "duplicates", "kept")]
)


def entity_state(messages: DataFrame) -> DataFrame:
    """Per ``(SOURCE, ID)``: candidate row count and the earliest message's NAME and URL.

    Marker rows (null SOURCE) count accepted and rejected messages.
    """
    rows = metric_rows(messages, keep=ARRIVAL_ORDER)
    return rows.groupBy("SOURCE", "ID").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct("NAME", "URL"), F.struct(*ARRIVAL_ORDER)).alias("first"),
    )


class CatalogPublisher:
    """Publishes the tables of ``kinds`` (entities, catalog, metrics) from each complete state batch."""

    def __init__(self, root: str, prefix: str, kinds: tuple[str, ...] = ("entities", "catalog", "metrics")):
        self.root = root.rstrip("/")
        self.tables = {k: f"{prefix}_{k}" for k in kinds}
        self.snapshots: dict[str, list[str]] = {k: [] for k in kinds}

    def __call__(self, state: DataFrame, batch_id: int) -> None:
        state = state.persist()
        try:
            entities = state.where(F.col("SOURCE").isNotNull()).select(
                "SOURCE", "ID", F.col("first.NAME").alias("NAME"), F.col("first.URL").alias("URL")
            )
            if "entities" in self.tables:
                self._publish(entities, "entities", ENTITY_SCHEMA)
            if "catalog" in self.tables:
                checkpoint_dir(state.sparkSession)
                catalog = number_within(entities, "SOURCE", ["NAME", "ID"]).select(*CATALOG_COLUMNS)
                self._publish(catalog, "catalog", CATALOG_SCHEMA)
            if "metrics" in self.tables:
                self._publish(metrics_of_counts(state.select("SOURCE", "ID", "n")), "metrics", METRICS_SCHEMA)
        finally:
            state.unpersist()

    def _publish(self, rows: DataFrame, kind: str, schema: StructType) -> None:
        root = f"{self.root}/{kind}"
        snapshot = new_snapshot(root)
        refresh_table(rows, DATABASE, self.tables[kind], root, schema, snapshot)
        own = self.snapshots[kind]
        own.append(snapshot)
        while len(own) > 2:
            remove_folder(rows.sparkSession, own.pop(0))

    def table(self, spark: SparkSession, kind: str) -> DataFrame:
        return spark.table(f"`{DATABASE}`.`{self.tables[kind]}`")


def start_catalog_stream(
    messages: DataFrame, publisher: CatalogPublisher, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Start the stateful catalog query over a message stream."""
    writer = (
        entity_state(messages)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publisher)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_stored_topic(spark: SparkSession, topic_dir: str, root: str, prefix: str, *, glob: str | None = None,
                     max_files: int | None = None,
                     kinds: tuple[str, ...] = ("entities", "catalog", "metrics")) -> CatalogPublisher:
    """Process every file of a stored topic folder that has arrived, then stop; return the publisher.

    ``root`` holds the checkpoint and the published snapshots; running again
    with the same ``root`` resumes from the checkpoint and takes only new files.
    """
    utc_session(spark)
    options = {}
    if glob:
        options["pathGlobFilter"] = glob
    if max_files:
        options["maxFilesPerTrigger"] = str(max_files)
    sample = spark.read.options(**options).parquet(topic_dir)
    stream = read_topic_stream(spark, topic_dir, schema=sample.schema, options=options)
    publisher = CatalogPublisher(root, prefix, kinds)
    start_catalog_stream(stream, publisher, f"{root.rstrip('/')}/checkpoint").awaitTermination()
    return publisher


def _run_tables(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    root = scratch_path(spark, "stream-catalog")
    prefix = "run_" + root.rsplit("-", 1)[-1]
    publisher = run_stored_topic(spark, stored_topic(tables_dir), root, prefix, kinds=(kind,))
    return publisher.table(spark, kind)


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated entities after streaming the stored topic dump in ``tables_dir``."""
    return _run_tables(spark, tables_dir, "entities")


def stream_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published numbered catalog after streaming the stored topic dump in ``tables_dir``."""
    return _run_tables(spark, tables_dir, "catalog")


def stream_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published run metrics after streaming the stored topic dump in ``tables_dir``."""
    return _run_tables(spark, tables_dir, "metrics")


# Reference SQL (DuckDB dialect) over a view ``topic_messages``: what the published
# tables hold once the whole topic has arrived. Used by the tests.
STREAM_CATALOG_SQL = EARLIEST_CATALOG_SQL
STREAM_METRICS_SQL = RUN_METRICS_SQL
STREAM_ENTITIES_SQL = f"SELECT SOURCE, ID, NAME, URL FROM ({STREAM_CATALOG_SQL})"
