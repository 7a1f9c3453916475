"""Publishing normalized entity rows as flat JSON messages on the entity topic.

Every album, artist and song row of the normalize job becomes one message
whose value holds exactly that kind's fields, nulls written as JSON null.
The message key is the playlist id taken from the document's API link, so
one playlist's messages share a partition. ``doc_id``, the entity kind and
the row label travel as message headers, which lets every message be
traced back to the row it came from.

Messages go to Kafka, or are appended to a stored topic in Parquet with
the Kafka columns. For the stored topic, partitions are chosen by key hash
and offsets continue each partition's last offset; offsets are numbered
with the distributed gapless numbering, never with a window per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcat.functions.datetime import format_utc
from playcat.operators.numbering import number_within
from playcat.plans.normalize import normalized_entities, read_landed
from playcat.session import scratch_path, utc_session
from playcat.sources.files import exists
from playcat.sources.topic import ENVELOPE_COLUMNS, read_topic
from playcat.functions.rows import inline_rows

ENTITY_TOPIC = "playlist-entities"
TOPIC_PARTITIONS = 12
# Layout of the instants written into song messages.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
MESSAGE_COLUMNS = ["doc_id", "entity", "row_label", "value"]
_HEADER_NAMES = ("doc_id", "entity", "row_label")


def _to_json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "false"})


def _album_message(a: Column) -> Column:
    value = F.struct(
        a["album_id"].alias("album_id"),
        a["name"].alias("name"),
        a["url"].alias("url"),
        a["total_tracks"].alias("total_tracks"),
        F.date_format(a["release_date"], "yyyy-MM-dd").alias("release_date"),
    )
    return F.struct(F.lit("album").alias("entity"), a["row_label"].alias("row_label"), _to_json(value).alias("value"))


def _artist_message(a: Column) -> Column:
    value = F.struct(
        a["artist_id"].alias("artist_id"), a["artist_name"].alias("artist_name"), a["external_url"].alias("external_url")
    )
    return F.struct(F.lit("artist").alias("entity"), a["row_label"].alias("row_label"), _to_json(value).alias("value"))


def _song_message(s: Column) -> Column:
    value = F.struct(
        s["song_id"].alias("song_id"),
        s["song_name"].alias("song_name"),
        s["url"].alias("url"),
        s["popularity"].alias("popularity"),
        s["duration_ms"].alias("duration_ms"),
        format_utc(s["song_added"], INSTANT_FORMAT).alias("song_added"),
    )
    return F.struct(F.lit("song").alias("entity"), s["row_label"].alias("row_label"), _to_json(value).alias("value"))


def entity_messages(documents: DataFrame) -> DataFrame:
    """One ``(doc_id, entity, row_label, value, key)`` message per normalized entity row of the documents."""
    return messages_of_entities(normalized_entities(documents))


def messages_of_entities(entities: DataFrame) -> DataFrame:
    """The messages of documents already normalized.

    The three kinds are built from the per-document entity arrays in one
    pass, so the payloads are parsed once for all of them.
    """
    entities = entities.withColumnRenamed("playlist_id", "key")
    messages = F.concat(
        F.transform("albums", _album_message),
        F.transform("artists", _artist_message),
        F.transform("songs", _song_message),
    )
    return inline_rows(entities, ["doc_id", "key"], messages, "entity").select(*MESSAGE_COLUMNS, "key")


def _headers(doc_id: Column, entity: Column, row_label: Column) -> Column:
    pairs = zip(_HEADER_NAMES, (doc_id.cast("string"), entity, row_label.cast("string")))
    return F.array(*[F.struct(F.lit(k).alias("key"), v.cast("binary").alias("value")) for k, v in pairs])


def _last_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Last offset per partition of a stored topic; empty when the topic has no files yet."""
    schema = "partition int, last_offset bigint"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).groupBy("partition").agg(F.max("offset").alias("last_offset"))


def append_to_stored_topic(messages: DataFrame, path: str, topic: str = ENTITY_TOPIC,
                           partitions: int = TOPIC_PARTITIONS) -> None:
    """Append messages with their envelope to a stored topic in Parquet.

    A keyed message goes to the partition of its key's hash; an unkeyed one
    to the hash of its row identity. Offsets continue each partition's
    last offset in ``(doc_id, entity, row_label)`` order.
    """
    spark = messages.sparkSession
    by_key = F.pmod(F.xxhash64("key"), F.lit(partitions))
    by_row = F.pmod(F.xxhash64("doc_id", "entity", "row_label"), F.lit(partitions))
    placed = messages.select(
        *MESSAGE_COLUMNS, "key", F.when(F.col("key").isNotNull(), by_key).otherwise(by_row).cast("int").alias("partition")
    )
    numbered = number_within(placed, "partition", ["doc_id", "entity", "row_label"], index_col="_n")
    last = F.broadcast(_last_offsets(spark, path))
    envelope = numbered.join(last, "partition", "left").select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        (F.coalesce("last_offset", F.lit(-1)) + F.col("_n")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        _headers(F.col("doc_id"), F.col("entity"), F.col("row_label")).alias("headers"),
    )
    envelope.write.mode("append").parquet(path)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str = ENTITY_TOPIC) -> None:
    """Send messages to Kafka; the broker assigns partitions by key and offsets."""
    (
        messages.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            _headers(F.col("doc_id"), F.col("entity"), F.col("row_label")).alias("headers"),
        )
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("includeHeaders", "true")
        .save()
    )


def _header_value(headers: str, name: str) -> Column:
    """Text of the first header called ``name``."""
    return F.filter(headers, lambda h: h["key"] == F.lit(name))[0]["value"].cast("string")


def traced_messages(stored: DataFrame) -> DataFrame:
    """Stored topic rows as ``(doc_id, entity, row_label, value)`` through their headers."""
    header = {k: _header_value("headers", k) for k in _HEADER_NAMES}
    return stored.select(
        header["doc_id"].cast("bigint").alias("doc_id"),
        header["entity"].alias("entity"),
        header["row_label"].cast("bigint").alias("row_label"),
        F.col("value").cast("string").alias("value"),
    )


def publish_entity_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the entity rows of the landed documents in ``tables_dir`` to a new stored topic.

    Returns the published messages read back from the topic.
    """
    utc_session(spark)
    topic_path = scratch_path(spark, "entity-topic")
    append_to_stored_topic(entity_messages(read_landed(spark, f"{tables_dir}/playlist_docs.parquet")), topic_path)
    stored = spark.read.parquet(topic_path)
    assert set(ENVELOPE_COLUMNS) <= set(stored.columns)
    return traced_messages(stored)


def read_published(spark: SparkSession, topic_path: str) -> DataFrame:
    """Envelope columns of a stored topic written here, as the catalog job reads them."""
    return read_topic(spark, topic_path)
