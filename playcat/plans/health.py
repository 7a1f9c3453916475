"""Whether the hourly flow runs and loses nothing: its three stages compared by hour and by entity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playcat.functions import json as J
from playcat.functions.rows import inline_rows
from playcat.operators.conform import conform_messages, message_kinds, space_trim
from playcat.plans.load import latest_snapshot_rows, read_stage, with_snapshot
from playcat.plans.normalize import normalized_entities, read_landed
from playcat.session import checkpoint_dir, utc_session
from playcat.sources.topic import read_topic

PLACES = ("in_documents", "in_topic", "in_table")


def presence(documents: DataFrame, messages: DataFrame, final_rows: DataFrame) -> DataFrame:
    """Every entity and where it is present: landed documents, topic messages, the final table.

    Ids of documents and messages lose outer spaces, as in the catalog; those of the
    table are taken as they are. Rows without an id or source are left out.
    """

    def ids(array: str, source: str, field: str):
        return F.transform(array, lambda row: F.struct(F.lit(source).alias("SOURCE"), space_trim(row[field]).alias("ID")))

    entities = normalized_entities(documents)
    every = F.concat(ids("albums", "Album", "album_id"), ids("artists", "Artist", "artist_id"), ids("songs", "Song", "song_id"))
    landed = inline_rows(entities.select(every.alias("ids")), [], F.col("ids"), "SOURCE")
    published = conform_messages(messages, keep=[]).select("SOURCE", "ID")
    stored = final_rows.select(F.col("Source").alias("SOURCE"), "ID")
    # One aggregation compares all three: a place adds a row with its own flag set.
    flagged = [
        rows.select("SOURCE", "ID", *(F.lit(place == own).alias(place) for place in PLACES))
        for own, rows in zip(PLACES, (landed, published, stored), strict=True)
    ]
    rows = reduce(DataFrame.union, flagged).where("SOURCE is not null and ID is not null")
    return rows.groupBy("SOURCE", "ID").agg(*(F.max(place).alias(place) for place in PLACES))


def reconcile_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each entity of ``tables_dir`` is present, with the latest staged snapshot as the final table."""
    utc_session(spark)
    documents = read_landed(spark, f"{tables_dir}/playlist_docs.parquet")
    messages = read_topic(spark, f"{tables_dir}/topic_messages.parquet")
    return presence(documents, messages, latest_snapshot_rows(read_stage(spark, tables_dir)))


def activity_by_hour(documents: DataFrame, messages: DataFrame, stage_files: DataFrame) -> DataFrame:
    """What landed, was published and was staged in each UTC hour in which anything was, and the idle hours before it."""
    names = ("documents", "unusable", "messages", "rejected", "snapshots")

    def counted(rows: DataFrame, at: str, **counts) -> DataFrame:
        found = rows.groupBy(F.date_trunc("hour", at).alias("hour"))
        return found.agg(*(counts.get(name, F.lit(0)).cast("bigint").alias(name) for name in names))

    doc = J.parse_json_object(F.col("payload"))
    usable = J.as_array(J.member(doc, "items")).isNotNull()
    landed = counted(documents.select("landed_at", usable.alias("usable")), "landed_at", documents=F.count("*"), unusable=F.count_if(~F.col("usable")))
    kinds = message_kinds(messages, keep=["timestamp"])
    published = counted(kinds, "timestamp", messages=F.count("*"), rejected=F.count_if(F.size("kinds") == 0))
    snapshots = with_snapshot(stage_files).groupBy("snapshot").agg(F.max("written_at").alias("written_at"))
    staged = counted(snapshots, "written_at", snapshots=F.count("*"))
    hours = landed.union(published).union(staged).groupBy("hour").agg(*(F.sum(name).alias(name) for name in names))
    # One row for each hour, some nine thousand a year, is little enough for one task.
    last = F.lag("hour").over(Window.orderBy("hour"))
    idle = (F.unix_seconds("hour") - F.unix_seconds(last)) / 3600 - 1
    return hours.select("hour", *names, F.coalesce(idle, F.lit(0)).cast("bigint").alias("idle_hours"))


def hourly_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour by hour, what the flow of ``tables_dir`` did and which hours it missed."""
    utc_session(spark)
    checkpoint_dir(spark)
    documents = read_landed(spark, f"{tables_dir}/playlist_docs.parquet")
    return activity_by_hour(documents, read_topic(spark, f"{tables_dir}/topic_messages.parquet"), read_stage(spark, tables_dir))
