"""The hourly flow as one job: landed documents to a refreshed final table.

Stages run in order, each starting only after the previous one's write has
committed (every write below is an action that fails the job on error):

1. normalize the documents and write the album, artist and song tables;
2. publish one entity message per row to the stored entity topic;
3. build the catalog from the topic, the row with the smallest
   ``(doc_id, row_label)`` deciding each entity's name and URL;
4. stage the catalog as one CSV file;
5. load that file into the final table by full refresh;
6. move the consumed documents from the landing zone to the archive.

The catalog's survivor rule depends only on the documents, not on when or
how often messages were published, so running the job again gives the
same table even though the topic then holds every message twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcat.operators.conform import conform_messages
from playcat.operators.dedup import keep_one
from playcat.operators.numbering import number_within
from playcat.plans.catalog import CATALOG_SQL_TEMPLATE
from playcat.plans.landing import read_pending
from playcat.plans.normalize import parsed_once, read_run, write_run
from playcat.plans.publish import append_to_stored_topic, messages_of_entities, traced_messages
from playcat.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA
from playcat.session import utc_session
from playcat.sources.csv import read_single_csv, write_single_csv
from playcat.sources.files import move_files
from playcat.sources.tables import refresh_table

DATABASE = "playcat"
# Survivor order of the flow's catalog: the first row of the first document.
DOCUMENT_ORDER = ["doc_id", "row_label"]


def catalog_of_published(stored_topic: DataFrame) -> DataFrame:
    """Numbered catalog of published entity messages, earliest ``(doc_id, row_label)`` winning."""
    traced = traced_messages(stored_topic).select("doc_id", "row_label", F.col("value").cast("binary").alias("value"))
    rows = conform_messages(traced, keep=DOCUMENT_ORDER)
    entities = keep_one(rows, ["SOURCE", "ID"], ["NAME", "URL"], DOCUMENT_ORDER)
    return number_within(entities, "SOURCE", ["NAME", "ID"]).select(*CATALOG_COLUMNS)


def run_hourly(documents: DataFrame, root: str, run_id: str, table: str) -> DataFrame:
    """Run every stage but the archiving over ``documents`` under ``root``; return the refreshed final table."""
    spark = documents.sparkSession
    utc_session(spark)
    root = root.rstrip("/")
    entities = parsed_once(documents)
    write_run(entities, f"{root}/entities", run_id)
    topic = f"{root}/topic"
    append_to_stored_topic(messages_of_entities(entities), topic)
    catalog = catalog_of_published(spark.read.parquet(topic))
    staged = f"{root}/stage/run_id={run_id}"
    write_single_csv(catalog, staged, ["SOURCE", "INDEX"])
    loaded = read_single_csv(spark, staged, CATALOG_SCHEMA).select(
        F.col("SOURCE").alias("Source"),
        F.col("INDEX").cast("string").alias("Index_col"),
        F.col("ID"),
        F.col("NAME").alias("Name"),
        F.col("URL"),
    )
    return refresh_table(loaded, DATABASE, table, f"{root}/final")


def run_hourly_zone(spark: SparkSession, pending: str, archive: str, root: str, run_id: str, table: str) -> DataFrame:
    """Run every stage over the documents waiting in the landing zone, and archive them once the table serves them."""
    final = run_hourly(read_pending(spark, pending), root, run_id, table)
    move_files(spark, read_run(spark, f"{root.rstrip('/')}/entities", "manifest", run_id), pending, archive)
    return final


# Reference SQL (DuckDB dialect) over a view ``playlist_docs``: the final table after a run.
def _end_to_end_sql() -> str:
    from playcat.plans.normalize import NORMALIZED_ALBUMS_SQL, NORMALIZED_ARTISTS_SQL, NORMALIZED_SONGS_SQL

    def kind(label, sql, id_col, name_col, url_col):
        return f"""SELECT doc_id AS "timestamp", row_label AS "partition", 0 AS "offset", '{label}' AS SOURCE,
          trim({id_col}, ' ') AS ID, trim({name_col}, ' ') AS NAME, trim({url_col}, ' ') AS URL
        FROM ({sql}) WHERE trim({id_col}, ' ') IS NOT NULL"""

    conformed = " UNION ALL ".join([
        kind("Album", NORMALIZED_ALBUMS_SQL, "album_id", "name", "url"),
        kind("Artist", NORMALIZED_ARTISTS_SQL, "artist_id", "artist_name", "external_url"),
        kind("Song", NORMALIZED_SONGS_SQL, "song_id", "song_name", "url"),
    ])
    catalog = CATALOG_SQL_TEMPLATE.format(conformed=conformed, dir="ASC")
    return f"""SELECT SOURCE AS Source, CAST("INDEX" AS VARCHAR) AS Index_col, ID, NAME AS Name, URL FROM ({catalog})"""


END_TO_END_SQL = _end_to_end_sql()
