"""The catalog job: every entity message of the topic to one numbered catalog.

Messages are parsed and routed to album, artist and song rows in one pass,
deduplicated per ``(SOURCE, ID)`` keeping the whole payload of one message,
numbered 1..n by name within each kind, and written as CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcat.operators.conform import conform_messages
from playcat.operators.dedup import keep_one
from playcat.operators.numbering import number_within
from playcat.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA
from playcat.session import scratch_path, utc_session
from playcat.sources.csv import read_single_csv, write_csv, write_single_csv
from playcat.sources.topic import read_topic

# Arrival order of messages: producer time, then partition and offset.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def catalog_from_messages(messages: DataFrame, latest: bool = False) -> DataFrame:
    """Deduplicated, numbered catalog ``(SOURCE, INDEX, ID, NAME, URL)`` of a message batch.

    The earliest message per entity gives its name and URL, or the latest
    one with ``latest=True``. Names sort in code-point order, nulls first,
    and the id breaks ties.
    """
    rows = conform_messages(messages, keep=ARRIVAL_ORDER)
    entities = keep_one(rows, ["SOURCE", "ID"], ["NAME", "URL"], ARRIVAL_ORDER, latest=latest)
    numbered = number_within(entities, "SOURCE", ["NAME", "ID"])
    return numbered.select(*CATALOG_COLUMNS)


def run_catalog(
    spark: SparkSession,
    topic_path: str,
    output_path: str,
    *,
    latest: bool = False,
    fmt: str = "parquet",
    single_file: bool = False,
) -> DataFrame:
    """Read the whole topic, build the catalog, replace ``output_path`` with it as CSV.

    Returns the catalog; it is backed by the checkpointed numbering layout,
    so reading it again does not re-read the topic.
    """
    utc_session(spark)
    catalog = catalog_from_messages(read_topic(spark, topic_path, fmt=fmt), latest=latest)
    write_csv(catalog, output_path, single_file=single_file, order=["SOURCE", "INDEX"])
    return catalog


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog of the stored topic dump in ``tables_dir``, earliest message wins."""
    out = scratch_path(spark, "catalog")
    return run_catalog(spark, f"{tables_dir}/topic_messages.parquet", out)


def catalog_latest_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog of the stored topic dump in ``tables_dir``, latest message wins."""
    out = scratch_path(spark, "catalog-latest")
    return run_catalog(spark, f"{tables_dir}/topic_messages.parquet", out, latest=True)


def export_catalog(spark: SparkSession, topic_path: str, output_path: str, *, fmt: str = "parquet") -> DataFrame:
    """Replace ``output_path`` with the catalog as one CSV file, albums then artists then songs by INDEX.

    Returns the file read back, with each record's position as ``line_no``.
    """
    utc_session(spark)
    catalog = catalog_from_messages(read_topic(spark, topic_path, fmt=fmt))
    write_single_csv(catalog, output_path, ["SOURCE", "INDEX"])
    return read_single_csv(spark, output_path, CATALOG_SCHEMA)


def export_catalog_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog of the stored topic dump in ``tables_dir`` exported as one CSV file and read back."""
    return export_catalog(spark, f"{tables_dir}/topic_messages.parquet", scratch_path(spark, "export"))


def conformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the stored topic dump as catalog-shaped rows, before dedup."""
    utc_session(spark)
    rows = conform_messages(read_topic(spark, f"{tables_dir}/topic_messages.parquet"))
    return rows.select("partition", "offset", "timestamp", "SOURCE", "ID", "NAME", "URL")


# Reference SQL (DuckDB dialect) over a view ``topic_messages``; used by the tests.
# Message fields after parsing and trimming, one row per topic row (``fields``).
MESSAGE_FIELDS_SQL = """
WITH obj AS (
  SELECT "partition", "offset", "timestamp", CAST(decode(value) AS VARCHAR) AS j
  FROM topic_messages
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
),
fields AS (
  SELECT "partition", "offset", "timestamp",
    CASE WHEN json_type(j, '$.album_id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN') THEN trim(json_extract_string(j, '$.album_id'), ' ') END AS album_id,
    CASE WHEN json_type(j, '$.name') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN') THEN trim(json_extract_string(j, '$.name'), ' ') END AS name,
    CASE WHEN json_type(j, '$.url') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN') THEN trim(json_extract_string(j, '$.url'), ' ') END AS url,
    CASE WHEN json_type(j, '$.artist_id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN') THEN trim(json_extract_string(j, '$.artist_id'), ' ') END AS artist_id,
    CASE WHEN json_type(j, '$.artist_name') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN') THEN trim(json_extract_string(j, '$.artist_name'), ' ') END AS artist_name,
    CASE WHEN json_type(j, '$.external_url') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN') THEN trim(json_extract_string(j, '$.external_url'), ' ') END AS external_url,
    CASE WHEN json_type(j, '$.song_id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN') THEN trim(json_extract_string(j, '$.song_id'), ' ') END AS song_id,
    CASE WHEN json_type(j, '$.song_name') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN') THEN trim(json_extract_string(j, '$.song_name'), ' ') END AS song_name
  FROM obj
)
SELECT * FROM fields
"""

CONFORMED_MESSAGES_SQL = f"""
WITH fields AS ({MESSAGE_FIELDS_SQL})
SELECT "partition", "offset", "timestamp", 'Album' AS SOURCE, album_id AS ID, name AS NAME, url AS URL FROM fields WHERE album_id IS NOT NULL
UNION ALL
SELECT "partition", "offset", "timestamp", 'Artist', artist_id, artist_name, external_url FROM fields WHERE artist_id IS NOT NULL
UNION ALL
SELECT "partition", "offset", "timestamp", 'Song', song_id, song_name, url FROM fields WHERE song_id IS NOT NULL
"""

CATALOG_SQL_TEMPLATE = """
WITH rows AS ({conformed}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY SOURCE, ID ORDER BY "timestamp" {dir}, "partition" {dir}, "offset" {dir}) AS rk
  FROM rows
)
SELECT SOURCE,
  CAST(row_number() OVER (PARTITION BY SOURCE ORDER BY NAME ASC NULLS FIRST, ID ASC) AS BIGINT) AS "INDEX",
  ID, NAME, URL
FROM ranked WHERE rk = 1
"""

# Catalog where the earliest message per entity decides name and URL.
EARLIEST_CATALOG_SQL = CATALOG_SQL_TEMPLATE.format(conformed=CONFORMED_MESSAGES_SQL, dir="ASC")
# Catalog where the latest message per entity decides name and URL.
LATEST_CATALOG_SQL = CATALOG_SQL_TEMPLATE.format(conformed=CONFORMED_MESSAGES_SQL, dir="DESC")
# The exported file read back: catalog rows numbered in file order.
EXPORT_CATALOG_SQL = f"""
SELECT row_number() OVER (ORDER BY SOURCE, "INDEX") AS line_no, SOURCE, "INDEX", ID, NAME, URL
FROM ({EARLIEST_CATALOG_SQL}) c
"""
