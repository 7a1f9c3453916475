"""Document-level views of the landing zone: items, credits, repeated landings, playlist links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcat.functions import json as J
from playcat.functions.links import link_id
from playcat.operators import items as I
from playcat.operators.normalize import select_documents
from playcat.plans.normalize import _ITEMS_SQL, read_landed
from playcat.session import utc_session


def playlist_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of every landed document with its track, album and artist ids."""
    utc_session(spark)
    return I.playlist_items(select_documents(read_landed(spark, f"{tables_dir}/playlist_docs.parquet")))


def artist_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every artist credit of every item of the landed documents, repeats kept."""
    utc_session(spark)
    return I.artist_credits(select_documents(read_landed(spark, f"{tables_dir}/playlist_docs.parquet")))


def duplicate_documents_of(documents: DataFrame) -> DataFrame:
    """Documents whose parsed JSON equals that of an earlier document, with the first one's id.

    The canonical form is the VARIANT rendering of the payload, which sorts
    object keys and drops insignificant spacing while keeping values, array
    order and text exactly. Its SHA-256 digest is the grouping key, so the
    shuffle moves 32 bytes per document instead of the payload. The first
    document of each group comes from a ``min_by`` aggregate with a
    partial phase, and is joined back by key, which AQE splits when one
    payload was landed very many times.
    """
    docs = select_documents(documents)
    parsed = F.when(J.is_single_json_value(F.col("payload")), F.try_parse_json("payload"))
    keyed = docs.select(
        "doc_id", "file_path", "landed_at", F.sha2(F.to_json(parsed), 256).alias("_key")
    ).where(F.col("_key").isNotNull())
    firsts = keyed.groupBy("_key").agg(
        F.min_by("doc_id", F.struct("landed_at", "doc_id")).alias("first_doc_id"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 1)
    joined = keyed.join(firsts, "_key")
    return joined.where(F.col("doc_id") != F.col("first_doc_id")).select("doc_id", "file_path", "first_doc_id")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated landings among the documents in ``tables_dir``."""
    utc_session(spark)
    return duplicate_documents_of(read_landed(spark, f"{tables_dir}/playlist_docs.parquet"))


def playlist_link_ids_of(playlists: DataFrame) -> DataFrame:
    """Per registered playlist: the id its link names, and whether it is the registered id."""
    lid = link_id(F.col("link"))
    matches = F.when(F.col("link").isNotNull(), F.coalesce(lid == F.col("playlist_id"), F.lit(False)))
    return playlists.select("playlist_id", lid.alias("link_id"), matches.alias("matches"))


def playlist_link_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link ids of the registered playlists in ``tables_dir``."""
    return playlist_link_ids_of(spark.read.parquet(f"{tables_dir}/playlists.parquet"))


# Reference SQL (DuckDB dialect) over views ``playlist_docs`` and ``playlists``; used by the tests.
_STR = "CASE WHEN json_type({o}, '$.{f}') = 'VARCHAR' THEN {o} ->> '$.{f}' END"

PLAYLIST_ITEMS_SQL = _ITEMS_SQL + f"""
SELECT i.doc_id, i.item_pos,
  CASE WHEN json_type(d.payload, '$.href') = 'VARCHAR' AND contains(d.payload ->> '$.href', '/playlists/')
       THEN regexp_extract(d.payload ->> '$.href', '/playlists/([^/?]*)', 1) END AS playlist_id,
  CASE WHEN json_type(item, '$.added_at') = 'VARCHAR'
        AND regexp_full_match(item ->> '$.added_at', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
       THEN CAST(try_cast(item ->> '$.added_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS added_at,
  {_STR.format(o="track", f="id")} AS track_id,
  {_STR.format(o="track", f="name")} AS track_name,
  CASE WHEN json_type(track, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN try_cast(track ->> '$.duration_ms' AS BIGINT) END AS duration_ms,
  CASE WHEN json_type(track, '$.popularity') IN ('BIGINT', 'UBIGINT') THEN try_cast(track ->> '$.popularity' AS INTEGER) END AS popularity,
  CASE WHEN json_type(track, '$.album') = 'OBJECT' THEN {_STR.format(o="json_extract(track, '$.album')", f="id")} END AS album_id,
  CASE WHEN json_type(track, '$.album') = 'OBJECT' THEN {_STR.format(o="json_extract(track, '$.album')", f="name")} END AS album_name,
  CASE WHEN json_type(track, '$.album') = 'OBJECT' THEN {_STR.format(o="json_extract(track, '$.album')", f="release_date")} END AS release_text,
  CASE WHEN json_type(track, '$.artists') = 'ARRAY' THEN
    list_transform(
      list_filter(CAST(json_extract(track, '$.artists') AS JSON[]), lambda a: json_type(a) <> 'NULL'),
      lambda a: CASE WHEN json_type(a) = 'OBJECT' AND json_type(a, '$.id') = 'VARCHAR' THEN a ->> '$.id' END)
  ELSE CAST([] AS VARCHAR[]) END AS artist_ids
FROM items i JOIN playlist_docs d ON d.doc_id = i.doc_id
"""

ARTIST_CREDITS_SQL = _ITEMS_SQL + """
SELECT i.doc_id, i.item_pos, CAST(e.key AS BIGINT) AS artist_pos,
  CASE WHEN json_type(i.track, '$.id') = 'VARCHAR' THEN i.track ->> '$.id' END AS track_id,
  CASE WHEN json_type(e.value) = 'OBJECT' AND json_type(e.value, '$.id') = 'VARCHAR' THEN e.value ->> '$.id' END AS artist_id,
  CASE WHEN json_type(e.value) = 'OBJECT' AND json_type(e.value, '$.name') = 'VARCHAR' THEN e.value ->> '$.name' END AS artist_name,
  CASE WHEN json_type(e.value) = 'OBJECT' AND json_type(e.value, '$.href') = 'VARCHAR' THEN e.value ->> '$.href' END AS external_url
FROM items i, json_each(i.track, '$.artists') e
WHERE json_type(i.track, '$.artists') = 'ARRAY' AND json_type(e.value) <> 'NULL'
"""

PLAYLIST_LINK_IDS_SQL = """
WITH l AS (SELECT playlist_id, link, trim(link, ' ') AS t FROM playlists),
x AS (
  SELECT playlist_id, link,
    CASE WHEN t IS NULL THEN NULL
         WHEN NOT contains(t, '//') THEN string_split(t, ':')[-1]
         ELSE list_filter(string_split(regexp_extract(t, '^[^/]*//[^/?]*(/[^?]*)?', 1), '/'), lambda s: s <> '')[-1]
    END AS link_id
  FROM l
)
SELECT playlist_id, link_id, CASE WHEN link IS NULL THEN NULL ELSE coalesce(link_id = playlist_id, false) END AS matches
FROM x
"""
