"""The normalize job: landed raw documents to album, artist and song tables.

Documents are selected by name, parsed once, and turned into per-document
entity arrays (see ``playcat.operators.normalize``). That intermediate is
checkpointed so the JSON is parsed a single time, then exploded into the
three tables, which are written partitioned by ``run_id`` with ``doc_id``
on every row. The per-file manifest is written last: a run whose manifest
exists has committed all three tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcat.operators import normalize as N
from playcat.session import checkpoint_dir, spread_by, utc_session

ENTITY_TABLES = ("albums", "artists", "songs")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed files kept as a table of ``(doc_id, file_path, landed_at, size_bytes, payload)``."""
    return spread_by(spark.read.parquet(path), "doc_id")


def normalized_entities(documents: DataFrame) -> DataFrame:
    """Per-document entity arrays of the landed files that are documents."""
    return N.document_entities(N.select_documents(documents))


def parsed_once(documents: DataFrame) -> DataFrame:
    """Per-document entity arrays, kept so that no step reads the documents again."""
    utc_session(documents.sparkSession)
    checkpoint_dir(documents.sparkSession)
    return normalized_entities(documents).checkpoint(eager=True)


def run_normalize(documents: DataFrame, output_root: str, run_id: str) -> DataFrame:
    """Normalize documents and write the tables of one run; return the manifest."""
    return write_run(parsed_once(documents), output_root, run_id)


def write_run(entities: DataFrame, output_root: str, run_id: str) -> DataFrame:
    """Write the three entity tables and the manifest of one run; return the manifest.

    Tables land in ``{output_root}/{albums,artists,songs}/run_id=...``; a
    rerun of the same ``run_id`` replaces only its own partition. The
    manifest ``{output_root}/manifest/run_id=...`` lists every consumed file
    with its row counts and is written after the tables.
    """
    writers = {"albums": N.albums_of, "artists": N.artists_of, "songs": N.songs_of}
    # Each run has its own folder in a table. One without rows still writes a file with the columns.
    for name in ENTITY_TABLES:
        writers[name](entities).write.mode("overwrite").parquet(f"{output_root}/{name}/run_id={run_id}")
    N.document_counts(entities).write.mode("overwrite").parquet(f"{output_root}/manifest/run_id={run_id}")
    return read_run(entities.sparkSession, output_root, "manifest", run_id)


def read_run(spark: SparkSession, output_root: str, table: str, run_id: str) -> DataFrame:
    """One run's rows of a written table, without the partition column."""
    return spark.read.parquet(f"{output_root}/{table}").where(F.col("run_id") == run_id).drop("run_id")


def normalize_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album table of the landed documents in ``tables_dir``."""
    utc_session(spark)
    return N.albums_of(normalized_entities(read_landed(spark, f"{tables_dir}/playlist_docs.parquet")))


def normalize_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist table of the landed documents in ``tables_dir``."""
    utc_session(spark)
    return N.artists_of(normalized_entities(read_landed(spark, f"{tables_dir}/playlist_docs.parquet")))


def normalize_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song table of the landed documents in ``tables_dir``."""
    utc_session(spark)
    return N.songs_of(normalized_entities(read_landed(spark, f"{tables_dir}/playlist_docs.parquet")))


# Reference SQL (DuckDB dialect) over a view ``playlist_docs``; used by the tests.
_ITEMS_SQL = """
WITH docs AS (
  SELECT doc_id, file_path,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.items') = 'ARRAY'
         THEN payload END AS j
  FROM playlist_docs
  WHERE ends_with(file_path, '.json')
),
items AS (
  SELECT d.doc_id, CAST(u.key AS BIGINT) AS item_pos, u.value AS item, json_extract(u.value, '$.track') AS track
  FROM docs d, json_each(d.j, '$.items') u
  WHERE json_type(u.value, '$.track') = 'OBJECT'
)
"""

NORMALIZED_ALBUMS_SQL = _ITEMS_SQL + """,
a AS (
  SELECT doc_id, item_pos, json_extract(track, '$.album') AS al,
         json_type(track, '$.album') = 'OBJECT' AS ok
  FROM items
),
f AS (
  SELECT doc_id, item_pos AS row_label,
    CASE WHEN ok AND json_type(al, '$.id') = 'VARCHAR' THEN al ->> '$.id' END AS album_id,
    CASE WHEN ok AND json_type(al, '$.name') = 'VARCHAR' THEN al ->> '$.name' END AS name,
    CASE WHEN ok AND json_type(al, '$.release_date') = 'VARCHAR' THEN al ->> '$.release_date' END AS rd,
    CASE WHEN ok AND json_type(al, '$.total_tracks') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(al ->> '$.total_tracks' AS INTEGER) END AS total_tracks,
    CASE WHEN ok AND json_type(al, '$.external_urls') = 'OBJECT' AND json_type(al, '$.external_urls.open') = 'VARCHAR'
         THEN al ->> '$.external_urls.open' END AS url
  FROM a
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id, album_id ORDER BY row_label) AS rk FROM f
)
SELECT doc_id, row_label, album_id, name,
  CASE WHEN regexp_full_match(rd, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?') AND NOT starts_with(rd, '0000')
       THEN CAST(try_strptime(CASE length(rd) WHEN 4 THEN rd || '-01-01' WHEN 7 THEN rd || '-01' ELSE rd END, '%Y-%m-%d') AS DATE)
  END AS release_date,
  total_tracks, url
FROM r WHERE rk = 1
"""

NORMALIZED_ARTISTS_SQL = _ITEMS_SQL + """,
c AS (
  SELECT i.doc_id, i.item_pos, CAST(e.key AS BIGINT) AS apos, e.value AS a
  FROM items i, json_each(i.track, '$.artists') e
  WHERE json_type(i.track, '$.artists') = 'ARRAY' AND json_type(e.value) <> 'NULL'
),
n AS (
  SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY item_pos, apos) - 1 AS row_label,
    CASE WHEN json_type(a) = 'OBJECT' AND json_type(a, '$.id') = 'VARCHAR' THEN a ->> '$.id' END AS artist_id,
    CASE WHEN json_type(a) = 'OBJECT' AND json_type(a, '$.name') = 'VARCHAR' THEN a ->> '$.name' END AS artist_name,
    CASE WHEN json_type(a) = 'OBJECT' AND json_type(a, '$.href') = 'VARCHAR' THEN a ->> '$.href' END AS external_url
  FROM c
),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id, artist_id ORDER BY row_label) AS rk FROM n)
SELECT doc_id, CAST(row_label AS BIGINT) AS row_label, artist_id, artist_name, external_url FROM r WHERE rk = 1
"""

NORMALIZED_SONGS_SQL = _ITEMS_SQL + """
SELECT doc_id, item_pos AS row_label,
  CASE WHEN json_type(track, '$.id') = 'VARCHAR' THEN track ->> '$.id' END AS song_id,
  CASE WHEN json_type(track, '$.name') = 'VARCHAR' THEN track ->> '$.name' END AS song_name,
  CASE WHEN json_type(track, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN try_cast(track ->> '$.duration_ms' AS BIGINT) END AS duration_ms,
  CASE WHEN json_type(track, '$.external_urls') = 'OBJECT' AND json_type(track, '$.external_urls.open') = 'VARCHAR'
       THEN track ->> '$.external_urls.open' END AS url,
  CASE WHEN json_type(track, '$.popularity') IN ('BIGINT', 'UBIGINT') THEN try_cast(track ->> '$.popularity' AS INTEGER) END AS popularity,
  CASE WHEN json_type(item, '$.added_at') = 'VARCHAR'
        AND regexp_full_match(item ->> '$.added_at', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
       THEN CAST(try_cast(item ->> '$.added_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS song_added
FROM items
"""

DOCUMENT_COUNTS_SQL = f"""
WITH al AS (SELECT doc_id, count(*) AS n FROM ({NORMALIZED_ALBUMS_SQL}) GROUP BY doc_id),
ar AS (SELECT doc_id, count(*) AS n FROM ({NORMALIZED_ARTISTS_SQL}) GROUP BY doc_id),
so AS (SELECT doc_id, count(*) AS n FROM ({NORMALIZED_SONGS_SQL}) GROUP BY doc_id)
SELECT d.doc_id, d.file_path,
  CAST(coalesce(al.n, 0) AS BIGINT) AS albums,
  CAST(coalesce(ar.n, 0) AS BIGINT) AS artists,
  CAST(coalesce(so.n, 0) AS BIGINT) AS songs
FROM playlist_docs d
LEFT JOIN al ON al.doc_id = d.doc_id
LEFT JOIN ar ON ar.doc_id = d.doc_id
LEFT JOIN so ON so.doc_id = d.doc_id
WHERE ends_with(d.file_path, '.json')
"""
