"""Raw playlist documents to album, artist and song rows.

A document is one landed API response: an object with an ``items`` array.
All per-document work (picking items, numbering credits, keeping the first
album or artist per id) happens inside the document's own row with array
functions, so normalizing needs no shuffle at all: the scan, the parse and
the explode run as one narrow stage, and a document's rows never leave the
task that read it. Duplicates are found by sorting the document's small
array on ``(id, position)`` and keeping each run's first element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcat.functions import json as J
from playcat.functions.datetime import parse_instant, parse_release_date
from playcat.functions.links import playlist_id_of_href
from playcat.functions.rows import inline_rows

DOCUMENT_SUFFIX = ".json"

ALBUM_COLUMNS = ["doc_id", "row_label", "album_id", "name", "release_date", "total_tracks", "url"]
ARTIST_COLUMNS = ["doc_id", "row_label", "artist_id", "artist_name", "external_url"]
SONG_COLUMNS = ["doc_id", "row_label", "song_id", "song_name", "duration_ms", "url", "popularity", "song_added"]


def is_document_name(path: Column) -> Column:
    """True when the file name (after the last '/') ends in '.json', case-sensitively."""
    return F.substring_index(path, "/", -1).endswith(DOCUMENT_SUFFIX)


def _open_url(obj: Column) -> Column:
    """``external_urls.open`` of an object, when both levels have the right JSON kinds."""
    return J.as_string(J.member(J.member(obj, "external_urls"), "open"))


def items_of(doc: Column) -> Column:
    """Array of ``(item_pos, item, track)`` for every item whose track is an object."""
    items = J.as_array(J.member(doc, "items"))
    tagged = F.transform(
        items,
        lambda x, i: F.struct(i.cast("bigint").alias("item_pos"), x.alias("item"), J.member(x, "track").alias("track")),
    )
    return F.filter(tagged, lambda t: J.is_object(t["track"]))


def _first_per_key(ordered: Column, key: str) -> Column:
    """Keep the first element of each run of equal ``key`` in an array sorted on ``(key, position)``.

    ``ordered`` must be a column of an earlier projection, not an expression:
    the lambda reads the previous element from it once per element, and an
    expression there would be evaluated again for every element.
    """
    return F.filter(
        ordered,
        lambda e, j: (j == 0) | ~F.get(ordered, j - 1)[key].eqNullSafe(e[key]),
    )


def _album_rows(items: Column) -> Column:
    def one(t: Column) -> Column:
        album = J.member(t["track"], "album")
        return F.struct(
            J.as_string(J.member(album, "id")).alias("album_id"),
            t["item_pos"].alias("row_label"),
            J.as_string(J.member(album, "name")).alias("name"),
            parse_release_date(J.as_string(J.member(album, "release_date"))).alias("release_date"),
            J.as_integer(J.member(album, "total_tracks"), "int").alias("total_tracks"),
            _open_url(album).alias("url"),
        )

    return F.transform(items, one)


def _credits(items: Column) -> Column:
    """Every non-null artist element of every item, in item then array order, numbered from 0."""
    per_item = F.transform(
        items,
        lambda t: F.filter(
            F.coalesce(J.as_array(J.member(t["track"], "artists")), F.array().cast("array<variant>")),
            lambda a: J.is_no_null(a),
        ),
    )
    flat = F.flatten(per_item)

    def one(a: Column, n: Column) -> Column:
        return F.struct(
            J.as_string(J.member(a, "id")).alias("artist_id"),
            n.cast("bigint").alias("row_label"),
            J.as_string(J.member(a, "name")).alias("artist_name"),
            J.as_string(J.member(a, "href")).alias("external_url"),
        )

    return F.transform(flat, one)


def _song_rows(items: Column) -> Column:
    def one(t: Column) -> Column:
        track = t["track"]
        return F.struct(
            t["item_pos"].alias("row_label"),
            J.as_string(J.member(track, "id")).alias("song_id"),
            J.as_string(J.member(track, "name")).alias("song_name"),
            J.as_integer(J.member(track, "duration_ms"), "bigint").alias("duration_ms"),
            _open_url(track).alias("url"),
            J.as_integer(J.member(track, "popularity"), "int").alias("popularity"),
            parse_instant(J.as_string(J.member(t["item"], "added_at"))).alias("song_added"),
        )

    return F.transform(items, one)


def document_entities(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``file_path``, its playlist's id and its album, artist and song row arrays.

    Unusable payloads (not JSON, not an object, no ``items`` array) give
    empty arrays, so every document stays visible with zero rows.
    """
    parsed = documents.select("doc_id", "file_path", J.parse_json_object(F.col("payload")).alias("_doc"))
    items = F.coalesce(items_of(F.col("_doc")), F.array())
    href = J.as_string(J.member(F.col("_doc"), "href"))
    staged = parsed.select("doc_id", "file_path", playlist_id_of_href(href).alias("playlist_id"), items.alias("_items"))
    sorted_rows = staged.select(
        "doc_id",
        "file_path",
        "playlist_id",
        F.array_sort(_album_rows(F.col("_items"))).alias("_albums"),
        F.array_sort(_credits(F.col("_items"))).alias("_artists"),
        _song_rows(F.col("_items")).alias("_songs"),
    )
    empty = F.array()
    return sorted_rows.select(
        "doc_id",
        "file_path",
        "playlist_id",
        F.coalesce(_first_per_key(F.col("_albums"), "album_id"), empty).alias("albums"),
        F.coalesce(_first_per_key(F.col("_artists"), "artist_id"), empty).alias("artists"),
        F.coalesce(F.col("_songs"), empty).alias("songs"),
    )


def select_documents(landed: DataFrame) -> DataFrame:
    """Landed files that are documents: names ending in '.json'."""
    return landed.where(is_document_name(F.col("file_path")))


def albums_of(entities: DataFrame) -> DataFrame:
    return inline_rows(entities, ["doc_id"], F.col("albums"), "row_label").select(*ALBUM_COLUMNS)


def artists_of(entities: DataFrame) -> DataFrame:
    return inline_rows(entities, ["doc_id"], F.col("artists"), "row_label").select(*ARTIST_COLUMNS)


def songs_of(entities: DataFrame) -> DataFrame:
    return inline_rows(entities, ["doc_id"], F.col("songs"), "row_label").select(*SONG_COLUMNS)


def document_counts(entities: DataFrame) -> DataFrame:
    """Per document: how many album, artist and song rows it gives."""
    return entities.select(
        "doc_id",
        "file_path",
        F.size("albums").cast("bigint").alias("albums"),
        F.size("artists").cast("bigint").alias("artists"),
        F.size("songs").cast("bigint").alias("songs"),
    )
