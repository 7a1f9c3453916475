"""Column layouts shared by the jobs: message fields, catalog rows and entity kinds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CATALOG_COLUMNS = ["SOURCE", "INDEX", "ID", "NAME", "URL"]

CATALOG_SCHEMA = StructType(
    [
        StructField("SOURCE", StringType(), False),
        StructField("INDEX", LongType(), False),
        StructField("ID", StringType(), True),
        StructField("NAME", StringType(), True),
        StructField("URL", StringType(), True),
    ]
)

# Column layout of the final table; the load maps catalog columns by position.
FINAL_TABLE_SCHEMA = StructType(
    [
        StructField("Source", StringType(), True),
        StructField("Index_col", StringType(), True),
        StructField("ID", StringType(), True),
        StructField("Name", StringType(), True),
        StructField("URL", StringType(), True),
    ]
)


@dataclass(frozen=True)
class EntityKind:
    """How one entity kind appears in a flat message: its label and the fields for ID, NAME, URL."""

    label: str
    id_field: str
    name_field: str
    url_field: str


# The three kinds a message can carry, in catalog order.
ALBUM = EntityKind("Album", "album_id", "name", "url")
ARTIST = EntityKind("Artist", "artist_id", "artist_name", "external_url")
SONG = EntityKind("Song", "song_id", "song_name", "url")
KINDS = (ALBUM, ARTIST, SONG)

# Typed message fields, as far as the jobs read them.
MESSAGE_FIELD_TYPES = {
    "album_id": StringType(),
    "name": StringType(),
    "url": StringType(),
    "total_tracks": IntegerType(),
    "release_date": StringType(),
    "artist_id": StringType(),
    "artist_name": StringType(),
    "external_url": StringType(),
    "song_id": StringType(),
    "song_name": StringType(),
    "popularity": IntegerType(),
    "song_added": TimestampType(),
    "duration_ms": LongType(),
}
