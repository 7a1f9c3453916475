"""Entity messages to catalog-shaped rows.

A message value is UTF-8 JSON holding the fields of an album, an artist, a
song, or several of them at once. It yields one row per kind whose id field
is present, in a single pass over the topic: the kinds are routed with an
``inline`` over an array of structs instead of three scans and a union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcat.functions import json as J
from playcat.schemas import KINDS, EntityKind
from playcat.functions.rows import inline_rows

# Position columns kept beside each conformed row, for arrival ordering.
POSITION_COLUMNS = ["partition", "offset", "timestamp"]
# SQL type of the per-message array of catalog-shaped rows.
KIND_ROWS_TYPE = "array<struct<SOURCE:string,ID:string,NAME:string,URL:string>>"


def message_object(value: Column) -> Column:
    """VARIANT of a message value whose JSON top level is an object, else null."""
    text = value.cast("string")
    return J.parse_json_object(F.when(F.is_valid_utf8(text), text))


def space_trim(c: Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs and other spaces stay."""
    return F.btrim(c, F.lit(" "))


def text_field(v: Column, name: str, text: Column) -> Column:
    """A message field as text: strings as they are, numbers and booleans as their text."""
    return space_trim(J.member_text(v, name, text))


def _kind_struct(fields: dict[str, Column], kind: EntityKind) -> Column:
    return F.struct(
        F.lit(kind.label).alias("SOURCE"),
        fields[kind.id_field].alias("ID"),
        fields[kind.name_field].alias("NAME"),
        fields[kind.url_field].alias("URL"),
    )


def message_kinds(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per message: ``keep`` columns and ``kinds``, its catalog-shaped structs with a non-null id.

    Messages with a null value, non-JSON text or a non-object top level get
    an empty array, so callers can count them as rejected. The value is
    parsed once and each field read once into its own column before the
    structs are built: expressions under ``filter`` are evaluated without
    sharing, so anything left inside them would be computed per reference.
    """
    keep = POSITION_COLUMNS if keep is None else keep
    names = sorted({f for k in KINDS for f in (k.id_field, k.name_field, k.url_field)})
    parsed = messages.select(*keep, message_object(F.col("value")).alias("_v"), F.col("value").cast("string").alias("_t"))
    read = parsed.select(*keep, *[text_field(F.col("_v"), n, F.col("_t")).alias(f"_f{i}") for i, n in enumerate(names)])
    fields = {n: F.col(f"_f{i}") for i, n in enumerate(names)}
    structs = F.array(*[_kind_struct(fields, k) for k in KINDS])
    kinds = F.coalesce(F.filter(structs, lambda s: s["ID"].isNotNull()), F.array().cast(KIND_ROWS_TYPE))
    return read.select(*keep, kinds.alias("kinds"))


def conform_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One ``(SOURCE, ID, NAME, URL)`` row per message and carried kind with a non-null id.

    Messages with a null value, non-JSON text or a non-object top level give
    nothing. ``keep`` names envelope columns carried along (default: the
    partition, offset and timestamp used for arrival order).
    """
    keep = POSITION_COLUMNS if keep is None else keep
    return inline_rows(message_kinds(messages, keep), keep, F.col("kinds"), "SOURCE")
