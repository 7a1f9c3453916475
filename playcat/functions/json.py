"""Typed access to JSON text through Spark's VARIANT type.

Payloads and message values are parsed once with ``try_parse_json``; fields
are then read by path. The JSON kind of a value (string, integer, number,
boolean, null, object, array) decides how it is converted, so that a number
never silently becomes a string where a string is required, and an object
never leaks into a text column as its JSON source.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON kinds reported by the profiling jobs, in their sorted order.
JSON_KINDS = ("array", "boolean", "integer", "null", "number", "object", "string")

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_OBJECT_START = r"^[ \t\r\n]*\{"


def parse_json(text: Column) -> Column:
    """VARIANT of any valid JSON text, else null."""
    return F.try_parse_json(text)


def is_single_json_value(text: Column) -> Column:
    """True when the whole text is exactly one JSON value, with nothing after it.

    The parsers behind ``try_parse_json`` and ``from_json`` stop after the
    first value and ignore what follows, so ``{"a": 1}}`` would pass them.
    Wrapping the text as the first element of an array and asking for the
    array's length makes the parser read past the value: trailing text or
    a second value then gives null or a wrong length.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((one == 1) & (two == 2), F.lit(False))


def is_json_object_text(text: Column) -> Column:
    """True when the text is one valid JSON value whose top level is an object."""
    return F.coalesce(text.rlike(_OBJECT_START), F.lit(False)) & is_single_json_value(text)


def parse_json_object(text: Column) -> Column:
    """VARIANT of JSON text whose top level is an object, else null."""
    return F.when(is_json_object_text(text), F.try_parse_json(text))


def field_path(name: str) -> str:
    """JSONPath of one object member, quoting names that need it."""
    if name.replace("_", "a").isalnum() and not name[:1].isdigit():
        return "$." + name
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return "$['" + escaped + "']"


def member(v: Column, name: str) -> Column:
    """The VARIANT value of member ``name``; SQL null when it is missing or ``v`` is no object."""
    return F.variant_get(v, field_path(name), "variant")


def kind(value: Column) -> Column:
    """JSON kind of a VARIANT value, or null when the value is missing.

    Read from the value's stored type: integers are kept as BIGINT or, beyond
    its range, as a DECIMAL of scale 0; other numbers, 12.0 included, as DECIMAL
    or DOUBLE.
    """
    t = F.schema_of_variant(value)
    beyond_bigint = t.rlike(r"^DECIMAL\([0-9]+,0\)$") & F.try_variant_get(value, "$", "bigint").isNull()
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t.isin(*_INTEGER_TYPES) | beyond_bigint, "integer")
        .otherwise("number")
    )


# The checks below name ``value`` as seldom as they can: within array functions Spark works it out anew for each mention.


def as_string(value: Column) -> Column:
    """Text of a JSON string; null for every other kind."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# The members before one that is looked for, as far as their values are no objects or arrays.
_PLAIN_MEMBERS = r"^\s*\{(?:\s*" + _STRING + r"\s*:\s*(?:" + _STRING + r'|[^"{}\[\],\s]++)\s*,)*\s*'


def number_source(text: Column, name: str) -> Column:
    """A number as the text of a flat JSON object writes it, the last of repeated names; null where it is not found."""
    number = F.regexp_extract(text, _PLAIN_MEMBERS + '"' + re.escape(name) + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.nullif(number, F.lit(""))


def member_text(v: Column, name: str, text: Column) -> Column:
    """Text of a string, number or boolean member of the object ``v`` parsed from ``text``; null for other kinds.

    VARIANT keeps a number's value and not its digits, which tell ids such as 1.50
    and 1.5 apart, so they come from the text. Only numbers cost this second look.
    """
    value = member(v, name)
    plain = F.try_variant_get(value, "$", "string")
    kind_of = kind(value)
    return F.when(kind_of.isin("string", "boolean"), plain).when(
        kind_of.isin("integer", "number"), F.coalesce(number_source(text, name), plain)
    )


def as_integer(value: Column, sql_type: str = "bigint") -> Column:
    """Value of a JSON integer that fits ``sql_type``, ``bigint`` or a smaller type; null for every other kind."""
    return F.when(F.schema_of_variant(value).isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", sql_type))


def as_array(value: Column) -> Column:
    """ARRAY<VARIANT> of a JSON array; null for every other kind."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_object(value: Column) -> Column:
    """True when the VARIANT value is a JSON object."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def is_no_null(value: Column) -> Column:
    """True when the VARIANT value is anything but a JSON null; null when it is missing."""
    return F.schema_of_variant(value) != "VOID"
