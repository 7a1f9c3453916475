"""Strict parsing and formatting of the dates and instants found in the payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with a mandatory zone: Z or +HH:mm / -HH:mm, optional fraction.
INSTANT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Release dates come as a year, a year and month, or a full date.
RELEASE_DATE_SHAPE = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?\z"


def parse_instant(text: Column) -> Column:
    """UTC instant of zoned ISO-8601 text; null for other shapes or impossible dates."""
    return F.when(text.rlike(INSTANT_SHAPE), text.try_cast("timestamp"))


def parse_release_date(text: Column) -> Column:
    """Date of ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` text.

    A year alone means January 1 and a month alone its first day. Other text,
    year 0000 and impossible dates give null.
    """
    padded = (
        F.when(F.length(text) == 4, F.concat(text, F.lit("-01-01")))
        .when(F.length(text) == 7, F.concat(text, F.lit("-01")))
        .otherwise(text)
    )
    ok = text.rlike(RELEASE_DATE_SHAPE) & ~text.startswith("0000")
    return F.when(ok, F.try_to_date(padded, "yyyy-MM-dd"))


def format_utc(ts: Column, pattern: str) -> Column:
    """Render an instant as UTC wall time, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)
