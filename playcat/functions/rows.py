"""Rows from arrays of structs without a second evaluation of the array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def inline_rows(df: DataFrame, keep: list[str], arr: Column, marker: str) -> DataFrame:
    """One row per element of ``arr`` beside the ``keep`` columns; an empty or null array gives none.

    ``marker`` names a field that is never null in an element. A plain
    ``inline`` lets the optimizer infer a ``size(arr) > 0`` filter and push
    it, with the whole array expression, below the projections that build
    the array, where it is evaluated a second time and without generated
    code. ``inline_outer`` infers nothing; its one all-null row for an empty
    array is dropped by the check on ``marker``.
    """
    return df.select(*keep, F.inline_outer(arr)).where(F.col(marker).isNotNull())
