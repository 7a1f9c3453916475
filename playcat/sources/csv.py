"""CSV in one dialect for both sides: comma, ``"`` quotes doubled inside fields, one header line.

Null is written and read as ``\\N`` so that it stays apart from the empty
string, outer whitespace is kept, and records may span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_TOKEN = "\\N"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def write_csv(rows: DataFrame, path: str, *, single_file: bool = False, order: list[str] | None = None) -> None:
    """Replace ``path`` with ``rows`` as CSV.

    ``single_file`` gathers the rows into one ordered file, the layout a
    bulk loader or a person expects; otherwise every partition writes its own
    part in parallel.
    """
    out = rows
    if single_file:
        out = out.repartition(1)
        if order:
            out = out.sortWithinPartitions(*order)
    elif order:
        out = out.sortWithinPartitions(*order)
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, **extra: str) -> DataFrame:
    """Read CSV written in the shared dialect against a fixed ``schema``."""
    return spark.read.schema(schema).options(**READ_OPTIONS).options(**extra).csv(path)


# The export dialect: a null is an empty unquoted field, an empty string is ``""``.
EXPORT_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reading the export back: an unquoted empty field comes back as null and a quoted
# one as the empty string; the null token is set to a NUL character, which no
# field compares equal to unless it is that one character.
EXPORT_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_single_csv(rows: DataFrame, path: str, order: list[str]) -> None:
    """Replace ``path`` with exactly one CSV part file holding ``rows`` in ``order``.

    One file is one task's work, and so is its order: the task sorts what it
    writes, spilling to disk as it needs.
    """
    rows.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").options(**EXPORT_WRITE_OPTIONS).csv(path)


def read_single_csv(spark: SparkSession, path: str, schema: StructType, position: str = "line_no") -> DataFrame:
    """Read an export back in file order, numbering records from 1 in ``position``.

    A multi-line CSV file is never split, so the single file is read by one
    task in order and its row ids are the record positions.
    """
    rows = spark.read.schema(schema).options(**EXPORT_READ_OPTIONS).csv(path)
    if rows.rdd.getNumPartitions() != 1:
        raise ValueError(f"{path} does not hold exactly one CSV file")
    return rows.select((F.monotonically_increasing_id() + 1).alias(position), *schema.fieldNames())
