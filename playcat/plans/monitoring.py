"""Monitoring of catalog runs: counts per entity kind, name drift and redelivery.

All of these read the same topic as the catalog job and reuse its parsing,
routing and trimming, so their numbers describe exactly what the catalog
saw. Each is a single aggregation with a map-side partial phase: a hot
entity or playlist key is collapsed inside every map task before the
shuffle, and no group's rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcat.operators.conform import conform_messages, message_kinds
from playcat.plans.catalog import ARRIVAL_ORDER
from playcat.plans.catalog import CONFORMED_MESSAGES_SQL as _CONFORMED
from playcat.plans.catalog import MESSAGE_FIELDS_SQL as _FIELDS
from playcat.schemas import KINDS
from playcat.session import scratch_path, utc_session
from playcat.sources.topic import read_topic
from playcat.functions.rows import inline_rows

ALL = "ALL"
METRIC_COLUMNS = ["SOURCE", "read", "rejected", "candidates", "duplicates", "kept"]


def _per_kind(agg_row: DataFrame, rows: list[Column]) -> DataFrame:
    """Stack the struct columns of a one-row aggregate into one row each."""
    return agg_row.select(F.inline(F.array(*rows)))


def metric_rows(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per message: its candidate ``(SOURCE, ID)`` rows plus one marker row with a null SOURCE.

    The marker's ID says whether the message gave any candidate
    (``accepted``) or none (``rejected``). ``keep`` names envelope columns
    carried along.
    """
    keep = keep or []
    routed = message_kinds(messages, keep=keep)
    marker = F.struct(
        F.lit(None).cast("string").alias("SOURCE"),
        F.when(F.size("kinds") == 0, "rejected").otherwise("accepted").alias("ID"),
        F.lit(None).cast("string").alias("NAME"),
        F.lit(None).cast("string").alias("URL"),
    )
    return inline_rows(routed, keep, F.concat(F.col("kinds"), F.array(marker)), "ID")


def run_metrics_of(messages: DataFrame) -> DataFrame:
    """Per kind and for ``ALL``: rows read, rejected, candidates, duplicates and kept.

    Every message contributes its candidate rows plus one marker row that
    says whether it gave any; the marker rows of all messages collapse into
    two groups map-side. One distinct-id aggregate then feeds one global
    aggregate of conditional sums, so the topic is read once.
    """
    per_id = metric_rows(messages).groupBy("SOURCE", "ID").agg(F.count(F.lit(1)).alias("n"))
    return metrics_of_counts(per_id)


def metrics_of_counts(per_id: DataFrame) -> DataFrame:
    """Run metrics from row counts ``n`` per ``(SOURCE, ID)`` of ``metric_rows``."""

    def n_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    def ids_where(cond: Column) -> Column:
        return F.count_if(cond).cast("bigint")

    aggs = [n_where(F.col("SOURCE").isNull()).alias("read"),
            n_where(F.col("SOURCE").isNull() & (F.col("ID") == "rejected")).alias("rejected")]
    for k in KINDS:
        aggs.append(n_where(F.col("SOURCE") == k.label).alias(f"c_{k.label}"))
        aggs.append(ids_where(F.col("SOURCE") == k.label).alias(f"k_{k.label}"))
    totals = per_id.agg(*aggs)

    null = F.lit(None).cast("bigint")

    def row(source: str, read: Column, rejected: Column, cand: Column, kept: Column) -> Column:
        return F.struct(
            F.lit(source).alias("SOURCE"),
            read.alias("read"),
            rejected.alias("rejected"),
            cand.alias("candidates"),
            (cand - kept).alias("duplicates"),
            kept.alias("kept"),
        )

    kinds = [row(k.label, null, null, F.col(f"c_{k.label}"), F.col(f"k_{k.label}")) for k in KINDS]
    all_cand = sum((F.col(f"c_{k.label}") for k in KINDS), F.lit(0).cast("bigint"))
    all_kept = sum((F.col(f"k_{k.label}") for k in KINDS), F.lit(0).cast("bigint"))
    everything = row(ALL, F.col("read"), F.col("rejected"), all_cand, all_kept)
    return _per_kind(totals, [*kinds, everything])


def append_run_metrics(metrics: DataFrame, table_path: str, run_id: str) -> None:
    """Append one run's metrics, tagged with ``run_id`` and the run time, to a Parquet table."""
    stamped = metrics.withColumn("run_id", F.lit(run_id)).withColumn("run_at", F.current_timestamp())
    stamped.write.mode("append").parquet(table_path)


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the catalog run metrics of the stored topic dump in ``tables_dir`` to a metrics table; return them."""
    utc_session(spark)
    path = scratch_path(spark, "run-metrics")
    metrics = run_metrics_of(read_topic(spark, f"{tables_dir}/topic_messages.parquet"))
    append_run_metrics(metrics, path, path.rsplit("-", 1)[-1])
    return spark.read.parquet(path).drop("run_id", "run_at")


def approx_run_metrics_of(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per kind: exact candidate rows and a HyperLogLog++ estimate of distinct ids.

    One pass and one tiny global aggregate: no shuffle by id at all. The
    estimate has relative standard deviation ``rsd`` and is capped by the
    candidate count, which it can never truly exceed.
    """
    rows = conform_messages(messages, keep=[])
    aggs = []
    for k in KINDS:
        is_kind = F.col("SOURCE") == k.label
        aggs.append(F.count_if(is_kind).cast("bigint").alias(f"c_{k.label}"))
        aggs.append(F.approx_count_distinct(F.when(is_kind, F.col("ID")), rsd).alias(f"a_{k.label}"))
    totals = rows.agg(*aggs)
    structs = [
        F.struct(
            F.lit(k.label).alias("SOURCE"),
            F.col(f"c_{k.label}").alias("candidates"),
            F.least(F.col(f"a_{k.label}"), F.col(f"c_{k.label}")).cast("double").alias("approx_kept"),
        )
        for k in KINDS
    ]
    return _per_kind(totals, structs)


def approx_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids per kind of the stored topic dump in ``tables_dir``."""
    utc_session(spark)
    return approx_run_metrics_of(read_topic(spark, f"{tables_dir}/topic_messages.parquet"))


def name_conflicts_of(messages: DataFrame) -> DataFrame:
    """Entities whose messages carry two or more distinct names, with the name the catalog keeps."""
    rows = conform_messages(messages, keep=ARRIVAL_ORDER)
    per_key = rows.groupBy("SOURCE", "ID").agg(
        F.sort_array(F.collect_set("NAME")).alias("names"),
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.min_by(F.col("NAME"), F.struct(*ARRIVAL_ORDER)).alias("chosen"),
    )
    return per_key.where(F.size("names") >= 2).select("SOURCE", "ID", "names", "messages", "chosen")


def name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name conflicts in the stored topic dump in ``tables_dir``."""
    utc_session(spark)
    return name_conflicts_of(read_topic(spark, f"{tables_dir}/topic_messages.parquet"))


def redelivered_of(messages: DataFrame) -> DataFrame:
    """Groups of byte-equal (key, value) messages seen under two or more offsets of one partition.

    Copies of one stored row share an offset, so counting distinct offsets
    counts deliveries. The distinct count is planned as two partial
    aggregations, keyed first by offset, so a tombstone key repeated many
    times is still spread over tasks.
    """
    grouped = messages.groupBy("topic", "partition", "key", "value").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").cast("bigint").alias("copies"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "copies",
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
    )


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered messages of the stored topic dump in ``tables_dir``."""
    return redelivered_of(read_topic(spark, f"{tables_dir}/topic_messages.parquet"))


# Reference SQL (DuckDB dialect) over the view ``topic_messages``; used by the tests.

RUN_METRICS_SQL = f"""
WITH rows AS ({_CONFORMED}),
per_kind AS (
  SELECT k.SOURCE, count(r.ID) AS candidates, count(DISTINCT r.ID) AS kept
  FROM (VALUES ('Album'), ('Artist'), ('Song')) k(SOURCE) LEFT JOIN rows r ON r.SOURCE = k.SOURCE
  GROUP BY k.SOURCE
),
accepted AS (
  SELECT count(*) AS n FROM ({_FIELDS})
  WHERE album_id IS NOT NULL OR artist_id IS NOT NULL OR song_id IS NOT NULL
)
SELECT SOURCE, CAST(NULL AS BIGINT) AS read, CAST(NULL AS BIGINT) AS rejected,
  CAST(candidates AS BIGINT) AS candidates, CAST(candidates - kept AS BIGINT) AS duplicates, CAST(kept AS BIGINT) AS kept
FROM per_kind
UNION ALL
SELECT 'ALL', (SELECT count(*) FROM topic_messages), (SELECT count(*) FROM topic_messages) - (SELECT n FROM accepted),
  CAST(sum(candidates) AS BIGINT), CAST(sum(candidates - kept) AS BIGINT), CAST(sum(kept) AS BIGINT)
FROM per_kind
"""

NAME_CONFLICTS_SQL = f"""
WITH rows AS ({_CONFORMED}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY SOURCE, ID ORDER BY "timestamp", "partition", "offset") AS rk FROM rows
),
g AS (
  SELECT SOURCE, ID,
    list_sort(list_distinct(list(NAME) FILTER (WHERE NAME IS NOT NULL))) AS names,
    CAST(count(*) AS BIGINT) AS messages,
    max(CASE WHEN rk = 1 THEN NAME END) AS chosen
  FROM ranked GROUP BY SOURCE, ID
)
SELECT SOURCE, ID, names, messages, chosen FROM g WHERE len(names) >= 2
"""

REDELIVERED_SQL = """
SELECT "topic", "partition", min("offset") AS first_offset, max("offset") AS last_offset,
  CAST(count(DISTINCT "offset") AS BIGINT) AS copies,
  max(CASE WHEN value IS NOT NULL THEN decode(value) END) AS value
FROM topic_messages
GROUP BY "topic", "partition", key, value
HAVING count(DISTINCT "offset") >= 2
"""
