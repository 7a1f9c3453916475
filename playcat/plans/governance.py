"""Schema governance of the raw inputs: message validation and structure discovery.

``validate_messages`` labels each topic message against the registered
message schema in one map-only pass: the registry is read once and turned
into column expressions, so no message is shuffled. The two discovery jobs
report which fields and JSON kinds actually occur. Each emits per input
row a small set of ``(field, kinds bitmask)`` pairs; the aggregation by
field combines partially on the map side, so even a field carried by every
row costs one small partial row per task before the shuffle.
"""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcat.functions import json as J
from playcat.functions.datetime import parse_instant
from playcat.operators.conform import message_object
from playcat.session import spread, utc_session
from playcat.sources.topic import read_topic

#: Payload bytes that one Python worker holds at a time.
BATCH_BYTES = 16 << 20


def kind_bit(kind_col: Column) -> Column:
    """Bit of a JSON kind in a kinds bitmask, in the sorted order of ``JSON_KINDS``."""
    expr = F.lit(0)
    for i, k in enumerate(J.JSON_KINDS):
        expr = F.when(kind_col == k, F.lit(1 << i)).otherwise(expr)
    return expr


def kinds_of_mask(mask: Column) -> Column:
    """Sorted array of the JSON kinds whose bits are set in ``mask``."""
    names = F.array(*[F.lit(k) for k in J.JSON_KINDS])
    bits = F.array(*[F.lit(1 << i) for i in range(len(J.JSON_KINDS))])
    pairs = F.arrays_zip(names.alias("k"), bits.alias("b"))
    return F.transform(F.filter(pairs, lambda p: (mask.bitwiseAND(p["b"])) != 0), lambda p: p["k"])


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The registered message schema: one row per entity kind and field."""
    return spark.read.parquet(path).select("entity_kind", "field_name", "field_type", "required")


def registry_map(registry: DataFrame) -> DataFrame:
    """One row and column: each registered field with its types and whether it is the id of a kind."""
    fields = registry.groupBy("field_name").agg(
        F.struct(F.collect_set("field_type").alias("types"), F.max("required").alias("required")).alias("field")
    )
    return fields.agg(F.map_from_entries(F.collect_list(F.struct("field_name", "field"))).alias("fields"))


def _fits(value: Column, kind: Column, registered: Column) -> Column:
    """Whether a value that is not null is of one registered type."""
    return (
        F.when(registered == "string", kind == "string")
        .when(registered.isin("int", "bigint"), kind == "integer")
        .when(registered == "timestamp", (kind == "string") & parse_instant(J.as_string(value)).isNotNull())
        .otherwise(F.raise_error(F.concat(F.lit("unknown registered field type "), registered)).cast("boolean"))
    )


def validated(messages: DataFrame, registry: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every message's ``keep`` columns with ``valid`` and the first ``reason`` it breaks the schema.

    ``keep`` defaults to the message position: topic, partition and offset.

    The value is parsed once. The registry reaches the messages as one value that
    Spark reads when the query starts, whatever its size.
    """
    keep = keep or ["topic", "partition", "offset"]
    text = F.col("value").cast("string")
    parsed = messages.select(
        *keep,
        F.col("value").isNull().alias("is_null"),
        (F.is_valid_utf8(text) & J.parse_json(text).isNotNull() & J.is_single_json_value(text)).alias("is_json"),
        message_object(F.col("value")).alias("obj"),
        registry_map(registry).scalar().alias("registry"),
    )
    members = F.map_entries(F.try_variant_get("obj", "$", "map<string,variant>"))
    described = F.transform(
        members,
        lambda m: F.struct(
            m["value"].alias("value"), J.kind(m["value"]).alias("kind"), F.try_element_at(F.col("registry"), m["key"]).alias("field")
        ),
    )
    judged = parsed.select(*keep, "is_null", "is_json", F.col("obj").isNull().alias("no_object"), described.alias("members"))
    given = F.filter("members", lambda m: (m["kind"] != "null") & m["field"].isNotNull())
    has_kind = F.exists(given, lambda m: m["field"]["required"])
    bad_type = F.exists(given, lambda m: F.exists(m["field"]["types"], lambda t: ~F.coalesce(_fits(m["value"], m["kind"], t), F.lit(False))))
    reason = (
        F.when(F.col("is_null"), "null_value")
        .when(~F.col("is_json"), "not_json")
        .when(F.col("no_object"), "not_object")
        .when(~has_kind, "no_kind")
        .when(bad_type, "bad_type")
        .when(F.exists("members", lambda m: m["field"].isNull()), "unknown_field")
    )
    return judged.select(*keep, reason.alias("reason")).select(*keep, F.col("reason").isNull().alias("valid"), "reason")


def validate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation label of every message of the stored topic dump in ``tables_dir``."""
    utc_session(spark)
    messages = read_topic(spark, f"{tables_dir}/topic_messages.parquet")
    return validated(messages, read_registry(spark, f"{tables_dir}/schema_fields.parquet"))


def field_profile(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Per top-level message key: its JSON kinds, how many messages hold it, and whether it is registered."""
    obj = message_object(F.col("value"))
    entries = F.try_variant_get(obj, "$", "map<string,variant>")
    per_key = messages.select(F.explode_outer(entries).alias("field", "v")).where(F.col("field").isNotNull()).select(
        "field", kind_bit(J.kind(F.col("v"))).alias("bit")
    )
    profile = per_key.groupBy("field").agg(F.count(F.lit(1)).alias("messages"), F.bit_or("bit").alias("mask"))
    names = registry.select(F.col("field_name").alias("field")).distinct().withColumn("registered", F.lit(True))
    return profile.join(names, "field", "left").select(
        "field",
        kinds_of_mask(F.col("mask")).alias("kinds"),
        "messages",
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )


def message_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field profile of the stored topic dump in ``tables_dir`` against its schema registry."""
    utc_session(spark)
    messages = read_topic(spark, f"{tables_dir}/topic_messages.parquet")
    return field_profile(messages, read_registry(spark, f"{tables_dir}/schema_fields.parquet"))


def _no_constants(name: str):
    raise ValueError(f"{name} is not JSON")


def _json_kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def document_paths(text: str) -> dict[str, int] | None:
    """Every path of one JSON document with the bitmask of kinds seen there; None if not JSON."""
    try:
        root = json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    bits = {k: 1 << i for i, k in enumerate(J.JSON_KINDS)}
    seen: dict[str, int] = {}
    stack = [("$", root)]
    while stack:
        path, v = stack.pop()
        seen[path] = seen.get(path, 0) | bits[_json_kind(v)]
        if isinstance(v, dict):
            stack.extend((f"{path}.{k}", child) for k, child in v.items())
        elif isinstance(v, list):
            stack.extend((f"{path}[]", child) for child in v)
    return seen


def _paths_of_batches(batches):
    for batch in batches:
        docs, masks = Counter(), Counter()
        for text in batch.column("payload"):
            for path, mask in (document_paths(text.as_py()) or {}).items() if text.is_valid else ():
                docs[path] += 1
                masks[path] |= mask
        columns = [pa.array(list(docs), pa.string()), pa.array(masks.values(), pa.int64()), pa.array(docs.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["path", "mask", "docs"])


def payload_structure(docs: DataFrame) -> DataFrame:
    """Per JSON path over all payloads: the sorted JSON kinds seen there and how many payloads use it.

    Each payload is parsed once, and each Arrow batch yields one row per
    distinct path in it. A batch holds a bounded number of bytes, not of
    payloads, for these can be large.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    found = docs.select("payload").mapInArrow(_paths_of_batches, "path string, mask bigint, docs bigint")
    return found.groupBy("path").agg(F.sum("docs").alias("docs"), F.bit_or("mask").alias("mask")).select(
        "path", kinds_of_mask(F.col("mask")).alias("kinds"), "docs"
    )


def infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structure of every landed payload in ``tables_dir`` that parses as JSON."""
    return payload_structure(spread(spark.read.parquet(f"{tables_dir}/playlist_docs.parquet")))


# Reference SQL (DuckDB dialect) over views ``topic_messages``, ``schema_fields``
# and ``playlist_docs``; used by the tests.
# JSON type names of DuckDB's json_type mapped to the JSON kinds reported here.
_DUCK_KIND = """CASE {t} WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
  WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
  WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END"""

VALIDATE_MESSAGES_SQL = f"""
WITH m AS (
  SELECT row_number() OVER () AS rid, topic, partition, "offset", value, try(decode(value)) AS txt
  FROM topic_messages
), o AS (
  SELECT *, coalesce(json_valid(txt), false) AS is_json,
         coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_obj
  FROM m
), kv AS (
  SELECT rid, k, {_DUCK_KIND.format(t="json_type(txt, '$.\"' || k || '\"')")} AS kind,
         json_extract_string(txt, '$."' || k || '"') AS sv
  FROM o, unnest(CASE WHEN is_obj THEN json_keys(txt) END) AS u(k)
), checked AS (
  SELECT kv.rid,
    max(CASE WHEN s.required AND kv.kind <> 'null' THEN 1 ELSE 0 END) AS has_kind,
    max(CASE WHEN s.field_name IS NOT NULL AND kv.kind <> 'null' AND NOT (
          CASE s.field_type
            WHEN 'string' THEN kv.kind = 'string'
            WHEN 'int' THEN kv.kind = 'integer'
            WHEN 'bigint' THEN kv.kind = 'integer'
            WHEN 'timestamp' THEN kv.kind = 'string'
              AND regexp_full_match(kv.sv, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
              AND try_cast(kv.sv AS TIMESTAMPTZ) IS NOT NULL
          END) THEN 1 ELSE 0 END) AS bad_type,
    max(CASE WHEN s.field_name IS NULL THEN 1 ELSE 0 END) AS unknown
  FROM kv LEFT JOIN schema_fields s ON s.field_name = kv.k
  GROUP BY kv.rid
), labelled AS (
  SELECT o.topic, o.partition, o."offset",
    CASE WHEN o.value IS NULL THEN 'null_value'
         WHEN NOT o.is_json THEN 'not_json'
         WHEN NOT o.is_obj THEN 'not_object'
         WHEN coalesce(c.has_kind, 0) = 0 THEN 'no_kind'
         WHEN c.bad_type = 1 THEN 'bad_type'
         WHEN c.unknown = 1 THEN 'unknown_field'
    END AS reason
  FROM o LEFT JOIN checked c USING (rid)
)
SELECT topic, partition, "offset", reason IS NULL AS valid, reason FROM labelled
"""

MESSAGE_FIELD_PROFILE_SQL = f"""
WITH o AS (
  SELECT try(decode(value)) AS txt FROM topic_messages
), obj AS (
  SELECT CASE WHEN json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS txt FROM o
), kv AS (
  SELECT k AS field, {_DUCK_KIND.format(t="json_type(txt, '$.\"' || k || '\"')")} AS kind
  FROM obj, unnest(json_keys(txt)) AS u(k)
  WHERE txt IS NOT NULL
)
SELECT field, list_sort(list_distinct(list(kind))) AS kinds, count(*) AS messages,
       field IN (SELECT field_name FROM schema_fields) AS registered
FROM kv GROUP BY field
"""

INFER_SCHEMA_SQL = f"""
WITH RECURSIVE node(doc_id, path, j) AS (
  SELECT doc_id, '$', CASE WHEN json_valid(payload) THEN payload END::JSON FROM playlist_docs WHERE json_valid(payload)
  UNION ALL
  SELECT doc_id, path || e.s, e.c
  FROM (
    SELECT doc_id, path, unnest(CASE json_type(j)
      WHEN 'OBJECT' THEN list_transform(json_keys(j), lambda k: {{'s': '.' || k, 'c': json_extract(j, '$."' || k || '"')}})
      WHEN 'ARRAY' THEN list_transform(json_extract(j, '$[*]'), lambda x: {{'s': '[]', 'c': x}})
    END) AS e
    FROM node
    WHERE json_type(j) IN ('OBJECT', 'ARRAY')
  )
)
SELECT path, list_sort(list_distinct(list({_DUCK_KIND.format(t="json_type(j)")}))) AS kinds,
       count(DISTINCT doc_id) AS docs
FROM node GROUP BY path
"""
