"""Token ids of a corpus as length-delimited binary records, with an index of where each one lies.

A record is the length of its content (8 bytes) and that length's checksum (4
bytes), the content, its checksum (4 bytes), and a line feed. The content is one
byte for the width of an id in bytes, the document's id (8 bytes, signed) and the
token ids. All numbers are little-endian. Checksums are CRC-32, rotated right by
15 bits with 0xA282EAD8 added, so that checksums of data that holds checksums
stay strong.

Spark's own text writer puts the records into files, with the line feed as its
line end. So they go to any storage Spark can write to, and a task that fails or
runs twice leaves no trace.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playcat.llm.tokens import encoder, ids_with_end
from playcat.llm.words import words_of

RECORDS_PER_FILE = 20_000

_HEAD, _CHECK, _START = struct.Struct("<QI"), struct.Struct("<I"), struct.Struct("<Bq")


def masked(data: bytes) -> int:
    value = crc32(data)
    return ((value >> 15 | value << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: np.ndarray, width: int) -> bytes:
    """One record, without the line feed."""
    content = _START.pack(width, doc_id) + ids.astype(f"<u{width}").tobytes()
    length = len(content).to_bytes(8, "little")
    return length + _CHECK.pack(masked(length)) + content + _CHECK.pack(masked(content))


def unframe(data: bytes, offset: int, name: str = "") -> tuple[int, np.ndarray, int]:
    """Document id, token ids (unsigned 32-bit) and the next record's offset; a wrong checksum is an error."""
    length, check = _HEAD.unpack_from(data, offset)
    start = offset + _HEAD.size
    if check != masked(data[offset : offset + 8]):
        raise ValueError(f"damaged length at byte {offset} of {name}")
    content = data[start : start + length]
    if len(content) < length or _CHECK.unpack_from(data, start + length)[0] != masked(content):
        raise ValueError(f"damaged record at byte {offset} of {name}")
    width, doc_id = _START.unpack_from(content)
    return doc_id, np.frombuffer(content, f"<u{width}", offset=_START.size).astype("<u4"), start + length + 5


def write_records(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write every whole text's ids and ``end_id`` to ``folder``/records in ascending order of ``id_col``, and the index.

    ``id_col`` holds integers; a null id is an error. A null or empty text is
    just ``end_id``. Rows that repeat an id are all written, side by side. The
    index, ``folder``/index, is a table of file, offset, doc_id and n_tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_file)
        width = 2 if known.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        for batch in batches:
            for words in words_of(batch.column("text")):
                ids, edge = ids_with_end(known.encode(words), end_id)
                names = batch.column("id").slice(words.first_row, words.rows).to_pylist()
                found = [frame(name, ids[a:b], width) for name, a, b in zip(names, edge[:-1], edge[1:], strict=True)]
                yield pa.record_batch({"value": pa.array(found, pa.binary())})

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    framed = ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
    writer = framed.write.option("lineSep", "\n").option("compression", "none")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(f"{folder}/records")
    read_records(docs.sparkSession, folder, indexed=False).drop("ids").write.parquet(f"{folder}/index")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{folder}/records")
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def read_records(spark: SparkSession, folder: str, indexed: bool = True) -> DataFrame:
    """All records, checked: ``file``, ``offset``, ``doc_id``, ``n_tokens`` and ``ids`` (binary, unsigned 32-bit).

    With the index, each also has ``start``, the number of ids in all records before it.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file").to_pylist(), batch.column("content"), strict=True):
                data, offset, before, found = content.as_py(), 0, 0, []
                while offset < len(data):
                    doc_id, ids, after = unframe(data, offset, name)
                    found.append((name, offset, doc_id, before, len(ids), ids.tobytes()))
                    before, offset = before + len(ids), after
                    if len(found) == 2000 or offset >= len(data):
                        yield pa.record_batch([pa.array(x) for x in zip(*found, strict=True)], names=columns)
                        found = []

    columns = ["file", "offset", "doc_id", "start", "n_tokens", "ids"]
    schema = "file string, offset bigint, doc_id bigint, start bigint, n_tokens bigint, ids binary"
    found = _files(spark, folder).mapInArrow(parse, schema)
    if not indexed:
        return found.drop("start")
    # One row for each file, in the order of the documents in them.
    files = spark.read.parquet(f"{folder}/index").groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return found.join(F.broadcast(files), "file").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_chosen(spark: SparkSession, folder: str, chosen: DataFrame) -> DataFrame:
    """The records at the ``file`` and ``offset`` of some index rows: ``doc_id`` and ``ids``, in shuffled order.

    For training on a sample or a new order: each file's own records are taken
    by offset, and no others are parsed.
    """

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content, offsets in zip(*(batch.column(c) for c in ("file", "content", "offsets")), strict=True):
                data = content.as_py()
                found = [unframe(data, offset, name.as_py())[:2] for offset in offsets.as_py()]
                yield pa.record_batch({"doc_id": [i for i, _ in found], "ids": [ids.tobytes() for _, ids in found]})

    wanted = chosen.groupBy("file").agg(F.shuffle(F.collect_list("offset")).alias("offsets"))
    return _files(spark, folder).join(wanted, "file").mapInArrow(take, "doc_id bigint, ids binary").orderBy(F.rand())
