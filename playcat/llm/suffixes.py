"""Removal of byte strings that a document with a smaller id also holds, by suffix sorting in buckets.

All suffixes of a large corpus cannot be sorted at once, nor can their first
``length`` bytes be moved. A sample of short strings covers them: each window of
``length`` bytes is stood for by the one string of ``SEED`` bytes in it whose
hash is lowest. Equal windows have equal samples, so a sample that only one
document holds settles all its windows at once. The rest, neighbouring suffixes
with one sample together, are sorted bucket by bucket, a bucket being the
suffixes of one sample. Equal stretches are settled whole before their suffixes
are looked at one by one, so long repeats cost little, and a task keeps one
batch and the distinct stretches of one bucket in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcat.llm.words import lowest, mix, prefix_hashes, slices
from playcat.session import checkpoint_dir, free_shuffles

SEED = 16


def _stretches(found: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes, and the row, first and last window start, and sample of every stretch of windows with one sample."""
    data = np.frombuffer(b" ".join(found) + b" ", dtype=np.uint8)
    size = np.array([len(x) for x in found])
    begin = np.cumsum(size + 1) - size - 1
    seed = min(SEED, length)
    low = lowest(prefix_hashes(data, seed), length - seed + 1)
    row = np.repeat(np.arange(len(found)), np.maximum(size - length + 1, 0))
    at = np.arange(len(row)) + np.repeat(begin - np.cumsum(np.maximum(size - length + 1, 0)) + np.maximum(size - length + 1, 0), np.maximum(size - length + 1, 0))
    value = low[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    # Text that repeats itself keeps one sample for long; it is cut so that stretches stay short.
    pieces = -(-np.diff(first, append=len(at)) // length)
    first = np.repeat(first, pieces) + (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
    last = np.append(first[1:], len(at)) - 1 if len(first) else first
    return data, row[first], at[first], at[last], value[first]


def _samples(length: int) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for begin, found in slices(batch.column("text")):
                _, row, _, _, value = _stretches(found, length)
                order = np.lexsort((value, row))
                row, value = row[order], value[order]
                new = np.ones(len(row), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
                yield pa.record_batch({"sample": value[new].view(np.int64), "id": ids[begin + row[new]]})

    return emit


def _shared_stretches(length: int) -> Callable:
    """Rows (sample, id, start in the text, bytes) of stretches whose sample several documents hold."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            ids = batch.column("id").fill_null(0).to_numpy()
            for begin, found in slices(batch.column("text")):
                shared = np.unique(pc.list_flatten(batch.column("shared").slice(begin, len(found))).to_numpy())
                data, row, first, last, value = _stretches(found, length)
                keep = np.isin(value.view(np.int64), shared) & known[begin + row]
                row, first, last, value = row[keep], first[keep], last[keep], value[keep]
                size = last - first + length
                edge = np.append(0, np.cumsum(size))
                content = data[np.repeat(first - edge[:-1], size) + np.arange(edge[-1])]
                text_at = np.cumsum([0, *(len(x) + 1 for x in found)])
                stretch = pa.Array.from_buffers(
                    pa.binary(), len(row), [None, pa.py_buffer(edge.astype(np.int32)), pa.py_buffer(content)]
                )
                yield pa.record_batch(
                    {
                        "sample": value.view(np.int64),
                        "id": ids[begin + row],
                        "start": first - text_at[row],
                        "stretch": stretch,
                    }
                )

    return emit


def _settle(length: int) -> Callable:
    """From stretches in order of sample and id, the spans (id, start, end) that a smaller id also holds."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            table = batch if carried is None else pa.concat_batches([carried, batch])
            old = 0 if carried is None else carried.num_rows
            sample, ids, start = (table.column(c).to_numpy() for c in ("sample", "id", "start"))
            column = table.column("stretch")
            size = pc.binary_length(column).to_numpy().astype(np.int64)
            data = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8)
            begin = np.cumsum(size) - size

            hashed = prefix_hashes(data, length)
            windows = size - length + 1
            # A stretch is told by its sample, its length and the windows at both ends and between them.
            ends = mix(hashed[begin] + np.uint64(3) * mix(hashed[begin + windows - 1] + size.astype(np.uint64)))
            whole = mix(ends ^ mix(sample.view(np.uint64)))
            _, at, same = np.unique(whole, return_index=True, return_inverse=True)  # the first is that of the smallest id
            repeated = ids[at][same] < ids

            open_ones = np.flatnonzero(~repeated)
            n = windows[open_ones]
            owner = np.repeat(open_ones, n)
            inner = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            key = mix(hashed[begin[owner] + inner] ^ mix(sample.view(np.uint64))[owner])
            _, at, same = np.unique(key, return_index=True, return_inverse=True)
            again = ids[owner[at]][same] < ids[owner]
            step = np.ones(len(owner) + 1, dtype=bool)
            step[1:-1] = (again[1:] != again[:-1]) | (owner[1:] != owner[:-1])
            edge = np.flatnonzero(step)
            run = edge[:-1][again[edge[:-1]]]
            stop = edge[1:][again[edge[:-1]]] - 1
            spans = [
                np.concatenate([ids[repeated], ids[owner[run]]]),
                np.concatenate([start[repeated], start[owner[run]] + inner[run]]),
                np.concatenate([(start + size)[repeated], start[owner[run]] + inner[stop] + length]),
            ]
            new = np.concatenate([np.flatnonzero(repeated), owner[run]]) >= old
            yield pa.record_batch([pa.array(x[new]) for x in spans], names=["id", "start", "end"])
            # The last bucket may go on: its distinct stretches stay.
            carried = table.take(pa.array(np.flatnonzero(~repeated & (sample == sample[-1])))) if len(sample) else None

    return settle


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, starts, ends in zip(batch.column("text"), batch.column("starts"), batch.column("ends"), strict=True):
            data = np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
            cover = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(cover, starts.values.to_numpy(), 1)
            np.add.at(cover, ends.values.to_numpy(), -1)
            gone = np.cumsum(cover[:-1]) > 0
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int(np.count_nonzero(np.diff(gone, prepend=False) & gone)))
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "n_bytes": pa.array([a + len(b) for a, b in zip(removed, kept, strict=True)], pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(runs, pa.int64()),
                "kept": pa.array(kept, pa.binary()),
            }
        )


def remove_shared_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Texts are taken as UTF-8 and judged on the input; matches never cross texts.
    Returns a row for each row of ``docs``: ``id_col``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (long, removed runs) and ``kept`` (binary, for a
    cut may part a character). A null text is empty. A row with a null id is
    kept whole and takes nothing from others; rows that repeat an id take
    nothing from each other. An empty table gives an empty one. Strings are
    compared by 64-bit hashes within their bucket.
    """
    checkpoint_dir(docs.sparkSession)
    free_shuffles(docs.sparkSession)
    base = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    samples = base.where("id is not null").mapInArrow(_samples(length), "sample bigint, id bigint")
    ends = {"low": F.expr("min(id) over (partition by sample)"), "high": F.expr("max(id) over (partition by sample)")}
    shared = samples.withColumns(ends).where("low < high").groupBy("id").agg(F.collect_list("sample").alias("shared")).checkpoint()
    none = F.array().cast("array<bigint>")
    # Both joins take the whole table, so that Spark moves the texts once.
    held = base.join(shared, "id", "left").withColumn("shared", F.coalesce("shared", none))
    stretches = held.mapInArrow(_shared_stretches(length), "sample bigint, id bigint, start bigint, stretch binary")
    spans = (
        stretches.repartition("sample")
        .sortWithinPartitions("sample", "id")
        .mapInArrow(_settle(length), "id bigint, start bigint, end bigint")
        .groupBy("id")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    )
    marked = base.join(spans, "id", "left").withColumns({c: F.coalesce(c, none) for c in ("starts", "ends")})
    found = marked.mapInArrow(_without, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return found.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col)
