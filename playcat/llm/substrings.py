"""Removal of passages that an earlier document, or an earlier place of the same one, already holds.

Level-wise doubling finds them. A passage of ``window`` words can only be
repeated if its parts are, so short word runs are counted first, and only
windows whose run is repeated go on to runs of twice the length, until the
full length is reached. At each short length a window is stood for by the one
run in it whose hash is lowest. Equal windows choose equal runs, so nothing is
missed, and neighbours mostly choose the same run, so a level moves one row for
about six words instead of one for each.

No list of occurrences is ever gathered: counts and the smallest document id
are combined before the shuffle, so a passage that a third of all documents
share costs one row per task. What returns to a document is the list of its
runs that occur nowhere else, then of its windows that occur first in it; both
are at most as long as the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcat.llm.words import Words, lowest, mix, runs, words_of
from playcat.session import checkpoint_dir


def _within_rows(words: Words, length: int) -> np.ndarray:
    """Rows of the windows of ``length`` words, -1 where a window would cross into the next text."""
    row = words.row_of_word()
    n = max(0, len(row) - length + 1)
    return np.where(row[:n] == row[length - 1 :], row[:n], -1)


def _levels(first: int, window: int) -> list[int]:
    found = []
    while first < window:
        found.append(first)
        first *= 2
    return found


def _candidates(words: Words, window: int, levels: list[int], alone: np.ndarray) -> np.ndarray:
    """Windows whose lowest run is repeated at every level counted so far; ``alone`` holds the runs that are not."""
    row = _within_rows(words, window)
    keep = row >= 0
    for length in levels:
        if len(alone) and keep.any():
            keep &= ~_member(lowest(runs(words.hash, length), window - length + 1), alone)
    return np.flatnonzero(keep)


def _chosen(hashed: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """Places whose run is the lowest of the ``width`` runs in any of these windows; equal runs are all chosen."""
    low = np.zeros(max(0, len(hashed) - width + 1) + 2 * (width - 1), dtype=np.uint64)
    low[windows + width - 1] = lowest(hashed, width)[windows]
    highest = ~lowest(~low, width)
    return np.flatnonzero((highest == hashed) & (highest != 0)) if len(windows) else windows


def _member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    at = np.searchsorted(of, values)
    at[at == len(of)] = 0
    return of[at] == values if len(of) else np.zeros(len(values), dtype=bool)


def _lists(column: pa.Array, first: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of a slice of a list column, and the row in the slice of each."""
    part = column.slice(first, rows)
    values = pc.list_flatten(part).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return values, pc.list_parent_indices(part).to_numpy(zero_copy_only=False)


def _of_row(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    return mix(values + row.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def _emit(window: int, levels: list[int], length: int) -> Callable:
    """Rows (id, hash, again) for the runs of ``length`` words that stand for candidates, once per document."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            ids = batch.column("id").fill_null(0).to_numpy()
            for words in words_of(batch.column("text")):
                alone = np.sort(_lists(batch.column("alone"), words.first_row, words.rows)[0])
                at = _candidates(words, window, levels, alone)
                at = at[known[words.first_row + words.row_of_word()[at]]]
                hashed = runs(words.hash, length)
                if length < window:
                    at = _chosen(hashed, at, window - length + 1)
                value, row = hashed[at], words.row_of_word()[at]
                order = np.lexsort((value, row))
                value, row = value[order], row[order]
                new = np.ones(len(value), dtype=bool)
                new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
                first = np.flatnonzero(new)
                again = np.diff(first, append=len(value)) > 1
                yield pa.record_batch(
                    {"id": ids[words.first_row + row[first]], "hash": value[first].view(np.int64), "again": again}
                )

    return emit


def _cut(window: int, levels: list[int], keep_space: bool) -> Callable:
    """Rewrite each text without the words of windows that start earlier elsewhere."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            known = batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            for words in words_of(batch.column("text")):
                part = slice(words.first_row, words.first_row + words.rows)
                alone = np.sort(_lists(batch.column("alone"), words.first_row, words.rows)[0])
                at = _candidates(words, window, levels, alone)
                row = words.row_of_word()
                at = at[known[part][row[at]]]
                key = _of_row(runs(words.hash, window)[at], row[at])
                here = np.sort(_of_row(*_lists(batch.column("first_here"), words.first_row, words.rows)))
                earliest = np.zeros(len(at), dtype=bool)
                earliest[np.unique(key, return_index=True)[1]] = True
                at = at[~(earliest & _member(key, here))]
                cover = np.zeros(len(row) + 1, dtype=np.int64)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + window, -1)
                kept = np.cumsum(cover[:-1]) == 0
                data, begin, stop = words.data, words.start, words.end + 1
                if keep_space:  # a word takes the white space after it along, and the first word that before it
                    last, begin = np.append(row[1:] != row[:-1], True), begin.copy()
                    begin[np.append(True, last[:-1])] = words.row_start[:-1][words.counts > 0]
                    stop = np.where(last, words.row_start[1:][row], np.append(begin[1:], 0))
                else:
                    data = data.copy()
                    data[words.end] = 0x20
                inside = np.zeros(len(data) + 1, dtype=np.int8)
                inside[begin[kept]] += 1
                np.add.at(inside, stop[kept], -1)
                data = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)].tobytes()
                size = np.zeros(len(row) + 1, dtype=np.int64)
                np.cumsum(np.where(kept, stop - begin, 0), out=size[1:])
                edge = size[words.word_at]
                # Each text ends with a white space too many: the one between words or between texts.
                texts += [data[a : max(a, b - 1)] for a, b in zip(edge[:-1], edge[1:], strict=True)]
                dropped = np.zeros(len(row) + 1, dtype=np.int64)
                np.cumsum(~kept, out=dropped[1:])
                counts.append(words.counts)
                removed.append(np.diff(dropped[words.word_at]))
            if texts:
                yield pa.record_batch(
                    {
                        "id": batch.column("id"),
                        "text": pa.array(texts, pa.binary()).cast(pa.string()),
                        "rest": batch.column("rest"),
                        "n_words": np.concatenate(counts).astype(np.int64),
                        "n_removed": np.concatenate(removed).astype(np.int64),
                    }
                )

    return cut


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, first_length: int = 10,
    keep_space: bool = False,
) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Runs are judged on the input, not on what is left. The result has all
    columns of ``docs``, with the kept words joined by one space as text (or by
    the white space after each, with ``keep_space``), and ``n_words`` and
    ``n_removed`` (long), which replace columns of those names.

    ``id_col`` holds integers. A null text has no words and becomes empty. A
    row with a null id keeps all its words, and takes none from others. Rows
    that share one id count as one place: they take nothing from each other. An
    empty table gives an empty one. Runs are compared by 64-bit hashes.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    base = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(text_col).alias("text"),
        F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others))).alias("rest"),
    )
    none = F.array().cast("array<bigint>")
    found = "id bigint, hash bigint, again boolean"
    checkpoint_dir(docs.sparkSession)

    def with_alone(lists: DataFrame | None) -> DataFrame:
        if lists is None:
            return base.withColumn("alone", none)
        return base.join(lists, "id", "left").withColumn("alone", F.coalesce("alone", none))

    lists, done = None, []
    for length in _levels(first_length, window):
        counted = (
            with_alone(lists)
            .mapInArrow(_emit(window, list(done), length), found)
            .groupBy("hash")
            .agg(F.min("id").alias("id"), F.max("id").alias("last"), F.max("again").alias("again"))
        )
        single = counted.where("id = last and not again").select("id", "hash")
        if lists is not None:
            single = single.union(lists.select("id", F.explode("alone")))
        # Two later steps read the lists; without a checkpoint each would count all runs again.
        lists = single.groupBy("id").agg(F.collect_list("hash").alias("alone")).checkpoint()
        done.append(length)

    # Both readers take the same columns, so that Spark moves the texts once.
    first_here = (
        with_alone(lists)
        .mapInArrow(_emit(window, done, window), found)
        .groupBy("hash")
        .agg(F.min("id").alias("id"))
        .groupBy("id")
        .agg(F.collect_list("hash").alias("first_here"))
    )
    marked = with_alone(lists).join(first_here, "id", "left").withColumn("first_here", F.coalesce("first_here", none))
    schema = "id bigint, text string, rest " + base.schema["rest"].dataType.simpleString() + ", n_words bigint, n_removed bigint"
    cut = marked.mapInArrow(_cut(window, done, keep_space), schema)
    new = {id_col: F.col("id").cast(docs.schema[id_col].dataType), text_col: F.col("text")}
    new |= {c: F.col(f"rest.c{i}") for i, c in enumerate(others) if c not in ("n_words", "n_removed")}
    return cut.select(*(new[c].alias(c) for c in docs.columns if c in new), "n_words", "n_removed")
