"""Exact BM25 search: the best documents for each query, from an inverted index in shards.

Each shard indexes its documents; weights come from counts over all documents, so
the shards' answers merge into the exact result. Every query meets every shard:
indexes and blocks of queries are stored once, and tasks read those they pair, so
storage grows with the tables and not with their product. A task takes a block of
queries through several shards and keeps only the best documents of them all.

Within a shard, block-max WAND finds a query's best documents:
the largest weights of its terms in each small block of documents bound what the
block can score. A pivot walks through the blocks in document order, passes over
all whose bound is below the worst of the best documents so far, and scores the
others in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcat.llm.words import words_of
from playcat.session import checkpoint_dir

K1, B = 1.2, 0.75
#: A shard's index is one row, so long documents make more shards.
SHARD_DOCUMENTS = 10_000
SHARD_WORDS = 10_000_000
#: Terms of the queries that go through shards together.
QUERY_TERMS = 500_000
#: Groups of shards; each gives its own best documents for every query.
SHARD_GROUPS = 32
#: Documents in a block; each term's largest weight in a block is kept.
BLOCK = 4
#: Blocks scored before the walk, and at most at once during it.
FIRST_BLOCKS = 50
STEP_BLOCKS = 512


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice: first row, rows, row and hash and count of each distinct word, and the texts' lengths in words."""
    for words in words_of(texts, lower=True):
        row = words.row_of_word()
        order = np.lexsort((words.hash, row))
        row, value = row[order], words.hash[order].view(np.int64)
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
        first = np.flatnonzero(new)
        yield words.first_row, words.rows, row[first], value[first], np.diff(first, append=len(row)), words.counts


def spans(edge: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the chosen spans between edges, and for each the number of its span in the choice."""
    size = edge[of + 1] - edge[of]
    return np.repeat(edge[of] - np.cumsum(size) + size, size) + np.arange(size.sum()), np.repeat(np.arange(len(of)), size)


def postings(row: np.ndarray, term: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
    """Distinct terms, and in how many documents, in which and how often each occurs."""
    order = np.argsort(term, kind="stable")
    term = term[order]
    first = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
    size = np.diff(first, append=len(term))
    return {"terms": term[first], "size": size.astype(np.int32), "row": row[order].astype(np.int32), "count": count[order].astype(np.int32)}


class Shard:
    """Inverted index of some documents, from their ids, lengths and ``postings``; weights lack only the terms' rarity."""

    def __init__(self, mean: float, ids: np.ndarray, length: np.ndarray, terms: np.ndarray, size: np.ndarray, row: np.ndarray, count: np.ndarray) -> None:
        self.ids, self.blocks = ids, -(-len(ids) // BLOCK)
        self.terms, self.row = terms, row
        self.weight = count * (K1 + 1) / (count + K1 * (1 - B + B * length[row] / mean))
        place = np.repeat(np.arange(len(terms)) * self.blocks, size) + row // BLOCK
        first = np.flatnonzero(np.diff(place, prepend=-1))
        self.block, self.first = row[first] // BLOCK, np.append(first, len(place))
        self.most = np.maximum.reduceat(self.weight, first) if len(first) else self.weight
        self.edge = np.searchsorted(place[first], np.arange(len(terms) + 1) * self.blocks)

    def best(self, terms: np.ndarray, rarity: np.ndarray, k: int, ids: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents that hold any of the terms, here or among those given; ties go to the smaller id."""
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        here = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), dtype=bool)
        part, of = spans(self.edge, at[here])  # the parts of the terms' lists, a block each
        block, factor = self.block[part], rarity[here][of]
        bound = np.bincount(block, self.most[part] * factor, self.blocks) * (1 + 1e-9)

        # The blocks that promise most give a first threshold; the walk passes them over.
        able = np.argpartition(-bound, FIRST_BLOCKS)[:FIRST_BLOCKS] if self.blocks > FIRST_BLOCKS else np.arange(self.blocks)
        if len(score) == k:
            able = able[bound[able] >= score[-1]]
        pivot = 0
        while len(able):
            chosen = np.zeros(self.blocks, dtype=bool)
            chosen[able] = True
            bound[able] = 0
            read = np.flatnonzero(chosen[block])
            post, of = spans(self.first, part[read])
            total = np.bincount(self.row[post], self.weight[post] * factor[read][of], len(self.ids))
            found = np.flatnonzero(total)
            ids, score = np.append(ids, self.ids[found]), np.append(score, total[found])
            top = np.lexsort((ids, -score))[:k]
            ids, score = ids[top], score[top]
            least = score[-1] if len(score) == k else 0.0
            able = pivot + np.flatnonzero((bound[pivot:] >= least) & (bound[pivot:] > 0))[:STEP_BLOCKS]
            pivot = able[-1] + 1 if len(able) else pivot
        return ids, score


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for every query text by BM25 over all its distinct words, A-Z lower-cased.

    Both tables have ``id_col`` (integers) and ``text_col``. Returns ``query_id``,
    ``rank`` (int, from 1), ``doc_id`` and ``score``; equal scores rank by
    smaller id. Queries without a word in any document have no rows, nor have
    null texts and rows with a null id on either side. Rows that repeat an id are
    separate documents; queries that repeat one are answered once for each id,
    by all their words. An empty table gives an empty one.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    asked = queries.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents with each term; the null term counts documents and their words."""
        for batch in batches:
            for _, rows, _, term, _, length in _terms(batch.column("text")):
                found, n = np.unique(term, return_counts=True)
                yield pa.record_batch({"term": found, "n": n.astype(np.int64), "words": np.zeros(len(n), dtype=np.int64)})
                yield pa.record_batch({"term": pa.nulls(1, pa.int64()), "n": [rows], "words": [int(length.sum())]})

    def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for first, _, row, term, _, _ in _terms(batch.column("text")):
                yield pa.record_batch({"id": ids[first + row], "term": term})

    counts = texts.select("text").mapInArrow(count, "term bigint, n bigint, words bigint").groupBy("term").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).checkpoint()
    total = counts.where("term is null").first()
    documents, words = (total["n"], total["words"]) if total else (0, 0)
    mean = max(words / max(documents, 1), 1e-9)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for all documents of the partition."""
        parts: list[tuple] = []
        rows = 0
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for first, n, row, term, times, length in _terms(batch.column("text")):
                parts.append((ids[first : first + n], row + rows, term, times, length))
                rows += n
        if parts:
            ids, row, term, times, length = map(np.concatenate, zip(*parts, strict=True))
            parts.clear()
            columns = {"ids": ids, "length": length.astype(np.int64)} | postings(row, term, times)
            yield pa.record_batch({name: pa.ListArray.from_arrays([0, len(c)], pa.array(c)) for name, c in columns.items()})

    shards = max(1, ceil(documents / SHARD_DOCUMENTS), ceil(words / SHARD_WORDS))
    placed = texts.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).repartitionById(shards, "shard")
    indexes = placed.mapInArrow(index, "ids array<bigint>, length array<bigint>, terms array<bigint>, size array<int>, row array<int>, count array<int>").checkpoint()

    rarity = F.log1p((F.lit(documents) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = asked.mapInArrow(list_terms, "id bigint, term bigint").distinct().join(counts, "term")
    questions = weighted.groupBy("id").agg(F.collect_list(F.struct("term", rarity.alias("rarity"))).alias("terms")).checkpoint()
    blocks = max(1, ceil((questions.agg(F.sum(F.size("terms"))).first()[0] or 0) / QUERY_TERMS))
    dealt = questions.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).repartitionById(blocks, "block")
    together = dealt.groupBy("block").agg(F.collect_list(F.struct("id", "terms")).alias("questions")).checkpoint()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents for each block's questions in all shards that come with it."""
        best: dict[int, tuple[np.ndarray, list]] = {}
        for batch in batches:
            for at, block in enumerate(batch.column("block").to_pylist()):
                shard = Shard(mean, *(batch.column(c)[at].values.to_numpy() for c in ("ids", "length", "terms", "size", "row", "count")))
                asks = batch.column("questions")[at].values
                edge, pairs = asks.field("terms").offsets.to_numpy(), asks.field("terms").values
                term, rare = pairs.field("term").to_numpy(), pairs.field("rarity").to_numpy()
                if block not in best:
                    best[block] = asks.field("id").to_numpy().copy(), [(np.zeros(0, dtype=np.int64), np.zeros(0))] * len(asks)
                found = best[block][1]
                for i, (a, b) in enumerate(zip(edge[:-1], edge[1:], strict=True)):
                    found[i] = shard.best(term[a:b], rare[a:b], k, *found[i])
                del shard  # before the next one is made
        for ids, found in best.values():
            yield pa.record_batch(
                {
                    "query_id": np.repeat(ids, [len(d) for d, _ in found]),
                    "doc_id": np.concatenate([d for d, _ in found]),
                    "score": np.concatenate([s for _, s in found]),
                }
            )

    # This join reads the stored blocks again for each group of shards; it neither shuffles nor broadcasts them.
    met = indexes.coalesce(SHARD_GROUPS).crossJoin(together.hint("shuffle_replicate_nl"))
    found = met.mapInArrow(answer, "query_id bigint, doc_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
