"""Documents whose sets of word n-grams are alike, found by signatures over parts of the n-gram domain.

Two sets with a Jaccard similarity of at least ``threshold`` differ in at most
k n-grams, where k follows from their size. Sets are put in bands of similar
size. For a band and the next one, the domain of n-gram hashes is cut into
groups of parts so that in some group at most ``misses`` parts can hold a
difference; the others must be equal. So each set gives one signature for every
choice of parts that may be the equal ones, and any two similar sets share a
signature.

Sets that share one are compared exactly, but never all with all. First every
set is compared with one leader of each group; what links is one component from
then on. A group of thousands of near copies so costs about as many comparisons as
it has members. What is left apart is dealt into blocks of bounded size, and a
set is held against another block only where that block has as many of its
signatures as similar sets share, so no table of pairs of sets is made. Sketches
of 64 bytes meet first: two sets differ in no fewer n-grams than their sketches do
in bits. Texts move only to blocks where the sketches leave a link open.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, pairwise
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcat.llm.graph import connected_components, small_side
from playcat.llm.words import Words, mix, runs, words_of
from playcat.session import checkpoint_dir, free_shuffles

#: Sets compared with their leader in one place.
LED_SETS = 256
#: Sets and n-grams in a block; two blocks are compared in one place.
BLOCK = 1024
BLOCK_NGRAMS = 1_000_000
#: Bits in the sketch of a set.
SKETCH_BITS = 512
#: N-grams counted at once when the sets of two blocks are compared.
COLUMNS = 4096
#: Sets that differ in no more n-grams than this use one group and larger choices of parts.
ONE_GROUP = 4

_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct run of ``n`` words; a shorter text is one run of all its words."""
    row = words.row_of_word()
    size = max(0, len(row) - n + 1)
    inside = row[:size] == row[n - 1 :]
    rows, hashes = row[:size][inside], runs(words.hash, n)[inside]
    for length in range(1, n):
        short = np.flatnonzero(words.counts == length)
        if len(short):
            rows = np.append(rows, short)
            hashes = np.append(hashes, mix(runs(words.hash, length)[words.word_at[short]] + np.uint64(length)))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _set_ids(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit id for each set; equal sets have equal ids."""
    total = np.zeros(rows, dtype=np.uint64)
    np.add.at(total, row, mix(hashes * _ODD))
    return mix(total + np.bincount(row, minlength=rows).astype(np.uint64))


@cache
def size_bands(per_cent: int, largest: int) -> np.ndarray:
    """Largest size in each band; a set's similar sets lie in its own band or one beside it."""
    ends = [0]
    while ends[-1] < largest:
        ends.append((ends[-1] + 1) * 100 // per_cent)
    return np.array(ends)


def _layout(end: int, per_cent: int) -> tuple[int, int, int, int]:
    """Groups, parts in each, parts that may differ and groups to spare, for a band that ends at this size and the next."""
    k = floor(end * (100 - per_cent) / per_cent)
    if k <= ONE_GROUP:
        return 1, (k + 2 if k else 1), k, 0
    groups = k // 2 + 1
    spare = (1 << max(2, (groups // 6).bit_length() - 1)) - 1
    return groups + spare, 2, 1, spare


def signatures(row: np.ndarray, hashes: np.ndarray, rows: int, per_cent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of each signature of some sets.

    Parts that are empty are equal in many sets. Where more groups must agree
    than a set has empty parts, those are left out. Similar sets then share as many
    signatures as there are groups to spare, and one more. That number is a power
    of two, and its exponent is the last three bits of the signature.
    """
    size = np.bincount(row, minlength=rows)
    ends = size_bands(per_cent, int(size.max(initial=1)) * 2)
    band = np.searchsorted(ends, size)
    found_rows, found = [], []
    for tag in (band, band - 1):
        layouts = {t: _layout(int(ends[t]), per_cent) for t in np.unique(tag[(size > 0) & (tag > 0)]).tolist()}
        for shape in set(layouts.values()):
            groups, parts, misses, spare = shape
            own = (size > 0) & np.isin(tag, [t for t, x in layouts.items() if x == shape])
            place = np.cumsum(own) - 1
            mine = own[row]
            part = ((hashes[mine] >> np.uint64(32)) * np.uint64(groups * parts)) >> np.uint64(32)
            at = place[row[mine]] * (groups * parts) + part.astype(np.int64)
            content = np.zeros(int(own.sum()) * groups * parts, dtype=np.uint64)
            np.add.at(content, at, mix(hashes[mine]))
            content = content.reshape(-1, groups, parts)
            chosen = [list(c) for c in combinations(range(parts), parts - misses)]
            sums = np.stack(
                [sum(mix(content[:, :, p] + np.uint64(p + 1)) * (content[:, :, p] != 0) for p in c) for c in chosen], axis=2
            )
            empty = sums == 0
            keep = ~empty | (empty.sum(axis=(1, 2)) > spare)[:, None, None]
            label = np.arange(groups * len(chosen), dtype=np.uint64).reshape(1, groups, -1)
            value = mix(sums + label * _ODD + tag[own].astype(np.uint64)[:, None, None] * np.uint64(0xC2B2AE3D27D4EB4F))
            value = value >> np.uint64(3) << np.uint64(3) | np.uint64(min(7, (spare + 1).bit_length() - 1))
            found_rows.append(np.broadcast_to(np.flatnonzero(own)[:, None, None], keep.shape)[keep])
            found.append(value[keep])
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    return np.concatenate(found_rows), np.concatenate(found)


def _least_shared() -> Column:
    """The fewest signatures that similar sets share, from those that a group of rows holds."""
    return F.min(F.expr("shiftleft(1L, int(signature & 7))"))


def _sift(rows: DataFrame) -> DataFrame:
    """Rows (signature, set, component) without those that cannot lead to a link between components.

    A set must hold as many signatures as similar sets share, and each must be held by another component too.
    """
    enough = rows.groupBy("set").agg(F.count("*").alias("n"), _least_shared().alias("least")).where("n >= least")
    rows = rows.join(enough.select("set"), "set", "left_semi")
    apart = rows.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return rows.join(apart.select("signature"), "signature", "left_semi").checkpoint()


def _pairs_with_leaders(shared: DataFrame) -> DataFrame:
    """Each set (``set``) with every ``leader`` of its signatures' groups that it may be similar to.

    All groups rank sets alike, so near copies mostly have one leader, however many signatures they share.
    """
    leaders = shared.groupBy("signature").agg(F.min_by("set", F.xxhash64("set")).alias("leader"))
    pairs = shared.join(leaders, "signature").where("set <> leader").groupBy("leader", "set")
    return pairs.agg(F.count("*").alias("n"), _least_shared().alias("least")).where("n >= least").select("leader", "set")


def _similar_to_leaders(pairs: DataFrame, texts: DataFrame, n: int, per_cent: int) -> DataFrame:
    """Links (a, b) between leaders and the sets similar to them, compared in full.

    Sets come to their leader in parts of bounded size, so one that leads a third of all sets is no large task.
    """
    parts = pairs.groupBy("leader").agg(F.ceil(F.count("*") / LED_SETS).alias("parts"))
    place = F.xxhash64("leader", F.pmod(F.xxhash64("set"), "parts"))
    placed = pairs.join(parts, "leader").select(place.alias("place"), "leader", "set")
    # The leader comes with its sets, so that one pass over them gives both kinds of row.
    sides = F.array(F.struct(F.col("leader").alias("set"), F.lit(True).alias("leads")), F.struct("set", F.lit(False).alias("leads")))
    rows = placed.select("place", F.explode(sides).alias("side")).select("place", "side.*").distinct()
    rows = rows.join(texts, "set").select("place", "set", "leads", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, ngrams = 0, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            names, leads = batch.column("set").to_pylist(), batch.column("leads").to_pylist()
            links = []
            for words in words_of(batch.column("text"), lower=True):
                row, hashes = shingle_sets(words, n)
                found = np.split(hashes, np.searchsorted(row, np.arange(1, words.rows)))
                for at, own in enumerate(found, words.first_row):
                    if leads[at]:
                        leader, ngrams = names[at], own
                        continue
                    both = len(np.intersect1d(ngrams, own, assume_unique=True))
                    if 100 * both >= per_cent * (len(ngrams) + len(own) - both):
                        links.append((leader, names[at]))
            yield pa.record_batch({side: pa.array([x[i] for x in links], pa.int64()) for i, side in enumerate("ab")})

    ordered = rows.repartition("place").sortWithinPartitions("place", F.desc("leads"))
    return ordered.mapInArrow(compare, "a bigint, b bigint")


def links_within(names: np.ndarray, sets: list[np.ndarray], per_cent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is similar among some sets: each set with the first one that similar sets lead to."""
    size = np.array([len(x) for x in sets])
    owner, value = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    _, column, holders = np.unique(value, return_inverse=True, return_counts=True)
    owner, column = owner[holders[column] > 1], column[holders[column] > 1]
    column = np.cumsum(np.diff(column, prepend=column[:1]) > 0)
    both = np.zeros((len(sets), len(sets)))
    for begin in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        here = slice(*np.searchsorted(column, [begin, begin + COLUMNS]))
        rows, at = np.unique(owner[here], return_inverse=True)
        held = np.zeros((len(rows), int(column[here][-1]) - begin + 1), dtype=np.float32)
        held[at, column[here] - begin] = 1
        both[np.ix_(rows, rows)] += held @ held.T
    alike = 100 * both >= per_cent * (size[:, None] + size - both)
    np.fill_diagonal(alike, True)
    own = np.arange(len(sets))
    first, before = own, None
    while before is None or (first != before).any():
        first, before = np.where(alike, first, len(sets)).min(axis=1), first
    return names[first != own], names[first[first != own]]


def sketches(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """One row of bytes for each set; a bit tells whether the n-grams that fall on it are odd in number."""
    at, n = np.unique(row * SKETCH_BITS + (hashes % np.uint64(SKETCH_BITS)).astype(np.int64), return_counts=True)
    at = at[n % 2 == 1]
    found = np.zeros(rows * SKETCH_BITS // 8, dtype=np.uint8)
    np.add.at(found, at // 8, (128 >> at % 8).astype(np.uint8))
    return found.reshape(rows, -1)


def may_link(sketch: np.ndarray, size: np.ndarray, component: np.ndarray, per_cent: int) -> np.ndarray:
    """Which sets may be similar to one of another component, by the bits in which their sketches differ."""
    signs = np.unpackbits(sketch, axis=1).astype(np.float32) * 2 - 1
    differ = (SKETCH_BITS - signs @ signs.T) / 2
    near = (100 + per_cent) * differ <= (100 - per_cent) * (size[:, None] + size)
    return (near & (component[:, None] != component)).any(axis=1)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one place after another, from batches in the order of their places."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        place = batch.column("place").to_numpy()
        for a, b in pairwise([*np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)]).tolist(), len(place)]):
            if parts and parts[0].column("place")[0].as_py() != place[a]:
                yield pa.Table.from_batches(parts)
                parts = []
            parts.append(batch.slice(a, b - a))
    if parts:
        yield pa.Table.from_batches(parts)


def _where_sketches_meet(met: DataFrame, texts: DataFrame, components: DataFrame, n: int, per_cent: int) -> DataFrame:
    """The rows (place, set) of ``met`` whose set may be similar to one of another component in the same place."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), lower=True):
                found = sketches(*shingle_sets(words, n), words.rows)
                own = batch.slice(words.first_row, words.rows)
                yield pa.record_batch(
                    {"set": own.column("set"), "n_shingles": own.column("n_shingles"), "sketch": pa.array([x.tobytes() for x in found], pa.binary())}
                )

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _places(batches):
            bits = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), dtype=np.uint8).reshape(rows.num_rows, -1)
            keep = may_link(bits, rows.column("n_shingles").to_numpy(), rows.column("component").to_numpy(), per_cent)
            yield from rows.select(["place", "set"]).filter(pa.array(keep)).to_batches()

    known = texts.mapInArrow(sketch, "set bigint, n_shingles bigint, sketch binary").join(components, "set").checkpoint()
    placed = met.join(known, "set").repartition("place").sortWithinPartitions("place")
    return placed.mapInArrow(sift, "place bigint, set bigint").checkpoint()


def _similar_in_blocks(open_sets: DataFrame, texts: DataFrame, n: int, per_cent: int) -> DataFrame:
    """Links (a, b) among sets that share a signature and lie in different components.

    ``open_sets`` has signature, set and component. Sets that share a signature
    with the same lowest-ranked set are dealt into blocks together, which keeps
    alike texts in few blocks. A component that fills blocks has its own there, so
    blocks of one component are not compared.
    """
    lowest = open_sets.groupBy("signature").agg(F.min(F.xxhash64("set")).alias("lowest"))
    homes = open_sets.join(lowest, "signature").groupBy("set", "component").agg(F.min("lowest").alias("home"))
    homes = homes.join(texts.select("set", "n_shingles"), "set")
    large = homes.groupBy("home", "component").agg((F.count("*") > BLOCK).alias("large"))
    homes = homes.join(large, ["home", "component"]).withColumn("home", F.expr("xxhash64(home, if(large, component, null))"))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_NGRAMS))
    blocks = homes.join(homes.groupBy("home").agg(parts.alias("parts")), "home")
    blocks = blocks.select("set", "component", F.xxhash64("home", F.pmod(F.xxhash64("set"), "parts")).alias("block")).checkpoint()

    # A set goes where another block holds, in other components, as many of its signatures as similar sets share.
    held = open_sets.join(blocks.drop("component"), "set")
    others = held.groupBy("signature", F.col("block").alias("other")).agg(F.min("component").alias("low"), F.max("component").alias("high"))
    met = held.join(others, "signature").where("low <> component or high <> component").groupBy("set", "block", "other")
    met = met.agg(F.count("*").alias("n"), _least_shared().alias("least")).where("n >= least")
    place = F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
    near = _where_sketches_meet(met.select(place.alias("place"), "set"), texts, blocks.drop("block"), n, per_cent)
    rows = near.join(texts, "set").select("place", "set", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, names, sets = None, [], []
        for batch in batches:
            places, members = batch.column("place").to_pylist(), batch.column("set").to_pylist()
            for words in words_of(batch.column("text"), lower=True):
                row, hashes = shingle_sets(words, n)
                found = np.split(hashes, np.searchsorted(row, np.arange(1, words.rows)))
                for at, ngrams in enumerate(found, words.first_row):
                    if places[at] != here:
                        if len(sets) > 1:
                            yield pa.record_batch(dict(zip("ab", links_within(np.array(names), sets, per_cent), strict=True)))
                        here, names, sets = places[at], [], []
                    names.append(members[at])
                    sets.append(ngrams)
        if len(sets) > 1:
            yield pa.record_batch(dict(zip("ab", links_within(np.array(names), sets, per_cent), strict=True)))

    return rows.repartition("place").sortWithinPartitions("place").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, per_cent: int = 80
) -> DataFrame:
    """Groups of documents linked by similar sets of ``n``-word runs, A-Z lower-cased.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles`` (long, size
    of the set) and ``component_id``, the smallest id that links lead to, itself
    included. Two documents link if their sets share at least ``per_cent`` per
    cent of their union. Texts that are null or have no word have an empty set
    and link with nothing. A row with a null id is its own group (null). Rows
    that repeat an id are kept and belong together if their texts do.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    free_shuffles(spark)
    base = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), lower=True):
                row, hashes = shingle_sets(words, n)
                yield pa.record_batch(
                    {
                        "id": batch.column("id").slice(words.first_row, words.rows),
                        "text_hash": batch.column("text_hash").slice(words.first_row, words.rows),
                        "n_shingles": np.bincount(row, minlength=words.rows).astype(np.int64),
                        "set": _set_ids(row, hashes, words.rows).view(np.int64),
                    }
                )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), lower=True):
                row, hashes = shingle_sets(words, n)
                ids = _set_ids(row, hashes, words.rows).view(np.int64)
                at, value = signatures(row, hashes, words.rows, per_cent)
                yield pa.record_batch({"signature": value.view(np.int64), "set": ids[at]})

    sets = base.mapInArrow(describe, "id bigint, text_hash bigint, n_shingles bigint, set bigint").checkpoint()
    shared = (
        base.where("id is not null")
        .select("text")
        .mapInArrow(sign, "signature bigint, set bigint")
        .withColumns({"low": F.expr("min(set) over (partition by signature)"), "high": F.expr("max(set) over (partition by signature)")})
        .where("low < high")
        .select("signature", "set")
        .distinct()
        .checkpoint()
    )
    shared = _sift(shared.withColumn("component", F.col("set"))).drop("component")
    # One text stands for all equal sets; it is told by its hash too, for an id may come with several texts.
    holders = sets.where("n_shingles > 0").groupBy("set")
    holders = holders.agg(F.min("id").alias("id"), F.min_by("text_hash", "id").alias("text_hash"), F.first("n_shingles").alias("n_shingles"))
    holders = holders.join(shared.select("set").distinct(), "set").checkpoint()
    texts = base.join(small_side(holders), ["id", "text_hash"]).dropDuplicates(["set"]).select("set", "n_shingles", "text").checkpoint()

    links = _similar_to_leaders(_pairs_with_leaders(shared), texts, n, per_cent).checkpoint()
    # What links to one leader is connected, so the leader's name will do for their component.
    led = links.groupBy(F.col("b").alias("set")).agg(F.min_by("a", F.xxhash64("a")).alias("component"))
    apart = _sift(shared.join(led, "set", "left").withColumn("component", F.coalesce("component", "set")))
    links = links.union(_similar_in_blocks(apart, texts, n, per_cent))
    of = connected_components(links)

    grouped = sets.join(of, sets["set"] == of["node"], "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set")).alias("component")
    )
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    found = grouped.join(smallest, "component", "left")
    kind = docs.schema[id_col].dataType
    return found.select(
        F.col("id").cast(kind).alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("smallest", "id")).cast(kind).alias("component_id"),
    )
