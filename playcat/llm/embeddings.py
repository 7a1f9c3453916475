"""Near-duplicate embeddings: all pairs of unit vectors with a cosine of at least a threshold.

Vectors are turned so that the leading dimensions carry most of their variance,
put in order of the first and cut into tiles. Tiles are compared with tiles:
first over a few leading dimensions, where what the others can add to a product
is at most the product of the rest's lengths. Pairs that cannot reach the
threshold stop there; the next dimensions are added for those that can, and the
few left at the end are computed from the original values in double precision.

A pair of tiles returns a count of links and one link to a leader for each of
its vectors, never its pairs. Equal vectors are compared once, as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcat.llm.graph import connected_components
from playcat.operators.numbering import number_within
from playcat.session import checkpoint_dir

TILE = 2048
#: Dimensions added before products are judged again.
STEP = 20
#: More than single-precision products can be off.
SLACK = 1e-4


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of every two dimensions, for each vector size a task meets."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, (_, values) in _by_size(batch.column("vector")).items():
            unit = values / np.linalg.norm(values, axis=1, keepdims=True)
            total[size] = total.get(size, 0) + unit.T @ unit
    for size, sums in total.items():
        cell = np.arange(size * size)
        yield pa.record_batch({"size": np.full(len(cell), size, dtype=np.int32), "cell": cell, "sum": sums.ravel()})


def _by_size(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    sizes = pc.list_value_length(vectors).to_numpy()
    found = {}
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        found[size] = rows, vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size).astype(np.float64)
    return found


def _linked(a: np.ndarray, b: np.ndarray, basis: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` with a cosine of at least ``threshold``; in one tile, each pair once."""
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    left, right = ((x @ basis).astype(np.float32) for x in (a, b))
    rest = [np.sqrt(np.cumsum(x[:, ::-1] ** 2, axis=1)[:, ::-1]) for x in (left, right)]
    rest = [np.pad(x, ((0, 0), (0, 1))) for x in rest]
    size, found = basis.shape[0], [[], []]
    for begin in range(0, len(a), 256):
        part = slice(begin, begin + 256)
        done = min(STEP, size)
        reach = left[part, :done] @ right[:, :done].T
        i, j = np.nonzero(reach + rest[0][part, done, None] * rest[1][None, :, done] >= threshold - SLACK)
        reach, i = reach[i, j], i + begin
        while done < size and len(i):
            more = slice(done, done + STEP)
            done = min(done + STEP, size)
            reach = reach + np.einsum("nd,nd->n", left[i, more], right[j, more])
            able = reach + rest[0][i, done] * rest[1][j, done] >= threshold - SLACK
            i, j, reach = i[able], j[able], reach[able]
        if same:
            i, j = i[i < j], j[i < j]
        exact = np.concatenate(
            [np.einsum("nd,nd->n", a[i[k : k + 50_000]], b[j[k : k + 50_000]]) for k in range(0, len(i), 50_000)] or [np.zeros(0)]
        )
        found[0].append(i[exact >= threshold])
        found[1].append(j[exact >= threshold])
    return np.concatenate(found[0]), np.concatenate(found[1])


def _leaders(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The first node that links lead to, for each node."""
    leader = np.arange(nodes)
    while True:
        low, new = np.minimum(leader[a], leader[b]), leader.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == leader).all():
            return leader
        leader = new


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` (above 0) and group what links lead to.

    Returns ``id_col``, ``n_links`` (long, other vectors linked directly),
    ``component_id`` (the smallest id that links lead to, itself included) and
    ``kept``, true for one vector of each component. Vectors that are null,
    empty or zero, or hold null or non-finite values, link with nothing, and so
    do vectors of different sizes with each other and rows with a null id, whose
    component is null. Rows that repeat an id each count as a vector. An empty
    table gives an empty one.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.col("id").isNotNull() & F.coalesce(
        F.exists("vector", lambda x: x != 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))),
        F.lit(False),
    )
    distinct = rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    distinct = distinct.withColumnRenamed("id", "smallest").withColumn("id", F.monotonically_increasing_id())

    sums = distinct.select("vector").mapInArrow(_moments, "size int, cell bigint, sum double")
    moments = sums.groupBy("size", "cell").agg(F.sum("sum").alias("sum")).orderBy("size", "cell").toPandas()  # sizes, not vectors
    bases = {}
    for size, table in moments.groupby("size"):
        bases[int(size)] = np.linalg.eigh(table["sum"].to_numpy().reshape(size, size))[1][:, ::-1]

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, length = np.zeros(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int32)
            for size, (at, values) in _by_size(batch.column("vector")).items():
                first[at] = values @ bases[size][:, 0] / np.linalg.norm(values, axis=1)
                length[at] = size
            yield pa.record_batch({"id": batch["id"], "copies": batch["copies"], "vector": batch["vector"], "size": length, "first": first})

    def bundle(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        data = table["vector"].combine_chunks().flatten().to_numpy().tobytes()
        first = table["first"].to_numpy()
        return pa.table(
            {
                "size": table["size"][:1],
                "tile": table["tile"][:1],
                "low": [first.min()],
                "high": [first.max()],
                "ids": [table["id"].to_numpy().tobytes()],
                "copies": [table["copies"].to_numpy().tobytes()],
                "data": pa.array([data], pa.binary()),
            }
        )

    ordered = number_within(
        distinct.select("id", "copies", "vector").mapInArrow(lead, "id bigint, copies bigint, vector array<double>, size int, first double"), "size", ["first", "id"], "number"
    )
    tiles = (
        ordered.withColumn("tile", F.expr(f"(number - 1) div {TILE}"))
        .groupBy("size", "tile")
        .applyInArrow(bundle, "size int, tile bigint, low double, high double, ids binary, copies binary, data binary")
        .checkpoint()
    )

    # Two unit vectors with this cosine lie no further apart than this in any dimension.
    near = float(np.sqrt(2 - 2 * threshold)) + SLACK
    ends = tiles.select("size", "tile", "low", "high")
    last = ends.groupBy("size").agg(F.max("tile").alias("last"))
    pairs = (
        ends.join(last, "size")
        .select("size", "tile", "high", F.explode(F.sequence("tile", "last")).alias("other"))
        .join(ends.select("size", F.col("tile").alias("other"), F.col("low").alias("other_low")), ["size", "other"])
        .where(F.col("other_low") <= F.col("high") + near)
        .select("size", "tile", "other")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                size, tile, other, *parts = (column[pair].as_py() for column in batch.columns)
                ids, copies = ([np.frombuffer(x, np.int64) for x in parts[k : k + 2]] for k in (0, 2))
                a, b = (np.frombuffer(x, np.float64).reshape(-1, size) for x in parts[4:])
                i, j = _linked(a, b, bases[size], threshold, tile == other)
                j = j + (0 if tile == other else len(a))
                nodes, weight = np.concatenate(ids), np.concatenate(copies)
                links = np.bincount(i, weight[j], len(nodes)) + np.bincount(j, weight[i], len(nodes))
                some = np.flatnonzero(links)
                leader = _leaders(i, j, len(nodes))[some]
                yield pa.record_batch({"a": nodes[some], "b": nodes[leader], "n": links[some].astype(np.int64)})

    one = tiles.select("size", "tile", "ids", "copies", "data")
    two = one.toDF("size", "other", "other_ids", "other_copies", "other_data")
    compared = (
        pairs.join(one, ["size", "tile"])
        .join(two, ["size", "other"])
        .select("size", "tile", "other", "ids", "other_ids", "copies", "other_copies", "data", "other_data")
        .mapInArrow(compare, "a bigint, b bigint, n bigint")
        .checkpoint()
    )
    counts = compared.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "id")
    groups = connected_components(compared).toDF("id", "component")
    known = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "vector",
        "smallest",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("group"),
    )
    named = known.groupBy("group").agg(F.min("smallest").alias("component"))
    known = known.join(named, "group").select("vector", "n_links", "component")
    marked = rows.withColumn("vector", F.when(usable, F.col("vector"))).join(known, "vector", "left")
    kind = vectors.schema[id_col].dataType
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return marked.select(
        F.col("id").cast(kind).alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
