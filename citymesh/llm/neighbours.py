"""Approximate nearest neighbours by a few random projections and a chi-square stopping test.

Gaussian weights are 2-stable: the squared length of a difference after ``m``
such projections, divided by its true squared length, follows a chi-square
distribution with ``m`` degrees of freedom, whatever the data.  So vectors are
visited in the order of their distance in the small projected space and
measured in full.  Once the next one lies so far out that a true neighbour
would be nearer with probability ``recall``, the search stops.

The projected space is a kd-tree whose upper part deals the vectors to blocks
and whose lower part is built inside a block.  A query first searches the
block where it lies.  The distance of its last neighbour there then tells which
other blocks it must visit.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citymesh.session import checkpoint
from citymesh.sources.tables import read_table

PROJECTIONS = 8
BLOCK_ROWS = 8192
LEAF_ROWS = 256
# The upper part of the tree is fitted on about this many vectors; all vectors are dealt by it.
SAMPLE_ROWS = 1 << 16
MAX_CELLS = 1 << 11
CELLS = 2 * MAX_CELLS
# Queries that one task gets for a block, and those that it compares together.
QUERIES_AT_ONCE = 1 << 14
COMPARED_AT_ONCE = 512
# Relative error allowed for in squared distances that are only estimated.
ROUNDING = 1e-12


def _chi_square_quantile(share: float, freedom: int) -> float:
    """The value below which ``share`` of a chi-square distribution with an even number of degrees of freedom lies."""
    low, high = 0.0, 1000.0 * freedom
    for _ in range(100):
        x = (low + high) / 4
        term, tail = 1.0, 0.0
        for i in range(freedom // 2):
            tail += term
            term *= x / (i + 1)
        low, high = (2 * x, high) if 1 - exp(-x) * tail < share else (low, 2 * x)
    return high


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1 if len(lists) else 0)


def _project(vectors: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The length of each vector and its projected coordinates; each length has projections of its own."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    at = np.empty((len(sizes), PROJECTIONS))
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        weights = np.random.default_rng(size).standard_normal((size, PROJECTIONS))
        at[rows] = _matrix(vectors.take(pa.array(rows))) @ weights
    return sizes, at


def _splits(points: np.ndarray, depth: int) -> np.ndarray:
    """(dimension, median) of each inner node of a kd-tree, numbered from 1 as in a heap."""
    groups, out = [points], [(0, 0.0)]
    for _ in range(depth):
        halves = []
        for group in groups:
            axis = int(np.argmax(np.ptp(group, axis=0))) if len(group) else 0
            middle = float(np.median(group[:, axis])) if len(group) else 0.0
            out.append((axis, middle))
            halves += [group[group[:, axis] <= middle], group[group[:, axis] > middle]]
        groups = halves
    return np.array(out)


def _placed(vectors: DataFrame, splits: np.ndarray) -> DataFrame:
    """Append the projected coordinates, ``at``, and the cell of the upper tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, at = _project(batch["vector"])
            node = np.ones(len(at), np.int64)
            for _ in range((len(splits) - 1).bit_length()):
                axis, middle = splits[node].T
                node = 2 * node + (at[np.arange(len(at)), axis.astype(int)] > middle)
            lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * PROJECTIONS, at.ravel())
            # Vectors of different lengths never share a cell.
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(sizes * CELLS + node)], [*batch.schema.names, "at", "cell"])

    return vectors.mapInArrow(run, T.StructType([*vectors.schema, *T.StructType.fromDDL("at array<double>, cell long")]))


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """The rows of each leaf of a kd-tree over the points."""
    groups, done = [np.arange(len(points))], []
    while groups:
        group = groups.pop()
        if len(group) <= LEAF_ROWS:
            done.append(group)
            continue
        axis = int(np.argmax(np.ptp(points[group], axis=0)))
        group, half = group[np.argpartition(points[group, axis], len(group) // 2)], len(group) // 2
        groups += [group[:half], group[half:]]
    return done


def _outside(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box."""
    out = np.zeros((len(at), len(low)))
    for k in range(at.shape[1]):
        out += np.maximum(0, np.maximum(low[:, k] - at[:, k, None], at[:, k, None] - high[:, k])) ** 2
    return out


def _nearest(found: list[tuple[np.ndarray, ...]], k: int, n: int) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """The first ``k`` (query, distance, row) of each of ``n`` queries, and the distance of the last of them."""
    query, distance, row = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((row, distance, query))
    query, distance, row = query[order], distance[order], row[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    last = np.full(n, np.inf)
    last[query[rank == k - 1]] = distance[rank == k - 1]
    return (query[rank < k], distance[rank < k], row[rank < k]), last


def _search(rows: pa.Table, queries: pa.Table, k: int, ratio: float) -> pa.Table:
    """(query, id, score): what a block adds to the ``k`` nearest of each query, within the bound known before."""
    # By ascending id, so that of equally near rows the smaller number is the smaller id.
    rows = rows.sort_by("id")
    ids, vectors, at = rows["id"].to_numpy(), _matrix(rows["vector"]), _matrix(rows["at"])
    leaves = _leaves(at)
    low, high = (np.array([f(at[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
    lengths = (vectors**2).sum(axis=1)
    out = []
    for start in range(0, queries.num_rows, COMPARED_AT_ONCE):
        part = queries.slice(start, COMPARED_AT_ONCE)
        own, sought, n = part["id"].to_numpy(), _matrix(part["vector"]), part.num_rows
        size = (sought**2).sum(axis=1)
        limit = part["bound"].to_numpy().copy()
        gaps = _outside(_matrix(part["at"]), low, high)
        order = np.argsort(gaps, axis=1)
        place = np.argsort(order, axis=1)
        best = (np.empty(0, int), np.empty(0), np.empty(0, int))
        done, step = 0, 1
        while done < len(leaves):
            # The next leaves in each query's own order, unless the test stops it there.
            near = gaps <= ratio * limit[:, None] ** 2 + ROUNDING**2 * (1 + size[:, None])
            near &= (place >= done) & (place < done + step)
            if not near.any():
                break
            found = [best]
            for number in np.flatnonzero(near.any(axis=0)):
                asking, leaf = np.flatnonzero(near[:, number]), leaves[number]
                about = size[asking, None] + lengths[leaf] - 2 * sought[asking] @ vectors[leaf].T
                slack = ROUNDING * (size[asking, None] + lengths[leaf])
                q, r = np.nonzero((about <= limit[asking, None] ** 2 + slack) & (own[asking, None] != ids[leaf]))
                q, r = asking[q], leaf[r]
                distance = np.sqrt(((sought[q] - vectors[r]) ** 2).sum(axis=1))
                inside = distance <= limit[q]
                found.append((q[inside], distance[inside], r[inside]))
            best, last = _nearest(found, k, n)
            limit = np.minimum(limit, last)
            done, step = done + step, 2 * step
        q, distance, r = best
        out.append(pa.table({"query": part["query"].take(pa.array(q)), "query_id": own[q], "id": ids[r], "score": distance}))
    return pa.concat_tables(out)


def _visited(rows: DataFrame, queries: DataFrame, turns: int, k: int, ratio: float) -> DataFrame:
    """Search the block (cell, number) that each row of the queries names."""
    key = ["cell", "number", "turn"]
    rows = rows.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    queries = queries.withColumn("turn", F.pmod("query", F.lit(turns)).cast("int"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            return _search(left, right, k, ratio)
        return pa.table({"query": [], "query_id": [], "id": [], "score": []}, FOUND)

    return rows.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(run, "query long, query_id long, id long, score double")


FOUND = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])


def _open_cells(queries: DataFrame, cells: list, ratio: float) -> DataFrame:
    """Each query once per cell that its stopping test doesn't rule out, as ``cell``."""
    names = np.array([c["cell"] for c in cells], np.int64)
    low, high = (np.array([c[side] for c in cells], float).reshape(-1, PROJECTIONS) for side in ("low", "high"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, COMPARED_AT_ONCE):
                batch = whole.slice(at, COMPARED_AT_ONCE)
                points, sizes = _matrix(batch["at"]), batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
                limit = batch["bound"].to_numpy()[:, None]
                near = _outside(points, low, high) <= ratio * limit**2 + ROUNDING**2 * (1 + (points**2).sum(axis=1))[:, None]
                query, cell = np.nonzero(near & (names // CELLS == sizes[:, None]))
                yield batch.take(pa.array(query)).append_column("cell", pa.array(names[cell]))

    return queries.mapInArrow(run, T.StructType([*queries.schema, T.StructField("cell", T.LongType())]))


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) without vectors that are null, zero or not finite."""
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].alias("vector"))
    return rows.where(
        "id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    )


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 10, recall: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance: (query_id, rank, id, score).

    A true neighbour is missed with a probability of at most ``1 - recall``.
    All vectors are searched but those with the query's own id; equally near
    ones are ranked by id.  Ids are whole numbers.  Vectors that are null, zero
    or hold null, NaN or infinite components take no part, and only vectors of
    equal length are compared.  Repeated vectors each count; a repeated query
    gets its ranks once a row.  Other columns are ignored, empty tables give no rows.
    """
    ratio = _chi_square_quantile(recall, PROJECTIONS)
    vectors = _usable(vectors, id_col, vector_col)
    total = vectors.count()
    sample = vectors.sample(min(1.0, SAMPLE_ROWS / max(total, 1)), 7).select("vector").toArrow()
    splits = _splits(_project(sample["vector"])[1], max(0, ceil(log2(min(max(total, 1) / BLOCK_ROWS, MAX_CELLS)))))
    rows = checkpoint(_placed(vectors, splits))
    sides = [F.array(*[f(F.get("at", F.lit(i))) for i in range(PROJECTIONS)]).alias(n) for f, n in ((F.min, "low"), (F.max, "high"))]
    # A cell with many rows, as of copies, is dealt to several blocks.
    cells = checkpoint(rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"), *sides))
    blocks = F.broadcast(cells.select("cell", "blocks"))
    rows = rows.join(blocks, "cell").withColumn("number", F.pmod(F.xxhash64("id"), "blocks").cast("int"))

    asked = _usable(queries, id_col, vector_col).withColumn("query", F.monotonically_increasing_id())
    asked = checkpoint(_placed(asked, splits).withColumnRenamed("cell", "home"))
    turns = max(1, ceil(asked.count() / QUERIES_AT_ONCE))
    first = asked.withColumn("cell", F.col("home")).join(blocks, "cell").withColumn("number", F.pmod("query", "blocks").cast("int"))
    near = checkpoint(_visited(rows, first.withColumn("bound", F.lit(float("inf"))), turns, k, ratio))
    bounds = near.groupBy("query").agg(F.when(F.count(F.lit(1)) == k, F.max("score")).alias("bound"))
    bounded = asked.join(bounds, "query", "left").withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
    rest = _open_cells(bounded, cells.collect(), ratio).join(blocks, "cell").withColumn("number", F.explode(F.expr("sequence(0, blocks - 1)")))
    rest = rest.where("cell <> home or number <> pmod(query, blocks)")
    found = near.union(_visited(rows, rest, turns, k, ratio))
    order = Window.partitionBy("query").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors).withColumnRenamed("id", "vec_id")
