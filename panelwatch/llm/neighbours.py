"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into two halves and each half is assigned to a centroid of its
own codebook, so a pair of centroids names a cell.  A query visits cells in the
order of summed distance to their centroids and the vectors found there are
ranked exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from panelwatch.llm.tables import read_table, training_rows
from panelwatch.session import materialize

#: Centroids per half, and vectors the codebooks are fitted on, at most.
CENTROIDS, TRAINING_VECTORS = 16, 20000
#: Share of all vectors a query looks through: 0.95 recall on vectors with hardly any clusters.
LOOKED_AT = 0.6
#: Vectors, and queries, compared in one task.
BLOCK_ROWS = 4096


def centroids(x: np.ndarray, k: int, rounds: int = 15, seed: int = 0) -> np.ndarray:
    """Up to ``k`` cluster centres of the rows of ``x``."""
    x = np.unique(x, axis=0)
    centres = x[np.random.default_rng(seed).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        nearest = _nearest(x, centres)
        for j in np.unique(nearest):
            centres[j] = x[nearest == j].mean(0)
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x @ centres.T - 0.5 * (centres ** 2).sum(1)).argmax(1)


def visiting_order(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells in ascending order of summed distance (``first[i] + second[j]``)
    until they hold ``wanted`` vectors.  A heap holds the frontier of pairs."""
    a, b = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    queue, seen, cells, found = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, [], 0
    while queue and found < wanted:
        _, i, j = heapq.heappop(queue)
        cell = a[i] * len(b) + b[j]
        if sizes[cell]:
            cells.append(cell)
            found += int(sizes[cell])
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in seen:
                seen.add((i, j))
                heapq.heappush(queue, (first[a[i]] + second[b[j]], i, j))
    return cells


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays(column.chunks).flatten() if column.num_chunks else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_in_block(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """The ``k`` members of largest inner product with each query, ties to the smaller id."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(queries) and len(members):
        q, m = _matrix(queries["vector"]), _matrix(members["vector"])
        ids, own = members["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        rough = q @ m.T
        rough[own[:, None] == ids[None]] = -np.inf
        keep = min(k, len(ids))
        least = np.partition(rough, len(ids) - keep, axis=1)[:, len(ids) - keep]
        for i, at in enumerate(rough >= (least - 1e-9 * np.maximum(1, np.abs(least)))[:, None]):
            near = np.flatnonzero(at & (rough[i] > -np.inf))
            exact = (q[i] * m[near]).sum(1)  # summed in one order, so that equal vectors tie
            best = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(best), own[i]), ids[near][best], exact[best]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector) in double precision, without rows whose vector is NULL,
    zero or has a missing or non-finite component, or that lack an id."""
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return table.where(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))


def nearest(table: DataFrame, queries: DataFrame, k: int, looked_at: float = LOOKED_AT) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``table`` with the
    largest inner product with each row of ``queries``, the query's own id left out.

    Both come from ``usable_vectors`` and have one length.  Of equal vectors
    only the k + 1 with the smallest ids can be among the nearest, so the index
    needs no more.  Repeated rows count once; an empty side gives an empty result.
    """
    spark = table.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = training_rows(table, TRAINING_VECTORS, "vec_id").toPandas()
    if sample.empty:
        return empty
    x = np.stack(sample.sort_values("vec_id").vector.tolist())
    half = (x.shape[1] + 1) // 2
    books = [centroids(x[:, :half], CENTROIDS), centroids(x[:, half:], CENTROIDS)]
    across = len(books[1])

    @F.pandas_udf("int")
    def cell_of(vectors: pd.Series) -> pd.Series:
        v = np.stack(vectors.tolist()) if len(vectors) else np.zeros((0, x.shape[1]))
        return pd.Series(_nearest(v[:, :half], books[0]) * across + _nearest(v[:, half:], books[1]), dtype="int32")

    copies = F.expr("row_number() OVER (PARTITION BY vector ORDER BY vec_id)")
    index = table.distinct().withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy")
    index = materialize(index.withColumn("cell", cell_of("vector")))
    sizes = np.zeros(len(books[0]) * across, int)
    for cell, n in index.groupBy("cell").count().collect():  # one row per cell
        sizes[cell] = n
    wanted = max(int(looked_at * sizes.sum()), 50 * k)

    @F.pandas_udf("array<int>")
    def cells_near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            v = np.stack(vectors.tolist()) if len(vectors) else np.zeros((0, x.shape[1]))
            first, second = -v[:, :half] @ books[0].T, -v[:, half:] @ books[1].T
            yield pd.Series([visiting_order(a, b, sizes, wanted) for a, b in zip(first, second)], dtype=object)

    visits = materialize(queries.distinct().select(F.col("vec_id").alias("query_id"), "vector", F.explode(cells_near("vector")).alias("cell")))
    asked = np.zeros_like(sizes)
    for cell, n in visits.groupBy("cell").count().collect():
        asked[cell] = n
    # each block of a cell's vectors meets each block of the queries that visit it
    parts = lambda counts: F.element_at(F.lit([int(-(-n // BLOCK_ROWS) or 1) for n in counts]), F.col("cell") + 1)
    share = lambda key, counts: F.pmod(F.xxhash64(key), parts(counts)).cast("int")
    every = lambda counts: F.explode(F.sequence(F.lit(0), parts(counts) - 1))
    left = visits.withColumn("q", share("query_id", asked)).withColumn("m", every(sizes))
    right = index.withColumn("m", share("vec_id", sizes)).withColumn("q", every(asked))
    key = ["cell", "q", "m"]
    near = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(
        lambda a, b: best_in_block(a, b, k), "query_id long, vec_id long, score double")
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    table = usable_vectors(read_table(spark, folder, "embeddings"))
    return nearest(table, table.where("vec_id % 20 = 0"), 20)
