"""Exact top-k search by inner product over vector approximations.

Each component is approximated by one of 16 cells. A scan over the cells gives an upper
bound of every score; exact vectors are then read from the highest bound down, until the
k-th best score found is above every bound that is left. The result is exact.

Vectors and queries meet in blocks of bounded size, so that no task holds more than one
block of each. Equal vectors of a block are bounded and read once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELLS = 16
VECTOR_BLOCK = 25_000
QUERY_BLOCK = 10_000
QUERY_BATCH = 64


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null where any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


class CellFile:
    """The distinct vectors of a block, their ids and their cells."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, keep: int):
        order = np.argsort(ids, kind="stable")
        self.exact, group = np.unique(vectors[order], axis=0, return_inverse=True)
        by_group = np.argsort(group.reshape(-1), kind="stable")  # ids stay ascending in a group
        starts = np.searchsorted(group.reshape(-1)[by_group], np.arange(len(self.exact) + 1))
        self.ids = [ids[order][by_group[a : min(b, a + keep)]] for a, b in zip(starts[:-1], starts[1:])]
        low, high = self.exact.min(axis=0), self.exact.max(axis=0)
        width = (high - low) // CELLS + 1
        self.cells = ((self.exact - low) // width).astype(np.uint8)
        self.low, self.width = low.astype(np.float64), width.astype(np.float64)

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """At least the score of every query with every distinct vector."""
        corner = self.cells * self.width + self.low
        positive = np.maximum(queries, 0).astype(np.float64)
        return queries.astype(np.float64) @ corner.T + (positive @ (self.width - 1))[:, None]

    def best(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) of the block, the query's own id left out."""
        found: list[tuple[int, int]] = []
        read, step = 0, min(len(bounds), 16 * k)
        order = np.empty(0, np.int64)
        while True:
            if read + step > len(order) and len(order) < len(bounds):
                size = min(len(bounds), 4 * (read + step))
                order = np.argpartition(-bounds, size - 1)[:size]
                order = order[np.argsort(-bounds[order], kind="stable")]
                read, found = 0, []
            chosen = order[read : read + step]
            scores = self.exact[chosen] @ query
            found += [(int(s), int(i)) for s, g in zip(scores, chosen) for i in self.ids[g] if i != query_id]
            found = sorted(found, key=lambda pair: (-pair[0], pair[1]))[:k]
            read += len(chosen)
            if read >= len(bounds):
                return found
            following = bounds[order[read]] if read < len(order) else bounds[order[-1]]
            if len(found) == k and following < found[-1][0]:
                return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every query.

    Both tables have ``vec_id`` and ``vector`` (array of long); rows with a null in either
    take no part, and only vectors of the query's length are candidates. A row with the
    query's own ``vec_id`` is left out; ties go to the smaller id. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; fewer than ``k`` rows where there are fewer.
    """
    known = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    vectors = vectors.select("vec_id", "vector").where(known)
    queries = queries.select("vec_id", "vector").where(known).dropDuplicates(["vec_id"])
    vector_blocks = math.ceil(vectors.count() / VECTOR_BLOCK) or 1
    query_blocks = math.ceil(queries.count() / QUERY_BLOCK) or 1

    def spread(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Every row in its own block, once for each block of the other table."""
        return rows.select(
            "*",
            F.size("vector").alias("width"),
            F.pmod(F.xxhash64("vec_id"), F.lit(blocks).cast("long")).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        )

    def matrix(table: pa.Table) -> np.ndarray:
        column = table["vector"].combine_chunks()
        flat = column.flatten() if isinstance(column, pa.Array) else column.chunk(0).flatten()
        return flat.to_numpy(zero_copy_only=False).astype(np.int64).reshape(table.num_rows, -1)

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, int]] = []
        if block.num_rows and asked.num_rows:
            file = CellFile(block["vec_id"].to_numpy(), matrix(block), keep=k + 1)
            ids, wanted = asked["vec_id"].to_numpy(), matrix(asked)
            for at in range(0, len(ids), QUERY_BATCH):
                batch = wanted[at : at + QUERY_BATCH]
                for query_id, query, bounds in zip(ids[at:], batch, file.upper_bounds(batch)):
                    rows += [(int(query_id), i, score) for score, i in file.best(query_id, query, bounds, k)]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["width", "vector_block", "query_block"]
    found = (
        spread(vectors, "vector_block", vector_blocks, "query_block", query_blocks)
        .groupBy(*keys)
        .cogroup(spread(queries, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
