"""Exact top-k inner product search, using a pivot index to prune candidates before scoring.

Each vector's distances to a few pivots are precomputed. By the triangle inequality, the largest difference between a
query's and a candidate's pivot distances is a lower bound on the distance between them (Micó, Oncina and Vidal, 1994).
Since 2 q·x = |q|² + |x|² - |q - x|², this gives an upper bound on their score. Candidates are scored in descending
order of that bound until it falls below the k-th best score. The speedup depends on the data; results are always exact.

Queries and candidates are hash-partitioned into blocks of bounded size. Each tile pairs one query block with one
candidate block and emits only the top k candidates per query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from zoneflow.llm.tasks import lists_to_matrix, matrix_to_lists, sliced_udf
from zoneflow.session import get_shuffle_partitions
from zoneflow.sources.scratch import materialize

# Widen bounds by this relative tolerance, well above their rounding error, so that a true neighbor is never pruned.
_TOLERANCE = 1e-6
_INITIAL_CHUNK_SIZE = 64


@dataclass(frozen=True)
class PivotIndex:
    """Pivot vectors and materialized ``rows`` of ``id``, ``vector`` and ``distances`` to each pivot.

    Rows are assigned to blocks by a unique ``serial`` number, so that skewed keys are also spread across blocks.
    """

    pivots: np.ndarray
    rows: DataFrame


def quantize(vector: str | Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Values that are null, non-finite or overflow int64 become null."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def build_pivot_index(
    vectors: DataFrame,
    n_pivots: int = 32,
    sample_size: int = 2048,
    key: str = "vec_id",
    vector: str = "embedding",
) -> PivotIndex:
    """Build a pivot index over integer vectors, choosing well-separated pivots from at most ``sample_size`` of them."""
    rows = _filter_valid_vectors(vectors, key, vector)
    sample = (
        rows.orderBy(xxhash64("id", "vector"))
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    pivots = _farthest_first_traversal(
        lists_to_matrix(sample, _width(sample)).astype(float), n_pivots
    )
    return PivotIndex(
        pivots, materialize(_with_pivot_distances(rows, pivots), "pivot-table")
    )


def search(
    table: PivotIndex,
    queries: DataFrame,
    k: int,
    block_size: int = 8192,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return up to k top matches per query as ``query_id``, one-based ``rank``, the candidate's key and ``score``.

    Ties are broken by the smaller key, and candidates with the query's key are excluded. A row is skipped if its key,
    vector or any component is null, or if its squared norm is at least 2^62. Shorter vectors are zero-padded. Duplicate
    candidate rows are ranked separately, duplicate query rows are deduplicated, and different vectors with the same
    query key are ranked together. If either input is empty, so is the result. Other columns are ignored.
    """
    queries = materialize(
        _with_pivot_distances(
            _filter_valid_vectors(queries, key, vector).distinct(), table.pivots
        ),
        "queries",
    )
    n_query_blocks, n_index_blocks = (
        max(1, math.ceil(df.count() / block_size)) for df in (queries, table.rows)
    )

    def group_by_tile(
        rows: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        bucketed = rows.withColumn(
            block_col, pmod(xxhash64("serial"), lit(n_blocks)).cast("int")
        ).drop("serial")
        replicated = bucketed.withColumn(
            other_block_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )
        # Fix the partition count, because AQE would coalesce partitions by size and ignore each tile's compute cost.
        return replicated.repartition(
            get_shuffle_partitions(rows.sparkSession), "across", "down"
        ).groupBy("across", "down")

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, candidate_block, k)

    tiles = group_by_tile(queries, "across", n_query_blocks, "down", n_index_blocks)
    tiles = tiles.cogroup(
        group_by_tile(table.rows, "down", n_index_blocks, "across", n_query_blocks)
    )
    matches = tiles.applyInArrow(search_tile, "query_id long, id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), col("id").alias(key), "score"
    ).filter(col("rank") <= k)


class Block(NamedTuple):
    """In-memory block of pivot index rows. ``distances`` has one row per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> Block:
        """Build a block, transposing the pivot distances and precomputing squared norms."""
        return cls(
            ids,
            vectors,
            np.ascontiguousarray(distances.T),
            np.square(vectors, dtype=float).sum(axis=1),
        )

    def best(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the query's top k rows, and the number of rows scored."""
        deltas = self.distances - distances[:, None]
        min_dist = np.abs(deltas, out=deltas).max(axis=0).astype(float)
        min_dist = np.maximum(min_dist - _TOLERANCE * (min_dist + distances.max()), 0)
        upper_bounds = (
            (self.squares + np.square(query, dtype=float).sum()) * (1 + _TOLERANCE)
            - min_dist**2
        ) / 2
        order = np.argsort(-upper_bounds)
        order = order[self.ids[order] != query_id]

        ids = self.ids[:0]
        scores = np.zeros(0, np.int64)
        n_scored = 0
        while n_scored < len(order) and (
            len(ids) < k or upper_bounds[order[n_scored]] >= scores[-1]
        ):
            chunk = order[n_scored : 2 * n_scored + _INITIAL_CHUNK_SIZE]
            n_scored += len(chunk)
            chunk_scores = self.vectors.take(chunk, axis=0) @ query
            selected = chunk_scores >= scores[-1] if len(ids) == k else slice(None)
            ids = np.append(ids, self.ids[chunk[selected]])
            scores = np.append(scores, chunk_scores[selected])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
        return ids, scores, n_scored


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot. Vectors need at least the pivots' dimension."""
    pivots = np.pad(pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])])
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    ).astype(np.float32)


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    rows = vectors.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.filter(col("id").isNotNull() & (squared_norm < 2.0**62))


def _width(*vectors: pa.Array | pa.ChunkedArray) -> int:
    return max(pc.max(pc.list_value_length(lists)).as_py() or 0 for lists in vectors)


def _farthest_first_traversal(sample: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by starting at the origin and repeatedly adding the vector farthest from its nearest pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < count and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _with_pivot_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(vectors: pa.Array) -> pa.ListArray:
        return matrix_to_lists(
            pivot_distances(
                lists_to_matrix(vectors, max(_width(vectors), pivots.shape[1])), pivots
            )
        )

    with_distances = rows.withColumn(
        "distances", sliced_udf(compute_distances, "array<float>", 1 << 16)("vector")
    )
    return with_distances.withColumn("serial", monotonically_increasing_id())


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    dim, n_pivots = (
        _width(queries[name], candidates[name]) for name in ("vector", "distances")
    )

    def to_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = rows["vector"].combine_chunks()
        distances = rows["distances"].combine_chunks()
        return (
            rows["id"].to_numpy(),
            lists_to_matrix(vectors, dim),
            lists_to_matrix(distances, n_pivots),
        )

    block = Block.of(*to_arrays(candidates))
    matches = [np.zeros((3, 0), np.int64)]
    for query_id, query, distances in zip(*to_arrays(queries), strict=True):
        ids, scores, _ = block.best(query_id, query, distances, k)
        matches.append([np.full(len(ids), query_id), ids, scores])
    return pa.table(list(np.hstack(matches)), ["query_id", "id", "score"])
