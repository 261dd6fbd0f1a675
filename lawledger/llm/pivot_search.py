"""Exact top-k maximum inner product search over integer vectors, with pivot-based pruning.

The distances from each vector to a set of well-separated pivots are precomputed. By the triangle inequality, the
largest difference between a query's and a candidate's pivot distances is a lower bound on the distance between them,
which gives an upper bound on their inner product. Candidates are scored in descending order of that bound until no
remaining candidate can reach the k-th best score. The pruning rate depends on how clustered the vectors are.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    raise_error,
    size,
    transform,
    when,
)

from lawledger.llm.vectors import (
    to_list_array,
    to_matrix,
    top_k_indices,
    collect_sample,
    filter_finite_vectors,
    build_hits_table,
    cogroup_blocks,
    rank_top_k,
)

# Approximate number of rows and queries per tile.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 8_192
# Relax the bounds by this fraction of the distances involved to allow for float32 rounding error.
_ROUNDING_TOLERANCE = 1e-6
_INITIAL_BATCH_SIZE = 64


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return vec_id and embedding, with each component x quantized to the integer floor(scale * x).

    Only rows rejected by `filter_finite_vectors` are dropped. A component that overflows 64 bits raises an error.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(
            raise_error("A component exceeds 64 bits")
        )

    return filter_finite_vectors(embeddings).select(
        "vec_id", transform("embedding", quantize_component).alias("embedding")
    )


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    n_pivots: int = 32,
    pivot_sample: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return query_id, rank, vec_id and score for up to k vectors with the highest inner product per query.

    Both inputs must be in the format returned by `quantize`. Self-matches are excluded, ties are broken by ascending
    vec_id, and shorter vectors are zero-padded. Each vec_id identifies one vector, so duplicate rows count once.
    Empty input gives empty output. Vectors of any magnitude are searched, but a hit whose score overflows 64 bits
    raises an error. Pivots are chosen from at most `pivot_sample` rows and affect only pruning, never the result.
    """
    n_rows, n_dims = vectors.agg(
        count("*"), coalesce(F.max(size("embedding")), lit(0))
    ).first()
    pivots = _select_farthest_points(
        to_matrix(collect_sample(vectors, pivot_sample, seed)["embedding"], n_dims),
        n_pivots,
    )
    block_counts = {
        "n_row_blocks": lit(math.ceil(max(n_rows, 1) / BLOCK_ROWS)),
        "n_query_blocks": lit(math.ceil(max(queries.count(), 1) / BLOCK_QUERIES)),
    }

    def append_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivot_distances(to_matrix(batch["embedding"], n_dims), pivots)
            yield batch.append_column("distances", to_list_array(distances))

    def with_distances(df: DataFrame) -> DataFrame:
        typed_df = df.select(
            col("vec_id").cast("bigint"), col("embedding").cast("array<bigint>")
        )
        schema = "vec_id bigint, embedding array<bigint>, distances array<float>"
        return typed_df.mapInArrow(append_distances, schema).withColumns(block_counts)

    def to_deduplicated_arrays(
        block: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, first_idx = np.unique(block["vec_id"].to_numpy(), return_index=True)
        points = to_matrix(block["embedding"], n_dims, np.int64)
        return (
            ids,
            points[first_idx],
            to_matrix(block["distances"], len(pivots), np.float32)[first_idx],
        )

    def search_tile(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
        pivot_table = PivotTable(*to_deduplicated_arrays(row_block))
        query_arrays = to_deduplicated_arrays(query_block)
        hits = [
            pivot_table.search(*query, k) for query in zip(*query_arrays, strict=True)
        ]
        return build_hits_table(query_arrays[0], hits, np.int64)

    tiles = cogroup_blocks(with_distances(vectors), with_distances(queries))
    return rank_top_k(
        tiles.applyInArrow(search_tile, "query_id bigint, vec_id bigint, score bigint"),
        k,
    )


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per point and one column per pivot."""
    return np.column_stack(
        [np.linalg.norm(points - pivot, axis=1) for pivot in pivots]
    ).astype(np.float32)


class PivotTable:
    """Search index over a block of vectors and their pivot distances. `n_scored` counts the inner products computed."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, distances: np.ndarray):
        self.n_scored = 0
        self._ids, self._points = ids, points
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._squares = np.square(points, dtype=float).sum(axis=1)
        self._farthest = distances.max(initial=0)

    def search(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k vectors, excluding `query_id`."""
        max_diffs = (
            np.abs(self._by_pivot - distances[:, None]).max(axis=0).astype(float)
        )
        min_distances = np.maximum(
            max_diffs - _ROUNDING_TOLERANCE * (self._farthest + distances.max()), 0
        )
        squared_norm = np.square(query, dtype=float).sum()
        upper_bounds = (
            (self._squares + squared_norm) * (1 + _ROUNDING_TOLERANCE)
            - min_distances**2
        ) / 2
        candidates = np.argsort(-upper_bounds)
        candidates = candidates[self._ids[candidates] != query_id]

        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        batch_size = _INITIAL_BATCH_SIZE
        while len(candidates) and (
            len(ids) < k or upper_bounds[candidates[0]] >= scores[-1]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            # Fall back to Python's arbitrary-precision integers if a product could overflow int64.
            safe_query = (
                query
                if squared_norm * self._squares[batch].max() < 2.0**124
                else query.astype(object)
            )
            ids = np.append(ids, self._ids[batch])
            scores = np.append(scores, self._points[batch] @ safe_query)
            top_idx = top_k_indices(ids, scores, k)
            ids = ids[top_idx]
            scores = scores[top_idx]
            batch_size = 2 * batch_size
            self.n_scored += len(batch)
        return ids, scores.astype(np.int64)


def _select_farthest_points(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by greedy farthest-point sampling, starting from the origin."""
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.linalg.norm(points, axis=1)
    while len(pivots) < n_pivots and min_distances.any():
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
    return np.array(pivots)
