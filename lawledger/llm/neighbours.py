"""Approximate maximum inner product search using multiprobe p-stable LSH.

Vectors are scaled into the unit ball and mapped onto the unit sphere with one extra coordinate, so that the largest
inner product corresponds to the smallest distance. Every row is indexed in every hash table. Buckets are partitioned
into evenly sized cells, each query is routed only to the cells of the buckets it probes, and a cell with a hot bucket
is split into tiles. Candidates from all tables are merged and ranked by exact score.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    exists,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    sqrt,
)

from lawledger.llm.frames import (
    concatenated_ranges,
    frees_scratch,
    materialize_for_join,
)
from lawledger.llm.stable_hashing import HashTables, tune_hash_tables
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
from lawledger.operators.frames import sum_by_key
from lawledger.sources.scratch import materialize

# Average number of index entries per cell. A tile holds at most about twice as many.
CELL_ENTRIES = 32_768
BLOCK_QUERIES = 16_384
_QUERIES_PER_BATCH = 256
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _EmbeddingSpace:
    """Statistics of the indexed vectors, and the transforms that map vectors and queries onto the unit sphere."""

    n_rows: int
    width: int
    longest: float

    def stored(self, embeddings: pa.Array) -> np.ndarray:
        points = to_matrix(embeddings, self.width) / self.longest
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))]
        )

    def asked(self, embeddings: pa.Array) -> np.ndarray:
        points = to_matrix(embeddings, self.width)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        return np.column_stack(
            [points / np.where(norms > 0, norms, 1), np.zeros(len(points))]
        )


@frees_scratch
def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    n_tables: int = 8,
    min_recall: float = 0.96,
    trial_queries: int = 128,
    trial_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return query_id, rank, vec_id and exact score for the approximate k nearest neighbours of each query.

    Both inputs need vec_id and embedding columns. Vectors that are null, zero, or contain a null or non-finite
    component are skipped. A query never matches its own vec_id, ties are broken by the smaller vec_id, and shorter
    vectors are zero-padded. A vec_id identifies one vector, so duplicate rows count once. Other columns are ignored,
    and an empty input produces empty output.

    The hash tables are tuned to the cheapest configuration that reaches `min_recall` on a sample of at most
    `trial_queries` queries, with cost estimated from `trial_rows` rows. A query whose probes return fewer than k
    rows falls back to scanning all buckets, so it gets k results whenever that many exist.
    """
    vectors = _filter_valid_vectors(embeddings)
    queries = _filter_valid_vectors(queries)
    norm = sqrt(
        aggregate("embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    n_rows, width, max_norm = vectors.agg(
        count("*"), F.max(size("embedding")), F.max(norm)
    ).first()
    space = _EmbeddingSpace(n_rows, width or 0, max_norm or 1.0)

    query_sample = collect_sample(queries, trial_queries, seed)
    ground_truth = _brute_force_neighbours(vectors, query_sample, space.width, k)
    tables, recall = tune_hash_tables(
        space.asked(query_sample["embedding"]),
        space.stored(ground_truth["embedding"]),
        ground_truth["query_id"].to_numpy(),
        space.stored(collect_sample(vectors, trial_rows, seed)["embedding"]),
        n_rows,
        n_tables,
        min_recall,
        seed,
    )
    shape = (*tables.shifts.shape, len(tables.perturbations))
    logger.info(
        "%d tables of %d projections with %d probes each have a recall of %.3f",
        *shape,
        recall,
    )

    n_cells = math.ceil(max(n_rows, 1) * len(tables.salts) / CELL_ENTRIES)
    entries = _build_index_entries(vectors, space, tables, n_cells)
    hits = materialize(
        _search(
            entries,
            _build_query_probes(queries, space, tables, n_cells),
            space.width,
            k,
        )
    )

    complete_query_ids = hits.where(col("rank") == k).selectExpr("query_id as vec_id")
    incomplete_queries = materialize(
        queries.join(complete_query_ids, "vec_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return hits
    full_scan_probes = incomplete_queries.selectExpr(
        "*",
        f"explode(sequence(0L, {n_cells - 1})) as cell",
        "cast(null as array<bigint>) as keys",
    )
    fallback_hits = _search(
        entries.where("table = 0"), full_scan_probes, space.width, k
    )
    return rank_top_k(hits.union(fallback_hits).drop("rank"), k)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return filter_finite_vectors(embeddings).where(
        exists("embedding", lambda x: x != 0)
    )


def _vector_schema(vectors: DataFrame) -> str:
    return f"vec_id bigint, embedding {vectors.schema['embedding'].dataType.simpleString()}"


def _brute_force_neighbours(
    vectors: DataFrame, query_sample: pa.Table, width: int, k: int
) -> pa.Table:
    """Find the exact k nearest neighbours of a few queries in one scan. query_id is the index into `query_sample`."""
    query_ids = query_sample["vec_id"].to_numpy()
    query_matrix = to_matrix(query_sample["embedding"], width)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hits = batch["vec_id"].to_numpy(), []
            for query_id, scores in zip(
                query_ids,
                query_matrix @ to_matrix(batch["embedding"], width).T,
                strict=True,
            ):
                candidates = np.flatnonzero(ids != query_id)
                top_k = candidates[
                    top_k_indices(ids[candidates], scores[candidates], k)
                ]
                hits.append((top_k, scores[top_k]))
            query_indices, row_indices, scores = build_hits_table(
                np.arange(len(query_ids)), hits, np.float64
            ).columns
            nearest = (
                pa.table(batch)
                .take(row_indices)
                .append_column("query_id", query_indices)
                .append_column("score", scores)
            )
            yield from nearest.to_batches()

    nearest = vectors.mapInArrow(
        scan_partition, f"{_vector_schema(vectors)}, query_id bigint, score double"
    )
    return rank_top_k(nearest, k).toArrow()


def _build_index_entries(
    vectors: DataFrame, space: _EmbeddingSpace, tables: HashTables, n_cells: int
) -> DataFrame:
    """Return one row per vector and hash table, with its bucket key and cell."""

    def add_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "keys", to_list_array(tables.buckets(space.stored(batch["embedding"])))
            )

    hashed = vectors.mapInArrow(
        add_bucket_keys, f"{_vector_schema(vectors)}, keys array<bigint>"
    )
    entries = hashed.select(
        "vec_id", "embedding", posexplode("keys").alias("table", "key")
    )
    return entries.withColumn("cell", pmod(shiftright("key", 24), lit(n_cells)))


def _build_query_probes(
    queries: DataFrame, space: _EmbeddingSpace, tables: HashTables, n_cells: int
) -> DataFrame:
    """Return one row per query and cell, with the bucket keys to probe in that cell."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                chunk = batch.slice(start, _QUERIES_PER_BATCH)
                keys = tables.probes(space.asked(chunk["embedding"])).reshape(
                    len(chunk), -1
                )
                keys = np.take_along_axis(
                    keys,
                    np.argsort((keys >> 24) % n_cells, axis=1, kind="stable"),
                    axis=1,
                )
                cells = (keys >> 24) % n_cells
                offsets = np.flatnonzero(np.diff(cells, axis=1, prepend=-1))
                key_lists = pa.ListArray.from_arrays(
                    pa.array(np.append(offsets, keys.size), pa.int32()), keys.ravel()
                )
                query_rows = chunk.take(offsets // keys.shape[1])
                yield query_rows.append_column(
                    "cell", pa.array(cells.ravel()[offsets])
                ).append_column("keys", key_lists)

    return queries.mapInArrow(
        route_queries, f"{_vector_schema(queries)}, cell bigint, keys array<bigint>"
    )


def _search(entries: DataFrame, probes: DataFrame, width: int, k: int) -> DataFrame:
    """Return the top k rows from the buckets each query probes. A probe with null keys scans its whole cell."""

    def search_tile(entry_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        entry_rows = entry_rows.sort_by("key")
        keys = entry_rows["key"].to_numpy()
        ids, first_indices, inverse_indices = np.unique(
            entry_rows["vec_id"].to_numpy(), return_index=True, return_inverse=True
        )
        points = to_matrix(entry_rows["embedding"].take(first_indices), width)
        query_ids = query_rows["vec_id"].to_numpy()
        hits = []
        for query_id, query, probe_keys in zip(
            query_ids,
            to_matrix(query_rows["embedding"], width),
            query_rows["keys"],
            strict=True,
        ):
            is_candidate = np.full(len(ids), not probe_keys.is_valid)
            if probe_keys.is_valid:
                starts, stops = (
                    np.searchsorted(keys, probe_keys.values.to_numpy(), side)
                    for side in ("left", "right")
                )
                is_candidate[inverse_indices[concatenated_ranges(starts, stops)]] = True
            candidates = np.flatnonzero(is_candidate & (ids != query_id))
            # Unlike a matrix product, this sums every row in the same order, so identical vectors tie exactly.
            scores = (points[candidates] * query).sum(axis=1)
            top_k = top_k_indices(ids[candidates], scores, k)
            hits.append((ids[candidates[top_k]], scores[top_k]))
        return build_hits_table(query_ids, hits, np.float64)

    cell_sizes = sum_by_key(
        ["cell"],
        entries.selectExpr("cell", "1 as n_rows"),
        probes.selectExpr("cell", "1 as n_queries"),
    )
    block_counts = materialize_for_join(
        cell_sizes.where("n_rows > 0 and n_queries > 0").selectExpr(
            "cell",
            f"ceil(n_rows / {2 * CELL_ENTRIES}) as n_row_blocks",
            f"ceil(n_queries / {BLOCK_QUERIES}) as n_query_blocks",
        )
    )
    tiles = cogroup_blocks(
        entries.join(block_counts, "cell"), probes.join(block_counts, "cell"), "cell"
    )
    return rank_top_k(tiles.applyInArrow(search_tile, _HITS_SCHEMA), k)
