"""Shared helpers for the two vector searches: filtering invalid rows, tiling rows and queries, and top-k ranking."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dense_rank, desc, forall, lit, xxhash64


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return vec_id and embedding for rows where both are non-null and every component is non-null and finite."""
    is_finite = forall(
        "embedding",
        lambda x: coalesce(F.abs(x.cast("double")) < float("inf"), lit(False)),
    )
    rows = embeddings.select(col("vec_id").cast("bigint"), "embedding")
    return rows.where(col("vec_id").isNotNull() & is_finite)


def collect_sample(vectors: DataFrame, limit: int, seed: int) -> pa.Table:
    """Collect at most `limit` rows to the driver, sampled by a hash of vec_id."""
    return vectors.orderBy(xxhash64("vec_id", lit(seed))).limit(limit).toArrow()


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow list column to a matrix, zero-padding or truncating each row to `width`.

    Truncation is safe because the extra components would only ever be multiplied by zeros.
    """
    lengths = np.asarray(pc.list_value_length(lists))
    matrix = np.zeros((len(lists), max(width, lengths.max(initial=0))), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(lists)
    )
    return matrix[:, :width]


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()),
        matrix.ravel(),
    )


def cogroup_blocks(
    rows: DataFrame, queries: DataFrame, *keys: str
) -> PandasCogroupedOps:
    """Cogroup every block of rows with every block of queries that has the same values for `keys`.

    Both sides must have the columns vec_id, n_row_blocks and n_query_blocks. Blocks are assigned by a hash of vec_id,
    so identical vectors are spread evenly however many there are.
    """

    def assign_blocks(df: DataFrame, hashed_col: str, replicated_col: str) -> DataFrame:
        return df.selectExpr(
            "* except (n_row_blocks, n_query_blocks)",
            f"int(pmod(xxhash64(vec_id), n_{hashed_col}s)) as {hashed_col}",
            f"explode(sequence(0, int(n_{replicated_col}s) - 1)) as {replicated_col}",
        )

    tile_keys = [*keys, "row_block", "query_block"]
    left = assign_blocks(rows, "row_block", "query_block")
    right = assign_blocks(queries, "query_block", "row_block")
    return left.groupBy(tile_keys).cogroup(right.groupBy(tile_keys))


def top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k highest scores in descending score order, breaking ties by the smaller id."""
    indices = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return indices[np.lexsort((ids[indices], -scores[indices]))[:k]]


def build_hits_table(
    query_ids: np.ndarray, hits: list[tuple[np.ndarray, np.ndarray]], score_type: type
) -> pa.Table:
    """Build a table of query_id, vec_id and score from each query's (ids, scores) hits."""
    return pa.table(
        {
            "query_id": np.repeat(query_ids, [len(ids) for ids, _ in hits]),
            "vec_id": np.concatenate(
                [np.empty(0, np.int64), *(ids for ids, _ in hits)]
            ),
            "score": np.concatenate(
                [np.empty(0, score_type), *(scores for _, scores in hits)]
            ),
        }
    )


def rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top k distinct hits with a 1-based rank. Spark also applies the limit before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    other_columns = [column for column in hits.columns if column != "query_id"]
    return (
        hits.select("query_id", rank.alias("rank"), *other_columns)
        .where(col("rank") <= k)
        .distinct()
    )
