"""Shared helpers for corpus operators: input columns, partitioning, join hints, batching and scratch cleanup."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, make_valid_utf8

from lawledger.sources.scratch import (
    materialize_with_metrics,
    new_folder,
    scratch_scope,
)

# Spark's minimum file split size per scan task, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 * 2**20
# Broadcast threshold for narrow rows (a few numeric columns), and the approximate size of one such row.
BROADCAST_ROWS = 1_000_000
_ROW_BYTES = 32
_ROWS_PER_FILE = 250_000


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read `{path}/{name}.parquet` from any file system that Spark supports."""
    return spark.read.parquet(f"{path}/{name}.parquet")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only doc_id and text, to avoid name collisions with operator columns. Invalid UTF-8 becomes U+FFFD."""
    text = make_valid_utf8(col("text").cast("string"))
    return documents.select(col("doc_id").cast("bigint"), text.alias("text"))


def repartition_if_small(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a table of a few megabytes to parallelize expensive work; return any other table unchanged."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        rows._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )
    n_partitions = min(n_cores, math.ceil(size_bytes / 2**20))
    return (
        rows.repartition(n_partitions, key)
        if n_partitions > 1 and size_bytes < n_cores * _MIN_SPLIT_BYTES
        else rows
    )


def repartition_for_write(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition narrow rows before a write, sizing the partition count for up to about `n_rows` rows.

    The data is small relative to the corpus, so the overhead of one file per shuffle partition would dominate.
    """
    return rows.repartition(n_rows // _ROWS_PER_FILE + 1)


def materialize_for_join(rows: DataFrame, weight: Column | None = None) -> DataFrame:
    """Materialize narrow rows and hint a broadcast join if they are few enough, or a sort-merge join otherwise.

    A row containing an array counts as `weight` rows. The strategy is never left to the optimizer, which estimates
    the other side from its file size and would broadcast it even if it explodes into many times as many rows.
    """
    materialized, metrics = materialize_with_metrics(
        rows, weight=F.sum(lit(1) if weight is None else weight)
    )
    return (
        broadcast(materialized)
        if (metrics["weight"] or 0) <= BROADCAST_ROWS
        else materialized.hint("merge")
    )


def hint_join_by_rows(rows: DataFrame, at_most: int) -> DataFrame:
    """Hint a join like `materialize_for_join`, using the known row count bound `at_most` instead of materializing.

    Inputs too large to broadcast are rebalanced. Dropping their partitioning lets AQE split a skewed join key.
    """
    return (
        broadcast(rows)
        if at_most <= BROADCAST_ROWS
        else rows.hint("rebalance").hint("merge")
    )


def hint_join_by_bytes(rows: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a join like `hint_join_by_rows`, for rows with text whose total size is known to be at most `n_bytes`."""
    return hint_join_by_rows(rows, math.ceil(n_bytes / _ROW_BYTES))


def hint_materialized_join(table: DataFrame, n_bytes: int) -> DataFrame:
    """Like `hint_join_by_bytes`, but skip the rebalance shuffle: a materialized table has no partitioning to drop."""
    return (
        broadcast(table)
        if n_bytes <= BROADCAST_ROWS * _ROW_BYTES
        else table.hint("merge")
    )


def frees_scratch[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a DataFrame function to materialize its result eagerly and clean up its intermediate tables."""

    @wraps(compute)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        output_path = new_folder(spark, "table")
        with scratch_scope(spark):
            result = compute(rows, *args, **kwargs)
            result.write.parquet(output_path)
        return spark.read.schema(result.schema).parquet(output_path)

    return wrapper


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to `max_bytes` of a string column, or a single oversized value."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        start = 0
        while start < len(batch):
            start_offset = end_offsets[start - 1] if start else 0
            stop = max(
                start + 1,
                int(
                    np.searchsorted(end_offsets, start_offset + max_bytes, side="right")
                ),
            )
            yield batch.slice(start, stop - start)
            start = stop


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets plus a final end offset: [3, 4] gives [0, 3, 7]."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges [start, stop) into a single array."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)
