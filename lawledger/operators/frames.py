"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline

from lawledger.functions.expressions import typed_literal, make_struct


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns that downstream filters and projections do not recompute.

    Catalyst inlines a projected expression into every filter it pushes down through the projection. It does not
    push such filters through a generator, so the columns are produced by a single-row generator.
    """
    return df.select("*", inline(array(struct)))


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via `expand_struct`, so they are not recomputed downstream."""
    return expand_struct(df, make_struct(**columns))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive work. Larger scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def skew_join(
    skewed_df: DataFrame,
    aggregated_df: DataFrame,
    on: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to one that was just aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join read directly from a
    shuffle, so the aggregated side is rebalanced first.
    """
    return skewed_df.join(aggregated_df.hint("rebalance"), on, how)


def distinct_after_join(df: DataFrame) -> DataFrame:
    """Deduplicate rows in a separate shuffle. Reusing the join's shuffle would stop AQE from splitting its hot key."""
    return df.select(F.struct("*").alias("row")).distinct().select("row.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_by_key(key: list[str], *dfs: DataFrame) -> DataFrame:
    """Sum the non-key columns of several DataFrames by key, defaulting to 0. Replaces outer joins with one shuffle."""
    combined_df = union_all(dfs)
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) as {name}")
        for name in combined_df.columns
        if name not in key
    )
    return combined_df.groupBy(key).agg(*sum_exprs)


def create_local_df(spark: SparkSession, rows: list[dict], ddl: str) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a job's totals, without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(rows, f"array<struct<{ddl}>>"))
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return create_local_df(spark, [], ddl).limit(0)
