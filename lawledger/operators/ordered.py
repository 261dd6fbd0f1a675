"""Window functions for groups that are too large for one task.

A standard window sends a whole group to one task. Here each ordered group is split into blocks. The window is
evaluated per block, and only one summary row per block is shuffled to carry values across block boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from lawledger.operators.frames import skew_join
from lawledger.operators.merge import prefilter_by_keys
from lawledger.sources.scratch import materialize

# Number of consecutive values of the order column per block.
BLOCK_WIDTH = 1024
# Ties can skew a block. Blocks with more rows than this are split further by the tiebreak column.
CROWDED_ROWS = 100_000
# Block sizes are estimated by sampling one in this many rows. This affects only the split points, never the results.
PROBE_RATE = 100


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over each row's preceding or following rows, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool = False
    skips_ties: bool = False
    backwards: bool = False

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the aggregate as a standard window expression."""
        sort_columns = order_by[:1] if self.skips_ties else order_by
        window = Window.partitionBy(*partition_by).orderBy(
            *(map(desc, sort_columns) if self.backwards else sort_columns)
        )
        frame_between = window.rangeBetween if self.skips_ties else window.rowsBetween
        return self.aggregate(self.value).over(
            frame_between(Window.unboundedPreceding, 0 if self.includes_row else -1)
        )


def cumulative_sum(value: Column) -> RunningAggregate:
    """Sum over the current row and all preceding rows."""
    return RunningAggregate(value, F.sum, _null_safe_add, includes_row=True)


def reverse_cumulative_sum(value: Column) -> RunningAggregate:
    """Sum over the current row and all following rows."""
    return RunningAggregate(
        value, F.sum, _null_safe_add, includes_row=True, backwards=True
    )


def cumulative_max(value: Column) -> RunningAggregate:
    """Maximum over the current row and all preceding rows."""
    return RunningAggregate(value, F.max, greatest, includes_row=True)


def max_preceding(value: Column) -> RunningAggregate:
    """Maximum over the preceding rows. Equivalent to `lag` for a struct that starts with the sort key."""
    return RunningAggregate(value, F.max, greatest)


def min_following(value: Column) -> RunningAggregate:
    """Minimum over the following rows. Equivalent to `lead` for a struct that starts with the sort key."""
    return RunningAggregate(value, F.min, least, backwards=True)


def max_preceding_by_range(value: Column) -> RunningAggregate:
    """Maximum over the rows with a strictly lower value in the order column."""
    return RunningAggregate(value, F.max, greatest, skips_ties=True)


def along(
    rows: DataFrame,
    by: Sequence[str],
    order: str,
    tiebreak: str | None = None,
    extent: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, partitioned by `by` and sorted by `order`. Null is treated as a regular group key.

    `order` is an incrementing integer column, such as a version number, and `tiebreak` is a numeric id that breaks
    ties in it. `extent` optionally lists every `order` value that occurs, along with some of the `by` columns. Without
    a tiebreak, it identifies the groups that fit in the first block, whose rows are then shuffled only once.
    """
    block_id = struct(*by, "_start", "_slice")
    # Put the hash first in the key because Spark sorts by a fixed-width prefix, which structs do not have.
    block_key = ["_hash", "_block"]
    blocks_df = _assign_blocks(rows, by, order, tiebreak).withColumns(
        {"_hash": xxhash64(block_id), "_block": block_id}
    )

    within_exprs = []
    summary_exprs = []
    carry_exprs = []
    result_exprs = []
    for name, spec in aggregates.items():
        within_col = f"_within_{name}"
        summary_col = f"_summary_{name}"
        carry_col = f"_carried_{name}"
        cross_block_spec = replace(spec, value=col(summary_col), includes_row=False)
        within_exprs.append(
            spec.over(block_key, [order, tiebreak] if tiebreak else [order]).alias(
                within_col
            )
        )
        summary_exprs.append(spec.aggregate(spec.value).alias(summary_col))
        carry_exprs.append(
            cross_block_spec.over(by, ["_start", "_slice"]).alias(carry_col)
        )
        result_exprs.append(spec.combine(col(within_col), col(carry_col)).alias(name))

    summary_input_df = blocks_df
    if extent is not None and tiebreak is None:
        outside_first_block = extent.where(f"not floor({order} / {BLOCK_WIDTH}) <=> 0")
        summary_input_df = prefilter_by_keys(
            blocks_df,
            outside_first_block,
            [column for column in by if column in extent.columns],
        )

    # Most groups fit in one block and have no carry-over, so this side of the join stays small.
    carry_df = (
        summary_input_df.groupBy(block_key)
        .agg(*summary_exprs)
        .select("*", "_block.*")
        .select(*block_key, *carry_exprs)
        .where(" or ".join(f"_carried_{name} is not null" for name in aggregates))
    )
    return (
        blocks_df.select("*", *within_exprs)
        .join(carry_df, block_key, "left")
        .select(*rows.columns, *result_exprs)
    )


def with_row_number(
    rows: DataFrame,
    name: str,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    at_most: float = math.inf,
) -> DataFrame:
    """Add a 1-based row number for an arbitrary sort order, globally or per group, using one range shuffle.

    The sorted range partitions are materialized to fix their sampled boundaries. A row's number is its position in
    its partition plus the count of its group's rows in earlier partitions. A standard window is used instead if
    `at_most`, the caller's upper bound on the group size, fits in one block.
    """
    if at_most <= CROWDED_ROWS:
        return rows.withColumn(
            name,
            row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("bigint"),
        )
    sorted_df = materialize(
        rows.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    ).withColumn("_block", struct(*by, "_range"))
    preceding_count = RunningAggregate(col("rows"), F.sum, _null_safe_add).over(
        [f"_block.{column}" for column in by], ["_block._range"]
    )
    offsets_df = (
        sorted_df.groupBy("_block")
        .agg(count("*").alias("rows"), F.min("_place").alias("first_place"))
        .select(
            "_block",
            _null_safe_add(1 - col("first_place"), preceding_count).alias("_shift"),
        )
    )
    return sorted_df.join(offsets_df, "_block").select(
        *rows.columns, (col("_place") + col("_shift")).alias(name)
    )


def _assign_blocks(
    rows: DataFrame, by: Sequence[str], order: str, tiebreak: str | None
) -> DataFrame:
    """Add `_start` and `_slice`, which together identify a row's block and ascend with its group's sort order."""
    blocks_df = rows.selectExpr(
        "*", f"floor({order} / {BLOCK_WIDTH}) * {BLOCK_WIDTH} as _start", "0L as _slice"
    )
    if tiebreak is None:
        return blocks_df
    hashed_df = blocks_df.withColumn("_wide", xxhash64(*by, "_start"))
    oversized_blocks = (
        hashed_df.where(f"pmod(xxhash64({tiebreak}), {PROBE_RATE}) = 0")
        .groupBy("_wide")
        .agg(
            expr(f"count(*) * {PROBE_RATE} as rows"),
            expr(f"double(max({tiebreak})) - min({tiebreak}) as span"),
        )
        .where(f"rows > {CROWDED_ROWS}")
        .selectExpr("_wide", f"floor(span / rows * {BLOCK_WIDTH}) + 1 as _stride")
    )
    if oversized_blocks.isEmpty():
        return blocks_df
    return skew_join(hashed_df, oversized_blocks, "_wide", "left").withColumns(
        {
            "_start": expr(f"if(_stride is null, _start, {order})"),
            "_slice": expr(f"{tiebreak} div _stride"),
        }
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
