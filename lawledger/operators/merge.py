"""Set-based building blocks for insert-if-absent and upsert. `incoming` must always have one row per key."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StringType

from lawledger.sources.scratch import materialize_with_metrics

# Number of independent hash buckets (lanes) for allocating new ids. This caps the parallelism of id assignment.
ID_LANES = 2**16
# Maximum number of 64-bit hashes to broadcast.
BROADCAST_HASHES = 2_000_000
# Target number of keys per 64-bit Bloom filter word, and the maximum before the filter is too saturated to be useful.
KEYS_PER_WORD, MOST_KEYS_PER_WORD = 4, 32
# Maximum number of ids to inline as literals in a filter.
LISTED_IDS = 2000
# Maximum number of ranges in such a filter. Many more would make the generated code too large to compile efficiently.
MAX_FILTER_RANGES = 64


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, key: list[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `existing`."""
    return incoming.join(existing.select(key), key, "left_anti")


def find_changed_rows(
    incoming: DataFrame, existing: DataFrame, key: list[str]
) -> DataFrame:
    """Return the incoming rows that are new or differ from the existing row, with `is_update` set for the latter.

    Only the keys and a row hash of `existing` are shuffled.
    """
    hash_inputs = (
        f"{column} is null, cast({column} as {dtype})"
        for column, dtype in existing.dtypes
        if column not in key
    )
    row_hash = f"xxhash64({', '.join(hash_inputs)})"
    return (
        incoming.join(existing.selectExpr(*key, f"{row_hash} as _before"), key, "left")
        .where(f"_before is null or _before != {row_hash}")
        .selectExpr(*existing.columns, "_before is not null as is_update")
    )


def prefilter_by_keys(
    df: DataFrame, rows: DataFrame, on: Sequence[str], at_most: float = math.inf
) -> DataFrame:
    """Filter `df` to a superset of the records that match `rows`, so that a later join shuffles less data.

    The join keys of `rows` are broadcast as hashes if there are at most BROADCAST_HASHES, and otherwise as a Bloom
    filter of at most that many words. If they would saturate the filter, `df` is returned unfiltered. The keys are
    counted first, unless the caller's upper bound `at_most` shows that they fit in a broadcast.
    """
    hashes = rows.select(xxhash64(*on).alias("_wanted"))
    if at_most > BROADCAST_HASHES:
        hashes, metrics = materialize_with_metrics(hashes.distinct())
        if metrics["rows"] > BROADCAST_HASHES * MOST_KEYS_PER_WORD:
            return df
        if metrics["rows"] > BROADCAST_HASHES:
            return _apply_bloom_filter(
                df,
                hashes,
                on,
                min(math.ceil(metrics["rows"] / KEYS_PER_WORD), BROADCAST_HASHES),
            )
    return df.join(broadcast(hashes), xxhash64(*on) == col("_wanted"), "left_semi")


def prefilter_with_pushdown(df: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Like `prefilter_by_keys` for one integer or string column, but as a predicate pushed down to the Parquet scan.

    Uses `isin_with_pushdown` for a small set of values, and a min/max range filter otherwise.
    """
    if (ids := collect_distinct_ids(rows, column)) is not None:
        return df.where(isin_with_pushdown(column, ids))
    min_id, max_id = _ids(rows, column).agg(F.min(column), F.max(column)).first()
    return df.where(
        f"{column} >= {_to_sql_literal(min_id)} and {column} <= {_to_sql_literal(max_id)}"
    )


def collect_distinct_ids(rows: DataFrame, column: str) -> list[int | bytes] | None:
    """Return the sorted distinct non-null ids in a column, or None if there are too many to inline in a filter."""
    ids = _ids(rows, column).distinct().limit(LISTED_IDS + 1).collect()
    return sorted(value for (value,) in ids) if len(ids) <= LISTED_IDS else None


def isin_with_pushdown(column: str, ids: Iterable[int | bytes]) -> Column:
    """Build an `isin` predicate that lets Parquet skip the pages between the ids.

    For an IN list of more than ten values, Parquet pushdown uses only the min and max. The ids are therefore also
    expressed as ranges that exclude the widest gaps between them, or all gaps if there are few ids.
    """
    if not (ids := sorted(ids)):
        return lit(False)
    literals = list(map(_to_sql_literal, ids))
    bounds = (
        (literals[start], literals[stop - 1])
        for start, stop in pairwise([0, *_find_range_splits(ids), len(ids)])
    )
    range_predicate = " or ".join(
        f"{column} = {lo}" if lo == hi else f"({column} >= {lo} and {column} <= {hi})"
        for lo, hi in bounds
    )
    return expr(
        range_predicate
        if len(ids) <= MAX_FILTER_RANGES
        else f"{column} in ({', '.join(literals)}) and ({range_predicate})"
    )


class IdSet:
    """The distinct ids in a DataFrame column, usable as a pushdown filter on other tables.

    Parquet checks the id list, or the min/max range for a large set, against its statistics and skips row groups and
    pages that cannot match. Unlike a join, this avoids reading the rest of the table.
    """

    def __init__(self, rows: DataFrame, column: str):
        self._listed = collect_distinct_ids(rows, column)
        if self._listed is None:
            ids = (
                rows.select(col(column).cast("bigint").alias("_id")).dropna().distinct()
            )
            self._ids, self._size = materialize_with_metrics(
                ids, least=F.min("_id"), greatest=F.max("_id")
            )

    def select(self, df: DataFrame, column: str) -> DataFrame:
        """Return exactly the rows of `df` whose `column` value is in the set."""
        if self._listed is not None:
            return df.where(isin_with_pushdown(column, self._listed))
        ids = (
            broadcast(self._ids)
            if self._size["rows"] <= BROADCAST_HASHES
            else self._ids
        )
        in_range_df = df.where(
            col(column).between(self._size["least"], self._size["greatest"])
        )
        return in_range_df.join(ids, col(column) == col("_id"), "left_semi")


def identify(
    incoming: DataFrame,
    existing: DataFrame,
    key: list[str],
    id_column: str,
    last_id: int,
    prefer: Literal["min", "max"] = "min",
    id_order: tuple[list[str], str] | None = None,
) -> DataFrame:
    """Assign each incoming row a surrogate key: the id of the existing row with the same natural key, or a new id.

    Adds `id_column`, `is_new` and `stored`, a struct of the existing row's non-key columns. If `existing` has
    duplicate keys, `prefer` selects the minimum or maximum id.

    New ids are greater than `last_id` and derived from the row's lane (a hash bucket of its key) and its rank in that
    lane. This needs no global sort and is deterministic across task retries. `id_order` is a pair of grouping columns
    and a sort column: within each group of new rows, ids ascend with the sort column.
    """
    value_columns = [
        column for column in existing.columns if column not in (*key, id_column)
    ]
    if value_columns:
        preferred_row = f"{prefer}(struct({id_column}, {', '.join(value_columns)}))"
    else:
        # Aggregating a plain number instead of a struct avoids a sort.
        preferred_row = f"struct({prefer}({id_column}) as {id_column})"
    joined_df = incoming.join(
        existing.groupBy(key).agg(expr(f"{preferred_row} as stored")), key, "left"
    )

    lane_columns, sort_columns = (
        (id_order[0], [id_order[1], *key]) if id_order else (key, key)
    )
    lane = f"pmod(xxhash64({', '.join(lane_columns)}), {ID_LANES})"
    rank = f"row_number() over (partition by _lane, is_new order by {', '.join(sort_columns)})"
    new_id = f"{last_id + 1}L + _lane + ({rank} - 1L) * {ID_LANES}"
    return joined_df.selectExpr(
        "*", "stored is null as is_new", f"{lane} as _lane"
    ).selectExpr(
        "* except (_lane)", f"coalesce(stored.{id_column}, {new_id}) as {id_column}"
    )


def _apply_bloom_filter(
    df: DataFrame, hashes: DataFrame, on: Sequence[str], n_words: int
) -> DataFrame:
    """Return the rows of `df` that pass a blocked Bloom filter in which each hash sets four bits of one word."""

    def word_index(hash_value: Column) -> Column:
        return pmod(shiftright(hash_value, 24), lit(n_words))

    def bit_mask(hash_value: Column) -> Column:
        bit_positions = (
            shiftright(hash_value, shift).bitwiseAND(63).cast("int")
            for shift in range(0, 24, 6)
        )
        return reduce(
            lambda a, b: a.bitwiseOR(b),
            (call_function("shiftleft", expr("1L"), n) for n in bit_positions),
        )

    bloom_filter = hashes.groupBy(word_index(col("_wanted")).alias("_word")).agg(
        bit_or(bit_mask(col("_wanted"))).alias("_bits")
    )
    key_hash = xxhash64(*on)
    might_contain = (word_index(key_hash) == col("_word")) & (
        bit_mask(key_hash).bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _ids(rows: DataFrame, column: str) -> DataFrame:
    """Select the non-null ids. Strings are cast to binary so that invalid UTF-8 reaches Python unchanged."""
    dtype = (
        "binary" if isinstance(rows.schema[column].dataType, StringType) else "bigint"
    )
    return rows.select(col(column).cast(dtype)).dropna()


def _find_range_splits(ids: list[int | bytes]) -> list[int]:
    """Return the indices that split sorted ids into at most MAX_FILTER_RANGES ranges, at the widest gaps."""
    if not isinstance(ids[0], int):
        max_length = max(map(len, ids))
        ids = [int.from_bytes(value.ljust(max_length, b"\0")) for value in ids]
    return sorted(
        nlargest(
            MAX_FILTER_RANGES - 1, range(1, len(ids)), key=lambda i: ids[i] - ids[i - 1]
        )
    )


def _to_sql_literal(one: int | bytes) -> str:
    return f"{one}L" if isinstance(one, int) else f"string(x'{one.hex()}')"
