"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003) as a column expression."""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    call_function,
    get,
    getbit,
    least,
    lit,
    sequence,
    shiftright,
    size,
    split,
    substring,
    when,
)

from lawledger.functions.expressions import let, make_struct

# The band of 2 * limit + 1 diagonals, plus one carry bit, must fit in a signed 64-bit word.
MAX_DISTANCE_LIMIT = 30


def bounded_edit_distance(a: Column, b: Column, limit: int) -> Column:
    """Return the Levenshtein distance between two strings, up to `limit`.

    Returns limit + 1 if the distance exceeds `limit`, and null if either string is null. The common prefix and
    suffix do not affect the distance and are skipped.
    """
    if not 0 <= limit <= MAX_DISTANCE_LIMIT:
        raise ValueError(f"limit must be from 0 to {MAX_DISTANCE_LIMIT}")
    min_length = least(F.length(a), F.length(b))

    def trimmed_distance(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed = [
            substring(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
            for text in (a, b)
        ]
        a_chars, b_chars = (array_remove(split(text, ""), "") for text in trimmed)
        return let(
            make_struct(rows=a_chars, columns=b_chars),
            lambda pair: _banded_edit_distance(pair["rows"], pair["columns"], limit),
        )

    def distance_after_prefix(prefix_len: Column) -> Column:
        suffix_len = _common_affix_length(
            min_length - prefix_len,
            lambda text, offset, step: substring(text, -offset - step, step),
            a,
            b,
        )
        return let(suffix_len, lambda length: trimmed_distance(prefix_len, length))

    prefix_len = _common_affix_length(
        min_length, lambda text, offset, step: substring(text, offset + 1, step), a, b
    )
    length_diff = F.abs(F.length(a) - F.length(b))
    return when(length_diff <= limit, let(prefix_len, distance_after_prefix)).when(
        length_diff > limit, limit + 1
    )


def _common_affix_length(
    max_length: Column,
    get_slice: Callable[[Column, Column, Column], Column],
    a: Column,
    b: Column,
) -> Column:
    """Find the length of two strings' common prefix or suffix, up to `max_length`, by binary search."""

    def extend_match(matched: Column, exponent: Column) -> Column:
        step = call_function("shiftleft", lit(1), exponent)
        is_match = (step <= max_length - matched) & (
            get_slice(a, matched, step) == get_slice(b, matched, step)
        )
        return when(is_match, matched + step).otherwise(matched)

    return aggregate(
        sequence(F.length(F.bin(max_length)) - 1, lit(0)), lit(0), extend_match
    )


def _banded_edit_distance(
    row_chars: Column, column_chars: Column, limit: int
) -> Column:
    """Return the edit distance between two character arrays whose lengths differ by at most `limit`.

    Each column of the dynamic programming matrix is encoded as two bit vectors, `rises` and `falls`, holding the
    positive and negative vertical deltas (VP and VN). They cover only the diagonals within `limit` of the main
    diagonal and shift down one row per column. The distance is tracked along the diagonal that ends in the last
    cell of the matrix, where it never decreases.
    """
    band_mask = (1 << (2 * limit + 1)) - 1
    padding_mask = (1 << limit) - 1
    target_diagonal = limit + size(row_chars) - size(column_chars)

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def advance(state: Column, character: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carried = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                vertical_pos
            )
            return (
                carried.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                bitwise_nor(diagonal_zero, vertical_pos)
            )
            horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
            shifted_zero = shiftright(diagonal_zero, 1)
            return make_struct(
                rises=horizontal_neg.bitwiseOR(
                    bitwise_nor(shifted_zero, horizontal_pos)
                ),
                falls=shifted_zero.bitwiseAND(horizontal_pos),
                top_row=state["top_row"] + 1,
                distance=state["distance"] + 1 - getbit(diagonal_zero, target_diagonal),
            )

        match_bits = (
            when(get(row_chars, state["top_row"] + k) == character, 1 << k)
            for k in range(2 * limit + 1)
        )
        match_mask = reduce(
            add, (bit.otherwise(0).cast("bigint") for bit in match_bits)
        )
        return when(state["distance"] > limit, state).otherwise(
            let(let(match_mask, compute_diagonal_zero), next_state)
        )

    initial_state = make_struct(
        rises=lit(band_mask - padding_mask).cast("bigint"),
        falls=lit(padding_mask).cast("bigint"),
        top_row=lit(-limit),
        distance=F.abs(target_diagonal - limit),
    )
    return aggregate(column_chars, initial_state, advance)["distance"]
