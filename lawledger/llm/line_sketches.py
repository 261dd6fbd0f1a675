"""Compact line sketches (three machine words) that prefilter edit distance candidates with no false negatives."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    shiftleft,
    shiftright,
    split,
    substring,
    transform,
)

from lawledger.functions.expressions import let

SKETCH_COLUMNS = ["length", "parities", "left_window", "right_window"]
# Each 64-bit word packs ten characters, one per lane: the low five bits of the character code plus a carry bit.
_LANES, _LANE_BITS, _CODE = 10, 6, 31


def sketch_columns(line: Column, max_edits: int) -> dict[str, Column]:
    """Build SKETCH_COLUMNS for a line: its length, bigram parity bits and the windows on either side of its centre."""
    return {
        "length": length(line),
        "parities": _bigram_parity_bits(line),
        **window_columns(line, max_edits, lit(0)),
    }


def window_columns(
    line: Column, max_edits: int, centre_offset: Column
) -> dict[str, Column]:
    """Build the packed character windows on either side of the position `centre_offset` from the line's centre.

    Two lines are comparable if they use the same `centre_offset` and that position lies within one of them.
    """
    max_shift = _max_centre_shift(max_edits)
    position = shiftright(length(line), 1) + centre_offset
    padding = lit(chr(_CODE) * _LANES)

    def pack_window(offset: int) -> Column:
        characters = substring(
            concat(padding, line, padding), position + offset + 1, _LANES
        )
        codes = transform(
            split(characters, ""),
            lambda character: F.ascii(character).bitwiseAND(_CODE),
        )
        return aggregate(
            codes,
            lit(0).cast("bigint"),
            lambda acc, code: shiftleft(acc, _LANE_BITS) + code,
        )

    return {
        "left_window": pack_window(max_shift),
        "right_window": pack_window(_LANES - max_shift),
    }


def parity_hamming_distance(prefix: str) -> Column:
    """Estimate the dissimilarity of two lines from their parity bits. `prefix` marks the other line's columns."""
    return bit_count(col("parities").bitwiseXOR(col(f"{prefix}parities")))


def may_be_similar(prefix: str, max_edits: int) -> Column:
    """Match all pairs within `max_edits`, with few false positives. `prefix` marks the other line's columns."""
    max_shift = _max_centre_shift(max_edits)
    length_diff = col("length") - col(f"{prefix}length")
    lane_mask = sum(1 << _LANE_BITS * lane for lane in range(_LANES - 2 * max_shift))

    def count_unmatched(source_prefix: str, target_prefix: str) -> Column:
        """Count the characters with no match within `max_shift`. Each requires a substitution or deletion."""

        def count_in_window(name: str) -> Column:
            centred = shiftright(source_prefix + name, _LANE_BITS * max_shift)
            shifted = (
                shiftright(target_prefix + name, _LANE_BITS * shift)
                for shift in range(2 * max_shift + 1)
            )
            carries = (centred.bitwiseXOR(word) + _CODE * lane_mask for word in shifted)
            return bit_count(
                reduce(lambda a, b: a.bitwiseAND(b), carries).bitwiseAND(
                    (_CODE + 1) * lane_mask
                )
            )

        return count_in_window("left_window") + count_in_window("right_window")

    return (
        (F.abs(length_diff) <= max_edits)
        & (parity_hamming_distance(prefix) <= 4 * max_edits - F.abs(length_diff))
        & (count_unmatched("", prefix) <= max_edits + least(length_diff, lit(0)))
        & (count_unmatched(prefix, "") <= max_edits - greatest(length_diff, lit(0)))
    )


def _max_centre_shift(max_edits: int) -> int:
    """Return how far an unedited character can shift relative to the centre of its line."""
    return min((max_edits + 1) // 2, _LANES // 2)


def _bigram_parity_bits(line: Column) -> Column:
    """Compute a 64-bit parity bitmap in which each character bigram flips one bit.

    A substitution removes two bigrams and adds two, so it flips at most four bits; any other edit flips at most three.
    """

    def bigram_masks(chars: Column) -> Column:
        one = lit(1).cast("bigint")
        return transform(
            chars,
            lambda x, i: call_function("shiftleft", one, F.hash(x, get(chars, i + 1))),
        )

    return aggregate(
        let(split(line, ""), bigram_masks),
        lit(0).cast("bigint"),
        lambda acc, mask: acc.bitwiseXOR(mask),
    )
