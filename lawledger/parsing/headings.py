"""Shared article and chapter helpers for finding numbered headings and the text between them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    exists,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    transform,
    when,
)

from lawledger.functions.expressions import let, offsets, make_struct
from lawledger.functions.ordinals import NumberingScheme


def parse_heading_number(heading: Column, numbering: NumberingScheme) -> Column:
    """Parse the first number in a heading."""
    # Every ordinal starts with the definite article, so a lookahead avoids trying all of them at every position.
    number_pattern = rf"(?=ال)(?!^){numbering.word_pattern}|\p{{Nd}}+"
    return let(regexp_extract(heading, number_pattern, 0), numbering.read)


def find_headings(
    text: Column | str, pattern: str, numbering: NumberingScheme
) -> Column:
    """Return all matches of `pattern` as array<struct<line, number>>."""
    lines = regexp_extract_all(text, lit(pattern), 0)
    return transform(
        lines,
        lambda line: make_struct(
            line=line, number=parse_heading_number(line, numbering)
        ),
    )


def locate_headings(
    text: Column | str, pattern: str, leading_headings: Column
) -> Column:
    """Add `start_offset` and `body` (the text up to the next match) to a prefix of the headings matching `pattern`."""

    def add_offsets_and_bodies(headings: Column, segments: Column) -> Column:
        lengths = transform(
            headings, lambda heading, i: length(segments[i]) + length(heading.line)
        )
        return let(
            offsets(lengths),
            lambda end_offsets: transform(
                headings,
                lambda heading, i: make_struct(
                    line=heading.line,
                    number=heading.number,
                    start_offset=end_offsets[i + 1] - length(heading.line),
                    body=segments[i + 1],
                ),
            ),
        )

    def split_and_locate(headings: Column) -> Column:
        return let(
            when(array_size(headings) > 0, split(text, pattern)),
            lambda segments: add_offsets_and_bodies(headings, segments),
        )

    return let(leading_headings, split_and_locate)


def has_out_of_range_number(headings: Column, numbering: NumberingScheme) -> Column:
    """Check whether any heading number is outside the range that has canonical titles."""
    return exists(
        headings, lambda heading: ~heading.number.between(1, numbering.highest)
    )
