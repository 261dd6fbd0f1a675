"""Text normalization, fingerprinting and tokenization, with Unicode-aware handling of whitespace and digits."""

import unicodedata
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    substr,
    translate,
    unhex,
    when,
)

from lawledger.functions.expressions import let

# Java regex flags: \s and \d match Unicode characters, and line feed is the only line terminator.
UNICODE_FLAGS = "(?dU)"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Arabic diacritics and Quranic annotation marks.
DIACRITICS = r"[\u0610-\u061a\u064b-\u065f\u0670\u06d6-\u06ed]"
# Matches the same characters but checks a coarser range first, which is twice as fast on ordinary letters in the JVM.
_DIACRITIC_PATTERN = rf"[\u0610-\u061a\u064b-\u06ed](?<={DIACRITICS})"

# Prefix for packed values that are not fingerprints. It is one byte longer than a packed fingerprint.
_NON_FINGERPRINT_PREFIX = bytes(33)

# Trailing spaces and tabs on a line. The lookbehind keeps matching linear-time on long runs of them.
_TRAILING_BLANKS_PATTERN = r"[ \t](?<![ \t]{2})[ \t]*+\n"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def or_null(text: Column) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


def normalize_layout(text: Column) -> Column:
    """Normalize line endings, trim trailing spaces and tabs per line, and strip the text. Null becomes empty."""

    def trim_lines(lines: Column) -> Column:
        return _clean_if_needed(
            lines,
            (" \n", "\t\n"),
            regexp_replace(lines, _TRAILING_BLANKS_PATTERN, "\n"),
        )

    lf_text = _clean_if_needed(
        text, ("\r",), _replace(_replace(text, "\r\n", "\n"), "\r", "\n")
    )
    return null_to_empty(strip(let(lf_text, trim_lines)))


def fingerprint(text: Column) -> Column:
    """Return the SHA-256 of the layout-normalized text, so layout differences alone never count as a change."""
    return sha2(normalize_layout(text), 256)


def pack_fingerprint(text: Column) -> Column:
    """Encode a hex fingerprint as 32 bytes to halve its shuffle size. Other text is preserved behind a prefix."""
    fallback = concat(lit(_NON_FINGERPRINT_PREFIX), text.cast("binary"))
    return when(text.rlike(r"\A[0-9a-f]{64}\z"), unhex(text)).otherwise(fallback)


def unpack_fingerprint(packed: Column) -> Column:
    """Decode the output of `pack_fingerprint` back to the original text."""
    fallback = substr(packed, lit(len(_NON_FINGERPRINT_PREFIX) + 1)).cast("string")
    return when(
        length(packed) < len(_NON_FINGERPRINT_PREFIX), lower(F.hex(packed))
    ).otherwise(fallback)


def remove_diacritics(text: Column) -> Column:
    """Remove Arabic diacritics, preserving hamza forms and tatweel."""
    return regexp_replace(text, _DIACRITIC_PATTERN, "")


def collapse_blanks(text: Column) -> Column:
    """Collapse each run of spaces and tabs into a single space."""

    def collapse_remaining_runs(value: Column) -> Column:
        return _clean_if_needed(
            value, ("\t", "  "), regexp_replace(_replace(value, "\t", " "), "  +", " ")
        )

    return let(_replace(text, "  ", " "), collapse_remaining_runs)


def normalize_arabic(text: Column) -> Column:
    """Remove diacritics and collapse spaces and tabs, as the effective-date rules expect."""
    return collapse_blanks(remove_diacritics(text))


def words(text: Column) -> Column:
    """Tokenize the text into runs of letters after removing diacritics. Null yields an empty array."""
    return regexp_extract_all(remove_diacritics(null_to_empty(text)), lit(r"\p{L}+"), 0)


def parse_digits(digits: Column) -> Column:
    """Parse decimal digits in any script as an int. Return null on empty input or overflow."""
    unicode_digits, ascii_digits = decimal_digits()
    return translate(digits, unicode_digits, ascii_digits).try_cast("int")


def search(text: Column, pattern: str) -> Column:
    """Return the first capture group of the leftmost match, even if empty, or null if there is no match."""
    return let(
        text,
        lambda value: when(value.rlike(pattern), regexp_extract(value, pattern, 1)),
    )


def _clean_if_needed(text: Column, markers: tuple[str, ...], cleaned: Column) -> Column:
    """Evaluate `cleaned` only if a cheap substring check finds one of `markers`; otherwise return `text`."""
    return when(reduce(or_, map(text.contains, markers)), cleaned).otherwise(text)


def _replace(text: Column, old: str, new: str) -> Column:
    """Replace a literal substring. This operates on UTF-8 bytes and is several times faster than a regex."""
    return replace(text, lit(old), lit(new))


@cache
def decimal_digits() -> tuple[str, str]:
    """Return all Unicode decimal digits and their ASCII equivalents. Only the first two planes contain any."""
    digits = "".join(filter(str.isdecimal, map(chr, range(0x20000))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)
