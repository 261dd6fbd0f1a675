"""The longest common subsequence of two texts' words, which no built-in function computes."""

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from lawledger.functions.text import WHITE_SPACE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The words of one list are taken in strips of this many, which bounds the memory for texts of any length.
LCS_CHUNK_WORDS = 16384

_WORD_PATTERN = re.compile(f"[^{WHITE_SPACE}]+")
_DIFF_COUNTS_TYPE = pa.struct(
    {name: pa.int32() for name in ("words_kept", "words_removed", "words_added")}
)


def compare_words(old: Column | str, new: Column | str) -> Column:
    """struct<words_kept, words_removed, words_added> for the runs between white space. Null has no words."""

    def word_changes(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_count_changes, old_texts.to_pylist(), new_texts.to_pylist()),
            _DIFF_COUNTS_TYPE,
        )

    return arrow_udf(word_changes, from_arrow_type(_DIFF_COUNTS_TYPE))(old, new)


def longest_common_subsequence(
    left: list[str], right: list[str], strip_words: int = LCS_CHUNK_WORDS
) -> int:
    """The length, by the bit-vector method of Crochemore, Iliopoulos, Pinzon and Reid (2001)."""
    length, carries = 0, [0] * len(right)
    for start in range(0, len(left), strip_words):
        strip = left[start : start + strip_words]
        positions: dict[str, int] = {}
        for index, word in enumerate(strip):
            positions[word] = positions.get(word, 0) | 1 << index
        unmatched = all_ones = (1 << len(strip)) - 1
        for index, word in enumerate(right):
            matches = unmatched & positions.get(word, 0)
            total = unmatched + matches + carries[index]
            carries[index] = total >> len(strip)
            unmatched = (total | (unmatched - matches)) & all_ones
        length += len(strip) - unmatched.bit_count()
    return length


def _count_changes(old_text: str | None, new_text: str | None) -> tuple[int, int, int]:
    old = _WORD_PATTERN.findall(old_text or "")
    new = _WORD_PATTERN.findall(new_text or "")
    kept = longest_common_subsequence(old, new)
    return kept, len(old) - kept, len(new) - kept
