"""Language-agnostic, document-level text statistics as column expressions. Null text is treated as empty."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    rtrim,
    size,
    split,
    trim,
)

from lawledger.functions.expressions import count_where, let, make_struct


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))


def _character_ratio(pattern: str) -> Callable[[Column], Column]:
    return lambda doc: _ratio(
        doc["n_chars"] - length(regexp_replace(doc["text"], pattern, "")),
        doc["n_chars"],
    )


def _matches_per_word(pattern: str) -> Callable[[Column], Column]:
    return lambda doc: _ratio(
        regexp_count(doc["text"], lit(pattern)), size(doc["words"])
    )


def _duplicate_ratio(values: Column) -> Column:
    return _ratio(size(values) - size(array_distinct(values)), size(values))


def _consecutive_duplicate_ratio(words: Column) -> Column:
    return _ratio(
        size(F.filter(words, lambda word, i: word == get(words, i - 1))), size(words)
    )


# Each function takes a struct of the text, its length, its words and its non-blank lines.
STATISTICS: dict[str, Callable[[Column], Column]] = {
    "n_chars": lambda doc: doc["n_chars"],
    "n_words": lambda doc: size(doc["words"]),
    "chars_per_word": lambda doc: _ratio(doc["n_chars"], size(doc["words"])),
    "words_per_line": lambda doc: _ratio(size(doc["words"]), size(doc["lines"])),
    "capital_share": _character_ratio(r"\p{Lu}+"),
    "digit_share": _character_ratio(r"\p{N}+"),
    "symbol_share": _character_ratio(r"[\p{S}#%&*@\\_]+"),
    "stops_per_word": _matches_per_word(r"[.,;:،؛。、]"),
    "exclamations_per_word": _matches_per_word(r"[!?؟]"),
    "short_word_share": lambda doc: _ratio(
        count_where(doc["words"], lambda w: length(w) <= 3), size(doc["words"])
    ),
    "repeated_word_share": lambda doc: _duplicate_ratio(doc["words"]),
    "stutter_share": lambda doc: _consecutive_duplicate_ratio(doc["words"]),
    "repeated_line_share": lambda doc: _duplicate_ratio(doc["lines"]),
    "closed_line_share": lambda doc: _ratio(
        count_where(
            doc["lines"],
            lambda line: right(rtrim(line, lit(" \t\r")), lit(1)).isin(*'.?"”؟。'),
        ),
        size(doc["lines"]),
    ),
}


def compute_text_statistics(text: Column, names: Iterable[str] = STATISTICS) -> Column:
    """Return a struct of the named statistics as non-null doubles. The text is split only once."""
    non_null_text = coalesce(text.cast("string"), lit(""))
    parsed_doc = make_struct(
        text=non_null_text,
        n_chars=length(non_null_text),
        words=array_remove(split(non_null_text, r"\s"), ""),
        lines=F.filter(
            split(non_null_text, "\n"), lambda line: trim(line, lit(" \t\r")) != ""
        ),
    )
    return let(
        parsed_doc,
        lambda doc: make_struct(
            **{name: STATISTICS[name](doc).cast("double") for name in names}
        ),
    )
