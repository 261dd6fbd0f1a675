"""Split articles into numbered or lettered paragraphs, the units that amendments refer to."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_prepend,
    col,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    translate,
    when,
    zip_with,
)

from lawledger.functions.expressions import let, make_struct
from lawledger.functions.text import UNICODE_FLAGS, decimal_digits, strip
from lawledger.sources.tables import open_tables

# Patterns for the two label types and for the prefix of a labelled line.
NUMBER, LETTER = r"\d+", "[أ-ي]ـ?"
LABEL_PATTERN = f"{NUMBER}|{LETTER}"
_OPENING_TEMPLATE = r"[ \t]*+\(?[ \t]*+(%s)[ \t]*+[-–)]"


def canonical_label(label: Column) -> Column:
    """Normalize a label to ASCII digits without leading zeros, or to a letter without its tatweel."""
    digits = regexp_replace(translate(label, *decimal_digits()), r"\A0+(?=.)", "")
    return when(is_numeric_label(label), digits).otherwise(substring(label, 1, 1))


def is_numeric_label(label: Column) -> Column:
    """Check whether a label is a number rather than a letter."""
    return label.rlike(UNICODE_FLAGS + NUMBER)


def split_paragraphs(article_text: Column) -> Column:
    """Split text into array<struct<label, opening, body, n_items>>. Concatenating openings and bodies restores it.

    The first element is the text before the first paragraph and has no label. The first labelled line determines which
    label type starts a paragraph; lines with the other label type are that paragraph's items.
    """

    def split_by_label(paragraph_label_pattern: str, item_label_pattern: str) -> Column:
        opening_pattern = (
            f"{UNICODE_FLAGS}(?m)^{_OPENING_TEMPLATE % paragraph_label_pattern}"
        )

        def build_paragraph(opening: Column, body: Column) -> Column:
            return make_struct(
                label=when(
                    opening != "",
                    let(regexp_extract(opening, opening_pattern, 1), canonical_label),
                ),
                opening=opening,
                body=body,
                n_items=regexp_count(
                    body,
                    lit(rf"{UNICODE_FLAGS}\n{_OPENING_TEMPLATE % item_label_pattern}"),
                ),
            )

        openings = array_prepend(
            regexp_extract_all(article_text, lit(opening_pattern), 0), ""
        )
        return zip_with(openings, split(article_text, opening_pattern), build_paragraph)

    first_label = regexp_extract(
        article_text, f"{UNICODE_FLAGS}(?m)^{_OPENING_TEMPLATE % LABEL_PATTERN}", 1
    )
    return when(
        is_numeric_label(first_label), split_by_label(NUMBER, LETTER)
    ).otherwise(split_by_label(LETTER, NUMBER))


def article_paragraphs(spark: SparkSession, path: str) -> DataFrame:
    """Return the paragraphs of every stored article revision with their position, label and item count."""
    exploded_parts = posexplode(split_paragraphs(col("content_ar"))).alias(
        "position", "part"
    )
    paragraphs = (
        open_tables(spark, path)["articles"]
        .select("article_id", exploded_parts)
        .where("position > 0")
    )
    paragraph_text = strip(col("part.body")).alias("paragraph_text")
    return paragraphs.select(
        "article_id", "position", "part.label", paragraph_text, "part.n_items"
    )
