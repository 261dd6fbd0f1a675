"""Split a page losslessly into blocks using strict heading patterns.

The history parser is lenient and must stay so, because stored fingerprints depend on it: a heading may consume the
next line, and ordinals are only parsed up to thirty. Here, an article heading ends at a colon or the end of its line,
ordinals up to 999 are recognized, and concatenating the blocks' headings and bodies reproduces the page text.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_prepend,
    col,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    substr,
    when,
    zip_with,
)

from lawledger.functions.expressions import built_once, distinct_by, let, make_struct
from lawledger.functions.keys import OBJECT_KEY_COLUMN
from lawledger.functions.ordinals import ARTICLE_NUMBERING, CHAPTER_NUMBERING
from lawledger.functions.text import UNICODE_FLAGS, strip
from lawledger.parsing import chapters
from lawledger.parsing.articles import (
    NOTES_CAPTION,
    article_marks,
    build_article_number_pattern,
)
from lawledger.parsing.headings import parse_heading_number
from lawledger.parsing.pages import read_pages

FULL_ARTICLE_NUMBERING = replace(
    ARTICLE_NUMBERING, highest_spelled=ARTICLE_NUMBERING.highest
)
# Patterns for the suffix allowed after an article number in a heading, and for the start of the site's comment form.
HEADING_END_PATTERN = r"[^\S\n]*+(?:(?:\([^()\n]*\)[^\S\n]*+)?:|$)"
FOOTER_PATTERN = rf"{UNICODE_FLAGS}(?m)^(?:الإسم|الاسم)\s+البريد\s+الإلكتروني"
BLOCK_START_PATTERN = rf"{UNICODE_FLAGS}(?m)^(?:{build_article_number_pattern(FULL_ARTICLE_NUMBERING)}{HEADING_END_PATTERN}|{chapters.CHAPTER_NUMBER_PATTERN}.*$)|{NOTES_CAPTION}"


@built_once
def split_blocks(text: str) -> Column:
    """Split a text column into array<struct<kind, block_number, heading_text, body_text>>. Null input returns null.

    `kind` is part, chapter or article (all numbered), notes, front (text before the first heading) or footer (text
    from the comment form onward). Front and footer blocks have an empty heading and are omitted if they have no text.
    """

    def build_block(kind: Column, heading: Column, body: Column) -> Column:
        article_number = parse_heading_number(heading, FULL_ARTICLE_NUMBERING)
        chapter_number = parse_heading_number(heading, CHAPTER_NUMBERING)
        number = when(kind == "article", article_number).when(
            kind.isin("part", "chapter"), chapter_number
        )
        return make_struct(
            kind=kind, block_number=number, heading_text=heading, body_text=body
        )

    def classify_block(heading: Column, body: Column) -> Column:
        kind = (
            when(heading == "", "front")
            .when(heading == NOTES_CAPTION, "notes")
            .when(heading.startswith(chapters.PART_LEVEL), "part")
            .when(heading.startswith(chapters.CHAPTER_LEVEL), "chapter")
        )
        return let(
            kind.otherwise("article"),
            lambda resolved_kind: build_block(resolved_kind, heading, body),
        )

    def split_on_headings(main_text: Column) -> Column:
        headings = array_prepend(
            regexp_extract_all(main_text, lit(BLOCK_START_PATTERN), 0), ""
        )
        footer = build_block(
            lit("footer"), lit(""), substr(text, length(main_text) + 1)
        )
        blocks = array_append(
            zip_with(headings, split(main_text, BLOCK_START_PATTERN), classify_block),
            footer,
        )
        return F.filter(
            blocks, lambda block: (block.heading_text != "") | (block.body_text != "")
        )

    return let(split(text, FOOTER_PATTERN, 2)[0], split_on_headings)


def page_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per block of each raw page (front matter, part, chapter, article, notes, footer) with its position."""
    blocks_df = read_pages(spark, path).select(
        OBJECT_KEY_COLUMN, posexplode(split_blocks("raw_text"))
    )
    return blocks_df.selectExpr(OBJECT_KEY_COLUMN, "pos + 1 as position", "col.*")


def missed_articles(spark: SparkSession, path: str) -> DataFrame:
    """Return articles that have a strict heading but are missed by the history parser, using their first occurrence."""

    def exclude_parsed(parsed_numbers: Column) -> Column:
        articles = F.filter(
            split_blocks("raw_text"), lambda block: block.kind == "article"
        )
        unmatched = F.filter(
            articles, lambda block: ~array_contains(parsed_numbers, block.block_number)
        )
        return distinct_by(unmatched, "block_number")

    missed_df = read_pages(spark, path).select(
        OBJECT_KEY_COLUMN, inline(let(article_marks("raw_text").number, exclude_parsed))
    )
    wording = strip(col("body_text")).alias("wording")
    return missed_df.select(
        OBJECT_KEY_COLUMN,
        col("block_number").alias("article_number"),
        "heading_text",
        wording,
    )
