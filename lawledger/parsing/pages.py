"""Parse raw pages, one row per page with raw_object_key and raw_text. Each step adds columns to the row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, transform, when

from lawledger.functions.expressions import built_once, let, make_struct
from lawledger.functions.keys import OBJECT_KEY_COLUMN, is_page_key, key_date
from lawledger.functions.ordinals import ARTICLE_NUMBERING, CHAPTER_NUMBERING
from lawledger.functions.text import UNICODE_FLAGS, decimal_digits, fingerprint
from lawledger.operators.frames import (
    compute_once,
    expand_struct,
    repartition_small_scan,
)
from lawledger.parsing.articles import article_marks, articles_in_force
from lawledger.parsing.chapters import (
    at_page_level,
    chapter_title_at,
    chapter_marks,
    page_chapters,
)
from lawledger.parsing.effective import DIAGNOSIS_COLUMNS, clause_effect, first_clause
from lawledger.parsing.headings import has_out_of_range_number
from lawledger.parsing.metadata import (
    METADATA_FIELDS,
    has_required_labels,
    parse_metadata,
)
from lawledger.sources.tables import open_tables


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the key and text of every page in the raw store at `path`."""
    return raw_pages(
        open_tables(spark, path)["bronze_objects"].select(OBJECT_KEY_COLUMN, "raw_text")
    )


def raw_pages(objects: DataFrame) -> DataFrame:
    """Filter raw store objects to those that hold page text."""
    return repartition_small_scan(objects, OBJECT_KEY_COLUMN).where(
        is_page_key(OBJECT_KEY_COLUMN)
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Add the metadata columns and `rejection`, the reason a page cannot be loaded (null for valid pages)."""
    return compute_once(
        expand_struct(pages, parse_metadata("raw_text")), rejection=_rejection_reason()
    )


def filter_loadable_pages(pages: DataFrame) -> DataFrame:
    """Validate the pages and drop the rejected ones."""
    return validate_pages(pages).where("rejection is null")


def with_structure(validated_pages: DataFrame) -> DataFrame:
    """Add the `chapters` and `articles` array columns."""
    return compute_once(
        validated_pages,
        chapters=_if_loadable(page_chapters("raw_text")),
        articles=_if_loadable(articles_in_force("raw_text")),
    )


def with_effective_date(validated_pages: DataFrame) -> DataFrame:
    """Add effective_date from the first matching rule, along with the extraction diagnosis columns."""
    return expand_struct(
        expand_struct(validated_pages, _if_loadable(first_clause("raw_text"))),
        clause_effect(),
    )


def parse_pages(
    pages: DataFrame, version: bool = True, structure: bool = True
) -> DataFrame:
    """Parse each page into the columns the history tables need. raw_text is kept only for rejected pages.

    Metadata is always included. `version` adds the page hash and effective date, and `structure` adds the
    chapters and articles.
    """
    parsed = validate_pages(pages)
    columns = [
        *(column for column in pages.columns if column != "raw_text"),
        "rejection",
        expr("if(rejection is null, null, raw_text) as raw_text"),
        key_date(OBJECT_KEY_COLUMN).alias("collected_at"),
        *METADATA_FIELDS,
    ]
    if version:
        parsed = with_effective_date(parsed)
        columns += [_page_hash(), "effective_date", *DIAGNOSIS_COLUMNS]
    if structure:
        parsed = with_structure(parsed)
        columns += _structure_columns()
    return parsed.select(columns)


@built_once
def _page_hash() -> Column:
    return _if_loadable(fingerprint(col("raw_text"))).alias("page_hash")


@built_once
def _structure_columns() -> tuple[Column, ...]:
    articles_with_chapter = transform(
        "articles",
        lambda article: make_struct(
            chapter_title=chapter_title_at(col("chapters"), article.start_offset),
            article_title=article.title_ar,
            content_hash=article.content_hash,
        ),
    )
    # Keep the article text in a separate column so that steps that don't need it can prune it.
    return (
        col("chapters.title_ar").alias("chapter_titles"),
        articles_with_chapter.alias("articles"),
        col("articles.content_ar").alias("wordings"),
    )


@built_once
def _rejection_reason() -> Column:
    has_invalid_metadata = expr(
        "title_ar is null or issue_date is null or not has_publication_field"
        " or (publication_date_hijri is not null and publication_date is null)"
    )
    return (
        when(~has_required_labels(col("raw_text")), "missing_label")
        .when(key_date(OBJECT_KEY_COLUMN).isNull(), "bad_key")
        .when(has_invalid_metadata, "bad_metadata")
        .when(isnull("status_ar"), "no_status")
        .when(_has_invalid_heading_number("raw_text"), "bad_number")
    )


def _has_invalid_heading_number(text_column: str) -> Column:
    """Check whether any heading has a number with no canonical title.

    Such a number is written in digits, and either starts with a zero or has at least three digits. A cheap regex
    prefilter rules that out for nearly every page, so headings are parsed only for the remaining pages.
    """
    zero_digits = "".join(
        digit for digit, value in zip(*decimal_digits()) if value == "0"
    )
    prefilter_pattern = rf"{UNICODE_FLAGS}(?m)^\(?(?:ال)?(?:مادة|فصل|باب)[\s(رقم]*+(?=\d)(?:\d{{3}}|[{zero_digits}])"
    has_invalid_article = has_out_of_range_number(
        article_marks(text_column), ARTICLE_NUMBERING
    )
    has_invalid_chapter = has_out_of_range_number(
        let(chapter_marks(text_column), at_page_level), CHAPTER_NUMBERING
    )
    return col(text_column).rlike(prefilter_pattern) & (
        has_invalid_article | has_invalid_chapter
    )


def _if_loadable(value: Column) -> Column:
    return when(isnull("rejection"), value)
