"""Queries over the raw store that expose the output of each parsing step."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    sort_array,
    transform,
)

from lawledger.functions.expressions import count_where, let, make_struct
from lawledger.functions.keys import OBJECT_KEY_COLUMN
from lawledger.functions.ordinals import ARTICLE_NUMBERING
from lawledger.functions.text import (
    UNICODE_FLAGS,
    collapse_blanks,
    normalize_layout,
    null_to_empty,
    remove_diacritics,
    strip,
)
from lawledger.operators.frames import compute_once, expand_struct, skew_join
from lawledger.parsing.articles import (
    ARTICLE_NUMBER_PATTERN,
    annotated_sections,
    article_marks,
    article_sections,
    article_starts,
    articles_in_force,
)
from lawledger.parsing.chapters import (
    chapter_title_at,
    page_chapter_headings,
    page_chapters,
    translate_chapter_title,
)
from lawledger.parsing.metadata import METADATA_FIELDS, parse_metadata
from lawledger.parsing.pages import filter_loadable_pages, read_pages, with_structure
from lawledger.sources.scratch import materialize


def law_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Return the title, Hijri and Gregorian dates and status of every raw page. Missing fields are null."""
    return expand_struct(read_pages(spark, path), parse_metadata("raw_text")).select(
        OBJECT_KEY_COLUMN, *METADATA_FIELDS
    )


def page_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Return each raw page's fingerprint and length, and the smallest key among pages with the same text."""
    pages = compute_once(
        read_pages(spark, path), tidy=normalize_layout(col("raw_text"))
    )
    hashes = materialize(
        pages.selectExpr(
            OBJECT_KEY_COLUMN, "sha2(tidy, 256) as page_hash", "length(tidy) as n_chars"
        )
    )
    duplicate_hashes = (
        hashes.groupBy("page_hash")
        .agg(F.min(OBJECT_KEY_COLUMN).alias("first_key"), count("*").alias("copies"))
        .where("copies > 1")
    )
    return skew_join(hashes, duplicate_hashes, "page_hash", "left").select(
        OBJECT_KEY_COLUMN,
        "page_hash",
        "n_chars",
        coalesce("first_key", OBJECT_KEY_COLUMN).alias("first_key"),
    )


def arabic_normalization(spark: SparkSession, path: str) -> DataFrame:
    """Remove diacritics and collapse blanks in every raw page, and count the diacritics removed."""
    text = null_to_empty(col("raw_text"))
    return compute_once(read_pages(spark, path), bare=remove_diacritics(text)).select(
        OBJECT_KEY_COLUMN,
        collapse_blanks(col("bare")).alias("normalized_text"),
        (length(text) - length("bare")).alias("n_marks"),
    )


def article_headings(spark: SparkSession, path: str) -> DataFrame:
    """Return every article heading in the raw pages with its number, offset and section text."""
    return _explode_with_position(read_pages(spark, path), article_sections("raw_text"))


def article_amendments(spark: SparkSession, path: str) -> DataFrame:
    """Return the original text and latest replacement text of each section that has amendment notes."""
    sections = _explode_with_position(
        read_pages(spark, path), annotated_sections("raw_text")
    )
    return sections.where("notes is not null").drop("start_offset", "notes")


def article_contents(spark: SparkSession, path: str) -> DataFrame:
    """Return each raw page's articles with their canonical title, text in force and content hash."""
    articles = articles_in_force("raw_text")
    return (
        read_pages(spark, path)
        .select(OBJECT_KEY_COLUMN, inline(articles))
        .drop("has_notes")
    )


def chapter_headings(spark: SparkSession, path: str) -> DataFrame:
    """Return each raw page's chapter headings at the structural level that the page uses."""
    return _explode_with_position(
        read_pages(spark, path), page_chapter_headings("raw_text")
    )


def chapter_titles(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct chapters of every loadable page with their canonical titles."""
    pages = filter_loadable_pages(read_pages(spark, path))
    chapters = pages.select(OBJECT_KEY_COLUMN, inline(page_chapters("raw_text")))
    return chapters.select(
        OBJECT_KEY_COLUMN,
        "title_ar",
        translate_chapter_title(col("title_ar")).alias("title_en"),
        "start_offset",
    )


def article_chapters(spark: SparkSession, path: str) -> DataFrame:
    """Return each article of a loadable page with the preceding chapter and its position in that chapter."""

    def add_chapter_positions(articles: Column) -> Column:
        return let(
            articles.chapter_title,
            lambda titles: transform(
                articles,
                lambda article, i: make_struct(
                    article_number=article.article_number,
                    article_title=ARTICLE_NUMBERING.title(article.article_number),
                    chapter_title=article.chapter_title,
                    place_in_chapter=(
                        i + 2 - array_position(titles, article.chapter_title)
                    ).cast("int"),
                ),
            ),
        )

    articles_with_chapter = transform(
        article_starts("raw_text"),
        lambda article: make_struct(
            chapter_title=chapter_title_at(col("chapters"), article.start_offset),
            article_number=article.number,
        ),
    )
    pages = compute_once(
        filter_loadable_pages(read_pages(spark, path)),
        chapters=page_chapters("raw_text"),
    )
    return pages.select(
        OBJECT_KEY_COLUMN,
        inline(let(sort_array(articles_with_chapter), add_chapter_positions)),
    )


def page_parse_report(spark: SparkSession, path: str) -> DataFrame:
    """Report signs of lost text per loadable page: numbering gaps, empty articles, unapplied notes, unused chapters."""
    articles = col("articles")
    last_number = array_max(articles.article_number)
    missing_numbers = array_except(
        sequence(lit(1), last_number), articles.article_number
    )
    used_chapters = transform(
        articles,
        lambda article: chapter_title_at(col("chapters"), article.start_offset),
    )
    return with_structure(filter_loadable_pages(read_pages(spark, path))).select(
        OBJECT_KEY_COLUMN,
        array_size(articles).alias("n_articles"),
        last_number.alias("last_number"),
        (coalesce(last_number, lit(0)) - array_size(articles)).alias("n_missing"),
        array_min(missing_numbers).alias("first_missing"),
        count_where(articles, lambda article: article.content_ar == "").alias(
            "n_empty"
        ),
        count_where(
            articles, lambda article: article.has_notes & ~article.is_replaced
        ).alias("n_unapplied"),
        array_size(array_except("chapters.title_ar", used_chapters)).alias(
            "n_unused_chapters"
        ),
    )


def swallowed_heading_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return lines dropped from the article text because the preceding heading has nothing after its number."""
    headings = _explode_with_position(
        read_pages(spark, path), article_marks("raw_text")
    )
    next_line = strip(
        regexp_extract(
            "line", rf"{UNICODE_FLAGS}\A{ARTICLE_NUMBER_PATTERN}\s*\n\s*:?(.*)", 1
        )
    )
    multiline_headings = compute_once(
        headings.where(col("line").contains("\n")), lost_text=next_line
    )
    return multiline_headings.where("lost_text != ''").selectExpr(
        OBJECT_KEY_COLUMN, "position", "number as article_number", "lost_text"
    )


def _explode_with_position(pages: DataFrame, items: Column) -> DataFrame:
    """Explode each page's array into one row per struct, with a 1-based position."""
    exploded = pages.select(OBJECT_KEY_COLUMN, posexplode(items))
    return exploded.select(
        OBJECT_KEY_COLUMN, (col("pos") + 1).alias("position"), "col.*"
    )
