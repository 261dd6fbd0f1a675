"""Parse chapter headings, build canonical titles and map articles to their chapters."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    transform,
    when,
)

from lawledger.functions.expressions import (
    built_once,
    distinct_by,
    last_where,
    let,
    make_struct,
)
from lawledger.functions.ordinals import CHAPTER_NUMBERING
from lawledger.functions.text import UNICODE_FLAGS, or_null, strip
from lawledger.parsing.headings import find_headings, locate_headings

# The two structural levels. Parts are treated as chapters only when a page has no chapters.
CHAPTER_LEVEL = "الفصل"
PART_LEVEL = "الباب"
CHAPTER_NUMBER_PATTERN = rf"({CHAPTER_LEVEL}|{PART_LEVEL})\s*(?:{CHAPTER_NUMBERING.word_pattern}|\(\s*\d+\s*\)|\d+)"
CHAPTER_HEADING_PATTERN = rf"{UNICODE_FLAGS}(?m)^{CHAPTER_NUMBER_PATTERN}(.*)$"

# Titles of the fallback chapter, used for articles that do not belong to any chapter.
FALLBACK_TITLE_AR = "بدون فصول"
FALLBACK_TITLE_EN = "No Chapters"

# (pattern, replacement) pairs, applied in order so that formatting differences do not create distinct chapters.
NAME_CLEANUP_RULES = (
    (r"\A:", ""),
    (r"\A\((.*)\)\z", "$1"),
    (r"\A:", ""),
    (r"\s+([:,.،؛])", "$1"),
    (r"\s+", " "),
    (r"\.\z", ""),
    (r":\z", ""),
)


@built_once
def chapter_marks(text: str) -> Column:
    """Return all chapter and part headings in a text column."""
    return find_headings(text, CHAPTER_HEADING_PATTERN, CHAPTER_NUMBERING)


def at_page_level(marks: Column) -> Column:
    """Return the chapter headings, falling back to part headings if there are none."""
    chapters = F.filter(marks, lambda heading: heading.line.startswith(CHAPTER_LEVEL))
    return when(array_size(chapters) > 0, chapters).otherwise(marks)


@built_once
def page_chapter_headings(text: str) -> Column:
    """Return one struct<level, chapter_number, start_offset, rest_text> per heading at the level the page uses."""
    return transform(
        let(
            locate_headings(text, CHAPTER_HEADING_PATTERN, chapter_marks(text)),
            at_page_level,
        ),
        lambda heading: make_struct(
            level=when(heading.line.startswith(CHAPTER_LEVEL), CHAPTER_LEVEL).otherwise(
                PART_LEVEL
            ),
            chapter_number=heading.number,
            start_offset=heading.start_offset,
            rest_text=strip(regexp_extract(heading.line, CHAPTER_HEADING_PATTERN, 2)),
        ),
    )


@built_once
def page_chapters(text: str) -> Column:
    """Return one struct<title_ar, start_offset> per distinct canonical title, or the fallback chapter if none exist."""
    titled_chapters = transform(
        page_chapter_headings(text),
        lambda heading: make_struct(
            title_ar=_canonical_title(heading), start_offset=heading.start_offset
        ),
    )
    fallback = array(make_struct(title_ar=lit(FALLBACK_TITLE_AR), start_offset=lit(0)))
    return let(
        distinct_by(titled_chapters, "title_ar"),
        lambda chapters: when(array_size(chapters) > 0, chapters).otherwise(fallback),
    )


def chapter_title_at(chapters: Column, offset: Column) -> Column:
    """Return the title of the last chapter starting at or before `offset`, or the fallback title."""
    nearest = last_where(chapters, lambda chapter: chapter.start_offset <= offset)
    return coalesce(nearest.title_ar, lit(FALLBACK_TITLE_AR))


def translate_chapter_title(title_ar: Column) -> Column:
    """Return the English title for the fallback chapter, or null for any other chapter."""
    return when(title_ar == FALLBACK_TITLE_AR, FALLBACK_TITLE_EN)


def _canonical_title(heading: Column) -> Column:
    name = heading.rest_text
    for pattern, replacement in NAME_CLEANUP_RULES:
        name = strip(regexp_replace(name, UNICODE_FLAGS + pattern, replacement))
    return concat_ws(
        ": ", CHAPTER_NUMBERING.title(heading.chapter_number), let(name, or_null)
    )
