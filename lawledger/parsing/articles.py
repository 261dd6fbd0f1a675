"""Parse article headings, amendment notes and current article text from a page.

Each step transforms an array within the page's row: headings, then sections, then articles. The steps take the
name of the text column so that these large expressions can be built once and cached.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_position,
    array_size,
    coalesce,
    element_at,
    get,
    instr,
    regexp_replace,
    split,
    substr,
    substring_index,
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
from lawledger.functions.ordinals import ARTICLE_NUMBERING, NumberingScheme
from lawledger.functions.text import UNICODE_FLAGS, fingerprint, or_null, strip
from lawledger.parsing.headings import find_headings, locate_headings


def build_article_number_pattern(numbering: NumberingScheme) -> str:
    """Build a regex that matches the supported article number formats."""
    return (
        rf"(?:(?:المادة|مادة)\s*(?:{numbering.word_pattern}|\(\s*\d+\s*\)|\d+)"
        rf"|\(المادة\s+{numbering.word_pattern}\)"
        r"|المادة\s+رقم\s*\(\d+\))"
    )


# A heading is an article number plus the rest of its line. If nothing follows the number, the match also consumes the
# next line; stored fingerprints depend on this behavior.
ARTICLE_NUMBER_PATTERN = build_article_number_pattern(ARTICLE_NUMBERING)
ARTICLE_HEADING_PATTERN = rf"{UNICODE_FLAGS}(?m)^{ARTICLE_NUMBER_PATTERN}\s*:?.*$"

# The caption above an article's amendment notes, the marker phrases that introduce replacement text, and the
# punctuation between a marker and that text.
NOTES_CAPTION = "تعديلات المادة"
REPLACEMENT_MARKER = (
    rf"{UNICODE_FLAGS}(?s)(?:وبهذا\s*يصبح|ويكون)\s*نص\s*المادة.*?(?:كما\s*يلى|كما\s*يلي|كالتالى|كالتالي)"
    r"|لتكون\s*بالنص\s*التالي"
)
LEADING_PUNCTUATION = ":;,،.-"

# Captions of the site's comment form, which follows the last article. Listed in order of precedence.
FORM_CAPTIONS = ("الإسم", "الاسم", "البريد الإلكتروني", "رقم الجوال", "تعليق")


@built_once
def article_marks(text: str) -> Column:
    """The article headings of a text, up to the site's selector list, which starts over at article 1."""

    def truncate_at_selector(headings: Column) -> Column:
        restart_flags = transform(
            headings,
            lambda heading, i: (heading.number == 1)
            & (get(headings, i - 1).number >= 2),
        )
        return F.slice(
            headings,
            1,
            array_position(array_append(restart_flags, True), True).cast("int") - 1,
        )

    return let(
        find_headings(text, ARTICLE_HEADING_PATTERN, ARTICLE_NUMBERING),
        truncate_at_selector,
    )


@built_once
def article_sections(text: str) -> Column:
    """Return one struct<article_number, start_offset, section_text> per article heading."""
    return transform(
        locate_headings(text, ARTICLE_HEADING_PATTERN, article_marks(text)),
        lambda heading: make_struct(
            article_number=heading.number,
            start_offset=heading.start_offset,
            section_text=strip(heading.body),
        ),
    )


@built_once
def article_starts(text: str) -> Column:
    """Return one struct with `number` and `start_offset` per article, for callers that do not need its text."""
    return distinct_by(
        locate_headings(text, ARTICLE_HEADING_PATTERN, article_marks(text)), "number"
    )


@built_once
def annotated_sections(text: str) -> Column:
    """Return one struct per heading, with its section split into original text and amendment notes.

    Fields: article_number, start_offset, is_repeat, original_text (null for a repeated heading, whose entire
    section is treated as notes), notes (null if absent), n_markers and replacement (the text after the last marker).
    """

    def annotate_section(section: Column, is_repeat: Column) -> Column:
        body = section.section_text
        has_caption = body.contains(NOTES_CAPTION)
        before_caption = strip(substring_index(body, NOTES_CAPTION, 1))
        after_caption = substr(body, instr(body, NOTES_CAPTION) + len(NOTES_CAPTION))
        notes = when(is_repeat, body).when(has_caption, after_caption)
        return let(
            split(notes, REPLACEMENT_MARKER),
            lambda segments: make_struct(
                article_number=section.article_number,
                start_offset=section.start_offset,
                is_repeat=is_repeat,
                original_text=when(segments.isNull(), body).when(
                    ~is_repeat, before_caption
                ),
                notes=when(segments.isNotNull(), notes),
                n_markers=array_size(segments) - 1,
                replacement=when(
                    array_size(segments) > 1,
                    extract_replacement_wording(element_at(segments, -1)),
                ),
            ),
        )

    def annotate_sections(sections: Column) -> Column:
        return let(
            sections.article_number,
            lambda numbers: transform(
                sections,
                lambda section, i: annotate_section(
                    section, array_position(numbers, section.article_number) <= i
                ),
            ),
        )

    return let(article_sections(text), annotate_sections)


@built_once
def articles_in_force(text: str) -> Column:
    """Return one struct per article number, in page order, with the latest full replacement applied.

    Fields: article_number, title_ar, start_offset, content_ar, content_hash, is_replaced and has_notes.
    """

    def build_article(first_section: Column, note_sections: Column) -> Column:
        number = first_section.article_number
        latest_note = last_where(
            note_sections,
            lambda note: (note.article_number == number) & note.replacement.isNotNull(),
        )
        return let(
            clean_wording(
                coalesce(latest_note.replacement, first_section.original_text)
            ),
            lambda content: make_struct(
                article_number=number,
                title_ar=ARTICLE_NUMBERING.title(number),
                start_offset=first_section.start_offset,
                content_ar=content,
                content_hash=fingerprint(content),
                is_replaced=latest_note.isNotNull(),
                has_notes=array_contains(note_sections.article_number, number),
            ),
        )

    def merge_sections(sections: Column) -> Column:
        first_sections = F.filter(sections, lambda section: ~section.is_repeat)
        return let(
            F.filter(sections, lambda section: section.notes.isNotNull()),
            lambda note_sections: transform(
                first_sections, lambda section: build_article(section, note_sections)
            ),
        )

    return let(annotated_sections(text), merge_sections)


def extract_replacement_wording(after_marker: Column) -> Column:
    """Return the text after a replacement marker without its leading punctuation, or null if it is empty."""
    return or_null(
        strip(
            regexp_replace(
                after_marker, rf"{UNICODE_FLAGS}\A[\s{LEADING_PUNCTUATION}]+", ""
            )
        )
    )


def without_comment_form(text: Column) -> Column:
    """Truncate the text at the site's comment form."""
    candidates = (
        when(text.contains(caption), strip(substring_index(text, caption, 1)))
        for caption in FORM_CAPTIONS
    )
    return coalesce(*candidates, text)


def without_parentheses(text: Column) -> Column:
    """Remove the enclosing parentheses from already stripped text if it starts with an opening parenthesis."""
    return when(
        text.startswith("("), strip(regexp_replace(text, r"\A\(|\)\.?\z", ""))
    ).otherwise(text)


def clean_wording(wording: Column) -> Column:
    """Remove the trailing comment form and enclosing parentheses from already stripped article text."""
    return let(let(wording, without_comment_form), without_parentheses)
