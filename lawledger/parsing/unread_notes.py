"""Detect amendment notes that could not be fully parsed.

A note is fully parsed only if its edits, one unambiguous scope and the citation of its instrument cover all its words.
Unsupported phrasing, such as an exception or a range of paragraphs, is therefore flagged for manual review by default.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    exists,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

from lawledger.functions.expressions import built_once, count_where, let, make_struct
from lawledger.functions.keys import OBJECT_KEY_COLUMN
from lawledger.functions.text import UNICODE_FLAGS, remove_diacritics
from lawledger.parsing.notes import (
    PARAGRAPH_REFERENCE_PATTERN,
    mask_edits,
    formula,
    get_articles_with_notes,
    parse_edits,
    extract_full_replacement,
)
from lawledger.sources.tables import open_tables

# Besides its edits, a note may contain a scope, the next chapter's heading, a citation and stop words.
CHAPTER_LINE_PATTERN = r"\n(?:الفصل|الباب)\s[^\n]*"
CITATION_PATTERN = r"بموجب (?:ال)?(?:قرار|مرسوم|أمر)(?: \S+){0,3}? رقم\s*\([^()]+\)(?:\s*[وب]تاريخ[\s\d/]+هـ?)?"
STOP_WORDS = (
    "و",
    "ب",
    "وذلك",
    "من",
    "في",
    "إلى",
    "هذه",
    "هذا",
    "المادة",
    "البند",
    "الواردة",
    "أينما",
    "وردت",
    "عدل",
    "عدلت",
    "عجز",
    "تم",
    "تعديل",
    "لتكون",
    "لتصبح",
)
# Matches the phrase a note uses to renumber paragraphs.
RENUMBERING_PATTERN = "إعادة (?:ترتيب|ترقيم)"


@built_once
def read_notes(notes: str) -> Column:
    """Parse a column of an article's ordered notes into array<struct<note_number, note_text, edits, reason>>.

    reason is null if the note can be applied, which is always true of a full-text replacement. Otherwise it is the
    first match among: unknown_edit; unclear_scope, if paragraph references outside the edits don't map to a single
    phrase edit; unread_words; and stale_labels, if the note references paragraphs an earlier note may have renumbered.
    """

    def get_failure_reason(
        note: Column, edits: Column, masked_text: Column, follows_renumbering: Column
    ) -> Column:
        n_scopes = regexp_count(masked_text, lit(formula(PARAGRAPH_REFERENCE_PATTERN)))
        n_phrase_edits = count_where(edits, lambda edit: edit.old_text.isNotNull())
        unparsed_text = remove_diacritics(
            regexp_replace(
                masked_text,
                formula(
                    f"{PARAGRAPH_REFERENCE_PATTERN}|{CHAPTER_LINE_PATTERN}|{CITATION_PATTERN}"
                ),
                " ",
            )
        )
        unparsed_words = regexp_extract_all(
            unparsed_text, lit(rf"{UNICODE_FLAGS}[^\s.,،]+"), 0
        )
        return (
            when(extract_full_replacement(note).isNotNull(), None)
            .when(edits[0].action == "unknown", "unknown_edit")
            .when(
                (n_scopes > 1) | ((n_scopes == 1) & (n_phrase_edits != 1)),
                "unclear_scope",
            )
            .when(
                exists(unparsed_words, lambda word: ~word.isin(*STOP_WORDS)),
                "unread_words",
            )
            .when(
                follows_renumbering
                & exists(edits, lambda edit: size(edit.paragraphs) > 0),
                "stale_labels",
            )
        )

    def parse_all_notes(first_renumbering_pos: Column) -> Column:
        def parse_note(note: Column, index: Column) -> Column:
            def build_result(parsed: Column) -> Column:
                reason = get_failure_reason(
                    note,
                    parsed.edits,
                    parsed.rest,
                    first_renumbering_pos.between(1, index),
                )
                return make_struct(
                    note_number=index + 1,
                    note_text=note,
                    edits=parsed.edits,
                    reason=reason,
                )

            return let(
                make_struct(edits=parse_edits(note), rest=mask_edits(note)),
                build_result,
            )

        return transform(notes, parse_note)

    return let(
        array_position(
            transform(notes, lambda note: note.rlike(formula(RENUMBERING_PATTERN))),
            True,
        ),
        parse_all_notes,
    )


def unread_amendment_notes(spark: SparkSession, path: str) -> DataFrame:
    """Return the amendment notes that an editor must apply manually, each with the reason."""
    notes = get_articles_with_notes(open_tables(spark, path)).select(
        OBJECT_KEY_COLUMN, "article_number", inline(read_notes("notes"))
    )
    return notes.where("reason is not null").drop("edits")
