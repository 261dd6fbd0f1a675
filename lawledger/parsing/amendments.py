"""Apply amendment notes that change only a paragraph or a phrase.

The version history treats a note as a full replacement or ignores it, so that fingerprints depend on only a few note
patterns. To produce readable text, this module replays an article's notes in order. A note is applied only if it was
fully parsed, and its edits are applied atomically: legal text flagged as outdated is better than incorrect text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_insert,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    expr,
    forall,
    length,
    lit,
    position,
    regexp_count,
    regexp_extract,
    regexp_instr,
    regexp_replace,
    size,
    split,
    substr,
    transform,
    translate,
    when,
)

from lawledger.functions.expressions import built_once, count_where, let, make_struct
from lawledger.functions.keys import OBJECT_KEY_COLUMN
from lawledger.functions.text import UNICODE_FLAGS, strip
from lawledger.operators.frames import expand_struct
from lawledger.parsing.notes import FORM_LINE_PATTERN, get_articles_with_notes
from lawledger.parsing.paragraphs import is_numeric_label, split_paragraphs
from lawledger.parsing.unread_notes import read_notes
from lawledger.sources.tables import Tables, open_tables

# Paragraph label letters in abjad order, and the keyword a note uses to refer to the end of a text.
ABJAD_LETTERS = "أبجدهوزحطيكلمنسعفصقرشتثخذضظغ"
ENDING_KEYWORD = "عجز"
_WORD_CHAR = r"[\p{L}\p{M}\p{Nd}]"


def build_amended_articles(tables: Tables) -> DataFrame:
    """Return one row per article with amendment notes, with its original_text and its amended_text after all notes.

    unapplied_notes lists the numbers of the skipped notes, and n_applied counts the rest. A note is skipped if
    `read_notes` reports a reason; if it targets a missing or ambiguous paragraph; if it adds a paragraph whose label
    already exists or is of a different type (numeric or alphabetic); or if its phrase has no whole-word match. A note
    that contains ENDING_KEYWORD must match its phrase exactly once.
    """
    original_text = strip(split("original_text", FORM_LINE_PATTERN, 2)[0])
    amended_df = expand_struct(
        get_articles_with_notes(tables).withColumn("original_text", original_text),
        _apply_notes(),
    )
    n_applied = expr("size(notes) - size(unapplied_notes) as n_applied")
    return amended_df.where("size(notes) > 0").select(
        OBJECT_KEY_COLUMN,
        "article_number",
        "original_text",
        "amended_text",
        n_applied,
        "unapplied_notes",
    )


def apply_paragraph_amendments(spark: SparkSession, path: str) -> DataFrame:
    """Return the text currently in force for every amended article in the pages stored at `path`."""
    return build_amended_articles(open_tables(spark, path))


@built_once
def _apply_notes() -> Column:
    """Fold a row's notes over its original_text and return struct<amended_text, unapplied_notes>."""

    def apply_note(state: Column, note: Column) -> Column:
        def try_apply_edit(text: Column, edit: Column) -> Column:
            return when(
                text.isNotNull(),
                strip(
                    _apply_edit(
                        text, edit, only_once=note.note_text.contains(ENDING_KEYWORD)
                    )
                ),
            )

        def update_state(amended_text: Column) -> Column:
            unapplied_notes = array_append(
                state.unapplied_notes, when(amended_text.isNull(), note.note_number)
            )
            text = coalesce(amended_text, state.amended_text)
            return make_struct(
                amended_text=text, unapplied_notes=array_compact(unapplied_notes)
            )

        return let(
            aggregate(
                note.edits,
                when(note.reason.isNull(), state.amended_text),
                try_apply_edit,
            ),
            update_state,
        )

    initial_state = expr(
        "(original_text as amended_text, cast(array() as array<int>) as unapplied_notes)"
    )
    return aggregate(read_notes("notes"), initial_state, apply_note)


def _apply_edit(text: Column, edit: Column, only_once: Column) -> Column:
    """Return the edited text, or null if the edit cannot be applied."""

    def edit_paragraphs(parts: Column) -> Column:
        all_labels_match_once = forall(
            edit.paragraphs,
            lambda label: count_where(parts, lambda part: part.label == label) == 1,
        )
        return (
            when(edit.action == "add", _insert_paragraph(parts, edit))
            .when(~all_labels_match_once, None)
            .when(edit.old_text.isNotNull(), _replace_phrase(parts, edit, only_once))
            .otherwise(transform(parts, lambda part: _rewrite_paragraph(part, edit)))
        )

    # Append a newline so every paragraph ends with one. Edits with no target paragraph treat the text as one part.
    whole_text_part = make_struct(
        label=lit(None).cast("string"), opening=lit(""), body=text, n_items=lit(0)
    )
    parts = when(
        size(edit.paragraphs) > 0, split_paragraphs(concat(text, lit("\n")))
    ).otherwise(array(whole_text_part))
    return (
        when(edit.action == "replace", edit.new_text)
        .when(edit.action == "append", concat_ws(" ", text, edit.new_text))
        .otherwise(array_join(let(parts, edit_paragraphs), ""))
    )


def _is_edit_target(part: Column, edit: Column) -> Column:
    return (size(edit.paragraphs) == 0) | (
        part.label.isNotNull() & array_contains(edit.paragraphs, part.label)
    )


def _paragraph_text(part: Column) -> Column:
    return concat(part.opening, part.body)


def _format_paragraph(prefix: Column, edit: Column) -> Column:
    return concat(prefix, lit(" "), edit.new_text, lit("\n"))


def _rewrite_paragraph(part: Column, edit: Column) -> Column:
    """Delete or rewrite a paragraph, including all its items, if the edit targets it."""
    return (
        when(~_is_edit_target(part, edit), _paragraph_text(part))
        .when(edit.action == "delete", "")
        .otherwise(_format_paragraph(part.opening, edit))
    )


def _insert_paragraph(parts: Column, edit: Column) -> Column:
    """Insert a paragraph before the first with a higher label. Returns null if its label is taken or of another type."""

    def sort_key(label: Column) -> Column:
        abjad_position = position(translate(label, "اإ", "أأ"), lit(ABJAD_LETTERS))
        return make_struct(
            first=when(is_numeric_label(label), length(label)).otherwise(
                abjad_position
            ),
            then=label,
        )

    new_label = edit.paragraphs[0]
    is_valid_label = forall(
        array_compact(parts.label),
        lambda label: (label != new_label)
        & (is_numeric_label(label) == is_numeric_label(new_label)),
    )
    sorts_after = transform(
        parts, lambda part: sort_key(part.label) > sort_key(new_label)
    )
    insert_position = array_position(array_append(sorts_after, True), True).cast("int")
    new_paragraph = _format_paragraph(concat(new_label, lit("-")), edit)
    return when(
        is_valid_label,
        array_insert(transform(parts, _paragraph_text), insert_position, new_paragraph),
    )


def _replace_phrase(parts: Column, edit: Column, only_once: Column) -> Column:
    """Apply the edit to every exact whole-word match of its phrase in the stripped text of the targeted parts."""
    is_removal = edit.action == "remove"
    escaped_phrase = regexp_replace(edit.old_text, r"\p{Punct}", r"\\$0")
    # Removing a phrase also removes the preceding space.
    space_pattern = when(is_removal, " ?").otherwise("")
    escaped_new_text = coalesce(
        regexp_replace(edit.new_text, r"[\\$]", r"\\$0"), lit("")
    )
    replacement = concat(
        when(edit.action == "insert", "$0 ").otherwise(""), escaped_new_text
    )

    def replace_matches(regex: Column) -> Column:
        def add_match_count(acc: Column, part: Column) -> Column:
            return acc + when(
                _is_edit_target(part, edit), regexp_count(strip(part.body), regex)
            ).otherwise(0)

        def replace_in_part(part: Column) -> Column:
            text = strip(part.body)
            leading_whitespace = regexp_extract(part.body, rf"{UNICODE_FLAGS}\A\s*", 0)
            is_removal_at_start = is_removal & (regexp_instr(text, regex) == 1)
            prefix = when(
                is_removal_at_start, regexp_replace(leading_whitespace, r" \z", "")
            ).otherwise(leading_whitespace)
            suffix = substr(part.body, length(leading_whitespace) + length(text) + 1)
            edited_text = concat(
                part.opening, prefix, regexp_replace(text, regex, replacement), suffix
            )
            return when(_is_edit_target(part, edit), edited_text).otherwise(
                _paragraph_text(part)
            )

        is_applicable = let(
            aggregate(parts, lit(0), add_match_count),
            lambda n_matches: (n_matches == 1) | ((n_matches > 1) & ~only_once),
        )
        return when(is_applicable, transform(parts, replace_in_part))

    return let(
        concat(
            space_pattern,
            lit(f"(?<!{_WORD_CHAR})"),
            escaped_phrase,
            lit(f"(?!{_WORD_CHAR})"),
        ),
        replace_matches,
    )
