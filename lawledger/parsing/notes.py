"""Parse individual amendment notes into instrument citations and structured edits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    element_at,
    flatten,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from lawledger.functions.expressions import built_once, let, make_struct
from lawledger.functions.hijri import hijri_to_gregorian
from lawledger.functions.keys import OBJECT_KEY_COLUMN, is_page_key
from lawledger.functions.text import UNICODE_FLAGS, parse_digits, search, strip
from lawledger.operators.frames import union_all
from lawledger.parsing.articles import (
    REPLACEMENT_MARKER,
    annotated_sections,
    extract_replacement_wording,
    without_parentheses,
)
from lawledger.parsing.pages import raw_pages
from lawledger.parsing.paragraphs import LABEL_PATTERN, canonical_label
from lawledger.sources.tables import Tables, open_tables

# Patterns for the first line of the site's comment form and the hyphen that starts a note.
FORM_LINE_PATTERN = rf"{UNICODE_FLAGS}(?m)^[^\S\n]*+(?:الإسم|الاسم)[^\S\n]*+$"
NOTE_START_PATTERN = f"{UNICODE_FLAGS}(?m)^-"
# Patterns for the number and Hijri date of the amending instrument cited in a note.
INSTRUMENT_NUMBER_PATTERN = rf"{UNICODE_FLAGS}\sرقم\s*\(([^()]+)\)"
INSTRUMENT_DATE_PATTERN = (
    UNICODE_FLAGS + r"تاريخ\s*(\d{1,4})\s*/\s*(\d{1,2})\s*/\s*(\d{1,4})\s*ه"
)

# Patterns for quoted phrases, paragraph references and new wording in a note.
PHRASE_PATTERN = r'(?:عبارة|كلمة)\s*("[^"]+"|\([^()]+\))'
_LABEL_REFERENCE_PATTERN = rf"\(\s*(?:{LABEL_PATTERN})\s*\)"
PARAGRAPH_REFERENCE_PATTERN = rf"الفقر(?:ة|تين|ات)\s*{_LABEL_REFERENCE_PATTERN}(?:\s*و\s*{_LABEL_REFERENCE_PATTERN})*"
_WORDING_PATTERN = rf'((?:(?!إحلال|حذف|إضافة|تعديل\s|{PARAGRAPH_REFERENCE_PATTERN})[^"])*?)بالنص\s+(?:الآتي|التالي)\s*:\s*("[^"]+")'
# Maps each action to its regex (in which a space matches any whitespace) and the names of its capture groups.
EDIT_PATTERNS = {
    "substitute": (f"إحلال {PHRASE_PATTERN} محل {PHRASE_PATTERN}", ("new", "old")),
    "insert": (f"إضافة {PHRASE_PATTERN} بعد {PHRASE_PATTERN}", ("new", "old")),
    "remove": (f"حذف {PHRASE_PATTERN}", ("old",)),
    "append": (f"إضافة عبارة إلى نهاية المادة{_WORDING_PATTERN}", ("aside", "new")),
    "delete": (f"حُ?ذفت? ({PARAGRAPH_REFERENCE_PATTERN})", ("labels",)),
    "rewrite": (
        f"(?:عُ?دلت|تعديل) الفقرة ({_LABEL_REFERENCE_PATTERN}){_WORDING_PATTERN}",
        ("labels", "aside", "new"),
    ),
    "add": (
        f"إضافة فقرة تحمل الرقم ({_LABEL_REFERENCE_PATTERN}){_WORDING_PATTERN}",
        ("labels", "aside", "new"),
    ),
    "replace": (f"(?:عُ?دلت|تعديل) هذه المادة{_WORDING_PATTERN}", ("aside", "new")),
}
# Keywords that indicate a partial edit rather than a full replacement, and keywords that indicate an unparsed edit.
PARTIAL_EDIT_PATTERN = (
    rf"{UNICODE_FLAGS}إحلال|حذف|إضافة|الفقر(?:ة|تين|ات)\s|(?:عجز|صدر)\s+(?:هذه|المادة)"
)
UNPARSED_EDIT_PATTERN = "إحلال|حذف|إضافة|الفرعية|بالنص"


def formula(pattern: str) -> str:
    """Build a Unicode-aware regex in which each space in `pattern` matches any whitespace."""
    return UNICODE_FLAGS + pattern.replace(" ", r"\s+")


ANY_EDIT_PATTERN = formula("|".join(pattern for pattern, _ in EDIT_PATTERNS.values()))


def get_articles_with_notes(tables: Tables) -> DataFrame:
    """Return raw_object_key, article_number, original_text and notes for each article with notes in both page tables.

    For each key, the latest write in `amended_objects` is used, falling back to `bronze_objects`. Pages are parsed
    before this deduplication, so the join carries only the extracted articles rather than whole pages.
    """
    source_dfs = [
        tables["bronze_objects"].selectExpr(
            OBJECT_KEY_COLUMN, "raw_text", "bigint(null) as object_id"
        )
    ]
    if tables.has("amended_objects"):
        source_dfs.append(
            tables["amended_objects"].select(OBJECT_KEY_COLUMN, "raw_text", "object_id")
        )
    keys_df = (
        union_all(df.select(OBJECT_KEY_COLUMN, "object_id") for df in source_dfs)
        .where(is_page_key(OBJECT_KEY_COLUMN))
        .dropna()
    )
    latest_writes_df = keys_df.groupBy(OBJECT_KEY_COLUMN).agg(
        F.max("object_id").alias("last_id")
    )
    articles_df = union_all(map(raw_pages, source_dfs)).select(
        OBJECT_KEY_COLUMN, "object_id", inline(_extract_articles_with_notes())
    )
    return (
        articles_df.join(latest_writes_df, OBJECT_KEY_COLUMN, "left")
        .where("object_id <=> last_id")
        .drop("object_id", "last_id")
    )


def extract_full_replacement(note: Column) -> Column:
    """Return the text after a note's last replacement marker if it replaces the whole article, otherwise null."""

    def extract_after_marker(segments: Column) -> Column:
        last_segment = element_at(segments, -1)
        is_full_replacement = (size(segments) > 1) & ~left(
            note, length(note) - length(last_segment)
        ).rlike(PARTIAL_EDIT_PATTERN)
        return when(
            is_full_replacement,
            let(extract_replacement_wording(last_segment), without_parentheses),
        )

    return let(split(note, REPLACEMENT_MARKER), extract_after_marker)


def parse_edits(note: Column) -> Column:
    """Parse a note into array<struct<action, paragraphs, old_text, new_text>>, in text order.

    Phrase edits are scoped to the first paragraph reference in the remainder of the note. If no edit pattern
    matches, or the remainder contains an unparsed instruction, the result is a single `unknown` edit.
    """

    def parse_matches(matches: Column, remainder: Column) -> Column:
        scope = regexp_extract(
            remainder, UNICODE_FLAGS + PARAGRAPH_REFERENCE_PATTERN, 0
        )
        edits = transform(
            matches,
            lambda match: coalesce(
                *(_parse_edit_match(action, match, scope) for action in EDIT_PATTERNS)
            ),
        )
        return when(
            (size(matches) > 0) & ~remainder.rlike(UNPARSED_EDIT_PATTERN), edits
        )

    match_result = make_struct(
        matches=regexp_extract_all(note, lit(ANY_EDIT_PATTERN), 0),
        rest=array_join(split(note, ANY_EDIT_PATTERN), "|"),
    )
    return coalesce(
        let(
            extract_full_replacement(note),
            lambda new: when(new.isNotNull(), array(_build_edit("replace", new=new))),
        ),
        let(
            match_result,
            lambda result: parse_matches(result["matches"], result["rest"]),
        ),
        array(_build_edit("unknown")),
    )


def mask_edits(note: Column) -> Column:
    """Replace a note's edits with spaces, preserving any text between an instruction and its new wording."""
    group_names = [
        name for _, action_groups in EDIT_PATTERNS.values() for name in action_groups
    ]
    aside_backreferences = "".join(
        f"${index}"
        for index, name in enumerate(group_names, start=1)
        if name == "aside"
    )
    return regexp_replace(note, ANY_EDIT_PATTERN, f" {aside_backreferences} ")


def amendment_notes(spark: SparkSession, path: str) -> DataFrame:
    """Return each article's amendment notes, numbered in text order, with the amending instrument's number and date."""

    def parse_instrument_date(date_text: Column) -> Column:
        first, month, last = (
            regexp_extract(date_text, INSTRUMENT_DATE_PATTERN, group)
            for group in (1, 2, 3)
        )
        year_month_day = when(length(first) == 4, array(first, month, last)).otherwise(
            array(last, month, first)
        )
        return let(
            transform(year_month_day, parse_digits),
            lambda parts: hijri_to_gregorian(parts[0], parts[1], parts[2]),
        )

    return _explode_notes(spark, path).withColumns(
        {
            "instrument_number": strip(
                search(col("note_text"), INSTRUMENT_NUMBER_PATTERN)
            ),
            "instrument_date": let(
                regexp_extract("note_text", INSTRUMENT_DATE_PATTERN, 0),
                parse_instrument_date,
            ),
        }
    )


def amendment_edits(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per edit in each amendment note, with its action, target paragraphs, and old and new text."""
    key_columns = [OBJECT_KEY_COLUMN, "article_number", "note_number"]
    edits_df = _explode_notes(spark, path).select(
        *key_columns, posexplode(parse_edits(col("note_text")))
    )
    return edits_df.selectExpr(*key_columns, "pos + 1 as edit_number", "col.*")


def _explode_notes(spark: SparkSession, path: str) -> DataFrame:
    notes_df = get_articles_with_notes(open_tables(spark, path)).select(
        OBJECT_KEY_COLUMN, "article_number", posexplode("notes")
    )
    return notes_df.selectExpr(
        OBJECT_KEY_COLUMN,
        "article_number",
        "pos + 1 as note_number",
        "col as note_text",
    )


@built_once
def _extract_articles_with_notes() -> Column:
    def split_notes(section: Column) -> Column:
        return transform(
            split(split(section.notes, FORM_LINE_PATTERN, 2)[0], NOTE_START_PATTERN),
            strip,
        )

    def group_notes_by_article(sections: Column, note_sections: Column) -> Column:
        def collect_notes(first_section: Column) -> Column:
            matching_sections = F.filter(
                note_sections,
                lambda section: section.article_number == first_section.article_number,
            )
            notes = array_remove(flatten(transform(matching_sections, split_notes)), "")
            return make_struct(
                article_number=first_section.article_number,
                original_text=first_section.original_text,
                notes=notes,
            )

        numbers_with_notes = note_sections.article_number
        first_sections = F.filter(
            sections,
            lambda section: ~section.is_repeat
            & array_contains(numbers_with_notes, section.article_number),
        )
        return transform(first_sections, collect_notes)

    def build_articles(sections: Column) -> Column:
        return let(
            F.filter(sections, lambda section: section.notes.isNotNull()),
            lambda note_sections: group_notes_by_article(sections, note_sections),
        )

    return let(annotated_sections("raw_text"), build_articles)


def _parse_edit_match(action: str, match: Column, scope: Column) -> Column:
    """Parse matched text into an edit struct, or return null if it does not match the action's pattern."""
    pattern, group_names = EDIT_PATTERNS[action]
    anchored_pattern = formula(rf"\A{pattern}\z")
    groups = {
        name: regexp_extract(match, anchored_pattern, index)
        for index, name in enumerate(group_names, start=1)
    }
    labels = scope if "old" in groups else groups.get("labels")
    unquoted_texts = {
        name: regexp_replace(groups[name], r"\A.|.\z", "")
        for name in groups.keys() & {"old", "new"}
    }
    return when(
        match.rlike(anchored_pattern), _build_edit(action, labels, **unquoted_texts)
    )


def _build_edit(
    action: str,
    labels: Column | None = None,
    old: Column | None = None,
    new: Column | None = None,
) -> Column:
    paragraphs = array().cast("array<string>")
    if labels is not None:
        paragraphs = transform(
            regexp_extract_all(
                labels, lit(rf"{UNICODE_FLAGS}\(\s*({LABEL_PATTERN})"), 1
            ),
            canonical_label,
        )
    old_text, new_text = (lit(text).cast("string") for text in (old, new))
    return make_struct(
        action=lit(action), paragraphs=paragraphs, old_text=old_text, new_text=new_text
    )
