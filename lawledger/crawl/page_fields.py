"""Column expressions that extract metadata from the parsed outline of a law page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    lpad,
    overlay,
    position,
    split,
    transform,
    when,
)

from lawledger.crawl.portal import DEFAULT_PORTAL, Portal
from lawledger.functions.expressions import built_once, first_where, let
from lawledger.functions.markup import extract_outline
from lawledger.functions.text import UNICODE_FLAGS, or_null, search, strip
from lawledger.operators.arrow_batches import limit_arrow_batch_size
from lawledger.operators.frames import expand_struct
from lawledger.parsing.metadata import (
    ISSUE_LABEL,
    NAME_LABEL,
    PUBLICATION_LABEL,
    REQUIRED_LABELS,
    STATUS_LABEL,
)

_IGNORE_CASE = UNICODE_FLAGS + "(?i)"

# Labels, CSS classes and patterns that identify metadata on the portal's Arabic and English pages.
INSTRUMENT_LABEL = "أدوات إصدار النظام"
ENGLISH_INSTRUMENT_LABEL = "Issue Tools"
SUMMARY_BOX_CLASSES = ("system_brief", "HTMLContainer")
TRANSLATION_LINK_PATTERN = "(?i)translated document|الوثيقة المترجمة"
ENGLISH_NAME_PATTERN = _IGNORE_CASE + r"Law\s*name\s*(.*?)\s*Law\s*description"
ENGLISH_SUMMARY_PATTERN = _IGNORE_CASE + r"Law\s*description\s*(.*?)\s*Law\s*Name"
ENGLISH_STATUS_PATTERN = _IGNORE_CASE + r"Law\s*Status\s*(Active|Repealed)"
GREGORIAN_DATE_PATTERN = (
    _IGNORE_CASE + r"(?:Corresponding\s*To|الموافق)\s*:?\s*(\d{1,2}/\d{1,2}/\d{4})"
)

# Maps each normalized catalog status to the prefixes that identify it in a page's status text.
STATUS_PREFIXES = {
    "Active": ("active", "ساري"),
    "Repealed": ("repealed", "لاغي", "ملغي"),
}

LABELS = (*REQUIRED_LABELS, INSTRUMENT_LABEL)


def with_outline(fetches: DataFrame, portal: Portal = DEFAULT_PORTAL) -> DataFrame:
    """Replace html with its parsed outline columns, dropping fetches where html is null."""
    outline = extract_outline(
        "html",
        "|".join([*LABELS, ENGLISH_INSTRUMENT_LABEL]),
        TRANSLATION_LINK_PATTERN,
        SUMMARY_BOX_CLASSES,
        portal.base_url,
    )
    return expand_struct(
        limit_arrow_batch_size(fetches).where("html is not null"), outline
    ).drop("html")


def label_value(label_text: Column | str) -> Column:
    """Return the first non-empty value next to a label that contains `label_text`."""

    def extract_value(label: Column) -> Column:
        start = position(label.text, label.parent_text)
        remainder = overlay(label.parent_text, lit(""), start, length(label.text))
        return coalesce(or_null(label.span_text), strip(remainder))

    candidates = F.filter("labels", lambda label: label.text.contains(label_text))
    return first_where(transform(candidates, extract_value), lambda value: value != "")


@built_once
def descriptions() -> dict[str, Column]:
    """Build the law_name, law_description and issuing_tool columns, with fallbacks for English pages."""
    text = col("page_text")
    english_instrument = first_where(
        col("labels"),
        lambda label: label.text.contains(ENGLISH_INSTRUMENT_LABEL)
        & label.anchor_text.isNotNull(),
    )
    return {
        "law_name": coalesce(
            label_value(NAME_LABEL), strip(search(text, ENGLISH_NAME_PATTERN))
        ),
        "law_description": coalesce(
            or_null(col("box_text")), strip(search(text, ENGLISH_SUMMARY_PATTERN))
        ),
        "issuing_tool": coalesce(
            label_value(INSTRUMENT_LABEL), english_instrument.anchor_text
        ),
    }


@built_once
def dates_and_status() -> dict[str, Column]:
    """Build issue_date and publication_date as unvalidated YYYY-MM-DD strings, and the status in English."""
    status = coalesce(
        label_value(STATUS_LABEL), search(col("page_text"), ENGLISH_STATUS_PATTERN)
    )
    return {
        "issue_date": _printed_date(ISSUE_LABEL),
        "publication_date": _printed_date(PUBLICATION_LABEL),
        "status": let(status, _normalize_status),
    }


def translation_url() -> Column:
    """Return the URL of the official translation, or null."""
    return get("links", 0)


def _printed_date(label_text: str) -> Column:
    return let(
        split(search(label_value(label_text), GREGORIAN_DATE_PATTERN), "/"),
        lambda parts: concat(
            parts[2], lit("-"), lpad(parts[1], 2, "0"), lit("-"), lpad(parts[0], 2, "0")
        ),
    )


def _normalize_status(status: Column) -> Column:
    status_cases = (
        when(status.rlike(rf"{_IGNORE_CASE}\A(?:{'|'.join(prefixes)})"), name)
        for name, prefixes in STATUS_PREFIXES.items()
    )
    return coalesce(*status_cases, status)
