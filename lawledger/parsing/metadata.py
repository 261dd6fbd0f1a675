"""Parse the metadata fields at the top of a raw page: name, issue date, publication date and status."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, try_element_at

from lawledger.functions.dates import parse_day_first_date
from lawledger.functions.expressions import built_once, typed_literal, let, make_struct
from lawledger.functions.text import UNICODE_FLAGS, or_null, strip

# Field labels present on every law page, in page order.
NAME_LABEL = "الاسم"
ISSUE_LABEL = "تاريخ الإصدار"
PUBLICATION_LABEL = "تاريخ النشر"
STATUS_LABEL = "الحالة"
REQUIRED_LABELS = (NAME_LABEL, ISSUE_LABEL, PUBLICATION_LABEL, STATUS_LABEL)

# Source date format: a Hijri date (yyyy/MM/dd), then a Gregorian date (dd/MM/yyyy), each with its era suffix.
HIJRI_ERA = "هـ"
DATE_PAIR_PATTERN = (
    UNICODE_FLAGS
    + r"([0-9]{4}/[0-9]{2}/[0-9]{2})\s*هـ.*?([0-9]{2}/[0-9]{2}/[0-9]{4})\s*م"
)

# English translations of the known statuses.
STATUS_TRANSLATIONS = {
    "ساري": "Active",
    "لاغي": "Repealed",
    "جاري العمل على النظام": "In Progress",
    "ساري بعد مدة 180 يوم من تاريخ النشر": "Active After 180 Days From Publication",
}

METADATA_FIELDS = (
    "title_ar",
    "issue_date",
    "issue_date_hijri",
    "publication_date",
    "publication_date_hijri",
    "status_ar",
)


def has_required_labels(text: Column) -> Column:
    """Check that the text has all required labels, which distinguishes law pages from error pages. False for null."""
    return reduce(
        and_, (text.contains(label) for label in REQUIRED_LABELS), text.isNotNull()
    )


@built_once
def parse_metadata(text: str) -> Column:
    """Return a struct of METADATA_FIELDS (each null if not found) and `has_publication_field`."""

    def extract_between(label: str, next_label: str) -> Column:
        return regexp_extract(
            text, rf"{UNICODE_FLAGS}{label}\s*\n(.+?)\s*\n{next_label}", 1
        )

    return let(
        make_struct(
            title=extract_between(NAME_LABEL, ISSUE_LABEL),
            issue=extract_between(ISSUE_LABEL, PUBLICATION_LABEL),
            publication=extract_between(PUBLICATION_LABEL, STATUS_LABEL),
            status=regexp_extract(
                text, rf"{UNICODE_FLAGS}{STATUS_LABEL}\s*\n([^\n]+)", 1
            ),
        ),
        lambda raw_fields: make_struct(
            title_ar=strip(or_null(raw_fields.title)),
            issue_date=_extract_gregorian_date(raw_fields.issue),
            issue_date_hijri=_extract_hijri_date(raw_fields.issue),
            publication_date=_extract_gregorian_date(raw_fields.publication),
            publication_date_hijri=_extract_hijri_date(raw_fields.publication),
            status_ar=strip(or_null(raw_fields.status)),
            has_publication_field=or_null(raw_fields.publication).isNotNull(),
        ),
    )


def translate_status(status_ar: Column) -> Column:
    """Translate a status to English, falling back to the original text."""
    return coalesce(
        try_element_at(
            typed_literal(STATUS_TRANSLATIONS, "map<string,string>"), status_ar
        ),
        status_ar,
    )


def _extract_hijri_date(field: Column) -> Column:
    return concat(
        or_null(regexp_extract(field, DATE_PAIR_PATTERN, 1)), lit(f" {HIJRI_ERA}")
    )


def _extract_gregorian_date(field: Column) -> Column:
    return let(regexp_extract(field, DATE_PAIR_PATTERN, 2), parse_day_first_date)
