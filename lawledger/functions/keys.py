"""Build and parse raw store object keys of the form YYYY-MM-DD/<document id>/<file name>."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    endswith,
    get,
    lit,
    regexp_extract,
    split,
    startswith,
    substring_index,
)

from lawledger.functions.dates import parse_iso_date
from lawledger.functions.text import or_null

OBJECT_KEY_COLUMN = "raw_object_key"
PAGE_FILE = "raw.txt"
TRANSLATION_FILE = "translated.pdf"

# Captures the document ID in a law URL.
URL_DOCUMENT_ID_PATTERN = r"/LawDetails/([0-9a-fA-F-]+)/"


def url_document_id(url: Column | str) -> Column:
    """Extract the document ID from a law URL, or null if it has none."""
    return or_null(regexp_extract(url, URL_DOCUMENT_ID_PATTERN, 1))


def object_key(
    collection_date: Column, document_id: Column, file_name: str = PAGE_FILE
) -> Column:
    """Build the object key for a document's file on a collection date, or null if the document ID is null."""
    return concat(
        collection_date.cast("string"), lit("/"), document_id, lit(f"/{file_name}")
    )


def is_page_key(key: Column | str) -> Column:
    """Return whether the key refers to a page text file."""
    return endswith(key, lit(f"/{PAGE_FILE}"))


def is_key_of_date(key: Column | str, collection_date: date) -> Column:
    """Return whether the key has the given date prefix, in a form that allows Parquet predicate pushdown."""
    return startswith(key, lit(f"{collection_date.isoformat()}/"))


def key_matches_any_date(key: str, dates: Collection[date]) -> Column:
    """Return whether the key's date is in `dates`. The min/max range filter allows Parquet predicate pushdown."""
    if not dates:
        return lit(False)
    return col(key).between(f"{min(dates)}/", f"{max(dates)}~") & key_date(key).isin(
        *dates
    )


def key_date(key: Column | str) -> Column:
    """Parse the collection date from the key's first segment, returning null if it is invalid."""
    return parse_iso_date(substring_index(key, "/", 1))


def key_document_id(key: Column | str) -> Column:
    """Extract the document ID from the key's second segment, or null if it has none."""
    return get(split(key, "/"), 1)
