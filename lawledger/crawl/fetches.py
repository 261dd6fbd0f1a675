"""Resolve law page fetch attempts to the latest successful fetch and its object key, or a failure reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lawledger.functions.dates import riyadh_date
from lawledger.functions.keys import object_key, url_document_id
from lawledger.functions.markup import flatten
from lawledger.operators.arrow_batches import limit_arrow_batch_size
from lawledger.operators.frames import compute_once

SUCCESS = "SUCCESS"
FAILED = "FAILED"
PAGE_CONTENT_TYPE = "text/plain; charset=utf-8"


def is_successful_fetch() -> Column:
    """Return whether a fetch has an HTTP status below 400 and an HTML body. Never null."""
    return expr("coalesce(http_status < 400, false) and html is not null")


def fetch_sort_key() -> Column:
    """Return a sort key that orders fetches by time, breaking ties by fetch_id."""
    return struct("fetched_at", "fetch_id")


def fetch_error(has_page: Column) -> Column:
    """Return the error code for a URL whose page cannot be stored, or null."""
    return when(~has_page, "fetch_failed").when(
        url_document_id("url").isNull(), "no_document_id"
    )


def resolve_url_statuses(discovered_urls: DataFrame, law_pages: DataFrame) -> DataFrame:
    """Resolve the fetch status of each discovered URL on its collection date.

    Adds status, error, was_retried and, on success, raw_object_key and the fetch_id of the latest successful fetch.
    """
    # Compute the success flag before aggregating to keep the HTML out of the aggregation's sort.
    flagged_fetches = compute_once(law_pages, is_good=is_successful_fetch())
    attempts = flagged_fetches.groupBy(
        riyadh_date("fetched_at").alias("collection_date"), "url"
    ).agg(
        F.max(when(col("is_good"), fetch_sort_key())).fetch_id.alias("fetch_id"),
        (F.min("fetch_id") < F.max("fetch_id")).alias("was_retried"),
    )
    succeeded = isnull("error")
    return (
        discovered_urls.join(attempts, ["collection_date", "url"], "left")
        .withColumn("error", fetch_error(isnotnull("fetch_id")))
        .withColumns(
            {
                "status": when(succeeded, SUCCESS).otherwise(FAILED),
                "fetch_id": when(succeeded, col("fetch_id")),
                "raw_object_key": when(
                    succeeded,
                    object_key(col("collection_date"), url_document_id("url")),
                ),
                "was_retried": coalesce("was_retried", lit(False)),
            }
        )
    )


def to_raw_objects(fetches: DataFrame) -> DataFrame:
    """Convert fetches to the raw store schema, replacing html with its text and fetched_at with stored_at."""
    columns = {
        "content_type": lit(PAGE_CONTENT_TYPE),
        "raw_text": flatten("html").raw_text,
    }
    return (
        limit_arrow_batch_size(fetches)
        .withColumns(columns)
        .withColumnRenamed("fetched_at", "stored_at")
        .drop("html")
    )
