"""Preview the articles that the next load would flag as changed, with their old and new text.

Pending pages are matched the same way as in a load, but no table is modified. If the history is bucketed by law,
only the buckets of the pending pages' laws are read, and stored article text is read only for the rows in the output.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lawledger.crawl.portal import DEFAULT_PORTAL
from lawledger.functions.keys import OBJECT_KEY_COLUMN
from lawledger.history.links import ARTICLE_KEY
from lawledger.history.merge import LAW_KEY
from lawledger.plans.load import match_pending
from lawledger.sources.scratch import materialize
from lawledger.sources.tables import Tables, open_tables


def preview_changes(
    history: Tables,
    objects: DataFrame,
    collection_date: date | None = None,
    source_name: str = DEFAULT_PORTAL.name,
) -> DataFrame:
    """Return one row per link that loading the unprocessed pages in `objects` would insert and flag as changed.

    raw_object_key is the first pending page of the link's version. previous_version is the number of the stored or
    pending version in which the article last appeared. is_stored_wording marks a revert to text already in the history;
    that text is shown as originally stored, so it may differ from the page in line endings and whitespace.
    """
    merge, *_ = match_pending(history, objects, collection_date, source_name)
    previous_columns = (
        "last.version_number as previous_version",
        "last.article_id as previous_id",
    )
    links = materialize(
        merge.rewordings().selectExpr(
            "law_version_id", *ARTICLE_KEY, "article_id", *previous_columns
        )
    )
    article_texts = materialize(
        merge.wordings(
            links.selectExpr("explode(array(article_id, previous_id)) as article_id")
        )
    )
    versions = merge.versions.select(
        "law_version_id", f"first.{OBJECT_KEY_COLUMN}", *LAW_KEY, "version_number"
    )
    return (
        links.join(versions, "law_version_id")
        .join(
            article_texts.selectExpr(
                "article_id as previous_id", "wording as old_wording"
            ),
            "previous_id",
        )
        .join(
            article_texts.toDF("article_id", "new_wording", "is_stored_wording"),
            "article_id",
        )
        .select(
            OBJECT_KEY_COLUMN,
            *LAW_KEY,
            *ARTICLE_KEY,
            "version_number",
            "previous_version",
            "old_wording",
            "new_wording",
            "is_stored_wording",
        )
    )


def pending_changes(
    spark: SparkSession,
    path: str,
    collection_date: date | None = None,
    source_name: str = DEFAULT_PORTAL.name,
) -> DataFrame:
    """Return the articles that loading the pending pages would flag as changed, with their old and new text."""
    tables = open_tables(spark, path)
    objects = tables.of_dates("bronze_objects", collection_date and [collection_date])
    return preview_changes(tables, objects, collection_date, source_name)
