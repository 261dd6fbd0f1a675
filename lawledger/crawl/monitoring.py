"""Monitoring reports for the crawls at `path`: run totals, failure causes and delisted laws."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lower,
    struct,
)

from lawledger.crawl.fetches import (
    FAILED,
    SUCCESS,
    is_successful_fetch,
    resolve_url_statuses,
)
from lawledger.crawl.listings import discover_urls
from lawledger.crawl.portal import DEFAULT_PORTAL, Portal
from lawledger.functions.dates import riyadh_date
from lawledger.functions.keys import OBJECT_KEY_COLUMN, key_document_id, url_document_id
from lawledger.history.versions import current_versions, with_status
from lawledger.operators.frames import skew_join
from lawledger.sources.tables import open_tables


def scrape_run_totals(
    spark: SparkSession, path: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Count each crawl's URLs, successes, failures, retries, and URLs added or removed since the previous crawl."""
    tables = open_tables(spark, path)
    url_statuses = resolve_url_statuses(
        discover_urls(tables["listing_pages"], portal), tables["law_pages"]
    )
    count_columns = ("n_urls", "n_success", "n_failed", "n_retried")
    # Both the per-URL window and the unpartitioned window hold at most one row per date.
    date_window = Window.orderBy("collection_date")
    crawls = (
        url_statuses.withColumn(
            "last_seen", lag("collection_date").over(date_window.partitionBy("url"))
        )
        .groupBy("collection_date", "last_seen")
        .agg(
            count("*").alias("n_urls"),
            count_if(col("status") == SUCCESS).alias("n_success"),
            count_if(col("status") == FAILED).alias("n_failed"),
            count_if("was_retried").alias("n_retried"),
        )
        .groupBy("collection_date")
        .agg(
            F.max(struct("last_seen", "n_urls")).alias("recent"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .withColumn(
            "previous", lag(struct("collection_date", "n_urls")).over(date_window)
        )
        .withColumn(
            "n_kept",
            expr("if(recent.last_seen = previous.collection_date, recent.n_urls, 0)"),
        )
    )
    return crawls.selectExpr(
        "collection_date",
        *count_columns,
        "if(previous is null, null, n_urls - n_kept) as n_appeared",
        "previous.n_urls - n_kept as n_vanished",
    )


def crawl_failure_causes(spark: SparkSession, path: str) -> DataFrame:
    """Count failed fetches by date and cause, and how many of their URLs succeeded on another attempt."""
    attempts = open_tables(spark, path)["law_pages"].select(
        "fetch_id",
        "url",
        riyadh_date("fetched_at").alias("collection_date"),
        "http_status",
        "fetch_error",
        is_successful_fetch().alias("is_good"),
    )
    url_key = ["collection_date", "url"]
    cause_columns = ["http_status", "fetch_error"]
    failures = (
        attempts.where("not is_good")
        .groupBy(*url_key, *cause_columns)
        .agg(count_distinct("fetch_id").alias("n"))
    )
    return (
        failures.join(
            attempts.where("is_good").select(*url_key, "is_good").distinct(),
            url_key,
            "left",
        )
        .groupBy("collection_date", *cause_columns)
        .agg(
            F.sum("n").alias("n_fetches"),
            count("*").alias("n_urls"),
            count("is_good").alias("n_recovered"),
        )
    )


def delisted_laws(
    spark: SparkSession,
    path: str,
    as_of: date | None = None,
    portal: Portal = DEFAULT_PORTAL,
) -> DataFrame:
    """Return stored laws that have no document listed in the latest crawl, with their last known status.

    Uses the latest non-empty crawl on or before `as_of`; if there is none, the result is empty. last_listed is the
    date of the last crawl that listed the law, or null if it was never listed.
    """
    tables = open_tables(spark, path)
    urls = discover_urls(tables["listing_pages"], portal).where(
        col("collection_date") <= (as_of or date.max)
    )
    by_document = urls.groupBy(lower(url_document_id("url")).alias("document_id"))
    last_listed_dates = by_document.agg(F.max("collection_date").alias("day"))
    documents = (
        tables["law_versions"]
        .select(
            "law_id", lower(key_document_id(OBJECT_KEY_COLUMN)).alias("document_id")
        )
        .distinct()
    )
    latest_crawl_date = urls.agg(F.max("collection_date")).scalar()
    delisted = (
        skew_join(documents, last_listed_dates, "document_id", "left")
        .groupBy("law_id")
        .agg(F.max("day").alias("last_listed"))
        .where(
            latest_crawl_date.isNotNull()
            & ~latest_crawl_date.eqNullSafe(col("last_listed"))
        )
    )
    current = current_versions(tables["law_versions"], "status_id", "collected_at")
    return with_status(
        delisted.join(current, "law_id").join(
            tables["laws"].drop("collected_at"), "law_id"
        ),
        tables,
    ).select(
        "law_id",
        "title_ar",
        "issue_date",
        "status_en",
        col("collected_at").alias("current_since"),
        "last_listed",
    )
