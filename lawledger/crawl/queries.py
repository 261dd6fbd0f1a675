"""Queries over crawl data: discovered URLs and the content extracted from each fetched page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, max_by, transform, when

from lawledger.crawl.fetches import fetch_sort_key, is_successful_fetch
from lawledger.crawl.listings import discover_urls
from lawledger.crawl.page_fields import (
    LABELS,
    dates_and_status,
    descriptions,
    label_value,
    translation_url,
    with_outline,
)
from lawledger.crawl.portal import DEFAULT_PORTAL, Portal
from lawledger.functions.dates import riyadh_date
from lawledger.functions.expressions import make_struct
from lawledger.functions.keys import TRANSLATION_FILE, object_key, url_document_id
from lawledger.functions.markup import flatten
from lawledger.operators.arrow_batches import limit_arrow_batch_size
from lawledger.operators.frames import repartition_small_scan
from lawledger.operators.ordered import with_row_number
from lawledger.sources.tables import open_tables

DOCUMENT_TYPE = "Law"


def discover_law_urls(
    spark: SparkSession, path: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Return each crawl's distinct law URLs, ranked by first appearance."""
    urls = discover_urls(open_tables(spark, path)["listing_pages"], portal)
    url_positions = urls.select("collection_date", "url", "first_seen.*")
    sort_columns = ["category_id", "page_number", "position"]
    return with_row_number(
        url_positions, "discovery_rank", sort_columns, by=["collection_date"]
    ).drop("position")


def page_flat_text(spark: SparkSession, path: str) -> DataFrame:
    """Flatten each fetched page to the raw store format of one line per text node."""
    fetches = limit_arrow_batch_size(_read_fetches(spark, path)).where(
        "html is not null"
    )
    pages = fetches.select("fetch_id", flatten("html").alias("flat"))
    return pages.select("fetch_id", "flat.*").dropDuplicates(["fetch_id"])


def page_label_values(spark: SparkSession, path: str) -> DataFrame:
    """Extract the value of each metadata label from each fetched page, or null if it is missing."""
    values = transform(
        lit(list(LABELS)),
        lambda label: make_struct(label=label, label_value=label_value(label)),
    )
    return _extract_page_columns(spark, path, {"values": values}).select(
        "fetch_id", inline("values")
    )


def page_descriptions(spark: SparkSession, path: str) -> DataFrame:
    """Extract the law name, summary and issuing instrument from each fetched page."""
    return _extract_page_columns(spark, path, descriptions())


def page_dates_and_status(spark: SparkSession, path: str) -> DataFrame:
    """Extract each fetched page's Gregorian issue and publication dates and its status in English."""
    return _extract_page_columns(spark, path, dates_and_status())


def translated_document_links(
    spark: SparkSession, path: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Return the download URL and target object key of each official translation."""
    columns = {
        "translated_url": translation_url(),
        "pdf_object_key": _translation_key(),
    }
    return _extract_page_columns(spark, path, columns, portal).where(
        "translated_url is not null"
    )


def document_records(
    spark: SparkSession, path: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Build the document catalog: metadata and storage paths from the latest successful fetch per URL and date."""
    document_id = url_document_id("url")
    description_columns = descriptions()
    entry = make_struct(
        document_id=document_id,
        law_name=description_columns["law_name"],
        law_description=description_columns["law_description"],
        document_type=lit(DOCUMENT_TYPE),
        **dates_and_status(),
        issuing_tool=description_columns["issuing_tool"],
        source_name=lit(portal.name),
        translated_document_url=translation_url(),
        bronze_txt_path=object_key(riyadh_date("fetched_at"), document_id),
        bronze_pdf_path=when(translation_url().isNotNull(), _translation_key()),
        collected_at=col("fetched_at"),
    )
    return (
        with_outline(
            _read_fetches(spark, path).where(
                is_successful_fetch() & document_id.isNotNull()
            ),
            portal,
        )
        .select("url", "fetched_at", "fetch_id", entry.alias("entry"))
        .groupBy(
            col("url").alias("source_url"),
            riyadh_date("fetched_at").alias("collection_date"),
        )
        .agg(max_by("entry", fetch_sort_key()).alias("entry"))
        .select("source_url", "collection_date", "entry.*")
    )


def _read_fetches(spark: SparkSession, path: str) -> DataFrame:
    return repartition_small_scan(open_tables(spark, path)["law_pages"], "fetch_id")


def _extract_page_columns(
    spark: SparkSession,
    path: str,
    columns: dict[str, Column],
    portal: Portal = DEFAULT_PORTAL,
) -> DataFrame:
    """Extract the given columns from each page. Deduplicates after extraction to avoid shuffling the HTML."""
    pages = with_outline(_read_fetches(spark, path), portal).withColumns(columns)
    return pages.select("fetch_id", *columns).distinct()


def _translation_key() -> Column:
    return object_key(
        riyadh_date("fetched_at"), url_document_id("url"), TRANSLATION_FILE
    )
