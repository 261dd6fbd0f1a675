"""Extract law URLs from fetched search result pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, posexplode, struct

from lawledger.crawl.portal import DEFAULT_PORTAL, Portal
from lawledger.functions.dates import riyadh_date
from lawledger.functions.markup import extract_link_urls
from lawledger.operators.arrow_batches import limit_arrow_batch_size
from lawledger.operators.frames import skew_join, repartition_small_scan
from lawledger.sources.scratch import materialize

_LISTING_KEY = ["collection_date", "category_id"]


def discover_urls(
    listing_pages: DataFrame, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Return one row per collection_date and url, with `first_seen`: struct<category_id, page_number, position>.

    Uses the latest successful fetch of each page per day. Pagination ends at the first page without
    law links, so stale pages after it are ignored.
    """
    fetches = (
        repartition_small_scan(limit_arrow_batch_size(listing_pages), "listing_id")
        .where("html is not null")
        .withColumns(
            {
                "collection_date": riyadh_date("fetched_at"),
                "urls": extract_link_urls("html", portal.law_path, portal.base_url),
            }
        )
    )
    latest_urls = max_by("urls", struct("fetched_at", "listing_id")).alias("urls")
    pages = materialize(fetches.groupBy(*_LISTING_KEY, "page_number").agg(latest_urls))
    end_pages = (
        pages.where("size(urls) = 0")
        .groupBy(_LISTING_KEY)
        .agg(F.min("page_number").alias("end_page"))
    )
    return (
        skew_join(pages, end_pages, _LISTING_KEY, "left")
        .where("end_page is null or page_number < end_page")
        .select(
            *_LISTING_KEY, "page_number", posexplode("urls").alias("position", "url")
        )
        .groupBy("collection_date", "url")
        .agg(
            F.min(struct("category_id", "page_number", "position")).alias("first_seen")
        )
    )
