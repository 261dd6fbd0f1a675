"""Collection job: store the text of every listed law page and log the outcome of each URL."""

import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr

from lawledger.crawl.fetches import (
    FAILED,
    to_raw_objects,
    is_successful_fetch,
    resolve_url_statuses,
)
from lawledger.crawl.listings import discover_urls
from lawledger.crawl.portal import DEFAULT_PORTAL, Portal
from lawledger.functions.dates import is_on_riyadh_date
from lawledger.functions.keys import OBJECT_KEY_COLUMN, key_matches_any_date
from lawledger.operators.concurrency import run_concurrently
from lawledger.operators.frames import skew_join, repartition_small_scan, union_all
from lawledger.operators.merge import find_changed_rows, prefilter_by_keys
from lawledger.sources.outbox import announce
from lawledger.sources.raw_folder import read_raw_folder
from lawledger.sources.scratch import materialize_with_metrics
from lawledger.sources.tables import Tables, open_tables
from lawledger.sources.warehouse import Warehouse

RUN_LOGS_DIR = "run_logs"
OUTCOME_COLUMNS = [
    "collection_date",
    "url",
    "status",
    "error",
    OBJECT_KEY_COLUMN,
    "raw_text",
    "is_stored",
]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CollectionResult:
    """Result of a collection run. `addresses` holds the OUTCOME_COLUMNS for every discovered URL."""

    addresses: DataFrame
    log_folder: str
    n_urls: int
    n_failed: int
    n_objects: int


def collect_pages(
    warehouse: Warehouse,
    crawl: Tables,
    collection_date: date | None = None,
    portal: Portal = DEFAULT_PORTAL,
) -> CollectionResult:
    """Store the crawled pages for one date, or for all dates, in the warehouse's `bronze_objects`.

    A rerun overwrites only the keys whose page has changed. Failed URLs are logged and do not fail the job.
    URL statuses are resolved on narrow columns first, so only the selected fetches are converted from HTML to text.
    """
    listing_pages = crawl["listing_pages"]
    law_pages = crawl["law_pages"]
    if collection_date:
        date_filter = is_on_riyadh_date("fetched_at", collection_date)
        listing_pages = listing_pages.where(date_filter)
        law_pages = law_pages.where(date_filter)

    url_statuses, url_metrics = materialize_with_metrics(
        resolve_url_statuses(discover_urls(listing_pages, portal), law_pages),
        failed=count_if(col("status") == FAILED),
        dates=collect_set("collection_date"),
    )
    fetched_pages = _join_page_texts(
        url_statuses.where("error is null"),
        law_pages,
        url_metrics["rows"] - url_metrics["failed"],
    )
    pages, page_metrics = materialize_with_metrics(
        fetched_pages, objects=count_if("is_stored")
    )
    existing_objects = warehouse.tables.of_dates(
        "bronze_objects", url_metrics["dates"]
    ).where(key_matches_any_date(OBJECT_KEY_COLUMN, url_metrics["dates"]))
    changes = find_changed_rows(
        pages.where("is_stored"), existing_objects, [OBJECT_KEY_COLUMN]
    )
    log_folder = f"{warehouse.root.uri}/{RUN_LOGS_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    with warehouse.transaction() as transaction:
        run_concurrently(
            warehouse.spark,
            {
                "store": lambda: transaction.put(
                    "bronze_objects", changes, col("is_update")
                ),
                "keys": lambda: transaction.append(
                    "changed_objects", changes.select(OBJECT_KEY_COLUMN)
                ),
                "log": lambda: _write_run_log(url_statuses, log_folder),
            },
        )
    announce(warehouse, "changed_objects")
    url_outcomes = union_all(
        [
            pages,
            url_statuses.where("error is not null").selectExpr(
                "*", "false as is_stored"
            ),
        ]
    )
    return CollectionResult(
        url_outcomes.select(OUTCOME_COLUMNS),
        log_folder,
        url_metrics["rows"],
        url_metrics["failed"],
        page_metrics["objects"],
    )


def scan_raw_folder(
    warehouse: Warehouse,
    root: str,
    collection_date: date | None = None,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Read the page files that an external collector wrote under `root`, for one date or for all dates.

    The many small files are read once and materialized in a scratch table. Files that are not valid UTF-8 get null text
    and are recorded in the warehouse's `unreadable_files`. Pass a file `inventory` to avoid listing directories.
    """
    raw_files = read_raw_folder(warehouse.spark, root, collection_date, inventory)
    files, metrics = materialize_with_metrics(
        raw_files, unreadable=expr("count_if(not is_valid_utf8)")
    )
    if metrics["unreadable"]:
        logger.warning(
            "%d files below %s are not valid UTF-8; see unreadable_files",
            metrics["unreadable"],
            root,
        )
        with warehouse.transaction() as transaction:
            transaction.upsert("unreadable_files", files.where("not is_valid_utf8"))
    return files.drop("is_valid_utf8")


def bronze_collect(
    spark: SparkSession, path: str, collection_date: date | None = None
) -> DataFrame:
    """Collect the crawl at `path` into a trial warehouse and return every URL with its outcome and text."""
    return collect_pages(
        Warehouse.trial(spark), open_tables(spark, path), collection_date
    ).addresses


def _with_is_stored(fetched_urls: DataFrame) -> DataFrame:
    """Add the is_stored flag. When several URLs share an object key, only the last one discovered is stored."""
    key_stats = fetched_urls.groupBy(OBJECT_KEY_COLUMN).agg(
        F.max("first_seen").alias("last_seen"), count("*").alias("n_urls")
    )
    return skew_join(
        fetched_urls, key_stats.where("n_urls > 1"), OBJECT_KEY_COLUMN, "left"
    ).selectExpr(
        *fetched_urls.columns,
        "last_seen is null or first_seen = last_seen as is_stored",
    )


def _join_page_texts(urls: DataFrame, law_pages: DataFrame, max_urls: int) -> DataFrame:
    """Join each URL to its page text. The text is extracted before the join to avoid shuffling the HTML."""
    fetches = (
        repartition_small_scan(law_pages, "fetch_id")
        .where(is_successful_fetch())
        .select("fetch_id", "fetched_at", "html")
    )
    page_texts = to_raw_objects(
        prefilter_by_keys(fetches, urls, ["fetch_id"], max_urls)
    )
    return _with_is_stored(urls).join(
        page_texts.dropDuplicates(["fetch_id"]), "fetch_id"
    )


def _write_run_log(url_statuses: DataFrame, folder: str) -> None:
    run_log = url_statuses.select(
        "collection_date", col("url").alias("source_url"), "status", "error"
    )
    run_log.write.partitionBy("collection_date").csv(folder, header=True, escape='"')
