"""Track which days of a crawl still need processing, so that the daily pipeline can run unattended.

A single-date run never revisits a day that failed, was skipped or has late-arriving fetches. Each finished day is
therefore recorded with its fetch count, and the crawl is compared against those counts.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from lawledger.functions.dates import is_on_riyadh_date, riyadh_date
from lawledger.operators.frames import create_local_df, union_all
from lawledger.sources.schemas import SCHEMAS
from lawledger.sources.tables import Tables, open_tables
from lawledger.sources.warehouse import Warehouse

FINISHED_DAYS_TABLE = "finished_days"


def count_fetches_per_day(
    crawl: Tables, days: Collection[date] | None = None
) -> DataFrame:
    """Return n_fetches for each collection_date that has a listing, optionally limited to `days`. No HTML is read.

    Both listing and law fetches are counted, including failed ones. Duplicate rows are counted once.
    """
    fetches = union_all(
        [
            crawl["listing_pages"].selectExpr(
                "fetched_at", "listing_id as fetch_id", "true as is_listing"
            ),
            crawl["law_pages"].selectExpr(
                "fetched_at", "fetch_id", "false as is_listing"
            ),
        ]
    )
    if days is not None:
        fetches = fetches.where(
            reduce(
                or_, (is_on_riyadh_date("fetched_at", day) for day in days), lit(False)
            )
        )
    return (
        fetches.groupBy(riyadh_date("fetched_at").alias("collection_date"))
        .agg(
            count_distinct("is_listing", "fetch_id").alias("n_fetches"),
            F.max("is_listing").alias("is_listed"),
        )
        .where("is_listed")
        .drop("is_listed")
    )


def find_unfinished_days(
    archive: Tables, crawl: Tables, days: Collection[date] | None = None
) -> DataFrame:
    """Return `count_fetches_per_day` for the days that are due, with n_unseen (unprocessed fetches) and a reason.

    The reason is `not_finished` if the day never ran to completion, or `late_fetches` if its count has grown since.
    A day whose count has dropped, for example because old fetches were purged, is not due.
    """
    finished_days = (
        archive if archive.has(FINISHED_DAYS_TABLE) else Tables(archive.spark)
    )[FINISHED_DAYS_TABLE]
    return (
        count_fetches_per_day(crawl, days)
        .join(
            finished_days.withColumnRenamed("n_fetches", "n_seen"),
            "collection_date",
            "left",
        )
        .selectExpr(
            "collection_date",
            "n_fetches",
            "n_fetches - coalesce(n_seen, 0) as n_unseen",
            "if(n_seen is null, 'not_finished', 'late_fetches') as reason",
        )
        .where("n_unseen > 0")
    )


def mark_day_finished(warehouse: Warehouse, day: date, n_fetches: int) -> None:
    """Record a finished day with its pre-run fetch count, so that fetches arriving mid-run make it due again."""
    finished_day_df = create_local_df(
        warehouse.spark,
        [{"collection_date": day, "n_fetches": n_fetches}],
        SCHEMAS[FINISHED_DAYS_TABLE].ddl,
    )
    with warehouse.transaction() as transaction:
        transaction.upsert(FINISHED_DAYS_TABLE, finished_day_df)


def due_days(spark: SparkSession, path: str, crawl: str = "") -> DataFrame:
    """Return the crawl days that the archive at `path` has yet to process, and why. `crawl` defaults to `path`."""
    return find_unfinished_days(
        open_tables(spark, path), open_tables(spark, crawl or path)
    )
