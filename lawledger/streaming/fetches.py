"""Streaming jobs over `law_pages`, the fetches of a running crawl. Late-arriving fetches are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, isnotnull, struct, window
from pyspark.sql.streaming import StreamingQuery

from lawledger.crawl.fetches import to_raw_objects, fetch_error, is_successful_fetch
from lawledger.functions.dates import riyadh_date
from lawledger.functions.keys import key_date, object_key, url_document_id
from lawledger.operators.concurrency import run_concurrently
from lawledger.operators.frames import create_local_df, repartition_small_scan
from lawledger.sources.outbox import announce
from lawledger.sources.parts import part_date
from lawledger.sources.scratch import materialize_with_metrics
from lawledger.sources.warehouse import Transaction, Warehouse
from lawledger.streaming.runner import (
    Feed,
    run_trial,
    start_stream,
    start_table_updates,
)

HEALTH_WINDOW = "15 minutes"


def start_ingest(
    warehouse: Warehouse, feed: Feed, in_date_order: bool = False
) -> StreamingQuery:
    """Upsert the latest successful fetch per document and day into `bronze_objects`; log failures in `failed_fetches`.

    The table itself serves as the state: a fetch is written only if it is newer than the stored one, which also makes
    ingestion idempotent for duplicate rows and replayed batches. With `in_date_order`, a date is marked as complete as
    soon as a later one is stored.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        fetches_df = batch_df.withColumn("error", fetch_error(is_successful_fetch()))
        failed_df = fetches_df.where("error is not null").drop("html").distinct()
        with warehouse.transaction() as transaction:
            actions = {
                "store": lambda: _upsert_newer_fetches(
                    fetches_df.where("error is null"), warehouse, transaction
                ),
                "log": lambda: transaction.insert_missing("failed_fetches", failed_df),
            }
            run_concurrently(warehouse.spark, actions)
            if in_date_order:
                mark_dates_complete(transaction, with_latest=False)
        announce(warehouse, "changed_objects", "changed_dates")

    return start_stream(
        warehouse,
        "ingest",
        feed.read(warehouse.spark, "law_pages"),
        feed,
        process_batch,
    )


def mark_dates_complete(transaction: Transaction, with_latest: bool) -> None:
    """Add the raw store's dates to `complete_dates`, indicating that no more fetches will arrive for them."""
    dates = sorted(
        set(map(part_date, transaction.parts.get("bronze_objects", []))) - {""}
    )
    rows = [{"collection_date": day} for day in (dates if with_latest else dates[:-1])]
    dates_df = create_local_df(transaction.spark, rows, "collection_date date")
    existing_df = transaction.read("complete_dates")
    if transaction.insert_missing("complete_dates", dates_df, existing_df).rows:
        transaction.insert_missing("changed_dates", dates_df, existing_df)


def start_crawl_health(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain `live_crawl_health`: fetch, failure and byte counts per 15-minute window, deduplicated by fetch_id."""
    health_df = (
        feed.read(warehouse.spark, "law_pages")
        .selectExpr(
            "fetch_id",
            "fetched_at",
            "http_status",
            "coalesce(octet_length(html), 0) as html_bytes",
        )
        .dropDuplicates(["fetch_id"])
        .groupBy(window("fetched_at", HEALTH_WINDOW))
        .agg(
            count("*").alias("n_fetches"),
            expr("count_if(http_status is null) as n_no_response"),
            expr("count_if(http_status >= 400) as n_http_errors"),
            F.sum("html_bytes").alias("html_bytes"),
        )
        .selectExpr(
            "*",
            "window.start as window_start",
            "(n_no_response + n_http_errors) / n_fetches as failure_rate",
        )
    )

    def upsert_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.put("live_crawl_health", batch_df)

    return start_table_updates(
        warehouse, "crawl_health", health_df, feed, upsert_batch, "update"
    )


def stream_bronze_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Stream the fetches at `path` into a temporary raw store and return its contents."""
    bronze_df = run_trial(spark, path, start_ingest, "bronze_objects")
    return bronze_df.selectExpr(
        "raw_object_key", "fetch_id", "stored_at as fetched_at", "raw_text"
    )


def stream_crawl_health(spark: SparkSession, path: str) -> DataFrame:
    """Stream the fetches at `path` and return crawl health metrics per 15-minute window."""
    return run_trial(spark, path, start_crawl_health, "live_crawl_health")


def _upsert_newer_fetches(
    fetches_df: DataFrame, warehouse: Warehouse, transaction: Transaction
) -> None:
    key_col = object_key(riyadh_date("fetched_at"), url_document_id("url"))
    latest_df = (
        to_raw_objects(
            repartition_small_scan(fetches_df, "fetch_id").withColumn(
                "raw_object_key", key_col
            )
        )
        .groupBy("raw_object_key")
        .agg(
            F.max(struct("stored_at", "fetch_id", "content_type", "raw_text")).alias(
                "latest"
            )
        )
    )
    objects_df, metrics = materialize_with_metrics(
        latest_df.select("raw_object_key", "latest.*"),
        dates=collect_set(key_date("raw_object_key")),
    )
    target_df = warehouse.tables.of_dates("bronze_objects", metrics["dates"])
    existing_df = target_df.selectExpr(
        "raw_object_key", "(stored_at, fetch_id) as held"
    )
    newer_df = objects_df.join(existing_df, "raw_object_key", "left").where(
        "held is null or (stored_at, fetch_id) > held"
    )
    if transaction.put("bronze_objects", newer_df, is_update=isnotnull("held")).rows:
        transaction.append("changed_objects", newer_df.select("raw_object_key"))
