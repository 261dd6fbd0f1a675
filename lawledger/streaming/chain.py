"""End-to-end streaming pipeline: fetches, raw store, history, and then current versions and change facts.

Each downstream stage consumes the changed keys published by the previous one and has its own checkpoint, so the
pipeline can stop at any point. A date is loaded only once complete, since a later fetch could still replace a page.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lawledger.crawl.portal import DEFAULT_PORTAL
from lawledger.plans.load import load_pages
from lawledger.sources.outbox import announce
from lawledger.sources.schemas import HISTORY_SCHEMAS
from lawledger.sources.tables import Tables, open_tables
from lawledger.sources.warehouse import Warehouse
from lawledger.streaming.fetches import mark_dates_complete, start_ingest
from lawledger.streaming.history import start_change_facts, start_current_versions
from lawledger.streaming.runner import Feed, follow_changes


def run_pipeline(
    warehouse: Warehouse,
    feed: Feed,
    source_name: str = DEFAULT_PORTAL.name,
    last_date_complete: bool = False,
) -> None:
    """Process a `law_pages` feed whose fetches arrive in ascending Riyadh date order.

    The latest date is not loaded until a later one arrives, unless `last_date_complete` is set. If the feed has a
    trigger interval, all stages keep running concurrently until one of them fails.
    """
    change_feed = Feed(warehouse.root.uri, interval=feed.interval)
    ingest_stage = partial(start_ingest, feed=feed, in_date_order=True)
    load_stage = partial(_start_date_load, feed=change_feed, source_name=source_name)
    downstream_stages = [
        partial(start, feed=change_feed)
        for start in (start_current_versions, start_change_facts)
    ]
    with warehouse.transaction() as transaction:
        # The downstream stages reject a warehouse without history, so register the table even if it is still empty.
        transaction.parts.setdefault("law_versions", [])

    if feed.interval:
        _run_stages(warehouse, ingest_stage, load_stage, *downstream_stages)
        return
    _run_stages(warehouse, ingest_stage)
    if last_date_complete:
        with warehouse.transaction() as transaction:
            mark_dates_complete(transaction, with_latest=True)
    announce(warehouse, "changed_dates")
    _run_stages(warehouse, load_stage)
    _run_stages(warehouse, *downstream_stages)


def get_current_state(tables: Tables, input_tables: Tables) -> DataFrame:
    """Return each law's live current version and counts. stored_law_id is null for laws not in `input_tables`."""
    law_ids_df = (
        input_tables["laws"]
        .select("law_id")
        .union(input_tables["law_versions"].select("law_id"))
        .distinct()
    )
    return (
        tables["live_current_versions"]
        .join(
            tables["law_versions"].select("law_version_id", "raw_object_key"),
            "law_version_id",
        )
        .join(
            tables["live_change_counts"].selectExpr(
                "regulation_id as law_id", "n_changes"
            ),
            "law_id",
            "left",
        )
        .join(
            law_ids_df.selectExpr("law_id", "law_id as stored_law_id"), "law_id", "left"
        )
        .selectExpr(
            "stored_law_id",
            "raw_object_key",
            "version_number",
            "effective_date",
            "status_en",
            "n_versions",
            "coalesce(n_changes, 0) as n_changes",
        )
    )


def stream_pipeline_run(spark: SparkSession, path: str) -> DataFrame:
    """Stream the fetches at `path` into a clone of the history there and return each law's current version."""
    input_tables = open_tables(spark, path)
    if missing := [name for name in HISTORY_SCHEMAS if not input_tables.has(name)]:
        raise FileNotFoundError(f"{path} lacks {', '.join(missing)}")
    warehouse = Warehouse.trial(spark, path, HISTORY_SCHEMAS)
    run_pipeline(warehouse, Feed(path), last_date_complete=True)
    return get_current_state(warehouse.tables, input_tables)


def _start_date_load(
    warehouse: Warehouse, feed: Feed, source_name: str
) -> StreamingQuery:
    def load_dates(dates_df: DataFrame | None, tables: Tables) -> None:
        if dates := [
            day
            for (day,) in (
                tables["complete_dates"] if dates_df is None else dates_df
            ).collect()
        ]:
            load_pages(
                warehouse,
                tables.of_dates("bronze_objects", dates),
                source_name=source_name,
            )

    return follow_changes(warehouse, "load_dates", feed, "changed_dates", load_dates)


def _run_stages(
    warehouse: Warehouse, *stages: Callable[[Warehouse], StreamingQuery]
) -> None:
    """Run streams concurrently, each with its own writer, until all terminate. A failure stops the others."""
    with ExitStack() as stack:
        active_queries = []
        for start in stages:
            active_queries.append(start(Warehouse(warehouse.spark, warehouse.root.uri)))
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    warehouse.catch_up()
