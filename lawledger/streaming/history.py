"""Streaming queries over new history rows. No watermark is used because rows can arrive arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from lawledger.history.touched import ChangeScope
from lawledger.history.versions import version_struct, with_status
from lawledger.operators.concurrency import run_concurrently
from lawledger.operators.merge import prefilter_with_pushdown
from lawledger.reporting.star import change_facts, touched_facts
from lawledger.sources.scratch import materialize
from lawledger.sources.tables import Tables, open_tables
from lawledger.sources.warehouse import Transaction, Warehouse
from lawledger.streaming.runner import (
    Feed,
    follow_changes,
    run_trial,
    start_table_updates,
)


def start_current_versions(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain `live_current_versions`: each law's current version, its status, and whether another was collected later.

    If the feed is a warehouse, the laws affected by each batch are recomputed to pick up overwritten statuses.
    """
    spark = warehouse.spark

    def upsert_versions(updates_df: DataFrame, transaction: Transaction) -> None:
        transaction.put(
            "live_current_versions",
            with_status(updates_df, open_tables(spark, feed.path)),
        )

    def recompute_versions(changed_keys_df: DataFrame | None, history: Tables) -> None:
        versions_df = ChangeScope(history, changed_keys_df).tables(
            "law_id", "law_versions"
        )["law_versions"]
        with warehouse.transaction() as transaction:
            upsert_versions(_aggregate_versions_by_law(versions_df), transaction)

    if feed.follows(spark, "law_versions"):
        return follow_changes(
            warehouse, "current_versions", feed, "changed_history", recompute_versions
        )
    current_versions_df = _aggregate_versions_by_law(feed.read(spark, "law_versions"))
    return start_table_updates(
        warehouse,
        "current_versions",
        current_versions_df,
        feed,
        upsert_versions,
        "update",
    )


def start_change_facts(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Append each change to `live_change_facts` once its version has arrived, and maintain `live_change_counts`.

    If the feed is a warehouse, the facts of the versions affected by each batch and the counts of their laws are
    recomputed to pick up corrected flags and dates.
    """
    spark = warehouse.spark

    def apply_new_facts(new_facts_df: DataFrame, transaction: Transaction) -> None:
        counts_df = _update_running_counts(
            new_facts_df,
            transaction.read("live_change_facts"),
            transaction.read("live_change_counts"),
        )
        actions = {
            "facts": lambda: transaction.append("live_change_facts", new_facts_df),
            "counts": lambda: transaction.put("live_change_counts", counts_df),
        }
        run_concurrently(spark, actions)

    def recompute_facts(changed_keys_df: DataFrame | None, history: Tables) -> None:
        scope = ChangeScope(history, changed_keys_df)
        with warehouse.transaction() as transaction:
            existing_df = scope.among(
                transaction.read("live_change_facts"), "law_version_id"
            )
            if transaction.exchange(
                "live_change_facts",
                materialize(touched_facts(scope, existing_df)),
                existing_df,
            ).rows:
                _recompute_counts(scope, transaction)

    if feed.follows(spark, "law_versions"):
        return follow_changes(
            warehouse, "change_facts", feed, "changed_history", recompute_facts
        )
    facts_df = change_facts(
        feed.read(spark, "article_versions"), feed.read(spark, "law_versions")
    )
    return start_table_updates(
        warehouse, "change_facts", facts_df, feed, apply_new_facts
    )


def stream_current_versions(spark: SparkSession, path: str) -> DataFrame:
    """Stream the versions at `path` and return each law's current version."""
    return run_trial(spark, path, start_current_versions, "live_current_versions")


def stream_change_facts(spark: SparkSession, path: str) -> DataFrame:
    """Stream the article links and law versions at `path` and return the change counts per regulation."""
    return run_trial(spark, path, start_change_facts, "live_change_counts")


def _aggregate_versions_by_law(versions_df: DataFrame) -> DataFrame:
    aggregated_df = versions_df.groupBy("law_id").agg(
        F.max(version_struct("effective_date", "status_id", "collected_at")).alias(
            "current"
        ),
        count("*").alias("n_versions"),
        F.max("collected_at").alias("last_collected"),
    )
    return aggregated_df.selectExpr(
        "law_id",
        "current.*",
        "n_versions",
        "last_collected > current.collected_at as is_stale",
    )


def _update_running_counts(
    new_facts_df: DataFrame, existing_facts_df: DataFrame, counts_df: DataFrame
) -> DataFrame:
    """Return updated counts for regulations with new facts. A version is counted once, when its first fact arrives."""
    matched_facts_df = prefilter_with_pushdown(
        existing_facts_df, new_facts_df, "law_version_id"
    ).join(new_facts_df, "law_version_id", "left_semi")
    counted_versions_df = matched_facts_df.selectExpr(
        "law_version_id", "true as is_counted"
    ).distinct()
    version_counts_df = _count_changes_by_version(new_facts_df).join(
        counted_versions_df, "law_version_id", "left"
    )
    increments_df = version_counts_df.withColumn(
        "n_versions", expr("if(is_counted, 0L, 1L)")
    ).select(counts_df.columns)
    regulations_df = new_facts_df.select("regulation_id").distinct()
    previous_counts_df = prefilter_with_pushdown(
        counts_df, regulations_df, "regulation_id"
    ).join(regulations_df, "regulation_id", "left_semi")
    return _sum_counts_by_regulation(previous_counts_df.unionByName(increments_df))


def _recompute_counts(scope: ChangeScope, transaction: Transaction) -> None:
    """Recompute the counts of the affected regulations from their facts, deleting rows that have no facts left."""
    facts_df, counts_df = (
        scope.among(transaction.read(table_name), "law_id", named="regulation_id")
        for table_name in ("live_change_facts", "live_change_counts")
    )
    dates_df = scope.tables("law_id", "law_versions")["law_versions"].select(
        "law_version_id", "collected_at"
    )
    totals_df = _sum_counts_by_regulation(
        _count_changes_by_version(facts_df.join(dates_df, "law_version_id"))
    )
    transaction.exchange("live_change_counts", materialize(totals_df), counts_df)


def _count_changes_by_version(facts_df: DataFrame) -> DataFrame:
    counts_df = facts_df.groupBy(
        "law_version_id", "regulation_id", "date_key", "collected_at"
    ).count()
    return counts_df.selectExpr(
        "law_version_id",
        "regulation_id",
        "count as n_changes",
        "1L as n_versions",
        "if(date_key is null, count, 0L) as n_undated",
        "collected_at as last_changed",
    )


def _sum_counts_by_regulation(partial_counts_df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_changes", "n_versions", "n_undated")
    )
    return partial_counts_df.groupBy("regulation_id").agg(
        *sum_exprs, F.max("last_changed").alias("last_changed")
    )
