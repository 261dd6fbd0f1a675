"""Reporting job: refresh the star schema from the history, validate it, and publish the dashboard datasets."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when, xxhash64

from lawledger.history.touched import ChangeScope
from lawledger.operators.concurrency import run_concurrently
from lawledger.operators.frames import create_local_df, sum_by_key
from lawledger.operators.merge import (
    find_changed_rows,
    find_new_rows,
    prefilter_by_keys,
)
from lawledger.reporting import star
from lawledger.reporting.dashboard import (
    with_register_position,
    build_register_entries,
    build_register,
)
from lawledger.reporting.published import build_dashboard_datasets, count_dataset_items
from lawledger.reporting.quality import check_star_schema, find_violations
from lawledger.sources.outbox import announce
from lawledger.sources.schemas import STAR_SCHEMAS
from lawledger.sources.scratch import materialize, materialize_with_metrics
from lawledger.sources.tables import Tables, open_tables
from lawledger.sources.warehouse import Merged, Transaction, Warehouse
from lawledger.streaming.runner import Feed, follow_changes


def refresh_star_schema(
    warehouse: Warehouse, history: Tables | None = None, keys: DataFrame | None = None
) -> dict[str, Merged]:
    """Merge `history` (default: the warehouse's own tables) into the five reporting tables in one commit.

    If `keys` (rows of `changed_history`) is given, only the laws, revisions and versions it references are read from
    the history and the reporting tables. The date dimension and the fact table are insert-only in this job.
    """
    scope = ChangeScope(history or warehouse.tables, keys)
    with warehouse.transaction() as transaction:
        return run_concurrently(
            warehouse.spark,
            {
                name: partial(_REFRESH_HANDLERS[name], scope, transaction)
                for name in STAR_SCHEMAS
            },
        )


def refresh_after_loads(warehouse: Warehouse) -> dict[str, Merged]:
    """Incrementally refresh the changes published since the last stream checkpoint. The first call is a full refresh."""
    totals = dict.fromkeys(STAR_SCHEMAS, Merged(0))

    def refresh_batch(keys: DataFrame | None, history: Tables) -> None:
        for name, counts in refresh_star_schema(warehouse, history, keys).items():
            totals[name] += counts

    _process_pending_changes(warehouse, "refresh", refresh_batch)
    return totals


def validate_star_schema(
    warehouse: Warehouse, history: Tables | None = None
) -> DataFrame:
    """Write the `quality_checks` and `star_row_counts` tables, and return `quality_checks`."""
    tables = warehouse.tables
    reports = {
        "quality_checks": check_star_schema(tables, history or tables),
        "star_row_counts": tables.row_counts(STAR_SCHEMAS),
    }
    with warehouse.transaction() as transaction:
        run_concurrently(
            warehouse.spark,
            {
                name: partial(transaction.replace, name, df)
                for name, df in reports.items()
            },
        )
    return warehouse.tables["quality_checks"]


def export_violations(warehouse: Warehouse, history: Tables | None = None) -> DataFrame:
    """Write the rows that fail the quality checks to the `quality_violations` table, and return it."""
    with warehouse.transaction() as transaction:
        transaction.replace(
            "quality_violations",
            find_violations(warehouse.tables, history or warehouse.tables),
        )
    return warehouse.tables["quality_violations"]


def export_register(warehouse: Warehouse, history: Tables | None = None) -> DataFrame:
    """Write the `regulation_register` table for the dashboard, and return it."""
    with warehouse.transaction() as transaction:
        transaction.replace(
            "regulation_register", build_register(history or warehouse.tables)
        )
    return warehouse.tables["regulation_register"]


def export_register_after_loads(warehouse: Warehouse) -> None:
    """Incrementally update the register with any changes published since the last call.

    Only the versions and links of changed laws are read; the other entries are carried over and renumbered. This
    requires an existing register and star schema, and falls back to a full export if either is missing.
    """

    def update_register(keys: DataFrame | None, history: Tables) -> None:
        is_incremental = (
            keys is not None
            and history.has("regulation_register")
            and history.has("dim_regulations")
        )
        register = (
            _build_updated_register(ChangeScope(history, keys))
            if is_incremental
            else build_register(history)
        )
        with warehouse.transaction() as transaction:
            transaction.replace("regulation_register", register)

    _process_pending_changes(warehouse, "register", update_register)


def publish_dashboard(warehouse: Warehouse, history: Tables | None = None) -> DataFrame:
    """Overwrite the seven dashboard datasets in one commit, from a single snapshot of the stored star schema.

    Only version numbers are read from the history. Returns data_set, item and its count n for the written data.
    """
    datasets = build_dashboard_datasets(
        warehouse.tables, (history or warehouse.tables)["law_versions"]
    )
    with warehouse.transaction() as transaction:
        run_concurrently(
            warehouse.spark,
            {
                name: partial(transaction.replace, name, datasets[name])
                for name in datasets
            },
        )
    return count_dataset_items(warehouse.tables)


def history_as_of(history: Tables, day: date) -> Tables:
    """Return a point-in-time view of the history at the end of a collection date, as far as current rows allow."""
    date_filter = col("collected_at") <= day
    versions = history["law_versions"].where(date_filter)
    links = history["article_versions"].join(versions, "law_version_id", "left_semi")
    return history.with_views(
        laws=history["laws"].where(date_filter),
        law_versions=versions,
        article_versions=links,
        articles=history["articles"].join(
            links.select("article_id").distinct(), "article_id", "left_semi"
        ),
    )


def gold_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Build the star schema from the history at `path` in a trial warehouse, and return row counts per table."""
    warehouse = Warehouse.trial(spark)
    refresh_star_schema(warehouse, open_tables(spark, path))
    return warehouse.tables.row_counts(STAR_SCHEMAS)


def gold_incremental_refresh(
    spark: SparkSession, path: str, since: date = date(2026, 3, 31)
) -> DataFrame:
    """Build the star schema as of `since`, refresh it from the full history, and count the inserted and updated rows."""
    history = open_tables(spark, path)
    warehouse = Warehouse.trial(spark)
    refresh_star_schema(warehouse, history_as_of(history, since))
    before = warehouse.tables
    change_counts = [
        {
            "table_name": name,
            "rows_inserted": counts.inserted,
            "rows_updated": counts.updated,
        }
        for name, counts in refresh_star_schema(warehouse, history).items()
    ]
    return sum_by_key(
        ["table_name"],
        before.row_counts(STAR_SCHEMAS).withColumnRenamed("row_count", "rows_before"),
        create_local_df(
            spark,
            change_counts,
            "table_name string, rows_inserted bigint, rows_updated bigint",
        ),
        warehouse.tables.row_counts(STAR_SCHEMAS).withColumnRenamed(
            "row_count", "rows_after"
        ),
    )


def gold_validate(spark: SparkSession, path: str) -> DataFrame:
    """Build the star schema from the history at `path` in a trial warehouse, and run the quality checks on it."""
    history = open_tables(spark, path)
    warehouse = Warehouse.trial(spark)
    refresh_star_schema(warehouse, history)
    return validate_star_schema(warehouse, history)


def regulation_register(spark: SparkSession, path: str) -> DataFrame:
    """Export the register of the history at `path` to a trial warehouse."""
    return export_register(Warehouse.trial(spark), open_tables(spark, path))


def gold_check_violations(spark: SparkSession, path: str) -> DataFrame:
    """Build the star schema from the history at `path` in a trial warehouse, and return the rows that fail its checks."""
    history = open_tables(spark, path)
    warehouse = Warehouse.trial(spark)
    refresh_star_schema(warehouse, history)
    return export_violations(warehouse, history)


def dashboard_publish(spark: SparkSession, path: str) -> DataFrame:
    """Build the star schema from the history at `path` in a trial warehouse, and publish the dashboard from it."""
    history = open_tables(spark, path)
    warehouse = Warehouse.trial(spark)
    refresh_star_schema(warehouse, history)
    return publish_dashboard(warehouse, history)


def _process_pending_changes(
    warehouse: Warehouse,
    job_name: str,
    handler: Callable[[DataFrame | None, Tables], object],
) -> None:
    announce(warehouse, "changed_history")
    follow_changes(
        warehouse, job_name, Feed(warehouse.root.uri), "changed_history", handler
    ).awaitTermination()


def _build_updated_register(touched: ChangeScope) -> DataFrame:
    history = touched.tables("law_id", "laws", "law_versions")
    # A link whose laws mismatch may be bucketed under an unchanged law, so also treat existing facts as flagged links.
    facts = touched.among(
        touched.history["fact_article_changes"], "law_id", named="regulation_id"
    )
    links = history["article_versions"].select("law_version_id", "is_changed")
    links = links.union(facts.selectExpr("law_version_id", "true"))
    updated_entries = materialize(
        build_register_entries(history.with_views(article_versions=links))
    )
    unchanged_entries = find_new_rows(
        touched.history["regulation_register"].drop("position"),
        updated_entries,
        ["regulation_id"],
    )
    return with_register_position(updated_entries.unionByName(unchanged_entries))


def _refresh_regulations(touched: ChangeScope, transaction: Transaction) -> Merged:
    rows = star.regulation_rows(touched.tables("law_id", "laws", "law_versions"))
    existing = touched.among(
        transaction.read("dim_regulations"), "law_id", named="regulation_id"
    )
    return transaction.upsert("dim_regulations", rows, existing)


def _refresh_articles(touched: ChangeScope, transaction: Transaction) -> Merged:
    history = touched.tables("article_id", "articles")
    existing = touched.among(transaction.read("dim_articles"), "article_id")
    if touched.keys is None and transaction.parts.get("dim_articles"):
        outdated, metrics = materialize_with_metrics(
            _find_outdated_articles(history, existing)
        )
        history = history.with_views(
            articles=prefilter_by_keys(
                history["articles"], outdated, ["article_id"], metrics["rows"]
            )
        )
        existing = prefilter_by_keys(
            existing, outdated, ["article_id"], metrics["rows"]
        )
    return transaction.upsert(
        "dim_articles", star.build_dim_articles(history), existing
    )


def _find_outdated_articles(history: Tables, existing: DataFrame) -> DataFrame:
    """Return the article_id of each missing or changed row, comparing content hashes instead of the full text."""
    hashes = {
        name: when(isnotnull(name), xxhash64(name))
        for name in ("content_ar", "content_en")
    }
    rows = star.build_dim_articles(
        history.with_views(articles=history["articles"].withColumns(hashes))
    )
    return find_changed_rows(rows, existing.withColumns(hashes), ["article_id"]).select(
        "article_id"
    )


def _refresh_date_dimension(touched: ChangeScope, transaction: Transaction) -> Merged:
    # In an incremental refresh, the existing dim_date rows cover the dates of the unchanged laws.
    existing_dates = (
        []
        if touched.keys is None
        else [transaction.read("dim_date").select("full_date")]
    )
    rows = star.calendar_rows(
        touched.tables("law_id", "laws", "law_versions"), *existing_dates
    )
    return transaction.insert_missing("dim_date", rows)


def _refresh_change_types(touched: ChangeScope, transaction: Transaction) -> Merged:
    return transaction.upsert(
        "dim_change_type", star.build_dim_change_type(touched.history)
    )


def _refresh_facts(touched: ChangeScope, transaction: Transaction) -> Merged:
    rows = star.fact_rows(
        touched.tables("law_version_id", "article_versions", "law_versions")
    )
    existing = touched.among(transaction.read("fact_article_changes"), "law_version_id")
    return transaction.insert_missing("fact_article_changes", rows, existing)


_REFRESH_HANDLERS = {
    "dim_regulations": _refresh_regulations,
    "dim_articles": _refresh_articles,
    "dim_date": _refresh_date_dimension,
    "dim_change_type": _refresh_change_types,
    "fact_article_changes": _refresh_facts,
}
