"""Dry runs of the load job, for all tables or for individual ones.

Each run loads the raw store at `path` into a new scratch warehouse seeded from the history at `path`, and
reports on the tables it wrote. The data at `path` is never modified, so the runs show what a real load would do.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr

from lawledger.crawl.portal import DEFAULT_PORTAL
from lawledger.functions.dates import riyadh_date
from lawledger.functions.keys import OBJECT_KEY_COLUMN
from lawledger.functions.text import unpack_fingerprint
from lawledger.history.links import ARTICLE_KEY
from lawledger.history.merge import LAW_KEY
from lawledger.history.overwritten import build_update_log
from lawledger.history.versions import with_running_aggregates, version_struct
from lawledger.history.writers import WRITERS
from lawledger.operators.frames import create_local_df, sum_by_key
from lawledger.operators.ordered import max_preceding_by_range
from lawledger.parsing.effective import DIAGNOSIS_COLUMNS
from lawledger.parsing.pages import validate_pages, read_pages
from lawledger.plans.compact import compact_tables
from lawledger.plans.load import LoadResult, load_pages
from lawledger.plans.refresh import refresh_star_schema
from lawledger.sources.outbox import read_outbox_keys
from lawledger.sources.schemas import LAW_BUCKETED_TABLES, HISTORY_SCHEMAS
from lawledger.sources.tables import Tables, open_tables
from lawledger.sources.warehouse import Warehouse


def silver_load(
    spark: SparkSession,
    path: str,
    collection_date: date | None = None,
    source_name: str = DEFAULT_PORTAL.name,
) -> DataFrame:
    """Load all pending pages and report each as rejected, a known version, a new version or a new law."""
    result, _ = _run_trial_load(
        spark, path, collection_date=collection_date, source_name=source_name
    )
    return result.outcomes()


def silver_load_one_date(
    spark: SparkSession, path: str, collection_date: date = date(2026, 10, 3)
) -> DataFrame:
    """Load one collection date, leaving the others pending, and return each table's row counts before and after."""
    result, after = _run_trial_load(spark, path, collection_date=collection_date)
    table_names = [*WRITERS, "processed_objects"]
    insert_counts = [
        {"table_name": name, "rows_inserted": result.written[name].inserted}
        for name in table_names
    ]
    return sum_by_key(
        ["table_name"],
        open_tables(spark, path)
        .row_counts(table_names)
        .withColumnRenamed("row_count", "rows_before"),
        create_local_df(
            spark, insert_counts, "table_name string, rows_inserted bigint"
        ),
        after.row_counts(table_names).withColumnRenamed("row_count", "rows_after"),
    )


def silver_restart(spark: SparkSession, path: str) -> DataFrame:
    """Simulate recovery: stop a load after it writes `law_versions`, rerun it, and count the links per loaded version."""
    objects = open_tables(spark, path)["bronze_objects"]
    interrupted_warehouse = Warehouse.trial(spark, path, HISTORY_SCHEMAS)
    load_pages(interrupted_warehouse, objects, only=["law_versions"])

    restarted_warehouse = Warehouse(spark, interrupted_warehouse.root.uri)
    loaded_versions = load_pages(restarted_warehouse, objects).merge.versions.select(
        "law_version_id", *LAW_KEY
    )
    final_tables = restarted_warehouse.tables
    link_counts = (
        final_tables["article_versions"]
        .groupBy("law_version_id")
        .agg(count("*").alias("n_links"), count_if("is_changed").alias("n_changed"))
    )
    return (
        loaded_versions.join(final_tables["law_versions"], "law_version_id")
        .join(link_counts, "law_version_id", "left")
        .select(*LAW_KEY, "page_hash", "version_number", "n_links", "n_changed")
        .fillna(0, ["n_links", "n_changed"])
    )


def silver_rebuild(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild the history from the entire raw store, e.g. after a parser change, and summarize each law."""
    warehouse = Warehouse.trial(spark, path, ["law_sources"])
    result = load_pages(warehouse, open_tables(spark, path)["bronze_objects"])
    rebuilt = warehouse.tables
    versions = rebuilt["law_versions"]
    chapters = rebuilt["chapters"].select("chapter_id", "law_id")
    revision_counts = (
        rebuilt["articles"].groupBy("chapter_id").agg(count("*").alias("n_revisions"))
    )
    link_counts = (
        rebuilt["article_versions"]
        .groupBy("law_version_id")
        .agg(count("*").alias("n_links"), count_if("is_changed").alias("n_changed"))
    )
    version_stats = (
        versions.join(link_counts, "law_version_id", "left")
        .groupBy("law_id")
        .agg(
            count("*").alias("n_versions"),
            F.sum("n_links").alias("n_links"),
            F.sum("n_changed").alias("n_changed"),
            F.max(version_struct("page_hash")).page_hash.alias("current_hash"),
        )
    )
    chapter_stats = (
        chapters.join(revision_counts, "chapter_id", "left")
        .groupBy("law_id")
        .agg(count("*").alias("n_chapters"), F.sum("n_revisions").alias("n_revisions"))
    )
    count_columns = [
        "n_pages",
        "n_versions",
        "n_chapters",
        "n_revisions",
        "n_links",
        "n_changed",
    ]
    laws = result.merge.laws.join(version_stats, "law_id").join(chapter_stats, "law_id")
    return laws.select(*LAW_KEY, *count_columns, "current_hash").fillna(
        0, count_columns
    )


def late_object_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Number new versions by page arrival date, and flag those that are out of collection date order."""
    result, after = _run_trial_load(
        spark, path, run_order=riyadh_date("stored_at"), only=["law_versions"]
    )
    versions = after["law_versions"].select(
        "law_id", "law_version_id", "version_number", "collected_at", OBJECT_KEY_COLUMN
    )
    with_previous_max = with_running_aggregates(
        versions, latest_before=max_preceding_by_range(col("collected_at"))
    )
    new_versions = result.merge.versions.where("is_new").selectExpr(
        "law_version_id", *LAW_KEY, "page_hash", "first.load_order.run as arrival_date"
    )
    return new_versions.join(with_previous_max, "law_version_id").selectExpr(
        *LAW_KEY,
        "page_hash",
        OBJECT_KEY_COLUMN,
        "arrival_date",
        "version_number",
        "coalesce(latest_before > collected_at, false) as is_out_of_order",
    )


def raw_text_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Validate every page in the raw store, including processed ones, and quarantine the invalid pages."""
    rejected = validate_pages(read_pages(spark, path)).where("rejection is not null")
    warehouse = Warehouse.trial(spark)
    with warehouse.transaction() as transaction:
        transaction.replace(
            "quarantine", rejected.withColumnRenamed("rejection", "reason")
        )
    return warehouse.tables["quarantine"].select(OBJECT_KEY_COLUMN, "reason")


def statuses_merge(spark: SparkSession, path: str) -> DataFrame:
    """Insert new statuses from the pending pages into `law_statuses`, with English translations where known."""
    result, after = _run_trial_load(spark, path, only=["law_statuses"])
    batch_statuses = result.merge.statuses.select(
        "status_id", _stored_id("status_id", "stored_status_id"), "n_pages"
    )
    return batch_statuses.join(after["law_statuses"], "status_id").select(
        "status_ar", "status_en", "stored_status_id", "n_pages"
    )


def laws_merge(spark: SparkSession, path: str) -> DataFrame:
    """Insert new laws from the pending pages. A law's dates come from its first page and are never updated."""
    result, after = _run_trial_load(spark, path, only=["laws"])
    batch_laws = result.merge.laws.select(
        "law_id", _stored_id("law_id", "stored_law_id"), "n_pages"
    )
    date_columns = (
        "issue_date_hijri",
        "publication_date",
        "publication_date_hijri",
        "collected_at",
    )
    return batch_laws.join(after["laws"], "law_id").select(
        *LAW_KEY, "source_id", "stored_law_id", *date_columns, "n_pages"
    )


def law_versions_merge(spark: SparkSession, path: str) -> DataFrame:
    """Insert a numbered version for each new page text, and reuse the existing version for a duplicate text."""
    result, after = _run_trial_load(spark, path, only=["law_versions"])
    batch_versions = result.merge.versions.select(
        "law_version_id",
        *LAW_KEY,
        _stored_id("law_version_id", "stored_version_id"),
        "status_ar",
    )
    return batch_versions.join(after["law_versions"], "law_version_id").select(
        *LAW_KEY,
        "page_hash",
        "stored_version_id",
        "version_number",
        "is_changed",
        "effective_date",
        "status_ar",
        OBJECT_KEY_COLUMN,
        "collected_at",
    )


def extraction_status_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Upsert the effective date extraction diagnostics of each loaded version, using its latest page."""
    result, _ = _run_trial_load(spark, path, only=["extraction_statuses"])
    return result.merge.diagnoses.select(
        *LAW_KEY,
        "page_hash",
        _stored_id("extraction_id", "stored_extraction_id"),
        expr(
            "case when is_new then 'inserted' when is_update then 'updated' else 'unchanged' end as action"
        ),
        *DIAGNOSIS_COLUMNS,
    )


def chapters_merge(spark: SparkSession, path: str) -> DataFrame:
    """Insert the chapters from the pending pages that do not yet exist for their law."""
    result, after = _run_trial_load(spark, path, only=["chapters"])
    english_titles = after["chapters"].selectExpr(
        "chapter_id", "title_en as chapter_title_en"
    )
    return result.merge.chapters.join(english_titles, "chapter_id").select(
        *LAW_KEY,
        "chapter_title",
        "chapter_title_en",
        _stored_id("chapter_id", "stored_chapter_id"),
        "n_pages",
    )


def article_revisions_merge(spark: SparkSession, path: str) -> DataFrame:
    """Insert one revision per distinct article text, reusing a revision that differs only in whitespace."""
    result, after = _run_trial_load(spark, path, only=["articles"])
    revisions = result.merge.revisions.join(
        result.merge.laws.select("law_id", *LAW_KEY), "law_id"
    )
    return revisions.join(
        after["articles"].select("article_id", "content_ar"), "article_id"
    ).select(
        *LAW_KEY,
        *ARTICLE_KEY,
        _content_hash(),
        _stored_id("article_id", "stored_article_id"),
        "content_ar",
    )


def article_versions_merge(spark: SparkSession, path: str) -> DataFrame:
    """Link revisions to versions, and flag each article whose text differs from its previous occurrence."""
    result, after = _run_trial_load(spark, path, only=["article_versions"])
    # Join the flags while the link rows are still narrow; add titles and hashes afterwards.
    flags = after["article_versions"].select("article_version_id", "is_changed")
    return (
        result.merge.described(result.merge.links.join(flags, "article_version_id"))
        .join(
            result.merge.versions.select("law_version_id", *LAW_KEY, "page_hash"),
            "law_version_id",
        )
        .select(
            *LAW_KEY,
            "page_hash",
            *ARTICLE_KEY,
            _content_hash(),
            "version_number",
            _stored_id("article_version_id", "stored_link_id"),
            "is_changed",
        )
    )


def overwritten_values(spark: SparkSession, path: str) -> DataFrame:
    """Return the old and new value of each status and diagnostic a load overwrites, with status IDs resolved to names."""
    _, after = _run_trial_load(spark, path, only=["extraction_statuses"])
    update_log = build_update_log(after)
    status_names = after["law_statuses"].selectExpr(
        "'status_id'", "string(status_id)", "status_ar"
    )
    for value_column in ("old_value", "new_value"):
        joined = update_log.join(
            status_names.toDF("column_name", value_column, "status_ar"),
            ["column_name", value_column],
            "left",
        )
        update_log = joined.withColumn(
            value_column, coalesce("status_ar", value_column)
        ).select(update_log.columns)
    return update_log


def refresh_from_changes(
    spark: SparkSession, path: str, collection_date: date | None = None
) -> DataFrame:
    """Load into a bucketed, refreshed warehouse and count the rows written by an incremental refresh of the outbox keys.

    rows_missed counts the rows that a subsequent full refresh still writes, and must be zero.
    """
    warehouse = Warehouse.trial(spark, path, HISTORY_SCHEMAS)
    compact_tables(warehouse, LAW_BUCKETED_TABLES)
    refresh_star_schema(warehouse)
    load_pages(warehouse, open_tables(spark, path)["bronze_objects"], collection_date)
    written = refresh_star_schema(
        warehouse, keys=read_outbox_keys(warehouse, "changed_history")
    )
    missed = refresh_star_schema(warehouse)
    rows = [
        {
            "table_name": name,
            "rows_inserted": counts.inserted,
            "rows_updated": counts.updated,
            "rows_missed": missed[name].rows,
        }
        for name, counts in written.items()
    ]
    return create_local_df(
        spark,
        rows,
        "table_name string, rows_inserted bigint, rows_updated bigint, rows_missed bigint",
    )


def _run_trial_load(
    spark: SparkSession, path: str, **options
) -> tuple[LoadResult, Tables]:
    warehouse = Warehouse.trial(spark, path, HISTORY_SCHEMAS)
    result = load_pages(
        warehouse, open_tables(spark, path)["bronze_objects"], **options
    )
    return result, warehouse.tables


def _content_hash() -> Column:
    return unpack_fingerprint(col("content_hash")).alias("content_hash")


def _stored_id(id_column: str, alias: str) -> Column:
    return expr(f"if(is_new, null, {id_column}) as {alias}")
