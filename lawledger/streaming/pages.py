"""Streaming queries over the raw pages in `bronze_objects`. Late-arriving pages are never dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, row_number, struct
from pyspark.sql.streaming import StreamingQuery

from lawledger.crawl.portal import DEFAULT_PORTAL
from lawledger.functions.keys import (
    OBJECT_KEY_COLUMN,
    key_date,
    key_document_id,
    object_key,
)
from lawledger.functions.text import fingerprint
from lawledger.history.merge import LAW_KEY
from lawledger.operators.frames import expand_struct, sum_by_key
from lawledger.operators.merge import prefilter_by_keys, prefilter_with_pushdown
from lawledger.parsing.metadata import parse_metadata
from lawledger.parsing.pages import raw_pages
from lawledger.plans.load import load_pages
from lawledger.sources.scratch import materialize
from lawledger.sources.tables import Tables
from lawledger.sources.warehouse import Transaction, Warehouse
from lawledger.streaming.runner import (
    Feed,
    follow_changes,
    run_trial,
    start_stream,
    start_table_updates,
)


def start_load(
    warehouse: Warehouse, feed: Feed, source_name: str = DEFAULT_PORTAL.name
) -> StreamingQuery:
    """Load each micro-batch of pages into the history. Processed keys are tracked, so replays are idempotent."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_pages(warehouse, batch_df, source_name=source_name)

    def load_changed_objects(
        changed_keys_df: DataFrame | None, source_tables: Tables
    ) -> None:
        load_pages(
            warehouse,
            _read_current_objects(changed_keys_df, source_tables),
            source_name=source_name,
        )

    if feed.follows(warehouse.spark, "bronze_objects"):
        return follow_changes(
            warehouse, "load", feed, "changed_objects", load_changed_objects
        )
    return start_stream(
        warehouse,
        "load",
        feed.read(warehouse.spark, "bronze_objects"),
        feed,
        load_batch,
    )


def compute_growth_by_law(
    objects_df: DataFrame,
    before: Tables,
    after: Tables,
    source_name: str = DEFAULT_PORTAL.name,
) -> DataFrame:
    """Summarize what was loaded between two history snapshots for each law with a page in `objects_df`.

    If the source is unknown, each load inserts its own copy of a law, and all copies are aggregated into one row.
    """

    def get_new_rows(table_name: str) -> DataFrame:
        return after[table_name].join(
            before[table_name], after[table_name].columns[0], "left_anti"
        )

    pages_df = expand_struct(raw_pages(objects_df), parse_metadata("raw_text")).select(
        OBJECT_KEY_COLUMN, *LAW_KEY
    )
    page_counts_df = (
        pages_df.join(get_new_rows("processed_objects"), OBJECT_KEY_COLUMN)
        .groupBy(LAW_KEY)
        .agg(count("*").alias("n_pages"))
    )
    source_id = (
        after["law_sources"]
        .where(col("name_en") == source_name)
        .agg(F.min("source_id"))
        .scalar()
    )
    source_laws_df = after["laws"].where(col("source_id").eqNullSafe(source_id))
    matched_laws_df = (
        source_laws_df.where("source_id is not null")
        .groupBy(LAW_KEY)
        .agg(F.min("law_id").alias("law_id"))
    )
    new_copies_df = (
        source_laws_df.where("source_id is null")
        .join(before["laws"], "law_id", "left_anti")
        .select(*LAW_KEY, "law_id")
    )
    growth_df = sum_by_key(
        ["law_id"],
        get_new_rows("law_versions").selectExpr("law_id", "1L as new_versions"),
        get_new_rows("chapters").selectExpr("law_id", "1L as new_chapters"),
        get_new_rows("articles")
        .join(after["chapters"], "chapter_id")
        .selectExpr("law_id", "1L as new_revisions"),
    )
    last_versions_df = (
        after["law_versions"]
        .groupBy("law_id")
        .agg(F.max("version_number").alias("last_version"))
    )
    per_copy_df = (
        matched_laws_df.union(new_copies_df)
        .join(growth_df, "law_id", "left")
        .join(last_versions_df, "law_id")
    )
    sum_exprs = (F.sum(name).alias(name) for name in growth_df.columns[1:])
    return page_counts_df.join(
        per_copy_df.groupBy(LAW_KEY).agg(
            *sum_exprs, F.max("last_version").alias("last_version")
        ),
        LAW_KEY,
    ).fillna(0)


def start_page_changes(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain `live_page_changes`: the dates on which a document's text changed or reverted to an earlier version.

    Every page's fingerprint is stored in `live_page_hashes`, and the documents affected by a batch are recomputed
    from that table. A late-arriving page is therefore ordered by its date, and the adjacent rows are corrected.
    """
    collection_date = key_date(OBJECT_KEY_COLUMN)
    document_id = key_document_id(OBJECT_KEY_COLUMN)

    def hash_pages(objects_df: DataFrame) -> DataFrame:
        return objects_df.where(
            (col(OBJECT_KEY_COLUMN) == object_key(collection_date, document_id))
            & (document_id != "")
        ).select(
            document_id.alias("document_id"),
            collection_date.alias("collection_date"),
            fingerprint(col("raw_text")).alias("page_hash"),
        )

    def apply_new_hashes(new_hashes_df: DataFrame, transaction: Transaction) -> None:
        document_ids_df = new_hashes_df.select("document_id")
        transaction.put(
            "live_page_hashes",
            new_hashes_df.dropDuplicates(["document_id", "collection_date"]),
        )
        stored_hashes_df = _filter_by_documents(
            transaction.read("live_page_hashes"), document_ids_df
        )
        existing_changes_df = _filter_by_documents(
            transaction.read("live_page_changes"), document_ids_df
        )
        transaction.exchange(
            "live_page_changes",
            materialize(page_changes(stored_hashes_df)),
            existing_changes_df,
        )

    def apply_changed_objects(
        changed_keys_df: DataFrame | None, source_tables: Tables
    ) -> None:
        new_hashes_df = materialize(
            hash_pages(_read_current_objects(changed_keys_df, source_tables))
        )
        with warehouse.transaction() as transaction:
            apply_new_hashes(new_hashes_df, transaction)

    if feed.follows(warehouse.spark, "bronze_objects"):
        return follow_changes(
            warehouse, "page_changes", feed, "changed_objects", apply_changed_objects
        )
    hashes_df = hash_pages(feed.read(warehouse.spark, "bronze_objects"))
    return start_table_updates(
        warehouse, "page_changes", hashes_df, feed, apply_new_hashes
    )


def page_changes(hashes_df: DataFrame) -> DataFrame:
    """Return pages that differ from their document's previous page. Assumes at most one page per document per day."""
    date_window = Window.orderBy("collection_date")
    previous = lag(struct("collection_date", "page_hash")).over(
        date_window.partitionBy("document_id")
    )
    occurrence = row_number().over(date_window.partitionBy("document_id", "page_hash"))
    with_previous_df = hashes_df.withColumn("previous", previous).withColumn(
        "occurrence", occurrence
    )
    return with_previous_df.where("previous.page_hash != page_hash").selectExpr(
        "document_id",
        "collection_date",
        "previous.collection_date as previous_date",
        "page_hash",
        "if(occurrence > 1, 'reverted', 'changed') as change_kind",
    )


def stream_page_changes(spark: SparkSession, path: str) -> DataFrame:
    """Stream the raw pages at `path` and return the document changes and reversions."""
    return run_trial(spark, path, start_page_changes, "live_page_changes")


def _filter_by_documents(df: DataFrame, document_ids_df: DataFrame) -> DataFrame:
    candidates_df = prefilter_by_keys(
        prefilter_with_pushdown(df, document_ids_df, "document_id"),
        document_ids_df,
        ["document_id"],
    )
    return candidates_df.join(document_ids_df, "document_id", "left_semi")


def _read_current_objects(
    keys_df: DataFrame | None, source_tables: Tables
) -> DataFrame:
    """Read a superset of the objects in `keys_df`, scanning only their date partitions. Read all objects if it is None."""
    if keys_df is None:
        return source_tables["bronze_objects"]
    dates = [
        day
        for (day,) in keys_df.select(key_date(OBJECT_KEY_COLUMN)).distinct().collect()
    ]
    return prefilter_by_keys(
        source_tables.of_dates("bronze_objects", None if None in dates else dates),
        keys_df,
        [OBJECT_KEY_COLUMN],
    )
