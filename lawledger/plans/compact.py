"""Compaction job: merge a table's updates and small parts into one part, and bucket the history tables by law."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lawledger.functions.text import fingerprint, pack_fingerprint, unpack_fingerprint
from lawledger.history.ids import find_last_ids, record_last_ids
from lawledger.operators.concurrency import run_concurrently
from lawledger.operators.frames import union_all
from lawledger.sources.parts import BUCKET
from lawledger.sources.schemas import LAW_BUCKETED_TABLES, HISTORY_SCHEMAS, SCHEMAS
from lawledger.sources.tables import Tables
from lawledger.sources.warehouse import Transaction, Warehouse


def compact_tables(warehouse: Warehouse, table_names: Collection[str]) -> None:
    """Rewrite the given tables in one commit without changing their rows.

    Until a history table is compacted, every load scans any parts that were not written by a load, such as adopted
    parts. After compaction, a load reads only its own laws and no stored article text. Sorted tables are
    range-partitioned without overlap, so a key lookup reads a single file.
    """
    with warehouse.transaction() as transaction:
        _rewrite_tables(warehouse.tables, transaction, table_names)


def import_bucketed_history(warehouse: Warehouse, path: str) -> None:
    """Initialize a warehouse from the history at `path` in one commit, using the warehouse's own bucket count.

    The source may have a different bucket count, so this is the way to add buckets to an archive that has grown.
    The source is not modified, and its small tables, which are not bucketed by law, are read in place.
    """
    if existing_tables := list(filter(warehouse.tables.parts.get, HISTORY_SCHEMAS)):
        raise ValueError(
            f"{warehouse.root.uri} already has {', '.join(existing_tables)}"
        )
    source = Warehouse.trial(warehouse.spark, path, HISTORY_SCHEMAS).tables
    with warehouse.transaction() as transaction:
        transaction.parts.update(source.parts)
        _rewrite_tables(source, transaction, LAW_BUCKETED_TABLES)


def count_rows_per_bucket(history: Tables) -> DataFrame:
    """Return the row_count per table_name and law_bucket, which is what a load of one law in that bucket must read."""
    buckets = union_all(
        history.filed(name).select(lit(name).alias("table_name"), BUCKET)
        for name in LAW_BUCKETED_TABLES
    )
    return buckets.groupBy("table_name", BUCKET).agg(count("*").alias("row_count"))


def history_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Bucket the history at `path` by law in a trial warehouse, and count each table's rows per bucket."""
    warehouse = Warehouse.trial(spark, path, LAW_BUCKETED_TABLES)
    compact_tables(warehouse, LAW_BUCKETED_TABLES)
    return count_rows_per_bucket(warehouse.tables)


def _rewrite_tables(
    source: Tables, transaction: Transaction, table_names: Collection[str]
) -> None:
    run_concurrently(
        source.spark,
        {
            name: partial(
                transaction.replace, name, _prepare_for_bucketing(source, name)
            )
            for name in table_names
        },
    )
    if HISTORY_SCHEMAS.keys() & table_names:
        record_last_ids(transaction, find_last_ids(source))


def _prepare_for_bucketing(tables: Tables, table_name: str) -> DataFrame:
    """Add the columns or partitioning needed to rewrite a table. Links use their revision's law, not their version's."""
    df = tables[table_name]
    if sort_columns := SCHEMAS[table_name].sorted_by:
        return df.repartitionByRange(*sort_columns)
    if table_name not in LAW_BUCKETED_TABLES:
        return df.hint("rebalance")
    versions = tables["law_versions"]
    chapters = tables["chapters"].select("chapter_id", "law_id")
    if table_name == "extraction_statuses":
        return df.join(
            versions.select("law_version_id", "law_id"), "law_version_id", "left"
        )
    if table_name == "articles":
        return df.join(chapters, "chapter_id", "left").withColumn(
            "content_hash", fingerprint(col("content_ar"))
        )
    if table_name == "article_versions":
        article_law_ids = (
            tables["articles"]
            .join(chapters, "chapter_id")
            .select("article_id", "law_id")
        )
        return (
            df.withColumn("content_hash", pack_fingerprint(col("content_hash")))
            .join(
                versions.select("law_version_id", "version_number"),
                "law_version_id",
                "left",
            )
            .join(article_law_ids, "article_id", "left")
            .withColumn("content_hash", unpack_fingerprint(col("content_hash")))
        )
    return df
