"""Load job: validate and parse pending raw pages and merge them into the history tables."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from lawledger.crawl.portal import DEFAULT_PORTAL
from lawledger.functions.keys import OBJECT_KEY_COLUMN, is_key_of_date
from lawledger.history.ids import find_last_ids, record_last_ids
from lawledger.history.merge import LAW_KEY, VERSION_KEY, HistoryMerge
from lawledger.history.pending import skip_processed
from lawledger.history.writers import WRITERS, build_outbox_rows, include_parent_tables
from lawledger.operators.concurrency import run_concurrently
from lawledger.operators.frames import union_all
from lawledger.operators.merge import prefilter_by_keys, prefilter_with_pushdown
from lawledger.parsing.pages import parse_pages, raw_pages
from lawledger.sources.outbox import announce
from lawledger.sources.scratch import materialize_with_metrics
from lawledger.sources.tables import Tables
from lawledger.sources.warehouse import Merged, Transaction, Warehouse


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: the merge of its valid pages, its rejected pages, and the row counts written per table."""

    merge: HistoryMerge
    rejected: DataFrame
    n_rejected: int
    written: dict[str, Merged]

    def outcomes(self) -> DataFrame:
        """Return one row per pending key with its rejection reason, or its law, version and load outcome."""
        outcome = expr(
            "case when not is_new or first.raw_object_key != raw_object_key then 'known_version'"
            " when is_new_law and version_number = 1 then 'new_law' else 'new_version' end"
        )
        versions = self.merge.versions.select(
            *VERSION_KEY, "version_number", "first", "is_new", "is_new_law"
        )
        pages = self.merge.pages.selectExpr(
            OBJECT_KEY_COLUMN,
            *VERSION_KEY,
            "size(chapter_titles) as n_chapters",
            "size(articles.article_title) as n_articles"
        )
        loaded = pages.join(versions, VERSION_KEY).select(
            OBJECT_KEY_COLUMN,
            outcome.alias("outcome"),
            *LAW_KEY,
            "version_number",
            "n_chapters",
            "n_articles"
        )
        return union_all(
            [
                loaded,
                self.rejected.select(OBJECT_KEY_COLUMN, col("reason").alias("outcome")),
            ]
        )


def load_pages(
    warehouse: Warehouse,
    objects: DataFrame,
    collection_date: date | None = None,
    source_name: str = DEFAULT_PORTAL.name,
    run_order: Column | None = None,
    only: Collection[str] | None = None,
) -> LoadResult:
    """Load the unprocessed pages in `objects` into the warehouse, optionally for a single collection date.

    Pages are ordered by object key. `run_order`, an expression over `objects`, takes precedence over the key:
    the result matches running one load per value. Rejected pages go to `quarantine` and are retried on the next load.

    The tables are written concurrently, the processed keys last, and everything is committed in one transaction.
    `only` limits the load to the given tables and their parent tables; the keys then stay pending, and a later
    load adds exactly what is missing. The keys of changed rows are published to the outbox for downstream jobs.
    """
    spark, history = warehouse.spark, warehouse.tables
    tables = include_parent_tables(WRITERS if only is None else only)
    merge, parsed, counts = match_pending(
        history, objects, collection_date, source_name, run_order, tables
    )
    rejected = parsed.where("rejection is not null").selectExpr(
        OBJECT_KEY_COLUMN, "rejection as reason", "raw_text"
    )
    # A page is removed from quarantine once its text has been replaced with a valid one.
    quarantined = prefilter_by_keys(
        history["quarantine"], parsed, [OBJECT_KEY_COLUMN], counts["rows"]
    )

    with warehouse.transaction() as transaction:
        writes = {name: partial(WRITERS[name], merge, transaction) for name in tables}
        writes["quarantine"] = partial(
            transaction.exchange,
            "quarantine",
            rejected.dropDuplicates([OBJECT_KEY_COLUMN]),
            quarantined,
            parsed,
        )
        written = run_concurrently(spark, writes)
        written |= _finalize_load(
            merge,
            transaction,
            [name for name in tables if written[name].rows],
            is_whole=only is None,
        )
    announce(warehouse, "changed_history")
    return LoadResult(merge, rejected, counts["rejected"], written)


def match_pending(
    history: Tables,
    objects: DataFrame,
    collection_date: date | None,
    source_name: str,
    run_order: Column | None = None,
    tables: Collection[str] = tuple(WRITERS),
) -> tuple[HistoryMerge, DataFrame, dict]:
    """Run the read-only phase of `load_pages`; return the merge, all parsed pages, and `rows` and `rejected` counts."""
    sources = history["law_sources"].where(col("name_en") == source_name)
    (parsed, counts), (source_id,), last_ids = run_concurrently(
        history.spark,
        {
            "pages": lambda: _parse_pending(
                objects, history, collection_date, run_order, tables
            ),
            "source": sources.agg(F.min("source_id")).first,
            "ids": lambda: find_last_ids(history),
        },
    ).values()
    n_valid = counts["rows"] - counts["rejected"]
    return (
        HistoryMerge(
            parsed.where("rejection is null"), n_valid, history, source_id, last_ids
        ),
        parsed,
        counts,
    )


def register_source(warehouse: Warehouse, name: str) -> None:
    """Insert a source into `law_sources` if missing. Loads only match existing laws for a registered source."""
    sources = warehouse.tables["law_sources"]
    candidate = sources.agg(
        expr("coalesce(max(source_id), 0) + 1 as source_id"),
        count_if(col("name_en") == name).alias("known"),
    )
    with warehouse.transaction() as transaction:
        transaction.append(
            "law_sources", candidate.where("known = 0").withColumn("name_en", lit(name))
        )


def is_source_registered(warehouse: Warehouse, source_name: str) -> bool:
    """Return whether a source is in `law_sources`. With an unregistered source, every load reinserts its laws."""
    return (
        not warehouse.tables["law_sources"]
        .where(col("name_en") == source_name)
        .isEmpty()
    )


def _parse_pending(
    objects: DataFrame,
    history: Tables,
    collection_date: date | None,
    run_order: Column | None,
    tables: Collection[str],
) -> tuple[DataFrame, dict]:
    pages = raw_pages(objects)
    processed = history["processed_objects"]
    if collection_date:
        date_filter = is_key_of_date(OBJECT_KEY_COLUMN, collection_date)
        pages = pages.where(date_filter)
        processed = processed.where(date_filter)
    else:
        processed = prefilter_with_pushdown(processed, objects, OBJECT_KEY_COLUMN)
    sort_key = (
        col(OBJECT_KEY_COLUMN)
        if run_order is None
        else struct(run_order.alias("run"), OBJECT_KEY_COLUMN)
    )
    pending = skip_processed(
        pages.select(OBJECT_KEY_COLUMN, "raw_text", sort_key.alias("load_order")),
        processed,
    )

    parsed = parse_pages(
        pending, version="law_versions" in tables, structure="chapters" in tables
    )
    # The generated IDs are nondeterministic, so materialize them before anything references them.
    pages_with_ids = parsed.withColumn("page_id", monotonically_increasing_id())
    return materialize_with_metrics(pages_with_ids, rejected=count("rejection"))


def _finalize_load(
    merge: HistoryMerge, transaction: Transaction, changed: list[str], is_whole: bool
) -> dict[str, Merged]:
    """Write the ID high-water marks and outbox rows if any table changed, and the processed keys unless the load is partial."""
    writes = {}
    if changed:
        writes["ids"] = partial(record_last_ids, transaction, merge.highest_ids())
        writes["changes"] = partial(
            transaction.append, "changed_history", build_outbox_rows(merge, changed)
        )
    if is_whole:
        writes["keys"] = partial(
            transaction.append,
            "processed_objects",
            merge.pages.select(OBJECT_KEY_COLUMN).distinct(),
        )
    metrics = run_concurrently(transaction.spark, writes)
    return {"processed_objects": Merged(**metrics["keys"])} if is_whole else {}
