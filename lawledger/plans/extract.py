"""Extract job: copy the full history of selected laws to a separate warehouse, at a cost proportional to their rows."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from lawledger.functions.keys import OBJECT_KEY_COLUMN
from lawledger.operators.concurrency import run_concurrently
from lawledger.operators.merge import IdSet, prefilter_by_keys
from lawledger.sources.schemas import HISTORY_SCHEMAS
from lawledger.sources.tables import Tables, open_tables
from lawledger.sources.warehouse import Merged, Warehouse


def filter_history_by_laws(history: Tables, laws: DataFrame) -> Tables:
    """Filter the history tables to the law_id values in `laws`. Unknown ids are ignored.

    Versions, diagnoses, chapters, revisions and links keep referential integrity, so an invalid link is kept only if
    both rows it references are. Id filters on these five tables limit reads to the selected laws' data pages. Sources
    and statuses are not filtered, and processed keys are limited to those that produced the selected versions.
    """
    selected_laws = IdSet(laws, "law_id").select(history["laws"], "law_id")
    pruned_history = history.of_laws(selected_laws)
    law_ids = IdSet(selected_laws, "law_id")
    versions, chapters = (
        law_ids.select(pruned_history[name], "law_id")
        for name in ("law_versions", "chapters")
    )
    version_ids = IdSet(versions, "law_version_id")
    articles = IdSet(chapters, "chapter_id").select(
        pruned_history["articles"], "chapter_id"
    )
    links = version_ids.select(pruned_history["article_versions"], "law_version_id")
    return history.with_views(
        laws=selected_laws,
        law_versions=versions,
        extraction_statuses=version_ids.select(
            pruned_history["extraction_statuses"], "law_version_id"
        ),
        chapters=chapters,
        articles=articles,
        article_versions=IdSet(articles, "article_id").select(links, "article_id"),
        processed_objects=prefilter_by_keys(
            history["processed_objects"], versions, [OBJECT_KEY_COLUMN]
        ).join(versions, OBJECT_KEY_COLUMN, "left_semi"),
    )


def extract_laws(
    history: Tables, laws: DataFrame, target: Warehouse
) -> dict[str, Merged]:
    """Write the history of the given laws to a warehouse that has no history yet, in one commit, preserving ids."""
    if existing_tables := list(filter(target.tables.parts.get, HISTORY_SCHEMAS)):
        raise ValueError(f"{target.root.uri} already has {', '.join(existing_tables)}")
    filtered_history = filter_history_by_laws(history, laws)
    with target.transaction() as transaction:
        writes = {
            name: partial(transaction.append, name, filtered_history[name])
            for name in HISTORY_SCHEMAS
        }
        return {
            name: Merged(**metrics)
            for name, metrics in run_concurrently(target.spark, writes).items()
        }


def find_laws_by_name(history: Tables, names: Collection[str]) -> DataFrame:
    """Return the ids of laws whose law_id or full title is in `names`. Raise LookupError if a name has no match."""
    identifiers = array(col("law_id").cast("string"), "title_ar", "title_en")
    matched_laws = (
        history["laws"]
        .select("law_id", explode(identifiers).alias("name"))
        .where(col("name").isin(*names))
    )
    if unknown_names := set(names) - {
        name for (name,) in matched_laws.select("name").distinct().collect()
    }:
        raise LookupError(f"No law is known as {', '.join(sorted(unknown_names))}")
    return matched_laws.select("law_id")


def amended_laws_extract(
    spark: SparkSession, path: str, since: date = date(2025, 12, 31)
) -> DataFrame:
    """Extract laws with an article change collected after `since` to a trial warehouse, and return its row counts."""
    history = open_tables(spark, path)
    target = Warehouse.trial(spark)
    recent_versions = history["law_versions"].where(col("collected_at") > since)
    amended_versions = recent_versions.join(
        history["article_versions"].where("is_changed"), "law_version_id", "left_semi"
    )
    extract_laws(history, amended_versions, target)
    return target.tables.row_counts(HISTORY_SCHEMAS)
