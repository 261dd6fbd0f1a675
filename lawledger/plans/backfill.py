"""Backfill job: correct stored effective dates after a rule change, without a full rebuild.

A load never updates the date of an existing version, and a refresh never updates the date of an existing fact. This
job does both from the raw pages that are still available. It writes only changed rows and preserves all ids.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from lawledger.functions.keys import OBJECT_KEY_COLUMN
from lawledger.functions.text import fingerprint
from lawledger.history.ids import find_last_ids
from lawledger.history.merge import match_diagnoses
from lawledger.history.versions import current_versions
from lawledger.history.writers import WRITERS, put_diagnoses
from lawledger.operators.concurrency import run_concurrently
from lawledger.operators.frames import compute_once, skew_join
from lawledger.operators.merge import find_changed_rows, prefilter_by_keys
from lawledger.parsing.effective import DIAGNOSIS_COLUMNS
from lawledger.parsing.pages import (
    filter_loadable_pages,
    raw_pages,
    with_effective_date,
)
from lawledger.plans.refresh import refresh_star_schema
from lawledger.reporting import star
from lawledger.sources.outbox import announce
from lawledger.sources.schemas import STAR_SCHEMAS
from lawledger.sources.scratch import materialize
from lawledger.sources.tables import Tables, open_tables
from lawledger.sources.warehouse import Merged, Warehouse


@dataclass(frozen=True)
class BackfillResult:
    """Result of a backfill: the versions with a source page, table snapshots before and after, and write counts."""

    checked: DataFrame
    before: Tables
    after: Tables
    written: dict[str, Merged]

    def outcomes(self) -> DataFrame:
        """Return one row per version: source page, old and new date, and changes to its diagnosis and the star schema."""
        before = self.before
        after = self.after
        fact_key = STAR_SCHEMAS["fact_article_changes"].key
        action_expr = "case when is_new then 'inserted' when is_update then 'updated' else 'unchanged' end as action"
        redated_counts = (
            after["fact_article_changes"]
            .join(
                before["fact_article_changes"].selectExpr(
                    *fact_key, "date_key as old_key"
                ),
                fact_key,
            )
            .where("not date_key <=> old_key")
            .groupBy("law_version_id")
            .agg(count("*").alias("n_redated"))
        )
        changed_regulations = find_changed_rows(
            after["dim_regulations"], before["dim_regulations"], ["regulation_id"]
        )
        current = current_versions(after["law_versions"])
        updated_versions = current.join(
            changed_regulations, expr("law_id = regulation_id"), "left_semi"
        )
        return (
            before["law_versions"]
            .selectExpr("law_version_id", "effective_date as old_date")
            .join(
                after["law_versions"].selectExpr(
                    "law_version_id", "effective_date as new_date"
                ),
                "law_version_id",
            )
            .join(
                self.checked.selectExpr("law_version_id", "source_key", action_expr),
                "law_version_id",
                "left",
            )
            .join(redated_counts, "law_version_id", "left")
            .join(updated_versions, "law_version_id", "left")
            .selectExpr(
                "law_version_id",
                "source_key",
                "old_date",
                "new_date",
                "action as diagnosis_action",
                "coalesce(n_redated, 0) as n_redated",
                "law_id is not null as regulation_updated",
            )
        )


def backfill_effective_dates(
    warehouse: Warehouse, objects: DataFrame
) -> BackfillResult:
    """Recompute each version's effective date and diagnosis from its page in `objects` using the current rules.

    The source is the first loadable page with the version's fingerprint, processed or not; versions without one are
    left unchanged. The history, regulations, calendar and facts are updated in one commit. The job is idempotent.
    """
    spark, before = warehouse.spark, warehouse.tables
    versions = before["law_versions"].withColumnRenamed("effective_date", "old_date")
    reparsed_versions = skew_join(
        versions, _parse_first_page_per_hash(objects, versions), "page_hash"
    )
    last_id = find_last_ids(before)["extraction_id"]
    checked_versions = materialize(
        match_diagnoses(reparsed_versions, before["extraction_statuses"], last_id)
    )
    corrected_versions = checked_versions.where("not effective_date <=> old_date")

    with warehouse.transaction() as transaction:
        history_writes = {
            "law_versions": partial(
                transaction.put, "law_versions", corrected_versions
            ),
            "extraction_statuses": partial(
                put_diagnoses, checked_versions, transaction
            ),
        }
        write_results = run_concurrently(spark, history_writes)
        if write_results["law_versions"].rows:
            transaction.append(
                "changed_history",
                corrected_versions.withColumn("article_id", lit(None)),
            )
            star_writes = {
                name: partial(merge, name, build_rows(transaction.tables))
                for name, merge, build_rows in (
                    ("dim_regulations", transaction.upsert, star.regulation_rows),
                    ("dim_date", transaction.insert_missing, star.calendar_rows),
                    ("fact_article_changes", transaction.upsert, star.fact_rows),
                )
            }
            write_results |= run_concurrently(spark, star_writes)
    announce(warehouse, "changed_history")
    return BackfillResult(checked_versions, before, warehouse.tables, write_results)


def effective_date_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Backfill the history at `path` and its star schema in a trial warehouse, and return the outcome per version."""
    warehouse = Warehouse.trial(spark, path, WRITERS)
    refresh_star_schema(warehouse)
    return backfill_effective_dates(
        warehouse, open_tables(spark, path)["bronze_objects"]
    ).outcomes()


def _parse_first_page_per_hash(objects: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the source_key, effective date and diagnosis of the first loadable page for each page_hash."""
    hashed_pages = compute_once(
        raw_pages(objects.select(OBJECT_KEY_COLUMN, "raw_text")),
        page_hash=fingerprint(col("raw_text")),
    )
    pages = with_effective_date(
        filter_loadable_pages(prefilter_by_keys(hashed_pages, versions, ["page_hash"]))
    )
    first_page = F.min(
        struct(
            col(OBJECT_KEY_COLUMN).alias("source_key"),
            "effective_date",
            *DIAGNOSIS_COLUMNS
        )
    )
    return (
        pages.groupBy("page_hash")
        .agg(first_page.alias("first"))
        .select("page_hash", "first.*")
    )
