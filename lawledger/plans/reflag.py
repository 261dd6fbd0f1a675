"""Reflag job: correct links with an incorrect content hash or change flag, and update the change facts to match.

A load computes a link's flag once, from the data stored at that time. The flag can become stale when an older version
gains links later (e.g. when an interrupted load is resumed) or rows are edited manually, and a refresh never deletes facts.
This job recomputes all links, but writes only the rows that change and preserves all IDs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lawledger.functions.text import fingerprint
from lawledger.history.links import get_article_keys, flag_changes
from lawledger.history.touched import ChangeScope
from lawledger.history.writers import WRITERS
from lawledger.plans.refresh import refresh_star_schema
from lawledger.reporting.star import touched_facts
from lawledger.sources.outbox import announce
from lawledger.sources.scratch import materialize
from lawledger.sources.tables import Tables
from lawledger.sources.warehouse import Merged, Warehouse

LINKS = "article_versions"
FACTS = "fact_article_changes"


@dataclass(frozen=True)
class FlagCorrectionResult:
    """Result of a correction: the corrected links, the table snapshots before and after, and the row counts written."""

    corrected: DataFrame
    before: Tables
    after: Tables
    written: dict[str, Merged]

    def outcomes(self) -> DataFrame:
        """Return one row per corrected link with its current hash and flag, which was corrected, and the fact action."""
        join_keys = ["article_id", "law_version_id"]
        return (
            self.corrected.select(
                "article_version_id", "hash_corrected", "flag_corrected"
            )
            .join(self.after[LINKS], "article_version_id")
            .join(
                self.before[FACTS].selectExpr(*join_keys, "true as had_fact"),
                join_keys,
                "left",
            )
            .join(
                self.after[FACTS].selectExpr(*join_keys, "true as has_fact"),
                join_keys,
                "left",
            )
            .selectExpr(
                "article_version_id",
                "content_hash",
                "is_changed",
                "hash_corrected",
                "flag_corrected",
                "case when had_fact <=> has_fact then null when has_fact then 'added' else 'withdrawn' end fact_action",
            )
        )


def correct_change_flags(warehouse: Warehouse) -> FlagCorrectionResult:
    """Recompute each link's content hash from its revision, then its change flag from the corrected hashes.

    Links with a missing revision, chapter or version are left unchanged. Facts for the affected versions are inserted
    or deleted in the same commit, and downstream streams are notified through the outbox. The job is idempotent.
    """
    before = warehouse.tables
    corrected = materialize(_find_incorrect_links(before))
    # A link whose laws mismatch is bucketed by its revision's law but counts toward its version's law, so emit both.
    law_ids_expr = "explode(array(law_id, version_law_id)) as law_id"
    changed_keys = corrected.selectExpr(
        law_ids_expr, "law_version_id", "null as article_id"
    ).distinct()

    with warehouse.transaction() as transaction:
        written = {LINKS: transaction.put(LINKS, corrected)}
        if written[LINKS].rows:
            scope = ChangeScope(transaction.tables, changed_keys)
            existing_facts = scope.among(transaction.read(FACTS), "law_version_id")
            written[FACTS] = transaction.exchange(
                FACTS, materialize(touched_facts(scope, existing_facts)), existing_facts
            )
            transaction.append("changed_history", changed_keys)
    announce(warehouse, "changed_history")
    return FlagCorrectionResult(corrected, before, warehouse.tables, written)


def change_flag_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Correct the hashes, flags and facts of the history at `path` in a trial warehouse, and return the corrected links."""
    warehouse = Warehouse.trial(spark, path, WRITERS)
    refresh_star_schema(warehouse)
    return correct_change_flags(warehouse).outcomes()


def _find_incorrect_links(history: Tables) -> DataFrame:
    """Return the links to overwrite, with their corrected values and the columns needed for bucketing."""
    expected_hash = fingerprint(col("content_ar")).alias("content_hash")
    versions = history["law_versions"].selectExpr(
        "law_version_id", "version_number", "law_id as version_law_id"
    )
    # Materialize because flag_changes scans its input three times.
    links = materialize(
        history[LINKS]
        .withColumnsRenamed({"content_hash": "old_hash", "is_changed": "old_flag"})
        .join(
            get_article_keys(history["articles"], history["chapters"], expected_hash),
            "article_id",
        )
        .join(versions, "law_version_id")
        .selectExpr(
            "* except (old_hash)", "not old_hash <=> content_hash as hash_corrected"
        )
    )
    flagged = flag_changes(links, "is_changed").selectExpr(
        "*", "not old_flag <=> is_changed as flag_corrected"
    )
    return flagged.where("hash_corrected or flag_corrected")
