"""Daily pipeline: run collect, load and refresh for each collection date, in Riyadh time."""

from collections.abc import Collection
from dataclasses import asdict, dataclass, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lawledger.crawl.portal import DEFAULT_PORTAL, Portal
from lawledger.operators.frames import create_local_df
from lawledger.plans.collect import collect_pages
from lawledger.plans.due import (
    count_fetches_per_day,
    mark_day_finished,
    find_unfinished_days,
)
from lawledger.plans.load import load_pages
from lawledger.plans.refresh import export_register_after_loads, refresh_after_loads
from lawledger.sources.lock import exclusive_run
from lawledger.sources.schemas import HISTORY_SCHEMAS
from lawledger.sources.scratch import scratch_scope
from lawledger.sources.tables import Tables, open_tables
from lawledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyRunReport:
    """Collection and load counts for one day's run, and the resulting star schema row counts."""

    collection_date: date
    n_urls: int
    n_failed: int
    n_objects: int
    n_rejected: int
    new_laws: int
    new_versions: int
    new_changes: int
    n_regulations: int
    n_facts: int


def run_days(
    warehouse: Warehouse,
    crawl: Tables,
    days: Collection[date] | None = None,
    portal: Portal = DEFAULT_PORTAL,
    only_due: bool = False,
) -> list[DailyRunReport]:
    """Process the given days (by default all days in the crawl) in ascending order while holding the warehouse lock.

    Each stage reads what the previous one committed, and any failure aborts the run. Every stage is idempotent, so
    rerunning an interrupted day completes it and rerunning a finished day is a no-op. The register is exported last.
    With `only_due`, finished days that have no late-arriving fetches are skipped.
    """
    with exclusive_run(warehouse.root):
        warehouse.catch_up()
        candidate_days = (
            find_unfinished_days(warehouse.tables, crawl, days)
            if only_due
            else count_fetches_per_day(crawl, days)
        )
        fetch_counts = dict(
            candidate_days.select("collection_date", "n_fetches").collect()
        )
        reports = []
        for day in sorted(fetch_counts if days is None or only_due else days):
            reports.append(_run_day(warehouse, crawl, day, portal))
            mark_day_finished(warehouse, day, fetch_counts.get(day, 0))
        with scratch_scope(warehouse.spark):
            export_register_after_loads(warehouse)
    return reports


def daily_run(spark: SparkSession, path: str) -> DataFrame:
    """Process every day of the crawl at `path` in a trial warehouse initialized from the history at that path."""
    reports = run_days(
        Warehouse.trial(spark, path, HISTORY_SCHEMAS), open_tables(spark, path)
    )
    ddl = ", ".join(
        f"{field.name} {'date' if field.type is date else 'bigint'}"
        for field in fields(DailyRunReport)
    )
    return create_local_df(spark, [asdict(report) for report in reports], ddl)


def _run_day(
    warehouse: Warehouse, crawl: Tables, day: date, portal: Portal
) -> DailyRunReport:
    with scratch_scope(warehouse.spark):
        collection_result = collect_pages(warehouse, crawl, day, portal)
        load_result = load_pages(
            warehouse,
            warehouse.tables.of_dates("bronze_objects", [day]),
            day,
            portal.name,
        )
        refresh_after_loads(warehouse)
    row_counts = dict(
        warehouse.tables.row_counts(
            ["dim_regulations", "fact_article_changes"]
        ).collect()
    )
    return DailyRunReport(
        collection_date=day,
        n_urls=collection_result.n_urls,
        n_failed=collection_result.n_failed,
        n_objects=collection_result.n_objects,
        n_rejected=load_result.n_rejected,
        new_laws=load_result.written["laws"].inserted,
        new_versions=load_result.written["law_versions"].inserted,
        new_changes=load_result.written["article_versions"].flagged,
        n_regulations=row_counts["dim_regulations"],
        n_facts=row_counts["fact_article_changes"],
    )
