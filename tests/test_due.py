"""Test that catch-up runs reprocess only failed days and days with late-arriving fetches."""

from datetime import date

import pytest
from pyspark.sql.functions import col, expr

from lawledger.functions.dates import is_on_riyadh_date
from lawledger.plans import daily
from lawledger.plans.collect import collect_pages
from lawledger.plans.due import (
    count_fetches_per_day,
    due_days,
    mark_day_finished,
    find_unfinished_days,
)
from lawledger.plans.load import register_source
from lawledger.sources.tables import Tables, open_tables
from lawledger.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, collect_rows

DAY = date(2026, 10, 11)


@pytest.fixture
def crawl(spark, awkward) -> Tables:
    return open_tables(spark, awkward)


@pytest.fixture
def warehouse(spark, crawl) -> Warehouse:
    """Return a warehouse with every day except DAY marked as finished."""
    trial_warehouse = Warehouse.trial(spark)
    register_source(trial_warehouse, "Central Legal Portal")
    for day, n_fetches in collect_rows(
        count_fetches_per_day(crawl).where(col("collection_date") != DAY)
    ):
        mark_day_finished(trial_warehouse, day, n_fetches)
    return trial_warehouse


def test_day_with_late_fetches_stays_due_until_reprocessed(
    spark, awkward, crawl, warehouse, monkeypatch
):
    def simulate_crash(*_):
        raise ConnectionError("made-up crash")

    def run_due_days(crawl_tables: Tables) -> list[date]:
        return [
            report.collection_date
            for report in daily.run_days(warehouse, crawl_tables, only_due=True)
        ]

    is_late = is_on_riyadh_date("fetched_at", DAY) & expr("fetch_id % 2 = 0")
    on_time_crawl = crawl.with_views(law_pages=crawl["law_pages"].where(~is_late))
    assert run_due_days(on_time_crawl) == [DAY]
    assert run_due_days(on_time_crawl) == []
    incomplete_rows = set(collect_rows(warehouse.tables["bronze_objects"]))

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(daily, "load_pages", simulate_crash)
        run_due_days(crawl)
    n_late = crawl["law_pages"].where(is_late).select("fetch_id").distinct().count()
    assert_rows_equal(
        due_days(spark, warehouse.root.uri, awkward).drop("n_fetches"),
        [(DAY, n_late, "late_fetches")],
    )

    assert run_due_days(crawl) == [DAY]
    assert find_unfinished_days(warehouse.tables, crawl).isEmpty()
    collect_pages(baseline := Warehouse.trial(spark), crawl, DAY)
    assert_rows_equal(
        warehouse.tables["bronze_objects"], baseline.tables["bronze_objects"]
    )
    assert incomplete_rows != set(collect_rows(baseline.tables["bronze_objects"]))


def test_duplicate_and_purged_fetches_do_not_trigger_reprocessing(crawl, warehouse):
    assert_rows_equal(
        find_unfinished_days(warehouse.tables, crawl).select(
            "collection_date", "reason"
        ),
        [(DAY, "not_finished")],
    )
    mark_day_finished(warehouse, *count_fetches_per_day(crawl, [DAY]).first())
    fetches_df = crawl["law_pages"]
    for modified_df in (
        fetches_df.union(fetches_df),
        fetches_df.where("fetch_id % 2 = 0"),
    ):
        assert find_unfinished_days(
            warehouse.tables, crawl.with_views(law_pages=modified_df)
        ).isEmpty()
