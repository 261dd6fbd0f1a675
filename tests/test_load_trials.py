"""Verify that the set-based load matches a reference implementation that loads one page at a time."""

import pytest

from lawledger.catalog import reports
from lawledger.plans import load_trials
from lawledger.plans.daily import daily_run
from lawledger.plans.load import load_pages
from lawledger.sources.schemas import HISTORY_SCHEMAS
from lawledger.sources.tables import open_tables
from lawledger.sources.warehouse import Warehouse
from tests.plain import crawl
from tests.plain.history import ID_COLUMNS, History, normalize_generated_ids
from tests.plain.page import digest, read_pages
from tests.support import ConcurrentResults, assert_rows_equal


@pytest.fixture(scope="module")
def pages(path, calendar):
    return read_pages(path, calendar)


@pytest.fixture(scope="module")
def history(path, pages):
    return History(path).load(pages).flag_new_links()


@pytest.fixture(scope="module")
def results(spark, path):
    trial_reports = [
        report
        for report in reports().values()
        if report.__module__ == load_trials.__name__
    ]
    return ConcurrentResults(spark, path, [daily_run, *trial_reports])


def get_law_key(step) -> tuple:
    return step.law.title_ar, step.law.issue_date


def get_version_key(step) -> tuple:
    return *get_law_key(step), step.version.page_hash


def test_loaded_tables_match_reference(spark, path, history):
    warehouse = Warehouse.trial(spark, path, HISTORY_SCHEMAS)
    load_pages(warehouse, open_tables(spark, path)["bronze_objects"])
    actual = {
        table: warehouse.tables[table].toArrow().to_pylist() for table in ID_COLUMNS
    }
    expected = {
        table: list(map(vars, rows.values())) for table, rows in history.rows.items()
    }
    assert_rows_equal(
        normalize_generated_ids(actual, path), normalize_generated_ids(expected, path)
    )
    assert_rows_equal(
        warehouse.tables["processed_objects"], [(key,) for key in history.processed]
    )
    assert_rows_equal(
        warehouse.tables["quarantine"].fillna(""),
        [(p.key, p.rejection, p.text) for p in history.rejected],
    )
