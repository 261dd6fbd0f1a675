"""Test that the effective-date backfill makes exactly the same corrections as a row-by-row reference."""

from collections import Counter

import pytest

from lawledger.plans import backfill
from lawledger.plans.backfill import backfill_effective_dates, effective_date_backfill
from lawledger.plans.refresh import refresh_star_schema
from lawledger.reporting import star
from lawledger.sources.outbox import read_outbox_keys
from lawledger.sources.schemas import HISTORY_SCHEMAS
from lawledger.sources.tables import open_tables
from lawledger.sources.warehouse import Warehouse
from tests.plain.page import digest, read_pages
from tests.support import assert_rows_equal, read_rows


def reference_backfill(
    path: str, calendar
) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Return the expected outcomes, final law versions and final extraction statuses (with null IDs for inserts)."""
    pages = sorted(
        (page for page in read_pages(path, calendar) if not page.rejection),
        key=lambda page: page.key,
    )
    pages_by_hash = {digest(page.text): page for page in reversed(pages)}
    versions = sorted(
        read_rows(path, "law_versions"),
        key=lambda row: (row.version_number, row.law_version_id),
    )
    current_versions = {row.law_id: row for row in versions}
    law_ids = {row.law_id for row in read_rows(path, "laws")}
    changed_links = {
        (row.law_version_id, row.article_id)
        for row in read_rows(path, "article_versions")
        if row.is_changed
    }
    fact_counts = Counter(version_id for version_id, _ in changed_links)
    extraction_statuses = sorted(
        list(vars(row).values()) for row in read_rows(path, "extraction_statuses")
    )
    first_status_by_version = {
        row[1]: row
        for row in reversed(extraction_statuses)
        if row[2] == "effective_date"
    }

    outcomes = []
    for version in versions:
        version_id, old_date, action = (
            version.law_version_id,
            version.effective_date,
            None,
        )
        if page := pages_by_hash.get(version.page_hash):
            version.effective_date, new_values = page.effect.day, [
                page.effect.status,
                page.effect.reason,
                page.effect.rule,
            ]
            if existing_row := first_status_by_version.get(version_id):
                action, existing_row[3:] = (
                    "unchanged" if existing_row[3:] == new_values else "updated"
                ), new_values
            else:
                action = "inserted"
                extraction_statuses.append(
                    [None, version_id, "effective_date", *new_values]
                )
        date_changed = version.effective_date != old_date
        affects_dimension = (
            date_changed
            and version.law_id in law_ids
            and current_versions[version.law_id] is version
        )
        dates = old_date, version.effective_date
        outcomes.append(
            (
                version_id,
                page and page.key,
                *dates,
                action,
                fact_counts[version_id] * date_changed,
                affects_dimension,
            )
        )
    return (
        outcomes,
        [tuple(vars(row).values()) for row in versions],
        list(map(tuple, extraction_statuses)),
    )


@pytest.mark.parametrize("tables", ["archive", "empty"])
def test_outcomes_match_reference(spark, request, tables, calendar):
    path = request.getfixturevalue(tables)
    assert_rows_equal(
        effective_date_backfill(spark, path), reference_backfill(path, calendar)[0]
    )


def test_backfill_of_history_and_star_schema_is_atomic_and_idempotent(
    spark, awkward, calendar, monkeypatch
):
    warehouse = Warehouse.trial(spark, awkward, HISTORY_SCHEMAS)
    objects_df = open_tables(spark, awkward)["bronze_objects"]
    refresh_star_schema(warehouse)
    before = warehouse.tables
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        failing_df = before["fact_article_changes"].where(
            "raise_error('made-up failure') is null"
        )
        patch.setattr(backfill.star, "fact_rows", lambda _: failing_df)
        backfill_effective_dates(warehouse, objects_df)
    assert open_tables(spark, warehouse.root.uri).parts == before.parts

    result = backfill_effective_dates(warehouse, objects_df)
    after = warehouse.tables
    outcomes, versions, extraction_statuses = reference_backfill(awkward, calendar)
    assert_rows_equal(result.outcomes(), outcomes)
    assert_rows_equal(after["law_versions"], versions)
    max_existing_id = max(row[0] or 0 for row in extraction_statuses)
    existing_id_expr = f"if(extraction_id > {max_existing_id}, null, extraction_id)"
    assert_rows_equal(
        after["extraction_statuses"].selectExpr(
            existing_id_expr, "* except (extraction_id)"
        ),
        extraction_statuses,
    )
    assert_rows_equal(after["dim_regulations"], star.regulation_rows(after))
    assert_rows_equal(after["fact_article_changes"], star.fact_rows(after))
    assert_rows_equal(
        after["dim_date"],
        star.calendar_rows(after).union(before["dim_date"]).distinct(),
    )

    updated_version_ids = [
        (version_id,)
        for version_id, _, old_date, new_date, *_ in outcomes
        if old_date != new_date
    ]
    assert result.written["law_versions"].rows == len(updated_version_ids) > 0
    assert (
        result.written["fact_article_changes"].rows
        == sum(outcome[5] for outcome in outcomes)
        > 0
    )
    assert_rows_equal(
        read_outbox_keys(warehouse, "changed_history").select("law_version_id"),
        updated_version_ids,
    )
    backfill_effective_dates(warehouse, objects_df)
    assert warehouse.tables.parts == after.parts
