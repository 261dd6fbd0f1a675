"""Correcting content hashes and change flags rewrites only the affected rows and propagates to downstream tables."""

import pytest

from lawledger.history.audits import change_detection_audit
from lawledger.history.overwritten import build_update_log
from lawledger.plans import reflag
from lawledger.plans.backfill import backfill_effective_dates
from lawledger.plans.compact import compact_tables
from lawledger.plans.load import load_pages
from lawledger.plans.reflag import FACTS, LINKS, correct_change_flags
from lawledger.plans.refresh import refresh_star_schema
from lawledger.reporting import star
from lawledger.sources.schemas import LAW_BUCKETED_TABLES, HISTORY_SCHEMAS
from lawledger.sources.tables import Tables, open_tables
from lawledger.sources.warehouse import Merged, Warehouse
from lawledger.streaming.history import start_change_facts, stream_change_facts
from lawledger.streaming.runner import Feed
from tests.plain.history import ID_COLUMNS, History, normalize_generated_ids
from tests.plain.page import digest, read_pages
from tests.support import assert_rows_equal, read_rows, collect_rows, write_tables


def reference_reflag(path: str) -> History:
    state = History(path)
    for link in state.rows[LINKS].values():
        article = state.rows["articles"].get(link.article_id)
        has_chapter = article and article.chapter_id in state.rows["chapters"]
        if has_chapter and link.law_version_id in state.rows["law_versions"]:
            link.content_hash, link.is_changed = digest(article.content_ar), None
    return state.flag_new_links()


def collect_as_dicts(tables: Tables, *names: str) -> dict[str, list[dict]]:
    return {name: tables[name].toArrow().to_pylist() for name in names}


def test_link_and_fact_correction_is_atomic_and_idempotent(spark, awkward, monkeypatch):
    warehouse = Warehouse.trial(spark, awkward, HISTORY_SCHEMAS)
    refresh_star_schema(warehouse)
    before = warehouse.tables
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(
            reflag,
            "touched_facts",
            lambda _, existing_df: existing_df.where(
                "raise_error('made-up failure') is null"
            ),
        )
        correct_change_flags(warehouse)
    assert open_tables(spark, warehouse.root.uri).parts == before.parts

    write_stats = correct_change_flags(warehouse).written
    after = warehouse.tables
    expected_links = reference_reflag(awkward).rows[LINKS]
    assert_rows_equal(
        after[LINKS], [tuple(vars(link).values()) for link in expected_links.values()]
    )
    assert_rows_equal(after[FACTS], star.fact_rows(after))
    assert change_detection_audit(spark, warehouse.root.uri).isEmpty()

    incorrect_link_ids = [
        (link.article_version_id,)
        for link in read_rows(awkward, LINKS)
        if link != expected_links[link.article_version_id]
    ]
    old_facts = set(collect_rows(before[FACTS]))
    new_facts = set(collect_rows(after[FACTS]))
    assert old_facts - new_facts and new_facts - old_facts
    assert write_stats == {
        LINKS: Merged(rows=len(incorrect_link_ids), updated=len(incorrect_link_ids)),
        FACTS: Merged(
            rows=len(old_facts ^ new_facts), updated=len(old_facts - new_facts)
        ),
    }
    assert_rows_equal(
        build_update_log(after).select("row_id").distinct(), incorrect_link_ids
    )
    correct_change_flags(warehouse)
    refresh_star_schema(warehouse)
    assert warehouse.tables.parts == after.parts


@pytest.mark.parametrize("filed", [[], LAW_BUCKETED_TABLES], ids=["adopted", "filed"])
def test_next_load_compares_against_corrected_links(spark, awkward, calendar, filed):
    warehouse = Warehouse.trial(spark, awkward, HISTORY_SCHEMAS)
    compact_tables(warehouse, filed)
    correct_change_flags(warehouse)
    load_pages(warehouse, open_tables(spark, awkward)["bronze_objects"])
    state = (
        reference_reflag(awkward).load(read_pages(awkward, calendar)).flag_new_links()
    )
    assert_rows_equal(
        normalize_generated_ids(
            collect_as_dicts(warehouse.tables, *ID_COLUMNS), awkward
        ),
        normalize_generated_ids(
            {name: list(map(vars, rows.values())) for name, rows in state.rows.items()},
            awkward,
        ),
    )


def test_live_facts_and_counts_reflect_corrected_flags_and_dates(
    spark, awkward, tmp_path
):
    warehouse = Warehouse.trial(spark, awkward, HISTORY_SCHEMAS)
    jobs = (
        lambda: compact_tables(warehouse, LAW_BUCKETED_TABLES),
        lambda: correct_change_flags(warehouse),
        lambda: backfill_effective_dates(
            warehouse, open_tables(spark, awkward)["bronze_objects"]
        ),
    )
    snapshots = set()
    for job in jobs:
        job()
        start_change_facts(warehouse, Feed(warehouse.root.uri)).awaitTermination()
        live_facts = collect_rows(warehouse.tables["live_change_facts"])
        assert_rows_equal(live_facts, star.fact_rows(warehouse.tables))
        snapshots.add(frozenset(live_facts))
    assert len(snapshots) == len(jobs)
    final_path = write_tables(
        tmp_path, **collect_as_dicts(warehouse.tables, LINKS, "law_versions")
    )
    assert_rows_equal(
        warehouse.tables["live_change_counts"], stream_change_facts(spark, final_path)
    )


def test_link_update_requires_storage_layout_columns(spark, awkward):
    warehouse = Warehouse.trial(spark, awkward, [LINKS])
    with pytest.raises(
        ValueError, match="version_number"
    ), warehouse.transaction() as transaction:
        transaction.put(LINKS, transaction.read(LINKS))
