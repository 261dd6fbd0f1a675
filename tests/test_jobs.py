"""Job tests on a persistent warehouse with synthetic laws: known scenarios, reruns, failures and the CLI."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error, when
from lawledger.functions.text import fingerprint
from lawledger.history import pending, writers
from lawledger.history.audits import (
    change_detection_audit,
    duplicate_natural_keys,
    link_integrity,
)
from lawledger.history.changes import article_change_events
from lawledger.plans import daily
from lawledger.plans.collect import collect_pages
from lawledger.plans.load import load_pages, register_source
from lawledger.plans.refresh import (
    export_violations,
    refresh_after_loads,
    refresh_star_schema,
    validate_star_schema,
)
from lawledger.reporting.dashboard import detected_changes
from lawledger.sources.lock import AlreadyRunningError, exclusive_run
from lawledger.sources.outbox import read_outbox_keys
from lawledger.sources.schemas import HISTORY_SCHEMAS, SCHEMAS, STAR_SCHEMAS
from lawledger.sources.tables import open_tables
from lawledger.sources.warehouse import Transaction, Warehouse
from tests.plain import crawl
from tests.plain.history import ID_COLUMNS, normalize_generated_ids
from tests.samples import TITLES, articles, page, stored
from tests.support import assert_rows_equal, collect_rows

EFFECTIVE_DATE_CLAUSE = "يعمل بهذا النظام بعد ثلاثين يوما من تاريخ نشره."
PORTS, PARKS, MARKETS = TITLES[:3]
SCENARIO_OBJECTS = [
    stored(1, "a", page(*articles("أ", "ب", "ج"), title=PORTS)),
    stored(
        1,
        "b",
        page("الفصل الأول: عام", *articles("أ", EFFECTIVE_DATE_CLAUSE), title=PARKS),
    ),
    stored(1, "c", page(*articles("أ", "ب"), title=MARKETS)),
    stored(1, "d", "صفحة خطأ"),
    # New document ID, with one article updated and one added.
    stored(2, "e", page(*articles("أ", "ب٢", "ج", "د"), title=PORTS)),
    # Same chapter with a different heading format, and a higher view count.
    stored(
        2,
        "b",
        page(
            "الفصل (1) (عام.)",
            *articles("أ", EFFECTIVE_DATE_CLAUSE),
            title=PARKS,
            views=2,
        ),
    ),
    stored(2, "c", page(*articles("أ"), title=MARKETS)),
    # A revert to the original text with different whitespace, and a deleted article re-added with new text.
    stored(3, "a", page(*articles("أ", "ب", "ج"), title=PORTS).replace("\n", " \r\n")),
    stored(3, "c", page(*articles("أ", "ب٣"), title=MARKETS, status="لاغي")),
]


def fail(*_, **__):
    raise ConnectionError("made-up failure")


def get_normalized_rows(warehouse: Warehouse, input_path: str) -> list[tuple]:
    return normalize_generated_ids(
        {name: warehouse.tables[name].toArrow().to_pylist() for name in ID_COLUMNS},
        input_path,
    )


def create_warehouse(spark) -> Warehouse:
    warehouse = Warehouse.trial(spark)
    register_source(warehouse, "Central Legal Portal")
    return warehouse


@pytest.fixture(scope="module")
def story(spark):
    return spark.createDataFrame(SCENARIO_OBJECTS, SCHEMAS["bronze_objects"].ddl)


@pytest.fixture(scope="module")
def told(spark, story):
    warehouse = create_warehouse(spark)
    load_pages(warehouse, story)
    refresh_star_schema(warehouse)
    return warehouse


@pytest.fixture(scope="module")
def unbroken(spark, awkward):
    warehouse = Warehouse.trial(spark, awkward, HISTORY_SCHEMAS)
    load_pages(warehouse, open_tables(spark, awkward)["bronze_objects"])
    return get_normalized_rows(warehouse, awkward)


def test_scenario_produces_expected_history(spark, told):
    counts = dict(
        collect_rows(
            told.tables.row_counts([*HISTORY_SCHEMAS, *STAR_SCHEMAS, "quarantine"])
        )
    )
    assert counts == {
        "law_sources": 1,
        "law_statuses": 2,
        "laws": 3,
        "law_versions": 7,
        "extraction_statuses": 7,
        "chapters": 3,
        "articles": 10,
        "article_versions": 16,
        "processed_objects": 8,
        "quarantine": 1,
        "dim_regulations": 3,
        "dim_articles": 10,
        "dim_date": 52,
        "dim_change_type": 3,
        "fact_article_changes": 2,
    }
    assert_rows_equal(
        told.tables["dim_change_type"], [(1, "Added"), (2, "Updated"), (3, "Deleted")]
    )
    changes = detected_changes(spark, told.root.uri).select(
        "regulation", "article", "version_number"
    )
    assert_rows_equal(
        changes, [(PORTS, "المادة الثانية", 2), (MARKETS, "المادة الثانية", 3)]
    )
    events = article_change_events(spark, told.root.uri).groupBy("change_type").count()
    assert_rows_equal(events, [("Added", 2), ("Updated", 1), ("Deleted", 1)])


def test_loaded_history_passes_all_checks_and_audits(spark, told):
    assert_rows_equal(validate_star_schema(told).groupBy("passed").count(), [(True, 9)])
    for audit in (link_integrity, duplicate_natural_keys, change_detection_audit):
        assert audit(spark, told.root.uri).isEmpty()


def test_validation_detects_corrupted_star_schema(spark, told):
    corrupted = Warehouse.trial(spark, told.root.uri, [*HISTORY_SCHEMAS, *STAR_SCHEMAS])
    with corrupted.transaction() as transaction:
        for name in ("dim_regulations", "dim_articles"):
            transaction.append(name, transaction.read(name))
        transaction.append(
            "fact_article_changes",
            transaction.read("fact_article_changes").fillna({"date_key": 1}),
        )
    failed_checks = (
        validate_star_schema(corrupted)
        .where("not passed")
        .select("check_name", "observed")
    )
    assert dict(collect_rows(failed_checks)) == {
        "duplicate_regulations": 3,
        "duplicate_articles": 10,
        "invalid_fact_dates": 2,
        "duplicate_fact_events": 2,
        "updated_articles": 4,
    }
    assert_rows_equal(
        export_violations(corrupted)
        .groupBy("check_name", "occurrences", "expected")
        .count(),
        [
            ("duplicate_regulations", 2, 1, 3),
            ("duplicate_articles", 2, 1, 10),
            ("invalid_fact_dates", 1, 0, 2),
            ("duplicate_fact_events", 2, 1, 2),
            ("updated_articles", 2, 1, 2),
        ],
    )


def test_rerun_is_idempotent(told, story):
    parts_before = told.tables.parts
    outcomes = load_pages(told, story).outcomes().select("raw_object_key", "outcome")
    refresh_star_schema(told)
    register_source(told, "Central Legal Portal")
    assert told.tables.parts == parts_before
    assert_rows_equal(outcomes, [("2026-10-01/d/raw.txt", "missing_label")])


def test_incremental_daily_loads_match_full_load(spark, told, story, empty):
    warehouse = create_warehouse(spark)
    for day in (1, 2, 3, 4):
        load_pages(warehouse, story, date(2026, 10, day))
        # Simulate day 2 being interrupted before its refresh.
        if day != 2:
            refresh_after_loads(warehouse)
    assert_rows_equal(
        get_normalized_rows(warehouse, empty), get_normalized_rows(told, empty)
    )
    assert_rows_equal(
        warehouse.tables.row_counts(STAR_SCHEMAS), told.tables.row_counts(STAR_SCHEMAS)
    )
    assert not any(result.rows for result in refresh_star_schema(warehouse).values())


def test_incremental_load_and_refresh_skip_article_text_of_unaffected_laws(
    spark, told, monkeypatch
):
    warehouse = Warehouse.trial(spark, told.root.uri, [*HISTORY_SCHEMAS, *STAR_SCHEMAS])
    with warehouse.transaction() as transaction:
        # Revisions that are not bucketed by law have no stored hash.
        transaction.replace("articles", told.tables["articles"])

    def guarded_fingerprint(text):
        return when(
            text == EFFECTIVE_DATE_CLAUSE,
            raise_error("another law's wording was hashed"),
        ).otherwise(fingerprint(text))

    monkeypatch.setattr("lawledger.history.merge.fingerprint", guarded_fingerprint)
    amended_objects = [stored(5, "a", page(*articles("أ", "ب٥"), title=PORTS))]
    load_pages(
        warehouse, spark.createDataFrame(amended_objects, SCHEMAS["bronze_objects"].ddl)
    )

    upsert_counts = {}
    original_upsert = Transaction.upsert

    def spy_upsert(transaction, name, rows, stored=None):
        if stored is not None:
            upsert_counts[name] = rows.count(), stored.count()
        return original_upsert(transaction, name, rows, stored)

    monkeypatch.setattr(Transaction, "upsert", spy_upsert)
    merge_results = refresh_star_schema(
        warehouse, keys=read_outbox_keys(warehouse, "changed_history")
    )
    assert merge_results["fact_article_changes"].inserted == 1
    assert upsert_counts == {"dim_regulations": (1, 1), "dim_articles": (1, 0)}


def test_corrected_page_is_removed_from_quarantine(spark, told):
    warehouse = Warehouse.trial(spark, told.root.uri, [*HISTORY_SCHEMAS, "quarantine"])
    load_pages(
        warehouse,
        spark.createDataFrame([stored(1, "d", page())], SCHEMAS["bronze_objects"].ddl),
    )
    assert warehouse.tables["quarantine"].isEmpty()


def test_rerun_completes_failed_or_partial_load(spark, awkward, unbroken, monkeypatch):
    warehouse = Warehouse.trial(spark, awkward, HISTORY_SCHEMAS)
    objects = open_tables(spark, awkward)["bronze_objects"]
    load_pages(warehouse, objects, only=["law_versions", "articles"])
    parts_before_failure = warehouse.tables.parts
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setitem(writers.WRITERS, "article_versions", fail)
        load_pages(warehouse, objects)

    restarted = Warehouse(spark, warehouse.root.uri)
    assert restarted.tables.parts == parts_before_failure
    assert_rows_equal(
        restarted.tables["processed_objects"],
        open_tables(spark, awkward)["processed_objects"],
    )
    load_pages(restarted, objects, only=writers.WRITERS)
    merge_results = load_pages(restarted, objects).written
    assert [name for name, result in merge_results.items() if result.rows] == [
        "processed_objects"
    ]
    assert_rows_equal(get_normalized_rows(restarted, awkward), unbroken)


def test_batch_above_broadcast_threshold_produces_same_history(
    spark, awkward, unbroken, monkeypatch
):
    monkeypatch.setattr("lawledger.operators.merge.BROADCAST_HASHES", 0)
    monkeypatch.setattr("lawledger.operators.ordered.CROWDED_ROWS", 0)
    monkeypatch.setattr(pending, "BROADCAST_KEY_BYTES", 0)
    warehouse = Warehouse.trial(spark, awkward, HISTORY_SCHEMAS)
    load_pages(warehouse, open_tables(spark, awkward)["bronze_objects"])
    assert_rows_equal(get_normalized_rows(warehouse, awkward), unbroken)


@pytest.mark.parametrize("broadcast_bytes", [0, 100, 1000])
def test_processed_keys_are_skipped_at_any_broadcast_threshold(
    story, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(pending, "BROADCAST_KEY_BYTES", broadcast_bytes)
    processed = story.where("raw_object_key < '2026-10-02/d'").select("raw_object_key")
    assert_rows_equal(
        pending.skip_processed(story, processed),
        story.where("raw_object_key > '2026-10-02/d'"),
    )


def test_failed_refresh_leaves_tables_unchanged(spark, told):
    warehouse = Warehouse.trial(spark)
    failing_df = told.tables["article_versions"].where(
        "raise_error('made-up failure') is null"
    )
    with pytest.raises(Exception, match="made-up failure"):
        refresh_star_schema(
            warehouse, told.tables.with_views(article_versions=failing_df)
        )
    assert Warehouse(spark, warehouse.root.uri).tables.parts == {}


def test_collection_rerun_preserves_other_keys(spark, awkward):
    warehouse = Warehouse.trial(spark)
    day = date(2026, 10, 11)
    log = crawl.collect(awkward)
    expected = {entry.key: entry.text for entry in log if entry.is_stored}
    existing_objects = [
        stored(11, "other", "kept"),
        {**stored(11, "", "overwritten"), "raw_object_key": min(expected)},
    ]
    with warehouse.transaction() as transaction:
        transaction.append(
            "bronze_objects",
            spark.createDataFrame(existing_objects, SCHEMAS["bronze_objects"].ddl),
        )
    collect_pages(warehouse, open_tables(spark, awkward))
    rerun = collect_pages(warehouse, open_tables(spark, awkward), day)

    bronze_df = warehouse.tables["bronze_objects"].select("raw_object_key", "raw_text")
    assert_rows_equal(
        bronze_df, [*expected.items(), ("2026-10-11/other/raw.txt", "kept")]
    )
    assert all(
        f"collection_date={day}" in file
        for file in warehouse.tables.of_dates("bronze_objects", [day]).inputFiles()
    )
    log_files = Path(rerun.log_folder.removeprefix("file:")).glob("*/*.csv")
    log_rows = [
        row
        for file in log_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert list(log_rows[0]) == ["source_url", "status", "error"]
    logged = [(row["source_url"], row["error"]) for row in log_rows]
    assert_rows_equal(
        logged, [(entry.url, entry.error or "") for entry in log if entry.day == day]
    )


def test_failed_stage_aborts_daily_run_and_rerun_completes_it(
    spark, awkward, monkeypatch
):
    warehouse = create_warehouse(spark)
    source_tables = open_tables(spark, awkward)
    days = [date(2026, 10, 11)]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(daily, "load_pages", fail)
        daily.run_days(warehouse, source_tables, days)
    assert warehouse.tables.parts.keys() == {
        "law_sources",
        "bronze_objects",
        "changed_objects",
    }
    with exclusive_run(warehouse.root), pytest.raises(AlreadyRunningError):
        daily.run_days(warehouse, source_tables, days)

    (completed_run,) = daily.run_days(warehouse, source_tables, days)
    tables_before = warehouse.tables
    (rerun,) = daily.run_days(warehouse, source_tables, days)
    assert (
        completed_run.new_laws
        == completed_run.n_regulations
        == rerun.n_regulations
        > 0
        == rerun.new_versions
    )
    assert tables_before["regulation_register"].count() == completed_run.n_regulations
    assert warehouse.tables.parts == tables_before.parts
