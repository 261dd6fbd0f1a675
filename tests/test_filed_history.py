"""Test history bucketed by law: a load reads only affected buckets, writes only changed rows and publishes their keys.

The laws are synthetic. Files that a job must not read are overwritten with random bytes so that any read fails.
"""

import os
import random
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from lawledger.history.ids import find_last_ids
from lawledger.history.overwritten import build_update_log
from lawledger.history.touched import ChangeScope
from lawledger.history.writers import LinkMergeResult
from lawledger.plans import load, refresh
from lawledger.plans.compact import compact_tables
from lawledger.plans.load import load_pages, register_source
from lawledger.plans.load_trials import overwritten_values, refresh_from_changes
from lawledger.plans.preview import preview_changes
from lawledger.plans.refresh import refresh_after_loads, refresh_star_schema
from lawledger.reporting.star import fact_rows, touched_facts
from lawledger.sources.outbox import read_outbox_keys
from lawledger.sources.schemas import LAW_BUCKETED_TABLES, HISTORY_SCHEMAS, SCHEMAS
from lawledger.sources.tables import open_tables
from lawledger.sources.warehouse import Merged, Warehouse
from tests.plain.history import ID_COLUMNS, History, normalize_generated_ids
from tests.plain.page import read_pages
from tests.samples import articles, page, stored
from tests.support import assert_rows_equal, read_rows, collect_rows

N_LAWS = 20


def law_page(number: int, second: str = "ب") -> str:
    return page(
        *articles(random.Random(number).randbytes(2000).hex(), second),
        title=f"نظام {number}",
    )


def load_texts(warehouse: Warehouse, day: int, *texts: str) -> dict[str, Merged]:
    objects = [stored(day, str(n), text) for n, text in enumerate(texts)]
    return load_pages(
        warehouse,
        warehouse.spark.createDataFrame(objects, SCHEMAS["bronze_objects"].ddl),
    ).written


def list_table_files(warehouse: Warehouse, *table_names: str) -> set[Path]:
    part_dirs = (
        Path(unquote(urlparse(part).path))
        for name in table_names
        for part in warehouse.tables.parts[name]
    )
    return {file for part_dir in part_dirs for file in part_dir.rglob("*.parquet")}


@contextmanager
def unreadable(files: Iterable[Path], column: str | None = None):
    """Temporarily corrupt Parquet files, or only the pages of `column` if given."""
    originals = {file: file.read_bytes() for file in files}
    assert originals
    for file, content in originals.items():
        start, size = 0, len(content)
        if column:
            metadata = pq.read_metadata(file)
            chunk = metadata.row_group(0).column(metadata.schema.names.index(column))
            # Local file checksums cover 512-byte blocks. Leave a margin so those of adjacent columns stay valid.
            start = (chunk.dictionary_page_offset or chunk.data_page_offset) + 512
            size = max(chunk.total_compressed_size - 1024, 0)
        file.write_bytes(content[:start] + os.urandom(size) + content[start + size :])
    try:
        yield
    finally:
        for file, content in originals.items():
            file.write_bytes(content)


@pytest.fixture(scope="module")
def filed(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("filed")), n_buckets=5)
    register_source(warehouse, "Central Legal Portal")
    load_texts(warehouse, 1, *map(law_page, range(N_LAWS)))
    refresh_after_loads(warehouse)
    return warehouse


def list_other_bucket_files(warehouse: Warehouse, number: int) -> set[Path]:
    ((law_id,),) = collect_rows(
        warehouse.tables["laws"].where(f"title_ar = 'نظام {number}'").select("law_id")
    )
    return {
        file
        for file in list_table_files(warehouse, *LAW_BUCKETED_TABLES)
        if file.parent.name != f"law_bucket={law_id % 5}"
    }


def test_single_law_batch_prunes_other_buckets_and_content_column(filed):
    other_bucket_files = list_other_bucket_files(filed, 7)
    assert len({file.parent.name for file in other_bucket_files}) == 4
    with unreadable(other_bucket_files), unreadable(
        list_table_files(filed, "articles", "dim_articles") - other_bucket_files,
        "content_ar",
    ):
        for name in ("article_versions", "dim_articles"):
            with pytest.raises(Exception, match="FAILED_READ_FILE"):
                filed.tables[name].collect()
        load_results = load_texts(filed, 2, law_page(7, "ب معدل"))
        refresh_results = refresh_after_loads(filed)
    assert (load_results["articles"], load_results["article_versions"]) == (
        Merged(rows=1),
        LinkMergeResult(rows=2, flagged=1),
    )
    assert {
        name: result for name, result in refresh_results.items() if result.rows
    } == {
        "dim_regulations": Merged(rows=1, updated=1),
        "dim_articles": Merged(rows=1),
        "fact_article_changes": Merged(rows=1),
    }
    assert not any(result.rows for result in refresh_star_schema(filed).values())


def test_preview_prunes_other_buckets_and_is_read_only(spark, filed):
    objects_df = spark.createDataFrame(
        [stored(9, "5", law_page(5, "ب معدل"))], SCHEMAS["bronze_objects"].ddl
    )
    with unreadable(list_other_bucket_files(filed, 5)):
        changes_df = preview_changes(filed.tables, objects_df)
    assert_rows_equal(
        changes_df.select(changes_df.columns[-5:]), [(2, 1, "ب", "ب معدل", False)]
    )
    assert open_tables(spark, filed.root.uri).parts == filed.tables.parts


def test_fact_for_cross_bucket_link_is_not_treated_as_deleted(spark, awkward):
    warehouse = Warehouse.trial(spark, awkward, HISTORY_SCHEMAS)
    compact_tables(warehouse, LAW_BUCKETED_TABLES)
    scope = ChangeScope(
        warehouse.tables, warehouse.tables["law_versions"].where("law_id = 3")
    )
    facts_df = scope.among(fact_rows(warehouse.tables), "law_version_id")
    assert (
        fact_rows(scope.tables("law_version_id", "article_versions")).count()
        < facts_df.count()
    )
    assert_rows_equal(touched_facts(scope, facts_df), facts_df)


def test_version_and_extraction_status_updates_write_one_row_each_and_are_logged(
    spark, filed
):
    warehouse = Warehouse.trial(spark, filed.root.uri, HISTORY_SCHEMAS)
    version_df = warehouse.tables["law_versions"].where(
        "raw_object_key = '2026-10-01/3/raw.txt'"
    )
    extraction_status_df = warehouse.tables["extraction_statuses"].join(
        version_df, "law_version_id"
    )
    table_names = ("law_versions", "extraction_statuses")
    expected = {name: collect_rows(warehouse.tables[name]) for name in table_names}
    with warehouse.transaction() as transaction:
        transaction.put(
            "law_versions",
            version_df.selectExpr("* except (status_id)", "null as status_id"),
        )
        transaction.put(
            "extraction_statuses",
            extraction_status_df.selectExpr(
                "* except (reason)", "'OUTDATED' as reason"
            ),
        )

    files_before = list_table_files(warehouse, *table_names)
    load_results = load_texts(warehouse, 3, law_page(3))
    assert [load_results[name] for name in table_names] == [
        Merged(rows=1, updated=1)
    ] * 2
    assert files_before < list_table_files(warehouse, *table_names)
    assert [
        pq.read_metadata(file).num_rows
        for file in list_table_files(warehouse, *table_names) - files_before
    ] == [1, 1]
    status_id = str(version_df.first().status_id)
    assert_rows_equal(
        build_update_log(warehouse.tables).drop("table_name", "row_id"),
        [
            (1, "status_id", status_id, None),
            (2, "status_id", None, status_id),
            (1, "reason", "NO_RECOGNIZED_RULE", "OUTDATED"),
            (2, "reason", "OUTDATED", "NO_RECOGNIZED_RULE"),
        ],
    )
    for _ in range(2):
        for name in table_names:
            assert_rows_equal(warehouse.tables[name], expected[name])
        compact_tables(warehouse, table_names)
    assert build_update_log(warehouse.tables).isEmpty()


def test_outbox_keys_are_published_only_after_commit_and_survive_crash(
    filed, monkeypatch
):
    def simulate_crash(*_):
        raise ConnectionError("made-up crash")

    refresh_after_loads(filed)
    n_published = read_outbox_keys(filed, "changed_history").count()
    for target, attribute in ((Warehouse, "_publish"), (load, "announce")):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(target, attribute, simulate_crash)
            load_texts(filed, 4, law_page(N_LAWS))
        assert read_outbox_keys(filed, "changed_history").count() == n_published
    assert refresh_after_loads(filed)["dim_regulations"] == Merged(rows=1)
    assert not any(result.rows for result in refresh_after_loads(filed).values())


def test_imported_history_triggers_full_refresh_only_once(spark, awkward, monkeypatch):
    warehouse = Warehouse.trial(spark, awkward, HISTORY_SCHEMAS)
    full_refresh_flags = []
    monkeypatch.setattr(
        refresh,
        "refresh_star_schema",
        lambda *args: full_refresh_flags.append(args[-1] is None) or {},
    )
    for _ in range(2):
        refresh_after_loads(warehouse)
    load_pages(warehouse, open_tables(spark, awkward)["bronze_objects"], only=["laws"])
    refresh_after_loads(warehouse)
    assert full_refresh_flags == [True, False]


def test_max_ids_are_recomputed_after_manual_append(spark, filed):
    warehouse = Warehouse.trial(spark, filed.root.uri, [*HISTORY_SCHEMAS, "last_ids"])
    initial_last_ids = find_last_ids(warehouse.tables)
    with warehouse.transaction() as transaction:
        transaction.append(
            "chapters",
            spark.createDataFrame(
                [(10**9, 10**8, None, "x")], HISTORY_SCHEMAS["chapters"].ddl
            ),
        )
    assert find_last_ids(warehouse.tables) == initial_last_ids | {
        "chapter_id": 10**9,
        "law_id": 10**8,
    }


def test_adopt_rejects_bucket_count_mismatch(spark, filed, tmp_path):
    with pytest.raises(ValueError, match="filed in 5 buckets"):
        Warehouse(spark, str(tmp_path), n_buckets=7).adopt(
            filed.root.uri, HISTORY_SCHEMAS
        )


@pytest.mark.parametrize(
    "names",
    [LAW_BUCKETED_TABLES, ["law_versions", "articles"]],
    ids=["wholly", "partly"],
)
def test_load_into_bucketed_edge_case_history_matches_reference(
    spark, awkward, calendar, names
):
    warehouse = Warehouse.trial(spark, awkward, HISTORY_SCHEMAS)
    compact_tables(warehouse, names)
    load_pages(warehouse, open_tables(spark, awkward)["bronze_objects"])
    reference = History(awkward).load(read_pages(awkward, calendar)).flag_new_links()
    assert_rows_equal(
        normalize_generated_ids(
            {name: warehouse.tables[name].toArrow().to_pylist() for name in ID_COLUMNS},
            awkward,
        ),
        normalize_generated_ids(
            {
                name: list(map(vars, rows.values()))
                for name, rows in reference.rows.items()
            },
            awkward,
        ),
    )


def test_incremental_refresh_with_many_outbox_keys_misses_no_rows(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr("lawledger.operators.merge.LISTED_IDS", 20)
    counts_by_table = {
        name: counts
        for name, *counts in collect_rows(refresh_from_changes(spark, awkward))
    }
    assert all(n_missed == 0 for *_, n_missed in counts_by_table.values())
    assert (
        min(
            counts_by_table["dim_regulations"][1],
            counts_by_table["dim_articles"][0],
            counts_by_table["fact_article_changes"][0],
        )
        > 0
    )


def test_update_log_matches_reference_load(spark, awkward, calendar):
    reference_rows = History(awkward).load(read_pages(awkward, calendar)).rows
    status_names = {
        status_id: row.status_ar
        for status_id, row in reference_rows["law_statuses"].items()
    }
    expected = []
    for table in ("law_versions", "extraction_statuses"):
        for row in map(vars, read_rows(awkward, table)):
            for column, new_value in vars(
                reference_rows[table][row[ID_COLUMNS[table]]]
            ).items():
                values = [
                    status_names.get(value, value and str(value))
                    for value in (row[column], new_value)
                ]
                expected += [(table, row[ID_COLUMNS[table]], 1, column, *values)] * (
                    new_value != row[column]
                )
    assert len({column for *_, column, _, _ in expected}) == 4
    assert_rows_equal(overwritten_values(spark, awkward), expected)
