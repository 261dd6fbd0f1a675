import os
import random
import time
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from lawledger.operators.concurrency import run_concurrently
from lawledger.operators.merge import prefilter_with_pushdown
from lawledger.plans.collect import scan_raw_folder
from lawledger.plans.compact import compact_tables
from lawledger.sources import lock
from lawledger.sources.raw_folder import (
    read_raw_folder,
    write_inventory,
    write_raw_folder,
)
from lawledger.sources.schemas import SCHEMAS
from lawledger.sources.scratch import materialize, scratch_scope
from lawledger.sources.tables import open_tables
from lawledger.sources.warehouse import ConcurrentWriteError, Merged, Warehouse
from tests.plain.page import parse_key_date
from tests.support import assert_rows_equal, read_rows, collect_rows, write_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse"))


@pytest.fixture
def sources(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "source_id bigint, name_en string"
    )


def test_upsert_writes_only_new_and_changed_rows(warehouse, sources):
    with warehouse.transaction() as transaction:
        transaction.append("law_sources", sources((1, "a"), (2, None)))
    with warehouse.transaction() as transaction:
        assert transaction.upsert(
            "law_sources", sources((1, "a"), (2, "b"), (3, "c"))
        ) == Merged(rows=2, updated=1)
        assert (
            transaction.insert_missing(
                "law_sources", sources((3, "x"), (4, None))
            ).inserted
            == 1
        )
    assert_rows_equal(
        warehouse.tables["law_sources"], [(1, "a"), (2, "b"), (3, "c"), (4, None)]
    )
    assert (
        warehouse.tables.all_writes("law_sources").count() == 5
        and not warehouse.unused_parts()
    )
    compact_tables(warehouse, ["law_sources"])
    assert (
        warehouse.tables.all_writes("law_sources").count() == 4
        and len(warehouse.unused_parts()) == 3
    )


@pytest.mark.parametrize("origin", ["adopted", "written"])
def test_upsert_of_random_keys_has_no_write_amplification(
    warehouse, sources, tmp_path, origin
):
    expected = dict.fromkeys(range(600), "old")
    rng = random.Random(origin)
    if origin == "adopted":
        for n in range(6):
            rows = [{"source_id": 100 * n + i, "name_en": "old"} for i in range(100)]
            write_rows(
                tmp_path / f"given files/law_sources.parquet/{n}.parquet",
                "law_sources",
                rows,
            )
        warehouse.adopt(str(tmp_path / "given files"), ["law_sources"])
    else:
        with warehouse.transaction() as transaction:
            transaction.append("law_sources", sources(*expected.items()))
    for name in ("new", None, "old", "newest"):
        batch = dict.fromkeys([7, *rng.sample(range(650), 40)], name)
        files = warehouse.tables["law_sources"].inputFiles()
        n_rows = warehouse.tables.all_writes("law_sources").count()
        with warehouse.transaction() as transaction:
            transaction.upsert("law_sources", sources(*batch.items()))
        assert set(files) < set(warehouse.tables["law_sources"].inputFiles())
        assert warehouse.tables.all_writes("law_sources").count() - n_rows == len(
            batch.items() - expected.items()
        )
        expected |= batch
        assert_rows_equal(warehouse.tables["law_sources"], expected.items())


def test_deleted_row_is_hidden_and_can_be_reinserted(spark, warehouse):
    for keys in ("ab", "b", "", "ac"):
        rows = [(key, "no_status", None) for key in keys]
        with warehouse.transaction() as transaction:
            new_df = spark.createDataFrame(rows, SCHEMAS["quarantine"].ddl)
            transaction.exchange("quarantine", new_df, transaction.read("quarantine"))
        assert_rows_equal(warehouse.tables["quarantine"], rows)
    with warehouse.transaction() as transaction:
        assert transaction.insert_missing(
            "quarantine", new_df.replace("a", "b")
        ) == Merged(rows=1)
    assert_rows_equal(
        warehouse.tables["quarantine"].select("raw_object_key"), ["a", "b", "c"]
    )


@pytest.mark.parametrize(
    ("most", "pushed"),
    [(1, "GreaterThanOrEqual(source_id,2)"), (2, "Or(EqualTo(source_id,2)")],
)
def test_key_filter_is_pushed_down_to_scans_of_inserted_and_updated_rows(
    warehouse, sources, monkeypatch, most, pushed
):
    monkeypatch.setattr("lawledger.operators.merge.LISTED_IDS", most)
    for batch_df in (
        sources((1, "a"), (2, "b"), (3, "c"), (4, "d")),
        sources((2, "x"), (4, "y")),
    ):
        with warehouse.transaction() as transaction:
            transaction.put("law_sources", batch_df)
    filtered_df = prefilter_with_pushdown(
        warehouse.tables["law_sources"], sources((2, None), (3, None)), "source_id"
    )
    scans = [
        line
        for line in filtered_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .splitlines()
        if "FileScan" in line
    ]
    assert len(scans) == 3 and all(pushed in scan for scan in scans)
    assert_rows_equal(filtered_df, [(2, "x"), (3, "c")])


def test_readers_keep_their_snapshot_and_never_see_failed_transactions(
    spark, warehouse, sources
):
    with warehouse.transaction() as transaction:
        transaction.append("law_sources", sources((1, "a")))
    snapshot = open_tables(spark, warehouse.root.uri)
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as transaction:
        transaction.replace("law_sources", sources((2, "b")))
        raise ZeroDivisionError
    assert_rows_equal(open_tables(spark, warehouse.root.uri)["law_sources"], [(1, "a")])
    with warehouse.transaction() as transaction:
        transaction.put("law_sources", sources((1, "b")))
    assert_rows_equal(open_tables(spark, warehouse.root.uri)["law_sources"], [(1, "b")])
    assert_rows_equal(snapshot["law_sources"], [(1, "a")])


def test_conflicting_write_raises_concurrent_write_error(spark, warehouse, sources):
    second_writer = Warehouse(spark, warehouse.root.uri)
    with warehouse.transaction() as transaction:
        transaction.append("law_sources", sources((1, "first")))
    with pytest.raises(
        ConcurrentWriteError
    ), second_writer.transaction() as transaction:
        transaction.append("law_sources", sources((1, "second")))
    assert_rows_equal(
        open_tables(spark, warehouse.root.uri)["law_sources"], [(1, "first")]
    )


def test_concurrent_writes_to_different_tables_lose_no_commits(spark, warehouse):
    def commit_batches(stream: str) -> None:
        writer = Warehouse(spark, warehouse.root.uri)
        for batch in range(10):
            with writer.transaction() as transaction:
                transaction.parts[stream] = [
                    *transaction.parts.get(stream, []),
                    str(batch),
                ]

    streams = ("a", "b", "c", "d")
    run_concurrently(
        spark, {stream: partial(commit_batches, stream) for stream in streams}
    )
    assert open_tables(spark, warehouse.root.uri).parts == dict.fromkeys(
        streams, list("0123456789")
    )


def test_adopted_files_are_never_modified(warehouse, sources, awkward):
    original_bytes = Path(awkward, "law_sources.parquet").read_bytes()
    warehouse.adopt(awkward, ["law_sources"])
    with warehouse.transaction() as transaction:
        transaction.put("law_sources", sources((1, "renamed")))
    compact_tables(warehouse, ["law_sources"])
    assert_rows_equal(
        warehouse.tables["law_sources"].where("source_id < 5"),
        [(1, "renamed"), (4, "Central Legal Portal")],
    )
    assert Path(awkward, "law_sources.parquet").read_bytes() == original_bytes
    with pytest.raises(ValueError):
        warehouse.adopt(awkward, ["law_sources"])


def test_adopt_raises_for_missing_path(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse.adopt(str(tmp_path / "nowhere"), ["laws"])


def test_lock_prevents_concurrent_runs(warehouse):
    with lock.exclusive_run(warehouse.root):
        for _ in range(2):
            with pytest.raises(lock.AlreadyRunningError), lock.exclusive_run(
                warehouse.root
            ):
                pass
    with lock.exclusive_run(warehouse.root):
        pass


def test_stale_lock_from_killed_run_expires(warehouse, tmp_path):
    warehouse.root.write_text(f"{lock.LOCKS_DIR}/run-killed", "")
    stale_timestamp = time.time() - 2 * lock.ABANDONED_AFTER_SECONDS
    os.utime(
        tmp_path / "a warehouse" / lock.LOCKS_DIR / "run-killed",
        (stale_timestamp, stale_timestamp),
    )
    with lock.exclusive_run(warehouse.root):
        pass
    assert list(warehouse.root.modified(lock.LOCKS_DIR)) == ["run-killed"]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_raw_folder_round_trip_preserves_text(spark, path, tmp_path):
    objects = read_rows(path, "bronze_objects")
    root = str(tmp_path)
    assert write_raw_folder(open_tables(spark, path)["bronze_objects"], root) == len(
        objects
    )
    expected = [
        (key, parse_key_date(key), key.split("/")[1], len(text.encode()), text, True)
        for key, text in ((row.raw_object_key, row.raw_text or "") for row in objects)
        if key.endswith("/raw.txt")
    ]
    assert_rows_equal(read_raw_folder(spark, root), expected)
    for day in (date(2026, 10, 3), date(1999, 1, 1)):
        assert_rows_equal(
            read_raw_folder(spark, root, day),
            [row for row in expected if row[1] == day],
        )


def test_read_partition_count_scales_with_document_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lawledger.sources.raw_folder.DOCUMENTS_PER_TASK", 2)
    n_partitions = spark.sparkContext.defaultParallelism + 3
    for n in range(2 * n_partitions):
        (tmp_path / f"2026-10-01/{n}").mkdir(parents=True)
    assert read_raw_folder(spark, str(tmp_path)).rdd.getNumPartitions() == n_partitions


def test_inventory_splits_date_across_partitions_without_directory_listing(
    spark, archive, tmp_path, monkeypatch
):
    objects_df = open_tables(spark, archive)["bronze_objects"]
    root = str(tmp_path / "tree")
    day = date(2026, 10, 3)
    write_raw_folder(objects_df, root)
    expected = {
        date_filter: collect_rows(read_raw_folder(spark, root, date_filter))
        for date_filter in (None, day)
    }
    missing_file_df = spark.createDataFrame(
        [("2026-10-03/lost/raw.txt",)], "raw_object_key string"
    )
    for keys_df in (objects_df, objects_df, missing_file_df):
        write_inventory(keys_df, str(tmp_path / "inventory"))

    monkeypatch.delattr("lawledger.sources.raw_folder.list_documents")
    for date_filter, rows in expected.items():
        actual = read_raw_folder(
            spark, root, date_filter, spark.read.parquet(str(tmp_path / "inventory"))
        )
        assert_rows_equal(actual, rows)
    partition_ids = [
        partition_id
        for _, partition_id in sorted(
            collect_rows(actual.selectExpr("raw_object_key", "spark_partition_id()"))
        )
    ]
    assert partition_ids == sorted(partition_ids) and len(set(partition_ids)) > 1


def test_invalid_utf8_file_is_reported(warehouse, tmp_path):
    # Synthetic bytes that are deliberately invalid UTF-8.
    (tmp_path / "2026-10-01/a").mkdir(parents=True)
    (tmp_path / "2026-10-01/a/raw.txt").write_bytes(b"\xd8\xff")
    (tmp_path / "raw.txt").write_text("not below a folder")
    key = "2026-10-01/a/raw.txt"
    assert_rows_equal(
        scan_raw_folder(warehouse, str(tmp_path)),
        [(key, date(2026, 10, 1), "a", 2, None)],
    )
    assert_rows_equal(warehouse.tables["unreadable_files"], [(key, 2)])


def test_write_raw_folder_rejects_path_traversal(spark, tmp_path):
    objects_df = spark.createDataFrame(
        [("../outside/raw.txt", "x")], "raw_object_key string, raw_text string"
    )
    with pytest.raises(PythonException, match="not a path below the root"):
        write_raw_folder(objects_df, str(tmp_path / "root"))
    assert not (tmp_path / "outside").exists()
