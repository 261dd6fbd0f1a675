"""Data skipping tests: a small batch reads only the rows it needs, even from files dominated by unrelated data.

The laws are synthetic. Parquet pages that a job must skip are overwritten with random bytes, so reading one fails.
"""

import os
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lawledger.history.writers import LinkMergeResult
from lawledger.operators.merge import prefilter_with_pushdown
from lawledger.plans.compact import compact_tables, import_bucketed_history
from lawledger.plans.extract import filter_history_by_laws
from lawledger.plans.refresh import refresh_after_loads, refresh_star_schema
from lawledger.sources.parts import scan_parts
from lawledger.sources.schemas import (
    LAW_BUCKETED_TABLES,
    HISTORY_SCHEMAS,
    SCHEMAS,
    STAR_SCHEMAS,
)
from lawledger.sources.warehouse import Merged, Warehouse
from tests.plain.page import FEMININE_ORDINALS, NO_CHAPTERS
from tests.samples import SOURCES, articles, page
from tests.support import assert_rows_equal, collect_rows, settings
from tests.test_filed_history import list_table_files, load_texts

N_VERSIONS = 30_000
SMALL_LAWS = (1, 3)
# For each table, a column with unique values that the jobs must read.
REQUIRED_COLUMNS = {
    "law_versions": "page_hash",
    "extraction_statuses": "extraction_id",
    "articles": "article_id",
    "article_versions": "content_hash",
    "processed_objects": "raw_object_key",
    "dim_articles": "content_ar",
    "fact_article_changes": "article_id",
}


@contextmanager
def spoiled_in_the_middle(warehouse: Warehouse, names: Iterable[str]):
    """Temporarily corrupt the middle third of a required column chunk in each table's largest file."""
    originals: dict[Path, bytes] = {}
    try:
        for name in names:
            file = max(list_table_files(warehouse, name), key=os.path.getsize)
            content, metadata = originals.setdefault(
                file, file.read_bytes()
            ), pq.read_metadata(file)
            chunk = metadata.row_group(0).column(
                metadata.schema.names.index(REQUIRED_COLUMNS[name])
            )
            size = chunk.total_compressed_size // 3
            start = chunk.data_page_offset + size
            file.write_bytes(
                content[:start] + os.urandom(size) + content[start + size :]
            )
            with pytest.raises(Exception, match="FAILED_READ_FILE"):
                warehouse.tables[name].agg(F.max(REQUIRED_COLUMNS[name])).collect()
        yield
    finally:
        for file, content in originals.items():
            file.write_bytes(content)


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory) -> Warehouse:
    """Build a skewed warehouse with three single-article laws in one bucket.

    Every version changes the article text, and all but two versions belong to law 2.
    """
    versions_df = (
        spark.range(N_VERSIONS)
        .orderBy(F.hash("id"))
        .selectExpr(
            "case id when 10000 then 1 when 20000 then 3 else 2 end as law_id",
            "if(id in (10000, 20000), 1, id + 1) as version_number",
            *(
                f"id as {name}"
                for name in (
                    "law_version_id",
                    "extraction_id",
                    "article_id",
                    "article_version_id",
                )
            ),
            *(
                f"null as {name}"
                for name in (
                    "status_id",
                    "effective_date",
                    "title_en",
                    "content_en",
                    "detected_rule",
                )
            ),
            "md5(string(id)) as content_ar",
            "sha2(md5(string(id)), 256) as content_hash",
            "sha2(string(id), 256) as page_hash",
            "concat('2026-10-05/', md5(string(id)), '/raw.txt') as raw_object_key",
            "id not in (0, 10000, 20000) as is_changed",
            "date '2026-10-05' as collected_at",
            "'effective_date' as field_name",
            "'NOT_FOUND' as extraction_status",
            "'NO_RECOGNIZED_RULE' as reason",
            f"'المادة {FEMININE_ORDINALS[0]}' as title_ar",
        )
    )
    laws_df = spark.range(1, 4).selectExpr(
        "id as law_id",
        "id as chapter_id",
        f"{SOURCES[0]['source_id']} as source_id",
        "concat('نظام ', id) as title_ar",
        "date '2024-01-10' as issue_date",
        "date '2026-10-05' as collected_at",
        *(
            f"null as {name}"
            for name in (
                "title_en",
                "issue_date_hijri",
                "publication_date",
                "publication_date_hijri",
            )
        ),
    )
    unbucketed_dir = tmp_path_factory.mktemp("plain")
    tables = dict.fromkeys(
        HISTORY_SCHEMAS, versions_df.withColumn("chapter_id", col("law_id"))
    ) | {
        "law_sources": spark.createDataFrame(
            SOURCES, HISTORY_SCHEMAS["law_sources"].ddl
        ),
        "law_statuses": spark.createDataFrame([], HISTORY_SCHEMAS["law_statuses"].ddl),
        "laws": laws_df,
        "chapters": laws_df.withColumn("title_ar", lit(NO_CHAPTERS)),
    }
    for name, df in tables.items():
        typed_columns = (
            col(column).cast(data_type)
            for column, data_type in HISTORY_SCHEMAS[name].types.items()
        )
        df.select(*typed_columns).write.parquet(str(unbucketed_dir / f"{name}.parquet"))

    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("lopsided")), n_buckets=1)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        import_bucketed_history(warehouse, str(unbucketed_dir))
        refresh_after_loads(warehouse)
        compact_tables(warehouse, ["processed_objects", *STAR_SCHEMAS])
    return warehouse


@pytest.mark.parametrize("at_each_end", [1, 15, 500])
def test_star_schema_lookup_skips_rows_between_requested_keys(
    spark, lopsided, at_each_end
):
    boundary_keys = [
        (2, n, n)
        for step in range(1, at_each_end + 1)
        for n in (3 * step, N_VERSIONS - 3 * step)
    ]
    keys_df = spark.createDataFrame(boundary_keys, SCHEMAS["changed_history"].ddl)
    with spoiled_in_the_middle(
        lopsided, ["articles", "dim_articles", "fact_article_changes"]
    ):
        assert not any(
            result.rows
            for result in refresh_star_schema(lopsided, keys=keys_df).values()
        )


def test_extract_skips_large_law_in_same_bucket(spark, lopsided):
    with spoiled_in_the_middle(lopsided, REQUIRED_COLUMNS.keys() & LAW_BUCKETED_TABLES):
        filtered_tables = filter_history_by_laws(
            lopsided.tables, spark.createDataFrame(zip(SMALL_LAWS), "law_id bigint")
        )
        assert [
            len(filtered_tables[name].collect()) for name in LAW_BUCKETED_TABLES
        ] == [2] * len(LAW_BUCKETED_TABLES)


def test_load_and_refresh_skip_large_law_in_same_bucket(spark, lopsided):
    warehouse = Warehouse.trial(
        spark, lopsided.root.uri, [*HISTORY_SCHEMAS, *STAR_SCHEMAS, "last_ids"]
    )
    refresh_after_loads(warehouse)
    with spoiled_in_the_middle(lopsided, REQUIRED_COLUMNS.keys() & HISTORY_SCHEMAS):
        load_results = load_texts(
            warehouse,
            6,
            *(page(*articles("نص معدل"), title=f"نظام {n}") for n in SMALL_LAWS),
        )
        refresh_results = refresh_after_loads(warehouse)
    assert (load_results["laws"], load_results["article_versions"]) == (
        Merged(0),
        LinkMergeResult(rows=2, flagged=2),
    )
    assert (
        refresh_results["dim_articles"],
        refresh_results["fact_article_changes"],
    ) == (Merged(2), Merged(2))
    assert not any(result.rows for result in refresh_star_schema(warehouse).values())


@pytest.mark.parametrize("at_each_end", [1, 15, 500])
def test_late_arriving_keys_do_not_trigger_full_range_scan(
    spark, lopsided, at_each_end
):
    keys = sorted(collect_rows(processed := lopsided.tables["processed_objects"]))
    boundary_keys = keys[:at_each_end] + keys[-at_each_end:]
    with spoiled_in_the_middle(lopsided, ["processed_objects"]):
        assert_rows_equal(
            prefilter_with_pushdown(
                processed,
                spark.createDataFrame(boundary_keys, processed.schema),
                "raw_object_key",
            ),
            boundary_keys,
        )


@pytest.mark.parametrize(("most_listed", "n_versions"), [(2, 2), (1, N_VERSIONS)])
def test_law_lookup_reads_whole_buckets_above_id_list_limit(
    spark, lopsided, monkeypatch, most_listed, n_versions
):
    monkeypatch.setattr("lawledger.operators.merge.LISTED_IDS", most_listed)
    pruned_tables = lopsided.tables.of_laws(
        spark.createDataFrame(zip([*SMALL_LAWS, 1, None]), "law_id bigint")
    )
    assert pruned_tables["law_versions"].count() == n_versions


def test_bucket_pruning_handles_full_law_id_range(spark, tmp_path):
    law_ids = [-(2**63), -1, 0, 5, 5 + 7 * 2**40, 2**63 - 1, *range(100, 400)]
    chapters_df = spark.createDataFrame(
        [(n, law_id, None, "x") for n, law_id in enumerate(law_ids)],
        HISTORY_SCHEMAS["chapters"].ddl,
    )
    warehouse = Warehouse(spark, str(tmp_path), n_buckets=7)
    with warehouse.transaction() as transaction:
        transaction.append("chapters", chapters_df)
    for lookup_df in (
        chapters_df.where("chapter_id < 6"),
        chapters_df.where("chapter_id < 6 or law_id % 3 = 0"),
    ):
        assert_rows_equal(warehouse.tables.of_laws(lookup_df)["chapters"], lookup_df)


def test_bucketed_rows_without_law_id_are_never_pruned(spark, tmp_path):
    part = tmp_path / "articles" / "by_law=a" / "is_update=false"
    schema = HISTORY_SCHEMAS["articles"]
    rows = [(7, 1, None, None, None, "نص")]
    spark.createDataFrame(rows, schema.ddl).write.parquet(str(part / "law_bucket=0"))
    assert_rows_equal(
        scan_parts(spark, schema, [str(part)], buckets=[0], slots=[13]), rows
    )


@pytest.mark.parametrize("most_listed", [2, 100])
def test_pushdown_prefilter_handles_arbitrary_string_keys(
    spark, tmp_path, monkeypatch, most_listed
):
    monkeypatch.setattr("lawledger.operators.merge.LISTED_IDS", most_listed)
    lookup_keys = [
        b"",
        b"it's",
        b"a\\b",
        b"${x}",
        "نظام 😀".encode(),
        b"\xff\x00",
        *(b"%d" % n for n in range(20)),
    ]
    keys_df = spark.createDataFrame(
        zip([*lookup_keys, None, b"other"]), "key binary"
    ).selectExpr("string(key) as key")
    keys_df.write.parquet(str(tmp_path / "texts"))
    stored_df = spark.read.parquet(str(tmp_path / "texts"))
    filtered_df = prefilter_with_pushdown(
        stored_df, keys_df.where("not key <=> 'other'"), "key"
    ).selectExpr("binary(key)")
    assert_rows_equal(
        filtered_df, zip(lookup_keys + [b"other"] * (most_listed < len(lookup_keys)))
    )
    assert prefilter_with_pushdown(
        stored_df, keys_df.where("key is null"), "key"
    ).isEmpty()
