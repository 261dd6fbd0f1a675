"""Test looking up, extracting and diffing the history of individual laws. All laws and texts are synthetic."""

from datetime import date

import pytest
from lawledger.history.comparisons import diff_between_dates, find_reverted_wordings
from lawledger.operators import merge
from lawledger.plans.compact import import_bucketed_history
from lawledger.plans.extract import filter_history_by_laws
from lawledger.plans.load import register_source
from lawledger.sources.parts import scan_parts
from lawledger.sources.schemas import HISTORY_SCHEMAS
from lawledger.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, read_rows
from tests.test_filed_history import law_page, load_texts


@pytest.fixture(scope="module")
def filed(spark, tmp_path_factory) -> Warehouse:
    """Return a bucketed warehouse: law 7 is amended twice, law 8 is amended then reverted, law 20 appears on day 2."""
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("filed") / "an archive"), n_buckets=5
    )
    register_source(warehouse, "Central Legal Portal")
    load_texts(warehouse, 1, *map(law_page, range(20)))
    load_texts(warehouse, 2, law_page(7, "ج"), law_page(8, "ج"), law_page(20))
    load_texts(
        warehouse,
        5,
        law_page(7, "د"),
        f"عدد الزيارات 2\n{law_page(8)}",
        law_page(20, "ج"),
    )
    return warehouse


def test_diff_ignores_intermediate_versions_and_laws_added_after_start_date(filed):
    def diff_days(start_day: int, end_day: int):
        changes_df = diff_between_dates(
            filed.tables, date(2026, 10, start_day), date(2026, 10, end_day)
        )
        return changes_df.select("change_type", "old_wording", "new_wording")

    assert_rows_equal(diff_days(1, 5), [("Updated", "ب", "د")])
    assert_rows_equal(
        diff_days(2, 9),
        [("Updated", "ج", "د"), ("Updated", "ج", "ب"), ("Updated", "ب", "ج")],
    )
    assert_rows_equal(diff_days(2, 4), [])
    with pytest.raises(ValueError, match="lies after"):
        diff_days(5, 1)


def test_reverted_wording_reuses_existing_revision(filed):
    reverted_df = find_reverted_wordings(filed.tables)
    assert_rows_equal(
        reverted_df.select("n_versions_away", "days_away", "is_same_revision"),
        [(1, 3, True)],
    )


def test_bucket_pruning_skips_listing_other_partitions(spark, filed):
    links_df = filed.tables.in_buckets([3])["article_versions"]
    input_files = (
        links_df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .relation()
        .location()
        .inputFiles()
    )
    assert {file.split("/")[-2] for file in input_files} == {"law_bucket=3"}
    assert_rows_equal(
        links_df,
        filed.tables.filed("article_versions")
        .where("law_bucket = 3")
        .select(links_df.columns),
    )
    assert filed.tables.in_buckets([])["article_versions"].isEmpty()
    with pytest.raises(Exception, match="does not exist"):
        scan_parts(
            spark,
            HISTORY_SCHEMAS["chapters"],
            [f"{filed.root.uri}/chapters/by_law=gone/is_update=false"],
            [3],
        )


@pytest.mark.parametrize("most_ids", [2000, 0])
def test_filter_by_laws_keeps_all_related_rows_and_excludes_orphans(
    spark, awkward, monkeypatch, most_ids
):
    def read_matching_rows(table: str, **parents: list) -> list:
        parent_ids = {
            column: {getattr(row, column) for row in parent_rows}
            for column, parent_rows in parents.items()
        }
        return [
            row
            for row in read_rows(awkward, table)
            if all(getattr(row, name) in parent_ids[name] for name in parent_ids)
        ]

    expected = {"laws": read_matching_rows("laws")[::2]}
    expected |= {
        name: read_matching_rows(name, law_id=expected["laws"])
        for name in ("law_versions", "chapters")
    }
    versions = expected["law_versions"]
    expected["articles"] = read_matching_rows(
        "articles", chapter_id=expected["chapters"]
    )
    expected["article_versions"] = read_matching_rows(
        "article_versions", law_version_id=versions, article_id=expected["articles"]
    )
    expected["extraction_statuses"] = read_matching_rows(
        "extraction_statuses", law_version_id=versions
    )
    expected["processed_objects"] = read_matching_rows(
        "processed_objects", raw_object_key=versions
    )
    assert expected["article_versions"]

    warehouse = Warehouse.trial(spark)
    import_bucketed_history(warehouse, awkward)
    monkeypatch.setattr(merge, "LISTED_IDS", most_ids)
    monkeypatch.setattr(merge, "BROADCAST_HASHES", most_ids)
    requested_ids = [(law.law_id,) for law in expected["laws"]] * 2 + [(None,), (-1,)]
    filtered_tables = filter_history_by_laws(
        warehouse.tables, spark.createDataFrame(requested_ids, "law_id bigint")
    )
    for name, expected_rows in expected.items():
        assert_rows_equal(
            filtered_tables[name], [tuple(vars(row).values()) for row in expected_rows]
        )
