"""Verify that loads and refreshes minimize shuffling of article text and hashes. All laws and hashes are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, length
from pyspark.sql.readwriter import DataFrameWriter

from lawledger.catalog import reports
from lawledger.functions.text import pack_fingerprint, unpack_fingerprint
from lawledger.operators.merge import prefilter_by_keys
from lawledger.operators.ordered import BLOCK_WIDTH, along, max_preceding_by_range
from lawledger.plans.compact import compact_tables
from lawledger.plans.load import load_pages, match_pending
from lawledger.plans.refresh import refresh_star_schema
from lawledger.reporting.star import build_dim_articles
from lawledger.sources.schemas import LAW_BUCKETED_TABLES, HISTORY_SCHEMAS, SCHEMAS
from lawledger.sources.warehouse import Merged, Transaction, Warehouse
from lawledger.streaming.pages import start_load
from lawledger.streaming.runner import Feed
from tests.plain.page import digest
from tests.samples import SOURCES, articles, page, stored
from tests.support import assert_rows_equal, settings, write_tables
from tests.test_filed_history import list_table_files, load_texts
from tests.test_plans import collect_plan_nodes

ARTICLE_TEXTS = [f"نص {n}" for n in range(10)]
AMENDED_PAGE = page(*articles("نص معدل", *ARTICLE_TEXTS[1:]))


@pytest.fixture(scope="module")
def amended(spark, tmp_path_factory) -> str:
    """Return the path to a history with one single-version law and a pending page that amends its first article."""
    warehouse = Warehouse.trial(
        spark,
        write_tables(tmp_path_factory.mktemp("sources"), law_sources=SOURCES),
        HISTORY_SCHEMAS,
    )
    load_texts(warehouse, 1, page(*articles(*ARTICLE_TEXTS)))
    history = {
        name: warehouse.tables[name].toArrow().to_pylist() for name in HISTORY_SCHEMAS
    }
    return write_tables(
        tmp_path_factory.mktemp("amended"),
        bronze_objects=[stored(2, "0", AMENDED_PAGE)],
        **history,
    )


@pytest.fixture
def shuffles(spark, amended, monkeypatch):
    """Record the schema of every shuffle in a test's Parquet writes, with automatic broadcast joins disabled."""
    shuffle_schemas = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        shuffle_schemas.extend(get_shuffle_schemas(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shuffle_schemas


def get_shuffle_schemas(df) -> list[str]:
    nodes = collect_plan_nodes(df._jdf.queryExecution().executedPlan())
    return [
        node.schema().catalogString() for node in nodes if node.nodeName() == "Exchange"
    ]


def having(shuffle_schemas: list[str], *columns: str) -> int:
    return sum(
        all(re.search(rf"\b{column}\b", schema) for column in columns)
        for schema in shuffle_schemas
    )


def test_packing_round_trips_any_text_and_halves_fingerprint_size(spark):
    edge_cases = [
        "",
        "x" * 32,
        "ab" * 16,
        digest("أ").upper(),
        digest("أ") + "\n",
        "\0" * 40,
        "نص",
    ]
    df = spark.createDataFrame(zip([digest("أ"), None, *edge_cases]), "text string")
    packed = pack_fingerprint(col("text"))
    assert df.where(~unpack_fingerprint(packed).eqNullSafe(col("text"))).isEmpty()
    assert_rows_equal(df.where(length(packed) == 32), [(digest("أ"),)])


def test_prefilter_drops_most_unmatched_rows_above_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr("lawledger.operators.merge.BROADCAST_HASHES", 300)
    candidate_ids = {
        row_id
        for (row_id,) in prefilter_by_keys(
            spark.range(50_000), spark.range(0, 50_000, 50), ["id"]
        ).collect()
    }
    assert candidate_ids >= set(range(0, 50_000, 50)) and len(candidate_ids) < 2000


def test_explicit_extent_does_not_change_window_results(spark):
    positions_by_law = {
        1: [1, 2],
        2: [1, BLOCK_WIDTH - 1, BLOCK_WIDTH],
        3: [-1, 0],
        4: [None, 1],
        None: [5, 5 * BLOCK_WIDTH],
    }
    df = spark.createDataFrame(
        [(law, "x", n) for law in positions_by_law for n in positions_by_law[law]],
        "law int, place string, n int",
    )
    preceding_max = max_preceding_by_range(col("n"))
    with_extent = along(
        df, ["law", "place"], "n", extent=df.drop("place"), last=preceding_max
    )
    assert_rows_equal(with_extent, along(df, ["law", "place"], "n", last=preceding_max))


def test_streaming_load_shuffles_unpacked_hashes_only_for_bucketed_writes(
    spark, amended, shuffles
):
    warehouse = Warehouse.trial(spark, amended, HISTORY_SCHEMAS)
    start_load(warehouse, Feed(amended)).awaitTermination()
    assert (
        having(shuffles, "content_hash:string")
        == having(shuffles, "content_hash:string", "law_bucket")
        == 2
    )
    assert_rows_equal(
        warehouse.tables["article_versions"].where("is_changed").select("content_hash"),
        [(digest("نص معدل"),)],
    )
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_table_files(warehouse, *LAW_BUCKETED_TABLES)
    }
    assert codecs == {"ZSTD"}


def test_compacting_links_shuffles_unpacked_hashes_once(spark, amended, shuffles):
    warehouse = Warehouse.trial(spark, amended, HISTORY_SCHEMAS)
    links_before = warehouse.tables["article_versions"]
    compact_tables(warehouse, ["article_versions"])
    assert having(shuffles, "content_hash:string") == 1
    assert_rows_equal(warehouse.tables["article_versions"], links_before)


def test_full_refresh_upserts_only_stale_article_rows(spark, amended, monkeypatch):
    warehouse = Warehouse.trial(spark, amended, HISTORY_SCHEMAS)
    upsert_counts = {}
    original_upsert = Transaction.upsert
    expected = build_dim_articles(warehouse.tables)
    stale_df = expected.where("content_ar != 'نص 0'").replace(
        {"نص 1": "نص قديم", "نص 2": None}, subset="content_ar"
    )
    stale_regulation_id = expr("if(content_ar = 'نص 3', -1, regulation_id)")
    with warehouse.transaction() as transaction:
        transaction.replace(
            "dim_articles", stale_df.withColumn("regulation_id", stale_regulation_id)
        )

    def spy_upsert(transaction, name, rows, stored=None):
        upsert_counts[name] = rows.count()
        return original_upsert(transaction, name, rows, stored)

    monkeypatch.setattr(Transaction, "upsert", spy_upsert)
    assert refresh_star_schema(warehouse)["dim_articles"] == Merged(rows=4, updated=3)
    assert upsert_counts["dim_articles"] == 4
    assert_rows_equal(warehouse.tables["dim_articles"], expected)


def test_large_load_avoids_shuffling_most_existing_article_text(
    spark, amended, monkeypatch
):
    monkeypatch.setattr("lawledger.operators.merge.BROADCAST_HASHES", 20)
    pages = [
        stored(2, str(n), page(*articles(f"نص معدل {n}", *ARTICLE_TEXTS[1:])))
        for n in range(50)
    ]
    objects = spark.createDataFrame(pages, SCHEMAS["bronze_objects"].ddl)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        merge, *_ = match_pending(
            Warehouse.trial(spark, amended, HISTORY_SCHEMAS).tables,
            objects,
            None,
            SOURCES[0]["name_en"],
        )
        new_revisions = merge.new_revisions()
        assert {row.wording for row in new_revisions.collect()} == {
            f"نص معدل {n}" for n in range(50)
        }
    exchanges = [
        node
        for node in collect_plan_nodes(
            new_revisions._jdf.queryExecution().executedPlan()
        )
        if node.nodeName() == "Exchange"
    ]
    assert (
        50
        <= max(
            node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
        )
        < 75
    )


def test_versions_of_many_small_laws_are_matched_and_numbered_in_five_shuffles(
    spark, amended, shuffles, monkeypatch
):
    monkeypatch.setattr("lawledger.operators.ordered.CROWDED_ROWS", 2)
    texts = [
        page(*articles(article_text), title=f"نظام {law}")
        for law in "أبج"
        for article_text in ARTICLE_TEXTS[:2]
    ]
    objects = spark.createDataFrame(
        [stored(2, str(n), x) for n, x in enumerate(texts)],
        SCHEMAS["bronze_objects"].ddl,
    )
    merge, *_ = match_pending(
        Warehouse.trial(spark, amended, HISTORY_SCHEMAS).tables,
        objects,
        None,
        SOURCES[0]["name_en"],
    )
    expected = [(digest(text), n % 2 + 1) for n, text in enumerate(texts)]
    assert_rows_equal(merge.versions.select("page_hash", "version_number"), expected)
    assert having(shuffles, "page_hash", "load_order") == 5


def test_retry_does_not_shuffle_quarantined_text(spark, amended, shuffles):
    warehouse = Warehouse.trial(spark, amended, HISTORY_SCHEMAS)
    objects = spark.createDataFrame(
        [stored(2, str(n), "نص") for n in range(2)], SCHEMAS["bronze_objects"].ddl
    )
    load_pages(warehouse, objects, only=["law_statuses"])
    shuffles.clear()
    assert load_pages(warehouse, objects.limit(1), only=["law_statuses"]).written[
        "quarantine"
    ] == Merged(0)
    assert having(shuffles, "reason", "raw_text") == 0
    assert warehouse.tables["quarantine"].count() == 2


def test_law_above_page_list_limit_is_linked_correctly(spark, amended, monkeypatch):
    monkeypatch.setattr("lawledger.history.merge.LISTED_PAGES", 2)
    contents = [("نظام أ", ARTICLE_TEXTS[n : n + 2]) for n in range(3)] + [
        ("نظام ب", ARTICLE_TEXTS[n : n + 2]) for n in range(2)
    ]
    texts = [
        page(*articles(*article_texts), title=title)
        for title, article_texts in contents
    ]
    load_texts(warehouse := Warehouse.trial(spark, amended, ["law_sources"]), 2, *texts)
    links = warehouse.tables["article_versions"].join(
        warehouse.tables["law_versions"], "law_version_id"
    )
    links = links.join(warehouse.tables["articles"], "article_id")
    expected = [
        (digest(text), article_text)
        for text, (_, article_texts) in zip(texts, contents)
        for article_text in article_texts
    ]
    assert_rows_equal(links.select("page_hash", "content_ar"), expected)


def test_preview_shuffles_only_links_and_text_of_updated_articles(spark, amended):
    texts = [AMENDED_PAGE, page(*articles(*ARTICLE_TEXTS), title="نظام آخر")]
    objects = spark.createDataFrame(
        [stored(2, str(n), x) for n, x in enumerate(texts)],
        SCHEMAS["bronze_objects"].ddl,
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        merge, *_ = match_pending(
            Warehouse.trial(spark, amended, HISTORY_SCHEMAS).tables,
            objects,
            None,
            SOURCES[0]["name_en"],
        )
        links = merge.rewordings()
        article_texts = merge.wordings(links)
        assert [link.last.version_number for link in links.collect()] == [1]
        assert [row.wording for row in article_texts.collect()] == ["نص معدل"]
    for df, max_shuffle_records in (links, 2), (article_texts, 1):
        exchanges = [
            node
            for node in collect_plan_nodes(df._jdf.queryExecution().executedPlan())
            if node.nodeName() == "Exchange"
        ]
        assert (
            max(
                node.metrics().apply("shuffleRecordsWritten").value()
                for node in exchanges
            )
            == max_shuffle_records
        )
