"""History audits for referential integrity, duplicate keys, change flags, interrupted loads, titles and dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, nullif, regexp_extract, struct

from lawledger.functions.hijri import hijri_to_gregorian
from lawledger.functions.ordinals import (
    ARTICLE_NUMBERING,
    CHAPTER_NUMBERING,
    NumberingScheme,
)
from lawledger.functions.text import fingerprint
from lawledger.history.links import get_article_keys, flag_changes
from lawledger.history.versions import with_running_aggregates, version_struct
from lawledger.operators.frames import skew_join, union_all
from lawledger.operators.ordered import max_preceding, min_following
from lawledger.sources.scratch import materialize
from lawledger.sources.tables import open_tables

# Deduplication keys for insert-if-absent loads. Article content is compared by fingerprint.
NATURAL_KEYS = {
    "laws": ("source_id", "title_ar", "issue_date"),
    "law_versions": ("law_id", "page_hash"),
    "extraction_statuses": ("law_version_id", "field_name"),
    "chapters": ("law_id", "title_ar"),
    "articles": ("chapter_id", "title_ar", "content_ar"),
    "article_versions": ("article_id", "law_version_id"),
}


def natural_key(table_name: str) -> Column:
    """Return the table's natural key as a struct, which makes comparisons of its columns null-safe."""
    columns = NATURAL_KEYS[table_name]
    return struct(
        *(
            fingerprint(col(name)).alias(name) if name == "content_ar" else name
            for name in columns
        )
    )


def link_integrity(spark: SparkSession, path: str) -> DataFrame:
    """Return links whose article or version is missing, or whose article and version belong to different laws."""
    history = open_tables(spark, path)
    article_keys = get_article_keys(history["articles"], history["chapters"])
    versions = history["law_versions"].selectExpr(
        "law_version_id", "law_id as version_law_id"
    )
    return (
        history["article_versions"]
        .join(
            article_keys.selectExpr("article_id", "law_id as article_law_id"),
            "article_id",
            "left",
        )
        .join(versions, "law_version_id", "left")
        .selectExpr(
            "article_version_id",
            "case when article_law_id is null then 'missing_article'"
            " when version_law_id is null then 'missing_version'"
            " when article_law_id != version_law_id then 'law_mismatch' end as violation",
            "article_law_id",
            "version_law_id",
        )
        .where("violation is not null")
    )


def duplicate_natural_keys(spark: SparkSession, path: str) -> DataFrame:
    """Return rows that duplicate the natural key of a row with a lower id, which the loads should have prevented."""
    history = open_tables(spark, path)

    def find_duplicates(table_name: str) -> DataFrame:
        table = history[table_name]
        keyed_rows = table.select(
            col(table.columns[0]).alias("row_id"), natural_key(table_name).alias("key")
        )
        key_counts = keyed_rows.groupBy("key").agg(
            F.min("row_id").alias("first_id"), count("*").alias("n_rows")
        )
        duplicates = skew_join(keyed_rows, key_counts.where("n_rows > 1"), "key").where(
            "row_id > first_id"
        )
        return duplicates.selectExpr(
            f"'{table_name}' as table_name", "row_id", "first_id", "n_rows"
        )

    return union_all(map(find_duplicates, NATURAL_KEYS))


def change_detection_audit(spark: SparkSession, path: str) -> DataFrame:
    """Return links whose stored content hash or change flag differs from the recomputed value."""
    history = open_tables(spark, path)
    expected_hash = fingerprint(col("content_ar")).alias("expected_hash")
    # Materialize because `flag_changes` scans its input three times. Keep the expected hash only on a mismatch.
    links = materialize(
        history["article_versions"]
        .join(
            get_article_keys(history["articles"], history["chapters"], expected_hash),
            "article_id",
        )
        .join(
            history["law_versions"].select("law_version_id", "version_number"),
            "law_version_id",
        )
        .withColumn("other_hash", nullif("expected_hash", "content_hash"))
        .drop("article_id", "law_version_id", "status_id", "expected_hash")
    )
    audited_links = flag_changes(links, "expected_changed").selectExpr(
        "article_version_id",
        "coalesce(other_hash, content_hash) as expected_hash",
        "expected_changed",
        "other_hash is not null as hash_wrong",
        "is_changed != expected_changed as flag_wrong",
    )
    return audited_links.where("hash_wrong or flag_wrong")


def interrupted_loads(spark: SparkSession, path: str) -> DataFrame:
    """Return versions whose object key was never marked as processed, and whether their page can be reloaded."""
    tables = open_tables(spark, path)
    link_counts = (
        tables["article_versions"]
        .groupBy("law_version_id")
        .agg(count("*").alias("n_links"))
    )
    versions = (
        tables["law_versions"]
        .join(link_counts, "law_version_id", "left")
        .fillna({"n_links": 0})
    )
    text_flags = tables["bronze_objects"].selectExpr(
        "raw_object_key", "raw_text is not null as has_text"
    )
    return (
        with_running_aggregates(
            versions,
            previous=max_preceding(version_struct("n_links")),
            next=min_following(version_struct()),
        )
        .join(tables["processed_objects"], "raw_object_key", "left_anti")
        .join(text_flags, "raw_object_key", "left")
        .selectExpr(
            "law_version_id",
            "law_id",
            "raw_object_key",
            "n_links",
            "previous.n_links as previous_links",
            "next is null as is_current",
            "coalesce(has_text, false) as can_reload",
        )
    )


def hijri_date_conversion(spark: SparkSession, path: str) -> DataFrame:
    """Convert each law's Hijri dates with the Umm al-Qura calendar and report the deviation from the printed dates."""
    dates = open_tables(spark, path)["laws"].selectExpr(
        "law_id",
        "stack(2, 'issue', issue_date_hijri, issue_date, 'publication', publication_date_hijri, publication_date)"
        " as (date_kind, hijri_text, printed_date)",
    )
    year, month, day = (
        regexp_extract(
            "hijri_text", r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})", group
        ).try_cast("int")
        for group in (1, 2, 3)
    )
    converted = dates.where("hijri_text is not null").withColumn(
        "converted_date", hijri_to_gregorian(year, month, day)
    )
    return converted.withColumn(
        "deviation_days", datediff("converted_date", "printed_date")
    ).drop("printed_date")


def article_ordinal_titles(spark: SparkSession, path: str) -> DataFrame:
    """Return the canonical title for each article number and the count of revisions with that title."""
    titles = open_tables(spark, path)["articles"].selectExpr("title_ar as title")
    return _count_title_usage(titles, ARTICLE_NUMBERING).toDF(
        "article_number", "title_ar", "n_revisions"
    )


def chapter_ordinal_titles(spark: SparkSession, path: str) -> DataFrame:
    """Return the canonical title prefix for each chapter number and the count of chapters with that prefix."""
    titles = open_tables(spark, path)["chapters"].selectExpr(
        "substring_index(title_ar, ':', 1) as title"
    )
    return _count_title_usage(titles, CHAPTER_NUMBERING).toDF(
        "chapter_number", "title_prefix", "n_chapters"
    )


def _count_title_usage(titles: DataFrame, numbering: NumberingScheme) -> DataFrame:
    numbers = titles.sparkSession.range(
        1, numbering.highest + 1, numPartitions=1
    ).selectExpr("int(id) as number")
    canonical_titles = numbers.withColumn("title", numbering.title(col("number")))
    title_counts = canonical_titles.join(
        titles.groupBy("title").count(), "title", "left"
    )
    return title_counts.selectExpr("number", "title", "coalesce(count, 0)")
