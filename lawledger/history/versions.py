"""Helpers for ordering a law's versions and querying its current version."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, struct

from lawledger.functions.expressions import typed_literal
from lawledger.operators.frames import distinct_after_join
from lawledger.operators.ordered import RunningAggregate, along
from lawledger.sources.tables import Tables

# Versions are sorted in load order. Ids are only a tiebreaker and are not chronological.
VERSION_ORDER = ("version_number", "law_version_id")

EFFECTIVE_DATE_FIELD = "effective_date"


def version_struct(*columns: str) -> Column:
    """Pack the given version columns into a struct that sorts in version order."""
    return struct(*VERSION_ORDER, *columns)


def with_running_aggregates(
    versions: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each law's versions. Scales to any number of versions per law."""
    return along(versions, ["law_id"], *VERSION_ORDER, **aggregates)


def current_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return law_id, version_number, law_version_id and the given columns of each law's latest version."""
    return (
        versions.groupBy("law_id")
        .agg(F.max(version_struct(*columns)).alias("last"))
        .select("law_id", "last.*")
    )


def get_current_laws(history: Tables, *columns: str) -> DataFrame:
    """Return `current_versions` for the laws that exist in the laws table."""
    return current_versions(history["law_versions"], *columns).join(
        history["laws"], "law_id", "left_semi"
    )


def get_versions_in_force(versions: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the latest effective version per law_id and as_of date, among those collected and effective by then."""
    return (
        for_each_date(versions.where("effective_date is not null"), dates)
        .where("effective_date <= as_of and collected_at <= as_of")
        .groupBy("law_id", "as_of")
        .agg(F.max(struct("effective_date", *VERSION_ORDER)).alias("best"))
        .select(
            "law_id",
            "as_of",
            "best.law_version_id",
            "best.version_number",
            "best.effective_date",
        )
    )


def for_each_date(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Repeat each row once per distinct date, adding the date as the as_of column."""
    return df.withColumn(
        "as_of", explode(typed_literal(sorted(set(dates)), "array<date>"))
    )


def with_status(df: DataFrame, history: Tables) -> DataFrame:
    """Add status_en and status_ar by status_id. Both are null if the id is null or unknown."""
    return df.join(history["law_statuses"], "status_id", "left")


def with_articles(
    versions: DataFrame, history: Tables, *columns: str | Column
) -> DataFrame:
    """Return one row per version and distinct existing article linked to it, with the given article columns."""
    links = history["article_versions"].select("law_version_id", "article_id")
    version_links = distinct_after_join(versions.join(links, "law_version_id"))
    return version_links.join(
        history["articles"].select("article_id", *columns), "article_id"
    )


def with_diagnosis(versions: DataFrame, history: Tables) -> DataFrame:
    """Add `diagnosis`, the first stored extraction result for the version's effective date, or null if there is none."""
    first_diagnosis = F.min(
        struct("extraction_id", "extraction_status", "reason", "detected_rule")
    ).alias("diagnosis")
    diagnoses = history["extraction_statuses"].where(
        col("field_name") == EFFECTIVE_DATE_FIELD
    )
    return versions.join(
        diagnoses.groupBy("law_version_id").agg(first_diagnosis),
        "law_version_id",
        "left",
    )


def get_changed_links(links: DataFrame) -> DataFrame:
    """Return the distinct law_version_id and article_id pairs of the links flagged as changed."""
    return links.where("is_changed").select("law_version_id", "article_id").distinct()


def with_change_flag(versions: DataFrame, links: DataFrame) -> DataFrame:
    """Add has_change: whether any of the version's links is flagged as changed."""
    changed_versions = (
        links.where("is_changed")
        .selectExpr("law_version_id", "true as has_change")
        .distinct()
    )
    return versions.join(changed_versions, "law_version_id", "left").fillna(
        {"has_change": False}
    )


def count_version_links(links: DataFrame) -> DataFrame:
    """Count linked articles (n_articles) and changed ones (n_changed) per law_version_id. Duplicate links count once."""
    deduplicated = links.groupBy("law_version_id", "article_id").agg(
        F.max("is_changed").alias("is_changed")
    )
    return deduplicated.groupBy("law_version_id").agg(
        count("*").alias("n_articles"), count_if("is_changed").alias("n_changed")
    )
