"""Article changes between consecutive versions, derived from content hashes rather than the stored change flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from lawledger.functions.diff import compare_words
from lawledger.functions.expressions import typed_literal
from lawledger.history.links import ARTICLE_KEY, get_article_keys
from lawledger.history.versions import with_running_aggregates, version_struct
from lawledger.operators.ordered import (
    along,
    max_preceding,
    min_following,
    reverse_cumulative_sum,
)
from lawledger.sources.scratch import materialize
from lawledger.sources.tables import Tables, open_tables

ADDED, UPDATED, DELETED = 1, 2, 3
CHANGE_TYPES = {ADDED: "Added", UPDATED: "Updated", DELETED: "Deleted"}


def compare_consecutive_versions(history: Tables) -> DataFrame:
    """Return one row per version and ARTICLE_KEY present in that version or the previous one.

    `after` and `before` hold the latest link for the key in this version and the previous one, or null. `is_first`
    marks a law's first version, and `remaining` counts the versions from this one through the law's last. Each link
    is emitted for both its own version and the next, so the aggregation groups by version and never by law.
    """
    versions = with_running_aggregates(
        history["law_versions"],
        previous=max_preceding(col("version_number")),
        next=min_following(version_struct("collected_at")),
        remaining=reverse_cumulative_sum(lit(1)),
    )
    article_keys = get_article_keys(history["articles"], history["chapters"]).drop(
        "law_id"
    )
    link_expr = "struct(article_version_id, article_id, content_hash)"
    stack_expr = (
        f"stack(2, law_version_id, collected_at, remaining, previous is null, {link_expr}, null,"
        f" next.law_version_id, next.collected_at, remaining - 1, false, null, {link_expr})"
        " as (law_version_id, collected_at, remaining, is_first, after, before)"
    )
    # Join on article_id last so both rows of an unchanged article share a partition and are combined map-side.
    return (
        history["article_versions"]
        .join(versions, "law_version_id")
        .join(article_keys, "article_id")
        .selectExpr("law_id", *ARTICLE_KEY, stack_expr)
        .where("law_version_id is not null")
        .groupBy("law_version_id", *ARTICLE_KEY)
        .agg(
            *(
                F.max(c).alias(c)
                for c in (
                    "law_id",
                    "collected_at",
                    "remaining",
                    "is_first",
                    "after",
                    "before",
                )
            )
        )
    )


def build_change_events(history: Tables) -> DataFrame:
    """Build one Added, Updated or Deleted event per version and article key that differs from the previous version."""
    change_type_key = (
        when(isnull("before"), ADDED).when(isnull("after"), DELETED).otherwise(UPDATED)
    )
    changes = compare_consecutive_versions(history).where(
        "not is_first and not before.content_hash <=> after.content_hash"
    )
    return changes.select(
        "law_version_id",
        coalesce("after.article_id", "before.article_id").alias("article_id"),
        "law_id",
        change_type_key.alias("change_type_key"),
        element_at(
            typed_literal(list(CHANGE_TYPES.values()), "array<string>"), change_type_key
        ).alias("change_type"),
        *ARTICLE_KEY,
        col("before.article_id").alias("previous_article_id"),
    )


def article_change_events(spark: SparkSession, path: str) -> DataFrame:
    """Return the Added, Updated and Deleted events for the history at `path`."""
    return build_change_events(open_tables(spark, path))


def article_validity_periods(spark: SparkSession, path: str) -> DataFrame:
    """Return each article's history as validity periods of unchanged content, for point-in-time lookups."""
    changes = compare_consecutive_versions(open_tables(spark, path)).where(
        "not before.content_hash <=> after.content_hash"
    )
    boundaries = materialize(
        changes.select("law_id", *ARTICLE_KEY, "remaining", "collected_at", "after")
    )
    # `remaining` decreases over time, so the preceding row in this order is the next boundary chronologically.
    periods = along(
        boundaries,
        ["law_id", *ARTICLE_KEY],
        "remaining",
        end=max_preceding(struct("remaining", "collected_at")),
    )
    return periods.where("after is not null").selectExpr(
        "after.article_version_id as first_link_id",
        "law_id",
        *ARTICLE_KEY,
        "after.content_hash",
        "remaining - coalesce(end.remaining, 0) as n_versions",
        "collected_at as valid_from",
        "end.collected_at as valid_to",
    )


def moved_articles(spark: SparkSession, path: str) -> DataFrame:
    """Return articles that were only renumbered or moved to another chapter, which the change flag cannot detect."""
    key_expr = f"struct({', '.join(ARTICLE_KEY)})"
    keys_by_hash = (
        compare_consecutive_versions(open_tables(spark, path))
        .where("not is_first")
        .selectExpr(
            "law_version_id",
            "law_id",
            f"stack(2, before.content_hash, {key_expr}, null, after.content_hash, null, {key_expr})"
            " as (content_hash, old, new)",
        )
        .where("content_hash is not null")
        .groupBy("law_version_id", "content_hash", "law_id")
        .agg(
            expr("count(old) = 1 and count(new) = 1 as is_unique"),
            F.max("old").alias("old"),
            F.max("new").alias("new"),
        )
    )
    return keys_by_hash.where("is_unique and old != new").selectExpr(
        "law_version_id",
        "content_hash",
        "law_id",
        "old.chapter_title as from_chapter",
        "old.article_title as from_title",
        "new.chapter_title as to_chapter",
        "new.article_title as to_title",
        "case when old.chapter_title = new.chapter_title then 'renumbered'"
        " when old.article_title <=> new.article_title then 'rechaptered' else 'both' end as move_kind",
    )


def article_word_changes(spark: SparkSession, path: str) -> DataFrame:
    """Measure how much each updated article changed, using the word-level longest common subsequence."""
    history = open_tables(spark, path)
    id_columns = ("law_version_id", "article_id", "previous_article_id")
    texts = history["articles"].select("article_id", "content_ar")
    word_diffs = (
        build_change_events(history)
        .where(col("change_type_key") == UPDATED)
        .join(texts.toDF("article_id", "new_text"), "article_id")
        .join(texts.toDF("previous_article_id", "old_text"), "previous_article_id")
        .select(*id_columns, compare_words("old_text", "new_text").alias("counts"))
    )
    similarity_expr = "coalesce(try_divide(2 * words_kept, 2 * words_kept + words_removed + words_added), 1D)"
    return word_diffs.select(*id_columns, "counts.*").withColumn(
        "similarity", expr(similarity_expr)
    )
