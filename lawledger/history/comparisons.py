"""Comparisons of versions that need not be consecutive: net changes over a period and reverted wordings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    isnull,
    struct,
    when,
)

from lawledger.history.changes import (
    ADDED,
    CHANGE_TYPES,
    DELETED,
    UPDATED,
    compare_consecutive_versions,
)
from lawledger.history.links import ARTICLE_KEY, get_article_keys
from lawledger.history.versions import version_struct
from lawledger.operators.merge import prefilter_by_keys
from lawledger.operators.ordered import along, min_following
from lawledger.sources.scratch import materialize, materialize_with_metrics
from lawledger.sources.tables import Tables, open_tables


def diff_between_dates(history: Tables, since: date, until: date) -> DataFrame:
    """Return one row per law and ARTICLE_KEY whose wording differs between the latest versions as of two dates.

    Intermediate versions are ignored, so five amendments yield one row and a reverted amendment yields none.
    Laws first collected after `since` are excluded. change_type is Added, Updated or Deleted; the old side is null for
    Added and the new side for Deleted. Hashes are compared first, so only the changed wordings are shuffled.
    """
    if since > until:
        raise ValueError(f"{since} lies after {until}")
    article_ids = explode(array_compact(array("old_article_id", "new_article_id")))
    changes = _find_changed_articles(history, since, until)
    changed_revisions, metrics = materialize_with_metrics(
        changes.withColumn("article_id", article_ids)
    )
    texts = prefilter_by_keys(
        history["articles"].select("article_id", "content_ar"),
        changed_revisions,
        ["article_id"],
        metrics["rows"],
    )
    wording_exprs = (
        f"max(if(article_id = {side}_article_id, content_ar, null)) as {side}_wording"
        for side in ("old", "new")
    )
    return (
        changed_revisions.join(texts, "article_id")
        .groupBy(changes.columns)
        .agg(*map(expr, wording_exprs))
    )


def find_reverted_wordings(history: Tables) -> DataFrame:
    """Return one row per version and ARTICLE_KEY where an earlier wording reappears after being absent.

    The change flag counts a revert as a second amendment, although one within a day or two is usually a stale page.
    withdrawn_version_id is the version that most recently removed the wording. is_same_revision is false if the
    restored wording was stored as a duplicate revision instead of being linked to the existing one.
    """
    changes = compare_consecutive_versions(history).where(
        "not before.content_hash <=> after.content_hash"
    )
    version_columns = ["law_version_id", "collected_at"]
    events = changes.selectExpr(
        "law_id",
        *ARTICLE_KEY,
        "remaining",
        *version_columns,
        "stack(2, before, false, after, true) as (link, arrives)",
    )
    events = materialize(
        events.select("*", "link.*").drop("link").where("content_hash is not null")
    )
    # Additions and removals of a wording alternate, and `remaining` decreases over time, so the row following
    # an addition is the most recent removal before it.
    previous_removal = min_following(
        struct("remaining", *version_columns, "article_id")
    )
    paired_events = along(
        events,
        ["law_id", *ARTICLE_KEY, "content_hash"],
        "remaining",
        withdrawal=previous_removal,
    )
    return paired_events.where("arrives and withdrawal is not null").selectExpr(
        "law_version_id",
        "article_id",
        "law_id",
        *ARTICLE_KEY,
        "withdrawal.law_version_id as withdrawn_version_id",
        "withdrawal.remaining - remaining as n_versions_away",
        "datediff(collected_at, withdrawal.collected_at) as days_away",
        "withdrawal.article_id = article_id as is_same_revision",
    )


def net_changes(
    spark: SparkSession,
    path: str,
    since: date = date(2025, 12, 31),
    until: date = date(2026, 9, 30),
) -> DataFrame:
    """Return the net article changes between `since` and `until`, with the old and new wording."""
    return diff_between_dates(open_tables(spark, path), since, until)


def reverted_wordings(spark: SparkSession, path: str) -> DataFrame:
    """Return articles that reverted to an earlier wording, and how long that wording was absent."""
    return find_reverted_wordings(open_tables(spark, path))


def _find_changed_articles(history: Tables, since: date, until: date) -> DataFrame:
    def latest_version_id(as_of: date) -> Column:
        return F.max(when(col("collected_at") <= as_of, version_struct()))[
            "law_version_id"
        ]

    def latest_link(side: str) -> Column:
        link = struct("article_version_id", "article_id", "content_hash")
        return F.max(
            when(col("law_version_id") == col(f"{side}_version_id"), link)
        ).alias(side)

    version_id_columns = ["old_version_id", "new_version_id"]
    versions, metrics = materialize_with_metrics(
        history["law_versions"]
        .groupBy("law_id")
        .agg(
            latest_version_id(since).alias("old_version_id"),
            latest_version_id(until).alias("new_version_id"),
        )
        .where("old_version_id != new_version_id")
        .withColumn("law_version_id", explode(array(*version_id_columns)))
    )
    link_pairs = (
        prefilter_by_keys(
            history["article_versions"], versions, ["law_version_id"], metrics["rows"]
        )
        .join(versions, "law_version_id")
        .join(
            get_article_keys(history["articles"], history["chapters"]).drop("law_id"),
            "article_id",
        )
        .groupBy("law_id", *ARTICLE_KEY, *version_id_columns)
        .agg(latest_link("old"), latest_link("new"))
    )
    change_type = when(isnull("old"), CHANGE_TYPES[ADDED]).when(
        isnull("new"), CHANGE_TYPES[DELETED]
    )
    return link_pairs.where("not old.content_hash <=> new.content_hash").select(
        "law_id",
        *ARTICLE_KEY,
        change_type.otherwise(CHANGE_TYPES[UPDATED]).alias("change_type"),
        *version_id_columns,
        col("old.article_id").alias("old_article_id"),
        col("new.article_id").alias("new_article_id"),
    )
