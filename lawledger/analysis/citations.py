"""Citation and dependency analysis over the current text of the laws stored at `path`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    struct,
    unix_date,
)

from lawledger.functions.text import strip
from lawledger.history.versions import get_current_laws, with_articles, with_status
from lawledger.operators.frames import skew_join
from lawledger.operators.graph import resolve_pointer_chains, find_nearest_goals
from lawledger.sources.tables import Tables, open_tables

# These patterns capture the title of a cited law and the title of a law whose effective date is inherited.
CITATION_PATTERN = "«([^«»]+)»"
EFFECTIVE_WITH_PATTERN = "من تاريخ نفاذ ([^.\n]+)"

REPEALED = "Repealed"


def citations(history: Tables) -> DataFrame:
    """Return one row per law and title cited in its current articles, with the cited law's id and mention count."""
    titles = regexp_extract_all("content_ar", lit(CITATION_PATTERN)).alias("titles")
    filtered_history = history.with_views(
        articles=history["articles"].where(col("content_ar").contains("«"))
    )
    mentions = (
        with_articles(get_current_laws(history), filtered_history, titles)
        .select("law_id", explode("titles").alias("cited_title"))
        .groupBy("law_id", "cited_title")
        .agg(count("*").alias("n_mentions"))
    )
    return _with_cited_law_id(mentions, history).select(
        "law_id", "cited_title", "cited_law_id", "n_mentions"
    )


def law_citations(spark: SparkSession, path: str) -> DataFrame:
    """Return the regulations cited in the current text of each regulation."""
    return citations(open_tables(spark, path))


def repeal_impact(spark: SparkSession, path: str) -> DataFrame:
    """Return regulations that directly or transitively cite a repealed law, with the nearest one and its hop count."""
    history = open_tables(spark, path)
    edges = (
        citations(history)
        .where("cited_law_id != law_id")
        .selectExpr("law_id as source", "cited_law_id as target")
    )
    repealed = with_status(get_current_laws(history, "status_id"), history).where(
        col("status_en") == REPEALED
    )
    nearest_repealed = find_nearest_goals(edges, repealed.selectExpr("law_id as node"))
    return nearest_repealed.where("hops > 0").selectExpr(
        "node as law_id", "hops", "goal as repealed_law_id"
    )


def inherited_effective_dates(spark: SparkSession, path: str) -> DataFrame:
    """Resolve missing effective dates for laws that take effect with another law, following references transitively."""
    history = open_tables(spark, path)
    current_laws = get_current_laws(history, "effective_date")
    filtered_history = history.with_views(
        articles=history["articles"].where(
            col("content_ar").rlike(EFFECTIVE_WITH_PATTERN)
        )
    )
    title = strip(regexp_extract("content_ar", EFFECTIVE_WITH_PATTERN, 1)).alias(
        "title"
    )
    dependent_laws = (
        with_articles(
            current_laws.where("effective_date is null"), filtered_history, title
        )
        .groupBy("law_id")
        .agg(min_by("title", "article_id").alias("cited_title"))
    )
    chains = resolve_pointer_chains(
        _with_cited_law_id(dependent_laws, history).selectExpr(
            "law_id as node", "cited_law_id as target"
        )
    )
    effective_dates = current_laws.where("effective_date is not null").selectExpr(
        "law_id as target", "effective_date"
    )
    return skew_join(chains, effective_dates, "target", "left").selectExpr(
        "node as law_id",
        "case when not has_end then 'cycle' when target is null then 'unknown_law'"
        " when effective_date is null then 'no_date' else 'resolved' end as outcome",
        "effective_date",
        "if(effective_date is null, null, target) as origin_law_id",
        "if(effective_date is null, null, int(hops)) as hops",
    )


def _with_cited_law_id(df: DataFrame, history: Tables) -> DataFrame:
    """Add cited_law_id by looking up cited_title. If several laws share a title, use the most recently issued."""
    latest_law_id = min_by("law_id", struct(-unix_date("issue_date"), "law_id")).alias(
        "cited_law_id"
    )
    title_lookup = (
        history["laws"].groupBy(col("title_ar").alias("cited_title")).agg(latest_law_id)
    )
    return skew_join(df, title_lookup, "cited_title", "left")
