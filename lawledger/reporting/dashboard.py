"""Dashboard datasets computed from the history tables at `path`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lit,
    row_number,
    trunc,
)

from lawledger.functions.dates import date_key
from lawledger.history.changes import CHANGE_TYPES, UPDATED
from lawledger.history.links import ARTICLE_KEY, get_article_keys
from lawledger.history.versions import (
    current_versions,
    get_changed_links,
    version_struct,
    with_change_flag,
    with_diagnosis,
    with_status,
)
from lawledger.operators.frames import create_local_df, sum_by_key
from lawledger.operators.ordered import with_row_number
from lawledger.sources.schemas import REPORT_SCHEMAS
from lawledger.sources.tables import Tables, open_tables


def regulations_overview(spark: SparkSession, path: str) -> DataFrame:
    """Return one summary row with counts of regulations (total, active, undated), versions, articles and changes."""
    history = open_tables(spark, path)
    versions = history["law_versions"]
    links = history["article_versions"]
    law_stats = (
        versions.join(
            get_changed_links(links).groupBy("law_version_id").count(),
            "law_version_id",
            "left",
        )
        .groupBy("law_id")
        .agg(
            F.max(version_struct("status_id", "effective_date")).alias("current"),
            count("*").alias("n_versions"),
            F.sum("count").alias("n_changes"),
            F.max("collected_at").alias("last_collected"),
        )
        .select("*", "current.*")
    )
    article_counts = (
        _get_current_links(history)
        .groupBy("law_id")
        .agg(count("*").alias("n_articles"))
    )
    laws = (
        history["laws"]
        .select("law_id")
        .join(law_stats, "law_id", "left")
        .join(article_counts, "law_id", "left")
    )
    return with_status(laws, history).selectExpr(
        "count(*) as n_regulations",
        "count_if(status_en = 'Active') as n_active",
        "count_if(effective_date is null) as n_undated",
        "coalesce(sum(n_versions), 0) as n_versions",
        "coalesce(sum(n_articles), 0) as n_current_articles",
        "coalesce(sum(n_changes), 0) as n_changes",
        "count_if(n_changes > 0) as n_changed_regulations",
        "max(last_collected) as last_collected",
    )


def status_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Return the count and share of regulations per current status. Missing or unknown statuses are null."""
    history = open_tables(spark, path)
    laws = history["laws"].select("law_id")
    current = current_versions(history["law_versions"], "status_id")
    counts_by_id = laws.join(current, "law_id", "left").groupBy("status_id").count()
    counts = (
        with_status(counts_by_id, history)
        .groupBy("status_en", "status_ar")
        .agg(F.sum("count").alias("n_regulations"))
    )
    return counts.withColumn(
        "share", col("n_regulations") / laws.agg(count("*")).scalar()
    )


def publication_trend(spark: SparkSession, path: str) -> DataFrame:
    """Return gap-filled monthly publication counts with a trailing 12-month sum and a running total."""
    published = open_tables(spark, path)["laws"].where("publication_date is not null")
    counts = published.groupBy(
        trunc("publication_date", "month").alias("month")
    ).count()
    # The unpartitioned windows below see at most one row per calendar month, regardless of the number of laws.
    gaps = counts.selectExpr(
        "*", "int(months_between(lead(month) over (order by month), month)) as to_next"
    )
    months = gaps.selectExpr(
        "*", "explode(sequence(0, coalesce(to_next, 1) - 1)) as step"
    ).selectExpr(
        "add_months(month, step) as month_start",
        "if(step = 0, count, 0) as n_published",
    )
    month_window = Window.orderBy("month_start")
    return months.withColumns(
        {
            "trailing_12_months": F.sum("n_published").over(
                month_window.rowsBetween(-11, 0)
            ),
            "running_total": F.sum("n_published").over(month_window),
        }
    )


def current_article_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return each regulation's current article and chapter counts and its total number of stored revisions."""
    history = open_tables(spark, path)
    articles = history["articles"]
    chapters = history["chapters"]
    current = current_versions(history["law_versions"])
    current_chapters = (
        _get_current_links(history)
        .join(get_article_keys(articles, chapters).drop("law_id"), "article_id")
        .groupBy("law_id", "chapter_title")
        .agg(count("*").alias("n_articles"))
        .selectExpr("law_id", "n_articles", "1L as n_chapters")
    )
    revisions = (
        articles.groupBy("chapter_id")
        .agg(count("*").alias("n_revisions"))
        .join(chapters, "chapter_id")
    )
    totals = sum_by_key(
        ["law_id"], current_chapters, revisions.select("law_id", "n_revisions")
    )
    count_columns = ["n_articles", "n_chapters", "n_revisions"]
    return (
        history["laws"]
        .join(current, "law_id", "left")
        .join(totals, "law_id", "left")
        .selectExpr(
            "law_id as regulation_id",
            "version_number as current_version",
            *count_columns
        )
        .fillna(0, count_columns)
    )


def build_register(history: Tables) -> DataFrame:
    """List all regulations, newest first, with their source, status, dates and last detected change."""
    return with_register_position(build_register_entries(history))


def build_register_entries(history: Tables) -> DataFrame:
    """Build the rows of `build_register` without `position`, the only column that depends on other laws."""
    law_stats = (
        with_change_flag(history["law_versions"], history["article_versions"])
        .groupBy("law_id")
        .agg(
            F.max(version_struct("effective_date", "status_id")).alias("current"),
            expr("max(if(has_change, collected_at, null)) as last_changed"),
        )
        .select("law_id", "current.*", "last_changed")
    )
    entries = (
        with_status(history["laws"].join(law_stats, "law_id", "left"), history)
        .join(history["law_sources"], "source_id", "left")
        .withColumnsRenamed(
            {
                "law_id": "regulation_id",
                "name_en": "source_name",
                "version_number": "current_version",
            }
        )
    )
    return entries.select(
        [
            column
            for column in REPORT_SCHEMAS["regulation_register"].columns
            if column != "position"
        ]
    )


def with_register_position(entries: DataFrame) -> DataFrame:
    """Add the `position` row number to the output of `build_register_entries`."""
    numbered = with_row_number(
        entries, "position", [desc("issue_date"), "title_ar", "regulation_id"]
    )
    return numbered.select(REPORT_SCHEMAS["regulation_register"].columns)


def change_monitoring(spark: SparkSession, path: str) -> DataFrame:
    """Count article changes and affected versions and regulations, rolled up by effective month, year and total."""
    history = open_tables(spark, path)
    changes_per_version = (
        get_changed_links(history["article_versions"]).groupBy("law_version_id").count()
    )
    dated_changes = changes_per_version.join(
        history["law_versions"], "law_version_id"
    ).selectExpr(
        "year(effective_date) as year",
        "month(effective_date) as month",
        "law_id",
        "count",
    )
    rollup_df = (
        dated_changes.rollup("year", "month")
        .agg(
            grouping_id().alias("rolled_up"),
            F.sum("count").alias("n_changes"),
            count("*").alias("n_versions"),
            count_distinct("law_id").alias("n_regulations"),
        )
        .where("rolled_up > 0 or year is not null")
        .selectExpr(
            "case when rolled_up = 0 then 'month' when rolled_up = 3 then 'total'"
            " when year is null then 'undated' else 'year' end as level",
            "* except (rolled_up)",
        )
    )
    default_total = create_local_df(spark, [{"level": "total"}], "level string")
    return sum_by_key(["level", "year", "month"], rollup_df, default_total)


def most_amended_articles(spark: SparkSession, path: str, top_n: int = 3) -> DataFrame:
    """Return the `top_n` articles per regulation, ranked by the number of versions in which they changed."""
    history = open_tables(spark, path)
    article_keys = get_article_keys(history["articles"], history["chapters"]).drop(
        "law_id"
    )
    changes = (
        history["article_versions"]
        .where("is_changed")
        .join(article_keys, "article_id")
        .join(
            history["law_versions"].select("law_version_id", "law_id", "collected_at"),
            "law_version_id",
        )
        .groupBy("law_id", *ARTICLE_KEY)
        .agg(
            count_distinct("law_version_id").alias("n_changes"),
            F.max("collected_at").alias("last_changed"),
        )
    )
    order_by = (
        desc("n_changes"),
        desc("last_changed"),
        *map(asc_nulls_last, ARTICLE_KEY),
    )
    # The rank filter lets Spark keep only the top rows per law in each task before the shuffle.
    ranked = changes.withColumn(
        "rank", row_number().over(Window.partitionBy("law_id").orderBy(*order_by))
    )
    return ranked.where(col("rank") <= top_n).select(
        "law_id", "rank", *ARTICLE_KEY, "n_changes", "last_changed"
    )


def detected_changes(spark: SparkSession, path: str) -> DataFrame:
    """List detected changes, numbered by regulation, article and version, for review after a refresh."""
    history = open_tables(spark, path)
    article_titles = get_article_keys(history["articles"], history["chapters"]).select(
        "article_id", "article_title"
    )
    changes = (
        get_changed_links(history["article_versions"])
        .join(article_titles, "article_id")
        .join(history["law_versions"], "law_version_id")
        .join(history["laws"].select("law_id", "title_ar"), "law_id")
        .select(
            col("title_ar").alias("regulation"),
            col("article_title").alias("article"),
            "version_number",
            lit(CHANGE_TYPES[UPDATED]).alias("change_type"),
            date_key("effective_date").alias("date_key"),
            "article_id",
            "law_version_id",
        )
    )
    order_by = [
        "regulation",
        asc_nulls_last("article"),
        "version_number",
        "article_id",
        "law_version_id",
    ]
    return with_row_number(changes, "position", order_by).select(
        "position", *changes.columns
    )


def extraction_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Summarize effective date coverage of laws by extraction status, failure reason and detected rule."""
    history = open_tables(spark, path)
    versions = history["law_versions"]
    counts = (
        with_diagnosis(current_versions(versions, "effective_date"), history)
        .groupBy(
            expr(
                "coalesce(diagnosis.extraction_status, 'MISSING') as extraction_status"
            ),
            "diagnosis.reason",
            "diagnosis.detected_rule",
        )
        .agg(count("*").alias("n_laws"), count("effective_date").alias("n_dated"))
    )
    return counts.withColumn(
        "share", col("n_laws") / versions.agg(count_distinct("law_id")).scalar()
    )


def _get_current_links(history: Tables) -> DataFrame:
    """Return the distinct (law_id, article_id) pairs linked to each law's current version."""
    current_links = current_versions(history["law_versions"]).join(
        history["article_versions"], "law_version_id"
    )
    return current_links.select("law_id", "article_id").distinct()
