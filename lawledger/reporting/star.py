"""Build the star schema's dimension and fact tables from the history tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lawledger.functions.dates import date_key
from lawledger.history.changes import CHANGE_TYPES, UPDATED
from lawledger.history.touched import ChangeScope
from lawledger.history.versions import current_versions, get_changed_links, with_status
from lawledger.operators.frames import create_local_df, union_all
from lawledger.operators.merge import find_new_rows
from lawledger.sources.schemas import STAR_SCHEMAS
from lawledger.sources.tables import Tables, open_tables


def regulation_rows(history: Tables) -> DataFrame:
    """Return every law with the version number, effective date and status of its current version, if any."""
    current = current_versions(history["law_versions"], "effective_date", "status_id")
    laws = history["laws"].join(with_status(current, history), "law_id", "left")
    renamed = laws.withColumnsRenamed(
        {"law_id": "regulation_id", "version_number": "current_version"}
    )
    return renamed.select(STAR_SCHEMAS["dim_regulations"].columns)


def build_dim_articles(history: Tables) -> DataFrame:
    """Join article revisions to their chapter and regulation ID, dropping revisions with no matching chapter."""
    chapters = history["chapters"].selectExpr(
        "chapter_id",
        "title_ar as chapter_title_ar",
        "title_en as chapter_title_en",
        "law_id as regulation_id",
    )
    return (
        history["articles"]
        .join(chapters, "chapter_id")
        .select(STAR_SCHEMAS["dim_articles"].columns)
    )


def calendar_rows(history: Tables, *further_dates: DataFrame) -> DataFrame:
    """Return one row per day spanning all issue dates, effective dates and `further_dates`.

    Month and weekday names are right-padded to nine characters.
    """
    sources = (
        history["laws"].select("issue_date"),
        history["law_versions"].select("effective_date"),
        *further_dates,
    )
    dates = union_all(source.toDF("date") for source in sources)
    date_range = dates.selectExpr(
        "unix_date(min(date)) as first", "unix_date(max(date)) as last"
    )
    days = date_range.selectExpr("explode(sequence(first, last)) as n").selectExpr(
        "date_from_unix_date(n) as full_date"
    )
    return days.withColumn("date_key", date_key("full_date")).selectExpr(
        "date_key",
        "full_date",
        "year(full_date) as year",
        "month(full_date) as month",
        "rpad(date_format(full_date, 'MMMM'), 9) as month_name",
        "day(full_date) as day",
        "rpad(date_format(full_date, 'EEEE'), 9) as weekday",
    )


def build_dim_change_type(history: Tables) -> DataFrame:
    """Build the dimension of article change types."""
    rows = [
        {"change_type_key": key, "change_type": name}
        for key, name in CHANGE_TYPES.items()
    ]
    return create_local_df(history.spark, rows, STAR_SCHEMAS["dim_change_type"].ddl)


def fact_rows(history: Tables) -> DataFrame:
    """Return one Updated fact per article and version whose link is flagged as changed."""
    facts = change_facts(history["article_versions"], history["law_versions"])
    return facts.select(STAR_SCHEMAS["fact_article_changes"].columns)


def touched_facts(scope: ChangeScope, existing_facts: DataFrame) -> DataFrame:
    """Recompute `fact_rows` for the versions in `scope`, to replace their `existing_facts`.

    An invalid link may be stored under a law outside the scope. Such a link is unchanged, so it is reconstructed
    from its existing fact.
    """
    link_key = ["article_id", "law_version_id"]
    history = scope.tables("law_version_id", "article_versions", "law_versions")
    links = history["article_versions"].select(*link_key, "is_changed")
    out_of_scope_links = find_new_rows(
        existing_facts.select(link_key), links, link_key
    ).withColumn("is_changed", lit(True))
    return fact_rows(
        history.with_views(article_versions=links.unionByName(out_of_scope_links))
    )


def change_facts(links: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the fact columns and the version's collected_at for each change. Supports batch and streaming input."""
    version_attributes = versions.select(
        "law_version_id",
        col("law_id").alias("regulation_id"),
        date_key("effective_date").alias("date_key"),
        "collected_at",
    )
    return (
        get_changed_links(links)
        .join(version_attributes, "law_version_id")
        .withColumn("change_type_key", lit(UPDATED))
    )


def dim_regulations(spark: SparkSession, path: str) -> DataFrame:
    """Build the regulation dimension from the history at `path`."""
    return regulation_rows(open_tables(spark, path))


def dim_articles(spark: SparkSession, path: str) -> DataFrame:
    """Build the article dimension from the history at `path`."""
    return build_dim_articles(open_tables(spark, path))


def dim_date(spark: SparkSession, path: str) -> DataFrame:
    """Build the date dimension from the history at `path`."""
    return calendar_rows(open_tables(spark, path))


def fact_article_changes(spark: SparkSession, path: str) -> DataFrame:
    """Build the article change fact table from the history at `path`."""
    return fact_rows(open_tables(spark, path))
