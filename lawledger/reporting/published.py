"""Published dashboard datasets, built from the persisted star schema rather than the history tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, date_format

from lawledger.operators.frames import union_all
from lawledger.operators.ordered import with_row_number
from lawledger.sources.tables import Tables

_MONTH_FORMAT = "yyyy-MM"


def build_dashboard_datasets(
    star: Tables, law_versions: DataFrame
) -> dict[str, DataFrame]:
    """Build a DataFrame for each dashboard table. Null statuses and dates form their own groups."""
    regulations = star["dim_regulations"]
    articles = star["dim_articles"]
    facts = star["fact_article_changes"]
    n_regulations = count("*").alias("n_regulations")
    n_changes = count("*").alias("n_changes")

    def count_per_regulation(df: DataFrame, count_column: str) -> DataFrame:
        counts = df.groupBy("regulation_id").agg(count("*").alias(count_column))
        return regulations.join(counts, "regulation_id", "left").fillna(
            {count_column: 0}
        )

    by_month = regulations.groupBy(
        date_format("publication_date", _MONTH_FORMAT).alias("month")
    )
    daily_changes = (
        facts.groupBy("date_key")
        .agg(n_changes)
        .join(star["dim_date"], "date_key", "left")
    )
    monthly_changes = daily_changes.groupBy(
        date_format("full_date", _MONTH_FORMAT).alias("month")
    ).agg(F.sum("n_changes").alias("n_changes"))
    return {
        "dashboard_total": regulations.agg(n_regulations),
        "dashboard_status": regulations.groupBy("status_en").agg(n_regulations),
        "dashboard_publication": by_month.agg(n_regulations),
        "dashboard_articles": count_per_regulation(articles, "n_articles").select(
            "regulation_id", "n_articles"
        ),
        "dashboard_changes": monthly_changes,
        "dashboard_register": count_per_regulation(facts, "n_changes"),
        "dashboard_change_listing": _build_change_listing(star, law_versions),
    }


def count_dataset_items(published: Tables) -> DataFrame:
    """Return counts as (data_set, item, n). The register is grouped by issue month, the change listing by regulation."""
    summary_exprs = {
        "total": ("'all'", "n_regulations"),
        "status": ("status_en", "n_regulations"),
        "publication": ("month", "n_regulations"),
        "articles": ("string(regulation_id)", "n_articles"),
        "changes": ("month", "n_changes"),
        "register": (f"date_format(issue_date, '{_MONTH_FORMAT}')", "1L"),
        "change_listing": ("string(regulation_id)", "1L"),
    }
    item_counts = union_all(
        published[f"dashboard_{name}"].selectExpr(
            f"'{name}' as data_set", f"{item_expr} as item", f"{count_expr} as n"
        )
        for name, (item_expr, count_expr) in summary_exprs.items()
    )
    return item_counts.groupBy("data_set", "item").agg(F.sum("n").alias("n"))


def _build_change_listing(star: Tables, law_versions: DataFrame) -> DataFrame:
    changes = (
        star["fact_article_changes"]
        .join(
            star["dim_articles"].selectExpr("article_id", "title_ar as article"),
            "article_id",
        )
        .join(law_versions.select("law_version_id", "version_number"), "law_version_id")
        .join(
            star["dim_regulations"].selectExpr(
                "regulation_id", "title_ar as regulation"
            ),
            "regulation_id",
        )
        .join(star["dim_change_type"], "change_type_key")
    )
    order_by = [
        "regulation",
        asc_nulls_last("article"),
        "version_number",
        "article_id",
        "law_version_id",
    ]
    return with_row_number(changes, "position", order_by)
