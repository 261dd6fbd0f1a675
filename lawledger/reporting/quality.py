"""Data quality checks on the persisted star schema. Failures are only reported; they never abort a run or fix data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from lawledger.history.changes import UPDATED
from lawledger.operators.frames import create_local_df, sum_by_key, union_all
from lawledger.sources.tables import Tables

_EVENT_KEY_COLUMNS = (
    "regulation_id",
    "article_id",
    "law_version_id",
    "change_type_key",
)


def check_star_schema(star: Tables, history: Tables) -> DataFrame:
    """Return one row per check_name with the observed count, the expected count and whether they match."""
    # Duplicate dimension keys count every extra row, whereas each duplicated fact event counts once.
    count_exprs = {
        "duplicate_regulations": "count - 1",
        "duplicate_articles": "count - 1",
    }
    check_dfs = (
        _find_duplicate_keys(star)
        | _find_invalid_rows(star)
        | {"updated_articles": _get_update_facts(star)}
    )
    totals = sum_by_key(
        ["check_name"],
        create_local_df(
            star.spark,
            [{"check_name": name} for name in check_dfs],
            "check_name string",
        ),
        *(
            df.selectExpr(
                f"'{name}' as check_name", f"{count_exprs.get(name, '1L')} as observed"
            )
            for name, df in check_dfs.items()
        ),
        _get_changed_links(history).selectExpr(
            "'updated_articles' as check_name", "1L as expected"
        ),
    )
    return totals.withColumn("passed", expr("observed = expected"))


def find_violations(star: Tables, history: Tables) -> DataFrame:
    """Return one row per check_name and violating key, with its actual and expected number of occurrences."""
    invalid_counts = {
        name: df.groupBy(df.columns).count()
        for name, df in _find_invalid_rows(star).items()
    }
    violations = [
        df.selectExpr(
            f"'{name}' as check_name",
            "*",
            "count as occurrences",
            f"{expected}L as expected",
        )
        for expected, checks in enumerate([invalid_counts, _find_duplicate_keys(star)])
        for name, df in checks.items()
    ]
    change_key = ["article_id", "law_version_id"]
    reconciled = sum_by_key(
        change_key,
        _get_update_facts(star).selectExpr(*change_key, "1L as occurrences"),
        _get_changed_links(history).selectExpr(*change_key, "1L as expected"),
    )
    mismatches = reconciled.where("occurrences != expected").withColumn(
        "check_name", lit("updated_articles")
    )
    return union_all([*violations, mismatches]).select(
        "check_name", *_EVENT_KEY_COLUMNS, "occurrences", "expected"
    )


def _find_duplicate_keys(star: Tables) -> dict[str, DataFrame]:
    groups = {
        "duplicate_regulations": star["dim_regulations"].groupBy("regulation_id"),
        "duplicate_articles": star["dim_articles"].groupBy("article_id"),
        "duplicate_fact_events": star["fact_article_changes"].groupBy(
            *_EVENT_KEY_COLUMNS
        ),
    }
    return {
        name: grouped.count().where("count > 1") for name, grouped in groups.items()
    }


def _find_invalid_rows(star: Tables) -> dict[str, DataFrame]:
    regulations = star["dim_regulations"]
    articles = star["dim_articles"].select("regulation_id", "article_id")
    facts = star["fact_article_changes"].select(*_EVENT_KEY_COLUMNS)
    dated_facts = star["fact_article_changes"].dropna(subset="date_key")
    return {
        "orphan_articles": articles.join(regulations, "regulation_id", "left_anti"),
        "missing_current_version": regulations.where("current_version is null").select(
            "regulation_id"
        ),
        "orphan_fact_regulations": facts.join(
            regulations, "regulation_id", "left_anti"
        ),
        "orphan_fact_articles": facts.join(articles, "article_id", "left_anti"),
        "invalid_fact_dates": dated_facts.join(
            star["dim_date"], "date_key", "left_anti"
        ).select(*_EVENT_KEY_COLUMNS),
    }


def _get_update_facts(star: Tables) -> DataFrame:
    return star["fact_article_changes"].where(col("change_type_key") == UPDATED)


def _get_changed_links(history: Tables) -> DataFrame:
    return history["article_versions"].where("is_changed")
