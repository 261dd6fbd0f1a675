"""End-to-end test of two daily snapshots of four synthetic laws, with manually calculated row counts."""

from datetime import date

from lawledger.history.changes import article_change_events
from lawledger.plans.load import load_pages, register_source
from lawledger.plans.refresh import refresh_star_schema
from lawledger.reporting.dashboard import detected_changes
from lawledger.sources.schemas import SCHEMAS
from lawledger.sources.warehouse import Warehouse
from tests.plain.page import FEMININE_ORDINALS, MASCULINE_ORDINALS
from tests.samples import articles, page, stored
from tests.support import assert_rows_equal, collect_rows

IMMEDIATE_CLAUSE = "يعمل بهذا النظام من تاريخ نشره."
THIRTY_DAY_CLAUSE = "يعمل بهذا النظام بعد ثلاثين يوما من تاريخ نشره."

# Law title -> (effective-date clause, first article number of each chapter, day 1 article texts, day 2 article texts).
LAWS = {
    "نظام أ": (
        IMMEDIATE_CLAUSE,
        [1, 4],
        list("ابجدهو"),
        ["ا", "ب", "ج معدل", "د", "ه", "و", "ز"],
    ),
    "نظام ب": (
        IMMEDIATE_CLAUSE,
        [1],
        list("ابجده"),
        ["ا", "ب معدل", "ج معدل", "د معدل", "ه معدل"],
    ),
    "نظام ج": (IMMEDIATE_CLAUSE, [1], list("ابجد"), ["ا", "ب", None, "د"]),
    "نظام د": (
        THIRTY_DAY_CLAUSE,
        [1, 3, 5],
        list("ابجده"),
        ["ا", "ب", "ج\n1- بند", "د", "ه"],
    ),
}
# Table name -> (row count after day 1, row count after day 2).
EXPECTED_ROW_COUNTS = {
    "processed_objects": (4, 8),
    "law_statuses": (1, 1),
    "laws": (4, 4),
    "law_versions": (4, 8),
    "extraction_statuses": (4, 8),
    "chapters": (7, 7),
    "articles": (20, 28),
    "article_versions": (20, 40),
    "fact_article_changes": (0, 7),
    "dim_date": (31, 31),
}


def build_pages_for_day(day: int) -> list[dict]:
    rows = []
    for title, (effective_clause, chapter_starts, *texts_by_day) in LAWS.items():
        lines = articles(*texts_by_day[day - 1])
        for index, start in enumerate(chapter_starts):
            lines.insert(start - 1 + index, f"الفصل {MASCULINE_ORDINALS[index]}")
        text = page(
            *lines,
            effective_clause,
            "الاسم",
            "تعليق",
            title=title,
            issued="01/10/2026",
            published="01/10/2026",
        )
        rows.append(stored(day, f"{len(rows)}{day}", text))
    return rows


def test_two_daily_snapshots(spark):
    warehouse = Warehouse.trial(spark)
    register_source(warehouse, "Central Legal Portal")
    for day in (1, 2):
        bronze_df = spark.createDataFrame(
            build_pages_for_day(day), SCHEMAS["bronze_objects"].ddl
        )
        load_pages(warehouse, bronze_df, date(2026, 10, day))
        refresh_star_schema(warehouse)
        assert dict(collect_rows(warehouse.tables.row_counts(EXPECTED_ROW_COUNTS))) == {
            name: counts[day - 1] for name, counts in EXPECTED_ROW_COUNTS.items()
        }

    # The first law's article 6 counts as changed because the effective-date clause moves to the new article 7.
    changed_articles = {"نظام أ": [3, 6], "نظام ب": [2, 3, 4, 5], "نظام د": [3]}
    expected = [
        (title, f"المادة {FEMININE_ORDINALS[n - 1]}")
        for title, numbers in changed_articles.items()
        for n in numbers
    ]
    assert_rows_equal(
        detected_changes(spark, warehouse.root.uri).select("regulation", "article"),
        expected,
    )
    events_df = article_change_events(spark, warehouse.root.uri).where(
        "change_type != 'Updated'"
    )
    assert_rows_equal(
        events_df.select("change_type", "article_title"),
        [("Added", "المادة السابعة"), ("Deleted", "المادة الثالثة")],
    )
