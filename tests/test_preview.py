"""Compare the previewed changes with those made by a row-by-row reference load."""

from lawledger.plans.preview import pending_changes
from tests.plain.history import History, is_new
from tests.plain.page import read_pages
from tests.support import assert_rows_equal


def reference_changes(path: str, calendar) -> list[tuple]:
    state = History(path).load(read_pages(path, calendar)).flag_new_links()
    first_step_by_version = {
        step.version.law_version_id: step for step in reversed(state.loaded)
    }
    changes = []
    for previous_link, link in state.changes:
        step = first_step_by_version[link.law_version_id]
        old_article, new_article = (
            state.rows["articles"][row.article_id] for row in (previous_link, link)
        )
        titles = (
            state.rows["chapters"][new_article.chapter_id].title_ar,
            new_article.title_ar,
        )
        version_numbers = (
            state.rows["law_versions"][row.law_version_id].version_number
            for row in (link, previous_link)
        )
        content_fields = (
            old_article.content_ar,
            new_article.content_ar,
            not is_new(new_article.article_id),
        )
        changes.append(
            (
                step.page.key,
                step.law.title_ar,
                step.law.issue_date,
                *titles,
                *version_numbers,
                *content_fields,
            )
        )
    return changes


def test_pending_changes(spark, path, empty, calendar):
    expected = reference_changes(path, calendar)
    assert_rows_equal(pending_changes(spark, path), expected)
    assert {is_stored for *_, is_stored in expected} == (
        set() if path == empty else {True, False}
    )
