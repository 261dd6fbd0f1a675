"""Compare the parsing views with a page-by-page reference parser on complete raw datasets."""

import re
from collections import Counter

import pytest

from lawledger.parsing import effective_queries, queries
from lawledger.plans.load_trials import raw_text_quarantine
from tests.plain.page import NO_CHAPTERS, digest, extract_words, parse_delay, read_pages
from tests.support import assert_rows_equal, read_rows


@pytest.fixture(scope="module")
def pages(path, calendar):
    return read_pages(path, calendar)


@pytest.fixture(scope="module")
def loadable(pages):
    return [page for page in pages if not page.rejection]


def test_metadata(spark, path, pages):
    expected = [
        (
            p.key,
            p.title,
            p.issued,
            p.issue_hijri,
            p.published,
            p.publication_hijri,
            p.status,
        )
        for p in pages
    ]
    assert_rows_equal(queries.law_metadata(spark, path), expected)


def test_quarantine(spark, path, pages):
    assert_rows_equal(
        raw_text_quarantine(spark, path),
        [(page.key, page.rejection) for page in pages if page.rejection],
    )


def test_article_headings(spark, path, pages):
    expected = [
        (p.key, h.position, h.number, h.start, h.section)
        for p in pages
        for h in p.headings
    ]
    assert_rows_equal(queries.article_headings(spark, path), expected)


def test_article_amendments(spark, path, pages):
    expected = [
        (
            page.key,
            h.position,
            h.number,
            h.is_repeat,
            h.original,
            h.n_markers,
            h.replacement,
        )
        for page in pages
        for h in page.headings
        if h.has_notes
    ]
    assert_rows_equal(queries.article_amendments(spark, path), expected)


def test_article_contents(spark, path, pages):
    expected = [
        (
            page.key,
            a.number,
            a.title,
            a.start,
            a.content,
            digest(a.content),
            a.is_replaced,
        )
        for page in pages
        for a in page.articles
    ]
    assert_rows_equal(queries.article_contents(spark, path), expected)


def test_swallowed_heading_lines(spark, path, pages):
    heading_suffixes = [
        (page, h, h.match[0].removeprefix(h.match[1]))
        for page in pages
        for h in page.headings
    ]
    lines = [
        (p.key, h.position, h.number, suffix.strip().removeprefix(":").strip())
        for p, h, suffix in heading_suffixes
        if "\n" in suffix
    ]
    assert_rows_equal(
        queries.swallowed_heading_lines(spark, path),
        [line for line in lines if line[-1]],
    )


def test_chapter_headings(spark, path, pages):
    expected = [
        (page.key, h.position, h.match[2], h.number, h.start, h.match["rest"].strip())
        for page in pages
        for h in page.chapter_headings
    ]
    assert_rows_equal(queries.chapter_headings(spark, path), expected)


def test_chapter_titles(spark, path, loadable):
    expected = [
        (page.key, title, "No Chapters" if title == NO_CHAPTERS else None, start)
        for page in loadable
        for title, start in page.chapters.items()
    ]
    assert_rows_equal(queries.chapter_titles(spark, path), expected)


def test_article_chapters(spark, path, loadable):
    expected = []
    for page in loadable:
        article_counts = Counter()
        for article in sorted(page.articles, key=lambda article: article.number):
            chapter = page.chapter_of(article)
            article_counts[chapter] += 1
            expected.append(
                (
                    page.key,
                    article.number,
                    article.title,
                    chapter,
                    article_counts[chapter],
                )
            )
    assert_rows_equal(queries.article_chapters(spark, path), expected)


def test_parse_report(spark, path, loadable):
    def build_report_row(page):
        numbers = {article.number for article in page.articles}
        missing = set(range(1, max(numbers, default=0))) - numbers
        return (
            page.key,
            len(numbers),
            max(numbers, default=None),
            len(missing),
            min(missing, default=None),
            sum(not article.content for article in page.articles),
            sum(
                article.has_notes and not article.is_replaced
                for article in page.articles
            ),
            len(page.chapters.keys() - set(map(page.chapter_of, page.articles))),
        )

    assert_rows_equal(
        queries.page_parse_report(spark, path), map(build_report_row, loadable)
    )


def test_effective_dates(spark, path, loadable):
    expected = [
        (p.key, p.effect.day, p.effect.status, p.effect.reason, p.effect.rule)
        for p in loadable
    ]
    assert_rows_equal(effective_queries.effective_dates(spark, path), expected)


def test_effective_date_drift(spark, path, loadable):
    first_page_by_hash = {
        digest(page.text): page
        for page in sorted(loadable, key=lambda page: page.key, reverse=True)
    }
    expected = [
        (
            v.law_version_id,
            v.law_id,
            page.key,
            v.effective_date,
            page.effect.day,
            page.effect.rule,
            "drifted",
        )
        for v in read_rows(path, "law_versions")
        if (page := first_page_by_hash.get(v.page_hash))
        and page.effect.day != v.effective_date
    ] + [
        (v.law_version_id, v.law_id, None, v.effective_date, None, None, "unchecked")
        for v in read_rows(path, "law_versions")
        if v.page_hash not in first_page_by_hash
    ]
    assert_rows_equal(effective_queries.effective_date_drift(spark, path), expected)


@pytest.mark.parametrize(
    ("view", "priorities", "details"),
    [
        (effective_queries.effective_from_publication, (1, 2), ("day",)),
        (effective_queries.effective_after_publication, (3, 5), ("phrase", "day")),
        (effective_queries.effective_on_stated_date, (6, 16), ("day",)),
        (effective_queries.effective_on_ratification, (7, 8, 9, 10), ()),
        (effective_queries.effective_on_approval, (11, 12, 15), ()),
        (effective_queries.effective_on_other_event, (4, 13, 14), ()),
    ],
)
def test_rule_families(spark, path, loadable, view, priorities, details):
    expected = [
        (
            page.key,
            c.rule,
            c.priority,
            *(getattr(c, name) for name in details),
            c.status,
            c.reason,
        )
        for page in loadable
        for c in page.clauses
        if c.priority in priorities
    ]
    assert_rows_equal(view(spark, path), expected)


def test_effective_durations(spark, path, loadable):
    counts = Counter(
        phrase
        for p in loadable
        for phrase in {c.phrase for c in p.clauses if c.priority in (3, 5)}
    )
    expected = [
        (phrase, *(parse_delay(phrase) or (None, None)), count)
        for phrase, count in counts.items()
    ]
    assert_rows_equal(effective_queries.effective_durations(spark, path), expected)


def test_unrecognized_phrases(spark, path, loadable):
    counts = Counter(
        " ".join(words[start : start + 4])
        for words in (extract_words(page.text) for page in loadable if not page.clauses)
        for start in range(len(words) - 3)
        if re.search("(يعمل|يسري|ينفذ|يدخل)$", words[start])
    )
    expected = [
        (phrase, count)
        for phrase, count in counts.items()
        if count >= 0.0075 * counts.total()
    ]
    assert_rows_equal(
        effective_queries.unrecognized_clause_phrases(spark, path), expected
    )
