"""Test graph analyses, word diffs and sketches against row-by-row reference implementations."""

import re
from collections import defaultdict
from datetime import date
from types import SimpleNamespace

import pytest

from lawledger.analysis import citations, identity, sketches, texts
from lawledger.history import audits, changes
from lawledger.sources.schemas import HISTORY_SCHEMAS
from tests.plain import graphs
from tests.plain.page import tidy
from tests.support import assert_rows_equal, read_rows, collect_rows


@pytest.fixture(scope="module")
def stored(path):
    tables = {
        name: {getattr(row, schema.key[0]): row for row in read_rows(path, name)}
        for name, schema in HISTORY_SCHEMAS.items()
    }
    history = SimpleNamespace(**tables)
    versions = sorted(
        history.law_versions.values(),
        key=lambda row: (row.version_number, row.law_version_id),
    )
    history.current = {
        version.law_id: version
        for version in versions
        if version.law_id in history.laws
    }
    article_ids_by_version = defaultdict(set)
    for link in history.article_versions.values():
        article_ids_by_version[link.law_version_id] |= {
            link.article_id
        } & history.articles.keys()
    history.wordings = {
        law_id: [
            history.articles[i].content_ar or ""
            for i in sorted(article_ids_by_version[version.law_version_id])
        ]
        for law_id, version in history.current.items()
    }
    laws = sorted(history.laws.values(), key=lambda law: (law.issue_date, -law.law_id))
    history.titled = {law.title_ar: law.law_id for law in laws}
    return history


def test_identity_groups(spark, path, stored):
    match_keys = [
        (law.law_id, (law.title_ar, law.issue_date)) for law in stored.laws.values()
    ]
    for version in stored.law_versions.values():
        document_id = "".join(version.raw_object_key.lower().split("/")[1:2])
        if document_id and version.law_id in stored.laws:
            match_keys.append((version.law_id, document_id))
    expected = [
        (law_id, *group)
        for law_id, group in graphs.components(stored.laws, match_keys).items()
    ]
    assert_rows_equal(identity.law_identity_groups(spark, path), expected)


def test_article_lineage(spark, path, stored):
    chapter_by_article = {
        i: stored.chapters[a.chapter_id]
        for i, a in stored.articles.items()
        if a.chapter_id in stored.chapters
    }
    match_keys = []
    for article_id, chapter in chapter_by_article.items():
        article = stored.articles[article_id]
        if article.title_ar is not None:
            match_keys.append(
                (article_id, (chapter.law_id, chapter.title_ar, article.title_ar))
            )
        if len(tidy(article.content_ar)) >= 40:
            match_keys.append((article_id, (chapter.law_id, tidy(article.content_ar))))
    expected = [
        (i, chapter_by_article[i].law_id, *group)
        for i, group in graphs.components(chapter_by_article, match_keys).items()
    ]
    assert_rows_equal(identity.article_lineage(spark, path), expected)


def test_repeal_impact(spark, path, stored):
    edges = [
        (law_id, stored.titled[title])
        for law_id, article_texts in stored.wordings.items()
        for text in article_texts
        for title in re.findall("«([^«»]+)»", text)
        if title in stored.titled
    ]
    repealed_status_ids = {
        i for i, status in stored.law_statuses.items() if status.status_en == "Repealed"
    }
    repealed_law_ids = {
        law_id
        for law_id, version in stored.current.items()
        if version.status_id in repealed_status_ids
    }
    expected = [
        (law_id, *shortest_path)
        for law_id, shortest_path in graphs.nearest(edges, repealed_law_ids).items()
    ]
    assert_rows_equal(citations.repeal_impact(spark, path), expected)


def test_inherited_effective_dates(spark, path, stored):
    dependencies = {
        law_id: stored.titled.get(match[1].strip())
        for law_id, article_texts in stored.wordings.items()
        if not stored.current[law_id].effective_date
        and (match := re.search("من تاريخ نفاذ ([^.\n]+)", "\n".join(article_texts)))
    }

    def resolve_effective_date(law_id):
        root_id, hops = graphs.follow_pointers(dependencies, law_id) or (
            "nowhere",
            None,
        )
        effective_date = (
            root_id in stored.current and stored.current[root_id].effective_date
        )
        failure_reason = (
            "cycle"
            if root_id == "nowhere"
            else "unknown_law" if root_id is None else "no_date"
        )
        return (
            (law_id, "resolved", effective_date, root_id, hops)
            if effective_date
            else (law_id, failure_reason, None, None, None)
        )

    assert_rows_equal(
        citations.inherited_effective_dates(spark, path),
        map(resolve_effective_date, dependencies),
    )


def test_word_changes(spark, path, stored):
    def compute_word_diff(event):
        old_words, new_words = (
            (stored.articles[i].content_ar or "").split()
            for i in (event.previous_article_id, event.article_id)
        )
        n_common = graphs.lcs_length(old_words, new_words)
        similarity = (
            2 * n_common / len(old_words + new_words) if old_words + new_words else 1.0
        )
        ids = event.law_version_id, event.article_id, event.previous_article_id
        return (
            *ids,
            n_common,
            len(old_words) - n_common,
            len(new_words) - n_common,
            similarity,
        )

    updates = (
        changes.article_change_events(spark, path)
        .where("change_type = 'Updated'")
        .collect()
    )
    assert_rows_equal(
        changes.article_word_changes(spark, path), map(compute_word_diff, updates)
    )


def test_hijri_date_conversion(spark, path, stored, calendar):
    expected = []
    for law in stored.laws.values():
        for date_type in ("issue", "publication"):
            hijri_text = getattr(law, f"{date_type}_date_hijri")
            gregorian_date = getattr(law, f"{date_type}_date")
            match = re.match("([0-9]{4})/([0-9]{2})/([0-9]{2})", hijri_text or "")
            converted = match and calendar.convert(*map(int, match.groups()))
            if hijri_text is not None:
                expected.append(
                    (
                        law.law_id,
                        date_type,
                        hijri_text,
                        converted,
                        converted
                        and gregorian_date
                        and (converted - gregorian_date).days,
                    )
                )
    assert_rows_equal(audits.hijri_date_conversion(spark, path), expected)


def test_monthly_estimates_are_within_tolerance(spark, path, stored):
    links_by_month = defaultdict(list)
    for link in stored.article_versions.values():
        if version := stored.law_versions.get(link.law_version_id):
            links_by_month[version.collected_at.replace(day=1)].append(
                (version.law_id, link.content_hash)
            )
    estimates = {
        month: values
        for month, *values in collect_rows(
            sketches.approx_monthly_activity(spark, path)
        )
    }
    assert estimates.keys() == links_by_month.keys()
    cumulative_hashes = set()
    for month, links in sorted(links_by_month.items()):
        law_ids, content_hashes = map(set, zip(*links))
        cumulative_hashes |= content_hashes
        assert estimates[month][0] == len(links)
        assert estimates[month][1:] == pytest.approx(
            [len(law_ids), len(content_hashes), len(cumulative_hashes)], rel=0.05, abs=2
        )


def test_lag_quantiles_are_within_tolerance(spark, path, stored):
    lags_by_year = defaultdict(list)
    for law_id, version in stored.current.items():
        publication_date: date | None = stored.laws[law_id].publication_date
        if publication_date and version.effective_date:
            lags_by_year[publication_date.year].append(
                (version.effective_date - publication_date).days
            )
    result = collect_rows(sketches.effective_lag_quantiles(spark, path))
    assert sorted(row[0] for row in result) == sorted(lags_by_year)
    for year, count, min_lag, median, p90, max_lag in result:
        lags = lags_by_year[year]
        assert (count, min_lag, max_lag) == (len(lags), min(lags), max(lags))
        for estimate, quantile in ((median, 0.5), (p90, 0.9)):
            assert estimate in lags
            assert sum(lag < estimate for lag in lags) / count <= quantile + 0.01
            assert sum(lag <= estimate for lag in lags) / count >= quantile - 0.01


def test_search_ignores_diacritics_and_duplicate_query_terms(spark, archive):
    clean_df, noisy_df = (
        texts.article_search(spark, archive, [query], top=5)
        for query in ("غرامة", "غَرامة، غرامة")
    )
    assert clean_df.count() == 5
    assert_rows_equal(clean_df.drop("search_text"), noisy_df.drop("search_text"))
    assert texts.article_search(spark, archive, ["", "?"]).isEmpty()
