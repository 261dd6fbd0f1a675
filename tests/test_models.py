"""Evaluate the ML models on held-out laws or months."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from lawledger.analysis import training
from lawledger.analysis.risk_model import amendment_risk_model
from lawledger.analysis.rule_model import effective_rule_model
from lawledger.analysis.topics import regulation_topics
from lawledger.sources.schemas import HISTORY_SCHEMAS
from tests.plain.page import extract_words
from tests.support import assert_rows_equal, read_rows, settings, write_tables


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


def copy_history_with_changes(path: str, output_dir, **transforms) -> str:
    """Copy the history tables, applying each transform to the rows of the named table, and return the new path."""
    tables = {name: list(map(vars, read_rows(path, name))) for name in HISTORY_SCHEMAS}
    return write_tables(
        output_dir,
        **tables
        | {name: transform(tables[name]) for name, transform in transforms.items()},
    )


def get_current_words_by_law(path: str) -> dict[int, list[str]]:
    versions = sorted(
        read_rows(path, "law_versions"),
        key=lambda row: (row.version_number, row.law_version_id),
    )
    current_versions = {version.law_id: version.law_version_id for version in versions}
    article_texts = {
        row.article_id: row.content_ar for row in read_rows(path, "articles")
    }
    articles_by_version = defaultdict(set)
    for link in read_rows(path, "article_versions"):
        articles_by_version[link.law_version_id].add(link.article_id)
    words_by_law = {
        law.law_id: [
            word
            for article_id in articles_by_version[current_versions.get(law.law_id)]
            for word in extract_words(article_texts.get(article_id))
        ]
        for law in read_rows(path, "laws")
    }
    return {law_id: words for law_id, words in words_by_law.items() if words}


def test_rule_model_beats_majority_class_baseline(spark, large):
    labelled = (
        effective_rule_model(spark, large).where("stored_rule is not null").collect()
    )
    majority_count = max(Counter(row.stored_rule for row in labelled).values())
    assert sum(
        row.predicted_rule == row.stored_rule for row in labelled
    ) - majority_count >= 0.5 * len(labelled)


def test_rule_model_has_no_label_leakage(spark, archive, tmp_path):
    holdout_law_ids = {
        law.law_id
        for law in read_rows(archive, "laws")
        if law.collected_at >= date(2026, 1, 1)
    }
    holdout_version_ids = {
        row.law_version_id
        for row in read_rows(archive, "law_versions")
        if row.law_id in holdout_law_ids
    }
    masked_path = copy_history_with_changes(
        archive,
        tmp_path,
        extraction_statuses=lambda rows: [
            r for r in rows if r["law_version_id"] not in holdout_version_ids
        ],
    )
    assert_rows_equal(
        *(
            effective_rule_model(spark, path).drop("stored_rule")
            for path in (archive, masked_path)
        )
    )


def test_rule_model_handles_empty_training_set(spark, archive, tmp_path):
    predictions = effective_rule_model(
        spark,
        copy_history_with_changes(
            archive, tmp_path, extraction_statuses=lambda rows: []
        ),
    )
    assert_rows_equal(predictions.drop("law_id").distinct(), [(None, "NONE", 0.0)])


def test_risk_model_meets_auc_threshold(spark, large):
    rows = amendment_risk_model(spark, large).collect()
    changed, unchanged = (
        np.array([row.risk for row in rows if row.changed_next == outcome])
        for outcome in (True, False)
    )
    assert (changed[:, None] > unchanged).mean() + (
        changed[:, None] == unchanged
    ).mean() / 2 >= 0.75


def test_risk_model_ignores_data_after_cutoff(spark, archive, tmp_path):
    truncated_path = copy_history_with_changes(
        archive,
        tmp_path,
        law_versions=lambda rows: [
            r for r in rows if r["collected_at"] <= date(2026, 6, 30)
        ],
    )
    assert_rows_equal(
        *(
            amendment_risk_model(spark, path).drop("changed_next")
            for path in (archive, truncated_path)
        )
    )


def test_risk_model_history_counts_and_labels_match_reference(spark, path):
    changed_version_ids = {
        link.law_version_id
        for link in read_rows(path, "article_versions")
        if link.is_changed
    }
    versions = read_rows(path, "law_versions")
    expected = []
    for law in read_rows(path, "laws"):
        law_history = [
            (row.collected_at, row.law_version_id in changed_version_ids)
            for row in versions
            if row.law_id == law.law_id
        ]
        if past_flags := [
            changed for day, changed in law_history if day <= date(2026, 6, 30)
        ]:
            changed_next = any(
                changed
                for day, changed in law_history
                if date(2026, 7, 1) <= day <= date(2026, 9, 30)
            )
            expected.append(
                (law.law_id, len(past_flags), sum(past_flags), changed_next)
            )
    assert_rows_equal(
        amendment_risk_model(spark, path).where("risk between 0 and 1").drop("risk"),
        expected,
    )


def test_topics_are_balanced_and_coherent(spark, large):
    words_by_law = get_current_words_by_law(large)
    topic_by_law = {
        row.law_id: row.topic for row in regulation_topics(spark, large).collect()
    }
    topics = np.array([topic_by_law[law_id] for law_id in words_by_law])
    word_index = {
        word: index for index, word in enumerate(set().union(*words_by_law.values()))
    }
    term_matrix = np.zeros((len(words_by_law), len(word_index)), np.float32)
    for row, words in enumerate(words_by_law.values()):
        term_matrix[row, [word_index[word] for word in words]] = 1
    intersections = term_matrix @ term_matrix.T
    sizes = term_matrix.sum(axis=1)
    jaccard = intersections / (sizes[:, None] + sizes - intersections)
    same_topic = topics[:, None] == topics
    assert np.bincount(topics).max() <= len(topics) / 2
    assert (
        jaccard[same_topic & ~np.eye(len(topics), dtype=bool)].mean()
        >= 1.2 * jaccard[~same_topic].mean()
    )


def test_topics_cover_all_laws_and_use_terms_from_cluster_vocabulary(spark, path):
    words_by_law = get_current_words_by_law(path)
    rows = regulation_topics(spark, path).collect()
    assert_rows_equal(
        [(row.law_id, row.n_words) for row in rows],
        [(law_id, len(words)) for law_id, words in words_by_law.items()],
    )
    vocabulary = defaultdict(set)
    for row in rows:
        vocabulary[row.topic] |= set(words_by_law[row.law_id])
    assert vocabulary.keys() <= set(range(8))
    assert all(
        1
        <= len(row.topic_terms)
        == len(set(row.topic_terms) & vocabulary[row.topic])
        <= 10
        for row in rows
    )


def test_topics_do_not_depend_on_partitioning(spark, archive):
    baseline = regulation_topics(spark, archive).collect()
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_rows_equal(regulation_topics(spark, archive), baseline)


def test_single_word_vocabulary_produces_one_topic(spark, awkward, tmp_path):
    single_word_path = copy_history_with_changes(
        awkward,
        tmp_path,
        articles=lambda rows: [row | {"content_ar": "ملغاة"} for row in rows],
    )
    assert (
        regulation_topics(spark, single_word_path)
        .select("topic", "topic_terms")
        .distinct()
        .count()
        == 1
    )


def test_rule_model_handles_edge_case_rows(spark, path):
    versioned_law_ids = {row.law_id for row in read_rows(path, "law_versions")}
    expected = [
        (law.law_id,)
        for law in read_rows(path, "laws")
        if law.law_id in versioned_law_ids and law.collected_at.year > 2025
    ]
    assert_rows_equal(
        effective_rule_model(spark, path)
        .where("confidence between 0 and 1")
        .select("law_id"),
        expected,
    )


@pytest.mark.parametrize("model", [amendment_risk_model, regulation_topics])
def test_fit_raises_when_max_iterations_reached(spark, archive, monkeypatch, model):
    monkeypatch.setattr(training, "MOST_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        model(spark, archive)
