import random
import re
import unicodedata
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from lawledger.llm.quality import (
    QualityModel,
    filter_by_quality,
    fit_quality_model,
    score_quality,
)
from lawledger.llm.queries import document_quality
from lawledger.llm.rule_fitting import (
    Condition,
    fit_lasso_logistic,
    generate_candidate_rules,
    sigmoid,
    fit_rule_weights,
)
from lawledger.llm.text_statistics import compute_text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, runs_python, stored, words


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def reference_statistics(text: str | None) -> dict[str, float]:
    text = text or ""
    terms = re.findall(r"[^ \t-\r]+", text)
    category_counts = Counter(map(unicodedata.category, text))
    lines = [line for line in text.split("\n") if line.strip(" \t\r")]
    n_chars, n_words, n_lines = (max(len(parts), 1) for parts in (text, terms, lines))

    def count_chars(prefix: str, extra_chars: str = "") -> int:
        return sum(
            n for category, n in category_counts.items() if category.startswith(prefix)
        ) + sum(map(text.count, extra_chars))

    return {
        "n_chars": len(text),
        "n_words": len(terms),
        "chars_per_word": len(text) / n_words,
        "words_per_line": len(terms) / n_lines,
        "capital_share": count_chars("Lu") / n_chars,
        "digit_share": count_chars("N") / n_chars,
        "symbol_share": count_chars("S", "#%&*@\\_") / n_chars,
        "stops_per_word": sum(map(text.count, ".,;:،؛。、")) / n_words,
        "exclamations_per_word": sum(map(text.count, "!?؟")) / n_words,
        "short_word_share": sum(len(term) <= 3 for term in terms) / n_words,
        "repeated_word_share": (len(terms) - len(set(terms))) / n_words,
        "stutter_share": sum(a == b for a, b in pairwise(terms)) / n_words,
        "repeated_line_share": (len(lines) - len(set(lines))) / n_lines,
        "closed_line_share": sum(
            line.rstrip(" \t\r")[-1] in '.?"”؟。' for line in lines
        )
        / n_lines,
    }


def test_unmatched_labels_are_ignored_and_scores_match_reference(spark, archive):
    texts = stored(archive, "documents", "doc_id", "text") + list(
        enumerate(EDGE_CASE_TEXTS, start=-100)
    )
    df = documents(spark, texts)
    labels_df = labels(spark, stored(archive, "labels", "doc_id", "quality"))
    model = fit_quality_model(df, labels_df)
    unmatched_labels_df = spark.range(10**6, 2 * 10**6).selectExpr(
        "id as doc_id", "int(id % 2) as label"
    )
    assert (
        model.weights
        and fit_quality_model(df, labels_df.union(unmatched_labels_df)) == model
    )

    def reference_score(text: str | None) -> float:
        statistics = reference_statistics(text)
        matched_weights = (
            weight
            for rule, weight in model.weights.items()
            if all(cond.test(statistics) for cond in rule)
        )
        return 1 / (1 + np.exp(-model.intercept - sum(matched_weights)))

    expected = {doc_id: reference_score(text) for doc_id, text in texts}
    assert dict(score_quality(df, model).collect()) == pytest.approx(
        expected, abs=1e-12
    )


def test_held_out_recall_is_high_for_both_classes(spark, archive):
    scored_df = document_quality(spark, archive)
    rows = scored_df.collect()
    true_labels = dict(stored(archive, "labels", "doc_id", "quality"))
    assert sorted((row.doc_id,) for row in rows) == sorted(
        stored(archive, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows) and not runs_python(
        scored_df
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_computes_statistics_for_short_text(spark):
    df = documents(spark, [(1, "Go go go!\n\nÉtat $12.\r\nGo go go!")])
    assert df.select(compute_text_statistics(col("text"))).first()[
        0
    ].asDict() == pytest.approx(
        {
            "n_chars": 31,
            "n_words": 8,
            "chars_per_word": 31 / 8,
            "words_per_line": 8 / 3,
            "capital_share": 3 / 31,
            "digit_share": 2 / 31,
            "symbol_share": 1 / 31,
            "stops_per_word": 1 / 8,
            "exclamations_per_word": 2 / 8,
            "short_word_share": 6 / 8,
            "repeated_word_share": 3 / 8,
            "stutter_share": 0,
            "repeated_line_share": 1 / 3,
            "closed_line_share": 1 / 3,
        }
    )


def test_score_sums_weights_of_matching_rules(spark):
    is_long = Condition("n_words", True, 2.5)
    is_uppercase = Condition("capital_share", True, 0.5)
    model = QualityModel(-1.0, {(is_long,): 3.0, (is_long, is_uppercase): -5.0})
    df = documents(
        spark, enumerate([None, "", "ONE TWO", "one two three", "ONE TWO THREE"])
    )
    scores = [row.score for row in sorted(score_quality(df, model).collect())]
    assert scores == pytest.approx(sigmoid(np.array([-1, -1, -1, 2, -3])))
    assert filter_by_quality(df, model).collect() == [
        row for row in df.collect() if row.doc_id == 3
    ]
    assert (
        str(model).splitlines()[1] == "-5.00 if n_words > 2.5 and capital_share > 0.5"
    )


def test_ignores_invalid_labels_and_scores_edge_case_texts(spark):
    rng = random.Random(8)
    # Even-indexed texts are synthetic low-quality examples.
    texts = [
        (" " if i % 2 else " $$ ").join(words(rng, rng.randint(5, 60)))
        for i in range(200)
    ] + EDGE_CASE_TEXTS
    df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, "no id")])
    label_rows = [(i, i % 2) for i in range(100)] + [
        (0, 0),
        (100, None),
        (101, 7),
        (102, 0),
        (102, 1),
        (200, 1),
        (999, 0),
    ]
    model = fit_quality_model(df, labels(spark, label_rows), max_examples=80)
    scores = score_quality(df, model).collect()
    assert len(scores) == len(texts) + 2 and all(0 < row.score < 1 for row in scores)
    assert all(
        (row.score >= 0.5) == row.doc_id % 2
        for row in scores
        if row.doc_id in range(200)
    )


def test_single_class_no_labels_and_empty_input(spark):
    df = documents(spark, [(1, "a"), (2, "b")])
    assert (
        filter_by_quality(df, fit_quality_model(df, labels(spark, [(1, 0)]))).collect()
        == []
    )
    empty_model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert {row.score for row in score_quality(df, empty_model).collect()} == {0.5}
    assert score_quality(documents(spark, []), empty_model).collect() == []


def test_sparse_rule_set_recovers_conjunction_from_noisy_labels():
    rng = np.random.default_rng(1)
    train, holdout = ({name: rng.random(1500) for name in "abcd"} for _ in range(2))
    targets = ((train["a"] > 0.4) & (train["b"] < 0.7)) ^ (rng.random(1500) < 0.05)
    rules = generate_candidate_rules(
        train, targets.astype(float), n_trees=30, depth=3, seed=0
    )
    intercept, weights = fit_rule_weights(
        rules, train, targets.astype(float), penalty=0.005
    )
    margins = intercept + sum(
        w * np.all([cond.test(holdout) for cond in rule], axis=0)
        for rule, w in weights.items()
    )
    assert (
        np.mean((margins > 0) == ((holdout["a"] > 0.4) & (holdout["b"] < 0.7))) > 0.98
    )
    assert len(weights) < len(rules) / 10


def test_lasso_solution_satisfies_optimality_conditions():
    rng = np.random.default_rng(2)
    features = (rng.random((400, 30)) < 0.3).astype(float)
    targets = (
        rng.random(400) < sigmoid(3 * features[:, 0] - 2 * features[:, 1])
    ).astype(float)
    intercept, weights = fit_lasso_logistic(
        features, targets, np.full(400, 1 / 400), penalty=0.02
    )
    residuals = sigmoid(intercept + features @ weights) - targets
    gradient = residuals @ features / 400
    assert abs(residuals.mean()) < 1e-3 and np.abs(gradient).max() < 0.021
    assert gradient[weights != 0] == pytest.approx(
        -0.02 * np.sign(weights[weights != 0]), abs=1e-3
    )
