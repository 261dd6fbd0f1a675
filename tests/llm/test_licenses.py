"""Tests for license detection. All license notices are synthetic."""

import random
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from lawledger.llm.license_rules import SIGNATURES, parse_signatures
from lawledger.llm.licenses import scan_licenses
from lawledger.llm.queries import document_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, runs_python, stored

BASE_RULES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Photo: CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/3.0/": ["cc-by-nc-nd"],
    "the GNU Lesser General Public License, version 3": ["lgpl-3"],
    "GNU General Public License as published by\n * the Free Software Foundation; either version 2": [
        "gpl-2"
    ],
    "This tool is not licensed under the GPL v3. It uses the 3-clause BSD licence.": [
        "bsd-3-clause"
    ],
    "Dual: GPLv2+ or Apache-2.0. All Rights Reserved": [
        "all-rights-reserved",
        "apache-2",
        "gpl-2",
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Sie kam mit dem Zug. Submit licenses to the Apache tribe; cc bye; thunder the mitt license.": [],
}


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_detections(text: str | None) -> list[tuple]:
    """Return (first_word, last_word, priority, suppressed) for every rule match, without the keyword prefilter."""
    normalized_text = f" {' '.join(split_words(text))} "
    matches = []
    for priority, rule in enumerate(SIGNATURES):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized_text):
            matches.append(
                (
                    normalized_text.count(" ", 0, match.start()),
                    normalized_text.count(" ", 0, match.end()) - 1,
                    priority,
                )
            )
    outermost = [
        x
        for x in matches
        if not any(
            y[0] <= x[0] and x[1] <= y[1] and (y[:2] != x[:2] or y[2] < x[2])
            for y in matches
        )
    ]
    unsuppressed = [
        x
        for x in outermost
        if not any(y[0] <= x[1] and x[0] <= y[1] and y[2] < x[2] for y in outermost)
    ]
    return sorted((*x, x not in unsuppressed) for x in matches)


def generate_pattern_examples(pattern: str) -> list[str]:
    examples = []

    @settings(
        max_examples=4,
        derandomize=True,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    @given(st.from_regex(pattern, fullmatch=True))
    def draw(example):
        examples.append(example)

    draw()
    return examples


def test_assigns_most_specific_license_labels(spark):
    scanned_df = scan_licenses(documents(spark, enumerate(NOTICES)))
    rows = sorted(scanned_df.collect())
    assert [row.labels for row in rows] == list(NOTICES.values())
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in rows)
    assert not runs_python(scanned_df)


def test_keyword_prefilter_and_overlap_suppression_match_brute_force(spark):
    rng = random.Random(6)
    examples = [
        example
        for rule in SIGNATURES
        for example in generate_pattern_examples(rule.pattern)
    ]
    mixed_texts = [
        " ".join(rng.choices([*examples, "gnu", "the", "license"], k=12))
        for _ in range(100)
    ]
    texts = [
        *examples,
        *mixed_texts,
        *EDGE_CASE_TEXTS,
        "released under the mit license " * 150,
    ]
    rows = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    assert (
        len({detection.priority for row in rows for detection in row.detections})
        == len(SIGNATURES)
        > 200
    )
    for row, text in zip(rows, texts, strict=True):
        actual = [
            (
                detection.first_word,
                detection.last_word,
                detection.priority,
                detection.suppressed,
            )
            for detection in row.detections
        ]
        assert (row.n_words, actual) == (
            len(split_words(text)),
            brute_force_detections(text),
        ), text


def test_resolves_partially_overlapping_detections_by_priority(spark):
    rules = parse_signatures("first  b  b c\nsecond  a  a b\ninner  c  c", 1.0)
    rows = sorted(
        scan_licenses(
            documents(spark, [(1, "a b c"), (2, "a b, x c"), (2, "a b, x c")]), rules
        ).collect()
    )
    assert [row.labels for row in rows] == [
        ["first"],
        ["inner", "second"],
        ["inner", "second"],
    ]
    assert scan_licenses(documents(spark, []), rules).collect() == []


def test_report_counts_every_occurrence_of_base_phrases(spark, archive, tmp_path):
    extra_texts = [
        "CC-BY-NC cc by nc-sa; under the MIT\nlicense",
        "écc by nc",
        "UNDER THE MİT LICENSE",
        "cc by nc " * 9000,
    ]
    texts = dict(stored(archive, "documents", "doc_id", "text")) | dict(
        enumerate(extra_texts + EDGE_CASE_TEXTS, start=10**6)
    )
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_licenses(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        doc_words = split_words(texts[row.doc_id])
        labels_by_position = {
            i: label
            for phrase, label in BASE_RULES.items()
            for i, word in enumerate(doc_words)
            if phrase.startswith(word)
            and doc_words[i : i + phrase.count(" ") + 1] == phrase.split()
        }
        expected = (
            len(doc_words),
            len(labels_by_position),
            min(labels_by_position, default=None),
            max(labels_by_position, default=None),
        )
        assert row[1:6] == (
            *expected,
            ",".join(sorted(set(labels_by_position.values()))),
        )
        assert set(labels_by_position.values()) <= set(row.labels.split(","))
