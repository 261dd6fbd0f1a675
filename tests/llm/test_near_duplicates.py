import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lawledger.llm import frames, near_duplicates, queries
from lawledger.llm.components import find_connected_components
from lawledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from lawledger.llm.shingles import MINHASH_DTYPE, MinHashScheme
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, stored, words


def shingle_set(text: str | None) -> set[tuple]:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def components_of(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def brute_force_near_duplicates(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles_by_id = {doc_id: shingle_set(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    edges = []
    for a, shingles in shingles_by_id.items():
        overlaps = Counter(b for shingle in shingles for b in inverted_index[shingle])
        edges += [
            (a, b)
            for b, n in overlaps.items()
            if 100 * n >= threshold_pct * (len(shingles) + len(shingles_by_id[b]) - n)
        ]
        for shingle in shingles:
            inverted_index[shingle].append(a)
    component_ids = components_of(shingles_by_id, edges)
    return sorted(
        (i, len(shingles_by_id[i]), component_ids[i], component_ids[i] == i)
        for i, _ in rows
    )


def test_corpus_groups_match_brute_force(spark, archive):
    expected = brute_force_near_duplicates(
        stored(archive, "documents", "doc_id", "text"), 85
    )
    assert sorted(queries.near_duplicates(spark, archive).collect()) == expected


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_skewed_buckets_transitive_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    rng = random.Random(5 + broadcast_rows)
    base = words(rng, 150)
    passage = words(rng, 90)
    chain_source = words(rng, 400)
    borderline = words(rng, 104)

    def replace_random_words(source: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(source)), n_edits)
        return [
            words(rng, 1)[0] if i in positions else word
            for i, word in enumerate(source)
        ]

    variants = [replace_random_words(base, rng.randint(1, 5)) for _ in range(200)]
    word_lists = variants + [
        replace_random_words(variant, 1) for variant in variants[:60]
    ]
    word_lists += [passage + words(rng, rng.randint(1, 50)) for _ in range(150)]
    word_lists += [chain_source[start : start + 120] for start in range(0, 280, 10)]
    # Sharing 80 of 100 shingles meets the threshold exactly; 79 falls below it.
    word_lists += [borderline, borderline[:84], borderline[21:]] + [base[:7]] * 200
    texts = (
        [" ".join(tokens) for tokens in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["One two", "ONE\x0btwo ", "É", "é", "a\xa0b", "a b"]
    )
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    rows += rows[:30]

    actual = near_duplicate_groups(
        documents(spark, [*rows, (None, texts[0])])
    ).collect()
    assert sorted(
        row for row in actual if row.doc_id is not None
    ) == brute_force_near_duplicates(rows, 80)
    assert [row[2:] for row in actual if row.doc_id is None] == [(None, True)]


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    df = documents(
        spark, [(3, "a b c"), (2, "A  b c"), (5, None), (6, None), (7, "other")]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(deduplicated_df.collect()) == sorted(
        row for row in df.collect() if row.doc_id != 3
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_keeps_one_row_per_group_with_duplicate_rows_and_ids(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    ungrouped_rows = [(None, "a b"), (None, "a b"), (9, " "), (9, " ")]
    df = documents(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (2, "a b"),
            (3, None),
            (3, "c"),
            (3, "c"),
            (3, ""),
            *ungrouped_rows,
        ],
    )
    deduplicated_df = drop_near_duplicates(df.selectExpr("*", "map('k', 1) as extra"))
    assert deduplicated_df.columns == [*df.columns, "extra"]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(1, "a b"), (3, "c"), *ungrouped_rows]
    )


def test_id_with_two_texts_merges_both_groups(spark):
    df = documents(spark, [(1, "a b"), (5, "a b"), (5, "c d"), (7, "c d"), (8, "e")])
    groups_df = near_duplicate_groups(df).select("doc_id", "component_id", "kept")
    assert sorted(groups_df.collect()) == [
        (1, 1, True),
        (5, 1, False),
        (5, 1, False),
        (7, 1, False),
        (8, 8, True),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_finds_match_in_skewed_bucket_when_id_has_unrelated_second_text(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    rng = random.Random(3)
    # Synthetic texts sharing 100 shingles. Only the pair, with 12 unique shingles each instead of 14, reaches 80%.
    passage = words(rng, 104)
    near_misses = [(i, " ".join(passage + words(rng, 14))) for i in range(100)]
    pair = [(i, " ".join(passage + words(rng, 12))) for i in (100, 101)]

    actual = near_duplicate_groups(
        documents(spark, [*near_misses, *pair, (101, " ".join(words(rng, 60)))])
    ).collect()
    assert [(row.doc_id, row.component_id) for row in actual if not row.kept] == [
        (101, 100)
    ] * 2


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((400, i) for i in range(100, 300)),
        (7, 7),
        (1000, 1000),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    expected = components_of({node for edge in edges for node in edge}, edges)
    components_df = find_connected_components(
        spark.createDataFrame([*edges, *edges[:9], (None, 3)], "a bigint, b bigint")
    )
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_minhash_agreement_estimates_jaccard_similarity():
    scheme, rng = MinHashScheme(), random.Random(2)
    texts = [
        " ".join(part).encode()
        for _ in range(200)
        for tokens in [words(rng, 104)]
        for part in (tokens, tokens[:84])
    ]
    (sketches,) = scheme.sketch(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    signatures = np.frombuffer(
        b"".join(sketches["signature"].to_pylist()), MINHASH_DTYPE
    ).reshape(200, 2, -1)
    agreement = (signatures[:, 0] == signatures[:, 1]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(
        (0.8 * 0.2 / scheme.n_hashes) ** 0.5, rel=0.2
    )
    assert (1 - 0.8**scheme.band_rows) ** scheme.n_bands <= scheme.miss_chance
