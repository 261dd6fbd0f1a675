import random
from collections import Counter
from contextlib import nullcontext
from itertools import combinations
from string import ascii_letters, ascii_uppercase

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, levenshtein
from pyspark.sql.readwriter import DataFrameWriter

from lawledger.llm import frames, similar_lines
from lawledger.llm.edit_distance import bounded_edit_distance
from lawledger.llm.line_duplicates import deduplicate_lines, drop_duplicate_lines
from lawledger.llm.queries import deduplicated_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, runs_python, stored, words


def apply_random_edits(
    rng: random.Random, line: str, n_edits: int, alphabet: str = "abé😀"
) -> str:
    for _ in range(n_edits):
        pos = rng.choice(
            [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
        )
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def brute_force_line_duplicates(
    rows: list[tuple], max_edits: int, min_length: int
) -> list[tuple]:
    """Compare all pairs of similar-length lines. DuckDB counts bytes, so each character is first mapped to one byte."""
    texts = dict(sorted(rows, key=lambda row: row[0]))
    lines = list(
        dict.fromkeys(
            line.strip(" \t\r")
            for text in texts.values()
            for line in (text or "").split("\n")
        )
    )
    char_to_byte = {
        ord(character): i for i, character in enumerate(set("".join(lines)), start=1)
    }
    assert len(char_to_byte) < 128
    table = pa.table(
        {
            "n": range(len(lines)),
            "line": [line.translate(char_to_byte) for line in lines],
        }
    )
    matches = duckdb.from_arrow(table).query(
        "lines",
        f"""select distinct b.n from (select *, length(line) + unnest(range({-max_edits}, {max_edits + 1})) as other
        from lines where length(line) >= {min_length}) a join lines b on length(b.line) = a.other and a.n < b.n
        where a.other >= {min_length} and case when levenshtein(a.line[:16], b.line[:16]) <= {2 * max_edits}
        then levenshtein(a.line, b.line) <= {max_edits} end""",
    )
    similar = {lines[n] for (n,) in matches.fetchall()}
    seen = set()
    result = {}
    for doc_id, text in texts.items():
        kept_lines, counts = [], [0, 0, 0]
        for line in (text or "").split("\n"):
            stripped = line.strip(" \t\r")
            status = (
                0
                if not stripped
                else 1 if stripped in seen else 2 if stripped in similar else 0
            )
            kept_lines += [line] * (status == 0)
            counts[status] += bool(stripped)
            seen.add(stripped)
        result[doc_id] = (doc_id, text and "\n".join(kept_lines), *counts)
    return [result[doc_id] for doc_id in sorted(doc_id for doc_id, _ in rows)]


def test_corpus_line_deduplication_matches_brute_force(spark, archive):
    expected = brute_force_line_duplicates(
        stored(archive, "documents", "doc_id", "text"), 2, 1
    )
    assert sorted(deduplicated_lines(spark, archive).collect()) == expected


@pytest.fixture
def written(monkeypatch) -> list:
    """Record every DataFrame written to Parquet. Scratch cleanup is disabled so that they can be read again."""
    monkeypatch.setattr(frames, "scratch_scope", nullcontext)
    dfs, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: dfs.append(self._df) or write_parquet(self, path),
    )
    return dfs


@pytest.mark.parametrize(
    ("max_edits", "min_length", "broadcast_rows"),
    [(1, 12, 10**6), (2, 1, 0), (3, 1, 10**6)],
)
def test_skewed_buckets_and_length_boundaries_match_brute_force_without_python_udfs(
    spark, monkeypatch, written, max_edits, min_length, broadcast_rows
):
    monkeypatch.setattr(similar_lines, "CROWDED_SEGMENTS", 24)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(max_edits)
    template = " ".join(words(rng, 14))
    lines = [apply_random_edits(rng, template, rng.randint(0, 6)) for _ in range(300)]
    lines += [f"visitor number {rng.randrange(10**6)} of this page" for _ in range(200)]
    lines += ["a" * n for n in range(2, 50, 3)]
    for length in [*range(1, 70), 126, 127, 128, 129, 511, 512]:
        line = " ".join(words(rng, length))[:length]
        lines += [
            line,
            *(
                apply_random_edits(rng, line, rng.randint(1, max_edits + 2))
                for _ in range(4)
            ),
            f"\t{line} \r",
            "",
        ]
    rng.shuffle(lines)
    rows = list(
        enumerate(
            ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
            + EDGE_CASE_TEXTS * 2,
            start=-3,
        )
    )
    rows += rows[:10]

    result_df = deduplicate_lines(documents(spark, rows), max_edits, min_length)
    actual = sorted(result_df.collect(), key=lambda row: row.doc_id)
    assert actual == brute_force_line_duplicates(rows, max_edits, min_length)
    assert sum(row.n_similar for row in actual) > 100
    assert written and not any(map(runs_python, [*written, result_df]))


def test_splitting_skewed_bucket_preserves_matches_in_smaller_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(similar_lines, "CROWDED_SEGMENTS", 100)
    rng = random.Random(4)
    # Synthetic lines of three 16-character segments. Each pair differs in the last two, so it shares only one bucket.
    skewed_lines = [
        "a crowded start " + "".join(words(rng, 16))[:32] for _ in range(150)
    ]
    originals = ["a quieter start " + "".join(words(rng, 16))[:32] for _ in range(30)]
    edited_copies = [f"{line[:24]}#{line[25:40]}#{line[41:]}" for line in originals]
    rows = list(enumerate(skewed_lines + originals + edited_copies))

    actual = sorted(deduplicate_lines(documents(spark, rows)).collect())
    assert sum(row.n_similar for row in actual) == len(edited_copies)
    assert actual == brute_force_line_duplicates(rows, 2, 1)


def test_templated_lines_with_varying_number_split_into_small_buckets(
    spark, written, monkeypatch
):
    # With a threshold of 0, an empty join side would still be broadcast.
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    # Synthetic order numbers.
    numbers = [
        f"{number:012d}" for number in random.Random(6).sample(range(10**12), 12_000)
    ]
    numbers += [f"{n[:3]}x{n[4:9]}y{n[10:]}" for n in numbers[:40]] + [
        f"{n[1:]}z" for n in numbers[40:80]
    ]
    rows = list(
        enumerate(
            f"Thank you for your order, its tracking number is {number}"
            for number in numbers
        )
    )
    similar_df = (
        deduplicate_lines(documents(spark, rows))
        .where("n_similar > 0")
        .select("doc_id")
    )

    # Two numbers can be similar only if deleting two digits from each can make them equal.
    deletion_variants = [
        set(map("".join, combinations(number, 10))) for number in numbers
    ]
    counts = Counter(variant for variants in deletion_variants for variant in variants)
    candidates = [
        row
        for row, variants in zip(rows, deletion_variants)
        if any(counts[variant] > 1 for variant in variants)
    ]
    expected = [
        (doc_id,)
        for doc_id, *_, n_similar in brute_force_line_duplicates(candidates, 2, 1)
        if n_similar
    ]
    assert sorted(similar_df.collect()) == expected and len(expected) >= 80

    *_, buckets_df = (df for df in written if "n_before" in df.columns)
    assert buckets_df.agg(F.max("n_segments")).first()[0] < 20
    (verified_df,) = (df for df in written if "is_similar" in df.columns)
    assert verified_df.count() < 2 * len(expected)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in written]
    assert not any("Broadcast" in plan for plan in plans if "Generate" in plan)


def test_unsplittable_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_lines, "CROWDED_SEGMENTS", 50)
    rng = random.Random(5)
    lines = [
        f"You have seat {row}{seat} in this hall"
        for row in ascii_uppercase
        for seat in ascii_letters
    ]
    lines += [
        apply_random_edits(rng, line, rng.randint(1, 4))
        for line in rng.sample(lines, 25)
    ]
    rng.shuffle(lines)
    rows = list(enumerate(lines))
    assert sorted(
        deduplicate_lines(documents(spark, rows)).collect()
    ) == brute_force_line_duplicates(rows, 2, 1)


def test_drops_fully_duplicated_documents_and_preserves_columns(spark):
    boilerplate = "Subscribe to our newsletter today"
    texts = [
        (None, f"{boilerplate}!\nfirst"),
        (1, f"{boilerplate}.\n\nfirst"),
        (2, "Yes\nYet\nYes"),
    ]
    texts += [(3, None), (4, " "), (2, "No")]
    df = documents(spark, texts)
    deduplicated_df = drop_duplicate_lines(df, min_length=24)
    assert deduplicated_df.columns == df.columns
    assert {
        (row.doc_id, row.text, row.dropped) for row in deduplicated_df.collect()
    } == {
        (doc_id, text, "mine")
        for doc_id, text in [texts[0], (2, "Yes\nYet"), *texts[3:]]
    }


def test_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_bit_parallel_edit_distance_matches_builtin_levenshtein(spark):
    rng, limits = random.Random(9), (0, 1, 2, 5)
    sources = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 3, 9, 70, 200])))
        for _ in range(3000)
    ]
    pairs = [
        (line, apply_random_edits(rng, line, rng.randint(0, 8))) for line in sources
    ] + [(None, "a"), ("", None)]
    a, b = col("a"), col("b")
    distances = [
        levenshtein(a, b),
        *(bounded_edit_distance(a, b, limit).alias(str(limit)) for limit in limits),
    ]
    for exact, *bounded in (
        spark.createDataFrame(pairs, "a string, b string").select(distances).collect()
    ):
        assert bounded == [exact and min(exact, limit + 1) for limit in limits]
