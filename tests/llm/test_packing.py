import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lawledger.llm.packing import (
    Piece,
    solve_subset_sum,
    fill_sequences,
    pack_documents,
)
from lawledger.llm.queries import packed_sequences
from lawledger.llm.tokens import TextTokenizer, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, stored


def sum_contiguous_lengths(rows: list, group_col: str, position_col: str) -> dict:
    """Return the total length of each group, asserting that its pieces are contiguous from position 0."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[group_col]].append((row[position_col], row["length"]))
    for pieces in groups.values():
        starts, lengths = zip(*sorted(pieces), strict=True)
        assert list(starts) == [0, *accumulate(lengths)][:-1] and min(lengths) > 0
    return {key: sum(length for _, length in pieces) for key, pieces in groups.items()}


def test_packs_entire_corpus_with_little_padding_and_few_splits(
    spark, archive, library_tokenizer
):
    texts = dict(stored(archive, "documents", "doc_id", "text"))
    ids_by_doc = {
        i: [*library_tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for i, text in texts.items()
    }
    rows = packed_sequences(spark, archive).collect()
    assert sum_contiguous_lengths(rows, "doc_id", "start") == {
        i: len(ids) for i, ids in ids_by_doc.items()
    }
    for row in rows:
        assert row.doc_tokens == len(ids_by_doc[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[row.doc_id][row.start :][: row.length], "<u4").tobytes()
        )
    seq_lengths = sum_contiguous_lengths(rows, "sequence_id", "offset").values()
    assert max(seq_lengths) <= 1024 and sum(seq_lengths) >= 0.997 * 1024 * len(
        seq_lengths
    )
    assert len(rows) <= 1.05 * sum(
        math.ceil(len(ids) / 1024) for ids in ids_by_doc.values()
    )


def test_edge_case_texts_duplicate_rows_and_empty_input(
    spark, tokenizer, library_tokenizer
):
    texts = [*EDGE_CASE_TEXTS, "a <|endoftext|> b", " " * 60_000 + "x"]
    df = documents(spark, enumerate(texts))
    rows = sorted(pack_documents(df, tokenizer, capacity=64, separator=7).collect())
    for i, text in enumerate(texts):
        packed = np.frombuffer(
            b"".join(row.ids for row in rows if row.doc_id == i), "<u4"
        )
        assert packed.tolist() == [
            *library_tokenizer.encode(text or "", add_special_tokens=False).ids,
            7,
        ]
    assert max(sum_contiguous_lengths(rows, "sequence_id", "offset").values()) == 64
    assert [
        row.length
        for row in pack_documents(
            documents(spark, [(None, "a b")] * 2), tokenizer
        ).collect()
    ] == [3, 3]
    assert pack_documents(documents(spark, []), tokenizer).collect() == []


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer):
    rows = [(i, "a " * (i * 37 % 50)) for i in range(200)]
    first, second = (
        pack_documents(documents(spark, ordering).coalesce(1), tokenizer, 64)
        for ordering in (rows, rows[::-1])
    )
    assert first.collect() == second.collect()


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 3), max_size=5),
    st.integers(0, 90),
)
def test_subset_sum_finds_largest_total_within_capacity(counts, capacity):
    sums = (
        np.dot(list(counts), multiplicities)
        for multiplicities in product(*(range(n + 1) for n in counts.values()))
    )
    chosen = solve_subset_sum(counts, counts, capacity)
    assert chosen <= Counter(counts)
    assert sum(chosen.elements()) == max(total for total in sums if total <= capacity)


@given(
    st.lists(st.sampled_from([1, 5, 9, 9, 9, 11, 16, 23, 32, 41]), max_size=120),
    st.integers(0, 16),
)
def test_only_last_sequence_may_exceed_max_slack(lengths, max_slack):
    input_pieces = (Piece(i, n, 0, np.arange(n)) for i, n in enumerate(lengths))
    sequences = list(
        fill_sequences(input_pieces, capacity=16, max_slack=max_slack, pool_size=32)
    )
    seq_lengths = [sum(len(piece.ids) for piece in sequence) for sequence in sequences]
    assert all(0 < n <= 16 for n in seq_lengths) and all(
        n >= 16 - max_slack for n in seq_lengths[:-1]
    )
    pieces = [piece for sequence in sequences for piece in sequence]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    tokens = sorted((piece.doc_id, token) for piece in pieces for token in piece.ids)
    assert tokens == [(i, token) for i, n in enumerate(lengths) for token in range(n)]


def test_fast_encoder_matches_library_across_unicode(tokenizer, library_tokenizer):
    rng = random.Random(4)
    encode = tokenizer.encoder()
    code_points = [*range(0x3400), *rng.sample(range(0xE000, 0x32000), 8000)]
    text = "".join(
        f"a{chr(cp)}'s {chr(cp)}{rng.choice(['1', '  ', '.', 'é'])}"
        for cp in code_points
    )
    assert tokenizer.ranks
    assert (
        encode(text).tolist()
        == library_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_fast_encoder_matches_library_on_whitespace_runs(tokenizer, library_tokenizer):
    encode = tokenizer.encoder()
    texts = ["".join(chars) for chars in product(" \n\xa0\x1ca'", repeat=5)]
    texts += [
        f"a{chr(cp) * 3}b {chr(cp)} c{chr(cp) * 2}"
        for cp in range(0x3001)
        if chr(cp).isspace()
    ]
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [encode(text).tolist() for text in texts] == [
        encoding.ids for encoding in expected
    ]


def test_unsupported_tokenizer_config_falls_back_to_library():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    word_tokenizer = TextTokenizer.load(path)
    text = "Some  Mixed text"
    assert word_tokenizer.ranks is None
    assert (
        word_tokenizer.encoder()(text).tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )
