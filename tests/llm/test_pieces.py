import random
import struct
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from lawledger.llm import pieces
from lawledger.llm.piece_model import PieceModel
from lawledger.llm.pieces import decode_documents, encode_documents
from lawledger.llm.queries import SENTENCEPIECE_MODEL_FILE, sentence_pieces
from lawledger.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, stored


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


def build_unigram_model_bytes() -> bytes:
    """Serialize a synthetic unigram vocabulary as a .model protobuf. Its scores sum without rounding error."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(token: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, token.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(3)
    multi_char_tokens = [
        "".join(chars) for n in (1, 2, 3) for chars in product("▁abc", *["abc"] * n)
    ]
    vocab = [*"▁abc", *rng.sample(multi_char_tokens, 60)]
    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(token, -rng.randrange(2**13, 2**15) / 2**12, 1) for token in vocab
    )


def test_corpus_encoding_matches_sentencepiece_and_round_trips(spark, archive, model):
    reference = SentencePieceProcessor(model_proto=model.serialized)
    actual = sentence_pieces(spark, archive).toArrow().to_pylist()
    expected = {
        doc_id: reference.encode(text)
        for doc_id, text in stored(archive, "documents", "doc_id", "text")
    }
    assert {row["doc_id"]: row["ids"] for row in actual} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in actual
    )


def test_edge_case_texts_and_tied_merges_match_sentencepiece(spark, model, monkeypatch):
    monkeypatch.setattr(pieces, "BATCH_BYTES", 3000)
    rng = random.Random(1)
    fragments = [
        "a",
        " ",
        "  ",
        "     ",
        "the",
        "=",
        "==",
        "-",
        "\r",
        "\n",
        "é",
        "🧿",
        "漢",
        "ll",
        "▁",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(800)
    ]
    texts += [" " * n + suffix for n in range(50) for suffix in ("", "x")]
    reference = SentencePieceProcessor(model_proto=model.serialized)

    encoded_df = encode_documents(
        documents(spark, enumerate(texts)), model, verify=True
    )
    rows = sorted(encoded_df.collect())
    decoded = dict(decode_documents(encoded_df, model).collect())
    assert tuple(rows[0]) == (0, None, None) and decoded[0] is None
    for row, text in zip(rows[1:], texts[1:], strict=True):
        assert row.ids == reference.encode(text)
        assert decoded[row.doc_id] == text.replace("▁", " ")
        assert row.round_trip == ("▁" not in text)


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    (tmp_path / "unigram.model").write_bytes(build_unigram_model_bytes())
    model = PieceModel.load(str(tmp_path / "unigram.model"))
    reference = SentencePieceProcessor(model_proto=model.serialized)
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aaabbbccc ?", k=rng.randrange(30))) for _ in range(500)
    ]

    actual = dict(encode_documents(documents(spark, enumerate(texts)), model).collect())
    assert model.merges is None
    # Segmentations with the same pieces in a different order have equal scores, so compare sorted IDs.
    assert [sorted(actual[i]) for i in range(len(texts))] == [
        sorted(ids) for ids in reference.encode(texts)
    ]
    assert [reference.decode(actual[i]) for i in range(len(texts))] == [
        reference.decode(reference.encode(t)) for t in texts
    ]


def test_decoding_handles_special_and_invalid_ids(spark, model):
    the_id = SentencePieceProcessor(model_proto=model.serialized).piece_to_id("▁the")
    cases = [
        ([1, the_id, the_id, 2], "the the"),
        ([], ""),
        ([1], ""),
        ([-1, None, 10**6], " ⁇ " * 3),
        ([3 + 0xFF], "�"),
    ]
    df = spark.createDataFrame(
        [(i, ids) for i, (ids, _) in enumerate(cases)], "doc_id int, ids array<int>"
    )
    assert [row.text for row in sorted(decode_documents(df, model).collect())] == [
        text for _, text in cases
    ]


def test_empty_input_and_duplicate_rows(spark, model):
    assert (
        decode_documents(encode_documents(documents(spark, []), model), model).collect()
        == []
    )
    first, second = encode_documents(
        documents(spark, [(None, "twice")] * 2), model
    ).collect()
    assert first == second
