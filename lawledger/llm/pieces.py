"""SentencePiece encoding and decoding as map stages, using Viterbi search vectorized across words.

Each batch of texts is split into words at boundaries that no piece can span. The words are deduplicated and grouped
by length, and each group is processed one character position at a time: the hashes of all substrings ending at that
position are looked up in the sorted piece keys, and an argmax selects each word's best last piece and backpointer.

For a unigram model, the best path maximizes the sum of piece scores. For a BPE model, it is the unique path on which
every adjacent pair of pieces stays unmerged when encoded in isolation, so the ids match those of standard BPE merging.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from lawledger.llm.frames import (
    split_batches_by_bytes,
    lengths_to_offsets,
    repartition_if_small,
    select_texts,
)
from lawledger.llm.piece_model import HASH_BASE, PieceModel

# Bytes of text a task processes per batch. Larger batches deduplicate more words but use more memory.
BATCH_BYTES = 4 * 2**20


def encode_documents(
    documents: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Return doc_id and the piece ids of each row's full text: null for null text, an empty array for empty text.

    Out-of-vocabulary characters fall back to their UTF-8 bytes, or to one unknown id per run if the model has no byte
    pieces. `verify` adds a round_trip column indicating whether decoding reproduces the text. It is false if the
    model's normalizer changed the text or the text contains the whitespace marker itself, and null for null text.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output. A run with no split
    point, such as tens of thousands of identical letters, is encoded in full but takes seconds.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = SentencePieceProcessor(model_proto=model.serialized)
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            texts = batch["text"]
            ids, offsets = _encode(
                [normalizer.normalize(text or "") for text in texts.to_pylist()], model
            )
            id_lists = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(ids), mask=texts.is_null()
            )
            extra_columns = (
                {"round_trip": pc.equal(_decode(id_lists, model), texts)}
                if verify
                else {}
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": id_lists, **extra_columns}
            )

    schema = "doc_id bigint, ids array<int>" + (
        ", round_trip boolean" if verify else ""
    )
    return repartition_if_small(select_texts(documents)).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return doc_id and the text decoded from each row's `ids`, or null if `ids` is null.

    Control ids produce no text. Null and out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8
    bytes as U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": _decode(batch["ids"], model)}
            )

    ids_df = encoded.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<bigint>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


def _encode(texts: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Encode normalized texts into a flat array of ids and the offsets delimiting each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    text_starts = lengths_to_offsets([len(text) for text in texts])
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~model.may_join(code_points[:-1], code_points[1:])
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)

    buffers = [
        None,
        pa.py_buffer(boundaries * code_points.itemsize),
        pa.py_buffer(code_points),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    unique_idx = np.empty(len(words.dictionary), np.int64)
    unique_idx[words.indices.to_numpy()] = np.arange(len(words))
    ids_by_word = _encode_words(
        code_points,
        boundaries[unique_idx],
        boundaries[unique_idx + 1] - boundaries[unique_idx],
        model,
    ).take(words.indices)

    ids = ids_by_word.flatten().to_numpy()
    offsets = ids_by_word.offsets.to_numpy()[np.searchsorted(boundaries, text_starts)]
    return (
        (ids, offsets)
        if model.byte_ids is not None
        else _collapse_unknown_runs(ids, offsets, model.unknown)
    )


def _encode_words(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, model: PieceModel
) -> pa.ListArray:
    """Return the piece ids of each word, specified by its start and length in `code_points`."""
    offsets = lengths_to_offsets(lengths)
    word_chars = np.empty(offsets[-1], np.uint32)
    piece_ending_at = np.empty(offsets[-1], np.int32)
    for length in np.unique(lengths):
        word_idx = np.flatnonzero(lengths == length)
        positions = np.arange(length)[:, None]
        char_matrix = code_points[starts[word_idx] + positions]
        word_chars[offsets[word_idx] + positions] = char_matrix
        piece_ending_at[offsets[word_idx] + positions] = _find_best_paths(
            char_matrix, model
        )

    counts = (piece_ending_at >= 0).astype(np.int64)
    is_byte_fallback = (piece_ending_at == model.unknown) & (model.byte_ids is not None)
    counts[is_byte_fallback] = np.searchsorted(
        [0, 0x80, 0x800, 0x10000], word_chars[is_byte_fallback], side="right"
    )
    ids = np.repeat(piece_ending_at, counts)
    if is_byte_fallback.any():
        utf8 = word_chars[is_byte_fallback].tobytes().decode("utf-32-le").encode()
        ids[ids == model.unknown] = model.byte_ids[np.frombuffer(utf8, np.uint8)]
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(counts)[offsets], pa.int32()), pa.array(ids)
    )


def _find_best_paths(char_matrix: np.ndarray, model: PieceModel) -> np.ndarray:
    """Return the id of the piece ending at each character, or -1, for equal-length words stored one per column."""
    length, n_words = char_matrix.shape
    word_idx = np.arange(n_words)
    best_scores = np.zeros((length + 1, n_words))
    last_piece, backpointers = np.zeros((2, length + 1, n_words), np.int32)
    hashes = np.zeros(char_matrix.shape, np.uint64)
    for end in range(1, length + 1):
        # Row i represents the substring from min_start + i to end, so the last row is a single character.
        min_start = max(0, end - model.longest)
        hashes[min_start:end] = (
            hashes[min_start:end] + (char_matrix[end - 1] + 1)
        ) * np.uint64(HASH_BASE)
        pieces = model.find(hashes[min_start:end])
        is_valid = pieces != model.unknown
        is_valid[-1] = True
        if model.merges is None:
            path_scores = np.where(
                is_valid, best_scores[min_start:end] + model.scores[pieces], -np.inf
            )
        else:
            row_offset = int(min_start == 0)
            rows, cols = np.nonzero(is_valid[row_offset:-1])
            rows += row_offset
            is_valid[rows, cols] = model.stay_apart(
                last_piece[min_start + rows, cols], pieces[rows, cols]
            )
            path_scores = is_valid
        best_row = path_scores.argmax(axis=0)
        best_scores[end], last_piece[end], backpointers[end] = (
            path_scores[best_row, word_idx],
            pieces[best_row, word_idx],
            min_start + best_row,
        )

    path = np.full(char_matrix.shape, -1, np.int32)
    positions = np.full(n_words, length)
    while len(word_idx):
        path[positions - 1, word_idx] = last_piece[positions, word_idx]
        positions = backpointers[positions, word_idx]
        positions, word_idx = positions[positions > 0], word_idx[positions > 0]
    return path


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, unknown: int
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unknown) | (ids[:-1] != unknown)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]


def _decode(id_lists: pa.ListArray, model: PieceModel) -> pa.StringArray:
    """Decode id lists by gathering the bytes of all pieces into one buffer and slicing it into texts."""
    ids = id_lists.flatten().fill_null(model.unknown).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown)
    _, offsets_buffer, data_buffer = (
        pa.array(model.surfaces, pa.large_binary()).take(ids).buffers()
    )
    piece_starts = np.frombuffer(offsets_buffer, np.int64, len(ids) + 1)
    text_offsets = piece_starts[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    starts = text_offsets[:-1].copy()
    stops = text_offsets[1:]
    if model.adds_prefix:
        # Strip the prefix space added during encoding, which is the first byte of the first non-empty piece.
        is_nonempty = starts < stops
        starts[is_nonempty] += model.opens_word[
            ids[np.searchsorted(piece_starts, starts[is_nonempty], side="right") - 1]
        ]
    data = memoryview(data_buffer or b"")
    texts = [
        str(data[start:stop], "utf-8", "replace")
        for start, stop in zip(starts, stops, strict=True)
    ]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )
