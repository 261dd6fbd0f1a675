"""A SentencePiece vocabulary stored as NumPy arrays for vectorized substring lookups."""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
# Odd base of the polynomial string hash, computed modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
# Score penalty for an unknown character in a unigram model, relative to the rarest piece.
_UNKNOWN_PENALTY = 10
_DIRECTORY_BITS = 18
_BIGRAM_BITS = 20
_NO_MERGE_RANK = 2**30


@dataclass(frozen=True)
class MergeOrder:
    """The merge rank and left and right parts of each piece in a BPE model. All arrays are indexed by piece id."""

    rank: np.ndarray  # -1 for single characters
    left: np.ndarray
    right: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a unigram or BPE model. Their size scales with the vocabulary, so they can ship with each task."""

    serialized: bytes
    unknown: int
    longest: int
    adds_prefix: bool
    keys: np.ndarray  # sorted piece hashes, followed by a maximum-value sentinel
    key_ids: np.ndarray
    directory: (
        np.ndarray
    )  # maps a hash's leading bits to the index in `keys` where its search starts
    hashes: np.ndarray
    shifts: np.ndarray  # HASH_BASE to the power of a piece's length
    scores: np.ndarray
    bigrams: (
        np.ndarray
    )  # hashed filter of the character bigrams that occur in any piece, with few false positives
    byte_ids: np.ndarray | None
    surfaces: list[bytes]
    opens_word: np.ndarray
    merges: MergeOrder | None

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a .model file. If all scores are integers, they are treated as merge ranks, not log probabilities.

        User-defined symbols are treated like any other piece.
        """
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        ids = range(len(processor))
        unknown_id = processor.unk_id()
        tokens = [processor.id_to_piece(i) for i in ids]
        byte_values = {i: int(tokens[i][1:-1], 16) for i in ids if processor.is_byte(i)}
        control_ids = {i for i in ids if processor.is_control(i)}
        special_ids = {
            unknown_id,
            *byte_values,
            *control_ids,
            *filter(processor.is_unused, ids),
        }
        vocab = {tokens[i]: i for i in ids if i not in special_ids}

        scores = np.array([processor.get_score(i) for i in ids])
        merges = None
        if np.array_equal(scores, scores.round()):
            merges = _build_merge_order(vocab, scores)
            vocab = {
                token: i
                for token, i in vocab.items()
                if len(token) == 1 or merges.rank[i] >= 0
            }
        scores[unknown_id] = min(scores[i] for i in vocab.values()) - _UNKNOWN_PENALTY

        hashes = np.array([_hash(token) for token in tokens], np.uint64)
        sorted_ids = np.array(sorted(vocab.values(), key=hashes.__getitem__), np.int32)
        keys = np.append(hashes[sorted_ids], np.uint64(2**64 - 1))
        pairs = np.array(
            [(ord(a), ord(b)) for token in vocab for a, b in pairwise(token)], np.uint32
        ).reshape(-1, 2)
        bigrams = np.zeros(2**_BIGRAM_BITS, bool)
        bigrams[_bigram_slots(*pairs.T)] = True

        surfaces = {
            i: bytes([value]) for i, value in byte_values.items()
        } | dict.fromkeys(control_ids, b"")
        surfaces[unknown_id] = processor.decode([unknown_id]).encode()
        return cls(
            serialized=serialized,
            unknown=unknown_id,
            longest=max(map(len, vocab)),
            adds_prefix=processor.normalize("a").startswith(SPACE_MARK),
            keys=keys,
            key_ids=np.append(sorted_ids, np.int32(unknown_id)),
            directory=np.searchsorted(
                keys >> (64 - _DIRECTORY_BITS), np.arange(2**_DIRECTORY_BITS)
            ).astype(np.int32),
            hashes=hashes,
            shifts=np.array(
                [pow(HASH_BASE, len(token), 2**64) for token in tokens], np.uint64
            ),
            scores=scores,
            bigrams=bigrams,
            byte_ids=(
                np.array(sorted(byte_values, key=byte_values.get), np.int32)
                if byte_values
                else None
            ),
            surfaces=[
                surfaces.get(i, tokens[i].replace(SPACE_MARK, " ").encode())
                for i in ids
            ],
            opens_word=np.array([token.startswith(SPACE_MARK) for token in tokens]),
            merges=merges,
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the piece id for each hash, returning the unknown id where there is no match."""
        targets = hashes.ravel()
        positions = self.directory[(targets >> (64 - _DIRECTORY_BITS)).view(np.int64)]
        pending = np.flatnonzero(self.keys[positions] < targets)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.keys[positions[pending]] < targets[pending]]
        return np.where(
            self.keys[positions] == targets, self.key_ids[positions], self.unknown
        ).reshape(hashes.shape)

    def may_join(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Check whether each pair of adjacent characters may occur in a piece. False means no piece spans them."""
        return self.bigrams[_bigram_slots(first, second)]

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE-encoding the concatenation of each pair of pieces yields the same two pieces.

        Merges are undone in reverse order. At no step may the two symbols at the boundary form a piece that
        outranks the next merge. Ties in rank are resolved in favour of the leftmost merge.
        """
        ranks = self.merges.rank
        stays_split = np.ones(len(left), bool)
        active = np.arange(len(left))
        next_rank = np.full(len(left), _NO_MERGE_RANK)
        while len(active):
            boundary_rank = ranks[
                self.find(self.hashes[left] * self.shifts[right] + self.hashes[right])
            ]
            would_merge = (boundary_rank >= 0) & (boundary_rank < next_rank)
            stays_split[active[would_merge]] = False
            is_active = ~would_merge & (np.maximum(ranks[left], ranks[right]) >= 0)
            active = active[is_active]
            left = left[is_active]
            right = right[is_active]
            left_is_later = ranks[left] > ranks[right]
            next_rank = np.where(left_is_later, ranks[left], ranks[right] + 1)
            left = np.where(left_is_later, self.merges.right[left], left)
            right = np.where(left_is_later, right, self.merges.left[right])
        return stays_split


def _hash(text: str) -> int:
    value = 0
    for character in text:
        value = (value + ord(character) + 1) * HASH_BASE % 2**64
    return value


def _bigram_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * np.uint32(0x9E3779B1) + second) * np.uint32(0x85EBCA6B) >> (
        32 - _BIGRAM_BITS
    )


def _build_merge_order(vocab: dict[str, int], scores: np.ndarray) -> MergeOrder:
    """Run BPE on each piece's characters to find its final merge. A piece not reachable this way can never occur."""
    ranks = np.unique(-scores, return_inverse=True)[1].tolist()
    order = MergeOrder(*np.full((3, len(scores)), -1, np.int32))
    for token, piece_id in vocab.items():
        symbols = list(token)
        while len(symbols) > 2:
            candidates = [
                (ranks[vocab[a + b]], i)
                for i, (a, b) in enumerate(pairwise(symbols))
                if a + b in vocab
            ]
            if not candidates:
                break
            _, i = min(candidates)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        if len(symbols) == 2 and all(symbol in vocab for symbol in symbols):
            order.rank[piece_id], order.left[piece_id], order.right[piece_id] = ranks[
                piece_id
            ], *map(vocab.get, symbols)
    is_merged = order.rank >= 0
    if (
        order.rank[is_merged]
        < np.maximum(
            order.rank[order.left[is_merged]], order.rank[order.right[is_merged]]
        )
    ).any():
        raise ValueError(
            "The model ranks a piece before one of its parts, which no trained BPE model does"
        )
    return order
