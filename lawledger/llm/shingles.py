"""Build shingle sets and MinHash signatures, and compare them within a tile of bounded size."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lawledger.llm.frames import concatenated_ranges, lengths_to_offsets

# Signatures store 16 bits of each MinHash value, giving a collision probability of 1 in 65,536.
MINHASH_DTYPE = np.dtype("<u2")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHashScheme:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of `shingle_words` words, or a single shingle if it has fewer
    words. Text is split on ASCII whitespace, and only A to Z are lowercased. Two texts are linked if their Jaccard
    similarity is at least `min_percent` percent. LSH banding and the signature filter each have a false negative
    rate below `miss_chance` for pairs exactly at the threshold, and a much lower rate for more similar pairs.
    """

    min_percent: int = 80
    shingle_words: int = 5
    band_rows: int = 5
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        min_value = min(
            self.min_percent, self.shingle_words, self.band_rows, self.miss_chance
        )
        if min_value <= 0 or self.min_percent > 100 or self.miss_chance >= 1:
            raise ValueError(f"Out of range: {self}")

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """The number of matching MinHash values a linked pair reaches with probability at least 1 - `miss_chance`."""
        n, p = self.n_hashes, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(tail_prob <= self.miss_chance for tail_prob in binomial_cdf)

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the text's distinct shingles as sorted 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        shingle_size = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            hashes = (
                (hashes ^ (hashes >> 29)) + word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield doc_id, n_shingles, a fingerprint of the full shingle set, and the MinHash signature of each text.

        Uses the universal hash family (a * x + b) >> 32, with 32-bit x and random 64-bit a and b.
        """
        multipliers, addends = np.random.default_rng(self.seed).integers(
            2**64, size=(2, self.n_hashes), dtype=np.uint64
        )
        for batch in batches:
            sizes, fingerprints, signatures = [], [], []
            for text in batch["text"]:
                shingles = self.shingles(text.as_py())
                keys = shingles[:, None] >> 32
                min_hashes = np.full(len(multipliers), 2**64 - 1, np.uint64)
                for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                    hashes = keys[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                    hashes += addends
                    np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
                sizes.append(len(shingles))
                fingerprints.append(xxh3_128_digest(shingles.tobytes()))
                signatures.append((min_hashes >> 32).astype(MINHASH_DTYPE).tobytes())
            columns = [batch["doc_id"], sizes, fingerprints, signatures]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "fingerprint", "signature"]
            )


def filter_by_signature_agreement(tile: pa.Table, min_agreement: int) -> pa.Table:
    """Keep the rows in any candidate pair whose signatures match in at least `min_agreement` positions."""
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), MINHASH_DTYPE
    ).reshape(len(tile), -1)
    has_match = np.zeros(len(tile), bool)
    for row, candidates in _iter_candidate_pairs(tile, tile["anchor"].to_numpy()):
        matches = candidates[
            np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
            >= min_agreement
        ]
        has_match[matches] = True
        has_match[row] |= len(matches) > 0
    return tile.drop_columns("signature").filter(has_match)


def verify_candidate_pairs(tile: pa.Table, scheme: MinHashScheme) -> pa.Table:
    """Return edges verified by exact Jaccard similarity, skipping those not needed to form the connected components."""
    shingle_sets = [scheme.shingles(text) for text in tile["text"].to_pylist()]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    last_seen_row = np.full(len(vocabulary), -1, np.int32)
    doc_ids = tile["doc_id"].to_numpy()
    components = tile["anchor"].to_numpy().copy()
    edges = []
    for row, candidates in _iter_candidate_pairs(tile, components):
        candidates = candidates[sizes[candidates] > 0]
        last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingle_ids[
                    concatenated_ranges(offsets[candidates], offsets[candidates + 1])
                ]
            ]
            == row
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * intersection_sizes
            >= scheme.min_percent
            * (sizes[row] + sizes[candidates] - intersection_sizes)
        ]
        matched_components, first_idx = np.unique(
            components[matches], return_index=True
        )
        edges += [
            (doc_ids[row], matched_id) for matched_id in doc_ids[matches[first_idx]]
        ]
        components[np.isin(components, matched_components)] = components[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _iter_candidate_pairs(
    tile: pa.Table, components: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left-side row with the right-side rows in other components. Each pair is yielded at most once."""
    is_pending = tile["is_right"].to_numpy().copy()
    for row in np.flatnonzero(tile["is_left"].to_numpy()):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (components != components[row]))
        if len(candidates):
            yield row, candidates
