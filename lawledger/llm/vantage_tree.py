"""A vantage-point tree (Yianilos, 1993) for 64-bit fingerprints under Hamming distance, vectorized level by level.

Random fingerprints are all nearly equidistant from a vantage point, so a single triangle-inequality bound is weak,
and of several bounds only the largest applies. This tree instead cycles through disjoint bands of bits, one per
level. Hamming distance is the sum over the bands, so their bounds add up, and a search path is pruned once the
boundaries it has crossed push the total past the search radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle

import numpy as np

from lawledger.llm.frames import concatenated_ranges, lengths_to_offsets

FINGERPRINT_BITS = 64
LEAF_SIZE = 8
N_BANDS = 7
_BAND_MASKS = [
    np.uint64(sum(1 << bit for bit in range(band, FINGERPRINT_BITS, N_BANDS)))
    for band in range(N_BANDS)
]
# Few branches can be pruned where points are densely clustered, so larger trees use smaller query batches.
_QUERIES_AT_A_TIME, _PAIRS_AT_A_TIME = 1024, 2**26


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between two unsigned integer arrays."""
    return np.bitwise_count(a ^ b).astype(np.int8)


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree stored as arrays of nodes in level order. Leaves have 0 as their `inner` child.

    Points within a node's radius of its vantage point, measured in that level's band, go to the inner child. The
    rest go to the outer child, stored right after it, which is an empty leaf if all the points are equal in the band.
    """

    vantages: np.ndarray
    radii: np.ndarray
    inner: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int, seed: int = 0) -> "VantageTree":
        """Bisect distinct points by distance to a random vantage point until each leaf has at most `leaf_size`."""
        rng = np.random.default_rng(seed)
        levels = []
        n_nodes = 1
        level_width = 1
        nodes = np.zeros(len(points), np.int64)
        while level_width:
            vantages = np.zeros(level_width, np.uint64)
            order = rng.permutation(len(points))
            vantages[nodes[order]] = points[order]
            diff_bits = points ^ vantages[nodes]
            distances = np.bitwise_count(diff_bits & _BAND_MASKS[len(levels) % N_BANDS])
            counts = np.bincount(
                nodes * (FINGERPRINT_BITS + 1) + distances,
                minlength=level_width * (FINGERPRINT_BITS + 1),
            )
            cumulative_counts = counts.reshape(level_width, -1).cumsum(axis=1)
            radii = (
                np.abs(2 * cumulative_counts - cumulative_counts[:, -1:])
                .argmin(axis=1)
                .astype(np.int8)
            )
            is_split = cumulative_counts[:, -1] > np.maximum(
                np.bincount(nodes[diff_bits == 0], minlength=level_width), leaf_size
            )
            inner = 2 * (np.cumsum(is_split) - 1)
            levels.append((vantages, radii, np.where(is_split, n_nodes + inner, 0)))

            in_split_node = is_split[nodes]
            points = points[in_split_node]
            nodes = (inner[nodes] + (distances > radii[nodes]))[in_split_node]
            level_width = 2 * int(is_split.sum())
            n_nodes += level_width
        return cls(*map(np.concatenate, zip(*levels)))

    def leaves_near(
        self, queries: np.ndarray, reach: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query indices paired with the leaves that may hold a point within `reach` by the triangle inequality."""
        query_idx = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        leaf_hits = [(query_idx[:0], nodes[:0])]
        # For each path, track the tightest lower bound on the distance per band, and the slack: `reach` minus their sum.
        bounds = np.zeros((len(queries), N_BANDS), np.int8)
        slack = np.full(len(queries), reach, np.int8)
        bands = cycle(enumerate(_BAND_MASKS))
        while len(query_idx):
            (band, mask), inner = next(bands), self.inner[nodes]
            is_leaf = inner == 0
            leaf_hits.append((query_idx[is_leaf], nodes[is_leaf]))
            margins = (
                hamming_distance(queries[query_idx] & mask, self.vantages[nodes] & mask)
                - self.radii[nodes]
            )
            bound_deltas = np.maximum(
                np.array([margins, 1 - margins]) - bounds[:, band], 0
            )
            child_offsets, paths = np.nonzero(~is_leaf & (bound_deltas <= slack))
            bound_deltas = bound_deltas[child_offsets, paths]
            bounds = bounds.take(paths, axis=0)
            bounds[:, band] += bound_deltas
            query_idx = query_idx[paths]
            nodes = inner[paths] + child_offsets
            slack = slack[paths] - bound_deltas
        query_idx, leaves = map(np.concatenate, zip(*leaf_hits))
        return query_idx, leaves

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point belongs to."""
        point_idx, leaves = self.leaves_near(points, 0)
        return leaves[np.argsort(point_idx)]


class PointIndex:
    """A range-search index over one or more distinct points, grouped by the leaves of a vantage-point tree."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self._tree = VantageTree.build(points, LEAF_SIZE)
        leaves = self._tree.leaves_of(points)
        self._by_leaf, self._starts = np.argsort(leaves), lengths_to_offsets(
            np.bincount(leaves, minlength=len(self._tree.inner))
        )

    def close_pairs(
        self, queries: np.ndarray, reach: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, point indices) for all pairs that differ in at most `reach` bits."""
        batch_size = min(_QUERIES_AT_A_TIME, _PAIRS_AT_A_TIME // len(self.points) + 1)
        for offset in range(0, len(queries), batch_size):
            query_idx, leaves = self._tree.leaves_near(
                queries[offset : offset + batch_size], reach
            )
            starts = self._starts[leaves]
            stops = self._starts[leaves + 1]
            query_idx = np.repeat(offset + query_idx, stops - starts)
            point_idx = self._by_leaf[concatenated_ranges(starts, stops)]
            is_close = (
                hamming_distance(queries[query_idx], self.points[point_idx]) <= reach
            )
            yield query_idx[is_close], point_idx[is_close]
