"""A k2-treap (Brisaboa et al., 2014) over a grid of weighted points, with top-k search over its columns.

The grid is stored as a quadtree with empty cells omitted. Each cell holds its maximum-weight point and passes the
rest to its four quadrants, so its weight is an upper bound for its subtree. The layout is pointerless: cells are
stored in level order, a four-bit mask marks the non-empty quadrants, coordinates are relative to the cell's origin,
and weights are delta-encoded against the parent's.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import zstandard

from lawledger.llm.frames import concatenated_ranges, lengths_to_offsets

# At each step, a query expands the top third of its pending ranges plus this many more.
RANGES_PER_STEP = 8


@dataclass(frozen=True)
class K2Treap:
    """A k2-treap stored as parallel arrays with one entry per cell.

    `quadrants` is the bitmask of non-empty quadrants, `rows` and `columns` locate the cell's point, and `drops` is
    the weight decrease from its parent. The grid has 2 ** height rows and `width` columns; `top` is the root's weight.
    """

    height: int
    width: int
    top: int
    quadrants: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    drops: np.ndarray

    @classmethod
    def build(
        cls, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> "K2Treap":
        """Build a treap from one or more points with distinct coordinates and weights from 0 to 2 ** 31 - 1."""
        height = int(max(rows.max(), columns.max())).bit_length()
        morton_table = np.zeros(1, np.int64)
        for bit in range(height):
            morton_table = np.append(morton_table, morton_table + 4**bit)
        # Sorting by Morton code (Z-order) makes the points of every cell contiguous.
        codes = morton_table[rows] << 1 | morton_table[columns]
        order = np.argsort(codes)
        codes = codes[order]
        priorities = weights[order].astype(np.int64) << 32 | order

        cells = np.zeros((4, len(order)), np.int32)
        level = height
        offset = 0
        parent_codes = np.zeros(1, np.int64)
        parent_weights = weights.max(keepdims=True)
        while len(codes):
            prefixes = codes >> 2 * level
            starts = np.flatnonzero(np.append(True, prefixes[1:] != prefixes[:-1]))
            max_priorities = np.maximum.reduceat(priorities, starts)
            cell_codes = prefixes[starts]
            points = max_priorities & 0xFFFFFFFF
            parents = np.searchsorted(parent_codes, cell_codes >> 2)
            if offset:
                cells[0, offset - len(parent_codes) : offset] = np.bincount(
                    parents, 1 << (cell_codes & 3), len(parent_codes)
                )
            coord_mask = (1 << level) - 1
            weight_deltas = parent_weights[parents] - (max_priorities >> 32)
            cells[1:, offset : offset + len(cell_codes)] = (
                rows[points] & coord_mask,
                columns[points] & coord_mask,
                weight_deltas,
            )

            is_remaining = priorities != np.repeat(
                max_priorities, np.diff(starts, append=len(priorities))
            )
            codes = codes[is_remaining]
            priorities = priorities[is_remaining]
            level = level - 1
            offset = offset + len(cell_codes)
            parent_codes = cell_codes
            parent_weights = max_priorities >> 32
        return cls(height, int(columns.max()) + 1, int(weights.max()), *cells)

    def to_bytes(self) -> bytes:
        """Serialize the treap. Most values are small, so they are split into byte planes before compression."""
        header = [self.height, self.width, self.top]
        values = np.concatenate(
            [header, self.quadrants, self.rows, self.columns, self.drops], dtype="<i4"
        )
        return zstandard.compress(
            values.view(np.uint8).reshape(-1, 4).T.copy(), level=1
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "K2Treap":
        byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
        values = np.column_stack(byte_planes).view("<i4").ravel()
        return cls(*values[:3].tolist(), *values[3:].reshape(4, -1))

    @cached_property
    def first_children(self) -> np.ndarray:
        """Index of each cell's first child, which follows the root and the children of all preceding cells."""
        return (1 + lengths_to_offsets(np.bitwise_count(self.quadrants))).astype(
            np.int32
        )


class _Ranges(NamedTuple):
    """The search frontier: pending ranges of 2 ** level columns, with their paths concatenated in range order.

    A path tracks one query row down the tree: the `cell` where the row intersects the range, and that cell's weight.
    """

    query: np.ndarray
    level: np.ndarray
    start: np.ndarray
    bound: np.ndarray
    n_paths: np.ndarray
    term: np.ndarray
    cell: np.ndarray
    weight: np.ndarray

    def where(self, mask: np.ndarray) -> "_Ranges":
        path_mask = np.repeat(mask, self.n_paths)
        return _Ranges(
            *(values[mask] for values in self[:5]),
            *(values[path_mask] for values in self[5:])
        )


class TopKSearch:
    """Batched branch-and-bound search for the top-k columns, scored by the sum of factor * weight over a query's rows.

    `query_ids` (ascending from 0), `rows` and `factors` have one entry per term. All rows of a query are traversed
    together, expanding the column ranges with the highest upper bounds first. A visited point that lies on a query
    row is added to its column's score. A range is pruned once its best partial score, plus the weights of the cells
    its rows still intersect, is below the query's k-th best score. `n_visited` counts the cells visited.
    """

    def __init__(
        self,
        treap: K2Treap,
        query_ids: np.ndarray,
        rows: np.ndarray,
        factors: np.ndarray,
    ):
        self.n_visited = 0
        self._treap = treap
        self._queries = query_ids
        self._rows = rows.astype(np.int32)
        self._factors = factors
        self._scores = np.zeros((query_ids[-1] + 1, treap.width), np.int64)

    def best_columns(
        self, k: int, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, column, score) arrays for each query's top k columns and ties that reach its minimum score."""
        treap = self._treap
        n_terms = len(self._rows)
        root_start = np.zeros(len(min_scores), np.int32)
        root_paths = (
            np.arange(n_terms, dtype=np.int32),
            np.zeros(n_terms, np.int32),
            np.full(n_terms, treap.top, np.int32),
        )
        frontier = self._enter(
            np.arange(len(min_scores)),
            root_start + treap.height,
            root_start,
            self._queries,
            *root_paths
        )
        while True:
            if treap.width >= k:
                min_scores = np.maximum(
                    min_scores, np.partition(self._scores, -k, axis=1)[:, -k]
                )
            is_candidate = frontier.bound >= min_scores[frontier.query]
            if not is_candidate.any():
                break
            is_selected = is_candidate & _select_best_ranges(frontier)
            selected = frontier.where(is_selected)
            deferred = frontier.where(is_candidate & ~is_selected)
            frontier = _Ranges(
                *map(np.concatenate, zip(deferred, *self._halves(selected)))
            )
        # Columns in pruned ranges score below the minimum, so every score that reaches it is final.
        query_ids, columns = np.nonzero(self._scores >= min_scores[:, None])
        return query_ids, columns, self._scores[query_ids, columns]

    def _halves(self, ranges: _Ranges) -> list[_Ranges]:
        treap = self._treap
        range_index = np.repeat(np.arange(len(ranges.query)), ranges.n_paths)
        level = ranges.level - 1
        quadrant_mask = treap.quadrants[ranges.cell]
        left_quadrant = 2 * (self._rows[ranges.term] >> level[range_index] & 1)
        child = treap.first_children[ranges.cell] + np.bitwise_count(
            quadrant_mask & (1 << left_quadrant) - 1
        )
        halves = []
        for side in (0, 1):
            has_child = (quadrant_mask >> left_quadrant + side & 1).astype(bool)
            paths = np.flatnonzero(has_child)
            child_paths = (
                ranges.term[paths],
                child[paths],
                ranges.weight[paths] - treap.drops[child[paths]],
            )
            halves.append(
                self._enter(
                    ranges.query,
                    level,
                    ranges.start + (side << level),
                    range_index[paths],
                    *child_paths
                )
            )
            child = child + has_child
        return halves

    def _enter(
        self,
        query: np.ndarray,
        level: np.ndarray,
        start: np.ndarray,
        *paths: np.ndarray
    ) -> _Ranges:
        """Score the points in the cells that `paths` reach, and return the ranges still active with upper bounds."""
        treap, (range_index, term, cell, weight) = self._treap, paths
        scores, score_offset = self._scores.reshape(-1), query * treap.width + start
        local_row = self._rows[term] & (1 << level[range_index]) - 1
        contribution = self._factors[term] * weight
        hits = np.flatnonzero(treap.rows[cell] == local_row)
        np.add.at(
            scores,
            score_offset[range_index[hits]] + treap.columns[cell[hits]],
            contribution[hits],
        )
        self.n_visited += len(cell)

        active = np.flatnonzero(
            treap.quadrants[cell] >> 2 * (2 * local_row >> level[range_index]) & 3 != 0
        )
        n_paths = np.bincount(range_index[active], minlength=len(query))
        query, level, start, score_offset, n_paths = (
            values[n_paths > 0]
            for values in (query, level, start, score_offset, n_paths)
        )
        n_columns = np.minimum(1 << level, treap.width - start)
        range_scores = scores[
            concatenated_ranges(score_offset, score_offset + n_columns)
        ]
        max_partial_score = np.maximum.reduceat(
            range_scores, lengths_to_offsets(n_columns)[:-1]
        )
        upper_bound = max_partial_score + np.add.reduceat(
            contribution[active], lengths_to_offsets(n_paths)[:-1]
        )
        return _Ranges(
            query,
            level,
            start,
            upper_bound,
            n_paths,
            term[active],
            cell[active],
            weight[active],
        )


def _select_best_ranges(ranges: _Ranges) -> np.ndarray:
    order = np.lexsort((-ranges.bound, ranges.query))
    counts = np.bincount(ranges.query)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return (
        rank
        < (lengths_to_offsets(counts)[:-1] + counts // 3 + RANGES_PER_STEP)[
            ranges.query
        ]
    )
