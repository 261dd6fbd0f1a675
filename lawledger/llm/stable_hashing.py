"""Multi-probe p-stable LSH tables (Datar et al., 2004; Lv et al., 2007) and their parameter tuning.

Each table quantizes several Gaussian projections of a point into fixed-width slots, and the slot numbers together
identify the point's bucket. A neighbour outside the query's bucket most likely lies just across the slot boundaries
nearest to the query, so those buckets are probed next.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np

# The parameter grid for tuning, chosen for points on the unit sphere.
PROJECTION_COUNTS = (2, 4, 6, 8, 11, 14, 18)
BUCKET_WIDTHS = (0.5, 1.0, 2.0, 4.0)
MAX_PROBES = 256
# Probing a bucket costs about as much as scoring this many candidates.
_PROBE_COST = 4


@dataclass(frozen=True)
class HashTables:
    """The hash functions for a set of LSH tables. Bucket keys are 64-bit integers, salted per table."""

    directions: (
        np.ndarray
    )  # shape (dimension, table, projection); divided by the slot width
    shifts: np.ndarray
    multipliers: np.ndarray
    salts: np.ndarray
    perturbations: (
        np.ndarray
    )  # shape (probe, boundary); the slot boundaries a probe crosses, nearest to the query first

    @classmethod
    def draw(
        cls, dimension: int, n_tables: int, n_projections: int, width: float, seed: int
    ) -> "HashTables":
        rng = np.random.default_rng(seed)
        shape = (n_tables, n_projections)
        return cls(
            directions=rng.standard_normal((dimension, *shape)) / width,
            shifts=rng.random(shape),
            multipliers=rng.integers(-(2**63), 2**63, shape) | 1,
            salts=rng.integers(-(2**63), 2**63, n_tables),
            perturbations=perturbation_order(n_projections, MAX_PROBES),
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket key in each table."""
        return self._locate(points)[0]

    def probes(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each point and table, most likely to contain a neighbour first."""
        keys, slot_offsets = self._locate(points)
        boundary_order = np.argsort(
            np.concatenate([slot_offsets, 1 - slot_offsets], axis=-1),
            axis=-1,
            kind="stable",
        )
        key_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=-1)[
            None
        ]
        return (
            keys[..., None]
            + np.take_along_axis(key_deltas, boundary_order, axis=-1)
            @ self.perturbations.T
        )

    def _locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.tensordot(points, self.directions, 1) + self.shifts
        slots = np.floor(positions)
        return (slots.astype(np.int64) * self.multipliers).sum(
            axis=-1
        ) + self.salts, positions - slots


def perturbation_order(n_projections: int, limit: int) -> np.ndarray:
    """Return up to `limit` sets of boundaries to cross, ordered by the expected sum of squared distances to a query.

    Each set contains at most one of a slot's two boundaries. The empty set, the query's own bucket, comes first.
    """
    n = n_projections
    perturbations = np.zeros((1, 2 * n), np.int64)
    costs = np.zeros(1)
    boundaries = np.eye(2 * n, dtype=np.int64)
    for j in range(1, n + 1):
        near_cost = j * (j + 1) / (4 * (n + 1) * (n + 2))
        far_cost = 1 - j / (n + 1) + near_cost
        perturbations = np.concatenate(
            [
                perturbations,
                perturbations + boundaries[j - 1],
                perturbations + boundaries[-j],
            ]
        )
        costs = np.concatenate([costs, costs + near_cost, costs + far_cost])
        lowest_cost_idx = np.argsort(costs, kind="stable")[:limit]
        perturbations = perturbations[lowest_cost_idx]
        costs = costs[lowest_cost_idx]
    return perturbations


def tune_hash_tables(
    queries: np.ndarray,
    neighbours: np.ndarray,
    query_idx: np.ndarray,
    corpus_sample: np.ndarray,
    n_rows: int,
    n_tables: int,
    min_recall: float,
    seed: int,
) -> tuple[HashTables, float]:
    """Find the tables and probe count that reach `min_recall` at the lowest cost; return the tables and their recall.

    `neighbours[i]` is a true neighbour of `queries[query_idx[i]]`, and `corpus_sample` is a sample of the `n_rows`
    points. If no configuration reaches the target, fall back to one table with one bucket, an exhaustive search.
    """
    dimension = queries.shape[1]
    best = (HashTables.draw(dimension, 1, 0, 1.0, seed), 1.0)
    best_cost = np.inf
    for n_projections, width in (
        product(PROJECTION_COUNTS, BUCKET_WIDTHS) if len(neighbours) else ()
    ):
        tables = HashTables.draw(dimension, n_tables, n_projections, width, seed)
        probes = tables.probes(queries)
        is_hit = (probes[query_idx] == tables.buckets(neighbours)[..., None]).any(
            axis=1
        )
        recalls = np.logical_or.accumulate(is_hit, axis=1).mean(axis=0)
        if recalls[-1] < min_recall:
            continue
        n_probes = int(np.searchsorted(recalls, min_recall)) + 1
        probed_keys = probes[..., :n_probes]
        sample_keys = np.sort(tables.buckets(corpus_sample), axis=None)
        n_candidates = (
            np.searchsorted(sample_keys, probed_keys, side="right")
            - np.searchsorted(sample_keys, probed_keys)
        ).sum()
        cost = (
            n_candidates * n_rows / len(corpus_sample) + _PROBE_COST * probed_keys.size
        )
        if cost < best_cost:
            tuned_tables = replace(
                tables, perturbations=tables.perturbations[:n_probes]
            )
            best = (tuned_tables, float(recalls[n_probes - 1]))
            best_cost = cost
    return best
