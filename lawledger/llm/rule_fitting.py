"""Fit a sparse rule ensemble to a bounded sample (RuleFit; Friedman and Popescu, 2008).

Shallow gradient-boosted trees generate one candidate rule for the path to each node. A lasso logistic regression
over the candidates then selects a sparse subset.
"""

from typing import NamedTuple

import numpy as np

# Number of candidate split thresholds per statistic, and the minimum number of rows on each side of a split.
N_THRESHOLDS = 255
MIN_SAMPLES_LEAF = 3
_LEARNING_RATE = 0.3


class Condition(NamedTuple):
    """A threshold predicate: statistic > threshold if `above` is true, otherwise statistic <= threshold."""

    statistic: str
    above: bool
    threshold: float

    def test(self, values):
        """Evaluate the condition on a dict of arrays or a struct column, keyed by statistic name."""
        value = values[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


type Rule = tuple[Condition, ...]


def generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    seed: int,
) -> list[Rule]:
    """Return the distinct paths of gradient-boosted trees, shortest first. Each tree samples half of the features."""
    rng = np.random.default_rng(seed)
    thresholds = {
        name: _quantile_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    margins = np.full(len(labels), log_odds(labels))
    rules = set()
    for _ in range(n_trees):
        sampled_names = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            candidate_names = [] if len(path) == depth else sampled_names
            gain, split_bin, name = max(
                (
                    (
                        *_find_best_split(
                            bins[name][rows], residuals[rows], hessians[rows]
                        ),
                        name,
                    )
                    for name in candidate_names
                ),
                default=(0, 0, ""),
            )
            if gain <= 1e-9:
                margins[rows] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            values, is_above = features[name][rows], bins[name][rows] > split_bin
            midpoint = float(values[~is_above].max() + values[is_above].min()) / 2
            for above in (False, True):
                child_path = (*path, Condition(name, above, midpoint))
                rules.add(_simplify_path(child_path))
                nodes.append((child_path, rows[is_above == above]))
    return sorted(rules, key=lambda rule: (len(rule), rule))


def fit_rule_weights(
    rules: list[Rule],
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    penalty: float,
) -> tuple[float, dict[Rule, float]]:
    """Return the intercept and nonzero lasso weights. Of rules with equal or complementary matches, keep the first."""
    rules_by_mask: dict[bytes, tuple[Rule, np.ndarray]] = {}
    for rule in rules:
        match_mask = np.logical_and.reduce(
            [condition.test(features) for condition in rule]
        )
        rules_by_mask.setdefault(
            np.packbits(match_mask ^ match_mask[0]).tobytes(), (rule, match_mask)
        )
    if not rules_by_mask:
        return log_odds(labels), {}
    unique_rules, columns = zip(*rules_by_mask.values(), strict=True)
    # Collapse rows with the same label and the same matching rules into one weighted row.
    packed_rows, counts = np.unique(
        np.packbits(np.column_stack([*columns, labels > 0]), axis=1),
        axis=0,
        return_counts=True,
    )
    unique_rows = np.unpackbits(
        packed_rows, axis=1, count=len(unique_rules) + 1
    ).astype(float)
    intercept, weights = fit_lasso_logistic(
        unique_rows[:, :-1], unique_rows[:, -1], counts / counts.sum(), penalty
    )
    return intercept, {
        rule: float(weight)
        for rule, weight in zip(unique_rules, weights, strict=True)
        if weight
    }


def fit_lasso_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    tolerance: float = 0.01,
) -> tuple[float, np.ndarray]:
    """Minimize the log loss, weighted by `sample_weights`, plus `penalty` times the L1 norm of the coefficients.

    Runs accelerated proximal gradient descent until the optimality conditions hold within `tolerance` times the
    penalty. `sample_weights` must sum to 1, and both classes must be present.
    """
    means = sample_weights @ features
    design_matrix = np.column_stack([np.ones(len(labels)), features - means])
    step_size = (
        4 / np.linalg.eigvalsh((design_matrix.T * sample_weights) @ design_matrix)[-1]
    )
    shrinkage = np.append(0, np.full(len(means), step_size * penalty))
    weights = np.zeros(len(shrinkage))
    lookahead = np.zeros(len(shrinkage))
    momentum_steps = 0
    while True:
        new_weights = lookahead - step_size * (
            (sample_weights * (sigmoid(design_matrix @ lookahead) - labels))
            @ design_matrix
        )
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - shrinkage, 0
        )
        if np.abs(new_weights - lookahead).max() <= step_size * penalty * tolerance:
            return float(new_weights[0] - means @ new_weights[1:]), new_weights[1:]
        momentum_steps = (
            0
            if (lookahead - new_weights) @ (new_weights - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)


def log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to be finite for a single class and 0 for empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _quantile_thresholds(values: np.ndarray) -> np.ndarray:
    return (
        np.unique(np.quantile(values, np.linspace(0, 1, N_THRESHOLDS), method="lower"))
        if len(values)
        else values
    )


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the best split's second-order gain in log loss and the last bin of its left child."""
    cum_count, cum_residual, cum_hessian = (
        np.cumsum(np.bincount(bins, weights, minlength=1))
        for weights in (None, residuals, hessians)
    )
    left_scores = cum_residual**2 / (cum_hessian + 1)
    right_scores = (cum_residual[-1] - cum_residual) ** 2 / (
        cum_hessian[-1] - cum_hessian + 1
    )
    gains = left_scores + right_scores - left_scores[-1]
    gains[np.minimum(cum_count, cum_count[-1] - cum_count) < MIN_SAMPLES_LEAF] = 0
    return float(gains.max()), int(gains.argmax())


def _simplify_path(path: Rule) -> Rule:
    """Return a path's conditions in canonical order, dropping any implied by a later condition."""
    return tuple(sorted({condition[:2]: condition for condition in path}.values()))
