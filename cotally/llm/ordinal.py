"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse rows.

The probability that a row's grade exceeds level k is sigmoid(weights . row - thresholds[k]): all
levels share the weights, and the thresholds increase. With two grades this is logistic regression.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from cotally.llm.arrays import lengths_to_offsets, concat_ranges, row_sums

MAX_STEPS = 400
TOLERANCE = 1e-6


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: `features` holds the column indices of `values`, `offsets` the row pointers."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, mask: np.ndarray) -> "SparseRows":
        """Return the rows selected by `mask`."""
        lengths = np.diff(self.offsets)[mask]
        entries = concat_ranges(self.offsets[:-1][mask], lengths)
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def within(self, vocabulary: np.ndarray) -> "SparseRows":
        """Drop out-of-vocabulary features and reindex the rest by position in `vocabulary`."""
        vocab_idx = pd.Index(vocabulary).get_indexer(self.features)
        in_vocab = np.flatnonzero(vocab_idx >= 0)
        return SparseRows(
            vocab_idx[in_vocab],
            self.values[in_vocab],
            np.searchsorted(in_vocab, self.offsets),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a vector of feature weights."""
        return row_sums(weights[self.features] * self.values, self.offsets, np.float64)

    def column_sums(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Return the sum of each column, weighted by `row_weights`."""
        terms = np.repeat(row_weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.features, terms, n_features)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model with `weights` for a `vocabulary` and thresholds between adjacent `grades`."""

    vocabulary: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def evidence(self, rows: SparseRows) -> np.ndarray:
        """Return each row's linear score, which is shared by all thresholds."""
        return rows.within(self.vocabulary).times(self.weights)

    def above(self, rows: SparseRows) -> np.ndarray:
        """Return the probability that each row's grade exceeds each threshold."""
        return sigmoid(self.evidence(rows)[:, None] - self.thresholds)

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        grades: np.ndarray,
        l1: float,
        l2: float,
        only_raising: bool = False,
    ) -> "OrdinalModel":
        """Fit by maximum likelihood with an elastic-net penalty on the weights.

        `only_raising` constrains the weights to be non-negative. With fewer than two distinct
        grades, the model has no weights or thresholds.
        """
        vocabulary = np.sort(pd.unique(rows.features))
        unique_grades, levels = np.unique(grades, return_inverse=True)
        if len(unique_grades) < 2:
            return cls(vocabulary[:0], np.zeros(0), unique_grades, np.zeros(0))
        objective = _OrdinalObjective(
            rows.within(vocabulary), levels, len(vocabulary), l1, l2, only_raising
        )
        weights, thresholds = objective.unpack(objective.solve())
        return cls(
            vocabulary[weights != 0], weights[weights != 0], unique_grades, thresholds
        )


@dataclass(frozen=True)
class _OrdinalObjective:
    """The training objective over a vector of weights, the first threshold and log threshold gaps."""

    rows: SparseRows
    levels: np.ndarray
    n_weights: int
    l1: float
    l2: float
    only_raising: bool

    def unpack(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            params, [self.n_weights, self.n_weights + 1]
        )
        return weights, np.cumsum([*first_threshold, *np.exp(log_gaps)])

    def loss(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the smooth part of the objective (without the L1 penalty) and its gradient."""
        weights, thresholds = self.unpack(params)
        edges = np.array([-np.inf, *thresholds, np.inf])
        scores = self.rows.times(weights)
        lower_margin = scores - edges[self.levels]
        upper_margin = edges[self.levels + 1] - scores
        # P(level) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-width)).
        widths = np.diff(thresholds)
        interior_counts = np.bincount(self.levels)[1:-1]
        loss = (
            np.logaddexp(0, -lower_margin).sum() + np.logaddexp(0, -upper_margin).sum()
        )
        loss += self.l2 * weights @ weights / 2 - interior_counts @ np.log(
            -np.expm1(-widths)
        )

        p_below = sigmoid(-lower_margin)
        p_above = sigmoid(-upper_margin)
        weight_grad = (
            self.rows.column_sums(p_above - p_below, self.n_weights) + self.l2 * weights
        )
        threshold_grad = (
            np.bincount(self.levels, p_below)[1:]
            - np.bincount(self.levels, p_above)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        gap_grad[1:] = widths * (
            gap_grad[1:] + interior_counts * np.exp(-widths) / np.expm1(-widths)
        )
        return loss, np.concatenate([weight_grad, gap_grad])

    def solve(self) -> np.ndarray:
        """Run accelerated proximal gradient descent with backtracking (Beck and Teboulle, 2009)."""
        sum_squares = np.bincount(
            self.rows.features, self.rows.values**2, self.n_weights
        )
        curvature = np.concatenate(
            [sum_squares + self.l2, np.full(self.levels.max(), len(self.rows))]
        )
        params = lookahead = np.zeros(len(curvature))
        best_loss, step_size, momentum = np.inf, 1.0, 0
        for _ in range(MAX_STEPS):
            loss, gradient = self.loss(lookahead)
            step_size *= 1.25
            while True:
                trial = self._shrunk(
                    lookahead - step_size * gradient / curvature, step_size / curvature
                )
                delta = trial - lookahead
                trial_loss = self.loss(trial)[0]
                if (
                    trial_loss
                    <= loss
                    + delta @ (gradient + delta * curvature / (2 * step_size))
                    + 1e-9
                ):
                    break
                step_size /= 2
            trial_loss += self.l1 * np.abs(trial[: self.n_weights]).sum()
            if trial_loss > best_loss and momentum:
                lookahead, momentum = params, 0
                continue
            lookahead = trial + momentum / (momentum + 3) * (trial - params)
            params = trial
            momentum = momentum + 1
            improvement = best_loss - trial_loss
            best_loss = trial_loss
            if improvement <= TOLERANCE * best_loss:
                break
        return params

    def _shrunk(self, params: np.ndarray, step_sizes: np.ndarray) -> np.ndarray:
        weights = params[: self.n_weights]
        shrinkage = self.l1 * step_sizes[: self.n_weights]
        weights -= np.clip(
            weights, -np.inf if self.only_raising else -shrinkage, shrinkage
        )
        return params
