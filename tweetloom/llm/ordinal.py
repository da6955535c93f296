"""Cumulative-link regression on binary features (McCullagh, "Regression models for ordinal data").

A row's score is the sum of its features' weights. All grades share those weights and differ only
in their ordered thresholds: P(grade above the k-th) = sigmoid(score - thresholds[k]).
"""

import numpy as np

from tweetloom.llm.columnar import segment_sums

_TOLERANCE = 1e-4
_INITIAL_FEATURE_COUNT = 32


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_ordinal(
    features: np.ndarray, offsets: np.ndarray, ranks: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit with an L1 `penalty` and return the selected features, their weights and the thresholds.

    Row `i` has `features[offsets[i]:offsets[i + 1]]`. `ranks` encodes the grades as consecutive
    integers from 0. Features enter the active set, largest gradient first, until no remaining
    gradient exceeds the penalty. After each expansion, coordinate descent runs to convergence.
    """
    unique_features, rows, row_offsets = _build_inverted_index(features, offsets)
    solver = _OrdinalSolver(ranks, penalty)
    while True:
        abs_gradients = np.abs(
            segment_sums(
                solver.slopes(slice(None))[0].astype(np.float32)[rows], row_offsets
            )
        )
        abs_gradients[list(solver.weights)] = 0
        candidates = np.flatnonzero(abs_gradients > penalty * (1 + _TOLERANCE))
        if not len(candidates):
            break
        order = np.argsort(-abs_gradients[candidates], kind="stable")
        new_features = np.sort(
            candidates[order[: max(_INITIAL_FEATURE_COUNT, len(solver.weights) // 2)]]
        )
        solver.descend(
            {
                i: rows[row_offsets[i] : row_offsets[i + 1]]
                for i in new_features.tolist()
            }
        )
    selected = sorted(i for i, weight in solver.weights.items() if weight)
    return (
        unique_features[selected],
        np.array([solver.weights[i] for i in selected]),
        solver.edges[1:-1],
    )


def _build_inverted_index(
    features: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct features, their concatenated posting lists and the list offsets."""
    pairs = np.empty((len(features), 2), "<i4")
    pairs[:, 0] = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    pairs[:, 1] = features
    pairs.view("<i8").ravel().sort()
    starts = np.flatnonzero(np.diff(pairs[:, 1], prepend=np.int32(-1)))
    return pairs[starts, 1], pairs[:, 0].copy(), np.append(starts, len(pairs))


class _OrdinalSolver:
    """Fits weights and thresholds. Rank `k` is bounded by `edges[k]` and `edges[k + 1]`."""

    def __init__(self, ranks: np.ndarray, penalty: float):
        self.ranks, self.penalty = ranks, penalty
        cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
        self.edges = np.r_[-np.inf, np.log(cdf / (1 - cdf)), np.inf]
        self.scores = np.zeros(len(ranks))
        self.weights: dict[int, float] = {}
        self.holders: dict[int, np.ndarray] = {}

    def descend(self, rows_by_feature: dict[int, np.ndarray]) -> None:
        """Add features to the active set and run coordinate descent to convergence."""
        self.holders |= rows_by_feature
        self.weights |= dict.fromkeys(rows_by_feature, 0.0)
        prev_loss, loss = np.inf, self._objective()
        while prev_loss - loss > _TOLERANCE * loss:
            for feature in self.weights:
                self._move_weight(feature)
            for edge in range(1, len(self.edges) - 1):
                self._move_edge(edge)
            prev_loss, loss = loss, self._objective()

    def slopes(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second derivatives of each row's loss with respect to its score."""
        p_above, p_below = self._misses(rows)
        return p_above - p_below, p_above * (1 - p_above) + p_below * (1 - p_below)

    def _misses(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        scores = self.scores[rows]
        ranks = self.ranks[rows]
        return sigmoid(scores - self.edges[ranks + 1]), sigmoid(
            self.edges[ranks] - scores
        )

    def _objective(self) -> float:
        likelihood = np.maximum(1 - sum(self._misses(slice(None))), 1e-15)
        return -np.log(likelihood).sum() + self.penalty * sum(
            map(abs, self.weights.values())
        )

    def _move_weight(self, feature: int) -> None:
        rows = self.holders[feature]
        old_weight = self.weights[feature]
        gradient, hessian = (
            float(derivative.sum()) for derivative in self.slopes(rows)
        )
        hessian = max(hessian, 1e-9)
        unpenalised = old_weight - gradient / hessian
        soft_thresholded = unpenalised - min(
            max(unpenalised, -self.penalty / hessian), self.penalty / hessian
        )
        # Clip the update because a full Newton step would overshoot where the loss is flat.
        self.weights[feature] = new_weight = min(
            max(soft_thresholded, old_weight - 1), old_weight + 1
        )
        self.scores[rows] += new_weight - old_weight

    def _move_edge(self, edge: int) -> None:
        p_above = self._misses(self.ranks == edge - 1)[0]
        p_below = self._misses(self.ranks == edge)[1]
        gaps = np.diff(self.edges[edge - 1 : edge + 2])
        counts = np.array([len(p_above), len(p_below)])
        barrier = 1 / np.expm1(gaps)
        gradient = p_below.sum() - p_above.sum() + np.diff(counts * barrier)[0]
        hessian = (
            p_above @ (1 - p_above)
            + p_below @ (1 - p_below)
            + counts @ (barrier * (1 + barrier))
        )
        max_decrease, max_increase = np.minimum(gaps / 2, 1)
        self.edges[edge] += np.clip(
            -gradient / max(hessian, 1e-9), -max_decrease, max_increase
        )
