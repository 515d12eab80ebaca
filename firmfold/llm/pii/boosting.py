"""Gradient-boosted trees for binary classification, with probability calibration."""

from dataclasses import dataclass

import numpy as np

from firmfold.llm.arrays import run_offsets, sigmoid

_BINS = 48
_LEARNING_RATE, _LEAF_PENALTY = 0.3, 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node n has children 2n and 2n + 1.

    A sample goes to the right child if its value for the node's feature exceeds the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, num_trees: int, depth: int
    ) -> "BoostedTrees":
        """Fit the trees by Newton boosting on the logistic loss, with histogram-based splits."""
        edges = np.stack([_bin_edges(column) for column in samples.T])
        bins = np.stack(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)],
            axis=1,
        )
        num_leaves = 1 << depth
        rows = np.arange(len(samples))
        model = cls(
            np.zeros((num_trees, num_leaves), np.int64),
            *np.zeros((2, num_trees, num_leaves))
        )
        margins = np.zeros(len(samples))
        for tree in range(num_trees):
            probs = sigmoid(margins)
            grad, hess = probs - labels, probs * (1 - probs)
            node_idx = np.zeros(len(samples), np.int64)
            for num_nodes in 1 << np.arange(depth):
                feature, split_bin = _find_best_splits(
                    bins, node_idx, num_nodes, grad, hess
                )
                model.features[tree, num_nodes : 2 * num_nodes] = feature
                model.thresholds[tree, num_nodes : 2 * num_nodes] = edges[
                    feature, split_bin
                ]
                node_idx = 2 * node_idx + (
                    bins[rows, feature[node_idx]] > split_bin[node_idx]
                )
            grad_sums, hess_sums = (
                np.bincount(node_idx, weights, num_leaves) for weights in (grad, hess)
            )
            model.leaves[tree] = (
                -_LEARNING_RATE * grad_sums / (hess_sums + _LEAF_PENALTY)
            )
            margins += model.leaves[tree, node_idx]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's uncalibrated log odds, the sum of its leaf values."""
        rows = np.arange(len(samples))
        margins = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            node = np.ones(len(samples), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + (samples[rows, features[node]] > thresholds[node])
            margins += leaves[node - len(leaves)]
        return margins


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # This upper bound on the Hessian ensures that every step lowers the loss. The identity mapping
    # serves as a weak prior.
    hessian_bound = inputs.T @ inputs / 4 + np.eye(2)
    coefs = prior = np.array([1.0, 0.0])
    for _ in range(500):
        gradient = inputs.T @ (sigmoid(inputs @ coefs) - targets) + coefs - prior
        coefs = coefs - np.linalg.solve(hessian_bound, gradient)
    return float(coefs[0]), float(coefs[1])


def find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold, at least 0.5, above which held-out samples reach `precision`.

    If there is none, return 1, which no probability exceeds.
    """
    order = np.argsort(-probs)[: np.count_nonzero(probs > 0.5)]
    cutoffs = run_offsets(probs[order])[1:]
    valid_cutoffs = cutoffs[
        np.cumsum(labels[order])[cutoffs - 1] >= precision * cutoffs
    ]
    return (
        float(np.append(probs[order], 0.5)[valid_cutoffs[-1]])
        if len(valid_cutoffs)
        else 1.0
    )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: distinct values at low cardinality, else quantiles."""
    edges = np.unique(values)
    if len(edges) >= _BINS:
        edges = np.unique(
            np.quantile(values, np.linspace(0, 1, _BINS - 1), method="lower")
        )
    return np.append(edges[:-1], np.full(_BINS - len(edges) + 1, np.inf))


def _find_best_splits(
    bins: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    grad: np.ndarray,
    hess: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    num_features = bins.shape[1]
    hist_idx = (
        (node_idx[:, None] * num_features + np.arange(num_features)) * _BINS + bins
    ).ravel()

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            hist_idx, np.repeat(values, num_features), num_nodes * num_features * _BINS
        )
        return sums.reshape(num_nodes, num_features, _BINS).cumsum(axis=2)

    cum_grad = build_cumulative_histogram(grad)
    cum_hess = build_cumulative_histogram(hess)
    gain = cum_grad**2 / (cum_hess + _LEAF_PENALTY)
    gain += (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _LEAF_PENALTY
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _BINS)
