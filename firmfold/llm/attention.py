"""A multiple-instance classifier with gated attention (Ilse, Tomczak and Welling, 2018).

A bag is a non-empty, contiguous range of feature matrix rows, delimited by `offsets`. A hidden
layer encodes each row, attention pooling combines each bag's rows, and the result is scored.
"""

from typing import NamedTuple

import numpy as np

from firmfold.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sigmoid,
)

_HIDDEN, _ATTENTION = 32, 16
_BAGS_PER_STEP = 128
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-3
_MIN_STD = 0.05


class ForwardPass(NamedTuple):
    """Forward pass activations. The first four fields are per row; the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class GatedAttention:
    """Gated attention network. An unfitted model scores every bag as 0.5."""

    def __init__(self, features: int, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self._mean = np.zeros(features)
        self._spread = np.ones(features)

        def init_weights(fan_in: int, *output_dims: int) -> np.ndarray:
            return self._random.normal(0, fan_in**-0.5, (fan_in, *output_dims))

        self.weights = {
            "encoder": init_weights(features, _HIDDEN),
            "encoder_bias": np.zeros(_HIDDEN),
            "content": init_weights(_HIDDEN, _ATTENTION),
            "gate": init_weights(_HIDDEN, _ATTENTION),
            "attention": init_weights(_ATTENTION),
            "score": np.zeros(_HIDDEN),
            "score_bias": np.zeros(1),
        }

    def forward(self, rows: np.ndarray, offsets: np.ndarray) -> ForwardPass:
        """Run a forward pass over bags of rows."""
        weights = self.weights
        starts = offsets[:-1]
        bag_ids = parent_indices(offsets)
        encoded = np.tanh(
            self._scaled(rows) @ weights["encoder"] + weights["encoder_bias"]
        )
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        logits = (content * gate) @ weights["attention"]
        attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(encoded * attention[:, None], starts)
        score = sigmoid(pooled @ weights["score"] + weights["score_bias"])
        return ForwardPass(encoded, content, gate, attention, pooled, score)

    def gradients(
        self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict:
        """Compute gradients of the mean bag-level cross-entropy with respect to `weights`."""
        weights = self.weights
        bag_ids = parent_indices(offsets)
        encoded, content, gate, attention, pooled, score = self.forward(rows, offsets)
        grad_score = (score - labels) / len(labels)
        grad_pooled = np.outer(grad_score, weights["score"])[bag_ids]
        grad_logits = attention * ((encoded - pooled[bag_ids]) * grad_pooled).sum(
            axis=1
        )
        grad_gated = np.outer(grad_logits, weights["attention"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = attention[:, None] * grad_pooled
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoder = grad_encoded * (1 - encoded**2)
        return {
            "encoder": self._scaled(rows).T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": (content * gate).T @ grad_logits,
            "score": pooled.T @ grad_score,
            "score_bias": grad_score.sum(keepdims=True),
        }

    def fit(
        self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int
    ) -> None:
        """Train all weights on bag-level labels using Adam with linear learning rate decay."""
        self._mean, self._spread = rows.mean(axis=0), np.maximum(
            rows.std(axis=0), _MIN_STD
        )
        sizes = np.diff(offsets)
        moment1 = dict.fromkeys(self.weights, 0.0)
        moment2 = dict.fromkeys(self.weights, 0.0)
        for step in range(1, steps + 1):
            bag_ids = self._random.integers(
                len(labels), size=min(_BAGS_PER_STEP, len(labels))
            )
            batch = (
                rows[concat_ranges(offsets[bag_ids], sizes[bag_ids])],
                lengths_to_offsets(sizes[bag_ids]),
                labels[bag_ids],
            )
            bias_correction = (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            step_size = _LEARNING_RATE * (1 - (step - 1) / steps) * bias_correction
            for name, gradient in self.gradients(*batch).items():
                gradient += _WEIGHT_DECAY * self.weights[name]
                moment1[name] = 0.9 * moment1[name] + 0.1 * gradient
                moment2[name] = 0.999 * moment2[name] + 0.001 * gradient**2
                self.weights[name] -= (
                    step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self._mean) / self._spread
