"""A small character-level CNN that classifies text windows using a calibrated threshold."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

VOCAB_SIZE = 256
EMBEDDING_DIM = 12
KERNEL_SIZE = 5
NUM_FILTERS = 32

BATCH_SIZE = 64
TRAINING_STEPS = 600
LEARNING_RATE = 0.01
# Every Nth example is held out from training for calibration.
CALIBRATION_STRIDE = 4


class Network(NamedTuple):
    """Embedding, one convolution with ReLU, max and mean pooling, and a linear output."""

    embedding: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator) -> "Network":
        """Initialise random weights that keep activations at roughly unit scale."""
        fan_in = KERNEL_SIZE * EMBEDDING_DIM
        weights = (
            rng.normal(0, 0.5, (VOCAB_SIZE, EMBEDDING_DIM)),
            rng.normal(0, math.sqrt(2 / fan_in), (fan_in, NUM_FILTERS)),
            np.zeros(NUM_FILTERS),
            rng.normal(0, 0.1, 2 * NUM_FILTERS),
            np.zeros(1),
        )
        return cls(*(layer.astype(np.float32) for layer in weights))

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each window of character IDs."""
        batches = (
            windows[i : i + BATCH_SIZE] for i in range(0, len(windows), BATCH_SIZE)
        )
        return np.concatenate([[], *(self._forward(batch)[-1] for batch in batches)])

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        patches, activations, pooled, logits = self._forward(windows)
        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        grad_max, grad_mean = np.split(np.outer(grad_logits, self.output), 2, axis=1)
        num_positions = activations.shape[1]
        grad_activations = np.repeat(
            grad_mean[:, None] / num_positions, num_positions, axis=1
        )
        row_idx, filter_idx = np.indices(grad_max.shape)
        grad_activations[row_idx, activations.argmax(axis=1), filter_idx] += grad_max
        grad_conv = (grad_activations * (activations > 0)).reshape(-1, NUM_FILTERS)

        grad_patches = (grad_conv @ self.kernels.T).reshape(
            len(windows), num_positions, KERNEL_SIZE, EMBEDDING_DIM
        )
        grad_chars = np.zeros((*windows.shape, EMBEDDING_DIM), logits.dtype)
        for offset in range(KERNEL_SIZE):
            grad_chars[:, offset : offset + num_positions] += grad_patches[:, :, offset]
        grad_per_dim = grad_chars.reshape(-1, EMBEDDING_DIM).T
        grad_embedding = np.stack(
            [np.bincount(windows.ravel(), g, VOCAB_SIZE) for g in grad_per_dim], axis=1
        )
        return Network(
            grad_embedding,
            patches.T @ grad_conv,
            grad_conv.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        ngrams = sliding_window_view(windows, KERNEL_SIZE, axis=1)
        patches = self.embedding.take(ngrams, axis=0).reshape(
            -1, KERNEL_SIZE * EMBEDDING_DIM
        )
        conv_output = patches @ self.kernels + self.kernel_bias
        activations = np.maximum(conv_output, 0).reshape(len(windows), -1, NUM_FILTERS)
        pooled = np.hstack([activations.max(axis=1), activations.mean(axis=1)])
        return patches, activations, pooled, pooled @ self.output + self.output_bias


@dataclass(frozen=True)
class Detector:
    """A network with Platt scaling parameters and a decision threshold on the probability.

    `recall` and `precision` are measured at that threshold on the calibration set.
    """

    network: Network
    slope: float = 0.0
    shift: float = 0.0
    threshold: float = math.inf
    recall: float = 0.0
    precision: float = 0.0

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each window is positive."""
        return sigmoid(self.slope * self.network.logits(windows) + self.shift)


def fit_detector(
    windows: np.ndarray, labels: np.ndarray, min_recall: float, seed: int = 0
) -> Detector:
    """Train on a stratified 75% split, then calibrate and choose the threshold on the holdout.

    The threshold is 0.5, or lower if needed to meet `min_recall`. If either class has fewer than
    two examples, every probability is 0.5 and nothing is predicted positive.
    """
    rng = np.random.default_rng(seed)
    network = Network.initial(rng)
    class_indices = [
        rng.permutation(np.flatnonzero(labels == label)) for label in (False, True)
    ]
    if min(map(len, class_indices)) < 2:
        return Detector(network)
    holdout_idx = np.concatenate(
        [indices[::CALIBRATION_STRIDE] for indices in class_indices]
    )
    _train(
        network,
        np.delete(windows, holdout_idx, axis=0),
        np.delete(labels, holdout_idx),
        rng,
    )

    logits = network.logits(windows[holdout_idx])
    y_true = labels[holdout_idx]
    slope, intercept = fit_platt_scaling(logits, y_true)
    probabilities = sigmoid(slope * logits + intercept)
    threshold = min(0.5, recall_threshold(probabilities[y_true], min_recall))
    y_pred = probabilities >= threshold
    return Detector(
        network,
        slope,
        intercept,
        threshold,
        y_pred[y_true].mean(),
        y_true[y_pred].mean(),
    )


def recall_threshold(positive_scores: np.ndarray, min_recall: float) -> float:
    """Return the highest score that gives an expected recall of at least `min_recall` on new data.

    A new score falls below the k-th lowest of n with probability k / (n + 1). If there are too few
    scores for that guarantee, the lowest score is returned.
    """
    rank = math.floor((1 - min_recall) * (len(positive_scores) + 1))
    return float(np.sort(positive_scores)[np.clip(rank, 1, len(positive_scores)) - 1])


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map logits to probabilities, using damped Newton steps.

    Platt's smoothed targets keep both finite when the classes are separable.
    """
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    features = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = sigmoid(features @ coefficients)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + 1e-3 * np.eye(2)
        coefficients -= (
            np.linalg.solve(hessian, features.T @ (probabilities - targets)) / 2
        )
    return float(coefficients[0]), float(coefficients[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def _train(
    network: Network, windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Train in place with Adam on random mini-batches, decaying the learning rate to zero."""
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in network] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch_idx = rng.integers(len(labels), size=BATCH_SIZE)
        gradients = network.gradient(windows[batch_idx], labels[batch_idx])
        lr = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for layer, grad, m, v in zip(network, gradients, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            layer -= lr * m / (np.sqrt(v) + 1e-8)
