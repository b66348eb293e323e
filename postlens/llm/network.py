"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from postlens.llm.arrays import sigmoid

_BATCH_ROWS = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-4
_INPUT_NOISE = 0.3


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardized inputs, one ReLU hidden layer and one output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum gives bit-identical results for a row regardless of batching.
        inputs = (features - self.centre) / self.spread
        hidden = np.einsum("ij,jk->ik", inputs, self.hidden_weights) + self.hidden_bias
        return (
            np.einsum("ij,j->i", np.maximum(hidden, 0), self.output_weights)
            + self.output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, target: np.ndarray, hidden: int, steps: int, seed: int
) -> Network:
    """Minimize cross-entropy with Adam on minibatches with Gaussian input noise.

    If the training set is empty, the network always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, np.sqrt(1 / n_features), (n_features, hidden))
    params = [hidden_weights, np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    if not len(target):
        return Network(np.zeros(n_features), np.ones(n_features), *params)

    mean = features.mean(axis=0, dtype=float)
    std = features.std(axis=0, dtype=float) + 1e-3
    inputs = (features - mean) / std
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(target), size=_BATCH_ROWS)
        noisy_inputs = inputs[batch_indices] + rng.normal(
            0, _INPUT_NOISE, (_BATCH_ROWS, n_features)
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        grads = compute_gradients(params, noisy_inputs, target[batch_indices])
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(mean, std, *params)


def compute_gradients(
    params: list[np.ndarray], inputs: np.ndarray, target: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient of mean cross-entropy plus weight decay for each parameter array."""
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    output_errors = (sigmoid(hidden @ output_weights + output_bias) - target) / len(
        target
    )
    hidden_errors = np.outer(output_errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ output_errors + _WEIGHT_DECAY * output_weights,
        output_errors.sum(keepdims=True),
    ]


def calibrate(network: Network, features: np.ndarray, target: np.ndarray) -> Network:
    """Select the temperature that minimizes cross-entropy on held-out data.

    Labels are smoothed as in Platt scaling, so a small, perfectly classified sample does not push
    every probability to 0 or 1. If the held-out set is empty, the temperature is unchanged.
    """
    if not len(target):
        return network
    n_positive = target.sum()
    smoothed_target = np.where(
        target, 1 - 1 / (n_positive + 2), 1 / (len(target) - n_positive + 2)
    )
    logits = network.logits(features)

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature)
            - smoothed_target * logits / temperature
        )

    return replace(
        network, temperature=float(min(np.geomspace(0.05, 20, 241), key=loss))
    )
