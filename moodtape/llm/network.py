"""A small two-layer classifier with temperature-calibrated probabilities."""

from typing import NamedTuple

import numpy as np

_HIDDEN_UNITS = 48
_STEPS = 1500
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1
# Hold out every fifth example for temperature calibration.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Network(NamedTuple):
    """A binary classifier with centred inputs, one ReLU hidden layer and temperature scaling."""

    centre: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def _hidden(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(
            (features - self.centre) @ self.hidden_weights + self.hidden_bias, 0
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        return self._hidden(features) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss for the weights and biases, in field order."""
        hidden = self._hidden(features)
        errors = (
            _sigmoid(hidden @ self.output_weights + self.output_bias) - labels
        ) / len(labels)
        delta = np.outer(errors, self.output_weights) * (hidden > 0)
        return [
            (features - self.centre).T @ delta,
            delta.sum(0),
            hidden.T @ errors,
            errors.sum(),
        ]


def _train(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Train the network in place using AdamW with linear learning rate decay."""
    params = network[1:5]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        learning_rate = _LEARNING_RATE * (1 - step / _STEPS)
        gradients = network.gradients(features[batch_indices], labels[batch_indices])
        for param, m, v, gradient in zip(
            params, first_moments, second_moments, gradients
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            param -= learning_rate * (update + _WEIGHT_DECAY * param)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss (Guo et al., 2017), or 1 for empty input.

    Targets are Laplace-smoothed to avoid overconfidence when a small calibration set is classified
    perfectly.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(1).argmin()]
    )


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Train and calibrate on pre-shuffled examples. With no examples, every prediction is 0.5."""
    rng = np.random.default_rng(seed)
    network = Network(
        features.sum(0, dtype=np.float64) / max(len(labels), 1),
        rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    )
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    if len(labels):
        _train(network, features[~is_holdout], labels[~is_holdout], rng)
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return network._replace(temperature=temperature)
