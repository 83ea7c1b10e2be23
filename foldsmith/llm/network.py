"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return each row's uncalibrated log-odds."""
        return self._forward(features)[2]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable weights and biases."""
        return [
            self.hidden_weights,
            self.hidden_biases,
            self.output_weights,
            self.output_bias,
        ]

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss plus weight decay, in `parameters` order."""
        inputs, hidden, logits = self._forward(features)
        output_grad = (_sigmoid(logits) - labels) / len(labels)
        hidden_grad = np.outer(output_grad, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_grad + _WEIGHT_DECAY * self.hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad + _WEIGHT_DECAY * self.output_weights,
            output_grad.sum(keepdims=True),
        ]

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_biases, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


def fit_network(
    features: np.ndarray, labels: np.ndarray, n_hidden: int, n_steps: int, seed: int
) -> Network:
    """Train on 80% of each class and calibrate the temperature on the rest (Guo et al., 2017).

    If either class is missing, training is skipped and the network predicts the Laplace-smoothed
    positive rate for every row.
    """
    n_features = features.shape[1]
    rng = np.random.default_rng(seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    network = Network(
        centre=np.zeros(n_features),
        scale=np.ones(n_features),
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
        hidden_biases=np.zeros(n_hidden),
        output_weights=np.zeros(n_hidden),
        output_bias=np.log([(len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)]),
    )
    if not all(map(len, class_indices)):
        return network
    holdout_indices = np.concatenate(
        [
            indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
            for indices in class_indices
        ]
    )
    network = replace(
        network, centre=features.mean(axis=0), scale=features.std(axis=0) + 1e-6
    )
    train_indices = np.delete(np.arange(len(labels)), holdout_indices)
    _train_with_adam(
        network, features, labels, rng.choice(train_indices, (n_steps, _BATCH_ROWS))
    )
    temperature = fit_temperature(
        network.logits(features[holdout_indices]), labels[holdout_indices]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if either class is missing.

    Labels are smoothed as in Platt (1999); otherwise separable classes would drive it to 0.
    """
    n_pos = labels.sum()
    if n_pos in (0, len(labels)):
        return 1.0
    targets = np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(_TEMPERATURES, key=log_loss))


def _train_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, batches: np.ndarray
) -> None:
    """Train in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to 0."""
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters
    ]
    for step, batch_indices in enumerate(batches, 1):
        lr = _LEARNING_RATE * (1 - step / len(batches))
        grads = network.gradients(features[batch_indices], labels[batch_indices])
        for param, grad, (m, v) in zip(network.parameters, grads, moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
