"""A two-layer binary classifier with temperature-scaled probabilities (Guo et al., 2017)."""

from dataclasses import dataclass

import numpy as np

HIDDEN_SIZE = 48

_STEPS = 3000
_BATCH = 128
_RATE = 3e-3
_DECAY = 0.3
_DROPOUT = 0.2
_CALIBRATION_SHARE = 5


@dataclass
class Network:
    """A network with one ReLU hidden layer and a single temperature-scaled output logit."""

    layers: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> "Network":
        """Train on 80% of each class and calibrate the temperature on the held-out 20%."""
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        is_holdout = np.zeros(len(labels), bool)
        for label in 0, 1:
            indices = np.flatnonzero(labels == label)
            is_holdout[indices[_CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE]] = True
        layers = [
            rng.normal(0, num_features**-0.5, (num_features, HIDDEN_SIZE)),
            np.zeros(HIDDEN_SIZE),
            rng.normal(0, HIDDEN_SIZE**-0.5, HIDDEN_SIZE),
            np.zeros(1),
        ]
        network = cls(layers)
        network._descend(features[~is_holdout], labels[~is_holdout], rng)
        network._calibrate(features[is_holdout], labels[is_holdout])
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return self._forward(features)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of class 1."""
        return _sigmoid(self.logits(features) / self.temperature)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(inputs @ self.layers[0] + self.layers[1], 0)
        return hidden, hidden @ self.layers[2] + self.layers[3]

    def _descend(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise log loss using Adam with decoupled weight decay (AdamW) and input dropout."""
        moments = [
            (np.zeros_like(layer), np.zeros_like(layer)) for layer in self.layers
        ]
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH)
            keep_mask = rng.random((_BATCH, features.shape[1])) >= _DROPOUT
            inputs = features[batch_indices] * keep_mask / (1 - _DROPOUT)
            hidden, logits = self._forward(inputs)
            d_logits = (_sigmoid(logits) - labels[batch_indices]) / _BATCH
            d_hidden = np.outer(d_logits, self.layers[2]) * (hidden > 0)
            gradients = (
                inputs.T @ d_hidden,
                d_hidden.sum(axis=0),
                d_logits @ hidden,
                d_logits.sum(),
            )
            learning_rate = _RATE * (1 - step / (_STEPS + 1))
            for layer, (mean, mean_sq), gradient in zip(
                self.layers, moments, gradients
            ):
                mean += 0.1 * (gradient - mean)
                mean_sq += 0.001 * (gradient**2 - mean_sq)
                update = (
                    mean
                    / (1 - 0.9**step)
                    / (np.sqrt(mean_sq / (1 - 0.999**step)) + 1e-8)
                )
                layer -= learning_rate * (update + _DECAY * layer)

    def _calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Select the temperature that minimises log loss against Platt-smoothed targets."""
        num_pos = np.count_nonzero(labels)
        num_neg = np.count_nonzero(labels == 0)
        if num_pos and num_neg:
            targets = np.where(
                labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2)
            )
            temperatures = np.geomspace(1 / 8, 16, 141)
            scaled_logits = self.logits(features) / temperatures[:, None]
            losses = (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(
                axis=1
            )
            self.temperature = float(temperatures[losses.argmin()])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
