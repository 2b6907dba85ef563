"""Linear softmax classifier without bias: logits = W · f."""

from __future__ import annotations

import numpy as np

from reelkit.models.softmax import cross_entropy


class LinearModel:
    """Weights ``W`` of shape (classes, features), kept as one flat vector so
    gradients from several tasks can be summed and averaged."""

    def __init__(self, weights: np.ndarray):
        self.weights = np.asarray(weights, dtype=np.float64)

    @classmethod
    def zeros(cls, classes: int = 10, features: int = 784) -> "LinearModel":
        return cls(np.zeros((classes, features)))

    @classmethod
    def fixed_rule(cls, classes: int = 10, features: int = 784) -> "LinearModel":
        """A fixed stand-in model with W[c][j] = ((7c + 3j + c·j) mod 11 − 5) / 10,
        used to check scoring arithmetic without training."""
        c = np.arange(classes)[:, None]
        j = np.arange(features)[None, :]
        return cls(((7 * c + 3 * j + c * j) % 11 - 5) / 10.0)

    def get_flat(self) -> np.ndarray:
        return self.weights.ravel().copy()

    def set_flat(self, flat: np.ndarray) -> None:
        self.weights = np.asarray(flat, dtype=np.float64).reshape(self.weights.shape)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights.T

    def loss_and_grad(self, x: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Mean cross-entropy of the rows and its flat gradient."""
        loss, dlogits = cross_entropy(self.logits(x), labels)
        return loss, (dlogits.T @ x).ravel()
