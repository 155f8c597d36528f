"""Gradient-based optimisers for small models fitted on a bounded sample."""

import numpy as np


class Adam:
    """Adam optimiser that updates parameters in place (Kingma and Ba, ICLR 2015)."""

    def __init__(self, parameters: list[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._n_steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update to each parameter."""
        self._n_steps += 1
        learning_rate *= (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for parameter, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a logistic regression on soft targets with damped Newton steps and return its weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge * weights
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        while not loss(weights - step) < loss(weights):
            step /= 2
            if not np.abs(step).max() > 1e-7:
                return weights
        weights -= step
