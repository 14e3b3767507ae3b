"""Optimizer and activation functions shared by the small models."""

import numpy as np


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to 0 over ``steps``."""

    def __init__(self, weights: list[np.ndarray], learning_rate: float, steps: int):
        self._state = [
            (weight, np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for (weight, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._taken)
                / (np.sqrt(second_moment / (1 - 0.99**self._taken)) + 1e-8)
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    probs = np.exp(logits - logits.max(axis, keepdims=True))
    probs /= probs.sum(axis, keepdims=True)
    return probs
