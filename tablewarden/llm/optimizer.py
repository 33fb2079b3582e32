"""Gradient descent for small models trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam with unit-norm gradient clipping and linear learning rate decay to 0 over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Perform one optimization step, updating the parameters in place."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        norm = max(
            1.0, float(np.sqrt(sum(np.square(grad).sum() for grad in gradients)))
        )
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments
        ):
            exp_avg += 0.1 * (grad / norm - exp_avg)
            exp_avg_sq += 0.01 * (np.square(grad / norm) - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.99**self._taken)) + 1e-8
            param -= learning_rate * exp_avg / (1 - 0.9**self._taken) / denominator
