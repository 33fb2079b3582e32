"""Train a classifier from positive and unlabelled (PU) examples only.

The risk on negatives can't be measured directly, but equals the risk on unlabelled examples minus
the positives' contribution. Training minimises that unbiased estimate and clamps it at zero, since
going below zero would only overfit (Kiryo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tablewarden.llm.optimizer import Adam

STEPS = 400
# Scaled by 1 / sqrt(number of positives), to match the noise in the risk estimate.
WEIGHT_DECAY = 0.04
# Default weight for an outlier feature's upward deviation, unless the training data overrides it.
OUTLIER_INIT_WEIGHT = -1.0


class PuModel(NamedTuple):
    """A linear model over each feature's deviation above or below the median of the positives."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Return the log-scaled upward and downward deviations, plus a bias column."""
        deviation = (features - self.centre) / self.spread
        log_deviations = (
            np.log1p(np.square(np.hstack([deviation, -deviation]).clip(min=0))) / 2
        )
        return np.hstack([log_deviations, np.ones((len(features), 1))])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return a score from 0 to 1 per row; higher means more likely positive."""
        return _sigmoid((self.inputs(features) * self.weights).sum(axis=1))


def fit(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float | None = None,
    outlier_features: Sequence[int] = (),
) -> PuModel:
    """Fit a model. ``prior``, the fraction of positives in the unlabelled set, is estimated if None.

    High values of ``outlier_features`` are penalised even if no unlabelled row has them: their
    weights decay towards ``OUTLIER_INIT_WEIGHT``, while the others decay towards zero.
    """
    model = PuModel(
        np.median(positives, axis=0), positives.std(axis=0) + 0.005, np.empty(0), 0
    )
    positives = model.inputs(positives)
    unlabelled = model.inputs(unlabelled)
    prior = estimate_prior(positives, unlabelled) if prior is None else prior
    weights = _minimise_risk(positives, unlabelled, prior, outlier_features)
    return model._replace(weights=weights, prior=prior)


def risk_and_gradient(
    positives: np.ndarray, unlabelled: np.ndarray, weights: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative risk of a linear model under the sigmoid loss, and its gradient."""
    positive_mean, positive_grad = _mean_score(positives, weights)
    unlabelled_mean, unlabelled_grad = _mean_score(unlabelled, weights)
    risk = prior * (1 - positive_mean)
    grad = -prior * positive_grad
    if (negative_risk := unlabelled_mean - prior * positive_mean) > 0:
        return risk + negative_risk, grad + unlabelled_grad - prior * positive_grad
    return risk, grad


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the unlabelled set's class prior by best bin estimation (Garg et al., 2021).

    A preliminary model, fitted on half of the rows with a prior of 0.5, ranks the other half. Above
    a good threshold nearly all rows are positive, so the ratio of the two samples' tail fractions
    is the prior. The estimate is reduced by two standard errors: too high a prior lets true
    negatives pass, while a slightly low one changes no predictions.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 0.5
    pos_ranks, unl_ranks = [], []
    for fold in (0, 1):
        weights = _minimise_risk(positives[fold::2], unlabelled[fold::2], 0.5)
        pos_ranks.append(
            _ranks(positives[1 - fold :: 2] @ weights, positives @ weights)
        )
        unl_ranks.append(
            _ranks(unlabelled[1 - fold :: 2] @ weights, positives @ weights)
        )
    pos_ranks = np.concatenate(pos_ranks)
    unl_ranks = np.concatenate(unl_ranks)
    thresholds = np.unique(pos_ranks)
    pos_tail = 1 - _ranks(thresholds, pos_ranks)
    unl_tail = 1 - _ranks(thresholds, unl_ranks)
    best_bin = np.argmin(
        (unl_tail + 2 * np.sqrt(1 / len(pos_ranks) + 1 / len(unl_ranks))) / pos_tail
    )
    tails = np.array([unl_tail[best_bin], pos_tail[best_bin]]).clip(min=0.01)
    relative_error = np.sqrt(
        ((1 - tails) / tails / [len(unl_ranks), len(pos_ranks)]).sum()
    )
    return float(np.clip(tails[0] / tails[1] / (1 + 2 * relative_error), 0.01, 0.99))


def _ranks(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return, for each value, the fraction of ``reference`` that is strictly lower."""
    return np.searchsorted(np.sort(reference), values) / len(reference)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _mean_score(inputs: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean sigmoid loss with all rows labelled negative, and its gradient."""
    scores = _sigmoid(inputs @ weights)
    return scores.mean(), (scores * (1 - scores)) @ inputs / len(inputs)


def _minimise_risk(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    outlier_features: Sequence[int] = (),
) -> np.ndarray:
    """Minimise the non-negative risk under the sigmoid loss with Adam, and return the weights.

    A high prior is warmed up from 0.5. Otherwise every score would saturate at 1, where the
    gradient vanishes, before the negatives are separated.
    """
    weights, decay_target = np.zeros((2, positives.shape[1]))
    decay_target[[*outlier_features]] = OUTLIER_INIT_WEIGHT
    decay = np.append(
        np.full(len(weights) - 1, WEIGHT_DECAY / np.sqrt(len(positives))), 0
    )
    optimizer = Adam([weights], rate=0.1, steps=STEPS)
    for step in range(STEPS):
        current_prior = min(prior, 0.5 + step / STEPS)
        _, grad = risk_and_gradient(positives, unlabelled, weights, current_prior)
        optimizer.step([grad + current_prior * decay * (weights - decay_target)])
    return weights
