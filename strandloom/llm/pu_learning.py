"""A sparse linear classifier trained with non-negative positive-unlabelled (nnPU) learning (Kiryo et al. 2017).

Unlabelled data is a mixture of positives, with class prior ``prior``, and negatives. The negative-class risk is
therefore the loss on unlabelled examples minus ``prior`` times that on the positives. This estimate only falls
below zero by overfitting the positives, so the non-negative estimator takes a gradient ascent step when it does.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

STEP_SIZE = 0.3
RIDGE = 0.03

# Early stopping: stop when the best risk improves by less than TOLERANCE times the initial risk over PATIENCE steps.
PATIENCE, TOLERANCE = 100, 1e-3

_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999
_BIAS_STEP_SCALE = 0.1


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format: the ``rows``, ``columns`` and ``values`` of its stored entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def non_negative_risk(
    logits: np.ndarray, is_positive: np.ndarray, is_unlabelled: np.ndarray, prior: float
) -> float:
    """Return the non-negative estimate of the logistic risk."""
    negative_losses = np.logaddexp(0, logits)
    negative_risk = (
        negative_losses[is_unlabelled].mean()
        - prior * negative_losses[is_positive].mean()
    )
    return prior * np.logaddexp(0, -logits[is_positive]).mean() + max(negative_risk, 0)


def risk_gradient(
    logits: np.ndarray, is_positive: np.ndarray, is_unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the logistic risk gradient per logit, or the nnPU correction if the negative-class risk is below zero."""
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = is_unlabelled / is_unlabelled.sum() - positive_weights
    probabilities = sigmoid(logits)
    if negative_weights @ np.logaddexp(0, logits) < 0:
        return -negative_weights * probabilities
    return positive_weights * (probabilities - 1) + negative_weights * probabilities


def fit_non_negative_pu(
    features: SparseRows,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit and return non-negative weights and a bias. An example may be both positive and unlabelled.

    All weights share one adaptive learning rate, so features found in many positives grow faster than rare ones.
    The risk is bounded below by 0, so training always terminates.
    """
    parameters = np.append(np.zeros(features.shape[1]), np.log(prior / (1 - prior)))
    weights = parameters[:-1]
    momentum = np.zeros_like(parameters)
    second_moment = 0.0
    learning_rates = np.append(
        np.full(len(weights), STEP_SIZE), STEP_SIZE * _BIAS_STEP_SCALE
    )
    best_risks: list[float] = []
    for step in count(1) if len(weights) else ():
        logits = features.times(weights) + parameters[-1]
        best_risks.append(
            min(
                [
                    *best_risks[-1:],
                    non_negative_risk(logits, is_positive, is_unlabelled, prior),
                ]
            )
        )
        if (
            step > PATIENCE
            and best_risks[-PATIENCE - 1] - best_risks[-1] < TOLERANCE * best_risks[0]
        ):
            break
        logit_gradient = risk_gradient(logits, is_positive, is_unlabelled, prior)
        weight_gradient = (
            features.transposed_times(logit_gradient)
            + RIDGE / is_unlabelled.sum() * weights
        )
        momentum += (1 - _MOMENTUM) * (
            np.append(weight_gradient, logit_gradient.sum()) - momentum
        )
        second_moment += (1 - _SCALE_MEMORY) * (
            np.max(weight_gradient**2, initial=1e-12) - second_moment
        )
        parameters -= (
            learning_rates
            * momentum
            / (1 - _MOMENTUM**step)
            / np.sqrt(second_moment / (1 - _SCALE_MEMORY**step))
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])
