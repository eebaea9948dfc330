"""Positive-unlabelled (PU) learning from example counts per row of a design matrix.

The risk estimator follows Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). The class prior uses the best-bin estimator of Garg et al., "Mixture Proportion
Estimation and PU Learning: A Modern Approach" (2021).
"""

from __future__ import annotations

import numpy as np

_PRIOR_RANGE = (0.01, 0.99)
_PRIOR_SIGNIFICANCE_LEVEL = 0.1
_NEWTON_STEPS = 25
_ADAM_STEPS = 600
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 0.1


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def estimate_prior(
    design: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray
) -> float:
    """Estimate the fraction of unlabelled examples that are positive.

    Each count array has one row for each of two folds. In a bin that contains only positives, the
    ratio of the unlabelled fraction to the positive fraction equals the prior. Each fold is ranked
    by a model trained on the other, and the top bin with the lowest upper confidence bound is used.
    """
    margins = [
        design @ _fit_logistic_regression(design, positives[fold], unlabelled[fold])
        for fold in (1, 0)
    ]
    _, ranks = np.unique(-np.concatenate(margins).round(9), return_inverse=True)
    positive_cdf, unlabelled_cdf = (
        np.bincount(ranks, counts.ravel()).cumsum() / counts.sum()
        for counts in (positives, unlabelled)
    )
    sample_sizes = np.array([positives.sum(), unlabelled.sum()])
    error_bound = np.sqrt(
        np.log(4 / _PRIOR_SIGNIFICANCE_LEVEL) / (2 * sample_sizes)
    ).sum()
    best_bin = np.argmax(positive_cdf / (unlabelled_cdf + error_bound))
    return float(
        np.clip(unlabelled_cdf[best_bin] / positive_cdf[best_bin], *_PRIOR_RANGE)
    )


def non_negative_risk(
    scores: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> float:
    """Compute the expected sigmoid loss, clamping the estimated negative-class risk at zero."""
    mean_positive_score = np.average(scores, weights=positives)
    negative_risk = np.average(scores, weights=unlabelled) - prior * mean_positive_score
    return prior * (1 - mean_positive_score) + max(negative_risk, 0.0)


def minimise_risk(
    design: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Minimise :func:`non_negative_risk` with Adam and return the linear model's weights."""
    positive_mass = prior * positives / positives.sum()
    negative_mass = unlabelled / unlabelled.sum() - positive_mass
    weight_decay = _WEIGHT_DECAY / positives.sum()
    # Warm start: the risk is non-convex, and zero weights could converge to an all-positive model.
    weights = _fit_logistic_regression(design, positives, unlabelled)
    best_weights = weights
    best_loss = np.inf
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _ADAM_STEPS + 1):
        scores = sigmoid(design @ weights)
        risk = non_negative_risk(scores, positives, unlabelled, prior)
        if (loss := risk + weight_decay * weights @ weights / 2) < best_loss:
            best_weights, best_loss = weights, loss
        mass = negative_mass * (negative_mass @ scores > 0) - positive_mass
        gradient = design.T @ (mass * scores * (1 - scores)) + weight_decay * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        weights = weights - _LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
    return best_weights


def _fit_logistic_regression(
    design: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a class-balanced ridge logistic regression of positive against unlabelled examples."""
    sample_weights = positives + unlabelled * (
        positives.sum() / max(unlabelled.sum(), 1)
    )
    weights = np.zeros(design.shape[1])
    ridge = np.eye(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = sigmoid(design @ weights)
        gradient = design.T @ (sample_weights * scores - positives) + weights
        hessian = (design.T * (sample_weights * scores * (1 - scores))) @ design + ridge
        weights = weights - np.linalg.solve(hessian, gradient)
    return weights
