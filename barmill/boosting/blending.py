"""Solver for the optimal convex combination of ensemble members."""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-12


def solve_blend_weights(gram: np.ndarray) -> np.ndarray:
    """Return non-negative weights ``w`` that sum to 1 and minimize ``w @ gram @ w``.

    ``gram`` holds the mean pairwise products of the members' errors, so the quadratic form is the
    blend's mean squared error. Uses Wolfe's nearest-point method (Mathematical Programming 11,
    1976): add the member with the lowest gradient, solve exactly on the active set, and drop
    members whose weights turn negative. Handles identical and nearly identical members.
    """
    gram = gram / (gram.diagonal().max() or 1)
    weights = np.eye(len(gram))[gram.diagonal().argmin()]
    while True:
        gradient = gram @ weights
        error = weights @ gradient
        if gradient.min() >= error * (1 - _TOLERANCE):
            return weights
        active_mask = weights > 0
        active_mask[gradient.argmin()] = True
        new_weights = _active_set_step(gram, weights, active_mask)
        if new_weights @ (gram @ new_weights) >= error:
            return weights
        weights = new_weights


def _active_set_step(
    gram: np.ndarray, weights: np.ndarray, active_mask: np.ndarray
) -> np.ndarray:
    """Step towards the active set's unconstrained optimum, dropping weights that reach zero."""
    while True:
        optimum = np.zeros(len(weights))
        system = gram[np.ix_(active_mask, active_mask)] + 1
        optimum[active_mask] = np.linalg.lstsq(system, np.ones(active_mask.sum()))[0]
        optimum /= optimum.sum()
        negative_idx = np.flatnonzero(optimum < 0)
        if not len(negative_idx):
            return optimum
        step_sizes = weights[negative_idx] / (
            weights[negative_idx] - optimum[negative_idx]
        )
        weights = np.maximum(weights + step_sizes.min() * (optimum - weights), 0)
        active_mask[negative_idx[step_sizes.argmin()]] = False
