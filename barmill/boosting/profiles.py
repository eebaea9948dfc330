"""Hyperparameter profiles for training ensemble members."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from barmill.boosting.model import format_member_name

MAX_DEPTH = 8
MAX_BINS = 256


@dataclass(frozen=True)
class TrainingProfile:
    """Hyperparameters for boosting one member with squared loss.

    Early stopping ends training ``patience`` trees after the lowest validation loss and keeps the
    trees up to that round. ``l2`` regularizes leaf values, and ``min_leaf_weight`` is the minimum
    total weight per leaf. Split finding searches all features, each discretized into ``n_bins``
    bins. Training is deterministic, so it needs no seed and does not depend on the member's name.
    Up to ``trees_in_flight`` trees are grown concurrently; 1 gives standard sequential boosting.
    """

    name: str
    learning_rate: float
    max_trees: int
    max_depth: int = 5
    patience: int = 50
    l2: float = 1.0
    min_leaf_weight: float = 100.0
    n_bins: int = 64
    trees_in_flight: int = MAX_DEPTH

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must be between 1 and {MAX_DEPTH}")
        if min(self.max_trees, self.patience, self.trees_in_flight) < 1:
            raise ValueError(
                "max_trees, patience and trees_in_flight must be at least 1"
            )
        if not 0 < self.learning_rate <= 1:
            raise ValueError("learning_rate must be above 0 and at most 1")
        if not 2 <= self.n_bins <= MAX_BINS:
            raise ValueError(f"n_bins must be between 2 and {MAX_BINS}")
        if self.min_leaf_weight <= 0 or self.l2 < 0:
            raise ValueError(
                "min_leaf_weight must be positive and l2 must not be negative"
            )


# The default ensemble's three profiles vary the learning rate, tree limit and bin count.
SHORT = TrainingProfile("short", learning_rate=0.05, max_trees=300)
LONG = TrainingProfile("long", learning_rate=0.05, max_trees=1000, n_bins=256)
SLOW_PROFILE = TrainingProfile("slow", learning_rate=0.03, max_trees=500)
PROFILES = (SHORT, LONG, SLOW_PROFILE)


def list_member_names(
    profiles: Sequence[TrainingProfile] = PROFILES, n_folds: int = 5
) -> list[str]:
    """Return the member name for every combination of profile and fold."""
    return [
        format_member_name(profile.name, fold)
        for fold in range(n_folds)
        for profile in profiles
    ]
