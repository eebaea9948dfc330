"""Data structures for boosted trees, and batch inference with NumPy.

A batch maps each feature name to a NumPy vector.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

import numpy as np

from barmill.errors import MissingMemberError

Batch = Mapping[str, np.ndarray]


class Node(NamedTuple):
    """A tree node. Splits send values ``<= threshold`` left; leaves have no ``feature``."""

    feature: str | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


Tree = Sequence[Node]


def format_member_name(profile: str, fold: int) -> str:
    """Return the name used to save and report an ensemble member."""
    return f"{profile}_fold{fold}"


def branchless_where(
    right_mask: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Select between small integers with a 0/1 mask. Many times faster than ``np.where``."""
    return left + right_mask * (right - left)


def predict_tree(tree: Tree, batch: Batch) -> np.ndarray:
    """Return the leaf value for each row, starting from the root at node 0.

    Every split is evaluated on the whole batch. For shallow trees this is several times faster
    than traversing the tree row by row.
    """
    index_type = np.min_scalar_type(-len(tree)).type

    def find_leaves(node_id: int) -> np.ndarray:
        node = tree[node_id]
        if node.feature is None:
            return index_type(node_id)
        right_mask = (batch[node.feature] > node.threshold).view(np.int8)
        return branchless_where(
            right_mask, find_leaves(node.left_node), find_leaves(node.right_node)
        )

    return np.array([node.leaf_value or 0.0 for node in tree]).take(find_leaves(0))


@dataclass(frozen=True)
class FitReport:
    """Training metrics for one member. The losses include trees discarded by early stopping."""

    parameters: dict[str, Any]
    n_train: int
    n_valid: int
    r2: float | None
    train_losses: list[float]
    valid_losses: list[float]
    gains: dict[str, float]


@dataclass(frozen=True)
class BoostedModel:
    """A boosted model that predicts ``base_score`` plus the sum of its tree outputs."""

    profile: str
    fold: int
    base_score: float
    trees: Sequence[Tree] = field(repr=False)
    report: FitReport | None = field(default=None, repr=False)

    @property
    def name(self) -> str:
        """The member name, formatted as ``<profile>_fold<fold>``."""
        return format_member_name(self.profile, self.fold)

    def cut(self, n_trees: int) -> BoostedModel:
        """Return a copy truncated to the first ``n_trees`` trees, without the stale report."""
        return replace(self, trees=self.trees[:n_trees], report=None)

    def staged_predictions(self, batch: Batch) -> Iterator[np.ndarray]:
        """Yield the cumulative predictions after each tree. The same array is updated in place."""
        predictions = np.full(
            len(next(iter(batch.values()))), self.base_score, dtype=float
        )
        for tree in self.trees:
            predictions += predict_tree(tree, batch)
            yield predictions

    def predict(self, batch: Batch) -> np.ndarray:
        """Return the predictions using all trees."""
        *_, final = self.staged_predictions(batch)
        return final


@dataclass(frozen=True)
class Ensemble:
    """A set of models whose predictions are averaged, and the features required for scoring."""

    features: Sequence[str]
    members: Sequence[BoostedModel]

    def __post_init__(self) -> None:
        if not self.members:
            raise MissingMemberError(
                "an ensemble needs members; train or load them first"
            )
        if empty_members := [
            member.name for member in self.members if not member.trees
        ]:
            raise ValueError(f"members without trees: {', '.join(empty_members)}")
        used = {
            node.feature
            for member in self.members
            for tree in member.trees
            for node in tree
        }
        if unknown := used - {None, *self.features}:
            raise ValueError(
                f"members split on unknown features: {', '.join(sorted(unknown))}"
            )

    @property
    def names(self) -> list[str]:
        """The member names, in order."""
        return [member.name for member in self.members]
