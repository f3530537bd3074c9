"""Hyperparameters for a random forest using the Gini criterion."""

import math
from typing import NamedTuple

# Node IDs double with each level and must fit in a 64-bit integer.
MAX_TREE_DEPTH = 62

SETTINGS_SCHEMA = (
    "n_estimators int, max_depth int, min_samples_leaf int, max_features string, "
    "min_samples_split int, bootstrap boolean"
)


class ForestSettings(NamedTuple):
    """Hyperparameters for training a forest.

    Attributes:
        n_estimators: Number of trees.
        max_depth: Maximum tree depth, or None for ``MAX_TREE_DEPTH``.
        min_samples_leaf: Minimum number of distinct rows in a leaf.
        max_features: Features considered per split: ``"sqrt"``, or a fraction such as ``"0.5"``.
        min_samples_split: Minimum number of distinct rows required to split a node.
        bootstrap: Whether each tree is trained on its own bootstrap sample.
    """

    n_estimators: int = 200
    max_depth: int | None = None
    min_samples_leaf: int = 1
    max_features: str = "sqrt"
    min_samples_split: int = 2
    bootstrap: bool = True

    @property
    def depth_limit(self) -> int:
        """The effective ``max_depth``, capped at ``MAX_TREE_DEPTH``."""
        return (
            MAX_TREE_DEPTH
            if self.max_depth is None
            else min(self.max_depth, MAX_TREE_DEPTH)
        )

    @property
    def family(self) -> tuple[int, str, bool]:
        """The settings that forests must share to be derived by pruning the same trees."""
        return self.min_samples_leaf, self.max_features, self.bootstrap

    def features_per_split(self, n_features: int) -> int:
        """Resolve ``max_features`` to a count, rounding down (of 11: "sqrt" is 3, "0.5" is 5)."""
        if self.max_features == "sqrt":
            return math.isqrt(n_features)
        return max(1, int(float(self.max_features) * n_features))

    def validate(self) -> None:
        """Raise ``ValueError`` if any setting is out of range."""
        if (
            min(self.n_estimators, self.min_samples_leaf, self.min_samples_split - 1)
            < 1
        ):
            raise ValueError(
                f"need a tree, a row per leaf and two rows per split: {self}"
            )
        if self.depth_limit < 1:
            raise ValueError(f"max_depth must be at least 1: {self}")
        if self.max_features != "sqrt" and not 0 < float(self.max_features) <= 1:
            raise ValueError(f"max_features must be 'sqrt' or a share up to 1: {self}")


# A fully grown decision tree is a single-tree forest trained on all rows and all features.
SINGLE_TREE_SETTINGS = ForestSettings(
    n_estimators=1, max_features="1.0", bootstrap=False
)
