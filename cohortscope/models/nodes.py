"""Array representation of tree nodes, with split rules and traversal.

Subtrees are stored in ``NODE_DTYPE`` arrays with their roots first. Input rows are a matrix of
bin indices, and counts are a matrix with one row for each of the three ``COUNT_FIELDS``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cohortscope.models.settings import ForestSettings

# The tree root has ``number`` 1, and node k has children 2k and 2k + 1. ``root`` and ``left`` are
# array indices; bins <= ``threshold`` go to ``left``, the rest to ``left + 1``. ``tried`` counts
# the features that yielded no split. ``vote`` is the change in positive rate from the parent, so
# a row's score is the sum of the votes along its path through all subtrees.
NODE_DTYPE = np.dtype(
    [(name, "i8") for name in ("number", "rows", "weight", "positive", "vote")]
    + [
        ("removed", "f8"),
        ("tree", "i4"),
        ("root", "i4"),
        ("left", "i4"),
        ("tried", "i4"),
    ]
    + [("feature", "i2"), ("threshold", "i2")],
    align=True,
)

# Number of distinct training rows, their bootstrap weight, and the weight of the positive rows.
COUNT_FIELDS = ("rows", "weight", "positive")

# Sentinel values of ``left`` for a leaf, and for a node that continues in another subtree.
LEAF, BRANCH = -1, -2

# Probabilities are summed as fixed-point integers, so the result is independent of task order.
VOTE_SCALE = 2**40

# Offset between consecutive trees in the list of feature permutations.
PERMUTATION_STRIDE = 701

# Traverse rows in batches that fit in the CPU cache.
ROWS_AT_ONCE, LEVELS_AT_ONCE = 12_000, 3


class Splits(NamedTuple):
    """Best split for each node index in ``places``. A negative threshold means no valid split."""

    places: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    counts: np.ndarray
    left_counts: np.ndarray


class SplitRules(NamedTuple):
    """Feature sampling, stopping criteria and node splitting for a forest."""

    settings: ForestSettings
    orders: np.ndarray

    def drawn_features(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's next candidate features, one per *slot*, in tie-breaking order."""
        n_permutations, n_features = self.orders.shape
        slots = nodes["tried"][:, None] + np.arange(
            self.settings.features_per_split(n_features)
        )
        perm_idx = (
            nodes["number"] % n_permutations + PERMUTATION_STRIDE * nodes["tree"]
        ) % n_permutations
        return self.orders.take(perm_idx[:, None] * n_features + slots % n_features)

    def is_open(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that still need a split search."""
        is_impure = (nodes["positive"] > 0) & (nodes["positive"] < nodes["weight"])
        has_candidates = (nodes["left"] == LEAF) & (
            nodes["tried"] < self.orders.shape[1]
        )
        has_min_rows = nodes["rows"] >= 2 * self.settings.min_samples_leaf
        return (
            is_impure
            & has_candidates
            & has_min_rows
            & is_splittable(nodes, self.settings)
        )

    def split(
        self, nodes: np.ndarray, splits: Splits, features: np.ndarray
    ) -> np.ndarray:
        """Apply the splits on the sampled ``features`` in place and return the new child nodes."""
        nodes["tried"][splits.places[splits.threshold < 0]] += features.shape[1]
        valid_idx = np.flatnonzero(splits.threshold >= 0)
        node_idx, slot, threshold, total, left = (
            column.take(valid_idx, axis=-1) for column in splits
        )
        impurity_decrease = impurity(total) - impurity(left) - impurity(total - left)
        nodes["feature"][node_idx], nodes["threshold"][node_idx] = (
            features[valid_idx, slot],
            threshold,
        )
        nodes["left"][node_idx] = len(nodes) + 2 * np.arange(len(node_idx))
        nodes["removed"][node_idx] = np.maximum(impurity_decrease, 0)

        parents = nodes.take(node_idx)[:, None]
        child_counts = np.stack([left, total - left], axis=-1)
        children = make_leaf_nodes(
            parents["tree"], 2 * parents["number"] + np.arange(2), child_counts
        )
        children["root"], children["vote"] = (
            parents["root"],
            share(child_counts) - share(total)[:, None],
        )
        return children.ravel()


def make_leaf_nodes(
    tree_ids: np.ndarray | int, node_ids: np.ndarray | int, counts: np.ndarray
) -> np.ndarray:
    """Create leaf nodes with the given ``COUNT_FIELDS`` values."""
    nodes = np.zeros(counts.shape[1:], NODE_DTYPE)
    nodes["tree"], nodes["number"], nodes["left"] = tree_ids, node_ids, LEAF
    nodes["rows"], nodes["weight"], nodes["positive"] = counts
    return nodes


def impurity(counts: np.ndarray) -> np.ndarray:
    """Return half the Gini impurity, multiplied by the node weight."""
    _, weight, positive = counts
    return positive.astype("f8") * (weight - positive) / np.maximum(weight, 1)


def share(counts: np.ndarray) -> np.ndarray:
    """Return the positive rate scaled by ``VOTE_SCALE``, or 0 for an empty node."""
    _, weight, positive = counts
    return np.rint(positive / np.maximum(weight, 1) * VOTE_SCALE).astype("i8")


def is_splittable(nodes: np.ndarray, settings: ForestSettings) -> np.ndarray:
    """Return a mask of the nodes that the depth and size limits allow to be split."""
    has_min_rows = nodes["rows"] >= settings.min_samples_split
    return has_min_rows & (nodes["number"] < 2**settings.depth_limit)


def traverse_tree(
    nodes: np.ndarray, bins: np.ndarray, start_idx: np.ndarray | None = None
) -> np.ndarray:
    """Return each row's terminal node index, starting at ``start_idx`` or else the first root."""
    # Terminal nodes point to themselves, so finished rows only need filtering every few levels.
    is_internal = nodes["left"] >= 0
    left = np.where(is_internal, nodes["left"], np.arange(len(nodes)))
    threshold = np.where(is_internal, nodes["threshold"], np.iinfo("i2").max)
    feature = nodes["feature"].astype(np.intp)
    flat_bins = bins.ravel()
    node_idx = np.zeros(len(bins), np.intp) if start_idx is None else start_idx.copy()
    for batch_start in range(0, len(bins), ROWS_AT_ONCE):
        active_rows = np.arange(batch_start, min(batch_start + ROWS_AT_ONCE, len(bins)))
        current = node_idx.take(active_rows)
        while len(unfinished := np.flatnonzero(is_internal.take(current))):
            active_rows = active_rows.take(unfinished)
            current = current.take(unfinished)
            offsets = active_rows * bins.shape[1]
            for _ in range(LEVELS_AT_ONCE):
                current = left.take(current) + (
                    flat_bins.take(offsets + feature.take(current))
                    > threshold.take(current)
                )
            node_idx[active_rows] = current
    return node_idx


def group_rows_by_node(
    nodes: np.ndarray,
    target_mask: np.ndarray,
    bin_columns: np.ndarray,
    row_idx: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each top-tree terminal node in ``target_mask`` with the row indices that reach it."""
    left, feature, threshold = (
        nodes[name].tolist() for name in ("left", "feature", "threshold")
    )
    reaches_target = target_mask.tolist()
    stack = [(0, row_idx)]
    for node_idx in np.flatnonzero(nodes["left"] >= 0)[::-1].tolist():
        reaches_target[node_idx] = (
            reaches_target[left[node_idx]] or reaches_target[left[node_idx] + 1]
        )
    while stack:
        node_idx, row_idx = stack.pop()
        if not (reaches_target[node_idx] and len(row_idx)):
            continue
        if left[node_idx] < 0:
            yield node_idx, row_idx
            continue
        goes_right = bin_columns[feature[node_idx]].take(row_idx) > threshold[node_idx]
        for child, child_mask in enumerate((~goes_right, goes_right), left[node_idx]):
            if reaches_target[child]:
                stack.append((child, row_idx.compress(child_mask)))


def sum_path_votes(
    nodes: np.ndarray, pruning_settings: list[ForestSettings]
) -> np.ndarray:
    """Sum the unpruned votes from the subtree root to each node, for each pruning setting."""
    can_split = np.column_stack(
        [is_splittable(nodes, settings) for settings in pruning_settings]
    )
    totals = np.repeat(nodes["vote"][:, None], len(pruning_settings), axis=1)
    parents = np.arange(nodes["root"].max() + 1)
    while len(parents := parents[nodes["left"][parents] >= 0]):
        children = nodes["left"][parents] + np.arange(2)[:, None]
        totals[children] = (
            totals[parents] + can_split[parents] * nodes["vote"][children, None]
        )
        parents = children.ravel()
    return totals
