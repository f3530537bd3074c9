"""Test that pruning split candidates produces the same subtree as an exhaustive search."""

import numpy as np
import pytest

from cohortscope.models import branches
from cohortscope.models.nodes import SplitRules, make_leaf_nodes
from cohortscope.models.settings import ForestSettings


def finish(settings, bins, weight_label_codes):
    feature_orders = np.random.default_rng(1).random((7, bins.shape[1])).argsort(axis=1)
    node_indices = np.zeros(len(bins), np.intp)
    root = make_leaf_nodes(
        0, 1, branches.count_by_group(node_indices, weight_label_codes, 1)
    )
    return branches.grow_subtrees(
        SplitRules(settings, feature_orders),
        root,
        node_indices,
        bins,
        weight_label_codes,
    )


def test_skips_split_candidates_within_single_label_run(monkeypatch):
    candidate_counts = []
    original_impurity = branches.impurity

    def impurity_spy(counts):
        candidate_counts.append(counts.shape[1])
        return original_impurity(counts)

    monkeypatch.setattr(branches, "impurity", impurity_spy)
    bins = np.arange(1000, dtype="i2")[:, None]
    nodes = finish(ForestSettings(), bins, (2 + (bins[:, 0] > 700)).astype("u1"))
    assert (len(nodes), nodes["threshold"][0]) == (3, 700)
    assert max(candidate_counts) == 3


@pytest.mark.parametrize("min_leaf", [1, 2, 4, 30])
@pytest.mark.parametrize("positive_share", [0.02, 0.5, 0.9])
def test_pruned_split_search_matches_exhaustive_search(
    monkeypatch, min_leaf, positive_share
):
    def get_all_candidates(cumulative_counts, row_offsets, *_):
        return np.arange(cumulative_counts.shape[1]), cumulative_counts[0].searchsorted(
            row_offsets, side="right"
        )

    rng = np.random.default_rng(min_leaf)
    n_rows = 5000
    bins = rng.integers(0, [1, 2, 5, 64, 1000, 2**15 - 1], (n_rows, 6)).astype("i2")
    weight_label_codes = (
        2 * rng.integers(1, 13, n_rows) + (rng.random(n_rows) < positive_share)
    ).astype("u1")
    settings = ForestSettings(min_samples_leaf=min_leaf)
    nodes = finish(settings, bins, weight_label_codes)
    monkeypatch.setattr(branches, "_promising_cuts", get_all_candidates)
    assert np.array_equal(finish(settings, bins, weight_label_codes), nodes)
