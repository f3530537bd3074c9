"""Hyperparameter search grows only the nodes needed for scoring, and matches full-tree scores."""

import numpy as np
import pytest

from cohortscope.models import blocks, branches
from cohortscope.models.nodes import (
    SplitRules,
    traverse_tree,
    make_leaf_nodes,
    sum_path_votes,
)
from cohortscope.models.settings import ForestSettings


@pytest.mark.parametrize("n_held_out", [0, 20, 1000])
@pytest.mark.parametrize("min_leaf", [1, 4])
def test_nodes_without_held_out_rows_are_not_split(n_held_out, min_leaf):
    rng, size = np.random.default_rng(2), 4000
    bins, held_out_bins = (
        rng.integers(0, [1, 2, 5, 300], (n, 4), "i2") for n in (size, n_held_out)
    )
    node_ids, start_nodes = (rng.integers(0, 3, n) for n in (size, n_held_out))
    label_codes = rng.integers(2, branches.N_KINDS, size, "u1")
    settings = ForestSettings(min_samples_leaf=min_leaf)
    rules = SplitRules(settings, rng.random((7, 4)).argsort(axis=1))
    roots = make_leaf_nodes(
        0, np.arange(4, 7), branches.count_by_group(node_ids, label_codes, 3)
    )
    held_out = branches.HeldOutRows(
        np.arange(n_held_out), held_out_bins, start_nodes.copy()
    )

    full_trees = branches.grow_subtrees(rules, roots, node_ids, bins, label_codes)
    pruned_trees = branches.grow_subtrees(
        rules, roots, node_ids, bins, label_codes, held_out
    )
    leaves = traverse_tree(full_trees, held_out_bins, start_nodes)
    candidates = [
        settings,
        settings._replace(max_depth=6),
        settings._replace(min_samples_split=10),
    ]
    assert np.array_equal(
        pruned_trees["number"][held_out.places], full_trees["number"][leaves]
    )
    assert np.array_equal(
        sum_path_votes(pruned_trees, candidates)[held_out.places],
        sum_path_votes(full_trees, candidates)[leaves],
    )
    visited_nodes = np.union1d(
        full_trees["number"][leaves, None] >> np.arange(1, 64), roots["number"]
    )
    assert np.isin(
        pruned_trees["number"][pruned_trees["left"] >= 0], visited_nodes
    ).all()
    assert len(pruned_trees) < len(full_trees)


@pytest.mark.parametrize("bits", [[0], [15], [15, 15, 15, 11, 0], [7, 1, 0, 15] * 9])
def test_packed_rows_preserve_bins_and_label_codes_when_reordered(bits):
    rng = np.random.default_rng(1)
    max_bins = 2 ** np.array(bits) - 1
    bins = np.vstack(
        [rng.integers(0, max_bins + 1, (499, len(bits))), max_bins]
    ).astype("i2")
    label_codes = rng.integers(2, branches.N_KINDS, 500, "u1")
    order = rng.permutation(500)
    features = rng.permutation(len(bits))
    sizes = rng.multinomial(500, [1 / len(bits)] * len(bits))
    packed = blocks.PackedRows.of(bins, label_codes).take(order)
    assert np.array_equal(
        packed.bins(features, sizes), bins[order, features.repeat(sizes)]
    )
    assert np.array_equal(packed.kinds, label_codes[order])
    assert np.array_equal(packed.widths, max_bins + 1)
