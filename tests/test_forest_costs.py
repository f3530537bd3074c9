"""Tree models do a bounded amount of work per row, in tasks of bounded size."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortscope.models import (
    ballots,
    boosting,
    branches,
    draws,
    growth,
    voting,
)
from cohortscope.models.forest import GiniForestModel, fit_forest
from cohortscope.models.growth import Grower, MemoryLimits
from cohortscope.models.nodes import (
    BRANCH,
    ROWS_AT_ONCE,
    SplitRules,
    traverse_tree,
    make_leaf_nodes,
    group_rows_by_node,
)
from cohortscope.models.settings import ForestSettings
from tests.support import assert_same_rows


def make_noisy_frame(spark, n_rows, partitions=2):
    """Build a synthetic DataFrame with three ten-valued features, a noisy label and three folds."""
    values = [
        F.pmod(F.xxhash64("id", F.lit(seed)), 10).cast("double") for seed in range(4)
    ]
    return spark.range(n_rows, numPartitions=partitions).select(
        F.col("id").alias("key"),
        F.array(*values[:3]).alias("features"),
        (sum(values) > 18).cast("int").alias("label"),
        (F.col("id") % 3).cast("int").alias("fold"),
    )


def test_dense_subtree_levels_get_same_splits_without_sorting(monkeypatch):
    rng, size = np.random.default_rng(3), 4000
    bins = rng.integers(0, [2, 3, 40, 300], (size, 4)).astype("i2")
    label_codes = rng.integers(2, branches.N_KINDS, size, "u1")
    node_ids = np.zeros(size, np.intp)
    rules = SplitRules(
        ForestSettings(min_samples_leaf=2), rng.random((7, 4)).argsort(axis=1)
    )
    root = make_leaf_nodes(0, 1, branches.count_by_group(node_ids, label_codes, 1))
    count_by_sorting = branches._tally_by_sorting
    sort_calls = []

    def spy(node_ids, *args):
        sort_calls.append((node_ids.max() + 1, len(node_ids)))
        return count_by_sorting(node_ids, *args)

    monkeypatch.setattr(branches, "_tally_by_sorting", spy)
    nodes = branches.grow_subtrees(rules, root, node_ids, bins, label_codes)
    assert max(n_rows / n_nodes for n_nodes, n_rows in sort_calls) < 300

    monkeypatch.setattr(branches, "_tally_in_table", count_by_sorting)
    assert np.array_equal(
        branches.grow_subtrees(rules, root, node_ids, bins, label_codes), nodes
    )


def test_trees_share_scans_and_each_task_emits_each_bin_once(spark, monkeypatch):
    rows_per_bin = []
    find_splits = growth.cheapest_bin_splits

    def spy(counts, node, min_leaf):
        rows_per_bin.append(
            counts.groupBy(*node, "slot", "bin").count().agg(F.max("count")).first()[0]
        )
        return find_splits(counts, node, min_leaf)

    monkeypatch.setattr(growth, "cheapest_bin_splits", spy)
    grower = Grower.of(
        make_noisy_frame(spark, 220_000), seed=1, limits=MemoryLimits(wave_rows=1000)
    )
    batches = grower.waves(ForestSettings(n_estimators=3, max_depth=2))
    assert [len(batch.crowns) for batch in batches] == [3]
    assert rows_per_bin == [grower.rows.rdd.getNumPartitions()] * 2


def test_tree_group_shuffles_rows_in_bounded_batches(spark):
    grower = Grower.of(
        make_noisy_frame(spark, 20_000),
        1,
        MemoryLimits(branch_share=0.5, wave_rows=7000),
    )
    batches = list(grower.waves(ForestSettings(n_estimators=4)))
    max_rows = 7000 * spark.sparkContext.defaultParallelism
    assert [[tree_top.tree for tree_top in batch.crowns] for batch in batches] == [
        [0, 1],
        [2, 3],
    ]
    assert all(
        0 < sum(tree_top.n_sent for tree_top in batch.crowns) <= max_rows
        for batch in batches
    )
    assert batches[0].rows is batches[1].rows


def test_last_levels_of_shallow_tree_do_not_shuffle_rows(spark, monkeypatch):
    df = make_noisy_frame(spark, 40_000)
    settings = ForestSettings(2, 3, 1, "1.0")
    grower = Grower.of(df, seed=1, limits=MemoryLimits(branch_share=0.5))
    assert [
        tree_top.n_sent for batch in grower.waves(settings) for tree_top in batch.crowns
    ] == [0, 0]

    unshuffled_model = fit_forest(grower, settings)
    monkeypatch.setattr(growth, "ROWS_WORTH_A_NODE", 10**6)
    shuffled_model = fit_forest(replace(grower), settings)
    sample_df = df.filter("key < 2000")
    assert shuffled_model.pieces.count() > unshuffled_model.pieces.count()
    assert_same_rows(
        unshuffled_model.transform(sample_df), shuffled_model.transform(sample_df)
    )


def test_votes_for_repeated_row_ids_are_summed_across_pages(spark):
    row_ids = np.array([2**33, 5, ballots.PAGE_ROWS, 5, ballots.PAGE_ROWS - 1])
    votes = np.column_stack([np.arange(1, 6), np.full(5, -(2**50))])
    pages = [
        ballots.to_vote_pages(row_ids[:n], votes[:n], tier)
        for n, tier in [(5, 0), (2, 0), (1, 1)]
    ]
    summed_df = ballots.sum_vote_pages(
        spark.createDataFrame(pa.Table.from_batches(pages)), 2
    )
    assert sorted(map(tuple, ballots.explode_vote_pages(summed_df, 2).collect())) == [
        (5, 0, 8, -3 * 2**50),
        (ballots.PAGE_ROWS - 1, 0, 5, -(2**50)),
        (ballots.PAGE_ROWS, 0, 3, -(2**50)),
        (2**33, 0, 2, -2 * 2**50),
        (2**33, 1, 1, -(2**50)),
    ]


def test_small_forest_is_scored_as_fully_assembled_trees(spark):
    grower = Grower.of(
        make_noisy_frame(spark, 500), seed=1, limits=MemoryLimits(branch_share=0.5)
    )
    fragments = fit_forest(grower, ForestSettings(n_estimators=3)).pieces.toArrow()
    trees = list(voting._assemble_trees(fragments))
    assert len(fragments) > len(trees) == 3
    assert not any((tree["left"] == BRANCH).any() for tree in trees)


def test_large_forest_gives_same_scores_without_one_row_per_vote(spark, monkeypatch):
    df = make_noisy_frame(spark, 3000)
    vote_row_counts = []
    branch_votes = voting._branch_votes

    def spy(*args):
        votes_df = branch_votes(*args)
        vote_row_counts.append(votes_df.count())
        return votes_df

    monkeypatch.setattr(voting, "_branch_votes", spy)
    small_model = fit_forest(
        Grower.of(df, 1, MemoryLimits(branch_share=0.5)), ForestSettings(3)
    )
    limits = MemoryLimits(branch_rows=200, model_bytes=0)
    large_model = GiniForestModel(
        small_model.pieces, small_model.binning, small_model.settings, limits
    )
    assert_same_rows(large_model.transform(df), small_model.transform(df))
    assert 0 < sum(vote_row_counts) < 100


@pytest.mark.parametrize("size", [3000, 18_000])
def test_boosting_partition_size_is_bounded_regardless_of_table_size(
    spark, monkeypatch, size
):
    monkeypatch.setattr(boosting, "MOST_ROWS_PER_TASK", 1000)
    df = make_noisy_frame(spark, size, partitions=1)
    booster = boosting.Booster.of(df, boosting.BoostingSettings(), seed=1)
    partition_sizes = dict(
        booster.rows.groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        sum(partition_sizes.values()) == size and max(partition_sizes.values()) <= 1000
    )


def test_traverse_tree_finds_leaves_across_multiple_chunks():
    rng = np.random.default_rng(5)
    size = 2 * ROWS_AT_ONCE + 7
    bins = rng.integers(0, 30, (size, 3), "i2")
    label_codes = rng.integers(2, 4, 500, "u1")
    rules = SplitRules(ForestSettings(), np.array([[0, 1, 2]]))
    node_ids = np.zeros(500, np.intp)
    root = make_leaf_nodes(0, 1, branches.count_by_group(node_ids, label_codes, 1))
    nodes = branches.grow_subtrees(rules, root, node_ids, bins[:500], label_codes)
    expected = np.full(size, -1)
    for leaf_index, row_ids in group_rows_by_node(
        nodes, nodes["left"] < 0, bins.T, np.arange(size)
    ):
        expected[row_ids] = leaf_index
    assert np.array_equal(traverse_tree(nodes, bins), expected)


def test_hashes_to_weights_matches_bootstrap_weights(spark):
    args = (F.col("id") - 100, range(3, 8), 42)
    df = spark.range(5000).select(
        draws.bootstrap_hashes(*args), draws.bootstrap_weights(*args)
    )
    hashes, weights = map(np.array, zip(*df.collect()))
    assert np.array_equal(draws.hashes_to_weights(hashes), weights)


def test_per_node_and_batched_counting_give_same_forest(spark, monkeypatch):
    grower = Grower.of(make_noisy_frame(spark, 2000), 1, MemoryLimits(branch_rows=0))
    forests = []
    for large_node_rows in (1, 10**6):
        monkeypatch.setattr(growth, "LARGE_NODE_ROWS", large_node_rows)
        forests.append(
            sorted(fit_forest(grower, ForestSettings(2, 4)).pieces.collect())
        )
    assert forests[0] == forests[1]
