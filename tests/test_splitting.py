"""Stratified splits and folds have exact sizes and do not depend on row order or partitioning."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortscope.operators.splitting import (
    assign_folds,
    allocate_holdout_sizes,
    compute_split_sizes,
)
from cohortscope.plans.modelling import stratified_folds, stratified_split
from cohortscope.session import create_small_dataframe
from tests.support import assert_same_rows, by_key


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 6777, 1: 8223}, {0: 1355, 1: 1645}),
        ({0: 7, 1: 7}, {0: 2, 1: 1}),
        ({0: 1, 1: 2}, {0: 0, 1: 1}),
        ({1: 15}, {1: 3}),
        ({}, {}),
    ],
)
def test_holdout_sizes_use_largest_remainder_method(sizes, quotas):
    assert allocate_holdout_sizes(sizes, 0.2) == quotas


@settings(database=None)
@given(st.integers(1, 10**13), st.integers(0, 10**13), st.integers(1, 10))
def test_fold_sizes_differ_by_at_most_one(negatives, positives, n_folds):
    sizes = np.array(
        list(compute_split_sizes({0: negatives, 1: positives}, 0.2, n_folds).values())
    )
    assert sizes.sum(axis=1).tolist() == [negatives, positives]
    assert sizes[:, 0].sum() == -(-(negatives + positives) // 5)
    assert (
        np.ptp(sizes[:, 1:], axis=1).max() <= 1
        and np.ptp(sizes[:, 1:].sum(axis=0)) <= 1
    )


@pytest.mark.parametrize(
    "class_sizes", [{0: 12_345, 1: 23_456}, {0: 2, 1: 3}, {1: 1}, {}]
)
def test_assigned_folds_match_computed_split_sizes(spark, class_sizes):
    labels = [None, 9, *Counter(class_sizes).elements()]
    df = create_small_dataframe(
        spark, [(f"k{i}", y) for i, y in enumerate(labels)], "id string, y int"
    )
    actual = Counter((row.y, row.fold) for row in assign_folds(df, "id", "y").collect())
    expected = {
        (label, fold): size
        for label, sizes in compute_split_sizes(class_sizes, 0.2, 5).items()
        for fold, size in zip([None, *range(5)], sizes)
    }
    assert actual == Counter(expected)


def test_fold_assignment_depends_only_on_seed(spark):
    df = spark.range(5000).withColumn("y", (F.col("id") % 3 == 0).cast("int"))
    folds_df = assign_folds(df, "id", "y")
    assert_same_rows(
        folds_df, assign_folds(df.orderBy(F.desc("id")).repartition(7), "id", "y")
    )
    assert folds_df.subtract(assign_folds(df, "id", "y", seed=1)).count() > 3000
    for _, mean_id in folds_df.groupBy("fold").avg("id").collect():
        assert mean_id == pytest.approx(2500, abs=200)


def test_split_holds_out_rows_with_null_fold(spark, small_dir):
    folds = by_key(stratified_folds(spark, small_dir), "exam_id")
    split = by_key(stratified_split(spark, small_dir), "exam_id")
    assert {k: row.split == "test" for k, row in split.items()} == {
        k: row.fold is None for k, row in folds.items()
    }
