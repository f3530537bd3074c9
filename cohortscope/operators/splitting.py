"""Stratified train/test splits and cross-validation folds with exact sizes.

Each class is ordered by a seeded hash of the row key and divided into contiguous splits. Only the
split boundaries are computed. Assigning rows is then a projection, so the table is never shuffled
and the result does not depend on row order or file layout.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortscope.functions.values import is_binary
from cohortscope.operators.ordering import with_row_number

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5

# Classes are first counted in 2^12 hash ranges; only ranges that contain a boundary are sorted.
HASH_RANGE_BITS = 12


def allocate_holdout_sizes(
    class_sizes: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Allocate test rows per class by the largest remainder method, rounding the total up."""
    n_rows = sum(class_sizes.values())
    n_test = math.ceil(Fraction(str(test_share)) * n_rows)
    test_sizes = {label: size * n_test // n_rows for label, size in class_sizes.items()}
    labels_by_remainder = sorted(
        test_sizes, key=lambda label: (-(class_sizes[label] * n_test % n_rows), label)
    )
    for label in labels_by_remainder[: n_test - sum(test_sizes.values())]:
        test_sizes[label] += 1
    return test_sizes


def compute_split_sizes(
    class_sizes: Mapping[int, int], test_share: float, folds: int
) -> dict[int, list[int]]:
    """Return each class's test size followed by its size in each fold.

    Training rows are allocated round-robin, each class continuing where the previous one stopped,
    so fold sizes differ by at most one both within a class and overall.
    """
    split_sizes, n_assigned = {}, 0
    for label, n_test in sorted(
        allocate_holdout_sizes(class_sizes, test_share).items()
    ):
        n_train = class_sizes[label] - n_test
        fold_sizes = [
            len(range((fold - n_assigned) % folds, n_train, folds))
            for fold in range(folds)
        ]
        split_sizes[label] = [n_test, *fold_sizes]
        n_assigned += n_train
    return split_sizes


def assign_folds(
    df: DataFrame,
    key: str,
    label_col: str,
    folds: int = NUM_FOLDS,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Keep the rows labelled 0 or 1 and add ``fold``, which is null for the test rows.

    ``key`` must be unique and non-null.
    """
    if folds < 1 or not 0 <= test_share <= 1:
        raise ValueError(
            "folds must be at least 1, and test_share must lie between 0 and 1"
        )
    labelled = df.filter(is_binary(label_col))
    sort_key = F.struct(
        F.xxhash64(F.lit(seed), key).alias("draw"), F.col(key).alias("key")
    )
    hashed_df = labelled.select(
        F.col(label_col).alias("label"),
        F.shiftright(sort_key["draw"], 64 - HASH_RANGE_BITS).alias("hash_range"),
        sort_key.alias("place"),
    )

    # The split index counts the class's boundaries at or before the row; index 0 is the test set.
    split_index = F.lit(0)
    for boundary in _find_fold_boundaries(hashed_df, test_share, folds):
        boundary_key = F.struct(
            F.lit(boundary.place.draw).alias("draw"),
            F.lit(boundary.place.key).alias("key"),
        )
        split_index += (
            (F.col(label_col) == boundary.label) & (F.col("_place") >= boundary_key)
        ).cast("int")
    assigned = labelled.withColumn("_place", sort_key).withColumn("_part", split_index)
    # The explode blocks predicate pushdown: filters on ``fold`` would otherwise inline the whole
    # expression and generate code too large to compile.
    fold = F.explode(F.array(F.nullifzero("_part") - 1))
    return assigned.withColumn("fold", fold).drop("_place", "_part")


def split_name() -> Column:
    """Return ``'test'`` where ``fold`` is null and ``'train'`` otherwise."""
    return F.when(F.isnull("fold"), "test").otherwise("train")


def _find_fold_boundaries(
    hashed_df: DataFrame, test_share: float, folds: int
) -> list[Row]:
    """Find each class's first row in each fold. An empty fold repeats the next fold's boundary."""
    ranges_by_label: dict[int, list[tuple[int, int]]] = {}
    for label, hash_range, size in sorted(
        hashed_df.groupBy("label", "hash_range").count().collect()
    ):
        ranges_by_label.setdefault(label, []).append((hash_range, size))

    class_sizes = {
        label: sum(size for _, size in ranges)
        for label, ranges in ranges_by_label.items()
    }
    positions = [
        (label, *_locate_in_hash_ranges(ranges_by_label[label], offset))
        for label, sizes in compute_split_sizes(class_sizes, test_share, folds).items()
        for offset in accumulate(sizes)
        if offset < class_sizes[label]
    ]
    if not positions:
        return []

    _, hash_ranges, row_numbers = zip(*positions)
    boundary_ranges_df = hashed_df.filter(F.col("hash_range").isin(*hash_ranges))
    numbered = with_row_number(
        boundary_ranges_df, [F.asc("place")], by=["label", "hash_range"]
    )
    candidates = numbered.filter(F.col("row_no").isin(*row_numbers)).collect()
    rows_by_position = {
        (row.label, row.hash_range, row.row_no): row for row in candidates
    }
    return [rows_by_position[position] for position in positions]


def _locate_in_hash_ranges(
    ranges: Sequence[tuple[int, int]], offset: int
) -> tuple[int, int]:
    """Map a 0-based row ``offset`` to its hash range and 1-based row number within that range."""
    starts = list(accumulate((size for _, size in ranges), initial=0))
    index = bisect_right(starts, offset) - 1
    return ranges[index][0], offset - starts[index] + 1
