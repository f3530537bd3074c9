"""Deterministic sampling for forests, by hashing the seed with a row key or permutation index.

A tree is therefore identical no matter which task grows each part of it, including on retries, and
a tree trained under tighter limits is a pruned version of the same tree.
"""

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MAX_WEIGHT = 12
POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(k) for k in range(MAX_WEIGHT))
)
POISSON_HASH_THRESHOLDS = [int((prob - 0.5) * 2**64) for prob in POISSON_CDF]

# Prime, so that a tree's node numbers do not map to the same permutations at every level.
N_FEATURE_PERMUTATIONS = 2039


def bootstrap_weights(key: Column, trees: range, seed: int) -> Column:
    """Return a row's Poisson bootstrap weight for each tree, computed independently of other rows."""

    def to_poisson_weight(hash_col: Column) -> Column:
        weight = F.when(F.lit(False), 0)
        for count, threshold in enumerate(POISSON_HASH_THRESHOLDS):
            weight = weight.when(hash_col < threshold, count)
        return weight.otherwise(MAX_WEIGHT).cast("tinyint")

    tree_ids = F.sequence(F.lit(trees[0]), F.lit(trees[-1]))
    return F.transform(
        F.transform(tree_ids, lambda tree: F.xxhash64(key, tree, F.lit(seed))),
        to_poisson_weight,
    )


def bootstrap_hashes(key: Column, trees: range, seed: int) -> Column:
    """Return the hashes underlying ``bootstrap_weights``. Use for at most a few dozen trees.

    Spark generates code for this expression, whereas it interprets ``transform`` per element.
    """
    return F.array(*[F.xxhash64(key, F.lit(tree), F.lit(seed)) for tree in trees])


def hashes_to_weights(hashes: np.ndarray) -> np.ndarray:
    """Convert ``bootstrap_hashes`` values to the equivalent ``bootstrap_weights``."""
    return sum(
        (hashes >= threshold).view("i1") for threshold in POISSON_HASH_THRESHOLDS
    )


def feature_permutations(spark: SparkSession, n_features: int, seed: int) -> np.ndarray:
    """Generate ``N_FEATURE_PERMUTATIONS`` random feature orders. A node's number selects its order."""
    features = F.sequence(F.lit(0), F.lit(n_features - 1))
    hash_col = F.transform(
        features, lambda feature: F.xxhash64(F.lit(seed), "id", feature)
    )
    hashes = (
        spark.range(N_FEATURE_PERMUTATIONS, numPartitions=1)
        .select(hash_col)
        .toArrow()[0]
        .combine_chunks()
    )
    return (
        hashes.flatten()
        .to_numpy()
        .reshape(N_FEATURE_PERMUTATIONS, n_features)
        .argsort(axis=1)
        .astype("i2")
    )
