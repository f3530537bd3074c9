"""Test the skew-handling helpers against standard windows, joins and brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortscope.llm.components import connected_components
from cohortscope.llm.grouping import (
    salted_left_join,
    group_into_tiles,
    with_prefix_sums,
)
from cohortscope.session import create_small_dataframe
from tests.llm.corpora import reference_connected_components
from tests.support import assert_same_rows


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 101)
    return spark.range(4000).withColumn("key", key)


def test_salted_left_join_matches_left_join(spark, skewed):
    lookup_df = spark.range(50).selectExpr("id AS key", "id * 2 AS twice")
    expected = skewed.join(lookup_df, "key", "left")
    assert_same_rows(
        salted_left_join(skewed, lookup_df, "key", "id").select(*expected.columns),
        expected,
    )


def test_prefix_sums_match_window_sum(skewed):
    actual = with_prefix_sums(
        skewed, {"before": F.col("id")}, ["key"], F.expr("id DIV 300"), ["id"]
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumn(
        "before", F.zeroifnull(F.sum("id").over(preceding_window))
    )
    assert_same_rows(actual.select(*expected.columns), expected)


@pytest.mark.parametrize(
    ("n_core", "against_core_only"), [(0, False), (25, False), (25, True)]
)
def test_each_pair_appears_in_exactly_one_bounded_tile(
    spark, n_core, against_core_only
):
    members = spark.range(60).withColumns({"key": F.lit(1), "size": F.lit(1)})
    is_core = F.col("id") < n_core
    grouped = group_into_tiles(
        members, spark.range(60), ["key"], "id", 10, is_core, against_core_only
    )

    def collect_ids_by_side(tile):
        left, right = (
            tile["id"].filter(tile[side]).to_numpy() for side in ("is_left", "is_right")
        )
        return pa.table({"left": [left], "right": [right]})

    pair_counts = Counter()
    for left, right in grouped.applyInArrow(
        collect_ids_by_side, "left array<long>, right array<long>"
    ).collect():
        assert len(left) <= 20 and len(right) <= 20
        pair_counts.update(
            {tuple(sorted((a, b))) for a in left for b in right if a != b}
        )
    candidate_pairs = [(a, b) for a, b in combinations(range(60), 2) if b >= n_core]
    assert pair_counts == Counter(
        (a, b) for a, b in candidate_pairs if a < n_core or not against_core_only
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-40, 40), 80)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(100, 400)), (7, 7)]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_dataframe(spark, edges * 2, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
