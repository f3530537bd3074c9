"""Gini split search using DataFrame aggregations over counts by node, feature and value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cohortscope.models.nodes import COUNT_FIELDS
from cohortscope.operators.ordering import SlicedRows
from cohortscope.session import cached, create_small_dataframe

# Splits whose mean impurities differ by no more than this are treated as ties.
IMPURITY_TOLERANCE = 1e-12

NODE_TABLE_SCHEMA = "node_id int, depth int, n_rows bigint, n_positive bigint, feature string, threshold double"
MAX_READABLE_DEPTH = 10


def cheapest_bin_splits(
    counts: DataFrame, node: Sequence[str], min_leaf: int
) -> DataFrame:
    """Return the lowest-impurity split for each node.

    ``counts`` holds partial ``COUNT_FIELDS`` aggregates by the ``node`` columns, slot and bin.
    Ties are broken by lowest slot, then lowest bin. ``threshold`` is the midpoint of two non-empty
    bins, or -1 if the node has no valid split. The ``*_so_far`` columns are the left child's
    counts and the ``*_total`` columns are the node's. Each window partition holds only one
    feature's bins. Input that is already partitioned by node is not shuffled again.
    """
    histogram_df = counts.groupBy(*node, "slot", "bin").agg(
        *[F.sum(n).alias(n) for n in COUNT_FIELDS]
    )
    bin_window = Window.partitionBy(*node, "slot").orderBy("bin")
    windows = {
        "so_far": bin_window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": bin_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sums = {
        f"{n}_{suffix}": F.sum(n).over(window)
        for suffix, window in windows.items()
        for n in COUNT_FIELDS
    }
    midpoint = F.shiftright(F.col("bin") + F.lead("bin").over(bin_window), 1)
    candidates_df = histogram_df.withColumns({**sums, "middle": midpoint})
    sort_key = F.struct(
        F.coalesce("cost", F.lit(float("inf"))).alias("cost"),
        "slot",
        F.when(F.isnull("cost"), -1).otherwise(F.col("middle")).alias("threshold"),
        *sums,
    )
    scored_df = candidates_df.withColumn("cost", _split_cost(min_leaf))
    return (
        scored_df.groupBy(*node)
        .agg(F.min(sort_key).alias("best"))
        .select(*node, "best.*")
    )


def split_candidates(counts: DataFrame) -> DataFrame:
    """Return each midpoint between adjacent values as a candidate ``threshold`` with its ``cost``.

    ``counts`` holds partial ``COUNT_FIELDS`` aggregates by ``node``, ``slot`` (the feature) and
    ``value``. Features may have any cardinality.
    """
    value_counts_df = counts.groupBy("node", "slot", "value").agg(
        *[F.sum(n).alias(n) for n in COUNT_FIELDS]
    )
    value = F.col("value")
    next_value = F.col("next_value")
    totals_df = (
        SlicedRows.of(value_counts_df, [value.asc()], by=["node", "slot"])
        .with_neighbours(value)
        .running_totals({name: F.col(name) for name in COUNT_FIELDS})
    )
    midpoint = value / 2 + next_value / 2
    threshold = F.when(midpoint < next_value, midpoint).otherwise(value)
    return totals_df.withColumns(
        {"threshold": threshold, "cost": _split_cost(min_leaf=1)}
    )


def _split_cost(min_leaf: int) -> Column:
    """Return half the weighted Gini impurity of both children, or null if either is too small."""

    def child_cost(n_rows: Column, weight: Column, positive: Column) -> Column:
        impurity = F.try_divide(positive.cast("double") * (weight - positive), weight)
        return F.when(n_rows >= min_leaf, impurity)

    left = [F.col(f"{name}_so_far") for name in COUNT_FIELDS]
    right = [F.col(f"{name}_total") - F.col(f"{name}_so_far") for name in COUNT_FIELDS]
    return child_cost(*left) + child_cost(*right)


def fit_readable_tree(
    df: DataFrame, feature_names: Sequence[str], max_depth: int
) -> DataFrame:
    """Fit a shallow exact Gini tree on ``features`` and ``label`` and return one row per node.

    Node 1 is the root, and node k routes values <= its threshold to 2k and the rest to 2k + 1.
    Ties are broken by feature order, then lowest threshold. Each level takes one scan and shuffles
    only value counts; rows are assigned to nodes by applying the splits found so far.
    """
    if not 0 <= max_depth <= MAX_READABLE_DEPTH:
        raise ValueError(f"max_depth must lie between 0 and {MAX_READABLE_DEPTH}")
    node_counts = {
        1: tuple(df.agg(F.count("*"), F.count_if(F.col("label") == 1)).first())
    }
    splits: dict[int, Row] = {}
    for depth in range(max_depth):
        impure_nodes = [
            k
            for k, (n, n_positive) in node_counts.items()
            if k >= 2**depth and 0 < n_positive < n
        ]
        if not impure_nodes:
            break
        for split in _split_level(df, splits, impure_nodes):
            splits[split.node] = split
            n, n_positive = node_counts[split.node]
            node_counts[2 * split.node] = (split.rows_so_far, split.positive_so_far)
            node_counts[2 * split.node + 1] = (
                n - split.rows_so_far,
                n_positive - split.positive_so_far,
            )

    rules = {
        k: (feature_names[split.slot], split.threshold) for k, split in splits.items()
    }
    node_rows = [
        (k, k.bit_length() - 1, *node_counts[k], *rules.get(k, (None, None)))
        for k in sorted(node_counts)
    ]
    return create_small_dataframe(df.sparkSession, node_rows, NODE_TABLE_SCHEMA)


def _split_level(
    df: DataFrame, splits: dict[int, Row], node_ids: Sequence[int]
) -> list[Row]:
    routed_df = df.withColumn("node", _child_node_id(1, splits)).filter(
        F.col("node").isin(*node_ids)
    )
    exploded_df = routed_df.selectExpr(
        "node",
        "posexplode(features) AS (slot, value)",
        "1 AS rows",
        "1 AS weight",
        "label AS positive",
    )
    mean_impurity = 2 * F.col("cost") / F.col("weight_total")
    valid_df = (
        split_candidates(exploded_df)
        .dropna(subset="cost")
        .withColumn("impurity", mean_impurity)
    )
    with cached(valid_df):
        min_impurity_df = valid_df.groupBy("node").agg(
            F.min("impurity").alias("lowest")
        )
        best_split = F.min(
            F.struct("slot", "threshold", "rows_so_far", "positive_so_far")
        )
        return (
            valid_df.join(F.broadcast(min_impurity_df), "node")
            .filter(F.col("impurity") <= F.col("lowest") + IMPURITY_TOLERANCE)
            .groupBy("node")
            .agg(best_split.alias("best"))
            .select("node", "best.*")
            .collect()
        )


def _child_node_id(node: int, splits: dict[int, Row]) -> Column:
    if node not in splits:
        return F.lit(node)
    goes_left = F.col("features")[splits[node].slot] <= splits[node].threshold
    left = _child_node_id(2 * node, splits)
    right = _child_node_id(2 * node + 1, splits)
    return F.when(goes_left, left).otherwise(right)
