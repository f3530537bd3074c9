"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.grouping import with_group_aggregates
from cohortscope.session import checkpoint_and_free_shuffles


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs_df`` is an edge list with two id columns. The number of iterations is logarithmic in
    the size of the largest component, and there is no limit on node degree.
    """
    non_loop_df = pairs_df.toDF("a", "b").filter("a != b")
    oriented_df = non_loop_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbour")
    )
    edges_df = checkpoint_and_free_shuffles(oriented_df.distinct())
    while not _has_converged(edges_df):
        edges_df = checkpoint_and_free_shuffles(
            _small_star(_large_star(edges_df)).distinct()
        )
    return edges_df.withColumnRenamed("neighbour", "root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        "neighbour > node"
    )
    return larger_df.select("neighbour", F.least("node", "least")).toDF(
        "node", "neighbour"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.expr("if(neighbour = least, node, neighbour)")
    return (
        _with_min_neighbour(edges_df)
        .select(source_node, "least")
        .toDF("node", "neighbour")
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges_df).groupBy("node")
    nodes_df = by_node.agg(
        F.min("neighbour").alias("least"), F.count("*").alias("degree")
    )
    return nodes_df.filter("least < node AND degree > 1").count() == 0


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("neighbour", "node"))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges_df, ["node"], {"least": F.min("neighbour")}, "neighbour"
    )
