"""Broadcast and shuffle-based prediction for a fitted forest stored as a table of subtrees.

Each subtree (a row of ``pieces``) is either a top tree (``crowns``) or a branch below one, and is
identified by the ``number`` of its root. Its nodes are stored as parallel arrays, where ``vote``
is the amount added to the total of a row that terminates at that node.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.models.ballots import (
    VOTE_PAGE_SCHEMA,
    to_vote_pages,
    sum_vote_pages,
    explode_vote_pages,
)
from cohortscope.models.blocks import (
    serialize_arrays,
    blocks,
    flatten_list_column,
    deserialize_arrays,
    concat_blocks,
    store_block,
)
from cohortscope.models.nodes import (
    BRANCH,
    LEAF,
    traverse_tree,
    sum_path_votes,
    group_rows_by_node,
)
from cohortscope.models.settings import ForestSettings
from cohortscope.session import (
    broadcast,
    truncate_lineage,
    checkpoint_and_free_shuffles,
)

CROWN = 1
FITTED_NODE = np.dtype(
    [
        ("number", "i8"),
        ("vote", "i8"),
        ("left", "i4"),
        ("feature", "i2"),
        ("threshold", "i2"),
    ]
)
NODE_COLUMNS = FITTED_NODE.names[1:]

# ``branches`` holds the IDs of the nodes that continue in other subtrees, and ``removed`` holds
# the impurity decrease per feature.
PIECE_SCHEMA = (
    "tree int, number long, vote array<long>, left array<int>, feature array<smallint>,"
    " threshold array<smallint>, branches array<long>, removed array<double>"
)

# The rows routed from one block to one branch, with the partial vote from the top tree.
CHUNK_SCHEMA = (
    "tree int, number long, block long, so_far long, keys binary, bins binary"
)
SCORED_BLOCK_ROWS = 400_000


def serialize_subtrees(nodes: np.ndarray, settings: ForestSettings) -> pa.Table:
    """Serialize the nodes to one ``PIECE_SCHEMA`` row per subtree root."""
    order = nodes["root"].argsort(kind="stable")
    sizes = np.bincount(nodes["root"])
    roots = nodes[: len(sizes)]
    local_idx = np.empty(len(nodes), "i4")
    local_idx[order] = np.arange(len(nodes)) - (sizes.cumsum() - sizes).repeat(sizes)
    votes = sum_path_votes(nodes, [settings])[order, 0]
    nodes = nodes.take(order)
    left = np.where(nodes["left"] < 0, nodes["left"], local_idx[nodes["left"].clip(0)])

    branch_nodes = nodes[nodes["left"] == BRANCH]
    n_features = int(nodes["feature"].max()) + 1
    flat_idx = nodes["root"] * n_features + nodes["feature"]
    list_fields = {
        "vote": (votes, sizes),
        "left": (left, sizes),
        "feature": (nodes["feature"], sizes),
        "threshold": (nodes["threshold"], sizes),
        "branches": (
            branch_nodes["number"],
            np.bincount(branch_nodes["root"], minlength=len(roots)),
        ),
        "removed": (
            np.bincount(flat_idx, nodes["removed"], n_features * len(roots)),
            [n_features] * len(roots),
        ),
    }
    columns = {
        name: pa.ListArray.from_arrays(np.cumsum([0, *lengths]), values)
        for name, (values, lengths) in list_fields.items()
    }
    return pa.table({"tree": roots["tree"], "number": roots["number"], **columns})


def estimate_node_bytes(pieces: DataFrame) -> int:
    """Estimate the in-memory size of the nodes within a task, in bytes."""
    return pieces.agg(F.sum(F.array_size("left"))).first()[0] * FITTED_NODE.itemsize


def predict_by_broadcast(pieces: DataFrame, bins: str) -> Column:
    """Return each row's total votes by broadcasting the forest. The caller must check its size."""
    trees_bc = pieces.sparkSession.sparkContext.broadcast(
        list(_assemble_trees(pieces.toArrow()))
    )

    @F.arrow_udf("bigint")
    def sum_votes(rows: pa.Array) -> pa.Array:
        is_null = rows.is_null().to_numpy(zero_copy_only=False)
        total = np.zeros(len(rows), "i8")
        if n_valid := len(rows) - rows.null_count:
            valid_bins = flatten_list_column(rows).reshape(n_valid, -1)
            total[~is_null] = sum(
                tree["vote"][traverse_tree(tree, valid_bins)] for tree in trees_bc.value
            )
        return pa.array(total, mask=is_null)

    return sum_votes(bins)


def predict_by_shuffle(
    df: DataFrame, pieces: DataFrame, bins: str, task_rows: int
) -> DataFrame:
    """Add ``_votes`` one ``wave`` at a time: broadcast the top trees, shuffle rows to branches."""
    indexed_df = truncate_lineage(
        df.withColumn("_row", F.monotonically_increasing_id())
    )
    valid_df = indexed_df.dropna(subset=bins).select("_row", bins).toDF("key", "bins")
    serialized_df = valid_df.mapInArrow(
        lambda batches: map(store_block, blocks(batches, SCORED_BLOCK_ROWS)),
        "key binary, bins binary",
    )
    blocks_df = truncate_lineage(serialized_df)
    totals = []
    for wave in range(pieces.agg(F.max("wave")).first()[0] + 1):
        wave_df = pieces.filter(F.col("wave") == wave)
        top_trees = list(
            _deserialize_subtrees(wave_df.filter(F.col("number") == CROWN).toArrow())
        )
        with broadcast(df.sparkSession, top_trees) as top_trees_bc:
            branch_votes_df = _branch_votes(
                blocks_df,
                top_trees_bc,
                wave_df.filter(F.col("number") != CROWN),
                task_rows,
            )
            pages_df = reduce(
                DataFrame.union,
                totals,
                _top_tree_votes(blocks_df, top_trees_bc).union(branch_votes_df),
            )
            totals = [checkpoint_and_free_shuffles(sum_vote_pages(pages_df, 1))]
    votes_df = (
        explode_vote_pages(totals[0], 1).select("row", "votes_0").toDF("_row", "_votes")
    )
    return indexed_df.join(votes_df.hint("merge"), "_row", "left").drop("_row")


def _deserialize_subtrees(pieces: pa.Table) -> Iterator[tuple[int, int, np.ndarray]]:
    for subtree in pieces.select(
        ["tree", "number", "branches", *NODE_COLUMNS]
    ).to_struct_array():
        nodes = np.zeros(len(subtree["left"]), FITTED_NODE)
        for name in NODE_COLUMNS:
            nodes[name] = subtree[name].values
        nodes["number"][nodes["left"] == BRANCH] = subtree["branches"].values
        yield subtree["tree"].as_py(), subtree["number"].as_py(), nodes


def _assemble_trees(pieces: pa.Table) -> Iterator[np.ndarray]:
    """Merge each top tree with its branches, so a full tree can be traversed in one pass."""
    subtrees = list(_deserialize_subtrees(pieces))
    branches = {(tree, root_id): nodes for tree, root_id, nodes in subtrees}
    for tree, top_tree in (
        (tree, nodes) for tree, root_id, nodes in subtrees if root_id == CROWN
    ):
        node_arrays, size = [top_tree], len(top_tree)
        for node_idx in np.flatnonzero(top_tree["left"] == BRANCH):
            nodes = branches[tree, top_tree["number"][node_idx]]
            nodes["left"][nodes["left"] >= 0] += size - 1
            nodes["vote"] += top_tree["vote"][node_idx]
            top_tree[node_idx], size = nodes[0], size + len(nodes) - 1
            node_arrays.append(nodes[1:])
        yield np.concatenate(node_arrays)


def _route_blocks(
    crowns: Broadcast, end: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[
    tuple[dict[str, np.ndarray], Iterator[tuple[int, np.ndarray, list[np.ndarray]]]]
]:
    """Yield each block with its rows grouped by top tree and terminal node of type ``end``."""

    def route_block(
        block: dict[str, np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        row_idx = np.arange(len(block["key"]))
        for tree, _, nodes in crowns.value:
            if rows_by_node := dict(
                group_rows_by_node(nodes, nodes["left"] == end, block["bins"], row_idx)
            ):
                yield tree, nodes[list(rows_by_node)], list(rows_by_node.values())

    for batch in batches:
        for i in range(len(batch)):
            yield from (
                (block, route_block(block))
                for block in concat_blocks([batch.slice(i, 1)])
            )


def _top_tree_votes(rows: DataFrame, crowns: Broadcast) -> DataFrame:
    """Return vote pages for top-tree leaves. Rows routed to a branch carry their vote there."""

    def score_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, routes in _route_blocks(crowns, LEAF, batches):
            votes = np.zeros(len(block["key"]), "i8")
            for _, leaves, row_groups in routes:
                for leaf_vote, row_idx in zip(leaves["vote"], row_groups):
                    votes[row_idx] += leaf_vote
            yield to_vote_pages(block["key"], votes)

    return rows.mapInArrow(score_blocks, VOTE_PAGE_SCHEMA)


def _branch_votes(
    rows: DataFrame, crowns: Broadcast, pieces: DataFrame, task_rows: int
) -> DataFrame:
    """Cogroup rows with their branch and score them. Skewed branches are salted across tasks."""

    def build_branch_keys(tree: int, roots: np.ndarray) -> dict[str, np.ndarray]:
        return {"tree": np.full(len(roots), tree, "i4"), "number": roots["number"]}

    def count_branch_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, routes in _route_blocks(crowns, BRANCH, batches):
            for tree, roots, row_groups in routes:
                yield pa.record_batch(
                    {
                        **build_branch_keys(tree, roots),
                        "size": list(map(len, row_groups)),
                    }
                )

    def emit_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, routes in _route_blocks(crowns, BRANCH, batches):
            row_major_bins = np.ascontiguousarray(block["bins"].T)
            for tree, roots, row_groups in routes:
                chunks = {
                    "block": np.full(len(roots), block["key"][0]),
                    "so_far": roots["vote"],
                    "keys": serialize_arrays(
                        block["key"].take(row_idx) for row_idx in row_groups
                    ),
                    "bins": serialize_arrays(
                        row_major_bins.take(row_idx, axis=0) for row_idx in row_groups
                    ),
                }
                yield pa.record_batch(build_branch_keys(tree, roots) | chunks)

    def score_branch(chunks: pa.Table, subtree: pa.Table) -> pa.Table:
        keys = votes = np.zeros(0, "i8")
        if len(chunks):
            ((_, _, nodes),) = _deserialize_subtrees(subtree)
            keys = np.concatenate(deserialize_arrays(chunks["keys"], "i8"))
            bins = np.concatenate(deserialize_arrays(chunks["bins"], "i2")).reshape(
                len(keys), -1
            )
            votes = (
                chunks["so_far"][0].as_py() + nodes["vote"][traverse_tree(nodes, bins)]
            )
        return pa.table(to_vote_pages(keys, votes))

    join_keys = ["tree", "number"]
    chunks_df = rows.mapInArrow(emit_chunks, CHUNK_SCHEMA)
    sizes_df = rows.mapInArrow(count_branch_rows, "tree int, number long, size long")
    n_salts = F.ceil(F.sum("size") / task_rows).alias("copies")
    salt_counts_df = F.broadcast(
        checkpoint_and_free_shuffles(sizes_df.groupBy(*join_keys).agg(n_salts))
    )
    salt = F.pmod(F.xxhash64("block"), F.col("copies"))
    all_salts = F.explode(F.expr("sequence(0L, copies - 1)"))
    salted_df = chunks_df.join(salt_counts_df, join_keys).withColumn("copy", salt)
    replicated_df = pieces.join(salt_counts_df, join_keys).withColumn("copy", all_salts)
    left, right = (
        df.drop("copies").groupBy(*join_keys, "copy")
        for df in (salted_df, replicated_df)
    )
    return left.cogroup(right).applyInArrow(score_branch, VOTE_PAGE_SCHEMA)
