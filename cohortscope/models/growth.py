"""Distributed training of Gini forests, based on PLANET (Panda et al., VLDB 2009).

A tree's upper levels, its *top tree* (``crown`` in schemas and fields), take one Spark job each:
rows stay in their partitions, tasks build histograms by node, feature and bin, and an aggregation
picks the splits. Once a node holds only a small fraction of the table, it is marked ``BRANCH``: its
rows are shuffled to one task, which grows the *subtree* locally, unless so few levels remain that
counting in place is cheaper. Both phases evaluate every bin and choose the same splits. All trees
are trained this way, regardless of data size.

The top trees of a *batch* of trees, across all folds, share the same scans, and their subtrees are
then grown in *waves*. A wave's shuffle files and broadcasts are released before the next begins, so
neither grows with the number of trees. Batches do not shrink as the table grows, so a larger table
does not need more scans per level.

MLlib's forest is not used because it keeps the whole model in one JVM, has no minimum size for a
split, and cannot score grid search candidates from shared trees.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.models.binning import Binning
from cohortscope.models.blocks import (
    serialize_arrays,
    blocks,
    deserialize_arrays,
    concat_blocks,
    pack_bins,
    store_block,
    unpack_bins,
)
from cohortscope.models.branches import (
    HeldOutRows,
    build_histograms,
    count_by_group,
    grow_subtrees,
)
from cohortscope.models.draws import (
    bootstrap_hashes,
    bootstrap_weights,
    feature_permutations,
    hashes_to_weights,
)
from cohortscope.models.nodes import (
    BRANCH,
    COUNT_FIELDS,
    LEAF,
    Splits,
    SplitRules,
    traverse_tree,
    make_leaf_nodes,
    group_rows_by_node,
    share,
)
from cohortscope.models.settings import ForestSettings
from cohortscope.models.splits import cheapest_bin_splits
from cohortscope.session import broadcast, cached, checkpoint_and_free_shuffles

FOREST_BINS = 1024
NO_FOLD = -1
BLOCK_SCHEMA = "key binary, fold binary, bins binary, kinds binary"
SENT_SCHEMA = (
    "tree int, held_out int, number long, keys binary, bins binary, kinds binary"
)
COUNT_SCHEMA = (
    "crown int, place int, slot int,"
    " bin array<int>, rows array<int>, weight array<int>, positive array<int>"
)

# Target minimum and maximum rows per task when spreading histogram work across all cores.
ROWS_WORTH_A_TASK = 4000
MOST_ROWS_PER_TASK = 1_000_000

# A tree batch caches one byte per row and tree, so only small tables may use the larger size.
TREES_PER_STAND, MOST_TREES_PER_STAND = 64, 256

# Nodes with this many rows in a task are fastest to count one at a time, and smaller ones together.
LARGE_NODE_ROWS = 2500

# Emitting one node's histograms costs a task about as much as shuffling this many rows.
ROWS_WORTH_A_NODE = 250

# Subtrees are grown in bundles of about this many rows to amortize the per-level overhead.
BUNDLE_ROWS = 100_000


class MemoryLimits(NamedTuple):
    """Memory limits. They affect where the work runs, never the resulting model.

    Attributes:
        branch_rows: Maximum number of training rows in a subtree.
        branch_share: Maximum fraction of all training rows in a subtree.
        crown_nodes: Node count beyond which a top tree continues in separate broadcasts.
        wave_rows: Maximum number of (tree, row) pairs that a wave shuffles per core.
        model_bytes: Maximum size of a fitted forest that is broadcast for scoring, not joined.
    """

    branch_rows: int = 100_000
    branch_share: float = 0.125
    crown_nodes: int = 500_000
    wave_rows: int = 2**23
    model_bytes: int = 64 * 2**20


class TopTree(NamedTuple):
    """The upper nodes of a tree trained without the ``held_out`` fold."""

    tree: int
    held_out: int
    nodes: np.ndarray

    @property
    def n_sent(self) -> int:
        """The number of training rows to shuffle to this tree's subtrees."""
        return int(self.nodes["rows"][self.nodes["left"] == BRANCH].sum())


# Called with the nodes of completed subtrees and their held-out rows, already routed to leaves.
SubtreeCallback = Callable[[np.ndarray, HeldOutRows], pa.Table]


@dataclass(frozen=True)
class Grower:
    """Checkpointed, binned training rows, from which any number of forests can be trained.

    Sampling depends on a row's ``key``. Tasks use the generated ``row`` ID to route its votes.
    """

    rows: DataFrame
    n_rows: int
    binning: Binning
    orders: np.ndarray
    seed: int
    limits: MemoryLimits

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        seed: int,
        limits: MemoryLimits = MemoryLimits(),
        max_bins: int = FOREST_BINS,
    ) -> "Grower":
        """Build from rows with a unique ``key``, finite ``features``, ``label`` and optional ``fold``."""
        spark = rows.sparkSession
        fold = F.col("fold") if "fold" in rows.columns else F.lit(0)
        n_rows = rows.count()
        binning = Binning.learn(rows, max_bins)
        binned_df = binning.apply(rows).select(
            "key", "label", fold.alias("fold"), "bins"
        )
        n_cores = spark.sparkContext.defaultParallelism
        parallelism = min(n_cores, n_rows // ROWS_WORTH_A_TASK)
        n_partitions = max(
            2, parallelism * math.ceil(n_rows / (n_cores * MOST_ROWS_PER_TASK))
        )
        permutations = feature_permutations(spark, len(binning.edges) or 1, seed)
        partitioned_df = binned_df.repartition(n_partitions, "key").withColumn(
            "row", F.monotonically_increasing_id()
        )
        return cls(
            checkpoint_and_free_shuffles(partitioned_df),
            n_rows,
            binning,
            permutations,
            seed,
            limits,
        )

    @property
    def branch_rows(self) -> float:
        """The maximum number of training rows in a subtree grown by a single task."""
        return min(self.limits.branch_rows, self.limits.branch_share * self.n_rows)

    def waves(
        self, settings: ForestSettings, folds: Sequence[int] = (NO_FOLD,)
    ) -> Iterator["Wave"]:
        """Grow the top trees of one forest per fold. A wave is valid until the next is requested."""
        settings.validate()
        batch_size = self._trees_per_stand(settings, len(folds))
        bin_bits = [len(edges).bit_length() for edges in self.binning.edges]
        for first_tree in range(0, settings.n_estimators, batch_size):
            trees = range(
                first_tree, min(first_tree + batch_size, settings.n_estimators)
            )
            weighted_df = self._with_draws(trees, settings.bootstrap)
            with cached(
                weighted_df.mapInArrow(_store_blocks, BLOCK_SCHEMA)
            ) as blocks_df:
                context = _Plot(SplitRules(settings, self.orders), first_tree, bin_bits)
                roots = [
                    TopTree(tree, fold, _placeholder_root(tree))
                    for tree in trees
                    for fold in folds
                ]
                for completed_trees in self._grow_crowns(blocks_df, context, roots):
                    for top_trees in self._deal_into_waves(completed_trees):
                        with broadcast(blocks_df.sparkSession, top_trees) as trees_bc:
                            yield Wave(blocks_df, context, top_trees, trees_bc)

    def _with_draws(self, trees: range, bootstrap: bool) -> DataFrame:
        """Add the per-tree sample ``weights``, or the hashes (``lots``) they are derived from."""
        if not bootstrap:
            return self.rows.withColumn("weights", F.array(F.lit(1).cast("tinyint")))
        key = F.col("key")
        if len(trees) > TREES_PER_STAND:
            return self.rows.withColumn(
                "weights", bootstrap_weights(key, trees, self.seed)
            )
        return self.rows.withColumn("lots", bootstrap_hashes(key, trees, self.seed))

    @property
    def _wave_rows(self) -> int:
        return (
            self.limits.wave_rows
            * self.rows.sparkSession.sparkContext.defaultParallelism
        )

    @cached_property
    def _node_rows(self) -> int:
        """The number of rows that cost as much to shuffle as counting one node in place."""
        return ROWS_WORTH_A_NODE * self.rows.rdd.getNumPartitions()

    def _trees_per_stand(self, settings: ForestSettings, n_folds: int) -> int:
        trees_per_wave = self._wave_rows // max(self.n_rows * n_folds, 1)
        trees_per_scan = min(TREES_PER_STAND, self.n_rows // ROWS_WORTH_A_TASK)
        trees_per_broadcast = self.limits.crown_nodes // (
            self._likely_crown_nodes(settings) * n_folds
        )
        max_trees = min(
            max(1, trees_per_wave, min(trees_per_scan, trees_per_broadcast)),
            MOST_TREES_PER_STAND,
        )
        return math.ceil(
            settings.n_estimators / math.ceil(settings.n_estimators / max_trees)
        )

    def _likely_crown_nodes(self, settings: ForestSettings) -> int:
        """Estimate a top tree's node count. Uneven splits make it about twice a balanced tree's."""
        estimated_nodes = 8 * math.ceil((self.n_rows + 1) / max(self.branch_rows, 1))
        full_tree_nodes = 2 ** (settings.depth_limit + 1)
        skips_shuffle = full_tree_nodes * self._node_rows < 8 * self.n_rows
        return (
            full_tree_nodes if skips_shuffle else min(estimated_nodes, full_tree_nodes)
        )

    def _deal_into_waves(self, top_trees: list[TopTree]) -> Iterator[list[TopTree]]:
        """Group consecutive top trees into waves whose subtree rows fit the shuffle limit."""
        wave = []
        n_shuffle_rows = 0
        max_rows = self._wave_rows
        for top_tree in top_trees:
            if wave and n_shuffle_rows + top_tree.n_sent > max_rows:
                yield wave
                wave, n_shuffle_rows = [], 0
            wave.append(top_tree)
            n_shuffle_rows += top_tree.n_sent
        yield wave

    def _grow_crowns(
        self, rows: DataFrame, context: "_Plot", roots: list[TopTree]
    ) -> Iterator[list[TopTree]]:
        """Split level by level until every open node is small enough to grow as a local subtree."""
        pending = [roots]
        max_nodes = self.limits.crown_nodes
        while pending:
            top_trees = self._split_level(rows, context, pending.pop())
            while (
                context.growing(top_trees)
                and sum(len(top_tree.nodes) for top_tree in top_trees) < max_nodes
            ):
                top_trees = self._split_level(rows, context, top_trees)
            # Nodes still open at the node limit continue in top trees pruned to just their paths.
            for tree_idx in context.growing(top_trees):
                top_tree = top_trees[tree_idx]
                open_idx = np.flatnonzero(context.rules.is_open(top_tree.nodes))
                for chunk in np.array_split(open_idx, min(len(open_idx), 8)):
                    pending.append(
                        [
                            top_tree._replace(
                                nodes=_prune_to_paths(top_tree.nodes, chunk)
                            )
                        ]
                    )
            yield top_trees

    def _split_level(
        self, rows: DataFrame, context: "_Plot", top_trees: list[TopTree]
    ) -> list[TopTree]:
        """Split all open nodes of all top trees in one pass over the rows."""
        active_trees = {
            tree_idx: top_trees[tree_idx] for tree_idx in context.growing(top_trees)
        }
        with broadcast(rows.sparkSession, active_trees) as trees_bc:
            histograms_df = rows.mapInArrow(
                lambda batches: context.count(trees_bc.value, batches), COUNT_SCHEMA
            )
            best = cheapest_bin_splits(
                _merge_node_histograms(histograms_df),
                ["crown", "place"],
                context.rules.settings.min_samples_leaf,
            )
            best = best.toArrow().sort_by(
                [("crown", "ascending"), ("place", "ascending")]
            )

        counts = [
            np.array([best[f"{name}_{suffix}"] for name in COUNT_FIELDS])
            for suffix in ("total", "so_far")
        ]
        all_splits = Splits(
            *[best[name].to_numpy() for name in ("place", "slot", "threshold")], *counts
        )
        offsets = np.searchsorted(
            best["crown"].to_numpy(), [*active_trees, len(top_trees)]
        )
        updated_trees = list(top_trees)
        subtree_limits = (self._node_rows, self.branch_rows)
        for (tree_idx, top_tree), (start, end) in zip(
            active_trees.items(), pairwise(offsets)
        ):
            splits = Splits(*[column[..., start:end] for column in all_splits])
            nodes = _expand_level(
                top_tree.nodes, splits, context.rules, *subtree_limits
            )
            updated_trees[tree_idx] = top_tree._replace(nodes=nodes)
        return updated_trees


@dataclass(frozen=True)
class Wave:
    """A group of completed top trees and the cached row blocks they were trained on."""

    rows: DataFrame
    plot: "_Plot"
    crowns: list[TopTree]
    shared: Broadcast

    def grow_branches(self, callback: SubtreeCallback, schema: str) -> DataFrame:
        """Shuffle each subtree's rows to one task, grow it there and return the ``callback`` output."""
        context = self.plot
        trees_bc = self.shared
        spark = self.rows.sparkSession
        chunks_df = self.rows.mapInArrow(
            lambda batches: context.send(trees_bc.value, batches), SENT_SCHEMA
        )
        n_shuffle_rows = sum(top_tree.n_sent for top_tree in self.crowns)
        n_tasks = 2 * spark.sparkContext.defaultParallelism
        n_tasks = max(n_tasks, math.ceil(n_shuffle_rows / MOST_ROWS_PER_TASK))
        n_bundles = n_tasks * max(1, round(n_shuffle_rows / (n_tasks * BUNDLE_ROWS)))

        bundle = F.pmod(F.xxhash64("tree", "held_out", "number"), F.lit(n_bundles))
        assigned_df = chunks_df.withColumns(
            {"task": (bundle % n_tasks).cast("int"), "bundle": bundle}
        )
        partitioned_df = assigned_df.filter(F.lit(n_shuffle_rows > 0)).repartitionById(
            n_tasks, "task"
        )
        grouped = partitioned_df.groupBy("task", "bundle")
        return grouped.applyInArrow(lambda rows: context.finish(rows, callback), schema)


class _Plot(NamedTuple):
    """The training context sent to a wave's tasks, with the steps they run on the executors."""

    rules: SplitRules
    first_tree: int
    bin_bits: list[int]

    def growing(self, top_trees: list[TopTree]) -> list[int]:
        return [
            i
            for i, top_tree in enumerate(top_trees)
            if self.rules.is_open(top_tree.nodes).any()
        ]

    def kinds(self, block: dict[str, np.ndarray], top_tree: TopTree) -> np.ndarray:
        """Return each row's kind for a top tree, or 0 if the row is not in its training sample."""
        tree_offset = (
            top_tree.tree - self.first_tree if self.rules.settings.bootstrap else 0
        )
        return block["kinds"][tree_offset] * (block["fold"] != top_tree.held_out)

    def count(
        self, top_trees: dict[int, TopTree], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield this partition's histograms, one for each open node and feature slot."""
        for block in concat_blocks(batches):
            columns = block["bins"]
            row_bins = np.ascontiguousarray(block["bins"].T)
            widths = columns.max(axis=1).astype(np.intp) + 1
            for tree_idx, top_tree in top_trees.items():
                nodes = top_tree.nodes
                kinds = self.kinds(block, top_tree)
                if self.rules.is_open(nodes).sum() * LARGE_NODE_ROWS <= len(kinds):
                    cells = self._count_each_node(
                        nodes, columns, kinds, widths.tolist()
                    )
                else:
                    cells = self._count_all_nodes(nodes, row_bins, kinds, widths)
                if cells:
                    yield _to_histogram_batch(tree_idx, cells)

    def _count_each_node(
        self,
        nodes: np.ndarray,
        columns: np.ndarray,
        kinds: np.ndarray,
        widths: list[int],
    ) -> list[np.ndarray]:
        features = self.rules.drawn_features(nodes)
        is_open = self.rules.is_open(nodes)
        cells = []
        for node_idx, rows in group_rows_by_node(
            nodes, is_open, columns, np.flatnonzero(kinds > 0)
        ):
            node_kinds = kinds.take(rows)
            for slot, feature in enumerate(features[node_idx].tolist()):
                table = np.empty((6, widths[feature]), "i4")
                table[0], table[1], table[2] = (
                    node_idx,
                    slot,
                    np.arange(widths[feature]),
                )
                table[3:] = count_by_group(
                    columns[feature].take(rows), node_kinds, widths[feature]
                )
                cells.append(table.compress(table[3], axis=1))
        return list(np.hstack(cells)) if cells else []

    def _count_all_nodes(
        self, nodes: np.ndarray, bins: np.ndarray, kinds: np.ndarray, widths: np.ndarray
    ) -> list[np.ndarray]:
        is_open = self.rules.is_open(nodes)
        sampled_rows = np.flatnonzero(kinds > 0)
        bins, kinds = bins.take(sampled_rows, axis=0), kinds.take(sampled_rows)
        row_nodes = np.where(is_open, is_open.cumsum() - 1, -1).take(
            traverse_tree(nodes, bins)
        )
        if not len(active_rows := np.flatnonzero(row_nodes >= 0)):
            return []
        if len(active_rows) < len(row_nodes):
            row_nodes, bins, kinds = (
                arr.take(active_rows, axis=0) for arr in (row_nodes, bins, kinds)
            )
        features = self.rules.drawn_features(nodes[is_open])
        cell_nodes, *cells = build_histograms(features, row_nodes, bins, kinds, widths)
        return [np.flatnonzero(is_open).take(cell_nodes), *cells]

    def send(
        self, top_trees: list[TopTree], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield this partition's rows by subtree. Held-out rows have kind 0; only they carry keys."""
        for block in concat_blocks(batches):
            keys, packed_bins = block["key"], pack_bins(block["bins"], self.bin_bits)
            for top_tree in (top_tree for top_tree in top_trees if top_tree.n_sent):
                kinds, is_held_out = (
                    self.kinds(block, top_tree),
                    block["fold"] == top_tree.held_out,
                )
                nodes = top_tree.nodes
                selected_rows = np.flatnonzero((kinds > 0) | is_held_out)
                rows_by_node = dict(
                    group_rows_by_node(
                        nodes, nodes["left"] == BRANCH, block["bins"], selected_rows
                    )
                )
                groups = rows_by_node.values()
                yield pa.record_batch(
                    {
                        "tree": np.full(len(groups), top_tree.tree, "i4"),
                        "held_out": np.full(len(groups), top_tree.held_out, "i4"),
                        "number": nodes["number"][list(rows_by_node)],
                        "keys": serialize_arrays(
                            keys[rows.compress(is_held_out[rows])] for rows in groups
                        ),
                        "bins": serialize_arrays(
                            packed_bins.take(rows, axis=0) for rows in groups
                        ),
                        "kinds": serialize_arrays(kinds.take(rows) for rows in groups),
                    }
                )

    def finish(self, chunks: pa.Table, callback: SubtreeCallback) -> pa.Table:
        """Grow the subtrees of one bundle and pass them to ``callback``."""
        chunk_keys = np.column_stack(
            [chunks[name] for name in ("tree", "number", "held_out")]
        )
        subtrees, chunk_roots = np.unique(chunk_keys, axis=0, return_inverse=True)
        kinds = deserialize_arrays(chunks["kinds"], "u1")
        row_nodes, kinds = chunk_roots.repeat(
            [len(arr) for arr in kinds]
        ), np.concatenate(kinds)
        keys = np.concatenate(deserialize_arrays(chunks["keys"], "i8"))
        packed_bins = np.concatenate(deserialize_arrays(chunks["bins"], "u2")).reshape(
            len(kinds), -1
        )
        bins = unpack_bins(packed_bins, self.bin_bits)

        held_out = HeldOutRows(
            keys, *(arr.compress(kinds == 0, axis=0) for arr in (bins, row_nodes))
        )
        row_nodes, bins, kinds = [
            arr.compress(kinds > 0, axis=0) for arr in (row_nodes, bins, kinds)
        ]
        roots = make_leaf_nodes(
            subtrees[:, 0],
            subtrees[:, 1],
            count_by_group(row_nodes, kinds, len(subtrees)),
        )
        # A tree with a held-out fold is only needed for its predictions on that fold.
        eval_rows = None if (subtrees[:, 2] == NO_FOLD).any() else held_out
        return callback(
            grow_subtrees(self.rules, roots, row_nodes, bins, kinds, eval_rows),
            held_out,
        )


def _store_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        weights = (
            hashes_to_weights(block["lots"]) if "lots" in block else block["weights"]
        )
        kinds = (2 * weights + block["label"].astype("i1")[:, None]) * (weights > 0)
        yield store_block(
            {
                "key": block["row"],
                "fold": block["fold"],
                "bins": block["bins"],
                "kinds": kinds,
            }
        )


def _to_histogram_batch(tree_idx: int, cells: list[np.ndarray]) -> pa.RecordBatch:
    """Build a ``COUNT_SCHEMA`` batch. The cells of each node and slot must be contiguous."""
    node_idx, slot, *bin_cols = np.array(cells, "i4")
    starts = np.flatnonzero(np.diff(node_idx, prepend=-1) | np.diff(slot, prepend=-1))
    offsets = np.append(starts, len(node_idx)).astype("i4")
    key_cols = [np.full(len(starts), tree_idx, "i4"), node_idx[starts], slot[starts]]
    list_cols = [pa.ListArray.from_arrays(offsets, column) for column in bin_cols]
    return pa.record_batch(
        [*key_cols, *list_cols], ["crown", "place", "slot", "bin", *COUNT_FIELDS]
    )


def _merge_node_histograms(histograms_df: DataFrame) -> DataFrame:
    """Repartition the partial histograms by node, then explode them to one row per bin.

    The explode comes after the shuffle because every task emits histograms for every node, and the
    numbers of tasks and nodes both grow with the table.
    """
    partitioned_df = histograms_df.repartition("crown", "place")
    key_cols = ["crown", "place", "slot"]
    exploded_df = partitioned_df.select(
        *key_cols, *COUNT_FIELDS, F.posexplode("bin").alias("cell", "bin")
    )
    return exploded_df.select(
        *key_cols, "bin", *[F.get(name, "cell").alias(name) for name in COUNT_FIELDS]
    )


def _placeholder_root(tree: int) -> np.ndarray:
    """Create a root whose dummy counts look large and impure until the first level computes them."""
    return make_leaf_nodes(tree, 1, np.array([[np.iinfo("i8").max], [2], [1]]))


def _expand_level(
    nodes: np.ndarray,
    splits: Splits,
    rules: SplitRules,
    node_cost_rows: int,
    branch_rows: float,
) -> np.ndarray:
    """Add one level to a top tree, marking small open nodes as ``BRANCH`` to be grown locally."""
    if len(nodes) == 1 and not nodes["tried"][0]:
        counts = splits.counts.sum(axis=1, keepdims=True)
        nodes = make_leaf_nodes(nodes["tree"], 1, counts)
        nodes["vote"] = share(counts)
        if not rules.is_open(nodes)[0]:
            return nodes
    children = rules.split(
        nodes, splits, rules.drawn_features(nodes.take(splits.places))
    )
    remaining_depth = rules.settings.depth_limit - np.floor(np.log2(children["number"]))
    should_shuffle = children["rows"] <= np.minimum(
        node_cost_rows * (2**remaining_depth - 1), branch_rows
    )
    children["left"][rules.is_open(children) & should_shuffle] = BRANCH
    return np.concatenate([nodes, children], dtype=nodes.dtype)


def _prune_to_paths(nodes: np.ndarray, target_idx: np.ndarray) -> np.ndarray:
    """Prune to the paths to ``target_idx``, zeroing votes and gains to avoid double counting."""
    targets = nodes["number"][target_idx]
    ancestors = np.unique(targets[:, None] >> np.arange(1, 64))
    paths = np.sort(nodes[np.isin(nodes["number"] >> 1, ancestors)], order="number")
    first_child = np.searchsorted(paths["number"] >> 1, paths["number"])
    paths["left"] = np.where(np.isin(paths["number"], ancestors), first_child, LEAF)
    paths["tried"][~np.isin(paths["number"], targets)] = np.iinfo("i2").max
    paths["vote"] = paths["removed"] = 0
    return paths
