"""Task-local tree training: build histograms from binned rows and grow small subtrees."""

from typing import NamedTuple

import numpy as np

from cohortscope.models.blocks import PackedRows
from cohortscope.models.draws import MAX_WEIGHT
from cohortscope.models.nodes import (
    COUNT_FIELDS,
    NODE_DTYPE,
    Splits,
    SplitRules,
    impurity,
)

# A row's *kind* is ``2 * weight + label``, which fully determines its ``COUNT_FIELDS`` values.
N_KINDS = 2 * (MAX_WEIGHT + 1)
KIND_COUNTS = np.array(
    [(w > 0, w, w * label) for w in range(MAX_WEIGHT + 1) for label in (0, 1)]
)
KIND_BITS = (N_KINDS - 1).bit_length()


class HeldOutRows(NamedTuple):
    """Rows excluded from training some subtrees. ``places`` holds each row's current node index."""

    keys: np.ndarray
    bins: np.ndarray
    places: np.ndarray


def count_by_group(groups: np.ndarray, kinds: np.ndarray, n_groups: int) -> np.ndarray:
    """Aggregate the rows into ``COUNT_FIELDS`` totals for each group."""
    cells = groups.astype(np.min_scalar_type(n_groups * N_KINDS)) * N_KINDS + kinds
    return (
        np.bincount(cells, minlength=n_groups * N_KINDS).reshape(-1, N_KINDS)
        @ KIND_COUNTS
    ).T


def build_histograms(
    features: np.ndarray,
    owners: np.ndarray,
    bins: np.ndarray,
    kinds: np.ndarray,
    widths: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Build a histogram for each node's candidate ``features``. ``owners`` maps rows to nodes.

    Returns the node index, feature slot, bin and ``COUNT_FIELDS`` of each non-empty cell, in order.
    """
    by_slot = features.T.astype(np.intp, order="C")
    offsets = bins.shape[1] * np.arange(len(bins))
    own_bins = [bins.take(offsets + feature.take(owners)) for feature in by_slot]
    bin_ids, cum_counts = _cumulative_histogram(
        owners, own_bins, kinds, widths.take(by_slot)
    )
    sizes = np.tile(np.bincount(owners, minlength=len(features)), len(by_slot))
    slot, node_idx = np.divmod(
        sizes.cumsum().searchsorted(cum_counts[0]), len(features)
    )
    return node_idx, slot, bin_ids, *np.diff(cum_counts, prepend=0)


def grow_subtrees(
    rules: SplitRules,
    roots: np.ndarray,
    owners: np.ndarray,
    bins: np.ndarray,
    kinds: np.ndarray,
    held_out: HeldOutRows | None = None,
) -> np.ndarray:
    """Grow the subtrees under ``roots`` breadth-first from all of their training rows.

    Each node's rows are kept contiguous so that every level reads them sequentially. Pass
    ``held_out`` if the subtrees are only needed to score those rows: they are routed to their
    leaves during training, and nodes that none of them reach are not split.
    """
    nodes = np.empty(2 * len(bins), NODE_DTYPE)
    n_nodes = len(roots)
    frontier = np.arange(len(roots))
    nodes[:n_nodes], nodes["root"][:n_nodes] = roots, frontier
    order = owners.astype(np.min_scalar_type(n_nodes)).argsort(kind="stable")
    rows = PackedRows.of(bins, kinds).take(order)
    active_rows = np.arange(0 if held_out is None else len(held_out.keys))
    while len(frontier):
        level = nodes.take(frontier)
        features, sizes = rules.drawn_features(level), np.ascontiguousarray(
            level["rows"]
        )
        own_bins = [rows.bins(feature, sizes) for feature in features.T]
        owners = np.arange(len(level)).repeat(sizes)
        histogram = _cumulative_histogram(
            owners, own_bins, rows.kinds, rows.widths.take(features.T)
        )
        splits = Splits(
            frontier,
            *_find_best_splits(*histogram, level, rules.settings.min_samples_leaf),
        )
        children = rules.split(nodes[:n_nodes], splits, features)
        nodes[n_nodes : n_nodes + len(children)], n_nodes = children, n_nodes + len(
            children
        )

        # A node with no valid split is requeued as its own left child to try other features.
        has_split = splits.threshold >= 0
        left = nodes["left"][frontier]
        child_idx = np.array([np.where(has_split, left, frontier), left + 1])
        is_open = rules.is_open(nodes.take(child_idx))
        is_open[1] &= has_split
        feature = features[np.arange(len(level)), splits.slot].astype(np.intp)
        threshold = np.where(has_split, splits.threshold, np.iinfo("i2").max).astype(
            "i2"
        )
        if held_out is not None:
            active_rows = _route_to_children(
                held_out, active_rows, feature, threshold, child_idx, is_open
            )

        goes_right = rows.bins(feature, sizes) > threshold.repeat(sizes)
        row_masks = is_open.repeat(sizes, axis=1) & [~goes_right, goes_right]
        frontier, rows = child_idx[is_open], rows.take(
            np.concatenate(list(map(np.flatnonzero, row_masks)))
        )
    return nodes[:n_nodes]


def _route_to_children(
    rows: HeldOutRows,
    active_rows: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    child_idx: np.ndarray,
    is_open: np.ndarray,
) -> np.ndarray:
    """Route ``active_rows`` down a level, close children that get none, and return those still active.

    Until a row reaches its leaf, its ``places`` entry indexes the frontier, not the node array.
    """
    positions = rows.places[active_rows]
    goes_right = rows.bins.take(
        active_rows * rows.bins.shape[1] + feature[positions]
    ) > threshold.take(positions)
    positions += len(feature) * goes_right
    is_open &= np.bincount(positions, minlength=is_open.size).reshape(is_open.shape) > 0
    rows.places[active_rows] = np.where(
        is_open.ravel(), is_open.cumsum() - 1, child_idx.ravel()
    )[positions]
    return active_rows[np.flatnonzero(is_open.take(positions))]


def _cumulative_histogram(
    owners: np.ndarray,
    own_bins: list[np.ndarray],
    kinds: np.ndarray,
    widths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty bins, ordered by slot and node, and cumulative counts across them all."""
    is_dense = widths.sum() <= len(widths) * len(owners)
    histogram_fn = _tally_in_table if is_dense else _tally_by_sorting
    return histogram_fn(owners, own_bins, kinds, widths)


def _tally_in_table(
    owners: np.ndarray,
    own_bins: list[np.ndarray],
    kinds: np.ndarray,
    widths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Count in a dense (node, bin, label) table. Suits nodes with more rows than bins."""
    increments = _pack_count_pair(1, kinds >> 1)
    labels = (kinds & 1).astype("u2")
    bins = []
    counts = []
    for slot_bins, width in zip(own_bins, widths):
        offsets = np.append(0, width.cumsum())
        cells = (2 * offsets)[owners]
        table = np.zeros(2 * offsets[-1], "i8")
        cells += 2 * slot_bins.astype("u2") + labels
        np.add.at(table, cells, increments)
        totals = table[::2] + table[1::2]
        non_empty = np.flatnonzero(totals > 0)
        counts.append([totals[non_empty], table[1::2][non_empty]])
        bins.append(
            non_empty - offsets[:-1].repeat(np.diff(non_empty.searchsorted(offsets)))
        )
    totals, positives = (
        np.concatenate(parts).cumsum().view("i4") for parts in zip(*counts)
    )
    return np.concatenate(bins), np.array([totals[::2], totals[1::2], positives[1::2]])


def _tally_by_sorting(
    owners: np.ndarray,
    own_bins: list[np.ndarray],
    kinds: np.ndarray,
    widths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Count by sorting packed (node, bin, kind) keys. Suits nodes whose bins are mostly empty."""
    bin_bits = int(widths.max() - 1).bit_length()
    dtype = "i4" if widths.shape[1] << (bin_bits + KIND_BITS) < 2**31 else "i8"
    keys = np.array(own_bins, dtype)
    keys <<= KIND_BITS
    keys += (owners.astype(dtype) << (bin_bits + KIND_BITS)) + kinds
    keys.sort()
    kinds = keys.ravel().astype("u1") & (2**KIND_BITS - 1)
    is_last = np.ones(keys.shape, bool)
    keys >>= KIND_BITS
    np.not_equal(keys[:, 1:], keys[:, :-1], out=is_last[:, :-1])
    ends = np.flatnonzero(is_last)
    increments = _pack_count_pair(kinds >> 1, (kinds >> 1) * (kinds & 1))
    sums = increments.cumsum()[ends].view("i4")
    cum_counts = np.empty((3, len(ends)), "i4")
    cum_counts[0], cum_counts[1], cum_counts[2] = ends + 1, sums[::2], sums[1::2]
    return keys.ravel()[ends] & (2**bin_bits - 1), cum_counts


def _pack_count_pair(first: np.ndarray | int, second: np.ndarray) -> np.ndarray:
    """Pack two int32 counts per row into one int64, so that a single addition sums both."""
    pairs = np.empty(2 * len(second), "i4")
    pairs[::2], pairs[1::2] = first, second
    return pairs.view("i8")


def _find_best_splits(
    bins: np.ndarray, cum_counts: np.ndarray, nodes: np.ndarray, min_leaf: int
) -> tuple[np.ndarray, ...]:
    """Find each node's best split in a local histogram, matching ``splits.cheapest_bin_splits``."""
    counts = np.array([nodes[name] for name in COUNT_FIELDS], "i4")
    totals = np.tile(counts, cum_counts[0, -1] // counts[0].sum())
    cum_totals = totals.cumsum(axis=1, dtype="i4")
    candidates, starts = _promising_cuts(
        cum_counts, cum_totals[0] - totals[0], cum_totals[0], min_leaf
    )
    lengths = np.diff(starts, append=len(candidates))
    right = cum_totals.repeat(lengths, axis=1) - cum_counts.take(candidates, axis=1)
    left = totals.repeat(lengths, axis=1) - right
    cost = impurity(left) + impurity(right)
    cost[np.flatnonzero(np.minimum(left[0], right[0]) < min_leaf)] = np.inf

    min_cost = np.minimum.reduceat(cost, starts)
    slot = min_cost.reshape(-1, len(nodes)).argmin(axis=0)
    tied = np.flatnonzero(cost == min_cost.repeat(lengths))
    best = tied[tied.searchsorted(starts[slot * len(nodes) + np.arange(len(nodes))])]
    midpoint = (
        bins[candidates[best]] + bins.take(candidates[best] + 1, mode="clip")
    ) // 2
    return (
        slot,
        np.where(cost[best] < np.inf, midpoint, -1),
        counts,
        left.take(best, axis=1),
    )


def _promising_cuts(
    cum_counts: np.ndarray, row_starts: np.ndarray, row_ends: np.ndarray, min_leaf: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells an optimal split can follow, and their start offset for each slot and node.

    Impurity is strictly concave along a run of same-label bins (Fayyad and Irani, 1992), so a split
    inside a run is worse than one at its ends, or than the outermost one that ``min_leaf`` allows.
    """
    rows = cum_counts[0]
    positive = cum_counts[2]
    negative = cum_counts[1] - cum_counts[2]
    is_candidate = np.ones(len(rows), bool)
    is_candidate[1:-1] = (positive[2:] != positive[:-2]) & (
        negative[2:] != negative[:-2]
    )
    starts = rows.searchsorted(row_starts, side="right")
    is_candidate[starts] = True
    if min_leaf > 1:
        is_candidate[rows.searchsorted(row_starts + min_leaf)] = True
        is_candidate[rows.searchsorted(row_ends - min_leaf, side="right") - 1] = True
    candidates = np.flatnonzero(is_candidate)
    return candidates, candidates.searchsorted(starts)
