"""Near-duplicate detection for embeddings using a pivot-permutation index.

Each vector is represented by its nearest reference points, or *pivots*, ranked by distance, and is
added to the posting lists of its leading pivots. Two vectors in a posting list are a candidate pair
if they share two leading pivots and enough pivots overall. Candidates are verified by exact cosine
similarity.

Identical vectors are indexed once. Posting lists are processed in tiles that return edge counts and
a spanning forest instead of pairs, so no list is truncated or has to fit in a single task.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.arrays import to_contiguous_array
from cohortscope.llm.components import connected_components
from cohortscope.llm.grouping import (
    salted_left_join,
    group_into_tiles,
    with_group_aggregates,
)
from cohortscope.session import checkpoint_and_free_shuffles

MIN_SHARED_PIVOTS = 2
PIVOT_BYTES = 64 * 2**20
MAX_SCORES_PER_BATCH = 2**21

# Minimum angle between pivots, as a multiple of the threshold angle. The ranking of closer pivots
# would be determined by noise within a cluster.
PIVOT_SPACING = 4


@dataclass(frozen=True)
class PivotSettings:
    """Settings for the pivot index.

    The defaults give over 99% recall at cosine similarity 0.98; lower thresholds need a wider
    search. Pivots are chosen from a sample of ``4 * sqrt(rows)`` vectors, capped by ``max_pivots``
    and ``PIVOT_BYTES``. Every vector is indexed.
    """

    threshold: float = 0.98
    nearest: int = 16
    leading: int = 6
    min_shared: int = 6
    max_pivots: int = 16_384
    block_vectors: int = 1024
    seed: int = 0


def cluster_embeddings(
    df: DataFrame,
    settings: PivotSettings = PivotSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links`` and ``component_id``.

    Vectors with the same dimension and the same value in the ``within`` column are linked if the
    index retrieves the pair and its double-precision cosine similarity meets the threshold.
    ``component_id`` is the smallest id in the vector's connected component.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has
    a null ``within``. Rows with the same id are deduplicated to the greatest one, and rows with a
    null id are dropped. Other columns are ignored. Empty input returns no rows.
    """
    scope = F.col(within) if within else F.lit(0)
    df = df.select(F.col(id_col).cast("long"), scope, vector_col)
    df = df.toDF("vec_id", "scope", "vector").filter("vec_id IS NOT NULL")
    vectors_df = _select_valid_vectors(df)
    pivots = choose_pivots(vectors_df, settings)

    assign_pivots = partial(
        _assign_nearest_pivots,
        df.sparkSession.sparkContext.broadcast(pivots),
        settings.nearest,
    )
    schema = f"{vectors_df.schema.toDDL()}, digest binary, pivots array<int>"
    indexed_df = checkpoint_and_free_shuffles(
        vectors_df.mapInArrow(assign_pivots, schema)
    )
    duplicate_aggs = {"first": F.min("vec_id"), "copies": F.count("*")}
    members_df = indexed_df.withColumn("dimensions", F.size("vector")).drop("vector")
    members_df = checkpoint_and_free_shuffles(
        with_group_aggregates(members_df, ["scope", "digest"], duplicate_aggs, "vec_id")
    )

    matches_df = checkpoint_and_free_shuffles(
        _find_similar_pairs(
            members_df.filter("vec_id = first"), indexed_df, len(pivots), settings
        )
    )
    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = degrees_df.join(
        connected_components(matches_df.select("node", "root")), "node", "left"
    )
    results_df = salted_left_join(
        members_df, components_df.withColumnRenamed("node", "first"), "first", "vec_id"
    )
    all_ids_df = df.select("vec_id").distinct().join(results_df, "vec_id", "left")
    n_links = F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)
    component_id = F.coalesce("root", "first", "vec_id")
    return all_ids_df.select(
        "vec_id", n_links.alias("n_links"), component_id.alias("component_id")
    )


def choose_pivots(vectors_df: DataFrame, settings: PivotSettings) -> np.ndarray:
    """Greedily select well-separated unit vectors from a bounded sample."""
    n_rows, max_dim = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_rows:
        return np.ones((1, 1), np.float32)
    sample_size = min(
        4 * math.isqrt(n_rows), settings.max_pivots, PIVOT_BYTES // (8 * max_dim) + 1
    )
    shuffled_df = vectors_df.orderBy(F.xxhash64("vec_id", F.lit(settings.seed)))
    sample = shuffled_df.limit(sample_size).select("vector").toArrow()["vector"]
    dims = pc.list_value_length(sample).to_numpy()
    candidates = _l2_normalise(
        _to_scaled_matrix(sample.filter(dims == Counter(dims).most_common(1)[0][0]))
    )

    max_similarity = math.cos(
        min(PIVOT_SPACING * math.acos(settings.threshold), math.pi / 3)
    )
    pivots = np.empty(candidates.shape, np.float32)
    n_pivots = 0
    for candidate in candidates.astype(np.float32):
        if not (pivots[:n_pivots] @ candidate >= max_similarity).any():
            pivots[n_pivots] = candidate
            n_pivots += 1
    return pivots[:n_pivots]


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    is_valid = (
        is_finite & F.exists("vector", lambda value: value != 0) & F.isnotnull("scope")
    )
    by_id = df.filter(is_valid).groupBy("vec_id")
    deduplicated_df = by_id.agg(F.max(F.struct("scope", "vector")).alias("row"))
    return checkpoint_and_free_shuffles(deduplicated_df.select("vec_id", "row.*"))


def _find_similar_pairs(
    members_df: DataFrame, indexed_df: DataFrame, n_pivots: int, settings: PivotSettings
) -> DataFrame:
    """Return each matched ``node`` with its ``links`` count and local ``root``, once per tile.

    A pair is assigned to the posting list of its smallest shared leading pivot. If lists would
    exceed the block size, they are subdivided by the second smallest, which affects the cost but
    not the pairs found.
    """
    n_leading = min(settings.leading, n_pivots)
    n_required = min(MIN_SHARED_PIVOTS, n_leading)
    key_length = (
        n_required
        if members_df.count() * n_leading > n_pivots * settings.block_vectors
        else 1
    )
    sorted_pivots = F.col("ascending")
    index_combos = combinations(range(n_leading - n_required + key_length), key_length)
    posting_keys = F.array(
        *[F.array(*[sorted_pivots[i] for i in combo]) for combo in index_combos]
    )

    postings_df = members_df.withColumn(
        "ascending", F.sort_array(F.slice("pivots", 1, n_leading))
    )
    postings_df = postings_df.select(
        "vec_id", "scope", "dimensions", "copies", F.explode(posting_keys).alias("list")
    ).withColumn("size", F.lit(1))
    payload_df = indexed_df.select("vec_id", "pivots", "vector")
    keys = ["scope", "dimensions", "list"]
    tiles = group_into_tiles(
        postings_df, payload_df, keys, "vec_id", settings.block_vectors
    )
    schema = "node long, links long, root long"
    return tiles.applyInArrow(lambda tile: _compare_tile(tile, settings), schema)


def _assign_nearest_pivots(
    shared_pivots: Broadcast, nearest: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each vector's digest and its nearest pivots, nearest first."""
    pivots = shared_pivots.value
    nearest = min(nearest, len(pivots))
    chunk_size = MAX_SCORES_PER_BATCH // len(pivots) + 1
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            # Truncate or repeat the pivots to match vectors of a different dimension.
            resized_pivots = pivots[:, np.arange(dim) % pivots.shape[1]]
            dim_batch = batch.filter(dims == dim)
            for start in range(0, len(dim_batch), chunk_size):
                chunk = dim_batch.slice(start, chunk_size)
                vectors = _to_scaled_matrix(chunk["vector"])
                distances = -vectors.astype(np.float32) @ resized_pivots.T
                top_k = np.argpartition(distances, nearest - 1, axis=1)[:, :nearest]
                order = np.take_along_axis(distances, top_k, axis=1).argsort(axis=1)
                ranked = np.take_along_axis(top_k, order, axis=1).astype(np.int32)
                digests = [
                    xxhash.xxh3_128_digest(vector.tobytes()) for vector in vectors
                ]
                chunk = chunk.append_column("digest", pa.array(digests, pa.binary()))
                yield chunk.append_column(
                    "pivots", pa.array(list(ranked), pa.list_(pa.int32()))
                )


def _compare_tile(tile: pa.Table, settings: PivotSettings) -> pa.Table:
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    ranked = (
        to_contiguous_array(tile["pivots"]).flatten().to_numpy().reshape(len(tile), -1)
    )
    leading = ranked[:, : settings.leading]
    posting_key = tile["list"][0].as_py()
    count_shared = partial(_count_shared_pivots, left, right)
    is_candidate = (
        (count_shared(ranked) >= min(settings.min_shared, ranked.shape[1]))
        & (count_shared(leading) >= min(MIN_SHARED_PIVOTS, leading.shape[1]))
        & (count_shared(leading, up_to=posting_key[-1]) == len(posting_key))
    )
    if tile["left_block"][0] == tile["right_block"][0]:
        is_candidate = np.triu(is_candidate, 1)

    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    left_idx, right_idx = np.nonzero(
        is_candidate[row_mask][:, col_mask] & (cosines >= settings.threshold)
    )
    src = np.concatenate([left[left_idx], right[right_idx]])
    dst = np.concatenate([right[right_idx], left[left_idx]])

    ids = tile["vec_id"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.bincount(src, copy_counts[dst], len(tile)).astype(np.int64)
    roots = _propagate_min_labels(ids, src, dst)
    return pa.table({"node": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, pivots: np.ndarray, up_to: float = math.inf
) -> np.ndarray:
    """Count the shared pivots with index at most ``up_to`` for each pair of left and right rows."""
    unique_pivots, codes = np.unique(pivots, return_inverse=True)
    membership = np.zeros((len(unique_pivots), len(right)), np.uint8)
    membership[codes[right], np.arange(len(right))[:, None]] = 1
    membership[unique_pivots > up_to] = 0
    return sum(membership[column] for column in codes[left].T)


def _propagate_min_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest label reachable from each row over the edges from ``src`` to ``dst``."""
    while True:
        new_labels = labels.copy()
        np.minimum.at(new_labels, src, labels[dst])
        if (new_labels == labels).all():
            return labels
        labels = new_labels


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    values = (
        to_contiguous_array(vectors)
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
