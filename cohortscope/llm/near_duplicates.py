"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

1. Count the document frequency of every shingle across the corpus.
2. Convert each document to a TF-IDF vector and sketch it by consistent weighted sampling. Shingles
   unique to a document only contribute to its total weight. If they alone keep its similarity
   below the threshold, the document cannot match and is pruned.
3. Deduplicate identical vectors and bucket the rest by LSH band. A bucket's *leader* is the member
   with the smallest share of weight in unique shingles (``private_share``), and all buckets with
   the same leader form a *family*.
4. Verify each document against its best leader, which resolves a group of duplicates in linear
   time. Then verify the pairs in each family that are still unconnected, in tiles.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    flatten,
    ranges,
    lengths_to_row_indices,
    run_offsets,
)
from cohortscope.llm.components import connected_components
from cohortscope.llm.grouping import group_into_tiles, with_group_aggregates
from cohortscope.llm.shards import (
    SHARD_BYTES,
    Records,
    ShardedCorpus,
    KeyedAggregation,
    find_key_indices,
)
from cohortscope.llm.weighted_minhash import WeightedMinHashSampler, compute_band_keys
from cohortscope.llm.words import Words, ngram_hashes
from cohortscope.session import checkpoint_and_free_shuffles

DOCUMENT_FREQUENCY = KeyedAggregation(
    fields={"key": "<u8", "documents": "<i8"},
    merge={"documents": np.add},
    wanted=lambda totals, _local: totals["documents"] > 1,
    reply=["key", "documents"],
)
VECTOR_SCHEMA = (
    "doc_id long, digest binary, bands array<long>, private_share double, size long,"
    " total double, shingles binary, weights binary"
)
MERGE_SCHEMA = "doc_id long, label long"

# Prevents rounding error from rejecting a similarity that equals the threshold.
FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH options. 24 bands of 5 samples miss 1 in 14,000 pairs at similarity 0.8.

    ``smoothing`` is the fraction of the corpus added to every document frequency. Without it, the
    more copies a text has, the less its shingles would weigh relative to each copy's edits, so
    the largest groups of near-duplicates would go undetected.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    smoothing: float = 0.01
    bands: int = 24
    samples_per_band: int = 5
    seed: int = 0
    shard_bytes: int = SHARD_BYTES
    block_shingles: int = 2**18


def cluster_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``kept`` for each document.

    Two documents are linked if the weighted Jaccard similarity of their shingles reaches the
    threshold. A shingle's weight is its term frequency times ``ln(1 + 1 / (df / N + smoothing))``.
    Each cluster is a connected component. Its smallest id is the ``class_id``, and ``kept`` is true
    only for that document.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts form one
    cluster. Rows that share an id are treated as one document with the links of all their texts.
    Rows with a null id are dropped. Texts are never truncated, and other columns are ignored.
    Empty input produces no rows.
    """
    docs = docs.filter(F.col(id_col).isNotNull())
    corpus = ShardedCorpus.of(docs, id_col, text_col, settings.shard_bytes)
    frequencies = corpus.consult(
        DOCUMENT_FREQUENCY, partial(_emit_shingle_records, settings)
    )
    sketch_shard = partial(_compute_sketches, settings, corpus.n_documents)
    vectors = checkpoint_and_free_shuffles(
        corpus.apply(sketch_shard, VECTOR_SCHEMA, frequencies)
    )

    roots = connected_components(
        _find_duplicate_edges(vectors, settings)
    ).withColumnRenamed("node", "doc_id")
    members = corpus.rows.select("doc_id").distinct().join(roots, "doc_id", "left")
    class_id = F.coalesce("root", "doc_id").alias("class_id")
    return members.select("doc_id", class_id, F.isnull("root").alias("kept"))


def _find_duplicate_edges(vectors: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return enough edges to span the connected components of similar pairs that share a bucket."""
    sketches = vectors.drop("shingles", "weights")
    sketches = checkpoint_and_free_shuffles(
        with_group_aggregates(
            sketches, ["digest"], {"first": F.min("doc_id")}, "doc_id"
        )
    )
    candidates = checkpoint_and_free_shuffles(
        _with_bucket_leaders(sketches.filter("doc_id = first"))
    )
    payload = vectors.select("doc_id", "total", "shingles", "weights")
    threshold = settings.threshold

    def verify_families(
        members: DataFrame, block_size: int, **tile_options
    ) -> DataFrame:
        tiles = group_into_tiles(
            members.drop("total"),
            payload,
            ["family"],
            "doc_id",
            block_size,
            **tile_options
        )
        return tiles.applyInArrow(
            lambda tile: _verify_candidate_pairs(tile, threshold), MERGE_SCHEMA
        )

    is_leader = F.col("doc_id") == F.col("family")
    members = candidates.withColumn("family", F.explode("leaders")).drop("leaders")
    star_members = members.filter(is_leader | (F.col("family") == F.col("best_leader")))
    star_members = star_members.withColumn("label", F.col("doc_id"))
    # Only the leader is replicated to each block of a star graph, so small blocks are cheap.
    star_block_size = math.ceil(settings.block_shingles / 32)
    leader_edges = checkpoint_and_free_shuffles(
        verify_families(
            star_members, star_block_size, is_core=is_leader, against_core_only=True
        )
    )

    labelled = members.join(leader_edges, "doc_id", "left")
    unresolved = _select_unresolved_members(
        labelled.withColumn("label", F.coalesce("label", "doc_id")), threshold
    )
    has_leader_label = F.col("label") == F.col("leader_label")
    pairwise_edges = verify_families(
        checkpoint_and_free_shuffles(unresolved),
        settings.block_shingles,
        is_core=has_leader_label,
    )
    return sketches.select("doc_id", "first").union(leader_edges).union(pairwise_edges)


def _with_bucket_leaders(sketches: DataFrame) -> DataFrame:
    """Return the documents that share an LSH bucket, each with the leaders of its buckets."""
    postings = sketches.select(
        "doc_id", "size", "total", "private_share", F.explode("bands").alias("bucket")
    )
    bucket_aggs = {
        "leader": F.min(F.struct("private_share", "doc_id")),
        "members": F.count("*"),
    }
    collisions = with_group_aggregates(
        postings, ["bucket"], bucket_aggs, "doc_id"
    ).filter("members > 1")
    return collisions.groupBy("doc_id").agg(
        F.max("size").alias("size"),
        F.min("total").alias("total"),
        F.max(F.col("total") * (1 - F.col("private_share"))).alias("shared_total"),
        F.min("leader")["doc_id"].alias("best_leader"),
        F.collect_set("leader.doc_id").alias("leaders"),
    )


def _select_unresolved_members(members: DataFrame, threshold: float) -> DataFrame:
    """Return the members of families that are not yet connected, with their ``leader_label``.

    The overlap of two documents is bounded by the shared weight of either one. A document is pruned
    if that bound misses the threshold even against the family member with the lowest total weight.
    """
    family_aggs = {
        "leader_label": F.max(
            F.when(F.col("doc_id") == F.col("family"), F.col("label"))
        ),
        "is_open": F.min("label") < F.max("label"),
        "lightest": F.min("total"),
    }
    max_similarity = F.expr("shared_total / (total + lightest - shared_total)")
    members_with_stats = with_group_aggregates(
        members, ["family"], family_aggs, "doc_id"
    )
    return members_with_stats.filter(
        F.col("is_open") & (max_similarity >= threshold - 2 * FLOAT_TOLERANCE)
    )


def _count_shingles(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, ...]:
    """Return the row, hash and count of each text's distinct shingles, sorted by row and hash."""
    words = Words.of(texts)
    # Zero-pad between texts so that a short text's only shingle does not extend into the next text.
    starts = words.bounds + shingle_words * np.arange(len(words.bounds))
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[ranges(starts[:-1], words.counts)] = words.vocabulary_hashes()[0][
        words.codes
    ]
    n_shingles = np.maximum(words.counts - shingle_words + 1, 1)
    rows = lengths_to_row_indices(n_shingles)
    keys = ngram_hashes(padded_hashes, shingle_words)[ranges(starts[:-1], n_shingles)]
    for text_keys in np.split(keys, lengths_to_offsets(n_shingles)[1:-1]):
        text_keys.sort()
    offsets = run_offsets(rows, keys)
    return rows[offsets[:-1]], keys[offsets[:-1]], np.diff(offsets)


def _emit_shingle_records(settings: MinHashSettings, shard: pa.Table) -> Records:
    _, keys, _ = _count_shingles(shard["text"], settings.shingle_words)
    return {"key": keys, "documents": np.ones(len(keys), np.int64)}


def _compute_sketches(
    settings: MinHashSettings, n_documents: int, shard: pa.Table, frequent: Records
) -> pa.Table:
    """Compute TF-IDF vectors and LSH bands for documents with enough shared weight to match."""
    rows, keys, counts = _count_shingles(shard["text"], settings.shingle_words)
    doc_freq = np.ones(len(keys))
    key_indices, record_indices = find_key_indices(frequent, keys)
    doc_freq[key_indices] = frequent["documents"][record_indices]
    weights = counts * np.log1p(1 / (doc_freq / n_documents + settings.smoothing))
    total_weights = np.bincount(rows, weights)
    private_share = np.bincount(rows, weights * (doc_freq == 1)) / total_weights
    is_candidate = 1 - private_share >= settings.threshold - FLOAT_TOLERANCE

    sampler = WeightedMinHashSampler(
        settings.bands * settings.samples_per_band, settings.seed
    )
    offsets = run_offsets(rows)
    doc_spans = [
        slice(offsets[row], offsets[row + 1]) for row in np.flatnonzero(is_candidate)
    ]
    digests = [
        xxhash.xxh3_128_digest(keys[span].tobytes() + counts[span].tobytes())
        for span in doc_spans
    ]
    bands = [
        compute_band_keys(sampler.sample(keys[span], weights[span]), settings.bands)
        for span in doc_spans
    ]

    is_stored = is_candidate[rows] & (doc_freq > 1)
    sizes = np.bincount(rows[is_stored], minlength=len(total_weights))[is_candidate]
    return pa.table(
        {
            "doc_id": shard["doc_id"].filter(is_candidate),
            "digest": pa.array(digests, pa.binary()),
            "bands": pa.array(bands, pa.list_(pa.int64())),
            "private_share": private_share[is_candidate],
            "size": sizes,
            "total": total_weights[is_candidate],
            "shingles": build_binary_array(keys[is_stored], lengths_to_offsets(sizes)),
            "weights": build_binary_array(
                weights[is_stored], lengths_to_offsets(sizes)
            ),
        }
    )


def _verify_candidate_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Merge the labels of similar pairs in a tile and return one row per merge."""
    # Sort so that a retried task returns the same merges.
    tile = tile.sort_by("doc_id")
    shingles, offsets = flatten(tile["shingles"], np.uint64)
    weights, _ = flatten(tile["weights"], np.float64)
    unique_shingles, columns = np.unique(shingles, return_inverse=True)
    labels = tile["label"].to_numpy().copy()
    total_weights = tile["total"].to_numpy()

    right_rows = np.flatnonzero(tile["is_right"].to_numpy())
    right_sizes = np.diff(offsets)[right_rows]
    right_indices = ranges(offsets[right_rows], right_sizes)
    right_columns = columns[right_indices]
    right_weights = weights[right_indices]
    right_starts = lengths_to_offsets(right_sizes)[:-1]

    old_labels, new_labels = [], []
    dense_weights = np.zeros(len(unique_shingles))
    for row in np.flatnonzero(tile["is_left"].to_numpy()):
        label_differs = labels[right_rows] != labels[row]
        if not label_differs.any():
            continue
        span = slice(offsets[row], offsets[row + 1])
        dense_weights[columns[span]] = weights[span]
        overlap = np.add.reduceat(
            np.minimum(dense_weights[right_columns], right_weights), right_starts
        )
        dense_weights[columns[span]] = 0
        is_similar = (
            overlap / (total_weights[row] + total_weights[right_rows] - overlap)
            >= threshold - FLOAT_TOLERANCE
        )
        merged_labels = np.unique(labels[right_rows[label_differs & is_similar]])
        old_labels += merged_labels.tolist()
        new_labels += [labels[row]] * len(merged_labels)
        labels[np.isin(labels, merged_labels)] = labels[row]
    return pa.table(
        {
            "doc_id": np.array(old_labels, np.int64),
            "label": np.array(new_labels, np.int64),
        }
    )
