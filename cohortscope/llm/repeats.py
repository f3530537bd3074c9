"""Cross-document passage deduplication using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window (rounded up), so every window
contains a complete block. These blocks form the index. Every sliding n-gram of the block length
probes the index, and a block that occurs more than once is an *anchor*.

Each hit is then extended left and right to every full window that contains it, and compared with
the same extensions of the indexed blocks. Extensions are matched on a 128-bit hash and aggregated
to the earliest document that contains them, so a passage shared by millions of documents needs no
pairwise comparisons. Overlapping extensions are merged into maximal repeated spans.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortscope.llm.arrays import lengths_to_offsets, run_offsets
from cohortscope.llm.shards import (
    SHARD_BYTES,
    Records,
    ShardedCorpus,
    KeyedAggregation,
    find_key_indices,
)
from cohortscope.llm.words import Words, ngram_hashes

NO_DOC_ID = np.iinfo(np.int64).max

ANCHOR_AGGREGATION = KeyedAggregation(
    fields={"key": "<u8", "occurrences": "<i8", "is_block": "?"},
    merge={"occurrences": np.add, "is_block": np.logical_or},
    wanted=lambda totals, _records: totals["is_block"] & (totals["occurrences"] > 1),
    reply=["key"],
)

# Avoiding collisions corpus-wide needs both 64-bit halves of the hash; within a shard, one suffices.
EXTENSION_AGGREGATION = KeyedAggregation(
    fields={"key": "<u8", "check": "<u8", "source": "<i8", "latest": "<i8"},
    merge={"source": np.minimum, "latest": np.maximum},
    wanted=lambda totals, records: totals["source"] < records["latest"],
    reply=["key", "source"],
)
RESULT_SCHEMA = (
    "doc_id long, n_words long,"
    " repeats array<struct<start: long, end: long, source_id: long>>, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every ``window``-word n-gram that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_words``, ``kept_text`` (the remaining words,
    joined by single spaces) and ``repeats``, the maximal removed spans. Each span has a word offset
    ``start``, an exclusive ``end``, and the smallest ``source_id`` matched by any of its windows.
    Windows are matched against the original input, and repeats within a document are kept.

    Null and empty texts have no words, and texts shorter than a window keep all their words. Rows
    with the same id are not deduplicated against each other, and null ids sort last. Texts are
    never truncated, and other columns are ignored. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    corpus = ShardedCorpus.of(docs, id_col, text_col, shard_bytes)
    anchors = corpus.consult(
        ANCHOR_AGGREGATION, partial(_emit_blocks_and_probes, window)
    )
    sources = corpus.consult(
        EXTENSION_AGGREGATION, partial(_extend_hits, window), anchors
    )
    return corpus.apply(partial(_remove_repeated_spans, window), RESULT_SCHEMA, sources)


@dataclass(frozen=True)
class _ShardWords:
    """Per-word arrays for a shard: hash halves, document id, and words left (inclusive)."""

    words: Words
    hashes: np.ndarray
    doc_ids: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, shard: pa.Table) -> "_ShardWords":
        words = Words.of(shard["text"])
        doc_ids = np.repeat(
            shard["doc_id"].fill_null(NO_DOC_ID).to_numpy(), words.counts
        )
        remaining = np.repeat(words.counts, words.counts) - words.positions
        return cls(
            words,
            words.vocabulary_hashes().take(words.codes, axis=1),
            doc_ids,
            remaining,
        )


def _block_length(window: int) -> int:
    return (window + 1) // 2


def _emit_blocks_and_probes(window: int, shard: pa.Table) -> Records:
    """Emit every block-length n-gram, flagging those aligned to a block boundary as blocks."""
    tokens = _ShardWords.of(shard)
    block_len = _block_length(window)
    in_bounds = tokens.remaining >= block_len
    return {
        "key": ngram_hashes(tokens.hashes[0], block_len)[in_bounds],
        "occurrences": np.ones(in_bounds.sum(), np.int64),
        "is_block": tokens.words.positions[in_bounds] % block_len == 0,
    }


def _extend_hits(window: int, shard: pa.Table, anchors: Records) -> Records:
    """Emit the windows containing each hit. Only those with an indexed block can be a source."""
    tokens = _ShardWords.of(shard)
    block_len = _block_length(window)
    hits, _ = find_key_indices(anchors, ngram_hashes(tokens.hashes[0], block_len))
    block_hits = hits[tokens.words.positions[hits] % block_len == 0]

    def window_start_mask(indices: np.ndarray) -> np.ndarray:
        return _interval_mask(
            np.maximum(indices - (window - block_len), 0),
            indices + 1,
            len(tokens.remaining),
        )

    starts = np.flatnonzero(window_start_mask(hits) & (tokens.remaining >= window))
    source = np.where(
        window_start_mask(block_hits)[starts], tokens.doc_ids[starts], NO_DOC_ID
    )
    key, check = (ngram_hashes(half, window)[starts] for half in tokens.hashes)
    return {
        "key": key,
        "check": check,
        "source": source,
        "latest": tokens.doc_ids[starts],
    }


def _remove_repeated_spans(
    window: int, shard: pa.Table, extensions: Records
) -> pa.Table:
    """Merge the windows found in an earlier document into spans, and remove those spans."""
    tokens = _ShardWords.of(shard)
    words = tokens.words
    valid_starts = np.flatnonzero(tokens.remaining >= window)
    window_idx, extension_idx = find_key_indices(
        extensions, ngram_hashes(tokens.hashes[0], window)[valid_starts]
    )
    source = np.full(len(words.codes), NO_DOC_ID)
    source[valid_starts[window_idx]] = extensions["source"][extension_idx]
    starts = np.flatnonzero(source < tokens.doc_ids)
    is_removed = _interval_mask(starts, starts + window, len(source))

    offsets = run_offsets(words.rows, is_removed)
    is_repeat = is_removed[offsets[:-1]]
    repeat_offsets = offsets[:-1][is_repeat]
    start = words.positions[repeat_offsets]
    end = start + np.diff(offsets)[is_repeat]
    source_id = np.minimum.reduceat(source, offsets[:-1])[is_repeat]
    repeats = pa.StructArray.from_arrays(
        [start, end, source_id], ["start", "end", "source_id"]
    )

    kept_words = words.vocabulary.take(words.codes[~is_removed]).cast(pa.string())
    kept_by_doc = pa.ListArray.from_arrays(
        lengths_to_offsets(~is_removed)[words.bounds], kept_words
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_words": words.counts,
            "repeats": pa.ListArray.from_arrays(
                np.searchsorted(repeat_offsets, words.bounds), repeats
            ),
            "kept_text": pc.binary_join(kept_by_doc, " "),
        }
    )


def _interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
