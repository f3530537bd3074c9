"""Harmonic bin packing of tokenised documents into sequences (after Lee and Lee, 1985).

A piece is in size class ``k`` if ``k`` pieces of its length fit in a sequence but ``k + 1`` do not,
and a sequence of that class holds exactly ``k`` pieces. No bin search is needed, so each shard of
the corpus is packed independently. The smallest pieces and the few left over in each class are
packed with next-fit decreasing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    to_contiguous_array,
    ranges,
    lengths_to_row_indices,
    run_offsets,
)
from cohortscope.llm.shards import SHARD_BYTES, ShardedCorpus
from cohortscope.llm.tokenizing import TextEncoder

SEQUENCE_SCHEMA = (
    "sequence_id long, ids binary, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


@dataclass(frozen=True)
class HarmonicPackingSettings:
    """Packing options. A higher ``min_fill`` means less padding but more document splits.

    A piece that would fill less than ``min_fill`` of its slot in a sequence is split at the maximum
    length of the next class, and the remainder becomes a separate piece. At 0, only documents
    longer than ``capacity`` are split.
    """

    capacity: int = 1024
    n_classes: int = 12
    min_fill: float = 0.9
    shard_bytes: int = SHARD_BYTES


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    settings: HarmonicPackingSettings = HarmonicPackingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise and pack documents, returning ``sequence_id``, ``ids`` and ``pieces`` per sequence.

    ``ids`` holds unpadded token ids as little-endian u32. Each piece records its ``doc_id``, its
    ``start`` and ``length`` within that document's ``doc_tokens`` tokens, and its ``offset`` in the
    sequence. Every token belongs to exactly one piece. The result depends only on the rows, not on
    their order or partitioning; sequence ids are unique but not consecutive.

    A null or empty text encodes to just the end token. Every row is packed as a separate document,
    even if its id is null or duplicated. A long text can span multiple sequences. Other columns
    are ignored. Empty input produces no rows.
    """
    corpus = ShardedCorpus.of(docs, id_col, text_col, settings.shard_bytes)
    return corpus.apply(
        partial(_pack_shard, encoder, settings, corpus.n_shards), SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "ids")
    first_byte = 4 * F.col("offset").cast("int") + 1
    n_bytes = 4 * F.col("length").cast("int")
    return pieces.withColumn("ids", F.substring("ids", first_byte, n_bytes))


def pad_sequences(
    sequences: DataFrame, pad_id: int, capacity: int = HarmonicPackingSettings.capacity
) -> DataFrame:
    """Add ``n_tokens`` and pad ``ids`` to ``capacity``, unless ``n_tokens`` is a power of two."""
    n_tokens = F.shiftright(F.octet_length("ids"), 2)
    padded_ids = F.rpad("ids", 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    ids = F.when(F.bit_count(n_tokens) == 1, F.col("ids")).otherwise(padded_ids)
    return sequences.withColumns({"n_tokens": n_tokens, "ids": ids})


def piece_lengths(n_tokens: int, settings: HarmonicPackingSettings) -> Iterator[int]:
    """Yield the lengths of the pieces that a document is split into."""
    n_full, remainder = divmod(n_tokens, settings.capacity)
    yield from [settings.capacity] * n_full
    while remainder:
        k = settings.capacity // remainder
        keep_whole = (
            k >= settings.n_classes
            or k * remainder >= settings.min_fill * settings.capacity
        )
        length = remainder if keep_whole else settings.capacity // (k + 1)
        yield length
        remainder -= length


def assign_bins(lengths: np.ndarray, settings: HarmonicPackingSettings) -> np.ndarray:
    """Return the bin (sequence) index of each piece."""
    size_classes = settings.capacity // lengths
    bins, n_bins = np.full(len(lengths), -1), 0
    for k in range(1, settings.n_classes):
        members = np.flatnonzero(size_classes == k)
        n_full = len(members) // k
        bins[members[: n_full * k]] = n_bins + np.arange(n_full * k) // k
        n_bins += n_full

    unassigned = np.flatnonzero(bins < 0)
    remaining_capacity = 0
    for piece in unassigned[np.argsort(-lengths[unassigned], kind="stable")]:
        if lengths[piece] > remaining_capacity:
            n_bins = n_bins + 1
            remaining_capacity = settings.capacity
        bins[piece] = n_bins - 1
        remaining_capacity -= lengths[piece]
    return bins


def _pack_shard(
    encoder: TextEncoder,
    settings: HarmonicPackingSettings,
    n_shards: int,
    shard: pa.Table,
) -> pa.Table:
    shard = _interleave_duplicates(
        shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    )
    ids, doc_offsets = encoder.encode(shard["text"])
    doc_tokens = np.diff(doc_offsets)
    lengths_by_doc = [
        list(piece_lengths(n_tokens, settings)) for n_tokens in doc_tokens.tolist()
    ]
    lengths = np.concatenate(lengths_by_doc)
    bins = assign_bins(lengths, settings)

    order = np.argsort(bins, kind="stable")
    rows = lengths_to_row_indices([len(doc_pieces) for doc_pieces in lengths_by_doc])[
        order
    ]
    piece_starts = lengths_to_offsets(lengths)[order]
    bins, lengths = bins[order], lengths[order]
    bin_offsets = run_offsets(bins)
    packed_offsets = lengths_to_offsets(lengths)
    pieces = {
        "doc_id": to_contiguous_array(shard["doc_id"]).take(rows),
        "start": piece_starts - doc_offsets[rows],
        "length": lengths,
        "doc_tokens": doc_tokens[rows],
        "offset": packed_offsets[:-1] - packed_offsets[bin_offsets[bins]],
    }
    return pa.table(
        {
            "sequence_id": bins[bin_offsets[:-1]] * n_shards
            + shard["shard"][0].as_py(),
            "ids": build_binary_array(
                ids[ranges(piece_starts, lengths)].astype("<u4"),
                packed_offsets[bin_offsets],
            ),
            "pieces": pa.ListArray.from_arrays(
                bin_offsets, pa.record_batch(pieces).to_struct_array()
            ),
        }
    )


def _interleave_duplicates(sorted_shard: pa.Table) -> pa.Table:
    """Order rows by occurrence number within each id, so duplicates rarely share a sequence."""
    rows_per_id = np.diff(run_offsets(sorted_shard["doc_id"].fill_null(0).to_numpy()))
    return sorted_shard.take(np.argsort(ranges(0, rows_per_id), kind="stable"))
