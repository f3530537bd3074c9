"""Aggregate tree votes per row without creating a Spark row for every vote.

Row ids come from ``monotonically_increasing_id``, and a range of consecutive ids forms a *page*. A
*vote page* record holds votes for rows of one page: ``lines`` contains the row offsets within the
page, and ``votes`` is a matrix with one row per offset. Each ``tier`` is aggregated separately.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortscope.models.blocks import serialize_arrays, deserialize_arrays

PAGE_ROWS = 2**16
VOTE_PAGE_SCHEMA = "tier int, page long, lines binary, votes binary"


def to_vote_pages(
    row_ids: np.ndarray, votes: np.ndarray, tier: int = 0
) -> pa.RecordBatch:
    """Group the ``votes`` for ``row_ids`` into one record per page. Row ids may repeat."""
    page_ids = row_ids // PAGE_ROWS
    sort_order = page_ids.argsort(kind="stable")
    page_starts = np.flatnonzero(np.diff(page_ids.take(sort_order), prepend=-1))
    page_groups = np.split(sort_order, page_starts)[1:]
    row_offsets = (row_ids - page_ids * PAGE_ROWS).astype("u2")
    return pa.record_batch(
        {
            "tier": np.full(len(page_groups), tier, "i4"),
            "page": page_ids.take(sort_order.take(page_starts)),
            "lines": serialize_arrays(
                row_offsets.take(indices) for indices in page_groups
            ),
            "votes": serialize_arrays(
                votes.take(indices, axis=0) for indices in page_groups
            ),
        }
    )


def sum_vote_pages(vote_pages_df: DataFrame, n_vote_cols: int) -> DataFrame:
    """Sum vote pages with ``n_vote_cols`` votes per row into one record per tier and page."""

    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_vote_cols, PAGE_ROWS), "i8")
        has_votes = np.zeros(PAGE_ROWS, bool)
        for batch in batches:
            for row_offsets, votes in _decode_vote_pages(batch):
                has_votes[row_offsets] = True
                for total, column in zip(totals, votes.T):
                    np.add.at(total, row_offsets, column)
        (tier, page_id), voted_offsets = (
            scalar.as_py() for scalar in key
        ), np.flatnonzero(has_votes)
        yield to_vote_pages(
            page_id * PAGE_ROWS + voted_offsets, totals.T[voted_offsets], tier
        )

    return vote_pages_df.groupBy("tier", "page").applyInArrow(
        sum_group, VOTE_PAGE_SCHEMA
    )


def explode_vote_pages(vote_pages_df: DataFrame, n_vote_cols: int) -> DataFrame:
    """Explode vote pages into rows with columns ``row``, ``tier``, ``votes_0``, ``votes_1``..."""
    column_names = ["row", "tier", *[f"votes_{i}" for i in range(n_vote_cols)]]

    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_keys = zip(batch["tier"].to_pylist(), batch["page"].to_pylist())
            for (tier, page_id), (row_offsets, votes) in zip(
                page_keys, _decode_vote_pages(batch)
            ):
                row_ids = page_id * PAGE_ROWS + row_offsets
                yield pa.record_batch(
                    [row_ids, np.full_like(row_ids, tier), *votes.T], column_names
                )

    return vote_pages_df.mapInArrow(
        explode_batches, ", ".join(f"{name} long" for name in column_names)
    )


def _decode_vote_pages(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    pages = zip(
        deserialize_arrays(batch["lines"], "u2"),
        deserialize_arrays(batch["votes"], "i8"),
    )
    # Copy to align the votes in memory; summing an unaligned array is many times slower.
    return (
        (row_offsets.astype("i8"), votes.reshape(len(row_offsets), -1).copy())
        for row_offsets, votes in pages
    )
