"""NumPy and Arrow helpers for processing batches within tasks.

Variable-length rows are stored as one flat array plus *offsets*: row ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

SLICE_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten(
    values: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return a null-free string or binary column as a flat ``dtype`` array and its offsets."""
    values = to_contiguous_array(values).cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    flat = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat, (offsets - offsets[0]) // flat.itemsize


def build_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array and offsets. The inverse of ``flatten``."""
    byte_offsets = offsets.astype(np.int64) * flat.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_contiguous_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as a single array, combining chunks if needed."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``SLICE_BYTES`` to bound derived array sizes."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // SLICE_BYTES).tolist())
    )
