"""Convert between Arrow batches and the NumPy arrays used by the tree learners.

Arrays that pass through Spark repeatedly are serialized as binary values, because Spark copies
those in bulk but converts lists element by element.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_ROWS = 50_000

BLOCK_DTYPES = {"key": "i8", "fold": "i4", "bins": "i2", "kinds": "u1"}
MATRIX_COLUMNS = ("bins", "kinds")


def flatten_list_column(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a one-dimensional NumPy array."""
    return pc.list_flatten(list_column).to_numpy()


def blocks(
    batches: Iterable[pa.RecordBatch], block_size: int = BLOCK_ROWS
) -> Iterator[dict[str, np.ndarray]]:
    """Yield NumPy columns in blocks of about ``block_size`` rows. List columns become matrices."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= block_size:
            yield _to_numpy_columns(pa.Table.from_batches(pending))
            pending = []
    if any(map(len, pending)):
        yield _to_numpy_columns(pa.Table.from_batches(pending))


def serialize_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Serialize each array to one binary value."""
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def deserialize_arrays(
    values: pa.Array | pa.ChunkedArray, dtype: str
) -> list[np.ndarray]:
    """Deserialize the output of ``serialize_arrays`` into flat arrays."""
    return [np.frombuffer(value.as_buffer(), dtype) for value in values]


def store_block(columns: Mapping[str, np.ndarray]) -> pa.RecordBatch:
    """Serialize a block as a single row. Matrices are transposed because trees read by feature."""
    transposed = {
        name: column.T.astype(BLOCK_DTYPES[name], order="C")
        for name, column in columns.items()
    }
    return pa.record_batch(
        {name: serialize_arrays([column]) for name, column in transposed.items()}
    )


def concat_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Concatenate the serialized blocks, if any, into one block. The last axis indexes rows."""
    if batches := [batch for batch in batches if len(batch)]:
        table = pa.Table.from_batches(batches)
        columns = {}
        block_sizes = [
            len(keys) for keys in deserialize_arrays(table["key"], BLOCK_DTYPES["key"])
        ]
        for name in table.column_names:
            chunks = zip(
                deserialize_arrays(table[name], BLOCK_DTYPES[name]), block_sizes
            )
            matrix = np.hstack([chunk.reshape(-1, size) for chunk, size in chunks])
            columns[name] = matrix if name in MATRIX_COLUMNS else matrix[0]
        yield columns


def pack_bins(columns: np.ndarray, bit_widths: Sequence[int]) -> np.ndarray:
    """Bit-pack each row's bins into 16-bit words, using the given bit width for each column."""
    layout = _compute_bit_layout(bit_widths)
    words = np.zeros((max(layout)[0] + 1, columns.shape[1]), "u2")
    for column, (word_index, shift) in zip(columns.view("u2"), layout):
        words[word_index] |= column << shift
    return np.ascontiguousarray(words.T)


def unpack_bins(packed: np.ndarray, bit_widths: Sequence[int]) -> np.ndarray:
    """Unpack the output of ``pack_bins`` into a bin matrix of shape (rows, features)."""
    words = np.ascontiguousarray(packed.T)
    layout = _compute_bit_layout(bit_widths)
    columns = [
        (words[word_index] >> shift) & (2**width - 1)
        for width, (word_index, shift) in zip(bit_widths, layout)
    ]
    return np.ascontiguousarray(np.array(columns).T).view("i2")


class PackedRows(NamedTuple):
    """Rows bit-packed into 64-bit words for cheap reordering. The lowest byte holds the row's kind.

    ``widths`` holds each feature's bin count, and ``places`` holds its word index and bit offset.
    """

    lines: np.ndarray
    widths: np.ndarray
    places: np.ndarray
    masks: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray, kinds: np.ndarray) -> "PackedRows":
        """Pack a bin matrix of shape (rows, features) together with each row's kind."""
        columns = np.ascontiguousarray(bins.T)
        max_bin_indices = columns.max(axis=1).tolist()
        bit_widths = np.array([max_index.bit_length() for max_index in max_bin_indices])
        layout = _compute_bit_layout([8, *bit_widths], 64)[1:]
        words = np.zeros((max(layout)[0] + 1, len(bins)), "u8")
        words[0] = kinds
        for column, (word_index, shift) in zip(columns, layout):
            words[word_index] |= column.astype("u8") << int(shift)
        return cls(
            words.T,
            np.add(max_bin_indices, 1),
            np.array(layout).T,
            (2**bit_widths - 1).astype("i2"),
        )

    @property
    def kinds(self) -> np.ndarray:
        """The kind of each row, read from its lowest byte."""
        return self.lines[:, 0].astype("u1")

    def bins(self, feature_indices: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
        """Return one bin per row, reading one feature for each run of consecutive rows."""
        word_indices, shifts = self.places.take(feature_indices, axis=1)
        words = self.lines.ravel()
        if self.lines.shape[1] > 1:
            words = words[
                np.arange(0, len(words), self.lines.shape[1])
                + word_indices.repeat(run_lengths)
            ]
        shifted = shifts.view("u8").repeat(run_lengths)
        np.right_shift(words, shifted, out=shifted)
        return shifted.astype("i2") & self.masks.take(feature_indices).repeat(
            run_lengths
        )

    def take(self, row_indices: np.ndarray) -> "PackedRows":
        """Return the rows at ``row_indices``, in that order."""
        return self._replace(lines=self.lines.take(row_indices, axis=0))


def _compute_bit_layout(
    bit_widths: Sequence[int], word_bits: int = 16
) -> list[tuple[int, int]]:
    """Assign each feature a ``(word index, bit offset)`` using first-fit packing."""
    used_bits, layout = [0] * len(bit_widths), []
    for width in bit_widths:
        word_index = next(
            i for i, used in enumerate(used_bits) if used + width <= word_bits
        )
        layout.append((word_index, used_bits[word_index]))
        used_bits[word_index] += width
    return layout


def _to_numpy_columns(table: pa.Table) -> dict[str, np.ndarray]:
    return {
        name: (
            flatten_list_column(column).reshape(len(table), -1)
            if pa.types.is_list(column.type)
            else column.to_numpy()
        )
        for name, column in zip(table.column_names, table.columns)
    }
