"""Binary file format for bit-packed token ids.

All numbers are little-endian::

    header          magic "BPTOKEN1", bit width (u32), tokens per block (u32),
                    document count (u64), token count (u64)
    block offsets   n_blocks + 1 byte offsets into the file (i64)
    doc offsets     n_documents + 1 token offsets (i64)
    doc ids         one i64 per document, then a null mask of one byte per document (1 = null id)
    blocks          token ids packed at a fixed bit width, least significant bit first
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MAGIC = b"BPTOKEN1"
HEADER_FORMAT = "<8sIIQQ"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
BLOCK_IDS = 4096
IDS_PER_CHUNK = 32 * BLOCK_IDS


def required_bit_width(n_ids: int) -> int:
    """Return the minimum bit width needed to represent ``n_ids`` distinct ids."""
    return max((n_ids - 1).bit_length(), 1)


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Pack each id into ``width`` bits (at most 32). Eight ids fill exactly ``width`` bytes."""
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"id {ids.max()} does not fit {width} bits")
    id_groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(id_groups), width), np.uint8)
    for i in range(8):
        first_byte, shift = divmod(i * width, 8)
        shifted = id_groups[:, i].astype(np.uint64) << shift
        for byte in range(_bits_to_bytes(shift + width)):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: _bits_to_bytes(len(ids) * width)]


def unpack_ids(data: bytes, width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from bit-packed data."""
    packed = np.pad(np.frombuffer(data, np.uint8), (0, -len(data) % width)).reshape(
        -1, width
    )
    id_groups = np.empty((len(packed), 8), "<u4")
    for i in range(8):
        first_byte, shift = divmod(i * width, 8)
        byte_range = range(_bits_to_bytes(shift + width))
        shifted = sum(
            packed[:, first_byte + byte].astype(np.uint64) << 8 * byte
            for byte in byte_range
        )
        id_groups[:, i] = (shifted >> shift) & (2**width - 1)
    return id_groups.ravel()[:count]


def serialize_token_file(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, width: int
) -> bytes:
    """Serialize a complete token file. ``doc_offsets`` delimits each document in ``token_ids``."""
    header = struct.pack(
        HEADER_FORMAT, MAGIC, width, BLOCK_IDS, len(doc_ids), len(token_ids)
    )
    doc_index = [
        doc_offsets.astype("<i8").tobytes(),
        doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
        doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
    ]
    block_starts = np.append(np.arange(0, len(token_ids), BLOCK_IDS), len(token_ids))
    data_offset = len(header) + 8 * len(block_starts) + sum(map(len, doc_index))
    block_offsets = (data_offset + _bits_to_bytes(block_starts * width)).astype("<i8")
    chunks = [
        pack_ids(token_ids[i : i + IDS_PER_CHUNK], width)
        for i in range(0, len(token_ids), IDS_PER_CHUNK)
    ]
    return b"".join([header, block_offsets.tobytes(), *doc_index, *chunks])


@dataclass(frozen=True)
class TokenFile:
    """Random-access reader for an open token file. Reads only the blocks a request needs."""

    source: pa.NativeFile
    width: int
    block_ids: int
    n_documents: int
    n_ids: int

    @classmethod
    def of(cls, source: pa.NativeFile) -> "TokenFile":
        """Create a reader by validating and parsing the file header."""
        header = source.read_at(HEADER_BYTES, 0)
        if len(header) < HEADER_BYTES or not header.startswith(MAGIC):
            raise ValueError("not a file of packed token ids")
        return cls(source, *struct.unpack(HEADER_FORMAT, header)[1:])

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        n_blocks = -(-self.n_ids // self.block_ids)
        n_docs = self.n_documents
        doc_index = self.source.read_at(
            17 * n_docs + 8, HEADER_BYTES + 8 * (n_blocks + 1)
        )
        offsets_and_ids = np.frombuffer(doc_index, "<i8", 2 * n_docs + 1)
        is_null = np.frombuffer(doc_index, bool, n_docs, offsets_and_ids.nbytes)
        return (
            pa.array(offsets_and_ids[n_docs + 1 :], mask=is_null),
            offsets_and_ids[: n_docs + 1],
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)`` of this file."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"ids {start} to {end} are not among the file's {self.n_ids}"
            )
        start_block = start // self.block_ids
        end_block = -(-end // self.block_ids)
        offset_table = self.source.read_at(
            8 * (end_block - start_block + 1), HEADER_BYTES + 8 * start_block
        )
        start_byte, end_byte = np.frombuffer(offset_table, "<i8")[[0, -1]].tolist()
        packed = self.source.read_at(end_byte - start_byte, start_byte)
        if len(packed) < end_byte - start_byte:
            raise ValueError("the file of packed token ids is cut short")
        base_offset = start_block * self.block_ids
        return unpack_ids(packed, self.width, end - base_offset)[start - base_offset :]


def _bits_to_bytes(bits: int | np.ndarray) -> int | np.ndarray:
    return (bits + 7) // 8
