"""Split batches of texts into words and hash word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortscope.llm.arrays import (
    lengths_to_offsets,
    to_contiguous_array,
    ranges,
    lengths_to_row_indices,
)

# Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and
# carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class Words:
    """The words of a text batch, in order, dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split texts on ASCII whitespace. A null text yields no words."""
        token_lists = pc.ascii_split_whitespace(
            to_contiguous_array(texts).fill_null("")
        )
        is_word = pc.binary_length(token_lists.values).to_numpy() > 0
        encoded = token_lists.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return lengths_to_row_indices(self.counts)

    @property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return ranges(0, self.counts)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return each distinct word's 128-bit hash, as two rows of 64-bit halves."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        digests = b"".join(map(xxhash.xxh3_128_digest, word_bytes))
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, truncating n-grams at the end of the array.

    The hash is a weighted sum of word hashes with one odd multiplier per offset, so a zero word
    hash acts as padding.
    """
    hashes = np.zeros_like(word_hashes)
    for offset in range(min(ngram_size, len(hashes))):
        multiplier = np.uint64(xxhash.xxh3_64_intdigest(b"", seed=offset) | 1)
        hashes[: len(hashes) - offset] += word_hashes[offset:] * multiplier
    return hashes
