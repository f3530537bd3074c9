"""Split texts into passages and build a feature vector for each from word-level features."""

import string

import numpy as np
import pyarrow as pa

from cohortscope.llm.arrays import lengths_to_offsets, flatten
from cohortscope.llm.words import Words, ngram_hashes

PASSAGE_WORDS = 64
WORD_BUCKETS = 128
MAX_WORD_LENGTH = 16
PHRASE_WORDS = 4

# Each punctuation mark has its own class; class 0 covers all bytes not listed here.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
N_BYTE_CLASSES = len(BYTE_CLASSES) + 1

# Cardinality of each categorical word feature, in the order returned by ``_extract_word_features``.
WORD_FEATURE_SIZES = (
    WORD_BUCKETS,
    N_BYTE_CLASSES,
    N_BYTE_CLASSES,
    32,
    MAX_WORD_LENGTH,
    2,
    2,
)
N_FEATURES = sum(WORD_FEATURE_SIZES) + 1


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offsets into it.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text without words
    has a single empty passage. The features are the square roots of the relative frequency of each
    word feature value and of the inverse passage length.
    """
    words = Words.of(texts)
    n_passages = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(n_passages)
    rows = words.rows
    passage_ids = (
        offsets[rows] + words.positions * n_passages[rows] // words.counts[rows]
    )
    passage_lengths = np.bincount(passage_ids, minlength=offsets[-1])[:, None]

    counts = [
        np.bincount(passage_ids * size + feature, minlength=offsets[-1] * size).reshape(
            -1, size
        )
        for feature, size in zip(
            _extract_word_features(words, rows, passage_ids),
            WORD_FEATURE_SIZES,
            strict=True,
        )
    ]
    frequencies = np.hstack(
        [*counts, np.ones_like(passage_lengths)], dtype=np.float32
    ) / np.maximum(passage_lengths, 1)
    return np.sqrt(frequencies, dtype=np.float32), offsets


def _extract_word_features(
    words: Words, rows: np.ndarray, passage_ids: np.ndarray
) -> list[np.ndarray]:
    """Return one array per categorical feature, with one value per word.

    The features are hash bucket, first and last byte class, byte class bitmask, length, and flags
    for a word repeated within its passage and an n-gram repeated within its text.
    """
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(BYTE_CLASSES, start=1):
        byte_to_class[list(chars.encode())] = class_id
    vocab_bytes, offsets = flatten(words.vocabulary, np.uint8)
    classes = byte_to_class[vocab_bytes]
    hashes = words.vocabulary_hashes()[0]
    vocab_features = [
        hashes % WORD_BUCKETS,
        classes[offsets[:-1]],
        classes[offsets[1:] - 1],
        np.bitwise_or.reduceat(1 << np.minimum(classes, 4), offsets[:-1]),
        np.minimum(np.diff(offsets), MAX_WORD_LENGTH) - 1,
    ]
    return [
        *(feature.astype(np.uint8)[words.codes] for feature in vocab_features),
        _is_repeat_in_scope(hashes[words.codes], passage_ids),
        _is_repeat_in_scope(ngram_hashes(hashes[words.codes], PHRASE_WORDS), rows)
        & (words.counts[rows] - words.positions >= PHRASE_WORDS),
    ]


def _is_repeat_in_scope(hashes: np.ndarray, scope_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same scope."""
    codes = (
        pa.array(hashes + scope_ids.astype(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Dictionary codes are assigned in order, so a value is new exactly where the running max rises.
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
