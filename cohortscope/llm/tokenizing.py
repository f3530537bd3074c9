"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortscope.llm.arrays import build_binary_array, flatten

# Limits of the per-worker token cache: maximum number of words, and maximum word length in bytes.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 600_000, 24
WORDS_PER_CALL = 2048

# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

PUNCTUATION_MARKS = '!"#$%&()*+,-./:;=?@'

# Synthetic text used to detect tokenizers whose output depends on context across word boundaries.
PROBE_TEXT = (
    "It's one of the  two,\nin the end.\n\n  A 12 345\nété \xa0 x\t y\n! ? \r\n 'll z "
)
PROBE_TEXT += "".join(
    f"ab{mark} c{mark}d e{mark}{mark}1 " for mark in PUNCTUATION_MARKS
)


@dataclass(frozen=True)
class TextEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    Most tokenizers never merge across word boundaries. For those, each distinct word is encoded
    once and its token ids are reused, which gives identical output several times faster.
    """

    shared: Broadcast
    end_id: int
    n_ids: int
    by_word: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "TextEncoder":
        """Load a tokenizer on the driver and broadcast it to the executors."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab_size = max(end_id, *tokenizer.get_vocab().values()) + 1
        broadcast_state = spark.sparkContext.broadcast(
            {"definition": tokenizer.to_str()}
        )
        return cls(
            broadcast_state, end_id, vocab_size, _splits_on_word_boundaries(tokenizer)
        )

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat ``uint32`` token ids and per-text offsets. Nulls are treated as empty."""
        data, text_offsets = flatten(texts.fill_null(""), np.uint8)
        split_offsets = (
            _word_offsets(data, text_offsets)
            if self.by_word
            else np.unique(text_offsets)
        )
        segments = build_binary_array(data, split_offsets).dictionary_encode()
        encoded = self._encode_distinct(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_ids, segment_offsets = flatten(
            pa.array(encoded, pa.large_binary()).take(segments.indices), "=u4"
        )
        token_offsets = segment_offsets[np.searchsorted(split_offsets, text_offsets)]
        return np.insert(
            token_ids, token_offsets[1:], self.end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _encode_distinct(self, segments: list[bytes]) -> list[bytes]:
        # Workers reuse broadcast values across tasks, so the tokenizer and cache added here persist.
        state = self.shared.value
        if "tokenizer" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state.update(
                tokenizer=Tokenizer.from_str(state["definition"]), remembered={}
            )
        tokenizer = state["tokenizer"]
        cache = state["remembered"]

        encoded = list(map(cache.get, segments))
        cache_misses = [i for i, token_ids in enumerate(encoded) if token_ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + WORDS_PER_CALL]
            words = [segments[i].decode(errors="replace") for i in batch_indices]
            results = tokenizer.encode_batch_fast(words, add_special_tokens=False)
            for i, result in zip(batch_indices, results):
                encoded[i] = array("I", result.ids).tobytes()
        cache_candidates = cache_misses[: REMEMBERED_WORDS - len(cache)]
        cache.update(
            {
                segments[i]: encoded[i]
                for i in cache_candidates
                if len(segments[i]) <= REMEMBERED_LENGTH
            }
        )
        return encoded


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits fall between texts, before a word's leading space, and before punctuation or a newline
    that follows a word.
    """
    letters = list(string.ascii_letters.encode())
    visible_ascii = range(0x21, 0x7F)
    ends_word = np.zeros((256, 256), bool)
    ends_word[np.ix_(letters, list(PUNCTUATION_MARKS.encode()))] = ends_word[
        visible_ascii, ord("\n")
    ] = True
    starts_word = np.arange(256) > 0x20
    starts_word[list(UNICODE_SPACE_LEAD_BYTES)] = False

    candidates = np.flatnonzero(data[1:-1] < ord("A")) + 1
    prev_byte = data[candidates - 1]
    curr_byte = data[candidates]
    next_byte = data[candidates + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = ends_word[prev_byte, curr_byte] | (
        (curr_byte == ord(" ")) & starts_word[next_byte]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _split_into_words(text: str) -> list[str]:
    data, offsets = flatten(pa.array([text]), np.uint8)
    return (
        build_binary_array(data, _word_offsets(data, offsets))
        .cast(pa.string())
        .to_pylist()
    )


def _splits_on_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check whether pre-tokenizing word by word gives the same pieces as for the whole text."""
    has_cross_word_tokens = any(
        token.lstrip or token.rstrip or len(_split_into_words(f"{token.content}x")) > 1
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        has_cross_word_tokens
        or tokenizer.pre_tokenizer is None
        or getattr(tokenizer.model, "dropout", None)
    ):
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    return pre_tokenize(PROBE_TEXT) == [
        piece for word in _split_into_words(PROBE_TEXT) for piece in pre_tokenize(word)
    ]
