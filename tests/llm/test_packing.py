"""Tests for sequence packing: token coverage, harmonic bin packing and padding overhead."""

import random
from collections import Counter

import numpy as np
import pytest

from cohortscope.llm.packing import (
    HarmonicPackingSettings,
    assign_bins,
    pack_documents,
    pad_sequences,
    piece_lengths,
    explode_pieces,
)
from cohortscope.llm.tokenizing import TextEncoder
from cohortscope.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
    tokenizer_path,
)

TOKENIZER = "byte_bpe_50k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(1, 30_000),
    *[random_text(seed, 2 * seed) for seed in range(300)],
]
ROWS = [*enumerate(TEXTS), (9, TEXTS[9]), (None, "no id")]


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder.load(spark, tokenizer_path(TOKENIZER), end_id=0)


@pytest.fixture(scope="module")
def sequences(spark, encoder):
    return pack_documents(documents(spark, ROWS), encoder)


def test_every_token_appears_in_exactly_one_piece(sequences):
    expected = Counter(
        (doc_id, len(token_ids), position, token)
        for (doc_id, _), token_ids in zip(
            ROWS, reference_token_ids(TOKENIZER, [text for _, text in ROWS], 0)
        )
        for position, token in enumerate(token_ids)
    )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in explode_pieces(sequences).collect()
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )


def test_sequences_are_contiguous_and_nearly_full(sequences):
    rows = sequences.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        end_offsets = np.cumsum([piece.length for piece in row.pieces]).tolist()
        assert [piece.offset for piece in row.pieces] == [0, *end_offsets[:-1]]
        assert 4 * end_offsets[-1] == len(row.ids) <= 4096
    assert sum(len(row.ids) for row in rows) > 0.96 * 4096 * len(rows)


def test_empty_input_returns_no_sequences(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).collect() == []


def test_pads_to_capacity_unless_length_is_power_of_two(spark):
    rows = [(np.ones(length, "<u4").tobytes(),) for length in (3, 4, 8)]
    padded = pad_sequences(
        create_small_dataframe(spark, rows, "ids binary"), pad_id=700, capacity=8
    ).collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in padded]
    assert (
        token_ids == [[1] * 3 + [700] * 5, [1] * 4, [1] * 8] and padded[0].n_tokens == 3
    )


def test_bin_of_size_class_k_holds_k_pieces():
    lengths = np.array(random.Random(1).choices(range(1, 1025), k=3000))
    bins = assign_bins(lengths, HarmonicPackingSettings())
    size_classes = 1024 // lengths
    assert np.bincount(bins, lengths).max() <= 1024
    for k in range(1, 12):
        full_bins = [
            size for size in Counter(bins[size_classes == k]).values() if size == k
        ]
        assert len(full_bins) == (size_classes == k).sum() // k


def test_piece_lengths_respect_min_fill():
    assert list(piece_lengths(2748, HarmonicPackingSettings(min_fill=0))) == [
        1024,
        1024,
        700,
    ]
    assert list(piece_lengths(2748, HarmonicPackingSettings())) == [
        1024,
        1024,
        512,
        188,
    ]
    assert list(piece_lengths(1024, HarmonicPackingSettings())) == [1024]
