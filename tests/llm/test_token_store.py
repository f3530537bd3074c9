"""Test that token ids match the tokenizer's output and round-trip through token files."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortscope.llm.token_file import (
    BLOCK_IDS,
    TokenFile,
    required_bit_width,
    serialize_token_file,
    pack_ids,
    unpack_ids,
)
from cohortscope.llm.token_store import read_token_store, write_token_store
from cohortscope.llm.tokenizing import TextEncoder
from tests.llm.corpora import documents, tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
FRAGMENTS = [
    *"  \n\t\r\x1f\x85\xa0\u2003\u3000aB1'.,=-é\u0301\u0338Σ€漢",
    "the",
    "'s",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    encoder = TextEncoder.load(spark, tokenizer_path(name), end_id=7)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert encoder.by_word

    @given(
        st.lists(
            st.one_of(st.lists(st.sampled_from(FRAGMENTS)).map("".join), st.text())
        )
    )
    @settings(deadline=None, max_examples=300)
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_encodings_match()


def test_encodes_full_text_when_tokenizer_merges_across_words(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Punctuation()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    encoder = TextEncoder.load(spark, tmp_path / "tokenizer.json", end_id=3)
    assert encoder.encode(pa.array(["a a", None]))[0].tolist() == [2, 0, 3, 3]


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_contiguous_and_little_endian(width):
    ids = np.random.default_rng(width).integers(2**width, size=29, dtype=np.uint32)
    ids[0] = 2**width - 1
    packed_int = sum(int(value) << width * i for i, value in enumerate(ids))
    assert pack_ids(ids, width) == packed_int.to_bytes((29 * width + 7) // 8, "little")
    assert unpack_ids(pack_ids(ids, width), width, 29).tolist() == ids.tolist()
    assert (
        required_bit_width(2**width) == width
        and required_bit_width(2**width + 1) == width + 1
    )


def test_token_file_supports_range_reads():
    ids = np.arange(3 * BLOCK_IDS + 5, dtype=np.uint32) % 2**11
    data = serialize_token_file(
        pa.array([4, None]), ids, np.array([0, 9, len(ids)]), 11
    )
    token_file = TokenFile.of(pa.BufferReader(data))
    assert token_file.documents()[0].to_pylist() == [4, None]
    for start, end in [
        (0, 0),
        (3, 4),
        (BLOCK_IDS - 1, BLOCK_IDS + 1),
        (2 * BLOCK_IDS, len(ids)),
    ]:
        assert token_file.read(start, end).tolist() == ids[start:end].tolist()
    # Simulate a truncated file.
    with pytest.raises(ValueError, match="cut short"):
        TokenFile.of(pa.BufferReader(data[:-1])).read(0, len(ids))
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(ids, 10)


def test_empty_table_produces_empty_store(spark, tmp_path):
    encoder = TextEncoder.load(spark, tokenizer_path(WORD_TOKENIZER), end_id=1)
    write_token_store(documents(spark, []), str(tmp_path), encoder)
    assert read_token_store(spark, str(tmp_path)).collect() == []
