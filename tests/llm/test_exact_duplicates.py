"""Test Patricia trie deduplication against a dict-based reference, with and without spilling."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortscope.llm.exact_duplicates import (
    TRIE_BYTES,
    WHITESPACE,
    find_exact_duplicates,
)
from cohortscope.llm.patricia import BYTES_PER_KEY, PatriciaTrie
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text

LONG_TEXT = random_text(1, 200_000)
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *["ab", "a b", "a\tb", " a\r\nb", "a\u00a0b", "abc", "a", "Ab"],
    *[LONG_TEXT, LONG_TEXT + " ", LONG_TEXT + "x"],
    *[random_text(seed % 50, 30) for seed in range(120)],
    *["the same in a third of the rows"] * 80,
]
ROWS = [*enumerate(TEXTS, start=-3), (20, TEXTS[23]), (21, "ab"), (None, "ab")]


def reference_exact_duplicates(rows, ignored_bytes, rank_fn):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            content = (text or "").encode().translate(None, ignored_bytes)
            groups[content].append((rank_fn(text or ""), doc_id))
    return sorted(
        (doc_id, min(members)[1], len(members), hashlib.sha256(content).digest())
        for content, members in groups.items()
        for _, doc_id in members
    )


@pytest.mark.parametrize("trie_bytes", [TRIE_BYTES, 12 * BYTES_PER_KEY])
def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, trie_bytes):
    actual = find_exact_duplicates(
        documents(spark, ROWS), WHITESPACE, -F.length("text"), trie_bytes=trie_bytes
    )
    assert sorted(actual.collect()) == reference_exact_duplicates(
        ROWS, WHITESPACE, lambda text: -len(text)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


@given(st.lists(st.text("abc", max_size=6).map(str.encode)), st.integers(0, 20))
def test_every_key_is_either_in_memory_or_spilled(keys, max_keys):
    trie = PatriciaTrie()
    spilled = set()
    first_index = {}
    for index, key in enumerate(keys):
        stored_index = trie.setdefault(key, index)
        if stored_index is None:
            spilled.add(key)
        else:
            assert key not in spilled and stored_index == first_index.setdefault(
                key, index
            )
        spilled.update(
            key for key, _ in trie.spill(max_keys * BYTES_PER_KEY, for_good=True)
        )
        assert 1 <= trie.n_keys <= max(max_keys, 1)
    assert dict(trie.items()) == {
        key: keys.index(key) for key in keys if key not in spilled
    }
